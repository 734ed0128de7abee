"""A quality score from a factorisation machine.

A document's features are its distinct words, hashed into buckets, and levels of its structure
(length, word length, symbols, repeats) and of numeric metadata.  The machine adds a weight for
each feature and, for each pair of features, the product of their factors, so it learns that a
word means one thing among symbols and another in prose.  The sum over all pairs costs no more
than one over features: it is half of the square of the summed factors less the sum of their
squares.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text_measures import MEASURES, measure_texts

WORD_BUCKETS = 1 << 13
LEVELS = 32
FACTORS = 8
TRAINING_ROWS = 10_000      # labelled documents to learn from, at most: those whose ids hash lowest
DOCS_AT_ONCE = 1024


def _level(x: Column, i: int) -> Column:
    """A feature for the size of a number, on a scale of half powers of two."""
    size = F.floor(2 * F.log2(1 + F.greatest(F.coalesce(x.cast("double"), F.lit(0.0)), F.lit(0.0))))
    return (F.least(size, F.lit(LEVELS - 1)) + WORD_BUCKETS + i * LEVELS).cast("int")


def with_features(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    """``doc_id`` and ``features``: first the levels, then the distinct words' buckets."""
    docs = docs.select(F.col("doc_id").cast("long"), F.lower("text").alias("text"), *(F.col(c).alias(f"m_{c}") for c in metadata))
    rows = measure_texts(docs, words="words").drop("text")
    share = lambda c: 100 * F.col(c) / F.greatest("n_words", F.lit(1))
    levels = [F.col("n_words"), *map(share, MEASURES[1:]), *(F.col(f"m_{c}") for c in metadata)]
    words = F.array_distinct(F.transform("words", lambda w: F.pmod(F.xxhash64(w), F.lit(WORD_BUCKETS)).cast("int")))
    return rows.select("doc_id", F.concat(F.array(*(_level(x, i) for i, x in enumerate(levels))), words).alias("features"))


@dataclass
class Machine:
    """score = sigmoid(bias + sum of weights + sum over pairs of factor products)."""
    levels: int             # features of each document before its words
    bias: float
    weights: np.ndarray     # one for each feature
    factors: np.ndarray     # FACTORS for each feature

    def score(self, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Scores from all documents' features in a row and their number for each document."""
        starts = np.cumsum(sizes) - sizes
        x = values(sizes, self.levels)[:, None]
        part = self.factors[features] * x
        total = np.add.reduceat(part, starts)
        squares = np.add.reduceat(part * part, starts)
        z = self.bias + np.add.reduceat(self.weights[features] * x[:, 0], starts) + 0.5 * (total * total - squares).sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def loss(self, features: Sequence[np.ndarray], labels: np.ndarray) -> float:
        """The mean log loss; 0 without documents."""
        if not len(labels):
            return 0.0
        scores = self.score(np.concatenate(features), np.array([len(f) for f in features]))
        return float(-np.log(np.where(labels == 1, scores, 1 - scores)).mean())


def values(sizes: np.ndarray, levels: int) -> np.ndarray:
    """Levels count 1; a document's words share a length of 1 however many they are."""
    words = 1 / np.sqrt(np.maximum(sizes - levels, 1))
    at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.where(at < levels, 1.0, np.repeat(words, sizes)).astype(np.float32)


def fit(features: Sequence[np.ndarray], labels: np.ndarray, levels: int, passes: int = 50, batch: int = 128, rate: float = 0.05) -> Machine:
    """Fit by adaptive gradient steps on the log loss.  A tenth of the labels is set aside to
    measure it after each pass over the others; two passes in a row without a gain end the fit,
    as do ``passes``, and the best machine so far is taken.  Without labels of both kinds the machine
    gives every document their share (one half without any)."""
    n, random = WORD_BUCKETS + levels * LEVELS, np.random.default_rng(7)
    share = (labels.sum() + 1) / (len(labels) + 2)
    if not 0 < labels.sum() < len(labels):
        return Machine(levels, float(np.log(share / (1 - share))), np.zeros(n, np.float32), np.zeros((n, FACTORS), np.float32))
    # The last row of the parameters is the bias, the first column the weights.
    p = np.concatenate([np.zeros((n, 1)), random.normal(0, 0.05, (n, FACTORS))], axis=1).astype(np.float32)
    bias, seen, seen_bias = float(np.log(share / (1 - share))), np.full_like(p, 1e-6), 1e-6
    aside, learned = np.split(random.permutation(len(labels)), [len(labels) // 10])
    best, least, best_pass = Machine(levels, bias, p[:, 0].copy(), p[:, 1:].copy()), np.inf, 0
    for done in range(1, passes + 1):
        for rows in np.array_split(random.permutation(learned), max(1, len(learned) // batch)):
            sizes = np.array([len(features[i]) for i in rows])
            x = np.zeros((len(rows), n), np.float32)
            x[np.repeat(np.arange(len(rows)), sizes), np.concatenate([features[i] for i in rows])] = values(sizes, levels)
            v, squared = p[:, 1:], x * x
            total = x @ v
            z = bias + x @ p[:, 0] + 0.5 * (total * total - squared @ (v * v)).sum(axis=1)
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[rows]).astype(np.float32) / len(rows)
            step = np.concatenate([(x.T @ error)[:, None], x.T @ (error[:, None] * total) - (squared.T @ error)[:, None] * v], axis=1)
            step += 1e-5 * p
            seen += step * step
            p -= rate * step / np.sqrt(seen)
            seen_bias += error.sum() ** 2
            bias -= rate * float(error.sum()) / seen_bias ** 0.5
        machine = Machine(levels, bias, p[:, 0].copy(), p[:, 1:].copy())
        loss = machine.loss([features[i] for i in aside], labels[aside])
        if loss < least or not len(aside):
            best, least, best_pass = machine, loss, done
        elif done - best_pass == 2:
            break
    return best


def train(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = (), max_rows: int = TRAINING_ROWS) -> Machine:
    """A machine for ``quality`` (1 good, 0 bad) from at most ``max_rows`` labelled documents.
    Null labels are left out; a document labelled both ways counts as bad."""
    known = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    wanted = docs.join(F.broadcast(known.select("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    rows = with_features(wanted, metadata).join(F.broadcast(known), "doc_id").select("features", "quality").toArrow()
    features = [np.asarray(f, np.int64) for f in rows.column("features").to_numpy()] if rows.num_rows else []
    return fit(features, rows.column("quality").to_numpy().astype(np.float32), len(MEASURES) + len(metadata))


def score_quality(docs: DataFrame, machine: Machine, metadata: Sequence[str] = ()) -> DataFrame:
    """``doc_id`` and ``score``, from 0 (bad) to 1, for every document.  Only ``text`` and the
    ``metadata`` columns count; null and empty texts have a score too."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, DOCS_AT_ONCE):
                batch = whole.slice(first, DOCS_AT_ONCE)
                features = batch.column("features")
                scores = shared.value.score(features.flatten().to_numpy(), np.diff(features.offsets.to_numpy()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores.astype(np.float64))], ["doc_id", "score"])

    return with_features(docs, metadata).mapInArrow(score, "doc_id long, score double")
