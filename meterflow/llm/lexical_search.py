"""The best documents for each of many short texts, by the terms they share.

One pass over the documents keeps how often each holds the terms that are asked for.  The
ranking then goes through these counts: for each item a task groups its documents by the mask of
the item's terms that they hold.  All documents of a mask share an upper bound for their score,
so masks are looked into from the highest bound down, until no bound reaches the k-th best score
found so far.  A task returns at most k documents for each item.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..runtime import materialize
from .words import separators, words

TERMS = separators(i for i in range(128) if not chr(i).isalnum())
TERMS_AT_ONCE = 8192            # distinct terms of the items that are ranked together
ITEMS_AT_ONCE = 4096
CELLS = 1 << 23                 # documents x terms held at once
LOOKED_INTO = 64                # documents scored between two looks at the bounds
LAST = 2**63 - 1                # stands for a null doc_id, which comes last


def _blocks(items: DataFrame) -> Iterator[tuple[list[tuple[int, list[int]]], dict[bytes, int]]]:
    """Items as (id, numbers of their distinct terms) with the numbers of all terms, in blocks."""
    block, numbers = [], {}
    for row in items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct().toLocalIterator():
        terms = {w for part in words(row.text, TERMS) for w in part}
        if block and (len(block) == ITEMS_AT_ONCE or len(numbers.keys() | terms) > TERMS_AT_ONCE):
            yield block, numbers
            block, numbers = [], {}
        if terms:
            block.append((row.item_id, [numbers.setdefault(t, len(numbers)) for t in sorted(terms)]))
    if block:
        yield block, numbers


def _count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (all terms of the document) and its ``terms`` among ``numbers`` with their ``counts``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, terms, counts = [], [0], [], []
            for text in batch.column("text"):
                found: Counter = Counter()
                for part in words(text.as_py(), TERMS):
                    found.update(part)
                wanted = found.keys() & numbers.keys()
                sizes.append(found.total())
                terms.extend(numbers[t] for t in wanted)
                counts.extend(found[t] for t in wanted)
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, t)) for x, t in ((terms, pa.int32()), (counts, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>")


class _Best:
    """The best documents of one item so far."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def floor(self) -> int:
        """The least score that can still enter; on a tie the smaller id does."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        best = np.lexsort((ids, -scores))[:self.k]
        best = best[scores[best] > 0]
        self.scores, self.ids = scores[best], ids[best]

    def search(self, parts: np.ndarray, weights: np.ndarray, ids: np.ndarray) -> None:
        """Take in documents with ``parts`` (document x term of the item), what each term adds to
        the score for a weight of 1."""
        held = parts > 0
        bits = np.packbits(held, axis=1)
        bits = np.ascontiguousarray(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8)))).view("<u8")
        keys = bits[:, 0] if bits.shape[1] == 1 else bits.view([("", "<u8")] * bits.shape[1])[:, 0]
        _, first, mask = np.unique(keys, return_index=True, return_inverse=True)
        bounds = (held[first] @ (weights * parts.max(axis=0)))[mask]
        order = np.flatnonzero(bounds >= self.floor)
        order = order[np.argsort(-bounds[order], kind="stable")]
        for i in range(0, len(order), LOOKED_INTO):
            at = order[i:i + LOOKED_INTO]
            if bounds[at[0]] < self.floor:
                break
            self.add(parts[at] @ weights, ids[at])


def _rank(items: list[tuple[int, list[int]]], weights: np.ndarray, documents: int, terms: int, k: int) -> Callable:
    """Each task's best ``k`` documents for each item, as (place of the item, doc_id, score)."""
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, step = [_Best(k) for _ in items], max(1, CELLS // len(weights))
        for batch in batches:
            for i in range(0, batch.num_rows, step):
                part = batch.slice(i, step)
                lists = part.column("terms")
                row = np.repeat(np.arange(part.num_rows), np.diff(lists.offsets.to_numpy()))
                length = np.array([10 + 90 * n * documents // terms for n in part.column("n").to_pylist()], np.int64)[row]
                tf = part.column("counts").flatten().to_numpy()
                parts = np.zeros((part.num_rows, len(weights)), np.int64)
                parts[row, lists.flatten().to_numpy()] = 1_000_000_000 * tf // (1000 * tf + 8 * length)
                ids = part.column("doc_id").fill_null(LAST).to_numpy()
                for (_, own), found in zip(items, best):
                    found.search(parts[:, own], weights[own], ids)
        for place, found in enumerate(best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found.ids), place)), pa.array(found.ids), pa.array(found.scores)], ["item", "doc_id", "score"])
    return rank


def rank_documents(docs: DataFrame, items: DataFrame, k: int, folder: str) -> DataFrame:
    """The ``k`` documents (``doc_id``, ``text``) with the highest scores above 0 for each item
    (``item_id``, ``text``): ``item_id, rank, doc_id, score``; other columns are ignored.

    Terms are runs of ASCII letters, digits and characters outside ASCII, with A-Z lower-cased.  A
    term adds to the score by how rare it is and how often the document has it for its length;
    all is whole-number arithmetic, so scores do not depend on how the data are split.  Ties go
    to the smaller ``doc_id`` (null last).

    Null and empty texts have no terms: as items they find nothing, as documents they count
    nowhere.  Repeated documents are ranked each by itself; equal items are answered once, and
    items with one id but different texts one after the other.  Items are ranked in blocks of
    up to 4096 items or 8192 distinct terms, each with its own pass over the documents, whose counts are
    written under ``folder``."""
    spark, schema = docs.sparkSession, "item_id long, rank int, doc_id long, score long"
    answers = f"{folder}/answers"
    spark.createDataFrame([], schema).write.parquet(f"{answers}/block=-1")
    for i, (block, numbers) in enumerate(_blocks(items)):
        counted = materialize(_count_terms(docs, numbers), f"{folder}/counts-{i}")
        documents, terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not documents:
            break
        held = np.zeros(len(numbers), np.int64)
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():     # a row per term of the block
            held[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in held], np.int64)
        found = counted.filter(F.size("terms") > 0).mapInArrow(_rank(block, weights, documents, terms, k), "item long, doc_id long, score long")
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))).filter(F.col("rank") <= k)
        names = spark.createDataFrame([(n, item_id) for n, (item_id, _) in enumerate(block)], "item long, item_id long")
        found.join(F.broadcast(names), "item").select("item_id", "rank", F.nullif("doc_id", F.lit(LAST)).alias("doc_id"), "score").write.parquet(f"{answers}/block={i}")
    return spark.read.schema(schema).parquet(answers).select("item_id", "rank", "doc_id", "score")
