"""Exact nearest vectors by inner product, by distributed histogram selection.

Every pass scores a block of queries against all vectors.  The first passes only count: each
task makes a histogram of the scores of each query, the histograms are added up, and the bin
that holds the k-th best score becomes the range of the next pass, until it is one score
wide.  The last pass returns what lies above that score and, of the ties at it, those with
the smallest ids.  No pass sorts or moves vectors, and a task sends at most k bins or k rows
per query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 2048       # queries scored together; each block is one set of passes over the vectors
BINS = 2048
SCORES_AT_ONCE = 1 << 21
EXACT = 2**53            # whole numbers below it are exact in floating point
LAST = 2**63 - 1         # stands for a null id, which comes last


def whole_vectors(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``: each component x of ``column`` as floor(scale * x).  Vectors
    that are null or hold a null, NaN or infinite component are left out."""
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return vectors.filter(F.col(column).isNotNull() & finite).select(
        "vec_id", F.transform(column, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


class _Queries:
    """A block of queries, by the length of their vectors."""

    def __init__(self, rows: list):
        self.ids = [r["vec_id"] for r in rows]
        self.own = [sum(x * x for x in r["vector"]) for r in rows]
        by_length: dict[int, list[int]] = {}
        for i, r in enumerate(rows):
            by_length.setdefault(len(r["vector"]), []).append(i)
        self.groups = {n: (np.array(at), np.array([rows[i]["vector"] for i in at], np.int64).reshape(len(at), n)) for n, at in by_length.items()}
        self.size = np.array([sum(map(abs, r["vector"])) for r in rows], np.int64)

    def scores(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(queries, rows of the batch, their scores by row and query), in parts."""
        vectors = batch.column("vector")
        lengths = np.diff(vectors.offsets.to_numpy())
        flat, first = vectors.flatten().to_numpy(), vectors.offsets.to_numpy() - vectors.offsets[0].as_py()
        for n, (at, wanted) in self.groups.items():
            rows = np.flatnonzero(lengths == n)
            top = max(np.abs(flat).max(initial=0), 1) * max(self.size[at].max(), 1)
            kind = np.float64 if float(top) < EXACT else np.int64
            step = max(1, SCORES_AT_ONCE // len(at))
            for i in range(0, len(rows), step):
                part = rows[i:i + step]
                x = flat[first[part][:, None] + np.arange(n)]
                yield at, part, (x.astype(kind) @ wanted.T.astype(kind)).astype(np.int64)


def _counts(queries: _Queries, low: np.ndarray, high: np.ndarray, width: np.ndarray, need: np.ndarray) -> Callable:
    """Per query, the counts of a task's scores from ``low`` to below ``high`` in bins; those that the task's own
    best ``need`` scores do not reach cannot hold the wanted one and are not sent."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(low), BINS), np.int64)
        for batch in batches:
            for at, _, scores in queries.scores(batch):
                bins = (scores - low[at]) // width[at]
                bins = np.where((scores >= low[at]) & (scores < high[at]), bins + np.arange(len(at)) * BINS, len(at) * BINS)
                total[at] += np.bincount(bins.ravel(), minlength=len(at) * BINS + 1)[:-1].reshape(len(at), BINS)
        above = np.cumsum(total[:, ::-1], axis=1)[:, ::-1] - total
        q, b = np.nonzero((total > 0) & (above < need[:, None]))
        yield pa.RecordBatch.from_arrays([pa.array(q), pa.array(b), pa.array(total[q, b])], ["q", "bin", "n"])
    return count


def _matches(queries: _Queries, kth: np.ndarray, ties: np.ndarray) -> Callable:
    """Scores above each query's ``kth``, and of those equal to it the ``ties`` with the smallest ids."""
    def rows(q: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(q), pa.array(ids, mask=ids == LAST), pa.array(scores)], ["q", "vec_id", "score"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tied = np.zeros((2, 0), np.int64)       # queries and ids, in this order
        for batch in batches:
            ids = batch.column("vec_id").fill_null(LAST).to_numpy()
            for at, part, scores in queries.scores(batch):
                r, c = np.nonzero(scores > kth[at])
                yield rows(at[c], ids[part[r]], scores[r, c])
                r, c = np.nonzero((scores == kth[at]) & (ties[at] > 0))
                tied = np.concatenate([tied, np.stack([at[c], ids[part[r]]])], axis=1)
                tied = tied[:, np.lexsort(tied[::-1])]
                place = np.arange(tied.shape[1]) - np.searchsorted(tied[0], tied[0])
                tied = tied[:, place < ties[tied[0]]]
        yield rows(*tied, kth[tied[0]])
    return match


def _search(vectors: DataFrame, queries: _Queries, k: int, largest: int) -> DataFrame:
    spark, n = vectors.sparkSession, len(queries.ids)
    bound = queries.size * largest
    low, high, width, need = -bound, bound + 1, (2 * bound + BINS) // BINS, np.full(n, k + 1)      # a query finds itself too
    searching = np.ones(n, bool)
    best_first = Window.partitionBy("q").orderBy(F.desc("bin"))
    while searching.any():
        found = vectors.mapInArrow(_counts(queries, low, high, width, need), "q long, bin long, n long").groupBy("q", "bin").agg(F.sum("n").alias("n"))
        wanted = spark.createDataFrame(pd.DataFrame({"q": np.arange(n), "need": need}))
        found = found.withColumn("upto", F.sum("n").over(best_first)).join(F.broadcast(wanted), "q")
        found = found.filter("upto >= need and upto - n < need").select("q", "bin", (F.col("upto") - F.col("n")).alias("above"))
        seen = np.zeros(n, bool)
        done = width == 1
        for q, b, above in found.collect():         # a row per query of the block
            if searching[q]:
                seen[q] = True
                low[q], need[q] = low[q] + b * width[q], need[q] - above
        few = searching & ~seen        # fewer vectors than asked for: all belong
        low[few], need[few] = -bound[few] - 1, 0
        searching, high = seen & ~done, low + width
        width = np.where(searching, -(-width // BINS), 1)
    own = spark.createDataFrame(pd.DataFrame({"q": np.arange(n), "query_id": queries.ids, "own": queries.own}))
    rows = vectors.mapInArrow(_matches(queries, low, need), "q long, vec_id long, score long").join(F.broadcast(own), "q")
    order = [F.desc("score"), F.asc_nulls_last("vec_id")]
    # Of the rows like the query itself, one is the query.
    itself = F.col("vec_id").eqNullSafe(F.col("query_id")) & (F.col("score") == F.col("own"))
    rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy("q", "vec_id", "score").orderBy("q"))).filter(~(itself & (F.col("copy") == 1)))
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("q").orderBy(*order))).filter(F.col("rank") <= k)
    return rows.select("query_id", "rank", "vec_id", "score")


def top_k(vectors: DataFrame, queries: DataFrame, k: int, folder: str) -> DataFrame:
    """The ``k`` best vectors for each query, which is itself a row of ``vectors``:
    ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers; vectors of another
    length than the query's do not match it.  Ties go to the smaller id (null last).  A query
    never matches its own row, but does match a copy of it; equal query rows are answered
    once.  Scores must fit into 64 bits.  Answers are written under ``folder``, one block of
    queries at a time."""
    spark = vectors.sparkSession
    queries = queries.select("vec_id", "vector").distinct()
    block = F.xxhash64("vec_id", "vector")
    blocks = -(-queries.count() // QUERY_BLOCK)
    largest = vectors.agg(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0] or 0
    answers = f"{folder}/answers"
    schema = "query_id long, rank int, vec_id long, score long"
    spark.createDataFrame([], schema).write.parquet(f"{answers}/block=-1")
    for i in range(blocks):
        rows = queries.filter(F.pmod(block, F.lit(blocks)) == i).collect()
        if rows:
            _search(vectors, _Queries(rows), k, largest).write.parquet(f"{answers}/block={i}")
    return spark.read.schema(schema).parquet(answers).select("query_id", "rank", "vec_id", "score")
