"""Partial results of a stream's micro-batches, merged while the stream runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..plans.store import Marks

MERGED = 10


class Partials:
    """Tables that ``reduce`` makes smaller without changing what they add up to.

    Ten of them are merged into one, ten merged ones into the next, and so on, so a reader opens
    a number of folders that grows with the logarithm of the batches only.  What is merged when
    depends on the batches' numbers alone: a batch that is repeated after a restart writes the
    same folders again."""

    def __init__(self, spark: SparkSession, folder: str, reduce: Callable[[DataFrame], DataFrame]):
        self.spark, self.folder, self.reduce, self.marks = spark, folder, reduce, Marks(spark, folder)

    def _read(self, level: int, numbers: list[int]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.folder}/level-{level}/{n:012d}" for n in numbers])

    def add(self, number: int, rows: DataFrame) -> None:
        """Keep the result of micro-batch ``number``, counted from 0."""
        self.reduce(rows).write.mode("overwrite").parquet(f"{self.folder}/level-0/{number:012d}")
        level = 0
        while (number + 1) % MERGED ** (level + 1) == 0:
            parts = [number - i * MERGED ** level for i in range(MERGED)]
            level += 1
            self.reduce(self._read(level - 1, parts)).write.mode("overwrite").parquet(f"{self.folder}/level-{level}/{number:012d}")

    def all(self) -> DataFrame:
        """Everything kept so far, from the most merged tables that hold it."""
        count, level = len(self.marks.names("level-0")), 0
        found = None
        while count:
            here = count % MERGED
            if here:
                last = count * MERGED ** level
                part = self._read(level, [last - i * MERGED ** level - 1 for i in range(here)])
                found = part if found is None else found.unionByName(part)
            count, level = count // MERGED, level + 1
        return self.reduce(found)
