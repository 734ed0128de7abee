"""Order-dependent helpers that stay distributed: neighbour fill along a sequence and
consecutive numbering in a global order, both cut into blocks so that one long file or one
busy key never lands whole in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_from_neighbours(df: DataFrame, keys: Sequence[str], pos: str, value: str, block: int = 4096) -> DataFrame:
    """Add ``<value>_before`` (last non-NULL value at or before each row) and
    ``<value>_after`` (first non-NULL value at or after it) within ``keys`` ordered by the
    integer column ``pos``.

    Windows run per (keys, block of ``pos``); a small table of per-block first/last values
    carries the answer across block edges."""
    keys = list(keys)
    b = df.withColumn("_blk", F.floor(F.col(pos) / block))
    present = F.col(value).isNotNull()
    blocks = b.groupBy(*keys, "_blk").agg(
        F.max_by(F.when(present, F.col(value)), F.when(present, F.col(pos))).alias("_blast"),
        F.min_by(F.when(present, F.col(value)), F.when(present, F.col(pos))).alias("_bfirst"),
    )
    wk = Window.partitionBy(*keys).orderBy("_blk")
    blocks = blocks.select(
        *keys, "_blk",
        F.last("_blast", ignorenulls=True).over(wk.rowsBetween(Window.unboundedPreceding, -1)).alias("_cb"),
        F.first("_bfirst", ignorenulls=True).over(wk.rowsBetween(1, Window.unboundedFollowing)).alias("_ca"),
    )
    ren = {k: f"_k_{i}" for i, k in enumerate(keys)}
    blocks = blocks.select(*[F.col(k).alias(v) for k, v in ren.items()], F.col("_blk").alias("_bb"), "_cb", "_ca")
    cond = [b[k].eqNullSafe(blocks[v]) for k, v in ren.items()] + [b["_blk"] == blocks["_bb"]]
    j = b.join(blocks, cond, "left").drop(*ren.values(), "_bb")
    w = Window.partitionBy(*keys, "_blk").orderBy(pos)
    before = F.last(value, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first(value, ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))
    j = j.withColumn(f"{value}_before", F.coalesce(before, F.col("_cb")))
    j = j.withColumn(f"{value}_after", F.coalesce(after, F.col("_ca")))
    return j.drop("_blk", "_cb", "_ca")


PLACE_BITS = 33      # of a row's place: the row within its partition; the partition is above them


def in_global_order(df: DataFrame, order: Sequence[str], name: str = "place") -> DataFrame:
    """The rows sorted by ``order`` across partitions, with a ``name`` that rises along it.
    Write the result before using ``name`` twice: partition bounds come from samples."""
    return df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, F.monotonically_increasing_id())


def close_gaps(written: DataFrame, place: str = "place") -> DataFrame:
    """``place`` of rows written by ``in_global_order`` as numbers from 0 without a gap between
    partitions.  The only global window holds one row per partition."""
    part = F.shiftright(place, PLACE_BITS)
    sizes = written.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    row = F.col(place).bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return written.withColumn("_part", part).join(sizes, "_part").withColumn(place, F.col("_before") + row).drop("_part", "_before")


def number_in_order(df: DataFrame, group: Column, pos: str, order: Sequence[str], start: Column | int = 1,
                    name: str = "seq", block: int = 1 << 16) -> DataFrame:
    """Consecutive numbers from ``start`` in the global order ``order``, which must sort by
    ``group`` first and then by the integer ``pos``.

    Rows are counted per (group, block of pos); the block offsets are a running sum over
    that small table, and numbering inside a block is a window over the block alone."""
    b = df.withColumn("_g", group).withColumn("_blk", F.floor(F.col(pos) / block))
    counts = b.groupBy("_g", "_blk").agg(F.count("*").alias("_n"))
    wo = Window.orderBy("_g", "_blk").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_off", F.coalesce(F.sum("_n").over(wo), F.lit(0))).drop("_n")
    j = b.join(counts, ["_g", "_blk"], "left")
    w = Window.partitionBy("_g", "_blk").orderBy(*order)
    s = start if isinstance(start, Column) else F.lit(start)
    return j.withColumn(name, (s + F.col("_off") + F.row_number().over(w) - 1).cast("bigint")).drop("_g", "_blk", "_off")
