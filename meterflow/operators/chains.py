"""Previous-row lookups along per-meter counter chains, split so no task holds a whole meter.

A cumulative counter turns into energy by comparing each reading with the one before it in
the same chain (a meter, or a series key), ordered by ``(ts_utc, ingest_seq, ...)``.  A plain
``lag`` over ``Window.partitionBy(meter)`` sends every reading of a meter to one task, and a
single site meter logging at a high rate can hold a large share of all rows.

Instead the chain is cut into chunks (one UTC day by default).  The window runs per
``(key, chunk)``; the first row of each chunk takes its predecessor from a small table of
chunk boundaries (one row per key and chunk), whose own ``lag`` runs per key over at most one
row per chunk.  Rows are shuffled once, for both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timefn import floor_hour, utc_day

CHUNKS = {"day": utc_day, "hour": floor_hour}


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    ts_col: str = "ts_utc",
    chunk: str = "day",
    with_chain_head: bool = False,
) -> DataFrame:
    """Add ``prev_<c>`` for every column in ``values`` and ``order``: the previous row of the
    same ``keys`` chain ordered by ``order`` (which must start with ``ts_col`` and make the
    order total).  The first row of a chain gets NULLs and ``has_prev`` false.

    With ``with_chain_head`` the columns ``head_<c>`` give the chain's very first row.

    Every column of ``rows`` is shuffled and sorted, so pass only what is needed after.
    """
    keys, order, values = list(keys), list(order), list(values)
    carried = order + [v for v in values if v not in order]
    ck = "_chunk"
    df = rows.withColumn(ck, CHUNKS[chunk](F.col(ts_col)))
    # Nullable keys become two non-null columns (value or a filler, and a NULL flag), so every
    # equality below is a plain one and the shuffle by (keys, chunk) is reused by the join.
    nullable = {f.name for f in df.schema.fields if f.nullable}
    ikeys: list[str] = []
    for i, k in enumerate(keys):
        if k in nullable:
            filler = F.lit("") if isinstance(df.schema[k].dataType, T.StringType) else F.lit(0).cast(df.schema[k].dataType)
            df = df.withColumn(f"_kv{i}", F.coalesce(F.col(k), filler)).withColumn(f"_kn{i}", F.col(k).isNull()).drop(k)
            ikeys += [f"_kv{i}", f"_kn{i}"]
        else:
            ikeys.append(k)
    # Hash-partition by (keys, chunk) explicitly.  Without it Spark would accept an existing
    # partitioning by the keys alone (from an earlier join on the meter id) for the window,
    # and a busy meter would again be one task.  Given their number, partitions are not merged:
    # readings compress so well that merged ones would take gigabytes to sort.
    df = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *ikeys, ck)

    # one row per (key, chunk): its first and last row.  Whole rows, as then this reads the same
    # shuffle as the window below; from the rows as they are read, it would sort all of them first.
    packed = F.struct(*[F.col(c) for c in df.columns if c not in (*ikeys, ck)])
    sort_key = F.struct(*[F.col(c) for c in order])
    bounds = df.groupBy(*ikeys, ck).agg(
        F.max_by(packed, sort_key).alias("_last"),
        F.min_by(packed, sort_key).alias("_first"),
    )
    wk = Window.partitionBy(*ikeys).orderBy(ck)
    bounds = bounds.withColumn("_carry", F.lag("_last").over(wk))
    cols = [*ikeys, ck, "_carry"]
    if with_chain_head:
        bounds = bounds.withColumn(
            "_head", F.first("_first").over(wk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        )
        cols.append("_head")
    bounds = bounds.select(*cols)

    # window first: the readings are shuffled once, by (keys, chunk); the boundary table then
    # meets them on exactly those keys, so only the small side moves again
    w = Window.partitionBy(*ikeys, ck).orderBy(*order)
    lagged = df.select("*", (F.row_number().over(w) == 1).alias("_first"),
                       *[F.lag(c).over(w).alias(f"_lag_{c}") for c in carried])
    out = lagged.join(bounds, [*ikeys, ck], "left")
    prev_exprs: list[Column] = [
        F.when(F.col("_first"), F.col("_carry")[c]).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}") for c in carried]
    given = {k: F.when(~F.col(f"_kn{i}"), F.col(f"_kv{i}")).alias(k) for i, k in enumerate(keys) if k in nullable}
    heads = [F.col("_head")[c].alias(f"head_{c}") for c in carried] if with_chain_head else []
    out = out.select(*[given.get(c, F.col(c)) for c in rows.columns], *prev_exprs, *heads)
    return out.withColumn("has_prev", F.col(f"prev_{order[0]}").isNotNull())
