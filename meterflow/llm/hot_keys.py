"""Joins in which a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_HOT = 1000


def look_up(rows: DataFrame, values: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the columns of ``values``, which has one row for each key; rows without one go.

    A key of more than a thousandth of all rows is hot.  There are at most a thousand of those, so
    their values go to every task and their rows stay where they are; only the others are
    shuffled.  ``rows`` are read three times: write them first."""
    share = rows.count() / MOST_HOT
    hot = rows.groupBy(*keys).count().filter(F.col("count") > share).select(*keys)
    hot = rows.sparkSession.createDataFrame(hot.collect(), hot.schema)
    often = rows.join(F.broadcast(values.join(F.broadcast(hot), keys, "left_semi")), keys)
    seldom = rows.join(F.broadcast(hot), keys, "left_anti").join(values, keys)
    return often.unionByName(seldom)
