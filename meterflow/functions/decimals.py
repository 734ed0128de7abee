"""Exact decimal arithmetic.

Counters are stored as doubles written with two decimals and gauges with three.  Casting a
double to a decimal goes through its shortest text form, so ``8348.74`` becomes exactly
``8348.74``.  NaN would make an ANSI cast fail, so it becomes NULL first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KWH = "decimal(18,2)"        # a counter value as written by the collector
KW = "decimal(18,3)"         # an instantaneous gauge as written by the collector
MULT = "decimal(10,4)"       # meter multiplier
PRICE = "decimal(12,6)"      # price per kWh and monthly fees


def dec(col: Column | str, dtype: str) -> Column:
    """Double -> decimal, NULL for NULL, NaN, infinities or values that do not fit."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None)).otherwise(c).try_cast(dtype)


def multiplier(col: Column | str = "multiplier") -> Column:
    """Meter multiplier as a decimal; NULL means 1 and 0 stays 0."""
    return F.coalesce(dec(col, MULT), F.lit(1).cast(MULT))


def round_to(col: Column, scale: int, dtype: str) -> Column:
    """Round half up (decimal ROUND_HALF_UP) and cast to the output type."""
    return F.round(col, scale).cast(dtype)


def zero(dtype: str) -> Column:
    return F.lit(0).cast(dtype)
