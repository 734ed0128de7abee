"""Time helpers for UTC wall-clock timestamps stored without a zone (``timestamp_ntz``).

Buckets are built from the fields of the timestamp with ``make_timestamp_ntz`` so that the
session time zone never enters: ``date_trunc`` would go through a zoned timestamp.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TZ = "Europe/Madrid"

# ISO date-time: date, T or space, time, optional fraction, optional Z or numeric offset.
ISO_TS = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|[+-]\d{2}:?\d{2})?$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_minutes(ts: Column | str, minutes: int) -> Column:
    """Floor to a bucket of ``minutes`` (a divisor of 60) within the hour."""
    t = col_of(ts)
    m = F.minute(t)
    if minutes > 1:
        m = F.floor(m / F.lit(minutes)).cast("int") * F.lit(minutes)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), m, F.lit(0))


def floor_hour(ts: Column | str) -> Column:
    t = col_of(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def floor_day(ts: Column | str) -> Column:
    t = col_of(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.lit(0), F.lit(0), F.lit(0))


def floor_bucket(ts: Column | str, granularity: str) -> Column:
    """``15min``, ``day`` or anything else meaning hour."""
    if granularity == "15min":
        return floor_minutes(ts, 15)
    if granularity == "day":
        return floor_day(ts)
    return floor_hour(ts)


def utc_day(ts: Column | str) -> Column:
    """Calendar date of a UTC wall-clock timestamp."""
    return col_of(ts).cast("date")


def to_local(ts: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """UTC wall clock -> local wall clock (daylight saving included)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), col_of(ts))


def local_month(ts: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """First day of the local month of a UTC wall-clock timestamp.  Only a month's first and last
    day can fall into another one, so only they pay for the change of zone."""
    t = col_of(ts)
    edge = (F.dayofmonth(t) == 1) | (F.dayofmonth(F.date_add(t.cast("date"), 1)) == 1)
    return F.trunc(F.when(edge, to_local(t, tz)).otherwise(t).cast("date"), "month")


def local_to_utc(ts: Column | str, tz: str = DEFAULT_TZ) -> Column:
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), col_of(ts))


def parse_iso_ts(text: Column | str) -> Column:
    """ISO date-time text -> timestamp_ntz; a Z or offset is dropped, not applied; else NULL."""
    t = col_of(text)
    ok = t.rlike(ISO_TS)
    body = F.concat(F.regexp_extract(t, ISO_TS, 1), F.lit(" "), F.regexp_extract(t, ISO_TS, 2))
    return F.when(ok, body.try_cast("timestamp_ntz"))


def ts_literal(value: str | datetime | date) -> Column:
    if isinstance(value, (datetime, date)):
        value = value.isoformat(sep=" ") if isinstance(value, datetime) else value.isoformat()
    return F.lit(value).cast("timestamp_ntz")
