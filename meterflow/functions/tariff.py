"""Six-period time-of-use calendar (Spanish 3.0TD style) as column expressions.

Weekends and national holidays are P6 all day.  On working days the period depends on the
local month and hour.  The holiday list and the schedule are the values the billing rules
use; Good Friday follows the Gregorian Easter computus, so any year is covered without a
lookup table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PERIODS = ["P1", "P2", "P3", "P4", "P5", "P6"]

# Fixed-date national holidays as (month, day): Jan 1, Jan 6, May 1, Aug 15, Oct 12,
# Nov 1, Dec 6, Dec 8, Dec 25.  Good Friday is added from the Easter date.
FIXED_HOLIDAYS = [(1, 1), (1, 6), (5, 1), (8, 15), (10, 12), (11, 1), (12, 6), (12, 8), (12, 25)]

# Working-day periods by local month: (period for hours 10-13 and 18-21,
# period for hours 8-9, 14-17 and 22-23).  Hours 0-7 are always P6.
MONTH_PERIODS = {
    1: ("P1", "P2"), 2: ("P1", "P2"), 7: ("P1", "P2"), 12: ("P1", "P2"),
    3: ("P2", "P3"), 11: ("P2", "P3"),
    6: ("P3", "P4"), 8: ("P3", "P4"), 9: ("P3", "P4"),
    4: ("P4", "P5"), 5: ("P4", "P5"), 10: ("P4", "P5"),
}
PEAK_HOURS = [10, 11, 12, 13, 18, 19, 20, 21]
SHOULDER_HOURS = [8, 9, 14, 15, 16, 17, 22, 23]


def easter_sunday(year: Column) -> Column:
    """Gregorian Easter Sunday of ``year`` (anonymous Gregorian algorithm), as a date."""
    y = year.cast("int")
    a = y % 19
    b = F.floor(y / 100).cast("int")
    c = y % 100
    d = F.floor(b / 4).cast("int")
    e = b % 4
    f = F.floor((b + 8) / 25).cast("int")
    g = F.floor((b - f + 1) / 3).cast("int")
    h = (a * 19 + b - d - g + 15) % 30
    i = F.floor(c / 4).cast("int")
    k = c % 4
    l = (F.lit(32) + e * 2 + i * 2 - h - k) % 7
    m = F.floor((a + h * 11 + l * 22) / 451).cast("int")
    n = h + l - m * 7 + 114
    month = F.floor(n / 31).cast("int")
    day = n % 31 + 1
    return F.make_date(y, month, day)


def is_holiday(local_date: Column) -> Column:
    fixed = F.lit(False)
    for mo, dy in FIXED_HOLIDAYS:
        fixed = fixed | ((F.month(local_date) == mo) & (F.dayofmonth(local_date) == dy))
    good_friday = F.date_sub(easter_sunday(F.year(local_date)), 2)
    return fixed | (local_date == good_friday)


def same_period_hours(hour: Column) -> Column:
    """An hour that has the same period as ``hour`` on every day: one of three for all 24."""
    return F.when(hour < 8, F.lit(0)).when(hour.isin(*PEAK_HOURS), F.lit(PEAK_HOURS[0])).otherwise(F.lit(SHOULDER_HOURS[0]))


def tariff_period(local_ts: Column) -> Column:
    """Period P1..P6 of a local wall-clock timestamp."""
    d = local_ts.cast("date")
    weekend = F.dayofweek(local_ts).isin(1, 7)
    hour = F.hour(local_ts)
    month = F.month(local_ts)
    peak = F.lit(None).cast("string")
    shoulder = F.lit(None).cast("string")
    for mo, (pk, sh) in MONTH_PERIODS.items():
        peak = F.when(month == mo, F.lit(pk)).otherwise(peak)
        shoulder = F.when(month == mo, F.lit(sh)).otherwise(shoulder)
    return (
        F.when(weekend | is_holiday(d), F.lit("P6"))
        .when(hour < 8, F.lit("P6"))
        .when(hour.isin(*PEAK_HOURS), peak)
        .otherwise(shoulder)
    )


def holiday_calendar(years: DataFrame) -> DataFrame:
    """Date dimension of national holidays for every year in the ``year`` column of
    ``years``: one row per (year, holiday date, name), Good Friday from the Easter rule."""
    ys = years.select(F.col("year").cast("int").alias("year")).distinct()
    named = [F.struct(F.make_date(F.col("year"), F.lit(m), F.lit(d)).alias("holiday"), F.lit(f"{m:02d}-{d:02d}").alias("name"))
             for m, d in FIXED_HOLIDAYS]
    named.append(F.struct(F.date_sub(easter_sunday(F.col("year")), 2).alias("holiday"), F.lit("good_friday").alias("name")))
    return ys.select("year", F.inline(F.array(*named)))
