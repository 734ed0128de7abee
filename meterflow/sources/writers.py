"""Writers: collector-format day files and invoice documents.

Both write one file per natural unit (a UTC day, an invoice) from a DataFrame, and return
what was written read back, so the result reflects the files on disk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.decimals import dec
from ..functions.tariff import PERIODS
from .landed import LAYOUT_12

DAY_FILE_COLUMNS = LAYOUT_12
GAUGES = ["volt_v", "current_a", "power_kw", "freq_hz", "pf"]


def _fixed(c: str, scale: int) -> Column:
    return F.coalesce(dec(c, f"decimal(24,{scale})").cast("string"), F.lit(""))


def day_file_rows(readings: DataFrame, gateways: DataFrame, meters: DataFrame) -> DataFrame:
    """Readings as collector-format text fields (12-column layout), one row per reading."""
    g = gateways.select(F.col("id").alias("gateway_id"), F.concat_ws(":", "host", F.col("port").cast("string")).alias("_gw"))
    shown = F.when(F.col("device_id").isNotNull() & (F.col("device_id") != ""), F.col("device_id")).otherwise(F.col("device_uid"))
    m = meters.select(F.col("id").alias("meter_id"), shown.alias("_uid"))
    r = readings.join(g, "gateway_id", "left").join(m, "meter_id", "left")
    return r.select(
        F.col("ts_utc").cast("date").alias("day"), "ts_utc", "ingest_seq",
        F.date_format("ts_utc", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("timestamp_utc"),
        F.coalesce("_gw", F.lit("")).alias("gateway"), F.coalesce(F.col("unit_id").cast("string"), F.lit("")).alias("unit"),
        F.coalesce("_uid", F.lit("")).alias("device_uid"),
        *[_fixed(c, 3).alias(c) for c in GAUGES], _fixed("kwh_import", 2).alias("kwh_import"),
        F.when(F.col("ok").isNull(), F.lit("")).when(F.col("ok"), F.lit("True")).otherwise(F.lit("False")).alias("ok"),
        F.coalesce("error", F.lit("")).alias("error"),
    )


def write_daily_readings(readings: DataFrame, gateways: DataFrame, meters: DataFrame, out_dir: str) -> DataFrame:
    """One CSV per UTC day (``day=<date>/``) with the 12-column header, rows in time order;
    returns the written rows read back."""
    rows = day_file_rows(readings, gateways, meters)
    rows = rows.repartition("day").sortWithinPartitions("day", "ts_utc", "ingest_seq")
    rows.select("day", *DAY_FILE_COLUMNS).write.mode("overwrite").partitionBy("day").option("header", True) \
        .option("escape", '"').option("emptyValue", "").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False) \
        .csv(out_dir)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in DAY_FILE_COLUMNS])
    back = readings.sparkSession.read.schema(schema).option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).option("multiLine", True).csv(out_dir)      # an error text may hold line breaks
    back = back.select(F.to_date(F.regexp_extract(F.input_file_name(), r"day=(\d{4}-\d{2}-\d{2})", 1)).alias("day"),
                       *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in DAY_FILE_COLUMNS])
    return back


# ------------------------------------------------------------------ invoice documents
# One hue from night to peak, so that dearer hours look heavier.
SHADES = dict(zip(PERIODS, ["#08306b", "#2171b5", "#4292c6", "#6baed6", "#9ecae1", "#c6dbef"]))
STYLE = ("body{font:14px sans-serif;max-width:52rem;margin:2rem auto}td,th{text-align:right;padding:.1rem .5rem}"
         "td:first-child,th:first-child{text-align:left}.load{width:16rem}.load i{display:inline-block;height:.7rem}"
         + "".join(f".{p}{{background:{c}}}" for p, c in SHADES.items()))


def html_escape(c: Column) -> Column:
    """Escape &, <, >, double and single quotes for HTML text."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for a, b in [("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")]:
        out = F.replace(out, F.lit(a), F.lit(b))
    return out


def _figure(c: Column, scale: int) -> Column:
    return F.coalesce(c.cast(f"decimal(24,{scale})").cast("string"), F.lit("n/a"))


def _row(*cells: Column, tag: str = "td") -> Column:
    return F.concat(F.lit("<tr>"), *(F.concat(F.lit(f"<{tag}>"), c, F.lit(f"</{tag}>")) for c in cells), F.lit("</tr>"))


def _table(heads: list[str], rows: Column) -> Column:
    return F.concat(F.lit("<table>"), _row(*map(F.lit, heads), tag="th"), F.coalesce(rows, F.lit("")), F.lit("</table>"))


def invoice_documents(invoices: DataFrame, by_period: DataFrame, peaks: DataFrame, daily: DataFrame) -> DataFrame:
    """One HTML statement per invoice.  The amount due comes first, then what it is made of:
    a line per tariff period with its energy and highest power, then the costs.  Below, a
    line per day carries its energy and a bar of the periods' shares, as long as the day's part
    of the month's busiest day.  The counter readings close the statement as evidence.

    Per invoice, the days (at most 31) and periods (6) are gathered into arrays; each document
    is then one row's string expression."""
    key = ["meter_id", "year", "month"]
    periods = by_period.join(peaks, [*key, "period"]).groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("period", "kwh", "max_kw"))).alias("periods"))
    days = daily.groupBy(*key).agg(
        F.sort_array(F.collect_list(F.struct("day", *[f"{p.lower()}_kwh" for p in PERIODS], "total_kwh"))).alias("days"),
        F.max("total_kwh").cast("double").alias("busiest"))
    j = invoices.join(periods, key, "left").join(days, key, "left")
    name = F.coalesce(F.when(F.col("slot_code") != "", F.col("slot_code")), F.concat(F.lit("Meter "), F.col("meter_id").cast("string")))

    def share(day: Column, p: str) -> Column:
        part = F.coalesce(100 * day[f"{p.lower()}_kwh"].cast("double") / F.nullif("busiest", F.lit(0.0)), F.lit(0.0))
        return F.format_string(f"<i class='{p}' style='width:%.1f%%'></i>", part)

    period_rows = F.array_join(F.transform("periods", lambda p: _row(p["period"], _figure(p["kwh"], 3), _figure(p["max_kw"], 3), F.lit(""))), "")
    fees = F.concat(*(_row(F.lit(label), F.lit(""), F.lit(""), _figure(F.col(c), 2)) for label, c in (("Energy", "energy_cost_total"), ("Capacity", "capacity_fee"), ("Administration", "admin_fee"))))
    day_rows = F.array_join(F.transform("days", lambda d: F.concat(
        F.lit("<tr><td>"), d["day"].cast("string"), F.lit("</td>"), *(F.concat(F.lit("<td>"), _figure(d[f"{p.lower()}_kwh"], 3), F.lit("</td>")) for p in PERIODS),
        F.lit("<td>"), _figure(d["total_kwh"], 3), F.lit("</td><td class='load'>"), *(share(d, p) for p in PERIODS), F.lit("</td></tr>"))), "")
    readings = F.concat(*(_row(F.lit(label), _figure(F.col(c), 3)) for label, c in (
        ("Last of the month before", "previous_month_end_reading_kwh"), ("Start", "month_start_baseline_reading_kwh"),
        ("End", "current_month_end_reading_kwh"), ("End less start, with multiplier", "total_energy_kwh"), ("Billed", "total_energy_from_periods_kwh"))))
    html = F.concat(
        F.lit("<!doctype html><html lang='en'><meta charset='utf-8'><title>"), html_escape(name), F.format_string(" %d-%02d", "year", "month"),
        F.lit(f"</title><style>{STYLE}</style><h1>"), _figure(F.col("invoice_total"), 2), F.lit(" EUR</h1><p>"), html_escape(name),
        F.format_string(", %d-%02d, ", "year", "month"), F.lit("for "), html_escape(F.coalesce("owner_name", F.lit("unknown owner"))),
        F.lit(", space "), html_escape(F.coalesce("parking_slot", F.lit("n/a"))), F.lit("</p>"),
        _table(["Tariff", "kWh", "Peak kW", "EUR"], F.concat(F.coalesce(period_rows, F.lit("")), fees)),
        F.lit("<h2>Day by day, in kWh</h2>"), _table(["Day", *PERIODS, "All", "Load"], day_rows),
        F.lit("<h2>Counter</h2>"), _table(["Reading", "kWh"], readings), F.lit("<p>Local time: "), html_escape(F.col("timezone")), F.lit("</p></html>"))
    return j.select(*key, F.coalesce(F.col("slot_code"), F.lit("")).alias("slot_code"), name.alias("title"), html.alias("html"))


def write_documents(docs: DataFrame, out_dir: str) -> DataFrame:
    """Write the documents by year and month, each month over as many files as its size asks
    for, in order of slot code and meter; returns the documents read back."""
    order = ["year", "month", "slot_code", "meter_id"]
    docs.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").partitionBy("year", "month").parquet(out_dir)
    return docs.sparkSession.read.parquet(out_dir)
