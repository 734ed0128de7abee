"""Consumption series, the load dashboard and fleet views over the stored readings.

Three energy definitions coexist on purpose:

* billing (``billing.counter_steps``) bridges missing counters;
* series (``energy_series``) lets a missing counter break the chain;
* the dashboard (``hourly_energy``) takes last minus first counter inside each meter-hour.

Heavy work is aggregated before it meets a dimension table, and every chain lookup uses
``chains.with_previous`` so a high-rate meter is spread over many tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.decimals import KW, KWH, dec, multiplier, round_to
from ..functions.timefn import floor_bucket, floor_hour, floor_minutes, ts_literal
from .billing import shown_serial
from .chains import with_previous

SERIES_KEY = ["key_meter_id", "gateway_id", "unit_id"]
ACTIVE_KW = 0.5


def in_range(ts: Column, start, end, closed: bool) -> Column:
    s, e = ts_literal(start), ts_literal(end)
    return (ts >= s) & ((ts <= e) if closed else (ts < e))


def _hours_between(start: str, end: str) -> int:
    a, b = datetime.fromisoformat(start), datetime.fromisoformat(end)
    return int((b - a).total_seconds() // 3600)


def counter_deltas(readings: DataFrame, meters: DataFrame, chunk: str = "day") -> DataFrame:
    """Interval energy of each reading from the stamped meter's previous counter.

    NULL counters are skipped; a negative step gives NULL energy but still becomes the base.
    """
    mult = meters.select(F.col("id").alias("meter_id"), multiplier("multiplier").alias("mult"))
    r = readings.filter(F.col("meter_id").isNotNull()).withColumn("kwh", dec("kwh_import", KWH)).filter(F.col("kwh").isNotNull())
    r = r.select("ingest_seq", "meter_id", "ts_utc", "kwh", "ok", "power_kw")
    ch = with_previous(r, ["meter_id"], ["ts_utc", "ingest_seq"], ["kwh"], chunk=chunk).filter(F.col("has_prev"))
    ch = ch.join(mult, "meter_id", "left").withColumn("mult", F.coalesce("mult", F.lit(1).cast("decimal(10,4)")))
    delta = (F.col("kwh") - F.col("prev_kwh")).cast("decimal(18,2)")
    return ch.select(
        "ingest_seq", "meter_id", "ts_utc", delta.alias("delta_kwh"),
        F.when(delta >= 0, (delta * F.col("mult")).cast("decimal(24,4)")).alias("energy_kwh"),
    )


def select_readings(readings: DataFrame, meters: DataFrame, start, end, closed: bool = True,
                    only_active: bool = True) -> DataFrame:
    """Readings in the range joined to every meter at their current address.

    A reading is kept per joined meter with status NULL or exactly ``Activo`` (and, with
    ``only_active``, is_active not false); a reading without a meter at its address is kept
    once with NULL meter columns."""
    r = readings.filter(in_range(F.col("ts_utc"), start, end, closed))
    m = meters.select(
        F.col("id").alias("address_meter_id"), F.col("gateway_id").alias("_gw"), F.col("unit_id").alias("_unit"),
        "slot_code", "multiplier", "status", F.col("is_active").alias("_active"),
    )
    j = r.join(m, (r["gateway_id"] == m["_gw"]) & (r["unit_id"] == m["_unit"]), "left")
    eligible = F.col("status").isNull() | (F.col("status") == "Activo")
    if only_active:
        eligible = eligible & F.coalesce(F.col("_active"), F.lit(True))
    j = j.filter(F.col("address_meter_id").isNull() | eligible)
    return j.select("ingest_seq", "ts_utc", "gateway_id", "unit_id", "meter_id", "address_meter_id", "slot_code",
                    "multiplier", "kwh_import")


def _with_series_key(selected: DataFrame) -> DataFrame:
    return selected.withColumn("key_meter_id", F.coalesce(F.col("meter_id"), F.lit(0).cast("bigint")))


def _key_join(left: DataFrame, right: DataFrame, *more: str) -> DataFrame:
    """Rows of ``left`` with those of ``right`` for their series key (and the columns ``more``).
    ``right`` has a row per key, which the fleet bounds, so it is broadcast."""
    on = [*SERIES_KEY, *more]
    r = F.broadcast(right.withColumnsRenamed({k: f"_r_{k}" for k in on}))
    return left.join(r, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in on], "inner").drop(*[f"_r_{k}" for k in on])


def series_labels(selected: DataFrame) -> DataFrame:
    """Display label per series key ``(meter_id or 0, gateway_id, unit_id)``: the slot code,
    else ``G<gateway>-U<unit>`` (a missing value printed as None); repeats of a label are numbered ``label (n)`` in order of
    each key's first row."""
    s = _with_series_key(selected)
    order = F.struct("ts_utc", "ingest_seq", "address_meter_id")
    # Spark sorts rows to find the least struct but not the least time, so only rows at that time are left to sort.
    s = _key_join(s, s.groupBy(*SERIES_KEY).agg(F.min("ts_utc").alias("ts_utc")), "ts_utc")
    firsts = s.groupBy(*SERIES_KEY).agg(F.min_by(F.struct("slot_code", order.alias("o")), order).alias("f"))
    slot = F.col("f.slot_code")
    gu = F.concat(F.lit("G"), F.coalesce(F.col("gateway_id").cast("string"), F.lit("None")), F.lit("-U"),
                  F.coalesce(F.col("unit_id").cast("string"), F.lit("None")))
    firsts = firsts.withColumn("base", F.when(slot.isNotNull() & (slot != ""), slot).otherwise(gu))
    w = Window.partitionBy("base").orderBy(
        F.col("gateway_id").asc_nulls_first(), F.col("unit_id").asc_nulls_first(),
        F.col("f.o.ts_utc"), F.col("f.o.ingest_seq"), F.col("f.o.address_meter_id").asc_nulls_first(),
    )
    n = F.row_number().over(w)
    label = F.when(n == 1, F.col("base")).otherwise(F.format_string("%s (%d)", F.col("base"), n))
    return firsts.select(F.col("key_meter_id").alias("meter_id"), "gateway_id", "unit_id", label.alias("label"))


def series_steps(selected: DataFrame, labels: DataFrame, chunk: str = "day") -> DataFrame:
    """Per selected row, the series difference: this counter minus the previous row's counter
    of the same key when both exist and it did not fall; a NULL counter breaks the chain."""
    order = ["ts_utc", "ingest_seq", "address_meter_id"]
    s = _with_series_key(selected).select(*SERIES_KEY, *order, "multiplier", dec("kwh_import", KWH).alias("kwh"))
    ch = with_previous(s, SERIES_KEY, order, ["kwh"], chunk=chunk)
    diff = F.col("kwh") - F.col("prev_kwh")
    ok = F.col("kwh").isNotNull() & F.col("prev_kwh").isNotNull() & (diff >= 0)
    steps = ch.select(*SERIES_KEY, "ts_utc", F.when(ok, (diff * multiplier("multiplier")).cast("decimal(24,4)")).alias("kwh"))
    return _key_join(steps, labels.withColumnRenamed("meter_id", "key_meter_id")).select("ts_utc", "label", "kwh")


def energy_series(selected: DataFrame, labels: DataFrame, granularity: str = "15min") -> DataFrame:
    """kWh per label and UTC bucket (``15min``, ``day``, else hour); cells with any
    difference, zero included."""
    st = series_steps(selected, labels).filter(F.col("kwh").isNotNull())
    out = st.groupBy(floor_bucket(F.col("ts_utc"), granularity).alias("bucket_start"), "label").agg(F.sum("kwh").alias("kwh"))
    return out.select("bucket_start", "label", F.col("kwh").cast("decimal(24,4)").alias("kwh"))


def energy_matrix(series: DataFrame) -> DataFrame:
    """Dense grid of the observed buckets x labels with at least one cell, zero-filled and
    rounded to 3 decimals.  The grid is the product of two distinct lists (the result's own
    size); labels are bounded by the fleet, so they are broadcast."""
    buckets = series.select("bucket_start").distinct()
    labels = series.select("label").distinct()
    grid = buckets.crossJoin(F.broadcast(labels))
    j = grid.join(series, ["bucket_start", "label"], "left")
    return j.select("bucket_start", "label", round_to(F.coalesce("kwh", F.lit(0)), 3, "decimal(20,3)").alias("kwh"))


def energy_table(series: DataFrame, labels: Sequence[str]) -> DataFrame:
    """The grid of ``energy_matrix`` with a column for each of the given labels.

    One row per observed bucket, also where none of these labels has a cell; a label without
    any cell gives zeros.  Names that differ from an earlier column in case alone are numbered
    ``label #2``.  Each label is a sum of its own, so the list should stay within some hundreds;
    the long form takes any number."""
    names = Counter(["bucket_start"])
    columns = []
    for label in dict.fromkeys(labels):
        names[label.lower()] += 1
        name = label if names[label.lower()] == 1 else f"{label} #{names[label.lower()]}"
        total = F.coalesce(F.sum(F.when(F.col("label") == label, F.col("kwh"))), F.lit(0))
        columns.append(round_to(total, 3, "decimal(20,3)").alias(name))
    rows = series.groupBy("bucket_start")
    return rows.agg(*columns) if columns else rows.agg(F.count("*")).select("bucket_start")


def top_labels(series: DataFrame, most: int) -> list[str]:
    """The ``most`` labels with the highest energy, highest first, equal ones by label."""
    totals = series.groupBy("label").agg(F.sum("kwh").alias("kwh"))
    return [r["label"] for r in totals.orderBy(F.col("kwh").desc(), "label").limit(most).collect()]


def address_meters(meters: DataFrame, pick: str = "highest") -> DataFrame:
    """One meter per address (gateway_id, unit_id): the highest or lowest id."""
    m = meters.filter(F.col("gateway_id").isNotNull() & F.col("unit_id").isNotNull())
    agg = F.max_by if pick == "highest" else F.min_by
    return m.groupBy("gateway_id", "unit_id").agg(
        agg(F.struct("id", "slot_code", "multiplier"), F.col("id")).alias("m")
    ).select("gateway_id", "unit_id", F.col("m.id").alias("address_meter_id"), F.col("m.slot_code").alias("slot_code"),
             F.col("m.multiplier").alias("multiplier"))


def slot_label(slot: Column, gw: Column, unit: Column) -> Column:
    gu = F.concat(F.lit("G"), gw.cast("string"), F.lit("-U"), unit.cast("string"))
    return F.when(slot.isNotNull() & (slot != ""), slot).otherwise(gu)


def hourly_energy(readings: DataFrame, meters: DataFrame, start, end) -> DataFrame:
    """Dashboard energy per slot and UTC hour.  Per address-hour, minutes 0 and 1 dropped:
    the counter at the end of the earliest minute to the counter at the end of the latest.

    Two map-side-combined aggregations (address-minute, then address-hour) shrink the
    readings before the join to the address's meter."""
    r = readings.filter(in_range(F.col("ts_utc"), start, end, False) & F.col("unit_id").isNotNull()
                        & F.col("gateway_id").isNotNull())
    r = r.withColumn("kwh", dec("kwh_import", KWH)).filter(F.col("kwh").isNotNull())
    r = r.filter(~F.minute("ts_utc").isin(0, 1))
    per_min = r.groupBy("gateway_id", "unit_id", floor_minutes(F.col("ts_utc"), 1).alias("minute")).agg(
        F.max_by("kwh", F.struct("ts_utc", "ingest_seq")).alias("c"))
    per_hour = per_min.groupBy("gateway_id", "unit_id", floor_hour(F.col("minute")).alias("hour_start")).agg(
        F.min_by("c", "minute").alias("first"), F.max_by("c", "minute").alias("last"))
    j = per_hour.join(address_meters(meters, "highest"), ["gateway_id", "unit_id"])
    j = j.filter(F.col("last") >= F.col("first"))
    e = (F.col("last") - F.col("first")) * multiplier("multiplier")
    out = j.groupBy("hour_start", slot_label(F.col("slot_code"), F.col("gateway_id"), F.col("unit_id")).alias("slot")).agg(
        F.sum(e).alias("kwh"))
    return out.select("hour_start", "slot", F.col("kwh").cast("decimal(24,4)").alias("kwh"))


def rank_slots(hourly: DataFrame) -> DataFrame:
    """Slots by total energy, largest first; ties by slot (binary order)."""
    t = hourly.groupBy("slot").agg(F.sum("kwh").alias("total"))
    w = Window.orderBy(F.col("total").desc(), F.col("slot").asc())
    return t.select("slot", round_to(F.col("total"), 3, "decimal(20,3)").alias("total_kwh"),
                    F.row_number().over(w).cast("int").alias("rank"))


def hour_spine(spark, start: str, end: str) -> DataFrame:
    """Every whole UTC hour from ``start`` up to but excluding ``end``."""
    n = _hours_between(start, end)
    return spark.range(n).select(
        (ts_literal(start) + F.make_dt_interval(F.lit(0), F.col("id").cast("int"), F.lit(0), F.lit(0))).alias("hour_start"))


def hourly_matrix(hourly: DataFrame, ranks: DataFrame, start: str, end: str) -> DataFrame:
    """Every hour of the range x every ranked slot, zero-filled, with the slot's rank."""
    spark = hourly.sparkSession
    grid = hour_spine(spark, start, end).crossJoin(F.broadcast(ranks.select("slot", "rank")))
    j = grid.join(hourly, ["hour_start", "slot"], "left")
    return j.select("hour_start", "slot", "rank", round_to(F.coalesce("kwh", F.lit(0)), 3, "decimal(20,3)").alias("kwh"))


def _load_readings(readings: DataFrame, meters: DataFrame, start, end) -> DataFrame:
    addrs = meters.filter(F.col("gateway_id").isNotNull() & F.col("unit_id").isNotNull()).select("gateway_id", "unit_id").distinct()
    r = readings.filter(in_range(F.col("ts_utc"), start, end, False) & F.col("unit_id").isNotNull())
    r = r.withColumn("kw", dec("power_kw", KW)).filter(F.col("kw").isNotNull())
    r = r.join(addrs, ["gateway_id", "unit_id"], "left_semi")
    return r.withColumn("bucket_start", floor_minutes(F.col("ts_utc"), 15))


def site_load(readings: DataFrame, meters: DataFrame, start, end) -> DataFrame:
    """Per 15-minute bucket: summed power of mapped meters (every sample) and the number of
    distinct addresses drawing over 0.5 kW."""
    r = _load_readings(readings, meters, start, end)
    active = F.when(F.col("kw") > F.lit(ACTIVE_KW), F.struct("gateway_id", "unit_id"))
    out = r.groupBy("bucket_start").agg(F.sum("kw").alias("load_kw"), F.count_distinct(active).alias("active_meters"))
    return out.select("bucket_start", F.col("load_kw").cast("decimal(20,3)").alias("load_kw"),
                      F.col("active_meters").cast("bigint").alias("active_meters"))


def approx_active_meters(readings: DataFrame, meters: DataFrame, start, end, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the active-meter count per bucket (constant memory per
    bucket however large the fleet)."""
    r = _load_readings(readings, meters, start, end)
    key = F.when(F.col("kw") > F.lit(ACTIVE_KW), F.concat_ws(":", F.col("gateway_id").cast("string"), F.col("unit_id").cast("string")))
    out = r.groupBy("bucket_start").agg(F.approx_count_distinct(key, rsd).alias("approx_active"))
    return out.select("bucket_start", F.col("approx_active").cast("bigint"))


def gateway_text(gateways: DataFrame) -> DataFrame:
    return gateways.select(F.col("id").alias("gateway_id"), F.concat_ws(":", "host", F.col("port").cast("string")).alias("gateway"))


def unmapped_meters(readings: DataFrame, meters: DataFrame, gateways: DataFrame, start, end, min_kwh: float = 2.0) -> DataFrame:
    """Addresses without a meter that report a counter above ``min_kwh``, with reading counts."""
    addrs = meters.select("gateway_id", "unit_id").filter(F.col("gateway_id").isNotNull() & F.col("unit_id").isNotNull())
    r = readings.filter(in_range(F.col("ts_utc"), start, end, False) & F.col("gateway_id").isNotNull()
                        & F.col("unit_id").isNotNull() & (F.col("kwh_import") > min_kwh) & ~F.isnan("kwh_import"))
    c = r.groupBy("gateway_id", "unit_id").agg(F.count("*").alias("readings"))
    c = c.join(addrs, ["gateway_id", "unit_id"], "left_anti")
    c = c.join(gateway_text(gateways), "gateway_id", "left")
    g = F.coalesce(F.col("gateway"), F.concat(F.lit("gateway_id="), F.col("gateway_id").cast("string")))
    return c.select("gateway_id", "unit_id", g.alias("gateway"), F.col("readings").cast("bigint"))


def dashboard_kpis(hourly: DataFrame, load: DataFrame, unmapped: DataFrame, meters: DataFrame, gateways: DataFrame) -> DataFrame:
    """One-row headline.  Each input reduces to one partial row; the partial rows are unioned
    and reduced again, so no join is needed."""
    cols = ["total_kwh", "max_kw", "max_active_meters", "gateways", "meters", "unmapped_meters"]

    def part(df: DataFrame, **aggs: Column) -> DataFrame:
        exprs = [aggs[c].alias(c) if c in aggs else F.lit(None).alias(c) for c in cols]
        return df.agg(*exprs)

    parts = [
        part(hourly, total_kwh=F.sum("kwh").cast("decimal(38,4)")),
        part(load, max_kw=F.max("load_kw").cast("decimal(38,4)"), max_active_meters=F.max("active_meters").cast("bigint")),
        part(gateways, gateways=F.count("*").cast("bigint")),
        part(meters.filter(F.col("gateway_id").isNotNull() & F.col("unit_id").isNotNull()),
             meters=F.count_distinct(F.struct("gateway_id", "unit_id")).cast("bigint")),
        part(unmapped, unmapped_meters=F.count("*").cast("bigint")),
    ]
    typed = [p.select(F.col("total_kwh").cast("decimal(38,4)"), F.col("max_kw").cast("decimal(38,4)"),
                      *[F.col(c).cast("bigint") for c in cols[2:]]) for p in parts]
    u = typed[0]
    for p in typed[1:]:
        u = u.unionByName(p)
    return u.agg(
        round_to(F.coalesce(F.sum("total_kwh"), F.lit(0)), 3, "decimal(20,3)").alias("total_kwh"),
        round_to(F.coalesce(F.max("max_kw"), F.lit(0)), 3, "decimal(20,3)").alias("max_kw"),
        *[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in cols[2:]],
    )


def latest_readings(readings: DataFrame, meters: DataFrame, limit: int = 200) -> DataFrame:
    """The newest ``limit`` readings of the fleet with the meters now at their address.

    A distributed top-k picks the newest readings first; only those meet the meter table."""
    top = readings.orderBy(F.col("ts_utc").desc(), F.col("ingest_seq").desc()).limit(limit)
    m = meters.select(F.col("id").alias("address_meter_id"), F.col("gateway_id").alias("_gw"), F.col("unit_id").alias("_unit"),
                      shown_serial().alias("device_shown"), "slot_code", "owner_name", "parking_slot", "is_active")
    j = top.join(m, (top["gateway_id"] == m["_gw"]) & (top["unit_id"] == m["_unit"]), "left")
    j = j.orderBy(F.col("ts_utc").desc(), F.col("ingest_seq").desc(), F.col("address_meter_id").asc()).limit(limit)
    return j.select("ingest_seq", "address_meter_id", "ts_utc", "gateway_id", "unit_id", "meter_id", "device_shown",
                    "slot_code", "owner_name", "parking_slot", "is_active", "power_kw", "kwh_import")
