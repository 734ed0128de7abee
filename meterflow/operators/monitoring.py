"""Collection monitoring: run ledger views, gateway health, logs and store hygiene."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parsing import base_name
from ..functions.timefn import utc_day
from ..sources.payloads import RUN, parse_bodies, run_items_typed_ok, scan_run_payloads
from .consumption import gateway_text

PLACEHOLDER_ERROR = "collector_timeout_or_error"
FAILURE = T.StructType([T.StructField("gateway", T.StringType()), T.StructField("unit", T.IntegerType()),
                        T.StructField("error", T.StringType())])
FAILURES = T.ArrayType(FAILURE)
MEASURES = ["volt_v", "current_a", "power_kw", "freq_hz", "pf", "kwh_import"]
LINE_BREAK = "\r\n|[\n\r\u000b\u000c\u001c\u001d\u001e\u0085\u2028\u2029]"  # Python str.splitlines breaks


RAW_FAILURES = T.ArrayType(T.StructType([T.StructField(c, T.StringType()) for c in ["gateway", "unit", "error"]]))


def parse_failures(text_col: str = "gateway_failures_json"):
    """JSON failure list text -> array of (gateway, unit, error) in order; NULL or bad JSON
    -> [].  Leaves are read as text first, so a unit written as a string still parses."""
    raw = F.from_json(F.col(text_col), RAW_FAILURES)
    typed = F.transform(raw, lambda f: F.struct(f["gateway"].alias("gateway"), f["unit"].try_cast("int").alias("unit"),
                                                f["error"].alias("error")))
    return F.coalesce(typed, F.array().cast(FAILURES))


def newest_first(runs: DataFrame):
    return [F.col("run_start_utc").desc_nulls_last(), F.col("id").desc()]


def run_failures(payloads: DataFrame) -> DataFrame:
    """Per valid run body, the failed readings (JSON false ok, a gateway, unit present and
    not 0) as a sorted (gateway, unit, error) list."""
    items = run_items_typed_ok(payloads)
    counted = (
        (F.col("ok_type") == "BOOLEAN") & (F.col("ok") == "false")
        & (F.col("gateway_type") == "STRING") & (F.col("gateway") != "")
        & F.col("unit").isNotNull() & (F.coalesce(F.col("unit").try_cast("double"), F.lit(1.0)) != 0)
    )
    f = items.filter(counted).select(
        "payload_id", F.struct("gateway", F.col("unit").try_cast("int").alias("unit"), "error").alias("f"))
    agg = f.groupBy("payload_id").agg(F.sort_array(F.collect_list("f")).alias("failures"))
    bodies = parse_bodies(payloads).filter(F.col("valid") & (F.col("endpoint") == RUN)).select("payload_id")
    out = bodies.join(agg, "payload_id", "left")
    fl = F.coalesce(F.col("failures"), F.array().cast(FAILURES))
    return out.select("payload_id", fl.alias("failures"), F.size(fl).cast("int").alias("failure_count"))


def outage_placeholders(payloads: DataFrame) -> DataFrame:
    """Placeholder failed unit-1 rows, one per gateway of the source, for failed runs that
    produced no real readings; ``present`` marks those the body already carries."""
    parsed = parse_bodies(payloads).filter(F.col("valid") & (F.col("endpoint") == RUN))
    heads = parsed.select("payload_id", F.col("b.source").alias("source"), F.col("b.run_start_utc").alias("run_start_utc"),
                          F.col("b.exit_code").try_cast("int").alias("exit_code"))
    items = scan_run_payloads(payloads).filter(F.col("endpoint") == RUN)
    real = items.filter(F.coalesce(F.col("error"), F.lit("")) != PLACEHOLDER_ERROR).select("payload_id").distinct()
    cand = heads.filter(F.col("exit_code").isNotNull() & (F.col("exit_code") != 0)).join(real, "payload_id", "left_anti")
    src_gw = items.filter(F.col("gateway").isNotNull() & (F.col("gateway") != "")).join(
        heads.select("payload_id", "source"), "payload_id").select("source", "gateway").distinct()
    out = cand.join(src_gw, cand["source"].eqNullSafe(src_gw["source"])).drop(src_gw["source"])
    present = items.filter((F.col("error") == PLACEHOLDER_ERROR) & (F.col("unit") == "1")).select(
        "payload_id", "gateway").distinct().withColumn("present", F.lit(True))
    out = out.join(present, ["payload_id", "gateway"], "left")
    return out.select("payload_id", "gateway", F.col("run_start_utc").alias("timestamp_utc"), F.lit(1).alias("unit"),
                      F.lit(False).alias("ok"), F.lit(PLACEHOLDER_ERROR).alias("error"),
                      F.coalesce("present", F.lit(False)).alias("present"))


def gateway_status(runs: DataFrame, gateways: DataFrame) -> DataFrame:
    """Every gateway judged by the latest ledger run (greatest run_start_utc, then id)."""
    latest = runs.agg(F.max_by(F.struct("run_start_utc", "exit_code", "gateway_failures_json"),
                               F.struct("run_start_utc", "id")).alias("r"))
    latest = latest.select(
        F.col("r.run_start_utc").alias("last_run_start_utc"),
        F.coalesce(F.col("r.exit_code"), F.lit(0)).alias("exit_code"),
        F.transform(F.coalesce(F.from_json(F.col("r.gateway_failures_json"), RAW_FAILURES), F.array().cast(RAW_FAILURES)),
                    lambda f: f["gateway"]).alias("failed"),
    )
    g = gateways.select(F.col("id").alias("gateway_id"), "label",
                        F.concat_ws(":", "host", F.col("port").cast("string")).alias("gateway"))
    j = g.crossJoin(F.broadcast(latest))
    ok = F.coalesce(F.col("exit_code"), F.lit(0)) == 0
    ok = ok & ~F.coalesce(F.array_contains(F.col("failed"), F.col("gateway")), F.lit(False))
    return j.select("gateway_id", "label", "gateway", ok.alias("ok"), "last_run_start_utc")


def recent_runs(runs: DataFrame, limit: int = 200) -> DataFrame:
    top = runs.orderBy(*newest_first(runs)).limit(limit)
    return top.select("id", "run_start_utc", "run_end_utc", "exit_code", "source", "csv_file", "log_file",
                      parse_failures().alias("gateway_failures"), "readings_count", "inserted_count", "duplicate_count")


def fleet_summary(gateways: DataFrame, meters: DataFrame, readings: DataFrame) -> DataFrame:
    m = meters.groupBy("gateway_id").agg(F.count("*").alias("meters"))
    r = readings.groupBy("gateway_id").agg(F.count("*").alias("readings"), F.count_if(F.col("ok")).alias("ok_readings"))
    g = gateways.select(F.col("id").alias("gateway_id"), "label", "host", "port")
    j = g.join(m, "gateway_id", "left").join(r, "gateway_id", "left")
    return j.select("gateway_id", "label", "host", "port", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                                             for c in ["meters", "readings", "ok_readings"]])


def last_poll(runs: DataFrame) -> DataFrame:
    r = runs.filter(F.col("source").isNotNull())
    agg = r.groupBy("source").agg(F.max_by(F.struct("run_start_utc", "inserted_count"), F.struct("run_start_utc", "id")).alias("r"))
    return agg.select("source", F.col("r.run_start_utc").alias("last_poll_utc"), F.col("r.inserted_count").cast("bigint").alias("inserted"))


def _log_files(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("file_name").endswith(".log")).select("file_name").distinct().withColumn("name", base_name("file_name"))


def log_catalog(lines: DataFrame, runs: DataFrame, db_runs: int = 400, keep: int = 200) -> DataFrame:
    """Landed log files by name, then names known only from the newest ledger runs; the
    last ``keep`` entries with their place in the full list."""
    files = _log_files(lines)
    files = files.select("name", F.row_number().over(Window.orderBy("file_name")).alias("pos"), F.lit("file").alias("source"))
    top = runs.filter(F.col("log_file").isNotNull() & (F.trim("log_file") != "")).orderBy(*newest_first(runs)).limit(db_runs)
    top = top.select(base_name("log_file").alias("name"), F.row_number().over(Window.orderBy(*newest_first(runs))).alias("rn"))
    top = top.filter(F.col("name") != "").join(files.select("name"), "name", "left_anti")
    db = top.groupBy("name").agg(F.min("rn").alias("rn"))
    n_files = files.agg(F.count("*").alias("n"))
    db = db.crossJoin(F.broadcast(n_files)).select(
        "name", (F.col("n") + F.row_number().over(Window.orderBy("rn"))).alias("pos"), F.lit("db").alias("source"))
    allp = files.unionByName(db)
    total = F.max("pos").over(Window.partitionBy(F.lit(1)))
    out = allp.withColumn("_total", total).filter(F.col("pos") > F.col("_total") - keep)
    return out.select(F.col("pos").cast("int").alias("position"), "name", "source")


def log_tails(lines: DataFrame, runs: DataFrame, catalog: DataFrame, tail: int = 400) -> DataFrame:
    """Last ``tail`` lines of each catalogued log: from the landed file (smallest file name
    with that base name) or else from the newest ledger run's stored log text."""
    names = catalog.select("name").distinct()
    files = _log_files(lines).groupBy("name").agg(F.min("file_name").alias("file_name"))
    from_file = names.join(files, "name").join(lines, "file_name").select(
        "name", F.col("line_no").cast("bigint").alias("k"), "line", F.lit("file").alias("source"))
    have = files.select("name")
    cand = runs.filter(F.col("log_file").isNotNull() & (F.trim("log_file") != "")).withColumn("name", base_name("log_file"))
    newest = cand.groupBy("name").agg(F.max_by("log_text", F.struct("run_start_utc", "id")).alias("log_text"))
    newest = newest.join(names, "name", "left_semi").join(have, "name", "left_anti").filter(F.col("log_text").isNotNull())
    parts = F.split(F.col("log_text"), LINE_BREAK)
    ends_with_break = F.col("log_text").rlike(f"({LINE_BREAK})$")
    parts = F.when(ends_with_break, F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    parts = F.when(F.col("log_text") == "", F.array().cast("array<string>")).otherwise(parts)
    from_db = newest.select("name", F.posexplode(parts).alias("k", "line")).select(
        "name", F.col("k").cast("bigint"), "line", F.lit("db").alias("source"))
    allr = from_file.unionByName(from_db)
    w = Window.partitionBy("name").orderBy(F.col("k").desc())
    allr = allr.withColumn("_from_end", F.row_number().over(w)).filter(F.col("_from_end") <= tail)
    w2 = Window.partitionBy("name").orderBy("k")
    return allr.select("name", F.row_number().over(w2).cast("int").alias("line_index"), "line", "source")


def gateway_daily_health(readings: DataFrame, gateways: DataFrame) -> DataFrame:
    """Per gateway and UTC day: sweeps, readings, failed readings and answering units."""
    r = readings.filter(F.col("gateway_id").isNotNull()).withColumn("day", utc_day("ts_utc"))
    agg = r.groupBy("gateway_id", "day").agg(
        F.count_distinct("ts_utc").alias("sweeps"), F.count("*").alias("readings"),
        F.count_if(F.col("ok") == F.lit(False)).alias("failed"),
        F.count_distinct(F.when(F.col("ok") == F.lit(True), F.col("unit_id"))).alias("answering_units"),
    )
    j = agg.join(gateway_text(gateways), "gateway_id", "left")
    return j.select("gateway_id", "day", "gateway", *[F.col(c).cast("bigint") for c in ["sweeps", "readings", "failed", "answering_units"]])


def late_arrivals(readings: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Per UTC day: readings, late readings (a reading taken an hour or more later arrived
    before them) and the largest lag.

    The prefix maximum of ts_utc in arrival order is computed in blocks of ``block``
    sequence numbers: a window per block, plus the maxima of all earlier blocks from a
    small per-block table, so no task sees the whole table."""
    r = readings.select("ingest_seq", "ts_utc").withColumn("_blk", F.floor(F.col("ingest_seq") / block))
    bm = r.groupBy("_blk").agg(F.max("ts_utc").alias("_bmax"))
    bm = bm.withColumn("_before", F.max("_bmax").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)))
    w = Window.partitionBy("_blk").orderBy("ingest_seq").rowsBetween(Window.unboundedPreceding, -1)
    r = r.withColumn("_in", F.max("ts_utc").over(w)).join(bm.select("_blk", "_before"), "_blk", "left")
    prev_max = F.greatest(F.col("_in"), F.col("_before"))
    r = r.withColumn("_prev_max", prev_max)
    late = F.col("_prev_max") >= F.col("ts_utc") + F.expr("INTERVAL 1 HOUR")
    r = r.withColumn("_late", F.coalesce(late, F.lit(False)))
    lag = F.when(F.col("_late"), F.timestamp_diff("SECOND", F.col("ts_utc"), F.col("_prev_max")))
    out = r.groupBy(utc_day("ts_utc").alias("day")).agg(
        F.count("*").alias("readings"), F.count_if("_late").alias("late"), F.max(lag).alias("max_lag_seconds"))
    return out.select("day", F.col("readings").cast("bigint"), F.col("late").cast("bigint"), F.col("max_lag_seconds").cast("bigint"))


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Reading keys held more than once; ``conflicting`` when copies differ in ok or any
    measure (NULL equals NULL, NaN equals NaN), computed with constant memory per key."""
    r = readings.filter(F.col("gateway_id").isNotNull() & F.col("unit_id").isNotNull())
    cols = ["ok", *MEASURES]
    aggs = [F.count("*").alias("copies"), F.min_by(F.struct("ingest_seq", "ok"), "ingest_seq").alias("first")]
    for c in cols:
        x = F.col(c).cast("double") if c == "ok" else F.col(c)
        aggs += [F.min(x).alias(f"_mn_{c}"), F.max(x).alias(f"_mx_{c}"), F.count(x).alias(f"_n_{c}")]
    g = r.groupBy("ts_utc", "gateway_id", "unit_id").agg(*aggs).filter(F.col("copies") >= 2)
    conflict = F.lit(False)
    for c in cols:
        conflict = conflict | (F.col(f"_mn_{c}") != F.col(f"_mx_{c}")) | ((F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("copies")))
    return g.select("ts_utc", "gateway_id", "unit_id", F.col("copies").cast("bigint"), F.col("first.ingest_seq").alias("first_seq"),
                    F.col("first.ok").alias("first_ok"), F.coalesce(conflict, F.lit(False)).alias("conflicting"))
