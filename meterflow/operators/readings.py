"""Typing, validation and meter resolution of incoming readings, per ingest profile.

Profiles differ on purpose and are kept apart:

* ``csv``      day files: trimmed fields; ok is false only for false/0/no
* ``bulk``     nightly whole-day bodies: ok is false only for false/0/no
* ``run``      collector run bodies: ok is true only for 1/true/yes/ok; meter by serial
* ``backfill`` exports: ok always true; gateway must already exist; port defaults to 502
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import (BULK_FALSE, RUN_TRUE, blank_to_null, lenient_double, lenient_int, ok_false_only_for,
                                 ok_true_only_for, split_host_port, trim_ws)
from ..functions.timefn import parse_iso_ts
from ..sources.landed import LAYOUT_13 as LAYOUT_FIELDS
from ..sources.payloads import MEASURES


def normalize_readings(raw: DataFrame, with_reason: bool = False) -> DataFrame:
    """Typed day-file rows under the csv profile (one output row per input row); with
    ``with_reason`` also the first reject reason (NULL when accepted).

    Fields are trimmed in a first projection and parsed in a second, so each trimmed value
    is computed once per row."""
    keys = ["timestamp_utc", "gateway", "unit"]
    text = [*keys, "device_uid", "serial", *MEASURES, "ok", "error"]
    extra = [c for c in raw.columns if c not in LAYOUT_FIELDS and c not in ("file_name", "line_no")]
    t = raw.select("file_name", "line_no", *extra, *[trim_ws(F.col(c)).alias(f"_t_{c}") for c in text])
    c = {k: F.col(f"_t_{k}") for k in text}
    host, port = split_host_port(c["gateway"])
    out = t.select(
        "file_name", "line_no", parse_iso_ts(c["timestamp_utc"]).alias("ts_utc"), host.alias("host"), port.alias("port"),
        lenient_int(c["unit"]).alias("unit"),
        F.coalesce(blank_to_null(c["device_uid"]), blank_to_null(c["serial"])).alias("serial"),
        *[lenient_double(c[m]).alias(m) for m in MEASURES],
        ok_false_only_for(c["ok"], BULK_FALSE).alias("ok"), blank_to_null(c["error"]).alias("error"),
        *extra, *[c[k] for k in keys],
    )
    if with_reason:
        out = out.withColumn("reject_reason", csv_reason(out))
    return out.drop(*[f"_t_{k}" for k in keys])


def csv_reason(df: DataFrame, prefix: str = "_t_"):
    empty = F.lit(False)
    for c in ["timestamp_utc", "gateway", "unit"]:
        x = F.col(f"{prefix}{c}")
        empty = empty | x.isNull() | (x == "")
    return (
        F.when(empty, F.lit("missing_field"))
        .when(F.col("unit").isNull() | (F.col("unit") <= 0), F.lit("bad_unit"))
        .when(F.col("host").isNull() | F.col("port").isNull(), F.lit("bad_gateway"))
        .when(F.col("ts_utc").isNull(), F.lit("bad_timestamp"))
    )


def validate_readings(raw: DataFrame) -> DataFrame:
    """Typed day-file rows plus ``reject_reason`` (missing_field, bad_unit, bad_gateway,
    bad_timestamp, or NULL when accepted)."""
    return normalize_readings(raw, with_reason=True)


def normalize_run_items(items: DataFrame) -> DataFrame:
    """Typed run-body readings: trimmed serial, host/port, integer unit, lenient measures,
    ok true only for 1/true/yes/ok, and the skip rule of the run profile."""
    host, port = split_host_port(F.col("gateway"))
    ts = parse_iso_ts(trim_ws(F.col("timestamp_utc")))
    serial = trim_ws(F.col("serial"))
    unit = lenient_int(trim_ws(F.col("unit")))
    out = items.select(
        "payload_id", "item_index", ts.alias("ts_utc"), host.alias("host"), port.alias("port"), unit.alias("unit"),
        serial.alias("serial"), *[lenient_double(trim_ws(F.col(c))).alias(c) for c in MEASURES],
        ok_true_only_for(trim_ws(F.col("ok")), RUN_TRUE).alias("ok"), blank_to_null(F.col("error")).alias("error"),
        F.col("timestamp_utc").alias("_ts_text"), F.col("gateway").alias("_gw_text"),
    )
    missing = F.col("_ts_text").isNull() | (F.col("_ts_text") == "") | F.col("_gw_text").isNull() | (F.col("_gw_text") == "")
    reason = (
        F.when(missing, F.lit("missing_field"))
        .when(F.col("host").isNull(), F.lit("bad_gateway"))
        .when(F.col("ts_utc").isNull(), F.lit("bad_timestamp"))
        .when(F.col("serial").isNull() & (F.col("unit").isNull() | (F.col("unit") <= 0)), F.lit("bad_unit"))
    )
    return out.withColumn("reject_reason", reason).drop("_ts_text", "_gw_text")


def normalize_bulk_items(items: DataFrame) -> DataFrame:
    """Typed rows of whole-day bodies under the bulk profile."""
    host, port = split_host_port(F.col("gateway"))
    ts = parse_iso_ts(trim_ws(F.col("timestamp_utc")))
    unit = lenient_int(trim_ws(F.col("unit")))
    out = items.select(
        "payload_id", "item_index", ts.alias("ts_utc"), host.alias("host"), port.alias("port"), unit.alias("unit"),
        blank_to_null(trim_ws(F.col("serial"))).alias("serial"), *[lenient_double(trim_ws(F.col(c))).alias(c) for c in MEASURES],
        ok_false_only_for(trim_ws(F.col("ok")), BULK_FALSE).alias("ok"), blank_to_null(F.col("error")).alias("error"),
        F.col("timestamp_utc").alias("_ts_text"), F.col("gateway").alias("_gw_text"), F.col("unit").alias("_unit_text"),
    )
    missing = F.col("_ts_text").isNull() | (F.col("_ts_text") == "") | F.col("_gw_text").isNull() | (F.col("_gw_text") == "")
    reason = (
        F.when(missing, F.lit("missing_field"))
        .when(F.col("unit").isNull() | (F.col("unit") <= 0), F.lit("bad_unit"))
        .when(F.col("host").isNull(), F.lit("bad_gateway"))
        .when(F.col("ts_utc").isNull(), F.lit("bad_timestamp"))
    )
    return out.withColumn("reject_reason", reason).drop("_ts_text", "_gw_text", "_unit_text")


def normalize_backfill(raw: DataFrame) -> DataFrame:
    """Typed backfill rows: port blank -> 502, ok true, error NULL; reject reason when the
    timestamp is not ISO, the host is empty or the unit is not a non-zero integer."""
    t = {c: trim_ws(F.col(c)) for c in ["ts_utc", "gateway_host", "gateway_port", "unit_id", *MEASURES]}
    host = blank_to_null(t["gateway_host"])
    port = F.when(blank_to_null(t["gateway_port"]).isNull(), F.lit(502)).otherwise(lenient_int(t["gateway_port"]))
    unit = lenient_int(t["unit_id"])
    out = raw.select(
        "file_name", "file_order", "line_no", parse_iso_ts(t["ts_utc"]).alias("ts_utc"), host.alias("host"),
        port.alias("port"), unit.alias("unit"), *[lenient_double(t[c]).alias(c) for c in MEASURES],
        F.lit(True).alias("ok"), F.lit(None).cast("string").alias("error"),
    )
    reason = (
        F.when(F.col("ts_utc").isNull(), F.lit("bad_timestamp"))
        .when(F.col("host").isNull(), F.lit("missing_field"))
        .when(F.col("unit").isNull() | (F.col("unit") == 0), F.lit("bad_unit"))
        .when(F.col("port").isNull(), F.lit("bad_gateway"))
    )
    return out.withColumn("reject_reason", reason)


def lowest_meter_by_address(meters: DataFrame) -> DataFrame:
    return meters.filter(F.col("gateway_id").isNotNull() & F.col("unit_id").isNotNull()).groupBy(
        "gateway_id", "unit_id").agg(F.min("id").alias("address_meter_id"))


def resolve_meter_by_address(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Each reading with the lowest meter id now at its address, next to the stamped one."""
    m = lowest_meter_by_address(meters)
    j = readings.join(m, ["gateway_id", "unit_id"], "left")
    moved = F.coalesce(F.col("address_meter_id") != F.col("meter_id"), F.lit(False))
    return j.select("ingest_seq", "address_meter_id", F.col("meter_id").alias("stamped_meter_id"), moved.alias("moved"))


def serial_index(meters: DataFrame) -> DataFrame:
    """Both serial columns unpivoted, so matching either becomes one equi-join."""
    a = meters.select(F.col("device_id").alias("serial"), "id")
    b = meters.select(F.col("device_uid").alias("serial"), "id")
    return a.unionByName(b).filter(F.col("serial").isNotNull()).groupBy("serial").agg(F.min("id").alias("serial_meter_id"))


def gateway_ids(gateways: DataFrame) -> DataFrame:
    return gateways.select(F.col("id").alias("gateway_id"), "host", "port")


def resolve_meter_by_serial(typed: DataFrame, meters: DataFrame, gateways: DataFrame) -> DataFrame:
    """Meter of each run reading: by trimmed serial when one was sent (unknown -> NULL),
    else by the lowest meter id at the address when the unit is an integer above 0."""
    j = typed.join(serial_index(meters), "serial", "left")
    j = j.join(gateway_ids(gateways), ["host", "port"], "left")
    j = j.join(lowest_meter_by_address(meters).withColumnRenamed("unit_id", "unit"), ["gateway_id", "unit"], "left")
    by_address = F.when(F.col("unit") > 0, F.col("address_meter_id"))
    meter = F.when(F.col("serial").isNotNull(), F.col("serial_meter_id")).otherwise(by_address)
    via = F.when(F.col("serial").isNotNull(), F.lit("serial")).otherwise(F.lit("address"))
    return j.withColumn("resolved_meter_id", meter).withColumn("via", via)


def register_gateways(seen: DataFrame, gateways: DataFrame) -> DataFrame:
    """Existing gateways (is_new false) plus unseen (host, port) pairs labelled host:port
    with new ids above every existing id (is_new true)."""
    pairs = seen.filter(F.col("host").isNotNull() & F.col("port").isNotNull()).select("host", "port").distinct()
    new = pairs.join(gateways.select("host", "port"), ["host", "port"], "left_anti")
    top = gateways.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max"))
    w = Window.orderBy("host", "port")
    new = new.crossJoin(F.broadcast(top)).select(
        (F.col("_max") + F.row_number().over(w)).cast("bigint").alias("id"),
        F.concat_ws(":", "host", F.col("port").cast("string")).alias("label"), "host", F.col("port").cast("int"),
        F.lit(True).alias("is_new"))
    old = gateways.select("id", "label", "host", "port", F.lit(False).alias("is_new"))
    return old.unionByName(new)
