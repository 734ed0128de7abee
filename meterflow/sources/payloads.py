"""Posted collector bodies (JSON text) flattened into raw reading rows, run headers and a
quarantine of bodies that are not JSON objects.

Leaf values are read with a string schema, so numbers and booleans keep their JSON text
(``230.757``, ``true``) and the ingest profiles decide how to type them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN = "/api/ingest/run"
BULK = "/api/ingest/bulk_day"
MEASURES = ["volt_v", "current_a", "power_kw", "freq_hz", "pf", "kwh_import"]
SERIAL_KEYS = ["deviceID", "device_uid", "meter_uid", "uid"]

_ITEM = T.ArrayType(T.MapType(T.StringType(), T.StringType()))
BODY_SCHEMA = T.StructType([
    T.StructField("run_start_utc", T.StringType()),
    T.StructField("run_end_utc", T.StringType()),
    T.StructField("exit_code", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("csv_file", T.StringType()),
    T.StructField("log_file", T.StringType()),
    T.StructField("readings", _ITEM),
    T.StructField("gateway_failures", T.StringType()),
    T.StructField("log_text", T.StringType()),
    T.StructField("date_local", T.StringType()),
    T.StructField("rows", _ITEM),
])


def parse_bodies(payloads: DataFrame) -> DataFrame:
    """Add ``valid`` (a JSON object), ``reason`` and the parsed body ``b``."""
    body = F.col("body")
    parsed = F.try_parse_json(body)
    is_obj = F.ltrim(body).startswith("{") & F.rtrim(body).endswith("}")
    valid = parsed.isNotNull() & is_obj
    reason = F.when(parsed.isNull(), F.lit("invalid_json")).when(~is_obj, F.lit("not_object"))
    return payloads.select("*", valid.alias("valid"), reason.alias("reason"),
                           F.from_json(body, BODY_SCHEMA).alias("b"))


def quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("valid")).select("payload_id", "endpoint", "received_utc", "reason")


def run_headers(parsed: DataFrame) -> DataFrame:
    """One header row per valid run body."""
    r = parsed.filter(F.col("valid") & (F.col("endpoint") == RUN))
    b = F.col("b")
    return r.select(
        "payload_id", b["run_start_utc"].alias("run_start_utc"), b["run_end_utc"].alias("run_end_utc"),
        b["exit_code"].try_cast("int").alias("exit_code"), b["source"].alias("source"), b["csv_file"].alias("csv_file"),
        b["log_file"].alias("log_file"), F.coalesce(F.size(b["readings"]), F.lit(0)).cast("bigint").alias("readings_count"),
        b["gateway_failures"].alias("gateway_failures"), b["log_text"].alias("log_text"),
    )


def bulk_headers(parsed: DataFrame) -> DataFrame:
    r = parsed.filter(F.col("valid") & (F.col("endpoint") == BULK))
    b = F.col("b")
    return r.select("payload_id", b["date_local"].alias("date_local"), b["source"].alias("source"),
                    b["csv_file"].alias("csv_file"), F.coalesce(F.size(b["rows"]), F.lit(0)).cast("bigint").alias("rows_seen"))


def _first_non_empty(m, keys):
    out = None
    for k in keys:
        v = m[k]
        v = F.when(v != "", v)
        out = v if out is None else F.coalesce(out, v)
    return out


def scan_run_payloads(payloads: DataFrame) -> DataFrame:
    """One raw row per array element of every valid body (readings[] of run bodies, rows[]
    of bulk bodies), with its 0-based item_index.  Only runs may name the power ``pow_kw``."""
    p = parse_bodies(payloads).filter(F.col("valid") & F.col("endpoint").isin(RUN, BULK))
    items = F.when(F.col("endpoint") == RUN, F.col("b.readings")).otherwise(F.col("b.rows"))
    e = p.select("payload_id", "endpoint", F.posexplode(items).alias("item_index", "m"))
    m = F.col("m")
    return e.select(
        "payload_id", "endpoint", F.col("item_index").cast("int"),
        m["timestamp_utc"].alias("timestamp_utc"), m["gateway"].alias("gateway"),
        F.coalesce(m["unit"], m["unit_id"]).alias("unit"),
        _first_non_empty(m, SERIAL_KEYS).alias("serial"), m["ok"].alias("ok"),
        *[(F.coalesce(m[c], F.when(F.col("endpoint") == RUN, m["pow_kw"])) if c == "power_kw" else m[c]).alias(c) for c in MEASURES],
        m["error"].alias("error"),
    )


def run_items_typed_ok(payloads: DataFrame) -> DataFrame:
    """Run-body readings with the JSON type of their ``ok`` value, for rules that only accept
    a real JSON boolean."""
    p = parse_bodies(payloads).filter(F.col("valid") & (F.col("endpoint") == RUN))
    v = F.try_parse_json(F.col("body"))
    arr = F.try_variant_get(v, "$.readings", "array<variant>")
    e = p.select("payload_id", F.posexplode(arr).alias("item_index", "e"))
    e = e.select(
        "payload_id", F.col("item_index").cast("int"),
        F.try_variant_get("e", "$.ok", "string").alias("ok"),
        F.schema_of_variant(F.try_variant_get("e", "$.ok", "variant")).alias("ok_type"),
        F.try_variant_get("e", "$.gateway", "string").alias("gateway"),
        F.schema_of_variant(F.try_variant_get("e", "$.gateway", "variant")).alias("gateway_type"),
        F.try_variant_get("e", "$.unit", "string").alias("unit"),
        F.try_variant_get("e", "$.error", "string").alias("error"),
    )
    return e
