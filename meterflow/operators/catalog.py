"""Fleet register upkeep: catalogue views, topology seeding, mapping imports, meter edits
and price tables.  All of these are dimension-sized; edits are applied as change tables
(one join), never one request at a time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.decimals import PRICE, dec
from ..functions.parsing import PATCH_FALSE, PATCH_TRUE, base_name, lenient_double
from .billing import AMOUNTS, shown_serial

EDITABLE = ["slot_code", "description", "phase", "status", "multiplier", "owner_name", "parking_slot", "is_active"]
MAPPING_FIELDS = ["slot_code", "description", "phase", "status", "multiplier", "owner_name", "parking_slot", "is_active",
                  "device_uid"]


def list_meters(meters: DataFrame) -> DataFrame:
    """Meters with their shown serial and 1-based place in the billable list (is_active,
    ordered by slot code with NULL first, then id)."""
    act = meters.filter(F.col("is_active") == F.lit(True)).select(
        "id", F.row_number().over(Window.orderBy(F.col("slot_code").asc_nulls_first(), "id")).cast("int").alias("billable_rank"))
    j = meters.join(act, "id", "left")
    return j.select("id", "gateway_id", "unit_id", shown_serial().alias("serial_shown"), "slot_code", "status", "is_active",
                    "billable_rank")


def list_gateways(gateways: DataFrame, meters: DataFrame) -> DataFrame:
    m = meters.groupBy("gateway_id").agg(F.count("*").alias("meters")).withColumnRenamed("gateway_id", "id")
    j = gateways.join(m, "id", "left")
    return j.select("id", "label", "host", "port", F.coalesce("meters", F.lit(0)).cast("bigint").alias("meters"))


def last_mapping_per_address(mapping: DataFrame, gateways: DataFrame) -> DataFrame:
    """The last mapping row (file_name, line_no order) per known (host, port, unit)."""
    g = gateways.select(F.col("id").alias("gateway_id"), F.col("host").alias("gateway_host"), F.col("port").alias("gateway_port"))
    m = mapping.filter(F.col("gateway_host").isNotNull() & F.col("unit_id").isNotNull()).join(g, ["gateway_host", "gateway_port"])
    keep = [c for c in m.columns if c not in ("gateway_id", "unit_id")]
    last = m.groupBy("gateway_id", "unit_id").agg(F.max_by(F.struct(*keep), F.struct("file_name", "line_no")).alias("r"))
    return last.select("gateway_id", "unit_id", "r.*")


def seed_topology(gateways: DataFrame, mapping: DataFrame, units: int = 32) -> DataFrame:
    """The gateway x unit grid (status Desactivado) with the active mapping overlaid; mapped
    units outside the grid are added."""
    grid = gateways.select(F.col("id").alias("gateway_id"), F.explode(F.sequence(F.lit(1), F.lit(units))).alias("unit_id"))
    mp = mapping.filter(base_name("file_name") == "active_mapping.csv")
    last = last_mapping_per_address(mp, gateways).select("gateway_id", "unit_id", "slot_code", "description", "phase", "status",
                                                          F.lit(True).alias("_mapped"))
    j = grid.withColumn("_grid", F.lit(True)).join(last, ["gateway_id", "unit_id"], "full")
    mapped = F.coalesce(F.col("_mapped"), F.lit(False))
    return j.select(
        "gateway_id", "unit_id",
        *[F.when(mapped, F.col(c)).alias(c) for c in ["slot_code", "description", "phase"]],
        F.when(mapped, F.col("status")).otherwise(F.lit("Desactivado")).alias("status"),
        F.lit(True).alias("is_active"),
    )


def mapping_import(meters: DataFrame, gateways: DataFrame, mapping: DataFrame) -> DataFrame:
    """Apply 12-column fleet templates: the lowest-id meter at each mapped address takes
    every non-NULL template field; unmapped addresses get a new meter with an id above all
    others.  The result has every column of the register, and ``added``."""
    tpl = mapping.filter(F.col("_header_columns") == 12)
    last = last_mapping_per_address(tpl, gateways)
    low = meters.filter(F.col("gateway_id").isNotNull() & F.col("unit_id").isNotNull()).groupBy("gateway_id", "unit_id").agg(
        F.min("id").alias("id"))
    upd = last.join(low, ["gateway_id", "unit_id"], "left")
    hits = upd.filter(F.col("id").isNotNull()).select("id", *[F.col(c).alias(f"_t_{c}") for c in MAPPING_FIELDS])
    m = meters.join(hits, "id", "left")
    cols = []
    for c in MAPPING_FIELDS:
        t = F.col(f"_t_{c}")
        cols.append(F.coalesce(t.cast(meters.schema[c].dataType), F.col(c)).alias(c))
    old = m.select("id", "device_id", "gateway_id", "unit_id", *cols, F.lit(False).alias("added"))
    top = meters.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    new = upd.filter(F.col("id").isNull()).crossJoin(F.broadcast(top)).select(
        (F.col("_top") + 1 + F.monotonically_increasing_id()).alias("id"), F.lit(None).cast("string").alias("device_id"),
        "gateway_id", "unit_id", *[F.col(c) for c in MAPPING_FIELDS if c != "is_active"],
        F.coalesce("is_active", F.lit(True)).alias("is_active"), F.lit(True).alias("added"))
    out = old.unionByName(new)
    return out.select("id", "gateway_id", "unit_id", "device_id", "slot_code", "description", "phase", "status",
                      F.col("multiplier").cast("double"), "owner_name", "parking_slot", "is_active", "device_uid", "added")


def _patch_entries(changes: DataFrame) -> DataFrame:
    e = changes.select("change_id", "meter_id", F.posexplode("changes").alias("pos", "c"))
    return e.select("change_id", "meter_id", "pos", F.col("c.field").alias("field"), F.col("c.value").alias("value"))


def patch_meters(meters: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply meter edits in change_id order.  Returns (patched meters, change_ids of
    unknown meters); the patched table has every column of the register.  A change with a non-numeric multiplier or an unreadable is_active is
    rejected whole; a listed NULL clears the field (is_active becomes false)."""
    e = _patch_entries(changes).filter(F.col("field").isin(*EDITABLE))
    v = F.trim(F.col("value"))
    bad = ((F.col("field") == "multiplier") & F.col("value").isNotNull() & lenient_double(v).isNull()) | (
        (F.col("field") == "is_active") & F.col("value").isNotNull() & ~F.lower(v).isin(*PATCH_TRUE, *PATCH_FALSE))
    rejected = e.filter(bad).select("change_id").distinct()
    e = e.join(rejected, "change_id", "left_anti")
    order = F.struct("change_id", "pos")
    aggs = [F.max_by(F.when(F.col("field") == f, F.struct(F.col("value").alias("v"))), F.when(F.col("field") == f, order)).alias(f"_p_{f}")
            for f in EDITABLE]
    p = e.groupBy("meter_id").agg(*aggs).withColumnRenamed("meter_id", "id")
    j = meters.join(p, "id", "left")
    cols = []
    for f in EDITABLE:
        pv = F.col(f"_p_{f}")
        if f == "multiplier":
            newv = lenient_double(F.trim(pv["v"]))
        elif f == "is_active":
            newv = F.coalesce(F.lower(F.trim(pv["v"])).isin(*PATCH_TRUE), F.lit(False))
        else:
            newv = pv["v"]
        cols.append(F.when(pv.isNotNull(), newv).otherwise(F.col(f)).alias(f))
    edited = dict(zip(EDITABLE, cols))
    patched = j.select(*(edited.get(c, F.col(c)) for c in meters.columns))
    unknown = changes.join(meters.select(F.col("id").alias("meter_id")), "meter_id", "left_anti").select("change_id", "meter_id")
    return patched, unknown


def label_gateways(gateways: DataFrame, wanted: Sequence[tuple[str, int, str | None]]) -> DataFrame:
    """Apply a caller's list of (host, port, label) in order: known gateways take the label,
    unknown ones are added with it, or as host:port.  No label leaves a known gateway's own.
    ``change`` says what became of each gateway: added, relabelled or kept."""
    rows = [(i, *w) for i, w in enumerate(wanted)]
    w = gateways.sparkSession.createDataFrame(rows, "i int, host string, port int, new_label string")
    labelled = F.when(F.col("new_label").isNotNull(), F.col("i"))
    w = w.groupBy("host", "port").agg(F.max_by("new_label", labelled).alias("new_label"), F.min("i").alias("i"))
    label = F.coalesce("new_label", "label")
    known = gateways.join(w, ["host", "port"], "left").select(
        "id", label.alias("label"), "host", "port", F.when(label.eqNullSafe(F.col("label")), "kept").otherwise("relabelled").alias("change"))
    top = gateways.agg(F.coalesce(F.max("id"), F.lit(0)).alias("top"))
    new = w.join(gateways, ["host", "port"], "left_anti").crossJoin(F.broadcast(top)).select(
        (F.col("top") + 1 + F.col("i")).alias("id"), F.coalesce("new_label", F.concat_ws(":", "host", "port")).alias("label"), "host", "port",
        F.lit("added").alias("change"))
    return known.unionByName(new)


def upsert_pricing(pricing: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace whole (year, month) price rows; NULL amounts become 0; the last change per
    month wins.  Returns (price table, rejected change_ids)."""
    valid = F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("month").between(1, 12)
    rejected = changes.filter(~valid).select("change_id")
    ok = changes.filter(valid)
    last = ok.groupBy("year", "month").agg(F.max_by(F.struct(*AMOUNTS), F.col("change_id")).alias("r"))
    rep = last.select("year", "month", *[F.coalesce(dec(F.col(f"r.{a}"), PRICE), F.lit(0).cast(PRICE)).alias(a) for a in AMOUNTS])
    keep = pricing.join(rep.select("year", "month"), ["year", "month"], "left_anti").select(
        "year", "month", *[dec(a, PRICE).alias(a) for a in AMOUNTS])
    out = keep.unionByName(rep)
    return out.select("year", "month", *[F.col(a).cast("double").alias(a) for a in AMOUNTS]), rejected
