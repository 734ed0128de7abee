"""The load dashboard for a time range, from one shared scan of the range's readings.

The range's readings are pruned to the needed columns and written once to the work
folder.  Hourly slot energy, site load and unmapped addresses are derived from them once and
written too; the ranking, the heat-map grid and the KPIs read only these small tables.
The result is one tidy table with a ``section`` column, so nothing is gathered into a
single row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import consumption as C
from ..runtime import materialize

COLUMNS = {"section": "string", "ts": "timestamp_ntz", "label": "string", "rank": "int", "kwh": "decimal(20,3)",
           "kw": "decimal(20,3)", "n": "bigint"}


def _shape(df: DataFrame, section: str, **cols) -> DataFrame:
    sel = [F.lit(section).alias("section")]
    for c, t in COLUMNS.items():
        if c == "section":
            continue
        sel.append((cols[c] if c in cols else F.lit(None)).cast(t).alias(c))
    return df.select(*sel)


def dashboard_analytics(readings: DataFrame, meters: DataFrame, gateways: DataFrame, start: str, end: str,
                        work_dir: str) -> DataFrame:
    if start >= end:
        raise ValueError("dashboard range must have start < end")
    r = readings.filter(C.in_range(F.col("ts_utc"), start, end, False)).select(
        "ingest_seq", "ts_utc", "gateway_id", "unit_id", "power_kw", "kwh_import")
    r = materialize(r, f"{work_dir}/range_readings")
    hourly = materialize(C.hourly_energy(r, meters, start, end), f"{work_dir}/hourly")
    ranks = C.rank_slots(hourly)
    grid = C.hourly_matrix(hourly, ranks, start, end)
    load = materialize(C.site_load(r, meters, start, end), f"{work_dir}/load")
    unm = materialize(C.unmapped_meters(r, meters, gateways, start, end), f"{work_dir}/unmapped")
    kpi = C.dashboard_kpis(hourly, load, unm, meters, gateways)
    def metric(name: str, kwh=None, kw=None, n=None):
        none_dec, none_n = F.lit(None).cast("decimal(20,3)"), F.lit(None).cast("bigint")
        return F.struct(F.lit(name).alias("k"), (kwh if kwh is not None else none_dec).alias("kwh"),
                        (kw if kw is not None else none_dec).alias("kw"), (n if n is not None else none_n).alias("n"))

    kpis = kpi.select(F.explode(F.array(
        metric("total_kwh", kwh=F.col("total_kwh")), metric("max_kw", kw=F.col("max_kw")),
        *[metric(c, n=F.col(c)) for c in ["max_active_meters", "gateways", "meters", "unmapped_meters"]],
    )).alias("x")).select("x.*")
    parts = [
        _shape(kpis, "kpi", label=F.col("k"), kwh=F.col("kwh"), kw=F.col("kw"), n=F.col("n")),
        _shape(ranks, "ranking", label=F.col("slot"), rank=F.col("rank"), kwh=F.col("total_kwh")),
        _shape(grid, "hourly_matrix", ts=F.col("hour_start"), label=F.col("slot"), rank=F.col("rank"), kwh=F.col("kwh")),
        _shape(load, "site_load", ts=F.col("bucket_start"), kw=F.col("load_kw"), n=F.col("active_meters")),
        _shape(unm, "unmapped", label=F.concat_ws(" unit ", F.col("gateway"), F.col("unit_id").cast("string")), n=F.col("readings")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
