"""Ready-to-run jobs: each takes a session and the folder holding the metering tables and
returns the result DataFrame.  Parameters default to the fleet's billing span and the
dashboard range; the operators themselves take them as arguments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.tariff import holiday_calendar as calendar
from .functions.timefn import to_local
from .operators import billing as B
from .operators import catalog as CT
from .operators import consumption as C
from .operators import monitoring as M
from .operators import quality as Q
from .operators import readings as RD
from .operators import shared_costs as SC
from .plans import dashboard as DB
from .plans import ingest as I
from .plans import invoices as IV
from .plans import month_close as MC
from .plans.store import new_batch_id, open_store, quarantine_rejected, write_gateway_version
from .runtime import materialize, new_work_dir
from .sources import devices as DV
from .sources import landed as L
from .sources import payloads as P
from .sources import writers as W
from .streaming import jobs as S
from .tables import Tables, table_path

TZ = "Europe/Madrid"
BILLING_MONTHS = B.month_span((2025, 9), (2026, 4))
RANGE_START = "2025-09-01 00:00:00"
RANGE_END = "2026-05-01 00:00:00"


def _billing(spark: SparkSession, tables_dir: str, shared: bool = False) -> B.Billing:
    """Billing over the span; ``shared`` writes the readings' reductions once for jobs that
    derive many figures from them."""
    t = Tables(spark, tables_dir)
    work = new_work_dir(spark, "billing") if shared else None
    return B.Billing(t.meter_readings, t.meters, t.tariff_prices, BILLING_MONTHS, TZ, work_dir=work)


# ---------------------------------------------------------------- billing
def assign_tariff_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = Tables(spark, tables_dir).meter_readings
    return B.assign_tariff_period(r, TZ).select("ingest_seq", "local_ts", "local_date", "period")


def holiday_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holidays of every local year from the first stored reading to the last."""
    span = Tables(spark, tables_dir).meter_readings.agg(F.min("ts_utc").alias("first"), F.max("ts_utc").alias("last"))
    year = lambda c: F.year(to_local(F.col(c), TZ))
    return calendar(span.filter("first is not null").select(F.explode(F.sequence(year("first"), year("last"))).alias("year")))


def billing_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.billing_cycles(Tables(spark, tables_dir).meters, BILLING_MONTHS, TZ)


def month_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _billing(spark, tables_dir).baselines()


def energy_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _billing(spark, tables_dir).energy_by_period()


def max_power_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _billing(spark, tables_dir).max_power_by_period()


def daily_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _billing(spark, tables_dir).daily_breakdown()


def reconcile_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _billing(spark, tables_dir).reconcile()


def invoice_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _billing(spark, tables_dir).charges()


def monthly_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _billing(spark, tables_dir, shared=True).invoices()


# Requests for single invoices: meter, year, month, and prices of the caller's own.
INVOICE_REQUESTS = [(2, 2025, 10, {}), (3, 2026, 2, {"p6_price": 0.1, "capacity_fee": 5}), (3, 2025, 12, {"p1_price": 0}), (1, 2025, 12, {}),
                    (-1, 2025, 12, {}), (2, 2025, 13, {})]


def invoice_on_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices for single meters and months, or why there is none."""
    t = Tables(spark, tables_dir)
    return B.invoices_on_request(t.meter_readings, t.meters, t.tariff_prices, INVOICE_REQUESTS, TZ)


def resolve_pricing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices with the standing overrides: capacity fee 4.5 every month, P6 free in January 2026."""
    t = Tables(spark, tables_dir)
    p = B.resolve_pricing(t.tariff_prices, BILLING_MONTHS, {"capacity_fee": 4.5, (2026, 1): {"p6_price": 0}})
    return p.select("year", "month", *[F.col(a).cast("double").alias(a) for a in B.AMOUNTS])


# ---------------------------------------------------------------- consumption and dashboard


def counter_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return C.counter_deltas(t.meter_readings, t.meters)


def select_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return C.select_readings(t.meter_readings, t.meters, RANGE_START, RANGE_END, closed=True, only_active=True)


def series_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.series_labels(select_readings(spark, tables_dir))


def energy_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    sel = select_readings(spark, tables_dir)
    return C.energy_series(sel, C.series_labels(sel), "15min")


def energy_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    sel = select_readings(spark, tables_dir)
    return C.energy_matrix(C.energy_series(sel, C.series_labels(sel), "day"))


def energy_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily consumption as a table for spreadsheets: a row per day, a column for each of the 20 largest consumers."""
    sel = select_readings(spark, tables_dir)
    series = materialize(C.energy_series(sel, C.series_labels(sel), "day"), f"{new_work_dir(spark, 'energy_table')}/series")
    return C.energy_table(series, C.top_labels(series, 20))


def hourly_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return C.hourly_energy(t.meter_readings, t.meters, RANGE_START, RANGE_END)


def rank_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.rank_slots(hourly_energy(spark, tables_dir))


def hourly_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = hourly_energy(spark, tables_dir)
    return C.hourly_matrix(h, C.rank_slots(h), RANGE_START, RANGE_END)


def site_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return C.site_load(t.meter_readings, t.meters, RANGE_START, RANGE_END)


def approx_active_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return C.approx_active_meters(t.meter_readings, t.meters, RANGE_START, RANGE_END)


def unmapped_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return C.unmapped_meters(t.meter_readings, t.meters, t.gateways, RANGE_START, RANGE_END)


def dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return C.dashboard_kpis(hourly_energy(spark, tables_dir), site_load(spark, tables_dir),
                            unmapped_meters(spark, tables_dir), t.meters, t.gateways)


def latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return C.latest_readings(t.meter_readings, t.meters, 200)


# ---------------------------------------------------------------- monitoring


def run_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.run_failures(Tables(spark, tables_dir).run_payloads)


def outage_placeholders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.outage_placeholders(Tables(spark, tables_dir).run_payloads)


def gateway_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return M.gateway_status(t.collector_runs, t.gateways)


def recent_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.recent_runs(Tables(spark, tables_dir).collector_runs, 200)


def fleet_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return M.fleet_summary(t.gateways, t.meters, t.meter_readings)


def log_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return M.log_catalog(t.landed_files, t.collector_runs)


def log_tails(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return M.log_tails(t.landed_files, t.collector_runs, M.log_catalog(t.landed_files, t.collector_runs))


def last_poll(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.last_poll(Tables(spark, tables_dir).collector_runs)


def gateway_daily_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return M.gateway_daily_health(t.meter_readings, t.gateways)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.late_arrivals(Tables(spark, tables_dir).meter_readings)


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.duplicate_readings(Tables(spark, tables_dir).meter_readings)


# ---------------------------------------------------------------- landed files and payloads


def scan_readings_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.scan_readings_csv(Tables(spark, tables_dir).landed_files)


def scan_backfill_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.scan_backfill_csv(Tables(spark, tables_dir).landed_files)


def scan_meter_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.scan_meter_mapping(Tables(spark, tables_dir).landed_files).drop("_header_columns")


def split_probe_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.split_probe_logs(Tables(spark, tables_dir).landed_files)


def scan_run_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw reading rows of every valid body; bodies that are not JSON objects go to a
    quarantine table and every run body gets a header row."""
    pay = Tables(spark, tables_dir).run_payloads
    root = new_work_dir(spark, "scan_run_payloads")
    parsed = P.parse_bodies(pay)
    materialize(P.quarantine(parsed), f"{root}/quarantine")
    materialize(P.run_headers(parsed), f"{root}/run_headers")
    return P.scan_run_payloads(pay)


# ---------------------------------------------------------------- typing and resolution


def normalize_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RD.normalize_readings(scan_readings_csv(spark, tables_dir).drop("layout"))


def validate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reject reasons of the day-file rows; the rejected rows also go to a quarantine table."""
    v = RD.validate_readings(scan_readings_csv(spark, tables_dir).drop("layout"))
    return quarantine_rejected(spark, v).select("file_name", "line_no", "reject_reason")


def resolve_meter_by_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return RD.resolve_meter_by_address(t.meter_readings, t.meters)


def resolve_meter_by_serial(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    items = P.scan_run_payloads(t.run_payloads).filter(F.col("endpoint") == P.RUN)
    r = RD.resolve_meter_by_serial(RD.normalize_run_items(items), t.meters, t.gateways)
    return r.select("payload_id", "item_index", F.col("resolved_meter_id").alias("meter_id"), "via")


def register_gateways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gateways seen in the day files added to the gateway table, written as a new version."""
    t = Tables(spark, tables_dir)
    seen = normalize_readings(spark, tables_dir)
    return write_gateway_version(spark, RD.register_gateways(seen, t.gateways))


# ---------------------------------------------------------------- imports into the store


def csv_day_import(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return I.csv_day_import(open_store(spark, t, "csv_day_import", store_dir), t.landed_files, t.meters, new_batch_id()).select(
        "file_name", *[F.col(c).cast("bigint") for c in ["rows_seen", "inserted", "duplicates", "skipped"]])


def append_readings(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return I.append_readings(open_store(spark, t, "append_readings", store_dir), t.landed_files, t.meters, new_batch_id())


def reconcile_day(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = I.reconcile_day(open_store(spark, t, "reconcile_day", store_dir), t.landed_files, t.meters, new_batch_id())
    return out.select("day", *[F.col(c).cast("bigint") for c in ["rows_seen", "inserted", "duplicates"]])


def run_payload_ingest(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return I.run_payload_ingest(open_store(spark, t, "run_payload_ingest", store_dir), t.run_payloads, t.meters, new_batch_id())


def run_ledger(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return I.run_ledger(open_store(spark, t, "run_ledger", store_dir), t.run_payloads, t.meters, t.collector_runs, new_batch_id())


def bulk_day_replay(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return I.bulk_day_replay(open_store(spark, t, "bulk_day_replay", store_dir), t.run_payloads, t.meters, new_batch_id())


def backfill_import(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = I.backfill_import(open_store(spark, t, "backfill_import", store_dir), t.landed_files, t.meters, new_batch_id())
    return out.select("file_name", *[F.col(c).cast("bigint") for c in ["rows_seen", "inserted", "duplicates", "skipped"]])


def sync_store(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The readings that the store gains from all sources."""
    t = Tables(spark, tables_dir)
    return I.sync_store(open_store(spark, t, "sync_store", store_dir), t.landed_files, t.run_payloads, t.meters, new_batch_id())


def concurrent_imports(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The readings that one store gains when day files, posted runs and posted days are imported at
    the same time."""
    t = Tables(spark, tables_dir)
    return I.import_together(open_store(spark, t, "concurrent_imports", store_dir), t.landed_files, t.run_payloads, t.meters, new_batch_id())[0]


def renew_invoices(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Saved invoices that newly arrived readings change."""
    t = Tables(spark, tables_dir)
    return IV.renew_invoices(open_store(spark, t, "renew_invoices", store_dir), t.landed_files, t.run_payloads, t.meters, t.tariff_prices,
                             BILLING_MONTHS, new_batch_id(), TZ)


def reseed_from_folder(spark: SparkSession, tables_dir: str, files_dir: str, store_dir: str | None = None) -> DataFrame:
    """The readings stored after setting the installation up again from the files in ``files_dir``:
    its fleet mappings make the meter register and its day files the readings."""
    t = Tables(spark, tables_dir)
    lines = L.read_lines(spark, files_dir, new_work_dir(spark, "folder"))
    grid = CT.seed_topology(t.gateways, L.scan_meter_mapping(lines))
    return I.reseed(open_store(spark, t, "reseed", store_dir), lines, grid, new_batch_id())


def delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per day and gateway in day files, posted bodies and the store, and the lost ones."""
    t = Tables(spark, tables_dir)
    accepted = lambda rows: rows.filter(F.col("reject_reason").isNull())
    items = P.scan_run_payloads(t.run_payloads)
    stored = t.meter_readings.join(RD.gateway_ids(t.gateways), "gateway_id").withColumnRenamed("unit_id", "unit")
    return Q.delivery_audit({
        "file": accepted(RD.validate_readings(L.scan_readings_csv(t.landed_files).drop("layout"))),
        "run": accepted(RD.normalize_run_items(items.filter(F.col("endpoint") == P.RUN))),
        "replay": accepted(RD.normalize_bulk_items(items.filter(F.col("endpoint") == P.BULK))), "store": stored})


# ---------------------------------------------------------------- register upkeep


def list_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CT.list_meters(Tables(spark, tables_dir).meters)


def list_gateways(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return CT.list_gateways(t.gateways, t.meters)


def seed_topology(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rebuilt register, written as the new meter table version."""
    t = Tables(spark, tables_dir)
    grid = CT.seed_topology(t.gateways, L.scan_meter_mapping(t.landed_files))
    return materialize(grid, f"{new_work_dir(spark, 'seed_topology')}/meters")


def mapping_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    reg = CT.mapping_import(t.meters, t.gateways, L.scan_meter_mapping(t.landed_files))
    return materialize(reg, f"{new_work_dir(spark, 'mapping_import')}/meters").drop("id", "device_id")


# Gateways that the site's operators named or announced, in the order of their requests.
GATEWAY_LABELS = [("10.0.1.101", 502, "gw1"), ("10.0.1.102", 502, None), ("10.200.0.1", 502, "gw3"), ("10.0.9.104", 502, "gw4"),
                  ("10.0.9.105", 502, None), ("10.0.9.104", 502, "gw5")]


def label_gateways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gateway table after a list of labels, written as a new version."""
    return write_gateway_version(spark, CT.label_gateways(Tables(spark, tables_dir).gateways, GATEWAY_LABELS))


def patch_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    patched, unknown = CT.patch_meters(t.meters, t.meter_changes)
    root = new_work_dir(spark, "patch_meters")
    materialize(unknown, f"{root}/unknown_meter_changes")
    return materialize(patched, f"{root}/meters").select("id", *CT.EDITABLE)


def upsert_pricing(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    prices, rejected = CT.upsert_pricing(t.tariff_prices, t.price_changes)
    root = new_work_dir(spark, "upsert_pricing")
    materialize(rejected, f"{root}/rejected_price_changes")
    return materialize(prices, f"{root}/tariff_prices")


def rebill_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices that the requested meter edits and price changes alter."""
    t = Tables(spark, tables_dir)
    edited, _ = CT.patch_meters(t.meters, t.meter_changes)
    prices, _ = CT.upsert_pricing(t.tariff_prices, t.price_changes)
    return B.rebill_corrections(t.meter_readings, (t.meters, t.tariff_prices), (edited, prices), BILLING_MONTHS, TZ)


# ---------------------------------------------------------------- data quality


def consuming_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.consuming_meters(t.meter_readings, t.meters, RANGE_START, RANGE_END)


def parking_slot_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.parking_slot_profile(t.meter_readings, t.meters)


def reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.reading_gaps(t.meter_readings, t.meters, RANGE_START, RANGE_END)


def counter_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.counter_resets(Tables(spark, tables_dir).meter_readings)


def validation_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.validation_findings(t.meter_readings, t.meters, monthly_invoices(spark, tables_dir), RANGE_START, RANGE_END)


def month_continuity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.month_continuity(monthly_invoices(spark, tables_dir), BILLING_MONTHS[0])


def browse_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.browse_readings(Tables(spark, tables_dir).meter_readings, ["2025-12-08", "2026-03-29"])


def chart_bar_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.chart_bar_readings(t.meter_readings, t.meters)


def serial_address_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.serial_address_history(normalize_readings(spark, tables_dir))


def counter_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Q.counter_moves(t.meter_readings, serial_address_history(spark, tables_dir), t.gateways, t.meters,
                           new_work_dir(spark, "counter_moves"))


# ---------------------------------------------------------------- device captures


def decode_register_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return DV.decode_register_captures(t.register_captures, t.register_map)


def decode_probe_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return DV.decode_probe_frames(Tables(spark, tables_dir).probe_frames)


# ---------------------------------------------------------------- writers and multi-step jobs

SITE_METER_ID = 1


def write_daily_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return W.write_daily_readings(t.meter_readings, t.gateways, t.meters, f"{new_work_dir(spark, 'daily_readings')}/csv")


def render_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _billing(spark, tables_dir, shared=True)
    docs = W.invoice_documents(b.invoices(), b.energy_by_period(), b.max_power_by_period(), b.daily_breakdown())
    return W.write_documents(docs, f"{new_work_dir(spark, 'invoice_documents')}/documents")


def month_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MC.month_close(_billing(spark, tables_dir, shared=True), new_work_dir(spark, "month_close"))


def dashboard_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return DB.dashboard_analytics(t.meter_readings, t.meters, t.gateways, RANGE_START, RANGE_END,
                                  new_work_dir(spark, "dashboard"))


def shared_cost_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared-cost invoices for the billing span, exported as CSV and read back."""
    t = Tables(spark, tables_dir)
    folder = new_work_dir(spark, "shared_cost_invoices")
    lines = SC.site_cost_lines(t.meter_readings, t.meters, SITE_METER_ID, t.site_costs, BILLING_MONTHS, TZ)
    inv = SC.shared_cost_invoices(_billing(spark, tables_dir, shared=True), lines, folder)
    out = f"{folder}/csv"
    inv.write.mode("overwrite").option("header", True).csv(out)
    return spark.read.schema(inv.schema).option("header", True).csv(out)


# ---------------------------------------------------------------- streams


def stream_run_ingest(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    store = open_store(spark, t, "stream_run_ingest", store_dir)
    return S.stream_run_ingest(spark, table_path(tables_dir, "run_payloads"), store, t.meters, f"{store.root}/_checkpoints/run_bodies")


def stream_landed_import(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    store = open_store(spark, t, "stream_landed_import", store_dir)
    out = S.stream_landed_import(spark, table_path(tables_dir, "landed_files"), store, t.meters, f"{store.root}/_checkpoints/day_files")
    files = L.readings_files(t.landed_files).select("file_name").distinct()
    return out.join(files, "file_name", "left_semi")


def stream_site_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    root = new_work_dir(spark, "stream_site_load")
    return S.stream_site_load(spark, table_path(tables_dir, "meter_readings"), t.meters, root, f"{root}/_checkpoint",
                              RANGE_START, RANGE_END)


def stream_gateway_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    root = new_work_dir(spark, "stream_gateway_health")
    return S.stream_gateway_health(spark, table_path(tables_dir, "meter_readings"), t.gateways, root, f"{root}/_checkpoint")
