"""Imports side by side, invoices kept up to date, single invoices, and a store set up from files."""

import pytest
from pyspark.sql import functions as F

from builders import gateways, meters, readings
from meterflow import jobs
from meterflow.operators import billing
from meterflow.plans import ingest, invoices
from meterflow.plans.store import Store, new_batch_id, open_store
from meterflow.runtime import new_work_dir
from meterflow.sources import landed
from meterflow.tables import Tables

HEAD = "timestamp_utc,gateway,unit,device_uid,volt_v,current_a,power_kw,freq_hz,pf,kwh_import,ok,error"


def rows(df):
    return sorted(map(str, df.collect()))


def test_imports_side_by_side_store_what_they_would_one_by_one(spark, small_dir, monkeypatch):
    t, root = Tables(spark, small_dir), new_work_dir(spark, "test-together")
    store, append, failures = open_store(spark, t, "", root), Store.append_readings, []

    def dies_once(self, gained, batch):
        append(self, gained, batch)
        if batch.endswith("-csv") and not failures:
            failures.append(batch)
            raise OSError("the disk went away")

    monkeypatch.setattr(Store, "append_readings", dies_once)
    gained, reports = ingest.import_together(store, t.landed_files, t.run_payloads, t.meters, new_batch_id())
    assert failures and gained.count() == sum(r.agg(F.sum("inserted")).first()[0] for r in reports.values()) > 0
    assert gained.select("ingest_seq").distinct().count() == gained.count()
    assert gained.agg(F.min("ingest_seq")).first()[0] > t.meter_readings.agg(F.max("ingest_seq")).first()[0]
    alone = new_work_dir(spark, "test-alone")
    for job in (jobs.run_payload_ingest, jobs.csv_day_import, jobs.bulk_day_replay):
        job(spark, small_dir, alone)
    keys = lambda s: s.readings().join(s.gateways().select(F.col("id").alias("gateway_id"), "host", "port"), "gateway_id").select("ts_utc", "host", "port", "unit_id")
    assert rows(keys(store)) == rows(keys(open_store(spark, t, "", alone)))
    again, _ = ingest.import_together(store, t.landed_files, t.run_payloads, t.meters, new_batch_id())
    assert again.count() == 0


def test_renewed_invoices_equal_a_billing_of_everything(spark, small_dir):
    t = Tables(spark, small_dir)
    store = open_store(spark, t, "renew")
    bill = lambda r: billing.Billing(r, t.meters, t.tariff_prices, jobs.BILLING_MONTHS).invoices()
    columns = [*billing.CYCLE_KEY, *invoices.COMPARED]
    renew = lambda: invoices.renew_invoices(store, t.landed_files, t.run_payloads, t.meters, t.tariff_prices, jobs.BILLING_MONTHS, new_batch_id())
    changed = renew()
    old, new = bill(t.meter_readings), bill(store.readings())
    assert rows(store.written_table("invoices", store.latest("invoices")).select(new.columns)) == rows(new)
    assert rows(changed.select(*billing.CYCLE_KEY, "new_kwh", "new_end_kwh", "new_total").toDF(*columns)) == rows(new.select(columns).exceptAll(old.select(columns)))
    assert changed.count() > 0 and renew().count() == 0


def test_saved_month_ends_stand_in_for_earlier_readings(spark):
    r = readings(spark, [(1, "2024-01-02 10:00:00", 1, 1, 7, 10.0), (2, "2024-01-02 10:00:00", 1, 1, 7, 12.0), (3, "2024-02-10 10:00:00", 1, 1, 7, 15.0),
                         (4, "2024-04-01 10:00:00", 1, 1, 7, 19.0, 3.0), (5, "2024-04-02 10:00:00", 1, 1, 7, 20.0), (6, "2024-04-02 10:00:00", 1, 1, 8, 1.0)])
    m = meters(spark, [(7, 1, 1, "A", 2.0), (8, 1, 2, "B", 1.0)])
    prices = spark.sql("select 2024 year, 4 month, " + ", ".join(f"1D {a}" for a in billing.AMOUNTS))
    late = F.col("ingest_seq") == 3
    ends = billing.join_ends(billing.month_ends(r.filter(~late)), billing.month_ends(r.filter(late)))
    whole = billing.Billing(r, m, prices, [(2024, 4), (2024, 5)])
    short = billing.Billing(r.filter("ts_utc >= '2024-04-01'"), m, prices, [(2024, 4), (2024, 5)], ends=ends)
    assert rows(short.invoices()) == rows(whole.invoices())
    assert {x["total_energy_from_periods_kwh"] for x in whole.invoices().filter("meter_id = 7 and month = 4").collect()} == {10}


def test_only_touched_months_are_counted_again(spark):
    at = lambda month, day, hour=10: f"2024-{month:02}-{day:02} {hour:02}:00:00"
    old = [(1, at(2, 3), 1, 1, 7, 10.0), (2, at(2, 3), 1, 1, 7, 12.0), (3, at(2, 4), 1, 1, 7, 15.0), (4, at(4, 1), 1, 1, 7, 19.0), (5, at(5, 2), 1, 1, 7, 25.0),
           (6, at(6, 2), 1, 1, 7, 26.0), (7, at(7, 2), 1, 1, 7, 30.0), (8, at(5, 2), 1, 2, 8, 1.0), (9, at(5, 3), 1, 2, 8, 3.5), (10, at(6, 30, 23), 1, 2, 8, 9.0)]
    # Before the first reading, between months, within one and, by local time, in the month after.
    new = [(11, at(1, 5), 1, 1, 7, 4.0), (12, at(4, 30, 12), 1, 1, 7, 21.0), (13, at(5, 2, 11), 1, 2, 8, 2.0), (14, at(6, 30, 22), 1, 2, 8, 8.0)]
    before, late, every = (readings(spark, r) for r in (old, new, old + new))
    touched = billing.month_ends(late)
    ends = billing.join_ends(billing.month_ends(before), touched)
    assert rows(ends) == rows(billing.month_ends(every))
    untouched = "meter_id = 7 and (ts_utc between '2024-06-02' and '2024-08-01')"
    renewed = billing.renew_counted_energy(billing.counted_energy(before, ends), every.filter(f"not ({untouched})"), ends, touched)
    assert rows(renewed) == rows(billing.counted_energy(every, ends)) and renewed.count() > 6


def test_single_invoices_equal_the_monthly_ones(spark, small_dir):
    t = Tables(spark, small_dir)
    asked = [(2, 2025, 10, {}), (2, 2025, 10, {"p6_price": 0, "admin_fee": 7}), (-1, 2025, 10, {}), (1, 2025, 13, {}), (2, 2025, 0, {}), (2, 2026, 2, {})]
    got = billing.invoices_on_request(t.meter_readings, t.meters, t.tariff_prices, asked).orderBy("request").collect()
    assert [r["error"] for r in got] == [None, None, "Meter not found", "Meter is inactive", "month must be between 1 and 12", None]
    for r in (got[0], got[5]):
        want = jobs.monthly_invoices(spark, small_dir).filter((F.col("meter_id") == 2) & (F.col("year") == r["year"]) & (F.col("month") == r["month"])).first()
        assert all(r[c] == want[c] for c in want.asDict() if c in r.asDict())
    assert got[1]["p6_cost"] == 0 and got[1]["admin_fee"] == 7 and got[1]["capacity_fee"] == got[0]["capacity_fee"] and got[1]["p6_kwh"] == got[0]["p6_kwh"]
    assert len(got[0]["days"]) == 31 and sum(d["total_kwh"] for d in got[0]["days"]) > 0 and got[2]["days"] is None


def test_one_meter_is_found_without_reading_all(spark):
    store = Store(spark, readings(spark, []), gateways(spark, []), None, new_work_dir(spark, "test-bloom"))
    many = spark.range(200_000).selectExpr("id ingest_seq", "timestamp_ntz'2024-01-01 00:00' + make_interval(0, 0, 0, 0, 0, 0, id % 80000) ts_utc", "1L gateway_id",
                                           "1 unit_id", "id % 100 meter_id", *(f"1D {c}" for c in ["volt_v", "current_a", "power_kw", "freq_hz", "pf", "kwh_import"]), "true ok", "'' error")
    with store.batch("many") as batch:
        store.append_readings(many.coalesce(1), batch)
    found = store.gained(batch).filter("meter_id = 50")
    assert found.count() == 2000
    plan = found.select("kwh_import", "meter_id")._jdf.queryExecution()
    plan.toRdd().count()
    scan = plan.executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 50_000


@pytest.fixture
def files(tmp_path):
    """Made-up day files and a fleet mapping."""
    texts = {"site/readings_20240102.csv": [HEAD, *(f"2024-01-02T{h:02}:{m:02}:00Z,10.0.0.1:502,{u},,230,,1,50,1,{h}.{m:02},True," for h in range(24) for m in range(60) for u in (1, 2))],
             "site/readings_20240102 2+.csv": [HEAD, "2024-01-02T00:00:00Z,10.0.0.1:502,1,,,,,,,77,False,late", "", "2024-01-03T00:00:00Z,10.0.0.9:502,1,,,,,,,78,True,"],
             "site/mapping/active_mapping.csv": ["gateway_host,gateway_port,unit_id,slot_code,description,phase,status", "10.0.0.1,502,2,P2,,,Activo"]}
    for name, lines in texts.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines))
    return str(tmp_path), sorted((name, i, line) for name, lines in texts.items() for i, line in enumerate(lines, 1))


@pytest.mark.parametrize("size", ["128m", "10k"])
def test_lines_of_split_files_keep_their_numbers(spark, files, size):
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    try:
        lines = landed.read_lines(spark, files[0], new_work_dir(spark, "test-lines")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, lines)) == files[1]


def test_a_store_is_set_up_again_from_files(spark, files):
    store = Store(spark, readings(spark, [(5, "2023-01-01 00:00:00", 1, 1, 7, 1.0), (6, "2024-01-02 00:00:00", 1, 1, 7, 2.0)]),
                  gateways(spark, [(1, "g", "10.0.0.1", 502)]), None, new_work_dir(spark, "test-reseed"))
    lines = landed.read_lines(spark, files[0], new_work_dir(spark, "test-reseed-lines"))
    grid = jobs.CT.seed_topology(store.gateways(), landed.scan_meter_mapping(lines))
    first = ingest.reseed(store, lines, grid, new_batch_id())
    assert first.count() == store.readings().count() == 24 * 60 * 2 + 1
    assert {tuple(r) for r in first.groupBy("gateway", "unit", "slot_code").count().collect()} == {("10.0.0.1:502", 1, None, 1440), ("10.0.0.1:502", 2, "P2", 1440), ("10.0.0.9:502", 1, None, 1)}
    assert first.filter("ts_utc = '2024-01-02' and unit = 1").first()["error"] == "late"      # its file comes first by name
    assert rows(ingest.reseed(store, lines, grid, new_batch_id())) == rows(first) and store.readings().count() == first.count()
    assert store.readings().agg(F.min("ingest_seq")).first()[0] > 6
