"""One store fed by every source, deliveries traced through it, and invoices billed again."""

import json

from pyspark.sql import functions as F

from builders import gateways, meters, readings, ts
from meterflow import jobs
from meterflow.operators import catalog, quality
from meterflow.operators.billing import Billing
from meterflow.operators.ordering import close_gaps, in_global_order
from meterflow.plans import ingest
from meterflow.plans.store import Store, new_batch_id
from meterflow.runtime import materialize, new_work_dir
from meterflow.tables import Tables

RUNS = ("id bigint, run_start_utc string, run_end_utc string, exit_code int, source string, csv_file string, log_file string, "
        "gateway_failures_json string, readings_count bigint, inserted_count bigint, duplicate_count bigint, log_text string")


def _posted(payload_id, endpoint, items, **head):
    body = head | {("readings" if endpoint == "run" else "rows"): [
        {"timestamp_utc": t, "gateway": "10.0.0.1:502", "unit": u, "kwh_import": k, "pow_kw": 0.5, "ok": True} for t, u, k in items]}
    return (payload_id, None, f"/api/ingest/{endpoint}", json.dumps(body))


def test_all_sources_feed_one_store_and_the_first_copy_wins(spark):
    # Made-up deliveries: the same reading arrives posted twice and once more in a day file.
    a, b, c, d = (f"2024-01-02T10:0{i}:00Z" for i in range(4))
    payloads = spark.createDataFrame([
        _posted(1, "bulk_day", [(a, 1, 10.0)], date_local="2024-01-02"),
        _posted(2, "run", [(a, 1, 11.0), (b, 1, 12.0)], run_start_utc=a, source="pi"),
        _posted(3, "bulk_day", [(b, 1, 13.0), (c, 1, 14.0)], date_local="2024-01-02"),
    ], "payload_id bigint, received_utc timestamp_ntz, endpoint string, body string")
    lines = spark.createDataFrame([("s/readings_20240102.csv", i, line) for i, line in enumerate([
        "timestamp_utc,gateway,unit,device_uid,volt_v,current_a,power_kw,freq_hz,pf,kwh_import,ok,error",
        f"{c},10.0.0.1:502,1,,,,,,,99,True,", f"{d},10.0.0.1:502,1,,,,,,,15,True,"], 1)], "file_name string, line_no int, line string")
    store = Store(spark, readings(spark, [(5, "2024-01-01 00:00:00", 1, 1, 7, 1.0)]), gateways(spark, [(1, "g", "10.0.0.1", 502)]),
                  spark.createDataFrame([], RUNS), new_work_dir(spark, "test-sync"))
    m = meters(spark, [(7, 1, 1, "A", 1.0)])
    got = ingest.sync_store(store, lines, payloads, m, new_batch_id()).orderBy("ts_utc").collect()
    assert [(r["source"], r["kwh_import"], r["meter_id"]) for r in got] == [("bulk", 10.0, 7), ("run", 12.0, 7), ("bulk", 14.0, 7), ("csv", 15.0, 7)]
    assert [r["power_kw"] for r in got] == [None, 0.5, None, None]
    assert ingest.sync_store(store, lines, payloads, m, new_batch_id()).count() == 0
    stored = store.readings().orderBy("ts_utc").collect()
    assert len({r["ingest_seq"] for r in stored}) == len(stored) == 5 and min(r["ingest_seq"] for r in stored) == 5
    assert store.runs().count() == 1


def test_stream_and_batch_share_a_store_and_a_stream_resumes(spark, small_dir):
    root = new_work_dir(spark, "test-shared")
    jobs.stream_run_ingest(spark, small_dir, root)
    again = jobs.run_payload_ingest(spark, small_dir, root)
    assert again.agg(F.sum("inserted")).first()[0] == 0
    before = jobs.open_store(spark, Tables(spark, small_dir), "", root).readings().count()
    jobs.stream_run_ingest(spark, small_dir, root)
    jobs.stream_landed_import(spark, small_dir, root)
    stored = jobs.open_store(spark, Tables(spark, small_dir), "", root).readings()
    assert stored.count() == stored.select("ingest_seq").distinct().count() > before
    assert jobs.csv_day_import(spark, small_dir, root).agg(F.sum("inserted")).first()[0] == 0


def test_places_follow_the_order_without_gaps(spark):
    rows = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("x")).repartition(6)
    written = materialize(in_global_order(rows, ["x"]), f"{new_work_dir(spark, 'test-order')}/rows")
    assert close_gaps(written).filter("x != place").count() == 0


def test_gateway_labels_apply_in_order(spark):
    g = gateways(spark, [(1, "old", "a", 502), (2, "same", "b", 502), (9, "c", "c", 502)])
    wanted = [("a", 502, "new"), ("b", 502, "same"), ("d", 502, None), ("e", 1, "x"), ("e", 1, "y"), ("a", 502, None)]
    got = {(r["host"], r["label"], r["change"]) for r in catalog.label_gateways(g, wanted).collect()}
    assert got == {("a", "new", "relabelled"), ("b", "same", "kept"), ("c", "c", "kept"), ("d", "d:502", "added"), ("e", "y", "added")}
    ids = [r["id"] for r in catalog.label_gateways(g, wanted).filter("change = 'added'").collect()]
    assert len(set(ids)) == 2 and min(ids) > 9


def test_deliveries_count_once_per_place(spark):
    schema = "ts_utc timestamp_ntz, host string, port int, unit int"
    at = lambda *minutes: spark.createDataFrame([(ts(f"2024-01-02 10:0{m}:00"), "a", 502, 1) for m in minutes], schema)
    got = quality.delivery_audit({"file": at(0, 0, 1, 2), "run": at(1), "replay": at(3), "store": at(0, 3, 4)}).collect()
    assert [tuple(r)[1:] for r in got] == [("a:502", 3, 1, 1, 3, 2, 2)]


def test_bars_add_up_to_the_hourly_profile(spark, odd_dir):
    bars = jobs.chart_bar_readings(spark, odd_dir)
    sums = bars.groupBy("parking_slot", "hour_start").agg(F.coalesce(F.sum("energy_kwh"), F.lit(0)).cast("decimal(24,4)").alias("kwh"))
    profile = jobs.parking_slot_profile(spark, odd_dir).select("parking_slot", "hour_start", "kwh")
    assert sums.exceptAll(profile).count() == profile.exceptAll(sums).count() == 0


def test_corrections_are_the_difference_of_two_whole_billings(spark, small_dir):
    t = Tables(spark, small_dir)
    new = catalog.patch_meters(t.meters, t.meter_changes)[0], catalog.upsert_pricing(t.tariff_prices, t.price_changes)[0]
    bill = lambda m, p: {tuple(r)[:3]: tuple(r)[3:] for r in Billing(t.meter_readings, m, p, jobs.BILLING_MONTHS).invoices().select(
        "meter_id", "year", "month", "total_energy_from_periods_kwh", "invoice_total").collect()}
    before, after, none = bill(t.meters, t.tariff_prices), bill(*new), (None, None)
    want = {k: (before.get(k, none), after.get(k, none)) for k in before | after if before.get(k) != after.get(k)}
    got = jobs.rebill_corrections(spark, small_dir).collect()
    assert {tuple(r)[:3]: ((r["old_kwh"], r["old_total"]), (r["new_kwh"], r["new_total"])) for r in got} == want and want
    assert all(r["difference"] == (r["new_total"] or 0) - (r["old_total"] or 0) for r in got)
