"""Worked examples of charges, energy over a month's edge, documents and shared stores."""

import datetime as dt
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from decimal import Decimal

import pytest

from meterflow.operators import billing
from meterflow.plans import ingest as I
from meterflow.plans.store import Store, new_batch_id, stream_batch_id
from meterflow.sources import writers
from meterflow.sources.payloads import scan_run_payloads

KEY = "meter_id long, year int, month int"


def test_a_cost_is_rounded_once(spark):
    cycles = spark.createDataFrame([(1, 2026, 1)], KEY)
    monthly = spark.sql("select 1L meter_id, 2026 year, 1 month, cast(0.75 as decimal(38,6)) p1, " + ", ".join(f"cast(0 as decimal(38,6)) p{i}" for i in range(2, 7)))
    prices = spark.sql("select 2026 year, 1 month, cast(0.006666 as decimal(12,6)) p1_price, " + ", ".join(f"cast(0 as decimal(12,6)) p{i}_price" for i in range(2, 7))
                       + ", cast(0 as decimal(12,6)) capacity_fee, cast(0 as decimal(12,6)) admin_fee")
    assert billing.invoice_charges(cycles, monthly, prices).first()["p1_cost"] == Decimal("0.00")


def test_a_repeated_first_reading_sets_the_base_only_in_its_month(spark):
    rows = [(1, dt.datetime(2026, 1, 20, 10), 1, 10.0), (2, dt.datetime(2026, 1, 20, 10), 1, 12.0), (3, dt.datetime(2026, 2, 2, 10), 1, 15.0)]
    readings = spark.createDataFrame(rows, "ingest_seq long, ts_utc timestamp_ntz, meter_id long, kwh_import double")
    meters = spark.createDataFrame([(1, True, 1.0)], "id long, is_active boolean, multiplier double")
    steps = billing.counter_steps(readings, meters).filter("energy is not null").collect()
    assert [(r["month"], float(r["energy"])) for r in steps if r["month"] == 2] == [(2, 3.0)]


def _store(spark, patience=300.0):
    return Store(spark, None, None, None, f"{spark.conf.get('spark.checkpoint.dir')}/{uuid.uuid4().hex}", patience)


def test_batches_of_all_writers_share_one_order(spark):
    store, ids = _store(spark), []
    for name in (stream_batch_id(0, "one"), "again", stream_batch_id(0, "two"), "again"):
        with store.batch(name) as batch:
            ids.append(batch)
            with store.batch(batch) as same:
                assert same == batch and store.finished(name) != batch
        assert store.finished(stream_batch_id(0, "one")) == ids[0]
    assert [x[:12] for x in ids] == [f"{i:012d}" for i in range(1, 5)]


def test_one_batch_runs_at_a_time(spark):
    store, inside, seen = _store(spark), [], []

    def write(name):
        with store.batch(name) as batch:
            inside.append(name)
            seen.append(len(inside))
            time.sleep(0.1)
            inside.remove(name)
        return batch

    with ThreadPoolExecutor(6) as threads:
        assert len(set(threads.map(write, "abcdef"))) == 6
    assert seen == [1] * 6


def test_a_dead_batch_does_not_count(spark):
    store = _store(spark, patience=1)
    with pytest.raises(ValueError):
        with store.batch("fails") as batch:
            store.write_table("t", spark.range(3), batch)
            raise ValueError
    silent = store._begin("falls silent")      # as if its process had been killed
    store.write_table("t", spark.range(3), silent)
    with store.batch("next") as batch:
        store.write_table("t", spark.range(2), batch)
    assert batch > silent and store._appended("t", None).count() == 2
    with pytest.raises(RuntimeError):
        with store.batch("late") as batch:
            store.files.rename(f"batches/running/{batch[:12]}", f"batches/dead/{batch[:12]}-silent")


def test_files_without_data_are_counted(spark):
    lines = spark.createDataFrame([("a/readings_1.csv",), ("a/readings_2.csv",)], "file_name string")
    outcomes = spark.createDataFrame([("a/readings_1.csv", "inserted")], "file_name string, outcome string")
    assert {r["file_name"]: r["rows_seen"] for r in I.per_file_counts(outcomes, lines).collect()} == {"a/readings_1.csv": 1, "a/readings_2.csv": 0}


def test_posted_power_may_have_its_short_name(spark):
    body = '{"readings": [{"gateway": "g:1", "unit": 1, "pow_kw": 1.5}, {"power_kw": 2}]}'      # made up
    posted = [(1, "/api/ingest/run", None, body), (2, "/api/ingest/bulk_day", None, body.replace("readings", "rows"))]
    rows = scan_run_payloads(spark.createDataFrame(posted, "payload_id long, endpoint string, received_utc timestamp, body string"))
    assert [r["power_kw"] for r in rows.orderBy("payload_id", "item_index").collect()] == ["1.5", "2", None, "2"]      # only in runs


@pytest.mark.parametrize("text", ['said "no", then, left', "two\nlines, \r\n and \"more\"\n"])      # made up
def test_day_files_keep_any_error_text(spark, text):
    reading = spark.sql("select 1L ingest_seq, timestamp_ntz'2026-01-01 10:00' ts_utc, 1L gateway_id, 1 unit_id, 1L meter_id, 1D volt_v, 1D current_a, 1D power_kw, "
                        "1D freq_hz, 1D pf, 1D kwh_import, false ok, :t error", args={"t": text})
    gateways, meters = spark.sql("select 1L id, 'h' host, 502 port"), spark.sql("select 1L id, '' device_id, '7' device_uid")
    out = f"{spark.conf.get('spark.checkpoint.dir')}/{uuid.uuid4().hex}"
    assert writers.write_daily_readings(reading, gateways, meters, out).first()["error"] == text
    assert '"' + text.replace('"', '""') + '"' in spark.read.text(out, wholetext=True).first()["value"]


@pytest.fixture
def statement(spark):
    invoice = spark.sql("select 1L meter_id, 2026 year, 1 month, '<b>&' slot_code, 'O''Neil' owner_name, null parking_slot, 'UTC' timezone, 5 previous_month_end_reading_kwh, "
                        "5 month_start_baseline_reading_kwh, 9 current_month_end_reading_kwh, 4 total_energy_kwh, 4 total_energy_from_periods_kwh, 1 capacity_fee, 2 admin_fee, "
                        "3.52 invoice_total, 0.52 energy_cost_total")
    by_period = spark.sql("select 1L meter_id, 2026 year, 1 month, 'P1' period, 4 kwh")
    peaks = spark.sql("select 1L meter_id, 2026 year, 1 month, 'P1' period, 7.25 max_kw")
    daily = spark.sql("select 1L meter_id, 2026 year, 1 month, explode(array(date'2026-01-01', date'2026-01-02')) day, " + ", ".join(f"0 p{i}_kwh" for i in range(2, 7))
                      + ", 1 p1_kwh, 2 total_kwh")
    return writers.invoice_documents(invoice, by_period, peaks, daily).first()["html"]


def test_statement_escapes_names_and_shows_the_figures(statement):
    assert "&lt;b&gt;&amp;" in statement and "<b>&" not in statement and "O&#x27;Neil" in statement
    assert "<h1>3.52 EUR</h1>" in statement
    assert "<td>P1</td><td>4.000</td><td>7.250</td><td></td>" in statement
    assert "<td>Energy</td><td></td><td></td><td>0.52</td>" in statement
    assert statement.count("class='P1' style='width:50.0%'") == 2
