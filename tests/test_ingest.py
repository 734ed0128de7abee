"""Ingest profiles, first-wins append and replays."""

import json

from pyspark.sql import functions as F

from builders import gateways, meters, readings
from meterflow.plans import ingest as I
from meterflow.plans.store import Store, new_batch_id
from meterflow.runtime import new_work_dir

HEADER = "timestamp_utc,gateway,unit,device_uid,volt_v,current_a,power_kw,freq_hz,pf,kwh_import,ok,error"


def _lines(spark, files):
    rows = []
    for name, lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((name, i, line))
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def _store(spark, rows=()):
    r = readings(spark, list(rows)) if rows else readings(spark, [(1, "2024-01-01 00:00:00", 1, 1, 7, 1.0)])
    g = gateways(spark, [(1, "10.0.0.1:502", "10.0.0.1", 502)])
    runs = spark.createDataFrame([], "id bigint, run_start_utc string, run_end_utc string, exit_code int, source string, "
                                 "csv_file string, log_file string, gateway_failures_json string, readings_count bigint, "
                                 "inserted_count bigint, duplicate_count bigint, log_text string")
    return Store(spark, r, g, runs, new_work_dir(spark, "test-store"))


def test_first_row_wins_even_if_it_failed_and_rerun_inserts_nothing(spark):
    files = {"s/readings_20240102.csv": [
        HEADER,
        "2024-01-02T10:00:00Z,10.0.0.1:502,1,000000000007,,,,,,,False,timed out",
        "2024-01-02T10:00:00Z,10.0.0.1:502,1,000000000007,230,1,0.2,50,1,12.5,True,",
        "2024-01-02T10:00:00Z,10.0.0.1:502,0,,,,,,,,False,gateway down",
        " 2024-01-02 10:00:00+01:00 , 10.0.0.2:502 , 3 ,,231,1,0.1,50,1,7,no,",
    ]}
    st = _store(spark)
    m = meters(spark, [(7, 1, 1, "A", 1.0)])
    out = I.csv_day_import(st, _lines(spark, files), m, new_batch_id()).collect()[0]
    assert (out["rows_seen"], out["inserted"], out["duplicates"], out["skipped"]) == (4, 2, 1, 1)
    stored = st.readings().filter(F.col("ts_utc") >= "2024-01-02").orderBy("ingest_seq").collect()
    assert [(r["unit_id"], r["ok"]) for r in stored] == [(1, False), (3, False)]
    assert st.gateways().count() == 2
    again = I.csv_day_import(st, _lines(spark, files), m, new_batch_id()).collect()[0]
    assert (again["inserted"], again["duplicates"]) == (0, 3)


def test_ragged_line_binds_by_its_field_count(spark):
    files = {"s/readings_20240103.csv": [
        "timestamp_utc,gateway,unit,device_uid,serial,volt_v,current_a,power_kw,freq_hz,pf,kwh_import,ok,error",
        "2024-01-03T10:00:00Z,10.0.0.1:502,1,230,1,50.0,50,1,99.5,True,",
    ]}
    from meterflow.sources.landed import scan_readings_csv
    r = scan_readings_csv(_lines(spark, files)).collect()[0]
    assert r["layout"] == 11 and r["power_kw"] == "50.0" and r["kwh_import"] == "99.5"
    h = scan_readings_csv(_lines(spark, files), ragged="header").collect()[0]
    assert h["power_kw"] == "1" and h["kwh_import"] in (None, "")


def _payloads(spark, bodies):
    return spark.createDataFrame([(i + 1, None, ep, b) for i, (ep, b) in enumerate(bodies)],
                                 "payload_id bigint, received_utc timestamp_ntz, endpoint string, body string")


def test_run_profile_ok_words_and_unknown_serial(spark):
    body = {"run_start_utc": "2024-01-02T10:00:00Z", "exit_code": 0, "source": "pi", "readings": [
        {"timestamp_utc": "2024-01-02T10:00:00Z", "gateway": "10.0.0.1:502", "unit": 1, "device_uid": "999999999999",
         "kwh_import": 1.5},
        {"timestamp_utc": "2024-01-02T10:00:00Z", "gateway": "10.0.0.1:502", "unit": 2, "ok": "yes", "kwh_import": 2.5},
    ]}
    st = _store(spark)
    m = meters(spark, [(7, 1, 1, "A", 1.0), (8, 1, 2, "B", 1.0)])
    # the second body is cut short on purpose, made up for the test: it must be quarantined
    p = _payloads(spark, [("/api/ingest/run", json.dumps(body)), ("/api/ingest/run", json.dumps(body)[:40])])
    res = I.run_payload_ingest(st, p, m, new_batch_id()).collect()
    assert len(res) == 1 and res[0]["inserted"] == 2 and res[0]["ledger_written"]
    stored = {r["unit_id"]: (r["meter_id"], r["ok"]) for r in st.readings().filter(F.col("ts_utc") >= "2024-01-02").collect()}
    # unknown serial gives no meter even though the address is mapped; a missing ok is false
    assert stored == {1: (None, False), 2: (8, True)}


def test_bulk_profile_missing_ok_is_true_and_address_meter(spark):
    body = {"date_local": "2024-01-02", "rows": [
        {"timestamp_utc": "2024-01-02T10:00:00Z", "gateway": "10.0.0.1:502", "unit": "1", "device_uid": "999999999999",
         "kwh_import": "1.50"},
        {"timestamp_utc": "2024-01-02T10:00:00Z", "gateway": "10.0.0.1:502", "unit": "0"},
    ]}
    st = _store(spark)
    m = meters(spark, [(7, 1, 1, "A", 1.0)])
    res = I.bulk_day_replay(st, _payloads(spark, [("/api/ingest/bulk_day", json.dumps(body))]), m, new_batch_id()).collect()[0]
    assert (res["rows_seen"], res["inserted"], res["ignored_duplicates"]) == (2, 1, 0)
    row = st.readings().filter(F.col("ts_utc") >= "2024-01-02").collect()[0]
    assert row["meter_id"] == 7 and row["ok"] is True


def test_unitless_run_readings_stay_unique_across_batches(spark):
    body = {"run_start_utc": "2024-01-02T10:00:00Z", "exit_code": 0, "source": "pi", "readings": [
        {"timestamp_utc": "2024-01-02T10:00:00Z", "gateway": "10.0.0.1:502", "device_uid": "000000000007", "kwh_import": 1.5}]}
    st = _store(spark)
    m = meters(spark, [(7, 1, 1, "A", 1.0)])
    first = I.run_payload_ingest(st, _payloads(spark, [("/api/ingest/run", json.dumps(body))]), m, new_batch_id()).collect()[0]
    again = I.run_payload_ingest(st, _payloads(spark, [("/api/ingest/run", json.dumps(body))]), m, new_batch_id()).collect()[0]
    assert (first["inserted"], again["inserted"], again["duplicates"]) == (1, 0, 1)
    assert not again["ledger_written"]
