"""Register edits, price tables, mappings, the run ledger views and probe logs."""

from datetime import datetime

from builders import gateways, meters
from meterflow.operators import catalog as CT
from meterflow.operators import monitoring as M
from meterflow.sources import landed as L

RUNS = ("id bigint, run_start_utc string, run_end_utc string, exit_code int, source string, csv_file string, "
        "log_file string, gateway_failures_json string, readings_count bigint, inserted_count bigint, "
        "duplicate_count bigint, log_text string")


def _lines(spark, files):
    return spark.createDataFrame([(n, i, x) for n, ls in files.items() for i, x in enumerate(ls, 1)],
                                 "file_name string, line_no int, line string")


def test_patch_meters_order_clear_and_reject(spark):
    m = meters(spark, [(1, 1, 1, "A", 1.0), (2, 1, 2, "B", 2.0)])
    ch = spark.createDataFrame([
        (1, datetime(2024, 1, 1), 1, [("slot_code", "X"), ("slot_code", "Y"), ("colour", "red")]),
        (2, datetime(2024, 1, 2), 1, [("multiplier", None), ("is_active", None)]),
        (3, datetime(2024, 1, 3), 2, [("multiplier", "abc"), ("slot_code", "Z")]),
        (4, datetime(2024, 1, 4), 2, [("is_active", "OFF"), ("owner_name", None)]),
        (5, datetime(2024, 1, 5), 99, [("slot_code", "Q")]),
    ], "change_id bigint, requested_utc timestamp_ntz, meter_id bigint, changes array<struct<field:string,value:string>>")
    patched, unknown = CT.patch_meters(m, ch)
    got = {x["id"]: (x["slot_code"], x["multiplier"], x["is_active"]) for x in patched.collect()}
    assert got == {1: ("Y", None, False), 2: ("B", 2.0, False)}
    assert [x["change_id"] for x in unknown.collect()] == [5]


def test_upsert_pricing_replaces_whole_rows(spark):
    cols = "p1_price double, p2_price double, p3_price double, p4_price double, p5_price double, p6_price double, " \
           "capacity_fee double, admin_fee double"
    p = spark.createDataFrame([(1, 2024, 1, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 5.0, 2.0)], "id bigint, year int, month int, " + cols)
    c = spark.createDataFrame([
        (1, datetime(2024, 1, 1), 2024, 1, 0.5, None, None, None, None, None, None, None),
        (2, datetime(2024, 1, 2), 2024, 13, 0.5, None, None, None, None, None, None, None),
        (3, datetime(2024, 1, 3), 2024, 1, 0.7, None, None, None, None, None, 3.0, None),
        (4, datetime(2024, 1, 3), 2024, 2, None, None, None, None, None, None, None, 1.5),
    ], "change_id bigint, requested_utc timestamp_ntz, year int, month int, " + cols)
    prices, rejected = CT.upsert_pricing(p, c)
    got = {(x["year"], x["month"]): (x["p1_price"], x["p2_price"], x["capacity_fee"], x["admin_fee"]) for x in prices.collect()}
    assert got == {(2024, 1): (0.7, 0.0, 3.0, 0.0), (2024, 2): (0.0, 0.0, 0.0, 1.5)}
    assert [x["change_id"] for x in rejected.collect()] == [2]


def test_mapping_layouts_and_import(spark):
    # fleet mapping files made up for the test (owner names are invented)
    files = {
        "s/mapping/a.csv": ["gateway_host,gateway_port,unit_id,slot_code,description,phase,status",
                            " 10.0.0.1 ,,1, P1 ,,,", "10.0.0.1,502,x,P2,,,Activo", ",,,,,,"],
        "s/mapping/b.csv": ["id,match_key,slot_code,description,status", "1,10.0.0.1:502|3,P3,d,Desactivado"],
        "s/mapping/c.csv": ["gateway_host,gateway_port,unit_id,slot_code,description,phase,status,multiplier,owner_name,"
                            "parking_slot,is_active,device_uid",
                            "10.0.0.1,502,1,N1,,,,2,Ann,S1,inactive,000000000001",
                            "10.0.0.1,502,1,N2,,,,,,,,",
                            "10.0.0.1,502,5,N5,,,,abc,,,yes,",
                            "10.9.9.9,502,1,Z,,,,,,,1,"],
    }
    mp = L.scan_meter_mapping(_lines(spark, files))
    rows = {(x["file_name"][-5:], x["line_no"]): x for x in mp.collect()}
    assert rows[("a.csv", 2)]["gateway_host"] == "10.0.0.1" and rows[("a.csv", 2)]["gateway_port"] == 502
    assert rows[("a.csv", 2)]["status"] == "Activo" and rows[("a.csv", 3)]["unit_id"] is None
    assert ("a.csv", 4) not in rows
    assert rows[("b.csv", 2)]["unit_id"] == 3 and rows[("b.csv", 2)]["status"] == "Desactivado"
    assert rows[("c.csv", 2)]["is_active"] is False and rows[("c.csv", 4)]["multiplier"] is None
    g = gateways(spark, [(1, "g", "10.0.0.1", 502)])
    m = meters(spark, [(4, 1, 1, "OLD", 1.0), (3, 1, 1, "OLDER", 1.0)])
    out = CT.mapping_import(m, g, mp).collect()
    # the last template row for unit 1 wins and updates the lowest id (3); NULL fields keep stored values
    unit1 = sorted((x["slot_code"], x["multiplier"], x["added"]) for x in out if x["unit_id"] == 1)
    assert unit1 == [("N2", 1.0, False), ("OLD", 1.0, False)]
    added = [x for x in out if x["added"]]
    assert len(added) == 1 and added[0]["unit_id"] == 5 and added[0]["is_active"] is True and added[0]["slot_code"] == "N5"
    seeded = {(x["gateway_id"], x["unit_id"]): x["status"] for x in CT.seed_topology(g, mp).collect()}
    assert len(seeded) == 32 and set(seeded.values()) == {"Desactivado"}


def test_gateway_status_recent_runs_and_last_poll(spark):
    # a made-up run ledger; the second failure list is cut short on purpose
    runs = spark.createDataFrame([
        (1, "2024-01-02T10:00:00Z", None, 0, "pi", None, "logs/probe_a.log", '[{"gateway": "10.0.0.1:502", "unit": "3"}]',
         3, 3, 0, "line1\nline2\n"),
        (2, "2024-01-02T10:30:00Z", None, None, "pi", None, " ", '[{"gateway": "10.0.0.2:502", "unit": 1, "error": "x"}',
         3, 1, 2, None),
        (3, "2024-01-02T10:30:00Z", None, 0, "pi", None, "probe_b.log", None, 3, 2, 1, "b1\r\nb2"),
    ], RUNS)
    g = gateways(spark, [(1, "g1", "10.0.0.1", 502), (2, "g2", "10.0.0.2", 502)])
    st = {x["gateway_id"]: (x["ok"], x["last_run_start_utc"]) for x in M.gateway_status(runs, g).collect()}
    assert st == {1: (True, "2024-01-02T10:30:00Z"), 2: (True, "2024-01-02T10:30:00Z")}
    rr = M.recent_runs(runs).collect()
    assert [x["id"] for x in rr] == [3, 2, 1] and rr[1]["gateway_failures"] == [] and rr[2]["gateway_failures"][0]["unit"] == 3
    lp = M.last_poll(runs).collect()[0]
    assert (lp["last_poll_utc"], lp["inserted"]) == ("2024-01-02T10:30:00Z", 2)
    lines = _lines(spark, {"s/logs/probe_a.log": ["f1", "f2"], "s/readings_20240102.csv": ["x"]})
    cat = [(x["position"], x["name"], x["source"]) for x in M.log_catalog(lines, runs).orderBy("position").collect()]
    assert cat == [(1, "probe_a.log", "file"), (2, "probe_b.log", "db")]
    tails = sorted((x["name"], x["line_index"], x["line"], x["source"]) for x in M.log_tails(lines, runs, M.log_catalog(lines, runs)).collect())
    assert tails == [("probe_a.log", 1, "f1", "file"), ("probe_a.log", 2, "f2", "file"),
                     ("probe_b.log", 1, "b1", "db"), ("probe_b.log", 2, "b2", "db")]


def test_probe_log_lines_take_their_runs(spark):
    lines = _lines(spark, {"s/logs/probe_x.log": [
        "[GATEWAY OPEN] g", "2024-01-02T10:00:00Z g u=01", "=== RUN 2024-01-02T10:00:00Z ===", "[ingest] ok", "  ",
        "2024-01-02T10:30:00Z g u=01", "=== RUN 2024-01-02T10:30:00Z ===", "[finalize] done", "tail without marker"]})
    got = [(x["line_no"], x["run_start"], x["kind"]) for x in L.split_probe_logs(lines, block=2).orderBy("line_no").collect()]
    a, b = "2024-01-02T10:00:00Z", "2024-01-02T10:30:00Z"
    assert got == [(1, a, "probe"), (2, a, "probe"), (3, a, "marker"), (4, a, "ingest"), (6, b, "probe"), (7, b, "marker"),
                   (8, b, "finalize"), (9, None, "probe")]


def test_run_failures_and_outage_placeholders(spark):
    import json
    # made-up run bodies: a run with one real failure, a text "false" that must not count and a
    # gateway-wide unit 0 failure; then a failed run that only carries a placeholder
    ok_run = {"run_start_utc": "t1", "exit_code": 0, "source": "pi", "readings": [
        {"gateway": "g1:502", "unit": 2, "ok": False, "error": "timed out"},
        {"gateway": "g1:502", "unit": 3, "ok": "false", "error": "x"},
        {"gateway": "g2:502", "unit": 0, "ok": False, "error": "down"},
        {"gateway": "g2:502", "unit": 1, "ok": True}]}
    failed = {"run_start_utc": "t2", "exit_code": 1, "source": "pi", "readings": [
        {"gateway": "g1:502", "unit": 1, "ok": False, "error": "collector_timeout_or_error"}]}
    pay = spark.createDataFrame([(1, None, "/api/ingest/run", json.dumps(ok_run)), (2, None, "/api/ingest/run", json.dumps(failed)),
                                 (3, None, "/api/ingest/run", "{not json")],
                                "payload_id bigint, received_utc timestamp_ntz, endpoint string, body string")
    rf = {x["payload_id"]: [(f["gateway"], f["unit"], f["error"]) for f in x["failures"]] for x in M.run_failures(pay).collect()}
    assert rf == {1: [("g1:502", 2, "timed out")], 2: [("g1:502", 1, "collector_timeout_or_error")]}
    op = sorted((x["payload_id"], x["gateway"], x["timestamp_utc"], x["present"]) for x in M.outage_placeholders(pay).collect())
    assert op == [(2, "g1:502", "t2", True), (2, "g2:502", "t2", False)]
