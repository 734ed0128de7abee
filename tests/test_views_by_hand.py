"""Grids, rankings, lists and hygiene views on a few rows, with results worked out by hand."""

from decimal import Decimal

import pytest

from builders import gateways, meters, readings, ts
from meterflow.operators import catalog as CT
from meterflow.operators import consumption as C
from meterflow.operators import monitoring as M
from meterflow.operators import quality as Q
from meterflow.operators import readings as RD

DAY, NEXT = "2024-01-02 00:00:00", "2024-01-03 00:00:00"


@pytest.fixture(scope="module")
def series(spark):
    rows = [(ts(DAY), "A", "1.0005"), (ts(DAY), "b", "2"), (ts(NEXT), "B", "7"), (ts(NEXT), "bucket_start", "3"), (ts(NEXT), "A", "0")]
    return spark.createDataFrame([(t, x, Decimal(k)) for t, x, k in rows], "bucket_start timestamp_ntz, label string, kwh decimal(24,4)")


def test_grid_holds_every_day_and_label(series):
    got = {(str(r.bucket_start), r.label): str(r.kwh) for r in C.energy_matrix(series).collect()}
    assert got == {(DAY, "A"): "1.001", (DAY, "b"): "2.000", (DAY, "B"): "0.000", (DAY, "bucket_start"): "0.000",
                   (NEXT, "A"): "0.000", (NEXT, "b"): "0.000", (NEXT, "B"): "7.000", (NEXT, "bucket_start"): "3.000"}


def test_table_has_a_column_for_each_chosen_label(series):
    table = C.energy_table(series, ["b", "A", "B", "bucket_start", "none", "A"])
    assert table.columns == ["bucket_start", "b", "A", "B #2", "bucket_start #2", "none"]
    assert {str(r[0]): [str(x) for x in r[1:]] for r in table.collect()} == {
        DAY: ["2.000", "1.001", "0.000", "0.000", "0.000"], NEXT: ["0.000", "0.000", "7.000", "3.000", "0.000"]}
    assert C.energy_table(series, []).count() == 2 and C.energy_table(series.limit(0), ["A"]).count() == 0
    assert C.top_labels(series, 3) == ["B", "bucket_start", "b"]


def test_slots_rank_by_energy_and_fill_every_hour(spark):
    start, end = "2024-01-02 10:00:00", "2024-01-02 12:00:00"
    hourly = spark.createDataFrame([(ts(start), "A", Decimal(1)), (ts(start), "B", Decimal(2)), (ts("2024-01-02 11:00:00"), "A", Decimal(1)),
                                    (ts(start), "C", Decimal(5))], "hour_start timestamp_ntz, slot string, kwh decimal(24,4)")
    ranks = C.rank_slots(hourly)
    assert {r.slot: (r["rank"], int(r.total_kwh)) for r in ranks.collect()} == {"C": (1, 5), "A": (2, 2), "B": (3, 2)}
    got = {(r.hour_start.hour, r.slot): (r["rank"], int(r.kwh)) for r in C.hourly_matrix(hourly, ranks, start, end).collect()}
    assert got == {(10, "A"): (2, 1), (10, "B"): (3, 2), (10, "C"): (1, 5), (11, "A"): (2, 1), (11, "B"): (3, 0), (11, "C"): (1, 0)}


def test_newest_readings_show_every_meter_at_their_address(spark):
    r = readings(spark, [(1, DAY, 1, 1, 7, 1.0), (2, NEXT, 1, 1, 7, 2.0), (3, NEXT, 1, 2, None, 3.0)])
    m = meters(spark, [(7, 1, 1, "A", 1.0), (8, 1, 1, "B", 1.0)])
    assert [(x.ingest_seq, x.address_meter_id, x.slot_code) for x in C.latest_readings(r, m, 3).collect()] == [(3, None, None), (2, 7, "A"), (2, 8, "B")]


def test_stamped_and_present_meters_of_an_address(spark):
    r = readings(spark, [(1, DAY, 1, 1, 7, 1.0), (2, DAY, 1, 2, 7, 1.0), (3, DAY, 9, 9, None, 1.0)])
    m = meters(spark, [(7, 1, 1, "A", 1.0), (8, 1, 2, "B", 1.0)])
    got = {x.ingest_seq: x.address_meter_id for x in RD.resolve_meter_by_address(r, m).collect()}
    assert got == {1: 7, 2: 8, 3: None}


def test_lists_count_meters_and_readings(spark):
    g = gateways(spark, [(1, "north", "h", 502), (2, "south", "h", 503)])
    m = meters(spark, [(7, 1, 1, "B", 1.0), (8, 1, 2, None, 1.0), (9, 1, 3, "A", 1.0, False), (10, None, None, "A", 1.0)])
    r = readings(spark, [(1, DAY, 1, 1, 7, 1.0), (2, DAY, 1, 2, 8, None, None, False), (3, DAY, None, 1, None, 1.0)])
    assert {x.id: x.billable_rank for x in CT.list_meters(m).collect()} == {8: 1, 10: 2, 7: 3, 9: None}
    assert {x.id: x.meters for x in CT.list_gateways(g, m).collect()} == {1: 3, 2: 0}
    assert {x.gateway_id: (x.meters, x.readings, x.ok_readings) for x in M.fleet_summary(g, m, r).collect()} == {1: (3, 2, 1), 2: (0, 0, 0)}


def test_usage_resets_and_unmapped_use(spark):
    # Meter 7 is set back from 10 to 2; meter 8 uses too little; nobody owns unit 3.
    r = readings(spark, [(1, DAY, 1, 1, 7, 10.0), (2, "2024-01-02 01:00:00", 1, 1, 7, 2.0), (3, "2024-01-02 02:00:00", 1, 1, 7, 3.0), (4, DAY, 1, 2, 8, 5.0),
                         (5, "2024-01-02 01:00:00", 1, 2, 8, 5.25), (6, DAY, 1, 3, None, 4.0), (7, "2024-01-02 01:00:00", 1, 3, None, 6.0)])
    m = meters(spark, [(7, 1, 1, "A", 2.0), (8, 1, 2, "B", 1.0)])
    assert [(x.meter_id, float(x.usage_kwh)) for x in Q.consuming_meters(r, m, DAY, NEXT).collect()] == [(7, 2.0)]
    assert [(x.ingest_seq, float(x.previous_kwh), float(x.kwh)) for x in Q.counter_resets(r).collect()] == [(2, 10.0, 2.0)]
    bills = spark.createDataFrame([(7, 2024, 1, 0.5), (8, 2024, 1, 0.01), (9, 2024, 1, None)], "meter_id bigint, year int, month int, validation_gap_kwh double")
    found = {(x.kind, x.meter_id, x.unit_id, x.ingest_seq, float(x.value)) for x in Q.validation_findings(r, m, bills, DAY, NEXT).collect()}
    assert found == {("unmapped_consumer", None, 3, None, 2.0), ("invoice_gap", 7, None, None, 0.5), ("counter_reset", 7, None, 2, -8.0)}


def test_a_month_starts_where_the_last_one_ended(spark):
    bills = spark.createDataFrame([(7, 2023, 12, 1.0, 5.0), (7, 2024, 1, 5.0, 9.0), (7, 2024, 2, 8.0, 9.0), (7, 2024, 3, None, None)],
                                  "meter_id bigint, year int, month int, month_start_baseline_reading_kwh double, current_month_end_reading_kwh double")
    assert {x.month: x.continuous for x in Q.month_continuity(bills, (2023, 12)).collect()} == {1: True, 2: False, 3: None}


def test_late_and_repeated_readings(spark):
    # The third arrives two hours behind the second, in the next block of numbers; the fourth is just under an hour late.
    r = readings(spark, [(1, DAY, 1, 1, 7, 1.0), (2, "2024-01-02 03:00:00", 1, 1, 7, 2.0), (5, "2024-01-02 01:00:00", 1, 1, 7, 2.0),
                         (6, "2024-01-02 02:00:01", 1, 1, 7, 2.0), (7, DAY, 1, 1, 7, 1.0), (8, "2024-01-02 03:00:00", 1, 1, 7, None), (9, NEXT, 1, None, 7, 1.0), (10, NEXT, 1, None, 7, 1.0)])
    assert {str(x.day): (x.readings, x.late, x.max_lag_seconds) for x in M.late_arrivals(r, block=4).collect()} == {"2024-01-02": (6, 2, 10800), "2024-01-03": (2, 0, None)}
    assert {x.first_seq: (x.copies, x.conflicting) for x in M.duplicate_readings(r).collect()} == {1: (2, False), 2: (2, True)}


def test_serials_are_followed_over_addresses(spark):
    rows = [("a.csv", "S", "h", 502, 1, ts(DAY)), ("a.csv", "S", "h", 502, 1, ts(NEXT)), ("b.csv", "S", "h", 502, 2, ts(NEXT)), ("b 2.csv", "S", "h", 502, 3, ts(NEXT)),
            ("a.csv", None, "h", 502, 1, ts(DAY)), ("a.csv", "T", None, 502, 1, ts(DAY))]
    seen = Q.serial_address_history(spark.createDataFrame(rows, "file_name string, serial string, host string, port int, unit int, ts_utc timestamp_ntz"))
    assert {(x.serial, x.gateway, x.unit): (str(x.first_seen), str(x.last_seen), x.rows, x.addresses) for x in seen.collect()} == {
        ("S", "h:502", 1): (DAY, NEXT, 2, 2), ("S", "h:502", 2): (NEXT, NEXT, 1, 2)}
