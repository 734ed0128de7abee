"""Hand-computed series, dashboard and load cases."""

from decimal import Decimal

from builders import gateways, meters, readings, ts
from meterflow.operators import consumption as C
from meterflow.operators import quality as Q
from meterflow.runtime import new_work_dir

START, END = "2024-01-01 00:00:00", "2024-02-01 00:00:00"


def test_series_null_counter_breaks_chain(spark):
    # 10, NULL, 14, 15: only 14 -> 15 survives in the series
    r = readings(spark, [(1, "2024-01-02 10:00:00", 1, 1, 7, 10.0), (2, "2024-01-02 10:15:00", 1, 1, 7, None),
                         (3, "2024-01-02 10:30:00", 1, 1, 7, 14.0), (4, "2024-01-02 10:45:00", 1, 1, 7, 15.0)])
    m = meters(spark, [(7, 1, 1, "A", 1.0)])
    sel = C.select_readings(r, m, START, END)
    s = C.energy_series(sel, C.series_labels(sel), "15min").collect()
    assert sum(x["kwh"] for x in s) == Decimal("1.0000")


def test_series_steps_are_not_merged_into_few_tasks(spark):
    # Small as they are once compressed, readings take much memory to sort.
    r = readings(spark, [(i, f"2024-01-{2 + i % 20:02} 10:{i // 20:02}:00", 1, 1, 7, float(i // 20)) for i in range(400)])
    sel = C.select_readings(r, meters(spark, [(7, 1, 1, "A", 1.0)]), START, END)
    steps = C.series_steps(sel, C.series_labels(sel))
    assert steps.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1
    assert steps.count() == 400


def test_labels_number_repeats(spark):
    r = readings(spark, [(1, "2024-01-02 10:15:00", 1, 1, 7, 1.0), (2, "2024-01-02 10:15:00", 1, 2, 8, 1.0)])
    m = meters(spark, [(7, 1, 1, "A", 1.0), (8, 1, 2, "A", 1.0)])
    labels = {(x["gateway_id"], x["unit_id"]): x["label"] for x in C.series_labels(C.select_readings(r, m, START, END)).collect()}
    assert labels == {(1, 1): "A", (1, 2): "A (2)"}
    h = C.hourly_energy(r, m, START, END).collect()
    assert {x["slot"] for x in h} == {"A"}


def test_dashboard_hour_ignores_minutes_zero_and_one(spark):
    # 0, 1, 2, 3, 4 at 10:00, 10:15, 10:30, 10:45, 11:00 -> hour 10 gets 3 - 1 = 2
    r = readings(spark, [(i + 1, f"2024-01-02 {10 + (i * 15) // 60}:{(i * 15) % 60:02d}:00", 1, 1, 7, float(i)) for i in range(5)])
    m = meters(spark, [(7, 1, 1, "A", 1.0)])
    h = C.hourly_energy(r, m, START, END).collect()
    got = {str(x["hour_start"]): x["kwh"] for x in h}
    assert got == {"2024-01-02 10:00:00": Decimal("2.0000")}


def test_dashboard_same_minute_takes_last_reading(spark):
    # 5 at 10:15:10, 6 at 10:15:50, 9 at 10:45 -> 9 - 6 = 3
    r = readings(spark, [(1, "2024-01-02 10:15:10", 1, 1, 7, 5.0), (2, "2024-01-02 10:15:50", 1, 1, 7, 6.0),
                         (3, "2024-01-02 10:45:00", 1, 1, 7, 9.0)])
    m = meters(spark, [(7, 1, 1, "A", 1.0)])
    assert C.hourly_energy(r, m, START, END).collect()[0]["kwh"] == Decimal("3.0000")


def test_double_poll_counts_twice_for_load_once_for_active(spark):
    r = readings(spark, [(1, "2024-01-02 10:01:00", 1, 1, 7, 1.0, 3.0), (2, "2024-01-02 10:07:00", 1, 1, 7, 1.0, 3.0),
                         (3, "2024-01-02 10:08:00", 1, 9, None, 1.0, 3.0)])
    m = meters(spark, [(7, 1, 1, "A", 1.0)])
    row = C.site_load(r, m, START, END).collect()[0]
    assert row["load_kw"] == Decimal("6.000") and row["active_meters"] == 1
    approx = C.approx_active_meters(r, m, START, END).collect()[0]
    assert approx["approx_active"] == 1


def test_kpis_zero_when_empty(spark):
    r = readings(spark, [(1, "2023-01-02 10:01:00", 1, 1, 7, 1.0, 3.0)])
    m = meters(spark, [(7, 1, 1, "A", 1.0)])
    g = gateways(spark, [(1, "g", "h", 502)])
    h = C.hourly_energy(r, m, START, END)
    k = C.dashboard_kpis(h, C.site_load(r, m, START, END), C.unmapped_meters(r, m, g, START, END), m, g).collect()
    assert len(k) == 1 and k[0]["total_kwh"] == Decimal("0.000") and k[0]["gateways"] == 1 and k[0]["meters"] == 1


def test_counter_deltas_keep_negative_step_as_base(spark):
    r = readings(spark, [(1, "2024-01-02 10:00:00", 1, 1, 7, 100.0), (2, "2024-01-02 10:15:00", 1, 1, 7, 90.0),
                         (3, "2024-01-02 10:30:00", 1, 1, 7, 95.0), (4, "2024-01-02 10:30:00", 1, 1, 7, 95.0)])
    m = meters(spark, [(7, 1, 1, "A", 2.0)])
    d = {x["ingest_seq"]: (x["delta_kwh"], x["energy_kwh"]) for x in C.counter_deltas(r, m).collect()}
    assert d == {2: (Decimal("-10.00"), None), 3: (Decimal("5.00"), Decimal("10.0000")), 4: (Decimal("0.00"), Decimal("0.0000"))}


def test_chain_split_by_day_matches_one_chain(spark):
    # readings across midnight: the split chain must link the last reading of one day to the next day's first
    rows = [(i + 1, f"2024-01-0{2 + i // 4} {(i % 4) * 6:02d}:00:00", 1, 1, 7, float(i * 2)) for i in range(12)]
    r = readings(spark, rows)
    m = meters(spark, [(7, 1, 1, "A", 1.0)])
    day = C.counter_deltas(r, m, chunk="day").collect()
    hour = C.counter_deltas(r, m, chunk="hour").collect()
    assert len(day) == 11 and all(x["delta_kwh"] == Decimal("2.00") for x in day)
    assert sorted(x["ingest_seq"] for x in day) == sorted(x["ingest_seq"] for x in hour)


def test_meter_histories_follow_serials_and_counters(spark):
    at = "2024-0{}-0{} 00:00:00".format
    r = readings(spark, [
        # Serial A moves after two months, 400 kWh higher.
        (1, at(1, 1), 1, 1, None, 100.0), (2, at(1, 2), 1, 1, None, 110.0), (3, at(3, 2), 1, 2, None, 510.0), (4, at(3, 3), 1, 2, None, 520.0),
        # Two counters without a serial stop; one goes on elsewhere a month later, and only one may claim it.
        (5, at(1, 1), 1, 3, None, 900.0), (6, at(1, 1), 1, 4, None, 905.0), (7, at(2, 5), 1, 5, None, 910.0),
        # The same counter moves on once more.
        (8, at(4, 5), 1, 6, None, 912.0)])
    seen = spark.createDataFrame([("A", "h:502", 1, ts(at(1, 1)), ts(at(1, 2))), ("A", "h:502", 2, ts(at(3, 2)), ts(at(3, 3)))],
                                 "serial string, gateway string, unit int, first_seen timestamp_ntz, last_seen timestamp_ntz")
    out = Q.counter_moves(r, seen, gateways(spark, [(1, "g", "h", 502)]), meters(spark, [(1, 9, 9, "P1", 1.0)]),
                                new_work_dir(spark, "counter_moves"))
    got = [(x.history, x.position, x.unit_id, x.jump_kwh and float(x.jump_kwh), x.found_by) for x in out.orderBy("history", "position").collect()]
    assert got == [(1, 1, 1, None, None), (1, 2, 2, 400.0, "serial"), (5, 1, 3, None, None),
                   (6, 1, 4, None, None), (6, 2, 5, 5.0, "counter"), (6, 3, 6, 2.0, "counter")]
