"""Hand-computed billing cases."""

from decimal import Decimal

from builders import meters, prices, readings
from meterflow.operators import billing as B
from meterflow.runtime import new_work_dir


def _bill(spark, rows, mult=1.0, months=((2024, 1),), price_rows=None):
    r = readings(spark, rows)
    m = meters(spark, [(7, 1, 1, "A", mult)])
    p = prices(spark, price_rows or [(1, 2024, 1, 0.30, 0.25, 0.20, 0.15, 0.12, 0.10, 5.0, 2.0)])
    return B.Billing(r, m, p, list(months), "Europe/Madrid")


def _kwh(b, period=None):
    rows = b.energy_by_period().collect()
    return {r["period"]: r["kwh"] for r in rows} if period is None else {r["period"]: r["kwh"] for r in rows}[period]


def test_null_counter_is_bridged(spark):
    # 10, NULL, 14, 15 inside January: billing bridges the gap -> 5
    b = _bill(spark, [(1, "2024-01-02 02:00:00", 1, 1, 7, 10.0), (2, "2024-01-02 03:00:00", 1, 1, 7, None),
                      (3, "2024-01-02 04:00:00", 1, 1, 7, 14.0), (4, "2024-01-02 05:00:00", 1, 1, 7, 15.0)])
    rec = b.reconcile().collect()[0]
    # the first timestamp only sets the base: 14 - 10 + 15 - 14 = 5
    assert rec["total_energy_from_periods_kwh"] == Decimal("5.000")


def test_reset_gives_negative_gap(spark):
    # 100, 110, 2, 5 with no earlier reading: periods 13, span 0, gap -13
    b = _bill(spark, [(1, "2024-01-02 02:00:00", 1, 1, 7, 100.0), (2, "2024-01-02 03:00:00", 1, 1, 7, 110.0),
                      (3, "2024-01-02 04:00:00", 1, 1, 7, 2.0), (4, "2024-01-02 05:00:00", 1, 1, 7, 5.0)])
    rec = b.reconcile().collect()[0]
    assert rec["total_energy_from_periods_kwh"] == Decimal("13.000")
    assert rec["total_energy_kwh"] == Decimal("0.000")
    assert rec["validation_gap_kwh"] == Decimal("-13.000000")


def test_baseline_from_earlier_month_with_multiplier(spark):
    # 90 two months earlier; 100 and 104 in March; multiplier 2 -> baseline 90, energy 28
    b = _bill(spark, [(1, "2024-01-10 10:00:00", 1, 1, 7, 90.0), (2, "2024-03-05 10:00:00", 1, 1, 7, 100.0),
                      (3, "2024-03-06 10:00:00", 1, 1, 7, 104.0)], mult=2.0, months=[(2024, 3)],
              price_rows=[(1, 2024, 3, 0.3, 0.25, 0.2, 0.15, 0.12, 0.1, 5.0, 2.0)])
    base = b.baselines().collect()[0]
    assert base["previous_end_kwh"] == Decimal("90.000") and base["baseline_kwh"] == Decimal("90.000")
    assert b.reconcile().collect()[0]["total_energy_kwh"] == Decimal("28.000")


def test_empty_month_pays_fees(spark):
    b = _bill(spark, [(1, "2023-12-10 10:00:00", 1, 1, 7, 90.0)])
    base = b.baselines().collect()[0]
    assert base["baseline_kwh"] == Decimal("90.000") and base["end_kwh"] is None
    inv = b.invoices().collect()[0]
    assert inv["invoice_total"] == Decimal("7.00")


def test_charges_round_each_period(spark):
    # P1: 10 kWh at 0.30 (Tuesday 10:00 local); P6: 20 kWh at 0.10 (Saturday) -> energy 5.00, total 12.00
    b = _bill(spark, [(1, "2024-01-09 08:30:00", 1, 1, 7, 0.0), (2, "2024-01-09 09:30:00", 1, 1, 7, 10.0),
                      (3, "2024-01-13 09:30:00", 1, 1, 7, 30.0)])
    ch = b.charges().collect()[0]
    assert ch["p1_cost"] == Decimal("3.00") and ch["p6_cost"] == Decimal("2.00")
    assert ch["energy_cost_total"] == Decimal("5.00") and ch["invoice_total"] == Decimal("12.00")


def test_all_six_periods_listed_and_days_complete(spark):
    b = _bill(spark, [(1, "2024-01-02 02:00:00", 1, 1, 7, 1.0), (2, "2024-01-02 03:00:00", 1, 1, 7, 2.0)])
    assert sorted(_kwh(b)) == ["P1", "P2", "P3", "P4", "P5", "P6"]
    days = b.daily_breakdown().collect()
    assert len(days) == 31
    assert sum(d["total_kwh"] for d in days) == Decimal("1.000")


def test_month_bounds_follow_local_midnight(spark):
    m = meters(spark, [(7, 1, 1, "A", 1.0)])
    c = B.billing_cycles(m, [(2026, 3), (2025, 10)]).collect()
    got = {(r["year"], r["month"]): (str(r["start_utc"]), str(r["end_utc"])) for r in c}
    assert got[(2026, 3)] == ("2026-02-28 23:00:00", "2026-03-31 22:00:00")
    assert got[(2025, 10)] == ("2025-09-30 22:00:00", "2025-10-31 23:00:00")


def test_bad_month_rejected(spark):
    import pytest
    m = meters(spark, [(7, 1, 1, "A", 1.0)])
    with pytest.raises(ValueError):
        B.billing_cycles(m, [(2026, 13)])


def test_tariff_hours_and_holidays(spark):
    r = readings(spark, [(1, "2024-01-02 06:59:00", 1, 1, 7, 1.0), (2, "2024-01-02 07:00:00", 1, 1, 7, 1.0),
                         (3, "2024-01-02 09:00:00", 1, 1, 7, 1.0), (4, "2024-03-29 10:00:00", 1, 1, 7, 1.0),
                         (5, "2024-03-28 10:00:00", 1, 1, 7, 1.0)])
    got = {x["ingest_seq"]: x["period"] for x in B.assign_tariff_period(r).collect()}
    assert got == {1: "P6", 2: "P2", 3: "P1", 4: "P6", 5: "P2"}


def test_inactive_meter_not_billed_whatever_status(spark):
    m = meters(spark, [(7, 1, 1, "A", 1.0, True, "Desactivado"), (8, 1, 2, "B", 1.0, False, "Activo")])
    ids = {r["meter_id"] for r in B.billing_cycles(m, [(2024, 1)]).collect()}
    assert ids == {7}


def test_shared_costs_add_up_to_the_cent(spark):
    from meterflow.operators import shared_costs as SC
    r = readings(spark, [(1, "2024-01-09 08:30:00", 1, 1, 7, 0.0), (2, "2024-01-09 09:30:00", 1, 1, 7, 10.0),
                         (3, "2024-01-09 08:30:00", 1, 2, 8, 0.0), (4, "2024-01-09 09:30:00", 1, 2, 8, 20.0),
                         (5, "2024-01-09 08:30:00", 1, 3, 9, 0.0), (6, "2024-01-09 09:30:00", 1, 3, 9, 0.0)])
    m = meters(spark, [(7, 1, 1, "A", 1.0), (8, 1, 2, "B", 1.0), (9, 1, 3, "C", 1.0)])
    p = prices(spark, [(1, 2024, 1, 0.30, 0.25, 0.20, 0.15, 0.12, 0.10, 5.0, 2.0)])
    b = B.Billing(r, m, p, [(2024, 1), (2024, 2)], "Europe/Madrid")
    # The site's own meter draws 15 kW in P1 in January, where 10 kW are contracted, and 50 kW on Sunday.
    site = readings(spark, [(7, "2024-01-09 09:15:00", 2, 1, 1, None, 15.0), (8, "2024-01-07 09:15:00", 2, 1, 1, None, 50.0), (9, "2024-02-06 09:15:00", 2, 1, 1, None, 90.0)])
    costs = spark.createDataFrame([(2024, 1, *[10.0] * 5, 60.0, *[2.0] * 6, 100.0, 10.0)], "year int, month int, " + ", ".join(
        f"p{i}_{c} double" for c in ("contracted_kw", "excess_price") for i in range(1, 7)) + ", capacity_cost double, admin_cost double")
    lines = SC.site_cost_lines(site, meters(spark, [(1, 2, 1, None, 1.0, False)]), 1, costs, [(2024, 1), (2024, 2)], "Europe/Madrid")
    assert {x["line"]: float(x["total"]) for x in lines.collect()} == {**{f"P{i}": 0.0 for i in range(2, 7)}, "P1": 10.0, "capacity": 100.0, "admin": 10.0}
    billed = SC.shared_cost_invoices(b, lines, new_work_dir(spark, "test-shares")).collect()
    without = [x for x in billed if x["month"] == 2]      # a month whose costs are not known
    assert len(without) == 3 and all(not x["site_costs_known"] and x["total_eur"] == x["energy_eur"] for x in without)
    rows = {x["meter_id"]: x for x in billed if x["month"] == 1}
    assert sum(x["capacity_eur"] for x in rows.values()) == Decimal("100.00")
    assert sorted(x["capacity_eur"] for x in rows.values()) == [Decimal("33.33"), Decimal("33.33"), Decimal("33.34")]
    assert sum(x["admin_eur"] for x in rows.values()) == Decimal("10.00")
    assert (rows[7]["p1_excess_eur"], rows[8]["p1_excess_eur"], rows[9]["p1_excess_eur"]) == (
        Decimal("3.33"), Decimal("6.67"), Decimal("0.00"))
    assert rows[8]["energy_eur"] == Decimal("6.00")


def test_holiday_calendar_good_friday(spark):
    from meterflow.functions.tariff import holiday_calendar
    years = spark.createDataFrame([(2024,), (2025,), (2026,), (2024,)], "year int")
    gf = {r["year"]: str(r["holiday"]) for r in holiday_calendar(years).filter("name = 'good_friday'").collect()}
    assert gf == {2024: "2024-03-29", 2025: "2025-04-18", 2026: "2026-04-03"}
    assert holiday_calendar(years).count() == 30
