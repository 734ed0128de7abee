"""Small tables built inside the tests, with the stored schemas."""

from __future__ import annotations

from datetime import datetime

READINGS = ("ingest_seq bigint, ts_utc timestamp_ntz, gateway_id bigint, unit_id int, meter_id bigint, volt_v double, "
            "current_a double, power_kw double, freq_hz double, pf double, kwh_import double, ok boolean, error string")
METERS = ("id bigint, gateway_id bigint, unit_id int, device_id string, device_uid string, slot_code string, description string, "
          "phase string, status string, multiplier double, owner_name string, parking_slot string, is_active boolean")
GATEWAYS = "id bigint, label string, host string, port int"
PRICES = ("id bigint, year int, month int, p1_price double, p2_price double, p3_price double, p4_price double, "
          "p5_price double, p6_price double, capacity_fee double, admin_fee double")


def ts(s: str) -> datetime:
    return datetime.fromisoformat(s)


def readings(spark, rows):
    """rows: (seq, ts, gateway, unit, meter, kwh[, power[, ok]])"""
    out = []
    for r in rows:
        seq, t, gw, unit, meter, kwh = r[:6]
        power = r[6] if len(r) > 6 else None
        ok = r[7] if len(r) > 7 else True
        out.append((seq, ts(t), gw, unit, meter, 230.0, None, power, 50.0, 1.0, kwh, ok, None if ok else "timed out"))
    return spark.createDataFrame(out, READINGS)


def meters(spark, rows):
    """rows: (id, gateway, unit, slot, multiplier[, is_active[, status]])"""
    out = []
    for r in rows:
        mid, gw, unit, slot, mult = r[:5]
        active = r[5] if len(r) > 5 else True
        status = r[6] if len(r) > 6 else "Activo"
        out.append((mid, gw, unit, None, f"{mid:012d}", slot, None, None, status, mult, None, slot, active))
    return spark.createDataFrame(out, METERS)


def gateways(spark, rows):
    return spark.createDataFrame(rows, GATEWAYS)


def prices(spark, rows):
    return spark.createDataFrame(rows, PRICES)
