"""Round trips and brute-force checks for queries without reference SQL."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from builders import gateways, meters, readings
from meterflow.operators import consumption as C
from meterflow.operators import quality as Q
from meterflow.runtime import new_work_dir
from meterflow.sources import landed as L
from meterflow.sources import writers as W
from meterflow.operators.readings import normalize_readings


def test_day_files_round_trip(spark):
    # odd rows: a failed row with NULL measures, a NaN volt, a NULL unit and an error with a comma
    rows = [(1, "2024-01-02 10:00:05", 1, 1, 7, 12.34, 0.5), (2, "2024-01-02 10:00:05", 1, 2, None, None, None, False),
            (3, "2024-01-03 23:59:59", 1, None, 7, 12.5, 0.25)]
    r = readings(spark, rows)
    r = r.withColumn("volt_v", F.when(F.col("ingest_seq") == 3, F.lit(float("nan"))).otherwise(F.col("volt_v")))
    r = r.withColumn("error", F.when(F.col("ingest_seq") == 2, F.lit("timed out, retry")).otherwise(F.col("error")))
    g = gateways(spark, [(1, "g", "10.0.0.1", 502)])
    m = meters(spark, [(7, 1, 1, "A", 1.0)])
    out = new_work_dir(spark, "test-day-files")
    written = W.write_daily_readings(r, g, m, out)
    assert written.count() == 3 and {x["day"].isoformat() for x in written.collect()} == {"2024-01-02", "2024-01-03"}
    # read the files back as landed lines and type them again
    lines = spark.read.text(out + "/*/*.csv").select(F.input_file_name().alias("f"), "value")
    lines = lines.select(F.concat(F.lit("x/readings_"), F.regexp_extract("f", r"day=(\d{4})-(\d{2})-(\d{2})", 1),
                                  F.regexp_extract("f", r"day=(\d{4})-(\d{2})-(\d{2})", 2),
                                  F.regexp_extract("f", r"day=(\d{4})-(\d{2})-(\d{2})", 3), F.lit(".csv")).alias("file_name"),
                         F.monotonically_increasing_id().alias("k"), F.col("value").alias("line"))
    from pyspark.sql import Window
    lines = lines.withColumn("line_no", F.row_number().over(Window.partitionBy("file_name").orderBy("k")).cast("int")).drop("k")
    typed = normalize_readings(L.scan_readings_csv(lines).drop("layout")).collect()
    got = sorted((str(x["ts_utc"]), x["unit"], x["kwh_import"], x["power_kw"], x["ok"], x["error"]) for x in typed)
    assert got == [("2024-01-02 10:00:05", 1, 12.34, 0.5, True, None), ("2024-01-02 10:00:05", 2, None, None, False, "timed out, retry"),
                   ("2024-01-03 23:59:59", None, 12.5, 0.25, True, None)]


def test_approx_active_meters_within_bound(spark, small_dir):
    from meterflow import jobs
    exact = {x["bucket_start"]: x["active_meters"] for x in jobs.site_load(spark, small_dir).collect()}
    approx = {x["bucket_start"]: x["approx_active"] for x in jobs.approx_active_meters(spark, small_dir).collect()}
    assert set(exact) == set(approx)
    ok = sum(1 for b in exact if abs(approx[b] - exact[b]) <= max(1, 0.05 * exact[b]) and ((approx[b] == 0) == (exact[b] == 0)))
    assert ok >= 0.99 * len(exact)


def _brute_series(rows, meters_rows):
    """Walk every series key in order, as the definition says."""
    by_addr = defaultdict(list)
    for m in meters_rows:
        by_addr[(m[1], m[2])].append(m)
    joined = []
    for r in rows:
        seq, t, gw, unit, meter, kwh = r[:6]
        ms = by_addr.get((gw, unit), []) if unit is not None else []
        eligible = [m for m in ms if (len(m) < 7 or m[6] in (None, "Activo")) and (len(m) < 6 or m[5] is not False)]
        if not ms:
            joined.append((seq, t, gw, unit, meter, None, None, 1.0, kwh))
        for m in eligible:
            joined.append((seq, t, gw, unit, meter, m[0], m[3], m[4] if m[4] is not None else 1.0, kwh))
    keys = defaultdict(list)
    for j in joined:
        keys[(j[4] or 0, j[2], j[3])].append(j)
    cells = defaultdict(Decimal)
    for k, js in keys.items():
        js.sort(key=lambda j: (j[1], j[0], j[5] if j[5] is not None else -1))
        prev = None
        for j in js:
            kwh = j[8]
            if prev is not None and kwh is not None and kwh >= prev:
                label_key = k
                bucket = j[1][:14] + f"{(int(j[1][14:16]) // 15) * 15:02d}:00"
                cells[(bucket, label_key)] += (Decimal(str(kwh)) - Decimal(str(prev))) * Decimal(str(j[7]))
            prev = kwh
    return cells


def test_energy_series_matches_brute_force(spark):
    rows = [(1, "2024-01-02 10:00:00", 1, 1, 7, 10.0), (2, "2024-01-02 10:16:00", 1, 1, 7, 12.5),
            (3, "2024-01-02 10:16:00", 1, 1, 7, 12.5), (4, "2024-01-02 10:31:00", 1, 1, 7, None),
            (5, "2024-01-02 10:46:00", 1, 1, 7, 13.0), (6, "2024-01-02 11:01:00", 1, 1, 7, 14.0),
            (7, "2024-01-02 10:05:00", 1, 2, None, 5.0), (8, "2024-01-02 10:20:00", 1, 2, None, 4.0),
            (9, "2024-01-02 10:35:00", 1, 2, None, 6.0), (10, "2024-01-02 10:05:00", 1, 3, 9, 1.0),
            (11, "2024-01-02 10:50:00", 1, 3, 9, 3.0), (12, "2024-01-02 10:50:00", 1, None, 7, 99.0)]
    mrows = [(7, 1, 1, "A", 2.0), (9, 1, 3, "C", None), (10, 1, 3, "C2", 1.0, True, "Desactivado")]
    r, m = readings(spark, rows), meters(spark, mrows)
    sel = C.select_readings(r, m, "2024-01-01 00:00:00", "2024-02-01 00:00:00")
    labels = {(x["meter_id"], x["gateway_id"], x["unit_id"]): x["label"] for x in C.series_labels(sel).collect()}
    got = {(str(x["bucket_start"]), x["label"]): x["kwh"] for x in C.energy_series(sel, C.series_labels(sel)).collect()}
    want = {(b, labels[k]): v for (b, k), v in _brute_series(rows, mrows).items()}
    assert got == want


def test_reading_gaps_match_brute_force(spark):
    rows = [(1, "2024-01-01 00:05:00", 1, 1, 7, 1.0), (2, "2024-01-01 00:20:00", 1, 1, 7, 1.0),
            (3, "2024-01-01 01:00:00", 1, 1, 7, 1.0, None, False), (4, "2024-01-01 01:50:00", 1, 1, 7, 1.0)]
    r, m = readings(spark, rows), meters(spark, [(7, 1, 1, "A", 1.0), (8, 1, 2, "B", 1.0)])
    got = sorted((x["meter_id"], str(x["gap_start"]), str(x["gap_end"]), x["slots"])
                 for x in Q.reading_gaps(r, m, "2024-01-01 00:00:00", "2024-01-01 02:00:00").collect())
    covered = {7: {0, 1, 7}, 8: set()}
    want = []
    for mid, cov in covered.items():
        run = None
        for s in range(9):
            if s < 8 and s not in cov:
                run = s if run is None else run
            elif run is not None:
                want.append((mid, f"2024-01-01 {run * 15 // 60:02d}:{run * 15 % 60:02d}:00",
                             f"2024-01-01 {s * 15 // 60:02d}:{s * 15 % 60:02d}:00", s - run))
                run = None
    assert got == sorted(want)


def test_browse_pages_in_time_order(spark):
    rows = [(i + 1, f"2024-01-0{2 + (i % 2)} {(i * 37) % 24:02d}:{i % 60:02d}:00", 1, 1, 7, 1.0) for i in range(2500)]
    r = readings(spark, rows + [(9999, "2024-01-05 00:00:00", 1, 1, 7, 1.0)])
    got = Q.browse_readings(r, ["2024-01-02", "2024-01-03"]).orderBy("position").collect()
    order = sorted(((x[1], x[0]) for x in rows))
    assert [x["ingest_seq"] for x in got] == [s for _, s in order]
    assert [x["position"] for x in got] == list(range(1, 2501))
    assert got[999]["page"] == 1 and got[1000]["page"] == 2 and got[-1]["page"] == 3


def test_counters_go_on_where_the_closest_one_stopped(spark):
    # Sixty nameless counters, one at each address; many share a value, and new ones begin near 0.
    r, hour = random.Random(5), timedelta(hours=1)
    stays = {}
    for unit in range(1, 61):
        start, kwh = datetime(2024, 1, 1) + r.randrange(2000) * hour, r.choice([0, 0, 0.25, 3, 40, 49, 90, 99.5, 100])
        stays[unit] = (start, start + hour, kwh, kwh + r.choice([0, 0.25, 0.5, 30, 50]))
    rows = [(2 * u + i, str(s[i]), 1, u, None, float(s[2 + i])) for u, s in stays.items() for i in (0, 1)]
    pairs = sorted((b[2] - a[3], b[0] - a[1], 2 * v, 2 * u) for u, a in stays.items() for v, b in stays.items()
                   if u != v and b[0] > a[1] and 0 <= b[2] - a[3] <= 50)
    follows, claimed = {}, set()
    for _, _, v, u in pairs:
        if v not in follows and u not in claimed:
            follows[v] = u
            claimed.add(u)
    seen = spark.createDataFrame([], "serial string, gateway string, unit int, first_seen timestamp_ntz, last_seen timestamp_ntz")
    out = Q.counter_moves(readings(spark, rows), seen, gateways(spark, [(1, "g", "h", 502)]), meters(spark, [(1, 9, 9, "P1", 1.0)]), new_work_dir(spark, "moves"))
    at = {(x.history, x.position): 2 * x.unit_id for x in out.collect()}
    assert len(at) == 60 and len(follows) > 20
    assert {unit: at[h, p - 1] for (h, p), unit in at.items() if p > 1} == follows
