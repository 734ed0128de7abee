"""Streams equal the batch jobs, also after a stop and restart from the checkpoint."""

import json

from pyspark.sql import functions as F

from builders import gateways, meters, readings
from meterflow.operators import consumption as C
from meterflow.operators import monitoring as M
from meterflow.plans import ingest as I
from meterflow.plans.store import Store, new_batch_id
from meterflow.runtime import new_work_dir
from meterflow.streaming import jobs as S
from meterflow.streaming import partials


def _runs(spark):
    return spark.createDataFrame([], "id bigint, run_start_utc string, run_end_utc string, exit_code int, source string, "
                                 "csv_file string, log_file string, gateway_failures_json string, readings_count bigint, "
                                 "inserted_count bigint, duplicate_count bigint, log_text string")


def _store(spark):
    r = readings(spark, [(1, "2024-01-01 00:00:00", 1, 1, 7, 1.0)])
    return Store(spark, r, gateways(spark, [(1, "g", "10.0.0.1", 502)]), _runs(spark), new_work_dir(spark, "test-stream"))


def _land(df, folder, name):
    """Write ``df`` as one Parquet file ``folder/name.parquet``, as a landing file arrives."""
    import glob
    import os
    import shutil
    tmp = f"{folder}/_tmp_{name}"
    df.coalesce(1).write.parquet(tmp)
    os.makedirs(folder, exist_ok=True)
    shutil.copy(glob.glob(f"{tmp}/*.parquet")[0], f"{folder}/{name}.parquet")


def _bodies(n):
    out = []
    for i in range(n):
        body = {"run_start_utc": f"2024-01-02T1{i % 3}:00:00Z", "exit_code": 0, "source": "pi", "readings": [
            {"timestamp_utc": f"2024-01-02T1{i % 3}:00:0{j}Z", "gateway": "10.0.0.1:502", "unit": j + 1, "ok": True,
             "kwh_import": float(i + j)} for j in range(3)]}
        out.append((i + 1, None, "/api/ingest/run", json.dumps(body)))
    return out


def test_run_stream_with_restart_equals_batch(spark):
    schema = "payload_id bigint, received_utc timestamp_ntz, endpoint string, body string"
    bodies = _bodies(6)
    m = meters(spark, [(7, 1, 1, "A", 1.0)])
    # two files land, the stream stops, two more land, the stream restarts from its checkpoint
    st = _store(spark)
    ck = f"{st.root}/_checkpoint"
    like = spark.createDataFrame(bodies, schema)
    flat = new_work_dir(spark, "test-stream-flat")
    _land(spark.createDataFrame(bodies[:2], schema), flat, "b0")
    _land(spark.createDataFrame(bodies[2:4], schema), flat, "b1")
    first = S.stream_run_ingest(spark, flat, st, m, ck, max_files=1).count()
    _land(spark.createDataFrame(bodies[4:], schema), flat, "b2")
    streamed = S.stream_run_ingest(spark, flat, st, m, ck, max_files=1)
    assert first == 4
    batch_store = _store(spark)
    batch = I.run_payload_ingest(batch_store, like, m, new_batch_id())
    cols = ["payload_id", "inserted", "duplicates", "skipped", "ledger_written"]
    assert sorted(map(tuple, streamed.select(cols).collect())) == sorted(map(tuple, batch.select(cols).collect()))
    key = ["ts_utc", "gateway_id", "unit_id", "kwh_import", "ok"]
    s_rows = sorted(map(tuple, st.readings().select(key).collect()))
    b_rows = sorted(map(tuple, batch_store.readings().select(key).collect()))
    assert s_rows == b_rows


def test_site_load_and_gateway_health_streams_equal_batch(spark):
    rows = [(i + 1, f"2024-01-0{2 + i % 3} 10:{(i * 7) % 60:02d}:00", 1, 1 + i % 4, 7 + i % 4, float(i), 0.2 * i, i % 5 != 0)
            for i in range(40)]
    rows.append((41, "2024-01-02 10:05:00", 1, 1, 7, 99.0, 9.0, True))  # a late reading for an old bucket
    r = readings(spark, rows)
    src = new_work_dir(spark, "test-load-src")
    _land(r.filter("ingest_seq <= 20"), src, "a")
    _land(r.filter("ingest_seq > 20"), src, "b")
    m = meters(spark, [(7, 1, 1, "A", 1.0), (8, 1, 2, "B", 1.0), (9, 1, 3, "C", 1.0)])
    g = gateways(spark, [(1, "g", "10.0.0.1", 502)])
    out = new_work_dir(spark, "test-load-out")
    got = S.stream_site_load(spark, f"{src}", m, out, f"{out}/_ck", "2024-01-01 00:00:00", "2024-02-01 00:00:00", max_files=1)
    want = C.site_load(r, m, "2024-01-01 00:00:00", "2024-02-01 00:00:00")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    out2 = new_work_dir(spark, "test-health-out")
    got2 = S.stream_gateway_health(spark, f"{src}", g, out2, f"{out2}/_ck", max_files=1)
    want2 = M.gateway_daily_health(r, g)
    assert sorted(map(tuple, got2.collect())) == sorted(map(tuple, want2.collect()))


def test_partials_are_merged_and_a_repeated_batch_counts_once(spark, monkeypatch):
    monkeypatch.setattr(partials, "MERGED", 3)
    kept = partials.Partials(spark, new_work_dir(spark, "test-partials"), lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")))
    for number in [0, 1, 2, 2, 3, 4, 5, 6, 7, 8, 8, 9, 10]:
        kept.add(number, spark.createDataFrame([(number % 2, 10 ** number)], "k long, n long"))
    got = kept.all()
    assert {r["k"]: r["n"] for r in got.collect()} == {0: 10101010101, 1: 1010101010}
    assert {"/".join(f.split("/")[-3:-1]) for f in got.inputFiles()} == {"level-2/000000000008", "level-0/000000000009", "level-0/000000000010"}
