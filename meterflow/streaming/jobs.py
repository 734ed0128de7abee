"""Continuous ingest of run bodies and day-file lines, and continuously maintained site
load and gateway health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.decimals import KW, dec
from ..functions.timefn import floor_minutes, utc_day
from ..operators.consumption import in_range
from ..plans import ingest as I
from ..plans.store import Store, stream_batch_id
from ..sources.landed import readings_files
from ..sources.payloads import RUN
from .partials import Partials


def _run(query_builder, checkpoint: str, available_now: bool = True, max_files: int | None = None):
    q = query_builder.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="900 seconds")
    h = q.start()
    if available_now:
        h.awaitTermination()
    return h


def _is_dir(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory())


def _source(spark: SparkSession, path: str, like: DataFrame, max_files: int | None) -> DataFrame:
    """A file stream over a table: the table's folder, or, for a single-file table, its
    parent folder filtered to that file name."""
    r = spark.readStream.schema(like.schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return r.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return r.option("pathGlobFilter", name).parquet(parent)


RUN_RESULTS = "payload_id bigint, run_start_utc string, readings_count bigint, inserted bigint, duplicates bigint, skipped bigint, ledger_written boolean"


# ------------------------------------------------------------------ run bodies
def stream_run_ingest(spark: SparkSession, payloads_path: str, store: Store, meters: DataFrame, checkpoint: str,
                      available_now: bool = True, max_files: int | None = None) -> DataFrame:
    """Ingest run bodies as they arrive; returns the per-body results written so far."""
    like = spark.read.parquet(payloads_path)
    src = _source(spark, payloads_path, like, max_files).filter(F.col("endpoint") == RUN)

    def batch(df: DataFrame, batch_id: int) -> None:
        name = stream_batch_id(batch_id, checkpoint)
        if not store.finished(name):      # a restarted stream hands over its last batch again
            I.import_runs(store, df, meters, name)

    _run(src.writeStream.foreachBatch(batch), checkpoint, available_now)
    return store.written_by_stream("run_results", checkpoint, RUN_RESULTS).drop("batch")


# ------------------------------------------------------------------ day-file lines
def stream_landed_import(spark: SparkSession, lines_path: str, store: Store, meters: DataFrame, checkpoint: str,
                         available_now: bool = True, max_files: int | None = None) -> DataFrame:
    """Import day-file lines as they land.  Header lines are kept in a table of their own,
    so lines of a file arriving in a later micro-batch still bind by that file's header."""
    like = spark.read.parquet(lines_path)
    src = _source(spark, lines_path, like, max_files)

    def batch(df: DataFrame, batch_id: int) -> None:
        name = stream_batch_id(batch_id, checkpoint)
        if store.finished(name):
            return
        with store.batch(name) as b:
            heads_now = df.filter(F.col("line_no") == 1)
            store.write_table("headers", heads_now, b)
            known = store._appended("headers", b)
            heads = heads_now if known is None else heads_now.unionByName(known.drop("batch"))
            data = df.filter(F.col("line_no") > 1)
            I.import_day_files(store, data.unionByName(heads.dropDuplicates(["file_name"])), meters, b)

    _run(src.writeStream.foreachBatch(batch), checkpoint, available_now)
    outcomes = store.written_by_stream("outcomes", checkpoint, "file_name string, outcome string")
    heads = store.written_by_stream("headers", checkpoint, "file_name string, line_no int, line string")
    counts = I.per_file_counts(outcomes, readings_files(heads))
    return counts.select("file_name", *[F.col(c).cast("bigint") for c in ["rows_seen", "inserted", "duplicates", "skipped"]])


# ------------------------------------------------------------------ site load
def stream_site_load(spark: SparkSession, readings_path: str, meters: DataFrame, out_dir: str, checkpoint: str,
                     start: str, end: str, available_now: bool = True, max_files: int | None = None) -> DataFrame:
    """Each micro-batch reduces its readings to partial sums per (15-minute bucket, address);
    the current table adds up the partials, which are merged as they grow many.  Late rows of any age land in their old bucket, and no state store grows with the history."""
    like = spark.read.parquet(readings_path)
    src = _source(spark, readings_path, like, max_files)
    addrs = meters.filter(F.col("gateway_id").isNotNull() & F.col("unit_id").isNotNull()).select("gateway_id", "unit_id").distinct()

    def batch(df: DataFrame, batch_id: int) -> None:
        r = df.filter(in_range(F.col("ts_utc"), start, end, False) & F.col("unit_id").isNotNull())
        r = r.withColumn("kw", dec("power_kw", KW)).filter(F.col("kw").isNotNull()).join(addrs, ["gateway_id", "unit_id"], "left_semi")
        _site_load_partials(spark, out_dir).add(batch_id, r.select(
            floor_minutes(F.col("ts_utc"), 15).alias("bucket_start"), "gateway_id", "unit_id", "kw", F.when(F.col("kw") > 0.5, 1).otherwise(0).alias("active")))

    _run(src.writeStream.foreachBatch(batch), checkpoint, available_now)
    return site_load_view(spark, out_dir)


def _site_load_partials(spark: SparkSession, out_dir: str) -> Partials:
    per_address = lambda rows: rows.groupBy("bucket_start", "gateway_id", "unit_id").agg(F.sum("kw").cast("decimal(28,3)").alias("kw"), F.max("active").alias("active"))
    return Partials(spark, f"{out_dir}/partials", per_address)


def site_load_view(spark: SparkSession, out_dir: str) -> DataFrame:
    out = _site_load_partials(spark, out_dir).all().groupBy("bucket_start").agg(F.sum("kw").alias("load_kw"), F.sum("active").alias("active_meters"))
    return out.select("bucket_start", F.col("load_kw").cast("decimal(20,3)"), F.col("active_meters").cast("bigint"))


# ------------------------------------------------------------------ gateway health
def stream_gateway_health(spark: SparkSession, readings_path: str, gateways: DataFrame, out_dir: str, checkpoint: str,
                          available_now: bool = True, max_files: int | None = None) -> DataFrame:
    """Per micro-batch partial aggregates (per gateway, day and sweep; per gateway, day and
    unit), reduced on read, so late readings update past days exactly."""
    like = spark.read.parquet(readings_path)
    src = _source(spark, readings_path, like, max_files).filter(F.col("gateway_id").isNotNull())

    def batch(df: DataFrame, batch_id: int) -> None:
        d = df.withColumn("day", utc_day("ts_utc"))
        sweeps, units = _health_partials(spark, out_dir)
        sweeps.add(batch_id, d.select("gateway_id", "day", "ts_utc", F.lit(1).alias("n"), F.when(F.col("ok") == F.lit(False), 1).otherwise(0).alias("failed")))
        units.add(batch_id, d.filter(F.col("unit_id").isNotNull()).select(
            "gateway_id", "day", "unit_id", F.when(F.col("ok") == F.lit(True), 1).otherwise(0).alias("answered")))

    _run(src.writeStream.foreachBatch(batch), checkpoint, available_now)
    return gateway_health_view(spark, out_dir, gateways)


def _health_partials(spark: SparkSession, out_dir: str) -> tuple[Partials, Partials]:
    sweeps = lambda rows: rows.groupBy("gateway_id", "day", "ts_utc").agg(F.sum("n").alias("n"), F.sum("failed").alias("failed"))
    units = lambda rows: rows.groupBy("gateway_id", "day", "unit_id").agg(F.max("answered").alias("answered"))
    return Partials(spark, f"{out_dir}/sweeps", sweeps), Partials(spark, f"{out_dir}/units", units)


def gateway_health_view(spark: SparkSession, out_dir: str, gateways: DataFrame) -> DataFrame:
    s, u = (p.all() for p in _health_partials(spark, out_dir))
    sw = s.groupBy("gateway_id", "day").agg(F.count("*").alias("sweeps"), F.sum("n").alias("readings"),
                                            F.sum("failed").alias("failed"))
    un = u.groupBy("gateway_id", "day").agg(F.sum("answered").alias("answering_units"))
    g = gateways.select(F.col("id").alias("gateway_id"), F.concat_ws(":", "host", F.col("port").cast("string")).alias("gateway"))
    j = sw.join(un, ["gateway_id", "day"], "left").join(g, "gateway_id", "left")
    return j.select("gateway_id", "day", "gateway", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                                      for c in ["sweeps", "readings", "failed", "answering_units"]])
