"""The reading store: the stored readings plus appended batches, with versioned gateway
tables and an appended run ledger.

Parquet has no MERGE, so the store is append-only: every write goes to a folder named by its
batch.  Batches of all writers, streams included, are numbered in one sequence, and one runs at a
time (``Store.batch``): the next begins when the one before has finished or is dead.  Readers
see finished batches only, so nothing of an import that died is ever counted, and an import
that is started again begins afresh.  Appended readings are partitioned by UTC day.
"""

from __future__ import annotations

import hashlib
import re
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefn import ts_literal
from ..runtime import materialize, new_work_dir

STORE_COLUMNS = ["ingest_seq", "ts_utc", "gateway_id", "unit_id", "meter_id", "volt_v", "current_a", "power_kw",
                 "freq_hz", "pf", "kwh_import", "ok", "error"]
STORE_TYPES = {"ingest_seq": "bigint", "ts_utc": "timestamp_ntz", "gateway_id": "bigint", "unit_id": "int",
               "meter_id": "bigint", "volt_v": "double", "current_a": "double", "power_kw": "double", "freq_hz": "double",
               "pf": "double", "kwh_import": "double", "ok": "boolean", "error": "string"}
GATEWAY_COLUMNS = ["id", "label", "host", "port"]
# Appended reading batches: the stored columns plus the day and batch partition columns.
# Appended batches also keep the serial a reading was posted with, so readings without a unit
# stay keyed by (ts, gateway, serial) across batches.
READINGS_SCHEMA = ", ".join(f"{c} {t}" for c, t in STORE_TYPES.items()) + ", serial string, day date, batch string"


def new_batch_id() -> str:
    return f"b{time.time_ns():020d}"


def stream_batch_id(n: int, stream: str = "") -> str:
    """The name of a stream's micro-batch; ``stream`` tells streams on one store apart."""
    return f"{_stream_name(stream)}-{n:012d}"


def _stream_name(stream: str) -> str:
    return f"s{hashlib.sha256(stream.encode()).hexdigest()[:12]}"


class Marks:
    """Marks kept as empty files; creating and renaming one succeeds for a single caller."""

    def __init__(self, spark: SparkSession, path: str):
        self.jvm, self.path = spark._jvm, spark._jvm.org.apache.hadoop.fs.Path
        self.root, self.fs = path, self.path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def at(self, name: str):
        return self.path(f"{self.root}/{name}")

    def names(self, folder: str) -> list[str]:
        path = self.at(folder)
        return sorted(str(s.getPath().getName()) for s in self.fs.listStatus(path)) if self.fs.exists(path) else []

    def changed(self, name: str) -> int | None:
        """When a mark was last touched; None if it is gone."""
        return self.fs.getFileStatus(self.at(name)).getModificationTime() if self.fs.exists(self.at(name)) else None

    def create(self, name: str) -> bool:
        if self.fs.getUri().getScheme() == "file":        # where Hadoop looks first and creates later
            return self.jvm.java.io.File(self.at(name).toUri().getPath()).createNewFile()
        try:
            return self.fs.createNewFile(self.at(name))
        except Py4JJavaError:
            if self.changed(name) is None:
                raise
            return False

    def rename(self, old: str, new: str) -> bool:
        self.fs.mkdirs(self.at(new).getParent())
        return self.fs.exists(self.at(old)) and self.fs.rename(self.at(old), self.at(new))


class Store:
    """Stored readings, gateways and run ledger: the given base tables plus everything
    appended under ``root``."""

    def __init__(self, spark: SparkSession, readings: DataFrame, gateways: DataFrame, runs: DataFrame | None, root: str, patience: float = 300):
        """A writer that has not been heard of for ``patience`` seconds counts as dead."""
        self.spark, self.base_readings, self.base_gateways, self.base_runs, self.root = spark, readings, gateways, runs, root
        self.patience, self.files = patience, Marks(spark, root)

    # -- one writer at a time
    @contextmanager
    def batch(self, name: str) -> Iterator[str]:
        """Write as the batch ``name``, which gets the store's next number once all earlier batches
        have ended; gives its id.  It counts if the block ends without an error.  An id in place
        of a name continues the batch of the caller."""
        if re.match(r"\d{12}-", name):
            yield name
            return
        batch = self._begin(name)
        running, stop = f"batches/running/{batch[:12]}", threading.Event()

        def sign_of_life() -> None:
            while not stop.wait(self.patience / 10):
                if self.files.changed(running) is None:
                    break
                self.files.fs.setTimes(self.files.at(running), int(time.time() * 1000), -1)

        threading.Thread(target=sign_of_life, daemon=True).start()
        ended = "dead"
        try:
            yield batch
            ended = "finished"
        finally:
            stop.set()
            if not self.files.rename(running, f"batches/{ended}/{batch}") and ended == "finished":
                raise RuntimeError(f"batch {name} was silent for so long that others went on without it; start it again")

    def _begin(self, name: str) -> str:
        self.files.fs.mkdirs(self.files.at("batches/running"))
        seen, since = None, time.monotonic()
        while True:
            running = self.files.names("batches/running")
            ended = [x for folder in ("finished", "dead") for x in self.files.names(f"batches/{folder}")]
            if not running:
                number = f"{int(max(ended, default='0')[:12]) + 1:012d}"
                if self.files.create(f"batches/running/{number}"):
                    if not any(x.startswith(number) for folder in ("finished", "dead") for x in self.files.names(f"batches/{folder}")):
                        return f"{number}-{name}"
                    self.files.fs.delete(self.files.at(f"batches/running/{number}"), False)      # another writer came and went
                continue
            sign = running[0], self.files.changed(f"batches/running/{running[0]}")
            if sign != seen:
                seen, since = sign, time.monotonic()
            elif time.monotonic() - since > self.patience:
                self.files.rename(f"batches/running/{running[0]}", f"batches/dead/{running[0]}-silent")
            time.sleep(min(0.5, self.patience / 10))

    def finished(self, name: str) -> str | None:
        """The id of the finished batch called ``name``, if there is one."""
        return next((x for x in self.files.names("batches/finished") if x[13:] == name), None)

    # -- reading side
    def _batches(self, table: str, before: str | None) -> list[str]:
        ended = set(self.files.names("batches/finished"))
        names = [n.split("=", 1)[1] for n in self.files.names(table) if n.startswith("batch=")]
        return [b for b in names if b in ended and (before is None or b < before)]

    def _appended(self, table: str, before: str | None, schema: str | None = None, after: str = "") -> DataFrame | None:
        batches = [b for b in self._batches(table, before) if b >= after]
        if not batches:
            return None
        paths = [f"{self.root}/{table}/batch={b}" for b in batches]
        r = self.spark.read.option("basePath", f"{self.root}/{table}")
        if schema:
            r = r.schema(schema)
        return r.parquet(*paths)

    def _cleared(self, before: str | None) -> str:
        """The last batch that cleared the readings; nothing stored before it counts, also for itself."""
        own = [before] if f"batch={before}" in self.files.names("cleared") else []
        return max(self._batches("cleared", before) + own, default="")

    def readings(self, before: str | None = None) -> DataFrame:
        cleared = self._cleared(before)
        base = self.base_readings.select(*[F.col(c).cast(t).alias(c) for c, t in STORE_TYPES.items()])
        base = base.filter(F.lit(not cleared))
        extra = self._appended("readings", before, READINGS_SCHEMA, cleared)
        if extra is None:
            return base
        return base.unionByName(extra.select(*STORE_COLUMNS))

    def reading_keys(self, first: datetime | None, last: datetime | None, before: str | None = None) -> DataFrame:
        """(ts_utc, gateway_id, unit_id, serial, day) of the readings stored for ``first`` to
        ``last``, none when these are None; the serial is known for appended readings only.
        Row groups of the base table and days of appended batches outside the span are not read."""
        within = lambda c, cast: F.lit(False) if first is None else c.between(*(ts_literal(t.isoformat(" ")).cast(cast) for t in (first, last)))
        cleared = self._cleared(before)
        base = self.base_readings.filter(within(F.col("ts_utc"), "timestamp_ntz") & F.lit(not cleared))
        base = base.select("ts_utc", "gateway_id", "unit_id", F.lit(None).cast("string").alias("serial"), F.col("ts_utc").cast("date").alias("day"))
        extra = self._appended("readings", before, READINGS_SCHEMA, cleared)
        if extra is None:
            return base
        return base.unionByName(extra.filter(within(F.col("day"), "date")).select("ts_utc", "gateway_id", "unit_id", "serial", "day"))

    def gateways(self, before: str | None = None) -> DataFrame:
        batches = self._batches("gateways", before)
        if not batches:
            return self.base_gateways.select(*GATEWAY_COLUMNS)
        return self.spark.read.parquet(f"{self.root}/gateways/batch={batches[-1]}").select(*GATEWAY_COLUMNS)

    def runs(self, before: str | None = None) -> DataFrame:
        extra = self._appended("collector_runs", before)
        if extra is None:
            return self.base_runs
        return self.base_runs.unionByName(extra.drop("batch", "payload_id"), allowMissingColumns=True)

    def max_seq(self, before: str | None = None) -> DataFrame:
        """One row: the highest ingest_seq so far (0 when empty).  Appended batches record
        their own high-water mark, so only that column of the base table is aggregated."""
        base = self.base_readings.agg(F.max("ingest_seq").alias("m"))
        marks = self._appended("seq", before)
        u = base if marks is None else base.unionByName(marks.select(F.col("max_seq").alias("m")))
        return u.agg(F.coalesce(F.max("m"), F.lit(0)).cast("bigint").alias("max_seq"))

    def latest(self, table: str, before: str | None = None) -> str | None:
        """The last batch that wrote ``table``."""
        return max(self._batches(table, before), default=None)

    def readings_since(self, batch: str, before: str) -> DataFrame:
        """The readings that batches from ``batch`` on added, up to the one ``before``."""
        added = self._appended("readings", before, READINGS_SCHEMA, batch)
        return self.readings(before).limit(0) if added is None else added.select(*STORE_COLUMNS)

    def gained(self, batch: str) -> DataFrame:
        """The readings that one batch added."""
        return self.spark.read.schema(READINGS_SCHEMA).parquet(f"{self.root}/readings/batch={batch}").select(*STORE_COLUMNS)

    # -- writing side
    def clear_readings(self, batch: str) -> None:
        """Hide all readings stored before ``batch``; their files stay, and so do the numbers given."""
        self.spark.createDataFrame([(batch,)], "cleared_by string").write.mode("overwrite").parquet(f"{self.root}/cleared/batch={batch}")

    def append_readings(self, rows: DataFrame, batch: str) -> None:
        serial = (F.col("serial") if "serial" in rows.columns else F.lit(None)).cast("string").alias("serial")
        out = rows.select(*[F.col(c).cast(t).alias(c) for c, t in STORE_TYPES.items()], serial)
        out = out.withColumn("day", F.col("ts_utc").cast("date"))
        # Sorted by meter and with Bloom filters, so that one meter's readings are found without reading all.
        out.sortWithinPartitions("day", "meter_id", "ts_utc").write.mode("overwrite").partitionBy("day").option(
            "parquet.bloom.filter.enabled#meter_id", "true").parquet(f"{self.root}/readings/batch={batch}")
        written = self.spark.read.schema(READINGS_SCHEMA).parquet(f"{self.root}/readings/batch={batch}")
        written.agg(F.max("ingest_seq").alias("max_seq")).write.mode("overwrite").parquet(f"{self.root}/seq/batch={batch}")

    def write_gateways(self, gateways: DataFrame, batch: str) -> DataFrame:
        return materialize(gateways.select(*GATEWAY_COLUMNS), f"{self.root}/gateways/batch={batch}")

    def append_runs(self, runs: DataFrame, batch: str) -> None:
        runs.write.mode("overwrite").parquet(f"{self.root}/collector_runs/batch={batch}")

    def write_table(self, name: str, df: DataFrame, batch: str, partition_by: list[str] | None = None) -> DataFrame:
        return materialize(df, f"{self.root}/{name}/batch={batch}", partition_by)

    def written_by_stream(self, name: str, stream: str, schema: str) -> DataFrame:
        """What the micro-batches of ``stream`` wrote to a table that other writers share."""
        written = self._appended(name, None, f"{schema}, batch string")
        if written is None:
            return self.spark.createDataFrame([], f"{schema}, batch string")
        return written.filter(F.col("batch").contains(f"-{_stream_name(stream)}-"))

    def written_table(self, name: str, batch: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}/batch={batch}")


def open_store(spark: SparkSession, tables, job: str, root: str | None = None) -> Store:
    """A store over the given tables whose appends go under ``root`` (default: a fresh
    folder for this run under the shared work folder)."""
    root = root or new_work_dir(spark, job)
    return Store(spark, tables.meter_readings, tables.gateways, tables.collector_runs, root)


def quarantine_rejected(spark: SparkSession, validated: DataFrame, root: str | None = None) -> DataFrame:
    """Write rejected rows with their reason to a quarantine table; return all rows read
    back from the written tables."""
    root = root or new_work_dir(spark, "quarantine")
    allr = materialize(validated, f"{root}/validated")
    allr.filter(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(f"{root}/quarantine")
    return allr


def write_gateway_version(spark: SparkSession, gateways: DataFrame, root: str | None = None) -> DataFrame:
    root = root or new_work_dir(spark, "gateways")
    return materialize(gateways, f"{root}/gateways/batch={new_batch_id()}")


__all__ = ["Store", "open_store", "new_batch_id", "stream_batch_id", "quarantine_rejected", "write_gateway_version"]
