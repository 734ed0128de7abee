"""Session-level helpers: the shared work folder and writing intermediate tables.

Jobs that write (store appends, ledgers, documents) put their output under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach.  Each run takes a
fresh sub-folder, so nothing is ever cleared.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder: ``spark.checkpoint.dir``, else the context's
    checkpoint folder.  Only a local session, whose executors share the driver's disk, may do
    without and gets a folder under the SQL warehouse."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/meterflow-work"
    return d.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/meterflow/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return it read back: the result no longer depends on its
    inputs, so later writes to those inputs cannot change it, and lineage is cut."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)
