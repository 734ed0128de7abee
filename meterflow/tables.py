"""Loading the metering tables from a folder of Parquet files (one ``<name>.parquet`` each)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = [
    "gateways", "meters", "meter_readings", "landed_files", "run_payloads", "collector_runs",
    "register_map", "register_captures", "probe_frames", "meter_changes", "tariff_prices", "price_changes", "site_costs",
]


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark, self.dir = spark, tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return load(self.spark, self.dir, name)
        raise AttributeError(name)
