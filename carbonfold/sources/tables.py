"""Table scans by name.

A table is a Parquet folder or file named ``<name>.parquet`` under a base
folder. Reading goes through ``spark.read.parquet``, so filters and column
selections of later steps are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` stored under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed emissions lines: one row per data line, fields as text."""
    return read_table(spark, base_dir, "co2_landing")


def read_indicators_landed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw indicator table as earlier incremental loads left it."""
    return read_table(spark, base_dir, "indicators_landed")


def read_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed response pages of the indicator feed."""
    return read_table(spark, base_dir, "indicator_pages")
