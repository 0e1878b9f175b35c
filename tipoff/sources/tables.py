"""Named Parquet tables under one base folder (``<base>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan lazily."""
    return spark.read.parquet(table_path(base, name))
