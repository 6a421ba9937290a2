"""Load Parquet tables by name from a base directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of the named table under ``tables_dir``."""
    return f"{tables_dir}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))
