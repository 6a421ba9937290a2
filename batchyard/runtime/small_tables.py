"""Helpers for creating and collecting small DataFrames on the driver."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from batchyard.errors import SizeLimitExceededError
from batchyard.runtime.arrow import to_arrow_batch, arrow_schema


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    batch = to_arrow_batch(rows, arrow_schema(spark_schema))
    return spark.createDataFrame(pa.Table.from_batches([batch]), spark_schema)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows, raising instead of truncating if there are more than ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise SizeLimitExceededError(f"more than {max_rows} {description}")
    return rows


def collect_top_n(df: DataFrame, by: str, max_rows: int) -> list[Row]:
    """Collect the rows with the largest ``by``, without sending each task's top N to the driver."""
    top_df = df.orderBy(F.desc(by)).limit(max_rows)
    [(rows,)] = top_df.agg(F.collect_list(F.struct(*df.columns))).collect()
    return rows
