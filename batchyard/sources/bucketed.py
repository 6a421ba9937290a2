"""Key/value datasets with matching bucketing and sort order, for shuffle-free joins.

Spark reads each bucket in a single task, so hot keys are stored in separate, unbucketed files to
avoid skew. Key counts are computed once at write time and stored with the dataset.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.operators import skew
from batchyard.operators.merge_join import JoinSource, key_profile
from batchyard.runtime import storage
from batchyard.runtime.session import get_shuffle_partitions

LAYOUT_FILE = "_BUCKETS"


def write_bucketed(
    df: DataFrame,
    path: str,
    buckets: int,
    profile: tuple[int, dict[int, int]] | None = None,
) -> JoinSource:
    """Write ``df`` to a new directory, bucketed and sorted by ``rec_key``, and read it back.

    ``profile`` is an optional precomputed ``key_profile`` of ``df``.
    """
    spark = df.sparkSession
    storage.require_output_absent(spark, path)
    row_count, frequent_key_counts = profile or key_profile(df)
    hot_threshold = max(
        skew.ROWS_PER_PIECE, row_count / max(buckets, get_shuffle_partitions(spark))
    )
    hot_key_hashes = [
        key for key, count in frequent_key_counts.items() if count > hot_threshold
    ]
    is_hot_key = F.xxhash64("rec_key").isin(hot_key_hashes)
    if hot_key_hashes:
        df.filter(is_hot_key).write.parquet(f"{path}/hot")
    bucketed_df = df.filter(~is_hot_key).withColumn(
        "_bucket", F.pmod(F.hash("rec_key"), buckets)
    )
    with _temporary_table(spark) as table:
        writer = bucketed_df.hint("rebalance", "_bucket").drop("_bucket").write
        writer.bucketBy(buckets, "rec_key").sortBy("rec_key").saveAsTable(
            table,
            format="parquet",
            path=storage.qualified_path(spark, f"{path}/buckets"),
        )
    layout = {
        "buckets": buckets,
        "columns": df.schema.toDDL(),
        "frequent": list(frequent_key_counts.items()),
        "apart": hot_key_hashes,
    }
    storage.write_text_atomic(spark, f"{path}/{LAYOUT_FILE}", json.dumps(layout))
    return read_bucketed(spark, path)


def is_bucketed(spark: SparkSession, path: str) -> bool:
    """Return whether the directory was written by ``write_bucketed``."""
    return storage.exists(spark, f"{path}/{LAYOUT_FILE}")


def read_bucket_count(spark: SparkSession, path: str) -> int:
    """Return the number of buckets in a stored dataset."""
    return _read_layout(spark, path)["buckets"]


def read_bucketed(spark: SparkSession, path: str) -> JoinSource:
    """Read a stored dataset, with separate DataFrames for its bucketed rows and hot-key rows."""
    layout = _read_layout(spark, path)
    hot_df = (
        spark.read.schema(layout["columns"]).parquet(f"{path}/hot")
        if layout["apart"]
        else None
    )
    with _temporary_table(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({layout['columns']}) USING parquet "
            f"CLUSTERED BY (rec_key) SORTED BY (rec_key) INTO {int(layout['buckets'])} BUCKETS "
            "LOCATION {location}",
            location=storage.qualified_path(spark, f"{path}/buckets"),
        )
        return JoinSource(
            spark.table(table),
            dict(layout["frequent"]),
            frozenset(layout["apart"]),
            hot_df,
        )


def _read_layout(spark: SparkSession, path: str) -> dict:
    return json.loads(storage.read_text_file(spark, f"{path}/{LAYOUT_FILE}"))


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, since Spark only reads bucketing metadata from the catalog.

    The table is dropped on exit. It is external, so its files and DataFrames over them stay valid.
    """
    table = storage.unique_name("bucketed").replace("-", "_")
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
