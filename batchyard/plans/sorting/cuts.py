"""Range partition split points for a global sort, computed from a sample and saved for reuse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchyard.operators.partitioning import (
    compute_split_points,
    compute_partition_sizes,
)
from batchyard.operators.sampling import sample_every_nth
from batchyard.runtime.small_tables import create_local_df
from batchyard.sources.generations import GenerationStore, resolve_current_path


def store_cut_points(
    records: DataFrame, output: str, parts: int = 64, sample_every: int = 10
) -> DataFrame:
    """Compute split points from a systematic sample of each file.

    Publishes them as the latest generation of ``output``, replacing previous ones, and returns
    the resulting partition sizes for the full dataset.
    """
    spark = records.sparkSession
    keys = records.select("file_name", "record_id", "rec_key")
    split_points = compute_split_points(
        sample_every_nth(keys, sample_every, ["record_id"], ["file_name"]),
        "rec_key",
        parts,
    )
    with GenerationStore(spark, output).publish() as generation:
        schema = f"cuts array<{dict(records.dtypes)['rec_key']}>"
        create_local_df(spark, [(split_points,)], schema).write.parquet(generation.path)
    return compute_partition_sizes(records, "rec_key", split_points)


def read_cut_points(spark: SparkSession, path: str) -> list:
    """Read the latest split points, in ascending order, for use with ``bucketize``."""
    [(split_points,)] = spark.read.parquet(resolve_current_path(spark, path)).collect()
    return split_points
