"""Synthetic workloads scaled to the row counts of the tables in ``sf_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchyard.plans.synthetic import halton, random_data
from batchyard.runtime.workspace import new_scratch_path
from batchyard.sources.tables import load_table

RECORDS_PER_WRITER = 1000
BYTES_PER_WRITER = 256 << 10
POINTS_PER_PURCHASE = 10


def _get_writer_count(spark: SparkSession, sf_dir: str) -> int:
    return -(-load_table(spark, sf_dir, "sort_records").count() // RECORDS_PER_WRITER)


def random_sentences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate 256 KiB of random sentences per 1,000 rows in ``sort_records``."""
    output = new_scratch_path(spark, "sentences")
    records = random_data.run_random_text(
        spark, output, _get_writer_count(spark, sf_dir), BYTES_PER_WRITER
    )
    return records.withColumnsRenamed(
        {"rec_key": "key_text", "rec_value": "value_text"}
    )


def random_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate 256 KiB of random binary records per 1,000 rows in ``sort_records``."""
    output = new_scratch_path(spark, "records")
    return random_data.run_random_bytes(
        spark, output, _get_writer_count(spark, sf_dir), BYTES_PER_WRITER
    )


def pi_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate pi using ten sample points per row in ``purchases``."""
    points = POINTS_PER_PURCHASE * load_table(spark, sf_dir, "purchases").count()
    return halton.estimate_pi(spark, points)
