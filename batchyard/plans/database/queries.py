"""Database queries over the ``page_access`` and ``purchases`` tables in ``sf_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchyard.operators.count_min import CountMinSketch
from batchyard.plans.database import referrers
from batchyard.runtime.workspace import (
    materialize,
    new_scratch_path,
    write_and_reload_report,
)
from batchyard.sources.tables import load_table


def referrer_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the distribution of referrer counts for each page."""
    accesses = load_table(spark, sf_dir, "page_access")
    output = new_scratch_path(spark, "referrers")
    return referrers.store_value_histogram(accesses, output, "url", "referrer")


def estimated_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate views per page from a saved, fixed-size count-min sketch."""
    accesses = load_table(spark, sf_dir, "page_access")
    sketch = CountMinSketch.build(accesses, "url").save(
        new_scratch_path(spark, "sketch")
    )
    return sketch.estimate(accesses.select("url").distinct(), "url")


def followed_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count visits for each distinct (referrer, URL) pair."""
    return referrers.followed_links(load_table(spark, sf_dir, "page_access"))
