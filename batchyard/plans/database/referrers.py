"""Referrer statistics for page access logs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from batchyard.operators.distributions import describe_counts, value_counts
from batchyard.operators.rows import inverse
from batchyard.runtime.storage import require_output_absent
from batchyard.runtime.workspace import write_and_reload_table


def store_value_histogram(
    rows: DataFrame, output: str, id: str, value: str, weight: str | None = None
) -> DataFrame:
    """Write value counts sorted by id and value, and return their summary statistics per id.

    ``weight`` optionally names a column holding each row's frequency weight.
    """
    require_output_absent(rows.sparkSession, output)
    histogram = write_and_reload_table(
        value_counts(rows, [id], value, weight).orderBy(id, value), output
    )
    return describe_counts(histogram, [id])


def followed_links(accesses: DataFrame) -> DataFrame:
    """Count visits for each distinct (referrer, URL) pair, excluding nulls."""
    pairs = accesses.select("url", "referrer").toDF("rec_key", "rec_value").dropna()
    link_counts = value_counts(inverse(pairs), ["rec_key"], "rec_value")
    return link_counts.toDF("referrer", "url", "visits")
