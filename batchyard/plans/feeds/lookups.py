"""Build lookup stores from key/value text files and run batch lookups against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchyard.operators.sorted_store import SortedStore
from batchyard.plans.feeds.joins import as_pairs
from batchyard.plans.feeds.membership import DEFAULT_RATE, BloomFilteredKeySet
from batchyard.runtime.storage import require_output_absent
from batchyard.sources.file_order import read_numbered_lines
from batchyard.sources.text import read_lines_with_ids, read_key_values


def run_key_set(
    spark: SparkSession, input: str, output: str, rate: float = DEFAULT_RATE
) -> None:
    """Write the keys of 'key TAB value' lines and a Bloom filter with false-positive rate ``rate``."""
    BloomFilteredKeySet.write(read_key_values(spark, input), output, rate)


def run_key_check(spark: SparkSession, keys: str, input: str) -> DataFrame:
    """Check whether the key of each 'key TAB value' line is in the key set stored at ``keys``."""
    return BloomFilteredKeySet(spark, keys).look_up(
        as_pairs(read_lines_with_ids(spark, input))
    )


def run_sorted_store(spark: SparkSession, input: str, output: str) -> None:
    """Write 'key TAB value' lines to a sorted store, keeping the first value of duplicate keys."""
    require_output_absent(spark, output)
    SortedStore.write(
        as_pairs(read_numbered_lines(spark, input)), output, first_by="line_id"
    )


def run_closest_keys(spark: SparkSession, store: str, input: str) -> DataFrame:
    """Look up each input key in a sorted store and return its value, ceiling key and floor key."""
    probes = read_key_values(spark, input).withColumnRenamed("rec_key", "probe_key")
    return SortedStore(spark, store).closest(probes)
