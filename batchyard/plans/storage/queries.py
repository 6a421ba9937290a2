"""Storage queries over the ``file_listings`` and ``node_logs`` tables in ``sf_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchyard.operators.aggregates import AggregateSpec, aggregate_by_spec
from batchyard.plans.logs.queries import log_files
from batchyard.plans.storage import archive, folders, planning, usage
from batchyard.runtime.workspace import new_scratch_path, write_and_reload_table
from batchyard.sources.tables import load_table
from batchyard.sources.trees import write_tree

OWNER_AGGREGATES = [
    AggregateSpec("record_count", "LongValueSum", "owner_name"),
    AggregateSpec("size_sum", "LongValueSum", "owner_name", "size_bytes"),
    AggregateSpec("size_min", "LongValueMin", "owner_name", "size_bytes"),
    AggregateSpec("size_max", "LongValueMax", "owner_name", "size_bytes"),
    AggregateSpec("mib_sum", "DoubleValueSum", "owner_name", "size_bytes / 1048576"),
    AggregateSpec("path_min", "StringValueMin", "owner_name", "rel_path"),
    AggregateSpec("path_max", "StringValueMax", "owner_name", "rel_path"),
    AggregateSpec("checksums", "UniqValueCount", "owner_name", "checksum"),
    AggregateSpec(
        "checksums_capped", "UniqValueCount", "owner_name", "checksum", cap=14
    ),
]
LOG_DATA_FILE_BYTES = 16 << 20


def sync_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the action needed for each path to sync the mirror."""
    listings = load_table(spark, sf_dir, "file_listings")
    return planning.store_sync_plan(listings, new_scratch_path(spark, "sync"))


def copy_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batch the source files for 20 copy workers and return a summary of each batch."""
    listings = load_table(spark, sf_dir, "file_listings")
    return planning.store_copy_batches(listings, new_scratch_path(spark, "batches"))


def size_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return file counts, block counts and space usage per side in 2 MiB size buckets."""
    listings = load_table(spark, sf_dir, "file_listings")
    return usage.store_size_distribution(listings, new_scratch_path(spark, "sizes"))


def usage_by_owner(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return storage usage per owner, formatted for a web report."""
    return usage.usage_by_owner(load_table(spark, sf_dir, "file_listings"))


def folder_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return recursive storage usage for each folder in each root."""
    return folders.folder_usage(load_table(spark, sf_dir, "file_listings"))


def ownership_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan the ownership changes needed for each user to own everything in their home folder."""
    listing = load_table(spark, sf_dir, "file_listings")
    changes = folders.ownership_changes(
        listing, folders.build_home_folder_rules(listing)
    )
    return write_and_reload_table(changes, new_scratch_path(spark, "owners"))


def owner_aggregates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the aggregates in ``OWNER_AGGREGATES`` for each owner."""
    listings = load_table(spark, sf_dir, "file_listings")
    return aggregate_by_spec(listings, OWNER_AGGREGATES, id_name="owner_name")


def archived_log_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all node log files and return the archive index."""
    log_dir = new_scratch_path(spark, "logs")
    write_tree(log_files(spark, sf_dir), log_dir)
    return archive.run_archive(
        spark, log_dir, new_scratch_path(spark, "archive"), LOG_DATA_FILE_BYTES
    )
