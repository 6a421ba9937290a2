"""Log queries over the ``node_logs`` table in ``sf_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.plans.logs import archive, events, masking
from batchyard.runtime.workspace import new_scratch_path
from batchyard.sources.tables import load_table

CLUSTER_DOMAIN = "grid.example"


def log_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the log table and add each line's source file as ``rel_path`` ('host/file')."""
    logs_df = load_table(spark, sf_dir, "node_logs")
    return logs_df.withColumn("rel_path", F.concat_ws("/", "host_name", "file_name"))


def event_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every log line, either parsed as an event or flagged as unmatched."""
    logs_df = load_table(spark, sf_dir, "node_logs")
    return events.store_events(logs_df, new_scratch_path(spark, "events")).drop(
        "log_kind"
    )


def anonymized_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return event messages with hosts, IP addresses and paths masked by fixed tokens."""
    logs_df = load_table(spark, sf_dir, "node_logs")
    anonymized_df = masking.store_anonymized(
        logs_df, new_scratch_path(spark, "anonymized"), CLUSTER_DOMAIN
    )
    return anonymized_df.select("line_id", "host_token", "message")


def pseudonymized_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every log line with hosts, IP addresses and paths masked by value-specific tokens."""
    return masking.pseudonymize(load_table(spark, sf_dir, "node_logs"), CLUSTER_DOMAIN)


def archived_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return archived lines containing 'failed' or 'timeout', sorted by level, date and time."""
    archive_path = new_scratch_path(spark, "archive")
    output_path = new_scratch_path(spark, "failures")
    archive.write_archive(log_files(spark, sf_dir), archive_path)
    return archive.run_log_grep(
        spark, archive_path, output_path, "failed|timeout", sort_columns=(2, 0, 1)
    )


def routed_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return line and byte counts per route for the 'copy' and 'alerts' outputs."""
    return archive.route_logs(
        log_files(spark, sf_dir), new_scratch_path(spark, "routed")
    )
