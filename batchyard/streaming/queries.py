"""Queries that backfill each streaming job from a table in ``sf_dir`` over several batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from batchyard.runtime.workspace import new_scratch_path
from batchyard.sources.tables import load_table
from batchyard.streaming.backfill import run_backfill
from batchyard.streaming.documents import DocumentUpsert
from batchyard.streaming.late_events import LateEventFilter
from batchyard.streaming.logs import LogCollector
from batchyard.streaming.retail import RetailIngest, SlidingSales
from batchyard.streaming.task_counters import (
    FINISH_SCHEMA,
    HourlyAttempts,
    RollingTaskCounters,
)


def ingested_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return transaction counts by state and product after ingesting all raw lines."""
    job = RetailIngest(spark, new_scratch_path(spark, "ingest"))
    return run_backfill(load_table(spark, sf_dir, "till_lines"), job, order="line_id")


def sliding_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return sales counts per store for 24-hour sliding windows that start on the hour."""
    job = SlidingSales(spark, new_scratch_path(spark, "windows"))
    sales = load_table(spark, sf_dir, "purchases").select(
        "txn_no", "store_code", "sold_at"
    )
    return run_backfill(sales, job, order="txn_no")


def _load_attempt_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    events = load_table(spark, sf_dir, "history_events")
    return events.select(StructType.fromDDL(FINISH_SCHEMA).names)


def rolling_task_counters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest published counts of finished attempts for each node."""
    job = RollingTaskCounters(spark, new_scratch_path(spark, "counters"))
    return run_backfill(_load_attempt_events(spark, sf_dir), job, order="event_no")


def hourly_attempts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hourly counts of successful and unsuccessful attempts for each node."""
    job = HourlyAttempts(spark, new_scratch_path(spark, "hours"))
    return run_backfill(_load_attempt_events(spark, sf_dir), job, order="event_no")


def event_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each history event as on time, late or missing a timestamp."""
    job = LateEventFilter(spark, new_scratch_path(spark, "events"))
    return run_backfill(
        load_table(spark, sf_dir, "history_events"), job, order="event_no"
    )


def upserted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the final state of each document after applying all changes."""
    job = DocumentUpsert(spark, new_scratch_path(spark, "documents"))
    return run_backfill(load_table(spark, sf_dir, "doc_ops"), job, order="op_no")


def collected_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return storage statistics and duplicate line counts per log file after compaction."""
    job = LogCollector(spark, new_scratch_path(spark, "logs"))
    run_backfill(load_table(spark, sf_dir, "node_logs"), job, order="line_id")
    job.lines.compact()
    return job.result()
