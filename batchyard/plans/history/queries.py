"""Job history queries over the ``history_lines`` and ``history_events`` tables in ``sf_dir``."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.functions.text import unpack_list
from batchyard.plans.history import conversion, diagnosis, records, timings, trace
from batchyard.runtime.workspace import (
    new_scratch_path,
    write_and_reload_report,
    write_and_reload_table,
)
from batchyard.sources.tables import load_table

MONITORING_PERIOD = (
    datetime(2025, 3, 1, tzinfo=UTC),
    datetime(2025, 3, 15, tzinfo=UTC),
)


def record_attributes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the attributes of every record in the raw history files."""
    lines = load_table(spark, sf_dir, "history_lines")
    return records.store_attributes(lines, new_scratch_path(spark, "history"))


def host_topology(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the racks and nodes referenced in the raw history files."""
    lines = load_table(spark, sf_dir, "history_lines")
    return records.store_topology(lines, new_scratch_path(spark, "topology"))


def counter_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot each job's counters into map, reduce and total columns."""
    return records.counter_table(load_table(spark, sf_dir, "history_lines"))


def task_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each job's attempts by task type and outcome from the raw history files."""
    return records.task_summary(load_table(spark, sf_dir, "history_lines"))


def converted_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the raw history files as typed events and return them with nested columns flattened."""
    events = conversion.parse_events(load_table(spark, sf_dir, "history_lines"))
    reloaded = write_and_reload_table(events, new_scratch_path(spark, "events"))
    counter_cols = [
        F.col(f"counters.{field}").alias(f"{field}s")
        for field in ("counter_name", "amount")
    ]
    return reloaded.select("*", "job_info.*", *counter_cols).drop(
        "job_info", "counters"
    )


def runtime_distributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the report of job wait time and runtime distributions."""
    distributions = timings.runtime_distributions(
        load_table(spark, sf_dir, "history_events")
    )
    return write_and_reload_report(distributions, new_scratch_path(spark, "runtimes"))


def attempt_distributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each job's attempt duration distributions by task type, outcome and data locality."""
    return timings.attempt_distributions(load_table(spark, sf_dir, "history_events"))


def phase_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each successful job's phases, including their fastest and slowest tasks."""
    return timings.phase_summary(load_table(spark, sf_dir, "history_events"))


def phase_distributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return cluster-wide map, shuffle and reduce duration distributions by job outcome and type."""
    return timings.phase_distributions(load_table(spark, sf_dir, "history_events"))


def phase_spreads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the runtime spread between each job's slow and fast tasks."""
    return timings.phase_spreads(load_table(spark, sf_dir, "history_events"))


def running_job_ages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count running jobs by queue and age for each hour of the monitoring period."""
    return timings.running_job_ages(
        load_table(spark, sf_dir, "history_events"), *MONITORING_PERIOD
    )


def failures_by_host(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each job's failed and killed attempts by host."""
    return diagnosis.failures_by_host(load_table(spark, sf_dir, "history_events"))


def attempts_to_success(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each job's successful map attempts by attempt number."""
    return diagnosis.tries_to_succeed(load_table(spark, sf_dir, "history_events"))


def reducer_skew(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the minimum number of reducers that account for 90% of each job's records."""
    return diagnosis.reducer_skew(load_table(spark, sf_dir, "history_events"))


def job_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the diagnosis report using the default rules and return each job's scores."""
    events = load_table(spark, sf_dir, "history_events")
    return diagnosis.store_diagnosis(events, new_scratch_path(spark, "findings"))


def reordered_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each event's position in time order, where a 25-event reorder buffer can restore it."""
    events = load_table(spark, sf_dir, "history_events")
    return trace.store_deskewed(events, new_scratch_path(spark, "deskewed"))


def _store_trace(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    events = load_table(spark, sf_dir, "history_events")
    return trace.store_job_trace(
        events, output, load_table(spark, sf_dir, "attempt_reports")
    )


def traced_attempts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the stored job trace to one row per attempt, keeping tasks and jobs with no attempts."""
    job_cols = ["job_id", "user_name", "priority", "submit_time", "total_reduces"]
    jobs = _store_trace(spark, sf_dir, new_scratch_path(spark, "trace"))
    overlapping_cols = ("outcome", "start_time", "finish_time", "counters")
    return jobs.select(*job_cols, F.inline_outer("tasks")).select(
        *job_cols,
        "task_id",
        "task_type",
        "preferred_hosts",
        *(F.col(name).alias(f"task_{name}") for name in overlapping_cols),
        F.inline_outer("attempts"),
    )


def replay_workload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each map and reduce task's bytes, records, CPU time and memory from a stored trace."""
    trace_path = new_scratch_path(spark, "trace")
    _store_trace(spark, sf_dir, trace_path)
    return trace.replay_workload(spark, trace_path)


def serialized_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each job's error messages as one escaped field, along with the deserialized list."""
    serialized = diagnosis.packed_errors(load_table(spark, sf_dir, "history_events"))
    return serialized.withColumn("items", unpack_list(F.col("packed")))
