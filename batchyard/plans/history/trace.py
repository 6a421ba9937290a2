"""Build traces for replay and analysis: time-ordered events and nested job records."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from batchyard.errors import verify
from batchyard.functions.numbers import ceil_div, trunc_div
from batchyard.functions.text import ascii_lower
from batchyard.operators.inversions import count_inversions
from batchyard.operators.numbering import number_rows
from batchyard.operators.rows import latest, union_all
from batchyard.operators.running import Frame, row_count, with_running_aggregates
from batchyard.plans.history import events as history
from batchyard.runtime.small_tables import create_local_df
from batchyard.runtime.storage import (
    require_input_exists,
    require_output_absent,
    write_text_atomic,
)
from batchyard.runtime.workspace import (
    materialize,
    write_and_reload_report,
    write_and_reload_table,
)

DEFAULT_BUFFER_SIZE = 25
TASKS_PER_RECORD = 5_000

_COUNTERS = (
    "counters array<struct<group_name string, counter_name string, amount bigint>>"
)
_ATTEMPT = (
    "attempt_id string, outcome string, host_path string, start_time timestamp, "
    f"shuffle_end timestamp, sort_end timestamp, finish_time timestamp, {_COUNTERS}"
)
_TASK = (
    "task_id string, task_type string, outcome string, start_time timestamp, "
    f"finish_time timestamp, preferred_hosts array<string>, {_COUNTERS}, "
    f"attempts array<struct<{_ATTEMPT}>>"
)
TRACE_SCHEMA = (
    "job_id string, job_name string, user_name string, queue_name string, priority string, "
    "outcome string, submit_time timestamp, launch_time timestamp, finish_time timestamp, "
    f"total_maps int, total_reduces int, page bigint, pages bigint, tasks array<struct<{_TASK}>>"
)
REPORT_SCHEMA = f"report_no bigint, job_id string, attempt_id string, sort_end timestamp, {_COUNTERS}"
# Counters for an attempt's resource usage, keyed by output column.
RESOURCE_COUNTERS = {
    "cpu_ms": "CPU_MILLISECONDS",
    "physical_bytes": "PHYSICAL_MEMORY_BYTES",
    "virtual_bytes": "VIRTUAL_MEMORY_BYTES",
    "heap_bytes": "COMMITTED_HEAP_BYTES",
}


def compute_reorder_buffer_sizes(
    events: DataFrame, buffer: int = DEFAULT_BUFFER_SIZE
) -> DataFrame:
    """Compute each timestamped event's required reorder buffer size and whether it is ``kept``.

    The required size is the number of events that arrived earlier but have a later event time.
    """
    event_times = events.select(
        "event_no", F.unix_micros("event_time").alias("micros")
    ).dropna()
    buffer_sizes = count_inversions(
        materialize(event_times.distinct(), "event-times"),
        "event_no",
        "micros",
        "needed_buffer",
    )
    return materialize(buffer_sizes, "buffer-needs").withColumn(
        "kept", F.col("needed_buffer") <= buffer
    )


def store_deskewed(
    events: DataFrame,
    output: str,
    buffer: int = DEFAULT_BUFFER_SIZE,
    strict: bool = False,
) -> DataFrame:
    """Write the ``events`` that fit the reorder buffer in event-time order, plus ``report.json``.

    Returns every timestamped event with its required buffer size and, if kept, its ``out_pos``.
    Events that arrive too late for the buffer are dropped, or fail the job in ``strict`` mode.
    """
    require_output_absent(events.sparkSession, output)
    buffer_sizes = compute_reorder_buffer_sizes(events, buffer)
    stats = buffer_sizes.agg(
        F.count("*").alias("events"),
        F.count_if(~F.col("kept")).alias("dropped"),
        F.zeroifnull(F.max("needed_buffer")).alias("greatest_buffer"),
    )
    report = stats.first()
    write_text_atomic(
        events.sparkSession, f"{output}/report.json", json.dumps(report.asDict())
    )
    verify(
        not (strict and report.dropped),
        f"{report.dropped} events are too late; they need a buffer of {report.greatest_buffer}",
    )
    retained_events = events.dropDuplicates(["event_no"]).join(
        buffer_sizes.filter("kept"), "event_no"
    )
    sorted_events = number_rows(
        retained_events.orderBy("micros", "event_no").drop("micros"), "out_pos"
    )
    stored_events = write_and_reload_table(sorted_events, f"{output}/events")
    all_events = union_all([stored_events, buffer_sizes.filter("NOT kept")])
    return all_events.select("event_no", "needed_buffer", "kept", "out_pos")


def _collect_sorted_structs(schema: str) -> Column:
    """Collect a group's rows into a sorted array of structs with the fields in ``schema``."""
    return F.sort_array(F.collect_list(F.struct(*StructType.fromDDL(schema).names)))


def _tasks_with_attempts(events: DataFrame, reports: DataFrame) -> DataFrame:
    join_keys = ["job_id", "attempt_id"]
    latest_reports = latest(reports, join_keys, "report_no")
    attempts = history.attempts_with_tasks(events).join(
        latest_reports, join_keys, "left"
    )
    orphan_attempt_id = F.when(F.isnull("task_id"), F.col("attempt_id")).alias("orphan")
    attempts_by_task = attempts.groupBy("job_id", "task_id", orphan_attempt_id).agg(
        _collect_sorted_structs(_ATTEMPT).alias("attempts"),
        F.min("task_type").alias("attempted_type"),
    )
    return (
        history.tasks(events)
        .withColumn("orphan", F.lit(None).cast("string"))
        .unionByName(attempts_by_task, allowMissingColumns=True)
        .groupBy("job_id", "task_id", "orphan")
        .agg(
            F.coalesce(F.max("task_type"), F.max("attempted_type")).alias("task_type"),
            *(
                F.max(name).alias(name)
                for name in ("outcome", "start_time", "finish_time")
            ),
            *(F.max(name).alias(name) for name in ("preferred_hosts", "counters")),
            F.coalesce(F.max("attempts"), F.array()).alias("attempts"),
        )
    )


def job_trace(
    events: DataFrame,
    reports: DataFrame | None = None,
    tasks_per_record: int = TASKS_PER_RECORD,
) -> DataFrame:
    """Build job records with nested ``tasks`` and attempts; see ``TRACE_SCHEMA``.

    Fields from missing events are null. An attempt without a task ID is nested under its own
    placeholder task with a null ID. An attempt's counters and ``sort_end`` come from its latest
    report. Jobs are paginated without splitting tasks: each record has a zero-based ``page``
    number and the job's total number of ``pages``.
    """
    reports = (
        create_local_df(events.sparkSession, [], REPORT_SCHEMA)
        if reports is None
        else reports
    )
    numbered_tasks = with_running_aggregates(
        materialize(_tasks_with_attempts(events, reports), "tasks"),
        order=["task_id", "orphan"],
        by=["job_id"],
        earlier=row_count(Frame.BEFORE),
        job_tasks=row_count(Frame.GROUP),
    )
    pages = numbered_tasks.groupBy(
        "job_id",
        trunc_div(F.col("earlier"), tasks_per_record).alias("page"),
        ceil_div(F.col("job_tasks"), tasks_per_record).alias("pages"),
    ).agg(_collect_sorted_structs(_TASK).alias("tasks"))
    jobs = history.jobs(events).select(
        "job_id",
        *(
            f"submitted.job_info.{name}"
            for name in ("job_name", "user_name", "queue_name")
        ),
        F.coalesce("reprioritized.priority", "submitted.job_info.priority").alias(
            "priority"
        ),
        "finished.outcome",
        F.col("submitted.event_time").alias("submit_time"),
        F.col("launched.event_time").alias("launch_time"),
        F.col("finished.event_time").alias("finish_time"),
        "launched.total_maps",
        "launched.total_reduces",
    )
    trace_records = jobs.join(pages, "job_id", "full").fillna({"page": 0, "pages": 1})
    return trace_records.withColumn("tasks", F.coalesce("tasks", F.array()))


def store_job_trace(
    events: DataFrame, output: str, reports: DataFrame | None = None
) -> DataFrame:
    """Write each job with its tasks and attempts as JSON lines."""
    require_output_absent(events.sparkSession, output)
    return write_and_reload_report(job_trace(events, reports), output)


def replay_workload(spark: SparkSession, trace: str) -> DataFrame:
    """Return I/O and resource usage metrics for each map and reduce task in a stored trace.

    Metrics come from the task's first successful attempt and are null if none succeeded. Counter
    names are matched case-insensitively, treating spaces, hyphens and dots as underscores.
    """
    require_input_exists(spark, trace)
    jobs = spark.read.schema(TRACE_SCHEMA).json(trace, mode="FAILFAST")
    tasks = jobs.select("job_id", "submit_time", "total_reduces", F.inline("tasks"))
    first_successful_attempt = F.array_min(
        F.filter("attempts", lambda attempt: attempt["outcome"] == "SUCCESS")
    )
    normalized_names = F.transform(
        "best.counters.counter_name",
        lambda name: F.translate(ascii_lower(name), " -.", "___"),
    )

    def get_counter(counter: str) -> Column:
        position = F.array_position("names", counter.lower()).cast("int")
        return F.get("best.counters.amount", position - 1)

    def select_by_task_type(map_value: Column, reduce_counter: str) -> Column:
        return F.when(F.col("task_type") == "MAP", map_value).otherwise(
            get_counter(reduce_counter)
        )

    # In a map-only job, the map tasks write the final output.
    map_output_bytes = F.when(
        F.col("total_reduces") > 0, get_counter("MAP_OUTPUT_BYTES")
    )
    map_output_bytes = map_output_bytes.otherwise(get_counter("HDFS_BYTES_WRITTEN"))
    replay_tasks = tasks.filter("task_type IN ('MAP', 'REDUCE')").withColumn(
        "best", first_successful_attempt
    )
    return replay_tasks.withColumn("names", normalized_names).select(
        "job_id",
        "task_id",
        "task_type",
        F.col("submit_time").alias("submitted_at"),
        "best.attempt_id",
        select_by_task_type(
            get_counter("HDFS_BYTES_READ"), "REDUCE_SHUFFLE_BYTES"
        ).alias("input_bytes"),
        select_by_task_type(
            get_counter("MAP_INPUT_RECORDS"), "REDUCE_INPUT_RECORDS"
        ).alias("input_records"),
        select_by_task_type(map_output_bytes, "HDFS_BYTES_WRITTEN").alias(
            "output_bytes"
        ),
        select_by_task_type(
            get_counter("MAP_OUTPUT_RECORDS"), "REDUCE_OUTPUT_RECORDS"
        ).alias("output_records"),
        *(
            get_counter(counter).alias(name)
            for name, counter in RESOURCE_COUNTERS.items()
        ),
    )
