"""Aggregate typed history events into one row per job, task or attempt.

Events may be duplicated or superseded by later corrections. They are deduplicated by keeping the
event with the highest ``event_no`` for each entity and event type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchyard.functions.text import (
    comma_list,
    empty_as_null,
    is_full_match,
    split_part_or_null,
)

EVENT_SCHEMA = (
    "event_no bigint, event_time timestamp, event_type string, job_id string, task_id string, "
    "attempt_id string, task_type string, outcome string, host_path string, split_hosts string, "
    "shuffle_end timestamp, error_text string, "
    "job_info struct<job_name: string, user_name: string, queue_name: string, priority: string, "
    "total_maps: int, total_reduces: int>, "
    "counters array<struct<group_name: string, counter_name: string, amount: bigint>>"
)


def _pivot_events(
    events: DataFrame, keys: Sequence[str], **specs: Sequence[str]
) -> DataFrame:
    """Pivot to one row per key, with a latest-event struct per ``[event_type, *columns]`` spec."""

    def latest_event(event_type: str, *columns: str) -> Column:
        event_no = F.when(F.col("event_type") == event_type, F.col("event_no"))
        return F.max_by(F.struct(*columns), event_no)

    event_types = [event_type for event_type, *_ in specs.values()]
    matching_events = events.filter(
        F.col("event_type").isin(event_types) & F.isnotnull(keys[-1])
    )
    return matching_events.groupBy(*keys).agg(
        *(latest_event(*spec).alias(name) for name, spec in specs.items())
    )


def jobs(events: DataFrame) -> DataFrame:
    """Return one row per job with a struct per lifecycle event, null if the event is missing."""
    return _pivot_events(
        events,
        ["job_id"],
        submitted=["JOB_SUBMITTED", "event_time", "job_info"],
        launched=[
            "JOB_INITED",
            "event_time",
            "job_info.total_maps",
            "job_info.total_reduces",
        ],
        reprioritized=["JOB_PRIORITY_CHANGED", "job_info.priority"],
        finished=["JOB_FINISHED", "event_time", "outcome"],
    )


def task_starts(events: DataFrame) -> DataFrame:
    """Return each started task's ``event_time``, ``task_type`` and ``split_hosts``."""
    spec = ["TASK_STARTED", "event_time", "task_type", "split_hosts"]
    return _pivot_events(events, ["job_id", "task_id"], last=spec).select(
        "job_id", "task_id", "last.*"
    )


def task_finishes(events: DataFrame) -> DataFrame:
    """Return each finished task's ``event_time``, ``task_type``, ``outcome`` and ``counters``."""
    spec = ["TASK_FINISHED", "event_time", "task_type", "outcome", "counters"]
    return _pivot_events(events, ["job_id", "task_id"], last=spec).select(
        "job_id", "task_id", "last.*"
    )


def tasks(events: DataFrame) -> DataFrame:
    """Merge each task's start and finish events into one row. Missing events yield null fields."""
    task_events = _pivot_events(
        events,
        ["job_id", "task_id"],
        started=["TASK_STARTED", "event_time", "task_type", "split_hosts"],
        finished=["TASK_FINISHED", "event_time", "task_type", "outcome", "counters"],
    )
    return task_events.select(
        "job_id",
        "task_id",
        _coalesce_event_field("task_type"),
        "finished.outcome",
        F.col("started.event_time").alias("start_time"),
        F.col("finished.event_time").alias("finish_time"),
        comma_list(F.col("started.split_hosts")).alias("preferred_hosts"),
        "finished.counters",
    )


def _coalesce_event_field(name: str) -> Column:
    return F.coalesce(f"finished.{name}", f"started.{name}").alias(name)


def attempts(events: DataFrame) -> DataFrame:
    """Return each attempt's ``start_time`` and finish event fields. Missing events yield nulls."""
    start_time = F.col("started.event_time").alias("start_time")
    flattened = _attempt_events(events).select(
        "job_id", "attempt_id", start_time, "finished.*"
    )
    return flattened.withColumnRenamed("event_time", "finish_time")


def attempts_with_tasks(events: DataFrame) -> DataFrame:
    """Like ``attempts``, but fall back to the start event for a null ``task_id`` or ``task_type``."""
    return _attempt_events(events).select(
        "job_id",
        "attempt_id",
        *map(_coalesce_event_field, ("task_id", "task_type")),
        *(f"finished.{name}" for name in ("outcome", "host_path", "shuffle_end")),
        F.col("started.event_time").alias("start_time"),
        F.col("finished.event_time").alias("finish_time"),
    )


def _attempt_events(events: DataFrame) -> DataFrame:
    common_cols = ["event_time", "task_id", "task_type"]
    return _pivot_events(
        events,
        ["job_id", "attempt_id"],
        started=["ATTEMPT_STARTED", *common_cols],
        finished=[
            "ATTEMPT_FINISHED",
            *common_cols,
            "outcome",
            "host_path",
            "shuffle_end",
        ],
    )


def counter_sum(name: str) -> Column:
    """Sum a task's counters named ``name`` across all groups, or return 0 if there are none."""

    def add_counter(acc: Column, counter: Column) -> Column:
        return acc + F.zeroifnull(
            F.when(counter["counter_name"] == name, counter["amount"])
        )

    return F.zeroifnull(F.aggregate("counters", F.lit(0).cast("bigint"), add_counter))


def node_name(host_path: Column | str) -> Column:
    """Return the last slash-separated segment of a host path, or null if that segment is empty."""
    return empty_as_null(F.substring_index(host_path, "/", -1))


def rack_and_node(host_path: Column) -> Column:
    """Parse '/rack/node' into a ``rack_name``, ``node_name`` struct; null for any other format."""
    rack = split_part_or_null(host_path, "/", 1)
    node = split_part_or_null(host_path, "/", 2)
    location = F.struct(rack.alias("rack_name"), node.alias("node_name"))
    return F.when(is_full_match(host_path, "/[^/]+/[^/]+"), location)
