"""Convert raw history files to typed events so event-based reports also work for older clusters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from batchyard.functions.text import empty_as_null, is_full_match
from batchyard.plans.history.events import EVENT_SCHEMA
from batchyard.plans.history.records import (
    ATTEMPT_RECORDS,
    assemble_records,
    parse_counters,
    parse_epoch_millis,
    extract_fields,
)
from batchyard.runtime.storage import require_output_absent
from batchyard.runtime.workspace import write_and_reload_table
from batchyard.sources.file_order import read_numbered_lines

# Event type -> (source record types, timestamp attribute key).
EVENT_SOURCES = {
    "JOB_SUBMITTED": (["Job"], "SUBMIT_TIME"),
    "JOB_INITED": (["Job"], "LAUNCH_TIME"),
    "JOB_FINISHED": (["Job"], "FINISH_TIME"),
    "TASK_STARTED": (["Task"], "START_TIME"),
    "TASK_FINISHED": (["Task"], "FINISH_TIME"),
    "ATTEMPT_STARTED": (ATTEMPT_RECORDS, "START_TIME"),
    "ATTEMPT_FINISHED": (ATTEMPT_RECORDS, "FINISH_TIME"),
}
MAX_EVENTS_PER_RECORD = 3

# Event column -> attribute key, for values that are copied unchanged.
TEXT_KEYS = {
    "task_id": "TASKID",
    "attempt_id": "TASK_ATTEMPT_ID",
    "task_type": "TASK_TYPE",
    "host_path": "HOSTNAME",
    "split_hosts": "SPLITS",
    "error_text": "ERROR",
}
JOB_TEXT_KEYS = {
    "job_name": "JOBNAME",
    "user_name": "USER",
    "queue_name": "JOB_QUEUE",
    "priority": "JOB_PRIORITY",
}
JOB_TOTAL_KEYS = {"total_maps": "TOTAL_MAPS", "total_reduces": "TOTAL_REDUCES"}
TIME_KEYS = [
    "SUBMIT_TIME",
    "LAUNCH_TIME",
    "START_TIME",
    "SHUFFLE_FINISHED",
    "FINISH_TIME",
]
OTHER_KEYS = ["JOBID", "JOB_STATUS", "TASK_STATUS", "COUNTERS"]


def _explode_record_events() -> Column:
    """Explode a record into one row per event, with its index ``place`` and an ``event`` struct."""

    def build_event(event_type: str, time_text: Column) -> Column:
        return F.struct(F.lit(event_type).alias("type"), time_text.alias("time_text"))

    record_type = F.col("record_type")
    timestamped_events = [
        F.when(
            record_type.isin(record_types) & F.isnotnull(time_key),
            build_event(event_type, F.col(time_key)),
        )
        for event_type, (record_types, time_key) in EVENT_SOURCES.items()
    ]
    is_priority_change = (
        (record_type == "Job") & F.isnotnull("JOB_PRIORITY") & F.isnull("SUBMIT_TIME")
    )
    priority_event = F.when(
        is_priority_change,
        build_event("JOB_PRIORITY_CHANGED", F.lit(None).cast("string")),
    )
    return F.posexplode(
        F.array_compact(F.array(*timestamped_events, priority_event))
    ).alias("place", "event")


def _job_id() -> Column:
    """Use JOBID (Job records only), else derive 'job_A_B' from 'task_A_B_m_7', else the file name."""
    job_suffix = empty_as_null(F.regexp_extract("TASKID", r"\Atask(_.+)_[mr]_\d+\z", 1))
    return F.coalesce("JOBID", F.concat(F.lit("job"), job_suffix), "file_name")


def _job_info() -> Column:
    text_cols = [F.col(key).alias(name) for name, key in JOB_TEXT_KEYS.items()]
    total_cols = [
        F.when(is_full_match(F.col(key), "[0-9]{1,9}"), F.col(key))
        .cast("int")
        .alias(name)
        for name, key in JOB_TOTAL_KEYS.items()
    ]
    return F.when(F.col("record_type") == "Job", F.struct(*text_cols, *total_cols))


def parse_events(lines: DataFrame) -> DataFrame:
    """Parse ``line_id, file_name, line`` rows into typed events, numbered in line order.

    Malformed timestamps, totals and counter lists become null; the event is still kept.
    """
    keys_by_column = {**TEXT_KEYS, **JOB_TEXT_KEYS, **JOB_TOTAL_KEYS}
    records, _ = assemble_records(lines)
    fields = extract_fields(
        records, [*keys_by_column.values(), *TIME_KEYS, *OTHER_KEYS]
    )
    columns = {
        "event_no": F.col("first_line_id") * MAX_EVENTS_PER_RECORD + F.col("place"),
        "event_time": parse_epoch_millis(F.col("event.time_text")),
        "event_type": F.col("event.type"),
        "job_id": _job_id(),
        "outcome": F.coalesce("TASK_STATUS", "JOB_STATUS"),
        "shuffle_end": parse_epoch_millis(F.col("SHUFFLE_FINISHED")),
        "job_info": _job_info(),
        "counters": parse_counters(F.col("COUNTERS")),
        **{name: F.col(key) for name, key in TEXT_KEYS.items()},
    }
    ordered_cols = [
        columns[name].alias(name) for name in StructType.fromDDL(EVENT_SCHEMA).names
    ]
    return fields.select("*", _explode_record_events()).select(*ordered_cols)


def run_conversion(spark: SparkSession, input: str, output: str) -> DataFrame:
    """Convert a directory of raw history files to a table of typed events."""
    require_output_absent(spark, output)
    return write_and_reload_table(
        parse_events(read_numbered_lines(spark, input)), output
    )
