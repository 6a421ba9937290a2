"""Parse daemon and system log lines into an event table with a common schema."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.functions.columns import compute_once
from batchyard.functions.times import (
    MONTHS,
    month_number,
    utc_ntz_to_timestamp,
    timestamp_to_utc_ntz,
    build_timestamp_ntz,
)
from batchyard.runtime.storage import require_input_exists, require_output_absent
from batchyard.runtime.workspace import write_and_reload_report
from batchyard.sources.text import source_file

# One regex per log format. The capture groups are date, time, level, source and message for
# daemon logs, and month, day, time and message for system logs.
LINE_PATTERNS = {
    "daemon": r"(\d{4}-\d{2}-\d{2})\s+(\d{2}:\d{2}:\d{2}).{4}\s(\w*)\s\s*([\w+.?]+):\s+(.+)",
    "system": rf"({'|'.join(MONTHS)})\s+(\d+)\s+(\d{{2}}:\d{{2}}:\d{{2}})\s+\S*\s:?\s*(.+)",
}
UNKNOWN = "Unknown"
EVENT_COLUMNS = ["logged_at", "log_level", "log_source", "message"]


def read_log_files(spark: SparkSession, input: str, kind: str) -> DataFrame:
    """Read log files of one kind, laid out as ``<host>/<file>``, into the log table schema."""
    if kind not in LINE_PATTERNS:
        raise ValueError(
            f"unknown log kind {kind!r}; choose from {list(LINE_PATTERNS)}"
        )
    require_input_exists(spark, input)
    return spark.read.text(input, recursiveFileLookup=True).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.split_part(source_file(), F.lit("/"), F.lit(-2)).alias("host_name"),
        F.lit(kind).alias("log_kind"),
        F.col("_metadata.file_modification_time").alias("collected_at"),
        F.col("value").alias("line"),
    )


def _extract_regex_groups(kind: str) -> Column:
    """Extract all groups of a line's first match in one regex pass. Assumes lines contain no LF."""
    pattern = LINE_PATTERNS[kind]
    replacement = "\n".join(
        f"${group + 1}" for group in range(re.compile(pattern).groups)
    )
    groups = F.split(
        F.regexp_replace("line", rf"(?s)\A.*?{pattern}", replacement), "\n"
    )
    return F.when(F.col("log_kind") == kind, groups)


def parse_logs(logs_df: DataFrame) -> DataFrame:
    """Parse each line's timestamp, level, source and message. All are null if ``matched`` is false.

    Timestamps are UTC. System log lines have no year, so it is taken from ``collected_at``.
    """
    group1, group2, group3, group4 = (F.get("parts", i) for i in range(4))
    is_daemon = F.col("log_kind") == "daemon"
    is_matched = F.isnotnull(group2)
    date_parts = [
        F.substring(group1, start, length) for start, length in ((1, 4), (6, 2), (9, 2))
    ]
    collection_year = F.year(timestamp_to_utc_ntz(F.col("collected_at")))
    timestamp_ntz = F.when(
        is_daemon, build_timestamp_ntz(*date_parts, group2)
    ).otherwise(
        build_timestamp_ntz(collection_year, month_number(group1), group2, group3)
    )
    event_exprs = [
        utc_ntz_to_timestamp(timestamp_ntz),
        F.when(is_daemon, group3).otherwise(UNKNOWN),
        F.when(is_daemon, group4).otherwise(UNKNOWN),
        F.element_at("parts", -1),
    ]
    groups = compute_once(F.coalesce(*map(_extract_regex_groups, LINE_PATTERNS)))
    return logs_df.withColumn("parts", groups).select(
        "line_id",
        "host_name",
        "log_kind",
        is_matched.alias("matched"),
        *(
            F.when(is_matched, expr).alias(name)
            for name, expr in zip(EVENT_COLUMNS, event_exprs)
        ),
    )


def store_events(logs_df: DataFrame, output: str) -> DataFrame:
    """Parse and write logs in one pass, and return all stored rows.

    Events are written to ``lines/status=event``, and unmatched line counts per log kind to
    ``unmatched``.
    """
    require_output_absent(logs_df.sparkSession, output)
    status = F.when(F.col("matched"), "event").otherwise("unmatched")
    parsed_df = parse_logs(logs_df).withColumn("status", status)
    parsed_df.write.parquet(f"{output}/lines", partitionBy="status")
    stored_df = logs_df.sparkSession.read.schema(parsed_df.schema).parquet(
        f"{output}/lines"
    )
    unmatched_counts_df = (
        stored_df.filter("status = 'unmatched'").groupBy("log_kind").count()
    )
    write_and_reload_report(unmatched_counts_df, f"{output}/unmatched")
    return stored_df.drop("status")


def run_event_table(
    spark: SparkSession, kind: str, input: str, output: str
) -> DataFrame:
    """Parse a directory tree of 'daemon' or 'system' log files into an event table."""
    return store_events(read_log_files(spark, input, kind), output)
