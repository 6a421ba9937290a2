"""Parse attributes, counters and host topology from raw job history files.

Records have the format ``Type KEY="value" KEY="value" .`` and may span lines. Within a value, a
backslash escapes the next character.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.functions.columns import compute_once
from batchyard.functions.numbers import ceil_div, trunc_div
from batchyard.functions.text import (
    comma_list,
    is_full_match,
    substring_before,
    unescape,
)
from batchyard.operators.rows import latest
from batchyard.operators.running import Frame, least, row_count, with_running_aggregates
from batchyard.plans.history.events import rack_and_node
from batchyard.runtime.parallel import run_concurrently
from batchyard.runtime.storage import require_output_absent
from batchyard.runtime.workspace import (
    materialize,
    write_and_reload_report,
    write_and_reload_table,
)
from batchyard.sources.file_order import read_numbered_lines

ATTEMPT_RECORDS = ["MapAttempt", "ReduceAttempt"]
RECORD_END = '" .'
ATTRIBUTE_PATTERN = r'(?s)(?<!\w)\w++="(?:[^"\\]++|\\.)*+"'

# Counter format: {(group)(label)[(name)(label)(amount)]...}...
_TEXT = r"(?:[^)\\]++|\\.)*+"
NAME_PATTERN = rf"(?s)\(({_TEXT})\)"
COUNTER_PATTERN = rf"(?s:\[\(({_TEXT})\)\({_TEXT}\)\((-?[0-9]{{1,18}})\)\])"
GROUP_PATTERN = rf"(?s:\{{\(({_TEXT})\)\({_TEXT}\)({COUNTER_PATTERN}*+)\}})"
COUNTER_COLUMNS = {
    "MAP_COUNTERS": "map_value",
    "REDUCE_COUNTERS": "reduce_value",
    "COUNTERS": "total_value",
}
NODES_PER_JSON_LINE = 10_000


def assemble_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assemble ``line_id, file_name, line`` rows and return ``(records, unterminated_lines)``.

    Most records are a single line, so only the text of non-terminating lines goes through the sort
    that finds each record's terminating line. That text is then prepended to the terminating line.
    """
    is_record_end = F.col("line").endswith(RECORD_END)
    marked_lines = lines.select(
        "file_name",
        "line_id",
        F.when(is_record_end, F.col("line_id")).alias("own_end"),
        F.when(~is_record_end, F.col("line")).alias("line"),
    )
    with_end_id = with_running_aggregates(
        marked_lines, ["line_id"], ["file_name"], end_id=least("own_end", Frame.ONWARD)
    )
    fragments = materialize(
        with_end_id.filter(F.isnull("own_end")).drop("own_end"), "inner-lines"
    )
    unterminated_lines = fragments.filter(F.isnull("end_id")).drop("end_id")
    prefix_lines = fragments.filter(F.isnotnull("end_id"))
    record_prefixes = prefix_lines.groupBy(F.col("end_id").alias("line_id")).agg(
        F.min("line_id").alias("first_id"),
        F.sort_array(F.collect_list(F.struct("line_id", "line")))["line"].alias(
            "earlier"
        ),
    )
    records = (
        lines.filter(is_record_end)
        .join(record_prefixes, "line_id", "left")
        .select(
            F.coalesce("first_id", "line_id").alias("first_line_id"),
            "file_name",
            F.concat_ws("\n", "earlier", "line").alias("record"),
        )
        .withColumn("record_type", substring_before(F.col("record"), " "))
    )
    return records, unterminated_lines


def _with_pairs(records: DataFrame) -> DataFrame:
    """Add ``pairs`` (the record's ``KEY="value"`` strings in reverse order) and their ``keys``."""
    pairs = F.reverse(F.regexp_extract_all("record", F.lit(ATTRIBUTE_PATTERN), 0))
    keys = F.transform("pairs", lambda pair: substring_before(pair, "="))
    return records.withColumn("pairs", compute_once(pairs)).withColumn("keys", keys)


def _parse_attribute_value(pair: Column) -> Column:
    start = F.instr(pair, '"') + 1
    return unescape(F.substr(pair, start, F.length(pair) - start))


def extract_attributes(records: DataFrame) -> DataFrame:
    """Return one row per record and key, keeping the last value of a duplicate key."""
    return (
        _with_pairs(records)
        .select("*", F.posexplode_outer("pairs").alias("at", "pair"))
        .withColumn("attr_key", F.get("keys", "at"))
        .filter(F.array_position("keys", F.col("attr_key")) == F.col("at") + 1)
        .withColumn("attr_value", _parse_attribute_value(F.col("pair")))
        .select("first_line_id", "attr_key", "file_name", "record_type", "attr_value")
    )


def extract_fields(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per record, with a column holding the last value of each key in ``keys``."""
    value_cols = [
        _parse_attribute_value(
            F.expr(f"get(pairs, int(array_position(keys, '{key}')) - 1)")
        ).alias(key)
        for key in keys
    ]
    return _with_pairs(records).select(
        "first_line_id", "file_name", "record_type", *value_cols
    )


def parse_epoch_millis(text: Column) -> Column:
    """Parse epoch milliseconds into a timestamp, or return null for malformed input."""
    return F.timestamp_millis(
        F.when(is_full_match(text, "[0-9]{1,14}"), text).cast("bigint")
    )


def parse_counters(text: Column) -> Column:
    """Parse text into an array of ``group_name, counter_name, amount`` structs; null if malformed."""

    def parse_group(group: Column) -> Column:
        counters_text = F.regexp_extract(group, GROUP_PATTERN, 2)
        return F.transform(
            F.regexp_extract_all(counters_text, F.lit(COUNTER_PATTERN), 0),
            lambda counter: F.struct(
                unescape(F.regexp_extract(group, NAME_PATTERN, 1)).alias("group_name"),
                unescape(F.regexp_extract(counter, NAME_PATTERN, 1)).alias(
                    "counter_name"
                ),
                F.regexp_extract(counter, COUNTER_PATTERN, 2)
                .cast("bigint")
                .alias("amount"),
            ),
        )

    groups = F.regexp_extract_all(text, F.lit(GROUP_PATTERN), 0)
    is_well_formed = is_full_match(text, f"{GROUP_PATTERN}*+")
    return F.when(is_well_formed, F.flatten(F.transform(groups, parse_group)))


def _select_attributes(
    lines: DataFrame, record_types: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    records, _ = assemble_records(lines)
    contains_key = F.col("record").rlike("|".join(f'{key}="' for key in keys))
    matching_records = records.filter(
        F.col("record_type").isin(*record_types) & contains_key
    )
    return extract_attributes(matching_records).filter(F.col("attr_key").isin(*keys))


def store_attributes(lines: DataFrame, output: str) -> DataFrame:
    """Write the ``attributes`` table and send lines of unterminated records to ``quarantine``."""
    require_output_absent(lines.sparkSession, output)
    records, unterminated_lines = assemble_records(lines)
    attributes, _ = run_concurrently(
        lines.sparkSession,
        lambda: write_and_reload_table(
            extract_attributes(records), f"{output}/attributes"
        ),
        lambda: unterminated_lines.write.parquet(f"{output}/quarantine"),
    )
    return attributes


def counter_table(lines: DataFrame) -> DataFrame:
    """Pivot each job's latest counters into map, reduce and total columns."""
    attributes = _select_attributes(lines, ["Job"], list(COUNTER_COLUMNS))
    exploded_counters = F.posexplode(parse_counters(F.col("attr_value"))).alias(
        "place", "counter"
    )
    counters = (
        latest(attributes, ["file_name", "attr_key"], "first_line_id")
        .select("file_name", "attr_key", exploded_counters)
        .select("file_name", "attr_key", "place", "counter.*")
    )
    last_amounts = [
        F.max_by("amount", F.when(F.col("attr_key") == key, F.col("place"))).alias(
            column
        )
        for key, column in COUNTER_COLUMNS.items()
    ]
    pivoted = counters.groupBy("file_name", "group_name", "counter_name").agg(
        *last_amounts
    )
    return pivoted.dropna(subset="total_value").fillna(0)


def task_summary(lines: DataFrame) -> DataFrame:
    """Return attempt counts by outcome, earliest start and latest finish per job and task type.

    An attempt's records are merged by taking the latest non-null value of each field.
    """
    fields = ["TASK_TYPE", "TASK_STATUS", "START_TIME", "FINISH_TIME"]
    records, _ = assemble_records(lines)
    attempt_records = records.filter(F.col("record_type").isin(ATTEMPT_RECORDS))
    latest_values = [
        F.max_by(name, F.when(F.isnotnull(name), F.col("first_line_id"))).alias(name)
        for name in fields
    ]
    attempts = (
        extract_fields(attempt_records, ["TASK_ATTEMPT_ID", *fields])
        .dropna(subset="TASK_ATTEMPT_ID")
        .groupBy("file_name", "TASK_ATTEMPT_ID")
        .agg(*latest_values)
    )
    outcomes = {"successful": "SUCCESS", "failed": "FAILED", "killed": "KILLED"}
    return attempts.groupBy("file_name", F.col("TASK_TYPE").alias("task_type")).agg(
        F.count("*").alias("attempts"),
        *(
            F.count_if(F.col("TASK_STATUS") == status).alias(name)
            for name, status in outcomes.items()
        ),
        F.min(parse_epoch_millis(F.col("START_TIME"))).alias("first_start"),
        F.max(parse_epoch_millis(F.col("FINISH_TIME"))).alias("last_finish"),
    )


def store_topology(lines: DataFrame, output: str) -> DataFrame:
    """Write the rack topology of attempt and input split hosts as JSON, and return the nodes.

    Racks are paginated: each JSON line holds up to 10,000 nodes, a zero-based ``page`` index and
    the rack's total number of ``pages``.
    """
    require_output_absent(lines.sparkSession, output)
    value = F.col("attr_value")
    is_task = F.col("record_type") == "Task"
    hosts = (
        _select_attributes(lines, ["Task", *ATTEMPT_RECORDS], ["SPLITS", "HOSTNAME"])
        .filter(is_task == (F.col("attr_key") == "SPLITS"))
        .withColumn(
            "paths", F.when(is_task, comma_list(value)).otherwise(F.array(value))
        )
        .select(F.explode("paths").alias("path"))
        .distinct()
        .select(rack_and_node(F.col("path")).alias("host"))
    )
    nodes = with_running_aggregates(
        materialize(hosts.dropna().select("host.*"), "nodes"),
        order=["node_name"],
        by=["rack_name"],
        earlier=row_count(Frame.BEFORE),
        rack_nodes=row_count(Frame.GROUP),
    )
    page_index = trunc_div(F.col("earlier"), NODES_PER_JSON_LINE).alias("page")
    page_count = ceil_div(F.col("rack_nodes"), NODES_PER_JSON_LINE).alias("pages")
    racks = nodes.groupBy("rack_name", "rack_nodes", page_index, page_count).agg(
        F.sort_array(F.collect_list("node_name")).alias("nodes")
    )
    reloaded = write_and_reload_report(racks, output)
    return reloaded.select(
        "rack_name", F.explode("nodes").alias("node_name"), "rack_nodes"
    )


def run_attributes(spark: SparkSession, input: str, output: str) -> DataFrame:
    """Parse a directory of history files into an attribute table."""
    return store_attributes(read_numbered_lines(spark, input), output)


def run_counter_table(spark: SparkSession, input: str, output: str) -> DataFrame:
    """Build the counter table from a directory of history files."""
    return write_and_reload_table(
        counter_table(read_numbered_lines(spark, input)), output
    )


def run_task_summary(spark: SparkSession, input: str, output: str) -> DataFrame:
    """Summarize the attempts in a directory of history files by job and task type."""
    return write_and_reload_table(
        task_summary(read_numbered_lines(spark, input)), output
    )


def run_topology(spark: SparkSession, input: str, output: str) -> DataFrame:
    """Extract the rack and node topology from a directory of history files."""
    return store_topology(read_numbered_lines(spark, input), output)
