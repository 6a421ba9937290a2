"""User-code queries over ``feed_lines``, ``purchases`` and ``sort_records`` in ``sf_dir``."""

from __future__ import annotations

import hashlib
import re
import shlex
from collections.abc import Iterator
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.functions.text import split_part_or_null, substring_after
from batchyard.operators.user_code import threaded_map
from batchyard.plans.custom import counted, external, prices, visits
from batchyard.runtime.workspace import new_scratch_path
from batchyard.sources.tables import load_table
from batchyard.sources.text import export_lines


def sample_command(name: str) -> str:
    """Build a command that inlines a sample awk program to avoid shipping a file to executors."""
    program = (
        resources.files(__package__)
        .joinpath("sample_commands", f"{name}.awk")
        .read_text()
    )
    return shlex.join(["awk", program])


def bin_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count lines and value bytes per zone and bin (case-insensitive) using external commands."""
    output_lines = external.run_command_job(
        spark,
        export_lines(load_table(spark, sf_dir, "feed_lines")),
        new_scratch_path(spark, "bins"),
        mapper="tr A-Z a-z",
        combiner=sample_command("combine_bins"),
        reducer=sample_command("total_bins"),
        separator=".",
        key_fields=2,
    )
    line = F.col("line")
    return output_lines.select(
        substring_after(line, "\t", 2).alias("rec_key"),
        split_part_or_null(line, "\t", 0).cast("bigint").alias("line_count"),
        split_part_or_null(line, "\t", 1).cast("bigint").alias("value_bytes"),
    )


def requested_aggregates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the per-tag aggregates requested by an external mapper command."""
    input_path = export_lines(load_table(spark, sf_dir, "feed_lines"))
    mapper = sample_command("request_quantities")
    return external.run_command_aggregate(
        spark, input_path, new_scratch_path(spark, "aggregates"), mapper
    )


def top_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three prices per product using a user-defined aggregator."""
    return prices.top_prices(load_table(spark, sf_dir, "purchases"))


def repeat_visits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find repeat customer visits using user-defined mappers and a reducer."""
    return visits.find_repeat_visits(load_table(spark, sf_dir, "purchases"))


def look_up_digest(key: bytes, value: bytes) -> str:
    """Return a record's MD5 digest, as a stub for a slow external service call."""
    return hashlib.md5(key + value, usedforsecurity=False).hexdigest()


def record_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up each record's digest using ten threads per task."""
    records = load_table(spark, sf_dir, "sort_records").drop("file_name")
    return threaded_map(
        records, look_up_digest, ["rec_key", "rec_value"], "digest_hex", threads=10
    )


def quantity_mapper(row: dict, count: counted.Count) -> Iterator[tuple[str, str]]:
    """Emit a feed line's key and quantity, and increment the feed's line and quantity counters."""
    key, _, _, quantity, *_ = row["line"].split("\t")
    if not re.fullmatch("[0-9]{1,9}", quantity):
        raise ValueError(f"not a quantity: {quantity!r}")
    count("lines", str(row["feed_no"]), 1)
    count("quantity", str(row["feed_no"]), int(quantity))
    yield key, quantity


def quantity_counters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``quantity_mapper`` and return the job counters, skipping lines with no valid quantity."""
    lines = load_table(spark, sf_dir, "feed_lines").select("feed_no", "line")
    return counted.store_counted_map(
        lines, quantity_mapper, new_scratch_path(spark, "quantities")
    )
