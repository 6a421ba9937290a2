"""Assign consecutive record numbers in source file order."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from batchyard.operators.running import Frame, total, with_running_aggregates
from batchyard.runtime.small_tables import create_local_df
from batchyard.runtime.workspace import materialize
from batchyard.sources.text import read_lines

# Offsets are computed on the driver for up to this many file splits, and on executors above it.
MAX_COLLECTED_SPLITS = 50_000
_SPLIT_KEY = ["file_path", "split_start"]


def part_number() -> Column:
    """Extract the part number from the file name (7 for ``part-r-00007``), or null if absent."""
    file_name = F.substring_index("file_path", "/", -1)
    return F.regexp_extract(file_name, r"\Apart-(?:[mr]-)?(\d+)", 1).try_cast("int")


def number_in_file_order(
    records: DataFrame, name: str, per_file: bool = False
) -> DataFrame:
    """Add a 1-based record number, ordered by file and then by position within the file.

    ``records`` must have the reader's ``file_path``, ``split_start`` and ``read_no`` columns.
    Offsets come from per-split row counts, which avoids sorting or shuffling the records.
    Also adds ``part_no``, parsed from the file name. Files are ordered by ``part_no``, then path.
    """
    # File splits depend on the available executors, so a rescan could number records differently.
    records = materialize(records, "records")
    splits = (
        records.groupBy(*_SPLIT_KEY)
        .agg(F.min("read_no").alias("first"), F.count("*").alias("size"))
        .withColumn("part_no", part_number())
    )
    split_rows = splits.take(MAX_COLLECTED_SPLITS + 1)
    if len(split_rows) <= MAX_COLLECTED_SPLITS:
        offsets = F.broadcast(
            _compute_offsets_on_driver(records.sparkSession, split_rows, per_file)
        )
    else:
        offsets = _compute_offsets_distributed(materialize(splits, "splits"), per_file)
    return (
        records.join(offsets, _SPLIT_KEY)
        .withColumn(name, F.col("read_no") + F.col("_offset"))
        .drop("split_start", "read_no", "_offset")
    )


def _compute_offsets_on_driver(
    spark: SparkSession, splits: list[Row], per_file: bool
) -> DataFrame:
    """Compute the per-split offset that converts ``read_no`` to the final record number."""

    def sort_key(split: Row) -> tuple:
        return (
            -1 if split.part_no is None else split.part_no,
            split.file_path,
            split.split_start,
        )

    offsets, running_counts = [], Counter()
    for file_path, split_start, first_read_no, row_count, part_no in sorted(
        splits, key=sort_key
    ):
        scope = file_path if per_file else None
        offsets.append(
            (file_path, split_start, part_no, running_counts[scope] - first_read_no + 1)
        )
        running_counts[scope] += row_count
    schema = "file_path string, split_start bigint, part_no int, _offset bigint"
    return create_local_df(spark, offsets, schema)


def _compute_offsets_distributed(splits: DataFrame, per_file: bool) -> DataFrame:
    cumulative_df = with_running_aggregates(
        splits,
        order=["split_start"] if per_file else ["part_no", *_SPLIT_KEY],
        by=["file_path"] if per_file else [],
        passed=total("size", Frame.BEFORE),
    )
    return cumulative_df.select(
        *_SPLIT_KEY, "part_no", F.expr("passed - first + 1").alias("_offset")
    )


def read_numbered_lines(
    spark: SparkSession, path: str, line_break: str | None = None
) -> DataFrame:
    """Read text files as ``line_id``, ``file_name`` and ``line``, numbered in file order."""
    lines = number_in_file_order(
        read_lines(spark, path, line_break=line_break), "line_id"
    )
    return lines.select("line_id", F.col("file_path").alias("file_name"), "line")
