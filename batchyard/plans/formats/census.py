"""Per-file record counts for inputs in multiple formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.sources.routes import (
    Input,
    read_inputs,
    extract_route,
    last_path_segments,
)


def line_sizes(lines: DataFrame) -> DataFrame:
    """Map each text line to its size in bytes, excluding the line terminator."""
    return lines.select("file_path", F.octet_length("line").alias("size"))


def pair_sizes(pairs: DataFrame) -> DataFrame:
    """Map each sequence file record to the combined size of its key and value in bytes."""
    size = F.octet_length("rec_key") + F.octet_length("rec_value")
    return pairs.select("file_path", size.alias("size"))


def count_records(spark: SparkSession, inputs: Sequence[Input]) -> DataFrame:
    """Count records and bytes per input and file, and add an 'all' row with the grand totals.

    Each mapper must return ``file_path`` and ``size``. Part files of one route count as one file.
    """
    file_name = F.coalesce(
        extract_route("file_path"), last_path_segments("file_path", 1)
    ).alias("file_name")
    sum_exprs = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("record_count", "total_bytes")
    ]
    path_counts = (
        read_inputs(spark, inputs)
        .groupBy("input_name", "file_path")
        .agg(F.count("*").alias("record_count"), F.sum("size").alias("total_bytes"))
    )
    totals = path_counts.agg(
        F.lit("all").alias("input_name"), F.lit("").alias("file_name"), *sum_exprs
    )
    return (
        path_counts.groupBy("input_name", file_name).agg(*sum_exprs).unionByName(totals)
    )


def run_record_counts(
    spark: SparkSession, text: Sequence[str] = (), sequence: Sequence[str] = ()
) -> DataFrame:
    """Count records in directories of text files (optionally compressed) and sequence files."""
    inputs = [Input(path, path, "text", line_sizes) for path in text]
    inputs += [Input(path, path, "sequence", pair_sizes) for path in sequence]
    return count_records(spark, inputs)
