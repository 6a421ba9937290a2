"""Compute line byte offsets and split text files into chunks with a fixed line count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.errors import require_positive
from batchyard.functions.numbers import trunc_div
from batchyard.operators.running import Frame, row_count, total, with_running_aggregates
from batchyard.runtime.workspace import write_and_reload_table
from batchyard.sources.file_order import read_numbered_lines


def line_offsets(lines: DataFrame) -> DataFrame:
    """Compute zero-based ``line_no`` and ``start_byte`` per file, assuming LF line endings."""
    return with_running_aggregates(
        lines.select(
            "file_name", "line_id", (F.octet_length("line") + 1).alias("byte_count")
        ),
        order=["line_id"],
        by=["file_name"],
        line_no=row_count(Frame.BEFORE),
        start_byte=total("byte_count", Frame.BEFORE),
    )


def line_chunks(lines: DataFrame, lines_per_chunk: int) -> DataFrame:
    """Group each file's lines into consecutive chunks and return their byte ranges."""
    require_positive(lines_per_chunk=lines_per_chunk)
    offsets = line_offsets(lines)
    chunk_no = trunc_div(F.col("line_no"), lines_per_chunk).alias("chunk_no")
    return offsets.groupBy("file_name", chunk_no).agg(
        F.min("line_id").alias("first_line_id"),
        F.count("*").cast("int").alias("line_count"),
        F.min("start_byte").alias("start_byte"),
        F.sum("byte_count").alias("byte_count"),
    )


def _lines_with_carriage_returns(spark: SparkSession, path: str) -> DataFrame:
    """Read lines split on LF only, so the CR in a CRLF counts toward the line's byte length."""
    return read_numbered_lines(spark, path, line_break="\n")


def run_line_chunks(
    spark: SparkSession, input: str, output: str, lines_per_chunk: int
) -> DataFrame:
    """Write the byte range of each chunk of ``lines_per_chunk`` lines in a text directory."""
    lines = _lines_with_carriage_returns(spark, input)
    return write_and_reload_table(line_chunks(lines, lines_per_chunk), output)


def run_line_offsets(spark: SparkSession, input: str, output: str) -> DataFrame:
    """Write the byte offset of every line in a text directory so readers can seek to it.

    Offsets are measured in uncompressed bytes, starting after the byte order mark if present.
    """
    return write_and_reload_table(
        line_offsets(_lines_with_carriage_returns(spark, input)), output
    )
