"""Read and write text files as plain, numbered or key/value lines.

Readers infer compression from the file extension, skip names starting with '_' or '.', and combine
small files into each task. Writers fail if the output exists and write the success marker last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.functions.columns import compute_once
from batchyard.functions.text import (
    split_key_value,
    percent_decode,
    substring_after,
    substring_before,
)
from batchyard.runtime.storage import require_input_exists, require_output_absent
from batchyard.runtime.workspace import new_scratch_path

COMPRESSIONS = ("none", "gzip", "deflate", "bzip2", "snappy")
BYTE_ORDER_MARK = "\ufeff"
# The lower 33 bits of ``monotonically_increasing_id`` hold the row index within a partition.
_MAX_ROWS_PER_PARTITION = 1 << 33


def source_file() -> Column:
    """Return each row's decoded source path as ``file_path``, for any file-based source."""
    uri = F.col("_metadata.file_path")
    return (
        F.when(uri.contains("%"), percent_decode(uri)).otherwise(uri).alias("file_path")
    )


def read_lines(
    spark: SparkSession,
    path: str,
    name_glob: str | None = None,
    max_bytes: int | None = None,
    line_break: str | None = None,
) -> DataFrame:
    """Recursively read lines from ``path``, which may be a glob.

    Returns ``line`` plus ``file_path``, ``split_start`` and ``read_no``, which together define the
    line order; ``read_no`` is unique on its own. ``name_glob`` filters files by name, and lines
    longer than ``max_bytes`` are skipped. The delimiter is ``line_break`` (default CRLF, LF or CR).
    """
    require_input_exists(spark, path)
    raw_df = spark.read.text(
        path, lineSep=line_break, pathGlobFilter=name_glob, recursiveFileLookup=True
    )
    lines = raw_df.select(
        source_file(),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("read_no"),
        F.col("value").alias("line"),
    )
    return (
        lines
        if max_bytes is None
        else lines.filter(F.octet_length("line") <= max_bytes)
    )


def read_lines_with_ids(
    spark: SparkSession, path: str, numbered: bool = False
) -> DataFrame:
    """Read ``line_id`` and ``line``. If ``numbered``, parse the IDs from 'id TAB line' records."""
    lines = read_lines(spark, path)
    if not numbered:
        return lines.select(F.col("read_no").alias("line_id"), "line")
    return lines.select(
        substring_before(F.col("line"), "\t").cast("bigint").alias("line_id"),
        substring_after(F.col("line"), "\t").alias("line"),
    )


def read_key_values(spark: SparkSession, path: str, separator: str = "\t") -> DataFrame:
    """Read lines as ``rec_key`` and ``rec_value``, splitting on the first separator."""
    return read_lines(spark, path).select(*split_key_value(F.col("line"), separator))


def escape_leading_bom(line: Column, is_first: Column) -> Column:
    """Duplicate a leading BOM (U+FEFF) on a file's first line, since readers strip one."""
    needs_escape = is_first & line.startswith(BYTE_ORDER_MARK)
    return F.when(needs_escape, F.concat(F.lit(BYTE_ORDER_MARK), line)).otherwise(line)


def write_lines(
    df: DataFrame,
    line: Column | str,
    path: str,
    compression: str = "none",
    line_break: str = "\n",
) -> None:
    """Write one line per row, preserving row order."""
    if compression not in COMPRESSIONS:
        raise ValueError(
            f"unknown compression {compression!r}; choose from {COMPRESSIONS}"
        )
    require_output_absent(df.sparkSession, path)
    is_first = F.monotonically_increasing_id() % _MAX_ROWS_PER_PARTITION == 0
    # Without the generator in compute_once, a local relation would get IDs before partitioning.
    lines = df.select(line).toDF("line").withColumn("line", compute_once(F.col("line")))
    escaped_df = lines.withColumn("line", escape_leading_bom(F.col("line"), is_first))
    escaped_df.write.text(path, compression=compression, lineSep=line_break)


def write_fields(
    df: DataFrame,
    fields: Sequence[Column | str],
    path: str,
    separator: str = "\t",
    compression: str = "none",
) -> None:
    """Write fields as unquoted delimited lines, such as 'key TAB value'.

    Null fields are omitted along with their separators, and all-null rows are dropped.
    """
    names = [f"field_{i}" for i in range(len(fields))]
    fields_df = (
        df.select(*fields)
        .toDF(*names)
        .select(*(F.col(n).cast("string") for n in names))
    )
    write_lines(
        fields_df.dropna("all"), F.concat_ws(separator, *names), path, compression
    )


def export_lines(
    df: DataFrame, line: Column | str = "line", numbered: bool = False
) -> str:
    """Export lines as text files for a file-based job and return the new scratch directory."""
    path = new_scratch_path(df.sparkSession, "lines")
    write_fields(df, ["line_id", line] if numbered else [line], path)
    return path


def write_noop(df: DataFrame) -> None:
    """Evaluate every row without writing output, to collect metrics or measure run time."""
    df.write.format("noop").mode("append").save()


def listing_digest(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when files under ``path`` are added, removed or updated."""
    require_input_exists(spark, path)
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    [stats] = files.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).collect()
    return "{} files, {}".format(*stats)
