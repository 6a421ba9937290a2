"""Stable sorts for sequence files of binary key-value pairs. Equal keys keep their input order.

Each partition is one file, and the format allows only one writer per file. A single task therefore
sorts and writes each partition, spilling to disk if needed. A total-order sort can split a hot key
across partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.errors import require_positive, verify
from batchyard.functions.hashing import bulk_bytes_hash, partition_by_hash
from batchyard.operators.slicing import SliceBoundaries, composite_key
from batchyard.runtime.storage import require_output_absent
from batchyard.sources.file_order import number_in_file_order, part_number
from batchyard.sources.sequence import read_sequence, write_sequence

DEFAULT_PARTS = 64
_STABLE_ORDER = ["rec_key", "file_no", "file_path", "split_start", "read_no"]


def _read_with_file_number(spark: SparkSession, path: str) -> DataFrame:
    return read_sequence(spark, path).withColumn("file_no", part_number())


def _write_sorted_partitions(pairs: DataFrame, parts: int, output: str) -> None:
    partitioned = pairs.repartitionById(parts, "part_no")
    write_sequence(partitioned.sortWithinPartitions(*_STABLE_ORDER), output)


def run_hash_sort(
    spark: SparkSession, input: str, output: str, parts: int = DEFAULT_PARTS
) -> None:
    """Hash-partition the records by key and write one sorted file per non-empty partition."""
    part_no = partition_by_hash(bulk_bytes_hash("rec_key"), parts)
    _write_sorted_partitions(
        _read_with_file_number(spark, input).withColumn("part_no", part_no),
        parts,
        output,
    )


def run_total_sort(
    spark: SparkSession,
    input: str,
    output: str,
    parts: int = DEFAULT_PARTS,
    split_equal_keys: bool = False,
) -> None:
    """Write range-partitioned files that are globally sorted when read in filename order.

    By default, equal keys go to the same file, so hot keys skew file sizes. With
    ``split_equal_keys``, a key may span consecutive files, which keeps their sizes balanced.
    """
    require_positive(parts=parts)
    require_output_absent(spark, output)
    pairs = _read_with_file_number(spark, input)
    input_count = pairs.count()
    key = composite_key(_STABLE_ORDER) if split_equal_keys else F.col("rec_key")
    assigned = SliceBoundaries.sample(pairs, key, parts, input_count).assign(
        pairs, "part_no"
    )
    _write_sorted_partitions(assigned, parts, output)
    output_count = read_sequence(spark, output).count()
    verify(
        output_count == input_count,
        f"read {input_count} records but wrote {output_count}",
    )


def read_sorted(
    spark: SparkSession, path: str, position_col: str, per_part: bool = False
) -> DataFrame:
    """Read sorted output with each record's ``part_no`` and global or per-partition position."""
    records = number_in_file_order(
        read_sequence(spark, path), position_col, per_file=per_part
    )
    return records.drop("file_path")
