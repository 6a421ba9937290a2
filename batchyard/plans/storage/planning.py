"""Plan a copy from file listings: choose an action per path and batch the files for workers."""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from batchyard.errors import require_positive
from batchyard.functions.numbers import bucketize
from batchyard.operators.running import row_count, total, with_running_aggregates
from batchyard.runtime.storage import require_output_absent
from batchyard.runtime.workspace import (
    materialize,
    write_and_reload_report,
    write_and_reload_table,
)

# A file is large if it exceeds 1/LARGE_FILES of the total bytes, so at most this many can be large.
LARGE_FILES = 4096


def build_sync_plan(listings: DataFrame) -> DataFrame:
    """Return each path's ``action`` and ``bytes_to_copy`` to sync side 'source' to 'target'."""
    in_source, in_target = (F.col("side") == side for side in ("source", "target"))
    by_path = listings.filter(in_source | in_target).groupBy("rel_path")
    source_count = F.count_if(in_source)
    target_count = F.count_if(in_target)
    is_dir = F.max("is_dir")
    differs = {
        name: F.min(name) != F.max(name)
        for name in ("is_dir", "size_bytes", "checksum")
    }
    action = (
        F.when((source_count > 1) | (target_count > 1), "duplicate")
        .when(source_count == 0, "delete")
        .when(target_count == 0, F.when(is_dir, "mkdir").otherwise("copy"))
        .when(differs["is_dir"], "conflict")
        .when(~is_dir & (differs["size_bytes"] | differs["checksum"]), "update")
        .otherwise("skip")
    )
    source_size = F.max(F.when(in_source, F.col("size_bytes")))
    bytes_to_copy = F.when(action.isin("copy", "update"), source_size).otherwise(0)
    return by_path.agg(action.alias("action"), bytes_to_copy.alias("bytes_to_copy"))


def store_sync_plan(listings: DataFrame, output: str) -> DataFrame:
    """Write the ``plan``, a per-action ``summary`` and ``errors`` with their root directories."""
    require_output_absent(listings.sparkSession, output)
    plan = write_and_reload_table(build_sync_plan(listings), f"{output}/plan")
    summary = plan.groupBy("action").agg(
        F.count("*").alias("paths"), F.sum("bytes_to_copy").alias("bytes")
    )
    write_and_reload_report(summary, f"{output}/summary")
    entries = listings.filter("side IN ('source', 'target')")
    errors = plan.filter("action IN ('duplicate', 'conflict')").join(
        entries, "rel_path"
    )
    write_and_reload_report(
        errors.select("rel_path", "action", "side", "root_dir"), f"{output}/errors"
    )
    return plan


def assign_copy_batches(files: DataFrame, workers: int = 20) -> DataFrame:
    """Add a ``batch_no`` that splits the files, in path order, into batches of similar byte size.

    A file is added to the current batch unless that would push a non-empty batch over the total
    size divided by ``workers``. This yields at most about twice as many batches as workers.
    """
    require_positive(workers=workers)
    [(count, total_bytes)] = files.agg(
        F.count("*"), F.zeroifnull(F.sum("size_bytes"))
    ).collect()
    offsets = with_running_aggregates(
        files,
        ["rel_path", "root_dir"],
        rows=count,
        file_no=row_count(),
        end=total("size_bytes"),
    )
    offsets = materialize(
        offsets.withColumn("start", F.expr("end - size_bytes")), "offsets"
    )
    batch_starts = _find_batch_starts(
        offsets.select("file_no", "start", "end"), count, total_bytes, workers
    )
    return offsets.select(
        *files.columns, bucketize(F.col("file_no"), batch_starts[1:]).alias("batch_no")
    )


def _find_batch_starts(
    byte_ranges: DataFrame, count: int, total_bytes: int, workers: int
) -> list[int]:
    """Return the first ``file_no`` of each batch.

    Each batch starts where the previous one ends, so boundaries are found sequentially by looking
    up the file containing the first byte past the batch limit. This is usually one of the few
    large files, which are collected up front. Otherwise, it takes a point lookup in the sorted
    byte ranges.
    """
    batch_limit = -(-total_bytes // workers)
    is_large = F.col("end") - F.col("start") > total_bytes // LARGE_FILES
    large_files = sorted(byte_ranges.filter(is_large).collect())

    def find_file_at_offset(offset: int) -> Row:
        idx = bisect_right(large_files, offset, key=lambda file: file.end)
        if idx < len(large_files) and large_files[idx].start <= offset:
            return large_files[idx]
        [file] = byte_ranges.filter(
            (F.col("start") <= offset) & (F.col("end") > offset)
        ).collect()
        return file

    batch_starts, start_offset = [1], 0
    while start_offset + batch_limit < total_bytes:
        file = find_file_at_offset(start_offset + batch_limit)
        is_oversized = file.file_no == batch_starts[-1]
        batch_starts.append(file.file_no + is_oversized)
        start_offset = file.end if is_oversized else file.start
    return [file_no for file_no in batch_starts if file_no <= count]


def store_copy_batches(
    listings: DataFrame, output: str, workers: int = 20
) -> DataFrame:
    """Write the source files' batch assignments and return each batch's path range and size."""
    require_output_absent(listings.sparkSession, output)
    source_files = listings.filter("side = 'source' AND NOT is_dir")
    files = source_files.select("rel_path", "root_dir", "size_bytes")
    return (
        write_and_reload_table(assign_copy_batches(files, workers), output)
        .groupBy("batch_no")
        .agg(
            F.min("rel_path").alias("first_path"),
            F.max("rel_path").alias("last_path"),
            F.count("*").alias("files"),
            F.sum("size_bytes").alias("total_bytes"),
        )
    )
