"""Data quality checks that a sort ordered its records without losing or modifying any."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchyard.operators.rows import union_all
from batchyard.operators.slicing import SliceBoundaries, composite_key
from batchyard.runtime.arrow import split_batches_by_key
from batchyard.runtime.workspace import materialize


def audit_order(
    records: DataFrame,
    dataset_cols: Sequence[str],
    file_col: str,
    order_col: str,
    key: str,
) -> tuple[DataFrame, DataFrame]:
    """Check that keys are non-decreasing within each file and across the files of a dataset.

    Returns two DataFrames. The first has a row per file with ``records``, ``first_key``,
    ``last_key``, ``misorders`` and ``boundary_ok``. The second has a row per violation with
    ``previous_key``, ``next_key`` and ``at_boundary``.

    Records are scanned in evenly sized slices, regardless of file size skew. The scan emits only
    the violations and the first and last row of each segment (the part of a file in one slice).
    Segment boundaries are then checked using those rows.
    """
    slices = SliceBoundaries.sample(
        records, composite_key([*dataset_cols, file_col, order_col])
    )
    segment_window = Window.partitionBy(*dataset_cols, file_col, "_slice").orderBy(
        order_col
    )
    audit_rows = materialize(
        slices.distribute(
            records.select(*dataset_cols, file_col, order_col, key), "_slice"
        )
        .withColumns(
            {
                "_row": F.row_number().over(segment_window),
                "_is_last": F.lead(F.lit(False), default=True).over(segment_window),
                "previous_key": F.lag(key).over(segment_window),
            }
        )
        .filter(
            (F.col("_row") == 1)
            | F.col("_is_last")
            | (F.col(key) < F.col("previous_key"))
        )
        .withColumnRenamed(key, "next_key"),
        "stretch-ends",
    )
    return _check_segment_boundaries(audit_rows, dataset_cols, file_col)


def audit_files(
    records: DataFrame, dataset_cols: Sequence[str], file_col: str, key: str
) -> tuple[DataFrame, DataFrame]:
    """Run the ``audit_order`` checks on records read directly from files, without shuffling them.

    A task reads each split sequentially, so each split (identified by ``split_start``) is a segment.
    """
    by = [*dataset_cols, file_col, "_slice"]
    keys = records.select(*dataset_cols, file_col, "split_start", key).toDF(
        *by, "next_key"
    )
    schema = f"{keys.schema.toDDL()}, previous_key {keys.dtypes[-1][1]}, _row bigint"
    audit_rows = keys.mapInArrow(
        partial(_find_boundaries_and_violations, by=by), schema
    )
    return _check_segment_boundaries(
        materialize(audit_rows, "stretch-ends"), dataset_cols, file_col
    )


def _find_boundaries_and_violations(
    batches: Iterator[pa.RecordBatch], by: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield out-of-order records, plus each segment's first and last record in every batch."""
    for _, chunks in groupby(split_batches_by_key(batches, by), itemgetter(0)):
        row_offset, last_key = 0, None
        for _, chunk in chunks:
            keys = chunk["next_key"]
            prev_keys = pa.concat_arrays([pa.array([last_key], keys.type), keys[:-1]])
            keep_mask = np.array(pc.less(keys, prev_keys).fill_null(False))
            keep_mask[[0, -1]] = True
            row_nums = pa.array(np.arange(1, len(chunk) + 1) + row_offset)
            chunk = chunk.append_column("previous_key", prev_keys).append_column(
                "_row", row_nums
            )
            yield chunk.filter(keep_mask)
            row_offset = row_offset + len(chunk)
            last_key = keys[-1].as_py()


def _check_segment_boundaries(
    audit_rows: DataFrame, dataset_cols: Sequence[str], file_col: str
) -> tuple[DataFrame, DataFrame]:
    """Compare each segment's first key with the previous segment's last, and aggregate per file."""
    is_violation = F.coalesce(F.col("next_key") < F.col("previous_key"), F.lit(False))
    dataset_window = Window.partitionBy(*dataset_cols).orderBy(file_col, "_slice")
    segments = (
        audit_rows.groupBy(*dataset_cols, file_col, "_slice")
        .agg(
            F.max("_row").alias("records"),
            F.min_by("next_key", "_row").alias("next_key"),
            F.max_by("next_key", "_row").alias("last_key"),
            F.count_if(is_violation).alias("misorders"),
        )
        .withColumns(
            {
                "previous_key": F.lag("last_key").over(dataset_window),
                "at_boundary": ~F.lag(file_col)
                .over(dataset_window)
                .eqNullSafe(F.col(file_col)),
            }
        )
    )
    at_boundary = F.col("at_boundary")
    file_stats = segments.groupBy(*dataset_cols, file_col).agg(
        F.sum("records").alias("records"),
        F.min_by("next_key", "_slice").alias("first_key"),
        F.max_by("last_key", "_slice").alias("last_key"),
        (F.sum("misorders") + F.count_if(is_violation & ~at_boundary)).alias(
            "misorders"
        ),
        (F.count_if(is_violation & at_boundary) == 0).alias("boundary_ok"),
    )
    violations = union_all(
        df.filter(is_violation).select(
            *dataset_cols, file_col, "previous_key", "next_key", "at_boundary"
        )
        for df in (segments, audit_rows.withColumn("at_boundary", F.lit(False)))
    )
    return file_stats, violations


def compare_fingerprints(
    records: DataFrame, by: Sequence[str], record_size: Column, record_hash: Column
) -> DataFrame:
    """Compare record count, byte count and XOR checksum between ``side`` 'input' and 'output'.

    All metrics are order-independent and computed in a single pass.
    """
    hashed_df = records.select(
        *by, "side", record_size.alias("_size"), record_hash.alias("_hash")
    )

    def build_metrics(side: str) -> dict[str, Column]:
        sizes, hashes = (
            F.when(F.col("side") == side, F.col(c)) for c in ("_size", "_hash")
        )
        return {
            "records": F.count(sizes),
            "bytes": F.sum(sizes),
            "checksum": F.bit_xor(hashes),
        }

    metrics = {"in": build_metrics("input"), "out": build_metrics("output")}
    names = list(metrics["in"])
    totals = hashed_df.groupBy(*by).agg(
        *(
            F.zeroifnull(metrics[side][name]).alias(f"{name}_{side}")
            for name in names
            for side in metrics
        )
    )
    before, after = (F.array(*(f"{name}_{side}" for name in names)) for side in metrics)
    return totals.withColumn("intact", before == after)


def reconcile(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows whose input count (``copies_in``) and output count (``copies_out``) differ."""
    return (
        records.groupBy(*columns)
        .agg(
            F.count_if(F.col("side") == "input").alias("copies_in"),
            F.count_if(F.col("side") == "output").alias("copies_out"),
        )
        .filter("copies_in != copies_out")
    )
