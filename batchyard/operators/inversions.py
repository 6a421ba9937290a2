"""Per-row inversion counts: the number of preceding rows with a greater value.

A self-join would generate every such pair. Instead, rows are range-partitioned into slices twice,
by arrival and by value, and each row's count is the sum of three parts:

1. rows in the same arrival slice, counted within that slice;
2. rows in earlier arrival slices and the same value slice, counted within the value slice;
3. rows in earlier arrival slices and higher value slices. These are derived from the size of each
   (arrival slice, value slice) cell and passed to step 2 as one weighted summary row per cell.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchyard.operators.slicing import SliceBoundaries, composite_key
from batchyard.runtime.parallel import run_concurrently

_COUNTED_SCHEMA = (
    "arrival bigint, value bigint, arrival_slice int, value_slice int, count bigint, "
    "stands_for bigint"
)


def sum_preceding_greater_weights(ranks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each element, sum the weights of the preceding elements with a greater rank.

    Two ranks are ordered by their most significant differing bit. Iterating from the highest bit
    down, a stable partition keeps ranks with a common prefix adjacent and in their original order.
    """
    indices = np.arange(len(ranks))
    counts = np.zeros(len(ranks), np.int64)
    for bit in reversed(range(int(ranks.max(initial=0)).bit_length())):
        is_set = (ranks >> bit & 1).astype(bool)
        prefix_sum = np.cumsum(weights * is_set) - weights * is_set
        is_run_start = np.diff(ranks >> (bit + 1), prepend=-1) != 0
        counts += np.where(
            is_set, 0, prefix_sum - np.maximum.accumulate(prefix_sum * is_run_start)
        )
        perm = np.argsort(is_set, kind="stable")
        ranks = ranks[perm]
        weights = weights[perm]
        indices = indices[perm]
        counts = counts[perm]
    return counts[np.argsort(indices)]


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def _count_within_arrival_slice(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("arrival")
    ones = np.ones(len(rows), np.int64)
    counts = sum_preceding_greater_weights(_dense_ranks(rows["value"].to_numpy()), ones)
    counted = rows.append_column("count", [counts]).append_column(
        "stands_for", [ones * 0]
    )

    counts_above = (
        len(rows) - np.cumsum(np.bincount(rows["value_slice"].to_numpy()))[:-1]
    )
    zeros = np.zeros(len(counts_above), np.int64)
    arrival_slice = zeros + rows["arrival_slice"][0].as_py()
    summary_cols = [
        zeros,
        zeros,
        arrival_slice,
        np.arange(len(counts_above)),
        zeros,
        counts_above,
    ]
    return pa.concat_tables([counted, pa.table(summary_cols, schema=counted.schema)])


def _count_within_value_slice(rows: pa.Table) -> pa.Table:
    arrival, value, arrival_slice, _, count, weights = (
        c.to_numpy() for c in rows.columns
    )
    is_data_row = weights == 0
    ranks = np.where(is_data_row, _dense_ranks(value), len(rows))
    # Sort each arrival slice by ascending rank so its internal inversions are not double-counted.
    order = np.lexsort((ranks, arrival_slice))
    count = count[order] + sum_preceding_greater_weights(
        ranks[order], np.maximum(weights, 1)[order]
    )
    columns = {"arrival": arrival[order], "value": value[order], "count": count}
    return pa.table(columns).filter(is_data_row[order])


def count_inversions(
    df: DataFrame, arrival_col: str, value_col: str, output_col: str
) -> DataFrame:
    """For each row, count the rows with an earlier arrival and a strictly greater value.

    Returns ``arrival_col``, ``value_col`` and the count as ``output_col``. Both input columns must
    be non-null integers, and ``arrival_col`` must be unique.
    """
    rows = df.select(*(F.col(c).cast("bigint") for c in (arrival_col, value_col))).toDF(
        "arrival", "value"
    )
    row_count = rows.count()
    by_arrival, by_value = run_concurrently(
        df.sparkSession,
        lambda: SliceBoundaries.sample(rows, F.col("arrival"), rows=row_count),
        lambda: SliceBoundaries.sample(
            rows, composite_key(["value", "arrival"]), rows=row_count
        ),
    )
    return (
        by_value.assign(by_arrival.distribute(rows, "arrival_slice"), "value_slice")
        .groupBy("arrival_slice")
        .applyInArrow(_count_within_arrival_slice, _COUNTED_SCHEMA)
        .repartitionById(by_value.count, "value_slice")
        .groupBy("value_slice")
        .applyInArrow(
            _count_within_value_slice, "arrival bigint, value bigint, count bigint"
        )
        .toDF(arrival_col, value_col, output_col)
    )
