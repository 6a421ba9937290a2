"""Global row numbering for DataFrames that are already sorted."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchyard.functions.columns import array_literal
from batchyard.runtime.workspace import checkpoint

# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
ROW_BITS = 33


def number_rows(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Add consecutive 1-based row numbers to the result of an ``orderBy`` without reshuffling it.

    Each partition numbers its own rows, offset by the sizes of the preceding partitions. Only
    those sizes are collected. Sort order is preserved, so writing the result produces sorted files.
    """
    checkpointed = checkpoint(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, ROW_BITS).cast("int")
    sizes = dict(checkpointed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    row_index = F.col(output_col).bitwiseAND((1 << ROW_BITS) - 1)
    return checkpointed.withColumn(
        output_col, F.get(array_literal(offsets), partition_id) + row_index
    )
