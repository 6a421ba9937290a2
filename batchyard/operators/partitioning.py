"""Range partitioning with explicit, reusable split points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchyard.errors import require_positive
from batchyard.functions.numbers import bucketize
from batchyard.operators.numbering import number_rows
from batchyard.runtime.small_tables import create_local_df


def compute_split_points(sample: DataFrame, key: str, num_partitions: int) -> list:
    """Return up to ``num_partitions - 1`` distinct keys, evenly spaced in the sorted sample.

    For m keys, split point i is at zero-based index ``min(m - 1, round(m * i / num_partitions))``,
    rounding half up. The other columns act as tiebreakers so the sort can spread a hot key across
    tasks.
    """
    require_positive(parts=num_partitions)
    tiebreakers = [name for name in sample.columns if name != key]
    ranked = number_rows(sample.orderBy(key, *tiebreakers).select(key), "_rank")
    m = ranked.count()
    indices = {
        min(m - 1, (2 * m * i + num_partitions) // (2 * num_partitions))
        for i in range(1, num_partitions)
    }
    split_points_df = (
        ranked.filter((F.col("_rank") - 1).isin(indices)).select(key).distinct()
    )
    return sorted(split_point for (split_point,) in split_points_df.collect())


def compute_partition_sizes(
    df: DataFrame, key: str, split_points: Sequence
) -> DataFrame:
    """Return each partition's lower bound (``lower_cut``) and row count under both boundary rules.

    Keys equal to a split point count toward the upper partition in ``rows_equal_up`` and the lower
    partition in ``rows_equal_down``.
    """
    key_type = dict(df.dtypes)[key]
    partitions = create_local_df(
        df.sparkSession,
        enumerate([None, *split_points]),
        f"part_no int, lower_cut {key_type}",
    )
    partition_ids = F.array(
        *(bucketize(F.col(key), split_points, ties_up) for ties_up in (True, False))
    )
    assignments = df.select(F.posexplode(partition_ids).alias("rule", "part_no"))
    sizes = assignments.groupBy("part_no").agg(
        F.count_if(F.col("rule") == 0).alias("rows_equal_up"),
        F.count_if(F.col("rule") == 1).alias("rows_equal_down"),
    )
    return partitions.join(sizes, "part_no", "left").fillna(0, sizes.columns[1:])
