"""Histograms and exact percentiles."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchyard.errors import require_positive
from batchyard.functions.columns import array_literal
from batchyard.functions.numbers import ceil_div
from batchyard.operators.running import Frame, total, with_running_aggregates
from batchyard.runtime.workspace import materialize

HISTOGRAM_STATS = [
    "distinct_values",
    "min_count",
    "median_count",
    "max_count",
    "mean_count",
    "sd_count",
]


def value_counts(
    df: DataFrame, by: Sequence[str], value_col: str, weight: Column | str | None = None
) -> DataFrame:
    """Count the ``occurrences`` of each value per group, optionally weighted by ``weight``."""
    occurrences = F.count("*") if weight is None else F.sum(weight)
    return df.groupBy(*by, value_col).agg(occurrences.alias("occurrences"))


def describe_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``HISTOGRAM_STATS`` of ``occurrences`` for each group.

    Uses the upper median and the population standard deviation. Spark computes the median from
    the frequency of each distinct count. With n total occurrences there are at most sqrt(2n)
    distinct counts, so the aggregation state stays small for any group.
    """
    stats = [
        F.count("*"),
        F.min("occurrences"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY occurrences DESC)").cast(
            "bigint"
        ),
        F.max("occurrences"),
        F.avg("occurrences"),
        F.stddev_pop("occurrences"),
    ]
    return counts.groupBy(*by).agg(*stats).toDF(*by, *HISTOGRAM_STATS)


def percentiles(
    df: DataFrame, by: Sequence[str], value_col: str, percents: Iterable[int]
) -> DataFrame:
    """Compute exact percentiles, returning one row per group and ``pct`` with the group size ``n``.

    The percentile is the k-th smallest value, k = max(1, floor(pct * n / 100)). Nulls are ignored.
    Unlike the built-in ``percentile``, no task has to hold an entire group in memory.
    """
    counts = materialize(
        value_counts(df.dropna(subset=value_col), by, value_col), "value-counts"
    )
    ranked = with_running_aggregates(
        counts,
        [value_col],
        by,
        rank=total("occurrences"),
        n=total("occurrences", Frame.GROUP),
    )

    def first_pct_above(rank: Column) -> Column:
        """Return the smallest ``pct`` whose k is greater than ``rank``."""
        percent = F.least(ceil_div((rank + 1) * 100, F.col("n")), F.lit(101))
        return F.when(rank == 0, 0).otherwise(percent).cast("int")

    min_pct = first_pct_above(F.col("rank") - F.col("occurrences"))
    max_pct = first_pct_above(F.col("rank")) - 1
    pct = F.explode(F.when(min_pct <= max_pct, F.sequence(min_pct, max_pct))).alias(
        "pct"
    )
    return ranked.select(*by, pct, "n", value_col).filter(
        F.array_contains(array_literal(percents), F.col("pct"))
    )


def size_bucket(size: Column, step: int, max_size: int) -> Column:
    """Return bucket ``ceil(size / step)``, capped at the last bucket. Only size 0 maps to 0."""
    require_positive(step=step, max_size=max_size)
    return F.least(ceil_div(size, step), F.lit(-(-max_size // step))).cast("int")
