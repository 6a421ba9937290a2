"""Deterministic sampling and record filters that do not depend on input partitioning."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchyard.errors import require_positive
from batchyard.functions.draws import RowRandomGenerator
from batchyard.functions.hashing import md5_long
from batchyard.functions.numbers import ceil_div
from batchyard.operators.running import with_row_number


def sample_every_nth(
    df: DataFrame, n: int, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the first row of each group and every ``n``-th row after it."""
    require_positive(n=n)
    return sample_at_intervals(df, Fraction(1, n), order, by)


def sample_at_intervals(
    df: DataFrame,
    fraction: float | Fraction,
    order: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Sample a row when the ratio of rows sampled to rows seen (inclusive) is below ``fraction``."""
    exact_fraction = Fraction(str(fraction))

    def compute_sample_size(rows_seen: Column) -> Column:
        return ceil_div(
            rows_seen * exact_fraction.numerator, exact_fraction.denominator
        )

    row_number = F.col("_seen")
    numbered_df = with_row_number(df, "_seen", order, by)
    return numbered_df.filter(
        compute_sample_size(row_number) > compute_sample_size(row_number - 1)
    ).drop("_seen")


def is_hash_sampled(key: Column, n: int) -> Column:
    """Return true for one in ``n`` keys by MD5 hash, selecting the same keys in every dataset."""
    require_positive(n=n)
    return md5_long(key) % n == 0


def sample_file_heads(
    df: DataFrame, file_col: str, order: Sequence[str], sample_size: int, max_files: int
) -> DataFrame:
    """Take up to ``sample_size`` leading rows, split evenly over the first ``max_files`` files."""
    file_names = [
        name
        for (name,) in df.select(file_col).distinct().orderBy(file_col).take(max_files)
    ]
    numbered_df = with_row_number(
        df.filter(F.col(file_col).isin(file_names)), "_seen", order, [file_col]
    )
    return numbered_df.filter(
        F.col("_seen") <= sample_size // max(1, len(file_names))
    ).drop("_seen")


def random_sample(
    df: DataFrame, id_cols: Sequence[str], fraction: float, max_rows: int, seed: int = 0
) -> DataFrame:
    """Sample each row with probability ``fraction``, then downsample uniformly to ``max_rows``.

    ``id_cols`` lists the columns that uniquely identify a row.
    """
    random_value = RowRandomGenerator(seed, *id_cols).uniform("sample")
    # Pre-filter large tables, since only the lowest random values can be selected.
    # The margin is ten standard deviations.
    threshold = (max_rows + 10 * max_rows**0.5 + 100) / max(1, df.count())
    return (
        df.filter(random_value < min(fraction, threshold))
        .orderBy(random_value, *id_cols)
        .limit(max_rows)
    )
