"""Common DataFrame transformations shared across jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from batchyard.errors import require_positive


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def inverse(pairs: DataFrame) -> DataFrame:
    """Swap ``rec_key`` and ``rec_value``."""
    return pairs.withColumns(
        {"rec_key": F.col("rec_value"), "rec_value": F.col("rec_key")}
    )


def tokenize(
    df: DataFrame, text_col: str, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Split text on space, tab, LF, CR and form feed into one ``word`` row per non-empty token."""
    # Splitting on a single character is much faster than a regex, and is enough for most lines.
    has_other_whitespace = reduce(
        or_, (F.col(text_col).contains(char) for char in "\t\n\r\f")
    )
    normalized = F.when(
        has_other_whitespace, F.regexp_replace(text_col, r"[\t\n\r\f]", " ")
    ).otherwise(F.col(text_col))
    tokens = F.split(normalized, " ")
    return df.select(*keep, F.explode(tokens).alias("word")).filter("word != ''")


def extract_regex_matches(
    df: DataFrame, text_col: str, pattern: str, group: int = 0, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per non-overlapping match, with the given capture group as ``match_text``."""
    matches = F.regexp_extract_all(text_col, F.lit(pattern), group)
    return df.select(*keep, F.explode(matches).alias("match_text"))


def split_valid_invalid(
    df: DataFrame, error_col: str = "fault"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows (``error_col`` is null) and invalid rows (all others)."""
    return df.filter(F.isnull(error_col)).drop(error_col), df.filter(
        F.isnotnull(error_col)
    )


def latest(df: DataFrame, by: Sequence[str], order: str) -> DataFrame:
    """Return the row with the highest ``order`` per group, using map-side partial aggregation."""
    return _select_one_per_group(df, by, lambda row: F.max_by(row, order))


def get_first_per_group(df: DataFrame, by: Sequence[str], order: str) -> DataFrame:
    """Return the row with the lowest ``order`` per group, using map-side partial aggregation."""
    return _select_one_per_group(df, by, lambda row: F.min_by(row, order))


def _select_one_per_group(
    df: DataFrame, by: Sequence[str], agg_func: Callable[[Column], Column]
) -> DataFrame:
    value_struct = F.struct(*(name for name in df.columns if name not in by))
    return (
        df.groupBy(*by).agg(agg_func(value_struct).alias("_row")).select(*by, "_row.*")
    )


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank`` column.

    Each task emits only its local top ``k`` per group, so a large group is never shuffled in full.
    Spark does this itself up to a threshold on ``k``; above it, a salted pass is used instead.
    """
    require_positive(k=k)
    group_limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    groupings = (
        [by]
        if k <= group_limit_threshold
        else [[*by, F.pmod(F.xxhash64(*df.columns), 256)], by]
    )
    for grouping in groupings:
        row_number = F.row_number().over(Window.partitionBy(*grouping).orderBy(*order))
        df = df.withColumn(rank, row_number).filter(F.col(rank) <= k)
    return df


def with_counters(df: DataFrame, **counters: Column) -> tuple[DataFrame, Observation]:
    """Attach counters as observed metrics. Read them from the observation after the write."""
    observation = Observation()
    metrics = [counter.alias(name) for name, counter in counters.items()]
    return df.observe(observation, *metrics), observation
