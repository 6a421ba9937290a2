"""Reduce-side join of unsorted, tagged lines, with a per-key limit and a custom combine rule."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchyard.functions.text import split_key_value
from batchyard.operators.rows import top_k, union_all

CombineRule = Callable[[Column, Column], Column]
DEFAULT_CAP = 100


def join_two_or_more(tags: Column, values: Column) -> Column:
    """Concatenate values with tabs, or return null to drop keys with fewer than two tags."""
    return F.when(F.size(tags) >= 2, F.array_join(values, "\t"))


def _parse_keyed_lines(lines: DataFrame) -> DataFrame:
    return lines.select("line_id", "tag", *split_key_value(F.col("line"))).filter(
        "rec_key != ''"
    )


def _limit_lines_per_key(lines: DataFrame, max_per_key: int) -> DataFrame:
    return top_k(
        _parse_keyed_lines(lines), ["rec_key"], ["line_id", "tag"], max_per_key
    )


def tagged_join(
    lines: DataFrame,
    combine: CombineRule = join_two_or_more,
    max_per_key: int = DEFAULT_CAP,
) -> DataFrame:
    """Join ``line_id, tag, line`` rows, using the text before the first tab as the join key.

    Only the first ``max_per_key`` lines of each key are joined. Each combination of one line per
    tag is passed to ``combine`` as an array of tags and an array of values, both in tag order, and
    is dropped if the result is null. Returns ``rec_key``, ``tags`` and ``joined``.
    """
    grouped_df = (
        _limit_lines_per_key(lines, max_per_key)
        .groupBy("rec_key", "tag")
        .agg(F.collect_list("rec_value").alias("values"))
        .groupBy("rec_key")
        .agg(F.sort_array(F.collect_list(F.struct("tag", "values"))).alias("sides"))
    )
    value_cols = [
        f"pick_{i}" for i in range(max(1, lines.select("tag").distinct().count()))
    ]
    for i, value_col in enumerate(value_cols):
        grouped_df = grouped_df.withColumn(
            value_col, F.explode_outer(F.get("sides", i)["values"])
        )
    tags = F.col("sides.tag")
    joined_value = combine(tags, F.array_compact(F.array(*value_cols)))
    combined_df = grouped_df.select(
        "rec_key", tags.alias("tags"), joined_value.alias("joined")
    )
    return combined_df.dropna(subset="joined")


def join_counters(lines: DataFrame, max_per_key: int = DEFAULT_CAP) -> DataFrame:
    """Compute one row of ``tagged_join`` counters for the default rule, without running the join."""
    line_stats_df = lines.agg(
        F.count("*").alias("total_lines"),
        F.count_if(F.col("line") == "").alias("discarded"),
        F.count_if(F.col("line").startswith("\t")).alias("keyless"),
    )
    key_stats_df = (
        _parse_keyed_lines(lines)
        .groupBy("rec_key")
        .count()
        .agg(
            F.sum("count").alias("keyed"),
            F.sum(F.greatest(F.col("count") - max_per_key, F.lit(0))).alias("over_cap"),
            F.count("*").alias("key_groups"),
            F.max("count").alias("largest_group"),
        )
    )
    num_combinations = F.aggregate(
        F.collect_list("count"), F.lit(1).cast("bigint"), lambda acc, x: acc * x
    )
    combination_stats_df = (
        _limit_lines_per_key(lines, max_per_key)
        .groupBy("rec_key", "tag")
        .count()
        .groupBy("rec_key")
        .agg(num_combinations.alias("ways"), F.count("*").alias("tags"))
        .agg(
            F.sum("ways").alias("combinations"),
            F.sum(F.when(F.col("tags") >= 2, F.col("ways"))).alias("joined_rows"),
        )
    )
    stats_df = union_all([line_stats_df, key_stats_df, combination_stats_df])
    return stats_df.agg(
        *(F.zeroifnull(F.max(name)).alias(name) for name in stats_df.columns)
    )
