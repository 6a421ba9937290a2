"""Pairwise co-occurrence aggregates, computed as the product of a sparse matrix with itself."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.operators.skew import lookup_join
from batchyard.runtime.session import compute_task_count
from batchyard.runtime.workspace import materialize

MEMBERS_PER_TILE = 2048


class MatrixShape(NamedTuple):
    """The number of entries and distinct members in a sparse matrix."""

    entries: int
    members: int

    @classmethod
    def of(cls, entries: DataFrame, member: str) -> MatrixShape:
        """Compute exact entry and member counts in a single pass."""
        member_counts = entries.groupBy(member).count()
        return cls(
            *member_counts.agg(F.zeroifnull(F.sum("count")), F.count("*")).first()
        )

    def tasks(self, spark: SparkSession) -> int:
        """Return the task count for pair generation, which is expensive relative to input size."""
        return compute_task_count(spark, self.entries, least=10_000, most=2_000_000)


def aggregate_cooccurrences(
    entries: DataFrame,
    group: str,
    member: str,
    value: str,
    shape: MatrixShape | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Aggregate the values ``x`` and ``y`` of each member pair ``a < b`` over their shared groups.

    ``entries`` has one row per group and member. Members are hashed into tiles, and a task
    multiplies a group's entries in one tile by its entries in another. This bounds the work per
    task regardless of group size. Products are aggregated map-side, so only partial sums are
    shuffled. Up to ``MEMBERS_PER_TILE`` members fit in a single tile and need no join.
    """
    shape = shape or MatrixShape.of(entries, member)
    num_tasks = shape.tasks(entries.sparkSession)
    num_tiles = max(1, math.ceil(shape.members / MEMBERS_PER_TILE))
    entry = F.struct(F.col(member).alias("member"), F.col(value).alias("value"))
    left_tiles = (
        entries.withColumn("tile", F.pmod(F.xxhash64(member), num_tiles))
        .repartition(num_tasks, group, "tile")
        .groupBy(group, "tile")
        .agg(F.sort_array(F.collect_list(entry)).alias("left"))
    )
    # Within a tile, pair each entry only with later entries to avoid duplicate pairs.
    later_entries = F.slice("left", F.col("pos") + 2, F.size("left"))
    if num_tiles == 1:
        exploded = left_tiles.select("left", F.posexplode("left"))
        pairs = exploded.select("col.*", F.inline(later_entries)).toDF(
            "a", "x", "b", "y"
        )
    else:
        right_tiles = left_tiles.toDF(group, "other_tile", "right")
        tile_pairs = left_tiles.join(right_tiles, group).filter("tile <= other_tile")
        tile_pairs = tile_pairs.repartition(num_tasks, group, "tile", "other_tile")
        exploded = tile_pairs.select("*", F.posexplode("left"))
        right_entries = F.when(
            F.col("tile") == F.col("other_tile"), later_entries
        ).otherwise(F.col("right"))
        entry_pairs = exploded.select("col", F.explode(right_entries).alias("other"))
        ordered = entry_pairs.selectExpr(
            "least(col, other) AS low", "greatest(col, other) AS high"
        )
        pairs = ordered.select("low.*", "high.*").toDF("a", "x", "b", "y")
    return pairs.groupBy("a", "b").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def prune_for_correlation(
    entries: DataFrame, member: str, value: str
) -> tuple[DataFrame, MatrixShape]:
    """Prune entries without affecting any correlation, and return the result with its shape.

    Correlation is undefined for zero-variance members, which include most rare members. They are
    dropped when there is more than one tile of members, which avoids most of the products.
    """
    shape = MatrixShape.of(entries, member)
    if shape.members <= MEMBERS_PER_TILE:
        return entries, shape
    has_variance = (F.min(value) < F.max(value)).alias("varies")
    varying_df = (
        entries.groupBy(member).agg(has_variance).filter("varies").select(member)
    )
    pruned = lookup_join(
        entries, materialize(varying_df, "varying-members"), [member], "left_semi"
    )
    pruned = materialize(pruned, "varying-entries")
    return pruned, MatrixShape.of(pruned, member)


def pearson_similarity(
    entries: DataFrame,
    group: str,
    member: str,
    count: str,
    shape: MatrixShape | None = None,
) -> DataFrame:
    """Compute the Pearson correlation of each member pair's counts over their shared groups only.

    Returns ``a``, ``b``, the ``shared`` group count and ``similarity``. Pairs with an undefined
    correlation are dropped. Moments are combined as integers, so zero variance or covariance
    evaluates to exactly zero.
    """
    x = F.col("x").cast("double")
    y = F.col("y").cast("double")
    moments = {"x": x, "y": y, "xx": x * x, "yy": y * y, "xy": x * y}
    sums = {
        f"sum_{name}": F.sum(term).cast("decimal(38,0)")
        for name, term in moments.items()
    }
    pairs = aggregate_cooccurrences(
        entries, group, member, count, shape, shared=F.count("*"), **sums
    )

    def scaled_covariance(u: str, v: str) -> Column:
        centred = F.col("shared") * F.col(f"sum_{u}{v}") - F.col(f"sum_{u}") * F.col(
            f"sum_{v}"
        )
        return centred.cast("double")

    variance_product = scaled_covariance("x", "x") * scaled_covariance("y", "y")
    similarity = scaled_covariance("x", "y") / F.sqrt(
        F.when(variance_product > 0, variance_product)
    )
    return pairs.select("a", "b", "shared", similarity.alias("similarity")).dropna()


def symmetrize_pairs(pairs: DataFrame, value: str) -> DataFrame:
    """Emit each ``a < b`` pair in both directions as ``item_id``, ``candidate_id``, ``strength``."""
    directions = F.stack(F.lit(2), "a", "b", "b", "a").alias("item_id", "candidate_id")
    return pairs.select(directions, F.col(value).alias("strength"))
