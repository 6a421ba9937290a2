"""Multi-way joins of key/value datasets.

Every source and result has the columns ``rec_key`` and ``rec_value``, so joins can be nested:
``outer(inner(a, b), c)``. A custom operator is any function with the same interface. Additional
source columns, such as a line id, help salting distribute duplicate rows of a hot key.

Joins need the counts of each source's frequent keys. DataFrames are profiled on demand, while a
``JoinSource`` carries precomputed counts, so a stored or nested operand is read only for the join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchyard.functions.numbers import trunc_div
from batchyard.operators import skew
from batchyard.operators.rows import union_all
from batchyard.runtime.parallel import run_concurrently
from batchyard.runtime.session import get_shuffle_partitions
from batchyard.runtime.small_tables import collect_top_n, create_local_df
from batchyard.runtime.workspace import materialize

JoinOperator = Callable[..., DataFrame]
MAX_FREQUENT_KEYS = 1_000


@dataclass(frozen=True)
class JoinSource:
    """Key/value rows with the row counts of their most frequent keys, indexed by key hash.

    Rows for the keys in ``apart`` are stored in ``hot`` and excluded from ``ordinary``.
    """

    ordinary: DataFrame
    frequent: Mapping[int, int]
    apart: frozenset[int] = frozenset()
    hot: DataFrame | None = None

    @classmethod
    def of(cls, source: DataFrame | JoinSource) -> JoinSource:
        """Profile and wrap a DataFrame, or return an existing ``JoinSource`` unchanged."""
        return (
            source
            if isinstance(source, JoinSource)
            else cls(source, key_profile(source)[1])
        )

    @property
    def rows(self) -> DataFrame:
        """All rows, including those with hot keys."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )


def key_profile(pairs: DataFrame) -> tuple[int, dict[int, int]]:
    """Compute the total row count and the counts of the most frequent repeated keys in one pass."""
    # The rollup row with a null key holds the grand total.
    counts = (
        pairs.select(F.xxhash64("rec_key").alias("key_hash")).rollup("key_hash").count()
    )
    repeated = counts.filter("count > 1 OR key_hash IS NULL")
    top_counts = dict(collect_top_n(repeated, "count", MAX_FREQUENT_KEYS + 1))
    return top_counts.pop(None, 0), top_counts


def inner(*sources: DataFrame | JoinSource) -> DataFrame:
    """Inner join the sources, returning every combination of values for keys present in all.

    The result's value is a struct of ``has_0``, ``has_1``, ... and ``value_0``, ``value_1``, ...
    """
    return _skew_join(sources, keep_partial=False)


def outer(*sources: DataFrame | JoinSource) -> DataFrame:
    """Full outer join the sources. The output schema is the same as for ``inner``."""
    return _skew_join(sources, keep_partial=True)


def override(*sources: DataFrame) -> DataFrame:
    """For each key, return all rows from the last source that contains it."""
    return keep_highest_priority(tag_sources(*sources), "source_no").drop("source_no")


JOIN_OPERATORS: dict[str, JoinOperator] = {
    "inner": inner,
    "outer": outer,
    "override": override,
}


def merge_join(
    sources: Sequence[DataFrame | JoinSource], how: str | JoinOperator
) -> DataFrame:
    """Join the sources using a built-in operator, given by name, or a custom one."""
    if isinstance(how, str) and how not in JOIN_OPERATORS:
        raise ValueError(
            f"unknown join kind {how!r}; choose from {list(JOIN_OPERATORS)}"
        )
    operator = JOIN_OPERATORS.get(how, how)
    if operator in (inner, outer):
        return operator(*sources)
    return operator(
        *(
            source.rows if isinstance(source, JoinSource) else source
            for source in sources
        )
    )


def materialize_join(
    sources: Sequence[DataFrame | JoinSource], how: str | JoinOperator
) -> JoinSource:
    """Materialize a ``merge_join`` so it is computed only once when nested in another join."""
    return JoinSource.of(materialize(merge_join(sources, how), "operand"))


def tag_sources(*sources: DataFrame) -> DataFrame:
    """Union the sources, tagging each row with its ``source_no``. Useful in custom operators."""
    return union_all(
        source.withColumn("source_no", F.lit(i)) for i, source in enumerate(sources)
    )


def keep_highest_priority(df: DataFrame, priority_col: str) -> DataFrame:
    """Keep the rows with the highest ``priority_col`` for each key, including ties."""
    max_priorities = df.groupBy("rec_key").agg(F.max(priority_col).alias("_highest"))
    joined = skew.skew_join(df, max_priorities, ["rec_key"])
    return joined.filter(F.col(priority_col) >= F.col("_highest")).drop("_highest")


def count_rows_per_key(*sources: DataFrame) -> DataFrame:
    """Return each ``rec_key`` with a ``counts`` array holding its row count in each source."""
    keys = tag_sources(*(source.select("rec_key") for source in sources))
    counts = [F.count_if(F.col("source_no") == i) for i in range(len(sources))]
    return keys.groupBy("rec_key").agg(F.array(*counts).alias("counts"))


def _counted(sources: Sequence[DataFrame | JoinSource]) -> list[JoinSource]:
    first_df = sources[0].ordinary if isinstance(sources[0], JoinSource) else sources[0]
    return run_concurrently(
        first_df.sparkSession, *(partial(JoinSource.of, source) for source in sources)
    )


def _estimate_join_cardinalities(sources: Sequence[JoinSource]) -> dict[int, float]:
    """Estimate output rows per frequent key, assuming one row in sources with no count for it."""
    return {
        key: math.prod(float(source.frequent.get(key, 1)) for source in sources)
        for key in set().union(*(source.frequent for source in sources))
    }


def _skew_join(
    sources: Sequence[DataFrame | JoinSource], keep_partial: bool
) -> DataFrame:
    """Join non-skewed keys directly, and salt each hot key across a grid of tasks."""
    sources = _counted(sources)
    spark = sources[0].ordinary.sparkSession
    hot_grids = _plan_hot_key_grids(sources)
    if not hot_grids:
        return _join_sources(
            [source.ordinary for source in sources], ["rec_key"], keep_partial
        )

    grids_df = F.broadcast(
        create_local_df(spark, hot_grids.items(), "_key_hash bigint, _sides array<int>")
    )
    is_hot = F.xxhash64("rec_key") == F.col("_key_hash")
    non_skewed = [
        source.ordinary.join(grids_df, is_hot, "left_anti") for source in sources
    ]
    candidates = [
        source.hot if hot_grids.keys() <= source.apart else source.rows
        for source in sources
    ]
    salted = [
        _replicate_over_grid(df.join(grids_df, is_hot), axis, len(sources)).repartition(
            get_shuffle_partitions(spark), "rec_key", "_cell"
        )
        for axis, df in enumerate(candidates)
    ]
    # A cell may receive no rows from a salted source by chance. It must not report a false non-match.
    filters = [f"(rec_value.has_{i} OR _sides[{i}] = 1)" for i in range(len(sources))]
    hot_df = _join_sources(salted, ["rec_key", "_cell"], keep_partial).join(
        grids_df, is_hot
    )
    results = [
        _join_sources(non_skewed, ["rec_key"], keep_partial),
        hot_df.filter(" AND ".join(filters)),
    ]
    return union_all(df.select("rec_key", "rec_value") for df in results)


def _join_sources(
    sources: Sequence[DataFrame], keys: list[str], keep_partial: bool
) -> DataFrame:
    sides = [
        source.select(*keys, F.lit(True), "rec_value").toDF(
            *keys, f"has_{i}", f"value_{i}"
        )
        for i, source in enumerate(sources)
    ]
    how = "full" if keep_partial else "inner"
    if keep_partial and len(sources) > 2:
        # Left joins onto the distinct keys preserve partitioning; chained full joins would not.
        sides.insert(
            0, union_all(source.select(*keys) for source in sources).distinct()
        )
        how = "left"
    joined = sides[0]
    for side in sides[1:]:
        joined = joined.join(side, keys, how)
    flags = [F.isnotnull(f"has_{i}").alias(f"has_{i}") for i in range(len(sources))]
    value_cols = [f"value_{i}" for i in range(len(sources))]
    return joined.select(*keys, F.struct(*flags, *value_cols).alias("rec_value"))


def _plan_hot_key_grids(sources: Sequence[JoinSource]) -> dict[int, list[int]]:
    """Map the hashes of the keys with the largest join output to their grid dimensions.

    Selects at most a few keys per task, plus any keys that a source stores separately.
    """
    cardinalities = _estimate_join_cardinalities(sources)
    max_cells = skew.SALT_BUCKETS_PER_TASK * get_shuffle_partitions(
        sources[0].ordinary.sparkSession
    )
    top_keys = sorted(cardinalities, key=cardinalities.get)[-max_cells:]
    hot_keys = {key for key in top_keys if cardinalities[key] > skew.ROWS_PER_PIECE}
    return {
        key: _compute_grid_shape(
            [source.frequent.get(key, 0) for source in sources],
            min(max_cells, cardinalities[key] / skew.ROWS_PER_PIECE),
        )
        for key in hot_keys.union(*(source.apart for source in sources))
    }


def _compute_grid_shape(counts: list[int], target_cells: float) -> list[int]:
    """Double the dimension with the most rows per cell until the grid reaches ``target_cells``."""
    dims = [1] * len(counts)
    while math.prod(dims) < target_cells:
        dims[max(range(len(counts)), key=lambda i: counts[i] / dims[i])] *= 2
    return dims


def _replicate_over_grid(df: DataFrame, axis: int, num_axes: int) -> DataFrame:
    """Salt each row along its source's axis and replicate it along all other axes.

    This ensures that every combination of rows is joined in exactly one ``_cell``.
    """
    dims = [F.get("_sides", i) for i in range(num_axes)]
    stride = math.prod(dims[:axis], start=F.lit(1))
    outer_size = math.prod(dims[axis + 1 :], start=F.lit(1))
    replica_id = F.col("_other")
    block_index = trunc_div(replica_id, stride) * dims[axis] + F.col("_own")
    return (
        df.withColumn("_own", skew.row_salt(df, dims[axis]))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), stride * outer_size - 1)))
        .select(
            "rec_key",
            "rec_value",
            (block_index * stride + replica_id % stride).alias("_cell"),
        )
    )
