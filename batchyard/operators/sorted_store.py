"""Key/value pairs stored in key order, for exact and nearest-key lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.operators.rows import get_first_per_group, union_all
from batchyard.operators.running import Frame, greatest, least, with_running_aggregates

# Small row groups with disjoint key ranges let a point lookup skip nearly all of the store.
ROW_GROUP_BYTES = 16 << 20


class SortedStore:
    """A Parquet dataset of ``rec_key`` and ``rec_value`` with unique, ascending keys."""

    def __init__(self, spark: SparkSession, path: str):
        self.pairs = spark.read.parquet(path)

    @classmethod
    def write(cls, pairs: DataFrame, path: str, first_by: str) -> SortedStore:
        """Deduplicate by key, keeping the lowest ``first_by``, and write to a new directory."""
        deduplicated_df = get_first_per_group(
            pairs.select("rec_key", "rec_value", first_by), ["rec_key"], first_by
        )
        sorted_df = deduplicated_df.drop(first_by).orderBy("rec_key")
        sorted_df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
        return cls(pairs.sparkSession, path)

    def get(self, *keys: str | bytes) -> DataFrame:
        """Look up a few keys, using predicate pushdown to skip row groups that cannot match."""
        return self.pairs.filter(F.col("rec_key").isin(*keys))

    def closest(self, probes_df: DataFrame) -> DataFrame:
        """Look up the exact match and nearest keys for each distinct ``probe_key``.

        ``rec_value`` is its stored value, ``next_key`` the smallest stored key at or above it and
        ``previous_key`` the largest at or below it. Probes and stored pairs are unioned and sorted
        by key, then the stored keys are forward- and backward-filled.
        """
        probe_keys_df = probes_df.select("probe_key").distinct()
        stored_df = self.pairs.withColumn("probe_key", F.col("rec_key"))
        merged_df = with_running_aggregates(
            union_all([probe_keys_df, stored_df]),
            order=["probe_key", "rec_key"],
            following=least(
                F.when(F.isnotnull("rec_key"), F.struct("rec_key", "rec_value")),
                Frame.ONWARD,
            ),
            below=greatest("rec_key"),
        )
        next_key = F.col("following.rec_key")
        is_exact_match = next_key == F.col("probe_key")
        return merged_df.filter(F.isnull("rec_key")).select(
            "probe_key",
            F.when(is_exact_match, F.col("following.rec_value")).alias("rec_value"),
            next_key.alias("next_key"),
            F.when(is_exact_match, next_key)
            .otherwise(F.col("below"))
            .alias("previous_key"),
        )
