"""Membership tests on large key sets, using Bloom filters to prefilter lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.operators.bloom import BloomFilter, BloomConfig
from batchyard.operators.skew import skew_join
from batchyard.runtime.parallel import run_concurrently
from batchyard.runtime.storage import require_output_absent
from batchyard.runtime.workspace import write_and_reload_table

DEFAULT_RATE = 0.005


class BloomFilteredKeySet:
    """A stored key set (``keys``) and its Bloom filter (``filter``)."""

    def __init__(self, spark: SparkSession, path: str):
        self.keys = spark.read.parquet(f"{path}/keys")
        self.filter = BloomFilter.load(spark, f"{path}/filter")

    @classmethod
    def write(
        cls, df: DataFrame, path: str, fpp: float = DEFAULT_RATE
    ) -> BloomFilteredKeySet:
        """Write distinct ``rec_key`` values and a Bloom filter with false-positive rate ``fpp``."""
        require_output_absent(df.sparkSession, path)
        keys = write_and_reload_table(df.select("rec_key").distinct(), f"{path}/keys")
        config = BloomConfig.for_rate(keys.count(), fpp)
        BloomFilter.build(keys, "rec_key", config).save(f"{path}/filter")
        return cls(df.sparkSession, path)

    def look_up(self, probes: DataFrame) -> DataFrame:
        """Add the columns ``found`` (exact membership) and ``passed`` (Bloom filter result).

        Only rows that pass the filter are joined with the keys. The rest are never shuffled.
        """
        probed = self.filter.probe(probes, "rec_key", "passed")
        members = self.keys.withColumn("found", F.lit(True))
        joined = skew_join(probed.filter("passed"), members, ["rec_key"], "left")
        results = joined.unionByName(
            probed.filter("NOT passed"), allowMissingColumns=True
        )
        return results.select(
            *probes.columns, F.isnotnull("found").alias("found"), "passed"
        )


def store_set_filters(
    keys: DataFrame, output: str, fpp: float = DEFAULT_RATE
) -> DataFrame:
    """Write Bloom filters ``a`` and ``b``; probe them, their union and intersection with each key.

    ``keys`` has one row per ``rec_key`` with membership flags ``in_a`` and ``in_b``. Both filters
    are sized for all keys so that their union still meets the false-positive rate ``fpp``.
    """
    require_output_absent(keys.sparkSession, output)
    config = BloomConfig.for_rate(keys.count(), fpp)

    def write_filter(name: str) -> BloomFilter:
        members = keys.filter(f"in_{name}")
        return BloomFilter.build(members, "rec_key", config).save(f"{output}/{name}")

    a, b = run_concurrently(
        keys.sparkSession, lambda: write_filter("a"), lambda: write_filter("b")
    )
    for name, bloom_filter in {"a": a, "b": b, "or": a | b, "and": a & b}.items():
        keys = bloom_filter.probe(keys, "rec_key", f"maybe_{name}")
    return keys
