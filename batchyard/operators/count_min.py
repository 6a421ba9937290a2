"""A count-min sketch (Cormode and Muthukrishnan, 2005) that can be queried from a DataFrame.

Spark's ``count_min_sketch`` returns an opaque value that column expressions cannot query. This
implementation uses a table of at most ``width * depth`` counters, regardless of input size.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.operators.skew import TableSize, broadcast_if_small
from batchyard.runtime import storage

CONFIG_FILE = "_SHAPE"


def _counter_indices(key: str, width: int, depth: int) -> list[Column]:
    key_hash = F.xxhash64(key)
    return [
        F.pmod(F.xxhash64(key_hash, F.lit(row)), width) + row * width
        for row in range(depth)
    ]


@dataclass(frozen=True)
class CountMinSketch:
    """A sketch with ``depth`` rows of ``width`` counters. It never underestimates a count."""

    width: int
    depth: int
    counters: DataFrame

    @classmethod
    def build(
        cls, df: DataFrame, key: str, error: float = 0.0001, confidence: float = 0.99
    ) -> CountMinSketch:
        """Build a sketch from the values of the ``key`` column.

        With probability ``confidence``, an estimate exceeds the true count by at most ``error``
        times the row count.
        """
        width = math.ceil(math.e / error)
        depth = math.ceil(-math.log(1 - confidence))
        cells = df.select(
            F.explode(F.array(*_counter_indices(key, width, depth))).alias("cell")
        )
        return cls(width, depth, cells.groupBy("cell").agg(F.count("*").alias("tally")))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CountMinSketch:
        """Load a sketch written by ``save``."""
        config = json.loads(storage.read_text_file(spark, f"{path}/{CONFIG_FILE}"))
        return cls(
            **config,
            counters=spark.read.schema("cell bigint, tally bigint").parquet(path),
        )

    def save(self, path: str) -> CountMinSketch:
        """Write the sketch to a new directory and return it reloaded from that path."""
        spark = self.counters.sparkSession
        self.counters.write.parquet(path)
        config_json = json.dumps({"width": self.width, "depth": self.depth})
        storage.write_text_atomic(spark, f"{path}/{CONFIG_FILE}", config_json)
        return self.load(spark, path)

    def merge(self, other: CountMinSketch) -> CountMinSketch:
        """Merge two sketches of the same size by summing their counters."""
        if (self.width, self.depth) != (other.width, other.depth):
            raise ValueError("sketches differ in size")
        unioned = self.counters.unionByName(other.counters)
        return replace(
            self, counters=unioned.groupBy("cell").agg(F.sum("tally").alias("tally"))
        )

    def estimate(
        self, df: DataFrame, key: str, output_col: str = "estimate"
    ) -> DataFrame:
        """Add ``output_col`` with each key's estimated count, the minimum of its counters."""
        counters = broadcast_if_small(self.counters, TableSize(self.width * self.depth))
        count_cols = [f"_tally_{row}" for row in range(self.depth)]
        joined = df
        for count_col, cell in zip(
            count_cols, _counter_indices(key, self.width, self.depth)
        ):
            lookup_df = counters.toDF("_cell", count_col)
            joined = joined.join(lookup_df, cell == F.col("_cell"), "left").drop(
                "_cell"
            )
        min_count = F.array_min(F.array(*map(F.zeroifnull, count_cols)))
        return joined.select(*df.columns, min_count.alias(output_col))
