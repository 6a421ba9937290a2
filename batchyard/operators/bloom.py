"""Distributed Bloom filters, stored as tables of 64-bit words to scale beyond a single machine.

These are blocked Bloom filters (Putze, Sanders and Singler, 2007): all bits of a key are in one
word. Building a filter is therefore a ``bit_or`` per word, and a probe is a single equi-join.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.operators.skew import TableSize, lookup_join
from batchyard.runtime import storage

WORD_BITS = 64
MAX_HASHES = 10  # One 64-bit hash provides ten bit positions of 6 bits each.
WORDS_SCHEMA = "word_no bigint, bits bigint"
CONFIG_FILE = "_SHAPE"


def _false_positive_rate(keys_per_word: float, num_hashes: int) -> float:
    """Return the expected false-positive rate, assuming keys per word are Poisson distributed."""
    rate, probability = 0.0, math.exp(-keys_per_word)
    for num_keys in range(1, 200):
        probability *= keys_per_word / num_keys
        rate += (
            probability * (1 - (1 - num_hashes / WORD_BITS) ** num_keys) ** num_hashes
        )
    return rate


@dataclass(frozen=True)
class BloomConfig:
    """Filter size and hash settings. Only filters with the same config can be combined."""

    words: int
    hashes: int
    seed: int = 0

    @classmethod
    def for_rate(cls, num_keys: int, false_positive_rate: float) -> BloomConfig:
        """Return the smallest config, within 10%, that meets the target rate for ``num_keys``."""
        if not 1e-6 <= false_positive_rate < 1:
            raise ValueError(
                "the false-positive rate must be at least 1e-6 and below 1"
            )
        load = float(WORD_BITS)
        while True:
            rate, num_hashes = min(
                (_false_positive_rate(load, n), n) for n in range(1, MAX_HASHES + 1)
            )
            if rate <= false_positive_rate:
                return cls(max(1, math.ceil(num_keys / load)), num_hashes)
            load /= 1.1

    def word_of(self, key: Column | str) -> Column:
        """Return the index of the word that holds the key's bits."""
        return F.pmod(F.xxhash64(F.lit(2 * self.seed), key), F.lit(self.words))

    def mask_of(self, key: Column | str) -> Column:
        """Return the key's bitmask within its word."""
        key_hash = F.xxhash64(F.lit(2 * self.seed + 1), key)
        one = F.lit(1).cast("bigint")
        mask = F.lit(0)
        for i in range(self.hashes):
            bit_pos = (
                F.shiftrightunsigned(key_hash, 6 * i)
                .bitwiseAND(WORD_BITS - 1)
                .cast("int")
            )
            mask = mask.bitwiseOR(F.call_function("shiftleft", one, bit_pos))
        return mask


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter backed by a DataFrame of words. Missing words are zero. Supports | & ^ ~."""

    shape: BloomConfig
    words: DataFrame

    @classmethod
    def build(cls, df: DataFrame, key: str, config: BloomConfig) -> BloomFilter:
        """Build a filter from the values of the ``key`` column."""
        by_word = df.groupBy(config.word_of(key).alias("word_no"))
        return cls(config, by_word.agg(F.bit_or(config.mask_of(key)).alias("bits")))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BloomFilter:
        """Load a filter written by ``save``."""
        config = BloomConfig(
            **json.loads(storage.read_text_file(spark, f"{path}/{CONFIG_FILE}"))
        )
        return cls(config, spark.read.schema(WORDS_SCHEMA).parquet(path))

    def save(self, path: str) -> BloomFilter:
        """Write the filter to a new directory and return it reloaded from that path."""
        spark = self.words.sparkSession
        self.words.write.parquet(path)
        storage.write_text_atomic(
            spark, f"{path}/{CONFIG_FILE}", json.dumps(asdict(self.shape))
        )
        return self.load(spark, path)

    def probe(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add ``output_col``, which is false only if the key is definitely not in the filter."""
        words = self.words.toDF("_word_no", "_bits")
        probes = df.withColumn("_word_no", self.shape.word_of(key))
        joined = lookup_join(
            probes, words, ["_word_no"], side_size=TableSize(self.shape.words)
        )
        missing_bits = self.shape.mask_of(key).bitwiseAND(
            F.bitwise_not(F.zeroifnull("_bits"))
        )
        return joined.select(*df.columns, (missing_bits == 0).alias(output_col))

    def __or__(self, other: BloomFilter) -> BloomFilter:
        return self._wordwise(other, F.bit_or)

    def __and__(self, other: BloomFilter) -> BloomFilter:
        return self._wordwise(
            other, lambda bits: F.when(F.count(bits) == 2, F.bit_and(bits))
        )

    def __xor__(self, other: BloomFilter) -> BloomFilter:
        return self._wordwise(other, F.bit_xor)

    def __invert__(self) -> BloomFilter:
        word_indices = self.words.sparkSession.range(self.shape.words).toDF("word_no")
        all_ones = word_indices.withColumn("bits", F.lit(-1).cast("bigint"))
        return self ^ BloomFilter(self.shape, all_ones)

    def _wordwise(
        self, other: BloomFilter, agg_func: Callable[[str], Column]
    ) -> BloomFilter:
        if self.shape != other.shape:
            raise ValueError(
                f"filters differ in size or hashing: {self.shape}, {other.shape}"
            )
        unioned = self.words.unionByName(other.words)
        words = (
            unioned.groupBy("word_no")
            .agg(agg_func("bits").alias("bits"))
            .filter("bits != 0")
        )
        return BloomFilter(self.shape, words)
