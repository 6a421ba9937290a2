"""Feed queries over the ``feed_lines`` table in ``sf_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.functions.fields import split_fields, select_fields
from batchyard.functions.keyspec import partition_by_bytes
from batchyard.functions.text import is_full_match, substring_before
from batchyard.operators import merge_join, sampling
from batchyard.operators.numbering import number_rows
from batchyard.operators.rows import union_all
from batchyard.operators.sorted_store import SortedStore
from batchyard.operators.tagged_join import join_counters
from batchyard.plans.feeds import joins, membership, shaping
from batchyard.runtime.workspace import (
    materialize,
    new_scratch_path,
    write_and_reload_table,
)
from batchyard.sources.tables import load_table
from batchyard.sources.text import write_lines

MASTER, MOVEMENTS, CORRECTIONS = FEEDS = range(3)
NUM_PARTITIONS = 64


def _pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return joins.as_pairs(load_table(spark, sf_dir, "feed_lines"))


def _load_feeds(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    pairs = _pairs(spark, sf_dir)
    return [pairs.filter(F.col("feed_no") == feed).drop("feed_no") for feed in FEEDS]


def _materialize_feeds(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    """Like ``_load_feeds``, but write one partition per feed in a single pass for repeated reads."""
    pairs = _pairs(spark, sf_dir)
    path = new_scratch_path(spark, "feeds")
    pairs.write.parquet(path, partitionBy="feed_no")
    materialized = spark.read.schema(pairs.schema).parquet(path)
    return [
        materialized.filter(F.col("feed_no") == feed).drop("feed_no") for feed in FEEDS
    ]


def _load_tagged_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "feed_lines").withColumnRenamed("feed_no", "tag")


def inner_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the inner join of the three feeds on ``rec_key``."""
    output = new_scratch_path(spark, "join")
    joined = joins.store_merge_join(
        spark, _materialize_feeds(spark, sf_dir), "inner", output
    )
    return joined.select("rec_key", *(f"rec_value.value_{feed}" for feed in FEEDS))


def outer_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full outer join of the feeds on ``rec_key``, with a presence flag per feed."""
    return merge_join.outer(*_materialize_feeds(spark, sf_dir)).select(
        "rec_key", "rec_value.*"
    )


def overlaid_feeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each key's rows from the highest-numbered feed that contains it."""
    merged = merge_join.keep_highest_priority(_pairs(spark, sf_dir), "feed_no")
    materialized = write_and_reload_table(merged, new_scratch_path(spark, "overlay"))
    return materialized.select("line_id", "rec_key", "feed_no", "rec_value")


def greatest_value(*sources: DataFrame) -> DataFrame:
    """Custom join operator: return the maximum across sources for each key in the last source."""
    return (
        merge_join.tag_sources(*sources)
        .groupBy("rec_key")
        .agg(
            F.max("rec_value").alias("rec_value"),
            F.max("source_no").alias("last_source"),
        )
        .filter(F.col("last_source") == len(sources) - 1)
        .drop("last_source")
    )


def nested_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Outer-join matched master/movement rows with the maximum value of each corrected key."""
    master, movements, corrections = _materialize_feeds(spark, sf_dir)
    joined = merge_join.outer(
        merge_join.materialize_join([master, movements], "inner"),
        merge_join.materialize_join([movements, corrections], greatest_value),
    )
    return joined.select(
        "rec_key",
        F.col("rec_value.has_0").alias("has_pair"),
        "rec_value.value_0.value_0",
        "rec_value.value_0.value_1",
        F.col("rec_value.value_1").alias("greatest_value"),
    )


def capped_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join the first 100 lines of each key, keeping matches that span at least two feeds."""
    return joins.store_tagged_join(
        _load_tagged_lines(spark, sf_dir), new_scratch_path(spark, "join")
    )


def capped_join_counters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the counters for ``capped_join`` without writing its output."""
    return join_counters(_load_tagged_lines(spark, sf_dir))


def key_presence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which of the three feeds contain each key."""
    return joins.key_presence(_load_feeds(spark, sf_dir))


def corrected_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag non-correction lines whose key has a correction, prefiltering with a Bloom filter."""
    pairs = _pairs(spark, sf_dir)
    is_correction = F.col("feed_no") == CORRECTIONS
    key_set = membership.BloomFilteredKeySet.write(
        pairs.filter(is_correction), new_scratch_path(spark, "keys")
    )
    return key_set.look_up(pairs.filter(~is_correction).select("line_id", "rec_key"))


def filtered_memberships(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each key's exact and Bloom filter membership in the master and movements feeds.

    Keys are also tested against the union and intersection of the two filters.
    """
    keys = (
        _pairs(spark, sf_dir)
        .groupBy("rec_key")
        .agg(
            F.bool_or(F.col("feed_no") == MASTER).alias("in_a"),
            F.bool_or(F.col("feed_no") == MOVEMENTS).alias("in_b"),
        )
    )
    return membership.store_set_filters(
        materialize(keys, "keys"), new_scratch_path(spark, "filters")
    )


def closest_master_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the master feed's value, ceiling key and floor key for each key in the other feeds."""
    pairs = _pairs(spark, sf_dir)
    is_master = F.col("feed_no") == MASTER
    store = SortedStore.write(
        pairs.filter(is_master), new_scratch_path(spark, "store"), "line_id"
    )
    return store.closest(
        pairs.filter(~is_master).withColumnRenamed("rec_key", "probe_key")
    )


def selected_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project each line's fields using two field specs, one with key fields and one without."""
    lines = load_table(spark, sf_dir, "feed_lines")
    fields = F.col("fields")
    key, value = select_fields(fields, "4,3,0,1:6,1-3,5-")
    keyless, _ = select_fields(fields, ":1,0,3-")
    return lines.withColumn("fields", split_fields(F.col("line"))).select(
        "line_id",
        key.alias("out_key"),
        value.alias("out_value"),
        keyless.alias("keyless_key"),
    )


def sorted_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each line's position when sorted by tag, then amount descending, then zone."""
    lines = load_table(spark, sf_dir, "feed_lines")
    ordered = number_rows(
        shaping.sort_lines(lines, "-k2,2 -k3,3nr -k1.2,1.3"), "sort_pos"
    )
    write_lines(ordered, "line", new_scratch_path(spark, "sorted"))
    return ordered.select("line_id", "sort_pos")


def partitioned_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return two partition IDs per line: by the key's zone and bin, and by its last four bytes."""
    lines = load_table(spark, sf_dir, "feed_lines")
    output = new_scratch_path(spark, "parts")
    partitioned = shaping.store_partitioned_lines(
        lines, output, "-k1,1 -k2,2", NUM_PARTITIONS, separator="."
    )
    byte_partition = partition_by_bytes(
        substring_before(F.col("line"), "\t"), -4, -1, NUM_PARTITIONS
    )
    return partitioned.select(
        "line_id", "field_part", byte_partition.alias("byte_part")
    )


def filtered_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lines matching each filter: key regex, every nth row, key hash, custom predicate."""
    keys = _pairs(spark, sf_dir).drop("rec_value")
    key = F.col("rec_key")
    subsets = {
        "regex": keys.filter(is_full_match(key, r"z0[0-3]\.b1[0-9]\.[0-9]+")),
        "every": sampling.sample_every_nth(keys, 10, ["line_id"], ["feed_no"]),
        "md5": keys.filter(sampling.is_hash_sampled(key, 10)),
        "user": keys.filter(key.endswith("7")),
    }
    return union_all(
        subset.select(F.lit(name).alias("filter_name"), "line_id", key)
        for name, subset in subsets.items()
    )
