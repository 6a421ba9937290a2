"""Tests that Bloom filter and count-min sketch errors are one-sided and within bounds."""

import math

import pytest
from pyspark.sql import functions as F

from batchyard.operators import skew
from batchyard.operators.bloom import BloomFilter, BloomConfig
from batchyard.operators.count_min import CountMinSketch
from batchyard.plans.database import queries as database
from batchyard.plans.database.sql import VIEWS_PER_PAGE
from batchyard.plans.feeds import queries as feeds
from batchyard.plans.feeds.sql import CORRECTED_LINES
from tests.support import to_multiset, collect_rows


@pytest.mark.parametrize("rate", [0.05, 0.005])
def test_bloom_filter_has_no_false_negatives_and_meets_false_positive_rate(spark, rate):
    bloom = BloomFilter.build(
        spark.range(20_000), "id", BloomConfig.for_rate(20_000, rate)
    )
    positives = bloom.probe(spark.range(220_000), "id", "passed").filter("passed")
    assert positives.filter("id < 20000").count() == 20_000
    assert rate / 2 < positives.filter("id >= 20000").count() / 200_000 < rate * 1.1


def test_bloom_probe_results_match_with_and_without_broadcast(spark, monkeypatch):
    bloom = BloomFilter.build(spark.range(500), "id", BloomConfig(40, 3))
    broadcast_result = to_multiset(bloom.probe(spark.range(2000), "id", "passed"))
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 1)
    assert (
        to_multiset(bloom.probe(spark.range(2000), "id", "passed")) == broadcast_result
    )


def test_bloom_filters_support_bitwise_operators(spark, tmp_path):
    config = BloomConfig(30, 4)
    a = BloomFilter.build(spark.range(0, 40), "id", config).save(str(tmp_path / "a"))
    b = BloomFilter.build(spark.range(30, 60), "id", config)

    def collect_words(bloom):
        words_by_index = dict(collect_rows(bloom.words))
        return [words_by_index.get(i, 0) for i in range(config.words)]

    word_pairs = list(zip(collect_words(a), collect_words(b)))
    assert collect_words(a | b) == collect_words(
        BloomFilter.build(spark.range(60), "id", config)
    )
    assert collect_words(a & b) == [x & y for x, y in word_pairs]
    assert collect_words(a ^ b) == [x ^ y for x, y in word_pairs]
    assert collect_words(~a) == [~x for x, _ in word_pairs]


@pytest.mark.parametrize(
    "other", [BloomConfig(9, 4), BloomConfig(8, 5), BloomConfig(8, 4, seed=1)]
)
def test_combining_bloom_filters_with_different_configs_raises(spark, other):
    a, b = (
        BloomFilter.build(spark.range(3), "id", config)
        for config in (BloomConfig(8, 4), other)
    )
    with pytest.raises(ValueError, match="differ"):
        a | b


def test_bloom_prefiltered_lookup_is_exact(spark, tables):
    result = feeds.corrected_lines(spark, tables.path)
    tables.assert_matches(result.drop("passed"), CORRECTED_LINES)
    lookups = set(collect_rows(result.drop("line_id")))
    unmatched_probes = [passed for _, found, passed in lookups if not found]
    assert all(passed for _, found, passed in lookups if found)
    assert sum(unmatched_probes) <= 0.01 * len(unmatched_probes) + 5


def test_combined_bloom_filters_cover_union_and_intersection(spark, tables):
    memberships = collect_rows(feeds.filtered_memberships(spark, tables.path))
    assert to_multiset(row[:3] for row in memberships) == to_multiset(
        tables.sql(
            "SELECT split_part(line, chr(9), 1), bool_or(feed_no = 0), bool_or(feed_no = 1) "
            "FROM feed_lines GROUP BY 1"
        )
    )
    for _, in_a, in_b, maybe_a, maybe_b, maybe_or, maybe_and in memberships:
        assert maybe_or >= maybe_a >= in_a and maybe_or >= maybe_b >= in_b
        assert maybe_and == (maybe_a and maybe_b)


def test_estimated_views_meet_error_bound_and_never_undercount(spark, tables):
    exact = dict(tables.sql(VIEWS_PER_PAGE))
    estimates = dict(collect_rows(database.estimated_views(spark, tables.path)))
    errors = [estimates[url] - views for url, views in exact.items()]
    assert len(estimates) == len(exact) and min(errors) >= 0
    error_bound = math.ceil(sum(exact.values()) / 10_000)
    assert sum(error > error_bound for error in errors) <= len(exact) / 100


def test_merged_partial_sketches_equal_full_sketch(spark):
    def build_sketch(start, end):
        keys = spark.range(start, end).select((F.col("id") % 700).alias("key"))
        return CountMinSketch.build(keys, "key", error=0.01)

    assert to_multiset(
        build_sketch(0, 900).merge(build_sketch(900, 5000)).counters
    ) == to_multiset(build_sketch(0, 5000).counters)
