"""Test join jobs and check join operators against brute force, with and without key skew."""

from collections import Counter
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from batchyard.operators import merge_join, skew
from batchyard.plans.feeds import joins
from batchyard.runtime.small_tables import create_local_df
from batchyard.sources.bucketed import read_bucketed, write_bucketed
from tests.support import (
    to_multiset,
    read_part_file_lines,
    get_physical_plan,
    collect_rows,
    write_files,
)

# Row counts per join key in each of the three sources.
ROW_COUNTS_BY_KEY = {
    "all": (6, 14, 3),
    "lopsided": (1, 90, 1),
    "no0": (0, 9, 9),
    "alone": (40, 0, 0),
    "": (1, 2, 1),
}


def make_source_values(key, source_idx):
    return [f"{source_idx}:{i % 4}" for i in range(ROW_COUNTS_BY_KEY[key][source_idx])]


@pytest.fixture(params=["plain", "split", "split without ids"])
def sources(request, spark):
    if request.param != "plain":
        request.getfixturevalue("tiny_tasks")
    source_dfs = [
        create_local_df(
            spark,
            [
                (key, value, i)
                for key in ROW_COUNTS_BY_KEY
                for i, value in enumerate(make_source_values(key, source_idx))
            ],
            "rec_key string, rec_value string, id int",
        )
        for source_idx in range(3)
    ]
    return (
        [df.drop("id") for df in source_dfs]
        if "without" in request.param
        else source_dfs
    )


@pytest.fixture
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("kind", ["inner", "outer"])
def test_merge_join_matches_brute_force(sources, kind):
    expected = [
        (key, (*(value is not None for value in values), *values))
        for key, counts in ROW_COUNTS_BY_KEY.items()
        if kind == "outer" or all(counts)
        for values in product(
            *(make_source_values(key, source_idx) or [None] for source_idx in range(3))
        )
    ]
    assert to_multiset(merge_join.merge_join(sources, kind)) == to_multiset(expected)


def test_override_uses_last_source_containing_each_key(sources):
    last_source_by_key = {
        key: max(i for i, n in enumerate(counts) if n)
        for key, counts in ROW_COUNTS_BY_KEY.items()
    }
    expected = [
        (key, value)
        for key in ROW_COUNTS_BY_KEY
        for value in make_source_values(key, last_source_by_key[key])
    ]
    assert to_multiset(
        merge_join.override(*sources).select("rec_key", "rec_value")
    ) == to_multiset(expected)


def test_hot_key_join_output_is_distributed_across_partitions(spark, tiny_tasks):
    source_df = spark.range(60).select(
        F.lit("hot").alias("rec_key"), F.col("id").alias("rec_value")
    )
    rows_per_partition = Counter(
        collect_rows(
            merge_join.inner(source_df, source_df).select(F.spark_partition_id())
        )
    )
    assert rows_per_partition.total() == 3600
    assert max(rows_per_partition.values()) < 1200


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, tiny_tasks, how):
    keys = Random(1).choices(
        ["hot"] * 5 + [None] * 3 + ["lost"] * 3 + list("abc"), k=150
    )
    facts_df = create_local_df(spark, enumerate(keys), "id int, key string")
    lookup_df = create_local_df(
        spark, [("hot", 1), ("hot", 2), (None, 3), ("a", 4)], "key string, n int"
    )
    salted_df = skew.skew_join(facts_df, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(salted_df)
    assert to_multiset(salted_df) == to_multiset(
        skew.join_null_safe(facts_df, lookup_df, ["key"], how)
    )


def test_lookup_table_is_broadcast_only_when_small(spark, tiny_tasks, no_broadcasts):
    facts_df = spark.range(3)
    lookup_df = spark.range(2).withColumn("known", F.lit(True))
    small_join_df, large_join_df = (
        skew.lookup_join(facts_df, lookup_df.filter(F.col("id") < n), ["id"])
        for n in (1, 2)
    )
    assert "BroadcastHashJoin" in get_physical_plan(small_join_df)
    assert "BroadcastHashJoin" not in get_physical_plan(large_join_df)
    assert to_multiset(large_join_df) == to_multiset([(0, True), (1, True), (2, None)])


def test_bucketed_sources_rejoin_without_shuffle(spark, tmp_path, no_broadcasts):
    left_path = write_files(
        tmp_path / "left", {"1.txt": "a\t1\nb\t2\n", "2.txt": "a\t3\n"}
    )
    right_path = write_files(tmp_path / "right", {"1.txt": "a\tx\ty\nc\n"})
    inner_df = joins.run_merge_join(
        spark, [left_path, right_path], "inner", str(tmp_path / "first"), buckets=4
    )
    assert to_multiset(inner_df) == to_multiset(
        ("a", (True, True, value, "x\ty")) for value in "13"
    )

    bucketed_paths = [
        str(tmp_path / "first" / f"source-{source_idx}") for source_idx in range(2)
    ]
    assert "Exchange" not in get_physical_plan(
        merge_join.inner(*(read_bucketed(spark, p) for p in bucketed_paths))
    )
    override_df = joins.run_merge_join(
        spark, bucketed_paths, "override", str(tmp_path / "second")
    )
    assert to_multiset(override_df.select("rec_key", "rec_value")) == to_multiset(
        [("a", "x\ty"), ("b", "2"), ("c", "")]
    )


def test_unknown_join_type_is_rejected():
    with pytest.raises(ValueError, match="unknown join kind"):
        merge_join.merge_join([], "sideways")


def test_tagged_join_limits_rows_in_input_order_and_applies_custom_combiner(
    spark, tmp_path
):
    input_paths = [
        write_files(tmp_path / "left", {"1.txt": "k\ta\nlone\tz\n", "2.txt": "k\tb\n"}),
        write_files(
            tmp_path / "right", {"1.txt": "k\tc\nk\tover the cap\n\n\tkeyless\n"}
        ),
    ]
    output_path = str(tmp_path / "joined")
    joins.run_tagged_join(
        spark,
        input_paths,
        output_path,
        3,
        lambda tags, values: F.array_join(values, "+"),
    )
    assert sorted(read_part_file_lines(output_path)) == ["k\ta+c", "k\tb+c", "lone\tz"]


def test_table_exceeding_byte_limit_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1000)
    lookup_df = spark.range(2).select("id", F.repeat(F.lit("é"), 300).alias("text"))
    assert skew.TableSize.of(lookup_df) == (2, 1200)
    assert not skew.TableSize.of(lookup_df).fits_broadcast
    assert skew.TableSize.of(lookup_df.drop("text")).fits_broadcast


def test_write_bucketed_isolates_hot_keys_and_buckets_remaining_keys(
    spark, tmp_path, tiny_tasks
):
    pairs_df = spark.range(600).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) rec_key", "id rec_value"
    )
    bucketed_table = write_bucketed(pairs_df, str(tmp_path / "pairs"), buckets=4)
    assert to_multiset(bucketed_table.rows) == to_multiset(pairs_df)
    assert "Exchange" not in get_physical_plan(
        bucketed_table.ordinary.groupBy("rec_key").count()
    )
    assert to_multiset(bucketed_table.hot) == to_multiset(
        pairs_df.filter("rec_key = 'hot'")
    )
    assert bucketed_table.hot.select(F.spark_partition_id()).distinct().count() > 1
    labels_df = create_local_df(
        spark, [("hot", "h"), ("1", "i")], "rec_key string, rec_value string"
    )
    joined_df = merge_join.inner(bucketed_table, labels_df).select(
        "rec_value.value_0", "rec_value.value_1"
    )
    assert to_multiset(joined_df) == to_multiset(
        [(1, "i"), *((n, "h") for n in range(0, 600, 3))]
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
