"""Operators that depend on row order, cut into many slices and compared with brute force."""

from collections import Counter
from functools import partial
from itertools import groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from batchyard.operators import sampling
from batchyard.operators.audits import audit_order
from batchyard.operators.distributions import percentiles
from batchyard.operators.inversions import count_inversions
from batchyard.operators.numbering import number_rows
from batchyard.operators.partitioning import compute_split_points
from batchyard.operators.rows import top_k
from batchyard.operators.running import (
    Frame,
    greatest,
    least,
    total,
    with_row_number,
    with_running_aggregates,
)
from batchyard.operators.skew import repartition_with_salt
from batchyard.operators.sorted_store import SortedStore
from batchyard.runtime.small_tables import create_local_df
from tests.support import to_multiset, get_physical_plan, collect_rows

pytestmark = pytest.mark.usefixtures("tiny_tasks")


@pytest.mark.parametrize("by", [[], ["name"]])
def test_running_measures_match_brute_force(spark, by):
    random = Random(1)
    names = ["hot"] * 6 + [None] * 3 + ["", "é", "😀", "￿"]
    rows = [
        (
            random.choice([*names, f"rare{at}"]),
            at * 7 % 401,
            random.choice([None, *range(-9, 99)]),
        )
        for at in range(400)
    ]
    covers = {
        Frame.SO_FAR: int.__le__,
        Frame.BEFORE: int.__lt__,
        Frame.ONWARD: int.__ge__,
        Frame.GROUP: lambda other, own: True,
    }
    folds = {
        total: sum,
        greatest: partial(max, default=None),
        least: partial(min, default=None),
    }

    def measures_of(name, place, _):
        group = [
            row for row in rows if (not by or row[0] == name) and row[2] is not None
        ]
        framed = [
            [v for _, at, v in group if covered(at, place)]
            for covered in covers.values()
        ]
        return [fold(values) for values in framed for fold in folds.values()]

    measures = {
        f"{kind.__name__}_{f.name}": kind("value", f) for f in covers for kind in folds
    }
    table = create_local_df(spark, rows, "name string, place int, value int")
    result = with_running_aggregates(table, ["place"], by, **measures)
    assert to_multiset(result) == to_multiset(
        (*row, *measures_of(*row)) for row in rows
    )


def test_a_hot_group_is_shared_among_tasks(spark):
    rows = spark.range(600).selectExpr("id", "if(id % 2 = 0, 0, id) AS name")
    ranked = with_row_number(rows, "place", ["id"], ["name"])
    tasks = Counter(
        task for task, _ in collect_rows(ranked.select(F.spark_partition_id(), "place"))
    )
    assert max(tasks.values()) <= 50
    assert "SinglePartition" not in get_physical_plan(ranked)


def test_keys_of_every_type_can_be_sliced(spark):
    rows = spark.range(200).selectExpr(
        "id",
        "string(unhex(hex(128 + id % 3))) AS broken_text",
        "timestamp_micros(id % 4) AS instant",
        "element_at(array(double('nan'), -0.5d, null), int(id % 3 + 1)) AS number",
    )
    by = ["broken_text", "instant", "number"]
    ranked = with_row_number(rows, "place", ["id"], by).select("id", "place")
    assert to_multiset(ranked) == to_multiset((at, at // 12 + 1) for at in range(200))


def test_an_empty_table_stays_empty(spark):
    assert with_row_number(spark.range(0), "place", ["id"]).count() == 0


@pytest.mark.parametrize("shape", ["random", "reversed", "ordered", "equal"])
def test_inversions_match_brute_force(spark, shape):
    values = {
        "random": Random(2).choices(range(-40, 40), k=300),
        "reversed": range(300, 0, -1),
        "ordered": range(300),
        "equal": [5] * 300,
    }[shape]
    table = create_local_df(spark, enumerate(values), "arrival int, value int")
    expected = [
        (at, v, sum(other > v for other in values[:at])) for at, v in enumerate(values)
    ]
    assert to_multiset(
        count_inversions(table, "arrival", "value", "later")
    ) == to_multiset(expected)


def test_percentiles_are_exact(spark):
    groups = {"one": [7], "many": sorted(Random(3).choices(range(90), k=250))}
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    table = create_local_df(spark, rows, "name string, value int")
    result = percentiles(table, ["name"], "value", range(101))
    assert to_multiset(result) == to_multiset(
        (name, pct, len(values), values[max(1, pct * len(values) // 100) - 1])
        for name, values in groups.items()
        for pct in range(101)
    )


@pytest.mark.parametrize(("size", "parts"), [(1, 4), (5, 64), (96, 64), (200, 7)])
def test_cut_points_follow_the_rounding_rule(spark, size, parts):
    keys = sorted(Random(size).choices(range(150), k=size))
    expected = {
        keys[min(size - 1, int(size * at / parts + 0.5))] for at in range(1, parts)
    }
    assert compute_split_points(
        create_local_df(spark, zip(keys), "key int"), "key", parts
    ) == sorted(expected)


def test_the_order_audit_sees_violations_at_every_seam(spark):
    random = Random(4)
    records = [
        (at // 120 * 3, at, at // 2 - random.choice([0, 0, 5])) for at in range(300)
    ]
    table = create_local_df(spark, records, "file int, place int, key int")
    files, violations = audit_order(table, [], "file", "place", "key")

    falls = [
        (b[0], a[2], b[2], a[0] != b[0]) for a, b in pairwise(records) if b[2] < a[2]
    ]
    kinds = Counter((file, at_boundary) for file, _, _, at_boundary in falls)
    keys = {
        file: [row[2] for row in rows]
        for file, rows in groupby(records, lambda row: row[0])
    }
    assert to_multiset(violations) == to_multiset(falls)
    assert to_multiset(files) == to_multiset(
        (file, len(own), own[0], own[-1], kinds[file, False], not kinds[file, True])
        for file, own in keys.items()
    )


def test_interval_sampling_follows_the_taken_over_seen_rule(spark):
    taken = []
    for seen in range(1, 201):
        if len(taken) * 10 < seen * 3:
            taken.append((seen - 1,))
    assert to_multiset(
        sampling.sample_at_intervals(spark.range(200), 0.3, ["id"])
    ) == to_multiset(taken)


def test_a_random_sample_is_even_limited_and_reproducible(spark):
    ids = spark.range(50_000)
    unlimited = collect_rows(sampling.random_sample(ids, ["id"], 0.1, 10_000))
    limited = collect_rows(
        sampling.random_sample(ids.repartition(5), ["id"], 0.1, 1000)
    )
    assert len(unlimited) == pytest.approx(5000, abs=300)
    assert limited == unlimited[:1000]
    assert sum(at < 25_000 for (at,) in limited) == pytest.approx(500, abs=70)
    assert (
        collect_rows(sampling.random_sample(ids, ["id"], 0.1, 1000, seed=1)) != limited
    )


@pytest.mark.parametrize("k", [2, 1500])
def test_top_k_for_small_and_large_limits(spark, k):
    best = top_k(
        spark.range(4000).withColumn("odd", F.col("id") % 2), ["odd"], ["id"], k
    )
    assert to_multiset(best) == to_multiset(
        (at, at % 2, at // 2 + 1) for at in range(2 * k)
    )


def test_closest_keys_are_found_across_slices(spark, tmp_path):
    stored = [30, 31, 170]
    rows = [(f"{key:03}", f"v{copy}", copy) for key in stored for copy in (2, 1)]
    pairs = create_local_df(spark, rows, "rec_key string, rec_value string, copy int")
    store = SortedStore.write(pairs, str(tmp_path / "store"), first_by="copy")
    answers = store.closest(
        spark.range(200).selectExpr("printf('%03d', id) AS probe_key")
    )
    assert to_multiset(answers) == to_multiset(
        (
            f"{probe:03}",
            "v1" if probe in stored else None,
            min((f"{key:03}" for key in stored if key >= probe), default=None),
            max((f"{key:03}" for key in stored if key <= probe), default=None),
        )
        for probe in range(200)
    )
    assert collect_rows(store.get("031")) == [("031", "v1")]
    assert "EqualTo(rec_key,031)" in get_physical_plan(store.get("031"))


@pytest.mark.parametrize("rows", [0, 1, 200])
def test_ordered_rows_are_numbered_across_empty_partitions(spark, rows):
    kept = [number for number in range(rows) if number == 0 or 90 < number < 170]
    ordered = spark.range(0, rows, 1, 20).filter("id = 0 OR (id > 90 AND id < 170)")
    assert collect_rows(number_rows(ordered, "place")) == [
        (n, at) for at, n in enumerate(kept, 1)
    ]


def test_a_hot_key_is_spread_and_other_keys_stay_together(spark, tiny_tasks):
    rows = spark.range(600).withColumn("key", F.expr("if(id % 3 = 0, NULL, id div 4)"))
    spread = repartition_with_salt(rows, ["key"])
    assert to_multiset(spread) == to_multiset(rows)
    placed = spread.select("key", F.spark_partition_id()).distinct()
    tasks = Counter(key for key, _ in collect_rows(placed))
    assert tasks.pop(None) > 2 and set(tasks.values()) == {1}
