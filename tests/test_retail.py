"""Tests for retail job file I/O, restart behavior and model results."""

import json
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from itertools import groupby
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchyard.operators import cooccurrence, scoring
from batchyard.operators.kmeans import kmeans_from_gram_matrix
from batchyard.operators.rows import union_all
from batchyard.plans.retail import (
    cleaning,
    flow,
    generator,
    queries,
    ratings,
    recommender,
    regions,
    scripts,
    sql,
)
from batchyard.runtime.workspace import materialize
from batchyard.sources.tables import load_table, table_path
from batchyard.sources.text import export_lines
from tests.support import to_multiset, read_part_file_lines, collect_rows, write_files

# A synthetic raw sales record.
SALE_LINE = "Till,storeCode_CA,1\tann,lee,Wed Apr 09 10:15:00 EDT 2025,9.5,hay"


def test_generated_sales_follow_quotas_ranges_and_prices(spark, awkward):
    stores = load_table(spark, awkward.path, "stores")
    sales = sorted(
        collect_rows(generator.generate_transactions(stores, 40_001, seed=5))
    )
    quotas = {"CA": 12_001, "CO": 4001, "CT": 4001, "NY": 8001}
    expected_keys = [
        (state, i + 1) for state, quota in quotas.items() for i in range(quota)
    ]
    assert [sale[:2] for sale in sales] == expected_keys
    price_counts = Counter(
        (state, product, price) for state, *_, price, product in sales
    )
    assert price_counts == {
        ("CA", "dog-kibble", 9.5): pytest.approx(6000, rel=0.05),
        ("CA", "cat_fish", 6.5): pytest.approx(6000, rel=0.05),
        ("CO", "hay", 2.1): 4001,
        ("CT", "hay", 2.1): 4001,
        ("NY", "fish-salt lick", 2.75): pytest.approx(4000, rel=0.05),
        ("NY", "rope, braided", 12.1): pytest.approx(4000, rel=0.05),
    }
    run_lengths = [len(list(rows)) for _, rows in groupby(sale[2:4] for sale in sales)]
    assert np.mean(run_lengths) == pytest.approx(4.75, rel=0.06)
    assert run_lengths.count(1) / len(run_lengths) == pytest.approx(0.54, abs=0.03)
    max_epoch_offset = max(
        abs(sale[4] - datetime(1970, 1, 1, tzinfo=UTC)) for sale in sales
    )
    assert timedelta(days=24) < max_epoch_offset <= timedelta(milliseconds=2**31)


def test_seeded_generation_is_independent_of_partitioning(spark, sample, request):
    stores = load_table(spark, sample.path, "stores")
    sales = to_multiset(generator.generate_transactions(stores, 5000, seed=1))
    request.getfixturevalue("tiny_tasks")
    assert to_multiset(generator.generate_transactions(stores, 5000, seed=1)) == sales
    assert to_multiset(generator.generate_transactions(stores, 5000, seed=2)) != sales


def test_generated_lines_parse_as_valid_line_items(spark, sample, tmp_path):
    raw_path = str(tmp_path / "raw")
    generator.run_generator(
        spark, table_path(sample.path, "stores"), raw_path, records=20
    )
    items = cleaning.run_line_items(spark, raw_path, str(tmp_path / "items")).collect()
    assert [item.fault for item in items] == [None] * 20
    assert {item.store_code[-2:] for item in items} == generator.STATE_SHARES.keys()


def test_cleaner_validates_paths_and_writes_eight_fields(spark, tmp_path):
    raw_path = str(tmp_path / "raw")
    output = str(tmp_path / "cleaned")
    with pytest.raises(FileNotFoundError):
        cleaning.run_cleaner(spark, raw_path, output)
    write_files(raw_path, {"a.txt": f"{SALE_LINE}\nshort\n"})
    cleaning.run_cleaner(spark, raw_path, output)
    assert read_part_file_lines(output) == [
        SALE_LINE.replace(",", "\t"),
        "short" + "\t\\N" * 7,
    ]
    with pytest.raises(FileExistsError):
        cleaning.run_cleaner(spark, raw_path, output)


def test_malformed_lines_are_quarantined_unchanged_and_counted(spark, tmp_path):
    raw_path = write_files(tmp_path / "raw", {"a.txt": f"{SALE_LINE}\n cut \n"})
    cleaning.run_line_items(spark, raw_path, str(tmp_path / "out"))
    quarantined_df = spark.read.parquet(str(tmp_path / "out/items/status=quarantined"))
    assert collect_rows(quarantined_df.select("fault", "faulty_line")) == [
        ("shape", " cut ")
    ]
    report = map(json.loads, read_part_file_lines(tmp_path / "out/faults"))
    assert {entry["fault"]: entry["count"] for entry in report} == {None: 1, "shape": 1}


def test_scripts_are_validated_up_front_and_run_in_isolation(spark, tmp_path):
    script = """
        CREATE TEMPORARY VIEW mine AS SELECT concat(product, ';') FROM $input; -- it's mine; only
        INSERT OVERWRITE DIRECTORY '$output' USING text SELECT * FROM mine; /* done */
    """
    write_files(
        tmp_path, {"script.sql": script, "cleaned/a.txt": SALE_LINE.replace(",", "\t")}
    )
    cleaned = str(tmp_path / "cleaned")
    script_path = str(tmp_path / "script.sql")
    with pytest.raises(FileNotFoundError):
        scripts.run_scripts(
            spark, cleaned, [script_path, str(tmp_path / "missing.sql")]
        )
    outputs = scripts.run_scripts(spark, cleaned, [script_path, script_path])
    assert outputs == [f"{cleaned}-script-0", f"{cleaned}-script-1"]
    assert [read_part_file_lines(output) for output in outputs] == [["hay;"], ["hay;"]]


def test_rerun_replaces_rating_view(spark, tmp_path):
    for copies in (1, 2):
        cleaned = write_files(
            tmp_path / "cleaned", {f"{copies}.txt": SALE_LINE.replace(",", "\t")}
        )
        ratings.run_rating_view(spark, cleaned, str(tmp_path / "ratings"), view="rated")
        assert [row.weight for row in spark.table("rated").collect()] == [copies]
    assert ratings.read_ratings(spark, str(tmp_path / "ratings")).first().weight == 2


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.item_recommendations, sql.ITEM_RECOMMENDATIONS),
        (queries.user_recommendations, sql.USER_RECOMMENDATIONS),
    ],
    ids=["items", "users"],
)
def test_large_catalog_scores_match_reference_sql(
    spark, sample, monkeypatch, query, statement
):
    monkeypatch.setattr(scoring, "MAX_MATRIX_ITEMS", 2)
    monkeypatch.setattr(cooccurrence, "MEMBERS_PER_TILE", 30)
    sample.assert_matches(query(spark, sample.path), statement)


def test_single_customer_long_tail_does_not_change_similarity_or_explode_pairs(
    spark, sample
):
    purchases = load_table(spark, sample.path, "purchases")
    long_tail_df = spark.range(200_000).selectExpr(
        "'storeCode_ZZ' store_code",
        "'walk' first_name",
        "'in' last_name",
        "string(id) product",
    )
    pairs = recommender.product_similarity(union_all([purchases, long_tail_df]))
    sample.assert_matches(pairs, sql.PRODUCT_SIMILARITY)


def test_generated_transaction_quotas_are_based_on_purchase_count(spark, sample):
    [(row_count,)] = sample.sql("SELECT count(*) FROM purchases")
    txn_keys = queries.generated_transactions(spark, sample.path).select(
        "state_code", "txn_no"
    )
    quotas = {
        state: sample.sql(f"SELECT ceil({row_count}::FLOAT * {share}::FLOAT)::INT")[0][
            0
        ]
        for state, share in generator.STATE_SHARES.items()
    }
    assert to_multiset(txn_keys) == to_multiset(
        (state, n + 1) for state in quotas for n in range(quotas[state])
    )


def test_user_list_filters_recommendations(spark, sample, tmp_path):
    all_recommendations = sample.sql(sql.ITEM_RECOMMENDATIONS)
    user = all_recommendations[0][0]
    ratings_csv = "\n".join(
        ",".join(map(str, row)) for row in sample.sql(sql.RATING_VIEW)
    )
    write_files(tmp_path, {"ratings/a.txt": ratings_csv, "users.txt": f"{user}\n"})
    paths = [str(tmp_path / name) for name in ("ratings", "out", "users.txt")]
    result = recommender.run_recommender(spark, *paths)
    assert to_multiset(result) == to_multiset(
        row for row in all_recommendations if row[0] == user
    )


def test_user_based_recommender_beats_popularity_baseline_on_holdout(
    spark, larger_sample
):
    ratings_df = ratings.rating_view(load_table(spark, larger_sample.path, "purchases"))
    is_held_out = F.xxhash64("user_id", "item_id") % 5 == 0
    train_df = materialize(ratings_df.filter(~is_held_out), "known")
    held_out = set(collect_rows(ratings_df.filter(is_held_out).drop("weight")))

    train_pairs = set(collect_rows(train_df.drop("weight")))
    by_popularity = [
        item for item, _ in Counter(item for _, item in train_pairs).most_common()
    ]
    baseline = {
        (user, item)
        for user in {user for user, _ in train_pairs}
        for item in [item for item in by_popularity if (user, item) not in train_pairs][
            :4
        ]
    }
    recommended = set(
        collect_rows(
            recommender.recommend_by_users(train_df).select("user_id", "item_id")
        )
    )
    assert len(recommended & held_out) > 1.5 * len(baseline & held_out)


def test_customer_page_json_contains_columns_and_scores(spark, tables):
    pages = queries.customer_pages(spark, tables.path)
    tables.assert_matches(pages.drop("page_json"), sql.CUSTOMER_PAGE_FIELDS)
    for page in map(dict, (row.asDict() for row in pages.collect())):
        payload = json.loads(page.pop("page_json"))
        assert len(payload.pop("scores")) == len(page["recommended"])
        assert payload == page


def test_interrupted_flow_reruns_only_incomplete_stages(
    spark, sample, tmp_path, monkeypatch
):
    def interrupt_mid_write(spark, source, output):
        write_files(output, {"part-00000.parquet": "half written"})
        raise KeyboardInterrupt

    raw_path = export_lines(load_table(spark, sample.path, "till_lines"))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(flow, "run_recommender", interrupt_mid_write)
        flow.run_retail_flow(spark, raw_path, str(tmp_path))
    pages = flow.run_retail_flow(spark, raw_path, str(tmp_path))

    pages = pages.drop("product_count", "scores", "page_json")
    sample.assert_matches(pages, sql.PAGES_FROM_RAW_LINES)
    attempts = Counter(
        generation_dir.parent.name for generation_dir in tmp_path.glob("*/generation-*")
    )
    assert attempts == {
        "cleaned": 1,
        "summary": 1,
        "ratings": 1,
        "recommendations": 2,
        "pages": 1,
    }


def test_flow_rerun_ingests_new_raw_file(spark, tmp_path):
    raw_path = write_files(tmp_path / "raw", {"a": f"{SALE_LINE}\n"})
    base_path = str(tmp_path / "flow")
    assert flow.run_retail_flow(spark, raw_path, base_path).count() == 1
    write_files(raw_path, {"b": SALE_LINE.replace("\t", "\tother ") + "\n"})
    assert flow.run_retail_flow(spark, raw_path, base_path).count() == 2


def test_distinct_customer_estimates_are_within_tolerance(spark, tables):
    exact = tables.sql("""
        SELECT CASE grouping(product, store_code) WHEN 1 THEN 'product' WHEN 2 THEN 'store'
               ELSE 'all' END, coalesce(product, store_code, ''), count(*), count(DISTINCT customer)
        FROM (SELECT *, (store_code, first_name, last_name) AS customer FROM purchases
              WHERE store_code || first_name || last_name || product IS NOT NULL)
        GROUP BY GROUPING SETS (product, store_code, ())
        """)
    rows = collect_rows(queries.estimated_customers(spark, tables.path))
    estimates = {row[:3]: row[3] for row in rows}
    assert estimates == {row[:3]: pytest.approx(row[3], rel=0.03) for row in exact}


def test_geo_regions_match_reference_weighted_kmeans(spark, tables):
    coord_pattern = r"(-?[0-9]{1,3}(?:\.[0-9]+)?)"
    state_counts = tables.sql(
        "SELECT state_code, count(*) AS n, site FROM purchases "
        "JOIN stores ON split_part(store_code, '_', 2) = state_code GROUP BY ALL ORDER BY n DESC, 1"
    )
    states = [
        (code, weight, complex(float(match[1]), float(match[2])))
        for code, weight, site in state_counts
        if (
            match := re.fullmatch(
                rf"(?:[^,]*,){{3}}{coord_pattern},{coord_pattern}(,.*)?", site or ""
            )
        )
    ]
    centroids = [location for _, _, location in states[:4]]
    for _ in range(50):
        labels = [
            int(np.argmin([abs(location - c) for c in centroids]))
            for _, _, location in states
        ]
        for label in set(labels):
            members = [
                state
                for state, state_label in zip(states, labels)
                if state_label == label
            ]
            _, weights, locations = zip(*members)
            centroids[label] = np.dot(weights, locations) / sum(weights)
    assert to_multiset(queries.geo_regions(spark, tables.path)) == to_multiset(
        (code, weight, label, centroids[label].real, centroids[label].imag)
        for (code, weight, _), label in zip(states, labels)
    )


def test_product_mix_clusters_converge_and_are_no_worse_than_farthest_first(
    spark, tables, tmp_path
):
    counts = defaultdict(Counter)
    for state, product in tables.sql(
        "SELECT state_code, product FROM purchases "
        "JOIN stores ON split_part(store_code, '_', 2) = state_code WHERE product IS NOT NULL"
    ):
        counts[state][product] += 1
    products = list(sum(counts.values(), Counter()))
    vectors = np.array(
        [[c[p] / c.total() for p in products] for _, c in sorted(counts.items())]
    )

    def squared_distances_to(centroids):
        return ((vectors[:, None] - centroids) ** 2).sum(axis=2)

    def squared_distances_to_means(labels):
        return squared_distances_to(
            np.array([vectors[labels == i].mean(axis=0) for i in range(4)])
        )

    sales, stores = (
        load_table(spark, tables.path, name) for name in ("purchases", "stores")
    )
    states = regions.write_product_mix_clusters(sales, stores, str(tmp_path / "out"))
    codes, totals, labels, distances = map(np.array, zip(*sorted(collect_rows(states))))
    assert dict(zip(codes, totals)) == {
        state: mix.total() for state, mix in counts.items()
    }
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3]
    assert distances == pytest.approx(
        np.choose(labels, squared_distances_to_means(labels).T)
    )
    assert distances == pytest.approx(squared_distances_to_means(labels).min(axis=1))

    seed_indices = [0]
    for _ in range(3):
        seed_indices.append(
            squared_distances_to(vectors[seed_indices]).min(axis=1).argmax()
        )
    baseline_labels = squared_distances_to(vectors[seed_indices]).argmin(axis=1)
    assert (
        distances.sum()
        <= np.choose(
            baseline_labels, squared_distances_to_means(baseline_labels).T
        ).sum()
        + 1e-9
    )

    centroid_sums = (
        spark.read.parquet(str(tmp_path / "out/centres"))
        .groupBy("cluster_no")
        .sum("share")
    )
    assert to_multiset(centroid_sums) == to_multiset(
        (cluster, 1.0) for cluster in range(4)
    )
    assert (
        spark.read.parquet(str(Path(tmp_path, "out/transactions"))).count()
        == sales.count()
    )


def test_duplicate_points_produce_fewer_clusters():
    points = np.array([[0.3, 0.7], [1, 0], [0.3, 0.7]])
    labels, distances = kmeans_from_gram_matrix(points @ points.T, k=4, seed=0)
    assert list(labels) == [0, 1, 0]
    assert distances == pytest.approx([0, 0, 0])
