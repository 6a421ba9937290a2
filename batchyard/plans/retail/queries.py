"""Retail queries over the ``till_lines``, ``purchases`` and ``stores`` tables in ``sf_dir``."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.operators.rows import union_all
from batchyard.plans.retail import (
    cleaning,
    flow,
    generator,
    pages,
    ratings,
    recommender,
    regions,
    scripts,
    statistics,
)
from batchyard.runtime.parallel import run_concurrently
from batchyard.runtime.workspace import (
    materialize,
    new_scratch_path,
    scratch_scope,
    write_and_reload_table,
)
from batchyard.sources.tables import load_table, table_path
from batchyard.sources.text import export_lines

SAMPLE_SCRIPTS = [
    str(Path(__file__).with_name("sample_scripts") / name)
    for name in ("sales_by_product.sql", "customers_by_month.sql")
]


def generated_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return synthetic transactions, matching the row count of ``purchases``."""
    record_count = load_table(spark, sf_dir, "purchases").count()
    output_path = new_scratch_path(spark, "generated")
    return generator.run_generator(
        spark, table_path(sf_dir, "stores"), output_path, record_count
    )


def cleaned_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each raw line into the eight fields of the cleaned dataset."""
    raw_path = export_lines(load_table(spark, sf_dir, "till_lines"), numbered=True)
    return cleaning.run_cleaner(
        spark, raw_path, new_scratch_path(spark, "cleaned"), numbered=True
    )


def line_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse raw lines into typed fields, recording a rejection reason for invalid lines."""
    lines = load_table(spark, sf_dir, "till_lines")
    return cleaning.store_line_items(lines, new_scratch_path(spark, "line-items"))


def sales_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count raw lines by state and, separately, by product."""
    return statistics.run_statistics(
        spark, export_lines(load_table(spark, sf_dir, "till_lines"))
    )


def state_product_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count transactions for each product in each state."""
    output_path = new_scratch_path(spark, "summary")
    with scratch_scope(spark):
        ledger_path = cleaning.export_ledger(load_table(spark, sf_dir, "purchases"))
        return statistics.run_summary(spark, ledger_path, output_path)


def script_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the two sample scripts and union their outputs, tagged with ``script_no``."""
    ledger_path = cleaning.export_ledger(load_table(spark, sf_dir, "purchases"))
    return union_all(
        spark.read.parquet(path).select(F.lit(script_no).alias("script_no"), "*")
        for script_no, path in enumerate(
            scripts.run_scripts(spark, ledger_path, SAMPLE_SCRIPTS)
        )
    )


def rating_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the recommender's ratings table of users, items and weights."""
    ledger_path = cleaning.export_ledger(load_table(spark, sf_dir, "purchases"))
    return ratings.run_rating_view(
        spark, ledger_path, new_scratch_path(spark, "ratings")
    )


def _store_recommendations(purchases: DataFrame) -> str:
    spark = purchases.sparkSession
    ratings_path = new_scratch_path(spark, "ratings")
    recommendations_path = new_scratch_path(spark, "recommendations")
    ratings.write_ratings(ratings.rating_view(purchases), ratings_path)
    recommender.run_recommender(spark, ratings_path, recommendations_path)
    return recommendations_path


def item_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top four unpurchased products per customer, based on item similarity."""
    return spark.read.parquet(
        _store_recommendations(load_table(spark, sf_dir, "purchases"))
    )


def user_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top four unpurchased products per customer, based on user similarity."""
    ratings_df = materialize(
        ratings.rating_view(load_table(spark, sf_dir, "purchases")), "ratings"
    )
    return recommender.recommend_by_users(ratings_df)


def customer_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return a page for each customer."""
    purchases = load_table(spark, sf_dir, "purchases")
    output_path = new_scratch_path(spark, "pages")
    with scratch_scope(spark):
        ledger_path, recommendations_path = run_concurrently(
            spark,
            lambda: cleaning.export_ledger(purchases),
            lambda: _store_recommendations(purchases),
        )
        return pages.run_customer_pages(
            spark, ledger_path, recommendations_path, output_path
        ).drop("scores")


def pages_from_raw_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the end-to-end retail pipeline on the raw lines and return the customer pages."""
    base_path = new_scratch_path(spark, "retail")
    with scratch_scope(spark):
        raw_path = export_lines(load_table(spark, sf_dir, "till_lines"))
        published_pages = flow.run_retail_flow(spark, raw_path, base_path)
    return published_pages.select(
        *cleaning.CUSTOMER_KEY, "user_id", "purchase_count", "recommended"
    )


def product_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return product pairs with positively correlated purchase counts."""
    pairs = recommender.product_similarity(load_table(spark, sf_dir, "purchases"))
    return write_and_reload_table(pairs, new_scratch_path(spark, "similarity"))


def numeric_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return 32-bit hash IDs for customers and products, with collision counts."""
    return statistics.numeric_ids(load_table(spark, sf_dir, "purchases"))


def estimated_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct customers per product, per store and overall."""
    return statistics.estimate_customers(load_table(spark, sf_dir, "purchases"))


def _sales_and_stores(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, sf_dir, "purchases"), load_table(spark, sf_dir, "stores")


def product_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count ``dog-kibble`` transactions per state, with store locations."""
    return regions.count_product_sales_by_state(
        *_sales_and_stores(spark, sf_dir), product="dog-kibble"
    )


def geo_regions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster states into four sales regions by store location."""
    return regions.cluster_states_by_location(*_sales_and_stores(spark, sf_dir))


def preference_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group states into four clusters by product mix."""
    output_path = new_scratch_path(spark, "clusters")
    return regions.write_product_mix_clusters(
        *_sales_and_stores(spark, sf_dir), output_path
    )
