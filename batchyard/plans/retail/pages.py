"""Build one JSON page per customer with purchase statistics and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.operators.skew import skew_join
from batchyard.plans.retail.cleaning import (
    CUSTOMER_KEY,
    customer_purchases,
    read_cleaned,
)
from batchyard.plans.retail.ratings import item_id, user_id
from batchyard.runtime.storage import require_output_absent
from batchyard.runtime.workspace import materialize
from batchyard.sources.generations import resolve_current_path
from batchyard.sources.text import read_lines

PAGE_SCHEMA = (
    "store_code string, first_name string, last_name string, user_id bigint, "
    "purchase_count bigint, product_count bigint, recommended array<string>, scores array<double>"
)


def build_customer_pages(sales_df: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Return each customer's purchase and product counts and recommendations in rank order."""
    grouped_purchases = customer_purchases(sales_df).groupBy(*CUSTOMER_KEY, "product")
    purchase_counts_df = materialize(grouped_purchases.count(), "weights")
    customers_df = purchase_counts_df.groupBy(*CUSTOMER_KEY).agg(
        F.sum("count").alias("purchase_count"), F.count("*").alias("product_count")
    )
    products_df = (
        purchase_counts_df.select("product").distinct().select("product", item_id())
    )
    product_names_df = products_df.groupBy("item_id").agg(
        F.min("product").alias("product")
    )
    user_recommendations_df = (
        skew_join(recommendations, product_names_df, ["item_id"])
        .groupBy("user_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("rec_rank", "product", "score"))
            ).alias("picks")
        )
    )
    return (
        customers_df.select("*", user_id())
        .join(user_recommendations_df, "user_id", "left")
        .select(
            *CUSTOMER_KEY,
            "user_id",
            "purchase_count",
            "product_count",
            F.coalesce("picks.product", F.array()).alias("recommended"),
            F.coalesce("picks.score", F.array()).alias("scores"),
        )
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read stored pages as parsed columns, keeping the raw JSON in ``page_json``."""
    lines_df = read_lines(spark, resolve_current_path(spark, path)).select(
        F.col("line").alias("page_json")
    )
    parsed_df = lines_df.withColumn("page", F.from_json("page_json", PAGE_SCHEMA))
    return parsed_df.select("page.*", "page_json")


def run_customer_pages(
    spark: SparkSession, cleaned: str, recommendations: str, output: str
) -> DataFrame:
    """Build customer pages from stored sales and recommendations, and write them as JSON Lines."""
    require_output_absent(spark, output)
    recommendations_df = spark.read.parquet(
        resolve_current_path(spark, recommendations)
    )
    build_customer_pages(read_cleaned(spark, cleaned), recommendations_df).write.json(
        output
    )
    return read_pages(spark, output)
