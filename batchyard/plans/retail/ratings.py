"""Implicit ratings for the recommender: numeric user IDs, item IDs and purchase counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.errors import verify
from batchyard.functions.hashing import bytes_hash
from batchyard.functions.text import is_full_match
from batchyard.plans.retail.cleaning import (
    CUSTOMER_KEY,
    customer_purchases,
    read_cleaned,
)
from batchyard.runtime.storage import require_input_exists
from batchyard.sources.generations import GenerationStore, resolve_current_path
from batchyard.sources.text import read_lines, write_fields

RATINGS_SCHEMA = "user_id bigint, item_id bigint, weight bigint"


def user_id() -> Column:
    """Hash the customer key to a user ID. Customers whose hashes collide share an ID."""
    return bytes_hash(F.concat(*CUSTOMER_KEY), start=0).cast("bigint").alias("user_id")


def item_id() -> Column:
    """Hash the product name to an item ID."""
    return bytes_hash(F.col("product"), start=0).cast("bigint").alias("item_id")


def rating_view(sales: DataFrame) -> DataFrame:
    """Return one row per user and item, using purchase counts so that weights have variance."""
    # Hashing is expensive, so aggregate repeat purchases first.
    purchase_counts = (
        customer_purchases(sales).groupBy(*CUSTOMER_KEY, "product").count()
    )
    counts_with_ids = purchase_counts.select(user_id(), item_id(), "count")
    return counts_with_ids.groupBy("user_id", "item_id").agg(
        F.sum("count").alias("weight")
    )


def write_ratings(ratings: DataFrame, path: str) -> None:
    """Write 'user,item,weight' lines and validate that each contains three integers."""
    write_fields(ratings, ["user_id", "item_id", "weight"], path, separator=",")
    lines = read_lines(ratings.sparkSession, path).select("line")
    malformed_count = lines.filter(
        ~is_full_match(F.col("line"), r"-?\d+,-?\d+,-?\d+")
    ).count()
    verify(
        malformed_count == 0,
        f"{malformed_count} rating lines in {path} are not three integers",
    )


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read ratings from CSV. A malformed line fails the job."""
    require_input_exists(spark, path)
    return spark.read.csv(
        resolve_current_path(spark, path), schema=RATINGS_SCHEMA, mode="FAILFAST"
    )


def run_rating_view(
    spark: SparkSession, input: str, output: str, view: str = "retail_ratings"
) -> DataFrame:
    """Build ratings from the cleaned dataset, replacing those of any previous run.

    Publishes the ratings as the latest generation of ``output``. Also registers them as the
    temporary view ``view``, and the source data as ``<view>_source``.
    """
    read_cleaned(spark, input).createOrReplaceTempView(f"{view}_source")
    with GenerationStore(spark, output).publish() as generation:
        write_ratings(rating_view(spark.table(f"{view}_source")), generation.path)
    ratings = read_ratings(spark, output)
    ratings.createOrReplaceTempView(view)
    return ratings
