"""Collaborative filtering over all customers and products, without sampling or truncation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.operators.cooccurrence import (
    MatrixShape,
    symmetrize_pairs,
    prune_for_correlation,
    pearson_similarity,
    aggregate_cooccurrences,
)
from batchyard.operators.scoring import recommend_top_k
from batchyard.plans.retail.cleaning import CUSTOMER_KEY, customer_purchases
from batchyard.plans.retail.ratings import read_ratings
from batchyard.runtime.storage import require_output_absent
from batchyard.runtime.workspace import materialize, write_and_reload_table

MIN_SIMILARITY = 1e-11
RECOMMENDATIONS_PER_USER = 4


def product_similarity(
    sales: DataFrame, threshold: float = MIN_SIMILARITY
) -> DataFrame:
    """Return product name pairs whose purchase count correlation is at least ``threshold``."""
    weights = customer_purchases(sales).groupBy(*CUSTOMER_KEY, "product").count()
    baskets = materialize(weights, "weights").withColumn(
        "customer", F.struct(*CUSTOMER_KEY)
    )
    baskets, shape = prune_for_correlation(baskets, "product", "count")
    pairs = pearson_similarity(baskets, "customer", "product", "count", shape)
    similar_pairs = pairs.filter(F.col("similarity") >= threshold)
    return similar_pairs.toDF("product_a", "product_b", "customers", "similarity")


def _filter_to_users(ratings: DataFrame, users: DataFrame | None) -> DataFrame:
    return ratings if users is None else ratings.join(users, "user_id", "left_semi")


def recommend_by_items(
    ratings: DataFrame,
    users: DataFrame | None = None,
    k: int = RECOMMENDATIONS_PER_USER,
    threshold: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return the top ``k`` unpurchased items per user, optionally restricted to ``users``.

    A candidate's score is the mean of the user's ratings, weighted by each item's Pearson
    correlation with it. Correlations below ``threshold``, which must be positive, are ignored.
    """
    if threshold <= 0:
        raise ValueError("the similarity threshold must be positive")
    ratings, shape = prune_for_correlation(ratings, "item_id", "weight")
    pairs = pearson_similarity(ratings, "user_id", "item_id", "weight", shape)
    similarities = symmetrize_pairs(
        pairs.filter(F.col("similarity") >= threshold), "similarity"
    )
    return recommend_top_k(
        _filter_to_users(ratings, users), similarities, shape, k, average=True
    )


def recommend_by_users(
    ratings: DataFrame,
    users: DataFrame | None = None,
    k: int = RECOMMENDATIONS_PER_USER,
) -> DataFrame:
    """Return the top ``k`` unpurchased items per user, based on user-user cosine similarity.

    Each user's weight vector x is L2-normalized so that high-volume accounts, such as a shared
    walk-in account, do not dominate. The score of item i for user u is the sum over all other
    users v of cos(u, v) * x[v, i]. Swapping the summation order gives the sum over u's items j of
    x[u, j] * (sum over v of x[v, j] * x[v, i]). This yields exact scores over all neighbours
    without materializing user pairs.
    """
    sum_of_squares = F.sum(F.col("weight").cast("double") ** 2)
    norms = ratings.groupBy("user_id").agg(F.sqrt(sum_of_squares).alias("length"))
    normalized = ratings.join(norms.filter("length > 0"), "user_id").select(
        "user_id", "item_id", (F.col("weight") / F.col("length")).alias("weight")
    )
    normalized = materialize(normalized, "unit-ratings")
    shape = MatrixShape.of(normalized, "item_id")
    pairs = aggregate_cooccurrences(
        normalized, "user_id", "item_id", "weight", shape, overlap=F.expr("sum(x * y)")
    )
    similarities = symmetrize_pairs(pairs.filter("overlap > 0"), "overlap")
    return recommend_top_k(
        _filter_to_users(normalized, users), similarities, shape, k, average=False
    )


RECOMMENDERS = {"items": recommend_by_items, "users": recommend_by_users}


def run_recommender(
    spark: SparkSession,
    input: str,
    output: str,
    users: str | None = None,
    k: int = RECOMMENDATIONS_PER_USER,
    similar: str = "items",
) -> DataFrame:
    """Compute and write recommendations from a ratings directory.

    ``similar`` selects item-based ('items') or user-based ('users') collaborative filtering.
    ``users`` is an optional path to a file of target user IDs, one per line.
    """
    if similar not in RECOMMENDERS:
        raise ValueError(
            f"unknown recommender {similar!r}; choose from {list(RECOMMENDERS)}"
        )
    require_output_absent(spark, output)
    target_users = (
        spark.read.csv(users, schema="user_id bigint", mode="FAILFAST")
        if users
        else None
    )
    return write_and_reload_table(
        RECOMMENDERS[similar](read_ratings(spark, input), target_users, k), output
    )
