"""Regional analysis: product sales by state, and state clustering by location or product mix."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.errors import require_positive
from batchyard.functions.text import empty_as_null, is_full_match, fields_to_map
from batchyard.operators.cooccurrence import aggregate_cooccurrences
from batchyard.operators.kmeans import kmeans_from_gram_matrix, weighted_kmeans
from batchyard.plans.retail.cleaning import read_cleaned, extract_state
from batchyard.runtime.parallel import run_concurrently
from batchyard.runtime.small_tables import collect_bounded, create_local_df
from batchyard.runtime.storage import require_output_absent
from batchyard.runtime.workspace import materialize, write_and_reload_report

SITE_FIELDS = ["code", "city", "country", "lat", "lon"]
COORDINATE_PATTERN = r"-?[0-9]{1,3}(\.[0-9]+)?"
# Sales are aggregated to one point per state, then collected and clustered on the driver.
MAX_STATES = 500
REGION_SCHEMA = "state_code string, transactions bigint, region_no int, centre_lat double, centre_lon double"


def parse_store_locations(stores: DataFrame) -> DataFrame:
    """Parse each state's ``city``, ``lat`` and ``lon``. Missing or malformed values become null."""
    site = fields_to_map(F.col("site"), SITE_FIELDS)

    def parse_coordinate(name: str) -> Column:
        is_number = is_full_match(site[name], COORDINATE_PATTERN)
        return F.when(is_number, site[name].try_cast("double")).alias(name)

    city = empty_as_null(site["city"]).alias("city")
    return stores.select(
        "state_code", city, parse_coordinate("lat"), parse_coordinate("lon")
    )


def _count_transactions_by_state(sales: DataFrame, *extra_group_cols: str) -> DataFrame:
    by_state = sales.groupBy(
        extract_state("store_code").alias("state_code"), *extra_group_cols
    )
    return by_state.agg(F.count("*").alias("transactions")).dropna()


def count_product_sales_by_state(
    sales: DataFrame, stores: DataFrame, product: str
) -> DataFrame:
    """Count a product's transactions per state, adding the store location where available."""
    counts = _count_transactions_by_state(sales.filter(F.col("product") == product))
    return counts.join(parse_store_locations(stores), "state_code", "left")


def cluster_states_by_location(
    sales: DataFrame, stores: DataFrame, regions: int = 4, max_iterations: int = 50
) -> DataFrame:
    """Cluster states by store location using k-means weighted by transaction count.

    Centroids are initialized at the states with the most transactions. Distances are Euclidean,
    measured in degrees.
    """
    require_positive(regions=regions, max_iterations=max_iterations)
    state_locations = _count_transactions_by_state(sales).join(
        parse_store_locations(stores).drop("city").dropna(), "state_code"
    )
    states = collect_bounded(
        state_locations.orderBy(F.desc("transactions"), "state_code"),
        MAX_STATES,
        "states",
    )
    rows = []
    if states:
        points = np.array([(state.lat, state.lon) for state in states])
        weights = np.array([state.transactions for state in states])
        labels, centroids = weighted_kmeans(points, weights, regions, max_iterations)
        rows = [
            (*state[:2], label, *centroids[label])
            for state, label in zip(states, labels)
        ]
    return create_local_df(sales.sparkSession, rows, REGION_SCHEMA)


def cluster_states_by_product_mix(
    sales: DataFrame, stores: DataFrame, clusters: int = 4, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Cluster states by product mix and return the cluster assignments and centroids.

    A state's feature vector holds each product's share of its sales. Only the dot products of
    these vectors are collected to the driver, so the number of products is not limited.
    """
    require_positive(clusters=clusters)
    spark = sales.sparkSession
    counts = materialize(
        _count_transactions_by_state(sales, "product").join(
            stores, "state_code", "semi"
        ),
        "mixes",
    )
    totals = (
        counts.groupBy("state_code").agg(F.sum("transactions")).orderBy("state_code")
    )
    states = collect_bounded(totals, MAX_STATES, "states")
    indexed_states = create_local_df(
        spark,
        [(state_no, *state) for state_no, state in enumerate(states)],
        "state_no int, state_code string, total bigint",
    )
    shares = counts.join(F.broadcast(indexed_states), "state_code").withColumn(
        "share", F.col("transactions") / F.col("total")
    )

    labels, distances = [], []
    if states:
        labels, distances = kmeans_from_gram_matrix(
            _compute_gram_matrix(shares, len(states)), clusters, seed
        )
    cluster_sizes = np.bincount(np.array(labels, int))
    assignments = create_local_df(
        spark,
        [
            (*state, label, distance, cluster_sizes[label])
            for state, label, distance in zip(states, labels, distances)
        ],
        "state_code string, transactions bigint, cluster_no int, distance_sq double, states int",
    )
    centroids = (
        shares.join(F.broadcast(assignments), "state_code")
        .groupBy("cluster_no", "product")
        .agg(F.sum(F.col("share") / F.col("states")).alias("share"))
    )
    return assignments.drop("states"), centroids


def _compute_gram_matrix(shares: DataFrame, num_states: int) -> np.ndarray:
    off_diagonal = aggregate_cooccurrences(
        shares, "product", "state_no", "share", dot=F.sum(F.expr("x * y"))
    )
    diagonal = shares.groupBy("state_no").agg(
        F.col("state_no"), F.sum(F.expr("share * share"))
    )
    i, j, dot = (
        column.to_numpy() for column in off_diagonal.union(diagonal).toArrow().columns
    )
    gram = np.zeros((num_states, num_states))
    gram[i, j] = gram[j, i] = dot
    return gram


def write_product_mix_clusters(
    sales: DataFrame, stores: DataFrame, output: str, clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Write ``centres`` and cluster-labelled ``transactions``, and return the state assignments."""
    require_output_absent(sales.sparkSession, output)
    assignments, centroids = cluster_states_by_product_mix(
        sales, stores, clusters, seed
    )
    labels = F.broadcast(assignments.select("state_code", "cluster_no"))
    labelled_sales = sales.join(
        labels, extract_state("store_code") == F.col("state_code"), "left"
    )
    run_concurrently(
        sales.sparkSession,
        lambda: centroids.write.parquet(f"{output}/centres"),
        lambda: labelled_sales.write.parquet(f"{output}/transactions"),
    )
    return assignments


def run_taste_clusters(
    spark: SparkSession,
    input: str,
    stores: str,
    output: str,
    clusters: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Cluster states in the cleaned dataset by product mix and write the results."""
    sales = read_cleaned(spark, input)
    return write_product_mix_clusters(
        sales, spark.read.parquet(stores), output, clusters, seed
    )


def run_geo_regions(
    spark: SparkSession, input: str, stores: str, output: str, regions: int = 4
) -> DataFrame:
    """Cluster states in the cleaned dataset into geographic sales regions and write the report."""
    sales = read_cleaned(spark, input)
    return write_and_reload_report(
        cluster_states_by_location(sales, spark.read.parquet(stores), regions), output
    )


def run_product_map(
    spark: SparkSession, input: str, stores: str, output: str, product: str
) -> DataFrame:
    """Write a product's sales per state, with store locations, from the cleaned dataset."""
    sales = read_cleaned(spark, input)
    return write_and_reload_report(
        count_product_sales_by_state(sales, spark.read.parquet(stores), product), output
    )
