"""Two chained jobs that exchange customer metrics through typed key/value sequence files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.operators.rows import inverse
from batchyard.plans.retail.cleaning import CUSTOMER_KEY
from batchyard.runtime.parallel import run_concurrently
from batchyard.runtime.storage import mark_complete, require_output_absent
from batchyard.runtime.workspace import materialize, scratch_scope
from batchyard.sources.sequence import read_typed_sequence, write_sequence

MAX_PRICE = 1e15
# Value type of each dataset written by ``store_customer_figures``.
METRIC_TYPES = {"sales": "bigint", "revenue": "double", "top_price": "float"}


def store_customer_figures(purchases: DataFrame, output: str) -> None:
    """Write per-customer ``sales``, ``revenue`` and ``top_price`` as three sequence file datasets.

    The key is the comma-separated store code, first name and last name; rows with a null in any
    of these are dropped. Only prices above 0 and below 1e15 are aggregated, so customers with no
    valid price appear only in ``sales``.
    """
    spark = purchases.sparkSession
    price = F.col("price")
    require_output_absent(spark, output)
    valid_price = F.when((price > 0) & (price < MAX_PRICE), price)
    metrics = (
        purchases.dropna(subset=list(CUSTOMER_KEY))
        .groupBy(F.concat_ws(",", *CUSTOMER_KEY).alias("rec_key"))
        .agg(
            F.count("*").alias("sales"),
            F.sum(valid_price).alias("revenue"),
            F.max(valid_price).cast("float").alias("top_price"),
        )
    )

    def write_metric(df: DataFrame, name: str) -> None:
        pairs = df.select("rec_key", F.col(name).alias("rec_value")).dropna()
        write_sequence(pairs, f"{output}/{name}")

    with scratch_scope(spark):
        materialized = materialize(metrics, "customer-figures")
        run_concurrently(
            spark, *(partial(write_metric, materialized, name) for name in METRIC_TYPES)
        )
    mark_complete(spark, output)


def run_rank_counts(spark: SparkSession, input: str, output: str) -> None:
    """Swap (text, count) sequence file records to (count, text), sorted by count descending."""
    swapped = inverse(read_typed_sequence(spark, input, "string", "bigint"))
    write_sequence(swapped.orderBy(F.desc("rec_key"), "rec_value"), output)
