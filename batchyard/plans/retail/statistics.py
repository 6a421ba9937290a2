"""Sales aggregations by state, product and customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.functions.hashing import text_hash
from batchyard.functions.text import empty_as_null, substring_after
from batchyard.plans.retail.cleaning import (
    CUSTOMER_KEY,
    clean_transactions,
    customer_purchases,
    read_cleaned,
    extract_state,
)
from batchyard.sources.delimited import read_delimited, write_delimited
from batchyard.sources.text import read_lines

# 2^14 registers per HyperLogLog sketch give a standard error of 0.8%.
SKETCH_BITS = 14


def _explode_labels(key_col: str, **labels: Column) -> Column:
    """Build an expression that unpivots ``labels`` into (``key_col``, ``label``) rows."""
    structs = [
        F.struct(F.lit(key).alias(key_col), value.alias("label"))
        for key, value in labels.items()
    ]
    return F.inline(F.array(*structs))


def count_by_dimension(sales: DataFrame) -> DataFrame:
    """Count transactions by state and, separately, by product in a single pass."""
    labels = _explode_labels(
        "dimension", state=extract_state("store_code"), product=F.col("product")
    )
    by_label = sales.select(labels).groupBy("dimension", "label")
    return by_label.agg(F.count("*").alias("transactions"))


def run_statistics(spark: SparkSession, input: str) -> DataFrame:
    """Count transactions by state and by product directly from a directory of raw files."""
    return count_by_dimension(
        clean_transactions(read_lines(spark, input).select("line"))
    )


def count_by_state_and_product(sales: DataFrame) -> DataFrame:
    """Count transactions per state and product. Missing values are grouped under null."""
    return sales.groupBy(
        extract_state("store_code").alias("state_code"),
        empty_as_null(F.col("product")).alias("product"),
    ).agg(F.count("*").alias("transactions"))


def run_summary(spark: SparkSession, input: str, output: str) -> DataFrame:
    """Write and return transaction counts per state and product from the cleaned dataset."""
    summary = count_by_state_and_product(read_cleaned(spark, input))
    write_delimited(summary, output)
    return read_delimited(spark, output, summary.schema)


def numeric_ids(sales: DataFrame) -> DataFrame:
    """Hash each product and customer to a 32-bit ID.

    ``sharing`` counts labels of the same kind with that ID; values above 1 indicate a collision.
    """
    state = substring_after(F.col("store_code"), "_")
    customer = F.concat(state, F.lit("_"), "first_name", F.lit(" "), "last_name")
    labels = sales.select(
        _explode_labels("kind", product=F.col("product"), customer=customer)
    )
    numeric_id = text_hash(F.col("label")).cast("bigint")
    ids = labels.dropna().distinct().withColumn("numeric_id", numeric_id)
    id_counts = ids.groupBy("kind", "numeric_id").agg(F.count("*").alias("sharing"))
    return (
        ids.join(id_counts.filter("sharing > 1"), ["kind", "numeric_id"], "left")
        .fillna({"sharing": 1})
        .select("kind", "label", "numeric_id", "sharing")
    )


def estimate_customers(sales: DataFrame) -> DataFrame:
    """Count transactions and estimate distinct customers per product, per store and overall."""
    labels = _explode_labels(
        "dimension", product=F.col("product"), store=F.col("store_code")
    )
    sketches = (
        customer_purchases(sales)
        .select(F.xxhash64(*CUSTOMER_KEY).alias("customer"), labels)
        .groupBy("dimension", "label")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("customer", SKETCH_BITS).alias("sketch"),
        )
    )
    # Each sale belongs to exactly one store, so merging store sketches gives the overall sketch.
    is_store = F.col("dimension") == "store"
    overall = sketches.agg(
        F.lit("all").alias("dimension"),
        F.lit("").alias("label"),
        F.zeroifnull(F.sum(F.when(is_store, F.col("rows")))).alias("rows"),
        F.hll_union_agg(F.when(is_store, F.col("sketch"))).alias("sketch"),
    )
    return sketches.unionByName(overall).select(
        "dimension",
        "label",
        F.col("rows").alias("transactions"),
        F.hll_sketch_estimate("sketch").alias("customers"),
    )
