"""Generate synthetic sales in the raw point-of-sale (POS) format for load tests and demos."""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.functions.draws import RowRandomGenerator
from batchyard.functions.text import is_full_match
from batchyard.functions.times import stamp_text
from batchyard.operators.rows import union_all
from batchyard.operators.running import Frame, total, with_running_aggregates
from batchyard.runtime.session import compute_task_count
from batchyard.runtime.storage import require_output_absent
from batchyard.runtime.workspace import checkpoint
from batchyard.sources.text import write_lines

APP_NAME = "TillFeed"
# Each state's share of the transactions.
STATE_SHARES = {
    "AK": 0.1,
    "AZ": 0.1,
    "CA": 0.3,
    "CO": 0.1,
    "CT": 0.1,
    "NY": 0.2,
    "OK": 0.1,
}
# Amount added to the base price if the product name contains the keyword; the first match wins.
PRICE_ADJUSTMENTS = {"dog": 0.50, "cat": -0.50, "fish": -0.25}
DEFAULT_ADJUSTMENT = 0.10
CUSTOMERS_PER_BLOCK = 64


def state_quota(records: int, share: float) -> int:
    """Return a state's transaction count: ``records * share`` in single precision, rounded up."""
    return math.ceil(np.float32(records) * np.float32(share))


def adjusted_price(product: Column, base_price: Column) -> Column:
    """Return the retail price: the base price plus the product's adjustment."""
    rules = [
        F.when(product.contains(keyword), amount)
        for keyword, amount in PRICE_ADJUSTMENTS.items()
    ]
    return base_price + F.coalesce(*rules, F.lit(DEFAULT_ADJUSTMENT))


def generate_transactions(
    stores: DataFrame,
    records: int,
    seed: int = 0,
    shares: Mapping[str, float] = STATE_SHARES,
) -> DataFrame:
    """Generate each state's quota of transactions, sampling from that state's product catalog.

    Each customer repeats for ``max(0, trunc(10 * g))`` additional rows, where g is standard
    normal. The same seed produces the same rows on any cluster.
    """
    quotas = {state: state_quota(records, share) for state, share in shares.items()}
    catalog_df = _product_ranges(stores.filter(F.col("state_code").isin(*quotas)))
    sale_rng = RowRandomGenerator(seed, "state_code", "txn_no")
    customer_rng = RowRandomGenerator(seed, "state_code", "customer_no")
    return (
        _customer_runs(stores.sparkSession, quotas, seed)
        .join(F.broadcast(catalog_df), "state_code")
        .withColumn("item", sale_rng.choice("product", F.col("range")))
        .select(
            "state_code",
            "txn_no",
            customer_rng.name("first name", 3).alias("first_name"),
            customer_rng.name("last name", 4).alias("last_name"),
            F.timestamp_millis(sale_rng.below("time", 2**32) - 2**31).alias("sold_at"),
            adjusted_price(F.col("item.product"), F.col("item.base_price")).alias(
                "price"
            ),
            "item.product",
        )
    )


def _product_ranges(stores: DataFrame) -> DataFrame:
    valid_entries = F.filter(
        "products", lambda entry: is_full_match(entry, r"(?s).+_[0-9]+")
    )
    parsed_products = F.transform(
        valid_entries,
        lambda entry: F.struct(
            F.regexp_replace(entry, r"_[0-9]+\z", "").alias("product"),
            F.substring_index(entry, "_", -1).cast("double").alias("base_price"),
        ),
    )
    return stores.select("state_code", parsed_products.alias("range")).filter(
        F.size("range") > 0
    )


def _estimate_block_count(quota: int) -> int:
    """Estimate the number of customer blocks needed to fill ``quota``.

    Customers average 4.75 rows each, which leaves a margin of over 25 standard deviations.
    """
    return math.ceil(min(quota, quota // 4 + 2000) / CUSTOMERS_PER_BLOCK)


def _customer_runs(
    spark: SparkSession, quotas: Mapping[str, int], seed: int
) -> DataFrame:
    """Generate each state's ``txn_no`` values and assign a ``customer_no`` to each.

    A customer's first transaction number depends on all preceding run lengths. Customers are
    therefore generated in blocks, and a running sum of block sizes gives each block its offset.
    """

    def build_state_blocks(state: str, quota: int) -> DataFrame:
        num_blocks = _estimate_block_count(quota)
        block_ids_df = spark.range(
            0,
            num_blocks,
            1,
            compute_task_count(spark, num_blocks, least=2_000, most=100_000),
        )
        return block_ids_df.select(
            F.lit(state), F.lit(quota).cast("bigint"), "id"
        ).toDF("state_code", "quota", "block_no")

    def sample_run_length(customer_no: Column) -> Column:
        extra_rows = (
            RowRandomGenerator(seed, "state_code", customer_no).normal("stay") * 10
        ).cast("int")
        return F.greatest(extra_rows, F.lit(0)) + 1

    first_customer_no = F.col("block_no") * CUSTOMERS_PER_BLOCK
    customer_nos = F.sequence(
        first_customer_no, first_customer_no + (CUSTOMERS_PER_BLOCK - 1)
    )
    block_size = F.aggregate(
        customer_nos, F.lit(0), lambda acc, n: acc + sample_run_length(n)
    )
    runs = F.flatten(
        F.transform(customer_nos, lambda n: F.array_repeat(n, sample_run_length(n)))
    )

    blocks_df = union_all(
        build_state_blocks(*item) for item in quotas.items()
    ).withColumn("size", block_size)
    total_blocks = sum(map(_estimate_block_count, quotas.values()))
    block_offsets_df = with_running_aggregates(
        blocks_df,
        ["block_no"],
        ["state_code"],
        total_blocks,
        before=total("size", Frame.BEFORE),
    )
    num_partitions = compute_task_count(
        spark, sum(quotas.values()), least=20_000, most=5_000_000
    )
    return (
        block_offsets_df.repartition(num_partitions, "state_code", "block_no")
        .select(
            "state_code",
            "quota",
            "before",
            F.posexplode(runs).alias("at", "customer_no"),
        )
        .withColumn("txn_no", F.col("before") + F.col("at") + 1)
        .filter("txn_no <= quota")
        .select("state_code", "txn_no", "customer_no")
    )


def write_pos_lines(transactions_df: DataFrame, output: str) -> None:
    """Write generated transactions in the raw POS line format."""
    header = F.concat_ws(
        ",", F.lit(APP_NAME), F.concat(F.lit("storeCode_"), "state_code"), "txn_no"
    )
    details = F.concat_ws(
        ",", "first_name", "last_name", stamp_text(F.col("sold_at")), "price", "product"
    )
    write_lines(transactions_df, F.concat_ws("\t", header, details), output)


def run_generator(
    spark: SparkSession, stores: str, output: str, records: int, seed: int = 0
) -> DataFrame:
    """Write about ``records`` raw sales lines for the Parquet table ``stores``."""
    if records is None or records < 0:
        raise ValueError("the number of records is required and cannot be negative")
    require_output_absent(spark, output)
    transactions_df = generate_transactions(spark.read.parquet(stores), records, seed)
    transactions_df = checkpoint(transactions_df)
    write_pos_lines(transactions_df, output)
    return transactions_df
