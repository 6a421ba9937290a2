"""Quasi-Monte Carlo estimation of pi from the fraction of Halton points inside a circle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.functions.columns import array_literal
from batchyard.functions.numbers import trunc_div
from batchyard.runtime.session import compute_task_count

MAX_TABLE_SIZE = 2500


def radical_inverse(index: Column, base: int, max_index: int) -> Column:
    """Reflect the digits of ``index`` about the radix point, for indexes up to ``max_index``.

    Uses a lookup table to reverse several digits at a time.
    """
    table = [0.0]
    while len(table) * base <= MAX_TABLE_SIZE:
        table = [
            (digit + fraction) / base for fraction in table for digit in range(base)
        ]
    lookup = array_literal(table)
    table_size = len(table)

    result, place = F.lit(0.0), 1
    while place <= max_index:
        result += F.get(
            lookup, (trunc_div(index, place) % table_size).cast("int")
        ) / float(place)
        place *= table_size
    return result


def estimate_pi(
    spark: SparkSession, points: int, workers: int | None = None
) -> DataFrame:
    """Estimate pi by counting Halton points (bases 2, 3) in the unit square's inscribed circle."""
    x, y = (radical_inverse(F.col("id"), base, points) - 0.5 for base in (2, 3))
    num_tasks = workers or compute_task_count(
        spark, points, least=200_000, most=1_000_000_000
    )
    return (
        spark.range(1, points + 1, 1, num_tasks)
        .select(x.alias("x"), y.alias("y"))
        .agg(F.count("*"), F.count_if(F.expr("x * x + y * y <= 0.25")))
        .toDF("points", "inside")
        .withColumn("outside", F.col("points") - F.col("inside"))
        .withColumn("pi_estimate", F.try_divide(4 * F.col("inside"), "points"))
    )
