"""Top-k prices per product, implemented as a user-defined aggregator."""

from __future__ import annotations

from collections import Counter
from heapq import nlargest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchyard.functions.numbers import is_finite
from batchyard.operators.user_code import Aggregator, aggregate_with


class TopPrices(Aggregator):
    """Track the ``k`` largest distinct values and their occurrence counts."""

    schema = "top_prices array<double>, top_counts array<bigint>"

    def __init__(self, k: int = 3):
        self.k = k

    def start(self) -> dict[float, int]:
        return {}

    def add(self, state: dict[float, int], values: pa.Array) -> dict[float, int]:
        # Adding zero normalizes -0.0 to 0.0.
        prices, counts = np.unique(values.to_numpy() + 0.0, return_counts=True)
        return self.merge(
            state, dict(zip(prices[-self.k :].tolist(), counts[-self.k :].tolist()))
        )

    def merge(
        self, state: dict[float, int], other: dict[float, int]
    ) -> dict[float, int]:
        return dict(nlargest(self.k, (Counter(state) + Counter(other)).items()))

    def report(self, state: dict[float, int]) -> tuple[list[float], list[int]]:
        return list(state), list(state.values())


def top_prices(sales: DataFrame, k: int = 3) -> DataFrame:
    """Return each product's ``k`` highest distinct prices, descending, with their sales counts."""
    valid_sales = sales.filter(F.isnotnull("product") & is_finite(F.col("price")))
    return aggregate_with(valid_sales, ["product"], "price", TopPrices(k))
