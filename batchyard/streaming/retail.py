"""Streaming ingestion and windowed aggregation of retail sales."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.errors import require_positive
from batchyard.functions.numbers import floor_div
from batchyard.plans.retail.cleaning import (
    DETAIL_FIELDS,
    HEAD_FIELDS,
    clean_transactions,
)
from batchyard.plans.retail.statistics import count_by_state_and_product
from batchyard.streaming.job import StreamJob, sum_by_key

_MICROSECOND = timedelta(microseconds=1)


class RetailIngest(StreamJob):
    """Cleans raw point-of-sale lines into ``cleaned`` and incrementally updates ``summary``."""

    input_schema = "line string"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._columns = ["file_name", *HEAD_FIELDS, *DETAIL_FIELDS]
        self.cleaned = self.table(
            "cleaned", ", ".join(f"{name} string" for name in self._columns)
        )
        self.summary = self.table(
            "summary",
            "state_code string, product string, transactions bigint",
            sum_by_key(["state_code", "product"]),
        )

    def arrivals(self, input_dir: str) -> DataFrame:
        """Stream point-of-sale files, which arrive as plain text rather than Parquet."""
        reader = self.spark.readStream.schema(self.input_schema)
        return reader.text(input_dir, recursiveFileLookup=True).select(
            "_metadata.file_name", "line"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        sales = clean_transactions(batch).select(*self._columns)
        self.add(
            batch_id,
            {self.cleaned: sales, self.summary: count_by_state_and_product(sales)},
        )

    def result(self) -> DataFrame:
        return self.summary.read()


class SlidingSales(StreamJob):
    """Counts sales per store in windows of duration ``length`` that slide by ``step``."""

    input_schema = "store_code string, sold_at timestamp"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: timedelta = timedelta(days=1),
        step: timedelta = timedelta(hours=1),
    ):
        require_positive(length=length.total_seconds(), step=step.total_seconds())
        super().__init__(spark, path)
        self._length = length // _MICROSECOND
        self._step = step // _MICROSECOND
        self._by_window = sum_by_key(["store_code", "window_start", "window_end"])
        self.windows = self.table(
            "windows",
            "store_code string, window_start timestamp, window_end timestamp, transactions bigint",
            self._by_window,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by pane so that overlapping windows replicate pane counts, not raw rows.
        pane_micros = math.gcd(self._length, self._step)
        pane_start = F.timestamp_micros(
            floor_div(F.unix_micros("sold_at"), pane_micros) * pane_micros
        )
        window = F.window(
            "pane", f"{self._length} microseconds", f"{self._step} microseconds"
        )
        increments = (
            batch.groupBy("store_code", pane_start.alias("pane"))
            .count()
            .select("store_code", window, "count")
            .select("store_code", "window.start", "window.end", "count")
            .toDF("store_code", "window_start", "window_end", "transactions")
        )
        self.windows.add(self._by_window(increments), batch_id)

    def result(self) -> DataFrame:
        return self.windows.read()
