"""Repeat customer visits, computed by chaining mappers before and after a reducer."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchyard.operators.user_code import Mapper, ResumableReducer, map_reduce
from batchyard.plans.retail.cleaning import CUSTOMER_KEY

_CUSTOMER = "store_code string, first_name string, last_name string"
_VISIT = "visit_no bigint, second bigint, item_count bigint, first_product string, gap_seconds bigint"


class DropIncomplete(Mapper):
    """Drop sales with a null customer field, timestamp or product."""

    schema = f"{_CUSTOMER}, sold_at timestamp, product string"

    def map(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.drop_null()


class TruncateToSeconds(Mapper):
    """Floor each sale's timestamp to whole epoch seconds."""

    schema = f"{_CUSTOMER}, product string, second bigint"

    def map(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        epoch_seconds = batch["sold_at"].cast(pa.int64()).to_numpy() // 1_000_000
        return batch.drop_columns("sold_at").append_column(
            "second", pa.array(epoch_seconds)
        )


class NumberVisits(ResumableReducer):
    """Number each distinct second as a visit and compute the gap since the previous visit."""

    schema = _VISIT

    def combine(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Pre-aggregate to the minimum product name and sales count per key and second."""
        return df.groupBy(*by, "second").agg(
            F.min("product").alias("product"), F.count("*")
        )

    def resume(
        self,
        key: tuple,
        rows: Iterator[tuple],
        row_offset: int,
        previous_second: int | None,
    ) -> Iterator[tuple]:
        for visit_no, (second, first_product, item_count) in enumerate(
            rows, row_offset + 1
        ):
            gap_seconds = None if previous_second is None else second - previous_second
            yield visit_no, second, item_count, first_product, gap_seconds
            previous_second = second


class DropFirstVisits(Mapper):
    """Filter out each customer's first visit."""

    schema = f"{_CUSTOMER}, {_VISIT}"

    def map(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pc.greater(batch["visit_no"], 1))


def find_repeat_visits(sales: DataFrame) -> DataFrame:
    """Return each customer's repeat visits with the item count and gap since the previous visit."""
    visits = map_reduce(
        sales.select(*CUSTOMER_KEY, "sold_at", "product"),
        by=CUSTOMER_KEY,
        order=["second", "product"],
        before=[DropIncomplete(), TruncateToSeconds()],
        reducer=NumberVisits(),
        after=[DropFirstVisits()],
    )
    timestamped_visits = visits.withColumn("second", F.timestamp_seconds("second"))
    return timestamped_visits.withColumnRenamed("second", "visit_at")
