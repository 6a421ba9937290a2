"""Range partitioning of a table into ordered slices of roughly equal size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from batchyard.runtime.session import compute_task_count

SAMPLES_PER_SLICE = 64
LEAST_ROWS_PER_SLICE = 4_000
MOST_ROWS_PER_SLICE = 2_000_000
MAX_SLICES = 32_768


def composite_key(columns: Sequence[Column | str]) -> Column:
    """Combine columns into a struct key that compares field by field, nulls first."""
    fields = [
        F.col(column) if isinstance(column, str) else column for column in columns
    ]
    return F.struct(
        *(field.alias(f"k{i}") for i, field in enumerate(fields or [F.lit(0)]))
    )


def choose_slice_count(spark: SparkSession, rows: int) -> int:
    """Return the number of slices to use for the given row count."""
    task_count = compute_task_count(
        spark, rows, least=LEAST_ROWS_PER_SLICE, most=MOST_ROWS_PER_SLICE
    )
    return min(MAX_SLICES, max(2, task_count))


@dataclass(frozen=True)
class SliceBoundaries:
    """Ascending range boundaries for a key, embedded in the query plan as literals.

    Literal boundaries assign a row to the same slice in every query branch and on every retry,
    unlike ``repartitionByRange``, which resamples its bounds. Each boundary is stored as JSON
    serialized by Spark, so keys of any type round-trip through Python unchanged.
    """

    key: Column
    key_type: DataType
    cut_texts: Sequence[str]

    @classmethod
    def sample(
        cls,
        df: DataFrame,
        key: Column,
        count: int | None = None,
        rows: int | None = None,
    ) -> SliceBoundaries:
        """Estimate boundaries for up to ``count`` slices by sampling about 64 keys per slice.

        Pass the approximate row count as ``rows`` to avoid counting the table.
        """
        rows = df.count() if rows is None else rows
        count = count or choose_slice_count(df.sparkSession, rows)
        fraction = min(1.0, count * SAMPLES_PER_SLICE / max(rows, 1))
        sample_df = df.sample(fraction, seed=0).agg(
            F.sort_array(F.collect_list(key)).alias("keys")
        )
        array_type = sample_df.schema["keys"].dataType
        quantiles = F.expr(
            f"array_compact(transform(sequence(1L, {count}L), "
            f"at -> get(keys, int(size(keys) * at div {count}))))"
        )
        # JSON loses precision for some types, so sort the boundaries after the round trip.
        bounds = F.sort_array(F.from_json(F.to_json(quantiles), array_type))
        [(json_bounds,)] = sample_df.select(
            F.transform(bounds, lambda bound: F.to_json(F.array(bound)))
        ).collect()
        return cls(key, array_type.elementType, [text[1:-1] for text in json_bounds])

    @property
    def count(self) -> int:
        """The number of slices."""
        return len(self.cut_texts) + 1

    def cuts(self, every: int = 1) -> Column:
        """Return the boundaries as an array column, with a stride of ``every``."""
        json_bounds = ",".join(self.cut_texts[every - 1 :: every])
        return F.from_json(F.lit(f"[{json_bounds}]"), ArrayType(self.key_type))

    def assign(self, df: DataFrame, name: str) -> DataFrame:
        """Add each row's 0-based slice ID as the column ``name``. Equal keys share a slice.

        This is a binary search with one projection per step. Unlike a loop in a higher-order
        function, it supports code generation, which makes struct comparisons many times faster.
        """
        slice_id = F.col(name)
        df = df.withColumns({"_key": self.key, name: F.lit(0)})
        for bit in reversed(range(len(self.cut_texts).bit_length())):
            bound = F.get(self.cuts(every=1 << bit), F.shiftright(slice_id, bit))
            df = df.withColumn(
                name, slice_id + F.when(bound <= F.col("_key"), 1 << bit).otherwise(0)
            )
        return df.drop("_key")

    def distribute(self, df: DataFrame, name: str) -> DataFrame:
        """Assign slice IDs and repartition so that each row's partition ID equals its slice ID."""
        return self.assign(df, name).repartitionById(self.count, name)
