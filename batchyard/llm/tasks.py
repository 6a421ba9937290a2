"""Helpers for applying vectorized functions to text columns in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from batchyard.functions.columns import compute_once
from batchyard.runtime.arrow import arrow_schema
from batchyard.runtime.storage import unique_name

SLICE_SIZE = 2 << 20


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to binary so that invalid UTF-8 cannot fail a task. Nulls become empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def row_key() -> Column:
    """Build a join key that maps results back to documents, even with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("id"),
        F.xxhash64(to_utf8_bytes()).alias("text"),
    )


def iter_slices(
    columns: Sequence[pa.Array], slice_size: int = SLICE_SIZE
) -> Iterator[list[pa.Array]]:
    """Yield row slices with about ``slice_size`` bytes or list elements in the first column."""
    first_col = columns[0]
    length_fn = (
        pc.list_value_length if pa.types.is_list(first_col.type) else pc.binary_length
    )
    slice_ids = (
        np.cumsum(length_fn(first_col).fill_null(0).to_numpy(), dtype=np.int64)
        // slice_size
    )
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(first_col)]
    ):
        yield [column[start:end] for column in columns]


def annotate(
    df: DataFrame,
    input_cols: Sequence[Column],
    schema: str,
    batch_fn: Callable[..., Sequence],
) -> DataFrame:
    """Add or replace the columns declared in ``schema``, without a shuffle.

    ``batch_fn`` takes one Arrow array per input and returns one sequence of values per new column.
    Only ``input_cols`` are serialized to Python; all other columns stay in the JVM.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(arrow_schema(output_schema))

    @F.arrow_udf(output_schema)
    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in iter_slices(batch.flatten()):
                outputs = zip(batch_fn(*columns), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in outputs]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(input_cols))
    )
    temp_col = unique_name("annotations")
    annotated = df.withColumn(
        temp_col, compute_once(annotate_batches(input_struct))
    ).drop(*output_schema.names)
    return annotated.select("*", f"`{temp_col}`.*").drop(temp_col)


def annotate_rows(
    df: DataFrame,
    input_cols: Sequence[Column],
    schema: str,
    row_fn: Callable[..., tuple],
) -> DataFrame:
    """Add columns like ``annotate``, calling ``row_fn`` once per row."""

    def apply_to_batch(*columns: pa.Array) -> list[tuple]:
        return list(zip(*map(row_fn, *(column.to_pylist() for column in columns))))

    return annotate(df, input_cols, schema, apply_to_batch)
