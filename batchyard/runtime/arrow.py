"""Executor-side conversions between Arrow batches, Python rows and line streams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 10_000
BLOCK_BYTES = 4 << 20


def arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def to_arrow_batch(rows: Iterable[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    """Convert row tuples to a single Arrow batch."""
    columns = list(zip(*rows)) or [()] * len(schema)
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def to_arrow_batches(
    rows: Iterable[Sequence], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert rows to Arrow batches of at most ``ROWS_PER_BATCH`` rows each."""
    row_iter = iter(rows)
    while chunk := list(islice(row_iter, ROWS_PER_BATCH)):
        yield to_arrow_batch(chunk, schema)


def batch_rows(batch: pa.RecordBatch) -> Iterable[tuple]:
    """Return the rows of an Arrow batch as tuples."""
    return zip(*map(_to_python_values, batch.columns))


def _to_python_values(column: pa.Array) -> list:
    # Converting via NumPy is much faster, but would cast integer columns with nulls to float.
    is_non_null_int = pa.types.is_integer(column.type) and not column.null_count
    if is_non_null_int or column.type in (pa.string(), pa.binary()):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], by: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches wherever the key columns ``by`` change, yielding ``(key, slice)`` pairs."""
    for batch in batches:
        ends = {
            end
            for name in by
            for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
        }
        for start, end in pairwise([0, *sorted(ends)]):
            yield tuple(batch[name][start].as_py() for name in by), batch[start:end]


def join_lines(lines: pa.Array) -> pa.Buffer:
    """Concatenate lines into one buffer, each terminated by LF. Nulls become empty lines."""
    parts = pa.concat_arrays(
        [
            lines.fill_null("").cast(pa.large_binary()),
            pa.array([b""], pa.large_binary()),
        ]
    )
    list_array = pa.LargeListArray.from_arrays([0, len(parts)], parts)
    return pc.binary_join(list_array, pa.scalar(b"\n", pa.large_binary()))[
        0
    ].as_buffer()


def split_lines(data: bytes) -> pa.Array:
    """Split a block that ends on a line boundary into lines, without validating UTF-8."""
    lines = pc.split_pattern(pa.array([data.removesuffix(b"\n")], pa.binary()), b"\n")
    return lines.flatten().view(pa.string())


def stream_lines(stream: BinaryIO) -> Iterator[pa.Array]:
    """Read a buffered stream to EOF, yielding about ``BLOCK_BYTES`` of complete lines at a time."""
    while block := stream.read(BLOCK_BYTES):
        yield split_lines(block if block.endswith(b"\n") else block + stream.readline())
