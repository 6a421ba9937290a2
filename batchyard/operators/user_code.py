"""Run user-defined Python mappers, reducers and aggregators inside Spark tasks.

Rows are streamed to Python in Arrow batches, so a group is never fully loaded into memory.
"""

from __future__ import annotations

import pickle
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from itertools import chain, groupby
from operator import itemgetter
from queue import Empty, SimpleQueue
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, DataType, StructField, StructType

from batchyard.errors import require_positive
from batchyard.operators.running import (
    Frame,
    greatest,
    row_count,
    with_running_aggregates,
)
from batchyard.runtime.arrow import (
    to_arrow_batch,
    to_arrow_batches,
    arrow_schema,
    batch_rows,
)
from batchyard.runtime.workspace import materialize

Batches = Iterator[pa.RecordBatch]
MAX_OPEN_GROUPS = 100_000


class Step:
    """Base class for user code, with per-task ``setup`` and ``cleanup`` lifecycle hooks."""

    schema: str
    """The output schema, as a DDL string."""

    def setup(self) -> None:
        """Acquire resources before the task processes its first row."""

    def cleanup(self) -> None:
        """Release resources when the task ends, even after an error."""

    @contextmanager
    def running(self) -> Iterator[None]:
        """Wrap a task, calling ``setup`` on entry and ``cleanup`` on exit."""
        self.setup()
        try:
            yield
        finally:
            self.cleanup()


class Mapper(Step, ABC):
    """Maps input rows to zero or more output rows, one batch at a time."""

    @abstractmethod
    def map(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Transform one input batch into an output batch."""


class Reducer(Step, ABC):
    """Reduces each group to zero or more rows. The group key is prepended to each output row."""

    def combine(self, rows: DataFrame, by: Sequence[str]) -> DataFrame:
        """Optionally pre-aggregate rows before the shuffle to reduce the cost of hot keys."""
        return rows

    @abstractmethod
    def reduce(self, key: tuple, rows: Iterator[tuple]) -> Iterable[tuple]:
        """Reduce one group. ``rows`` is a sorted, single-pass iterator of its non-key values."""


class ResumableReducer(Reducer):
    """A reducer that can resume mid-group, so a large group can be split across tasks."""

    def reduce(self, key: tuple, rows: Iterator[tuple]) -> Iterable[tuple]:
        return self.resume(key, rows, 0, None)

    @abstractmethod
    def resume(
        self, key: tuple, rows: Iterator[tuple], row_offset: int, previous_value: Any
    ) -> Iterable[tuple]:
        """Reduce one contiguous segment of a group.

        ``previous_value`` is the first order column's value in the row before the segment, if any.
        """


class Aggregator(ABC):
    """An aggregate whose partial results can be merged in any order."""

    schema: str
    """The schema of the ``report`` output, as a DDL string."""

    @abstractmethod
    def start(self) -> Any:
        """Return the initial state for an empty group. States must be picklable."""

    @abstractmethod
    def add(self, state: Any, values: pa.Array) -> Any:
        """Return the state updated with a batch of the group's values."""

    @abstractmethod
    def merge(self, state: Any, other: Any) -> Any:
        """Merge two partial states of the same group."""

    @abstractmethod
    def report(self, state: Any) -> tuple:
        """Return the group's final result."""


def _apply_mapper(batches: Batches, mapper: Mapper) -> Batches:
    with mapper.running():
        yield from map(mapper.map, batches)


def run_mappers(df: DataFrame, *mappers: Mapper) -> DataFrame:
    """Apply mappers in sequence within a single ``mapInArrow`` call."""
    if not mappers:
        return df
    return df.mapInArrow(
        lambda batches: reduce(_apply_mapper, mappers, batches), mappers[-1].schema
    )


def map_reduce(
    df: DataFrame,
    by: Sequence[str],
    reducer: Reducer,
    order: Sequence[str] = (),
    before: Sequence[Mapper] = (),
    after: Sequence[Mapper] = (),
) -> DataFrame:
    """Run the ``before`` mappers, reduce each group sorted by ``order``, then run ``after``."""
    input_df = reducer.combine(run_mappers(df, *before), by)
    input_df = input_df.select(
        *by, *(name for name in input_df.columns if name not in by)
    )
    schema = StructType(
        input_df.schema.fields[: len(by)] + StructType.fromDDL(reducer.schema).fields
    )
    batch_schema = arrow_schema(schema)
    is_resumable = isinstance(reducer, ResumableReducer) and bool(order)
    get_key = itemgetter(slice(len(by)))
    get_values = itemgetter(slice(len(by), len(input_df.columns)))

    def reduce_group(key: tuple, group_rows: Iterator[tuple]) -> Iterable[tuple]:
        if not is_resumable:
            return reducer.reduce(key, map(get_values, group_rows))
        first_row = next(group_rows)
        return reducer.resume(
            key, map(get_values, chain([first_row], group_rows)), *first_row[-2:]
        )

    def reduce_partition(batches: Batches) -> Batches:
        groups = groupby(chain.from_iterable(map(batch_rows, batches)), get_key)
        with reducer.running():
            results = (
                key + row
                for key, group_rows in groups
                for row in reduce_group(key, group_rows)
            )
            yield from to_arrow_batches(results, batch_schema)

    if is_resumable:
        resume_measures = {
            "_before": row_count(Frame.BEFORE),
            "_last": greatest(order[0], Frame.BEFORE),
        }
        shuffled_df = with_running_aggregates(
            materialize(input_df, "reducer-input"), order, by, **resume_measures
        )
    else:
        shuffled_df = input_df.repartition(*by)
    return shuffled_df.sortWithinPartitions(*by, *order).mapInArrow(
        lambda batches: reduce(_apply_mapper, after, reduce_partition(batches)),
        after[-1].schema if after else schema,
    )


class _MergePartials(Reducer):
    def __init__(self, aggregator: Aggregator):
        self.aggregator = aggregator
        self.schema = aggregator.schema

    def reduce(self, key: tuple, rows: Iterator[tuple]) -> Iterable[tuple]:
        states = (pickle.loads(state) for (state,) in rows)
        yield tuple(self.aggregator.report(reduce(self.aggregator.merge, states)))


def aggregate_with(
    df: DataFrame, by: Sequence[str], value: str, aggregator: Aggregator
) -> DataFrame:
    """Aggregate ``value`` per group, combining map-side so only partial states are shuffled."""
    input_df = df.select(*by, value)
    schema = StructType(
        [*input_df.schema.fields[:-1], StructField("_state", BinaryType())]
    )
    batch_schema = arrow_schema(schema)

    def aggregate_partition(batches: Batches) -> Batches:
        states: dict[tuple, Any] = {}

        def flush() -> pa.RecordBatch:
            state_rows = [(*key, pickle.dumps(state)) for key, state in states.items()]
            states.clear()
            return to_arrow_batch(state_rows, batch_schema)

        for batch in batches:
            groups = (
                pa.table(batch)
                .group_by(by, use_threads=False)
                .aggregate([(value, "list")])
            )
            keys = zip(*(groups[name].to_pylist() for name in by))
            for key, value_list in zip(keys, groups[f"{value}_list"]):
                state = states[key] if key in states else aggregator.start()
                states[key] = aggregator.add(state, value_list.values)
            if len(states) >= MAX_OPEN_GROUPS:
                yield flush()
        yield flush()

    return map_reduce(
        input_df.mapInArrow(aggregate_partition, schema), by, _MergePartials(aggregator)
    )


def threaded_map(
    df: DataFrame,
    function: Callable[..., Any],
    input_cols: Sequence[str],
    output_col: str,
    result_type: str = "string",
    threads: int = 10,
) -> DataFrame:
    """Apply an I/O-bound function to each row, replacing ``input_cols`` with ``output_col``.

    Each task runs up to ``threads`` calls concurrently. An error in any call fails the task.
    """
    require_positive(threads=threads)
    passthrough_cols = [name for name in df.columns if name not in input_cols]
    schema = StructType(
        [
            *(df.schema[name] for name in passthrough_cols),
            StructField(output_col, DataType.fromDDL(result_type)),
        ]
    )
    arrow_result_type = arrow_schema(schema).field(output_col).type

    def map_batches(batches: Batches) -> Batches:
        with ThreadPoolExecutor(threads) as pool:
            for batch in batches:
                call_args = list(batch_rows(batch.select(input_cols)))
                results = pa.array(
                    _call_concurrently(pool, threads, function, call_args),
                    arrow_result_type,
                )
                yield pa.record_batch(
                    [*batch.select(passthrough_cols).columns, results],
                    [*passthrough_cols, output_col],
                )

    return df.mapInArrow(map_batches, schema)


def _call_concurrently(
    pool: ThreadPoolExecutor,
    threads: int,
    function: Callable[..., Any],
    call_args: list[tuple],
) -> list:
    """Run calls from a shared work queue, which is much cheaper than one future per call."""
    results: list = [None] * len(call_args)
    pending: SimpleQueue[int] = SimpleQueue()
    for i in range(len(call_args)):
        pending.put(i)

    def drain_queue() -> None:
        while True:
            try:
                i = pending.get_nowait()
            except Empty:
                return
            results[i] = function(*call_args[i])

    for future in [pool.submit(drain_queue) for _ in range(threads)]:
        future.result()
    return results
