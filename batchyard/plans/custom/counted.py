"""Run a user-defined line mapper with counters and per-line error handling.

Output records, skipped lines and per-task counters are committed together in a single write, so
task retries and speculative execution cannot cause double counting.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from operator import index

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchyard.operators.rows import with_counters
from batchyard.runtime.arrow import to_arrow_batches, arrow_schema
from batchyard.runtime.small_tables import create_local_df
from batchyard.runtime.storage import mark_complete, require_output_absent
from batchyard.runtime.workspace import write_and_reload_report

JOB_GROUP = "job"
MAX_OPEN_COUNTERS = 100_000
COUNTER_SCHEMA = "group_name string, counter_name string, amount bigint"
_RECORD_SCHEMA = "kind string, rec_key string, rec_value string, amount bigint"

Count = Callable[[str, str, int], None]
"""Callback that increments a counter, given its group, its name and an amount."""
CountingMapper = Callable[[dict, Count], Iterable[tuple[str, str]]]
"""Takes a row with a ``line`` field and a counter callback, and returns key/value pairs."""


def _map_row(mapper: CountingMapper, row: dict) -> tuple[list[tuple], Counter]:
    """Return one row's output records and counter increments. Both are discarded on failure."""
    counts: Counter = Counter()

    def increment_counter(group: str, name: str, amount: int = 1) -> None:
        counts[group, name] += index(amount)

    return [
        ("emitted", key, value, None) for key, value in mapper(row, increment_counter)
    ], counts


def _map_partition(
    rows: Iterable[dict], mapper: CountingMapper, skip_errors: bool
) -> Iterator[tuple]:
    totals: Counter = Counter()

    def flush() -> Iterator[tuple]:
        yield from (
            ("counted", *counter_key, amount) for counter_key, amount in totals.items()
        )
        totals.clear()

    for row in rows:
        line = row["line"]
        try:
            records, counts = _map_row(mapper, row)
        except MemoryError:
            raise
        except Exception as error:
            if not skip_errors:
                raise
            yield "skipped", repr(error), line, None
            continue
        yield from records
        totals.update(counts)
        if len(totals) >= MAX_OPEN_COUNTERS:
            yield from flush()
    yield from flush()


def store_counted_map(
    lines: DataFrame, mapper: CountingMapper, output: str, skip_errors: bool = True
) -> DataFrame:
    """Apply ``mapper`` to each ``line`` row, write the output and return this run's counters.

    Key/value pairs are written to ``records/kind=emitted``. Lines the mapper fails on are written
    unchanged to ``records/kind=skipped``, keyed by error, or fail the job if ``skip_errors`` is
    false. ``counters`` holds the mapper's totals plus the built-in counters in the 'job' group.
    """
    spark = lines.sparkSession
    require_output_absent(spark, output)
    schema = arrow_schema(_RECORD_SCHEMA)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        return to_arrow_batches(_map_partition(rows, mapper, skip_errors), schema)

    lines, input_metrics = with_counters(
        lines,
        MAP_INPUT_RECORDS=F.count("*"),
        MAP_INPUT_BYTES=F.zeroifnull(F.sum(F.octet_length("line") + 1)),
    )
    records_df, output_metrics = with_counters(
        lines.mapInArrow(map_batches, _RECORD_SCHEMA),
        MAP_SKIPPED_RECORDS=F.count_if(F.col("kind") == "skipped"),
        MAP_OUTPUT_RECORDS=F.count_if(F.col("kind") == "emitted"),
    )
    records_df.write.parquet(f"{output}/records", partitionBy="kind")

    job_counters = [
        (JOB_GROUP, *counter)
        for counter in (input_metrics.get | output_metrics.get).items()
    ]
    stored_df = spark.read.schema(_RECORD_SCHEMA).parquet(f"{output}/records")
    mapper_counters_df = stored_df.filter("kind = 'counted'").select(
        "rec_key", "rec_value", "amount"
    )
    increments_df = create_local_df(spark, job_counters, COUNTER_SCHEMA).union(
        mapper_counters_df
    )
    totals_df = increments_df.groupBy("group_name", "counter_name").agg(
        F.sum("amount").alias("amount")
    )
    counters_df = write_and_reload_report(totals_df, f"{output}/counters")
    mark_complete(spark, output)
    return counters_df
