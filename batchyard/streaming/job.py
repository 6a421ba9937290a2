"""Base class and helpers for checkpointed streaming jobs with idempotent table writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from batchyard.runtime.parallel import run_concurrently
from batchyard.sources.generations import IncrementalTable

MergeFunction = Callable[[DataFrame], DataFrame]


class StreamJob(ABC):
    """A streaming job that merges each micro-batch into tables stored under ``path``.

    State is held in those tables rather than on the executors, so it can grow without a watermark.
    After a restart, Spark replays the unfinished batch with the same batch ID, and any table that
    has already committed that ID skips it.
    """

    input_schema: str
    """The schema of the input files, as a DDL string."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def table(
        self,
        name: str,
        schema: str,
        merge: MergeFunction | None = None,
        cluster_by: str | None = None,
    ) -> IncrementalTable:
        """Return the incremental table ``name`` under the job's path."""
        return IncrementalTable(
            self.spark, f"{self.path}/{name}", schema, merge, cluster_by
        )

    def add(self, batch_id: int, updates: Mapping[IncrementalTable, DataFrame]) -> None:
        """Stage a batch's writes to several tables concurrently, then commit in mapping order."""
        writes = [partial(table.stage, df, batch_id) for table, df in updates.items()]
        for table, staged_write in zip(updates, run_concurrently(self.spark, *writes)):
            table.commit(staged_write)

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. A table that this method reads must be committed last."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result for the batches processed so far."""

    def arrivals(self, input_dir: str) -> DataFrame:
        """Return a streaming DataFrame over the files that arrive in ``input_dir``."""
        return read_inbox_stream(self.spark, input_dir, self.input_schema)

    def watch(self, input_dir: str, interval: str | None = None) -> StreamingQuery:
        """Start the job on the files that arrive in ``input_dir``. See ``start`` for triggers."""
        return self.start(self.arrivals(input_dir), interval)

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``; if unset, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream.writeStream.foreachBatch(self.process).trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.path}/checkpoint")


def read_inbox_stream(
    spark: SparkSession, input_dir: str, schema: str | StructType
) -> DataFrame:
    """Read the Parquet files in ``input_dir`` and its subdirectories as a stream."""
    return spark.readStream.schema(schema).parquet(input_dir, recursiveFileLookup=True)


def sum_by_key(by: Sequence[str]) -> MergeFunction:
    """Return a merge function that groups on the ``by`` columns and sums all other columns."""

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*by).agg(
            *(F.sum(c).alias(c) for c in df.columns if c not in by)
        )

    return merge


def filter_unseen_rows(
    df: DataFrame, seen_ids: IncrementalTable, id_col: str
) -> DataFrame:
    """Return the distinct rows whose ``id_col`` value is not yet in ``seen_ids``.

    IDs mostly increase in arrival order, so filtering on the batch's minimum ID skips nearly all
    files in ``seen_ids``.
    """
    [(min_id,)] = df.agg(F.min(id_col)).collect()
    return df.distinct().join(
        seen_ids.read().filter(F.col(id_col) >= min_id), id_col, "left_anti"
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across several table writes, and unpersist it on exit."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
