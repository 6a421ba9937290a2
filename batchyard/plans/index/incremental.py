"""An incremental index that applies each batch without rewriting existing segments."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.functions.columns import array_literal
from batchyard.operators.rows import union_all
from batchyard.operators.skew import skew_join
from batchyard.plans.index.build import (
    DEFAULT_SHARDS,
    hash_to_shard,
    tokenize,
    write_shards,
)
from batchyard.plans.index.changes import iter_batches, parse_changes
from batchyard.runtime.session import compute_task_count
from batchyard.runtime.small_tables import create_local_df
from batchyard.sources.generations import GenerationStore

# A row with a null term is the change record; the other rows are that change's postings.
SEGMENT_SCHEMA = (
    "term string, op_no bigint, doc_id string, batch_no int, deleted boolean, replaces boolean, "
    "terms bigint, term_freq bigint, shard_no int"
)
# An update that exceeds this segment count triggers compaction into a single segment.
MAX_SEGMENTS = 32
_CHANGE_COLUMNS = [
    "op_no",
    "doc_id",
    "batch_no",
    "deleted",
    "replaces",
    "terms",
    "shard_no",
]


class ShardedIndex:
    """A sharded inverted index with one segment per batch. Each generation lists its segments.

    A batch's deletes and updates remove the document copies added by earlier batches. Its inserts
    and updates then each add a copy, so an insert never replaces an existing one.
    """

    def __init__(self, spark: SparkSession, path: str, shards: int = DEFAULT_SHARDS):
        self._spark = spark
        self._generations = GenerationStore(spark, path)
        self._shards = shards
        stored_shards = self._state()["shards"]
        if stored_shards != shards:
            raise ValueError(
                f"the index at {path} has {stored_shards} shards, not {shards}"
            )

    def update(self, batch_no: int, batch_df: DataFrame) -> None:
        """Commit the batch as a new generation, unless it or a later batch is already applied."""
        state = self._state()
        if state["batch_no"] is None or batch_no > state["batch_no"]:
            self._commit(self._segment(batch_df), state["segments"], batch_no)
            if len(state["segments"]) >= MAX_SEGMENTS:
                self.optimize()

    def optimize(self) -> None:
        """Compact the live copies into a single segment and commit it as a new generation."""
        live_df = self._rows().join(self.copies(), "op_no", "left_semi")
        partitioned_df = live_df.repartitionByRange("shard_no", "term", "op_no")
        self._commit(partitioned_df, [], self._state()["batch_no"])

    def copies(self) -> DataFrame:
        """Return the live copies and their term counts, keyed by the ``op_no`` that added them."""
        changes_df = self._rows().filter("term IS NULL")
        tombstones_df = (
            changes_df.filter("replaces")
            .groupBy("doc_id")
            .agg(F.max("batch_no").alias("since"))
        )
        columns = ["op_no", "doc_id", "batch_no", "shard_no", "terms"]
        added_df = changes_df.filter("NOT deleted").select(*columns)
        joined_df = skew_join(added_df, tombstones_df, ["doc_id"], "left")
        return joined_df.filter("since IS NULL OR batch_no >= since").drop("since")

    def postings(self) -> DataFrame:
        """Return the live postings. Filters on ``term`` are pushed down to prune row groups."""
        postings_df = (
            self._rows()
            .filter("term IS NOT NULL")
            .join(self.copies(), "op_no", "left_semi")
        )
        return postings_df.select("term", "op_no", "doc_id", "shard_no", "term_freq")

    def _segment(self, batch_df: DataFrame) -> DataFrame:
        """Build a segment, shuffling the documents once and counting terms within partitions."""
        shard_no = hash_to_shard(F.col("doc_id"), self._shards)
        return (
            self._dealt_to_tasks(
                parse_changes(batch_df)[0].withColumn("shard_no", shard_no)
            )
            .withColumn("words", F.coalesce(tokenize("content"), F.array()))
            .withColumn("terms", F.size(F.array_distinct("words")).cast("bigint"))
            .withColumn(
                "term", F.explode(F.array_append("words", F.lit(None).cast("string")))
            )
            .groupBy("task", "term", *_CHANGE_COLUMNS)
            .agg(F.count("*").alias("term_freq"))
            .drop("task")
        )

    def _dealt_to_tasks(self, changes_df: DataFrame) -> DataFrame:
        """Repartition by a new ``task`` column, scaling each shard's task count to its size."""
        shard_sizes = dict(changes_df.groupBy("shard_no").count().collect())
        task_counts = [
            compute_task_count(
                self._spark, shard_sizes.get(shard_no, 0), least=2_000, most=200_000
            )
            for shard_no in range(self._shards)
        ]
        task_offset = F.get(
            array_literal(accumulate(task_counts, initial=0)), "shard_no"
        )
        task_id = task_offset + F.pmod(
            F.hash("op_no"), F.get(array_literal(task_counts), "shard_no")
        )
        return changes_df.withColumn("task", task_id.cast("int")).repartitionById(
            sum(task_counts), "task"
        )

    def _commit(
        self, segment_df: DataFrame, earlier: list[str], batch_no: int | None
    ) -> None:
        sorted_df = segment_df.sortWithinPartitions("shard_no", "term")
        with self._generations.publish() as generation:
            write_shards(sorted_df, generation.path, self._shards)
            segments = [*earlier, generation.name]
            generation.notes = {
                "shards": self._shards,
                "batch_no": batch_no,
                "segments": segments,
            }

    def _state(self) -> dict:
        latest = self._generations.latest()
        initial_state = {"shards": self._shards, "batch_no": None, "segments": []}
        return latest.notes if latest else initial_state

    def _rows(self) -> DataFrame:
        paths = [
            f"{self._generations.path}/{name}" for name in self._state()["segments"]
        ]
        segment_dfs = [
            self._spark.read.schema(SEGMENT_SCHEMA).parquet(path) for path in paths
        ]
        return union_all(
            segment_dfs or [create_local_df(self._spark, [], SEGMENT_SCHEMA)]
        )


def run_index_update(
    spark: SparkSession, input: str, index: str, shards: int = DEFAULT_SHARDS
) -> DataFrame:
    """Apply pending batches from a Parquet change log and return the index's live copies."""
    sharded_index = ShardedIndex(spark, index, shards)
    for batch_no, batch_df in iter_batches(spark.read.parquet(input)):
        sharded_index.update(batch_no, batch_df)
    return sharded_index.copies()
