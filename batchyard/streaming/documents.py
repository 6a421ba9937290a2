"""Streaming upserts into a document table from changes that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.plans.index.changes import REJECTED_SCHEMA, parse_changes
from batchyard.streaming.job import StreamJob, filter_unseen_rows


def _get_latest_changes_with_count(changes: DataFrame) -> DataFrame:
    latest_change = F.max_by(F.struct("op_no", "deleted", "content"), "op_no").alias(
        "newest"
    )
    merged = changes.groupBy("doc_id").agg(
        latest_change, F.sum("ops_seen").alias("ops_seen")
    )
    return merged.select("doc_id", "newest.*", "ops_seen")


class DocumentUpsert(StreamJob):
    """Upserts the latest change for each document.

    Deletes are retained as tombstones, so an older change cannot restore a deleted document.
    """

    input_schema = "op_no bigint, line string"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.quarantine = self.table("quarantine", REJECTED_SCHEMA)
        self.documents = self.table(
            "documents",
            "doc_id string, op_no bigint, deleted boolean, content string, ops_seen bigint",
            _get_latest_changes_with_count,
        )
        self.applied = self.table("applied", "op_no bigint")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        changes, rejected = parse_changes(
            filter_unseen_rows(batch, self.applied, "op_no")
        )
        updates = {
            self.quarantine: rejected,
            self.documents: _get_latest_changes_with_count(
                changes.withColumn("ops_seen", F.lit(1))
            ),
            self.applied: batch.select("op_no"),
        }
        self.add(batch_id, updates)

    def result(self) -> DataFrame:
        return self.documents.read()
