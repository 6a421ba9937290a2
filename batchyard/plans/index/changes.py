"""Parse a change log and merge it into a document table. The line format is ``id op text``."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.functions.text import split_on
from batchyard.operators.rows import latest, split_valid_invalid
from batchyard.runtime.storage import list_names
from batchyard.runtime.workspace import new_scratch_path
from batchyard.sources.generations import IncrementalTable

# Any op not listed here, including an unrecognized one, is treated as an insert.
DELETE_OPS = ["d", "del", "delete"]
UPDATE_OPS = ["u", "upd", "update"]
REJECTED_SCHEMA = "op_no bigint, line string, fault string"


def parse_changes(change_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the log into valid changes and rejected lines, with the rejection reason in ``fault``.

    Each change has ``doc_id``, ``deleted``, ``replaces`` (true for deletes and updates) and
    ``content`` (null for deletes).
    """
    first_space_pos = F.instr("line", " ")
    rejection_reason = F.when(first_space_pos == 0, "no_op").when(
        first_space_pos == 1, "no_id"
    )
    valid_lines, rejected_lines = split_valid_invalid(
        change_log.withColumn("fault", rejection_reason)
    )
    doc_id, op, text = (F.get("parts", i) for i in range(3))
    changes = valid_lines.withColumn(
        "parts", split_on(F.col("line"), " ", 3)
    ).withColumns(
        {
            "doc_id": doc_id,
            "deleted": op.isin(DELETE_OPS),
            "replaces": op.isin(DELETE_OPS + UPDATE_OPS),
            "content": F.when(~op.isin(DELETE_OPS), F.coalesce(text, F.lit(""))),
        }
    )
    return changes.drop("line", "parts"), rejected_lines.select(
        "op_no", "line", "fault"
    )


def last_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each document.

    Deletes are kept as tombstones so that an older write cannot restore a deleted document.
    """
    return latest(
        changes.select("doc_id", "op_no", "deleted", "content"), ["doc_id"], "op_no"
    )


def get_live_documents(change_log: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``op_no`` and ``content`` for each non-deleted document's latest version."""
    return (
        last_changes(parse_changes(change_log)[0]).filter("NOT deleted").drop("deleted")
    )


def iter_batches(change_log: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield batches in ascending ``batch_no`` order, scanning the source log only once."""
    spark = change_log.sparkSession
    staging_path = new_scratch_path(change_log.sparkSession, "batches")
    rebalanced_log = change_log.withColumn("batch", F.col("batch_no")).hint(
        "rebalance", "batch"
    )
    rebalanced_log.write.parquet(staging_path, partitionBy="batch")
    partition_names = list_names(spark, staging_path, "batch=*")
    for batch_no in sorted(
        int(name.removeprefix("batch=")) for name in partition_names
    ):
        yield batch_no, spark.read.schema(change_log.schema).parquet(
            f"{staging_path}/batch={batch_no}"
        )


class DocumentTable:
    """A persistent document table. Applying batches is idempotent and order-independent."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "doc_id string, op_no bigint, deleted boolean, content string"
        self._changes = IncrementalTable(
            spark, f"{path}/documents", schema, last_changes
        )
        self.quarantine = IncrementalTable(
            spark, f"{path}/quarantine", REJECTED_SCHEMA, lambda lines: lines.distinct()
        )

    def apply(self, change_log: DataFrame) -> None:
        """Merge the log into the table, committing batch by batch, and quarantine invalid lines."""
        changes, rejected_lines = parse_changes(change_log)
        self.quarantine.add(rejected_lines)
        for _, batch in iter_batches(changes):
            self._changes.add(last_changes(batch))

    def read(self) -> DataFrame:
        """Return the live documents as of the last committed merge."""
        return self._changes.read().filter("NOT deleted").drop("deleted")


def run_apply_changes(spark: SparkSession, input: str, table: str) -> DataFrame:
    """Apply a Parquet change log of ``op_no, batch_no, line`` to a stored document table."""
    document_table = DocumentTable(spark, table)
    document_table.apply(spark.read.parquet(input))
    return document_table.read()
