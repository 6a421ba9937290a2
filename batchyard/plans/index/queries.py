"""Document and index queries over the ``doc_ops`` table in ``sf_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchyard.plans.index import build, changes, incremental
from batchyard.runtime.workspace import new_scratch_path
from batchyard.sources.tables import table_path


def stored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the document table after applying all change log batches."""
    documents_path = new_scratch_path(spark, "documents")
    return changes.run_apply_changes(
        spark, table_path(sf_dir, "doc_ops"), documents_path
    )


def index_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the postings from a full index build."""
    return build.run_index_build(
        spark, table_path(sf_dir, "doc_ops"), new_scratch_path(spark, "index")
    )


def indexed_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the live document copies from an incrementally updated index."""
    index_path = new_scratch_path(spark, "index")
    return incremental.run_index_update(
        spark, table_path(sf_dir, "doc_ops"), index_path
    )


def round_robin_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each live document's shard under round-robin assignment of writes."""
    output_path = new_scratch_path(spark, "shards")
    sharded_df = build.run_round_robin_shards(
        spark, table_path(sf_dir, "doc_ops"), output_path
    )
    return sharded_df.select("doc_id", "op_no", "shard_no")
