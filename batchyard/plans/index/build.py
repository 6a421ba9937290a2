"""Build sharded postings and assign documents to shards round-robin."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.errors import require_positive
from batchyard.functions.hashing import bytes_hash
from batchyard.operators.running import Frame, row_count, with_running_aggregates
from batchyard.plans.index.changes import parse_changes, get_live_documents
from batchyard.runtime.storage import require_output_absent, write_marker
from batchyard.runtime.workspace import materialize

DEFAULT_SHARDS = 8
DONE_MARKER = "_DONE"


def tokenize(content: Column | str) -> Column:
    """Split text into lowercase tokens of consecutive Unicode letters and decimal digits."""
    tokens = F.regexp_extract_all(content, F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return F.transform(tokens, lambda token: F.lower(token))


def hash_to_shard(doc_id: Column, shards: int) -> Column:
    """Hash a document ID to a shard number."""
    require_positive(shards=shards)
    return (F.abs(bytes_hash(doc_id).cast("bigint")) % shards).cast("int")


def write_shards(df: DataFrame, path: str, shards: int) -> DataFrame:
    """Write Parquet partitioned by ``shard_no``, mark every shard done, and return the stored rows."""
    spark = df.sparkSession
    df.write.parquet(path, partitionBy="shard_no")
    for shard_no in range(shards):
        write_marker(spark, f"{path}/shard_no={shard_no}/{DONE_MARKER}")
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def build_postings(documents: DataFrame, shards: int = DEFAULT_SHARDS) -> DataFrame:
    """Build a posting per term and document, with term frequency and per-shard document frequency.

    The output is range-partitioned by shard, term and document, even for high-frequency terms.
    """
    term_frequencies = (
        documents.withColumn("shard_no", hash_to_shard(F.col("doc_id"), shards))
        .select(F.explode(tokenize("content")).alias("term"), "doc_id", "shard_no")
        .groupBy("term", "doc_id", "shard_no")
        .agg(F.count("*").alias("term_freq"))
    )
    return with_running_aggregates(
        materialize(term_frequencies, "term-frequencies"),
        order=["doc_id"],
        by=["shard_no", "term"],
        doc_freq=row_count(Frame.GROUP),
    )


def run_index_build(
    spark: SparkSession, input: str, index: str, shards: int = DEFAULT_SHARDS
) -> DataFrame:
    """Index the live documents in a Parquet change log, writing postings sorted by term."""
    require_output_absent(spark, index)
    postings = build_postings(get_live_documents(spark.read.parquet(input)), shards)
    return write_shards(
        postings.sortWithinPartitions("shard_no", "term", "doc_id"), index, shards
    )


def assign_shards_round_robin(
    change_log: DataFrame, shards: int = DEFAULT_SHARDS
) -> DataFrame:
    """Assign the change log's upserts to shards round-robin and return the live documents.

    Every change removes its document from all shards, so only the latest upsert's shard holds it.
    """
    require_positive(shards=shards)
    upserts = parse_changes(change_log)[0].filter("NOT deleted").select("op_no")
    numbered_upserts = with_running_aggregates(
        upserts, ["op_no"], turn=row_count(Frame.BEFORE)
    )
    shard_assignments = numbered_upserts.select(
        "op_no", (F.col("turn") % shards).cast("int").alias("shard_no")
    )
    return get_live_documents(change_log).join(shard_assignments, "op_no")


def run_round_robin_shards(
    spark: SparkSession, input: str, output: str, shards: int = DEFAULT_SHARDS
) -> DataFrame:
    """Write the live documents in a Parquet change log using round-robin sharding."""
    require_output_absent(spark, output)
    documents = assign_shards_round_robin(spark.read.parquet(input), shards)
    return write_shards(documents.hint("rebalance", "shard_no"), output, shards)
