"""Queries that round-trip the tables in ``sf_dir`` through each file format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.functions.text import to_hex
from batchyard.plans.formats import census, chunks, handoff
from batchyard.runtime.parallel import run_concurrently
from batchyard.runtime.workspace import new_scratch_path
from batchyard.sources.file_order import number_in_file_order
from batchyard.sources.routes import Input, write_routed, write_routed_sequences
from batchyard.sources.sequence import (
    export_pairs,
    read_sequence,
    read_typed_sequence,
    with_source_metadata,
)
from batchyard.sources.tables import load_table
from batchyard.sources.tagged import extract_tagged_records
from batchyard.sources.text import read_key_values, write_fields


def text_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip (referrer, url) pairs through gzip key/value text and count rows per pair."""
    path = new_scratch_path(spark, "referrals")
    key_value_cols = [
        F.regexp_replace(name, r"[\r\n]", " ") for name in ("referrer", "url")
    ]
    write_fields(
        load_table(spark, sf_dir, "page_access"),
        key_value_cols,
        path,
        compression="gzip",
    )
    pairs = read_key_values(spark, path)
    return pairs.groupBy("rec_key", "rec_value").agg(F.count("*").alias("copies"))


def sequence_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip binary pairs through block-compressed SequenceFiles and count rows per pair."""
    pairs = read_sequence(
        spark, export_pairs(load_table(spark, sf_dir, "sort_records"), "block")
    )
    pair_counts = pairs.groupBy("rec_key", "rec_value").agg(
        F.count("*").alias("copies")
    )
    return pair_counts.select(
        to_hex(F.col("rec_key")).alias("key_hex"), "rec_value", "copies"
    )


def customer_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join two jobs' SequenceFile outputs into sales, rank, revenue and top price per customer."""
    metrics_path = new_scratch_path(spark, "figures")
    ranked_path = new_scratch_path(spark, "ranked")
    handoff.store_customer_figures(load_table(spark, sf_dir, "purchases"), metrics_path)
    handoff.run_rank_counts(spark, f"{metrics_path}/sales", ranked_path)

    ranked_sales = read_typed_sequence(spark, ranked_path, "bigint", "string").toDF(
        "sales", "customer"
    )
    customers = number_in_file_order(with_source_metadata(ranked_sales), "sort_pos")
    for metric in ("revenue", "top_price"):
        amounts = read_typed_sequence(
            spark, f"{metrics_path}/{metric}", "string", handoff.METRIC_TYPES[metric]
        )
        customers = customers.join(amounts.toDF("customer", metric), "customer", "left")
    return customers.select("customer", "sales", "sort_pos", "revenue", "top_price")


def page_paragraphs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the paragraphs from the raw HTML pages."""
    return extract_tagged_records(
        load_table(spark, sf_dir, "pages"), "html", "<p>", "</p>", keep=["page_id"]
    )


def records_per_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count records and bytes per file across text, gzip and SequenceFile inputs in one job."""
    pos_lines, history_lines, pairs = (
        load_table(spark, sf_dir, table).withColumnRenamed("file_name", "route")
        for table in ("till_lines", "history_lines", "sort_records")
    )
    base_path = new_scratch_path(spark, "inputs")
    run_concurrently(
        spark,
        lambda: write_routed(pos_lines, f"{base_path}/till", "text", ["line"]),
        lambda: write_routed(
            history_lines, f"{base_path}/history", "text", ["line"], compression="gzip"
        ),
        lambda: write_routed_sequences(pairs, f"{base_path}/pairs"),
    )
    return census.count_records(
        spark,
        [
            Input("till", f"{base_path}/till", "text", census.line_sizes),
            Input("history", f"{base_path}/history", "text", census.line_sizes),
            Input("pairs", f"{base_path}/pairs", "sequence", census.pair_sizes),
        ],
    )


def pos_chunks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the raw point-of-sale files into 100-line chunks."""
    return chunks.line_chunks(load_table(spark, sf_dir, "till_lines"), 100)


def pos_line_offsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the byte offset of each raw point-of-sale line within its file."""
    return chunks.line_offsets(load_table(spark, sf_dir, "till_lines"))
