"""Queries that run the text jobs on the ``documents`` and ``node_logs`` tables in ``sf_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.operators.running import with_row_number
from batchyard.plans.logs.queries import log_files
from batchyard.plans.text import counting
from batchyard.runtime.workspace import new_scratch_path, scratch_scope
from batchyard.sources.tables import load_table
from batchyard.sources.text import export_lines
from batchyard.sources.trees import write_tree


def _export_documents(spark: SparkSession, sf_dir: str) -> str:
    """Export non-empty documents as text, stripping one trailing newline as the writer adds one."""
    text = F.col("text")
    stripped_text = F.when(
        text.endswith("\n"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    return export_lines(
        load_table(spark, sf_dir, "documents").filter(text != ""), stripped_text
    )


def document_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the occurrences of each word in the documents."""
    output = new_scratch_path(spark, "words")
    with scratch_scope(spark):
        return counting.run_word_count(spark, _export_documents(spark, sf_dir), output)


def document_word_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the word frequency distribution of the documents."""
    output = new_scratch_path(spark, "histogram")
    with scratch_scope(spark):
        return counting.run_word_histogram(
            spark, _export_documents(spark, sf_dir), output
        )


def log_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count words in the nodes' non-hidden '*.log' and 'messages*' files."""
    log_dir = new_scratch_path(spark, "logs")
    output = new_scratch_path(spark, "words")
    write_tree(log_files(spark, sf_dir), log_dir, for_read_lines=True)
    return counting.run_multi_file_word_count(
        spark, log_dir, output, "{*.log,messages*}"
    )


def block_mentions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the block IDs in the logs by descending occurrence count."""
    output = new_scratch_path(spark, "grep")
    with scratch_scope(spark):
        log_dir = export_lines(load_table(spark, sf_dir, "node_logs"))
        counting.run_grep(spark, log_dir, output, "blk_(-?[0-9]+)", group=1)
    match_counts = counting.read_matches(spark, output).withColumn(
        "rarity", -F.col("hits")
    )
    return with_row_number(match_counts, "sort_pos", ["rarity", "match_text"]).drop(
        "rarity"
    )
