"""Prepare training tokens from documents: filter by language, deduplicate, decontaminate, encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last preserve their input columns, including extra ones, and update ``n_chars`` when
they modify the text. Every stage accepts an empty DataFrame.

To run as a resumable job: ``corpus_pipeline.py prepare --tables PATH --base PATH``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.cli import main
from batchyard.llm.decontamination import decontaminate
from batchyard.llm.language import LanguageModel
from batchyard.llm.line_dedup import deduplicate_lines
from batchyard.llm.queries import get_vocabulary_path, load_word_tokenizer
from batchyard.llm.simhash import drop_near_duplicates
from batchyard.runtime.small_tables import create_local_df
from batchyard.runtime.workspace import (
    new_scratch_path,
    scratch_scope,
    write_and_reload_table,
)
from batchyard.sources.generations import GenerationStore
from batchyard.sources.tables import load_table, table_path
from batchyard.sources.text import listing_digest

REPORT_SCHEMA = "stage string, documents_in bigint, documents_out bigint, path string"


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the ID and text, nesting the full row in a struct to avoid column name collisions."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def _unwrap_with_text(wrapped: DataFrame, text_col: str) -> DataFrame:
    new_text = F.col(text_col)
    document = F.col("document")
    if "n_chars" in wrapped.schema["document"].dataType.names:
        n_chars = F.when(new_text != F.col("text"), F.length(new_text)).otherwise(
            document["n_chars"]
        )
        document = document.withField("n_chars", n_chars)
    return wrapped.select(
        document.withField("text", new_text).alias("document")
    ).select("document.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no identifiable language, such as those with null text or no letters.

    The language dictionaries are fitted on the documents that have a ``lang`` label. If none are
    labeled, languages cannot be identified and only documents without letters are dropped.
    """
    model = LanguageModel.fit(docs)
    if not model.dictionaries:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return (
        model.identify(_wrap_documents(docs))
        .filter(~F.col("rejected"))
        .select("document.*")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines found in three or more documents, keeping each only in the last of them.

    No rows are dropped, even if their text becomes empty. Null text stays null.
    """
    return _unwrap_with_text(deduplicate_lines(_wrap_documents(docs)), "kept_text")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap, and strip benchmark text from the rest.

    Null and empty texts are treated as uncontaminated.
    """
    flagged_docs = decontaminate(
        _wrap_documents(docs), load_table(spark, sf_dir, "benchmark")
    )
    return _unwrap_with_text(flagged_docs.filter(~F.col("contaminated")), "clean_text")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a SHA-256 digest of the decoded tokens.

    Null or empty text produces no tokens. Input columns with the same names are overwritten.
    """
    token_cols = {
        "token_ids": F.col("token_ids"),
        "n_tokens": F.size("token_ids").cast("bigint"),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    encoded = load_word_tokenizer(spark).round_trip(_wrap_documents(docs))
    document = F.col("document").dropFields("text", *token_cols)
    return encoded.withColumns({"document": document, **token_cols}).select(
        "document.*", *token_cols
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", remove_benchmark_text),
    ("bpe_encoding", encode_documents),
]


def _write_stage(stage: Callable, docs: DataFrame, sf_dir: str, path: str) -> DataFrame:
    """Run a stage, write its output to ``path`` and clean up its intermediate tables."""
    with scratch_scope(docs.sparkSession):
        return write_and_reload_table(stage(docs.sparkSession, docs, sf_dir), path)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each output to shared scratch space."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = _write_stage(stage, docs, sf_dir, new_scratch_path(spark, name))
    return docs


def prepare_corpus(spark: SparkSession, tables: str, base: str) -> DataFrame:
    """Run the pipeline on ``documents`` in the ``tables`` directory and report counts per stage.

    Each stage writes to its own directory under ``base``, and the report includes its output
    ``path``. A completed stage's output is reused if its input files are unchanged, so an
    interrupted run resumes where it stopped and a changed ``benchmark`` reruns only the last two
    stages.
    """
    path = table_path(tables, "documents")
    report_rows = []
    # Fingerprint the inputs up front, so that a missing input fails before any stage runs.
    input_digests = {
        keep_known_languages: listing_digest(spark, path),
        remove_benchmark_text: listing_digest(spark, table_path(tables, "benchmark")),
        encode_documents: listing_digest(spark, get_vocabulary_path()),
    }
    for name, stage in STAGES:
        docs = spark.read.parquet(path)
        inputs = {"documents": path, "files": input_digests.get(stage)}
        write_output = partial(_write_stage, stage, docs, tables)
        path = GenerationStore(spark, f"{base}/{name}").reuse_or_write(
            inputs, write_output
        )
        report_rows.append((name, docs.count(), spark.read.parquet(path).count(), path))
    return create_local_df(spark, report_rows, REPORT_SCHEMA)


if __name__ == "__main__":
    main(jobs={"prepare": prepare_corpus}, reports=["prepare"])
