"""Queries that run the corpus operators on a directory of tables, hashing long output values."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.llm.bpe import BpeTokenizer
from batchyard.llm.chat import format_conversations
from batchyard.llm.decontamination import decontaminate
from batchyard.llm.html_text import extract_main_text
from batchyard.llm.language import LanguageModel
from batchyard.llm.line_dedup import deduplicate_lines
from batchyard.llm.quality_classifier import QualityClassifier
from batchyard.llm.quality_rules import judge_quality
from batchyard.llm.simhash import near_duplicate_groups
from batchyard.llm.suffix_dedup import remove_repeated_passages
from batchyard.sources.tables import load_table

TOKENIZER_FILE = "word_bpe_49k.json"


def get_vocabulary_path(folder: str | None = None) -> str:
    """Return the end-of-word BPE vocabulary path, by default in the local ``TOKENIZER_DIR``."""
    folder = folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return f"{folder}/{TOKENIZER_FILE}"


def load_word_tokenizer(spark: SparkSession, folder: str | None = None) -> BpeTokenizer:
    """Load the tokenizer for the end-of-word BPE vocabulary."""
    return BpeTokenizer.from_file(spark, get_vocabulary_path(folder))


def _texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(_texts(spark, sf_dir))
    fingerprint = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def formatted_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each conversation as ChatML with valid roles and report the repairs applied."""
    return format_conversations(load_table(spark, sf_dir, "conversations"))


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the weighted quality rules."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = judge_quality(_texts(spark, sf_dir))
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "quality")


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from dictionary training."""
    held_out = _in_fold(2, folds=4)
    model = LanguageModel.fit(load_table(spark, sf_dir, "documents").filter(~held_out))
    return model.identify(_texts(spark, sf_dir)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin", "rejected"
    )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    encoded = load_word_tokenizer(spark).round_trip(_texts(spark, sf_dir))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of three folds from classifier training."""
    docs = _texts(spark, sf_dir)
    held_out = _in_fold(1, folds=3)
    classifier = QualityClassifier.fit(
        docs, load_table(spark, sf_dir, "labels").filter(~held_out)
    )
    return classifier.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(load_table(spark, sf_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    overlap = decontaminate(
        _texts(spark, sf_dir), load_table(spark, sf_dir, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's dropped line count and output digest."""
    digest = F.sha2(F.coalesce("kept_text", F.lit("")), 256).alias("kept_sha256")
    return deduplicate_lines(_texts(spark, sf_dir)).select(
        "doc_id", "n_lines", "n_dropped", digest
    )


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removed byte count and output digest."""
    return remove_repeated_passages(_texts(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
