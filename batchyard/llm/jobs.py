"""Registry of the corpus jobs available from the CLI, keyed by name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from batchyard.llm.bpe import decode_tokens, encode_texts
from batchyard.llm.chat import format_conversations
from batchyard.llm.decontamination import decontaminate
from batchyard.llm.html_text import extract_main_text
from batchyard.llm.language import MIN_MARGIN, LanguageModel, identify_languages
from batchyard.llm.line_dedup import LineIndex, deduplicate_lines
from batchyard.llm.quality_classifier import (
    SAMPLE_DOCUMENTS,
    QualityClassifier,
    score_quality,
)
from batchyard.llm.quality_rules import drop_poor_documents, judge_quality
from batchyard.llm.simhash import drop_near_duplicates, near_duplicate_groups
from batchyard.llm.suffix_dedup import deduplicate_passages, remove_repeated_passages


def format_chats(turns: DataFrame) -> DataFrame:
    """Repair conversation roles and render the conversations in ChatML format."""
    return format_conversations(turns)


def fit_languages(docs: DataFrame) -> DataFrame:
    """Fit a language model on documents that have a ``lang`` and return it as a table."""
    return LanguageModel.fit(docs).to_table(docs.sparkSession)


def apply_languages(
    docs: DataFrame, model: DataFrame, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Identify every document's language with a saved model."""
    return LanguageModel.from_table(model).identify(docs, min_margin)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Fit a quality classifier on labelled documents and return it as a table."""
    return QualityClassifier.fit(docs, labels, label, sample_documents).to_table(
        docs.sparkSession
    )


def apply_quality(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Score every document with a saved quality classifier."""
    return QualityClassifier.from_table(model).score(docs)


def insert_into_line_index(docs: DataFrame, index: str) -> None:
    """Upsert documents into a persisted index of duplicate lines."""
    LineIndex(docs.sparkSession, index).insert(docs)


def delete_from_line_index(docs: DataFrame, index: str) -> None:
    """Delete documents by ``doc_id`` from a persisted index of duplicate lines."""
    LineIndex(docs.sparkSession, index).delete(docs)


def apply_line_index(docs: DataFrame, index: str) -> DataFrame:
    """Remove duplicate lines from documents using a persisted index."""
    return LineIndex(docs.sparkSession, index).deduplicate(docs)


JOBS = {
    "html-text": extract_main_text,
    "language": identify_languages,
    "language-fit": fit_languages,
    "language-apply": apply_languages,
    "quality-rules": judge_quality,
    "quality-filter": drop_poor_documents,
    "quality-score": score_quality,
    "quality-fit": fit_quality,
    "quality-apply": apply_quality,
    "near-duplicates": near_duplicate_groups,
    "dedup-documents": drop_near_duplicates,
    "dedup-lines": deduplicate_lines,
    "dedup-passages": remove_repeated_passages,
    "dedup-passages-text": deduplicate_passages,
    "line-index-insert": insert_into_line_index,
    "line-index-delete": delete_from_line_index,
    "line-index-apply": apply_line_index,
    "decontaminate": decontaminate,
    "chat-format": format_chats,
    "bpe-encode": encode_texts,
    "bpe-decode": decode_tokens,
}
