"""Contract tests for all document operators: nulls, duplicates, extra columns and empty input."""

import pytest
from pyspark.sql import functions as F

from batchyard.llm.decontamination import decontaminate
from batchyard.llm.html_text import extract_main_text
from batchyard.llm.language import identify_languages
from batchyard.llm.line_dedup import deduplicate_lines
from batchyard.llm.quality_classifier import score_quality
from batchyard.llm.quality_rules import judge_quality
from batchyard.llm.queries import load_word_tokenizer
from batchyard.llm.simhash import near_duplicate_groups
from batchyard.llm.suffix_dedup import remove_repeated_passages
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_prose
from tests.support import to_multiset

OPERATORS = {
    "simhash": near_duplicate_groups,
    "rules": judge_quality,
    "language": identify_languages,
    "bpe": lambda docs: load_word_tokenizer(docs.sparkSession).round_trip(docs),
    "classifier": lambda docs: score_quality(
        docs, docs.selectExpr("doc_id", "doc_id % 2 quality")
    ),
    "html": extract_main_text,
    "decontamination": lambda docs: decontaminate(
        docs, docs.selectExpr("1 item_id", "'one' text")
    ),
    "lines": deduplicate_lines,
    "passages": remove_repeated_passages,
}
INTERNAL_COLUMN_NAMES = (
    "id row key block shard count size label place stride excerpt _salt _pieces".split()
)


def table(spark, rows):
    return documents(spark, rows).selectExpr(
        "*", "nullif(doc_id % 3, 0) lang", "text html"
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_and_preserves_extra_columns(spark, name):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "no id"),
        (4, "one"),
        (5, "id used twice"),
    ]
    docs = table(spark, [*rows, (99, random_prose(0, 40_000))])
    # These bytes are deliberately not valid UTF-8.
    docs = docs.union(
        spark.sql("SELECT 100, string(X'61FF20C3'), 1, string(X'61FF20C3')")
    )
    baseline_df = OPERATORS[name](docs)
    assert to_multiset(baseline_df.select("doc_id")) == to_multiset(
        docs.select("doc_id")
    )

    output_columns = [
        column for column in baseline_df.columns if column not in docs.columns
    ]
    extra_columns = {
        column: F.lit("mine")
        for column in (*INTERNAL_COLUMN_NAMES, *output_columns, "odd.name")
    }
    extra_columns["nested"] = F.expr("map('at', array(timestamp'2020-01-02 03:04:05'))")
    wide_df = OPERATORS[name](docs.withColumns(extra_columns))
    assert sorted(wide_df.columns) == sorted({*baseline_df.columns, *extra_columns})
    assert to_multiset(
        wide_df.select(*INTERNAL_COLUMN_NAMES).distinct()
    ) == to_multiset([["mine"] * len(INTERNAL_COLUMN_NAMES)])
    row_hash = F.xxhash64(*baseline_df.columns)
    assert to_multiset(wide_df.select("doc_id", row_hash)) == to_multiset(
        baseline_df.select("doc_id", row_hash)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert OPERATORS[name](table(spark, [])).collect() == []
