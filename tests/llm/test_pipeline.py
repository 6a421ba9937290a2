"""Tests for the corpus pipeline stages, from raw documents to tokens."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from batchyard.runtime.small_tables import create_local_df
from batchyard.runtime.workspace import materialize
from batchyard.sources.tables import load_table
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, random_prose
from tests.support import to_multiset

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ALPHABETS = ("abcd", "wxyz")
LEAK = random_prose(900, 20, ALPHABETS[0])
FOOTER = random_prose(901, 8, ALPHABETS[0])


def table(spark, rows):
    rows = [
        (n, text, ALPHABETS[n % 2] if n else None, None, len(text) if text else None)
        for n, text in rows
    ]
    return create_local_df(spark, rows, SCHEMA)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = create_local_df(spark, [(1, LEAK)], "item_id bigint, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_drops_or_cleans_expected_documents(spark, folder):
    clean_texts = {n: random_prose(n, 600, ALPHABETS[n % 2]) for n in range(1, 41)}
    texts = clean_texts | {n: f"{clean_texts[n]}\n{FOOTER}" for n in (2, 4, 6)}
    texts |= {
        8: f"{clean_texts[8]} {LEAK}",
        50: "12345",
        52: clean_texts[10].upper(),
        54: f"abcd {LEAK}",
    }
    docs = table(spark, texts.items())
    dropped_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, folder), "stage")
        assert output_df.dtypes == docs.dtypes
        dropped_ids_by_stage.append(
            collect_by_id(docs, "text").keys() - collect_by_id(output_df, "text").keys()
        )
        docs = output_df
    assert dropped_ids_by_stage == [{50}, set(), {52}, {54}]
    expected = clean_texts | {6: texts[6], 8: f"{clean_texts[8]} "}
    assert collect_by_id(docs, "text", "n_chars") == {
        n: (text, len(text)) for n, text in expected.items()
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, folder, name, stage
):
    extra_columns = [
        "document",
        "rejected",
        "score",
        "kept_text",
        "component_id",
        "key",
        "contaminated",
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        *[(20, random_prose(0, 30_000, ALPHABETS[0]))] * 2,
    ]
    docs = table(spark, rows).withColumns(
        {column: F.lit("mine") for column in extra_columns}
    )
    result = materialize(stage(spark, docs, folder), "stage")
    assert to_multiset(result.select(extra_columns).distinct()) == to_multiset(
        [["mine"] * len(extra_columns)]
    )
    assert result.filter("doc_id = 20").count() == (
        1 if name == "simhash_near_dedup" else 2
    )
    if name not in ("language_id", "simhash_near_dedup"):
        assert result.count() == len(rows)


def test_language_filter_without_labels_drops_only_non_alphabetic_text(spark, folder):
    docs = table(spark, [(0, "words"), (0, "123"), (0, None)])
    assert collect_by_id(
        corpus_pipeline.keep_known_languages(spark, docs, folder), "text"
    ) == {0: "words"}


def test_empty_corpus_produces_no_tokens(spark, folder):
    table(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_tokenizes_most_sample_documents(spark, sample):
    tokens = collect_by_id(
        corpus_pipeline.run(spark, sample.path), "n_tokens", "token_ids"
    )
    total_docs = load_table(spark, sample.path, "documents").count()
    assert 0.8 * total_docs < len(tokens) < total_docs
    assert all(count == len(ids) for count, ids in tokens.values())


def test_rerun_recomputes_only_stages_affected_by_new_benchmark_item(
    spark, folder, tmp_path
):
    texts = {n: random_prose(n, 300, ALPHABETS[n % 2]) for n in range(1, 21)}
    texts |= {22: texts[2], 24: "12345", 26: LEAK}
    table(spark, texts.items()).write.parquet(f"{folder}/documents.parquet")
    first_run = corpus_pipeline.prepare_corpus(
        spark, folder, str(tmp_path / "base")
    ).collect()
    assert [row[1:3] for row in first_run] == [
        (23, 22),
        (22, 22),
        (22, 21),
        (21, 20),
        (20, 20),
    ]

    new_item_df = create_local_df(spark, [(2, texts[3])], "item_id bigint, text string")
    new_item_df.write.parquet(f"{folder}/benchmark.parquet", mode="append")
    second_run = corpus_pipeline.prepare_corpus(
        spark, folder, str(tmp_path / "base")
    ).collect()
    assert second_run[:3] == first_run[:3]
    assert collect_by_id(
        spark.read.parquet(second_run[-1].path), "n_tokens"
    ).keys() == {*range(1, 21)} - {3}
