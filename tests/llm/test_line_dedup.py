"""Tests for cuckoo filters and the incremental line deduplication index."""

import random

import numpy as np
import pytest

from batchyard.llm import line_dedup, queries, sql
from batchyard.llm.cuckoo import CuckooFilter, ShardedFilter
from batchyard.llm.line_dedup import LineIndex, deduplicate_lines
from tests.llm.corpus import collect_by_id, documents, random_prose
from tests.support import to_multiset

NOTICE = "All rights reserved by the author."
GREETING = "Welcome back to our weekly letter!"


def random_hashes(seed, count):
    return np.random.default_rng(seed).integers(-(2**63), 2**63, count)


def probe_filter(cuckoo_filter, hashes):
    return ShardedFilter([b"", cuckoo_filter.to_bytes()]).may_contain(
        1, np.array(hashes)
    )


def test_filter_has_no_false_negatives_and_few_false_positives():
    keys = random_hashes(0, 6_900)
    cuckoo_filter = CuckooFilter.holding(keys.tolist())
    assert probe_filter(cuckoo_filter, keys).all()
    assert probe_filter(cuckoo_filter, random_hashes(1, 100_000)).mean() < 0.0005
    for key in keys[:3_000].tolist():
        cuckoo_filter.remove(key)
    assert probe_filter(cuckoo_filter, keys[3_000:]).all()
    assert probe_filter(cuckoo_filter, keys[:3_000]).sum() <= 2


def test_full_filter_rejects_inserts_without_losing_existing_keys():
    cuckoo_filter = CuckooFilter(bytes(64))
    inserted_keys = list(filter(cuckoo_filter.add, random_hashes(2, 40).tolist()))
    assert 28 <= len(inserted_keys) <= 32
    assert probe_filter(cuckoo_filter, inserted_keys).all()


def test_removes_duplicate_lines(spark):
    texts = [
        f"{NOTICE}\nshort line\n  {NOTICE.upper()}\r\n{GREETING}",
        NOTICE,
        f"short line\n{NOTICE}\n{NOTICE}\n",
        f"short line\n{GREETING}\n{GREETING}",
        None,
        "",
    ]
    result = deduplicate_lines(documents(spark, texts))
    assert collect_by_id(result, "n_lines", "dropped_lines", "kept_text") == {
        0: (4, [0, 2], f"short line\n{GREETING}"),
        1: (1, [0], ""),
        2: (4, [], texts[2]),
        3: (3, [], texts[3]),
        4: (1, [], None),
        5: (1, [], ""),
    }


def test_keys_use_code_point_length_and_ascii_only_case_folding(spark):
    texts = [f"{'é' * 19}\n{'é' * 20}\n{letter * 30}" for letter in "üüÜ"]
    result = deduplicate_lines(documents(spark, texts))
    assert collect_by_id(result, "dropped_lines") == {0: [1], 1: [1], 2: []}


def test_document_frequency_counts_distinct_non_null_ids(spark):
    both_lines = f"{NOTICE}\n{GREETING}"
    rows = [
        (1, both_lines),
        (1, both_lines),
        (2, both_lines),
        (None, both_lines),
        (3, NOTICE),
        (1, f"x\n{NOTICE}"),
    ]
    result = deduplicate_lines(documents(spark, rows)).select("doc_id", "kept_text")
    expected = [(doc_id, GREETING) for doc_id in (1, 1, 2, None)] + [
        (3, NOTICE),
        (1, "x"),
    ]
    assert to_multiset(result) == to_multiset(expected)


def test_handles_document_with_many_lines(spark):
    result = deduplicate_lines(
        documents(spark, [f"{NOTICE}\nx\n" * 100_000, NOTICE, NOTICE])
    )
    assert collect_by_id(result, "n_dropped", "kept_text")[0] == (
        100_000,
        "x\n" * 100_000,
    )


def test_deleting_documents_restores_dropped_lines(spark, tmp_path):
    docs = documents(spark, [NOTICE] * 4)
    LineIndex(spark, str(tmp_path)).insert(docs)
    index = LineIndex(spark, str(tmp_path))
    assert collect_by_id(index.deduplicate(docs), "n_dropped") == {
        0: 1,
        1: 1,
        2: 1,
        3: 0,
    }
    index.delete(docs.filter("doc_id = 3"))
    assert collect_by_id(index.deduplicate(docs.filter("doc_id < 3")), "n_dropped") == {
        0: 1,
        1: 1,
        2: 0,
    }
    index.delete(docs.filter("doc_id IN (0, 3)"))
    assert collect_by_id(
        index.deduplicate(docs.filter("doc_id IN (1, 2)")), "n_dropped"
    ) == {1: 0, 2: 0}
    filters_df = spark.read.parquet(str(max(tmp_path.glob("generation-*")) / "filters"))
    assert not any(b"".join(row["filter"] for row in filters_df.collect()))
    with pytest.raises(ValueError, match="was built with"):
        LineIndex(spark, str(tmp_path), min_documents=2)


def test_incremental_updates_match_full_rebuild(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(line_dedup, "MAX_PIECES", 2)
    rng = random.Random(0)
    lines = [random_prose(seed, 6) for seed in range(150)]
    index, live_texts = LineIndex(spark, str(tmp_path / "grown"), shards=2), {}
    for size in (5, 40, -15, 25):
        batch = {
            n: "\n".join(rng.sample(lines, 12))
            for n in rng.sample(range(60), abs(size))
        }
        (index.insert if size > 0 else index.delete)(documents(spark, batch.items()))
        live_texts = (
            live_texts | batch
            if size > 0
            else {n: live_texts[n] for n in live_texts.keys() - batch.keys()}
        )
    docs = documents(spark, live_texts.items())
    rebuilt_index = LineIndex(spark, str(tmp_path / "whole"))
    rebuilt_index.insert(docs)
    assert to_multiset(index.counts()) == to_multiset(rebuilt_index.counts())
    assert to_multiset(index.deduplicate(docs)) == to_multiset(
        rebuilt_index.deduplicate(docs)
    )


def test_index_reshards_when_capacity_is_exceeded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(line_dedup, "KEYS_PER_SHARD", 50)
    multiline_text = "\n".join(random_prose(seed, 6) for seed in range(120))
    docs = documents(spark, [NOTICE] * 3 + [multiline_text] * 3)
    writer, reader = (LineIndex(spark, str(tmp_path), shards=1) for _ in range(2))
    writer.insert(docs.filter("doc_id < 3"))
    writer.insert(docs.filter("doc_id >= 3"))
    filter_paths = sorted(tmp_path.glob("generation-*/filters"))
    assert [spark.read.parquet(str(path)).count() for path in filter_paths] == [1, 6]
    writer.delete(docs.filter("doc_id = 2"))
    assert collect_by_id(
        reader.deduplicate(docs).filter("n_dropped > 0"), "n_dropped"
    ) == {3: 120, 4: 120}


def test_query_matches_reference_sql(spark, larger_sample):
    result = queries.deduplicated_lines(spark, larger_sample.path)
    larger_sample.assert_matches(result, sql.DEDUPLICATED_LINES_SQL)


def test_query_matches_reference_sql_when_filters_are_too_large_to_broadcast(
    spark, sample, tiny_tasks
):
    sample.assert_matches(
        queries.deduplicated_lines(spark, sample.path), sql.DEDUPLICATED_LINES_SQL
    )
