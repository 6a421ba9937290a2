"""Test the document table and index: storage layout, idempotent replays and restart recovery."""

import pytest

from batchyard.plans.index import build, changes, incremental, sql
from batchyard.sources.generations import GenerationStore
from batchyard.sources.tables import load_table, table_path
from tests.support import to_multiset, read_parquet_in_order, write_files


def test_applying_changes_is_idempotent(spark, awkward, tmp_path):
    changelog_df = load_table(spark, awkward.path, "doc_ops")
    table = changes.DocumentTable(spark, str(tmp_path))
    table.apply(changelog_df)
    table.apply(changelog_df.filter("batch_no = 0"))
    awkward.assert_matches(table.read(), sql.STORED_DOCUMENTS)
    quarantine_df = table.quarantine.read().select("line", "fault")
    assert to_multiset(quarantine_df) == to_multiset(
        [("", "no_op"), (" i x", "no_id"), ("d", "no_op")]
    )


def test_every_shard_has_done_marker_and_is_sorted_by_term(spark, sample, tmp_path):
    build.run_index_build(
        spark, table_path(sample.path, "doc_ops"), str(tmp_path / "index"), 3
    )
    for shard_path in (
        tmp_path / "index" / f"shard_no={shard_no}" for shard_no in range(3)
    ):
        terms = [posting["term"] for posting in read_parquet_in_order(shard_path)]
        assert terms and terms == sorted(terms)
        assert (shard_path / build.DONE_MARKER).exists()


def test_interrupted_update_resumes_without_reapplying_batches(
    spark, awkward, tmp_path
):
    changelog_path = table_path(awkward.path, "doc_ops")
    index_path = str(tmp_path)
    index = incremental.ShardedIndex(spark, index_path)
    index.update(*next(changes.iter_batches(spark.read.parquet(changelog_path))))
    committed_copies = to_multiset(index.copies())
    write_files(
        tmp_path,
        {"generation-0000000001/shard_no=0/part-00000.parquet": "half written"},
    )
    assert to_multiset(index.copies()) == committed_copies

    awkward.assert_matches(
        incremental.run_index_update(spark, changelog_path, index_path),
        sql.INDEXED_COPIES,
    )
    with pytest.raises(ValueError, match="has 8 shards"):
        incremental.ShardedIndex(spark, index_path, shards=4)

    postings = to_multiset(index.postings())
    index.optimize()
    assert to_multiset(index.postings()) == postings
    awkward.assert_matches(index.copies(), sql.INDEXED_COPIES)
    assert {term for term, _, doc_id, *_ in postings if doc_id == "a"} == {"new"}


def test_update_compacts_segments_when_limit_is_exceeded(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "MAX_SEGMENTS", 1)
    copies_df = incremental.run_index_update(
        spark, table_path(awkward.path, "doc_ops"), str(tmp_path)
    )
    awkward.assert_matches(copies_df, sql.INDEXED_COPIES)
    assert len(GenerationStore(spark, str(tmp_path)).latest().notes["segments"]) == 1
