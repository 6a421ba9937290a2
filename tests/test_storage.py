"""Tests for mirroring, archiving and copy planning against real files."""

import json
from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest
from pyspark.errors import PySparkException

from batchyard.errors import VerificationError
from batchyard.plans.storage import archive, folders, planning, queries, sql, usage
from batchyard.plans.storage.attributes import ATTRIBUTES, get_preservable_attributes
from batchyard.plans.storage.mirror import run_mirror
from batchyard.runtime.small_tables import create_local_df
from batchyard.sources.tables import load_table
from batchyard.sources.trees import FileTree
from tests.support import (
    to_multiset,
    read_part_file_lines,
    read_files,
    read_parquet_in_order,
    collect_rows,
    write_files,
)

SOURCE_FILES = {
    "same": b"1",
    "a/.hidden": b"\0\xff",
    "a/b/longer": b"123",
    "edited": b"new",
    "empty": b"",
}
STALE_TARGET_FILES = {"same": b"1", "a/b/longer": b"12", "edited": b"old", "gone": b"x"}


def get_actions_by_path(report_df):
    return dict(collect_rows(report_df.select("rel_path", "action")))


def test_mirror_copies_only_changed_files_and_lists_deletions(spark, tmp_path):
    source = write_files(tmp_path / "source", SOURCE_FILES)
    target = write_files(tmp_path / "target", STALE_TARGET_FILES)
    (tmp_path / "source/bare").mkdir()
    assert get_actions_by_path(
        run_mirror(spark, source, target, list_deletions=True)
    ) == {
        "same": "skip",
        "a/.hidden": "copy",
        "empty": "copy",
        "a/b/longer": "update",
        "edited": "update",
        "gone": "delete",
    }
    assert read_files(target) == {**SOURCE_FILES, "gone": b"x"}
    assert (tmp_path / "target/bare").is_dir()
    rerun_actions = get_actions_by_path(run_mirror(spark, source, target))
    assert rerun_actions == {**dict.fromkeys(SOURCE_FILES, "skip"), "gone": "keep"}


def test_mirror_syncs_permissions_for_skipped_files_and_folders_except_root(
    spark, tmp_path
):
    source = tmp_path / "source"
    target = tmp_path / "target"
    root_dirs = write_files(source, SOURCE_FILES), write_files(
        target, STALE_TARGET_FILES
    )
    modes = {"same": 0o600, "edited": 0o640, "a/b": 0o750}
    for name, mode in {**modes, "": 0o700}.items():
        (source / name).chmod(mode)
    modes |= {name: (target / name).stat().st_mode & 0o777 for name in ("", "gone")}

    for run_name in ("first", "second"):
        run_mirror(
            spark, *root_dirs, preserve=ATTRIBUTES, report=str(tmp_path / run_name)
        )
        assert {name: (target / name).stat().st_mode & 0o777 for name in modes} == modes
    changes = read_parquet_in_order(tmp_path / "second/_attributes")
    assert [entry["changed"] for entry in changes] == [[]] * 7
    totals = json.loads((tmp_path / "second/_totals.json").read_text())
    assert totals == {
        "keep": {"files": 1, "bytes": 1},
        "skip": {"files": 5, "bytes": 9},
    }


def test_rejects_unsupported_and_unknown_attributes():
    local_tree = FileTree("file:/a")
    assert (
        get_preservable_attributes(ATTRIBUTES, local_tree, FileTree("s3a://bucket/a"))
        == []
    )
    with pytest.raises(OSError, match="cannot carry"):
        get_preservable_attributes(["user"], local_tree, FileTree("hdfs://cluster/a"))
    with pytest.raises(ValueError, match="unknown"):
        get_preservable_attributes(["colour"], local_tree, local_tree)


def test_mirror_keeps_existing_files_when_update_is_disabled(spark, tmp_path):
    source = write_files(tmp_path / "source", SOURCE_FILES)
    target = write_files(tmp_path / "target", STALE_TARGET_FILES)
    run_mirror(spark, source, target, update=False)
    assert read_files(target) == {**SOURCE_FILES, **STALE_TARGET_FILES}


def test_mirror_fails_on_conflict_before_modifying_target(spark, tmp_path):
    source = write_files(tmp_path / "source", SOURCE_FILES)
    target = write_files(tmp_path / "target", {"a": "x"})
    with pytest.raises(VerificationError, match="folder on the other"):
        run_mirror(spark, source, target)
    assert read_files(target) == {"a": b"x"}


def test_archive_reads_files_by_path_and_detects_corruption(spark, tmp_path):
    source = write_files(tmp_path / "source", SOURCE_FILES)
    path = str(tmp_path / "archive")
    archive.run_archive(spark, source, path, data_file_bytes=1500)
    reader = archive.Archive(spark, path)
    assert {name: reader.read(name) for name in SOURCE_FILES} == SOURCE_FILES
    assert len(read_files(f"{path}/data")) == 2
    with pytest.raises(FileExistsError):
        archive.run_archive(spark, source, path)

    write_files(path, {"data/part-00000000": b"damaged on purpose"})
    with pytest.raises(PySparkException, match="is damaged"):
        reader.read_back().collect()


def test_archived_log_files_match_originals_and_do_not_overlap(spark, tables):
    index_df = queries.archived_log_files(spark, tables.path)
    tables.assert_matches(
        index_df.drop("data_file", "start_byte"), sql.LOG_FILE_DIGESTS
    )
    byte_ranges = sorted(
        collect_rows(index_df.select("data_file", "start_byte", "size_bytes"))
    )
    assert all(a[0] != b[0] or a[1] + a[2] <= b[1] for a, b in pairwise(byte_ranges))


@pytest.mark.parametrize(
    "sizes",
    [
        [0, 0, 0],
        [100, 0, 1],
        [0, 1, 100],
        Random(1).choices([0, 1, 2, 3, 5, 90], k=120),
    ],
)
def test_copy_batches_match_greedy_reference(spark, tiny_tasks, monkeypatch, sizes):
    monkeypatch.setattr(planning, "LARGE_FILES", 4)
    max_batch_bytes = -(-sum(sizes) // 7)
    expected_batches = [[]]
    for size in sizes:
        if expected_batches[-1] and sum(expected_batches[-1]) + size > max_batch_bytes:
            expected_batches.append([])
        expected_batches[-1].append(size)

    rows = [(f"{i:03}", "/", size) for i, size in enumerate(sizes)]
    files_df = create_local_df(
        spark, rows, "rel_path string, root_dir string, size_bytes bigint"
    )
    actual_batches = defaultdict(list)
    for _, _, size, batch_no in sorted(
        collect_rows(planning.assign_copy_batches(files_df, workers=7))
    ):
        actual_batches[batch_no].append(size)
    assert actual_batches == dict(enumerate(expected_batches))


def test_sync_plan_reports_errors_with_root_dirs(spark, awkward, tmp_path):
    listings_df = load_table(spark, awkward.path, "file_listings")
    planning.store_sync_plan(listings_df, str(tmp_path / "out"))
    errors = map(json.loads, read_part_file_lines(tmp_path / "out/errors"))
    assert sorted((error["action"], error["root_dir"]) for error in errors) == [
        ("conflict", "/a"),
        ("conflict", "/t"),
        ("duplicate", "/a"),
        ("duplicate", "/b"),
    ]
    summary = map(json.loads, read_part_file_lines(tmp_path / "out/summary"))
    assert {"action": "update", "paths": 2, "bytes": 1159} in summary


def test_size_distribution_reports_totals_per_side(spark, awkward, tmp_path):
    listings_df = load_table(spark, awkward.path, "file_listings")
    usage.store_size_distribution(listings_df, str(tmp_path / "out"))
    totals = map(json.loads, read_part_file_lines(tmp_path / "out/totals"))
    actual = sorted(
        (t["side"], t["files"], t["folders"], t["max_bytes"]) for t in totals
    )
    assert actual == awkward.sql(
        "SELECT side, count(*) FILTER (NOT is_dir), count(*) FILTER (is_dir), max(size_bytes) "
        "FROM file_listings GROUP BY 1 ORDER BY 1"
    )


def create_ownership_df(spark, path_owners):
    rows = [("source", "/vol", path, owner) for path, owner in path_owners]
    schema = "side string, root_dir string, rel_path string, owner_name string"
    return create_local_df(spark, rows, schema)


def test_folder_usage_rolls_up_to_listed_and_unlisted_ancestors(spark):
    entries = [("a", True, 9, 0), ("a/x", False, 5, 3), ("a/b/y", False, 7, 2)]
    entries += [("z", False, 1, None)]
    schema = "rel_path string, is_dir boolean, size_bytes bigint, replicas int"
    listing_df = create_local_df(spark, entries, schema).selectExpr(
        "*", "'source' side", "'/' root_dir"
    )
    assert to_multiset(
        folders.folder_usage(listing_df).drop("side", "root_dir")
    ) == to_multiset([("", 1, 3, 13, 29), ("a", 1, 2, 12, 29), ("a/b", 0, 1, 7, 14)])


def test_most_specific_ownership_rule_takes_precedence(spark, tiny_tasks):
    paths = ["a", "a/x", "a/b", "a/b/c/y", "ab/z", *(f"a/many/{i}" for i in range(30))]
    listing_df = create_ownership_df(
        spark, [*((path, "ann") for path in paths), ("a/unowned", None)]
    )
    rules_df = create_ownership_df(spark, [("a", "ann"), ("a/b", "bob"), ("ab", None)])
    changes_df = folders.ownership_changes(listing_df, rules_df).drop(
        "side", "root_dir"
    )
    assert to_multiset(changes_df) == to_multiset(
        [
            ("a/b", "ann", "bob", "a/b"),
            ("a/b/c/y", "ann", "bob", "a/b"),
            ("a/unowned", None, "ann", "a"),
        ]
    )
    with pytest.raises(VerificationError, match="repeat"):
        folders.ownership_changes(
            listing_df, create_ownership_df(spark, [("a", "ann"), ("a", "bob")])
        )


def test_extracts_full_archive_or_single_folder(spark, tmp_path):
    files = {"a/.one": b"\0\xff", "a/b/empty": b"", "ab/two": b"2\n"}
    archive_path = str(tmp_path / "archive")
    archive.run_archive(spark, write_files(tmp_path / "in", files), archive_path)
    archive.run_extract(spark, archive_path, str(tmp_path / "all"))
    archive.run_extract(spark, archive_path, str(tmp_path / "some"), folder="a")
    assert read_files(tmp_path / "all") == files
    assert read_files(tmp_path / "some").keys() == {"a/.one", "a/b/empty"}
