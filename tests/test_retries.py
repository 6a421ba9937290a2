"""Tests for correctness when each task fails once mid-execution, simulating executor loss."""

from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from batchyard.operators.numbering import number_rows
from batchyard.operators.running import with_row_number
from batchyard.plans.storage import archive, mirror
from batchyard.sources.sequence import export_pairs, read_typed_sequence
from batchyard.sources.trees import FileTree
from tests.support import to_multiset, read_files, collect_rows, write_files

FILES = {f"folder-{i % 3}/file-{i}": bytes([i]) * i for i in range(12)}


def fail_on_first_attempt():
    if TaskContext.get().attemptNumber() == 0:
        raise OSError("lost on purpose")


def inject_task_failure(df):
    def yield_then_fail(batches):
        yield from batches
        fail_on_first_attempt()

    return df.mapInArrow(yield_then_fail, df.schema)


@pytest.fixture
def flaky_writes(monkeypatch):
    """Fail each task's first attempt immediately after it writes its first file."""
    original_write = FileTree.write

    def write_then_fail(*args, **kwargs):
        result = original_write(*args, **kwargs)
        fail_on_first_attempt()
        return result

    monkeypatch.setattr(FileTree, "write", write_then_fail)


def test_row_numbers_have_no_gaps_or_duplicates_after_retry(spark):
    df = inject_task_failure(
        spark.range(0, 300, 1, 3).withColumn("key", F.expr("least(id % 6, 3)"))
    )
    key_counts, expected = Counter(), []
    for row_id in range(300):
        key_counts[key := min(row_id % 6, 3)] += 1
        expected.append((row_id, key, key_counts[key]))
    assert to_multiset(with_row_number(df, "place", ["id"], ["key"])) == to_multiset(
        expected
    )
    globally_numbered = number_rows(df.orderBy(F.desc("id")), "place").drop("key")
    assert collect_rows(globally_numbered) == [
        (300 - position, position) for position in range(1, 301)
    ]


def test_retried_copy_is_still_reported_as_copy(spark, tmp_path, flaky_writes):
    report = mirror.run_mirror(
        spark, write_files(tmp_path / "in", FILES), str(tmp_path / "out")
    )
    assert to_multiset(report.select("rel_path", "action")) == to_multiset(
        (path, "copy") for path in FILES
    )
    assert read_files(tmp_path / "out") == FILES
    assert sorted(path.name for path in tmp_path.iterdir()) == ["in", "out"]


def test_archive_indexes_each_file_once_after_retry(spark, tmp_path, flaky_writes):
    source = write_files(tmp_path / "in", FILES)
    archive_path = str(tmp_path / "archive")
    index = archive.run_archive(spark, source, archive_path, data_file_bytes=2000)
    sizes = [(path, len(content)) for path, content in FILES.items()]
    assert to_multiset(index.select("rel_path", "size_bytes")) == to_multiset(sizes)


def test_sequence_file_contains_each_record_once_after_retry(spark):
    pairs = spark.range(0, 300, 1, 3).selectExpr("id rec_key", "string(id) rec_value")
    stored = read_typed_sequence(
        spark, export_pairs(inject_task_failure(pairs)), "bigint", "string"
    )
    assert to_multiset(stored) == to_multiset(pairs)
