"""Tests for concurrent actions and intermediate data management."""

from functools import partial
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from batchyard.runtime.parallel import run_concurrently
from batchyard.runtime.storage import exists, is_complete
from batchyard.runtime.workspace import (
    checkpoint,
    materialize,
    scratch_scope,
    get_shared_dir,
)
from tests.support import collect_rows


def test_actions_run_concurrently_and_return_results_in_order(spark):
    barrier = Barrier(3, timeout=60)

    def wait_and_count(row_count):
        barrier.wait()
        return spark.range(row_count).count()

    assert run_concurrently(
        spark, *(partial(wait_and_count, n) for n in (5, 0, 2))
    ) == [5, 0, 2]


def test_error_is_raised_only_after_all_actions_finish(spark, tmp_path):
    output = str(tmp_path / "out")
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: spark.range(3).write.parquet(output)
        )
    assert is_complete(spark, output)


def test_actions_inherit_job_group_and_scratch_scope(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        with scratch_scope(spark):
            job_group, df = run_concurrently(
                spark,
                lambda: sc.getLocalProperty("spark.jobGroup.id"),
                lambda: materialize(spark.range(3), "numbers"),
            )
            files = df.inputFiles()
            assert files and all(exists(spark, file) for file in files)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_group == "nightly"
    assert not any(exists(spark, file) for file in files)


def test_checkpoint_writes_to_shared_dir_and_preserves_order(spark):
    shared_dir = Path(get_shared_dir(spark))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(50).orderBy(F.desc("id")))
    assert collect_rows(checkpointed_df) == [(i,) for i in reversed(range(50))]
    assert set(shared_dir.glob("*/rdd-*")) > existing_checkpoints
