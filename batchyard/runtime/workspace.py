"""Manage intermediate data in the cluster's shared directory, where it survives executor loss."""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from batchyard.runtime.storage import temporary_folder, unique_name

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_scratch_scope_var: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder that lasts as long as the process. On a
    cluster the setting is required, since no machine's own disk is visible to the others.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="batchyard-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(f"file://{temp_dir.name}")
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, within the active scratch scope if any."""
    return unique_name(f"{_scratch_scope_var.get() or get_shared_dir(spark)}/{label}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the context's intermediate data in a temporary directory that is deleted on exit.

    Outside a scope, intermediate data is retained like Spark's own checkpoints, because a
    DataFrame that reads it may be lazily evaluated at any later time.
    """
    with temporary_folder(spark, f"{get_shared_dir(spark)}/scope") as scope_dir:
        token = _scratch_scope_var.set(scope_dir)
        try:
            yield
        finally:
            _scratch_scope_var.reset(token)


def write_and_reload_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once for reuse and truncate its lineage.

    Uses a Parquet table rather than a checkpoint so downstream queries get column pruning, row
    group skipping and size statistics for join planning.
    """
    return write_and_reload_table(df, new_scratch_path(df.sparkSession, label))


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Unlike ``materialize``, this preserves partitioning and row order.

    Spark manages the files: its context cleaner may delete them, but ``scratch_scope`` does not.
    """
    spark = df.sparkSession
    shared_dir = get_shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return df.checkpoint()


def write_and_reload_report(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new human- and machine-readable JSON Lines report and read it back."""
    df.write.json(
        path, ignoreNullFields=False, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    )
    return df.sparkSession.read.schema(df.schema).json(path)
