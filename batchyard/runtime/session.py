"""SparkSession setup and helpers for sizing operator parallelism."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column operation makes plan building ten times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(
    app_name: str = "batchyard",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the library's defaults. Jobs also work with any other session."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a full-size shuffle, at least one per task slot."""
    return max(
        get_task_slots(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def compute_task_count(
    spark: SparkSession, work_units: int, *, least: int, most: int
) -> int:
    """Return a task count: one per slot, adjusted so each gets ``least`` to ``most`` work units."""
    parallelism = min(get_task_slots(spark), math.ceil(work_units / least))
    return max(1, parallelism, math.ceil(work_units / most))
