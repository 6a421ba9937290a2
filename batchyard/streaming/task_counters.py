"""Count finished task attempts per node from a stream of history events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.functions.numbers import floor_div
from batchyard.operators.rows import union_all
from batchyard.plans.history.events import node_name
from batchyard.runtime.parallel import run_concurrently
from batchyard.streaming.job import StreamJob, sum_by_key, filter_unseen_rows

# The duration and slide interval of each rolling window, in seconds.
ROLLING_WINDOWS = {
    "minute": (60, 10),
    "hour": (3600, 60),
    "day": (86_400, 3600),
    "week": (604_800, 3600),
}
SINCE_START = "since_start"
SECONDS_PER_HOUR = 3600
FINISH_SCHEMA = "event_no bigint, event_time timestamp, event_type string, outcome string, host_path string"


def _extract_finished_attempts(events: DataFrame) -> DataFrame:
    """Return finished attempts that have a timestamp and a node, with a ``succeeded`` flag."""
    attempts = events.filter("event_type = 'ATTEMPT_FINISHED'").select(
        "event_no",
        "event_time",
        node_name("host_path").alias("node_name"),
        F.col("outcome").eqNullSafe("SUCCESS").alias("succeeded"),
    )
    return attempts.dropna()


class RollingTaskCounters(StreamJob):
    """Publishes finished and successful attempt counts per node and rolling window to ``counters``.

    Each window ends with the slide interval that contains the latest event. Counts are stored in
    time buckets, which are rolled up to a coarser granularity once they fall outside all finer
    windows, so a node never needs more than about 230 buckets.
    """

    input_schema = FINISH_SCHEMA

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        count_fields = "total_tasks bigint, succeeded_tasks bigint"
        self.buckets = self.table(
            "buckets", f"node_name string, second bigint, {count_fields}"
        )
        self.counters = self.table(
            "counters", f"node_name string, window_name string, {count_fields}"
        )
        self.counted = self.table("counted", "event_no bigint")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        attempts = _extract_finished_attempts(batch).select(
            "event_no",
            "node_name",
            F.unix_seconds("event_time").alias("second"),
            F.lit(1).alias("total_tasks"),
            F.col("succeeded").cast("int").alias("succeeded_tasks"),
        )
        _, staged_ids = run_concurrently(
            self.spark,
            lambda: self._publish(attempts, batch_id),
            lambda: self.counted.stage(attempts.select("event_no"), batch_id),
        )
        self.counted.commit(staged_ids)

    def _publish(self, attempts: DataFrame, batch_id: int) -> None:
        existing = self.buckets.read()
        [(latest_time,)] = (
            union_all([existing, attempts]).agg(F.zeroifnull(F.max("second"))).collect()
        )
        new_attempts = filter_unseen_rows(attempts, self.counted, "event_no").drop(
            "event_no"
        )
        coarsened = existing.unionByName(new_attempts).withColumn(
            "second", _coarsen_bucket(latest_time)
        )
        self.buckets.replace(sum_by_key(["node_name", "second"])(coarsened), batch_id)
        self.counters.replace(
            _aggregate_windows(self.buckets.read(), latest_time), batch_id
        )

    def result(self) -> DataFrame:
        return self.counters.read()


def _in_window(latest_time: int, length: int, step: int) -> Column:
    return F.col("second") >= (latest_time // step + 1) * step - length


def _coarsen_bucket(latest_time: int) -> Column:
    """Floor ``second`` to the step of the finest window containing it; null if no window does."""
    return F.coalesce(
        *(
            F.when(
                _in_window(latest_time, length, step),
                floor_div(F.col("second"), step) * step,
            )
            for length, step in ROLLING_WINDOWS.values()
        )
    )


def _aggregate_windows(buckets: DataFrame, latest_time: int) -> DataFrame:
    predicates = {
        name: _in_window(latest_time, *spec) for name, spec in ROLLING_WINDOWS.items()
    }
    windows = [
        F.struct(F.lit(name).alias("window_name"), predicate.alias("covered"))
        for name, predicate in {**predicates, SINCE_START: F.lit(True)}.items()
    ]
    totals = [
        F.sum(F.when(F.col("covered"), F.col(name)).otherwise(0)).alias(name)
        for name in ("total_tasks", "succeeded_tasks")
    ]
    per_window = buckets.select("*", F.inline(F.array(*windows)))
    return per_window.groupBy("node_name", "window_name").agg(*totals)


class HourlyAttempts(StreamJob):
    """Maintains an hourly time series of successful and unsuccessful attempts per node for charts.

    Each event is counted once in its event-time hour, no matter how late it arrives. There is no
    watermark, so clock skew on one node cannot close the hourly windows of the others.
    """

    input_schema = FINISH_SCHEMA

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._per_hour = sum_by_key(["node_name", "succeeded", "window_start"])
        self.hours = self.table(
            "hours",
            "node_name string, succeeded boolean, window_start timestamp, attempts bigint",
            self._per_hour,
        )
        self.counted = self.table("counted", "event_no bigint")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        attempts = _extract_finished_attempts(batch)
        hour_start = (
            floor_div(F.unix_seconds("event_time"), SECONDS_PER_HOUR) * SECONDS_PER_HOUR
        )
        new_attempts = filter_unseen_rows(attempts, self.counted, "event_no").select(
            "node_name",
            "succeeded",
            F.timestamp_seconds(hour_start).alias("window_start"),
            F.lit(1).alias("attempts"),
        )
        event_ids = attempts.select("event_no")
        self.add(
            batch_id,
            {self.hours: self._per_hour(new_attempts), self.counted: event_ids},
        )

    def result(self) -> DataFrame:
        return self.hours.read()
