"""Accept on-time history events and quarantine the rest."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.errors import verify
from batchyard.functions.times import duration_millis
from batchyard.operators.running import Frame, greatest, with_running_aggregates
from batchyard.operators.skew import TableSize, broadcast_if_small, lookup_join
from batchyard.plans.history.events import EVENT_SCHEMA
from batchyard.streaming.job import StreamJob, cached


def _merge_watermarks(marks: DataFrame) -> DataFrame:
    return marks.groupBy("job_id").agg(
        *(F.max(name).alias(name) for name in ("mark", "last_no"))
    )


class LateEventFilter(StreamJob):
    """Routes each event once to ``accepted``, or to ``quarantine`` if late or missing a timestamp.

    Events must arrive in ``event_no`` order. An event is late if it is more than ``tolerance``
    behind its job's watermark, the maximum event time among that job's earlier events. Spark's
    built-in watermark cannot express this, because it is global and only advances between batches.
    In ``strict`` mode, a late event fails the streaming job.
    """

    input_schema = EVENT_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tolerance: timedelta = timedelta(minutes=10),
        strict: bool = False,
    ):
        super().__init__(spark, path)
        self._tolerance_ms = tolerance // timedelta(milliseconds=1)
        self._strict = strict
        classified_schema = f"{EVENT_SCHEMA}, behind_ms bigint, verdict string"
        self.accepted = self.table("accepted", classified_schema)
        self.quarantine = self.table("quarantine", classified_schema)
        watermark_schema = "job_id string, mark timestamp, last_no bigint"
        self.marks = self.table("marks", watermark_schema, _merge_watermarks)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        watermarks = batch.select("job_id", "event_time", "event_no").toDF(
            "job_id", "mark", "last_no"
        )
        with cached(self._judge(batch)) as classified:
            if self._strict:
                late_event = (
                    classified.filter("verdict = 'late'")
                    .select("event_no", "behind_ms")
                    .first()
                )
                verify(late_event is None, f"an event came too late: {late_event}")
            updates = {
                self.accepted: classified.filter("verdict = 'accepted'"),
                self.quarantine: classified.filter("verdict != 'accepted'"),
                self.marks: _merge_watermarks(watermarks),
            }
            self.add(batch_id, updates)

    def _judge(self, batch: DataFrame) -> DataFrame:
        """Deduplicate and classify events using stored watermarks and earlier events in the batch."""
        size = TableSize.of(batch.select("job_id"))
        with_running_max = with_running_aggregates(
            batch.withColumn("arrival", F.monotonically_increasing_id()),
            order=["event_no", "arrival"],
            by=["job_id"],
            rows=size.rows,
            mark_in_batch=greatest("event_time", Frame.BEFORE),
            last_no_in_batch=greatest("event_no", Frame.BEFORE),
        )
        job_ids = broadcast_if_small(batch.select("job_id").distinct(), size)
        stored_watermarks = self.marks.read().join(job_ids, "job_id", "left_semi")

        event_time = F.col("event_time")
        behind_ms = F.col("behind_ms")
        is_new = F.col("event_no") > F.greatest("last_no", "last_no_in_batch")
        lag_ms = F.zeroifnull(
            duration_millis(event_time, F.greatest("mark", "mark_in_batch"))
        )
        status = F.when(behind_ms > self._tolerance_ms, "late").when(
            behind_ms >= 0, "accepted"
        )
        return (
            lookup_join(with_running_max, stored_watermarks, ["job_id"], side_size=size)
            .filter(F.coalesce(is_new, F.lit(True)))
            .select(
                *batch.columns,
                F.when(event_time.isNotNull(), lag_ms).alias("behind_ms"),
            )
            .withColumn("verdict", status.otherwise("no_time"))
        )

    def result(self) -> DataFrame:
        classified = self.accepted.read().unionByName(self.quarantine.read())
        return classified.select("event_no", "job_id", "verdict", "behind_ms")
