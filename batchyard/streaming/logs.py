"""Ingest and deduplicate log lines that nodes may send more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.operators.skew import TableSize, broadcast_if_small
from batchyard.streaming.job import StreamJob, sum_by_key

DIGEST_BITS = 256
OFFSET_RANGE_BITS = 18
MAX_LISTED_OFFSET_RANGES = 2_000
_FILE_KEY = ["host_name", "file_name"]
_LINE_KEY = [*_FILE_KEY, "byte_pos", "line"]


class LogCollector(StreamJob):
    """Stores each log line exactly once in ``lines``, no matter how late a duplicate arrives.

    The deduplication key is the file, byte offset and text, so new text at an existing offset is
    kept as part of a rotated file. The table is clustered by 256 KB offset ranges within each file,
    and a batch reads only the digests in its own ranges, regardless of history size. A batch with
    too many ranges for an IN filter, such as a backfill, scans all digests instead.
    """

    input_schema = "host_name string, file_name string, byte_pos bigint, line string"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        received_schema = "host_name string, file_name string, count bigint"
        self.received = self.table("received", received_schema, sum_by_key(_FILE_KEY))
        lines_schema = f"{self.input_schema}, digest binary, stretch bigint"
        self.lines = self.table("lines", lines_schema, cluster_by="stretch")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Host and file names contain no slashes, so "/" is an unambiguous delimiter.
        digest = F.unhex(F.sha2(F.concat_ws("/", *_LINE_KEY), DIGEST_BITS)).alias(
            "digest"
        )
        range_key = F.xxhash64(
            *_FILE_KEY, F.shiftright("byte_pos", OFFSET_RANGE_BITS)
        ).alias("stretch")
        lines = batch.select(*_LINE_KEY, digest, range_key)
        existing = self.lines.read()
        range_counts = dict(
            lines.groupBy("stretch").count().take(MAX_LISTED_OFFSET_RANGES + 1)
        )
        if len(range_counts) <= MAX_LISTED_OFFSET_RANGES:
            row_count = sum(range_counts.values())
            size = TableSize(row_count, row_count * DIGEST_BITS // 8)
            pruned = existing.filter(
                F.expr(f"stretch IN ({', '.join(map(str, range_counts)) or 'NULL'})")
            )
            existing = pruned.join(
                broadcast_if_small(batch.select(digest), size), "digest", "semi"
            )
        new_lines = lines.distinct().join(existing, "digest", "left_anti")
        self.add(
            batch_id,
            {self.received: batch.groupBy(*_FILE_KEY).count(), self.lines: new_lines},
        )

    def result(self) -> DataFrame:
        file_stats = (
            self.lines.read()
            .groupBy(*_FILE_KEY)
            .agg(
                F.count("*").alias("stored_lines"),
                F.sum(F.octet_length("line") + 1).alias("stored_bytes"),
                F.count_if(F.col("byte_pos") == 0).alias("generations"),
            )
        )
        duplicate_count = (F.col("count") - F.col("stored_lines")).alias("resent")
        return file_stats.join(self.received.read(), _FILE_KEY).select(
            *_FILE_KEY, "stored_lines", "stored_bytes", duplicate_count, "generations"
        )
