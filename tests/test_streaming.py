"""Tests for streaming jobs under failures, batch replays and out-of-order data."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from batchyard.runtime.small_tables import create_local_df
from batchyard.sources.generations import GenerationStore
from batchyard.sources.tables import load_table
from batchyard.streaming import sql
from batchyard.streaming.backfill import run_backfill
from batchyard.streaming.documents import DocumentUpsert
from batchyard.streaming.job import read_inbox_stream
from batchyard.streaming.late_events import LateEventFilter
from batchyard.streaming.logs import LogCollector
from batchyard.streaming.retail import RetailIngest, SlidingSales
from batchyard.streaming.task_counters import (
    FINISH_SCHEMA,
    HourlyAttempts,
    RollingTaskCounters,
)
from tests.support import to_multiset, collect_rows, count_input_rows, write_files

# Job class -> (input table, expected result SQL, first batch filter, second batch filter).
CASES = {
    RetailIngest: (
        "till_lines",
        sql.INGESTED_SALES,
        "line_id % 2 = 0",
        "line_id % 2 != 0",
    ),
    SlidingSales: (
        "purchases",
        sql.SLIDING_SALES,
        "txn_no <=> 88",
        "NOT txn_no <=> 88",
    ),
    DocumentUpsert: ("doc_ops", sql.UPSERTED_DOCUMENTS, "batch_no = 2", "true"),
    LogCollector: ("node_logs", sql.COLLECTED_LOGS, "line_id > 60", "line_id <= 60"),
    LateEventFilter: (
        "history_events",
        sql.EVENT_VERDICTS,
        "event_no < 900",
        "event_no > 500",
    ),
    RollingTaskCounters: (
        "history_events",
        sql.ROLLING_TASK_COUNTERS,
        "event_no % 30 = 0",
        "true",
    ),
}


def timestamp_at_minute(minute):
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(minutes=minute)


@pytest.mark.parametrize("stop", ["between commits", "after all commits"])
@pytest.mark.parametrize("job_type", CASES)
def test_restart_after_failure_is_idempotent(
    spark, awkward, tmp_path, monkeypatch, job_type, stop
):
    table_name, expected_sql, first_filter, second_filter = CASES[job_type]
    source_df = load_table(spark, awkward.path, table_name)
    inbox = str(tmp_path / "inbox")

    def run_job():
        job = job_type(spark, str(tmp_path / "job"))
        job.start(read_inbox_stream(spark, inbox, source_df.schema)).awaitTermination()
        return job

    def fail_after(method):
        def call_and_fail(*args):
            method(*args)
            raise RuntimeError("stopped on purpose")

        return call_and_fail

    source_df.filter(first_filter).write.parquet(f"{inbox}/first")
    run_job()
    source_df.filter(second_filter).write.parquet(f"{inbox}/second")
    target_cls, method_name = (
        (GenerationStore, "commit")
        if stop == "between commits"
        else (job_type, "process")
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(
            target_cls, method_name, fail_after(getattr(target_cls, method_name))
        )
        run_job()
    awkward.assert_matches(run_job().result(), expected_sql)


def test_incoming_text_files_are_cleaned_exactly_once(spark, tmp_path):
    job = RetailIngest(spark, str(tmp_path / "job"))
    inbox = str(tmp_path / "inbox")
    for file_no in (1, 2):
        write_files(
            inbox, {f"{file_no}.txt": "Till,storeCode_CA,1\tann,lee,date,1,hay\n"}
        )
        job.watch(inbox).awaitTermination()
        assert collect_rows(job.result()) == [("CA", "hay", file_no)]
    assert to_multiset(job.cleaned.read().select("file_name")) == to_multiset(
        [("1.txt",), ("2.txt",)]
    )


def test_windows_support_arbitrary_duration_and_slide(spark, tmp_path):
    sales_df = create_local_df(
        spark,
        [("s", timestamp_at_minute(minute)) for minute in (4, 7, 21)],
        SlidingSales.input_schema,
    )
    job = SlidingSales(
        spark, str(tmp_path), timedelta(minutes=15), timedelta(minutes=10)
    )
    assert to_multiset(
        run_backfill(sales_df, job, "sold_at", deliveries=2)
    ) == to_multiset(
        ("s", timestamp_at_minute(start), timestamp_at_minute(start + 15), sales_count)
        for start, sales_count in {-10: 1, 0: 2, 10: 1, 20: 1}.items()
    )


def test_strict_mode_fails_on_late_event(spark, awkward, tmp_path):
    job = LateEventFilter(spark, str(tmp_path), strict=True)
    with pytest.raises(StreamingQueryException, match="too late"):
        run_backfill(
            load_table(spark, awkward.path, "history_events"),
            job,
            "event_no",
            deliveries=1,
        )
    assert job.result().count() == 0


def test_hourly_attempts_handles_replay_and_clock_skew(spark, tmp_path, monkeypatch):
    inbox = str(tmp_path / "inbox")
    original_process = HourlyAttempts.process

    def ingest_batch(batch_name, *events):
        rows = [
            (
                event_no,
                timestamp_at_minute(minute),
                "ATTEMPT_FINISHED",
                None,
                "/rack/node",
            )
            for event_no, minute in events
        ]
        create_local_df(spark, rows, FINISH_SCHEMA).write.parquet(
            f"{inbox}/{batch_name}"
        )
        job = HourlyAttempts(spark, str(tmp_path / "job"))
        job.watch(inbox).awaitTermination()
        return job.result().select("window_start", "attempts")

    def process_and_fail(*args):
        original_process(*args)
        raise RuntimeError("stopped on purpose")

    ingest_batch("first", (1, 5), (1, 5), (2, 300), (9, 600_000))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(HourlyAttempts, "process", process_and_fail)
        ingest_batch("second", (2, 300), (3, 310), (4, 6))
    expected = [
        (timestamp_at_minute(0), 2),
        (timestamp_at_minute(300), 3),
        (timestamp_at_minute(600_000), 1),
    ]
    assert to_multiset(ingest_batch("third", (3, 310), (5, 320))) == to_multiset(
        expected
    )


def test_rows_read_per_log_batch_do_not_grow_with_unrelated_history(spark, tmp_path):
    def create_logs_df(host, num_lines):
        columns = (
            f"'{host}' host_name",
            "'f' file_name",
            "id * 99 byte_pos",
            "'text' line",
        )
        return spark.range(num_lines).selectExpr(*columns)

    job = LogCollector(spark, str(tmp_path))
    job.process(create_logs_df("a", 10), 0)
    baseline_count = count_input_rows(
        spark, lambda: job.process(create_logs_df("a", 10), 1)
    )
    job.process(create_logs_df("b", 50_000), 2)
    assert (
        0
        < count_input_rows(spark, lambda: job.process(create_logs_df("a", 10), 3))
        <= baseline_count
    )
    assert job.lines.read().count() == 50_010
