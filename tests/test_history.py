"""Test the side outputs of the history jobs."""

import json
from datetime import UTC, datetime
from itertools import chain

import pytest
from pyspark.sql.types import StructType

from batchyard.errors import VerificationError
from batchyard.plans.history import (
    conversion,
    diagnosis,
    queries,
    records,
    sql,
    timings,
    trace,
)
from batchyard.plans.history.events import EVENT_SCHEMA
from batchyard.runtime.small_tables import create_local_df
from batchyard.sources.tables import load_table
from tests.support import (
    to_multiset,
    read_part_file_lines,
    read_parquet_in_order,
    collect_rows,
    write_files,
)

# Synthetic history file with a truncated final record.
JOB_HISTORY_LOG = """Task TASKID="t" SPLITS="/r1/b,/r1/a" .
MapAttempt HOSTNAME="/r2/c" ERROR="two
lines" .
Job COUNTERS="broken
off"""


@pytest.fixture
def events(spark, awkward):
    return load_table(spark, awkward.path, "history_events")


def test_truncated_records_are_quarantined_with_file_name(spark, tmp_path):
    input_path = write_files(tmp_path / "in", {"job.hist": JOB_HISTORY_LOG})
    attributes_df = records.run_attributes(spark, input_path, str(tmp_path / "out"))
    assert collect_rows(
        attributes_df.filter("attr_key = 'ERROR'").select("attr_value")
    ) == [("two\nlines",)]
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine")).select(
        "file_name", "line"
    )
    file_uri = f"file:{input_path}/job.hist"
    assert to_multiset(quarantine_df) == to_multiset(
        [(file_uri, 'Job COUNTERS="broken'), (file_uri, "off")]
    )


def test_topology_groups_nodes_by_rack(spark, tmp_path):
    input_path = write_files(tmp_path / "in", {"job.hist": JOB_HISTORY_LOG})
    records.run_topology(spark, input_path, str(tmp_path / "out"))
    racks = map(json.loads, read_part_file_lines(tmp_path / "out"))
    assert {rack["rack_name"]: rack["nodes"] for rack in racks} == {
        "r1": ["a", "b"],
        "r2": ["c"],
    }


def test_records_can_span_partitions(spark, tables, tiny_tasks):
    tables.assert_matches(
        queries.record_attributes(spark, tables.path), sql.RECORD_ATTRIBUTES
    )


def test_deskew_writes_ordered_events_and_reports_dropped_count(
    events, awkward, tmp_path
):
    trace.store_deskewed(events, str(tmp_path / "out"))
    expected = awkward.sql(f"FROM ({sql.REORDERED_EVENTS}) ORDER BY out_pos")
    retained_event_nos = [
        event_no for event_no, _, is_retained, _ in expected if is_retained
    ]
    assert [
        row["event_no"] for row in read_parquet_in_order(tmp_path / "out/events")
    ] == retained_event_nos
    assert json.loads((tmp_path / "out/report.json").read_text()) == {
        "events": len(expected),
        "dropped": len(expected) - len(retained_event_nos),
        "greatest_buffer": max(buffer_size for _, buffer_size, _, _ in expected),
    }


def test_strict_deskew_raises_on_late_events(events, tmp_path):
    with pytest.raises(VerificationError, match="too late"):
        trace.store_deskewed(events, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out/events").exists()


def test_diagnosis_applies_configured_rules(events, tmp_path):
    rule = {
        "score": "map_redo",
        "importance": "low",
        "threshold": 0.5,
        "advice": "Look closer.",
    }
    write_files(tmp_path, {"rules.json": json.dumps([rule])})
    diagnosis.store_diagnosis(
        events, str(tmp_path / "out"), str(tmp_path / "rules.json")
    )
    report = {
        job["job_id"]: job["findings"]
        for job in map(json.loads, read_part_file_lines(tmp_path / "out"))
    }
    common_fields = {"rule": "map_redo", "importance": "low"}
    failure_fields = {
        "impact": 1.0,
        "severity": 0.33,
        "verdict": "fail",
        "advice": "Look closer.",
    }
    assert report["j1"] == [{**common_fields, **failure_fields}]
    assert report["j2"] == [
        {**common_fields, "impact": 0.0, "severity": 0.0, "verdict": "pass"}
    ]


def create_events_df(spark, *events):
    """Create a job's events DataFrame from (event type, epoch seconds, extra fields) tuples."""
    rows = [
        {
            "job_id": "j",
            "event_no": event_no,
            "event_type": event_type,
            "event_time": at(epoch_seconds),
            **fields,
        }
        for event_no, (event_type, epoch_seconds, fields) in enumerate(events)
    ]
    columns = StructType.fromDDL(EVENT_SCHEMA).names
    return create_local_df(
        spark, [tuple(map(row.get, columns)) for row in rows], EVENT_SCHEMA
    )


def at(epoch_seconds):
    return datetime.fromtimestamp(epoch_seconds, UTC)


def make_successful_map_events(attempt_id, duration_seconds, **fields):
    attempt_fields = {
        "task_id": attempt_id.split("_")[0],
        "attempt_id": attempt_id,
        "task_type": "MAP",
    }
    finish_fields = {**attempt_fields, **fields, "outcome": "SUCCESS"}
    return [
        ("ATTEMPT_STARTED", 0, attempt_fields | fields),
        ("ATTEMPT_FINISHED", duration_seconds, finish_fields),
    ]


def test_job_trace_paginates_on_task_boundaries(events):
    events = events.filter("job_id = 'j1'")
    pages = trace.job_trace(events, tasks_per_record=15).sort("page").collect()
    [full_trace] = trace.job_trace(events).collect()
    assert [(page.page, page.pages) for page in (full_trace, *pages)] == [
        (0, 1),
        (0, 3),
        (1, 3),
        (2, 3),
    ]
    assert [task for page in pages for task in page.tasks] == full_trace.tasks


def test_job_trace_retains_unfinished_tasks_and_orphaned_attempts(spark):
    events_df = create_events_df(
        spark,
        (
            "TASK_STARTED",
            1,
            {"task_id": "idle", "task_type": "MAP", "split_hosts": "/r/a, /r/b"},
        ),
        (
            "ATTEMPT_STARTED",
            2,
            {"task_id": "open", "attempt_id": "o_0", "task_type": "REDUCE"},
        ),
        ("ATTEMPT_FINISHED", 3, {"attempt_id": "stray", "outcome": "FAILED"}),
        ("TASK_FINISHED", 4, {"task_id": "idle", "outcome": "KILLED"}),
    )
    [job] = trace.job_trace(events_df).collect()
    assert [
        (
            task.task_id,
            task.task_type,
            task.outcome,
            task.preferred_hosts,
            len(task.attempts),
        )
        for task in job.tasks
    ] == [
        (None, None, None, None, 1),
        ("idle", "MAP", "KILLED", ["/r/a", "/r/b"], 0),
        ("open", "REDUCE", None, None, 1),
    ]


def test_trace_contains_all_job_task_and_attempt_ids(spark, sample):
    trace_df = queries.traced_attempts(spark, sample.path)
    for id_col in ("job_id", "task_id", "attempt_id"):
        expected_ids = sample.sql(
            f"SELECT DISTINCT {id_col} FROM history_events WHERE {id_col} IS NOT NULL"
        )
        assert to_multiset(trace_df.select(id_col).dropna().distinct()) == to_multiset(
            expected_ids
        )


def test_workload_uses_latest_report_of_first_successful_attempt(spark, tmp_path):
    attempt_events = [
        event
        for attempt_id in ("a_1", "a_0", "b_0")
        for event in make_successful_map_events(attempt_id, 5)
    ]
    events_df = create_events_df(spark, ("JOB_SUBMITTED", 7, {}), *attempt_events)
    counters = [("x", "Hdfs bytes-read", 1), ("y", "HDFS_BYTES_READ", 2)]
    counters += [("x", "MAP_OUTPUT_BYTES", 3), ("x", "HDFS_BYTES_WRITTEN", 4)]
    reports = [(1, "j", "a_0", None, []), (2, "j", "a_0", None, counters)]
    reports.append((3, "j", "a_1", None, []))
    trace_path = str(tmp_path / "trace")
    trace.store_job_trace(
        events_df, trace_path, create_local_df(spark, reports, trace.REPORT_SCHEMA)
    )
    columns = ("task_id", "submitted_at", "attempt_id", "input_bytes", "output_bytes")
    assert to_multiset(
        trace.replay_workload(spark, trace_path).select(*columns)
    ) == to_multiset([("a", at(7), "a_0", 1, 4), ("b", at(7), "b_0", None, None)])


def test_phase_spreads_use_same_formula_for_nine_and_ten_tasks(spark):
    map_events = [
        make_successful_map_events(f"t{k}", k + 1, job_id=str(n))
        for n in (9, 10)
        for k in range(n)
    ]
    spreads_df = timings.phase_spreads(
        create_events_df(spark, *chain.from_iterable(map_events))
    )
    assert to_multiset(spreads_df.drop("job_id", "phase")) == to_multiset(
        [(9, 1000, 1000, 8000, 9000, 8.0), (10, 1000, 1000, 9000, 10_000, 9.0)]
    )


def test_phase_percentiles_include_only_finished_jobs(spark):
    job_events = [("JOB_SUBMITTED", 0, {}), ("JOB_INITED", 0, {})]
    job_events += [("JOB_FINISHED", 9, {"outcome": "KILLED"})]
    map_events = [
        event
        for seconds in (1, 2, 4, 8)
        for event in make_successful_map_events(f"t{seconds}", seconds)
    ]
    events_df = create_events_df(
        spark,
        *job_events,
        *map_events,
        *make_successful_map_events("t", 99, job_id="running"),
    )
    percentiles_df = timings.phase_distributions(events_df).filter(
        "pct IN (0, 49, 50, 99, 100)"
    )
    assert to_multiset(percentiles_df) == to_multiset(
        ("map", outcome, job_type, pct, 4, millis)
        for outcome in ("FAILURE", "OVERALL")
        for job_type in ("JAVA", "OVERALL")
        for pct, millis in {0: 1000, 49: 1000, 50: 2000, 99: 4000, 100: 8000}.items()
    )


def test_task_summary_uses_latest_records_per_attempt(spark):
    # Synthetic history file.
    history = [
        'MapAttempt TASK_TYPE="MAP" TASK_ATTEMPT_ID="a" START_TIME="2000" .',
        'MapAttempt TASK_ATTEMPT_ID="a" TASK_STATUS="SUCCESS" FINISH_TIME="9000" .',
        'MapAttempt TASK_ATTEMPT_ID="a" TASK_STATUS="KILLED" FINISH_TIME="5000" .',
        'MapAttempt TASK_TYPE="MAP" TASK_ATTEMPT_ID="b" START_TIME="1000" TASK_STATUS="FAILED" .',
        'ReduceAttempt TASK_TYPE="REDUCE" TASK_ATTEMPT_ID="c" START_TIME="soon" .',
    ]
    lines_df = create_local_df(spark, enumerate(history), "line_id bigint, line string")
    assert to_multiset(
        records.task_summary(lines_df.selectExpr("*", "'f' AS file_name"))
    ) == to_multiset(
        [
            ("f", "MAP", 2, 0, 1, 1, at(1), at(5)),
            ("f", "REDUCE", 1, 0, 0, 0, None, None),
        ]
    )


def test_unnumbered_attempts_are_grouped_under_null(spark):
    map_events = [
        event
        for attempt_id in ("a_0", "b_0", "c_2", "d_x")
        for event in make_successful_map_events(attempt_id, 1)
    ]
    attempt_counts_df = diagnosis.tries_to_succeed(
        create_events_df(spark, *map_events)
    ).drop("job_id")
    assert to_multiset(attempt_counts_df) == to_multiset(
        [(1, 2, 0.5), (3, 1, 0.25), (None, 1, 0.25)]
    )


def test_conversion_produces_events_compatible_with_reports(spark, tmp_path):
    # Synthetic history file.
    attempt_prefix = (
        'MapAttempt TASK_TYPE="MAP" TASKID="task_1_2_m_0" TASK_ATTEMPT_ID="attempt_0"'
    )
    history = [
        'Job JOBID="job_1_2" SUBMIT_TIME="soon" LAUNCH_TIME="1000" TOTAL_MAPS="1" .',
        f'{attempt_prefix} START_TIME="2000" .',
        f'{attempt_prefix} TASK_STATUS="SUCCESS" FINISH_TIME="3000" .',
        f'{attempt_prefix} TASK_STATUS="SUCCESS" FINISH_TIME="63000" ERROR="two\nlines" .',
        'Job JOBID="job_1_2" FINISH_TIME="64000" JOB_STATUS="SUCCESS" '
        r'COUNTERS="{(g)(G)[(a\\))(A)(-1)][(b)(B)(2)]}" .',
    ]
    input_path = write_files(tmp_path / "in", {"job": "\n".join(history)})
    events_df = conversion.run_conversion(spark, input_path, str(tmp_path / "out"))

    assert events_df.schema == StructType.fromDDL(EVENT_SCHEMA)
    submitted, *_, finished = events_df.orderBy("event_no").collect()
    assert (submitted.event_type, submitted.event_time) == ("JOB_SUBMITTED", None)
    assert finished.counters == [("g", "a)", -1), ("g", "b", 2)]
    summary_df = timings.phase_summary(events_df).select("job_id", "phase", "avg_text")
    assert collect_rows(summary_df) == [("job_1_2", "map", "1mins, 1sec")]
