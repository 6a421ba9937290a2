"""Tests for aggregate specs, user-defined Python steps and external commands."""

import threading
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from batchyard.operators import rows, user_code
from batchyard.operators.aggregates import (
    AggregateSpec,
    aggregate_by_spec,
    aggregate_requests,
)
from batchyard.operators.commands import pipe
from batchyard.plans.custom import external, queries, sql
from batchyard.plans.custom.counted import store_counted_map
from batchyard.plans.custom.prices import TopPrices
from batchyard.plans.database.referrers import store_value_histogram
from batchyard.runtime.small_tables import create_local_df
from batchyard.sources.text import write_noop
from tests.support import to_multiset, read_part_file_lines, collect_rows, write_files


def create_lines_df(spark, *lines):
    return create_local_df(spark, zip(lines), "line string")


def test_aggregate_specs_support_different_grouping_keys(spark):
    numbers_df = create_local_df(
        spark, [(n,) for n in range(1, 20) for _ in range(n)], "n int"
    )
    specs = [
        AggregateSpec("rows", "LongValueSum", "string(n % 2)"),
        AggregateSpec("last", "StringValueMax", "'all'", "n"),
        AggregateSpec("capped", "UniqValueCount", "'all'", "n", cap=14),
        AggregateSpec("spread", "ValueHistogram", "'all'", "n"),
        AggregateSpec("top", TopPrices(2), "'all'", "n"),
    ]
    assert to_multiset(aggregate_by_spec(numbers_df, specs)) == to_multiset(
        [
            ("0", 90, None, 0, None, None),
            ("1", 100, None, 0, None, None),
            (
                "all",
                None,
                "9",
                15,
                (19, 1, 10, 19, 10.0, 30**0.5),
                ([19.0, 18.0], [19, 18]),
            ),
        ]
    )


def test_requests_dispatch_to_aggregator_by_type(spark):
    requests = ["DoubleValueSum:a:b\t0.5", "DoubleValueSum:a:b\t2", "LongValueMin:\t-3"]
    requests += ["ValueHistogram:h\tx\t4", "ValueHistogram:h\tx", "ValueHistogram:h\ty"]
    assert to_multiset(
        aggregate_requests(create_lines_df(spark, *requests))
    ) == to_multiset(
        [
            ("DoubleValueSum", "a:b", "2.5"),
            ("LongValueMin", "", "-3"),
            ("ValueHistogram", "h", "2\t1\t5\t5\t3.0\t2.0"),
        ]
    )


def test_unknown_aggregate_types_are_rejected(spark):
    with pytest.raises(ValueError, match="unknown aggregate type"):
        AggregateSpec("n", "Median", "id")
    with pytest.raises(PySparkException, match="unknown aggregate type"):
        aggregate_requests(create_lines_df(spark, "Median:id\t1"))


def test_histogram_supports_weighted_values(spark, tmp_path):
    visits_df = create_local_df(
        spark, zip("ppp", "bab", [2, 1, 3]), "id string, v string, n int"
    )
    report_df = store_value_histogram(
        visits_df, str(tmp_path / "details"), "id", "v", weight="n"
    )
    assert collect_rows(report_df) == [("p", 2, 1, 5, 5, 3.0, 2.0)]
    assert collect_rows(spark.read.parquet(str(tmp_path / "details"))) == [
        ("p", "a", 1),
        ("p", "b", 5),
    ]


def test_chained_transforms_report_counters(spark):
    pairs_df = create_local_df(
        spark, [("a", 1), ("b", 2)], "rec_key string, rec_value int"
    )
    swapped_df = pairs_df.transform(rows.inverse).filter("rec_key > 1")
    observed_df, counters = rows.with_counters(
        swapped_df, records=F.count("*"), last=F.max("rec_value")
    )
    write_noop(observed_df)
    assert counters.get == {"records": 1, "last": "b"}


def test_reducer_receives_sorted_groups_between_setup_and_cleanup(spark, tmp_path):
    class CollectIdsReducer(user_code.Reducer):
        schema = "ids array<bigint>"

        def setup(self):
            self.is_ready = True

        def reduce(self, key, group_rows):
            assert self.is_ready
            yield ([row_id for (row_id,) in group_rows],)

        def cleanup(self):
            Path(tmp_path, "cleaned up").touch()

    numbers_df = spark.range(24_999, -1, -1).withColumn("odd", F.col("id") % 2)
    reduced_df = user_code.map_reduce(
        numbers_df, ["odd"], CollectIdsReducer(), order=["id"]
    )
    assert dict(collect_rows(reduced_df)) == {
        parity: list(range(parity, 25_000, 2)) for parity in (0, 1)
    }
    assert Path(tmp_path, "cleaned up").exists()


def test_resumable_reducer_result_is_unchanged_when_groups_are_split(
    spark, awkward, tiny_tasks
):
    awkward.assert_matches(
        queries.repeat_visits(spark, awkward.path), sql.REPEAT_VISITS
    )


def test_aggregator_merges_many_partial_states(spark, monkeypatch):
    monkeypatch.setattr(user_code, "MAX_OPEN_GROUPS", 1)
    values_df = spark.range(0, 60_000, 1, 3).selectExpr(
        "nullif(id % 2, 1) AS key", "id % 10 AS value"
    )
    assert to_multiset(
        user_code.aggregate_with(values_df, ["key"], "value", TopPrices(2))
    ) == to_multiset([(0, [8.0, 6.0], [6000, 6000]), (None, [9.0, 7.0], [6000, 6000])])


def test_threaded_map_runs_calls_concurrently(spark):
    barriers = {}

    def double_after_barrier(number):
        barriers.setdefault("shared", threading.Barrier(4)).wait(timeout=30)
        return number * 2

    numbers_df = spark.range(0, 8, 1, 1).withColumn("copy", F.col("id"))
    doubled_df = user_code.threaded_map(
        numbers_df, double_after_barrier, ["copy"], "twice", "int", 4
    )
    assert collect_rows(doubled_df) == [(i, i * 2) for i in range(8)]


def test_threaded_map_error_fails_job(spark):
    with pytest.raises(PySparkException, match="ZeroDivisionError"):
        user_code.threaded_map(
            spark.range(50), lambda n: str(1 / (n - 7)), ["id"], "x"
        ).collect()


def test_command_streams_input_larger_than_pipe_buffer(spark):
    lines_df = spark.range(0, 60_000, 1, 1).select(
        F.format_string("é%0100d", "id").alias("line")
    )
    assert collect_rows(pipe(lines_df, "cat")) == collect_rows(lines_df)
    assert pipe(lines_df, "head -n 2").count() == 2


def test_nonzero_exit_status_fails_job(spark):
    with pytest.raises(PySparkException, match="exit status 3"):
        pipe(create_lines_df(spark, "x"), "sh -c 'cat; exit 3'").collect()


@pytest.mark.parametrize(
    ("steps", "expected"),
    [
        ({}, ["B", "A", "B", "", "B"]),
        ({"reducer": "uniq"}, ["", "A", "B"]),
        ({"combiner": "uniq", "reducer": "cat"}, ["", "A", "B"]),
    ],
)
def test_combiner_and_reducer_receive_sorted_lines(spark, tmp_path, steps, expected):
    source = write_files(tmp_path / "in", {"a.txt": "b\na\nb\n\nb"})
    external.run_command_job(
        spark, source, str(tmp_path / "out"), "tr a-z A-Z", **steps
    )
    assert read_part_file_lines(tmp_path / "out") == expected


def test_command_counts_words_via_aggregate_requests(spark, tmp_path):
    source = write_files(tmp_path / "in", {"a.txt": "cats are soft\nfish are wet\n"})
    mapper = """awk '{ for (i = 1; i <= NF; i++) print "LongValueSum:" $i "\\t1" }'"""
    external.run_command_aggregate(spark, source, str(tmp_path / "out"), mapper)
    counts = sorted(read_part_file_lines(tmp_path / "out"))
    assert counts == ["are\t2", "cats\t1", "fish\t1", "soft\t1", "wet\t1"]


def test_counted_map_skips_only_failed_records(spark, tmp_path):
    def mapper(row, increment_counter):
        increment_counter("seen", "lines", 1)
        yield "line", row["line"]
        increment_counter("sum", "numbers", int(row["line"]))
        increment_counter("sum", "nothing", 0)
        if row["line"] == "7" and TaskContext.get().attemptNumber() == 0:
            raise MemoryError("lost on purpose")

    lines_df = create_lines_df(spark, "5", "é", "5", "7", "").coalesce(1)
    assert to_multiset(
        store_counted_map(lines_df, mapper, str(tmp_path / "out"))
    ) == to_multiset(
        [
            ("job", "MAP_INPUT_RECORDS", 5),
            ("job", "MAP_INPUT_BYTES", 10),
            ("job", "MAP_SKIPPED_RECORDS", 2),
            ("job", "MAP_OUTPUT_RECORDS", 3),
            ("seen", "lines", 3),
            ("sum", "numbers", 17),
            ("sum", "nothing", 0),
        ]
    )
    for kind, expected_values in {"emitted": "557", "skipped": ["é", ""]}.items():
        stored_df = spark.read.parquet(str(tmp_path / f"out/records/kind={kind}"))
        assert to_multiset(stored_df.select("rec_value")) == to_multiset(
            zip(expected_values)
        )
    with pytest.raises(PySparkException, match="invalid literal"):
        store_counted_map(lines_df, mapper, str(tmp_path / "strict"), skip_errors=False)


def test_sample_combiner_aggregates_lines_without_dot_delimiter(spark):
    lines_df = create_lines_df(
        spark, *[""] * 50, "a", "a", "a.", "a.none.xy", "a.none.z"
    ).coalesce(1)
    combined_df = pipe(lines_df, queries.sample_command("combine_bins"))
    assert collect_rows(combined_df) == [
        (".NONE.50 0",),
        ("a.NONE.2 0",),
        ("a..1 0",),
        ("a.none.2 3",),
    ]
    totals_df = pipe(combined_df, queries.sample_command("total_bins"))
    assert collect_rows(totals_df) == [
        ("50\t0\t",),
        ("2\t0\ta",),
        ("1\t0\ta.",),
        ("2\t3\ta.none",),
    ]
