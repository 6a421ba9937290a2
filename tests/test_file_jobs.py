"""End-to-end tests that run jobs through the CLI on small synthetic files."""

import gzip
import json

import pytest

from batchyard.cli import main
from batchyard.runtime.small_tables import create_local_df
from batchyard.sources.sequence import export_pairs
from tests.support import to_multiset, collect_rows, write_files

JOB_HISTORY_LOG = r"""Job JOBID="job_1" COUNTERS="{(g)(G)[(n)(N)(1)]}" .
MapAttempt TASK_TYPE="MAP" TASK_ATTEMPT_ID="a" START_TIME="1000" .
MapAttempt TASK_ATTEMPT_ID="a" TASK_STATUS="FAILED" ERROR="one
two" .
Job JOBID="job_1" COUNTERS="{(g)(G)[(n)(N)(5)]}" MAP_COUNTERS="{(g)(G)[(n)(N)(2)]}" .
Job JOBID="job_1" COUNTERS="{(g)(G)[(n)(N)(9"""


@pytest.fixture
def run(spark, tmp_path):
    """Provide a job runner that takes CLI options as kwargs and returns the saved table, if any."""

    def run_job(job, **options):
        save_path = tmp_path / f"saved-{job}"
        argv = [job, "--save", str(save_path)]
        for name, value in options.items():
            values = value if isinstance(value, list) else [value]
            argv += [f"--{name.replace('_', '-')}", *map(str, values)]
        main(argv, spark)
        return spark.read.parquet(str(save_path)) if save_path.exists() else None

    return run_job


@pytest.fixture
def shop(spark, tmp_path):
    """Write cleaned transactions and stores for three states, and return the job's path options."""
    sales = [("AA", "hay"), ("AA", "hay"), ("BB", "hay"), ("CC", "oats")]
    lines = [
        f"Till\tstoreCode_{state}\t1\tann\tlee\tdate\t1\t{product}"
        for state, product in sales
    ]
    sites = [("AA", "a,Aton,X,0,0"), ("BB", "b,Bton,X,3,0"), ("CC", "c,Cton,X,50,50")]
    create_local_df(spark, sites, "state_code string, site string").write.parquet(
        f"{tmp_path}/stores"
    )
    cleaned_dir = write_files(tmp_path / "cleaned", {"a": "\n".join(lines)})
    return {
        "input": cleaned_dir,
        "stores": tmp_path / "stores",
        "output": tmp_path / "out",
    }


def test_product_map(run, shop):
    result = run("retail-product-map", **shop, product="hay")
    assert to_multiset(result) == to_multiset(
        [("AA", 2, "Aton", 0.0, 0.0), ("BB", 1, "Bton", 3.0, 0.0)]
    )


def test_clusters_states_by_location(run, shop):
    result = run("retail-geo-regions", **shop, regions=2).drop("transactions")
    assert to_multiset(result) == to_multiset(
        [("AA", 0, 1.0, 0.0), ("BB", 0, 1.0, 0.0), ("CC", 1, 50.0, 50.0)]
    )


def test_clusters_states_by_product_preference(run, shop):
    result = run("retail-taste-clusters", **shop, clusters=2)
    assert to_multiset(result) == to_multiset(
        [("AA", 2, 0, 0.0), ("BB", 1, 0, 0.0), ("CC", 1, 1, 0.0)]
    )


def test_history_counters_and_attempts(run, tmp_path):
    input_dir = write_files(tmp_path / "in", {"job_1": JOB_HISTORY_LOG})
    counters_df = run("history-counters", input=input_dir, output=tmp_path / "counters")
    assert collect_rows(counters_df.drop("file_name")) == [("g", "n", 2, 0, 5)]
    tasks_df = run("history-task-summary", input=input_dir, output=tmp_path / "tasks")
    assert collect_rows(tasks_df.select("task_type", "attempts", "failed")) == [
        ("MAP", 1, 1)
    ]


def test_line_offsets_count_crlf_as_two_bytes(run, tmp_path):
    input_dir = write_files(tmp_path / "in", {"a": "ab\r\ncd\r\ne\nf"})
    offsets_df = run("line-offsets", input=input_dir, output=tmp_path / "offsets")
    assert sorted(collect_rows(offsets_df.select("start_byte"))) == [
        (0,),
        (4,),
        (8,),
        (10,),
    ]


def test_line_offsets_and_chunks(run, tmp_path):
    input_dir = write_files(tmp_path / "in", {"a": "é\n\nabc\n"})
    offsets_df = run("line-offsets", input=input_dir, output=tmp_path / "offsets")
    assert to_multiset(offsets_df.select("line_no", "start_byte")) == to_multiset(
        [(0, 0), (1, 3), (2, 4)]
    )
    chunks_df = run(
        "line-chunks", input=input_dir, output=tmp_path / "chunks", lines_per_chunk=2
    )
    assert to_multiset(chunks_df.select("line_count", "start_byte")) == to_multiset(
        [(2, 0), (1, 4)]
    )


def test_join_counters(run, tmp_path):
    texts = {"left": "k\t1\nk\t2\n\n", "right": "k\t3\n\tno key\nlone\n"}
    inputs = [write_files(tmp_path / name, {"a": text}) for name, text in texts.items()]
    assert collect_rows(run("join-counters", inputs=inputs)) == [
        (6, 1, 1, 4, 0, 2, 3, 3, 2)
    ]


def test_record_counts_across_formats(run, spark, tmp_path):
    text_dir = write_files(
        tmp_path / "in", {"a": "ab\n\n", "b.gz": gzip.compress(b"abc\n")}
    )
    sequence_dir = export_pairs(
        create_local_df(spark, [(b"k", b"\0")], "rec_key binary, rec_value binary")
    )
    counts_df = run("record-counts", text=text_dir, sequence=sequence_dir).drop(
        "input_name"
    )
    assert to_multiset(counts_df) == to_multiset(
        [("a", 2, 2), ("b.gz", 1, 3), ("part-r-00000", 1, 2), ("", 4, 7)]
    )


def test_lookups_in_stored_keys_and_pairs(run, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"a": "b\tfirst\nd\t\n", "b": "b\tsecond\n"}
    )
    probes_dir = write_files(tmp_path / "probes", {"a": "b\nc\ne\n"})
    run("keys-store", input=input_dir, output=tmp_path / "keys")
    result = run("keys-check", keys=tmp_path / "keys", input=probes_dir).select(
        "rec_key", "found"
    )
    assert to_multiset(result) == to_multiset([("b", True), ("c", False), ("e", False)])

    run("pairs-store", input=input_dir, output=tmp_path / "pairs")
    assert to_multiset(
        run("pairs-closest", store=tmp_path / "pairs", input=probes_dir)
    ) == to_multiset(
        [("b", "first", "b", "b"), ("c", None, "d", "b"), ("e", None, None, "d")]
    )


def test_aggregates_from_spec_file(run, spark, tmp_path):
    spark.range(10).write.parquet(f"{tmp_path}/rows")
    spec = [
        {"name": "sum", "type": "LongValueSum", "id": "id % 2", "value": "id"},
        {
            "name": "kinds",
            "type": "UniqValueCount",
            "id": "id % 2",
            "value": "id",
            "cap": 2,
        },
    ]
    write_files(tmp_path, {"spec.json": json.dumps(spec)})
    totals_df = run(
        "aggregate", rows=tmp_path / "rows", spec_file=tmp_path / "spec.json"
    )
    assert to_multiset(totals_df) == to_multiset([(0, 20, 3), (1, 25, 3)])


def test_rejects_invalid_partition_count_before_writing_output(run, tmp_path):
    with pytest.raises(ValueError, match="parts must be positive"):
        run("sort-total", input=tmp_path, output=tmp_path / "out", parts=0)
    assert not (tmp_path / "out").exists()
