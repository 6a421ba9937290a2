"""Tests for the command-line interface."""

import pytest

from batchyard.catalog import JOBS
from batchyard.cli import build_parser, main
from batchyard.plans.history.sql import RUNNING_JOB_AGES
from batchyard.sources.tables import table_path
from tests.support import read_part_file_lines, write_files


def test_every_job_supports_help(capsys):
    parser = build_parser()
    for argv in [["--help"], *([name, "--help"] for name in JOBS)]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args(argv)
    assert "--records N" in capsys.readouterr().out


def test_missing_records_option_exits_with_error(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["retail-generate", "--stores", "stores", "--output", "out"])
    assert "--records" in capsys.readouterr().err


def test_accepts_list_and_callable_options(spark, tmp_path):
    inputs = [
        write_files(tmp_path / value, {"a.txt": f"k\t{value}"}) for value in ("x", "y")
    ]
    combiner_ref = "batchyard.operators.tagged_join:join_two_or_more"
    main(
        [
            "join-tagged",
            "--inputs",
            *inputs,
            f"--output={tmp_path}/out",
            "--combine",
            combiner_ref,
        ],
        spark,
    )
    assert read_part_file_lines(tmp_path / "out") == ["k\tx\ty"]


def test_accepts_table_and_timestamp_options_and_saves_result(spark, awkward, tmp_path):
    options = {
        "events": table_path(awkward.path, "history_events"),
        "first-check": "2025-03-01T00:00Z",
        "last-check": "2025-03-15T00:00Z",
        "every": 3600,
        "save": tmp_path / "out",
    }
    main(
        ["history-job-ages", *(f"--{name}={value}" for name, value in options.items())],
        spark,
    )
    awkward.assert_matches(spark.read.parquet(str(tmp_path / "out")), RUNNING_JOB_AGES)


def test_streaming_job_processes_backlog_and_shows_result(spark, tmp_path, capsys):
    inbox = write_files(
        tmp_path / "inbox", {"a.txt": "Till,storeCode_CA,1\tann,lee,date,1,hay"}
    )
    main(
        ["stream-retail", "--inbox", inbox, f"--path={tmp_path}/job", "--show", "5"],
        spark,
    )
    assert "|CA        |hay    |1 " in capsys.readouterr().out
