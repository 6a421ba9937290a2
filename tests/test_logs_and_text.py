"""Test the log and text jobs. All hosts, addresses and messages are synthetic."""

import gzip
import hashlib
import json
import re
from random import Random

import pytest

from batchyard.plans.logs import archive, events, masking, queries
from batchyard.plans.text import counting
from batchyard.runtime.small_tables import create_local_df
from tests.support import (
    to_multiset,
    read_part_file_lines,
    list_part_files,
    collect_rows,
    write_files,
)

LOG_LINE = "2025-03-07 20:53:43,027 WARN a.B: n1.grid.example lost 192.0.2.1 at /data/x"
SENSITIVE_VALUE_PATTERN = re.compile(
    r"(?P<fn>(?<!\S)(hdfs://\S+|/[A-Za-z][^:\s]*))"
    r"|(?P<hn>([A-Za-z0-9-]+\.)+grid\.example)"
    r"|(?P<ip>(\d{1,3}\.){3}\d{1,3})",
    re.ASCII,
)


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def pseudonymize_reference(line_id, host_name, line):
    masked = SENSITIVE_VALUE_PATTERN.subn(
        lambda match: f"_{match.lastgroup}_{md5(match[0])}", line
    )
    return line_id, f"_hn_{md5(host_name)}", *masked


@pytest.fixture(scope="module")
def tangled_lines():
    rng = Random(7)
    tokens = [
        ".",
        ".",
        " ",
        "/",
        ":",
        "a",
        "-",
        "1.",
        "23.",
        "4",
        "grid.example",
        "grid",
        "example",
    ]
    tokens += [".grid.example", "hdfs://", "\t", "é"]
    return [
        (line_id, "host", "".join(rng.choices(tokens, k=14)))
        for line_id in range(20_000)
    ]


def test_pseudonymized_lines_match_reference(spark, tables):
    lines = tables.sql("SELECT line_id, host_name, line FROM node_logs")
    expected = [pseudonymize_reference(*line) for line in lines]
    assert to_multiset(queries.pseudonymized_lines(spark, tables.path)) == to_multiset(
        expected
    )


def test_pseudonymize_matches_reference_on_fuzzed_input(spark, tangled_lines):
    logs_df = create_local_df(
        spark, tangled_lines, "line_id int, host_name string, line string"
    )
    expected = [pseudonymize_reference(*line) for line in tangled_lines]
    assert to_multiset(masking.pseudonymize(logs_df, "grid.example")) == to_multiset(
        expected
    )


def test_anonymize_matches_reference_patterns_on_fuzzed_input(spark, tangled_lines):
    prefix_by_pattern = {
        masking.HOST_PATTERN.format(suffix="grid.example"): "_hn_",
        masking.ADDRESS_PATTERN: "_ip_",
        masking.PATH_PATTERN: " _fn_",
        masking.URL_PATTERN: " hdfs://_fn_",
    }
    expected = [message for _, _, message in tangled_lines]
    for pattern, prefix in prefix_by_pattern.items():
        expected = [
            re.sub(pattern, prefix + md5(pattern), message) for message in expected
        ]
    logs_df = create_local_df(
        spark, tangled_lines, "line_id int, host_name string, message string"
    )
    masked_df = masking.anonymize(logs_df, "grid.example").select("line_id", "message")
    assert to_multiset(masked_df) == to_multiset(enumerate(expected))


@pytest.mark.parametrize(
    ("switch", "value"),
    [("hosts", "n1.grid"), ("addresses", "192.0.2.1"), ("paths", "/data/x")],
)
def test_each_masking_rule_can_be_disabled(spark, tmp_path, switch, value):
    logs_path = write_files(
        tmp_path / "in", {"n1.grid.example/a.log": f"{LOG_LINE}\nnoise\n"}
    )
    output_path = str(tmp_path / "out")
    masking.run_anonymizer(
        spark, "daemon", logs_path, output_path, "grid.example", **{switch: False}
    )
    [record] = (
        gzip.decompress(list_part_files(output_path)[0].read_bytes())
        .decode()
        .splitlines()
    )
    assert re.fullmatch(
        r"timestamp:2025-03-07 20:53:43\|hostname:\S+\|type:daemon\|.*\|", record
    )
    assert [text for text in ("n1.grid", "192.0.2.1", "/data/x") if text in record] == [
        value
    ]


def test_unmatched_lines_are_counted_per_log_kind(spark, tmp_path):
    logs_path = write_files(tmp_path / "in", {"n1/a.log": f"{LOG_LINE}\nnoise\n\n"})
    events.run_event_table(spark, "daemon", logs_path, str(tmp_path / "out"))
    events_df = spark.read.parquet(str(tmp_path / "out/lines/status=event"))
    assert collect_rows(events_df.select("host_name", "log_level")) == [("n1", "WARN")]
    assert json.loads(*read_part_file_lines(tmp_path / "out/unmatched")) == {
        "log_kind": "daemon",
        "count": 2,
    }


def test_hidden_files_are_archived_and_searched(spark, tmp_path):
    logs_path = write_files(
        tmp_path / "in", {"h/.a": "x,2,x\nnone\n", "h/b": "x,2,x\nz,1,x\nx\n"}
    )
    archive_path = str(tmp_path / "archive")
    output_path = str(tmp_path / "out")
    archive.run_log_grep(
        spark,
        archive_path,
        output_path,
        "x",
        sort_columns=[1],
        separator=",",
        logs=logs_path,
    )
    assert read_part_file_lines(output_path) == ["x\t1", "z,1,x\t1", "x,2,x\t4"]
    assert spark.read.parquet(archive_path).count() == 5


def test_log_router_writes_alerts_with_separate_schema(spark, tmp_path):
    logs_path = write_files(tmp_path / "in", {"rack/n1/a.log": f"{LOG_LINE}\nquiet\n"})
    archive.run_log_router(spark, logs_path, str(tmp_path / "out"))
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "out/alerts/route=WARN"))
    ) == [("n1", LOG_LINE)]
    assert sorted(read_part_file_lines(tmp_path / "out/copy/route=n1%2Fa.log")) == [
        LOG_LINE,
        "quiet",
    ]


def test_grep_sorts_full_matches_by_descending_count(spark, tmp_path):
    input_path = write_files(tmp_path / "in", {"a": "ab ac ac\nab ac aa\n"})
    counting.run_grep(spark, input_path, str(tmp_path / "out"), "a(.)")
    assert read_part_file_lines(tmp_path / "out") == ["3\tac", "2\tab", "1\taa"]


def test_word_count_applies_custom_file_filter(spark, tmp_path):
    input_path = write_files(tmp_path / "_in", {"a/1": "x x", "a/2": "x", "b/1": "y"})
    output_path = str(tmp_path / "out")
    counts_df = counting.run_multi_file_word_count(
        spark, input_path, output_path, "*", "rel_path LIKE 'a/%'"
    )
    assert collect_rows(counts_df) == [("x", 3, 2)]
    assert read_part_file_lines(output_path) == ["x\t3"]
