"""Tests that readers and writers round-trip data and never expose partial writes."""

import gzip
import re
import struct
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from batchyard.errors import SizeLimitExceededError
from batchyard.runtime import workspace
from batchyard.runtime.small_tables import collect_bounded, create_local_df
from batchyard.sources import (
    delimited,
    file_order,
    routes,
    sequence,
    tagged,
    text,
    trees,
)
from batchyard.sources.file_order import read_numbered_lines
from batchyard.sources.generations import (
    GenerationStore,
    IncrementalTable,
    resolve_current_path,
)
from batchyard.streaming.job import sum_by_key
from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.support import (
    to_multiset,
    read_part_file_lines,
    list_part_files,
    read_files,
    collect_rows,
    write_files,
)


@pytest.mark.parametrize("compression", text.COMPRESSIONS)
def test_key_value_text_supports_each_compression_codec(spark, tmp_path, compression):
    pairs = [("k", "v=1"), (None, "only"), ("", "é"), ("lone", None), (None, None)]
    df = create_local_df(spark, pairs, "k string, v string")
    path = str(tmp_path / "out")
    text.write_fields(df, ["k", "v"], path, "=", compression)
    expected = [("k", "v=1"), ("only", ""), ("", "é"), ("lone", "")]
    assert to_multiset(text.read_key_values(spark, path, "=")) == to_multiset(expected)
    assert Path(path, "_SUCCESS").exists()
    with pytest.raises(FileExistsError):
        text.write_fields(df, ["k", "v"], path)


def test_read_lines_filters_by_path_glob_file_name_and_length(spark, tmp_path):
    files = {"a/1.log": "ab\néé\n", "b/1.log": "c"}
    files |= dict.fromkeys(["a/2.txt", "a/_3.log", "c/1.log"], "no")
    write_files(tmp_path, files)
    lines = text.read_lines(
        spark, f"{tmp_path}/{{a,b}}", name_glob="*.log", max_bytes=3
    )
    assert to_multiset(lines.select("line")) == to_multiset([("ab",), ("c",)])


def test_lines_are_numbered_in_file_order_across_splits(spark, tmp_path):
    lines = [f"line {i}" for i in range(3000)]
    write_files(tmp_path, {"a": "\n".join(lines[:10]), "b": "\n".join(lines[10:])})
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    numbered = read_numbered_lines(session, str(tmp_path)).select("line_id", "line")
    assert sorted(collect_rows(numbered)) == list(enumerate(lines, 1))


def test_delimited_file_round_trips_edge_case_strings(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, None, r"\t", r"\\t", r"\/", "\\\t", "\r\n"]
    rows = [(value, -1.5, value) for value in texts]
    df = create_local_df(spark, rows, "a string, n double, b string")
    delimited.write_delimited(df, str(tmp_path / "out"))
    assert to_multiset(
        delimited.read_delimited(spark, str(tmp_path / "out"), df.schema)
    ) == to_multiset(df)


def test_invalid_or_missing_delimited_values_become_null(spark, tmp_path):
    path = write_files(tmp_path, {"a": "1\tx\textra\nmany\t\n2\n"})
    df = delimited.read_delimited(spark, path, "n int, s string")
    assert collect_rows(df) == [(1, "x"), (None, ""), (2, None)]


@pytest.mark.parametrize(
    ("compression", "flags"),
    [("none", b"\0\0"), ("record", b"\1\0"), ("block", b"\1\1")],
)
def test_sequence_files_round_trip_with_each_compression_type(
    spark, compression, flags
):
    pairs = create_local_df(
        spark, [(b"", b"\xff\0"), (b"k", b"")], "rec_key binary, rec_value binary"
    )
    path = sequence.export_pairs(pairs.repartition(6), compression)
    assert to_multiset(
        sequence.read_sequence(spark, path).select(*pairs.columns)
    ) == to_multiset(pairs)
    assert 1 <= len(list_part_files(path)) <= 2
    header = list_part_files(path)[0].read_bytes()
    assert header.startswith(b"SEQ\6") and b"BytesWritable" + flags in header


def test_sequence_files_are_readable_as_typed_values_text_or_bytes(spark):
    path = sequence.export_pairs(
        create_local_df(spark, [(-2, 1.5)], "rec_key int, rec_value double")
    )
    pairs = sequence.read_typed_sequence(spark, path, "int", "double")
    assert collect_rows(pairs) == [(-2, 1.5)]
    assert collect_rows(sequence.as_text(pairs)) == [("-2", "1.5")]
    assert collect_rows(sequence.as_bytes(pairs)) == [
        (struct.pack(">i", -2), struct.pack(">d", 1.5))
    ]


def test_read_sequence_preserves_text_length_and_reports_file_path(spark, tmp_path):
    pairs = [("a long first key", "and a long value"), ("é", ""), ("", "\0")]
    df = create_local_df(spark, pairs, "rec_key string, rec_value string").coalesce(1)
    sequence.write_sequence(df, str(tmp_path / "100% odd+name"))
    result = sequence.read_sequence(spark, str(tmp_path), "string", "string").orderBy(
        "read_no"
    )
    assert collect_rows(result.select("rec_key", "rec_value")) == pairs
    assert result.first().file_path.endswith("/100% odd+name/part-r-00000")
    with pytest.raises(ValueError, match="read_typed_sequence"):
        sequence.read_sequence(spark, str(tmp_path), "int")


def test_tag_delimiters_are_matched_literally(spark, tmp_path):
    path = write_files(tmp_path, {"a": "x[*one\n*]*][*]", "b": "[*two*]"})
    records = tagged.read_tagged(spark, path, "[*", "*]").select(
        "record_no", "record_text"
    )
    assert to_multiset(records) == to_multiset([(1, "[*one\n*]"), (1, "[*two*]")])


@pytest.mark.parametrize(
    ("begin", "end"), [("<p>", "</p>"), ("é", "ü"), ("|", "|"), ("aa", "b")]
)
def test_tagged_records_are_read_across_splits(
    spark, tmp_path, tiny_splits, tiny_tasks, begin, end
):
    rng = Random(3)
    tokens = [begin, end, begin[:1], "x", "\n", " text\r\n"]
    texts = {f"{i}.txt": "".join(rng.choices(tokens, k=150)) for i in range(2)}
    texts |= {
        "empty.txt": "",
        "open.txt": f"{end}{begin}a",
        "bare.txt": f"{begin}{begin}{end}",
    }
    path = write_files(
        tmp_path, {**texts, "z.gz": gzip.compress(texts["0.txt"].encode())}
    )

    pattern = re.compile(f"{re.escape(begin)}.*?{re.escape(end)}", re.DOTALL)
    expected = [
        (f"file:{path}/{name}", record_no, record)
        for name, content in {**texts, "z.gz": texts["0.txt"]}.items()
        for record_no, record in enumerate(pattern.findall(content), 1)
    ]
    assert to_multiset(tagged.read_tagged(spark, path, begin, end)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("limit", [1, 1000])
def test_lines_are_numbered_in_file_order(
    spark, tmp_path, tiny_splits, monkeypatch, limit
):
    monkeypatch.setattr(file_order, "MAX_COLLECTED_SPLITS", limit)
    line_counts = {"loose": 3, "part-99999": 40, "part-100000": 20}
    files = {
        name: [f"{name} {i}" for i in range(count)]
        for name, count in line_counts.items()
    }
    path = write_files(
        tmp_path, {name: "\n".join(lines) for name, lines in files.items()}
    )
    numbered = file_order.read_numbered_lines(spark, path).select("line_id", "line")
    assert to_multiset(numbered) == to_multiset(enumerate(sum(files.values(), []), 1))


def test_xml_elements_become_rows(spark, tmp_path):
    path = write_files(
        tmp_path, {"a.xml": "<all><row><n>1</n></row><row><n>2</n></row></all>"}
    )
    assert collect_rows(tagged.read_xml(spark, path, "row", "n int")) == [(1,), (2,)]


def test_write_routed_partitions_by_route_without_empty_files(spark, tmp_path):
    df = create_local_df(
        spark, zip(["h/.a", "h/.a", "b"], "123"), "route string, line string"
    )
    routes.write_routed(df, str(tmp_path / "out"), "text")
    assert {file.parent.name for file in list_part_files(tmp_path)} == {
        "route=h%2F.a",
        "route=b",
    }
    assert all(file.stat().st_size for file in list_part_files(tmp_path))
    assert sorted(read_part_file_lines(tmp_path)) == ["1", "2", "3"]


def test_file_tree_round_trips_in_chunks(spark, tmp_path, tiny_tasks):
    files = {
        "h/.big": ["é" * (i % 7) for i in range(200)],
        "_top": [""],
        "h/i/x.gz": ["a", "b"],
    }
    rows = [
        (name, i, line) for name, lines in files.items() for i, line in enumerate(lines)
    ]
    path = str(tmp_path / "a tree")
    reversed_df = create_local_df(
        spark, rows[::-1], "rel_path string, line_id int, line string"
    )
    trees.write_tree(reversed_df, path)

    assert read_files(path) == {
        name: "\n".join([*file_lines, ""]).encode()
        for name, file_lines in files.items()
    }
    assert [entry.name for entry in tmp_path.iterdir()] == ["a tree"]
    lines = trees.read_tree_lines(spark, path, split_bytes=7)
    assert to_multiset(lines) == to_multiset((name, line) for name, _, line in rows)


@pytest.mark.parametrize("rel_path", ["../up", "/absolute", "a/../../up"])
def test_file_tree_rejects_path_traversal(tmp_path, rel_path):
    with pytest.raises(ValueError, match="out of its tree"):
        trees.FileTree(tmp_path.as_uri()).locate(rel_path)


def test_uncommitted_generation_is_never_current(spark, tmp_path):
    store = GenerationStore(spark, str(tmp_path))
    with store.publish() as first:
        write_files(first.path, {"data": "old"})
    with pytest.raises(KeyboardInterrupt), store.publish() as interrupted:
        write_files(interrupted.path, {"data": "half"})
        raise KeyboardInterrupt
    assert resolve_current_path(spark, str(tmp_path)) == first.path
    with store.publish() as third:
        pass
    assert resolve_current_path(spark, str(tmp_path)) == third.path != interrupted.path


@pytest.mark.parametrize(
    ("merge", "expected"), [(sum_by_key(["k"]), [("a", 3)]), (None, [("a", 1)] * 3)]
)
def test_incremental_table_add_is_idempotent_per_batch(
    spark, tmp_path, monkeypatch, merge, expected
):
    monkeypatch.setattr(IncrementalTable, "MAX_FRESH_PIECES", 2)
    table = IncrementalTable(spark, str(tmp_path), "k string, n bigint", merge)
    batch_df = create_local_df(spark, [("a", 1)], "k string, n bigint")
    for batch_id in (0, 0, 1, 1, 0, 2):
        table.add(batch_df, batch_id)
    with pytest.raises(PySparkException):
        table.add(
            spark.range(1).select(F.raise_error("stopped").cast("string").alias("k")), 3
        )
    assert collect_rows(table.read()) == expected
    assert len(table.superseded()) == 2
    table.compact()
    assert collect_rows(table.read()) == expected


def test_materialize_writes_to_shared_dir(spark):
    [file, *_] = workspace.materialize(spark.range(3), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_scope_removes_only_its_own_data(spark):
    outer_df = workspace.materialize(spark.range(3), "numbers")
    with workspace.scratch_scope(spark):
        scoped_path = Path(
            write_files(workspace.new_scratch_path(spark, "notes"), {"a": "text"})
        )
    assert not scoped_path.exists()
    assert outer_df.count() == 3


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(conf={}, sparkContext=sc))


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(SizeLimitExceededError):
        collect_bounded(spark.range(4), 3, "numbers")


def test_staged_batch_is_invisible_and_writers_can_alternate(spark, tmp_path):
    writer_a, writer_b = (
        IncrementalTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    writer_a.add(spark.range(0, 1), batch_id=0)
    assert writer_a.stage(spark.range(7, 9), batch_id=1) is not None
    assert collect_rows(writer_a.read()) == [(0,)]
    writer_b.add(spark.range(1, 2), batch_id=1)
    assert writer_a.stage(spark.range(7, 9), batch_id=1) is None
    writer_a.add(spark.range(2, 3), batch_id=2)
    assert (
        to_multiset(writer_a.read())
        == to_multiset(writer_b.read())
        == to_multiset(spark.range(3))
    )


def test_compaction_does_not_rewrite_older_tiers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(IncrementalTable, "MAX_FRESH_PIECES", 2)
    table = IncrementalTable(
        spark, str(tmp_path), "k bigint, n bigint", sum_by_key(["k"])
    )
    for batch in range(6):
        table.add(create_local_df(spark, [(batch, 1), (-1, 1)], "k bigint, n bigint"))
    assert to_multiset(table.read()) == to_multiset(
        [(-1, 6), *((batch, 1) for batch in range(6))]
    )
    last_written = spark.read.parquet(resolve_current_path(spark, str(tmp_path)))
    assert to_multiset(last_written) == to_multiset([(-1, 2), (4, 1), (5, 1)])


@pytest.mark.parametrize(
    ("types", "pairs", "declared"),
    [
        (
            ("bigint", "float"),
            [(1, 0.5), (-(2**63), 2.0**100)],
            (b"Long", b"FloatWritable"),
        ),
        (("string", "bigint"), [("é", 0), ("", 2**53 + 1)], (b"Text", b"LongWritable")),
        (
            ("boolean", "binary"),
            [(True, b"long"), (False, b"")],
            (b"Boolean", b"BytesWritable"),
        ),
    ],
)
def test_typed_pairs_round_trip_and_declare_writable_types(
    spark, types, pairs, declared
):
    schema = "rec_key {}, rec_value {}".format(*types)
    path = sequence.export_pairs(create_local_df(spark, pairs, schema))
    assert sorted(
        collect_rows(sequence.read_typed_sequence(spark, path, *types))
    ) == sorted(pairs)
    assert sorted(spark.sparkContext.sequenceFile(path).collect()) == sorted(pairs)
    assert all(
        name in file.read_bytes() for file in list_part_files(path) for name in declared
    )


def test_leading_bom_in_line_is_preserved_even_at_file_start(spark, tmp_path):
    names = ["plain", "a.gz", "a.bz2", "a.deflate"]
    rows = [(name, name, i, "\ufeffword") for name in names for i in range(3)]
    lines = create_local_df(
        spark, rows, "route string, rel_path string, line_id int, line string"
    )
    text.write_lines(lines, "line", str(tmp_path / "lines"))
    routes.write_routed(lines, str(tmp_path / "routed"), "text", ["line"])
    trees.write_tree(lines, str(tmp_path / "tree"), for_read_lines=True)
    assert to_multiset(
        text.read_lines(spark, str(tmp_path)).select("line")
    ) == to_multiset([["\ufeffword"]] * 36)
