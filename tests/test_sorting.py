"""Tests that verify sort jobs by inspecting their output files."""

import json
import string
from collections import Counter
from itertools import groupby, pairwise
from operator import itemgetter
from random import Random

import pytest
from pyspark.sql import functions as F

from batchyard.errors import VerificationError
from batchyard.operators.audits import audit_files
from batchyard.plans.feeds import shaping
from batchyard.plans.sorting import (
    benchmark,
    cuts,
    dumps,
    queries,
    secondary,
    sort,
    sql,
    validation,
)
from batchyard.runtime.small_tables import create_local_df
from batchyard.sources.file_order import part_number
from batchyard.sources.sequence import export_pairs
from batchyard.sources.tables import load_table
from batchyard.sources.text import read_lines
from tests.support import (
    to_multiset,
    read_part_file_lines,
    list_part_files,
    polynomial_hash,
    read_parquet_in_order,
    collect_rows,
    write_files,
)


@pytest.fixture(scope="module")
def records(spark, awkward):
    return load_table(spark, awkward.path, "sort_records")


def read_partitioned_records(spark, path):
    sorted_df = sort.read_sorted(spark, path, "place").orderBy("place")
    return collect_rows(sorted_df.select("part_no", "rec_key", "rec_value"))


def generate_reference_records(row_count):
    """Yield the expected benchmark records by advancing the LCG sequentially."""
    state = 0
    for row_id in range(row_count):
        key = ""
        for _ in range(3):
            state = (benchmark.MULTIPLIER * state + benchmark.INCREMENT) % 2**32
            key += "".join(
                chr(32 + state // 52 // 95**exponent % 95) for exponent in (3, 2, 1, 0)
            )
        filler = "".join(
            string.ascii_uppercase[(8 * row_id + i // 10) % 26] for i in range(78)
        )
        yield row_id, key[:10], f"{row_id:10}{filler}"


def test_hash_sort_writes_sorted_files_and_skips_empty_partitions(
    spark, records, tmp_path
):
    sort.run_hash_sort(spark, export_pairs(records), str(tmp_path / "out"), parts=100)
    pairs = collect_rows(records.select("rec_key", "rec_value"))
    expected = [
        (polynomial_hash(key) % 2**31 % 100, key, value) for key, value in pairs
    ]
    expected.sort(key=itemgetter(0, 1))
    assert read_partitioned_records(spark, str(tmp_path / "out")) == expected
    assert (
        len(list_part_files(tmp_path / "out"))
        == len({partition for partition, _, _ in expected})
        < 100
    )


@pytest.mark.parametrize("split_equal_keys", [False, True])
def test_total_sort_orders_records_across_files(
    spark, records, tmp_path, split_equal_keys
):
    sort.run_total_sort(
        spark, export_pairs(records), str(tmp_path / "out"), 9, split_equal_keys
    )
    written = read_partitioned_records(spark, str(tmp_path / "out"))
    pairs = collect_rows(records.select("rec_key", "rec_value"))
    assert [row[1:] for row in written] == sorted(pairs, key=itemgetter(0))
    hot_key_partitions = {partition for partition, key, _ in written if key == b"hot"}
    assert (len(hot_key_partitions) > 1) == split_equal_keys
    assert (
        max(
            Counter(
                partition for partition, key, _ in written if key != b"hot"
            ).values()
        )
        <= 21
    )


def test_skewed_partition_is_one_stably_sorted_splittable_file(spark, tmp_path):
    key = F.expr("if(id % 3 = 0, string(id), 'hot')").cast("binary").alias("rec_key")
    value = (
        F.expr("if(id % 3 = 1, 'a copy', md5(string(id)))")
        .cast("binary")
        .alias("rec_value")
    )
    pairs = spark.range(45_000).select(key, value)
    output = tmp_path / "out"
    sort.run_hash_sort(spark, export_pairs(pairs), str(output), parts=1)
    assert [file.name for file in list_part_files(tmp_path)] == ["part-r-00000"]

    splits = spark.sparkContext.sequenceFile(str(output), minSplits=6).glom().collect()
    assert all(splits)
    expected = sorted(collect_rows(pairs), key=itemgetter(0))
    assert [(bytes(k), bytes(v)) for split in splits for k, v in split] == expected


def test_total_order_query_has_ordered_balanced_partitions(spark, tables):
    result = queries.totally_sorted_records(spark, tables.path)
    tables.assert_matches(result.drop("part_no"), sql.TOTAL_ORDER)
    keys, partitions = zip(
        *collect_rows(result.orderBy("sort_pos").select("rec_key", "part_no"))
    )
    assert (
        list(partitions) == sorted(partitions)
        and 0 <= partitions[0] <= partitions[-1] <= 63
    )
    assert len(set(zip(keys, partitions))) == len(set(keys))
    assert max(Counter(partitions).values()) <= len(keys) / 10 + max(
        Counter(keys).values()
    )


def test_secondary_sort_writes_each_group_sorted_in_one_file(
    spark, tmp_path, tiny_tasks
):
    rng = Random(1)
    pairs = [(rng.choice([7, 7, i]), rng.randint(-20, 20)) for i in range(150)]
    text = "\n".join(f" {first}\t {second} 99" for first, second in pairs) + "\n \n-1\n"
    source = write_files(tmp_path / "in", {"a": text})
    secondary.run_secondary_sort(spark, source, str(tmp_path / "out"))

    files = list_part_files(tmp_path / "out")
    assert {file.parent for file in files} == {tmp_path / "out"}
    separator = f"{secondary.GROUP_SEPARATOR}\n"
    blocks = [
        block for file in files for block in file.read_text().split(separator)[1:]
    ]
    groups = groupby(sorted([*pairs, (-1, 0)]), lambda pair: pair[0])
    assert sorted(blocks) == sorted(
        "".join(f"{a}\t{b}\n" for a, b in group) for _, group in groups
    )


def test_benchmark_records_match_reference_generator(spark, tmp_path):
    assert to_multiset(benchmark.generate_records(spark, 70_000)) == to_multiset(
        generate_reference_records(70_000)
    )
    benchmark.run_generate(spark, 3, str(tmp_path / "out"))
    content = b"".join(file.read_bytes() for file in list_part_files(tmp_path / "out"))
    assert content.decode() == "".join(
        f"{key}{value}\r\n" for _, key, value in generate_reference_records(3)
    )
    assert len(content) == 300


def test_benchmark_sorts_all_records(spark, sample):
    [(row_count,)] = sample.sql("SELECT count(*) FROM purchases")
    assert to_multiset(queries.benchmark_records(spark, sample.path)) == to_multiset(
        generate_reference_records(row_count)
    )
    ordered = sorted(
        (key, row_id) for row_id, key, _ in generate_reference_records(row_count)
    )
    expected = [
        (row_id, key, position) for position, (key, row_id) in enumerate(ordered, 1)
    ]
    assert to_multiset(
        queries.sorted_benchmark_records(spark, sample.path)
    ) == to_multiset(expected)


@pytest.mark.parametrize("rows", [0, 7])
def test_benchmark_report_matches_standalone_validation(spark, tmp_path, rows):
    benchmark.run_benchmark(spark, rows, str(tmp_path / "run"))
    paths = (str(tmp_path / name) for name in ("run/generated", "run/sorted", "again"))
    benchmark.run_validate(spark, *paths)
    totals = json.loads((tmp_path / "run/report/totals.json").read_text())
    assert totals == json.loads((tmp_path / "again/totals.json").read_text())
    assert (totals["records_in"], totals["bytes_out"], totals["intact"]) == (
        rows,
        98 * rows,
        True,
    )


@pytest.mark.parametrize(
    "files",
    [["b\na\n", "c\n"], ["a\nc\n", "b\n"], ["a\nb\n"], ["a\nb\n", "d\n"]],
    ids=["within a file", "between files", "lost", "altered"],
)
def test_validation_rejects_invalid_sort_output(spark, tmp_path, files):
    source = write_files(tmp_path / "in", {"part-00000": "c\na\nb\n"})
    output = write_files(
        tmp_path / "out", {f"part-{i:05}": text for i, text in enumerate(files)}
    )
    with pytest.raises(VerificationError, match="invalid"):
        benchmark.run_validate(spark, source, output, str(tmp_path / "report"))
    totals = json.loads((tmp_path / "report/totals.json").read_text())
    assert totals["misorders"] == 1 if totals["intact"] else totals["misorders"] == 0


def test_validation_detects_order_violations_at_split_and_batch_boundaries(
    spark, tmp_path, tiny_splits
):
    rng = Random(5)
    keys = [f"{i + rng.choice([0, 0, 3]):04}" for i in range(200)]
    path = write_files(
        tmp_path, {"part-0": "\n".join(keys[:120]), "part-1": "\n".join(keys[120:])}
    )
    lines = read_lines(spark, path).withColumns(
        {"run": F.lit(0), "file_no": part_number()}
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        file_stats, violations = audit_files(lines, ["run"], "file_no", "line")
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected_violations = [
        (prev_key, key) for prev_key, key in pairwise(keys) if key < prev_key
    ]
    assert to_multiset(violations.select("previous_key", "next_key")) == to_multiset(
        expected_violations
    )
    key_ranges = file_stats.select("records", "first_key", "last_key")
    assert to_multiset(key_ranges) == to_multiset(
        [(120, keys[0], keys[119]), (80, keys[120], keys[-1])]
    )


def test_validation_checks_hash_partition_assignment(spark, records, tmp_path):
    source = export_pairs(records)
    output = str(tmp_path / "out")
    sort.run_hash_sort(spark, source, output, parts=4)
    validation.run_sort_validation(
        spark, source, output, str(tmp_path / "right"), hash_parts=4
    )
    with pytest.raises(VerificationError, match="'misorders': 0, 'misplaced': [1-9]"):
        validation.run_sort_validation(
            spark, source, output, str(tmp_path / "wrong"), hash_parts=3
        )


def test_validation_reports_per_partition_stats(spark, tmp_path):
    # These keys hash to 132, 128, 129, 128 and 1.
    pairs = [(key, b"value") for key in (b"e", b"a", b"b", b"a", b"")]
    source = export_pairs(
        create_local_df(spark, pairs, "rec_key binary, rec_value binary")
    )
    output = str(tmp_path / "out")
    report = str(tmp_path / "report")
    sort.run_hash_sort(spark, source, output, parts=4)
    partition_stats = validation.run_sort_validation(
        spark, source, output, report, hash_parts=4
    )
    assert to_multiset(partition_stats) == to_multiset(
        [(0, 3, b"a", b"e", 0), (1, 2, b"", b"b", 0)]
    )


def test_order_audit_reports_both_keys_of_each_violation(spark, awkward, tmp_path):
    dumps.store_order_audit(
        load_table(spark, awkward.path, "sort_dumps"), str(tmp_path / "out")
    )
    assert sorted(read_part_file_lines(tmp_path / "out")) == [
        "run 2, at the start of file 9: key '' follows '7f'",
        "run 2, within file 2: key '61' follows '62'",
        "run 2, within file 2: key '7f' follows '80'",
    ]


def test_merged_runs_are_written_in_order(spark, awkward, tmp_path):
    dumps.store_merged_runs(
        load_table(spark, awkward.path, "sort_dumps"), str(tmp_path / "out")
    )
    expected = awkward.sql(
        f"SELECT record_id FROM ({sql.MERGED_RUNS}) ORDER BY merged_pos"
    )
    merged = read_parquet_in_order(tmp_path / "out/merged")
    assert [(row["record_id"],) for row in merged] == expected
    assert len(read_part_file_lines(tmp_path / "out/rejected")) == 3


def test_rerun_replaces_stored_cut_points(spark, records, tmp_path):
    cuts.store_cut_points(records, str(tmp_path), parts=8)
    partitions = cuts.store_cut_points(records, str(tmp_path), parts=2)
    assert cuts.read_cut_points(spark, str(tmp_path)) == list(
        partitions.agg(F.max("lower_cut")).first()
    )


def test_random_key_sample_draws_from_input_without_replacement(spark, sample):
    sampled = to_multiset(queries.random_key_sample(spark, sample.path))
    population = to_multiset(
        sample.sql("SELECT record_id, file_name, rec_key FROM sort_records")
    )
    assert sampled <= population
    assert sampled.total() == pytest.approx(
        population.total() / 10, abs=population.total() ** 0.5
    )


def test_field_jobs_sort_project_and_partition_delimited_files(spark, tmp_path):
    source = write_files(tmp_path / "in", {"a": "a.x 2\nb.y 10\na.z 3\n"})
    shaping.run_key_field_sort(spark, source, str(tmp_path / "sorted"), "-k2,2nr", " ")
    assert read_part_file_lines(tmp_path / "sorted") == ["b.y 10", "a.z 3", "a.x 2"]
    shaping.run_field_select(spark, source, str(tmp_path / "cut"), "1:0,0", " ")
    assert read_part_file_lines(tmp_path / "cut") == [
        "2\ta.x a.x",
        "10\tb.y b.y",
        "3\ta.z a.z",
    ]
    shaping.run_key_field_partition(
        spark, source, str(tmp_path / "parts"), "-k1,1", parts=2
    )
    assert sorted(read_part_file_lines(tmp_path / "parts/route=1")) == [
        "a.x 2",
        "a.z 3",
    ]
