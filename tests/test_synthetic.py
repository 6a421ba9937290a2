"""Tests that synthetic records match their target size and distributions."""

import math
from collections import Counter
from itertools import groupby

import pytest

from batchyard.plans.synthetic import halton, queries, random_data
from batchyard.sources.sequence import read_sequence
from tests.support import to_multiset, read_part_file_lines, collect_rows


@pytest.mark.parametrize("query", [queries.random_sentences, queries.random_records])
def test_each_writer_stops_once_byte_target_is_reached(spark, larger_sample, query):
    records = sorted(collect_rows(query(spark, larger_sample.path)))
    rows_by_writer = [
        list(rows) for _, rows in groupby(records, lambda record: record[0])
    ]
    assert [(len(rows_by_writer),)] == larger_sample.sql(
        "SELECT ceil(count(*) / 1000) FROM sort_records"
    )
    assert len({rows[0][2] for rows in rows_by_writer}) == len(rows_by_writer)
    for rows in rows_by_writer:
        sizes = [len(key) + len(value) for _, _, key, value in rows]
        assert [record_no for _, record_no, _, _ in rows] == list(range(len(rows)))
        assert sum(sizes[:-1]) < queries.BYTES_PER_WRITER <= sum(sizes)


def test_sentences_cover_all_lengths_and_full_vocabulary(spark, tmp_path):
    random_data.run_random_text(spark, str(tmp_path / "out"), 2, 400_000)
    keys, values = zip(
        *(line.split("\t") for line in read_part_file_lines(tmp_path / "out"))
    )
    assert {key.count(" ") for key in keys} == set(range(5, 10))
    assert {value.count(" ") for value in values} == set(range(10, 100))
    assert len(set("".join(values).split())) == 1000


def test_random_bytes_are_uniformly_distributed_and_round_trip(spark, tmp_path):
    path = str(tmp_path / "out")
    records_df = random_data.run_random_bytes(spark, path, 2, 150_000, (1, 3), (0, 40))
    pairs = collect_rows(read_sequence(spark, path).select("rec_key", "rec_value"))
    assert to_multiset(pairs) == to_multiset(records_df.select("rec_key", "rec_value"))
    assert {len(value) for _, value in pairs} == set(range(40))
    byte_counts = Counter(b"".join(value for _, value in pairs))
    assert len(byte_counts) == 256 and max(byte_counts.values()) < 1.3 * min(
        byte_counts.values()
    )


def test_writer_output_depends_only_on_seed_and_writer_number(spark):
    def get_first_writer_rows(num_writers, seed):
        return to_multiset(
            random_data.generate_random_text(
                spark, num_writers, 5000, seed=seed
            ).filter("writer_no = 0")
        )

    assert (
        get_first_writer_rows(1, seed=3)
        == get_first_writer_rows(500, seed=3)
        != get_first_writer_rows(1, seed=4)
    )


def test_pi_estimate_is_independent_of_worker_count(spark):
    [serial_row], [parallel_row] = (
        halton.estimate_pi(spark, 1_000_000, workers).collect() for workers in (1, 7)
    )
    assert serial_row == parallel_row
    assert serial_row.pi_estimate == pytest.approx(math.pi, abs=2e-4)
