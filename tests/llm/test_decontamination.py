"""Tests for benchmark decontamination: suffix automaton matching and passage removal."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from batchyard.llm import decontamination, queries, sql
from batchyard.llm.decontamination import decontaminate
from batchyard.llm.suffix_automaton import WindowMatcher
from batchyard.llm.window_sieve import WindowPrefilter, compute_probes
from batchyard.runtime.small_tables import create_local_df
from batchyard.runtime.storage import unique_name
from batchyard.runtime.workspace import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, random_prose
from tests.support import to_multiset, get_physical_plan, count_input_rows

WORDS = st.sampled_from([b"a", b"b", b"c"])


def items(spark, rows):
    return create_local_df(spark, rows, "item_id bigint, text string")


@settings(max_examples=600, deadline=None)
@given(
    st.lists(st.lists(WORDS, max_size=9), max_size=6),
    st.lists(WORDS),
    st.integers(1, 5),
)
def test_automaton_matches_brute_force_search(sequences, text, window):
    expected_matches = {
        ((pos, pos + size), str(i))
        for i, item in enumerate(sequences)
        if (size := min(window, len(item)))
        for start in range(len(item) - size + 1)
        for pos in range(len(text))
        if text[pos : pos + size] == item[start : start + size]
    }
    matcher = WindowMatcher(
        [(str(i), item) for i, item in enumerate(sequences)], window
    )
    occurrences, item_ids = matcher.find(text)
    assert set(occurrences) == {span for span, _ in expected_matches}
    assert item_ids == {item_id for _, item_id in expected_matches}


@given(st.integers(1, 40), st.integers(1, 20))
def test_prefilter_accepts_every_window_and_rejects_unrelated_text(size, window):
    item = [b"%d" % i for i in range(size)]
    probe_length, hashes = compute_probes(item, window)
    prefilter = WindowPrefilter([probe_length], hashes)
    for start in range(max(1, size - window + 1)):
        assert prefilter.may_match([b"before", *item[start : start + window], b"after"])
    assert not prefilter.may_match([b"other"] * 50)
    assert not prefilter.may_match([])
    assert not WindowPrefilter([], np.empty(0, np.int64)).may_match(item)


def test_decontaminate_matches_hand_computed_example(spark):
    benchmark_df = items(
        spark,
        [
            (9, "one two three four"),
            (10, "Two, three!"),
            (None, "née"),
            (4, "..."),
            (5, None),
        ]
        * 2,
    )
    docs_df = documents(
        spark, ["Zero: ONE-two three_four; five", "one two, four", "Née NÉE", None]
    )
    result_df = decontaminate(docs_df, benchmark_df, window=3)
    assert collect_by_id(
        result_df, "n_words", "n_hit", "item_ids", "contaminated", "clean_text"
    ) == {
        0: (6, 4, ["10", "9"], True, "Zero: ; five"),
        1: (3, 0, [], False, "one two, four"),
        2: (2, 1, [], True, " NÉE"),
        3: (0, 0, [], False, None),
    }


def test_five_percent_contamination_threshold_applies_to_long_texts(spark):
    leaked_text = random_prose(0, 5_000)
    docs_df = documents(
        spark,
        [
            f"{random_prose(1, num_words)} {leaked_text}"
            for num_words in (95_000, 95_001)
        ],
    )
    result_df = decontaminate(docs_df, items(spark, [(1, leaked_text)]))
    assert collect_by_id(result_df, "n_hit", "contaminated") == {
        0: (5_000, True),
        1: (5_000, False),
    }


@pytest.mark.parametrize("words_per_automaton, per_sieve", [(25, 1_000), (70, 10)])
def test_sharded_automata_match_single_automaton(
    spark, monkeypatch, words_per_automaton, per_sieve
):
    monkeypatch.setattr(decontamination, "PROBES_PER_SIEVE", per_sieve)
    leaked_texts = [
        random_prose(seed, size) for seed, size in enumerate([60, 5, 20, 13])
    ]
    texts = [
        " x ".join(leaked_texts),
        leaked_texts[0][90:],
        leaked_texts[2][:40],
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(
        spark,
        [
            *enumerate(texts),
            (0, texts[0]),
            (0, leaked_texts[1]),
            (None, leaked_texts[0]),
        ],
    )
    benchmark_df = items(spark, enumerate(leaked_texts))
    sharded_df = decontaminate(
        docs_df, benchmark_df, words_per_automaton=words_per_automaton
    )
    assert to_multiset(sharded_df) == to_multiset(decontaminate(docs_df, benchmark_df))


def test_sharded_automata_scan_corpus_twice_without_shuffling_it(spark):
    leaked_texts = [random_prose(seed, 20) for seed in range(6)]
    texts = [*leaked_texts, *(random_prose(seed, 20) for seed in range(6, 2_000))]
    docs_df = materialize(documents(spark, texts), "docs")
    benchmark_df = items(spark, enumerate(leaked_texts))

    def run_decontamination():
        result_df = decontaminate(docs_df, benchmark_df, words_per_automaton=20)
        assert "hashpartitioning" not in get_physical_plan(result_df)
        assert collect_by_id(result_df.filter("contaminated"), "item_ids") == {
            i: [str(i)] for i in range(6)
        }

    assert count_input_rows(spark, run_decontamination) < 2.1 * len(texts)


def test_sharded_automata_are_not_built_on_driver(spark, monkeypatch):
    driver_sequences = []
    original_init = WindowMatcher.__init__

    def spy_init(matcher, sequences, window):
        driver_sequences.extend(sequences := list(sequences))
        original_init(matcher, sequences, window)

    monkeypatch.setattr(WindowMatcher, "__init__", spy_init)
    leaked_texts = [random_prose(seed, 20) for seed in range(6)]
    docs_df = documents(spark, leaked_texts)
    benchmark_df = items(spark, enumerate(leaked_texts))
    result_df = decontaminate(docs_df, benchmark_df, words_per_automaton=20)
    assert collect_by_id(result_df, "item_ids") == {i: [str(i)] for i in range(6)}
    assert not driver_sequences


def test_job_count_does_not_grow_with_automaton_count(spark):
    leaked_texts = [random_prose(seed, 20) for seed in range(12)]
    docs_df = documents(spark, leaked_texts)
    benchmark_df = items(spark, enumerate(leaked_texts))
    sc = spark.sparkContext

    def count_jobs(words_per_automaton):
        sc.setJobGroup(job_group := unique_name("counted"), "counting jobs")
        try:
            result_df = decontaminate(
                docs_df, benchmark_df, words_per_automaton=words_per_automaton
            )
            assert collect_by_id(result_df, "n_hit") == dict.fromkeys(range(12), 20)
        finally:
            sc._jsc.clearJobGroup()
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(20) <= count_jobs(120)


def test_every_candidate_batch_is_checked_against_every_automaton(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BYTES_PER_BUNDLE", 200)
    leaked_texts = [random_prose(seed, 20) for seed in range(4)]
    benchmark_df = items(
        spark,
        [*enumerate(leaked_texts[:3]), (None, leaked_texts[3]), (8, None), (9, "...")],
    )
    for texts in ([*leaked_texts, " ".join(leaked_texts)], ["nothing to find"]):
        docs_df = documents(spark, texts)
        sharded_df = decontaminate(docs_df, benchmark_df, words_per_automaton=20)
        assert to_multiset(sharded_df) == to_multiset(
            decontaminate(docs_df, benchmark_df)
        )


def test_empty_benchmark_produces_no_matches(spark):
    assert collect_by_id(
        decontaminate(documents(spark, ["a b"]), items(spark, [])), "n_hit"
    ) == {0: 0}


def test_contamination_query_matches_sql_without_shuffle(spark, larger_sample):
    result_df = queries.contamination(spark, larger_sample.path)
    assert "Exchange" not in get_physical_plan(result_df)
    assert result_df.filter("contaminated").count() > 0
    larger_sample.assert_matches(result_df, sql.CONTAMINATION_SQL)
