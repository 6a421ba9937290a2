"""Tests for the depth-limited suffix sort and passage deduplication."""

import hashlib
import math
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from batchyard.llm import queries
from batchyard.llm.suffix_dedup import deduplicate_passages, remove_repeated_passages
from batchyard.llm.suffix_sort import PADDING, find_repeated_windows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_prose,
    load_texts,
)
from tests.support import to_multiset, get_physical_plan


def remove_duplicate_spans_reference(rows, window):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(
        rows, key=lambda row: math.inf if row[0] is None else row[0]
    ):
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if (
                first_doc_by_window.setdefault(data[offset : offset + window], doc_id)
                != doc_id
            ):
                duplicate_mask[offset : offset + window] = b"\1" * window
        spans = [run.span() for run in re.finditer(b"\1+", duplicate_mask)]
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), sum(duplicate_mask), spans, kept_bytes


@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"a" * 9]), max_size=40),
    st.integers(1, 20),
)
def test_suffix_sort_groups_repeated_windows_in_order(chunks, depth):
    data = b"".join(chunks)
    windows = [data[offset : offset + depth] for offset in range(len(data) - depth + 1)]
    offsets, group_starts = find_repeated_windows(
        data + PADDING, np.arange(len(windows)), depth
    )
    repeated = sorted(window for window in windows if windows.count(window) > 1)
    assert [windows[offset] for offset in offsets] == repeated
    assert [windows[offset] for offset in offsets[group_starts]] == sorted(
        set(repeated)
    )


def test_removes_passages_duplicated_across_documents(spark):
    docs = documents(spark, ["abcdefgh", "xabcdey-efgh", "abc", "xabc", "zzzzzzzz"])
    assert collect_by_id(
        remove_repeated_passages(docs, window=4), "n_removed", "kept_bytes"
    ) == {
        0: (0, b"abcdefgh"),
        1: (9, b"xy-"),
        2: (0, b"abc"),
        3: (4, b""),
        4: (0, b"zzzzzzzz"),
    }


def test_kept_text_drops_partially_removed_multibyte_characters(spark):
    # In UTF-8, © and é share their last byte, and ä and ö share their first byte.
    docs = documents(spark, ["©abä", "xéaböy", None])
    assert (
        collect_by_id(remove_repeated_passages(docs, window=4), "kept_bytes")[1]
        == "xöy".encode()
    )
    assert collect_by_id(deduplicate_passages(docs, window=4), "kept_text") == {
        0: "©abä",
        1: "xy",
        2: "",
    }


def test_default_minimum_match_length_is_50_bytes(spark):
    passage = random_prose(0, 30)
    docs = documents(spark, [passage, f"<{passage[7:56]}>", f"[{passage[7:57]}]"])
    assert collect_by_id(remove_repeated_passages(docs), "n_removed") == {
        0: 0,
        1: 0,
        2: 50,
    }


@pytest.mark.parametrize("window", [2, 9, 50])
@pytest.mark.parametrize(
    "block_bytes, hot_load", [(1 << 20, 1 << 14), (3_000, 6), (1 << 20, 1)]
)
def test_result_is_independent_of_block_size_and_hot_key_threshold(
    spark, window, block_bytes, hot_load
):
    rng = random.Random(window)
    phrases = [random_prose(seed, rng.randint(1, 25), "abé") for seed in range(25)]
    phrases += ["ab" * 70, "a" * 99]
    rows = [
        (rng.randint(-40, 90), "".join(rng.choices(phrases, k=5))) for _ in range(120)
    ]
    rows += [
        rows[0],
        (None, rows[1][1]),
        (None, "q" * 80),
        (None, "q" * 80),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    result = remove_repeated_passages(
        documents(spark, rows), window, block_bytes, hot_load
    )
    assert to_multiset(result) == to_multiset(
        remove_duplicate_spans_reference(rows, window)
    )


def test_long_texts_are_compared_without_truncation(spark):
    long_text = random_prose(1, 60_000)
    rows = list(
        enumerate(
            [
                long_text + "ha" * 300_000,
                random_prose(2, 50_000) + long_text[-90:],
                "ah" * 400_000,
            ]
        )
    )
    assert to_multiset(remove_repeated_passages(documents(spark, rows))) == to_multiset(
        remove_duplicate_spans_reference(rows, 50)
    )


def test_query_matches_brute_force_with_single_file_scan(spark, sample):
    expected = [
        (doc_id, size, num_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, size, num_removed, spans, kept_bytes in remove_duplicate_spans_reference(
            load_texts(spark, sample), 50
        )
    ]
    result = queries.deduplicated_passages(spark, sample.path)
    assert to_multiset(result.collect()) == to_multiset(expected)
    assert (
        get_physical_plan(result).split("== Initial Plan ==")[0].count("FileScan") == 1
    )
