"""Tests for BPE encoding and decoding, using the ``tokenizers`` package as the reference."""

import hashlib
import json
import os
import random
import sys
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from batchyard.llm import queries, rank_array
from batchyard.llm.bpe import BpeTokenizer
from batchyard.runtime.small_tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_prose,
    load_texts,
)
from tests.support import to_multiset

TOKENIZER_EDGE_CASES = [
    *EDGE_CASE_TEXTS,
    "It's   what they'LL say:\t'42'... <|endoftext|><|startoftext|> a<|ENDOFTEXT|>b <|endoftext|",
    "a" * 63,
    "a" * 64,
    "a" * 65,
    "=" * 5_001,
    random_prose(0, 3_000).replace(" ", ""),
    random_prose(1, 60_000),
]


def vocabulary_path(file_name):
    return str(Path(os.environ["TOKENIZER_DIR"], file_name))


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request, spark):
    path = vocabulary_path(request.param)
    return BpeTokenizer.from_file(spark, path), Tokenizer.from_file(path)


def round_trip(reference, text):
    token_ids = reference.encode(text or "", add_special_tokens=False).ids
    return token_ids, reference.decode(token_ids, skip_special_tokens=False)


def assert_matches_reference(spark, tokenizer_pair, texts):
    tokenizer, reference = tokenizer_pair
    actual = collect_by_id(
        tokenizer.round_trip(documents(spark, texts, 8)), "token_ids", "decoded"
    )
    assert [
        text
        for doc_id, text in enumerate(texts)
        if actual[doc_id] != round_trip(reference, text)
    ] == []


@pytest.mark.parametrize("longest_short_word", [1, 64])
def test_merges_lowest_rank_first_and_leftmost_on_ties(monkeypatch, longest_short_word):
    monkeypatch.setattr(rank_array, "LONGEST_SHORT_WORD", longest_short_word)
    a, b, c, bc, aa, ab, abc = range(7)
    merge_table = rank_array.MergeTable(
        [(b, c, bc), (a, a, aa), (a, b, ab), (a, bc, abc)]
    )
    symbols = np.array([a, b, c, a, a, a, c, a, a, b, c], np.int32)
    tokens, offsets = rank_array.merge_words(
        merge_table, symbols, np.array([3, 3, 1, 4])
    )
    assert tokens.tolist() == [abc, aa, a, c, aa, bc]
    assert offsets.tolist() == [0, 1, 3, 4, 6]


def test_matches_reference_on_edge_cases_and_long_texts(spark, pair):
    assert_matches_reference(spark, pair, TOKENIZER_EDGE_CASES)


def test_matches_reference_on_bmp_and_sampled_supplementary_characters(spark, pair):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x10000),
        *range(0x10000, sys.maxunicode, 997),
    ]
    assert_matches_reference(
        spark, pair, [f"A{c}1{c}.{c} {c}̣" for c in map(chr, code_points)]
    )


def test_matches_reference_on_random_combining_marks_case_and_whitespace(spark, pair):
    rng = random.Random(0)
    alphabet = "aAsS'tΣσİß \n ̣́̇가=1٣"
    assert_matches_reference(
        spark, pair, ["".join(rng.choices(alphabet, k=12)) for _ in range(3_000)]
    )


def test_byte_level_round_trip_is_lossless(spark):
    tokenizer = BpeTokenizer.from_file(spark, vocabulary_path("byte_bpe_50k.json"))
    decoded_df = tokenizer.decode(
        tokenizer.encode(documents(spark, TOKENIZER_EDGE_CASES))
    )
    assert collect_by_id(decoded_df, "decoded") == {
        doc_id: text or "" for doc_id, text in enumerate(TOKENIZER_EDGE_CASES)
    }


def test_decode_skips_null_and_invalid_token_ids(spark, pair):
    tokenizer, reference = pair
    rows = [(0, None), (1, []), (2, [-1, 64, None, 10**9, 127])]
    decoded_df = tokenizer.decode(
        create_local_df(spark, rows, "doc_id bigint, token_ids array<int>")
    )
    assert collect_by_id(decoded_df, "decoded") == {
        0: "",
        1: "",
        2: reference.decode([64, 127]),
    }


def test_rejects_unsupported_normalizer():
    config = json.loads(Path(vocabulary_path("word_bpe_49k.json")).read_text())
    with pytest.raises(ValueError, match="unsupported normalizer"):
        BpeTokenizer(config | {"normalizer": {"type": "StripAccents"}})


def test_token_digests_query_matches_reference(spark, sample):
    def compute_digests(token_ids, decoded):
        texts = " ".join(map(str, token_ids)), decoded
        return len(token_ids), *(
            hashlib.sha256(text.encode()).hexdigest() for text in texts
        )

    reference = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    expected = [
        (doc_id, *compute_digests(*round_trip(reference, text)))
        for doc_id, text in load_texts(spark, sample)
    ]
    assert to_multiset(queries.token_digests(spark, sample.path)) == to_multiset(
        expected
    )
