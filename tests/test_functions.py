"""Test column functions against known values and Python reference implementations."""

import hashlib
import re
from datetime import datetime
from decimal import Decimal
from functools import partial
from random import Random

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from batchyard.functions import (
    fields,
    formatting,
    hashing,
    keyspec,
    numbers,
    text,
    times,
)
from tests.support import evaluate_column_function, polynomial_hash

fast_settings = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def test_text_hash_uses_utf16_code_units(spark):
    hashes = evaluate_column_function(
        spark, hashing.text_hash, ["hello", "", "😀", "Aa", "BB", None]
    )
    assert hashes == [99162322, 0, 31 * 0xD83D + 0xDE00, 2112, 2112, None]


@fast_settings
@given(st.lists(st.binary(max_size=300), min_size=1, max_size=40))
@example([b"", b"\0", b"\x80", b"\xc3\xa9", b"plain", b"\xff" * 20_000])
def test_byte_hashes_match_reference(spark, values):
    zero_seed_hashes = evaluate_column_function(
        spark, lambda data: hashing.bytes_hash(data, 0), values, "binary"
    )
    assert zero_seed_hashes == [polynomial_hash(value, 0) for value in values]
    for function in (hashing.bytes_hash, hashing.bulk_bytes_hash):
        assert evaluate_column_function(spark, function, values, "binary") == list(
            map(polynomial_hash, values)
        )


def test_md5_long_is_signed(spark):
    words = ["", "a", "b", "é"]
    digests = [hashlib.md5(word.encode()).digest()[:8] for word in words]
    expected = [int.from_bytes(digest, signed=True) for digest in digests]
    assert evaluate_column_function(spark, hashing.md5_long, words) == expected


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            lambda c: text.substring_before(c, "::"),
            {"a::b::c": "a", "abc": "abc", None: None},
        ),
        (
            lambda c: text.substring_after(c, "::"),
            {"é::b::c": "b::c", "abc": "", None: None},
        ),
        (
            lambda c: text.split_part_or_null(c, "|", 1),
            {"a|b|c": "b", "a||c": None, "a": None},
        ),
        (text.comma_list, {" a, b ,,c": ["a", "b", "c"], "": []}),
        (text.escape, {"a,b\\": "a\\,b\\\\"}),
        (text.unescape, {"a\\,b\\\\\\\n": "a,b\\\n"}),
        (
            text.split_unescaped,
            {",a\\,b,,c\\\\,d,,": ["", "a\\,b", "", "c\\\\", "d"], "": []},
        ),
        (text.capitalize, {"abC": "AbC", "été": "été", "": ""}),
        (text.camelize, {"NIGHT__shift_": "NightShift", "ÉTÉ_x": "ÉtÉX"}),
        (text.to_hex, {"\0é": "00c3a9", "": ""}),
        (lambda c: text.fields_to_map(c, "xy"), {"1": [("x", "1")]}),
        (lambda c: text.fields_to_map(c, "xy"), {",2,3": [("x", ""), ("y", "2")]}),
        (formatting.escape_html, {'<a>&"   ': "&lt;a&gt;&amp;&quot; &nbsp; "}),
    ],
)
def test_text_functions(spark, function, cases):
    assert evaluate_column_function(spark, function, cases) == list(cases.values())


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (formatting.byte_size_text, {0: "0 KB", 10 << 20: "10 MB"}),
        (formatting.byte_size_text, {1152: "1.12 KB", 1408: "1.38 KB"}),
        (
            formatting.byte_size_text,
            {3 << 29: "1.5 GB", 2**20 - 1: "1024 KB", 2**62: "4096 PB"},
        ),
        (
            lambda c: formatting.format_percent(c, F.lit(3000)),
            {219: "7.30%", 2000: "66.66%"},
        ),
        (lambda c: formatting.format_percent(c, c, 0), {0: "0%", 2**62: "100%"}),
        (formatting.duration_text, {999: "0sec", 3_723_999: "1hrs, 2mins, 3sec"}),
        (formatting.duration_text, {7_200_000: "2hrs, 0sec"}),
        (
            lambda c: numbers.floor_div(c, 10),
            {-11: -2, -10: -1, 2**62 + 9: (2**62 + 9) // 10},
        ),
        (lambda c: numbers.ceil_div(c, 10), {-11: -1, 0: 0, 1: 1, 10: 1}),
    ],
)
def test_number_functions(spark, function, cases):
    assert evaluate_column_function(spark, function, cases, "bigint") == list(
        cases.values()
    )


def test_bucketize_assigns_boundary_values_to_upper_or_lower_bucket(spark):
    boundaries = ["bb", "d", "f", "h", "y"]
    keys = ["a", "bb", "bbb", "h", "y", "z", None]
    upper = evaluate_column_function(
        spark, lambda key: numbers.bucketize(key, boundaries), keys
    )
    lower = evaluate_column_function(
        spark, lambda key: numbers.bucketize(key, boundaries, equal_goes_up=False), keys
    )
    assert (upper, lower) == ([0, 1, 1, 4, 5, 5, None], [0, 0, 1, 3, 4, 5, None])


def test_timestamp_round_trip_ignores_session_time_zone(spark):
    timestamps = [
        datetime.fromisoformat(t) for t in ("1969-12-18T12:17:10Z", "2025-03-09T02:30Z")
    ]
    formatted = evaluate_column_function(
        spark, times.stamp_text, timestamps, "timestamp"
    )
    assert formatted == ["Thu Dec 18 12:17:10 UTC 1969", "Sun Mar 09 02:30:00 UTC 2025"]
    parsed = evaluate_column_function(
        spark,
        lambda c: times.utc_ntz_to_timestamp(times.parse_timestamp_ntz(c)),
        formatted,
    )
    assert parsed == timestamps


@pytest.mark.parametrize(
    ("spec", "key", "value"),
    [
        ("6,5,1-3:0-", "g-f-b-c-d", "a-b-c-d-e-f-g"),
        (":4,3,0,5-", "e-d-a-f-g", None),
        ("-1,9:8-", "a-b-", ""),
    ],
)
def test_field_selection(spark, spec, key, value):
    def select_key_value(line):
        return F.array(*fields.select_fields(fields.split_fields(line, "-"), spec, "-"))

    assert evaluate_column_function(spark, select_key_value, ["a-b-c-d-e-f-g--"]) == [
        [key, value]
    ]


@pytest.mark.parametrize(
    ("spec", "lesser", "greater"),
    [
        ("-k1,1n", "9 x", "10 a"),
        ("-k2,2n", "a -120", "a -13"),
        ("-k2.2,2n", "a -13", "a -120"),
        ("-k1.2,1.3n -k2,2nr", "x05y 1.9", "z05a 1.10"),
        ("-k2,2", "a 010", "a 02"),
        ("-k3", "z z", "a a a"),
        ("-k3r", "a a a", "z z"),
        ("-k 1,1r", "abc", "ab"),
        ("-nr -k2,2", "a 10", "a 9"),
        ("-r", "é", "z"),
        ("-k1.2,1.2", "aé", "aЖ"),
    ],
)
def test_key_specs_determine_sort_order(spark, spec, lesser, greater):
    def build_sort_key(line):
        return F.struct(*keyspec.build_sort_keys(line, spec, " "))

    assert evaluate_column_function(
        spark,
        lambda line: build_sort_key(line) < build_sort_key(F.lit(greater)),
        [lesser],
    ) == [True]


@pytest.mark.parametrize("reverse", [False, True])
def test_numeric_sort_key_supports_arbitrary_precision(spark, reverse):
    def parse_numeric_prefix(value):
        prefix = re.match(r"-?\d*(\.\d*)?", value)[0]
        return Decimal(prefix if re.search(r"\d", prefix) else 0)

    rng = Random(3)
    values = ["".join(rng.choices("-.0019x", k=rng.randint(0, 6))) for _ in range(400)]
    suffixes = ("", "1", "." + "0" * 50 + "1")
    values += [sign + "1" * 60 + suffix for sign in ("", "-") for suffix in suffixes]
    sort_keys = dict(
        zip(
            values,
            evaluate_column_function(
                spark, lambda c: keyspec.numeric_sort_key(c, reverse), values
            ),
        )
    )
    assert sorted(values, key=sort_keys.get) == sorted(
        values, key=parse_numeric_prefix, reverse=reverse
    )


@pytest.mark.parametrize(
    "spec", ["-k", "-k0", "-k1.0", "-k1,", "-k1x", "k1", "-k1,2,3"]
)
def test_malformed_key_specs_are_rejected(spec):
    with pytest.raises(ValueError, match="malformed"):
        keyspec.parse_key_spec(spec)


@pytest.mark.parametrize(
    ("separator", "mark", "packed"),
    [(",", "\\", r"a\,b,,\\$|," + "\n,"), ("|", "$", r"a,b||\$$$||" + "\n|")],
)
def test_pack_list_round_trip_drops_trailing_empty_strings(
    spark, separator, mark, packed
):
    items = ["a,b", "", "\\$|", "\n", ""]
    pack, unpack = (
        partial(function, separator=separator, mark=mark)
        for function in (text.pack_list, text.unpack_list)
    )
    assert evaluate_column_function(spark, pack, [items], "array<string>") == [packed]
    assert evaluate_column_function(spark, unpack, [packed, "", None]) == [
        items[:-1],
        [],
        None,
    ]


@pytest.mark.parametrize("packed", ["a\\", r"a\b", "\\" * 3])
def test_unpack_list_rejects_invalid_escape_sequences(spark, packed):
    with pytest.raises(PySparkException, match="misplaced escape"):
        evaluate_column_function(spark, text.unpack_list, [packed])
