"""Byte-level BPE encoding and decoding with the vocabulary of a ``tokenizer.json`` file.

Each task pre-tokenizes a few megabytes of text, applies the merges once per distinct word using
rank arrays, and gathers the tokens back into text order. No shuffle is required.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from functools import partial
from itertools import chain, count, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.llm.arrays import lengths_to_offsets, concat_ranges
from batchyard.llm.rank_array import MergeTable, merge_words
from batchyard.llm.tasks import annotate, to_utf8_bytes
from batchyard.runtime.storage import read_text_file

# The pattern implied by a byte-level pre-tokenizer with "use_regex" in tokenizer.json.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if printable, else one from U+0100 up."""
    substitutes = map(chr, count(256))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


def _version_dependent_chars_pattern() -> re.Pattern:
    """Build a regex for characters whose category or case may differ between Unicode versions."""

    def is_stable(character: str) -> bool:
        return (
            unicodedata.ucd_3_2_0.category(character)
            == unicodedata.category(character)
            != "Cn"
        )

    runs = [
        list(run)
        for stable, run in groupby(map(chr, range(1 << 16)), is_stable)
        if stable
    ]
    stable = "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in runs)
    return re.compile(f"[^{stable}]")


def _steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])


def _lowercase_per_char(text: str) -> str:
    """Lowercase each character independently, ignoring the Greek final-sigma rule."""
    return text.replace("Σ", "σ").lower()


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            return _lowercase_per_char
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            # Equivalent pattern that avoids replacing a single space with itself.
            return partial(regex.compile(r"\s{2,}|[^\S ]").sub, " ")
    raise ValueError(f"unsupported normalizer: {step}")


def _get_pre_tokenizer_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
        ] if not regex.compile(pattern).groups:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {steps}")


def _validate_bpe_config(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    options = ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges")
    if model["type"] != "BPE" or any(map(model.get, options)):
        raise ValueError(
            f"unsupported model: it must be BPE without {', '.join(options)}"
        )
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError(f"unsupported decoder: {decoder}")
    for token in config["added_tokens"]:
        if any(map(token.get, ("single_word", "lstrip", "rstrip", "normalized"))):
            raise ValueError(f"unsupported added token: {token}")


class PreTokenizer:
    """Normalizes text and splits it into words. BPE merges never cross word boundaries.

    Python and the ``tokenizers`` package use different Unicode versions. Text containing a
    character they may disagree on falls back to that package's normalizer and pre-tokenizer.
    """

    def __init__(self, config: dict):
        self._normalizers = list(
            map(_build_normalizer, _steps(config["normalizer"], "normalizers"))
        )
        self._words = regex.compile(
            _get_pre_tokenizer_pattern(_steps(config["pre_tokenizer"], "pretokenizers"))
        )
        self._unsettled = _version_dependent_chars_pattern()
        empty_model = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._rules = tokenizers.Tokenizer.from_str(json.dumps(config | empty_model))
        self._bytes = {
            ord(character): byte for byte, character in enumerate(_bytes_to_unicode())
        }

    def __call__(self, text: str) -> list[str]:
        if not text.isascii() and self._unsettled.search(text):
            if self._rules.normalizer is not None:
                text = self._rules.normalizer.normalize_str(text)
            words = self._rules.pre_tokenizer.pre_tokenize_str(text)
            return [self.spelled_bytes(word).decode() for word, _ in words]
        for normalize in self._normalizers:
            text = normalize(text)
        return self._words.findall(text)

    def spelled_bytes(self, token: str) -> bytes:
        """Convert a byte-level vocabulary token to its raw bytes."""
        return token.translate(self._bytes).encode("latin-1")


class BpeTokenizer:
    """BPE tokenizer whose ids and decoded text match the ``tokenizers`` package for the same file.

    It does not add special tokens, truncate or pad. A special token's string in the input is
    encoded as that token. Configurations that need unsupported features raise ``ValueError``.
    """

    def __init__(self, config: dict):
        _validate_bpe_config(config)
        model = config["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )
        self._byte_ids = np.array([vocab[c] for c in _bytes_to_unicode()], np.int32)
        self._last_byte_ids = np.array(
            [vocab[c + suffix] for c in _bytes_to_unicode()], np.int32
        )
        self._split = PreTokenizer(config)

        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        # Without a decoder, decoding joins the raw vocabulary strings with spaces.
        to_bytes = self._split.spelled_bytes if config["decoder"] else str.encode
        self._separator = b"" if config["decoder"] else b" "
        texts = {
            id_: to_bytes(token)
            for token, id_ in vocab.items()
            if token not in self._special
        }
        texts |= {id_: token.encode() for token, id_ in self._special.items()}
        self._texts = pa.array(
            list(map(texts.get, range(max(texts) + 1))), pa.large_binary()
        )

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> BpeTokenizer:
        """Load a ``tokenizer.json``. Only the session reads it; tasks receive the lookup tables."""
        return cls(json.loads(read_text_file(spark, path)))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add ``token_ids`` for each full text. Null or empty text yields an empty array."""
        return annotate(
            docs,
            [to_utf8_bytes()],
            "token_ids array<int>",
            lambda texts: [self._ids(texts)],
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a ``decoded`` column, including special tokens.

        A null array yields an empty string. Null and unknown ids are skipped, and invalid UTF-8
        is replaced with U+FFFD.
        """
        ids = F.coalesce(F.col("token_ids").cast("array<bigint>"), F.array())
        return annotate(
            encoded, [ids], "decoded string", lambda id_lists: [self._decoded(id_lists)]
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Apply ``encode`` and then ``decode`` in a single pass through the Python worker."""

        def encode_and_decode(texts: pa.Array) -> tuple[pa.Array, list[str]]:
            ids = self._ids(texts)
            return ids, self._decoded(ids)

        return annotate(
            docs,
            [to_utf8_bytes()],
            "token_ids array<int>, decoded string",
            encode_and_decode,
        )

    def _ids(self, texts: pa.Array) -> pa.ListArray:
        words: list[str | None] = []
        special_ids, text_ends = [], [0]
        for text in texts.to_pylist():
            first, *rest = self._around_special.split(text.decode(errors="replace"))
            words += self._split(first)
            for token, segment in zip(rest[::2], rest[1::2]):
                special_ids.append(self._special[token])
                words += chain([None], self._split(segment))
            text_ends.append(len(words))

        dict_encoded = pa.array(words, pa.large_string()).dictionary_encode()
        tokens, offsets = merge_words(
            self._merges, *self._symbols(dict_encoded.dictionary)
        )
        # Special tokens are null placeholders in the word list; append each as a single-token word.
        special_indices = np.arange(len(special_ids))
        word_indices = dict_encoded.indices.fill_null(-1).to_numpy().copy()
        word_indices[word_indices < 0] = len(dict_encoded.dictionary) + special_indices
        offsets = np.concatenate([offsets, len(tokens) + 1 + special_indices])
        tokens = np.concatenate([tokens, np.array(special_ids, np.int32)])

        lengths = np.diff(offsets)[word_indices]
        ordered_tokens = tokens[concat_ranges(offsets[word_indices], lengths)]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths)[text_ends], ordered_tokens
        )

    def _symbols(self, words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened single-byte token ids of all words and each word's byte length."""
        lengths = pc.binary_length(words).to_numpy()
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8, lengths.sum())
        symbols = self._byte_ids[data]
        last_indices = np.cumsum(lengths)[lengths > 0] - 1
        symbols[last_indices] = self._last_byte_ids[data[last_indices]]
        return symbols, lengths

    def _decoded(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_valid = (ids >= 0) & (ids < len(self._texts))
        is_valid[is_valid] = self._texts.is_valid().to_numpy(zero_copy_only=False)[
            ids[is_valid]
        ]
        offsets = lengths_to_offsets(is_valid)[
            lengths_to_offsets(id_lists.value_lengths().to_numpy())
        ]
        tokens = pa.LargeListArray.from_arrays(offsets, self._texts.take(ids[is_valid]))
        joined = pc.binary_join(tokens, pa.scalar(self._separator, pa.large_binary()))
        return [text.decode(errors="replace") for text in joined.to_pylist()]


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every document with a byte-level BPE vocabulary."""
    return BpeTokenizer.from_file(docs.sparkSession, tokenizer_file).encode(docs)


def decode_tokens(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row's ``token_ids`` back into text."""
    return BpeTokenizer.from_file(encoded.sparkSession, tokenizer_file).decode(encoded)
