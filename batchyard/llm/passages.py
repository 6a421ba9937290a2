"""Split texts into passages and encode each passage as a fixed-length feature vector."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np

from batchyard.llm.arrays import (
    sliding_uint64_view,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    mix_bits,
)

PASSAGE_BYTES = 512
PASSAGES_PER_BATCH = 1024
MAX_WORD_LENGTH = 16
WORD_BUCKETS = 128

# Byte classes. The ASCII characters not listed here form one additional class.
_BYTE_CLASSES = (
    string.whitespace.encode(),
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    bytes(range(128, 256)),
    string.digits.encode(),
    b".,;:'\"()-",
    b"!?",
)
_BYTE_CLASS_TABLE = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_REPEAT_NGRAM_SIZES = (1, 2, 4)
NUM_FEATURES = (
    _NUM_BYTE_CLASSES**2 + MAX_WORD_LENGTH + WORD_BUCKETS + len(_REPEAT_NGRAM_SIZES) + 1
)


def count_passages(sizes: np.ndarray) -> np.ndarray:
    """Return the passage count for each text size in bytes. An empty text has one passage."""
    return np.maximum(1, -(-sizes // PASSAGE_BYTES))


def encode_passages(texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ``(text indices, features)`` with one row per passage, in order.

    Each text is split into equal-length passages that cover the whole text.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    counts = count_passages(sizes)
    text_ids = np.repeat(np.arange(len(texts)), counts)
    offsets = (
        concat_ranges(np.zeros_like(counts), counts)
        * sizes[text_ids]
        // counts[text_ids]
    )
    bounds = np.append(lengths_to_offsets(sizes)[text_ids] + offsets, sizes.sum())
    data = b"".join(texts)
    for batch_start in range(0, len(text_ids), PASSAGES_PER_BATCH):
        batch_bounds = bounds[
            batch_start : batch_start + PASSAGES_PER_BATCH + 1
        ].tolist()
        passages = [
            data[start:end] for start, end in zip(batch_bounds, batch_bounds[1:])
        ]
        yield text_ids[
            batch_start : batch_start + PASSAGES_PER_BATCH
        ], _extract_features(passages)


def _extract_features(passages: list[bytes]) -> np.ndarray:
    """Return one feature vector per passage.

    The features are normalized histograms of byte-class bigrams, word lengths and hashed words,
    followed by the n-gram repetition rates and the passage size.
    """
    num_passages = len(passages)
    sizes = np.fromiter(map(len, passages), np.int64, num_passages)
    data = b" %b " % b" ".join(passages)
    classes = np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8)
    byte_passage_ids = np.repeat(np.arange(num_passages), sizes + 1)

    def compute_frequencies(
        passage_ids: np.ndarray, bins: np.ndarray, num_bins: int
    ) -> np.ndarray:
        histogram = np.bincount(
            passage_ids * num_bins + bins, minlength=num_passages * num_bins
        )
        histogram = histogram.reshape(num_passages, num_bins)
        return histogram / np.maximum(histogram.sum(axis=1, keepdims=True), 1)

    starts, ends = (np.flatnonzero(np.diff(classes > 0)) + 1).reshape(-1, 2).T
    passage_ids = byte_passage_ids[starts]
    word_hashes = _hash_words(data, starts, ends)
    buckets = (word_hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
    word_counts = np.maximum(np.bincount(passage_ids, minlength=num_passages), 1)
    columns = [
        compute_frequencies(
            byte_passage_ids,
            classes[:-1] * _NUM_BYTE_CLASSES + classes[1:],
            _NUM_BYTE_CLASSES**2,
        ),
        compute_frequencies(
            passage_ids, np.minimum(ends - starts, MAX_WORD_LENGTH) - 1, MAX_WORD_LENGTH
        ),
        compute_frequencies(passage_ids, buckets, WORD_BUCKETS),
        *(
            _count_repeated_ngrams(passage_ids, word_hashes, n, num_passages)
            / word_counts
            for n in _REPEAT_NGRAM_SIZES
        ),
        sizes / PASSAGE_BYTES,
    ]
    # The square root stabilizes the variance across rare and common features.
    return np.sqrt(np.column_stack(columns), dtype=np.float32)


def _hash_words(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the first and last eight bytes of each word, ignoring ASCII case."""
    windows = sliding_uint64_view(data.lower() + bytes(8))
    excess_bits = (8 * np.maximum(8 - (ends - starts), 0)).astype(np.uint64)
    head = windows[starts] << excess_bits
    tail = windows[np.maximum(starts, ends - 8)] << excess_bits
    return mix_bits(mix_bits(mix_bits(head >> excess_bits) + (tail >> excess_bits)))


def _count_repeated_ngrams(
    passage_ids: np.ndarray, word_hashes: np.ndarray, n: int, num_passages: int
) -> np.ndarray:
    """Count the word n-grams in each passage that already occurred earlier in that passage."""
    num_ngrams = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:num_ngrams]
    for offset in range(1, n):
        hashes = mix_bits(hashes.copy()) + word_hashes[offset : offset + num_ngrams]
    keys = passage_ids[:num_ngrams] << 40 | (hashes >> np.uint64(24)).astype(np.int64)
    keys = np.sort(keys[passage_ids[:num_ngrams] == passage_ids[n - 1 :]])
    return np.bincount(keys[~run_start_mask(keys)] >> 40, minlength=num_passages)
