"""A compact prefilter that rules out most texts before matching windows of a large test set.

An item's probes are word n-grams slightly shorter than a window, sampled at a stride such that
every window contains one. A text that matches no probe therefore matches no window. With 13-word
windows, probe hashes take two bytes per test set word, compared with hundreds for an automaton.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence, Set

import numpy as np
from xxhash import xxh3_64_intdigest

from batchyard.llm.arrays import mix_bits


def _hash_ngrams(words: Sequence[bytes], lengths: Set[int]) -> Iterator[np.ndarray]:
    """Yield the hashes of all n-grams for each n in ``lengths``, up to the number of words."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    hashes = np.zeros(len(words) + 1, np.uint64)
    for length in range(1, min(max(lengths, default=0), len(words)) + 1):
        hashes = mix_bits(hashes[:-1] + word_hashes[length - 1 :])
        if length in lengths:
            yield hashes.view(np.int64)


def compute_probes(words: Sequence[bytes], window: int) -> tuple[int, np.ndarray]:
    """Return an item's probe length and probe hashes. An empty item has no probes."""
    stride = max(1, window // 3)
    length = min(window - stride + 1, len(words))
    return length, next(_hash_ngrams(words, {length}), np.empty(0, np.int64))[::stride]


class WindowPrefilter:
    """Membership filter backed by sorted probe hashes and the distinct probe lengths."""

    def __init__(self, lengths: Iterable[int], hashes: np.ndarray):
        self._lengths = frozenset(lengths)
        self._hashes = np.sort(hashes)

    def may_match(self, words: Sequence[bytes]) -> bool:
        """Return whether the text may contain a probe, with no false negatives."""
        return any(
            (
                self._hashes.take(self._hashes.searchsorted(hashes), mode="clip")
                == hashes
            ).any()
            for hashes in _hash_ngrams(words, self._lengths)
        )
