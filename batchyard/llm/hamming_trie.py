"""Hamming-distance self-join of 64-bit keys using a binary trie."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from batchyard.llm.arrays import run_start_mask

PAIRS_AT_ONCE = 1 << 16


class _Trie(NamedTuple):
    """Path-compressed trie with one array entry per node. Each node has zero or two children."""

    first: np.ndarray
    """Index of the node's first key, whose leading bits are the node's prefix."""
    below: np.ndarray
    """Mask of the suffix bits after that prefix; zero for a leaf."""
    child: np.ndarray
    """Index of the 0-bit child. The 1-bit child is at the next index."""


def _build_trie(keys: np.ndarray, prefix_bits: int) -> _Trie:
    starts = np.flatnonzero(run_start_mask(keys >> np.uint64(64 - prefix_bits)))
    ends = np.append(starts[1:], len(keys))
    levels, num_nodes = [], 0
    while len(starts):
        suffix_mask = keys[starts] ^ keys[ends - 1]
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_mask |= suffix_mask >> np.uint64(shift)
        is_internal = suffix_mask > 0
        num_nodes += len(starts)
        levels.append(
            (starts, suffix_mask, num_nodes + 2 * (np.cumsum(is_internal) - 1))
        )
        starts = starts[is_internal]
        ends = ends[is_internal]
        splits = np.searchsorted(
            keys, keys[ends - 1] & ~(suffix_mask[is_internal] >> np.uint64(1))
        )
        starts = np.stack([starts, splits], 1).ravel()
        ends = np.stack([splits, ends], 1).ravel()
    return _Trie(*map(np.concatenate, zip(*levels)))


def find_pairs_within_distance(
    keys: np.ndarray, prefix_bits: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of keys that share ``prefix_bits`` leading bits and are within ``max_distance``.

    ``keys`` must be sorted, distinct and non-empty; each pair is yielded once, as indices. Nodes
    are traversed in pairs, starting from every sibling pair. Once the Hamming distance between two
    prefixes exceeds ``max_distance``, the pair is pruned along with its subtrees. The traversal is
    depth-first over batches of pairs, so memory stays bounded regardless of the number of pairs.
    """
    trie = _build_trie(keys, prefix_bits)
    node_keys = keys[trie.first]
    left_children = trie.child[trie.below > 0]
    stack = [(left_children, left_children + 1)]
    while stack:
        left, right = stack.pop()
        left_mask = trie.below[left]
        right_mask = trie.below[right]
        suffix_mask = left_mask | right_mask
        within_distance = (
            np.bitwise_count((node_keys[left] ^ node_keys[right]) & ~suffix_mask)
            <= max_distance
        )
        is_match = within_distance & (suffix_mask == 0)
        if is_match.any():
            yield trie.first[left[is_match]], trie.first[right[is_match]]

        to_expand = np.flatnonzero(within_distance & ~is_match)
        left = left[to_expand]
        right = right[to_expand]
        expand_left = (left_mask >= right_mask)[to_expand]
        child = trie.child[np.where(expand_left, left, right)]
        unexpanded = np.where(expand_left, right, left)
        left = np.concatenate([child, child + 1])
        right = np.concatenate([unexpanded, unexpanded])
        for start in range(0, len(left), PAIRS_AT_ONCE):
            batch = slice(start, start + PAIRS_AT_ONCE)
            stack.append((left[batch], right[batch]))
