"""Byte-pair merging on contiguous rank arrays.

Each word is stored as an array of tokens and an array of merge ranks, one per adjacent pair. Each
step merges the pair with the lowest rank and recomputes the two neighbouring ranks. Words with the
same token count are batched into a matrix so that the step is vectorized.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from batchyard.llm.arrays import lengths_to_offsets, mix_bits

LONGEST_SHORT_WORD = 64
_DELETED = -1


class MergeTable:
    """Open-addressing hash table from token pair to merge rank, with vectorized lookups."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        """Build the table from ``(left id, right id, merged id)`` rules in rank order."""
        left, right, self.merged = np.array(rules, np.int32).reshape(-1, 3).T.copy()
        self.never = len(rules)
        self._pairs = np.append(self._pair(left, right), np.uint64(0))
        self._slots = np.full(1 << (8 * len(rules)).bit_length(), self.never, np.int32)
        for rank, slot in enumerate(self._home(self._pairs[:-1]).tolist()):
            while self._slots[slot] != self.never:
                slot = (slot + 1) % len(self._slots)
            self._slots[slot] = rank

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each ``(left, right)`` pair, or ``never`` if no rule matches."""
        pairs = self._pair(left, right).ravel()
        slots = self._home(pairs)
        ranks = self._slots[slots]
        collisions = np.flatnonzero(
            (ranks != self.never) & (self._pairs[ranks] != pairs)
        )
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) % len(self._slots)
            ranks[collisions] = probed = self._slots[slots[collisions]]
            collisions = collisions[
                (probed != self.never) & (self._pairs[probed] != pairs[collisions])
            ]
        return ranks.reshape(left.shape)

    @staticmethod
    def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)

    def _home(self, pairs: np.ndarray) -> np.ndarray:
        return (mix_bits(pairs.copy()) >> np.uint64(36)).astype(np.int64) & (
            len(self._slots) - 1
        )


def merge_words(
    table: MergeTable, symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply the merge rules to concatenated words, lowest rank first and leftmost on a tie.

    Returns the concatenated tokens and each word's offset into them.
    """
    offsets = lengths_to_offsets(lengths)
    tokens = np.full(len(symbols), _DELETED, np.int32)
    is_long = lengths > LONGEST_SHORT_WORD
    _merge_short_words(
        table, symbols, offsets[:-1][~is_long], lengths[~is_long], tokens
    )
    for word_idx in np.flatnonzero(is_long):
        word_slice = slice(offsets[word_idx], offsets[word_idx + 1])
        tokens[word_slice] = _merge_long_word(table, symbols[word_slice])
    keep_mask = tokens != _DELETED
    return tokens[keep_mask], lengths_to_offsets(keep_mask)[offsets]


def _merge_short_words(
    table: MergeTable,
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    out: np.ndarray,
) -> None:
    """Merge short words into ``out``, batched by token count in descending order.

    After each merge, a word moves to the batch of words with one token fewer.
    """
    max_width = int(lengths.max(initial=1))
    out_offsets = np.empty(0, np.int64)
    tokens = np.empty((0, max_width), np.int32)
    ranks = np.empty((0, max(max_width - 1, 0)), np.int32)
    for width in range(max_width, 0, -1):
        columns = np.arange(width)
        new_starts = starts[lengths == width]
        new_tokens = symbols[new_starts[:, None] + columns]
        out_offsets = np.concatenate([out_offsets, new_starts])
        tokens = np.concatenate([tokens, new_tokens])
        if width == 1:
            out[out_offsets] = tokens[:, 0]
            return
        ranks = np.concatenate(
            [ranks, table.ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
        )

        merge_pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(ranks)), merge_pos]
        can_merge = min_ranks != table.never
        out[out_offsets[~can_merge, None] + columns] = tokens[~can_merge]

        keep_mask = (columns != merge_pos[:, None]) & can_merge[:, None]
        out_offsets = out_offsets[can_merge]
        merge_pos = merge_pos[can_merge]
        tokens = tokens[keep_mask].reshape(len(out_offsets), width - 1)
        ranks = ranks[keep_mask[:, :-1]].reshape(len(out_offsets), width - 2)
        tokens[np.arange(len(out_offsets)), merge_pos] = table.merged[
            min_ranks[can_merge]
        ]
        for neighbour in (merge_pos - 1, merge_pos):
            rows = np.flatnonzero((neighbour >= 0) & (neighbour < width - 2))
            pos = neighbour[rows]
            ranks[rows, pos] = table.ranks(tokens[rows, pos], tokens[rows, pos + 1])


def _merge_long_word(table: MergeTable, symbols: np.ndarray) -> np.ndarray:
    """Apply the merge rules to one long word in subquadratic time.

    Deleted tokens remain as tombstones, and ranks are scanned in blocks with cached minima.
    """
    size = len(symbols)
    block_size = math.isqrt(len(symbols)) + 1
    tokens = symbols.copy()
    ranks = np.full(block_size * block_size, table.never, np.int32)
    ranks[: size - 1] = table.ranks(tokens[:-1], tokens[1:])
    blocks = ranks.reshape(block_size, block_size)
    minima = blocks.min(axis=1)
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 1))
    rank_cache: dict[tuple[int, int], int] = {}

    def get_pair_rank(pos: int) -> int:
        if tokens[pos] == _DELETED or next_pos[pos] == size:
            return table.never
        pair = tokens.item(pos), tokens.item(next_pos[pos])
        if pair not in rank_cache:
            rank_cache[pair] = table.ranks(*np.array(pair)[:, None]).item()
        return rank_cache[pair]

    while minima[block_idx := int(minima.argmin())] != table.never:
        left = block_idx * block_size + int(blocks[block_idx].argmin())
        right = next_pos[left]
        tokens[left], tokens[right] = table.merged[ranks[left]], _DELETED
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        changed = [pos for pos in (prev_pos[left], left, right) if pos >= 0]
        for pos in changed:
            ranks[pos] = get_pair_rank(pos)
        for block_idx in {pos // block_size for pos in changed}:
            minima[block_idx] = blocks[block_idx].min()
    return tokens
