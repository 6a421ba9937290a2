"""Depth-limited suffix sort for finding duplicate windows in a byte string."""

from __future__ import annotations

import numpy as np

from batchyard.llm.arrays import sliding_uint64_view, concat_ranges, run_start_mask

DIGIT_BYTES = 8
PADDING = bytes(DIGIT_BYTES)


def find_repeated_windows(
    data: bytes, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the suffixes at ``starts`` that share their first ``depth`` bytes with another one.

    Returns their indices into ``starts``, sorted by that prefix, and a mask marking the start of
    each group of equal prefixes. ``data`` must end with ``PADDING``.

    Uses an MSD radix sort. Each pass reads the next digit of every suffix and reorders only the
    groups whose digits differ. Singleton groups cannot be duplicates and are dropped, and bytes
    beyond ``depth`` are never compared.
    """
    digit_view = sliding_uint64_view(data)
    indices = np.arange(len(starts) if len(starts) > 1 else 0)
    starts = starts[indices]
    is_group_start = indices == 0
    for offset in range(0, depth, DIGIT_BYTES):
        digits = digit_view[offset:][starts]
        if excess_bytes := max(0, offset + DIGIT_BYTES - depth):
            digits &= np.uint64(2**64 - 1 >> 8 * excess_bytes)
        mismatches = np.flatnonzero(run_start_mask(digits) & ~is_group_start)
        if not len(mismatches):
            continue
        group_offsets = np.append(np.flatnonzero(is_group_start), len(is_group_start))
        split_groups = np.searchsorted(group_offsets, mismatches) - 1
        split_groups = split_groups[run_start_mask(split_groups)]
        sizes = group_offsets[split_groups + 1] - group_offsets[split_groups]
        positions = concat_ranges(group_offsets[split_groups], sizes)
        order = positions[
            _argsort_by_group_and_digit(
                np.repeat(split_groups, sizes), digits[positions].byteswap()
            )
        ]
        indices[positions], starts[positions] = indices[order], starts[order]
        is_group_start[positions] |= run_start_mask(digits[order])
        has_match = ~(is_group_start & np.roll(is_group_start, -1))
        indices = indices[has_match]
        starts = starts[has_match]
        is_group_start = is_group_start[has_match]
    return indices, is_group_start


def min_per_group(values: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
    """Return, for each element, the minimum value of its contiguous group."""
    starts = np.flatnonzero(is_group_start)
    return np.repeat(
        np.minimum.reduceat(values, starts), np.diff(starts, append=len(is_group_start))
    )


def _argsort_by_group_and_digit(groups: np.ndarray, digits: np.ndarray) -> np.ndarray:
    """Argsort by (group, digit) using two numeric sorts, several times faster than ``lexsort``."""
    digit_order = np.argsort(digits)
    if groups[0] == groups[-1]:
        return digit_order
    return digit_order[
        np.sort(groups[digit_order] << 32 | np.arange(len(groups))) & 0xFFFFFFFF
    ]
