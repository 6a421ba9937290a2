"""Candidate duplicate windows in a block, which is a few megabytes of concatenated documents.

A window's anchor is its minimizer: the minimum hash of its byte n-grams. Identical windows have the
same anchor, and adjacent windows usually do too. A window whose anchor occurs in no other document
cannot be a duplicate, and the rest can be sent as contiguous runs to the task for their anchor.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from batchyard.llm.arrays import (
    sliding_uint64_view,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    mix_bits,
)
from batchyard.llm.suffix_sort import PADDING, min_per_group, find_repeated_windows

# Corpus-wide anchor classes.
UNIQUE, SHARED, HOT = range(3)
WINDOWS_PER_SORT = 1 << 18
WINDOWS_PER_HASH_BATCH = 1 << 15
WINDOWS_PER_LOAD = 32


class WindowSegments(NamedTuple):
    """Runs of consecutive windows to compare across blocks, sorted by routing key (``routes``).

    To avoid skew, a window with a hot anchor is routed by the hash of all its bytes, which spreads
    the anchor across all tasks. Among identical hot windows, only the first becomes a segment; the
    rest are recorded as local duplicates in ``echoes``.
    """

    routes: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    echoes: np.ndarray
    echo_originals: np.ndarray


def _hashes(data: bytes, starts: np.ndarray | slice, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each start offset."""
    uint64_view = sliding_uint64_view(data)
    hashes = np.uint64(length)
    for offset in range(0, length, 8):
        chunk = uint64_view[offset:][starts]
        excess_bytes = max(0, offset + 8 - length)
        hashes = mix_bits(
            hashes
            + (
                chunk & np.uint64(2**64 - 1 >> 8 * excess_bytes)
                if excess_bytes
                else chunk
            )
        )
    return hashes


class TextBlock:
    """Documents concatenated in ascending id order. Windows never cross document boundaries."""

    def __init__(self, doc_ids: np.ndarray, texts: Sequence[bytes], window: int):
        self.doc_ids, self.window = doc_ids, window
        self.data = b"".join([*texts, PADDING])
        self.offsets = lengths_to_offsets(
            np.fromiter(map(len, texts), np.int64, len(texts))
        )
        self._run_anchors, self._run_starts, self._run_windows = self._anchor_runs()
        self._firsts = np.flatnonzero(run_start_mask(self._run_anchors))

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the document containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct anchors, whether each is in multiple documents, and its load.

        Load measures an anchor's window count, in runs of at most ``WINDOWS_PER_LOAD``.
        """
        min_starts = np.minimum.reduceat(self._run_starts, self._firsts)
        max_starts = np.maximum.reduceat(self._run_starts, self._firsts)
        in_multiple_docs = min_starts != max_starts
        in_multiple_docs[in_multiple_docs] = self.text_at(
            min_starts[in_multiple_docs]
        ) != self.text_at(max_starts[in_multiple_docs])
        loads = np.add.reduceat(1 + self._run_windows // WINDOWS_PER_LOAD, self._firsts)
        return self._run_anchors[self._firsts], in_multiple_docs, loads

    def pieces(self, anchor_classes: np.ndarray) -> WindowSegments:
        """Return the candidate segments to sort, given the class of each anchor in ``anchors``."""
        anchor_classes = np.repeat(
            anchor_classes, np.diff(self._firsts, append=len(self._run_anchors))
        )
        # Sort by position so that every executor rebuilding this block gets the same segment order.
        shared_runs, hot_runs = (
            np.flatnonzero(anchor_classes == kind) for kind in (SHARED, HOT)
        )
        shared_runs, hot_runs = (
            runs[np.argsort(self._run_starts[runs])] for runs in (shared_runs, hot_runs)
        )
        hot_starts = concat_ranges(
            self._run_starts[hot_runs], self._run_windows[hot_runs]
        )
        canonical_starts = hot_starts.copy()
        for start in range(0, len(hot_starts), WINDOWS_PER_SORT):
            batch = canonical_starts[start : start + WINDOWS_PER_SORT]
            match_idx, is_group_start = find_repeated_windows(
                self.data, batch, self.window
            )
            batch[match_idx] = min_per_group(batch[match_idx], is_group_start)
        is_local_dup = canonical_starts != hot_starts
        deduped_starts = hot_starts[~is_local_dup]

        routing_keys = np.concatenate(
            [
                self._run_anchors[shared_runs],
                _hashes(self.data, deduped_starts, self.window),
            ]
        )
        starts = np.concatenate([self._run_starts[shared_runs], deduped_starts])
        window_counts = np.concatenate(
            [self._run_windows[shared_runs], np.ones_like(deduped_starts)]
        )
        order = np.argsort(routing_keys, stable=True)
        return WindowSegments(
            routing_keys[order],
            starts[order],
            window_counts[order],
            hot_starts[is_local_dup],
            canonical_starts[is_local_dup],
        )

    def covered(
        self, segments: WindowSegments, is_duplicate: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the merged spans to remove.

        ``is_duplicate`` flags each window in ``segments`` that also occurs under a smaller id.
        """
        segment_offsets = lengths_to_offsets(segments.windows)[:-1]
        is_run_start = run_start_mask(is_duplicate)
        is_run_start[segment_offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        lengths = np.diff(run_starts, append=len(is_run_start))
        run_starts, lengths = (
            run_starts[is_duplicate[run_starts]],
            lengths[is_duplicate[run_starts]],
        )
        segment_idx = np.searchsorted(segment_offsets, run_starts, "right") - 1
        starts = (
            segments.starts[segment_idx] + run_starts - segment_offsets[segment_idx]
        )

        local_dup_doc_ids = self.doc_ids[self.text_at(segments.echoes)]
        has_larger_id = (
            local_dup_doc_ids > self.doc_ids[self.text_at(segments.echo_originals)]
        )
        local_dup_starts = segments.echoes[
            has_larger_id | np.isin(segments.echo_originals, starts, kind="table")
        ]
        # Runs of windows are disjoint, so their starts and ends can be sorted independently.
        ends = (
            np.sort(np.concatenate([starts + lengths - 1, local_dup_starts]))
            + self.window
        )
        starts = np.sort(np.concatenate([starts, local_dup_starts]))
        is_span_start = run_start_mask(self.text_at(starts))
        is_span_start[1:] |= starts[1:] > ends[:-1]
        return starts[is_span_start], ends[np.roll(is_span_start, -1)]

    def _anchor_runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, start and window count of each run of windows sharing an anchor."""
        window = self.window
        num_bytes = int(self.offsets[-1])
        ngram_size = window // 16 * 8 or max(1, window // 2)
        ngrams_per_window = window - ngram_size + 1
        tail_lengths = np.minimum(np.diff(self.offsets), window - 1)
        is_valid_start = np.ones(num_bytes, bool)
        is_valid_start[concat_ranges(self.offsets[1:] - tail_lengths, tail_lengths)] = (
            False
        )

        # Anchor 0 is a sentinel for positions where a full window does not fit.
        end = max(0, num_bytes - window + 1)
        anchors, starts = [], []
        for start in range(0, end, WINDOWS_PER_HASH_BATCH):
            stop = min(start + WINDOWS_PER_HASH_BATCH, end)
            min_hashes = _hashes(
                self.data, slice(start, stop + ngrams_per_window - 1), ngram_size
            )
            width = 1
            while width < ngrams_per_window:
                step = min(width, ngrams_per_window - width)
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
                width = width + step
            boundaries = np.flatnonzero(
                run_start_mask(min_hashes) | run_start_mask(is_valid_start[start:stop])
            )
            anchors.append(
                (min_hashes[boundaries] | np.uint64(1))
                * is_valid_start[start + boundaries]
            )
            starts.append(start + boundaries)
        anchors = np.concatenate([*anchors, np.zeros(1, np.uint64)])
        starts = np.concatenate([*starts, [end]])
        boundaries = run_start_mask(anchors)
        anchors = anchors[boundaries]
        starts = starts[boundaries]

        valid_runs = np.flatnonzero(anchors)
        # Minimum hashes skew low, so rehash them to distribute anchors evenly across tasks.
        anchors = mix_bits(anchors[valid_runs])
        order = np.argsort(anchors)
        return (
            anchors[order],
            starts[valid_runs[order]],
            np.diff(starts)[valid_runs[order]],
        )
