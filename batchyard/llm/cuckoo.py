"""Cuckoo filters: approximate set membership with deletion, at about three bytes per hash.

See Fan, Andersen, Kaminsky and Mitzenmacher, "Cuckoo Filter: Practically Better Than Bloom"
(2014). There are no false negatives, and the false positive rate is about 1 in 10,000.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import numpy as np

SLOTS_PER_BUCKET = 4
INITIAL_LOAD = 0.85
MAX_EVICTIONS = 500
_EMPTY = 0

IntOrArray = int | np.ndarray


def _fingerprint(hashes: IntOrArray) -> IntOrArray:
    return (hashes >> 40) % 0xFFFF + 1


def _alternate_bucket(
    bucket: IntOrArray, fingerprint: IntOrArray, mask: IntOrArray
) -> IntOrArray:
    """Return an item's other candidate bucket, without needing its original hash."""
    return (bucket ^ (fingerprint * 0x9E3779B1 >> 8)) & mask


class CuckooFilter:
    """Cuckoo filter that stores signed 64-bit hashes as 16-bit fingerprints."""

    def __init__(self, data: bytes = b""):
        """Deserialize ``to_bytes`` output, or create an empty single-bucket filter if given none."""
        data = bytearray(data or 2 * SLOTS_PER_BUCKET)
        self.buckets = np.frombuffer(data, "<u2").reshape(-1, SLOTS_PER_BUCKET)
        self._mask = len(self.buckets) - 1

    @classmethod
    def holding(cls, hashes: Sequence[int]) -> CuckooFilter:
        """Build a filter containing ``hashes``, with spare capacity."""
        num_buckets = (
            1 << int(len(hashes) / SLOTS_PER_BUCKET / INITIAL_LOAD).bit_length()
        )
        while not all(
            map(
                (cuckoo_filter := cls(bytes(2 * SLOTS_PER_BUCKET * num_buckets))).add,
                hashes,
            )
        ):
            num_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        """Serialize the filter."""
        return self.buckets.tobytes()

    def add(self, item_hash: int) -> bool:
        """Insert a hash. If no slot is found, return False and leave the filter unchanged."""
        pending = _fingerprint(item_hash)
        if self._exchange(item_hash, _EMPTY, pending):
            return True
        rng = random.Random(item_hash)
        bucket = item_hash & self._mask
        evictions = []
        for _ in range(MAX_EVICTIONS):
            slot = bucket, rng.randrange(SLOTS_PER_BUCKET)
            pending, self.buckets[slot] = self.buckets.item(slot), pending
            evictions.append((slot, pending))
            bucket = _alternate_bucket(bucket, pending, self._mask)
            if self._replace(bucket, _EMPTY, pending):
                return True
        for slot, fingerprint in reversed(evictions):
            self.buckets[slot] = fingerprint
        return False

    def remove(self, item_hash: int) -> None:
        """Delete a hash. It must have been added, or a colliding entry may be deleted instead."""
        if not self._exchange(item_hash, _fingerprint(item_hash), _EMPTY):
            raise KeyError(item_hash)

    def _exchange(self, item_hash: int, old: int, new: int) -> bool:
        primary = item_hash & self._mask
        alternate = _alternate_bucket(primary, _fingerprint(item_hash), self._mask)
        return self._replace(primary, old, new) or self._replace(alternate, old, new)

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        slots = self.buckets[bucket].tolist()
        if old in slots:
            self.buckets[bucket, slots.index(old)] = new
        return old in slots


class ShardedFilter:
    """Concatenates serialized filters, one per shard, for vectorized membership lookups."""

    def __init__(self, shards: Sequence[bytes]):
        tables = [CuckooFilter(data).buckets for data in shards]
        sizes = np.array(list(map(len, tables)))
        self._buckets = np.concatenate(tables)
        self._starts = np.cumsum(sizes) - sizes
        self._masks = sizes - 1

    def may_contain(self, shards: IntOrArray, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is False where a hash is definitely not in its shard."""
        starts = self._starts[shards]
        masks = self._masks[shards]
        primary = hashes & masks
        fingerprints = _fingerprint(hashes)
        bucket_indices = np.stack(
            [
                primary + starts,
                _alternate_bucket(primary, fingerprints, masks) + starts,
            ],
            1,
        )
        return (self._buckets[bucket_indices] == fingerprints[:, None, None]).any(
            axis=(1, 2)
        )
