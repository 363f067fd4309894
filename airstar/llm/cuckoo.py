"""Vectorized cuckoo filters over 64-bit hashes (Fan et al., 2014).

A filter has no false negatives and a false positive rate of about 1 in 10,000. Unlike a Bloom filter it supports
deletion, provided that only previously inserted hashes are removed.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from airstar.llm.blocks import lengths_to_offsets

SLOTS_PER_BUCKET = 4

_SLOT_DTYPE = np.dtype("<u2")
_EMPTY_SLOT = 0
_MAX_KICKS = 500


class FilterFullError(Exception):
    """Raised when a fingerprint cannot be placed. The fingerprint is lost, so the filter must be rebuilt."""


class CuckooFilter:
    def __init__(self, slots: bytes):
        self.buckets = (
            np.frombuffer(slots, _SLOT_DTYPE).reshape(-1, SLOTS_PER_BUCKET).copy()
        )

    @classmethod
    def holding(cls, hashes: np.ndarray) -> CuckooFilter:
        """Build a filter containing ``hashes``, with spare capacity for about as many more."""
        num_buckets = 2 << (len(hashes) // SLOTS_PER_BUCKET).bit_length()
        for growth_factor in (1, 2, 4, 8):
            cuckoo_filter = cls(
                bytes(
                    growth_factor
                    * num_buckets
                    * SLOTS_PER_BUCKET
                    * _SLOT_DTYPE.itemsize
                )
            )
            try:
                cuckoo_filter.insert(hashes)
            except FilterFullError:
                continue
            return cuckoo_filter
        raise FilterFullError(
            "The same hash is repeated more often than two buckets can hold."
        )

    def to_bytes(self) -> bytes:
        return self.buckets.tobytes()

    def insert(self, hashes: np.ndarray) -> None:
        """Insert hashes, one pending fingerprint per bucket per iteration. Full buckets evict a random entry."""
        mask = len(self.buckets) - 1
        rng = np.random.default_rng(0)
        fingerprints, buckets = _compute_fingerprints_and_buckets(hashes, mask)
        for _ in range(_MAX_KICKS):
            if len(fingerprints) == 0:
                return
            targets, indices = np.unique(buckets, return_index=True)
            is_free = self.buckets[targets] == _EMPTY_SLOT
            slots = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.integers(SLOTS_PER_BUCKET, size=len(targets)),
            )
            self.buckets[targets, slots], fingerprints[indices] = (
                fingerprints[indices],
                self.buckets[targets, slots],
            )
            buckets[indices] = _alternate_bucket(targets, fingerprints[indices], mask)
            fingerprints, buckets = (
                fingerprints[fingerprints != _EMPTY_SLOT],
                buckets[fingerprints != _EMPTY_SLOT],
            )
        raise FilterFullError

    def remove(self, hashes: np.ndarray) -> None:
        """Remove one copy of each hash's fingerprint. Colliding hashes each have their own copy."""
        mask = len(self.buckets) - 1
        fingerprints, buckets = _compute_fingerprints_and_buckets(hashes, mask)
        while len(fingerprints):
            in_bucket = (self.buckets[buckets] == fingerprints[:, None]).any(axis=1)
            buckets = np.where(
                in_bucket, buckets, _alternate_bucket(buckets, fingerprints, mask)
            )
            targets, indices = np.unique(buckets, return_index=True)
            matches = self.buckets[targets] == fingerprints[indices, None]
            if not matches.any(axis=1).all():
                raise KeyError("Only hashes that were inserted can be removed.")
            self.buckets[targets, matches.argmax(axis=1)] = _EMPTY_SLOT
            fingerprints = np.delete(fingerprints, indices)
            buckets = np.delete(buckets, indices)


class ShardedCuckooFilter:
    """Per-shard filters concatenated into one array for lookups. A shard without a filter is treated as empty."""

    def __init__(self, filters: Mapping[int, bytes], shards: int):
        self.shards = shards
        empty_bucket = bytes(SLOTS_PER_BUCKET * _SLOT_DTYPE.itemsize)
        buffers = [filters.get(shard, empty_bucket) for shard in range(shards)]
        self._buckets = np.frombuffer(b"".join(buffers), _SLOT_DTYPE).reshape(
            -1, SLOTS_PER_BUCKET
        )
        self._offsets = lengths_to_offsets(
            [len(buffer) // len(empty_bucket) for buffer in buffers]
        )

    def may_hold(self, shards: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        shard_offsets = self._offsets[shards]
        masks = np.diff(self._offsets)[shards] - 1
        fingerprints, buckets = _compute_fingerprints_and_buckets(hashes, masks)
        candidate_buckets = (
            np.stack([buckets, _alternate_bucket(buckets, fingerprints, masks)], axis=1)
            + shard_offsets[:, None]
        )
        return (self._buckets[candidate_buckets] == fingerprints[:, None, None]).any(
            axis=(1, 2)
        )


def _compute_fingerprints_and_buckets(
    hashes: np.ndarray, mask: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-zero fingerprint and primary bucket index of each hash."""
    return ((hashes >> 32) % np.iinfo(_SLOT_DTYPE).max + 1).astype(
        _SLOT_DTYPE
    ), hashes & mask


def _alternate_bucket(
    buckets: np.ndarray, fingerprints: np.ndarray, mask: int | np.ndarray
) -> np.ndarray:
    return buckets ^ ((fingerprints.astype(np.int64) * 0x9E3779B1 >> 15 | 1) & mask)
