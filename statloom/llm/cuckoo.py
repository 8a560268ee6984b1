"""A cuckoo filter with vectorized insertion, deletion and lookup of 64-bit keys."""

from __future__ import annotations

import numpy as np

from statloom.llm.arrays import mix64

SLOTS_PER_BUCKET = 4
MAX_STEPS = 500


class FilterFullError(RuntimeError):
    """Raised when insertion finds no free slot. Existing keys may have been evicted, so the filter must be rebuilt."""


class CuckooFilter:
    """Stores a 16-bit fingerprint per key in one of two buckets. The false positive rate is about 1 in 10,000."""

    def __init__(self, slots: bytes):
        self._slots = np.frombuffer(slots, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy()

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """Build a filter from distinct, uniformly distributed keys, with capacity for about twice as many."""
        n_buckets = 1 << max(4, (2 * len(keys) // SLOTS_PER_BUCKET).bit_length())
        while True:
            cuckoo_filter = cls(bytes(2 * SLOTS_PER_BUCKET * n_buckets))
            try:
                cuckoo_filter.add(keys)
            except FilterFullError:
                n_buckets *= 2
            else:
                return cuckoo_filter

    def to_bytes(self) -> bytes:
        """Serialize the filter to the format accepted by the constructor."""
        return self._slots.tobytes()

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False positives are possible, but false negatives are not."""
        buckets, fingerprints = self._place(keys)
        candidates = np.hstack(
            [self._slots[buckets], self._slots[self._other(buckets, fingerprints)]]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def add(self, keys: np.ndarray) -> None:
        """Insert keys, one per bucket per iteration. A full bucket evicts a fingerprint to its alternate bucket."""
        buckets, fingerprints = self._place(keys)
        for attempt in range(MAX_STEPS):
            if not len(fingerprints):
                return
            targets, first_idx = np.unique(buckets, return_index=True)
            is_free = self._slots[targets] == 0
            eviction_slots = (mix64(targets + (attempt << 32)) % SLOTS_PER_BUCKET).view(
                np.int64
            )
            slots = np.where(
                is_free.any(axis=1), is_free.argmax(axis=1), eviction_slots
            )
            self._slots[targets, slots], fingerprints[first_idx] = (
                fingerprints[first_idx],
                self._slots[targets, slots],
            )
            buckets[first_idx] = self._other(targets, fingerprints[first_idx])
            buckets = buckets[fingerprints != 0]
            fingerprints = fingerprints[fingerprints != 0]
        raise FilterFullError(f"{len(fingerprints):,} keys found no slot")

    def remove(self, keys: np.ndarray) -> None:
        """Remove previously added keys. Removing a key that was never added may delete another key's fingerprint."""
        buckets, fingerprints = self._place(keys)
        for _ in range(2):
            # Keys with the same fingerprint may share a bucket, so remove exactly one copy per key.
            for slot in range(SLOTS_PER_BUCKET):
                matches = np.flatnonzero(self._slots[buckets, slot] == fingerprints)
                matched_buckets, first_idx = np.unique(
                    buckets[matches], return_index=True
                )
                self._slots[matched_buckets, slot] = 0
                buckets = np.delete(buckets, matches[first_idx])
                fingerprints = np.delete(fingerprints, matches[first_idx])
            buckets = self._other(buckets, fingerprints)
        if len(fingerprints):
            raise KeyError(f"{len(fingerprints):,} keys were not in the filter")

    def _place(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = keys.view(np.uint64)
        return (keys % len(self._slots)).view(np.int64), np.maximum(
            keys >> 48, 1
        ).astype(np.uint16)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (mix64(fingerprints) % len(self._slots)).view(np.int64)
