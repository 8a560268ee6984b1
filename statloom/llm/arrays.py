"""NumPy helpers for runs, ranges and hashes."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

import numpy as np


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offsets of consecutive ranges, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open spans and return them in ascending order. Adjacent spans are not merged."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] >= max_ends[:-1]
    return starts[is_start], max_ends[np.roll(is_start, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to well-distributed 64-bit hashes with a bijective mixing function."""
    # Constants from the SplitMix64 generator.
    mixed = values.astype(np.uint64)
    mixed += 0x9E3779B97F4A7C15
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash per row across equal-length integer columns."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = mix64(hashes ^ column.astype(np.uint64, copy=False))
    return hashes


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash for each shingle of ``width`` consecutive values."""
    return hash_columns(
        words[offset : max(len(words) - width + 1, 0) + offset]
        for offset in range(width)
    )


def hamming_ball(bits: Iterable[int], radius: int) -> np.ndarray:
    """Return all bitmasks with at most ``radius`` of the given bit positions set."""
    bit_masks = [1 << bit for bit in bits]
    return np.array(
        [
            sum(subset)
            for n in range(radius + 1)
            for subset in combinations(bit_masks, n)
        ],
        np.uint64,
    )
