"""MinHash values for all long subsequences of a text in linear space.

A text's smallest shingle hash is the MinHash of every subsequence containing it, and the same holds recursively on
either side. Each node of the Cartesian tree over the shingle hashes is therefore a *compact window*: a (left,
centre, right) triple representing all subsequences within those bounds that contain the centre. For subsequences
of at least t shingles, a text of n shingles has only about 2n / t such nodes (Peng, Wang and Deng, 2023).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from statloom.llm.arrays import (
    mix64,
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
    shingle_hashes,
)
from statloom.llm.words import TokenizedTexts

_LOW_32_MASK = (1 << 32) - 1
# Multiplying positions by an odd number is invertible and breaks ties in pseudorandom order, which keeps
# the tree shallow for repetitive text.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)


@dataclass(frozen=True)
class PassageRule:
    """Near-duplicate criteria: passages of at least ``min_words`` whose shingle sets reach a Jaccard ``similarity``.

    A pair is a candidate if ``min_matches`` of ``n_hashes`` MinHash values match. With the defaults, recall is 99%
    at the minimum length and similarity, higher for longer or more similar pairs, and 100% for exact duplicates.

    For phrases shared by many documents, a pair must also match on all ``band_hashes`` extra MinHash values in one of
    ``n_bands`` LSH bands. With the defaults, 99.9% of those threshold pairs pass, versus 1% of pairs half as similar.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    n_hashes: int = 8
    min_matches: int = 4
    n_bands: int = 64
    band_hashes: int = 10

    @property
    def min_shingles(self) -> int:
        return self.min_words - self.shingle_words + 1

    def windows(self, texts: list[bytes]) -> Iterator[list[np.ndarray]]:
        """Yield the compact windows of ``texts`` for each hash function.

        Each window has a MinHash, a text index, a centre, and the offsets back from the centre to the starts of its
        first and last minimum-length subsequences. Longer passages are detected as runs of these subsequences.
        """
        words = TokenizedTexts.of(texts)
        shingles = shingle_hashes(words.hashes(), self.shingle_words)
        starts = words.bounds[:-1]
        ends = words.bounds[1:] - self.shingle_words + 1
        tie_breakers = _tie_breakers(len(shingles), starts)
        for multiplier in mix64(np.arange(self.n_hashes)) | 1:
            hashes = shingles * multiplier
            text_ids, left, centre, right = cartesian_nodes(
                hashes, starts, ends, self.min_shingles, tie_breakers
            )
            first = np.maximum(left, centre - self.min_shingles + 1)
            last = np.minimum(centre, right - self.min_shingles)
            yield [
                mix64(hashes[centre]),
                text_ids,
                centre - starts[text_ids],
                centre - first,
                centre - last,
            ]

    def band_windows(
        self, shingles: np.ndarray, starts: np.ndarray
    ) -> Iterator[list[np.ndarray]]:
        """For each LSH band, intersect its hashes' compact windows over the subsequences at sorted ``starts``.

        Each resulting window has a band signature and the indices of the first and last start that share it.
        """
        follows_gap = np.diff(starts, prepend=-2) > 1
        hash_ids = self.n_hashes + np.arange(self.n_bands * self.band_hashes)
        for multipliers in mix64(hash_ids).reshape(self.n_bands, -1) | 1:
            hashes = (multipliers[:, None] * shingles >> 32).astype(np.uint32)
            signatures = (
                multipliers[:, None] * sliding_minima(hashes, self.min_shingles)
            ).sum(axis=0)[starts]
            first = np.flatnonzero(run_start_mask(signatures) | follows_gap)
            yield [signatures[first], first, np.append(first[1:], len(starts)) - 1]

    def supported(
        self,
        text_ids: np.ndarray,
        firsts: np.ndarray,
        lasts: np.ndarray,
        sources: np.ndarray,
    ) -> np.ndarray:
        """Flag windows with a subsequence that could match the window's source on ``min_matches`` MinHash values.

        Windows must be grouped by text. A window's source is the earliest document with its MinHash. The source may
        also contain hashes first seen in earlier documents, such as those of common phrases, so these count as
        possible matches too. It cannot contain hashes first seen in later documents.
        """
        offsets = np.cumsum(run_start_mask(text_ids)) << 32
        source_ranks = np.unique(sources, return_inverse=True)[1]
        # The match count only increases at window starts, so other subsequences need not be checked.
        starts, low = np.unique(offsets + firsts, return_inverse=True)
        n_starts = np.searchsorted(starts, offsets + lasts, side="right") - low
        window_ids = np.repeat(np.arange(len(text_ids)), n_starts)
        start_ids = concat_ranges(low, n_starts)
        sort_keys = start_ids << 32 | source_ranks[window_ids]
        bounds = lengths_to_offsets(np.bincount(start_ids))
        threshold_keys = np.sort(sort_keys).take(
            bounds[:-1] + self.min_matches - 1, mode="clip"
        )
        is_supported = (np.diff(bounds) >= self.min_matches)[start_ids] & (
            sort_keys >= threshold_keys[start_ids]
        )
        return np.bincount(window_ids[is_supported], minlength=len(text_ids)) > 0


def cartesian_nodes(
    hashes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    min_length: int,
    tie_breakers: np.ndarray | None = None,
) -> np.ndarray:
    """Find the Cartesian tree nodes spanning at least ``min_length`` for sorted, disjoint ranges of ``hashes``.

    Returns four rows: each node's range index, left bound, centre and exclusive right bound. All trees are
    built together, level by level, ordered by the upper 32 bits of the hashes.
    """
    sort_keys = np.append(hashes, np.uint64(0))
    sort_keys.view("<u4")[:-2:2] = (
        _tie_breakers(len(hashes), starts) if tie_breakers is None else tie_breakers
    )
    # Keep ranges in descending order so that reduceat skips the gaps between them.
    level = np.stack([np.arange(len(starts)), starts, ends])[:, ::-1]
    nodes = [np.empty((4, 0), np.int64)]
    while (level := level[:, level[2] - level[1] >= min_length]).size:
        tree, left, right = level
        min_keys = np.minimum.reduceat(sort_keys, level[1:].T.ravel())[::2]
        centre = starts[tree] + (
            min_keys * _HASH_MULTIPLIER_INVERSE & _LOW_32_MASK
        ).view(np.int64)
        nodes.append(np.stack([tree, left, centre, right]))
        level = np.stack(
            [[tree, centre + 1, right], [tree, left, centre]], axis=2
        ).reshape(3, -1)
    return np.hstack(nodes)


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each sliding window of ``width`` values along each row."""
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:, :-step], values[:, step:])
        covered = covered + step
    return values


def _tie_breakers(size: int, starts: np.ndarray) -> np.ndarray:
    """Return the lower 32 bits of each position's sort key, which reversibly encode its offset within its range."""
    lengths = np.diff(np.minimum(starts, size), append=size)
    return (np.arange(size) - np.repeat(starts, lengths)).astype(np.uint32) * np.uint32(
        _HASH_MULTIPLIER
    )
