"""Select rare shingles of a subsequence as probes, so that every matching source contains at least one of them.

A matching source lacks only a few of a subsequence's shingles, so it contains one of the rarest few (prefix filtering).
It also contains the first and last shingles. Probing with either choice finds all sources, without generating pairs
for the many documents that only share a common phrase.
"""

from __future__ import annotations

import numpy as np

from statloom.llm.compact_windows import PassageRule


def choose_probes(
    keys: np.ndarray, frequencies: np.ndarray, starts: np.ndarray, rule: PassageRule
) -> list[np.ndarray]:
    """Select probe shingles for the subsequences at ascending ``starts``. ``frequencies`` is 0 for an unseen shingle.

    Returns each probe's position, whether only sources flagged by :func:`near_recurrence` matter for it, and the first
    and last start it covers. A source with repeated shingles has fewer distinct ones, so it can match while lacking
    more of the query's shingles.
    """
    width = rule.min_shingles
    is_seen = frequencies > 0
    starts = starts[is_seen[starts] & is_seen[starts + width - 1]]
    frequency_order = np.lexsort((keys, frequencies))
    positions = frequency_order[
        np.sort(np.argsort(frequency_order)[starts[:, None] + np.arange(width)])
    ]
    is_distinct = np.ones(positions.shape, bool)
    is_distinct[:, 1:] = np.diff(keys[positions]) != 0
    rank = np.cumsum(is_distinct, axis=1) - 1
    size = is_distinct.sum(axis=1, keepdims=True)
    is_probe = (
        is_distinct & is_seen[positions] & ((size - rank) / size >= rule.similarity)
    )
    repetitive_only = (size - rank) / (width + rank) < rule.similarity

    rarer_endpoint = np.where(
        frequencies[starts] <= frequencies[starts + width - 1],
        starts,
        starts + width - 1,
    )
    use_endpoint = frequencies[rarer_endpoint] < (
        frequencies[positions] * (is_probe & ~repetitive_only)
    ).max(axis=1)
    (
        positions[use_endpoint, 0],
        is_probe[use_endpoint],
        repetitive_only[use_endpoint],
    ) = (rarer_endpoint[use_endpoint], np.arange(width) == 0, False)

    encoded_probes = (2 * positions + repetitive_only)[is_probe]
    query_starts = np.repeat(starts, is_probe.sum(axis=1))
    probes, first = np.unique(encoded_probes, return_index=True)
    last = np.unique(encoded_probes[::-1], return_index=True)[1]
    return [probes // 2, probes % 2 == 1, query_starts[first], query_starts[::-1][last]]


def near_recurrence(keys: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the positions that may fall in a window of ``width`` keys containing a duplicate."""
    order = np.argsort(keys, kind="stable")
    positions = np.arange(len(keys))
    repeat_pos = np.sort(
        order[1:][(np.diff(keys[order]) == 0) & (np.diff(order) < width)]
    )
    return np.searchsorted(
        repeat_pos, positions - width, side="right"
    ) < np.searchsorted(repeat_pos, positions + width)
