"""Vectorized exact comparison of candidate passage pairs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from statloom.llm.arrays import mix64, lengths_to_offsets, run_start_mask, concat_ranges
from statloom.llm.compact_windows import PassageRule

PAIRS_PER_BATCH = 1 << 14


class PassageMatches(NamedTuple):
    """Matching passages in columnar form, with the index of each run ``pair`` and the word spans in both runs."""

    pair: np.ndarray
    start: np.ndarray
    end: np.ndarray
    source_start: np.ndarray
    source_end: np.ndarray
    similarity: np.ndarray
    verbatim: np.ndarray


def find_all_matches(
    ours: Sequence[np.ndarray], theirs: Sequence[np.ndarray], rule: PassageRule
) -> Iterator[PassageMatches]:
    """Yield the results of :func:`find_greedy_matches`, then passages covering the minimum-length matches it misses.

    Like any passage, a minimum-length match begins and ends with a shingle present in both runs.
    """
    numbers, offsets, pair_ids = _encode_shingles(ours, theirs)
    occurrences = _occurrences(numbers, offsets[len(ours)])
    deltas = np.zeros(offsets[len(ours)] + 1, np.int64)
    for matches in _match_greedily(numbers, offsets, pair_ids, occurrences, rule):
        np.add.at(deltas, offsets[matches.pair] + matches.start, 1)
        np.add.at(deltas, offsets[matches.pair] + matches.end - rule.min_words + 1, -1)
        yield matches
    starts, source_starts = _find_similar_subsequences(
        numbers, offsets, occurrences, np.cumsum(deltas[:-1]) == 0, rule
    )
    if len(starts):
        merged = _merge_subsequences(
            numbers, starts, source_starts, rule.min_shingles - 1, rule
        )
        start, source_start, length, similarity, verbatim = map(np.array, zip(*merged))
        pair = pair_ids[start]
        n_words = length + rule.shingle_words - 1
        start = start - offsets[pair]
        source_start = source_start - offsets[len(ours) + pair]
        yield PassageMatches(
            pair,
            start,
            start + n_words,
            source_start,
            source_start + n_words,
            similarity,
            verbatim,
        )


def find_greedy_matches(
    ours: Sequence[np.ndarray], theirs: Sequence[np.ndarray], rule: PassageRule
) -> Iterator[PassageMatches]:
    """Greedily find long matches between paired query (``ours``) and source (``theirs``) runs of shingle hashes.

    Both runs are trimmed to begin and end with a shared shingle. If they still do not match, the query is split at
    its longest gap of unshared shingles and each segment is retried.
    """
    numbers, offsets, pair_ids = _encode_shingles(ours, theirs)
    return _match_greedily(
        numbers, offsets, pair_ids, _occurrences(numbers, offsets[len(ours)]), rule
    )


def _match_greedily(
    numbers: np.ndarray,
    offsets: np.ndarray,
    pair_ids: np.ndarray,
    occurrences: Sequence[np.ndarray],
    rule: PassageRule,
) -> Iterator[PassageMatches]:
    (prev_pos, shared, source_first, source_last), n_pairs = (
        occurrences,
        len(offsets) // 2,
    )
    gaps = np.diff(shared)

    def count_distinct(positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return _reduce_segments(
            np.add,
            prev_pos[positions]
            < np.repeat(positions[lengths_to_offsets(lengths)[:-1]], lengths),
            lengths,
        )

    # Each segment is an index range into the shared positions.
    segments = np.searchsorted(shared, [offsets[:n_pairs], offsets[1 : n_pairs + 1]])
    segments = segments[:, segments[0] < segments[1]]
    while (
        segments := segments[
            :, shared[segments[1] - 1] - shared[segments[0]] + 1 >= rule.min_shingles
        ]
    ).size:
        low, high = segments
        indices = concat_ranges(low, high - low)
        start = shared[low]
        length = shared[high - 1] - shared[low] + 1
        source_start = _reduce_segments(np.minimum, source_first[indices], high - low)
        source_length = (
            _reduce_segments(np.maximum, source_last[indices], high - low)
            - source_start
            + 1
        )
        query_pos = concat_ranges(start, length)
        source_pos = concat_ranges(source_start, source_length)

        n_shared = count_distinct(shared[indices], high - low)
        similarity = n_shared / (
            count_distinct(query_pos, length)
            + count_distinct(source_pos, source_length)
            - n_shared
        )
        is_equal = numbers[query_pos] == numbers.take(
            concat_ranges(source_start, length), mode="clip"
        )
        verbatim = _reduce_segments(np.logical_and, is_equal, length) & (
            length == source_length
        )
        is_match, pair = (similarity >= rule.similarity) & (
            source_length >= rule.min_shingles
        ), pair_ids[start]
        start = start - offsets[pair]
        source_start = source_start - offsets[n_pairs + pair]
        tail = rule.shingle_words - 1
        spans = (
            start,
            start + length + tail,
            source_start,
            source_start + source_length + tail,
        )
        yield PassageMatches(
            *(field[is_match] for field in (pair, *spans, similarity, verbatim))
        )

        low, high = segments[:, ~is_match & (length > high - low)]
        split = _find_widest_gaps(gaps, low, high - low - 1) + 1
        segments = np.hstack([[low, split], [split, high]])


def _encode_shingles(
    ours: Sequence[np.ndarray], theirs: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return dictionary-encoded shingles (query runs, then source runs), run offsets and each position's pair index."""
    runs = [*ours, *theirs]
    offsets = lengths_to_offsets(list(map(len, runs)))
    pair_ids = np.repeat(np.tile(np.arange(len(ours)), 2), np.diff(offsets))
    # Add the pair index to each hash so that the same shingle gets a different code in each pair.
    numbers = (
        pa.array(np.concatenate(runs).view(np.int64) + pair_ids)
        .dictionary_encode()
        .indices.to_numpy()
    )
    return numbers, offsets, pair_ids


def _find_similar_subsequences(
    numbers: np.ndarray,
    offsets: np.ndarray,
    occurrences: Sequence[np.ndarray],
    query_mask: np.ndarray,
    rule: PassageRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and source start positions of minimum-length matches that start within ``query_mask``.

    Each query is compared with the source subsequences that contain its first shingle, aligned ones first.
    """
    width = rule.min_shingles
    n_ours = len(query_mask)
    positions = np.arange(len(numbers))
    prev_pos, shared, _, _ = occurrences
    is_shared = (np.bincount(numbers[shared], minlength=len(numbers)) > 0)[numbers]
    in_bounds = positions + width <= np.repeat(offsets[1:], np.diff(offsets))

    def count_distinct(selected: np.ndarray) -> np.ndarray:
        first_start = np.maximum(prev_pos[selected], selected - width) + 1
        return np.cumsum(
            np.subtract(
                *(
                    np.bincount(pos, minlength=len(numbers) + 1)
                    for pos in (first_start, selected + 1)
                )
            )
        )

    sizes = count_distinct(positions)
    n_shared = count_distinct(positions[is_shared])
    eligible = in_bounds & (n_shared[:-1] / sizes[:-1] >= rule.similarity)
    starts = shared[(query_mask & eligible[:n_ours])[shared]]
    starts = starts[is_shared[starts + width - 1]]

    # Deduplicate source subsequences with the same shingles, which are common in repetitive text.
    source_starts = n_ours + np.flatnonzero(eligible[n_ours:])
    prefix_sums = lengths_to_offsets(mix64(numbers).view(np.int64))
    source_starts = source_starts[
        np.sort(
            np.unique(
                prefix_sums[source_starts + width] - prefix_sums[source_starts],
                return_index=True,
            )[1]
        )
    ]
    matched_source = np.full(n_ours, len(numbers))
    for shift in range(width):
        if not len(starts):
            break
        is_probe = np.zeros(len(numbers), bool)
        is_probe[numbers[starts]] = True
        candidates = source_starts[is_probe[numbers[source_starts + shift]]]
        for query, source in _iter_equal_pairs(
            numbers[starts], numbers[candidates + shift]
        ):
            query, source = starts[query], candidates[source]
            max_shared = np.minimum(n_shared[query], n_shared[source])
            may_match = (
                max_shared / (sizes[query] + sizes[source] - max_shared)
                >= rule.similarity
            )
            query = query[may_match]
            source = source[may_match]
            subsequences = sliding_window_view(numbers, width)
            n_union = 1 + np.count_nonzero(
                np.diff(
                    np.sort(np.hstack([subsequences[query], subsequences[source]]))
                ),
                1,
            )
            is_match = (
                sizes[query] + sizes[source] - n_union
            ) / n_union >= rule.similarity
            np.minimum.at(matched_source, query[is_match], source[is_match])
        min_union = sizes[starts] + np.maximum(
            sizes[source_starts].min(initial=width) - n_shared[starts], 0
        )
        starts = starts[
            (matched_source[starts] == len(numbers))
            & (n_shared[starts] / min_union >= rule.similarity)
        ]
    starts = np.flatnonzero(matched_source < len(numbers))
    return starts, matched_source[starts]


def _iter_equal_pairs(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Equi-join two arrays, yielding the matching index pairs in batches of about ``PAIRS_PER_BATCH``."""
    order = np.argsort(right)
    low, high = (
        np.searchsorted(right[order], left, side) for side in ("left", "right")
    )
    batch_starts = np.flatnonzero(
        run_start_mask(np.cumsum(high - low) // PAIRS_PER_BATCH)
    )
    for start, end in pairwise([*batch_starts.tolist(), len(left)]):
        counts = high[start:end] - low[start:end]
        yield np.repeat(np.arange(start, end), counts), order[
            concat_ranges(low[start:end], counts)
        ]


def _merge_subsequences(
    numbers: np.ndarray,
    starts: np.ndarray,
    source_starts: np.ndarray,
    max_gap: int,
    rule: PassageRule,
) -> Iterator[tuple[int, int, int, float, bool]]:
    """Merge matching subsequences that have the same shift and start at most ``max_gap`` apart.

    Yields ``(start, source_start, length, similarity, verbatim)``. A merged span below the similarity threshold is
    retried with a smaller ``max_gap``, eventually falling back to the individual subsequences.
    """
    splits = (
        np.flatnonzero(
            (np.diff(starts) > max_gap) | (np.diff(starts - source_starts) != 0)
        )
        + 1
    )
    for low, high in pairwise([0, *splits.tolist(), len(starts)]):
        length = starts[high - 1] - starts[low] + rule.min_shingles
        query, source = (
            numbers[start : start + length].tolist()
            for start in (starts[low], source_starts[low])
        )
        similarity = len({*query} & {*source}) / len({*query, *source})
        if similarity >= rule.similarity:
            yield starts[low], source_starts[low], length, similarity, query == source
        else:
            yield from _merge_subsequences(
                numbers, starts[low:high], source_starts[low:high], max_gap // 2, rule
            )


def _occurrences(
    numbers: np.ndarray, n_ours: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Index the occurrences of dense, zero-based codes: ``n_ours`` query positions followed by the source positions.

    Returns the previous position with the same code (or -1) for each position; the query positions whose code also
    occurs in the source; and, for each of those, the first and last source position with that code.
    """
    packed = np.sort(numbers.astype(np.int64) << 32 | np.arange(len(numbers)))
    positions = packed & 0xFFFFFFFF
    is_first = run_start_mask(packed >> 32)
    prev_pos = np.empty_like(positions)
    prev_pos[positions] = np.where(is_first, -1, np.roll(positions, 1))
    last = positions[np.roll(is_first, -1)]
    first = np.empty_like(last)
    source_firsts = n_ours + np.flatnonzero(prev_pos[n_ours:] < n_ours)
    first[numbers[source_firsts]] = source_firsts
    shared = np.flatnonzero(last[numbers[:n_ours]] >= n_ours)
    return prev_pos, shared, first[numbers[shared]], last[numbers[shared]]


def _find_widest_gaps(
    gaps: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the index of the widest gap in each range. Ties go to the middle one to keep splits balanced."""
    indices = concat_ranges(starts, lengths)
    is_widest = gaps[indices] == np.repeat(
        _reduce_segments(np.maximum, gaps[indices], lengths), lengths
    )
    n_widest = _reduce_segments(np.add, is_widest, lengths)
    return indices[is_widest][lengths_to_offsets(n_widest)[:-1] + n_widest // 2]


def _reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Reduce each consecutive segment of ``values`` with ``ufunc``. Segments must be non-empty."""
    return ufunc.reduceat(values, lengths_to_offsets(lengths)[:-1])
