"""A word-level FM-index over one shard of documents, with vectorized phrase search."""

from __future__ import annotations

import numpy as np

from statloom.llm.arrays import lengths_to_offsets, run_start_mask, concat_ranges

SUFFIX_SAMPLE_INTERVAL = 8


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )


class WaveletTree:
    """A wavelet tree in matrix layout: one bit vector per level, with all left children before all right ones.

    Levels run from the least to the most significant bit, so the leaves are sorted by symbol. A symbol's leaf
    position is therefore the number of smaller symbols plus its rank, as required for backward search.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max(initial=0)).bit_length()):
            is_set = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the entries smaller than each symbol, plus its occurrences before its position (the LF mapping).

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for level, bits in enumerate(self._levels):
            is_right_child = (
                bits.at(positions) if symbols is None else symbols & (1 << level) != 0
            )
            n_ones = bits.rank(positions)
            positions = np.where(
                is_right_child, bits.n_zeros + n_ones, positions - n_ones
            )
        return positions


class FmIndex:
    """The Burrows-Wheeler transform of a sequence of word ids, with a sampled suffix array."""

    def __init__(self, word_ids: np.ndarray, offsets: np.ndarray):
        """Index the texts delimited by consecutive ``offsets``. Word ids must be dense and start at 0."""
        # End each text with a unique sentinel so that matches cannot span texts and all suffixes are distinct.
        self._n_texts = len(offsets) - 1
        self._text_ends = offsets[1:] + np.arange(self._n_texts)
        symbols = np.insert(
            word_ids + self._n_texts, offsets[1:], np.arange(self._n_texts)
        )
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % SUFFIX_SAMPLE_INTERVAL == 0
        self._size = len(symbols)
        self._transform = WaveletTree(symbols[suffixes - 1])
        self._is_sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, word_ids: np.ndarray, ends: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a backward search for the phrase ``word_ids[end - length:end]`` at each of ``ends``.

        Returns the indices of the matching phrases, with the first row and size of each one's suffix array range.
        A negative id denotes a word that is not in the shard's vocabulary.
        """
        matches = np.arange(len(ends))
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), self._size)
        for offset in range(1, length + 1):
            word_id = word_ids[ends[matches] - offset]
            matches, low, high, word_id = (
                values[word_id >= 0] for values in (matches, low, high, word_id)
            )
            low, high = (
                self._transform.sorted_rank(rows, word_id + self._n_texts)
                for rows in (low, high)
            )
            has_match = low < high
            matches, low, high = matches[has_match], low[has_match], high[has_match]
        return matches, low, high - low

    def locate(self, first_rows: np.ndarray, n_rows: np.ndarray) -> np.ndarray:
        """Return the word offset of each row in the given suffix array ranges by stepping back to a sampled suffix."""
        rows = concat_ranges(first_rows, n_rows)
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SUFFIX_SAMPLE_INTERVAL):
            is_sampled = self._is_sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
        return positions - np.searchsorted(self._text_ends, positions)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array. Every symbol must be less than ``len(symbols)``, and the last one must be unique.

    Uses prefix doubling, sorting only the suffixes that are still tied in each iteration.
    """
    size = len(symbols)
    rank = symbols.astype(np.int64)
    suffixes = np.arange(size)
    tied = np.arange(size)
    prefix_length = 1
    while len(tied):
        starts = suffixes[tied]
        keys = rank[starts] * size + rank.take(starts + prefix_length, mode="clip")
        order = np.argsort(keys)
        starts = starts[order]
        is_run_start = run_start_mask(keys[order])
        suffixes[tied] = starts
        rank[starts] = np.maximum.accumulate(tied * is_run_start)
        tied = tied.compress(~(is_run_start & np.roll(is_run_start, -1)))
        prefix_length *= 2
    return suffixes
