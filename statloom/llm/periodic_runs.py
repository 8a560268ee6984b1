"""Detect and collapse periodic runs (tandem repeats) of words in a text.

Words are split on ASCII whitespace and compared exactly. When a text is aligned with itself at a lag of one period, a
run is a diagonal of matching words. Detection uses seed-and-extend: index the document's k-grams, where k is the
minimum overlap a run guarantees, seed a diagonal from two occurrences of a k-gram, and extend it in both directions.
Tracking how far each lag is covered avoids extending later seeds on the same diagonal.

Lags are processed in bands, each with its own k and no lag above k. Within a run, a k-gram that spans a full period
recurs after exactly one period, so each occurrence is paired only with the next. A text of n words therefore has fewer
than n pairs in each of about log n bands, however repetitive it is, and a pair's lag is always a minimal period.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, transform, when

from statloom.llm.arrays import hash_columns, mix64
from statloom.llm.batches import make_text_udf
from statloom.llm.words import TokenizedTexts

CHUNK_BYTES = 1 << 19
FIRST_STRIDE = 32
_RUN_FIELDS = ("start", "length", "period")
_RESULT_TYPE = (
    "struct<n_words bigint, n_dropped bigint, runs array<struct<start bigint, length bigint, period bigint>>,"
    " collapsed binary>"
)


@dataclass(frozen=True)
class PeriodicRunConfig:
    """Detection thresholds. A run is a maximal repeat of at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError("min_repeats must be at least 3")

    def least_length(self, period: int) -> int:
        """Return the minimum length, in words, of a run with this period."""
        return max(self.min_words, self.min_repeats * period)

    def bands(self) -> Iterator[tuple[int, int]]:
        """Yield ``(min_lag, k)`` for an infinite sequence of bands. Each band's k is also its maximum lag."""
        min_lag = 1
        while True:
            k = min(
                self.least_length(lag) - lag
                for lag in range(min_lag, max(min_lag, self.min_words) + 1)
            )
            yield min_lag, k
            min_lag = k + 1


def find_runs(
    docs: DataFrame, config: PeriodicRunConfig = PeriodicRunConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``runs``, and ``collapsed_text`` with ``n_dropped`` words removed.

    A run has a ``start`` (0-based word offset), a ``length`` and a minimal ``period``. Runs may overlap or nest, and
    are sorted by start, then period. A word is dropped if it falls after the first period of any run containing it. The
    remaining words are joined by single spaces. A null or empty text has no runs and collapses to an empty string.

    No shuffle is needed: rows are processed independently, including duplicates and rows with a null id. A task holds
    each text in memory, at about 100 bytes per word. Other columns are ignored, and empty input gives empty output.
    """
    detected = docs.select("doc_id", _detect_runs_column(config).alias("found"))
    fields = (f"found.{name}" for name in ("n_words", "runs", "n_dropped"))
    return detected.selectExpr(
        "doc_id", *fields, "string(found.collapsed) AS collapsed_text"
    )


def collapse_runs(
    docs: DataFrame, config: PeriodicRunConfig = PeriodicRunConfig()
) -> DataFrame:
    """Collapse each text that contains a run as in :func:`find_runs`, preserving all rows and columns of ``docs``."""
    collapsed = transform(
        array(_detect_runs_column(config)),
        lambda result: when(result.n_dropped > 0, result.collapsed),
    )[0]
    return docs.withColumn("text", coalesce(collapsed.cast("string"), "text"))


def detect_periodic_runs(
    word_ids: np.ndarray, bounds: np.ndarray, config: PeriodicRunConfig
) -> np.ndarray:
    """Return sorted (start, length, period) rows for the texts in ``word_ids``, which are delimited by ``bounds``."""
    text_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    runs, covered_until = [], {}
    for seed, lag, k in _iter_seeds(word_ids, text_ids, bounds[1:], config):
        if seed + k <= covered_until.get(lag, 0):
            continue
        text_start, text_end = bounds[text_ids[seed] : text_ids[seed] + 2].tolist()
        start = seed - _common_length(
            word_ids[text_start:seed][::-1], word_ids[text_start : seed + lag][::-1]
        )
        covered_until[lag] = seed + _common_length(
            word_ids[seed + lag : text_end], word_ids[seed:text_end]
        )
        if (length := covered_until[lag] + lag - start) >= config.least_length(lag):
            runs.append((start, length, lag))
    return np.array(sorted(runs, key=lambda run: run[::2]), np.int64).reshape(-1, 3)


def _iter_seeds(
    word_ids: np.ndarray,
    text_ids: np.ndarray,
    ends: np.ndarray,
    config: PeriodicRunConfig,
) -> Iterator[tuple[int, int, int]]:
    """Yield (k-gram start, lag to its next occurrence in the text, k), ordered by band and then by position.

    Each band's k-grams are built from those of the previous band, using only the ones that occur more than once.
    """
    hashes = mix64(text_ids << 32 | word_ids)
    is_repeated = np.ones(len(word_ids), bool)
    prev_k = 1
    positions = np.arange(len(word_ids))
    for min_lag, k in config.bands():
        offsets = [*range(0, k - prev_k, prev_k), k - prev_k]
        positions = positions[positions + k <= ends[text_ids[positions]]]
        positions = positions[
            np.logical_and.reduce(
                [is_repeated[positions + offset] for offset in offsets]
            )
        ]
        if not len(positions):
            return
        hashes[positions], prev_k = (
            hash_columns(hashes[positions + offset] for offset in offsets),
            k,
        )
        earlier, later = _successive_occurrences(hashes[positions], positions)
        is_repeated[:] = False
        is_repeated[earlier] = is_repeated[later] = True
        lags = later - earlier
        in_band = (lags >= min_lag) & (lags <= k)
        for seed, lag in zip(earlier[in_band].tolist(), lags[in_band].tolist()):
            yield seed, lag, k


def _successive_occurrences(
    gram_hashes: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions whose k-gram occurs again, in ascending order, and the position of each next occurrence."""
    index = np.sort(
        pa.array(gram_hashes).dictionary_encode().indices.to_numpy().astype(np.int64)
        << 32
        | positions
    )
    gram_ids, gram_positions = np.divmod(index, 1 << 32)
    repeat_indices = np.flatnonzero(gram_ids[:-1] == gram_ids[1:])
    return np.divmod(
        np.sort(
            gram_positions[repeat_indices] << 32 | gram_positions[repeat_indices + 1]
        ),
        1 << 32,
    )


def _common_length(shorter: np.ndarray, longer: np.ndarray) -> int:
    """Return the common prefix length. The stride doubles each step, so the cost is proportional to the result."""
    matched, stride = 0, FIRST_STRIDE
    while matched < len(shorter):
        stop = min(matched + stride, len(shorter))
        mismatches = shorter[matched:stop] != longer[matched:stop]
        if mismatches.any():
            return matched + int(mismatches.argmax())
        matched, stride = stop, 2 * stride
    return matched


def _detect_runs_column(config: PeriodicRunConfig) -> Column:
    def detect_and_collapse(texts: list[bytes]) -> tuple:
        words = TokenizedTexts.of(texts, keep_case=True)
        start, length, period = detect_periodic_runs(
            words.numbered()[0], words.bounds, config
        ).T
        keep_mask = np.ones(len(words.values), bool)
        for drop_start, drop_end in zip(
            (start + period).tolist(), (start + length).tolist()
        ):
            keep_mask[drop_start:drop_end] = False
        collapsed_bounds = np.flatnonzero(keep_mask).searchsorted(words.bounds)
        collapsed_words = pa.LargeListArray.from_arrays(
            collapsed_bounds, words.values.filter(keep_mask)
        )
        collapsed = pc.binary_join(collapsed_words, pa.scalar(b" ", pa.large_binary()))

        runs = pa.StructArray.from_arrays(
            [start - words.bounds[words.text_of(start)], length, period], _RUN_FIELDS
        )
        runs_by_text = pa.ListArray.from_arrays(start.searchsorted(words.bounds), runs)
        return (
            words.counts,
            words.counts - np.diff(collapsed_bounds),
            runs_by_text,
            collapsed,
        )

    return make_text_udf(detect_and_collapse, _RESULT_TYPE, CHUNK_BYTES)()
