"""Detection of benchmark contamination in training documents.

Each task builds an FM-index over one shard of its documents at a time and searches it for every benchmark
window, so documents are not shuffled. Words are runs of ASCII letters, digits and non-ASCII characters, with
A to Z lowercased. A window is a fixed-length word n-gram of a benchmark item, or the entire item if it is
shorter.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, size, struct

from statloom.llm.arrays import merge_spans, lengths_to_offsets, concat_ranges
from statloom.llm.batches import make_text_udf, encode_utf8
from statloom.llm.fm_index import FmIndex
from statloom.llm.hash_arrays import resolve_file_system
from statloom.llm.spans import SPANS_TYPE, count_span_words, remove_spans
from statloom.llm.words import NON_ALPHANUMERIC, TokenizedTexts
from statloom.sources.output import OutputWriter

WINDOW_WORDS = 13
# A document is contaminated if matching windows cover at least 1 / WORDS_PER_HIT of its words.
WORDS_PER_HIT = 20
SHARD_BYTES = 2 << 20
BLOCK_BYTES = 8 << 20
_OVERLAP_TYPE = f"struct<n_words bigint, spans {SPANS_TYPE}, item_ids array<string>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Compute the overlap of each row of ``docs`` with ``benchmark``, which has ``item_id`` and ``text`` columns.

    Returns ``doc_id``, ``n_words``, the merged ``spans`` of all matching windows, their word count ``n_hit``, the
    sorted ``item_ids`` as strings, a ``contaminated`` flag, and ``clean_text`` with the spans removed. Null and empty
    texts in either input have no words. Items with a null id contribute to ``spans`` but not to ``item_ids``.

    Rows are evaluated independently, including duplicates. Each text must fit in a task's memory. Other columns are
    ignored, regardless of name, and empty ``docs`` produce an empty DataFrame.

    A benchmark of up to ``block_bytes`` is serialized in the task closure. A larger one is written to shared storage
    in blocks of that size and streamed against each shard's index. Either way, ``docs`` is read and indexed only once.
    """
    return _with_overlap(
        docs.select("doc_id", "text"), benchmark, window_words, block_bytes
    ).select(
        "row.doc_id",
        "n_words",
        "spans",
        count_span_words("spans").alias("n_hit"),
        "item_ids",
        _is_contaminated().alias("contaminated"),
        remove_spans(col("row.text"), col("spans")).alias("clean_text"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the uncontaminated rows of ``docs``, unchanged."""
    return (
        _with_overlap(docs, benchmark, window_words, block_bytes)
        .where(~_is_contaminated())
        .select("row.*")
    )


@dataclass(frozen=True)
class _BenchmarkWindows:
    """A benchmark block's word ids, plus each window's end offset and item index, grouped by window length."""

    words: np.ndarray
    vocabulary: pa.Array
    by_length: dict[int, tuple[np.ndarray, np.ndarray]]
    item_ids: list[str | None]

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> _BenchmarkWindows:
        words = TokenizedTexts.of(items["text"].to_pylist(), NON_ALPHANUMERIC)
        lengths = np.minimum(words.counts, window_words)
        by_length = {}
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_indices = np.flatnonzero(lengths == length)
            n_windows = words.counts[item_indices] - length + 1
            by_length[length] = concat_ranges(
                words.bounds[item_indices] + length, n_windows
            ), np.repeat(item_indices, n_windows)
        return cls(*words.numbered(), by_length, items["item_id"].to_pylist())

    def occurrences(
        self, index: FmIndex, vocabulary: pa.Array
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, dict]]:
        """Search a shard, yielding per window length: the length, match starts, window ids and item ids by window."""
        shard_word_ids = (
            pc.index_in(self.vocabulary, vocabulary)
            .fill_null(-1)
            .to_numpy()[self.words]
        )
        n_unknown = lengths_to_offsets(shard_word_ids < 0)
        for length, (ends, item_indices) in self.by_length.items():
            candidates = np.flatnonzero(n_unknown[ends] == n_unknown[ends - length])
            matches, first_rows, n_rows = index.search(
                shard_word_ids, ends[candidates], length
            )
            # Identical windows share a suffix array range, so each is located only once.
            items_by_window = defaultdict(set)
            for row, item_idx in zip(
                first_rows.tolist(), item_indices[candidates[matches]].tolist()
            ):
                items_by_window[row].add(self.item_ids[item_idx])
            first_rows, unique_idx = np.unique(first_rows, return_index=True)
            yield length, index.locate(
                first_rows, n_rows[unique_idx]
            ), first_rows.repeat(n_rows[unique_idx]), items_by_window


def _compute_overlap(
    blocks: Callable[[], Iterator[_BenchmarkWindows]], texts: list[bytes]
) -> tuple[np.ndarray, list[list], list[list]]:
    """Index one shard, search it for every benchmark block, and return each text's word count, spans and item ids."""
    words = TokenizedTexts.of(texts, NON_ALPHANUMERIC)
    word_ids, vocabulary = words.numbered()
    index = FmIndex(word_ids, words.bounds)
    hit_spans = np.empty((2, 0), np.int64)
    item_ids = [set() for _ in texts]
    for block in blocks():
        for length, starts, window_ids, items_by_window in block.occurrences(
            index, vocabulary
        ):
            hit_spans = np.stack(
                merge_spans(*np.hstack([hit_spans, [starts, starts + length]]))
            )
            for text_idx, window_id in set(
                zip(words.text_of(starts).tolist(), window_ids.tolist())
            ):
                item_ids[text_idx] |= items_by_window[window_id]

    spans = [[] for _ in texts]
    text_indices = words.text_of(hit_spans[0])
    for text_idx, *span in np.stack(
        [
            text_indices,
            *hit_spans - words.bounds[text_indices],
            *words.byte_range(*hit_spans),
        ],
        1,
    ).tolist():
        spans[text_idx].append(tuple(span))
    return words.counts, spans, [sorted(ids - {None}) for ids in item_ids]


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int, block_bytes: int
) -> DataFrame:
    """Return each input row as a ``row`` struct, along with its ``n_words``, ``spans`` and ``item_ids``."""
    items = benchmark.select(
        col("item_id").cast("string"), encode_utf8().alias("text")
    ).distinct()
    n_bytes = items.agg(F.sum(F.length("text") + 16)).first()[0] or 1
    n_blocks = math.ceil(n_bytes / block_bytes)
    if n_blocks == 1:
        overlap_fn = partial(
            _compute_overlap,
            partial(iter, [_BenchmarkWindows.of(items.toArrow(), window_words)]),
        )
    else:
        blocks = items.repartitionById(
            n_blocks, pmod(F.hash("item_id", "text"), lit(n_blocks))
        )
        files = (
            OutputWriter(docs.sparkSession, "benchmark")
            .write("blocks", blocks)
            .inputFiles()
        )
        overlap_fn = partial(
            _compute_overlap, partial(_read_windows, files, window_words)
        )
    rows = docs.select(
        struct("*").alias("row"),
        make_text_udf(overlap_fn, _OVERLAP_TYPE, SHARD_BYTES)().alias("overlap"),
    )
    return rows.select("row", "overlap.*")


def _read_windows(
    files: Sequence[str], window_words: int
) -> Iterator[_BenchmarkWindows]:
    for file_system, path in map(resolve_file_system, map(unquote, files)):
        with file_system.open_input_file(path) as source:
            yield _BenchmarkWindows.of(pq.read_table(source), window_words)


def _is_contaminated() -> Column:
    return (size("spans") > 0) & (
        WORDS_PER_HIT * count_span_words("spans") >= col("n_words")
    )
