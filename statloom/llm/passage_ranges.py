"""DataFrame operations on subsequence runs and word ranges, including verification of candidate range pairs.

A run is the set of minimum-length subsequences starting at word positions ``first`` through ``last``. The ``words``
DataFrame maps each ``doc_id`` to its packed 4-byte word hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lag, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from statloom.llm.arrays import lengths_to_offsets, shingle_hashes
from statloom.llm.batches import chunk_slices
from statloom.llm.compact_windows import PassageRule
from statloom.llm.intervals import find_covered_runs
from statloom.llm.passage_checks import find_all_matches
from statloom.plans import joins
from statloom.plans.joins import LookupTable, salted_join

# Compare candidates in batches small enough for their arrays to fit in the CPU cache.
COMPARISON_BATCH_BYTES = 1 << 17
POSITION_COLUMNS = ("start_word", "end_word", "source_start", "source_end")
_VERIFIED_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("doc_id", "source_id", *POSITION_COLUMNS), pa.int64()),
        "similarity": pa.float64(),
        "verbatim": pa.bool_(),
    }
)


def ranges_around(matches: DataFrame, rule: PassageRule, own_margin: int) -> DataFrame:
    """Build the word ranges to compare for runs from ``first`` to ``last`` that may match a source at ``shift``.

    The query range is padded by ``own_margin`` words. The source range is padded by one subsequence length, because
    the shift may be approximate.
    """
    # Insertions and deletions move a passage slightly, so group nearby shifts into one band.
    pair_cols = ["doc_id", "source_id"]
    shift_tolerance = rule.min_words // 2
    shift_window = Window.partitionBy(pair_cols).orderBy("shift")
    same_band = col("shift") - lag("shift").over(shift_window) <= shift_tolerance
    matches = matches.withColumn(
        "opening", when(same_band, None).otherwise(col("shift"))
    )
    matches = matches.withColumn("least_shift", F.max("opening").over(shift_window))
    matches = matches.withColumn(
        "most_shift", F.max("shift").over(Window.partitionBy(*pair_cols, "least_shift"))
    )
    runs = find_covered_runs(
        matches.withColumn("weight", lit(1)),
        [*pair_cols, "least_shift", "most_shift"],
        1,
    )
    source_margin = rule.min_words
    return runs.selectExpr(
        *pair_cols,
        f"greatest(first - {own_margin}, 0) AS start_word",
        f"last + {rule.min_words + own_margin} AS end_word",
        f"greatest(first - most_shift - {source_margin}, 0) AS source_start",
        f"last - least_shift + {rule.min_words + source_margin} AS source_end",
    )


def verify_ranges(
    candidates: DataFrame, words: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return matching passages within materialized candidate ranges, with a ``verbatim`` flag. May return duplicates."""

    def to_shingles(runs: pa.Array) -> list[np.ndarray]:
        word_hashes, offsets = concat_word_runs(runs)
        shingles = shingle_hashes(word_hashes, rule.shingle_words)
        return [
            shingles[start : max(end - rule.shingle_words + 1, 0)]
            for start, end in pairwise(offsets.tolist())
        ]

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in (
            batch[rows]
            for batch in batches
            for rows in chunk_slices(batch["ours"], COMPARISON_BATCH_BYTES)
        ):
            pair_metadata = np.array(
                [column.to_numpy() for column in pairs.columns[:4]]
            )
            for matches in find_all_matches(
                to_shingles(pairs["ours"]), to_shingles(pairs["theirs"]), rule
            ):
                *ids, query_offset, source_offset = pair_metadata[:, matches.pair]
                positions = (
                    query_offset + matches.start,
                    query_offset + matches.end,
                    source_offset + matches.source_start,
                    source_offset + matches.source_end,
                )
                if len(matches.pair):
                    yield pa.record_batch(
                        [*ids, *positions, matches.similarity, matches.verbatim],
                        _VERIFIED_SCHEMA,
                    )

    def join_words(
        id_col: str, start_col: str, end_col: str, output_col: str
    ) -> DataFrame:
        doc_words = words.select(col("doc_id").alias(id_col), "words")
        joined = (
            doc_words.join(broadcast(candidates), id_col)
            if can_broadcast
            else salted_join(candidates, doc_words, [id_col])
        )
        return joined.select(
            *candidates.columns, _slice_words(start_col, end_col).alias(output_col)
        )

    # Join the two sides on all candidate columns to spread a document's candidates across tasks and avoid skew.
    can_broadcast = candidates.count() <= joins.BROADCAST_ROWS
    queries = join_words("doc_id", *POSITION_COLUMNS[:2], "ours")
    sources = join_words("source_id", *POSITION_COLUMNS[2:], "theirs")
    pairs = queries.join(sources.hint("merge"), candidates.columns)
    runs = pairs.select(
        "doc_id", "source_id", "start_word", "source_start", "ours", "theirs"
    )
    return runs.mapInArrow(verify_batches, from_arrow_schema(_VERIFIED_SCHEMA))


def merge_passage_spans(passages: DataFrame) -> DataFrame:
    """Merge each document's passages into disjoint word spans."""
    spans = passages.selectExpr(
        "doc_id", "start_word AS first", "end_word - 1 AS last", "1 AS weight"
    )
    merged = find_covered_runs(spans.repartition("doc_id"), ["doc_id"], 1)
    return merged.selectExpr("doc_id", "first AS start_word", "last + 1 AS end_word")


def subtract_spans(runs: DataFrame, spans: DataFrame, rule: PassageRule) -> DataFrame:
    """Remove subsequences fully contained in any of the word ``spans`` from ``runs``, which must be disjoint."""
    excluded_runs = spans.selectExpr(
        "doc_id", "start_word", f"end_word - {rule.min_words}", "-1"
    )
    return find_covered_runs(
        runs.selectExpr("*", "1 AS weight").union(excluded_runs).repartition("doc_id"),
        ["doc_id"],
        1,
    )


def drop_contained_rows(
    df: DataFrame, spans: DataFrame, start: str = "start_word", end: str = "end_word"
) -> DataFrame:
    """Drop rows whose word range ``[start, end)`` is fully contained in a span of the same document."""
    span_bounds = spans.selectExpr(
        "doc_id AS id", "start_word AS low", "end_word AS high"
    )
    return df.join(
        span_bounds,
        expr(f"doc_id = id AND low <= {start} AND {end} <= high"),
        "left_anti",
    )


def with_words(runs: DataFrame, words: DataFrame, rule: PassageRule) -> DataFrame:
    """Add a ``run`` column with each run's word hashes. Avoids shuffling ``words`` when ``runs`` is small."""
    joined = LookupTable.of(runs, ["doc_id"]).join(words, balanced=True)
    return joined.select(
        *runs.columns, _slice_words("first", f"last + {rule.min_words}").alias("run")
    )


def concat_word_runs(runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate runs of word hashes into one array and return it with the run offsets."""
    packed = runs.to_pylist()
    return (
        np.frombuffer(b"".join(packed), "<u4"),
        lengths_to_offsets(list(map(len, packed))) // 4,
    )


def _slice_words(start: str, end: str) -> Column:
    return expr(f"substring(words, 4 * {start} + 1, 4 * ({end} - {start}))")
