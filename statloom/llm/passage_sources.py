"""Fallback search of all earlier documents for subsequences that no min-hash's earliest occurrence matched.

Only subsequences that share enough min-hashes with a query are candidate sources. Each query probes them by a rare
shingle if it has one. If all its shingles are frequent, as in templated text, it is joined on bands of min-hashes. A
candidate is pruned only if it cannot meet the similarity threshold, or if an earlier one is equally similar.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from statloom.llm.arrays import concat_ranges, shingle_hashes
from statloom.llm.batches import chunk_slices, rebatch_by_document
from statloom.llm.compact_windows import PassageRule
from statloom.llm.exchange import BLOCKS_SCHEMA
from statloom.llm.intervals import find_covered_runs, intersect_runs
from statloom.llm.passage_contenders import (
    find_query_candidates,
    min_distinct_counts,
    find_source_candidates,
)
from statloom.llm.passage_probes import choose_probes, near_recurrence
from statloom.llm.passage_ranges import (
    COMPARISON_BATCH_BYTES,
    POSITION_COLUMNS,
    concat_word_runs,
    drop_contained_rows,
    ranges_around,
    merge_passage_spans,
    verify_ranges,
    with_words,
)
from statloom.llm.repeated_keys import RequestedKeyFilter
from statloom.plans.joins import LookupTable, salted_join, tiled_join

# Approximate growth factor between successive waves of a key's candidate sources.
WAVE_GROWTH = 64
# A shingle is a hot key, too frequent to join on, if both its probe count and its probe-source pair count exceed these.
FEW_PROBES, FEW_PAIRS = 7, 64
# Estimated number of subsequences per band window. Only affects the shard count.
STARTS_PER_WINDOW = 2
_POSITION_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("doc_id", "last", "place", "key"), pa.int64()),
        "repetitive": pa.bool_(),
    }
)
_SHINGLE_SCHEMA = _POSITION_SCHEMA.append(pa.field("size", pa.int32()))
_PROBE_SCHEMA = _POSITION_SCHEMA.insert(0, pa.field("first", pa.int64()))

Materializer = Callable[[DataFrame], DataFrame]


def with_other_sources(
    passages: DataFrame,
    query_runs: DataFrame,
    source_runs: DataFrame,
    words: DataFrame,
    rule: PassageRule,
    materialize: Materializer,
) -> DataFrame:
    """Return ``passages`` plus those found by matching the subsequences in ``query_runs`` to earlier ``source_runs``.

    The earliest source of each key is tried first. The rest follow in waves of increasing size, until passages cover
    every word of a subsequence or no candidates remain.
    """
    source_keys = materialize(_extract_shingles(source_runs, words, rule).drop("last"))
    counts = materialize(_count_sources_per_key(source_keys))
    query_keys = materialize(
        _extract_shingles(query_runs, words, rule).drop("repetitive", "size")
    )
    probes = materialize(
        _build_probes(salted_join(query_keys, counts, ["key"], "left"), rule)
    )
    sources = materialize(
        _filter_probed_positions(source_keys.drop("size"), counts, probes)
    )

    def probe_sources(source_batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Match the probes against ``source_batch`` and return the updated passages and the unresolved probes."""
        repetitive_expr = (
            "explode(array_distinct(array(false, repetitive))) AS repetitive"
        )
        source_batch = source_batch.selectExpr(
            "key", repetitive_expr, "doc_id AS source_id", "place AS source_place"
        )
        matches = tiled_join(probes, source_batch, ["key", "repetitive"]).where(
            "source_id < doc_id"
        )
        matches = matches.selectExpr(
            "doc_id", "source_id", "place - source_place AS shift", "first", "last"
        )
        candidates = materialize(
            ranges_around(
                matches.repartition("doc_id", "source_id"), rule, 2 * rule.shingle_words
            )
        )
        if candidates.isEmpty():
            return passages, probes
        new_passages = drop_contained_rows(
            _drop_nested_passages(verify_ranges(candidates, words, rule)),
            merge_passage_spans(passages),
        )
        all_passages = passages.unionByName(materialize(new_passages))
        return all_passages, drop_contained_rows(
            probes,
            merge_passage_spans(all_passages),
            "first",
            f"last + {rule.min_words}",
        )

    if not probes.isEmpty():
        passages, probes = probe_sources(sources.where("doc_id = oldest"))
    if (probes := materialize(probes)).isEmpty():
        return passages
    probe_counts = (
        probes.groupBy("key")
        .agg(F.count("*").alias("n_probes"))
        .where(f"n_probes > {FEW_PROBES}")
    )
    hot_keys = LookupTable.of(
        probe_counts.join(counts, "key")
        .where(f"n > {FEW_PAIRS} / n_probes")
        .select("key"),
        ["key"],
    )
    sources = sources.where("doc_id > oldest")
    if not hot_keys.is_empty:
        hot_queries, hot_sources = (
            hot_keys.join(side, "left_semi", stored=True) for side in (probes, sources)
        )
        probes, sources = (
            hot_keys.join(side, "left_anti", stored=True) for side in (probes, sources)
        )
        hot_queries = _filter_matched_probes(hot_queries, hot_sources).withColumn(
            "weight", lit(1)
        )
        hot_queries = materialize(
            find_covered_runs(hot_queries.repartition("doc_id"), ["doc_id"], 1)
        )
        query_candidates = materialize(
            find_query_candidates(
                materialize(_extract_shingles(hot_queries, words, rule)),
                source_keys,
                rule,
            )
        )
        query_keys = materialize(_extract_shingles(query_candidates, words, rule))
        similar_runs = intersect_runs(
            source_runs,
            _runs_with_min_count(hot_sources, 1, rule),
            _runs_with_min_overlap(query_keys, source_keys, rule),
        )
        source_candidates = materialize(
            find_source_candidates(
                materialize(_extract_shingles(similar_runs, words, rule)),
                query_keys,
                rule,
            )
        )
        windows = materialize(
            _band_windows(query_candidates, source_candidates, words, rule)
        )
        query_keys, source_keys = (
            windows.where(side).drop("asks") for side in ("asks", "NOT asks")
        )
        band_sources = _filter_probed_positions(
            source_keys, _count_sources_per_key(windows), query_keys
        )
        probes, sources = probes.unionByName(query_keys), sources.unionByName(
            band_sources.select(sources.columns)
        )

    # Ranks are estimated assuming uniformly distributed ids. This only affects when a source is tried, never whether it is.
    rank = (
        "1 + (n - 1) * (double(doc_id) - oldest) / greatest(double(newest) - oldest, 1)"
    )
    sources = materialize(
        sources.withColumn(
            "wave", expr(f"if(doc_id = oldest, -1, floor(log({WAVE_GROWTH}, {rank})))")
        )
    )
    for wave in sorted(sources.agg(collect_set("wave")).first()[0]):
        if (probes := materialize(probes)).isEmpty():
            break
        probe_keys = LookupTable.of(probes.select("key").distinct(), ["key"])
        passages, probes = probe_sources(
            probe_keys.join(
                sources.where(col("wave") == wave), "left_semi", stored=True
            )
        )
    return passages


def _count_sources_per_key(source_keys: DataFrame) -> DataFrame:
    aggregates = (
        F.count("*").alias("n"),
        F.min("doc_id").alias("oldest"),
        F.max("doc_id").alias("newest"),
    )
    return source_keys.groupBy("key").agg(*aggregates).where("oldest < newest")


def _filter_probed_positions(
    source_keys: DataFrame, counts: DataFrame, probes: DataFrame
) -> DataFrame:
    """Return the source positions that a later document's ``probes`` can match, joined to their key's ``counts``."""
    max_id_exprs = (
        "max(doc_id) AS asker",
        "max(doc_id) FILTER (WHERE NOT repetitive) AS plain_asker",
    )
    key_stats = counts.join(probes.groupBy("key").agg(*map(expr, max_id_exprs)), "key")
    probed = LookupTable.of(key_stats, ["key"]).join(source_keys, stored=True)
    return probed.where("doc_id < if(repetitive, asker, plain_asker)").drop(
        "asker", "plain_asker"
    )


def _filter_matched_probes(probes: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the probes that match an earlier source. A subsequence with no such probe has no match in ``sources``."""
    min_id_exprs = (
        "min(doc_id) AS holder",
        "min(doc_id) FILTER (WHERE repetitive) AS repetitive_holder",
    )
    joined = LookupTable.of(
        sources.groupBy("key").agg(*map(expr, min_id_exprs)), ["key"]
    ).join(probes, stored=True)
    return joined.where("doc_id > if(repetitive, repetitive_holder, holder)").select(
        probes.columns
    )


def _runs_with_min_count(
    shingles: DataFrame, count: int, rule: PassageRule
) -> DataFrame:
    """Return the runs of subsequences that contain at least ``count`` of the given shingle positions."""
    intervals = shingles.selectExpr(
        "doc_id",
        f"place - {rule.min_shingles - 1} AS first",
        "place AS last",
        "1 AS weight",
    )
    return find_covered_runs(intervals.repartition("doc_id"), ["doc_id"], count)


def _runs_with_min_overlap(
    query_shingles: DataFrame, source_shingles: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the runs of source subsequences that overlap ``query_shingles`` enough to be potential matches."""
    flagged = LookupTable.of(
        query_shingles.selectExpr("key", "true AS known").distinct(), ["key"]
    ).join(source_shingles, "left", stored=True)
    # A repeated shingle occupies several positions but only counts once against the similarity.
    return _runs_with_min_count(
        flagged.where("known OR repetitive"),
        max(math.floor(rule.similarity * rule.min_shingles), 1),
        rule,
    )


def _extract_shingles(
    runs: DataFrame, words: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the ``key`` and ``place`` of each shingle in runs of subsequences, with the ``last`` start of its run.

    ``size`` is the minimum number of distinct shingles in any subsequence that contains the shingle.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in chunk_slices(batch["run"], COMPARISON_BATCH_BYTES)
        ):
            values, bounds = concat_word_runs(chunk["run"])
            counts = np.diff(bounds) - rule.shingle_words + 1
            keys = shingle_hashes(values, rule.shingle_words)[
                concat_ranges(bounds[:-1], counts)
            ].view(np.int64)
            doc_ids, first_starts, last_starts = (
                column.to_numpy() for column in chunk.columns[:3]
            )
            doc_ids = doc_ids.repeat(counts)
            last_starts = last_starts.repeat(counts)
            positions = concat_ranges(first_starts, counts)
            recurrence = near_recurrence(keys, rule.min_shingles), min_distinct_counts(
                keys, positions <= last_starts, rule.min_shingles
            )
            yield pa.record_batch(
                [doc_ids, last_starts, positions, keys, *recurrence], _SHINGLE_SCHEMA
            )

    return with_words(runs, words, rule).mapInArrow(
        explode_shingles, from_arrow_schema(_SHINGLE_SCHEMA)
    )


def _build_probes(shingle_counts: DataFrame, rule: PassageRule) -> DataFrame:
    """Select the shingles to use as probes. Each probe covers the subsequences from ``first`` to ``last``."""

    def emit_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shingles in rebatch_by_document(batches):
            doc_ids, last_starts, positions, keys, n_sources = (
                column.to_numpy() for column in shingles.columns
            )
            indices, repetitive, first, last = choose_probes(
                keys, n_sources, np.flatnonzero(positions <= last_starts), rule
            )
            yield pa.record_batch(
                [
                    positions[first],
                    doc_ids[indices],
                    positions[last],
                    positions[indices],
                    keys[indices],
                    repetitive,
                ],
                _PROBE_SCHEMA,
            )

    shingle_counts = shingle_counts.selectExpr(
        "doc_id", "last", "place", "key", "if(oldest < doc_id, n, 0) AS n_holders"
    )
    ordered = shingle_counts.repartition("doc_id", "last").sortWithinPartitions(
        "doc_id", "last", "place"
    )
    return ordered.mapInArrow(emit_probes, from_arrow_schema(_PROBE_SCHEMA))


def _band_windows(
    asking: DataFrame, holding: DataFrame, words: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return each band ``key`` in materialized runs of subsequences, with the ``first`` and ``last`` start that has it.

    Very few keys join a query run (``asking``) to an earlier source run (``holding``). The rest are filtered out
    before they become rows.
    """
    runs = asking.withColumn("asks", lit(1)).unionByName(
        holding.withColumn("asks", lit(0))
    )
    n_starts = runs.selectExpr("sum(last - first + 1)").first()[0] or 0
    key_filter = RequestedKeyFilter(
        runs.sparkSession,
        ["first", "last"],
        rule.n_bands * n_starts // STARTS_PER_WINDOW,
    )

    def emit_band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in chunk_slices(batch["run"], COMPARISON_BATCH_BYTES)
        ):
            values, bounds = concat_word_runs(chunk["run"])
            counts = np.diff(bounds) - rule.min_words + 1
            doc_ids, is_query = (
                chunk[name].to_numpy().astype(np.int64).repeat(counts)
                for name in ("doc_id", "asks")
            )
            windows = rule.band_windows(
                shingle_hashes(values, rule.shingle_words),
                concat_ranges(bounds[:-1], counts),
            )
            (keys, first, last), positions = map(
                np.concatenate, zip(*windows)
            ), concat_ranges(chunk["first"].to_numpy(), counts)
            yield key_filter.send(
                [
                    keys,
                    doc_ids[first],
                    is_query[first],
                    positions[first],
                    positions[last],
                ]
            )

    windows = key_filter.demanded(
        with_words(runs, words, rule).mapInArrow(emit_band_keys, BLOCKS_SCHEMA)
    )
    position_exprs = "first", "doc_id", "last", "first AS place"
    return windows.selectExpr(
        *position_exprs, "key", "false AS repetitive", "asks = 1 AS asks"
    )


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another passage, keeping the earliest source for each one that remains."""
    window = Window.partitionBy("doc_id").orderBy(
        "start_word", desc("end_word"), "source_id", *POSITION_COLUMNS[2:]
    )
    prev_max_end = F.max("end_word").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        passages.withColumn("reach", prev_max_end)
        .where("end_word > coalesce(reach, 0)")
        .drop("reach")
    )
