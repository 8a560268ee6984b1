"""Prune query and source subsequences before they are joined.

Every copy of a common phrase is a candidate source, and would join with every query containing that phrase. Most
candidates share too few shingles to match, and the rest mostly differ in words that appear in no query. Both cases can
be detected from one row per shingle, without generating pairs. A query with a matching earlier source always retains
a source that is at least as similar.

A shingle table has the columns ``doc_id``, ``place``, ``key`` and ``size`` (from :func:`min_distinct_counts`). The
table being pruned must be materialized and also include ``last``, the last start position of each shingle's run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.pandas.types import from_arrow_schema

from statloom.llm.arrays import mix64, run_start_mask
from statloom.llm.batches import rebatch_by_document
from statloom.llm.compact_windows import PassageRule, sliding_minima
from statloom.llm.intervals import find_covered_runs
from statloom.plans.joins import LookupTable

_CANDIDATE_SCHEMA = pa.schema(dict.fromkeys(("doc_id", "start", "overlap"), pa.int64()))


def find_query_candidates(
    queries: DataFrame, sources: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return runs of query subsequences sharing enough shingles with earlier documents in materialized ``sources``."""
    matched_sources = LookupTable.of(queries.select("key").distinct(), ["key"]).join(
        sources, "left_semi", stored=True
    )
    return _merge_into_runs(
        _filter_by_similarity_bound(
            queries, matched_sources, rule, others_are_earlier=True
        )
    )


def find_source_candidates(
    sources: DataFrame, queries: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return runs of deduplicated source subsequences that share enough shingles with queries in later documents.

    Sources with the same distinct shingle count and the same overlap with later queries are equally similar to each
    of those queries, so only the earliest is kept.
    """
    candidates = _filter_by_similarity_bound(
        sources, queries, rule, others_are_earlier=False
    )
    earliest = candidates.groupBy("overlap").agg(
        F.min(struct("doc_id", "start")).alias("holder")
    )
    return _merge_into_runs(earliest.select("holder.*"))


def min_distinct_counts(
    keys: np.ndarray, is_start: np.ndarray, width: int
) -> np.ndarray:
    """Return the minimum distinct key count over subsequences covering each position. ``is_start`` marks their starts."""
    sizes = np.full(len(keys) + width - 1, width, np.int32)
    sizes[width - 1 :][is_start] = _sliding_distinct_sums(
        keys, [np.ones_like(keys)], width
    )[0, is_start]
    return sliding_minima(sizes[None], width)[0]


def _filter_by_similarity_bound(
    shingles: DataFrame, others: DataFrame, rule: PassageRule, others_are_earlier: bool
) -> DataFrame:
    """Keep subsequences whose upper bound on Jaccard similarity to ``others`` meets the threshold.

    The bound assumes that the smallest subsequence in ``others`` contains every shingle shared with any of them.
    Rows with the same ``overlap`` hash have the same size and share the same shingles with ``others``.
    """
    width = rule.min_shingles

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_document(batches):
            doc_ids, last_starts, positions, keys, other_sizes = (
                column.to_numpy() for column in batch.columns
            )
            starts = np.flatnonzero(positions <= last_starts)
            is_shared = other_sizes > 0
            weights = [
                np.ones_like(keys),
                is_shared.astype(np.int64),
                is_shared * mix64(keys).view(np.int64),
            ]
            sizes, n_shared, overlap_hashes = _sliding_distinct_sums(
                keys, weights, width
            )[:, starts]
            min_other_size = sliding_minima(
                np.where(is_shared, other_sizes, width)[None], width
            )[0, starts]
            may_match = (
                n_shared / (sizes + np.maximum(min_other_size - n_shared, 0))
                >= rule.similarity
            )
            indices = starts[may_match]
            yield pa.record_batch(
                [
                    doc_ids[indices],
                    positions[indices],
                    (overlap_hashes + sizes)[may_match],
                ],
                _CANDIDATE_SCHEMA,
            )

    id_agg, order_condition = (
        (F.min, "other_id < doc_id")
        if others_are_earlier
        else (F.max, "other_id > doc_id")
    )
    key_stats = others.groupBy("key").agg(
        id_agg("doc_id").alias("other_id"), F.min("size").alias("other_size")
    )
    joined = LookupTable.of(key_stats, ["key"]).join(shingles, "left", stored=True)
    joined = joined.selectExpr(
        "doc_id",
        "last",
        "place",
        "key",
        f"if({order_condition}, other_size, 0) AS their_size",
    )
    ordered = joined.repartition("doc_id", "last").sortWithinPartitions(
        "doc_id", "last", "place"
    )
    return ordered.mapInArrow(prune_batches, from_arrow_schema(_CANDIDATE_SCHEMA))


def _merge_into_runs(subsequences: DataFrame) -> DataFrame:
    unit_runs = subsequences.selectExpr(
        "doc_id", "start AS first", "start AS last", "1 AS weight"
    )
    return find_covered_runs(unit_runs.repartition("doc_id"), ["doc_id"], 1)


def _sliding_distinct_sums(
    keys: np.ndarray, rows: list[np.ndarray], width: int
) -> np.ndarray:
    """Sum each row over forward sliding windows of ``width``, counting only each key's first occurrence per window."""
    order = np.argsort(keys, kind="stable")
    prev_pos = np.empty_like(keys)
    prev_pos[order] = np.where(run_start_mask(keys[order]), -1, np.roll(order, 1))
    first_start = np.maximum(prev_pos, np.arange(len(keys)) - width) + 1
    deltas = np.zeros((len(rows), len(keys)), np.int64)
    for values, row_deltas in zip(rows, deltas):
        row_deltas[1:] = -values[:-1]
        np.add.at(row_deltas, first_start, values)
    return np.cumsum(deltas, axis=1)
