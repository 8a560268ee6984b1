"""Find and remove passages that are exact or near duplicates of a passage in a document with a smaller id.

Text is tokenized on ASCII whitespace, with A to Z lowercased. A passage begins and ends with a shingle of its source.
Each compact window is first joined to the earliest one with the same min-hash, which resolves most duplicates in linear
time. Unresolved subsequences are compared exactly, so no verbatim duplicate of the minimum length is ever missed.
Any that remain are matched against all earlier subsequences that share enough of their min-hashes: by a rare shingle
if they have one, and otherwise, as in templated text, by joining on many min-hashes at once.

Rows with a null id are skipped. If several texts share an id, only the lexicographically smallest is processed and the
rest are left unchanged. Other columns are ignored regardless of name, and empty input gives empty output. Each text
must fit in the memory of a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
    xxhash64,
)

from statloom.llm.arrays import hash_columns, merge_spans, concat_ranges, shingle_hashes
from statloom.llm.batches import (
    chunk_slices,
    map_texts,
    row_join_key,
    make_text_udf,
    encode_utf8,
    rebatch_by_document,
)
from statloom.llm.compact_windows import PassageRule
from statloom.llm.exchange import BLOCKS_SCHEMA
from statloom.llm.intervals import (
    runs_with_min_depth,
    find_covered_runs,
    compute_depth_changes,
    intersect_runs,
)
from statloom.llm.passage_ranges import (
    POSITION_COLUMNS,
    concat_word_runs,
    drop_contained_rows,
    subtract_spans,
    ranges_around,
    merge_passage_spans,
    verify_ranges,
    with_words,
)
from statloom.llm.passage_sources import with_other_sources
from statloom.llm.repeated_keys import DuplicateKeyFilter, with_earliest_source
from statloom.llm.words import TokenizedTexts
from statloom.plans.joins import LookupTable
from statloom.plans.lineage import materialize
from statloom.plans.scratch import scratch_tables

# This estimate only affects the number of shards.
BYTES_PER_WORD = 6


def find_passages(docs: DataFrame, rule: PassageRule = PassageRule()) -> DataFrame:
    """Return one row per duplicate passage. A document's passages may overlap; null, empty and short texts have none.

    A passage spans ``[start_word, end_word)`` in the text identified by ``doc_id`` and ``text_hash``. Its
    ``similarity`` is measured against the words ``[source_start, source_end)`` of ``source_id``.
    """
    spark = docs.sparkSession
    docs = docs.select(col("doc_id").cast("bigint"), "text").where("doc_id IS NOT NULL")
    doc_stats = docs.groupBy("doc_id").agg(
        count("*").alias("n_rows"), F.max(octet_length("text")).alias("n_bytes")
    )
    max_rows_per_id, n_bytes = (
        doc_stats.agg(F.max("n_rows"), F.sum("n_bytes")).fillna(0).first()
    )
    if max_rows_per_id > 1:
        docs = docs.groupBy("doc_id").agg(F.min("text").alias("text"))

    with scratch_tables(spark) as store:
        shared_windows = store(
            _find_shared_windows(docs, rule, n_bytes // BYTES_PER_WORD)
        )
        candidates = store(_find_candidate_pairs(shared_windows, rule))
        depths = store(
            compute_depth_changes(_windows_to_runs(shared_windows), ["doc_id"])
        )
        candidate_runs = store(
            runs_with_min_depth(depths, ["doc_id"], rule.min_matches)
        )
        candidate_docs = candidates.selectExpr(
            "explode(array(doc_id, source_id)) AS doc_id"
        ).union(candidate_runs.select("doc_id"))
        candidate_docs = LookupTable.of(candidate_docs.distinct(), ["doc_id"]).join(
            docs, "left_semi", balanced=True
        )
        word_hashes = make_text_udf(_hash_texts, "binary")().alias("words")
        words = store(
            candidate_docs.select(
                "doc_id", xxhash64("text").alias("text_hash"), word_hashes
            )
        )
        verified = store(verify_ranges(candidates, words, rule).distinct())

        # A verbatim duplicate shares all its min-hashes with another document.
        unresolved = store(
            _find_unresolved_runs(
                runs_with_min_depth(depths, ["doc_id"], rule.n_hashes), verified, rule
            )
        )
        exact_matches = _build_verbatim_passages(
            store(_find_repeated_subsequences(unresolved, words, rule)), rule
        )
        passages = verified.unionByName(
            store(drop_contained_rows(exact_matches, verified)).withColumn(
                "verbatim", lit(True)
            )
        )

        queries = store(
            subtract_spans(
                _filter_seen_earlier(candidate_runs, candidates, rule),
                merge_passage_spans(passages),
                rule,
            )
        )
        if not queries.isEmpty():
            # Exclude verbatim passages as sources, since their own sources contain the same words.
            sources = store(
                subtract_spans(
                    _find_possible_sources(queries, shared_windows, rule),
                    passages.where("verbatim"),
                    rule,
                )
            )
            passages = with_other_sources(
                passages, queries, sources, words, rule, store
            )
        return materialize(
            passages.drop("verbatim").join(
                words.select("doc_id", "text_hash"), "doc_id"
            )
        )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove passages from each row, returning ``doc_id``, ``passages``, ``n_removed`` (in words) and ``kept_text``."""
    passage_list = sort_array(
        collect_list(
            struct(
                *POSITION_COLUMNS[:2], "source_id", *POSITION_COLUMNS[2:], "similarity"
            )
        )
    )
    doc_passages = passages.groupBy(struct("doc_id", "text_hash").alias("key")).agg(
        passage_list.alias("passages")
    )
    joined = docs.select(row_join_key().alias("key"), "text").join(
        doc_passages.hint("shuffle_hash"), "key", "left"
    )

    @arrow_udf("struct<n_removed bigint, text binary>")
    def remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        results = map(
            _remove_word_spans, texts.to_pylist(), starts.to_pylist(), ends.to_pylist()
        )
        return pa.array(
            results, pa.struct({"n_removed": pa.int64(), "text": pa.binary()})
        )

    affected_text = encode_utf8(when(isnotnull("passages"), col("text")))
    return joined.withColumn(
        "result",
        remove_spans(affected_text, "passages.start_word", "passages.end_word"),
    ).selectExpr(
        "key.doc_id",
        "coalesce(passages, array()) AS passages",
        "result.n_removed",
        "coalesce(string(result.text), text) AS kept_text",
    )


def _find_shared_windows(docs: DataFrame, rule: PassageRule, n_words: int) -> DataFrame:
    """Return the compact windows whose min-hash (``key``) also occurs in another document."""
    n_windows = 2 * rule.n_hashes * n_words // rule.min_shingles
    key_filter = DuplicateKeyFilter(
        docs.sparkSession, ["centre", "to_first", "to_last"], n_windows
    )

    def emit_windows(
        chunks: Iterator[tuple[pa.Array, list[bytes]]],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in chunks:
            keys, text_indices, *positions = map(
                np.concatenate, zip(*rule.windows(texts))
            )
            yield key_filter.send([keys, doc_ids.to_numpy()[text_indices], *positions])

    return key_filter.repeats(map_texts(docs, emit_windows, BLOCKS_SCHEMA))


def _find_candidate_pairs(shared_windows: DataFrame, rule: PassageRule) -> DataFrame:
    """Return pairs of word ranges around runs of aligned subsequences that may share enough min-hashes."""

    def merge_supported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for windows in rebatch_by_document(batches):
            columns = (
                windows[name].to_numpy()
                for name in ("doc_id", "first", "last", "source_id")
            )
            yield _merged(windows.filter(rule.supported(*columns)))

    # The earliest document with a key may be unrelated, so its window must not limit the range a match counts towards.
    matches = with_earliest_source(shared_windows).selectExpr(
        "doc_id",
        "source.doc_id AS source_id",
        "centre - source.centre AS shift",
        "centre - to_first AS first",
        "centre - to_last AS last",
    )
    matches = matches.repartition("doc_id").sortWithinPartitions("doc_id")
    supported = matches.mapInArrow(merge_supported, matches.schema).repartition(
        "doc_id"
    )
    # Pad the range: near its ends, a passage may have no min-hash that first occurred in its source.
    return ranges_around(supported, rule, own_margin=rule.min_words)


def _merged(matches: pa.RecordBatch) -> pa.RecordBatch:
    """Merge overlapping matches with the same document pair and shift into one ``[first, last]`` interval."""
    group_keys = matches.drop_columns(["first", "last"])
    group_hashes = hash_columns(column.to_numpy() for column in group_keys.columns)
    _, first_rows, group = np.unique(
        group_hashes, return_index=True, return_inverse=True
    )
    starts, ends = merge_spans(
        group << 32 | matches["first"].to_numpy(),
        group << 32 | matches["last"].to_numpy() + 1,
    )
    group, first = np.divmod(starts, 1 << 32)
    return pa.record_batch(
        [*group_keys.take(first_rows[group]).columns, first, first + ends - starts - 1],
        matches.schema,
    )


def _windows_to_runs(windows: DataFrame) -> DataFrame:
    """Convert compact windows to the runs of subsequences they represent."""
    runs = windows.selectExpr(
        "doc_id",
        "centre - to_first AS first",
        "centre - to_last AS last",
        "1 AS weight",
    )
    return runs.repartition("doc_id")


def _filter_seen_earlier(
    runs: DataFrame, candidates: DataFrame, rule: PassageRule
) -> DataFrame:
    """Keep the parts of ``runs`` whose min-hashes occur in earlier documents, not just later ones."""
    margin = rule.min_words
    unpadded = (
        f"if(start_word > 0, start_word + {margin}, 0) AS first",
        f"end_word - {rule.min_words + margin} AS last",
    )
    unpadded = find_covered_runs(
        candidates.selectExpr("doc_id", *unpadded, "1 AS weight").repartition("doc_id"),
        ["doc_id"],
        1,
    )
    return intersect_runs(runs, unpadded)


def _find_possible_sources(
    queries: DataFrame, shared_windows: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the runs of subsequences that share enough min-hashes with ``queries``."""
    query_windows = LookupTable.of(queries, ["doc_id"]).join(
        shared_windows, stored=True
    )
    keys = (
        query_windows.where("centre - to_first <= last AND first <= centre - to_last")
        .select("key")
        .distinct()
    )
    source_windows = LookupTable.of(keys, ["key"]).join(
        shared_windows, "left_semi", stored=True
    )
    return find_covered_runs(
        _windows_to_runs(source_windows), ["doc_id"], rule.min_matches
    )


def _find_unresolved_runs(
    candidate_runs: DataFrame, verified: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return candidate runs outside all verified passages, flagged ``wanted``, plus runs that could be their source.

    A verbatim passage is never the earliest source, because its own source has the same words.
    """
    resolved = verified.selectExpr(
        "doc_id", "start_word", f"end_word - {rule.min_words}", "verbatim"
    )
    return (
        subtract_spans(candidate_runs, verified, rule)
        .selectExpr("*", "true AS wanted")
        .union(resolved.where("NOT verbatim"))
    )


def _find_repeated_subsequences(
    runs: DataFrame, words: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the ``wanted`` subsequences in ``runs`` that occur in an earlier document, along with those occurrences."""
    key_filter = DuplicateKeyFilter(
        runs.sparkSession,
        ["start"],
        runs.selectExpr("sum(last - first + 1)").first()[0] or 0,
    )
    covering_shingles = [
        *range(0, rule.min_shingles - 1, rule.shingle_words),
        rule.min_shingles - 1,
    ]

    def emit_subsequences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in chunk_slices(batch["run"])
        ):
            word_hashes, offsets = concat_word_runs(chunk["run"])
            shingles, n_starts = (
                shingle_hashes(word_hashes, rule.shingle_words),
                np.diff(offsets) - rule.min_words + 1,
            )
            starts = concat_ranges(offsets[:-1], n_starts)
            keys = hash_columns(
                shingles[starts + position] for position in covering_shingles
            )
            doc_ids, first_starts, is_query = (
                column.to_numpy(zero_copy_only=False) for column in chunk.columns[:3]
            )
            yield key_filter.send(
                [keys, doc_ids.repeat(n_starts), concat_ranges(first_starts, n_starts)],
                is_query.repeat(n_starts),
            )

    runs_with_words = with_words(runs, words, rule).select(
        "doc_id", "first", "wanted", "run"
    )
    return key_filter.repeats(
        runs_with_words.mapInArrow(emit_subsequences, BLOCKS_SCHEMA)
    )


def _build_verbatim_passages(duplicates: DataFrame, rule: PassageRule) -> DataFrame:
    """Merge consecutive duplicate subsequences into passages where they are also consecutive in their earliest source."""
    matches = with_earliest_source(duplicates).selectExpr(
        "doc_id",
        "source.doc_id AS source_id",
        "start - source.start AS shift",
        "start AS first",
        "start AS last",
    )
    return find_covered_runs(
        matches.withColumn("weight", lit(1)).repartition("doc_id"),
        matches.columns[:3],
        1,
    ).selectExpr(
        "doc_id",
        "source_id",
        "first AS start_word",
        f"last + {rule.min_words} AS end_word",
        "first - shift AS source_start",
        f"last - shift + {rule.min_words} AS source_end",
        "1D AS similarity",
    )


def _hash_texts(texts: list[bytes]) -> list[bytes]:
    """Encode each text as a sequence of 4-byte word hashes."""
    words = TokenizedTexts.of(texts)
    hashes = words.hashes().astype("<u4")
    return [
        hashes[start:end].tobytes() for start, end in pairwise(words.bounds.tolist())
    ]


def _remove_word_spans(
    text: bytes, starts: list[int] | None, ends: list[int] | None
) -> tuple[int, bytes | None]:
    if not starts:
        return 0, None
    starts, ends = merge_spans(np.array(starts), np.array(ends))
    byte_starts, byte_ends = TokenizedTexts.of([text]).byte_range(starts, ends)
    return (ends - starts).sum(), b"".join(
        text[start:end]
        for start, end in zip([0, *byte_ends], [*byte_starts, len(text)])
    )
