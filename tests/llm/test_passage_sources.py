"""Tests that the search for additional passage sources limits its candidate and match counts."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import expr

from statloom.llm import passage_sources, repeated_keys
from statloom.llm.compact_windows import PassageRule
from statloom.llm.passage_dedup import _hash_texts, find_passages
from tests.llm.corpus import make_documents_df, random_text


def test_filters_out_sources_without_a_matching_probe(spark):
    sources_df = spark.range(100).selectExpr(
        "id AS doc_id", "explode(array(1L, 2L)) AS key", "id = 7 AS repetitive"
    )
    probes_df = spark.createDataFrame(
        [(90, 1, True), (90, 2, True), (2, 2, False)], sources_df.schema
    )
    probed_df = passage_sources._filter_probed_positions(
        sources_df, passage_sources._count_sources_per_key(sources_df), probes_df
    )
    assert sorted(probed_df.select("key", "doc_id").collect()) == [
        (1, 7),
        (2, 0),
        (2, 1),
        (2, 7),
    ]


def test_filters_out_probes_without_a_matching_source(spark):
    sources_df = spark.range(3, 100).selectExpr(
        "id AS doc_id", "id % 2 AS key", "id = 7 AS repetitive"
    )
    matched = [(5, 0, False), (8, 1, True)]
    unmatched = [(4, 0, False), (90, 0, True), (7, 1, True), (90, 2, False)]
    probes_df = spark.createDataFrame(matched + unmatched, sources_df.schema)
    assert (
        sorted(passage_sources._filter_matched_probes(probes_df, sources_df).collect())
        == matched
    )


def test_near_duplicates_skip_pairwise_matching_once_an_earlier_source_matches(
    spark, monkeypatch
):
    # Variants of a synthetic text, in order: two words changed, the original, then many with one word changed.
    words = random_text(56, 77).split()
    edits = [(15, 40), (), *((8 + i % 40,) for i in range(80))]
    rows = [
        (
            doc_id,
            " ".join(
                f"new{doc_id}" if pos in edit_positions else word
                for pos, word in enumerate(words)
            ),
        )
        for doc_id, edit_positions in enumerate(edits)
    ]
    pair_counts = []
    original_ranges_around = passage_sources.ranges_around

    def ranges_around_spy(matches_df, *args):
        pair_counts.append(matches_df.select("doc_id", "source_id").distinct().count())
        return original_ranges_around(matches_df, *args)

    monkeypatch.setattr(passage_sources, "ranges_around", ranges_around_spy)
    result = (
        find_passages(make_documents_df(spark, rows))
        .select("doc_id", "start_word", "end_word")
        .collect()
    )
    assert {(doc_id, 0, 56) for doc_id in range(2, len(rows))} <= set(result)
    assert sum(pair_counts) < 10 * len(rows)


def test_emits_only_band_windows_shared_by_a_target_and_an_earlier_source(spark):
    texts = {doc_id: random_text(60, 500 + doc_id).encode() for doc_id in range(-2, 30)}
    # Target 20 matches earlier source -2, target 5 matches only a later document, and duplicates 7 and 8 are not targets.
    texts |= {20: texts[-2], 25: texts[5], 8: texts[7]}
    words_df = spark.createDataFrame(
        zip(texts, _hash_texts(list(texts.values()))), "doc_id long, words binary"
    )
    ranges_df = words_df.selectExpr("doc_id", "0L AS first", "10L AS last")
    targets_df = ranges_df.where("doc_id IN (5, 20, 21)")
    sources_df = ranges_df.where("doc_id NOT IN (20, 21)")
    windows_df = passage_sources._band_windows(
        targets_df, sources_df, words_df, PassageRule()
    )
    start_counts_df = windows_df.groupBy("doc_id", "asks").agg(
        expr("sum(last - first + 1)")
    )
    assert sorted(start_counts_df.collect()) == [
        (-2, False, 11 * PassageRule().n_bands),
        (20, True, 11 * PassageRule().n_bands),
    ]


def test_hot_key_is_spread_across_shards_without_losing_records(spark, monkeypatch):
    monkeypatch.setattr(repeated_keys, "RECORDS_PER_SHARD", 100)
    key_filter = repeated_keys.RequestedKeyFilter(spark, [], 1000)
    source_columns = [np.full(1000, 7), np.arange(1000), np.zeros(1000, int)]
    request_columns = list(np.array([[7, 8], [500, 500], [1, 1]]))
    blocks = pa.Table.from_batches(
        [key_filter.send(source_columns), key_filter.send(request_columns)]
    )
    assert max(blocks["size"].to_pylist()) < 200
    result = key_filter.demanded(spark.createDataFrame(blocks)).collect()
    assert sorted(result) == sorted(
        [(7, 500, 1), *((7, doc_id, 0) for doc_id in range(1000))]
    )
