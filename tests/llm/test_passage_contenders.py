"""Tests for pruning query and source candidates that share common phrases before the banded MinHash join."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.pandas.types import from_arrow_schema

from statloom.llm import passage_sources
from statloom.llm.compact_windows import PassageRule
from statloom.llm.passage_contenders import (
    find_query_candidates,
    min_distinct_counts,
    find_source_candidates,
)
from statloom.llm.passage_dedup import _hash_texts
from statloom.llm.passage_ranges import _VERIFIED_SCHEMA
from statloom.plans.lineage import materialize
from tests.llm.corpus import random_text

RUN_SCHEMA = "doc_id long, first long, last long"


def collect_start_positions(runs_df):
    return {
        (doc_id, start)
        for doc_id, first, last in runs_df.collect()
        for start in range(first, last + 1)
    }


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 5), st.booleans()), min_size=1, max_size=30),
    st.integers(1, 8),
)
def test_min_distinct_counts_returns_minimum_over_covering_windows(entries, width):
    keys, is_start = map(np.array, zip(*entries))
    is_start[max(len(keys) - width + 1, 0) :] = False
    distinct_counts = {
        start: len({*keys[start : start + width]}) for start in np.flatnonzero(is_start)
    }
    covering = (
        [n for start, n in distinct_counts.items() if start <= pos < start + width]
        for pos in range(len(keys))
    )
    assert min_distinct_counts(keys, is_start, width).tolist() == [
        min(counts, default=width) for counts in covering
    ]


def test_pruning_keeps_most_similar_and_earliest_matching_source_per_query(spark):
    rng = random.Random(3)
    rule = PassageRule(min_words=10, shingle_words=1)
    texts = {}
    for doc_id in range(-20, 130):
        period = rng.choice([5, 8, 14, 14])
        words = [100 * period + pos % period for pos in range(14)]
        for pos in rng.sample(range(14), rng.randint(1, 4)):
            words[pos] = rng.choice([rng.randrange(3), 10_000 + 20 * doc_id + pos])
        texts[doc_id] = words
    hashed_rows = [
        (doc_id, np.array(words, "<u4").tobytes()) for doc_id, words in texts.items()
    ]
    words = spark.createDataFrame(hashed_rows, "doc_id long, words binary")
    source_runs_df = spark.createDataFrame(
        [(doc_id, 0, 4) for doc_id in texts], RUN_SCHEMA
    )
    query_runs_df = source_runs_df.where("doc_id % 3 = 0")
    query_shingles_df, source_shingles_df = (
        passage_sources._extract_shingles(df, words, rule)
        for df in (query_runs_df, source_runs_df)
    )
    query_candidates = collect_start_positions(
        find_query_candidates(query_shingles_df, source_shingles_df, rule)
    )
    source_candidates = collect_start_positions(
        find_source_candidates(source_shingles_df, query_shingles_df, rule)
    )

    shingles = {
        (doc_id, start): {*texts[doc_id][start : start + 10]}
        for doc_id, start in collect_start_positions(source_runs_df)
    }
    n_matched = 0
    for query in collect_start_positions(query_runs_df):
        jaccard = {
            source: len(shingles[query] & other) / len(shingles[query] | other)
            for source, other in shingles.items()
        }
        if jaccard := {
            source: score
            for source, score in jaccard.items()
            if source[0] < query[0] and score >= rule.similarity
        }:
            n_matched += 1
            assert query in query_candidates and min(jaccard) in source_candidates
            assert max(jaccard.get(source, 0) for source in source_candidates) == max(
                jaccard.values()
            )
    assert (
        20
        < n_matched
        <= len(query_candidates)
        < len(collect_start_positions(query_runs_df))
        and len(source_candidates) < len(shingles) / 2
    )


def test_sources_differing_only_in_unique_words_are_pruned_to_one_representative(
    spark, monkeypatch
):
    # Synthetic boilerplate: each document replaces the same word with a unique token.
    # The two earliest documents also replace a second word.
    boilerplate = random_text(50, 41).split()
    captured_sources = []
    band_windows = passage_sources._band_windows
    changes = {-1: (10, 25), 0: (25, 35), **dict.fromkeys(range(1, 101), (25,))}
    texts = [
        " ".join(
            f"new{doc_id}" if pos in changed_positions else word
            for pos, word in enumerate(boilerplate)
        ).encode()
        for doc_id, changed_positions in changes.items()
    ]

    def spy_band_windows(query_runs_df, source_runs_df, *args):
        captured_sources.append(collect_start_positions(source_runs_df))
        return band_windows(query_runs_df, source_runs_df, *args)

    monkeypatch.setattr(passage_sources, "_band_windows", spy_band_windows)
    words_df = spark.createDataFrame(
        zip(changes, _hash_texts(texts)), "doc_id long, words binary"
    )
    runs_df = spark.createDataFrame([(doc_id, 0, 0) for doc_id in changes], RUN_SCHEMA)
    empty_df = spark.createDataFrame([], from_arrow_schema(_VERIFIED_SCHEMA))
    result_df = passage_sources.with_other_sources(
        empty_df,
        runs_df.where("doc_id > 0"),
        runs_df,
        words_df,
        PassageRule(),
        materialize,
    )
    result_df = result_df.select(
        "doc_id", "source_id", "start_word", "end_word", "similarity"
    )
    assert sorted(result_df.collect()) == [
        (doc_id, 1, 0, 50, 41 / 51) for doc_id in range(2, 101)
    ]
    assert captured_sources == [{(1, 0)}]
