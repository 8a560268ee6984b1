import random
import statistics
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statloom.llm import (
    passage_checks,
    passage_dedup,
    passage_sources,
    queries,
    repeated_keys,
)
from statloom.llm.arrays import mix64, lengths_to_offsets, shingle_hashes
from statloom.llm.batches import rebatch_by_document
from statloom.llm.compact_windows import PassageRule, cartesian_nodes
from statloom.llm.passage_checks import find_greedy_matches, find_all_matches
from statloom.llm.passage_dedup import (
    _find_candidate_pairs,
    find_passages,
    remove_passages,
)
from statloom.llm.passage_probes import choose_probes, near_recurrence
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    split_lowercase_words,
)

PASSAGE = random_text(50, 100)
EDITED = random_text(200, 101).split()
SCATTERED = random_text(60, 102).split()
PLANTED_DUPLICATES = {
    1: f"{random_text(80, 11)} {PASSAGE} {random_text(80, 12)}",
    2: f"Über alles: {PASSAGE.upper()}\nThe end",
    3: f"{random_text(80, 13)} {' '.join(PASSAGE.split()[:49])} {random_text(80, 14)}",
    4: f"{random_text(30, 15)} {' '.join(EDITED)}",
    5: f"{random_text(70, 16)} {' '.join([*EDITED[:45], 'new', *EDITED[45:90], *EDITED[92:135], 'x', *EDITED[136:]])} tail",
    # Each shingle of the passage in 30 and 31 first occurs in one of these documents, but none overlaps enough to match.
    **{
        20
        + part: f"{random_text(60, 20 + part)} {' '.join(SCATTERED[8 * part : 8 * part + 12])}"
        for part in range(7)
    },
    30: f"{' '.join(SCATTERED)} {random_text(40, 17)}",
    31: f"{random_text(40, 18)} {' '.join(SCATTERED)}",
    **{
        100 + copy: f"{random_text(10 + copy, 200 + copy)} {PASSAGE}"
        for copy in range(40)
    },
    9500: "la " * 70,
}


def shingles(words):
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def run_pair_verification(pairs, rule, match_fn=find_greedy_matches):
    targets, sources = (
        [shingle_hashes(np.array(words, int), rule.shingle_words) for words in side]
        for side in zip(*pairs)
    )
    return sorted(
        row for matches in match_fn(targets, sources, rule) for row in zip(*matches)
    )


def make_near_duplicate_groups(n_groups=6, n_copies=45):
    """Generate copies of synthetic passages, each with a few words replaced, inserted or deleted."""
    rng, rows = random.Random(0), []
    for doc_id in range(n_groups * n_copies):
        words = random_text(90, 700 + doc_id % n_groups).split()
        for _ in range(rng.randint(2, 4)):
            pos = rng.randrange(len(words))
            new_word = rng.choice(["the", f"new{doc_id}"])
            words[pos : pos + 1] = rng.choice([[new_word], [new_word, words[pos]], []])
        rows.append(
            (
                doc_id,
                f"{random_text(rng.randrange(20), 5000 + doc_id)} {' '.join(words)}",
            )
        )
    return rows


def brute_force_near_duplicate_words(rows):
    """Return (doc_id, position) for every word in a near-duplicate 50-word window.

    A window qualifies if an earlier one contains its first and last shingles and their Jaccard similarity is at least 0.8.
    """
    windows_by_shingle = defaultdict(set)
    duplicate_positions = set()
    for doc_id, text in sorted(rows):
        words = split_lowercase_words(text)
        windows = [
            frozenset(shingles(words[start : start + 50]))
            for start in range(len(words) - 49)
        ]
        for start, target in enumerate(windows):
            candidates = (
                windows_by_shingle[tuple(words[start : start + 5])]
                & windows_by_shingle[tuple(words[start + 45 : start + 50])]
            )
            if any(
                len(target & source) / len(target | source) >= 0.8
                for source in candidates
            ):
                duplicate_positions.update(
                    (doc_id, pos) for pos in range(start, start + 50)
                )
        for target in windows:
            for shingle in target:
                windows_by_shingle[shingle].add(target)
    return duplicate_positions


def assert_complete_and_correct(result, rows):
    """Assert that all words in exact duplicates are reported and each passage has the correct Jaccard similarity."""
    words = {doc_id: split_lowercase_words(text) for doc_id, text in rows}
    first_doc_by_window = {}
    duplicates = defaultdict(set)
    reported = defaultdict(set)
    for doc_id in sorted(words.keys() - {None}):
        for start in range(len(words[doc_id]) - 49):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[doc_id][start : start + 50]), doc_id
                )
                < doc_id
            ):
                duplicates[doc_id].update(range(start, start + 50))
    for row in result:
        for start, end, source_id, source_start, source_end, similarity in row.passages:
            target = shingles(words[row.doc_id][start:end])
            source = shingles(words[source_id][source_start:source_end])
            assert (
                source_id < row.doc_id
                and min(end - start, source_end - source_start) >= 50
            )
            assert similarity == len(target & source) / len(target | source) >= 0.8
            reported[row.doc_id].update(range(start, end))
        assert (
            row.n_removed == len(reported[row.doc_id])
            and duplicates[row.doc_id] <= reported[row.doc_id]
        )
    assert len(result) == len(rows) and any(duplicates.values())


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=30), min_size=1, max_size=4),
    st.integers(1, 8),
)
def test_each_long_subsequence_maps_to_one_window_with_its_min_hash(texts, min_length):
    offsets = lengths_to_offsets(list(map(len, texts)))
    hashes = np.array(sum(texts, []), np.uint64) << 32
    tree, left, centre, right = cartesian_nodes(
        hashes, offsets[:-1], offsets[1:], min_length
    )
    assert (right - left >= min_length).all()
    for text_idx, (text_start, text_end) in enumerate(zip(offsets, offsets[1:])):
        for start in range(text_start, text_end):
            for end in range(start + min_length, text_end + 1):
                (node,) = np.flatnonzero(
                    (left <= start)
                    & (start <= centre)
                    & (centre < end)
                    & (end <= right)
                )
                assert (
                    tree[node] == text_idx
                    and hashes[centre[node]] == hashes[start:end].min()
                )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(*(st.integers(0, max_value) for max_value in (1, 12, 8, 3))),
        min_size=1,
        max_size=40,
    ).map(sorted)
)
def test_window_support_counts_only_same_or_earlier_sources(windows):
    def count_votes(text, start, source):
        return sum(
            other_text == text
            and first <= start <= first + n
            and other_source <= source
            for other_text, first, n, other_source in windows
        )

    expected = [
        any(count_votes(text, first + offset, source) >= 4 for offset in range(n + 1))
        for text, first, n, source in windows
    ]
    texts, starts, lengths, sources = np.array(windows).T
    assert (
        PassageRule().supported(texts, starts, starts + lengths, sources - 2).tolist()
        == expected
    )


def test_rows_of_one_document_stay_in_one_batch():
    batches = (
        pa.record_batch({"doc_id": ids})
        for ids in ([1, 1], [1, 2], [2, 2], [3], [3, 4, 5])
    )
    assert [batch["doc_id"].to_pylist() for batch in rebatch_by_document(batches)] == [
        [1, 1, 1],
        [2, 2, 2],
        [3, 3, 4],
        [5],
    ]


def test_verification_excludes_mismatched_span():
    target = np.arange(200)
    source = np.concatenate([[900], target[10:70], np.arange(1000, 1060), target[130:]])
    matches = run_pair_verification([(target, source)], PassageRule())
    assert matches == [
        (0, 10, 70, 1, 61, 1.0, True),
        (0, 130, 200, 121, 191, 1.0, True),
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(*[st.lists(st.integers(0, 12), max_size=25)] * 2),
        min_size=1,
        max_size=4,
    ),
    st.integers(1, 4),
)
def test_batched_verification_matches_set_based_reference(pairs, min_words):
    def reference_matches(target, source, shared_positions):
        if (
            not shared_positions
            or len(
                target_span := target[shared_positions[0] : shared_positions[-1] + 1]
            )
            < min_words
        ):
            return []
        source_positions = [
            pos for pos, word in enumerate(source) if word in target_span
        ]
        source_span = source[source_positions[0] : source_positions[-1] + 1]
        gaps = np.diff(shared_positions)
        similarity = len({*target_span} & {*source_span}) / len(
            {*target_span, *source_span}
        )
        if similarity >= 0.8 and len(source_span) >= min_words:
            return [
                (
                    shared_positions[0],
                    shared_positions[-1] + 1,
                    source_positions[0],
                    source_positions[-1] + 1,
                    similarity,
                    target_span == source_span,
                )
            ]
        if len(target_span) == len(shared_positions):
            return []
        split_idx = statistics.median_high(np.flatnonzero(gaps == gaps.max())) + 1
        return reference_matches(
            target, source, shared_positions[:split_idx]
        ) + reference_matches(target, source, shared_positions[split_idx:])

    assert run_pair_verification(pairs, PassageRule(min_words, shingle_words=1)) == [
        (pair_idx, *passage)
        for pair_idx, (target, source) in enumerate(pairs)
        for passage in reference_matches(
            target, source, [pos for pos, word in enumerate(target) if word in source]
        )
    ]


def test_verification_finds_match_across_widest_gap():
    source = np.arange(90)
    target = np.where(np.isin(source, [15, 45, 75]), source + 1000, source)
    assert run_pair_verification(
        [(target, source)], PassageRule(), find_all_matches
    ) == [(0, 16, 75, 16, 75, 50 / 60, False)]


def test_verification_finds_match_when_source_repeats_a_shingle():
    target = [*range(30), 999, *range(31, 60)]
    source = [*range(80), *range(10, 15)]
    assert run_pair_verification(
        [(target, source)], PassageRule(), find_all_matches
    ) == [(0, 0, 60, 0, 60, 51 / 61, False)]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(*[st.lists(st.integers(0, 7), max_size=30)] * 2),
        min_size=1,
        max_size=4,
    ),
    st.integers(1, 9),
)
def test_verification_covers_every_similar_subsequence(pairs, window_size):
    matches = run_pair_verification(
        pairs, PassageRule(window_size, shingle_words=1), find_all_matches
    )
    for pair_idx, start, end, source_start, source_end, similarity, is_exact in matches:
        target_span, source_span = (
            pairs[pair_idx][0][start:end],
            pairs[pair_idx][1][source_start:source_end],
        )
        assert (
            similarity
            == len({*target_span} & {*source_span}) / len({*target_span, *source_span})
            >= 0.8
        )
        assert (
            is_exact == (target_span == source_span)
            and min(len(target_span), len(source_span)) >= window_size
        )
    for pair_idx, (target, source) in enumerate(pairs):
        source_windows = [
            {*source[pos : pos + window_size]}
            for pos in range(len(source) - window_size + 1)
        ]
        for pos in range(len(target) - window_size + 1):
            target_span = target[pos : pos + window_size]
            if {target_span[0], target_span[-1]} <= {*source} and any(
                len({*target_span} & window) / len({*target_span} | window) >= 0.8
                for window in source_windows
            ):
                assert any(
                    row[0] == pair_idx and row[1] <= pos <= row[2] - window_size
                    for row in matches
                )


@pytest.mark.usefixtures("as_if_large")
def test_planted_duplicates_are_removed_from_all_but_first_document(spark, monkeypatch):
    monkeypatch.setattr(repeated_keys, "RECORDS_PER_SHARD", 2000)
    rows = [
        *PLANTED_DUPLICATES.items(),
        (2, PLANTED_DUPLICATES[2]),
        *EDGE_CASE_ROWS,
        (None, PASSAGE),
    ]
    docs_df = make_documents_df(spark, rows)
    result = remove_passages(docs_df, find_passages(docs_df)).collect()
    assert_complete_and_correct(result, rows)
    removed_counts = {row.doc_id: row.n_removed for row in result if row.n_removed}
    assert removed_counts == {
        2: 50,
        5: 199,
        31: 60,
        9500: 70,
        **dict.fromkeys(range(100, 140), 50),
    }
    deduped_texts = {row.doc_id: row.kept_text for row in result}
    assert (deduped_texts[1], deduped_texts[2], deduped_texts[9001]) == (
        PLANTED_DUPLICATES[1],
        "Über alles: \nThe end",
        None,
    )


def test_finds_near_duplicates_when_most_shingles_predate_the_source(spark):
    rows = []
    for i in range(20):
        words = random_text(130, 300 + i).split()
        # Three quarters of the shingles first occur in unrelated documents, six per document.
        phrases = {
            1000 * i + pos: " ".join(words[pos : pos + 10]) for pos in range(0, 128, 8)
        }
        rows += [
            (-n, f"{random_text(50, 10**6 + n)} {phrase} {random_text(50, 10**7 + n)}")
            for n, phrase in phrases.items()
        ]
        edited = [*words[:43], "changed", *words[44:87], "too", *words[88:]]
        rows += [(100 + i, " ".join(words)), (200 + i, " ".join(edited))]
    docs_df = make_documents_df(spark, rows)
    result = (
        remove_passages(docs_df, find_passages(docs_df))
        .where("n_removed > 0")
        .collect()
    )
    assert {row.doc_id: row.n_removed for row in result} == dict.fromkeys(
        range(200, 220), 130
    )
    assert all(
        passage.source_id == row.doc_id - 100
        for row in result
        for passage in row.passages
    )


def test_leading_shingles_of_earlier_documents_still_count_toward_later_source(spark):
    # Documents 10 and 11 share five min-hashes. Three of those are the first shingle of an unrelated document.
    windows = [
        (key, doc_id, 20 + key, 15 + key, 10 + key)
        for key in range(5)
        for doc_id in (10, 11)
    ]
    windows += [(key, key, 0, 0, 0) for key in range(3)]
    windows_df = spark.createDataFrame(
        windows, ["key", "doc_id", "centre", "to_first", "to_last"]
    )
    (candidate,) = _find_candidate_pairs(windows_df, PassageRule()).collect()
    assert (candidate.doc_id, candidate.source_id) == (11, 10)
    assert (
        max(candidate.start_word, candidate.source_start) <= 5
        and min(candidate.end_word, candidate.source_end) >= 60
    )


def test_finds_source_despite_many_earlier_variants(spark):
    rows = []
    for base_id in range(0, 1000, 100):
        words = random_text(60, 600 + base_id).split()
        edits = [
            *((8 + variant % 13, 39 + variant % 12) for variant in range(60)),
            (),
            (30,),
        ]
        for variant, edit_positions in enumerate(edits):
            edited = (
                f"new{variant}" if pos in edit_positions else word
                for pos, word in enumerate(words)
            )
            rows.append((base_id + variant, " ".join(edited)))
    result = find_passages(make_documents_df(spark, rows)).where("doc_id % 100 = 61")
    result = result.select(
        "doc_id", "source_id", "start_word", "end_word", "similarity"
    ).collect()
    assert sorted(result) == [
        (base_id + 61, base_id + 60, 0, 60, 51 / 61) for base_id in range(0, 1000, 100)
    ]


def test_near_duplicate_removal_covers_brute_force_matches(spark):
    rows = make_near_duplicate_groups()
    docs_df = make_documents_df(spark, rows)
    result = remove_passages(docs_df, find_passages(docs_df)).collect()
    assert_complete_and_correct(result, rows)
    reported = {
        (row.doc_id, pos)
        for row in result
        for passage in row.passages
        for pos in range(*passage[:2])
    }
    assert not brute_force_near_duplicate_words(rows) - reported


def test_templated_documents_reach_full_recall_with_few_comparisons(spark, monkeypatch):
    # A synthetic form letter in which every seventh word has eight possible values.
    rng = random.Random(5)
    template = list(enumerate(random_text(120, 900).split()))
    variants = (
        [word if pos % 7 else f"{word}{rng.randrange(8)}" for pos, word in template]
        for _ in range(600)
    )
    rows = list(enumerate(map(" ".join, variants)))
    comparison_counts = []
    original_verify = passage_dedup.verify_ranges
    for module in (passage_dedup, passage_sources):
        monkeypatch.setattr(
            module,
            "verify_ranges",
            lambda *args: comparison_counts.append(args[0].count())
            or original_verify(*args),
        )
    result = find_passages(make_documents_df(spark, rows)).collect()
    reported = {
        (row.doc_id, pos)
        for row in result
        for pos in range(row.start_word, row.end_word)
    }
    assert set() < brute_force_near_duplicate_words(rows) <= reported
    for row in result:
        target = shingles(rows[row.doc_id][1].split()[row.start_word : row.end_word])
        source = shingles(
            rows[row.source_id][1].split()[row.source_start : row.source_end]
        )
        assert row.similarity == len(target & source) / len(target | source) >= 0.8
    # The first two passes compare only against the earliest sources of each key, so they scale with the document count.
    assert (
        sum(comparison_counts[:2]) < 20 * len(rows)
        and sum(comparison_counts[2:]) < 0.05 * len(rows) * (len(rows) - 1) / 2
    )


def test_band_windows_group_consecutive_subsequences_with_equal_min_hashes():
    rule = PassageRule(min_words=9, n_bands=3, band_hashes=2)
    hashes = mix64(np.arange(90) % 40)
    starts = np.array([*range(30), *range(31, 86)])
    for band, (keys, first, last) in enumerate(rule.band_windows(hashes, starts)):
        multipliers = mix64(rule.n_hashes + 2 * band + np.arange(2)) | 1
        min_hashes = [
            tuple((hashes[start : start + 5, None] * multipliers).min(axis=0))
            for start in starts
        ]
        pairs = set(zip(min_hashes, keys.repeat(last - first + 1), strict=True))
        assert (
            len(pairs) == len(set(min_hashes)) == len(set(keys))
            and (starts[last] - starts[first] == last - first).all()
        )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 60), min_size=20, max_size=20),
    st.randoms(use_true_random=True),
)
def test_every_similar_source_matches_a_probe(target, rng):
    source = list(target)
    key_frequencies = [rng.randint(1, 9) for _ in range(61)]
    for pos in rng.sample(range(1, 19), rng.randint(0, 4)):
        source[pos] = rng.choice([target[0], 100 + pos])
    source_counts = np.array(
        [key_frequencies[key] if key in source else key % 2 for key in target]
    )
    positions, repetitive, _, _ = choose_probes(
        np.array(target), source_counts, np.array([0]), PassageRule(20, shingle_words=1)
    )
    source_keys = {
        *zip(source, near_recurrence(np.array(source), 20)),
        *((key, False) for key in source),
    }
    if len({*target} & {*source}) / len({*target, *source}) >= 0.8:
        assert source_keys & {
            (target[pos], flag) for pos, flag in zip(positions, repetitive)
        }


def test_query_finds_all_exact_duplicates(spark, small_dir, corpus):
    assert_complete_and_correct(
        queries.repeated_passages(spark, small_dir).collect(), corpus[:200]
    )


def test_empty_table(spark):
    assert (
        remove_passages(
            make_documents_df(spark, []), find_passages(make_documents_df(spark, []))
        ).collect()
        == []
    )


def test_pair_batch_is_indexed_once_for_both_comparisons(monkeypatch):
    calls = []
    original_occurrences = passage_checks._occurrences
    monkeypatch.setattr(
        passage_checks,
        "_occurrences",
        lambda *args: calls.append(args) or original_occurrences(*args),
    )
    hashes = mix64(np.arange(80))
    (matches,) = find_all_matches([hashes], [hashes[10:]], PassageRule())
    assert (matches.start.tolist(), matches.end.tolist(), len(calls)) == ([10], [84], 1)
