import random
import re
from collections import Counter
from itertools import islice

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statloom.llm import periodic_runs
from statloom.llm.arrays import lengths_to_offsets
from statloom.llm.periodic_runs import (
    PeriodicRunConfig,
    collapse_runs,
    find_runs,
    detect_periodic_runs,
)
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    row_multiset,
    make_documents_df,
    random_text,
)

# Synthetic periodic runs: nested, overlapping, just long enough, just too short, and broken by a capital letter.
PERIODIC_ROWS = [
    (1, "a a a a a a b " * 4 + "end"),
    (2, "x y " * 4 + "x x x x x x"),
    (3, "go go go go go go"),
    (4, "go go go go go, " + "one two three " * 3 + "one two"),
    (5, "la la la La la la la"),
    (6, f"start\n{(random_text(70, 5) + '\t') * 4}{random_text(9, 5)} stop"),
]


def reference_runs(words, min_words=6, min_repeats=4):
    """Find periodic runs by trying every period at every position, keeping each run's smallest period."""
    words = np.unique(np.array(words, object), return_inverse=True)[1]
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(words[period:] == words[:-period], prepend=False, append=False)
        ).reshape(-1, 2)
        for start, end in boundaries[
            np.diff(boundaries)[:, 0] + period >= max(min_words, min_repeats * period)
        ].tolist():
            run = words[start : end + period]
            if not any(
                (run[shorter_period:] == run[:-shorter_period]).all()
                for shorter_period in range(1, period)
            ):
                runs.append((start, len(run), period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_collapse(words, runs):
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped_positions]


def split_cased_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _repetition_strategy(words_strategy):
    repetitions = st.builds(
        lambda words, n_repeats: words * n_repeats, words_strategy, st.integers(1, 7)
    )
    return st.lists(repetitions, max_size=3).map(lambda parts: sum(parts, []))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        _repetition_strategy(
            _repetition_strategy(st.lists(st.integers(0, 2), max_size=4))
        ),
        max_size=3,
    ),
    *[st.integers(3, 7)] * 2,
)
def test_runs_in_concatenated_texts_match_brute_force(texts, min_words, min_repeats):
    offsets = lengths_to_offsets(list(map(len, texts)))
    result = detect_periodic_runs(
        np.array(sum(texts, []), np.int32),
        offsets,
        PeriodicRunConfig(min_words, min_repeats),
    )
    runs_per_text = (reference_runs(text, min_words, min_repeats) for text in texts)
    assert result.tolist() == [
        [offset + start, *rest]
        for offset, runs in zip(offsets, runs_per_text)
        for start, *rest in runs
    ]


def test_minimum_run_length_boundary_for_each_period():
    assert list(islice(PeriodicRunConfig().bands(), 4)) == [
        (1, 5),
        (6, 18),
        (19, 57),
        (58, 174),
    ]
    for period in range(1, 180):
        min_length = max(6, 4 * period)
        for n_words, expected in (
            (min_length, [[0, min_length, period]]),
            (min_length - 1, []),
        ):
            assert (
                detect_periodic_runs(
                    np.arange(n_words) % period,
                    np.array([0, n_words]),
                    PeriodicRunConfig(),
                ).tolist()
                == expected
            )


def test_long_run_is_extended_only_once(monkeypatch):
    calls = []
    original_common_length = periodic_runs._common_length
    monkeypatch.setattr(
        periodic_runs,
        "_common_length",
        lambda *args: calls.append(1) or original_common_length(*args),
    )
    assert detect_periodic_runs(
        np.arange(100_000) % 3, np.array([0, 100_000]), PeriodicRunConfig()
    ).tolist() == [[0, 100_000, 3]]
    assert len(calls) == 2


def test_find_runs_matches_brute_force(spark, corpus):
    expected = Counter()
    for doc_id, text in (rows := [*corpus, *PERIODIC_ROWS]):
        runs = reference_runs(words := split_cased_words(text))
        collapsed_words = reference_collapse(words, runs)
        expected[
            doc_id,
            len(words),
            tuple(runs),
            len(words) - len(collapsed_words),
            " ".join(collapsed_words),
        ] += 1
    result = find_runs(make_documents_df(spark, rows)).collect()
    assert (
        Counter((*row[:2], tuple(map(tuple, row.runs)), *row[3:]) for row in result)
        == expected
    )
    assert (
        1,
        29,
        ((0, 6, 1), (0, 28, 7), (7, 6, 1), (14, 6, 1), (21, 6, 1)),
        26,
        "a b end",
    ) in expected


def test_finds_run_in_text_larger_than_chunk_size(spark):
    words = [f"w{word_id}" for word_id in random.Random(1).sample(range(10**6), 50_000)]
    text = " ".join(["before", *words * 4, "after"])
    assert len(text) > 2 * periodic_runs.CHUNK_BYTES
    result = find_runs(make_documents_df(spark, [(1, text)])).first()
    assert (result.runs, result.collapsed_text) == (
        [(1, 200_000, 50_000)],
        " ".join(["before", *words, "after"]),
    )


def test_collapse_preserves_other_columns_and_texts_without_runs(spark):
    docs_df = make_documents_df(
        spark,
        [(1, "no no no no no no\nstop"), (2, "as  it\nwas"), (3, None), (None, "")],
    )
    collapsed_df = collapse_runs(docs_df)
    assert collapsed_df.columns == docs_df.columns and row_multiset(
        collapsed_df, *COLLIDING_COLUMNS
    ) == row_multiset(docs_df, *COLLIDING_COLUMNS)
    assert row_multiset(collapsed_df, "doc_id", "text") == Counter(
        [(1, "no stop"), (2, "as  it\nwas"), (3, None), (None, "")]
    )


def test_empty_table_and_invalid_config(spark):
    assert find_runs(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        PeriodicRunConfig(min_repeats=2)
