import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statloom.llm import queries
from statloom.llm.arrays import lengths_to_offsets
from statloom.llm.decontamination import drop_contaminated, find_contamination
from statloom.llm.fm_index import FmIndex
from tests.llm.corpus import row_multiset, make_documents_df, lower, random_text

ITEM_SCHEMA = "item_id bigint, text string"
QUESTION = random_text(20, 50)
EDGE_CASE_ITEMS = [
    (900, None),
    (901, " ?! "),
    (902, "two, words"),
    (1000, "TWO words"),
    (1000, "TWO words"),
    (None, "negative id"),
    (903, "la " * 14),
    (904, QUESTION),
    (905, " ".join(QUESTION.split()[15:]) + " then more"),
]


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def brute_force_contamination(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 13])].add(item_id)
    for doc_id, text in rows:
        words, hits, matched_ids = tokenize_words(text), set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hits.update(range(start, start + length))
                    matched_ids |= item_ids
        clean_text = " ".join(
            word for position, word in enumerate(words) if position not in hits
        )
        ids_csv = ",".join(sorted(map(str, matched_ids - {None})))
        yield doc_id, len(words), len(hits), ids_csv, bool(hits) and 20 * len(
            hits
        ) >= len(words), clean_text


@pytest.fixture(scope="module")
def items(small_dir):
    return [
        (row["item_id"], row["text"])
        for row in pq.read_table(f"{small_dir}/benchmark.parquet").to_pylist()
    ]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=40), max_size=5),
    st.lists(st.integers(-1, 2), min_size=1, max_size=4),
)
def test_index_locates_every_occurrence_within_a_text(texts, phrase):
    texts = [*texts, [0, 1, 2]]
    offsets = lengths_to_offsets(list(map(len, texts)))
    index = FmIndex(np.array(sum(texts, [])), offsets)
    _, first_rows, n_rows = index.search(
        np.array(phrase), np.array([len(phrase)]), len(phrase)
    )
    expected = [
        offset + pos
        for offset, text in zip(offsets, texts)
        for pos in range(len(text))
        if text[pos : pos + len(phrase)] == phrase
    ]
    assert sorted(index.locate(first_rows, n_rows)) == expected


@pytest.mark.parametrize("block_bytes", [1 << 20, 4000])
def test_contamination_matches_brute_force_scan(spark, corpus, items, block_bytes):
    rows = [
        *corpus,
        (1, f"Größe {QUESTION.upper()}, then more: café"),
        (2, QUESTION[:60]),
        (3, QUESTION[60:]),
    ]
    benchmark_df = spark.createDataFrame(items + EDGE_CASE_ITEMS, ITEM_SCHEMA)
    actual = find_contamination(
        make_documents_df(spark, rows), benchmark_df, block_bytes=block_bytes
    ).collect()
    assert Counter(
        (
            *row[:2],
            row.n_hit,
            ",".join(row.item_ids),
            row.contaminated,
            " ".join(tokenize_words(row.clean_text)),
        )
        for row in actual
    ) == Counter(brute_force_contamination(rows, items + EDGE_CASE_ITEMS))
    assert "Größe : café" in [row.clean_text for row in actual]


def test_multi_block_benchmark_runs_in_one_pass_with_document_relative_spans(
    spark, items
):
    docs_df = make_documents_df(
        spark, [(1, random_text(30, 1)), (2, f"a b {QUESTION}")], partitions=1
    )
    result_df = find_contamination(
        docs_df,
        spark.createDataFrame(items + EDGE_CASE_ITEMS, ITEM_SCHEMA),
        block_bytes=4000,
    )
    assert [row.spans for row in result_df.collect()] == [
        [],
        [(2, 22, 4, 4 + len(QUESTION))],
    ]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_contamination_threshold_is_five_percent_of_words(spark):
    ngram = " ".join(QUESTION.split()[:13])
    docs_df = make_documents_df(
        spark,
        [
            (1, f"{ngram} {random_text(247, 1)}"),
            (2, f"{ngram} {random_text(248, 1)}"),
            (3, None),
        ],
    )
    clean_df = drop_contaminated(
        docs_df, spark.createDataFrame([(1, QUESTION)], ITEM_SCHEMA)
    )
    assert row_multiset(clean_df, "*") == row_multiset(docs_df.where("doc_id > 1"), "*")


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, "a text"), (2, "")]),
            spark.createDataFrame([], ITEM_SCHEMA),
        ).count()
        == 2
    )
    assert (
        find_contamination(
            make_documents_df(spark, []),
            spark.createDataFrame(EDGE_CASE_ITEMS, ITEM_SCHEMA),
        ).collect()
        == []
    )


def test_query_returns_sha256_of_matched_item_ids(spark, small_dir, corpus, items):
    expected = Counter(
        (
            doc_id,
            n_words,
            n_hit,
            ids_csv.count(",") + bool(ids_csv),
            hashlib.sha256(ids_csv.encode()).hexdigest(),
            flag,
        )
        for doc_id, n_words, n_hit, ids_csv, flag, _ in brute_force_contamination(
            corpus[:200], items
        )
    )
    assert (
        row_multiset(queries.benchmark_contamination(spark, small_dir), "*") == expected
    )
