import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from statloom.llm import line_filters, queries
from statloom.llm.arrays import mix64
from statloom.llm.cuckoo import CuckooFilter, FilterFullError
from statloom.llm.line_dedup import LineIndex
from tests.llm.corpus import row_multiset, make_documents_df, lower, random_text

FOOTER = "Subscribe to our newsletter"
MULTILINE_ROWS = [
    (
        5003,
        f"own line of three\n{FOOTER}\n\n  {FOOTER.upper()}\r\nnine char\nééééééééé\nten chars!\nÉcole normale\n",
    ),
    (5001, f"{FOOTER}\nnine char\nééééééééé\n{FOOTER}"),
    (5002, "ten chars!\nécole normale\ntwice in one text\ntwice in one text"),
    (5004, FOOTER),
    (None, FOOTER),
]


def reference_report(rows):
    def normalize(line):
        return lower(line).strip(" \t\n\v\f\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 10:
                doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained = [
            line
            for line in lines
            if doc_id is None
            or min(doc_ids_by_line[normalize(line)], default=doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(retained), text and "\n".join(
            retained
        )


def assert_indexes(spark, index, rows):
    assert row_multiset(index.report(make_documents_df(spark, rows)), "*") == Counter(
        reference_report(rows)
    )
    n_fingerprints = sum(
        np.count_nonzero(np.frombuffer(row.slots, "u2"))
        for row in index.filters.collect()
    )
    assert n_fingerprints == index.counts.where("n_docs > 1").count()


def test_cuckoo_filter_has_no_false_negatives_after_inserts_and_deletes():
    keys = mix64(np.arange(40_000))
    colliding_keys = keys[:3] ^ np.uint64(1 << 40)
    cuckoo_filter = CuckooFilter.of(keys[:10_000])
    cuckoo_filter.add(np.concatenate([keys[10_000:28_000], colliding_keys]))
    cuckoo_filter.remove(keys[:14_000])
    cuckoo_filter = CuckooFilter(cuckoo_filter.to_bytes())
    assert (
        cuckoo_filter.may_hold(keys[14_000:28_000]).all()
        and cuckoo_filter.may_hold(colliding_keys).all()
    )
    assert (
        cuckoo_filter.may_hold(keys[:14_000]).sum()
        + cuckoo_filter.may_hold(keys[28_000:]).sum()
        < 15
    )
    with pytest.raises(KeyError):
        cuckoo_filter.remove(keys[-1:])
    with pytest.raises(FilterFullError):
        CuckooFilter.of(keys[:1]).add(keys[1:100])


def test_query_returns_sha256_of_deduplicated_text(spark, small_dir, corpus):
    expected = (
        (*counts, hashlib.sha256(text.encode()).hexdigest())
        for *counts, text in reference_report(corpus[:200])
    )
    assert row_multiset(queries.repeated_lines(spark, small_dir), "*") == Counter(
        expected
    )


def test_duplicate_lines_are_kept_in_document_with_lowest_id(spark, corpus):
    docs_df = make_documents_df(spark, corpus + MULTILINE_ROWS)
    index = LineIndex.build(docs_df)
    assert_indexes(spark, index, corpus + MULTILINE_ROWS)
    clean_df = index.clean(docs_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert (
        clean_df.where("doc_id = 5003").first().text
        == "own line of three\n\nnine char\nééééééééé\nÉcole normale\n"
    )


def test_filters_too_large_to_broadcast_match_reference(
    spark, corpus, as_if_large, monkeypatch
):
    for name, value in {
        "BROADCAST_BYTES": 0,
        "KEYS_PER_SHARD": 40,
        "PROBES_PER_TASK": 100,
    }.items():
        monkeypatch.setattr(line_filters, name, value)
    rows = corpus + [(6000 + i, FOOTER) for i in range(150)]
    index = LineIndex.build(make_documents_df(spark, rows))
    assert index.filters.count() > 1
    assert_indexes(spark, index, rows)


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    initial_index = LineIndex.build(
        make_documents_df(spark, MULTILINE_ROWS[:1] + MULTILINE_ROWS[3:])
    )
    initial_index.insert(
        make_documents_df(spark, MULTILINE_ROWS[:3]), str(tmp_path / "second")
    )
    after_insert = LineIndex.load(spark, str(tmp_path / "second"))
    assert_indexes(spark, after_insert, MULTILINE_ROWS)

    after_delete = after_insert.delete(
        spark.createDataFrame(
            [(5001,), (5002,), (5002,), (77,), (None,)], "doc_id bigint"
        )
    )
    assert_indexes(spark, after_delete, MULTILINE_ROWS[:1] + MULTILINE_ROWS[3:])
    assert row_multiset(
        after_delete.counts, *initial_index.counts.columns
    ) == row_multiset(initial_index.counts, "*")


def test_empty_index_resizes_on_filter_overflow(spark):
    empty_index = LineIndex.build(make_documents_df(spark, []))
    assert empty_index.report(make_documents_df(spark, [])).collect() == []
    text = "\n".join(random_text(4, seed) for seed in range(300))
    rows = [(1, text), (2, text)]
    assert_indexes(spark, empty_index.insert(make_documents_df(spark, rows)), rows)
