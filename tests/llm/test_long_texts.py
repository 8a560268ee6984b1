"""Tests on a synthetic document that exceeds every operator's chunk size, with the content to match at the very end."""

import random

import pytest

import corpus_pipeline
from statloom.llm import batches, ngram_counts
from statloom.llm.decontamination import find_contamination
from statloom.llm.language_id import LanguageProfiles
from statloom.llm.language_model import NgramModel
from statloom.llm.passage_dedup import find_passages
from statloom.llm.simhash import SimHash
from statloom.llm.toxicity import ToxicityModel
from tests.llm.corpus import row_multiset, make_documents_df, random_text
from tests.llm.test_simhash import reference_components

N_WORDS, ENDING = 1_450_000, random_text(60, 8)


@pytest.fixture(scope="module")
def rows():
    text = " ".join(random.Random(0).choices(random_text(5_000, 7).split(), k=N_WORDS))
    assert len(text) > max(batches.CHUNK_BYTES, ngram_counts.CHUNK_BYTES)
    return [(1, ENDING), (2, f"{text}\n{ENDING}")]


@pytest.fixture(scope="module")
def docs(spark, rows, tmp_path_factory):
    make_documents_df(spark, rows).write.parquet(
        path := str(tmp_path_factory.mktemp("long") / "documents")
    )
    return spark.read.parquet(path)


def test_finds_matches_at_end_of_long_document(docs):
    contamination_df = find_contamination(
        docs, docs.where("doc_id = 1").withColumnRenamed("doc_id", "item_id")
    )
    assert set(row_multiset(contamination_df, "n_words", "n_hit")) == {
        (60, 60),
        (N_WORDS + 60, 60),
    }
    assert set(
        row_multiset(find_passages(docs), "doc_id", "start_word", "end_word")
    ) == {(2, N_WORDS, N_WORDS + 60)}
    assert (
        ToxicityModel()
        .drop_toxic(docs.selectExpr("text || ' you idiot' AS text"))
        .isEmpty()
    )


def test_models_do_not_truncate_long_document(docs, rows):
    assert set(row_multiset(NgramModel.fit(docs).score(docs), "n_known")) == {
        (61,),
        (N_WORDS + 61,),
    }
    predictions = LanguageProfiles.fit(docs, "doc_id").predict(docs).collect()
    assert sorted(predictions) == [
        (1, "1", pytest.approx(1)),
        (2, "2", pytest.approx(1)),
    ]
    actual = sorted(
        (doc_id, bits % 2**64, component)
        for doc_id, bits, component in SimHash().components(docs).collect()
    )
    assert actual == reference_components(rows)


def test_long_document_passes_through_all_pipeline_stages(
    spark, docs, rows, small_dir, tmp_path
):
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_input_df := docs, small_dir).write.parquet(
            str(tmp_path / name)
        )
        docs = spark.read.parquet(str(tmp_path / name))
    assert set(row_multiset(stage_input_df, "text")) == {
        (ENDING,),
        (rows[1][1].removesuffix(f"\n{ENDING}"),),
    }
    packed_tokens, doc_tokens = (
        docs.where("doc_id = 2").selectExpr("sum(length)", "max(doc_tokens)").first()
    )
    assert packed_tokens == doc_tokens > N_WORDS
