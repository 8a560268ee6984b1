import re
from collections import Counter
from functools import cache

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, explode, lit

from statloom.llm import language_id, queries
from statloom.llm.language_id import NgramEncoder, LanguageProfiles
from statloom.llm.tables import read_documents
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df

LABELLED_SCHEMA = "text string, lang string"


def encode_ngram(encoder, ngram):
    packed = sum(
        ord(letter) << 21 * pos for pos, letter in enumerate(ngram) if letter != " "
    )
    return encoder.bind(np.array([packed]))[0]


def test_binding_is_order_sensitive_and_invertible():
    encoder = NgramEncoder()
    assert (
        abs(encode_ngram(encoder, "abc") @ encode_ngram(encoder, "cba"))
        < 0.1 * encoder.dimensions
    )
    assert (
        encode_ngram(encoder, "abc") * encode_ngram(encoder, "abx")
        == encode_ngram(encoder, "yzc") * encode_ngram(encoder, "yzx")
    ).all()


@pytest.mark.parametrize("letters_per_count", [1000, 4])
def test_profile_is_the_weighted_sum_of_its_trigrams(monkeypatch, letters_per_count):
    monkeypatch.setattr(language_id, "LETTERS_PER_COUNT", letters_per_count)
    encoder = NgramEncoder(256)
    normalized = " the thé the "
    counts = Counter(
        normalized[start : start + 3] for start in range(len(normalized) - 2)
    )
    expected = sum(
        np.sqrt(count / counts.total()) * encode_ngram(encoder, ngram)
        for ngram, count in counts.items()
    )
    profiles = encoder.bundle([b"other", "The, THÉ 12 the".encode(), b"", b"42"])
    assert profiles[1] == pytest.approx(expected, abs=1e-5)
    assert not profiles[2:].any()


@cache
def reference_letter_vector(letter):
    """Return a letter's 256-dimensional +1/-1 vector, generated with a pure-Python SplitMix64."""

    def splitmix64(value):
        value = (value + 0x9E3779B97F4A7C15) % 2**64
        value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
        return value ^ value >> 31

    lanes = (
        splitmix64(splitmix64(ord(letter) * (letter != " ")) ^ splitmix64(lane))
        for lane in range(4)
    )
    bits = "".join(
        f"{byte:08b}" for lane in lanes for byte in lane.to_bytes(8, "little")
    )
    return np.array([1 - 2 * int(bit) for bit in bits])


@cache
def reference_trigram_vector(trigram):
    return np.prod(
        [
            np.roll(reference_letter_vector(letter), 8 * pos)
            for pos, letter in enumerate(trigram)
        ],
        axis=0,
    )


def reference_profile(text):
    normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    counts = Counter(
        normalized[start : start + 3] for start in range(len(normalized) - 2)
    )
    return sum(
        (
            np.sqrt(n / counts.total()) * reference_trigram_vector(trigram)
            for trigram, n in counts.items()
        ),
        np.zeros(256),
    )


def test_predictions_match_reference(spark, small_dir):
    docs_pdf = pq.read_table(f"{small_dir}/documents.parquet").to_pandas()
    profiles = np.array(list(map(reference_profile, docs_pdf.text)))
    languages = np.unique(docs_pdf.lang)
    prototypes = np.array(
        [profiles[docs_pdf.lang == lang].sum(axis=0) for lang in languages]
    )
    norms = np.outer(
        np.linalg.norm(profiles, axis=1), np.linalg.norm(prototypes, axis=1)
    )
    cosines = profiles @ prototypes.T / np.maximum(norms, 1e-9)
    docs_df = read_documents(spark, small_dir)
    result_pdf = docs_pdf.merge(
        LanguageProfiles.fit(docs_df, space=NgramEncoder(256))
        .predict(docs_df)
        .toPandas()
    )
    assert list(result_pdf.lang_pred) == list(
        np.where(profiles.any(axis=1), languages[cosines.argmax(axis=1)], "und")
    )
    assert result_pdf.score.to_numpy() == pytest.approx(
        cosines.max(axis=1).clip(0), abs=1e-5
    )


def test_accuracy_on_held_out_documents(spark, larger_dir):
    scored_pdf = (
        queries.language_predictions(spark, larger_dir)
        .join(read_documents(spark, larger_dir), "doc_id")
        .toPandas()
    )
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    assert len(scored_pdf) == 1000 and 150 < len(held_out_pdf) < 250
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() >= 0.97
    assert scored_pdf.score.between(0, 1).all()


def test_supports_non_latin_scripts_and_marks_texts_without_letters_undetermined(spark):
    training_rows = [
        ("это простой русский текст", "ru"),
        ("これは漢字かなの文です", "ja"),
        ("a row of text", "en"),
    ]
    invalid_rows = [(None, "xx"), ("123", "yy"), ("no label", None)]
    model = LanguageProfiles.fit(
        spark.createDataFrame(training_rows + invalid_rows, LABELLED_SCHEMA)
    )
    assert model.languages == ["en", "ja", "ru"]

    rows = [*EDGE_CASE_ROWS, (1, "Русский"), (2, "漢字"), (3, "́")]
    predictions = model.predict(make_documents_df(spark, rows)).collect()
    assert len(predictions) == len(rows)
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        9001,
        9002,
        9003,
        9006,
        3,
    }
    assert {
        row.doc_id: row.lang_pred for row in predictions if row.doc_id in (1, 9011)
    } == {1: "ru", 9011: "en"}


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs_df = make_documents_df(spark, [(1, "same text")])
    tied_model = LanguageProfiles.fit(
        docs_df.withColumn("lang", explode(array(lit("b"), lit("a"))))
    )
    assert tied_model.predict(docs_df).first()[1:] == ("a", pytest.approx(1))
    assert LanguageProfiles.fit(spark.createDataFrame([], LABELLED_SCHEMA)).predict(
        docs_df
    ).first()[1:] == ("und", 0)
    assert tied_model.predict(make_documents_df(spark, [])).collect() == []
