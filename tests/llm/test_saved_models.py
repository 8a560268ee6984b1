"""Save/load round-trip tests. Models are fitted once and applied to many batches, so they must reload unchanged."""

import pytest

from statloom.llm.language_id import NgramEncoder, LanguageProfiles
from statloom.llm.toxic_grammar import PRIOR_WEIGHTS, TokenKind
from statloom.llm.toxic_lexicon import CORE_LEXICON
from statloom.llm.toxicity import ToxicityModel
from statloom.llm.vector_search import VectorIndex
from tests.llm.corpus import row_multiset


@pytest.mark.parametrize(
    "rows", [[], [(1, "a row of text", "en"), (2, "простой текст", "ru")]], ids=len
)
def test_language_profiles_round_trip(spark, tmp_path, rows):
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model_path = f"{tmp_path}/model"
    model = LanguageProfiles.fit(docs_df, space=NgramEncoder(128, 2, seed=5))
    model.save(spark, model_path)
    assert row_multiset(
        LanguageProfiles.load(spark, model_path).predict(docs_df), "*"
    ) == row_multiset(model.predict(docs_df), "*")


def test_toxicity_model_round_trip(spark, tmp_path):
    # The insult is synthetic test data.
    model = ToxicityModel(
        {**CORE_LEXICON, "zwïx*": int(TokenKind.INSULT)},
        PRIOR_WEIGHTS | {"threat": 1 / 3},
    )
    model.save(spark, f"{tmp_path}/model")
    assert ToxicityModel.load(spark, f"{tmp_path}/model") == model


@pytest.mark.parametrize("n_rows", [0, 5])
def test_vector_index_round_trip(spark, tmp_path, n_rows):
    rows = [(vec_id, [vec_id - 2.0, 1.0, vec_id % 2 / 3]) for vec_id in range(n_rows)]
    vectors_df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    index = VectorIndex.build(vectors_df)
    index.save(str(tmp_path))
    result = row_multiset(
        VectorIndex.load(spark, str(tmp_path)).search(vectors_df), "*"
    )
    assert result == row_multiset(index.search(vectors_df), "*") and len(
        result
    ) == n_rows * (n_rows - 1)
