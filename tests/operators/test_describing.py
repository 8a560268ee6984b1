import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from statloom.operators import quantiles
from statloom.operators.describe import (
    histograms,
    numeric_summary,
    shape_summary,
    typed_summary,
)
from statloom.operators.preparation import Preprocessor
from statloom.operators.ranking import top_n_with_ties, with_lead
from statloom.operators.reshape import columns_of_kind
from statloom.sources.tables import SchemaError
from tests.support.tables import assert_same_rows, to_pandas, to_spark

SMALL_DATASET = {
    "x": [1.0, 2.0, 3.0, 10.0, None, math.nan],
    "constant": [0.1] * 6,
    "empty": [math.inf] * 6,
}


def test_summaries_of_known_constant_and_empty_columns(spark):
    df = to_spark(spark, SMALL_DATASET)
    summary = to_pandas(numeric_summary(df, list(SMALL_DATASET))).set_index(
        "column_name"
    )
    shape_stats = to_pandas(shape_summary(df, list(SMALL_DATASET))).set_index(
        "column_name"
    )
    assert summary.loc["x", ["n_values", "p25", "median"]].tolist() == [4, 1.75, 2.5]
    assert shape_stats.loc["x", ["skew", "kurtosis"]].tolist() == pytest.approx(
        [0.661362, -1.7454], abs=1e-6
    )
    assert shape_stats.loc["constant", ["skew", "kurtosis"]].isna().all()
    assert summary.loc["empty"].dropna().to_dict() == {"n_values": 0}
    counts = (
        to_pandas(histograms(df, list(SMALL_DATASET), 9))
        .sort_values("bin")
        .groupby("column_name")
        .n_values.agg(list)
    )
    assert counts.to_dict() == {"x": [1, 1, 1, 0, 0, 0, 0, 0, 1], "constant": [6]}


def test_exact_quantiles_of_edge_case_distributions(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "PARTS_PER_PASS", 16)
    noise = np.random.default_rng(2).normal(size=5_000)
    columns = {
        "narrow": 1e9 + noise * 1e-6,
        "vast": np.sign(noise) * 10 ** (70 * noise),
        "mostly_zero": np.where(noise > 1, noise, 0 * noise),
        "tiny": noise * 1e-320,
    }
    probabilities = [0, 0.013, 0.25, 0.5, 0.9, 1]
    actual = quantiles.column_quantiles(
        to_spark(spark, columns), list(columns), probabilities
    )
    for name, values in columns.items():
        np.testing.assert_allclose(
            actual[name],
            np.quantile(values, probabilities),
            rtol=1e-15 if name == "narrow" else 1e-11,
            atol=1e-323,
        )


def test_grouped_quantiles_across_ranges(spark, as_if_large):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        {"group": rng.geometric(0.5, 3_000), "x": rng.normal(size=3_000).round(2)}
    )
    actual = quantiles.grouped_quantiles(
        to_spark(spark, pdf), "x", ["group"], {"low": 0.1, "middle": 0.5}
    )
    expected = (
        pdf.groupby("group")
        .x.agg(low=lambda x: x.quantile(0.1), middle="median")
        .reset_index()
    )
    assert_same_rows(to_pandas(actual), expected, "group")


def test_top_n_keeps_all_ties(spark, as_if_large):
    df = to_spark(
        spark, {"id": range(204), "group": [1] * 204, "x": [9, 9, *[5] * 200, 1, None]}
    )
    top = to_pandas(top_n_with_ties(df, ["group"], "x", "id", 3))
    assert top.place.value_counts().to_dict() == {1: 2, 3: 200} and list(
        top.id[top.is_best]
    ) == [0]


def test_lead_spans_period_boundaries_and_gaps(spark):
    pdf = pd.DataFrame(
        {
            "series": [1] * 5 + [2],
            "time": [1, 9, 10, 55, 56, 9],
            "x": [1.0, 2.0, None, 4.0, 5.0, 6.0],
        }
    )
    actual = with_lead(
        to_spark(spark, pdf), ["series"], "time", expr("time div 10"), {"x": "next_x"}
    )
    assert_same_rows(
        to_pandas(actual),
        pdf.assign(next_x=pdf.groupby("series").x.shift(-1)),
        ["series", "time"],
    )


def test_preprocessor_shifts_new_rows_by_raw_training_minimum(spark):
    fitted = Preprocessor.fit(
        to_spark(spark, {"x": [-5.0, 0.0, 10.0], "flat": [1.0] * 3}),
        ["x", "flat"],
        skewed=["x"],
    )
    preprocessor = Preprocessor.from_table(fitted.table(spark))
    new_df = to_spark(
        spark, {"flat": [2.0] * 4, "id": range(4), "x": [-5.0, -6.0, -8.0, None]}
    )
    transformed = to_pandas(preprocessor.transform(new_df)).sort_values("id")
    logs = np.log([2, 7, 17])
    np.testing.assert_allclose(
        transformed.x,
        (np.array([logs[0], 0, np.nan, logs[1]]) - logs.mean()) / logs.std(ddof=1),
    )
    assert transformed.flat.isna().all() and preprocessor.usable == ["x"]
    with pytest.raises(SchemaError, match="flat"):
        preprocessor.transform(new_df.drop("flat"))


def test_selects_columns_by_data_type(spark):
    df = to_spark(spark, {"id": [1], "x": [0.5], "name": ["a"], "flag": [True]})
    assert columns_of_kind(df, "numeric", exclude=["id"]) == ["x"] and columns_of_kind(
        df, "text"
    ) == ["name"]


def test_typed_summary_selects_statistics_by_column_type(spark):
    columns = {
        "n": [1, 2, 3, 10, None],
        "a.b": [float("nan"), float("inf"), None, None, None],
        "level": ["b", "B", "", "b", "B"],
        "flag": [True, False, None, None, None],
        "skipped": [[1]] * 5,
    }
    df = to_spark(spark, columns).selectExpr(
        "*", "string(NULL) AS blank", "current_date() AS day"
    )
    assert sorted(typed_summary(df).collect()) == [
        ("a.b", "numeric", 0, *[None] * 8),
        ("blank", "categorical", 0, *[None] * 8),
        ("flag", "categorical", 2, *[None] * 6, "false", 1),
        ("level", "categorical", 5, *[None] * 6, "B", 2),
        ("n", "numeric", 4, 1.0, 1.75, 2.5, 4.0, 4.75, 10.0, None, None),
    ]
    assert typed_summary(df.select("day")).collect() == []
