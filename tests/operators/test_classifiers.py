import math

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, lit

from statloom.operators import bayes, bayes_refits
from statloom.operators.curves import auc, precision_recall_curve
from statloom.operators.metrics import (
    confusion_report,
    threshold_sweep,
    with_confusion_tests,
    with_rates,
)
from tests.support import plain_models as plain
from tests.support.tables import assert_same_rows, to_pandas, to_spark


def test_rates_for_known_confusion_matrix(spark):
    rates = with_rates(
        to_spark(spark, {"tp": [20], "fp": [3], "fn": [6], "tn": [11]})
    ).first()
    expected = {
        "accuracy": 0.775,
        "precision": 0.869565,
        "recall": 0.769231,
        "specificity": 0.785714,
        "kappa": 0.528796,
    }
    assert {name: rates[name] for name in expected} == pytest.approx(expected, abs=1e-6)


def test_report_for_known_confusion_matrix(spark):
    outcomes = (
        [(True, True)] * 20
        + [(False, True)] * 3
        + [(True, False)] * 6
        + [(False, False)] * 11
    )
    df = spark.createDataFrame(outcomes, "actual boolean, predicted boolean")
    report = confusion_report(df, col("actual"), col("predicted")).first().asDict()
    expected = {
        **dict(
            n_test=40,
            tp=20,
            fp=3,
            fn=6,
            tn=11,
            accuracy=31 / 40,
            accuracy_lower=0.615488,
            accuracy_upper=0.891603,
        ),
        "no_information_rate": 26 / 40,
        "accuracy_p": sum(
            math.comb(40, k) * 0.65**k * 0.35 ** (40 - k) for k in range(31, 41)
        ),
        "mcnemar_p": math.erfc(math.sqrt(4 / 9 / 2)),
        **dict(positive_predictive=20 / 23, negative_predictive=11 / 17),
        **dict(
            prevalence=26 / 40, detection_rate=20 / 40, detection_prevalence=23 / 40
        ),
    }
    assert list(report) == list(expected) and report == pytest.approx(
        expected, abs=1e-6
    )


def test_confidence_intervals_and_p_values_for_known_confusion_matrices(spark):
    counts = to_spark(
        spark, {"tp": [20, 5, 0], "fp": [3, 0, 0], "fn": [6, 0, 0], "tn": [11, 0, 0]}
    )
    typical, perfect, empty = with_confusion_tests(counts).orderBy(desc("tp")).collect()

    def binomial_upper_tail(successes, p):
        return sum(
            math.comb(40, k) * p**k * (1 - p) ** (40 - k) for k in range(successes, 41)
        )

    assert (
        binomial_upper_tail(31, typical.accuracy_lower),
        binomial_upper_tail(32, typical.accuracy_upper),
    ) == pytest.approx((0.025, 0.975))
    assert (typical.negative_predictive_value, typical.no_information_rate) == (
        11 / 17,
        0.65,
    )
    assert typical.accuracy_p_value == pytest.approx(binomial_upper_tail(31, 0.65))
    assert typical.mcnemar_p_value == pytest.approx(math.erfc(math.sqrt(4 / 9 / 2)))
    assert perfect[4:] == (None, pytest.approx(0.025**0.2), 1, 1, 1, None) and set(
        empty[4:]
    ) == {None}


def test_rates_do_not_overflow_on_trillions_of_rows(spark):
    counts = to_spark(
        spark, {"tp": [3 * 10**12], "fp": [10**12], "fn": [10**12], "tn": [3 * 10**12]}
    )
    assert with_rates(counts).first().kappa == 0.5


def test_auc_counts_ties_as_half_and_preserves_score_direction(spark, as_if_large):
    df = to_spark(
        spark,
        {"yes": [True, True, False, False, None], "score": [0.9, 0.5, 0.5, 0.1, 1.0]},
    )
    assert auc(df, col("yes"), "score").first().auc == 0.875
    assert auc(df, ~col("yes"), "score").first().auc == 0.125
    assert precision_recall_curve(
        df, col("yes"), "score"
    ).first().area == pytest.approx(0.75 + math.log(3) / 8)


def test_score_equal_to_threshold_is_predicted_positive(spark):
    scores = [percent / 100 for percent in range(101)] + [
        math.nextafter(percent / 100, -1) for percent in range(1, 101)
    ]
    sweep = threshold_sweep(
        to_spark(spark, {"score": scores}), lit(True), "score", range(101)
    )
    assert {row.cut_percent: row.tp for row in sweep.collect()} == {
        percent: 201 - 2 * percent for percent in range(101)
    }


@pytest.fixture(scope="module")
def categories():
    rng = np.random.default_rng(8)
    pdf = pd.DataFrame(
        {name: rng.choice(np.array([*"abcde", None]), 900) for name in "pqr"}
    )
    pdf["yes"] = rng.random(900) < 0.2 + 0.5 * (pdf.p == "a") + 0.2 * (pdf.q == "b")
    pdf.loc[800:805, "r"] = "only in the test rows"
    return pdf.assign(id=pdf.index)


def test_naive_bayes_inline_and_join_scoring_match_reference(
    spark, categories, monkeypatch
):
    df = to_spark(spark, categories)
    expected = categories.assign(
        probability=plain.bayes_probability(
            categories[:600], categories, "pqr", "yes", True, False
        )
    )
    for limit in (bayes.INLINE_ROWS, 0):
        monkeypatch.setattr(bayes, "INLINE_ROWS", limit)
        assert_same_rows(
            to_pandas(
                bayes.NaiveBayes.fit(df.where("id < 600"), "pqr", col("yes")).transform(
                    df
                )
            ),
            expected,
            "id",
        )


def test_pattern_level_refits_match_row_level_refit_distribution(
    spark, categories, monkeypatch
):
    monkeypatch.setattr(bayes_refits, "PATTERNS_PER_BUCKET", 40)
    monkeypatch.setattr(bayes_refits, "BUCKETS_PER_TASK", 3)
    training = categories[:600]
    test = categories[600:]
    rng = np.random.default_rng(0)

    def fit_and_evaluate(sample):
        p = plain.bayes_probability(sample, test, "pqr", "yes", True, False)
        return plain.auc(test.yes, p), plain.kappa(test.yes, p >= 0.5)

    actual = bayes_refits.score_refits(
        to_spark(spark, categories), "pqr", col("yes"), col("id") < 600, replicates=400
    )
    actual = to_pandas(actual).set_index("kind")[["auc", "kappa"]]
    assert tuple(actual.loc["observed"]) == pytest.approx(fit_and_evaluate(training))
    resamplers = {
        "bootstrap": lambda: training.sample(frac=1, replace=True, random_state=rng),
        "permutation": lambda: training.assign(yes=rng.permutation(training.yes)),
    }
    for kind, resample in resamplers.items():
        expected = pd.Series([fit_and_evaluate(resample())[0] for _ in range(300)])
        assert actual.auc[kind].mean() == pytest.approx(
            expected.mean(), abs=0.3 * expected.std()
        )
        assert actual.auc[kind].std() == pytest.approx(expected.std(), rel=0.2)


def test_refits_do_not_depend_on_how_levels_are_sharded(
    spark, categories, monkeypatch, request
):
    pdf = categories.assign(
        many=(categories.id % 150).astype(str), blank=pd.Series(dtype="string")
    )
    monkeypatch.setattr(bayes_refits, "PATTERNS_PER_BUCKET", 200)

    def run_refits():
        df = to_spark(spark, pdf)
        return to_pandas(
            bayes_refits.score_refits(
                df, ["many", "p", "blank"], col("yes"), col("id") < 600, 10
            )
        )

    unsharded = run_refits()
    p = plain.bayes_probability(pdf[:600], pdf[600:], ["many", "p"], "yes", True, False)
    assert unsharded.auc[unsharded.kind == "observed"].item() == pytest.approx(
        plain.auc(pdf.yes[600:], p.round(12)), abs=1e-3
    )
    monkeypatch.setattr(bayes_refits, "SLOTS_PER_SHARD", 16)
    request.getfixturevalue("as_if_large")
    assert_same_rows(run_refits(), unsharded, ["kind", "replicate"], tolerance=1e-15)
