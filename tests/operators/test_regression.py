import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col

from statloom.operators.components import fit_component_regression, principal_components
from statloom.operators.linear import (
    SingularDesignError,
    coefficient_tests,
    fit_least_squares,
    stepwise_by_aic,
)
from statloom.operators.logistic import cross_validate_ridge
from statloom.operators.moments import Moments, fold_moments, table_moments
from statloom.operators.penalized import PenaltySearch, elastic_net, search_elastic_net
from statloom.operators.stability import permutation_test
from statloom.operators.surrogates import (
    fit_gower_surrogates_single_pass,
    fit_gower_surrogates,
)
from tests.support import plain_models as plain
from tests.support.tables import to_pandas, to_spark

TERMS = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(6)
    x = rng.normal(size=(1_200, 4)) * [1, 50, 0.01, 1] + [0, 1_000, 0, 0]
    pdf = pd.DataFrame(x, columns=TERMS).eval("d = d + 2 * a")
    pdf["y"] = 3 + 2 * pdf.a + 0.02 * pdf.b + rng.normal(size=len(pdf))
    return pdf.assign(
        id=pdf.index,
        fold=pdf.index % 3 + 1,
        total=pdf.a + pdf.d,
        flat=0.3,
        high=(pdf.y > 24) * 1,
    )


@pytest.fixture(scope="module")
def df(spark, rows):
    return VectorAssembler(inputCols=TERMS, outputCol="features").transform(
        to_spark(spark, rows)
    )


def test_moments_are_numerically_stable_with_large_offset(spark, rows):
    moments = table_moments(to_spark(spark, rows[TERMS] + 1e7, 5), TERMS)
    np.testing.assert_allclose(
        moments.scatter / moments.n, rows[TERMS].cov(ddof=0), rtol=1e-5
    )


def test_least_squares_matches_spark_ml(spark, df):
    summary = LinearRegression(labelCol="y", solver="normal").fit(df).summary
    actual = to_pandas(
        coefficient_tests(
            spark,
            {"m": fit_least_squares(table_moments(df, [*TERMS, "y"]), "y", TERMS)},
        )
    )
    np.testing.assert_allclose(np.roll(actual.t_value, -1), summary.tValues, rtol=1e-7)
    np.testing.assert_allclose(np.roll(actual.p_value, -1), summary.pValues, atol=1e-8)
    np.testing.assert_allclose(actual.adjusted_r2, summary.r2adj)


@pytest.mark.parametrize("alpha", [0.0, 0.3, 1.0])
def test_elastic_net_matches_spark_ml(df, alpha):
    expected = LinearRegression(
        labelCol="y", regParam=0.4, elasticNetParam=alpha, tol=1e-12, maxIter=500
    ).fit(df)
    actual = elastic_net(table_moments(df, [*TERMS, "y"]), "y", TERMS, alpha, 0.4)
    np.testing.assert_allclose(
        [actual.intercept, *actual.coefficients],
        [expected.intercept, *expected.coefficients],
        atol=1e-4,
    )


def test_exactly_collinear_and_constant_terms(rows):
    terms = [*TERMS, "total", "flat"]
    x, y = rows[terms].to_numpy(), rows.y.to_numpy()
    moments = Moments.of([*terms, "y"], np.column_stack([x, y]))
    with pytest.raises(SingularDesignError, match="total, flat"):
        fit_least_squares(moments, "y", terms)
    assert (
        list(stepwise_by_aic(moments, "y", terms).model.terms)
        == plain.stepwise(rows, TERMS, "y")[0]
    )
    lasso = elastic_net(moments, "y", terms, 1.0, 1e-4)
    assert (
        plain.elastic_net_kkt_violation(
            x[:, :5], y, lasso.intercept, lasso.coefficients[:5], 1.0, 1e-4
        )
        < 1e-8
    )
    min_norm_solution = np.linalg.lstsq(
        (x[:, :5] - x[:, :5].mean(axis=0)) / x[:, :5].std(axis=0), y
    )[0]
    np.testing.assert_allclose(
        fit_component_regression(moments, "y", terms).coefficients * x.std(axis=0),
        [*min_norm_solution, 0],
        atol=1e-9,
    )


def test_cross_validation_errors_match_holdout_mse(spark, df, rows):
    _, folds = fold_moments(df, [*TERMS, "y"], [col("fold")])
    search = search_elastic_net(spark, folds, "y", TERMS, [0.0, 0.5], [1.0, 0.1])
    for (fold, alpha_index, penalty_index), error in np.ndenumerate(search.errors):
        training = rows[rows.fold != fold + 1]
        holdout = rows[rows.fold == fold + 1]
        moments = Moments.of([*TERMS, "y"], training[[*TERMS, "y"]].to_numpy())
        model = elastic_net(
            moments,
            "y",
            TERMS,
            search.alphas[alpha_index],
            search.penalties[penalty_index],
        )
        assert error == pytest.approx(
            np.mean(
                (holdout.y - model.intercept - holdout[TERMS] @ model.coefficients) ** 2
            )
        )


def test_1se_and_1sd_rules_select_larger_penalties_at_best_alpha():
    mean_errors = np.array([[5.1, 5.1, 5.1, 5.1], [9.0, 6.0, 5.5, 5.0]])
    search = PenaltySearch(
        np.array([0.0, 1.0]),
        np.array([8.0, 4.0, 2.0, 1.0]),
        mean_errors + np.reshape([-1, 1, -1, 1], (4, 1, 1)),
    )
    assert [search.setting(rule) for rule in ("min", "1se", "1sd")] == [
        (1, 1),
        (1, 2),
        (1, 4),
    ]


def test_ridge_logistic_matches_spark_ml_and_per_fold_refits(df, rows):
    path, search = cross_validate_ridge(
        df, "high", [*TERMS, "flat"], col("fold"), 3, [1.0, 0.001]
    )
    expected = LogisticRegression(
        labelCol="high", regParam=0.001 * (len(rows) - 1) / len(rows), tol=1e-12
    ).fit(df)
    np.testing.assert_allclose(
        path[1].model.coefficients, [*expected.coefficients, 0], atol=1e-3
    )
    for (fold, _, penalty_index), deviance in np.ndenumerate(search.errors):
        training = rows[rows.fold != fold + 1]
        holdout = rows[rows.fold == fold + 1]
        _, predict = plain.ridge_logistic(
            training[TERMS].to_numpy(),
            training.high.to_numpy(),
            search.penalties[penalty_index],
        )
        p = predict(holdout[TERMS].to_numpy())
        assert deviance == pytest.approx(
            -2 * np.log(np.where(holdout.high, p, 1 - p)).mean(), abs=1e-6
        )


def test_null_distribution_matches_full_table_permutation(df, rows):
    rng = np.random.default_rng(0)
    null_eigenvalues = np.array(
        [
            np.linalg.eigvalsh(np.corrcoef(rng.permuted(rows[TERMS], axis=0).T))[::-1]
            for _ in range(3_000)
        ]
    )
    result = to_pandas(
        permutation_test(
            df, ["id"], principal_components(table_moments(df, TERMS), TERMS)
        )
    )
    assert list(result.significant) == [True, False, False, False]
    assert (
        np.abs(result.null_mean - null_eigenvalues.mean(axis=0))
        < 0.2 * null_eigenvalues.std(axis=0)
    ).all()
    assert (
        np.abs((null_eigenvalues <= result.null_upper.to_numpy()).mean(axis=0) - 0.975)
        < 0.02
    ).all()


@pytest.mark.parametrize(
    "surrogates", [fit_gower_surrogates, fit_gower_surrogates_single_pass]
)
def test_surrogates_satisfy_gower_weighted_lasso_kkt_conditions(
    spark, df, rows, as_if_large, surrogates
):
    features = [*TERMS, "fold", "flat"]
    cases = pd.concat(
        [rows[:25], rows[25:26].assign(a=99.0, flat=0.0)], ignore_index=True
    )
    fits = to_pandas(
        surrogates(df, to_spark(spark, cases), "id", features, "y", most_terms=3)
    )
    assert len(fits) == len(cases) * len(features)
    x = rows[features].to_numpy()
    y = rows.y.to_numpy()
    for case_id, values in zip(cases.id, cases[features].to_numpy()):
        weights = 1 - (
            np.abs(x - values) / np.maximum(np.ptp([*x, values], axis=0), 1e-300)
        ).mean(axis=1)
        fit = fits[fits.id == case_id].set_index("feature").loc[features]
        beta = fit.coefficient.to_numpy()
        penalty = fit["lambda"].iloc[0]
        residuals = y - fit.intercept.iloc[0] - x @ beta
        covariance = np.cov(x[:, :-1].T, residuals, aweights=weights, ddof=0)
        negative_gradient = covariance[-1, :-1] / np.sqrt(covariance.diagonal()[:-1])
        assert (
            np.average(residuals, weights=weights) == pytest.approx(0, abs=1e-9)
            and 0 < np.count_nonzero(beta) <= 3
        )
        np.testing.assert_allclose(
            negative_gradient[beta[:-1] != 0],
            penalty * np.sign(beta[beta != 0]),
            atol=1e-9,
        )
        assert np.abs(negative_gradient).max() < penalty + 1e-9
