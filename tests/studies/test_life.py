import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from statloom.sources.tables import SchemaError
from statloom.studies import life
from statloom.studies.life import sql
from statloom.studies.life.data import INDICATORS, PAIR_KEY, SKEWED_INDICATORS
from statloom.studies.life.regression import MAIN_EFFECTS, PRODUCT_TERMS
from tests.support import plain_models as plain
from tests.support.tables import assert_same_rows, finite_or_nan, read_output

TERMS = list(INDICATORS)


@pytest.fixture(scope="module")
def prepared(tables):
    return tables.sql(sql.LIFE_PREPROCESS)


@pytest.fixture(scope="module")
def training(prepared):
    return (
        prepared[prepared.source == "train"]
        .drop(columns="source")
        .reset_index(drop=True)
    )


@pytest.fixture(scope="module")
def selection(training):
    return plain.stepwise(training, TERMS, "life_exp")


@pytest.fixture(scope="module")
def net(tables):
    return tables.run(life.life_elastic_net).set_index("term")


def eigenvalues(values):
    return np.linalg.eigvalsh(np.corrcoef(values.T))[::-1]


def assert_limits_match_replicates(lower, upper, replicates):
    assert (np.quantile(replicates, 0.005, axis=0) - 1e-9 <= lower).all()
    assert (lower <= np.quantile(replicates, 0.06, axis=0) + 1e-9).all()
    assert (np.quantile(replicates, 0.94, axis=0) - 1e-9 <= upper).all()
    assert (upper <= np.quantile(replicates, 0.995, axis=0) + 1e-9).all()


def test_quantile_split(tables, training):
    result = tables.run(life.life_quantile_split)
    strata = 1 + sum(
        training.life_exp > edge
        for edge in training.life_exp.quantile([0.25, 0.5, 0.75])
    )
    assert_same_rows(
        result, training[[*PAIR_KEY, "life_exp"]].assign(stratum=strata), PAIR_KEY
    )
    for _, stratum_df in result.groupby("stratum"):
        assert (stratum_df.split == "train").sum() == math.ceil(4 * len(stratum_df) / 5)


def test_columns_are_permuted_independently(tables):
    health = tables.read("health_indicators").set_index("row_id")
    result = tables.run(life.health_permute_columns)
    source_ids = result.pivot(
        index="row_id", columns="indicator_name", values="source_row_id"
    )
    for name, permuted in result.groupby("indicator_name"):
        assert (
            sorted(permuted.source_row_id)
            == sorted(permuted.row_id)
            == sorted(health.index)
        )
        np.testing.assert_array_equal(
            permuted.value, finite_or_nan(health[name])[permuted.source_row_id]
        )
    rank_correlations = source_ids.reset_index().rank().corr().to_numpy() - np.eye(
        len(TERMS) + 1
    )
    assert np.abs(rank_correlations).max() < 5 / math.sqrt(len(health))


def test_bootstrap_means(larger_tables, tmp_path):
    values = finite_or_nan(larger_tables.read("life_expectancy").life_exp).dropna()
    result = larger_tables.run(life.life_bootstrap_means, out_dir=tmp_path)
    standard_error = values.std(ddof=0) / math.sqrt(len(values))
    assert sorted(result.replicate) == list(range(1, 1001)) and set(result.n_draws) == {
        len(values)
    }
    assert abs(result.mean_life_exp.mean() - values.mean()) < 0.2 * standard_error
    assert result.mean_life_exp.std() == pytest.approx(standard_error, rel=0.12)
    assert result.n_distinct.mean() == pytest.approx(0.632 * len(values), rel=0.005)
    assert read_output(tmp_path, "interval").lower[0] == pytest.approx(
        result.mean_life_exp.quantile(0.025)
    )


def test_stepwise_selection(tables, training, selection):
    selected_terms, aic = selection
    estimates, std_errors, _, _ = plain.least_squares(
        training[selected_terms], training.life_exp
    )
    vifs = [np.nan, *np.linalg.inv(training[selected_terms].corr()).diagonal()]
    expected = pd.DataFrame(
        {
            "term": ["intercept", *selected_terms],
            "estimate": estimates,
            "std_error": std_errors,
            "vif": vifs,
        }
    )
    assert_same_rows(
        tables.run(life.life_stepwise_aic),
        expected.assign(aic=aic, n_rows=len(training)),
        "term",
        1e-8,
    )


def test_interactions(tables, training):
    x = training[list(MAIN_EFFECTS)].assign(
        **{name: training[a] * training[b] for name, (a, b) in PRODUCT_TERMS.items()}
    )
    estimates, std_errors, residuals, _ = plain.least_squares(x, training.life_exp)
    expected = pd.DataFrame(
        {
            "term": ["intercept", *x],
            "estimate": estimates,
            "t_value": estimates / std_errors,
        }
    )
    metrics = {
        "r2": plain.r_squared(training.life_exp, residuals),
        "rmse": np.sqrt(np.mean(residuals**2)),
    }
    assert_same_rows(
        tables.run(life.life_interaction_ols), expected.assign(**metrics), "term", 1e-8
    )


def test_cross_validation_returns_out_of_fold_predictions(
    tables, training, selection, tmp_path
):
    selected_terms, _ = selection
    result = tables.run(life.life_ols_cross_validation, out_dir=tmp_path).merge(
        training
    )
    assert len(result) == len(training) and np.ptp(result.fold.value_counts()) <= 1
    for fold, holdout_df in result.groupby("fold"):
        train_df = result[result.fold != fold]
        predicted = (
            plain.add_intercept(holdout_df[selected_terms])
            @ plain.least_squares(train_df[selected_terms], train_df.life_exp)[0]
        )
        np.testing.assert_allclose(holdout_df.predicted, predicted)
        np.testing.assert_allclose(
            holdout_df.fold_mae, np.abs(holdout_df.life_exp - predicted).mean()
        )
        np.testing.assert_allclose(
            holdout_df.fold_r2, np.corrcoef(holdout_df.life_exp, predicted)[0, 1] ** 2
        )
    fold_rmse = result.groupby("fold").fold_rmse.max()
    assert read_output(tmp_path, "fold_summary").fold_rmse_sd[0] == pytest.approx(
        fold_rmse.std()
    )


def test_elastic_net_is_optimal_and_ranked(training, net):
    coefs = net.coefficient
    assert (
        plain.elastic_net_kkt_violation(
            training[TERMS],
            training.life_exp,
            coefs["intercept"],
            coefs[TERMS],
            0.11,
            1.2,
        )
        < 1e-8
    )
    magnitudes = coefs[TERMS].abs()
    assert (
        net.position.dropna().to_dict()
        == magnitudes[magnitudes > 0].rank(ascending=False).to_dict()
    )


def test_elastic_net_search(tables, training, tmp_path):
    result = tables.run(life.life_elastic_net_search, out_dir=tmp_path).sort_values(
        ["alpha_no", "lambda_no"]
    )
    np.testing.assert_allclose(result.alpha, np.repeat(np.arange(10) / 9, 100))
    np.testing.assert_allclose(
        result["lambda"], np.tile(np.geomspace(100, 0.001, 100), 10)
    )
    assert list(result.index[result.is_best]) == [result.rmse_mean.idxmin()]
    best = result[result.is_best].iloc[0]
    coefs = read_output(tmp_path, "coefficients").set_index("term").coefficient
    x, y = training[TERMS], training.life_exp
    assert (
        plain.elastic_net_kkt_violation(
            x, y, coefs["intercept"], coefs[TERMS], best.alpha, best["lambda"]
        )
        < 1e-8
    )
    assert best.train_rmse == pytest.approx(
        np.sqrt(np.mean((y - coefs["intercept"] - x @ coefs[TERMS]) ** 2))
    )


def test_scoring_matches_columns_by_name(tables, prepared, net, tmp_path):
    unseen_df = prepared[prepared.source == "unseen"].set_index("row_id")[TERMS]
    raw_df = tables.read("health_unseen").set_index("row_id")
    expected = raw_df[["country"]].assign(
        predicted=net.coefficient["intercept"]
        + unseen_df.fillna(0) @ net.coefficient[TERMS],
        n_filled=finite_or_nan(raw_df[TERMS]).isna().sum(axis=1),
        n_undefined=unseen_df.isna().sum(axis=1),
    )
    assert_same_rows(
        tables.run(life.life_expectancy_scoring, out_dir=tmp_path),
        expected.reset_index(),
        "row_id",
    )
    expected_output = expected.assign(life_expectancy=expected.predicted.round(1))[
        ["country", "life_expectancy"]
    ]
    assert_same_rows(
        read_output(tmp_path, "predictions"), expected_output.reset_index(), "row_id"
    )


def test_scoring_raises_on_missing_feature_column(tables, tmp_path):
    invalid_tables = tables.changed(
        tmp_path, health_unseen=lambda table: table.drop_columns("gni_pc")
    )
    with pytest.raises(SchemaError, match="gni_pc"):
        invalid_tables.run(life.life_expectancy_scoring)


def test_top_loadings(tables, training, tmp_path):
    variances, loadings = plain.components(training[TERMS].to_numpy())
    expected = pd.concat(
        pd.DataFrame(
            {
                "component": k + 1,
                "indicator_name": TERMS,
                "loading": loadings[:, k],
                "eigenvalue": variances[k],
            }
        )
        .assign(place=lambda df: df.loading.abs().rank(ascending=False, method="min"))
        .query("place <= 10")
        for k in range(5)
    )
    assert_same_rows(
        tables.run(life.life_top_loadings, out_dir=tmp_path),
        expected,
        ["component", "indicator_name"],
    )
    assert (
        sum(len(pd.read_csv(part)) for part in (tmp_path / "loadings").glob("*.csv"))
        == 29 * 29
    )


def test_component_scores(tables, training):
    x = training[TERMS].to_numpy()
    scores = (x - x.mean(axis=0)) / x.std(axis=0) @ plain.components(x)[1]
    expected = training[PAIR_KEY].assign(
        **{f"pc{k + 1}": scores[:, k] for k in range(5)}
    )
    assert_same_rows(tables.run(life.life_pca_scores), expected, PAIR_KEY)


def test_permutation_limits_match_full_table_permutations(tables, training):
    x = training[TERMS].to_numpy()
    rng = np.random.default_rng(0)
    null_eigenvalues = np.array(
        [eigenvalues(rng.permuted(x, axis=0)) for _ in range(3_000)]
    )
    result = tables.run(life.life_pca_permutation_test).sort_values("component")
    np.testing.assert_allclose(result.observed, eigenvalues(x))
    assert (
        np.abs(result.null_mean - null_eigenvalues.mean(axis=0))
        < 0.2 * null_eigenvalues.std(axis=0)
    ).all()
    assert_limits_match_replicates(
        result.null_lower, result.null_upper, null_eigenvalues
    )
    assert (result.significant == (result.observed > result.null_upper)).all()


def test_bootstrap_limits_match_reference_resampling(tables, training):
    x = training[TERMS].to_numpy()
    rng = np.random.default_rng(0)
    replicates = np.array(
        [eigenvalues(x[rng.integers(len(x), size=len(x))]) for _ in range(3_000)]
    )
    result = tables.run(life.life_pca_bootstrap).sort_values("component")
    np.testing.assert_allclose(result.observed_share, eigenvalues(x).cumsum() / 29)
    assert_limits_match_replicates(result.eigen_lower, result.eigen_upper, replicates)
    assert_limits_match_replicates(
        result.share_lower, result.share_upper, replicates.cumsum(axis=1) / 29
    )


def test_residual_profile(tables, training, selection, net, tmp_path):
    x = training[TERMS].to_numpy()
    y = training.life_exp.to_numpy()
    fitted = {
        "stepwise": y - plain.least_squares(training[selection[0]], y)[2],
        "pcr": plain.predict_pcr(x, y, x, 5),
        "elastic_net": net.coefficient["intercept"] + x @ net.coefficient[TERMS],
    }
    result = tables.run(life.life_residual_profile, out_dir=tmp_path)
    counts = read_output(tmp_path, "residual_histograms")
    for model, values in fitted.items():
        model_df = result[result.model == model].sort_values(["residual", *PAIR_KEY])
        assert_same_rows(
            model_df,
            training[PAIR_KEY].assign(fitted=values, residual=y - values),
            PAIR_KEY,
            1e-8,
        )
        assert list(model_df.position) == list(range(1, len(y) + 1))
        np.testing.assert_allclose(
            [NormalDist().cdf(z) for z in model_df.normal_quantile],
            (model_df.position - 0.5) / len(y),
        )
        histogram, _ = np.histogram(model_df.residual, 25)
        assert list(counts[counts.model == model].sort_values("bin").n_values) == list(
            histogram
        )


def test_study_fits_preprocessing_and_models_on_training_rows_only(tables, tmp_path):
    result = tables.run(life.life_expectancy_study, out_dir=tmp_path, replicates=20)
    wide_df = result.pivot(
        index=[*PAIR_KEY, "life_exp", "split"], columns="model", values="predicted"
    ).reset_index()
    x = finite_or_nan(wide_df.merge(tables.read("health_indicators"), "left")[TERMS])
    is_train = (wide_df.split == "train").to_numpy()
    y = wide_df.life_exp.to_numpy()
    x = x.fillna(x[is_train].median())
    shifted = (
        x[list(SKEWED_INDICATORS)] - x[is_train][list(SKEWED_INDICATORS)].min() + 2
    )
    x[list(SKEWED_INDICATORS)] = np.log(shifted.where(shifted > 0))
    x = ((x - x[is_train].mean()) / x[is_train].std()).fillna(0)

    selected_terms, _ = plain.stepwise(
        x[is_train].assign(life_exp=y[is_train]), TERMS, "life_exp"
    )
    np.testing.assert_allclose(
        wide_df.stepwise,
        plain.add_intercept(x[selected_terms])
        @ plain.least_squares(x[is_train][selected_terms], y[is_train])[0],
    )
    np.testing.assert_allclose(
        wide_df.pcr,
        plain.predict_pcr(x[is_train].to_numpy(), y[is_train], x.to_numpy(), 5),
    )
    coefs = (
        read_output(tmp_path, "net_coefficients")
        .set_index("term")
        .coefficient.reindex(TERMS, fill_value=0.0)
    )
    np.testing.assert_allclose(wide_df.elastic_net, y[is_train].mean() + x @ coefs)
    hyperparams = result.dropna(subset="alpha")
    assert set(hyperparams.model) == {"elastic_net"}
    assert (
        plain.elastic_net_kkt_violation(
            x[is_train],
            y[is_train],
            y[is_train].mean(),
            coefs,
            *hyperparams[["alpha", "lambda"]].iloc[0],
        )
        < 1e-8
    )
    assert read_output(tmp_path, "unseen_predictions").predicted.count() == len(
        tables.read("health_unseen")
    )
