import math
from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from statloom.operators.splits import random_split
from statloom.studies import churn
from statloom.studies.churn import sql
from statloom.studies.churn.data import (
    BAYES_FEATURES,
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
)
from tests.support import plain_models as plain
from tests.support.plain_trees import exact_shapley, log_chi_square_tail
from tests.support.tables import (
    assert_same_rows,
    finite_or_nan,
    to_pandas,
    to_spark,
    read_output,
)

FEATURES = list(BAYES_FEATURES)


@pytest.fixture(scope="module")
def features(tables):
    return tables.sql(sql.CHURN_FEATURES)


def probability(train_df, df):
    return plain.bayes_probability(train_df, df, FEATURES, "churn", "Yes", "No")


def test_association_screen(tables, features):
    customers = tables.read("telecom_customers").drop_duplicates("customer_id")
    customers = customers.merge(features[["customer_id", "tenure_bin", "charge_bin"]])
    expected = []
    for a, b in combinations(
        sorted([*CATEGORICAL_COLUMNS, "tenure_bin", "charge_bin"]), 2
    ):
        observed = pd.crosstab(customers[a], customers[b]).to_numpy()
        n = observed.sum()
        dof = (observed.shape[0] - 1) * (observed.shape[1] - 1)
        expected_counts = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / n
        deviations = np.abs(observed - expected_counts)
        statistic = (
            np.maximum(deviations - 0.5 * (dof == 1), 0) ** 2 / expected_counts
        ).sum()
        p_value = math.exp(log_chi_square_tail(statistic, dof))
        cramers_v = (
            math.sqrt(
                (deviations**2 / expected_counts).sum() / n / (min(observed.shape) - 1)
            )
            if p_value < 0.05
            else np.nan
        )
        expected.append((a, b, n, statistic, dof, p_value, cramers_v, cramers_v > 0.6))
    result = tables.run(churn.churn_association_screen)
    assert_same_rows(
        result,
        pd.DataFrame(expected, columns=result.columns),
        ["variable_a", "variable_b"],
        1e-8,
    )


def test_threshold_is_selected_from_out_of_fold_probabilities(
    tables, features, tmp_path
):
    result = tables.run(churn.churn_oof_threshold, out_dir=tmp_path).merge(features)
    assert len(result) == features.churn.count()
    class_counts = pd.crosstab(result.fold, result.churn)
    assert (
        list(class_counts.index) == [1, 2, 3, 4, 5]
        and (class_counts.max() - class_counts.min()).max() <= 1
    )
    for fold, holdout_df in result.groupby("fold"):
        np.testing.assert_allclose(
            holdout_df.p_yes, probability(result[result.fold != fold], holdout_df)
        )
    kappas = np.round(
        [
            plain.kappa(result.churn == "Yes", result.p_yes >= threshold_pct / 100)
            for threshold_pct in range(101)
        ],
        12,
    )
    assert set(result.threshold) == {kappas.argmax() / 100}
    np.testing.assert_allclose(result.kappa, kappas.max())
    assert ((result.p_yes >= result.threshold) == (result.predicted == "Yes")).all()
    np.testing.assert_allclose(
        read_output(tmp_path, "kappa_curve").sort_values("cut_percent").kappa,
        kappas,
        atol=1e-9,
    )


def test_sampled_shapley_is_close_to_exact(tables, features):
    result = tables.run(churn.churn_shapley)
    train_df = features.dropna(subset="churn")
    unlabeled_df = features[features.churn.isna()]
    assert len(result) == len(unlabeled_df) * len(FEATURES)
    totals = result.groupby("customer_id").agg(
        {"shapley": "sum", "p_yes": "max", "baseline": "max"}
    )
    np.testing.assert_allclose(
        totals.shapley, totals.p_yes - totals.baseline, atol=1e-9
    )

    def log_odds(df, feature_cols):
        p = plain.bayes_probability(train_df, df, feature_cols, "churn", "Yes", "No")
        return np.log(p / (1 - p))

    prior = log_odds(train_df, [])[0]
    background_effects, case_effects = (
        {name: log_odds(df, [name]) - prior for name in FEATURES}
        for df in (train_df, unlabeled_df)
    )
    estimates = result.set_index(["customer_id", "feature"]).shapley
    errors = []
    for i, customer_id in enumerate(unlabeled_df.customer_id[:12]):

        def coalition_value(coalition):
            return np.mean(
                1
                / (
                    1
                    + np.exp(
                        -prior
                        - sum(
                            (
                                case_effects[f][i]
                                if f in coalition
                                else background_effects[f]
                            )
                            for f in FEATURES
                        )
                    )
                )
            )

        errors += [
            abs(value - estimates[customer_id, name])
            for name, value in exact_shapley(FEATURES, coalition_value).items()
        ]
    assert np.mean(errors) < 0.015 and max(errors) < 0.2


def test_local_surrogate_is_a_sparse_weighted_lasso(tables, features):
    scored = (
        tables.sql(sql.CHURN_BAYES_SCORES)
        .dropna()
        .merge(features)
        .sort_values("customer_id")
    )
    result = tables.run(churn.churn_local_surrogate)
    assert set(result.picked) == {"correct", "wrong"}
    for outcome, fit in result.groupby("picked"):
        case = scored[
            (scored.churn == scored.predicted) == (outcome == "correct")
        ].iloc[0]
        assert set(fit.customer_id) == {case.customer_id}
        matches = (scored[FEATURES].to_numpy() == case[FEATURES].to_numpy()).astype(int)
        x, y = (
            np.repeat(values, matches.sum(axis=1), axis=0)
            for values in (matches, scored.p_yes.to_numpy())
        )
        effects = fit.set_index("feature").effect[FEATURES].to_numpy()
        assert 0 < np.count_nonzero(effects) <= 5
        assert (
            plain.elastic_net_kkt_violation(
                x, y, np.mean(y - x @ effects), effects, 1.0, fit["lambda"].iloc[0]
            )
            < 1e-9
        )


def test_study_holds_out_test_rows_and_variants_have_similar_auc(
    larger_tables, tmp_path
):
    result = larger_tables.run(churn.churn_bayes_study, out_dir=tmp_path)
    baseline = result[result.variant == "baseline"].merge(
        larger_tables.sql(sql.CHURN_FEATURES)
    )
    for _, class_df in baseline.groupby("churn"):
        assert (class_df.split == "train").sum() == math.ceil(4 * len(class_df) / 5)
    assert (result.groupby("customer_id").split.nunique() == 1).all()
    np.testing.assert_allclose(
        baseline.p_yes, probability(baseline[baseline.split == "train"], baseline)
    )

    metrics = read_output(tmp_path, "test_metrics").set_index("variant")
    curves = read_output(tmp_path, "kappa_curves")
    assert set(metrics.index) == {"baseline", "upsample", "downsample", "smoothed"}
    for variant, test_df in result[result.split == "test"].groupby("variant"):
        assert metrics.auc[variant] == pytest.approx(
            plain.auc(test_df.churn == "Yes", test_df.p_yes)
        )
        assert metrics.kappa[variant] == pytest.approx(
            plain.kappa(test_df.churn == "Yes", test_df.p_yes >= test_df.threshold)
        )
        assert abs(metrics.auc[variant] - metrics.auc["baseline"]) < 0.02
        kappas = (
            curves[curves.variant == variant]
            .set_index("cut_percent")
            .kappa.sort_index()
        )
        assert set(test_df.threshold) == {kappas.idxmax() / 100}
    means = result.groupby("variant").p_yes.mean()
    assert (means.drop("baseline") > means["baseline"] + 0.1).all()
    assert metrics.auc["baseline"] > 0.7


def test_uncertainty_estimates_are_consistent_with_observed_auc(
    larger_tables, tmp_path
):
    result = larger_tables.run(churn.churn_bayes_uncertainty, out_dir=tmp_path)
    observed, bootstrap, permuted = (
        result[result.kind == kind] for kind in ("observed", "bootstrap", "permutation")
    )
    assert (
        sorted(bootstrap.replicate)
        == sorted(permuted.replicate)
        == list(range(1, 1001))
    )
    (fit,) = observed.itertuples()
    assert set(result.n_train) == {fit.n_train} and set(permuted.n_yes) == {fit.n_yes}
    assert (
        fit.n_train + fit.n_test == larger_tables.sql(sql.CHURN_FEATURES).churn.count()
    )
    assert bootstrap.n_yes.std() == pytest.approx(
        math.sqrt(fit.n_yes * (1 - fit.n_yes / fit.n_train)), rel=0.12
    )
    assert (
        abs(bootstrap.auc.mean() - fit.auc) < 0.01
        and abs(permuted.auc.mean() - 0.5) < 0.02
    )
    summary = read_output(tmp_path, "uncertainty").set_index("metric").loc["auc"]
    assert [summary.lower, summary.upper] == pytest.approx(
        bootstrap.auc.quantile([0.025, 0.975]).tolist()
    )
    assert summary.p_value_adjusted == pytest.approx(
        ((permuted.auc >= fit.auc).sum() + 1) / 1001
    )


def test_upsample_balances_classes_with_independent_draws(tables, features, tmp_path):
    result = tables.run(churn.churn_upsample, out_dir=tmp_path)
    class_counts = features.churn.value_counts()
    assert len(result) == class_counts.sum() and result.copies.min() == 1
    assert set(result.groupby("churn").copies.sum()) == {class_counts.max()}
    extra_copies = result[result.churn == class_counts.idxmin()].copies - 1
    assert extra_copies.var() == pytest.approx(extra_copies.mean(), rel=0.5)
    balanced = read_output(tmp_path, "balanced")
    assert (
        balanced.customer_id.value_counts().to_dict()
        == result.set_index("customer_id").copies.to_dict()
    )


def test_smoothed_oversample_scales_noise_by_class_bandwidth(larger_tables, tmp_path):
    customers = larger_tables.sql(
        "SELECT DISTINCT * REPLACE (coalesce(total_charges, 0) AS total_charges) FROM telecom_customers"
    )
    customers = (
        customers[customers.churn.isin(["Yes", "No"])].dropna().set_index("customer_id")
    )
    result = larger_tables.run(churn.churn_smoothed_oversample, out_dir=tmp_path)
    n = len(customers)
    source_df = customers.loc[result.source_id].reset_index()
    assert sorted(result.draw_no) == list(range(1, n + 1))
    assert (source_df.churn == result.churn).all() and abs(
        (result.churn == "Yes").sum() - n / 2
    ) < 2.5 * math.sqrt(n)
    for name in NUMERIC_COLUMNS:
        bandwidths = customers.groupby("churn")[name].agg(
            lambda values: values.std() * (4 / 5 / len(values)) ** (1 / 7)
        )
        noise = (result[name] - source_df[name]) / result.churn.map(bandwidths)
        assert abs(noise.mean()) < 5 / math.sqrt(n) and abs(
            noise.std() - 1
        ) < 4 / math.sqrt(n)
    synthetic = read_output(tmp_path, "synthetic")
    assert (
        customers.contract_type[synthetic.source_id].to_numpy()
        == synthetic.contract_type
    ).all()


def test_numeric_summaries_treat_null_total_charges_as_zero(tables):
    query = "SELECT DISTINCT * REPLACE (coalesce(total_charges, 0) AS total_charges) FROM telecom_customers"
    values = finite_or_nan(tables.sql(query)[list(NUMERIC_COLUMNS)])
    expected = (
        values.corr()
        .stack()
        .rename_axis(["column_a", "column_b"])
        .reset_index(name="correlation")
    )
    assert_same_rows(
        tables.run(churn.churn_numeric_correlations), expected, ["column_a", "column_b"]
    )
    counts = (
        tables.run(churn.churn_histograms)
        .query("column_name == 'total_charges'")
        .sort_values("bin")
    )
    assert list(counts.n_values) == list(
        np.histogram(values.total_charges.dropna(), 30)[0]
    )


def test_split_stability_refits_model_for_each_split(tables, features):
    result = tables.run(churn.churn_split_stability, repeats=2).set_index(
        ["train_share", "seed"]
    )
    assert len(result) == result.auc.nunique() == 4
    customers = to_spark(tables.spark, features.dropna(subset="churn"))
    split = random_split(customers, ["customer_id"], Fraction(7, 10), 124, "churn")
    test_df, train_df = (
        df for _, df in to_pandas(customers.withColumn("split", split)).groupby("split")
    )
    assert result.auc[0.7, 124] == pytest.approx(
        plain.auc(test_df.churn == "Yes", probability(train_df, test_df))
    )
