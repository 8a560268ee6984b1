"""Regressions of life expectancy on the preprocessed indicators of all labelled countries."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from statloom.functions.randomness import DEFAULT_SEED
from statloom.operators.components import fit_component_regression
from statloom.operators.describe import bin_counts, residual_profile
from statloom.operators.linear import (
    LeastSquaresFit,
    LinearModel,
    SingularDesignError,
    coefficient_tests,
    fit_least_squares,
    out_of_fold_prediction,
    predict_per_model,
    rank_coefficients,
    stepwise_by_aic,
    with_interactions,
)
from statloom.operators.metrics import fold_summary, regression_metrics
from statloom.operators.moments import Moments, fold_moments, table_moments
from statloom.operators.penalized import (
    SEARCH_RESULT_SCHEMA,
    PenaltySearch,
    elastic_net,
    path_errors,
    search_elastic_net,
)
from statloom.operators.splits import random_folds
from statloom.plans.frames import create_small_df
from statloom.plans.lineage import materialize
from statloom.sources.output import OutputWriter
from statloom.studies.life.data import INDICATORS, PAIR_KEY, TARGET, TrainingData
from statloom.studies.life.exploration import HISTOGRAM_BINS, LEADING_COMPONENTS

log = logging.getLogger(__name__)

FOLDS, REPEATS = 10, 5
# Default elastic net hyperparameters for scoring, and the search grid for tuning them.
CHOSEN_ALPHA, CHOSEN_PENALTY = 0.11, 1.2
ALPHAS = np.arange(10) / 9
PENALTIES = np.geomspace(100, 0.001, 100)

MAIN_EFFECTS = (
    "fertility_rate",
    "health_exp_pc",
    "oop_exp_pc",
    "gni_pc",
    "access_water_basic",
    "access_sanitation",
    "immun_dpt",
    "tb_incidence",
    "tb_death_rate",
)
PRODUCT_TERMS = {
    "fertility_squared": ("fertility_rate", "fertility_rate"),
    "fertility_x_gni": ("fertility_rate", "gni_pc"),
    "health_x_oop": ("health_exp_pc", "oop_exp_pc"),
}
FOLD_METRICS = ("fold_rmse", "fold_mae", "fold_r2")


def _fit_unless_singular(
    name: str,
    fit_fn: Callable[[Moments, str, Sequence[str]], LeastSquaresFit],
    moments: Moments,
    terms: Sequence[str],
) -> dict[str, LeastSquaresFit]:
    try:
        return {name: fit_fn(moments, TARGET, terms)}
    except SingularDesignError as error:
        log.warning("the %s model of life expectancy is refused: %s", name, error)
        return {}


def fit_stepwise_model(training: TrainingData) -> dict[str, LeastSquaresFit]:
    """Return the stepwise fit keyed by 'stepwise', or an empty dict if there are too few rows to fit it."""
    return _fit_unless_singular(
        "stepwise", stepwise_by_aic, training.moments, training.terms
    )


def fit_elastic_net_model(
    training: TrainingData, alpha: float = CHOSEN_ALPHA, penalty: float = CHOSEN_PENALTY
) -> dict[str, LinearModel]:
    """Return the fitted elastic net keyed by 'elastic_net', or an empty dict if there are no rows."""
    if not training.moments.n:
        return {}
    return {
        "elastic_net": elastic_net(
            training.moments, TARGET, training.terms, alpha, penalty
        ).over(INDICATORS)
    }


def fit_comparison_models(
    training: TrainingData, alpha: float = CHOSEN_ALPHA, penalty: float = CHOSEN_PENALTY
) -> dict[str, LinearModel]:
    """Fit three models that handle multicollinearity: stepwise, principal component and elastic net regression."""
    if not training.moments.n:
        return {}
    stepwise_models = {
        name: fit.model for name, fit in fit_stepwise_model(training).items()
    }
    pcr_model = fit_component_regression(
        training.moments, TARGET, training.terms, LEADING_COMPONENTS
    )
    return {
        **stepwise_models,
        "pcr": pcr_model,
        **fit_elastic_net_model(training, alpha, penalty),
    }


def tune_elastic_net(training: TrainingData, seed: int) -> PenaltySearch | None:
    """Run a grid search scored by cross-validated RMSE. Returns None if there are too few rows to form folds."""
    fold_cols = random_folds(training.rows, PAIR_KEY, FOLDS, seed, repeats=REPEATS)
    _, folds = fold_moments(training.rows, [*training.terms, TARGET], fold_cols)
    if not folds:
        return None
    return search_elastic_net(
        training.rows.sparkSession,
        folds,
        TARGET,
        training.terms,
        ALPHAS,
        PENALTIES,
        root=True,
    )


def cross_validate_stepwise(
    training: TrainingData, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Cross-validate the stepwise-selected terms on ten folds. Returns out-of-fold predictions and fold metrics."""
    fits = fit_stepwise_model(training)
    terms = fits["stepwise"].model.terms if fits else ()
    train_df = training.rows.where(lit(bool(fits)))
    folds_df = train_df.withColumn(
        "fold", random_folds(train_df, PAIR_KEY, FOLDS, seed)[0]
    )
    _, folds = fold_moments(folds_df, [*terms, TARGET], [col("fold")])
    models = {
        fold.number: fit_component_regression(fold.training, TARGET, terms)
        for fold in folds
    }
    predictions = materialize(
        folds_df.select(
            *PAIR_KEY,
            TARGET,
            "fold",
            out_of_fold_prediction(models, "fold").alias("predicted"),
        )
    )
    metrics = regression_metrics(predictions, TARGET, "predicted", ["fold"])
    return predictions, metrics.select(
        "fold", "rmse", "mae", "squared_correlation"
    ).toDF("fold", *FOLD_METRICS)


def residual_diagnostics(df: DataFrame, models: Mapping[str, LinearModel]) -> DataFrame:
    """Compute the residual, Q-Q plot position and histogram bin for each model and row."""
    fitted_df = materialize(
        predict_per_model(df, models, [*PAIR_KEY, TARGET], "fitted")
    )
    return residual_profile(fitted_df, TARGET, PAIR_KEY, HISTOGRAM_BINS)


def life_stepwise_aic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stepwise AIC selection and return the final model's coefficient tests and variance inflation factors."""
    tests = coefficient_tests(
        spark, fit_stepwise_model(TrainingData.read(spark, data_dir))
    )
    return tests.select(
        "term", "estimate", "std_error", "t_value", "p_value", "vif", "aic", "n_rows"
    )


def life_interaction_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress life expectancy on nine indicators, squared fertility and two interaction terms."""
    terms = [*MAIN_EFFECTS, *PRODUCT_TERMS]
    moments = table_moments(
        with_interactions(TrainingData.read(spark, data_dir).rows, PRODUCT_TERMS),
        [*terms, TARGET],
    )
    tests = coefficient_tests(
        spark, _fit_unless_singular("interaction", fit_least_squares, moments, terms)
    )
    return tests.select(
        "term", "estimate", "std_error", "t_value", "n_rows", "r2", "rmse"
    )


def life_ols_cross_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each country's out-of-fold prediction from the stepwise model, with the metrics for its fold.

    Writes each metric's mean and standard deviation across folds as ``fold_summary``.
    """
    predictions, metrics = cross_validate_stepwise(
        TrainingData.read(spark, data_dir), seed
    )
    OutputWriter(spark, "life_ols_cross_validation", out_dir).write(
        "fold_summary", fold_summary(metrics, FOLD_METRICS)
    )
    return predictions.join(broadcast(metrics), "fold").select(
        *predictions.columns, *FOLD_METRICS
    )


def life_elastic_net(
    spark: SparkSession,
    data_dir: str,
    alpha: float = CHOSEN_ALPHA,
    penalty: float = CHOSEN_PENALTY,
) -> DataFrame:
    """Return the elastic net coefficients, with the selected indicators ranked by coefficient magnitude."""
    return rank_coefficients(
        spark, fit_elastic_net_model(TrainingData.read(spark, data_dir), alpha, penalty)
    ).drop("model")


def life_elastic_net_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Evaluate 1,000 elastic net hyperparameter combinations with five repeats of ten-fold cross-validation.

    Refits the best model on all rows and writes its ``coefficients``.
    """
    training = TrainingData.read(spark, data_dir)
    results = create_small_df(spark, [], SEARCH_RESULT_SCHEMA)
    best_models = {}
    if search := tune_elastic_net(training, seed):
        moments = training.moments
        train_mse = [
            path_errors(moments, moments, TARGET, training.terms, alpha, PENALTIES)
            for alpha in ALPHAS
        ]
        results = search.table(spark, np.sqrt(train_mse))
        best_models = fit_elastic_net_model(training, *search.setting())
    OutputWriter(spark, "life_elastic_net_search", out_dir).write(
        "coefficients", rank_coefficients(spark, best_models)
    )
    rmse_exprs = (
        "train_error AS train_rmse",
        "error_mean AS rmse_mean",
        "error_sd AS rmse_sd",
    )
    return results.selectExpr(
        "alpha_no", "lambda_no", "alpha", "lambda", *rmse_exprs, "is_min AS is_best"
    )


def life_residual_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return per-country residual diagnostics for the three models. Also writes ``residual_histograms``."""
    training = TrainingData.read(spark, data_dir)
    profile = residual_diagnostics(training.rows, fit_comparison_models(training))
    OutputWriter(spark, "life_residual_profile", out_dir).write(
        "residual_histograms", bin_counts(profile, "model", HISTOGRAM_BINS)
    )
    return profile.select(
        "model",
        *PAIR_KEY,
        TARGET,
        "fitted",
        "residual",
        "position",
        "normal_quantile",
        "bin",
    )
