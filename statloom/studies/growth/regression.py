"""OLS regression with diagnostics, and lasso regression, of growth on selected indicators."""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from statloom.functions.numeric import all_finite
from statloom.operators.describe import histograms, normal_qq, sturges_bins
from statloom.operators.linear import (
    INTERCEPT,
    LeastSquaresFit,
    SingularDesignError,
    coefficient_tests,
    fit_least_squares,
    rank_coefficients,
    with_interactions,
)
from statloom.operators.moments import fold_moments, table_moments
from statloom.operators.penalized import (
    SEARCH_RESULT_SCHEMA,
    elastic_net,
    elastic_net_path,
    lasso_penalties,
    path_errors,
    search_elastic_net,
)
from statloom.operators.splits import random_folds
from statloom.plans.frames import run_concurrently, create_small_df, union_tagged
from statloom.plans.lineage import materialize
from statloom.sources.output import OutputWriter
from statloom.studies.growth.data import ECONOMIES, FOLDS, KEY, SEED, TARGET

log = logging.getLogger(__name__)

BASE_TERMS = (
    "gdp_pc_ppp",
    "unemployment_total",
    "age_dependency",
    "urban_pct",
    "life_expectancy_female",
    "tax_payments",
    "population_growth",
)
PRODUCT_TERMS = {"unemployment_squared": ("unemployment_total", "unemployment_total")}
MODELS = {
    "base": BASE_TERMS,
    "trade": (*BASE_TERMS, "net_trade"),
    "quadratic": (*BASE_TERMS, *PRODUCT_TERMS),
}
DIAGNOSTIC_MODELS = ("base", "quadratic")
LASSO_TERMS = MODELS["quadratic"]
INFLUENCE_COLUMNS = ("fitted", "residual", "leverage", "std_residual", "cooks_distance")


class Baselines(NamedTuple):
    """Fitted OLS baselines. ``refused`` maps each model that could not be fitted to its error message."""

    economies: DataFrame
    fits: dict[str, LeastSquaresFit]
    refused: dict[str, str]

    @classmethod
    def fit(
        cls,
        spark: SparkSession,
        data_dir: str,
        model_names: tuple[str, ...] = tuple(MODELS),
    ) -> Baselines:
        """Fit each model on the rows that are complete for its terms."""
        baselines = cls(_load_with_product_terms(spark, data_dir), {}, {})
        tasks = (
            partial(table_moments, baselines.economies, [*MODELS[name], TARGET])
            for name in model_names
        )
        for name, moments in zip(model_names, run_concurrently(spark, *tasks)):
            try:
                baselines.fits[name] = fit_least_squares(moments, TARGET, MODELS[name])
            except SingularDesignError as error:
                log.warning("growth model '%s' is refused: %s", name, error)
                baselines.refused[name] = str(error)
        return baselines

    def tests(self) -> DataFrame:
        """Return coefficient tests, variance inflation factors and fit statistics."""
        return coefficient_tests(self.economies.sparkSession, self.fits)

    def refusals(self) -> DataFrame:
        """Return the models skipped because of a singular design matrix, with the reason for each."""
        return create_small_df(
            self.economies.sparkSession,
            self.refused.items(),
            "model string, reason string",
        )

    def influence(self) -> DataFrame:
        """Return influence diagnostics for each model and fitted row."""
        if not self.fits:
            schema = f"model string, {KEY} bigint, " + ", ".join(
                f"{name} double" for name in INFLUENCE_COLUMNS
            )
            return create_small_df(self.economies.sparkSession, [], schema)
        rows = {
            name: self.economies.where(all_finite([*MODELS[name], TARGET]))
            for name in self.fits
        }
        return union_tagged(
            {
                name: fit.with_influence(rows[name]).select(KEY, *INFLUENCE_COLUMNS)
                for name, fit in self.fits.items()
            },
            "model",
        )


def _load_with_product_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_interactions(ECONOMIES.read(spark, data_dir), PRODUCT_TERMS)


def growth_ols_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit three OLS models of growth and return their coefficient tests.

    Models with a singular design matrix are omitted and written to ``refused_models`` with the reason.
    """
    baselines = Baselines.fit(spark, data_dir)
    OutputWriter(spark, "growth_ols_models", out_dir).write(
        "refused_models", baselines.refusals()
    )
    return baselines.tests().drop("vif", "f_p_value", "rmse", "aic")


def growth_ols_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's residual, leverage and Cook's distance to identify influential observations."""
    return Baselines.fit(spark, data_dir, DIAGNOSTIC_MODELS).influence()


def growth_residual_normality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute normal Q-Q plot points for the standardised residuals to check the normality assumption.

    Normally distributed residuals follow ``line_value``, the reference line through the quartiles.
    Also writes a histogram of the target as ``growth_histogram``.
    """
    writer = OutputWriter(spark, "growth_residual_normality", out_dir)
    baselines = Baselines.fit(spark, data_dir, DIAGNOSTIC_MODELS)
    valid_target_df = baselines.economies.where(all_finite([TARGET]))
    writer.write(
        "growth_histogram",
        histograms(valid_target_df, [TARGET], sturges_bins(valid_target_df.count())),
    )
    residuals = materialize(baselines.influence().select("model", KEY, "std_residual"))
    tasks = (
        partial(normal_qq, residuals.where(col("model") == name), "std_residual", [KEY])
        for name in DIAGNOSTIC_MODELS
    )
    qq_points = union_tagged(
        dict(zip(DIAGNOSTIC_MODELS, run_concurrently(spark, *tasks))), "model"
    )
    return qq_points.select(
        "model", "position", KEY, "std_residual", "normal_quantile", "line_value"
    )


def growth_vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance inflation factor (VIF) of each term to measure collinearity."""
    tests = Baselines.fit(spark, data_dir, DIAGNOSTIC_MODELS).tests()
    return tests.where(col("term") != INTERCEPT).selectExpr(
        "model", "term", "1 - 1 / vif AS r2", "vif"
    )


def growth_lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lasso paths over 100 penalties, with and without standardisation, to show how scale affects selection."""
    moments = table_moments(
        _load_with_product_terms(spark, data_dir), [*LASSO_TERMS, TARGET]
    )
    rows = []
    for standardized in (True, False) if moments.n else ():
        penalties = lasso_penalties(
            moments, TARGET, LASSO_TERMS, standardize=standardized
        )
        path = elastic_net_path(
            moments, TARGET, LASSO_TERMS, 1.0, penalties, standardized
        )
        for step, (penalty, model) in enumerate(zip(penalties, path), 1):
            rows += [
                (standardized, step, term, penalty, coefficient)
                for term, coefficient in model.named()
            ]
    return create_small_df(
        spark,
        rows,
        "standardized boolean, step int, term string, lambda double, coefficient double",
    )


def growth_lasso_cv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Return ten-fold CV errors along the lasso path, flagging the minimum-error and one-standard-error penalties.

    Writes the coefficients at both penalties as ``lasso_coefficients``.
    """
    economies = _load_with_product_terms(spark, data_dir).where(
        all_finite([*LASSO_TERMS, TARGET])
    )
    moments, folds = fold_moments(
        economies, [*LASSO_TERMS, TARGET], random_folds(economies, [KEY], FOLDS, seed)
    )
    results = create_small_df(spark, [], SEARCH_RESULT_SCHEMA)
    selected_models = {}
    if folds:
        penalties = lasso_penalties(moments, TARGET, LASSO_TERMS)
        search = search_elastic_net(spark, folds, TARGET, LASSO_TERMS, [1.0], penalties)
        results = search.table(
            spark,
            path_errors(moments, moments, TARGET, LASSO_TERMS, 1.0, penalties)[None],
        )
        selected_models = {
            f"lasso_{rule}": elastic_net(
                moments, TARGET, LASSO_TERMS, *search.setting(rule)
            )
            for rule in ("min", "1se")
        }
    OutputWriter(spark, "growth_lasso_cv", out_dir).write(
        "lasso_coefficients", rank_coefficients(spark, selected_models)
    )
    metric_exprs = (
        "train_error AS train_mse",
        "error_mean AS cv_mse",
        "error_se AS cv_se",
    )
    return results.selectExpr(
        "lambda_no AS step", "lambda", *metric_exprs, "is_min", "is_1se"
    )
