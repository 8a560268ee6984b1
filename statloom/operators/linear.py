"""Ordinary least squares from precomputed moments, with significance tests, diagnostics and stepwise selection."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, lit, sqrt, when

from statloom.functions.distributions import f_tail, two_sided_t_tail
from statloom.functions.literals import (
    number,
    double_array_literal,
    quote_identifier,
    weighted_sum,
)
from statloom.functions.numeric import safe_divide
from statloom.operators.moments import Moments
from statloom.plans.frames import create_small_df

INTERCEPT = "intercept"
# A term is collinear when the preceding terms leave less than this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-11
FULL_LEVERAGE = 1 - 1e-12

COEFFICIENT_TEST_SCHEMA = (
    "model string, term string, estimate double, std_error double, t_value double, p_value double, vif double,"
    " n_rows bigint, r2 double, adjusted_r2 double, f_statistic double, f_p_value double, rmse double, aic double"
)


class SingularDesignError(ValueError):
    """The terms are collinear, or there are too few rows to estimate the error variance."""


class Residuals(NamedTuple):
    """The count, sum and sum of squares of a model's residuals."""

    n: float
    total: float
    squares: float

    @property
    def mse(self) -> float:
        """The mean squared error."""
        return self.squares / self.n


@dataclass(frozen=True)
class LinearModel:
    """A linear model that predicts ``level`` + sum of coefficient * (column - center)."""

    terms: tuple[str, ...]
    coefficients: np.ndarray
    centers: np.ndarray
    level: float

    @classmethod
    def from_table(cls, model_df: DataFrame) -> LinearModel:
        """Load a model from a DataFrame produced by :meth:`table`."""
        terms, coefficients, centers, level = model_df.first()
        return cls(
            tuple(terms),
            np.array(coefficients),
            np.array(centers),
            math.nan if level is None else level,
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame."""
        schema = "terms array<string>, coefficients array<double>, centers array<double>, level double"
        return create_small_df(
            spark, [(self.terms, self.coefficients, self.centers, self.level)], schema
        )

    def over(self, terms: Sequence[str]) -> LinearModel:
        """Expand the model to a superset of its terms, with zero coefficients for the new ones."""
        params_by_term = dict(zip(self.terms, zip(self.coefficients, self.centers)))
        coefficients, centers = np.array(
            [params_by_term.get(term, (0.0, 0.0)) for term in terms]
        ).T
        return LinearModel(tuple(terms), coefficients, centers, self.level)

    @property
    def intercept(self) -> float:
        """The prediction when all terms are 0."""
        return float(self.level - self.coefficients @ self.centers)

    def column(self) -> Column:
        """Return the prediction as a column expression, which is null if any term it uses is null."""
        return expr(
            f"{number(self.level)} + {weighted_sum(self.terms, self.coefficients, self.centers)}"
        )

    def named(self) -> list[tuple[str, float]]:
        """Return (name, coefficient) pairs, starting with the intercept."""
        return [
            (INTERCEPT, self.intercept),
            *zip(self.terms, self.coefficients.tolist()),
        ]

    def residuals(self, moments: Moments, label: str) -> Residuals:
        """Compute residual statistics for the rows summarized by ``moments``."""
        joint = (
            moments
            if moments.names == (*self.terms, label)
            else moments.select([*self.terms, label])
        )
        contrast = np.append(-self.coefficients, 1.0)
        mean = contrast @ (joint.mean - np.append(self.centers, self.level))
        return Residuals(
            joint.n,
            joint.n * mean,
            max(contrast @ joint.scatter @ contrast, 0.0) + joint.n * mean**2,
        )


def from_standardized(
    moments: Moments, label: str, terms: Sequence[str], standardized: np.ndarray
) -> LinearModel:
    """Build a model on the original scale from the standardized coefficients of the non-constant terms."""
    design = moments.select(terms)
    coefficients = np.zeros(len(terms))
    coefficients[design.varies] = standardized / design.sd[design.varies]
    level = float(moments.mean[moments.names.index(label)]) if moments.n else math.nan
    return LinearModel(design.names, coefficients, design.mean, level)


def normal_equations(
    moments: Moments, label: str, terms: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms' correlation matrix and the label's covariance with each standardized term.

    No term may be constant.
    """
    design = moments.select(terms)
    joint = moments.select([*terms, label])
    return design.correlation, joint.scatter[-1, :-1] / (moments.n or 1) / design.sd


@dataclass(frozen=True)
class LeastSquaresFit:
    """A least-squares fit with its residual and total sums of squares and inverse correlation matrix."""

    model: LinearModel
    label: str
    n: int
    rss: float
    tss: float
    sd: np.ndarray
    inverse: np.ndarray

    @property
    def n_coefficients(self) -> int:
        """The number of coefficients, including the intercept."""
        return len(self.model.terms) + 1

    @property
    def error_variance(self) -> float:
        """The unbiased estimate of the error variance."""
        return self.rss / (self.n - self.n_coefficients)

    @property
    def aic(self) -> float:
        """The Akaike information criterion, n * ln(RSS / n) + 2k."""
        return (
            self.n * math.log(self.rss / self.n) if self.rss else -math.inf
        ) + 2 * self.n_coefficients

    def test_rows(self, model_name: str) -> list[tuple]:
        """Return one row per coefficient, matching ``COEFFICIENT_TEST_SCHEMA``."""
        model_dof = self.n_coefficients - 1
        residual_dof = self.n - self.n_coefficients
        scaled_means = self.model.centers / self.sd
        vifs = self.inverse.diagonal()
        std_errors = np.sqrt(
            np.append(1 + scaled_means @ self.inverse @ scaled_means, vifs / self.sd**2)
            * self.error_variance
            / self.n
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            unexplained_ratio = np.divide(self.rss, self.tss)
            f_statistic = np.divide(
                self.tss - self.rss, model_dof * self.error_variance
            )
            t_values = (
                np.array([estimate for _, estimate in self.model.named()]) / std_errors
            )
        fit_stats = (
            self.n,
            1 - unexplained_ratio,
            1 - unexplained_ratio * (self.n - 1) / residual_dof,
            f_statistic,
        )
        fit_stats += (
            f_tail(f_statistic, model_dof, residual_dof),
            math.sqrt(self.rss / self.n),
            self.aic,
        )
        return [
            (
                model_name,
                term,
                estimate,
                std_error,
                t,
                two_sided_t_tail(t, residual_dof),
                vif,
                *fit_stats,
            )
            for (term, estimate), std_error, t, vif in zip(
                self.model.named(), std_errors, t_values, [None, *vifs]
            )
        ]

    def with_influence(self, df: DataFrame) -> DataFrame:
        """Add fitted value, residual, leverage, standardized residual and Cook's distance to the training rows."""
        whitening = np.linalg.cholesky(self.inverse).T / self.sd / math.sqrt(self.n)
        squares = (
            f"pow({weighted_sum(self.model.terms, row, self.model.centers)}, 2)"
            for row in whitening
        )
        leverage = expr(" + ".join([number(1 / self.n), *squares]))
        one_minus_h = when(col("leverage") < FULL_LEVERAGE, 1 - col("leverage"))
        return (
            df.withColumns({"fitted": self.model.column(), "leverage": leverage})
            .withColumn("residual", col(self.label) - col("fitted"))
            .withColumn(
                "std_residual",
                safe_divide("residual", sqrt(self.error_variance * one_minus_h)),
            )
            .withColumn(
                "cooks_distance",
                col("std_residual") ** 2
                * col("leverage")
                / (self.n_coefficients * one_minus_h),
            )
        )


def select_independent_terms(moments: Moments, terms: Sequence[str]) -> list[str]:
    """Return the terms that are neither constant nor collinear with previously selected terms."""
    candidates = moments.varying(terms)
    residual_cov = moments.select(candidates).correlation
    independent_terms = []
    for i, term in enumerate(candidates):
        if residual_cov[i, i] > COLLINEARITY_TOLERANCE:
            independent_terms.append(term)
            residual_cov = (
                residual_cov
                - np.outer(residual_cov[i], residual_cov[i]) / residual_cov[i, i]
            )
    return independent_terms


def fit_least_squares(
    moments: Moments, label: str, terms: Sequence[str]
) -> LeastSquaresFit:
    """Regress the label on the terms and an intercept. Raise :class:`SingularDesignError` for a singular design."""
    if moments.n <= len(terms) + 1:
        raise SingularDesignError(
            f"{moments.n:.0f} rows are too few for {len(terms) + 1} coefficients"
        )
    independent_terms = select_independent_terms(moments, terms)
    if len(independent_terms) < len(terms):
        raise SingularDesignError(
            f"constant or collinear terms: {', '.join(t for t in terms if t not in independent_terms)}"
        )
    return _solve(moments, label, terms)


def _solve(moments: Moments, label: str, terms: Sequence[str]) -> LeastSquaresFit:
    correlation, covariance = normal_equations(moments, label, terms)
    standardized = np.linalg.solve(correlation, covariance)
    tss = float(moments.select([label]).scatter[0, 0])
    rss = max(tss - moments.n * float(standardized @ covariance), 0.0)
    model = from_standardized(moments, label, terms, standardized)
    return LeastSquaresFit(
        model,
        label,
        int(moments.n),
        rss,
        tss,
        moments.select(terms).sd,
        np.linalg.inv(correlation),
    )


def stepwise_by_aic(
    moments: Moments, label: str, terms: Sequence[str]
) -> LeastSquaresFit:
    """Run bidirectional stepwise selection from the full model until AIC stops improving."""
    scope = select_independent_terms(moments, terms)
    fit = fit_least_squares(moments, label, scope)
    while True:
        subsets = (
            [term for term in scope if (term in fit.model.terms) != (term == toggled)]
            for toggled in scope
        )
        best = min(
            (_solve(moments, label, subset) for subset in subsets),
            key=lambda candidate: candidate.aic,
            default=fit,
        )
        if not best.aic < fit.aic:
            return fit
        fit = best


def coefficient_tests(
    spark: SparkSession, fits: Mapping[str, LeastSquaresFit]
) -> DataFrame:
    """Return the estimate, t-test and variance inflation factor per model and term, with overall fit statistics."""
    return create_small_df(
        spark,
        [row for name, fit in fits.items() for row in fit.test_rows(name)],
        COEFFICIENT_TEST_SCHEMA,
    )


def rank_coefficients(
    spark: SparkSession, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Return each model's coefficients, with non-zero slopes ranked by descending magnitude in ``position``."""
    rows = []
    for name, model in models.items():
        sorted_slopes = sorted(
            (-abs(value), term) for term, value in model.named()[1:] if value
        )
        ranks = {term: rank for rank, (_, term) in enumerate(sorted_slopes, 1)}
        rows += [(name, term, value, ranks.get(term)) for term, value in model.named()]
    return create_small_df(
        spark, rows, "model string, term string, coefficient double, position int"
    )


def predict_per_model(
    df: DataFrame,
    models: Mapping[str, LinearModel],
    keep_cols: Sequence[str],
    output_col: str = "predicted",
) -> DataFrame:
    """Score all models in a single pass, returning one row per input row and ``model``."""
    if not models:
        return df.selectExpr(
            "string(NULL) AS model", *keep_cols, f"double(NULL) AS {output_col}"
        ).where("false")
    wide_df = df.select(
        *keep_cols,
        *(model.column().alias(model_name) for model_name, model in models.items()),
    )
    return wide_df.unpivot(list(keep_cols), None, "model", output_col).select(
        "model", *keep_cols, output_col
    )


def out_of_fold_prediction(models: Mapping[int, LinearModel], fold_col: str) -> Column:
    """Predict each row with the model for its fold. All models must have the same terms."""
    if not models:
        return lit(None).cast("double")
    fold_ids = range(max(models) + 1)
    terms = next(iter(models.values())).terms
    fold_coefs = [
        (
            [value for _, value in models[n].named()]
            if n in models
            else [None] * (len(terms) + 1)
        )
        for n in fold_ids
    ]
    intercept, *slopes = (
        get(double_array_literal(values), fold_col) for values in zip(*fold_coefs)
    )
    return sum(
        (slope * col(quote_identifier(term)) for slope, term in zip(slopes, terms)),
        intercept,
    )


def with_interactions(
    df: DataFrame, interactions: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add squared and interaction terms, given a mapping from output column to the two columns to multiply."""
    return df.withColumns(
        {
            name: col(quote_identifier(a)) * col(quote_identifier(b))
            for name, (a, b) in interactions.items()
        }
    )
