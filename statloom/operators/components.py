"""Principal component analysis (PCA) of the correlation matrix, and principal component regression."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from statloom.functions.literals import quote_identifier, weighted_sum
from statloom.operators.linear import LinearModel, from_standardized, normal_equations
from statloom.operators.moments import Fold, Moments, merge_packed, partial_moments
from statloom.plans.frames import create_small_df
from statloom.plans.partials import Key, finalize_arrays

# Eigenvalues below this are treated as rounding error from collinear columns.
MIN_EIGENVALUE = 1e-10


@dataclass(frozen=True)
class Components:
    """Eigenvalues in descending order, and unit-length ``loadings`` with one column per component."""

    names: tuple[str, ...]
    mean: np.ndarray
    sd: np.ndarray
    eigenvalues: np.ndarray
    loadings: np.ndarray

    def scores(self, leading: int) -> list[Column]:
        """Return the score columns pc1, pc2 and so on, with null for components that do not exist."""
        score_exprs = [
            weighted_sum(self.names, loadings / self.sd, self.mean)
            for loadings in self.loadings.T[:leading]
        ]
        score_exprs += ["double(NULL)"] * (leading - len(score_exprs))
        return [
            expr(score).alias(f"pc{component}")
            for component, score in enumerate(score_exprs, 1)
        ]

    def spectrum(self, spark: SparkSession) -> DataFrame:
        """Return the scree table. ``retained`` applies Kaiser's rule: keep eigenvalues above 1."""
        shares = self.eigenvalues / len(self.names)
        rows = zip(
            range(1, len(shares) + 1),
            self.eigenvalues,
            shares,
            shares.cumsum(),
            self.eigenvalues > 1,
        )
        schema = "component int, eigenvalue double, variance_share double, cumulative_share double, retained boolean"
        return create_small_df(spark, rows, schema)

    def loading_table(
        self, spark: SparkSession, leading: int | None = None
    ) -> DataFrame:
        """Return each column's loading, correlation with the scores and contribution for each component.

        ``position`` is the row number by descending absolute loading; ``place`` is the rank, equal for ties.
        """
        rows = []
        for component, (eigenvalue, loadings) in enumerate(
            zip(self.eigenvalues[:leading], self.loadings.T), 1
        ):
            magnitudes = np.abs(loadings)
            for position, i in enumerate(np.argsort(-magnitudes, kind="stable"), 1):
                correlation = loadings[i] * math.sqrt(eigenvalue)
                stats = (
                    loadings[i],
                    correlation,
                    correlation**2,
                    100 * loadings[i] ** 2,
                )
                rows.append(
                    (
                        component,
                        self.names[i],
                        *stats,
                        position,
                        1 + (magnitudes > magnitudes[i]).sum(),
                        eigenvalue,
                    )
                )
        schema = (
            "component int, column_name string, loading double, correlation double, explained double,"
            " contribution double, position int, place int, eigenvalue double"
        )
        return create_small_df(spark, rows, schema)


def principal_components(moments: Moments, columns: Sequence[str]) -> Components:
    """Run PCA on the non-constant columns, orienting each component so its first non-zero loading is positive."""
    feature_moments = moments.select(moments.varying(columns))
    eigenvalues, eigenvectors = np.linalg.eigh(feature_moments.correlation)
    signs = [np.sign(vector[np.abs(vector) > 1e-12][0]) for vector in eigenvectors.T]
    return Components(
        feature_moments.names,
        feature_moments.mean,
        feature_moments.sd,
        np.maximum(eigenvalues[::-1], 0),
        (eigenvectors * signs)[:, ::-1],
    )


def fit_component_regression(
    moments: Moments, label: str, columns: Sequence[str], leading: int | None = None
) -> LinearModel:
    """Fit least squares on the ``leading`` components and return a model in terms of the original columns.

    With all components this is ordinary least squares, or its minimum-norm solution if columns are collinear.
    """
    components = principal_components(moments, columns)
    _, covariance = normal_equations(moments, label, components.names)
    selected = np.flatnonzero(components.eigenvalues >= MIN_EIGENVALUE)[:leading]
    axes = components.loadings[:, selected]
    return from_standardized(
        moments,
        label,
        columns,
        axes @ (covariance @ axes / components.eigenvalues[selected]),
    )


@dataclass(frozen=True)
class ComponentSearch:
    """The pooled held-out error and its standard error for 1, 2, ... components."""

    rmsep: np.ndarray
    std_error: np.ndarray

    @property
    def selected(self) -> int:
        """The smallest component count whose RMSEP is within its standard error of the minimum; 0 if there are none."""
        return (
            int(np.argmax(self.rmsep - self.std_error <= self.rmsep.min())) + 1
            if len(self.rmsep)
            else 0
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the cross-validation results, with one row per component count."""
        rows = [
            (
                n_components,
                rmsep,
                std_error,
                n_components == self.rmsep.argmin() + 1,
                n_components == self.selected,
            )
            for n_components, (rmsep, std_error) in enumerate(
                zip(self.rmsep, self.std_error), 1
            )
        ]
        schema = "n_components int, rmsep double, std_error double, is_best boolean, is_selected boolean"
        return create_small_df(spark, rows, schema)


def search_components(
    folds: Sequence[Fold], label: str, columns: Sequence[str]
) -> ComponentSearch:
    """Cross-validate every component count, refitting the scaling and components in each fold."""
    if not folds or not columns:
        return ComponentSearch(np.empty(0), np.empty(0))
    residuals = [
        [
            fit_component_regression(
                fold.training, label, columns, n_components
            ).residuals(fold.held_out, label)
            for fold in folds
        ]
        for n_components in range(1, len(columns) + 1)
    ]
    n, residual_sum, sse = np.sum(residuals, axis=1).T
    return ComponentSearch(
        np.sqrt(sse / n),
        np.sqrt(np.maximum(sse - residual_sum**2 / n, 0) / (n - 1) / n),
    )


def fit_grouped_component_regression(
    df: DataFrame, group_col: str, label: str, columns: Sequence[str], leading: int
) -> DataFrame:
    """Run :func:`fit_component_regression` separately for each value of the integer column ``group_col``.

    Only a group's moments are shuffled to a single task, never its rows. The result has one row per group
    and is applied with :func:`grouped_prediction`.
    """
    names = [*columns, label]

    def fit_group(key: Key, packed: np.ndarray) -> Iterator[pa.RecordBatch]:
        moments = Moments.unpack(names, packed)
        eigenvalues = principal_components(moments, columns).eigenvalues
        model = fit_component_regression(moments, label, columns, leading)
        yield pa.record_batch(
            {
                group_col: [key[1]],
                "n_columns": pa.array([len(eigenvalues)], pa.int32()),
                "first_share": pa.array(
                    [eigenvalues[0] / len(eigenvalues) if len(eigenvalues) else None],
                    pa.float64(),
                ),
                "intercept": [model.intercept],
                "coefficients": [model.coefficients],
            }
        )

    schema = f"{group_col} bigint, n_columns int, first_share double, intercept double, coefficients array<double>"
    return finalize_arrays(
        partial_moments(df, names, [col(group_col)]),
        fit_group,
        schema,
        partial(merge_packed, names),
    )


def grouped_prediction(columns: Sequence[str]) -> Column:
    """Return the prediction expression for rows joined to their group's model."""
    return expr(
        " + ".join(
            [
                "intercept",
                *(
                    f"coefficients[{i}] * {quote_identifier(c)}"
                    for i, c in enumerate(columns)
                ),
            ]
        )
    )
