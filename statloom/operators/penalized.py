"""Ridge, lasso and elastic-net regression, with cross-validated penalty selection.

Each fit minimizes MSE / 2 + penalty * (alpha * sum|b| + (1 - alpha) * sum(b^2) / (2 * sd(label))), which
is the objective of Spark's ``LinearRegression``. That estimator scans the data once per fit. Here a single
pass computes the moments of all folds, and the tens of thousands of fits in a grid search reuse them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from statloom.operators.linear import LinearModel, normal_equations
from statloom.operators.moments import Fold, Moments
from statloom.plans.frames import create_small_df, choose_task_count
from statloom.plans.partials import Partials, collect_arrays, aggregate_partials

# Keeps the lasso's linear system non-singular when terms are perfectly collinear.
MIN_RIDGE_PENALTY = 1e-12
MAX_ACTIVE_SET_STEPS = 10_000


def lasso_penalties(
    moments: Moments,
    label: str,
    terms: Sequence[str],
    n_penalties: int = 100,
    min_ratio: float = 1e-4,
    standardize: bool = True,
) -> np.ndarray:
    """Return a log-spaced penalty grid, descending from the smallest penalty that zeroes every lasso coefficient."""
    varying = moments.varying(terms)
    _, covariance = normal_equations(moments, label, varying)
    scale = 1.0 if standardize else moments.select(varying).sd
    return np.abs(covariance * scale).max(initial=0.0) * np.geomspace(
        1, min_ratio, n_penalties
    )


def elastic_net_path(
    moments: Moments,
    label: str,
    terms: Sequence[str],
    alpha: float,
    penalties: Sequence[float],
    standardize: bool = True,
) -> Iterator[LinearModel]:
    """Yield the fitted model at each penalty, on the original scale. Constant terms get a zero coefficient.

    With ``standardize``, the penalty applies to the coefficients of terms scaled to unit variance.
    """
    design = moments.select(terms)
    target = moments.select([label])
    varies = design.varies
    correlation, covariance = normal_equations(moments, label, moments.varying(terms))
    sd = design.sd[varies]
    weight = np.ones_like(sd) if standardize else 1 / sd
    standardized = np.zeros_like(sd)
    for penalty in penalties:
        ridge = (
            penalty * (1 - alpha) * weight**2 / (target.sd[0] or 1) + MIN_RIDGE_PENALTY
        )
        standardized = _solve_active_set(
            correlation + np.diag(ridge),
            covariance,
            penalty * alpha * weight,
            standardized,
        )
        coefficients = np.zeros(len(terms))
        coefficients[varies] = standardized / sd
        yield LinearModel(
            design.names, coefficients, design.mean, float(target.mean[0])
        )


def elastic_net(
    moments: Moments, label: str, terms: Sequence[str], alpha: float, penalty: float
) -> LinearModel:
    """Fit a single elastic-net model on standardized terms."""
    return next(elastic_net_path(moments, label, terms, alpha, [penalty]))


def fit_sparse_lasso(
    moments: Moments, label: str, terms: Sequence[str], max_terms: int
) -> tuple[float, LinearModel]:
    """Return the last penalty and model on the lasso path before more than ``max_terms`` terms are selected."""
    penalties = lasso_penalties(moments, label, terms)
    path = zip(
        penalties.tolist(), elastic_net_path(moments, label, terms, 1.0, penalties)
    )
    selected = next(path)
    for penalty, model in path:
        if np.count_nonzero(model.coefficients) > max_terms:
            break
        selected = penalty, model
    return selected


def _solve_active_set(
    gram: np.ndarray, target: np.ndarray, l1: np.ndarray, warm_start: np.ndarray
) -> np.ndarray:
    """Minimize b'Gb / 2 - target'b + l1'|b| by the active-set method (Osborne, Presnell and Turlach 2000).

    It reaches the exact optimum even for highly collinear terms, where coordinate descent converges slowly.
    """
    if not l1.any():
        return np.linalg.solve(gram, target)
    b, signs = warm_start.copy(), np.sign(warm_start)
    tolerance = 1e-10 * np.abs(target).max()
    for _ in range(MAX_ACTIVE_SET_STEPS):
        active = np.flatnonzero(signs)
        candidate = np.linalg.solve(
            gram[active][:, active], (target - l1 * signs)[active]
        )
        crosses_zero = candidate * signs[active] < 0
        if crosses_zero.any():
            step_sizes = b[active[crosses_zero]] / (
                b[active[crosses_zero]] - candidate[crosses_zero]
            )
            b[active] += step_sizes.min() * (candidate - b[active])
            leaving_idx = active[crosses_zero][step_sizes.argmin()]
            b[leaving_idx] = signs[leaving_idx] = 0.0
            continue
        b[active] = candidate
        neg_gradient = target - gram @ b
        kkt_violation = np.where(signs == 0, np.abs(neg_gradient) - l1, 0.0)
        if kkt_violation.max() <= tolerance:
            return b
        signs[kkt_violation.argmax()] = np.sign(neg_gradient[kkt_violation.argmax()])
    raise ArithmeticError("the elastic net did not converge")


@dataclass(frozen=True)
class PenaltySearch:
    """Grid search results: held-out ``errors`` by fold, alpha and penalty. Penalties are in descending order."""

    alphas: np.ndarray
    penalties: np.ndarray
    errors: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        """The mean error across folds for each (alpha, penalty) pair."""
        return self.errors.mean(axis=0)

    @property
    def sd(self) -> np.ndarray:
        """The sample standard deviation of the errors across folds for each (alpha, penalty) pair."""
        return self.errors.std(axis=0, ddof=1)

    @property
    def standard_error(self) -> np.ndarray:
        """The standard error of :attr:`mean`."""
        return self.sd / math.sqrt(len(self.errors))

    def choose(self, rule: str = "min") -> tuple[int, int]:
        """Return the indices of the selected alpha and penalty, breaking ties by lowest index.

        'min' selects the lowest mean error. '1se' and '1sd' keep that alpha and select the largest
        penalty whose mean error is within one standard error, or one standard deviation, of the minimum.
        """
        best_idx = np.unravel_index(self.mean.argmin(), self.mean.shape)
        margin = {
            "min": 0.0,
            "1se": self.standard_error[best_idx],
            "1sd": self.sd[best_idx],
        }[rule]
        return int(best_idx[0]), int(
            np.argmax(self.mean[best_idx[0]] <= self.mean[best_idx] + margin)
        )

    def setting(self, rule: str = "min") -> tuple[float, float]:
        """Return the alpha and penalty values selected by :meth:`choose`."""
        alpha_idx, penalty_idx = self.choose(rule)
        return float(self.alphas[alpha_idx]), float(self.penalties[penalty_idx])

    def table(
        self, spark: SparkSession, training_errors: np.ndarray | None = None
    ) -> DataFrame:
        """Return one row per (alpha, penalty) pair, flagging those selected by the 'min' and '1se' rules."""
        training = (
            np.full(self.mean.shape, np.nan)
            if training_errors is None
            else training_errors
        )
        metrics = (training, self.mean, self.sd, self.standard_error)
        best_idx = self.choose("min")
        one_se_idx = self.choose("1se")
        rows = [
            (
                i + 1,
                j + 1,
                alpha,
                penalty,
                *(metric[i, j] for metric in metrics),
                (i, j) == best_idx,
                (i, j) == one_se_idx,
            )
            for (i, alpha), (j, penalty) in product(
                enumerate(self.alphas), enumerate(self.penalties)
            )
        ]
        return create_small_df(spark, rows, SEARCH_RESULT_SCHEMA)


SEARCH_RESULT_SCHEMA = (
    "alpha_no int, lambda_no int, alpha double, lambda double, train_error double, error_mean double,"
    " error_sd double, error_se double, is_min boolean, is_1se boolean"
)


def search_elastic_net(
    spark: SparkSession,
    folds: Sequence[Fold],
    label: str,
    terms: Sequence[str],
    alphas: Sequence[float],
    penalties: Sequence[float],
    root: bool = False,
) -> PenaltySearch:
    """Score every (alpha, penalty) pair on every fold by MSE, or by RMSE if ``root`` is set.

    The regularization paths are distributed across executors.
    """
    path_keys = list(product(range(len(folds)), range(len(alphas))))

    def score_paths(batch: pa.RecordBatch) -> Partials:
        for fold_idx, alpha_idx in (
            path_keys[path_idx] for path_idx in batch["id"].to_pylist()
        ):
            fold, alpha = folds[fold_idx], alphas[alpha_idx]
            yield (fold_idx, alpha_idx), path_errors(
                fold.training, fold.held_out, label, terms, alpha, penalties
            )

    paths_df = spark.range(
        len(path_keys),
        numPartitions=choose_task_count(
            spark, len(path_keys), least_rows=1, most_rows=100
        ),
    )
    errors_by_path = collect_arrays(aggregate_partials(paths_df, score_paths), copies=1)
    errors = np.array([errors_by_path[key] for key in path_keys]).reshape(
        len(folds), len(alphas), len(penalties)
    )
    return PenaltySearch(
        np.array(alphas, float),
        np.array(penalties, float),
        np.sqrt(errors) if root else errors,
    )


def path_errors(
    training: Moments,
    evaluation: Moments,
    label: str,
    terms: Sequence[str],
    alpha: float,
    penalties: Sequence[float],
) -> np.ndarray:
    """Fit on ``training`` and return the mean squared error on ``evaluation`` at each penalty."""
    path = elastic_net_path(training, label, terms, alpha, penalties)
    return np.array([model.residuals(evaluation, label).mse for model in path])
