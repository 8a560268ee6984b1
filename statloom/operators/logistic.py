"""Ridge logistic regression, batched across training sets and penalties.

Cross-validating 100 penalties over ten folds takes a thousand fits, and Spark's ``LogisticRegression``
would scan the data about fifty times for each. Here every pass computes the loss and gradient of
all unconverged fits, so the whole search takes about as many passes as its slowest fit.

Each fit minimizes the mean logistic loss plus penalty * sum(b^2) / 2, where b are the coefficients of
the features standardized on that fit's training set. The intercept is not penalized.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, when

from statloom.functions.literals import quote_identifier
from statloom.functions.numeric import all_finite
from statloom.operators.linear import LinearModel
from statloom.operators.moments import Moments, grouped_moments
from statloom.operators.penalized import PenaltySearch
from statloom.plans.frames import choose_task_count
from statloom.plans.lineage import materialize
from statloom.plans.partials import (
    Partials,
    collect_arrays,
    from_list_array,
    to_matrix,
    aggregate_partials,
)

LABEL = "_label"
GRADIENT_TOLERANCE = 1e-7
MAX_PASSES = 500
LBFGS_HISTORY_SIZE = 25
CHUNK_ROWS = 512


@dataclass(frozen=True)
class LogisticFit:
    """A log-odds model with its standardized coefficients and mean training loss."""

    model: LinearModel
    standardized: np.ndarray
    log_loss: float


class RidgeLogistic:
    """Ridge logistic regression on subsets of a DataFrame with a 0/1 label.

    Rows whose features and label are all finite are materialized for repeated passes.
    ``subsets`` are boolean columns. Fits and losses refer to a subset by its index.
    """

    def __init__(
        self,
        df: DataFrame,
        label: str,
        features: Sequence[str],
        subsets: Sequence[Column],
    ):
        self.features = list(features)
        self.n_subsets = len(subsets)
        membership = array(*(coalesce(subset, lit(False)) for subset in subsets))
        df = df.where(all_finite([*features, label]))
        prepared_df = df.select(
            *map(quote_identifier, features),
            col(label).cast("double").alias(LABEL),
            membership.alias("_member"),
        )
        self.tasks = choose_task_count(
            df.sparkSession, prepared_df.count(), least_rows=250, most_rows=200_000
        )
        self.rows = materialize(prepared_df.repartition(self.tasks))

    def fit(
        self, subsets: Sequence[int], penalties: Sequence[float]
    ) -> dict[int, list[LogisticFit]]:
        """Fit the regularization path for each subset that contains both classes."""
        groupings = [when(col("_member")[subset], 0) for subset in subsets]
        subset_moments = zip(
            subsets, grouped_moments(self.rows, [*self.features, LABEL], groupings)
        )
        preconditioners = {
            subset: _Preconditioner(groups[0], np.array(penalties))
            for subset, groups in subset_moments
            if groups and groups[0].varies[-1]
        }
        if not preconditioners:
            return {}
        shape = (len(preconditioners), len(penalties), len(self.features) + 1)

        def evaluate(
            params: np.ndarray, unconverged: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            losses = np.zeros(shape[:2])
            gradients = np.zeros(shape)
            pending = {
                subset: (i, unconverged[i])
                for i, subset in enumerate(preconditioners)
                if unconverged[i].any()
            }
            sums = self._sums(
                {
                    s: (
                        preconditioners[s].centers,
                        preconditioners[s].raw(params[i])[mask],
                    )
                    for s, (i, mask) in pending.items()
                }
            )
            for subset, (i, mask) in pending.items():
                losses[i, mask], gradients[i, mask] = preconditioners[subset].objective(
                    params[i], mask, sums[subset]
                )
            return losses, gradients

        params, losses = _minimize_batched_lbfgs(evaluate, shape)
        return {
            subset: preconditioner.fits(params[i], losses[i])
            for i, (subset, preconditioner) in enumerate(preconditioners.items())
        }

    def mean_losses(self, fits: dict[int, list[LogisticFit]]) -> dict[int, np.ndarray]:
        """Return the mean loss of each fit per non-empty subset. A subset's fits must share one training set."""
        weights = {
            subset: (
                path[0].model.centers,
                np.array([[fit.model.level, *fit.model.coefficients] for fit in path]),
            )
            for subset, path in fits.items()
        }
        return {
            subset: sums[:, 1] / sums[:, 0]
            for subset, sums in self._sums(weights).items()
        }

    def _sums(
        self, weights: dict[int, tuple[np.ndarray, np.ndarray]]
    ) -> dict[int, np.ndarray]:
        """Aggregate the row count, loss and gradient per subset and model in a single pass.

        ``weights`` maps each subset to its feature centers and one row of (level, slopes) per model.
        """
        features = self.features
        n_subsets = self.n_subsets

        def summarize_batch(batch: pa.RecordBatch) -> Partials:
            values = to_matrix(batch, features)
            labels = batch[LABEL].to_numpy()
            membership = from_list_array(batch["_member"], n_subsets)
            for subset, (centers, coefficients) in weights.items():
                row_indices = np.flatnonzero(membership[:, subset])
                for start in range(0, len(row_indices), CHUNK_ROWS):
                    chunk = row_indices[start : start + CHUNK_ROWS]
                    design = np.column_stack(
                        [np.ones(len(chunk)), values[chunk] - centers]
                    )
                    yield (subset,), _loss_sums(
                        design * (1 - 2 * labels[chunk, None]), coefficients
                    )

        totals = collect_arrays(
            aggregate_partials(self.rows, summarize_batch), copies=self.tasks
        )
        return {subset: sums for (subset,), sums in totals.items()}


def cross_validate_ridge(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    fold_col: Column,
    n_folds: int,
    penalties: Sequence[float],
) -> tuple[list[LogisticFit], PenaltySearch | None]:
    """Return the full-data fits at descending penalties, and the held-out deviance per fold and penalty.

    The search result is None unless at least two folds have both classes in their training set.
    """
    fold_ids = range(1, n_folds + 1)
    subsets = [
        lit(True),
        *(col("_fold") != fold_id for fold_id in fold_ids),
        *(col("_fold") == fold_id for fold_id in fold_ids),
    ]
    estimator = RidgeLogistic(
        df.withColumn("_fold", fold_col), label, features, subsets
    )
    paths = estimator.fit([0, *fold_ids], penalties)
    losses = estimator.mean_losses(
        {n_folds + fold_id: paths[fold_id] for fold_id in fold_ids if fold_id in paths}
    )
    if len(losses) < 2:
        return paths.get(0, []), None
    deviances = 2 * np.array([losses[subset] for subset in sorted(losses)])
    return paths[0], PenaltySearch(np.zeros(1), np.array(penalties), deviances[:, None])


def _loss_sums(signed_design: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    neg_margins = coefficients @ signed_design.T
    losses = np.maximum(neg_margins, 0) + np.log1p(np.exp(-np.abs(neg_margins)))
    gradients = np.exp(neg_margins - losses) @ signed_design
    return np.column_stack(
        [np.full(len(coefficients), len(signed_design)), losses.sum(axis=1), gradients]
    )


class _Preconditioner:
    """A change of variables that makes one training set's objective well conditioned at every penalty.

    Parameters are rotated onto the principal axes of the features and scaled by the inverse square
    root of the initial curvature, so collinear features cost the optimizer no extra passes.
    """

    def __init__(self, moments: Moments, penalties: np.ndarray):
        design = moments.select(moments.names[:-1])
        positive_rate = moments.mean[-1]
        self.names = design.names
        self.centers = design.mean
        self.penalties = penalties
        self.prior = math.log(positive_rate / (1 - positive_rate))
        self.per_unit = np.divide(
            1.0, design.sd, out=np.zeros(len(design.names)), where=design.varies
        )
        variances, self.axes = np.linalg.eigh(
            design.scatter * np.outer(self.per_unit, self.per_unit) / moments.n
        )
        curvature = (
            positive_rate
            * (1 - positive_rate)
            * np.append(1.0, np.maximum(variances, 0))
        )
        self.stretch = (
            curvature + np.outer(penalties, np.append(0.0, np.ones_like(variances)))
        ) ** -0.5

    def standardized(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scaled = params * self.stretch
        return self.prior + scaled[:, 0], scaled[:, 1:] @ self.axes.T * (
            self.per_unit > 0
        )

    def raw(self, params: np.ndarray) -> np.ndarray:
        levels, slopes = self.standardized(params)
        return np.column_stack([levels, slopes * self.per_unit])

    def objective(
        self, params: np.ndarray, mask: np.ndarray, sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        slopes = self.standardized(params)[1][mask]
        penalties = self.penalties[mask]
        means = sums[:, 1:] / sums[:, :1]
        slope_gradients = (
            means[:, 2:] * self.per_unit + penalties[:, None] * slopes
        ) @ self.axes
        losses = means[:, 0] + penalties * np.square(slopes).sum(axis=1) / 2
        return (
            losses,
            np.column_stack([means[:, 1], slope_gradients]) * self.stretch[mask],
        )

    def fits(self, params: np.ndarray, losses: np.ndarray) -> list[LogisticFit]:
        return [
            LogisticFit(
                LinearModel(self.names, b * self.per_unit, self.centers, level),
                b,
                loss - penalty * (b @ b) / 2,
            )
            for level, b, loss, penalty in zip(
                *self.standardized(params), losses, self.penalties
            )
        ]


def _minimize_batched_lbfgs(
    evaluate: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
    shape: tuple[int, ...],
) -> tuple[np.ndarray, np.ndarray]:
    """Run L-BFGS on a batch of convex problems, calling ``evaluate`` once per iteration for all unconverged ones."""
    params = np.zeros(shape)
    step_size = np.ones(shape[:-1])
    losses, gradients = evaluate(params, step_size > 0)
    history: deque[tuple[np.ndarray, np.ndarray, np.ndarray]] = deque(
        maxlen=LBFGS_HISTORY_SIZE
    )
    inv_hessian_scale = np.ones(shape[:-1])
    for _ in range(MAX_PASSES):
        unconverged = np.linalg.norm(gradients, axis=-1) > GRADIENT_TOLERANCE
        if not unconverged.any():
            return params, losses
        step = -step_size[..., None] * _newton_direction(
            gradients, history, inv_hessian_scale
        )
        trial_losses, trial_gradients = evaluate(params + step, unconverged)
        accepted = unconverged & (
            trial_losses <= losses + 1e-4 * np.vecdot(step, gradients) + 1e-13
        )
        gradient_diff = trial_gradients - gradients
        curvature = np.vecdot(step, gradient_diff)
        update_mask = accepted & (curvature > 0)
        history.append(
            (
                step,
                gradient_diff,
                np.divide(
                    1.0, curvature, out=np.zeros_like(step_size), where=update_mask
                ),
            )
        )
        np.divide(
            curvature,
            np.vecdot(gradient_diff, gradient_diff),
            out=inv_hessian_scale,
            where=update_mask,
        )
        params[accepted] += step[accepted]
        losses[accepted], gradients[accepted] = (
            trial_losses[accepted],
            trial_gradients[accepted],
        )
        step_size = np.where(accepted, 1.0, step_size / 3)
    raise ArithmeticError(
        f"logistic regression did not converge in {MAX_PASSES} passes"
    )


def _newton_direction(
    gradients: np.ndarray, history: Sequence[tuple], inv_hessian_scale: np.ndarray
) -> np.ndarray:
    direction, alphas = gradients.copy(), []
    for step, gradient_diff, rho in reversed(history):
        alphas.append(rho * np.vecdot(step, direction))
        direction -= alphas[-1][..., None] * gradient_diff
    direction *= inv_hessian_scale[..., None]
    for step, gradient_diff, rho in history:
        direction += (alphas.pop() - rho * np.vecdot(gradient_diff, direction))[
            ..., None
        ] * step
    return direction
