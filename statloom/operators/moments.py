"""Means and cross-products: sufficient statistics for the linear models, computed in a single pass.

Moments of disjoint sets of rows can be merged. Per-fold moments therefore yield every cross-validation
training set, and a model's held-out error can be computed from the held-out fold's moments alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from statloom.functions.numeric import to_double_array
from statloom.plans.partials import (
    Partials,
    collect_arrays,
    from_list_array,
    aggregate_partials,
    rows_by_group,
)


@dataclass(frozen=True)
class Moments:
    """Total weight ``n``, per-column mean, minimum and maximum, and centered cross-products (``scatter``)."""

    names: tuple[str, ...]
    n: float
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, names: Sequence[str]) -> Moments:
        """Return the moments of an empty dataset."""
        p = len(names)
        return cls(
            tuple(names),
            0.0,
            np.zeros(p),
            np.full(p, np.inf),
            np.full(p, -np.inf),
            np.zeros((p, p)),
        )

    @classmethod
    def of(
        cls, names: Sequence[str], values: np.ndarray, weights: np.ndarray | None = None
    ) -> Moments:
        """Compute the moments of a batch of rows, with optional positive weights."""
        low, high = values.min(axis=0), values.max(axis=0)
        mean = np.clip(np.average(values, axis=0, weights=weights), low, high)
        centered = values - mean
        if weights is None:
            return cls(
                tuple(names), float(len(values)), mean, low, high, centered.T @ centered
            )
        return cls(
            tuple(names),
            float(weights.sum()),
            mean,
            low,
            high,
            (centered.T * weights) @ centered,
        )

    @classmethod
    def unpack(cls, names: Sequence[str], packed: np.ndarray) -> Moments:
        """Deserialize an array produced by :meth:`pack`."""
        return cls(
            tuple(names),
            float(packed[0, 0]),
            packed[1],
            packed[2],
            packed[3],
            packed[4:],
        )

    def pack(self) -> np.ndarray:
        """Serialize the moments to a single array for shuffling."""
        return np.vstack(
            [
                np.full(len(self.names), self.n),
                self.mean,
                self.low,
                self.high,
                self.scatter,
            ]
        )

    def __add__(self, other: Moments) -> Moments:
        n = self.n + other.n
        other_fraction = other.n / (n or 1)
        delta = other.mean - self.mean
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n * other_fraction)
        )
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return Moments(
            self.names, n, self.mean + delta * other_fraction, low, high, scatter
        )

    def select(self, names: Sequence[str]) -> Moments:
        """Return the moments of the named columns, in the given order."""
        idx = np.array([self.names.index(name) for name in names], dtype=int)
        return Moments(
            tuple(names),
            self.n,
            self.mean[idx],
            self.low[idx],
            self.high[idx],
            self.scatter[np.ix_(idx, idx)],
        )

    @property
    def varies(self) -> np.ndarray:
        """A boolean mask of the non-constant columns."""
        return (self.low < self.high) & (self.scatter.diagonal() > 0)

    def varying(self, names: Sequence[str]) -> list[str]:
        """Filter ``names`` to the non-constant columns."""
        varies = dict(zip(self.names, self.varies))
        return [name for name in names if varies[name]]

    @property
    def sd(self) -> np.ndarray:
        """Population standard deviations."""
        return np.sqrt(self.scatter.diagonal() / (self.n or 1))

    @property
    def correlation(self) -> np.ndarray:
        """The correlation matrix. No column may be constant."""
        norms = np.sqrt(self.scatter.diagonal())
        return self.scatter / np.outer(norms, norms)


class Fold(NamedTuple):
    """The training and held-out moments for one fold of a cross-validation repeat."""

    repeat: int
    number: int
    training: Moments
    held_out: Moments


def pair_products(standardized: np.ndarray) -> np.ndarray:
    """Return each row's pairwise column products, after prepending a column of ones.

    A weighted sum of the output rows contains the moments under those weights, so a single matrix
    product or cumulative sum gives the moments for many weightings.
    """
    design = np.column_stack([np.ones(len(standardized)), standardized])
    i, j = np.triu_indices(design.shape[1])
    return design[:, i] * design[:, j]


def product_moments(sums: np.ndarray, n_columns: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the means and covariance matrix for each weighted sum of :func:`pair_products`."""
    i, j = np.triu_indices(n_columns + 1)
    raw_moments = np.empty((*sums.shape[:-1], n_columns + 1, n_columns + 1))
    raw_moments[..., i, j] = raw_moments[..., j, i] = sums / sums[..., :1]
    return (
        raw_moments[..., 0, 1:],
        raw_moments[..., 1:, 1:] - raw_moments[..., 1:, :1] * raw_moments[..., :1, 1:],
    )


def merge_packed(names: Sequence[str], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge two packed :class:`Moments`."""
    return (Moments.unpack(names, a) + Moments.unpack(names, b)).pack()


def partial_moments(
    df: DataFrame,
    names: Sequence[str],
    groupings: Sequence[Column],
    weight: Column | None = None,
) -> DataFrame:
    """Compute packed moments per task, keyed by (grouping index, integer group ID).

    A row is included only if all named columns are finite and its weight is positive. It is
    excluded from any grouping in which its group ID is null.
    """
    is_weighted = weight is not None
    n_groupings = len(groupings)

    def summarize_batch(batch: pa.RecordBatch) -> Partials:
        values = from_list_array(batch["values"], len(names))
        weights = batch["weight"].to_numpy(zero_copy_only=False)
        valid_mask = np.isfinite(values).all(axis=1) & (weights > 0)
        for grouping_idx in range(n_groupings):
            group_ids = batch[f"group{grouping_idx}"]
            row_indices = np.flatnonzero(
                valid_mask & group_ids.is_valid().to_numpy(zero_copy_only=False)
            )
            for group_id, members in rows_by_group(
                group_ids.fill_null(0).to_numpy()[row_indices], row_indices
            ).items():
                yield (grouping_idx, group_id), Moments.of(
                    names, values[members], weights[members] if is_weighted else None
                ).pack()

    columns = [
        to_double_array(names).alias("values"),
        (weight if is_weighted else lit(1.0)).cast("double").alias("weight"),
    ]
    columns += [
        grouping.cast("bigint").alias(f"group{grouping_idx}")
        for grouping_idx, grouping in enumerate(groupings)
    ]
    return aggregate_partials(
        df.select(columns), summarize_batch, partial(merge_packed, names)
    )


def grouped_moments(
    df: DataFrame,
    names: Sequence[str],
    groupings: Sequence[Column],
    weight: Column | None = None,
) -> list[dict[int, Moments]]:
    """Collect the moments per group for each low-cardinality integer grouping column."""
    totals = collect_arrays(
        partial_moments(df, names, groupings, weight), partial(merge_packed, names)
    )
    moments_by_grouping: list[dict[int, Moments]] = [{} for _ in groupings]
    for grouping_idx, group_id in sorted(totals):
        moments_by_grouping[grouping_idx][group_id] = Moments.unpack(
            names, totals[grouping_idx, group_id]
        )
    return moments_by_grouping


def table_moments(df: DataFrame, names: Sequence[str]) -> Moments:
    """Compute the moments of the rows in which all named columns are finite."""
    return grouped_moments(df, names, [lit(0)])[0].get(0, Moments.empty(names))


def fold_moments(
    df: DataFrame, names: Sequence[str], fold_cols: Sequence[Column]
) -> tuple[Moments, list[Fold]]:
    """Compute overall and per-fold moments from one fold column per repeat, skipping folds with no training rows."""
    moments_by_repeat = grouped_moments(df, names, fold_cols)
    empty = Moments.empty(names)
    folds = [
        Fold(
            repeat,
            fold_id,
            sum(
                (
                    other
                    for other_id, other in moments_by_fold.items()
                    if other_id != fold_id
                ),
                empty,
            ),
            held_out,
        )
        for repeat, moments_by_fold in enumerate(moments_by_repeat, 1)
        for fold_id, held_out in moments_by_fold.items()
        if len(moments_by_fold) > 1
    ]
    return sum(moments_by_repeat[0].values(), empty), folds
