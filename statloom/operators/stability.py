"""Permutation tests and bootstrap intervals on eigenvalues, for choosing how many principal components to retain.

Every function expects the same rows, with no missing values, on which ``components`` were fitted.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from statloom.functions.randomness import DEFAULT_SEED
from statloom.operators.components import Components
from statloom.operators.moments import pair_products, product_moments
from statloom.operators.resampling import (
    INTERVAL,
    REPLICATES,
    WeightedSums,
    block_bootstrap_sums,
    bootstrap_sums,
)
from statloom.operators.shuffling import permuted_products
from statloom.plans.frames import create_small_df

# A column is treated as constant in a resample if its variance is below this fraction of its mean square.
CONSTANT_VARIANCE = 1e-13


def permutation_test(
    df: DataFrame,
    key: Sequence[str],
    components: Components,
    replicates: int = REPLICATES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare each eigenvalue with its null distribution, obtained by permuting the columns independently.

    This is parallel analysis with a permutation null (Buja and Eyuboglu 1992). Every replicate uses an
    independent permutation over all rows.
    """
    schema = (
        "component int, observed double, null_mean double, null_lower double, null_upper double,"
        " adjusted double, significant boolean"
    )
    if not components.names:
        return create_small_df(df.sparkSession, [], schema)
    covariances = permuted_products(
        df, key, components.names, components.mean, replicates, seed
    )
    null_eigenvalues = _descending_eigenvalues(
        covariances / np.outer(components.sd, components.sd)
    )
    observed, null_mean, (lower, upper) = (
        components.eigenvalues,
        null_eigenvalues.mean(axis=0),
        np.quantile(null_eigenvalues, INTERVAL, axis=0),
    )
    rows = zip(
        range(1, len(observed) + 1),
        observed,
        null_mean,
        lower,
        upper,
        observed - null_mean + 1,
        observed > upper,
    )
    return create_small_df(df.sparkSession, rows, schema)


def bootstrap_intervals(
    df: DataFrame,
    key: Sequence[str],
    components: Components,
    replicates: int = REPLICATES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute 95% bootstrap intervals for each eigenvalue and cumulative explained variance ratio.

    A component is ``retained`` if the lower bound of its eigenvalue is above 1.
    """
    schema = (
        "component int, observed double, observed_share double, eigen_lower double, eigen_upper double,"
        " share_lower double, share_upper double, retained boolean"
    )
    p = len(components.names)
    if not p:
        return create_small_df(df.sparkSession, [], schema)
    sums = bootstrap_sums(
        df, key, components.names, _product_sums(components), replicates, seed
    )
    eigenvalues = _resampled_eigenvalues(sums, p)
    eigen_bounds = _percentile_bounds(eigenvalues)
    ratio_bounds = _percentile_bounds(eigenvalues.cumsum(axis=1) / p)
    observed = components.eigenvalues
    rows = zip(
        range(1, p + 1),
        observed,
        observed.cumsum() / p,
        *eigen_bounds,
        *ratio_bounds,
        eigen_bounds[0] > 1,
    )
    return create_small_df(df.sparkSession, rows, schema)


def first_component_share_interval(
    df: DataFrame,
    series_col: str,
    time_col: str,
    components: Components,
    block_length: int,
    replicates: int = REPLICATES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute a 95% interval for the first component's explained variance ratio.

    Uses a block bootstrap to account for serial dependence.
    """
    schema = "n_rows bigint, observed_share double, n_replicates int, share_lower double, share_upper double"
    p = len(components.names)
    if not p:
        return create_small_df(
            df.sparkSession, [(df.count(), None, 0, None, None)], schema
        )
    sums = block_bootstrap_sums(
        df,
        series_col,
        time_col,
        components.names,
        _product_sums(components),
        block_length,
        replicates,
        seed,
    )
    variance_ratios = _resampled_eigenvalues(sums, p)[:, 0] / p
    row = (
        int(sums[0, 0]),
        components.eigenvalues[0] / p,
        len(variance_ratios),
        *_percentile_bounds(variance_ratios),
    )
    return create_small_df(df.sparkSession, [row], schema)


def _product_sums(components: Components) -> WeightedSums:
    return lambda values, counts: counts @ pair_products(
        (values - components.mean) / components.sd
    )


def _resampled_eigenvalues(sums: np.ndarray, n_columns: int) -> np.ndarray:
    """Return each replicate's correlation matrix eigenvalues, skipping replicates with a constant column."""
    means, covariances = product_moments(sums, n_columns)
    variances = np.diagonal(covariances, axis1=1, axis2=2)
    is_valid = (variances > CONSTANT_VARIANCE * (variances + means**2)).all(axis=1)
    sd = np.sqrt(variances[is_valid])
    return _descending_eigenvalues(
        covariances[is_valid] / (sd[:, :, None] * sd[:, None, :])
    )


def _descending_eigenvalues(correlations: np.ndarray) -> np.ndarray:
    return np.maximum(np.linalg.eigvalsh(correlations)[:, ::-1], 0)


def _percentile_bounds(replicates: np.ndarray) -> np.ndarray:
    return (
        np.quantile(replicates, INTERVAL, axis=0)
        if len(replicates)
        else np.full((2, *replicates.shape[1:]), np.nan)
    )
