"""Local surrogate models: sparse linear fits to a model's output, with rows weighted by similarity to a case."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    expr,
    inline,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from statloom.functions.literals import quote_identifier
from statloom.functions.numeric import to_double_array
from statloom.operators.linear import LinearModel
from statloom.operators.moments import (
    Moments,
    grouped_moments,
    pair_products,
    product_moments,
    table_moments,
)
from statloom.operators.penalized import fit_sparse_lasso
from statloom.plans.frames import collect_bounded, create_small_df, choose_task_count
from statloom.plans.lineage import materialize
from statloom.plans.partials import (
    Partials,
    collect_arrays,
    from_list_array,
    aggregate_partials,
    rows_by_group,
    to_list_array,
)

# A weight or standardised variance below this is rounding error left over from a difference of sums.
NOISE_TOLERANCE = 1e-11
MAX_SINGLE_PASS_CASES = 100
_SUMS_SCHEMA = "feature_no int, value double, sums array<double>"


def fit_matching_surrogate(
    df: DataFrame,
    case: Mapping[str, Any],
    features: Sequence[str],
    target: str,
    most_terms: int = 5,
) -> tuple[float, LinearModel]:
    """Fit a local surrogate for one case with categorical features, and return the lasso penalty and model.

    Each feature is encoded as 1 where a row matches the case. A row's weight is its fraction of matching features.
    """
    match_columns = [
        col(quote_identifier(name)).eqNullSafe(case[name]).cast("double").alias(name)
        for name in features
    ]
    weight = expr(f"({' + '.join(map(quote_identifier, features))}) / {len(features)}")
    names = [*features, target]
    (moments_by_group,) = grouped_moments(
        df.select(*match_columns, target), names, [lit(0)], weight
    )
    return fit_sparse_lasso(
        moments_by_group.get(0, Moments.empty(names)), target, features, most_terms
    )


def fit_gower_surrogates(
    training: DataFrame,
    cases: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    most_terms: int = 5,
) -> DataFrame:
    """Fit a local surrogate for each case with numeric features, using all complete training rows.

    A row's weight is one minus its Gower distance to the case, which is the mean range-normalised
    absolute difference across features. No cross join of cases and rows is needed: the distance is a
    sum over features, and for one feature any sum weighted by |x - c| follows from cumulative sums
    evaluated at c, so a single sort per feature gives every case its exact weighted moments.

    Returns one row per case and feature with ``feature_value``, ``coefficient`` and their product ``effect``,
    plus the surrogate's ``intercept``, ``prediction``, ``lambda`` and weighted ``r2``.
    """
    global_moments = table_moments(training, [*features, target])
    cases = materialize(
        cases.where(lit(global_moments.n > 0)).select(
            key, to_double_array(features).alias("values")
        )
    )
    return _fit_cases(
        _distance_sums(training, cases, key, global_moments),
        key,
        cases.count(),
        global_moments,
        most_terms,
    )


def fit_gower_surrogates_single_pass(
    training: DataFrame,
    cases: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    most_terms: int = 5,
) -> DataFrame:
    """Fit the same models as :func:`fit_gower_surrogates` for a few cases, weighting rows in one pass without a sort."""
    global_moments = table_moments(training, [*features, target])
    case_rows = (
        collect_bounded(
            cases.select(key, to_double_array(features)), "cases", MAX_SINGLE_PASS_CASES
        )
        if global_moments.n
        else []
    )

    def sum_weighted_products(batch: pa.RecordBatch) -> Partials:
        values, products = _products(batch, global_moments)
        for case_index, (_, case) in enumerate(case_rows):
            yield (case_index,), np.abs(values[:, :-1] - case).T @ products

    totals = collect_arrays(
        aggregate_partials(
            training.select(to_double_array(global_moments.names).alias("values")),
            sum_weighted_products,
        )
    )
    rows = [
        (case_key, feature_no, value, totals[case_index,][feature_no])
        for case_index, (case_key, case) in enumerate(case_rows)
        for feature_no, value in enumerate(case)
    ]
    sums_df = create_small_df(
        cases.sparkSession, rows, f"{key} {dict(cases.dtypes)[key]}, {_SUMS_SCHEMA}"
    )
    return _fit_cases(sums_df, key, len(case_rows), global_moments, most_terms)


def _fit_cases(
    sums_df: DataFrame, key: str, n_cases: int, global_moments: Moments, most_terms: int
) -> DataFrame:
    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = pa.RecordBatch.from_pylist(
                [
                    _fit_case(parts.values, global_moments, most_terms)
                    for parts in batch["parts"]
                ]
            )
            yield fits.add_column(0, key, batch[key])

    n_tasks = choose_task_count(
        sums_df.sparkSession, n_cases, least_rows=10, most_rows=10_000
    )
    schema = (
        f"{key} {dict(sums_df.dtypes)[key]}, intercept double, prediction double, lambda double, r2 double,"
        " feature_value array<double>, coefficient array<double>"
    )
    terms = inline(
        arrays_zip(
            lit(list(global_moments.names[:-1])).alias("feature"),
            "feature_value",
            "coefficient",
        )
    )
    return (
        sums_df.repartition(n_tasks, key)
        .groupBy(key)
        .agg(
            sort_array(collect_list(struct("feature_no", "value", "sums"))).alias(
                "parts"
            )
        )
        .mapInArrow(fit_batches, schema)
        .select(key, terms, "intercept", "prediction", "lambda", "r2")
        .withColumn("effect", col("feature_value") * col("coefficient"))
    )


def _fit_case(
    feature_sums: pa.StructArray, global_moments: Moments, most_terms: int
) -> dict[str, Any]:
    *features, target = global_moments.names
    values = feature_sums.field("value").to_numpy()
    distance_sums = np.stack(feature_sums.field("sums").to_numpy(zero_copy_only=False))
    ranges = np.maximum(global_moments.high[:-1], values) - np.minimum(
        global_moments.low[:-1], values
    )
    moments = _similarity_weighted_moments(
        global_moments,
        (distance_sums / np.where(ranges > 0, ranges, np.inf)[:, None]).mean(axis=0),
    )
    penalty, model = fit_sparse_lasso(moments, target, features, most_terms)
    unexplained_fraction = (
        model.residuals(moments, target).squares / moments.scatter[-1, -1]
        if moments.varies[-1]
        else 0.0
    )
    return {
        "intercept": model.intercept,
        "prediction": model.intercept + model.coefficients @ values,
        "lambda": penalty,
        "r2": 1 - unexplained_fraction,
        "feature_value": values,
        "coefficient": model.coefficients,
    }


def _similarity_weighted_moments(
    global_moments: Moments, distance_sums: np.ndarray
) -> Moments:
    """Compute moments weighted by 1 - distance from the distance-weighted sums of pairwise products."""
    scale = _scale_factors(global_moments)
    unweighted_sums = np.pad(global_moments.scatter / np.outer(scale, scale), (1, 0))
    unweighted_sums[0, 0] = global_moments.n
    sums = unweighted_sums[np.triu_indices_from(unweighted_sums)] - distance_sums
    if sums[0] < NOISE_TOLERANCE * global_moments.n:
        return Moments.empty(global_moments.names)
    mean, covariance = product_moments(sums, len(scale))
    masked_scale = scale * (covariance.diagonal() > NOISE_TOLERANCE)
    scatter = sums[0] * covariance * np.outer(masked_scale, masked_scale)
    return replace(
        global_moments,
        n=sums[0],
        mean=global_moments.mean + mean * scale,
        scatter=scatter,
    )


def _scale_factors(global_moments: Moments) -> np.ndarray:
    return np.where(global_moments.varies, global_moments.sd, 1.0)


def _distance_sums(
    training: DataFrame, cases: DataFrame, key: str, global_moments: Moments
) -> DataFrame:
    """Sum the training rows' pairwise products per case and feature, weighted by |row value - case value|."""
    sort_columns = ["feature_no", "value", key]
    case_values_df = cases.select(
        key, posexplode("values").alias("feature_no", "value")
    )
    sorted_df = materialize(
        _products_per_value(training, global_moments)
        .unionByName(case_values_df, allowMissingColumns=True)
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .withColumn("range", spark_partition_id())
    )

    def sum_runs(batch: pa.RecordBatch) -> Partials:
        return (
            (run.piece, run.sums.sum(axis=1, keepdims=True))
            for run in _iter_sorted_runs(batch, global_moments)
        )

    # Collects one total per partition, plus one for each feature that starts within a partition.
    offsets, totals = {}, {}
    for (feature_no, partition_id), sums in sorted(
        collect_arrays(aggregate_partials(sorted_df, sum_runs), copies=1).items()
    ):
        offsets[feature_no, partition_id] = totals.get(feature_no, 0.0)
        totals[feature_no] = offsets[feature_no, partition_id] + sums

    def compute_case_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_totals = dict(offsets)
        for run in (
            run for batch in batches for run in _iter_sorted_runs(batch, global_moments)
        ):
            cumulative_sums = running_totals[run.piece] + run.sums.cumsum(axis=1)
            running_totals[run.piece] = cumulative_sums[:, -1:]
            signed_sums, signed_value_sums = (
                2 * cumulative_sums[:, run.is_case] - totals[run.piece[0]]
            )
            case_rows = run.rows.select([key, "feature_no", "value"]).filter(
                run.is_case
            )
            yield case_rows.append_column(
                "sums",
                to_list_array(
                    run.values[run.is_case] * signed_sums - signed_value_sums
                ),
            )

    return sorted_df.mapInArrow(
        compute_case_sums, f"{key} {dict(cases.dtypes)[key]}, {_SUMS_SCHEMA}"
    )


def _products(
    batch: pa.RecordBatch, global_moments: Moments
) -> tuple[np.ndarray, np.ndarray]:
    """Return the complete rows of a batch and the pairwise products of their standardised values."""
    values = from_list_array(batch["values"], len(global_moments.names))
    values = values[np.isfinite(values).all(axis=1)]
    return values, pair_products(
        (values - global_moments.mean) / _scale_factors(global_moments)
    )


def _products_per_value(training: DataFrame, global_moments: Moments) -> DataFrame:
    """Sum pairwise products per feature and distinct value, pre-aggregating within each batch."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, products = _products(batch, global_moments)
            for feature_no, column in enumerate(values.T[:-1]):
                order = column.argsort()
                distinct_values, starts = np.unique(column[order], return_index=True)
                feature_indices = np.full(len(starts), feature_no, np.int32)
                sums = np.add.reduceat(products[order], starts)
                yield pa.record_batch(
                    {
                        "feature_no": feature_indices,
                        "value": distinct_values,
                        "sums": to_list_array(sums),
                    }
                )

    partial_sums_df = training.select(
        to_double_array(global_moments.names).alias("values")
    ).mapInArrow(aggregate_batches, _SUMS_SCHEMA)
    sum_exprs = ", ".join(
        f"sum(sums[{i}])" for i in range(math.comb(len(global_moments.names) + 2, 2))
    )
    return partial_sums_df.groupBy("feature_no", "value").agg(
        expr(f"array({sum_exprs}) AS sums")
    )


class _SortedRun(NamedTuple):
    """Sorted rows of one feature and range partition, with centred values and both raw and value-weighted sums."""

    piece: tuple[int, int]
    rows: pa.RecordBatch
    is_case: np.ndarray
    values: np.ndarray
    sums: np.ndarray


def _iter_sorted_runs(
    batch: pa.RecordBatch, global_moments: Moments
) -> Iterator[_SortedRun]:
    n_products = math.comb(len(global_moments.names) + 2, 2)
    for feature_no, row_indices in rows_by_group(
        batch["feature_no"].to_numpy()
    ).items():
        rows = batch.slice(row_indices[0], len(row_indices))
        is_case = rows["sums"].is_null().to_numpy(zero_copy_only=False)
        values = rows["value"].to_numpy()[:, None] - global_moments.mean[feature_no]
        sums = np.zeros((len(rows), n_products))
        sums[~is_case] = from_list_array(rows["sums"].drop_null(), n_products)
        yield _SortedRun(
            (feature_no, rows["range"][0].as_py()),
            rows,
            is_case,
            values,
            np.stack([sums, sums * values]),
        )
