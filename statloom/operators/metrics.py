"""Regression and classification metrics. Use ``group_cols`` to score all models, folds or shops in one aggregation."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    desc,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from statloom.functions.distributions import (
    binomial_interval,
    binomial_tail,
    chi_square_tail,
)
from statloom.functions.numeric import ntile_bucket
from statloom.operators.curves import auc
from statloom.operators.ranking import top_n_per_group
from statloom.plans.ordering import number_rows

CONFUSION_COUNT_COLUMNS = ("tp", "fp", "fn", "tn")

_RATE_EXPRESSIONS = {
    "accuracy": "try_divide(tp + tn, tp + fp + fn + tn)",
    "precision": "try_divide(tp, tp + fp)",
    "recall": "try_divide(tp, tp + fn)",
    "specificity": "try_divide(tn, tn + fp)",
    "f1": "try_divide(2 * tp, 2 * tp + fp + fn)",
    "balanced_accuracy": "(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2",
    "kappa": (
        "try_divide(2 * (double(tp) * tn - double(fp) * fn), double(tp + fp) * (fp + tn) + double(tp + fn) * (fn + tn))"
    ),
}
_CONFUSION_TEST_COLUMNS = (
    "accuracy_lower",
    "accuracy_upper",
    "no_information_rate",
    "accuracy_p_value",
    "mcnemar_p_value",
)


def regression_metrics(
    df: DataFrame, actual: str, predicted: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute RMSE, MAE, R2 (against the evaluated rows' mean) and squared correlation. Undefined metrics are null."""
    y, fitted = col(actual), col(predicted)
    mse = avg((y - fitted) ** 2)
    variance, fitted_variance = (
        when(F.min(value) < F.max(value), var_pop(value)) for value in (y, fitted)
    )
    return df.groupBy(*group_cols).agg(
        count("*").alias("n_rows"),
        avg(y).alias("mean_actual"),
        sqrt(mse).alias("rmse"),
        avg(F.abs(y - fitted)).alias("mae"),
        (1 - try_divide(mse, variance)).alias("r2"),
        try_divide(covar_pop(y, fitted) ** 2, variance * fitted_variance).alias(
            "squared_correlation"
        ),
    )


def errors_by_ntile(
    df: DataFrame,
    actual: str,
    model_cols: Sequence[str],
    tie_break_cols: Sequence[str],
    n_buckets: int,
) -> DataFrame:
    """Compute :func:`regression_metrics` per ``model`` column and ntile bucket (``tile``) of the actual value."""
    numbered_df, n_rows = number_rows(
        df.select(actual, *tie_break_cols, *model_cols),
        [actual, *tie_break_cols],
        "_position",
    )
    long_df = numbered_df.withColumn(
        "tile", ntile_bucket("_position", n_rows, n_buckets)
    ).unpivot(["tile", actual], list(model_cols), "model", "_predicted")
    return regression_metrics(long_df, actual, "_predicted", ["model", "tile"])


def with_rates(counts_df: DataFrame) -> DataFrame:
    """Add standard classification rates to confusion counts. A rate is null when its denominator is 0."""
    return counts_df.selectExpr(
        "*", *(f"{formula} AS {name}" for name, formula in _RATE_EXPRESSIONS.items())
    )


def confusion_metrics(
    df: DataFrame, actual: Column, predicted: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts and rates from two boolean columns that are true for the positive class."""
    cells = (
        actual & predicted,
        ~actual & predicted,
        actual & ~predicted,
        ~actual & ~predicted,
    )
    return with_rates(
        df.groupBy(*group_cols).agg(
            *(
                count_if(cell).alias(name)
                for name, cell in zip(CONFUSION_COUNT_COLUMNS, cells)
            )
        )
    )


def with_confusion_tests(counts_df: DataFrame) -> DataFrame:
    """Add the negative predictive value and inferential statistics to confusion counts.

    These are an exact 95% confidence interval for accuracy, a one-sided binomial test that accuracy exceeds the
    no-information rate (the majority class proportion), and McNemar's continuity-corrected test that false
    positives and false negatives are equally common.
    """

    @arrow_udf(", ".join(f"{name} double" for name in _CONFUSION_TEST_COLUMNS))
    def compute_tests(*cells: pa.Array) -> pa.Array:
        rows = map(_confusion_tests, *(cell.to_pylist() for cell in cells))
        return pa.array(
            rows, pa.struct(dict.fromkeys(_CONFUSION_TEST_COLUMNS, pa.float64()))
        )

    tests_df = counts_df.withColumn("_tests", compute_tests(*CONFUSION_COUNT_COLUMNS))
    return tests_df.selectExpr(
        "*", "try_divide(tn, tn + fn) AS negative_predictive_value", "_tests.*"
    ).drop("_tests")


def _confusion_tests(tp: int, fp: int, fn: int, tn: int) -> tuple | None:
    n = tp + fp + fn + tn
    if not n:
        return None
    majority_rate = max(tp + fn, fp + tn) / n
    mcnemar_p_value = (
        chi_square_tail(max(abs(fp - fn) - 1, 0) ** 2 / (fp + fn), 1)
        if fp + fn
        else None
    )
    return (
        *binomial_interval(tp + tn, n),
        majority_rate,
        binomial_tail(tp + tn, n, majority_rate),
        mcnemar_p_value,
    )


def confusion_report(
    df: DataFrame, actual: Column, predicted: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return confusion counts, :func:`with_confusion_tests` statistics, both predictive values and prevalence.

    ``prevalence`` is the fraction of rows that are actual positives, ``detection_prevalence`` the fraction that are
    predicted positives, and ``detection_rate`` the fraction that are true positives.
    """
    tests_df = with_confusion_tests(
        confusion_metrics(df, actual, predicted, group_cols)
    )
    return tests_df.withColumn(
        "n_test", expr(" + ".join(CONFUSION_COUNT_COLUMNS))
    ).selectExpr(
        *group_cols,
        "n_test",
        *CONFUSION_COUNT_COLUMNS,
        "accuracy",
        *_CONFUSION_TEST_COLUMNS[:3],
        "accuracy_p_value AS accuracy_p",
        "mcnemar_p_value AS mcnemar_p",
        "precision AS positive_predictive",
        "negative_predictive_value AS negative_predictive",
        "try_divide(tp + fn, n_test) AS prevalence",
        "try_divide(tp, n_test) AS detection_rate",
        "try_divide(tp + fp, n_test) AS detection_prevalence",
    )


def classifier_comparison(
    df: DataFrame,
    actual: Column,
    predicted: Column,
    score_col: str,
    group_cols: Sequence[str],
) -> DataFrame:
    """Return :func:`confusion_metrics` and the ``auc`` of the score, one row per group."""
    return confusion_metrics(df, actual, predicted, group_cols).join(
        auc(df, actual, score_col, group_cols), list(group_cols), "left"
    )


def threshold_sweep(
    df: DataFrame,
    actual: Column,
    score_col: str,
    cut_percents: range,
    group_cols: Sequence[str] = (),
    slack: float = 0.0,
) -> DataFrame:
    """Compute confusion counts and rates at each ``cut_percent``, predicting positive at or above the threshold.

    Probabilities are offset by ``slack``, rounded down to whole-percent buckets and counted once.
    Every threshold is then evaluated from that histogram of at most 101 buckets per group.
    """
    score = col(score_col) + slack
    nearest_percent = least(greatest(F.round(score * 100), lit(0)), lit(100))
    bucket = when(score >= nearest_percent / 100, nearest_percent).otherwise(
        nearest_percent - 1
    )
    grouped = df.where(score.isNotNull()).groupBy(*group_cols, bucket.alias("reached"))
    histogram_df = (
        grouped.agg(
            count_if(actual).alias("positives"), count_if(~actual).alias("negatives")
        )
        .groupBy(*group_cols)
        .agg(collect_list(struct("reached", "positives", "negatives")).alias("tally"))
    )
    cells = (
        (">=", "positives"),
        (">=", "negatives"),
        ("<", "positives"),
        ("<", "negatives"),
    )
    count_exprs = (
        f"aggregate(tally, 0L, (total, t) -> total + if(t.reached {operator} cut_percent, t.{field}, 0)) AS {name}"
        for name, (operator, field) in zip(CONFUSION_COUNT_COLUMNS, cells)
    )
    thresholds_df = histogram_df.selectExpr(
        "*", f"explode(array({', '.join(map(str, cut_percents))})) AS cut_percent"
    )
    return with_rates(
        thresholds_df.selectExpr(*group_cols, "cut_percent", *count_exprs)
    )


def best_cutoff(sweep_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the lowest ``threshold`` that maximizes ``kappa`` per group, treating a null kappa as 0."""
    scored_df = sweep_df.selectExpr(
        *group_cols, "cut_percent / 100 AS threshold", "coalesce(kappa, 0) AS kappa"
    )
    return top_n_per_group(scored_df, group_cols, [desc("kappa"), "threshold"])


def fold_summary(
    per_fold_df: DataFrame, metrics: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the fold count and each metric's mean and sample standard deviation across folds."""
    statistics = (("mean", avg), ("sd", stddev_samp))
    agg_exprs = (
        statistic(metric).alias(f"{metric}_{name}")
        for metric in metrics
        for name, statistic in statistics
    )
    return per_fold_df.groupBy(*group_cols).agg(
        count("*").cast("int").alias("n_folds"), *agg_exprs
    )
