"""Exact ROC and precision-recall curves and their areas, without binning the scores.

All of them build on :func:`score_counts`, so tied scores are aggregated before sorting.
A higher score always means the positive class is more likely; the direction is never flipped.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, lit, log1p, when

from statloom.plans.joins import lookup_join
from statloom.plans.ordering import with_running_sums

# For each negative, count the positives with a higher score plus half of those with the same score.
_ROC_AUC_SQL = "try_divide(sum(negatives * (tp - positives / 2) + {}), double(sum(positives)) * sum(negatives)) AS auc"


def score_counts(
    df: DataFrame, actual: Column, score_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct score, returning the score as ``threshold``."""
    valid_df = df.where(actual.isNotNull() & col(score_col).isNotNull())
    return valid_df.groupBy(*group_cols, col(score_col).alias("threshold")).agg(
        count_if(actual).alias("positives"), count_if(~actual).alias("negatives")
    )


def class_sums() -> list[Column]:
    """Return aggregate expressions that sum ``positives`` and ``negatives``."""
    return [
        F.sum(class_col).alias(class_col) for class_col in ("positives", "negatives")
    ]


def operating_points(
    counts: DataFrame, group_cols: Sequence[str] = (), max_group_size: int | None = None
) -> DataFrame:
    """Add ``point_no`` by descending threshold, and the cumulative ``tp`` and ``fp`` at or above each threshold."""
    cumulative_df = with_running_sums(
        counts.withColumn("points", lit(1)),
        [desc("threshold")],
        [
            "positives",
            "negatives",
            "points",
        ],
        group_cols,
        max_group_size,
    )
    return cumulative_df.withColumnsRenamed(
        {
            "running_positives": "tp",
            "running_negatives": "fp",
            "running_points": "point_no",
        }
    )


def area_under_roc(
    counts: DataFrame,
    group_cols: Sequence[str] = (),
    max_group_size: int | None = None,
    also: Sequence[Column] = (),
    correction: str = "0",
) -> DataFrame:
    """Compute ``auc``, the probability that a positive scores above a negative, with ties counted as half.

    The result is null if only one class is present. ``also`` lists extra aggregates of the counts to compute in the
    same pass. A row may represent a range of scores if the ``correction`` column holds the within-range correction
    from :func:`range_counts`.
    """
    return (
        operating_points(counts, group_cols, max_group_size)
        .groupBy(*group_cols)
        .agg(expr(_ROC_AUC_SQL.format(correction)), *also)
    )


def local_score_counts(
    scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> np.ndarray:
    """Compute :func:`score_counts` within a task: ascending distinct scores, positive counts and negative counts."""
    distinct_scores, inverse = np.unique(scores, return_inverse=True)
    return np.array(
        [
            distinct_scores,
            np.bincount(inverse, positives),
            np.bincount(inverse, negatives),
        ]
    )


def range_counts(counts: np.ndarray) -> tuple[int, int, float]:
    """Return the positive count, negative count and within-range correction for :func:`local_score_counts` output.

    The correction is the Mann-Whitney U statistic of the positives minus half the number of positive-negative pairs.
    """
    _, positives, negatives = local_score_counts(*counts)
    n_positive = positives.sum()
    n_negative = negatives.sum()
    return (
        int(n_positive),
        int(n_negative),
        positives @ (negatives.cumsum() - negatives / 2) - n_positive * n_negative / 2,
    )


def auc(
    df: DataFrame, actual: Column, score_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`area_under_roc` from scored rows."""
    return area_under_roc(score_counts(df, actual, score_col, group_cols), group_cols)


def roc_curve(
    df: DataFrame, actual: Column, score_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one ROC point per distinct score, with the group's ``auc`` on each row."""
    points = operating_points(
        score_counts(df, actual, score_col, group_cols), group_cols
    )
    return _with_total(points, group_cols, expr(_ROC_AUC_SQL.format(0))).selectExpr(
        *group_cols,
        "threshold",
        "tp",
        "fp",
        "try_divide(tp, total_positives) AS tpr",
        "try_divide(fp, total_negatives) AS fpr",
        "auc",
    )


def precision_recall_curve(
    df: DataFrame, actual: Column, score_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one point per distinct score, with the exact area since the previous point and the total ``area``.

    Between points, false positives grow linearly with true positives, so precision follows a
    hyperbola (Keilwagen, Grosse and Grau 2014). The trapezoidal rule would overstate the area. Groups
    without positives have no curve.
    """
    points = operating_points(
        score_counts(df, actual, score_col, group_cols), group_cols
    ).where("total_positives > 0")
    segment_size = col("positives") + col("negatives")
    prev_count = col("tp") + col("fp") - segment_size
    prev_tp = col("tp") - col("positives")
    segment_precision = col("positives") / segment_size
    log_term = when(
        prev_count > 0,
        (prev_tp - segment_precision * prev_count) * log1p(segment_size / prev_count),
    ).otherwise(0.0)
    segments = points.withColumn(
        "segment_area",
        segment_precision * (col("positives") + log_term) / col("total_positives"),
    )
    return _with_total(
        segments, group_cols, F.sum("segment_area").alias("area")
    ).selectExpr(
        *group_cols,
        "point_no",
        "threshold",
        "tp",
        "fp",
        "tp / (tp + fp) AS precision",
        "tp / total_positives AS recall",
        "segment_area",
        "area",
    )


def _with_total(
    points: DataFrame, group_cols: Sequence[str], agg_expr: Column
) -> DataFrame:
    if group_cols:
        return lookup_join(
            points, points.groupBy(*group_cols).agg(agg_expr), group_cols
        )
    ((name, value),) = points.agg(agg_expr).first().asDict().items()
    return points.withColumn(name, lit(value).cast("double"))
