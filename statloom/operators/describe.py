"""Descriptive statistics for numeric columns: summaries and data for histograms, box plots and Q-Q plots.

Numeric operators use only the finite values of a column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, when
from pyspark.sql.types import BooleanType, StringType

from statloom.functions.distributions import normal_quantile
from statloom.functions.numeric import all_finite, equal_width_bin, rescale
from statloom.operators.quantiles import column_quantiles
from statloom.operators.reshape import (
    columns_of_kind,
    unpivot_categorical,
    unpivot_numeric,
)
from statloom.plans.frames import create_small_df
from statloom.plans.lineage import materialize
from statloom.plans.ordering import number_rows, with_group_position

QUARTILES = (0.25, 0.5, 0.75)
IQR_MULTIPLIER = 1.5
BIN_EDGE_TOLERANCE = 1e-9
_TYPED_SUMMARY_SCHEMA = (
    "column_name string, kind string, n_values bigint, minimum double, p25 double, median double, mean double,"
    " p75 double, maximum double, top_level string, top_count bigint"
)


def column_statistics(
    df: DataFrame, columns: Sequence[str], *extra_aggs: str
) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min and max, plus ``extra_aggs`` over ``value``."""
    agg_exprs = (
        "count(value) AS n_values",
        "avg(value) AS mean",
        "stddev_samp(value) AS sd",
    )
    agg_exprs += ("min(value) AS minimum", "max(value) AS maximum", *extra_aggs)
    # Add a null placeholder per column so every column gets an output row, even if the input is empty.
    placeholders = create_small_df(
        df.sparkSession,
        [(name, None) for name in columns],
        "column_name string, value double",
    )
    return (
        unpivot_numeric(df, columns)
        .union(placeholders)
        .groupBy("column_name")
        .agg(*map(expr, agg_exprs))
    )


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return :func:`column_statistics` with exact quartiles."""
    summary = column_statistics(df, columns).join(
        broadcast(_quartiles(df, columns)), "column_name", "left"
    )
    return summary.select(
        "column_name",
        "n_values",
        "minimum",
        "p25",
        "median",
        "mean",
        "p75",
        "maximum",
        "sd",
    )


def typed_summary(df: DataFrame) -> DataFrame:
    """Return one summary row per 'numeric' or 'categorical' (string or boolean) column, skipping other types.

    Numeric columns get a :func:`numeric_summary`. Categorical columns get their non-null count, and their mode and
    its frequency as ``top_level`` and ``top_count``. Ties resolve to the first value in code-point order.
    """
    categorical_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType | BooleanType)
    ]
    summary = create_small_df(df.sparkSession, [], _TYPED_SUMMARY_SCHEMA)
    for kind, columns, summarize in (
        ("numeric", columns_of_kind(df, "numeric"), numeric_summary),
        ("categorical", categorical_cols, column_modes),
    ):
        if columns:
            kind_summary = summarize(df, columns).withColumn("kind", lit(kind))
            summary = summary.unionByName(
                kind_summary, allowMissingColumns=True
            ).select(summary.columns)
    return summary


def column_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count (``n_values``) and its mode as a string. Supports any cardinality."""
    placeholders = create_small_df(
        df.sparkSession,
        [(name, None) for name in columns],
        "column_name string, level string",
    )
    counts = (
        unpivot_categorical(df, columns)
        .union(placeholders)
        .groupBy("column_name", "level")
        .agg(count("level").alias("n"))
    )
    agg_exprs = (
        "sum(n) AS n_values",
        "min(struct(-n, level)).level AS top_level",
        "nullif(max(n), 0) AS top_count",
    )
    return counts.groupBy("column_name").agg(*map(expr, agg_exprs))


def shape_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return :func:`column_statistics` with skewness and excess kurtosis, based on the sample standard deviation."""
    summary = column_statistics(
        df, columns, "skewness(value) AS skew", "kurtosis(value) AS kurtosis"
    )
    variance_ratio = when(col("minimum") < col("maximum"), 1 - 1 / col("n_values"))
    return summary.withColumns(
        {
            "skew": col("skew") * variance_ratio**1.5,
            "kurtosis": (col("kurtosis") + 3) * variance_ratio**2 - 3,
        }
    )


def value_ranges(
    long_df: DataFrame, group_col: str, value_col: str = "value"
) -> DataFrame:
    """Return the min (``low``) and max (``high``) per column or model in ``group_col``, with a broadcast hint."""
    ranges = long_df.groupBy(group_col).agg(
        F.min(value_col).alias("low"), F.max(value_col).alias("high")
    )
    return broadcast(materialize(ranges))


def min_max_scale(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str],
    target_range: tuple[float, float],
) -> DataFrame:
    """Unpivot the columns and add ``scaled``, which maps each column's own range onto ``target_range``."""
    long_df = unpivot_numeric(df, columns, id_cols)
    scaled = rescale(col("value"), col("low"), col("high"), target_range)
    joined_df = long_df.join(value_ranges(long_df, "column_name"), "column_name")
    return joined_df.select(*id_cols, "column_name", "value", scaled.alias("scaled"))


def histograms(df: DataFrame, columns: Sequence[str], n_bins: int) -> DataFrame:
    """Count values in equal-width bins over each column's range. A constant column has one bin."""
    long_df = unpivot_numeric(df, columns).where("value IS NOT NULL")
    return bin_counts(
        with_bins(long_df, "column_name", "value", n_bins, BIN_EDGE_TOLERANCE),
        "column_name",
        n_bins,
    )


def sturges_bins(n_values: int) -> int:
    """Return the number of histogram bins given by Sturges' rule (Sturges 1926)."""
    return math.ceil(math.log2(max(n_values, 1)) + 1)


def with_bins(
    long_df: DataFrame,
    group_col: str,
    value_col: str,
    n_bins: int,
    tolerance: float = 0.0,
) -> DataFrame:
    """Add each value's equal-width ``bin`` between the ``low`` and ``high`` of its column or model."""
    joined_df = long_df.join(value_ranges(long_df, group_col, value_col), group_col)
    return joined_df.withColumn(
        "bin",
        equal_width_bin(col(value_col), col("low"), col("high"), n_bins, tolerance),
    )


def bin_counts(binned_df: DataFrame, group_col: str, n_bins: int) -> DataFrame:
    """Aggregate :func:`with_bins` rows into a histogram, including bin edges and empty bins."""
    counts = binned_df.groupBy(group_col, "low", "high", "bin").count()
    count_maps = counts.groupBy(group_col, "low", "high").agg(
        expr("map_from_entries(collect_list((bin, count))) AS tally")
    )
    all_bins = count_maps.selectExpr(
        "*", f"explode(sequence(1, if(low < high, {n_bins}, 1))) AS bin"
    )
    return all_bins.withColumn("width", (col("high") - col("low")) / n_bins).selectExpr(
        group_col,
        "bin",
        "low + (bin - 1) * width AS lower_edge",
        "low + bin * width AS upper_edge",
        "coalesce(tally[bin], 0) AS n_values",
    )


def boxplot_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's quartiles, whiskers (the most extreme values within the IQR fences) and outlier count."""
    joined_df = unpivot_numeric(df, columns).join(
        broadcast(_quartiles(df, columns)), "column_name"
    )
    return (
        joined_df.withColumn("side", _outlier_side())
        .groupBy("column_name", "p25", "median", "p75")
        .agg(
            expr("min(value) FILTER (WHERE side IS NULL) AS lower_whisker"),
            expr("max(value) FILTER (WHERE side IS NULL) AS upper_whisker"),
            expr("count(side) AS n_outliers"),
        )
    )


def boxplot_outliers(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str], box_stats: DataFrame
) -> DataFrame:
    """Return values outside the IQR fences of ``box_stats``, each with its ``side`` and that side's ``whisker``."""
    flagged_df = (
        unpivot_numeric(df, columns, id_cols)
        .join(broadcast(box_stats), "column_name")
        .withColumn("side", _outlier_side())
    )
    whisker = expr("if(side = 'low', lower_whisker, upper_whisker) AS whisker")
    return flagged_df.where("side IS NOT NULL").select(
        "column_name", *id_cols, "value", "side", "p25", "p75", whisker
    )


def normal_qq(df: DataFrame, column: str, key: Sequence[str]) -> DataFrame:
    """Return each value's ``position``, ``normal_quantile`` and point on the Q-Q line through the quartiles."""
    finite_df = df.where(all_finite([column])).select(*key, column)
    ranked_df, n_rows = number_rows(finite_df, [column, *key])
    q1, q3 = column_quantiles(finite_df, [column], (0.25, 0.75)).get(column, (0.0, 0.0))
    slope = (q3 - q1) / (2 * NormalDist().inv_cdf(0.75))
    quantiles_df = _with_normal_quantile(ranked_df, lit(n_rows))
    return quantiles_df.withColumn(
        "line_value", (q1 + q3) / 2 + slope * col("normal_quantile")
    )


def residual_profile(
    predictions: DataFrame, actual: str, key: Sequence[str], n_bins: int
) -> DataFrame:
    """Add the residual and its position, normal quantile and bin to rows of (``model``, ``fitted``)."""
    residuals = predictions.withColumn("residual", col(actual) - col("fitted"))
    ranked_df = with_group_position(
        with_bins(residuals, "model", "residual", n_bins), ["residual", *key], ["model"]
    )
    return _with_normal_quantile(ranked_df, col("n_rows")).drop("n_rows")


def _with_normal_quantile(ranked_df: DataFrame, n_rows: Column) -> DataFrame:
    probabilities = ranked_df.withColumn("_share", (col("position") - 0.5) / n_rows)
    return probabilities.withColumn("normal_quantile", normal_quantile("_share")).drop(
        "_share"
    )


def _quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    rows = [
        (name, *values)
        for name, values in column_quantiles(df, columns, QUARTILES).items()
    ]
    return create_small_df(
        df.sparkSession,
        rows,
        "column_name string, p25 double, median double, p75 double",
    )


def _outlier_side() -> Column:
    fence_offset = (IQR_MULTIPLIER + BIN_EDGE_TOLERANCE) * (col("p75") - col("p25"))
    return when(col("value") < col("p25") - fence_offset, "low").when(
        col("value") > col("p75") + fence_offset, "high"
    )
