"""Walk-forward backtesting. Each period uses fits from earlier periods only, which avoids look-ahead bias.

A period is an integer that increases with time, such as a month index.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, percentile

from statloom.operators.components import grouped_prediction
from statloom.operators.linear import LinearModel
from statloom.operators.moments import Moments, grouped_moments
from statloom.plans.frames import create_small_df
from statloom.plans.joins import lookup_join


def fit_expanding_window(
    df: DataFrame,
    period_col: str,
    label: str,
    columns: Sequence[str],
    estimators: Mapping[str, Callable[[Moments], LinearModel]],
) -> DataFrame:
    """For every period after the first, fit each named ``model`` on the ``n_fitted`` rows of all earlier periods.

    Per-period moments are computed in a single pass, and their cumulative sums are reused for every refit.
    """
    (period_moments,) = grouped_moments(df, [*columns, label], [col(period_col)])
    rows = []
    for period, cumulative_moments in zip(
        list(period_moments)[1:], accumulate(period_moments.values())
    ):
        fitted = {
            name: fit(cumulative_moments).over(columns)
            for name, fit in estimators.items()
        }
        rows += [
            (
                period,
                name,
                int(cumulative_moments.n),
                model.intercept,
                model.coefficients,
            )
            for name, model in fitted.items()
        ]
    schema = f"{period_col} bigint, model string, n_fitted bigint, intercept double, coefficients array<double>"
    return create_small_df(df.sparkSession, rows, schema)


def with_forecasts(
    df: DataFrame, fits: DataFrame, period_col: str, columns: Sequence[str]
) -> DataFrame:
    """Join each row to every ``model`` that :func:`fit_expanding_window` fitted for its period and add ``forecast``."""
    return lookup_join(df, fits, [period_col]).select(
        "model", *df.columns, grouped_prediction(columns).alias("forecast")
    )


def with_expanding_quantile(
    df: DataFrame, series_col: str, period_col: str, value_col: str, quantile: float
) -> DataFrame:
    """Add the count (``n_history``) and exact quantile (``past_quantile``) of each series' values in earlier periods.

    Each series must fit in a single task, as a daily series does. The number of series is unlimited.
    """
    history_window = (
        Window.partitionBy(series_col)
        .orderBy(period_col)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    aggregates = {
        "n_history": count(value_col),
        "past_quantile": percentile(value_col, quantile),
    }
    return df.withColumns(
        {name: agg.over(history_window) for name, agg in aggregates.items()}
    )
