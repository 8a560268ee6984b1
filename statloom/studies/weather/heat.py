"""Backtesting of day-ahead extreme heat warnings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from statloom.operators.backtesting import (
    fit_expanding_window,
    with_forecasts,
    with_expanding_quantile,
)
from statloom.operators.components import fit_component_regression
from statloom.operators.metrics import confusion_metrics
from statloom.plans.lineage import materialize
from statloom.sources.output import OutputWriter
from statloom.studies.weather.data import (
    LEADING_COMPONENTS,
    MEASURES,
    STATION,
    TARGET,
    load_usable_pairs,
)

WARNING_MODELS = {"pcr_4": LEADING_COMPONENTS, "ols": None}
HEAT_SHARE, LEAST_HISTORY = 0.9, 30
# Floating-point tolerance: a temperature must exceed the heat threshold by more than this.
HEAT_MARGIN = 1e-9


def weather_heat_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    share: float = HEAT_SHARE,
    least_history: int = LEAST_HISTORY,
) -> DataFrame:
    """Backtest day-ahead warnings for maximum temperatures above a station's ``share`` quantile (90% by default).

    Models and thresholds are refitted monthly on an expanding window, and the models pool all stations. A station
    is evaluated once it has at least ``least_history`` days in earlier months. Returns each ``forecast`` with its
    ``hot`` (actual) and ``warned`` (predicted) flags. Writes ``forecasts``, ``monthly_models`` and ``warnings``,
    plus the hits, misses and false alarms as ``station_skill`` and ``skill``.
    """
    writer = OutputWriter(spark, "weather_heat_backtest", out_dir)
    month_expr = "12L * year(target_date) + month(target_date) - 1"
    pairs = load_usable_pairs(spark, data_dir).selectExpr(
        STATION, "target_date", TARGET, *MEASURES, f"{month_expr} AS month"
    )
    pairs = materialize(with_expanding_quantile(pairs, STATION, "month", TARGET, share))
    fit = partial(fit_component_regression, label=TARGET, columns=MEASURES)
    models = {
        name: partial(fit, leading=n_components)
        for name, n_components in WARNING_MODELS.items()
    }
    monthly_models = fit_expanding_window(pairs, "month", TARGET, MEASURES, models)

    scored = with_forecasts(
        pairs.where(col("n_history") >= least_history),
        monthly_models,
        "month",
        MEASURES,
    )
    threshold = col("past_quantile").alias("heat_limit")
    scored = scored.select(
        "model", STATION, "target_date", TARGET, "n_history", "forecast", threshold
    )
    is_hot, has_warning = (
        col(name) - col("heat_limit") > HEAT_MARGIN for name in (TARGET, "forecast")
    )
    forecasts = writer.write(
        "forecasts", scored.withColumns({"hot": is_hot, "warned": has_warning})
    )
    writer.write_all(
        monthly_models=monthly_models.withColumn(
            "month", expr("make_date(int(month div 12), int(month % 12) + 1, 1)")
        ),
        warnings=forecasts.where("warned").drop("warned"),
        station_skill=_compute_warning_metrics(forecasts, ["model", STATION]),
        skill=_compute_warning_metrics(forecasts, ["model"]),
    )
    return forecasts


def _compute_warning_metrics(
    forecasts: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    outcomes = ("tp AS hits", "fn AS misses", "fp AS false_alarms", "tn AS quiet_days")
    rates = ("recall AS hit_rate", "1 - precision AS false_alarm_ratio")
    return confusion_metrics(forecasts, col("hot"), col("warned"), group_by).selectExpr(
        *group_by, *outcomes, *rates
    )
