"""Next-day maximum temperature forecasts: the end-to-end study, per-station models and streaming inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, date_add, expr, when

from statloom.functions.numeric import all_finite
from statloom.functions.randomness import DEFAULT_SEED
from statloom.functions.text import parse_date
from statloom.operators.association import target_trends
from statloom.operators.components import (
    ComponentSearch,
    fit_grouped_component_regression,
    grouped_prediction,
    search_components,
)
from statloom.operators.describe import numeric_summary
from statloom.operators.linear import LinearModel
from statloom.operators.metrics import errors_by_ntile, regression_metrics
from statloom.operators.resampling import REPLICATES
from statloom.operators.splits import held_out_rows, training_rows
from statloom.operators.stability import (
    first_component_share_interval,
    permutation_test,
)
from statloom.plans.frames import run_concurrently, create_small_df
from statloom.plans.joins import lookup_join
from statloom.plans.ordering import with_group_position
from statloom.sources.output import OutputWriter
from statloom.streaming.sinks import append_stream, upsert_stream
from statloom.studies.weather.data import (
    BLOCK_DAYS,
    DATE,
    STATION_DAY_KEY,
    LEADING_COMPONENTS,
    MEASURES,
    REPORTS,
    STATION,
    TARGET,
    TRAIN_SHARE,
    History,
    rows_left_out,
    load_usable_pairs,
)

# Number of components for each model to compare; None means OLS on the raw measures.
MODELS = {"ols": None, "pcr_3": 3, "pcr_4": 4, "pcr_5": 5}
DECILE_MODELS = ("pcr_4", "ols")
MIN_STATION_TRAINING_ROWS = 30


def _search_component_count(history: History) -> ComponentSearch:
    return search_components(history.blocks, TARGET, history.moments.varying(MEASURES))


def _forecast_test_set(history: History, models: dict[str, int | None]) -> DataFrame:
    forecasts = (
        history.forecast(n_components).column().alias(name)
        for name, n_components in models.items()
    )
    return held_out_rows(history.pairs).select(
        *STATION_DAY_KEY, "target_date", TARGET, *forecasts
    )


def _errors_by_decile(forecasts: DataFrame) -> DataFrame:
    errors = errors_by_ntile(
        forecasts, TARGET, DECILE_MODELS, ["target_date", STATION], 10
    )
    return errors.selectExpr(
        "model",
        "tile AS decile",
        "n_rows AS n_pairs",
        "mean_actual AS mean_temp",
        "rmse",
        "mae",
    )


def weather_forecast_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    replicates: int = REPLICATES,
) -> DataFrame:
    """Compare principal component regressions with OLS on all measures, using a chronological holdout set.

    Returns one row of test metrics per model. 'pcr_cv' uses the number of components selected by
    cross-validation on the training period. Writes the forecasts and PCA results to the output directory.
    """
    writer = OutputWriter(spark, "weather_forecast_study", out_dir)
    history = History.read(spark, data_dir)
    training = training_rows(history.pairs)
    components = history.components
    search = _search_component_count(history)
    models = {
        name: n_components and min(n_components, len(components.names))
        for name, n_components in {**MODELS, "pcr_cv": search.selected}.items()
    }
    forecasts = writer.write("test_forecasts", _forecast_test_set(history, models))

    metrics = regression_metrics(
        forecasts.unpivot(TARGET, list(models), "model", "forecast"),
        TARGET,
        "forecast",
        ["model"],
    )
    model_info = create_small_df(
        spark,
        [(*model, int(history.moments.n)) for model in models.items()],
        "model string, n_components int, n_train bigint",
    )
    metric_exprs = ("coalesce(n_rows, 0) AS n_test", "rmse", "mae", "r2")
    comparison = model_info.join(broadcast(metrics), "model", "left").selectExpr(
        *model_info.columns, *metric_exprs
    )
    writer.write_all(
        parallel_analysis=lambda: permutation_test(
            training, ["row_id"], components, replicates, seed=seed
        ),
        first_share_interval=lambda: first_component_share_interval(
            training, STATION, DATE, components, BLOCK_DAYS, replicates, seed
        ),
        rows_left_out=lambda: rows_left_out(REPORTS.read(spark, data_dir)),
        summary_statistics=lambda: numeric_summary(history.pairs, [*MEASURES, TARGET]),
        target_correlations=lambda: target_trends(history.pairs, MEASURES, TARGET),
        errors_by_decile=lambda: _errors_by_decile(forecasts),
        eigenvalues=components.spectrum(spark),
        loadings=components.loading_table(spark, LEADING_COMPONENTS),
        component_cross_validation=search.table(spark),
    )
    return writer.write("comparison", comparison)


def weather_component_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the forecast error for each number of components, using consecutive time blocks as folds."""
    return _search_component_count(History.read(spark, data_dir)).table(spark)


def weather_error_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test errors by decile of the actual temperature, to check forecast accuracy on extreme days."""
    return _errors_by_decile(
        _forecast_test_set(
            History.read(spark, data_dir),
            {name: MODELS[name] for name in DECILE_MODELS},
        )
    )


def weather_station_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a four-component regression per station and evaluate it on the last 20% of that station's rows."""
    numbered = with_group_position(
        load_usable_pairs(spark, data_dir).select(*STATION_DAY_KEY, *MEASURES, TARGET),
        [DATE],
        [STATION],
    )
    n_train = expr(f"n_rows * {TRAIN_SHARE.numerator} div {TRAIN_SHARE.denominator}")
    pairs = numbered.withColumn("n_train", n_train).where(
        col("n_train") >= MIN_STATION_TRAINING_ROWS
    )
    models = fit_grouped_component_regression(
        pairs.where("position <= n_train"),
        STATION,
        TARGET,
        MEASURES,
        LEADING_COMPONENTS,
    )
    forecasts = lookup_join(
        pairs.where("position > n_train"), models, [STATION]
    ).withColumn("forecast", grouped_prediction(MEASURES))
    metrics = regression_metrics(
        forecasts, TARGET, "forecast", [STATION, "n_train", "n_columns", "first_share"]
    )
    return metrics.selectExpr(
        STATION,
        "n_train",
        "n_rows AS n_test",
        "n_columns AS n_measures",
        "first_share",
        "rmse",
        "mae",
        "r2",
    )


def weather_stream_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Forecast the next day's maximum for each incoming report; a corrected report overwrites the earlier forecast.

    The first run fits and saves the ``model``. Rerun with the same ``out_dir`` to update ``forecasts``
    incrementally. The upsert keeps the highest ``row_id`` per station and day, so the stream is stateless
    and late reports are always accepted. Reports with invalid dates are written to ``quarantine``.
    """
    writer = OutputWriter(spark, "weather_stream_forecast", out_dir)

    def save_model(path: str) -> None:
        History.read(spark, data_dir).forecast(LEADING_COMPONENTS).table(
            spark
        ).write.parquet(path)

    model = LinearModel.from_table(spark.read.parquet(writer.once("model", save_model)))

    reports = REPORTS.read_stream(spark, data_dir, files_per_batch)
    obs_date = parse_date(col(DATE))
    forecasts = reports.where(obs_date.isNotNull()).select(
        STATION,
        obs_date.alias(DATE),
        "row_id",
        date_add(obs_date, 1).alias("forecast_date"),
        when(all_finite(MEASURES), model.column()).alias("forecast"),
    )
    latest_forecasts, _ = run_concurrently(
        spark,
        lambda: upsert_stream(
            forecasts, writer, "forecasts", STATION_DAY_KEY, version="row_id"
        ),
        lambda: append_stream(reports.where(obs_date.isNull()), writer, "quarantine"),
    )
    return latest_forecasts
