"""Next-day maximum temperature forecasting with principal component regression."""

from statloom.studies.weather.exploration import (
    weather_block_resample,
    weather_feature_trends,
    weather_pairs,
    weather_parallel_analysis,
    weather_pca_block_bootstrap,
    weather_pca_loadings,
    weather_pca_scores,
    weather_pca_spectrum,
    weather_summary_report,
)
from statloom.studies.weather.forecast import (
    weather_component_cv,
    weather_error_by_decile,
    weather_forecast_study,
    weather_station_models,
    weather_stream_forecast,
)
from statloom.studies.weather.heat import weather_heat_backtest

__all__ = [
    "weather_block_resample",
    "weather_component_cv",
    "weather_error_by_decile",
    "weather_feature_trends",
    "weather_forecast_study",
    "weather_heat_backtest",
    "weather_pairs",
    "weather_parallel_analysis",
    "weather_pca_block_bootstrap",
    "weather_pca_loadings",
    "weather_pca_scores",
    "weather_pca_spectrum",
    "weather_station_models",
    "weather_stream_forecast",
    "weather_summary_report",
]
