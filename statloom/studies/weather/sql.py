"""DuckDB reference queries for the weather jobs that can be expressed in SQL."""

from statloom.studies.sql_parts import unpivot_numeric
from statloom.studies.weather.data import MEASURES

_PAIRS = f"""
WITH days AS (
    SELECT * REPLACE (TRY_CAST(obs_date AS DATE) AS obs_date)
    FROM weather_days
    WHERE length(obs_date) = 10 AND TRY_CAST(obs_date AS DATE)::VARCHAR = obs_date
    QUALIFY row_id = max(row_id) OVER (PARTITION BY station_id, obs_date)
),
following_days AS (
    SELECT *, lead(obs_date) OVER station AS target_date, lead(tmax) OVER station AS next_tmax
    FROM days WINDOW station AS (PARTITION BY station_id ORDER BY obs_date)
),
pairs AS (
    SELECT *, row_number() OVER (ORDER BY target_date, station_id) <= 4 * count(*) OVER () // 5 AS trains
    FROM following_days
    WHERE isfinite(next_tmax) AND {" AND ".join(f"isfinite({name})" for name in MEASURES)}
)
"""

WEATHER_PAIRS = f"""{_PAIRS}
SELECT station_id, obs_date, row_id, tmax, target_date, next_tmax,
    CASE WHEN trains THEN 'train' ELSE 'test' END AS split,
    CASE WHEN trains THEN ntile(10) OVER (PARTITION BY trains ORDER BY target_date, station_id) END::INTEGER AS block
FROM pairs
"""

WEATHER_FEATURE_TRENDS = f"""{_PAIRS},
trends AS (
    SELECT name AS measure, count(*) AS n_pairs,
        CASE WHEN min(value) < max(value) AND min(next_tmax) < max(next_tmax)
            THEN corr(next_tmax, value) END AS correlation,
        CASE WHEN min(value) < max(value) THEN regr_slope(next_tmax, value) END AS slope,
        CASE WHEN min(value) < max(value) THEN regr_intercept(next_tmax, value) END AS intercept
    FROM {unpivot_numeric("pairs", MEASURES, "next_tmax")} GROUP BY name
)
SELECT *, row_number() OVER (ORDER BY correlation DESC NULLS LAST, measure)::INTEGER AS position FROM trends
"""

WEATHER_SUMMARY_REPORT = f"""
SELECT name AS measure, count(value) AS n_values, min(value) AS minimum, quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS median, avg(value) AS mean, quantile_cont(value, 0.75) AS p75, max(value) AS maximum,
    stddev_samp(value) AS sd
FROM {unpivot_numeric("weather_days", MEASURES)}
GROUP BY name
"""

# The model-independent part of the heat backtest.
WEATHER_HEAT_LIMITS = f"""{_PAIRS}
SELECT station_id, target_date, next_tmax, count(*) OVER earlier AS n_history,
    quantile_cont(next_tmax, 0.9) OVER earlier AS heat_limit, next_tmax - heat_limit > 1e-9 AS hot
FROM pairs
WINDOW earlier AS (
    PARTITION BY station_id ORDER BY 12 * year(target_date) + month(target_date)
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY n_history >= 30
"""
