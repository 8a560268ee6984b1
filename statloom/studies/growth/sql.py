"""DuckDB queries for the growth results that can be expressed in SQL."""

from statloom.studies.growth.data import NUMERIC_COLUMNS
from statloom.studies.sql_parts import unpivot_numeric, pairwise_correlations

GROWTH_MOMENTS = f"""
SELECT name AS column_name, count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS sd,
    min(value) AS minimum, max(value) AS maximum,
    CASE WHEN minimum < maximum THEN avg(deviation ** 3) / sd ** 3 END AS skew,
    CASE WHEN minimum < maximum THEN avg(deviation ** 4) / sd ** 4 - 3 END AS kurtosis
FROM (SELECT *, value - avg(value) OVER (PARTITION BY name) AS deviation FROM {unpivot_numeric("growth_indicators", NUMERIC_COLUMNS)})
GROUP BY name
"""

GROWTH_CORRELATION_MATRIX = f"""
SELECT a AS column_a, b AS column_b, n_rows, correlation FROM {pairwise_correlations("growth_indicators", NUMERIC_COLUMNS)}
"""
