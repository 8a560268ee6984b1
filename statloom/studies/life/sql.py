"""DuckDB reference queries for the health and life-expectancy results that can be expressed in SQL."""

from statloom.studies.life.data import INDICATORS, SKEWED_INDICATORS, TARGET
from statloom.studies.sql_parts import (
    parse_decimal,
    finite_or_null,
    unpivot_numeric,
    pairwise_correlations,
)

_PAIRS = f"""(
    SELECT health.*, labels.row_id AS label_row_id, {finite_or_null("life_exp")} AS life_exp
    FROM health_indicators AS health JOIN life_expectancy AS labels USING (country)
)"""
_INDICATOR_VALUES = f"(SELECT * FROM {unpivot_numeric('health_indicators', INDICATORS, 'row_id', 'country')} WHERE value IS NOT NULL)"


def _pivot_indicators(value_expr: str) -> str:
    return ", ".join(
        f"max({value_expr}) FILTER (name = '{name}') AS {name}" for name in INDICATORS
    )


HEALTH_CSV_INGEST = f"""
WITH lines AS (
    SELECT DISTINCT file_id, line_no, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields
    FROM health_csv_lines
    WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*')
),
cells AS (
    SELECT file_id, line_no, width, place,
        CASE WHEN field LIKE '"%' THEN replace(substr(field, 2, length(field) - 2), '""', '"') ELSE field END AS text
    FROM (SELECT *, len(fields) AS width, unnest(fields) AS field, generate_subscripts(fields, 1) AS place FROM lines)
),
layouts AS (
    SELECT file_id, width, place, name
    FROM cells JOIN (
        SELECT header_text AS text, indicator_name AS name FROM indicator_headers UNION ALL SELECT 'Country', 'country'
    ) USING (text)
    WHERE line_no = 1
    QUALIFY count(*) OVER (PARTITION BY file_id) = 30 AND count(DISTINCT name) OVER (PARTITION BY file_id) = 30
)
SELECT file_id, line_no, nullif(max(text) FILTER (name = 'country'), '') AS country, {_pivot_indicators("value")}
FROM (SELECT *, {parse_decimal("text")} AS value FROM cells JOIN layouts USING (file_id, width, place))
WHERE line_no != 1
GROUP BY file_id, line_no
"""

HEALTH_HISTOGRAMS = f"""
WITH ranges AS (SELECT name, min(value) AS low, (max(value) - min(value)) / 25 AS width FROM {_INDICATOR_VALUES} GROUP BY name),
binned AS (
    SELECT name, value, CASE WHEN width = 0 THEN 1 ELSE least(25, 1 + floor((value - low) / width + 1e-9)) END AS bin
    FROM {_INDICATOR_VALUES} JOIN ranges USING (name)
),
bins AS (SELECT *, unnest(range(1, CASE WHEN width = 0 THEN 2 ELSE 26 END)) AS bin FROM ranges)
SELECT name AS indicator_name, bin::INTEGER AS bin, low + (bin - 1) * width AS lower_edge,
    low + bin * width AS upper_edge, count(value) AS n_values
FROM bins LEFT JOIN binned USING (name, bin)
GROUP BY name, bin, low, width
"""

HEALTH_OUTLIERS = f"""
WITH quartiles AS (
    SELECT name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM {_INDICATOR_VALUES} GROUP BY name
),
judged AS (
    SELECT *, CASE WHEN q1 - 1.5 * (q3 - q1) - value > 1e-9 * (q3 - q1) THEN 'low'
        WHEN value - (q3 + 1.5 * (q3 - q1)) > 1e-9 * (q3 - q1) THEN 'high' END AS side
    FROM {_INDICATOR_VALUES} JOIN quartiles USING (name)
),
whiskers AS (SELECT name, min(value) AS lowest, max(value) AS highest FROM judged WHERE side IS NULL GROUP BY name)
SELECT name AS indicator_name, row_id, country, value, side, q1, q3,
    CASE side WHEN 'low' THEN lowest ELSE highest END AS whisker
FROM judged JOIN whiskers USING (name)
WHERE side IS NOT NULL
"""

LIFE_LABEL_JOIN = f"""
SELECT row_id, label_row_id, country, life_exp,
    ({len(INDICATORS)} - list_count([{", ".join(map(finite_or_null, INDICATORS))}]))::INTEGER AS n_missing,
    count(*) OVER (PARTITION BY country) AS n_pairs
FROM {_PAIRS}
"""

LIFE_COLLINEAR_FEATURES = f"""
WITH marked AS (
    SELECT *, coalesce(a != b AND abs(correlation) > 0.7 AND abs(correlation) < 1 - 1e-9, false) AS is_strong
    FROM {pairwise_correlations(_PAIRS, [*INDICATORS, TARGET])}
)
SELECT a AS variable_a, b AS variable_b, n_rows, correlation, is_strong
FROM marked
WHERE a IN (SELECT a FROM marked WHERE is_strong) AND b IN (SELECT a FROM marked WHERE is_strong)
"""

LIFE_PREPROCESS = f"""
WITH countries AS (
    SELECT 'train' AS source, * FROM {_PAIRS} WHERE life_exp IS NOT NULL
    UNION ALL BY NAME
    SELECT 'unseen' AS source, -1 AS label_row_id, * FROM health_unseen
),
cells AS {unpivot_numeric("countries", INDICATORS, "source", "row_id", "label_row_id", "life_exp")},
fills AS (SELECT name, median(value) AS middle, min(value) AS low FROM cells WHERE source = 'train' GROUP BY name),
shaped AS (
    SELECT *, CASE WHEN name IN {SKEWED_INDICATORS} THEN ln(nullif(greatest(coalesce(value, middle) - low + 2, 0), 0))
        ELSE coalesce(value, middle) END AS x
    FROM cells LEFT JOIN fills USING (name)
),
scales AS (
    SELECT name, avg(x) AS mean, CASE WHEN min(x) < max(x) THEN stddev_samp(x) END AS sd
    FROM shaped WHERE source = 'train' GROUP BY name
)
SELECT source, row_id, label_row_id, life_exp, {_pivot_indicators("(x - mean) / sd")}
FROM shaped LEFT JOIN scales USING (name)
GROUP BY source, row_id, label_row_id, life_exp
"""
