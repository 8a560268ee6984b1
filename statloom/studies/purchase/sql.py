"""DuckDB reference queries for the session and shop jobs that can be expressed in SQL."""

from collections.abc import Sequence

from statloom.studies.purchase.data import CATEGORIES, LABEL, MEASURES, SESSIONS
from statloom.studies.sql_parts import (
    finite_or_null,
    levels,
    midrank,
    unpivot_numeric,
    rank_auc,
)

_UNPIVOTED_MEASURES = unpivot_numeric(
    "shop_sessions", MEASURES, "session_id", "revenue"
)
_CLASS_COUNTS = """count(*) AS n_sessions, count(revenue) AS n_labelled, count(*) FILTER (revenue) AS n_purchases,
    n_purchases / nullif(n_labelled, 0) AS purchase_rate"""


def _ordered_levels(columns: Sequence[str], condition: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT {index} AS column_no, '{name}' AS name, {name}::VARCHAR AS value, count(*) AS n_rows,
            row_number() OVER (ORDER BY {name} {"DESC" if SESSIONS.columns[name] == "boolean" else ""}) AS place
        FROM shop_sessions WHERE {name} IS NOT NULL AND {condition} GROUP BY {name}"""
        for index, name in enumerate(columns)
    )


SESSION_CATEGORY_LEVELS = f"""
SELECT name AS column_name,
    CASE WHEN name != 'revenue' THEN value WHEN value = 'true' THEN 'Yes' ELSE 'No' END AS level,
    place::INTEGER AS position, n_rows
FROM ({_ordered_levels([*CATEGORIES, LABEL], "true")})
"""

SESSION_DESIGN_MATRIX = f"""
WITH dummies AS (
    SELECT name, value, {len(MEASURES)} + row_number() OVER (ORDER BY column_no, place) AS position
    FROM ({_ordered_levels(CATEGORIES, "revenue IS NOT NULL")}) WHERE column_no = 0 OR place > 1
),
entries AS (
    SELECT session_id, revenue, list_position({list(MEASURES)}, name) AS position, name AS feature, value
    FROM {_UNPIVOTED_MEASURES} WHERE value IS DISTINCT FROM 0
    UNION ALL
    SELECT session_id, revenue, position, name || '=' || value, 1
    FROM {levels("shop_sessions", CATEGORIES, "session_id", "revenue")} JOIN dummies USING (name, value)
)
SELECT session_id, position::INTEGER AS position, feature, value,
    CASE WHEN revenue THEN (SELECT count(*) FILTER (NOT revenue) / count(*) FILTER (revenue) FROM shop_sessions)
        WHEN NOT revenue THEN 1 END AS weight
FROM entries
"""

SESSION_DUPLICATES = f"""
SELECT session_id, min(session_id) OVER alike AS first_session_id, count(*) OVER alike AS group_size,
    row_number() OVER (alike ORDER BY session_id) AS occurrence
FROM shop_sessions
WINDOW alike AS (PARTITION BY {", ".join([*MEASURES, *CATEGORIES, LABEL])})
QUALIFY occurrence > 1
"""

SESSION_ZERO_SHARE = f"""
SELECT name AS measure, segment, count(value) FILTER (member) AS n_values,
    count(*) FILTER (member AND value = 0) AS n_zero, n_zero / nullif(n_values, 0) AS zero_share
FROM (
    SELECT *, unnest(['all', 'purchase', 'no_purchase']) AS segment, unnest([true, revenue, NOT revenue]) AS member
    FROM {_UNPIVOTED_MEASURES}
)
GROUP BY name, segment
"""

SESSION_RESCALED_VALUES = f"""
SELECT session_id, name AS measure, value,
    CASE WHEN value IS NULL THEN NULL WHEN low = high THEN 5.5 ELSE 1 + 9 * (value - low) / (high - low) END AS scaled
FROM {_UNPIVOTED_MEASURES} JOIN (SELECT name, min(value) AS low, max(value) AS high FROM {_UNPIVOTED_MEASURES} GROUP BY name) USING (name)
"""

SESSION_RANK_DECILES = f"""
SELECT *, row_number() OVER (ORDER BY duration DESC NULLS LAST, session_id) AS row_index,
    CASE WHEN duration IS NOT NULL
        THEN ntile(10) OVER (PARTITION BY duration IS NULL ORDER BY duration DESC, session_id) END::INTEGER AS decile
FROM (SELECT session_id, {finite_or_null("product_related_duration")} AS duration FROM shop_sessions)
"""

SESSION_ROC_CURVES = f"""
WITH scored AS (SELECT * FROM {_UNPIVOTED_MEASURES} WHERE revenue IS NOT NULL AND value IS NOT NULL),
areas AS (
    SELECT name, {rank_auc("revenue")} AS auc, count(*) FILTER (revenue) AS n_yes, count(*) FILTER (NOT revenue) AS n_no
    FROM (SELECT *, {midrank("value", "name")} FROM scored) GROUP BY name
),
points AS (
    SELECT DISTINCT name, value,
        count(*) FILTER (revenue) OVER down_to AS tp, count(*) FILTER (NOT revenue) OVER down_to AS fp
    FROM scored WINDOW down_to AS (PARTITION BY name ORDER BY value DESC)
)
SELECT name AS measure, value AS threshold, tp, fp, tp / nullif(n_yes, 0) AS tpr, fp / nullif(n_no, 0) AS fpr, auc
FROM points JOIN areas USING (name)
"""

SESSION_PR_CURVE = """
WITH points AS (
    SELECT DISTINCT page_values AS threshold, dense_rank() OVER down_to AS point_no,
        count(*) FILTER (revenue) OVER down_to AS tp, count(*) FILTER (NOT revenue) OVER down_to AS fp,
        count(*) FILTER (revenue) OVER () AS purchases
    FROM shop_sessions WHERE revenue IS NOT NULL AND isfinite(page_values)
    WINDOW down_to AS (ORDER BY page_values DESC)
),
stretches AS (
    SELECT *, lag(tp, 1, 0) OVER (ORDER BY point_no) AS tp0, lag(fp, 1, 0) OVER (ORDER BY point_no) AS fp0
    FROM points WHERE purchases > 0
),
areas AS (
    SELECT *, (fp - fp0) / nullif(tp - tp0, 0) AS slope,
        CASE WHEN tp = tp0 THEN 0 WHEN point_no = 1 THEN tp / (1 + slope)
            ELSE (tp - tp0) / (1 + slope) - (fp0 - slope * tp0) / (1 + slope) ** 2 * ln((tp + fp) / (tp0 + fp0))
        END / purchases AS segment_area
    FROM stretches
)
SELECT point_no, threshold, tp, fp, tp / (tp + fp) AS "precision", tp / purchases AS recall, segment_area,
    sum(segment_area) OVER () AS area
FROM areas
"""

SESSION_STREAM_PROFILE = f"""
SELECT shop_id, coalesce(started_at, logged_at)::DATE AS day, {_CLASS_COUNTS},
    count(*) FILTER (page_values = 0) / nullif(count({finite_or_null("page_values")}), 0) AS zero_share,
    avg({finite_or_null("exit_rates")}) AS mean_exit_rate
FROM shop_sessions GROUP BY shop_id, day
"""

SHOP_PURCHASE_SUMMARY = f"""
SELECT shop_id, {_CLASS_COUNTS}, (n_labelled - n_purchases) / nullif(n_purchases, 0) AS positive_weight,
    printf('%.1f%%', ((2000 * n_purchases + n_labelled) // nullif(2 * n_labelled, 0)) / 10) AS rate_label,
    avg({finite_or_null("exit_rates")}) AS mean_exit_rate,
    median({finite_or_null("product_related_duration")}) AS median_product_duration
FROM shop_sessions GROUP BY shop_id
"""

SHOP_TRAFFIC_CROSSTAB = """
WITH sessions AS (SELECT * FROM shop_sessions WHERE traffic_type IS NOT NULL),
cells AS (
    SELECT shop_id, total, unnest((SELECT list(DISTINCT traffic_type) FROM sessions)) AS traffic_type
    FROM (SELECT shop_id, count(*) AS total FROM sessions GROUP BY shop_id)
)
SELECT shop_id, traffic_type, count(session_id) AS n_sessions, 100 * count(session_id) / total AS "percent"
FROM cells LEFT JOIN sessions USING (shop_id, traffic_type)
GROUP BY shop_id, traffic_type, total
"""

SHOP_TOP_SESSIONS = """
SELECT session_id, shop_id, product_related,
    rank() OVER (PARTITION BY shop_id ORDER BY product_related DESC)::INTEGER AS place,
    row_number() OVER (PARTITION BY shop_id ORDER BY product_related DESC, session_id) = 1 AS is_best
FROM shop_sessions WHERE product_related IS NOT NULL
QUALIFY place <= 10
"""

SHOP_CONFUSION_METRICS = f"""
SELECT shop_id,
    count(*) FILTER (revenue AND page_values > 0) AS tp, count(*) FILTER (NOT revenue AND page_values > 0) AS fp,
    count(*) FILTER (revenue AND page_values <= 0) AS fn, count(*) FILTER (NOT revenue AND page_values <= 0) AS tn,
    (tp + tn) / count(*) AS accuracy, tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
    tn / nullif(tn + fp, 0) AS specificity, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
    (recall + specificity) / 2 AS balanced_accuracy,
    2 * (tp * tn - fp * fn) / nullif((tp + fp) * (fp + tn) + (tp + fn) * (fn + tn), 0) AS kappa,
    {rank_auc("revenue")} AS auc
FROM (
    SELECT *, {midrank("page_values", "shop_id")}
    FROM shop_sessions WHERE revenue IS NOT NULL AND isfinite(page_values)
)
GROUP BY shop_id
"""
