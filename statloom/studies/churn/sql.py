"""DuckDB queries for the churn results that can be expressed in SQL."""

from statloom.studies.churn.data import BAYES_FEATURES, CATEGORICAL_COLUMNS
from statloom.studies.sql_parts import finite_or_null, levels, midrank, rank_auc

CHURN_FEATURES = f"""
WITH customers AS (SELECT DISTINCT *, {finite_or_null("monthly_charges")} AS price FROM telecom_customers),
ranged AS (SELECT *, min(price) OVER () AS low, (max(price) OVER () - min(price) OVER ()) / 4 AS width FROM customers)
SELECT customer_id, CASE WHEN churn IN ('Yes', 'No') THEN churn END AS churn,
    partner, phone_service, internet_service, contract_type,
    CASE senior_citizen WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' END AS senior,
    CASE WHEN tenure BETWEEN 0 AND 12 THEN 'New' WHEN tenure BETWEEN 13 AND 24 THEN 'Early'
        WHEN tenure BETWEEN 25 AND 48 THEN 'Established' WHEN tenure BETWEEN 49 AND 72 THEN 'Loyal' END AS tenure_bin,
    CASE WHEN price <= low + width + 1e-9 THEN 'Low' WHEN price <= low + 2 * width + 1e-9 THEN 'Mid'
        WHEN price <= low + 3 * width + 1e-9 THEN 'High' WHEN price IS NOT NULL THEN 'Very High' END AS charge_bin,
    CASE payment_method WHEN 'Electronic check' THEN 'E-Check' WHEN 'Mailed check' THEN 'Mailed'
        WHEN 'Bank transfer (automatic)' THEN 'BankAuto' WHEN 'Credit card (automatic)' THEN 'CardAuto' END AS payment,
    CASE streaming_tv = 'Yes' OR streaming_movies = 'Yes' WHEN true THEN 'Yes' WHEN false THEN 'No' END AS streaming,
    CASE online_security = 'Yes' OR online_backup = 'Yes' OR tech_support = 'Yes'
        WHEN true THEN 'Yes' WHEN false THEN 'No' END AS guardrails
FROM ranged
"""

CHURN_LEVEL_FREQUENCIES = f"""
WITH cells AS {levels("(SELECT DISTINCT * FROM telecom_customers)", CATEGORICAL_COLUMNS)},
totals AS (SELECT name, count(value) AS n_filled, count(*) - count(value) AS n_null FROM cells GROUP BY name)
SELECT name AS column_name, value AS level, count(*) AS n_customers, count(*) / n_filled AS share, n_null
FROM cells JOIN totals USING (name)
WHERE value IS NOT NULL
GROUP BY name, value, n_filled, n_null
"""

_MODEL_CTE = f"""
WITH features AS ({CHURN_FEATURES}),
cells AS {levels("features", BAYES_FEATURES, "customer_id", "churn")},
classes AS (SELECT count(*) FILTER (churn = 'Yes') AS all_yes, count(*) FILTER (churn = 'No') AS all_no FROM features),
counts AS (
    SELECT name, value, count(*) FILTER (churn = 'Yes') AS n_yes, count(*) FILTER (churn = 'No') AS n_no
    FROM cells WHERE churn IS NOT NULL AND value IS NOT NULL GROUP BY name, value
),
model AS (
    SELECT *, (n_yes + 1) / sum(n_yes + 1) OVER (PARTITION BY name) AS if_yes,
        (n_no + 1) / sum(n_no + 1) OVER (PARTITION BY name) AS if_no
    FROM counts
),
weights AS (
    SELECT dropped, customer_id, churn,
        (SELECT all_yes FROM classes) * coalesce(product(if_yes ORDER BY name) FILTER (name != dropped), 1) AS for_yes,
        (SELECT all_no FROM classes) * coalesce(product(if_no ORDER BY name) FILTER (name != dropped), 1) AS for_no
    FROM (SELECT *, unnest({["none", *BAYES_FEATURES]}) AS dropped FROM cells LEFT JOIN model USING (name, value))
    GROUP BY dropped, customer_id, churn
),
scores AS (SELECT dropped, customer_id, churn, for_yes / nullif(for_yes + for_no, 0) AS p_yes FROM weights)
"""

CHURN_BAYES_SCORES = f"""{_MODEL_CTE}
SELECT customer_id, churn, p_yes, CASE WHEN p_yes >= 0.5 THEN 'Yes' WHEN p_yes < 0.5 THEN 'No' END AS predicted
FROM scores WHERE dropped = 'none'
"""

CHURN_BAYES_STREAM_UPDATE = f"""{_MODEL_CTE}
SELECT name AS feature, value AS level, 'Yes' AS churn, n_yes AS n_customers,
    (SELECT all_yes FROM classes) AS n_class, if_yes AS probability
FROM model
UNION ALL
SELECT name, value, 'No', n_no, (SELECT all_no FROM classes), if_no FROM model
"""

CHURN_THRESHOLD_SWEEP = f"""{_MODEL_CTE},
judged AS (SELECT churn, p_yes + 1e-12 AS p, unnest(range(10, 91)) AS cut FROM scores WHERE dropped = 'none'),
confusion AS (
    SELECT cut::INTEGER AS cut_percent,
        count(*) FILTER (churn = 'Yes' AND p >= cut / 100) AS tp,
        count(*) FILTER (churn = 'No' AND p >= cut / 100) AS fp,
        count(*) FILTER (churn = 'Yes' AND p < cut / 100) AS fn,
        count(*) FILTER (churn = 'No' AND p < cut / 100) AS tn
    FROM range(10, 91) AS cuts(cut) LEFT JOIN judged USING (cut) GROUP BY cut
)
SELECT *, tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity,
    tp / nullif(tp + fp, 0) AS "precision", 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
    (sensitivity + specificity) / 2 AS balanced_accuracy
FROM confusion
"""

CHURN_FEATURE_ABLATION = f"""{_MODEL_CTE}
SELECT dropped, count(*) AS n_customers, {rank_auc("churn = 'Yes'")} AS auc,
    avg(-ln(CASE churn WHEN 'Yes' THEN p_yes ELSE 1 - p_yes END)) AS log_loss
FROM (SELECT *, {midrank("p_yes", "dropped")} FROM scores WHERE churn IS NOT NULL)
GROUP BY dropped HAVING count(DISTINCT churn) = 2
"""
