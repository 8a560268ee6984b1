"""Data profiling for the input tables of all studies."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from statloom.operators.describe import typed_summary
from statloom.operators.profile import column_profile, rank_by_missing
from statloom.plans.frames import run_concurrently, union_tagged
from statloom.sources.tables import Table
from statloom.studies.churn.data import CUSTOMERS
from statloom.studies.commute.data import TRIPS
from statloom.studies.growth.data import ECONOMIES
from statloom.studies.life.data import HEALTH, LABELS
from statloom.studies.purchase.data import SESSIONS
from statloom.studies.sql_parts import levels, unpivot_numeric
from statloom.studies.weather.data import REPORTS

__all__ = ["table_profile", "table_typed_summary"]

PROFILED_TABLES = (SESSIONS, CUSTOMERS, TRIPS, REPORTS, ECONOMIES, HEALTH, LABELS)
KEY_SUFFIX = "_id"


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type category, missing count and distinct count for each column of every raw study table."""
    raw_dfs = run_concurrently(
        spark, *(partial(table.stored, spark, data_dir) for table in PROFILED_TABLES)
    )
    profiles = union_tagged(
        {table.name: column_profile(df) for table, df in zip(PROFILED_TABLES, raw_dfs)},
        "table_name",
    )
    return rank_by_missing(profiles, "table_name")


def table_typed_summary(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] | str = tuple(table.name for table in PROFILED_TABLES),
) -> DataFrame:
    """Compute the quartiles, mean and range of each numeric column, and the mode of each categorical column.

    ``tables`` may name any tables in ``data_dir``. They are read as stored, excluding columns that end in '_id'.
    """

    def summarize(name: str) -> DataFrame:
        raw_df = Table(name, {}).stored(spark, data_dir)
        return typed_summary(
            raw_df.drop(
                *(column for column in raw_df.columns if column.endswith(KEY_SUFFIX))
            )
        )

    table_names = tables.split(",") if isinstance(tables, str) else tables
    summaries = run_concurrently(
        spark, *(partial(summarize, name) for name in table_names)
    )
    return union_tagged(dict(zip(table_names, summaries)), "table_name")


def _counts_sql(table: str, column: str, sql_type: str) -> str:
    kind = {"string": "text", "boolean": "boolean", "timestamp_ntz": "timestamp"}.get(
        sql_type, "numeric"
    )
    value_expr = (
        f"CASE WHEN NOT isnan({column}) THEN {column} END"
        if sql_type == "double"
        else column
    )
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{kind}' AS kind, count(*) AS n_rows,
        count(*) - count({value_expr}) AS n_missing, count(DISTINCT {value_expr}) AS n_distinct FROM {table}"""


# Equivalent DuckDB query, used to validate the Spark result independently.
TABLE_PROFILE_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY n_missing DESC, column_name)::INTEGER AS missing_rank
FROM ({" UNION ALL ".join(_counts_sql(table.name, *column) for table in PROFILED_TABLES for column in table.columns.items())})
"""


def _typed_summary_sql(table: Table) -> str:
    column_types = {
        name: sql_type
        for name, sql_type in table.columns.items()
        if not name.endswith(KEY_SUFFIX)
    }
    numeric_cols = [
        name
        for name, sql_type in column_types.items()
        if sql_type in ("int", "bigint", "double")
    ]
    categorical_cols = [
        name
        for name, sql_type in column_types.items()
        if sql_type in ("string", "boolean")
    ]
    return f"""
    SELECT '{table.name}' AS table_name, name AS column_name, 'numeric' AS kind, count(value) AS n_values,
        min(value) AS minimum, quantile_cont(value, 0.25) AS p25, median(value) AS median, avg(value) AS mean,
        quantile_cont(value, 0.75) AS p75, max(value) AS maximum, NULL AS top_level, NULL AS top_count
    FROM {unpivot_numeric(table.name, numeric_cols)} GROUP BY name
    UNION ALL
    SELECT '{table.name}', name, 'categorical', sum(n)::BIGINT, NULL, NULL, NULL, NULL, NULL, NULL,
        first(value ORDER BY n DESC, value), nullif(max(n), 0)
    FROM (SELECT name, value, count(value) AS n FROM {levels(table.name, categorical_cols)} GROUP BY ALL) GROUP BY name"""


TABLE_TYPED_SUMMARY_SQL = " UNION ALL ".join(map(_typed_summary_sql, PROFILED_TABLES))
