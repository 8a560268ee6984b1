"""Helpers for running jobs on a directory of tables and comparing their results."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

TABLE_NAMES = (
    "shop_sessions",
    "telecom_customers",
    "commute_trips",
    "weather_days",
    "growth_indicators",
    "health_indicators",
    "life_expectancy",
    "health_unseen",
    "health_csv_lines",
    "indicator_headers",
)


class Tables:
    """A directory of study tables in Parquet format, accessible through Spark jobs, DuckDB and pandas."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, Path(folder)

    def run(self, job, **options):
        return to_pandas(job(self.spark, str(self.folder), **options))

    def arrow(self, name):
        return pq.read_table(self.folder / f"{name}.parquet")

    def read(self, name):
        return self.arrow(name).to_pandas()

    def sql(self, query):
        with duckdb.connect() as connection:
            for name in TABLE_NAMES:
                if name in query:
                    connection.execute(
                        f"CREATE VIEW {name} AS SELECT * FROM '{self.folder}/{name}.parquet'"
                    )
            return pa.table(connection.sql(query)).to_pandas()

    def changed(self, folder, **transforms):
        """Copy all tables to ``folder``, applying any Arrow table transforms passed by table name."""
        Path(folder).mkdir(exist_ok=True)
        for name in TABLE_NAMES:
            pq.write_table(
                transforms.get(name, lambda table: table)(self.arrow(name)),
                Path(folder) / f"{name}.parquet",
            )
        return Tables(self.spark, folder)


def replace_column(table, name, values):
    """Return an Arrow table with one column replaced by a list of values or a repeated scalar."""
    values = values if isinstance(values, list) else [values] * len(table)
    return table.set_column(
        table.column_names.index(name), name, pa.array(values, table[name].type)
    )


def to_pandas(df):
    return df.toArrow().to_pandas()


def to_spark(spark, columns, n_partitions=3):
    """Create a repartitioned DataFrame from a dict of columns. NaN is preserved and None becomes null."""
    return spark.createDataFrame(pa.table(columns)).repartition(n_partitions)


def read_output(folder, name):
    return pq.read_table(Path(folder) / name).to_pandas()


def finite_or_nan(df):
    return df.astype(float).replace([np.inf, -np.inf], np.nan)


def assert_same_rows(actual, expected, key, tolerance=1e-9):
    """Assert that rows match by key on the columns of ``expected``, comparing floats within ``tolerance``."""
    key = [key] if isinstance(key, str) else list(key)
    assert len(actual) == len(expected)
    assert not actual.duplicated(key).any()
    actual, expected = (
        df.sort_values(key, ignore_index=True) for df in (actual, expected)
    )
    for name in expected:
        if "f" in (actual[name].dtype.kind, expected[name].dtype.kind):
            left, right = actual[name].astype(float), expected[name].astype(float)
            np.testing.assert_allclose(
                left, right, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            left, right = (
                [None if pd.isna(value) else value for value in df[name]]
                for df in (actual, expected)
            )
            assert left == right, (
                name,
                next(pair for pair in zip(left, right) if pair[0] != pair[1]),
            )


def assert_matches_sql(tables, job, query, key, **options):
    actual = tables.run(job, **options)
    expected = tables.sql(query)
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected, key)
    return actual
