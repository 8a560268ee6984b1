"""Helpers for collecting and creating small DataFrames, and for controlling parallelism."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_COLLECT_ROWS = 100_000
MAX_CONCURRENT_JOBS = 6
ROWS_PER_SPLIT = 1_000_000


class TooLargeError(ValueError):
    """Raised when a table that must be small, such as a list of classes, exceeds its size limit."""


def collect_if_small(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect ``df``, or return None if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_COLLECT_ROWS
) -> list[Row]:
    """Collect ``df``, raising :class:`TooLargeError` instead of truncating if it has more than ``limit`` rows."""
    rows = collect_if_small(df, limit)
    if rows is None:
        raise TooLargeError(f"more than {limit:,} {description}")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a single-partition DataFrame of fitted values or settings, converting NaN to null."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)
    columns = list(zip(*rows)) or [()] * len(arrow_schema)
    arrays = [
        pa.array(values, field.type, from_pandas=True)
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return spark.createDataFrame(pa.table(arrays, names=arrow_schema.names)).coalesce(1)


def union_tagged(dfs: Mapping[Any, DataFrame], tag_column: str) -> DataFrame:
    """Union ``dfs`` by column name, recording each DataFrame's key in ``tag_column``."""
    tagged_dfs = (df.select(lit(key).alias(tag_column), "*") for key, df in dfs.items())
    return reduce(DataFrame.unionByName, tagged_dfs)


def choose_task_count(
    spark: SparkSession, n_rows: int, least_rows: int, most_rows: int
) -> int:
    """Choose a task count that uses all cores if possible, with ``least_rows`` to ``most_rows`` rows per task."""
    parallelism = min(spark.sparkContext.defaultParallelism, n_rows // least_rows)
    return max(1, parallelism, math.ceil(n_rows / most_rows))


def repartition_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition a small DataFrame across cores before expensive per-row work. Large ones have enough partitions."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if n_rows > n_cores * ROWS_PER_SPLIT:
        return df
    return df.repartition(
        choose_task_count(
            df.sparkSession, n_rows, least_rows=500, most_rows=ROWS_PER_SPLIT
        )
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps as concurrent Spark jobs and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
