"""Exploratory analysis of the economic indicators and train/test sampling of countries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from statloom.operators.association import correlations, target_trends
from statloom.operators.describe import (
    boxplot_outliers,
    boxplot_statistics,
    normal_qq,
    shape_summary,
)
from statloom.plans.lineage import materialize
from statloom.studies.growth.data import (
    ECONOMIES,
    KEY,
    NUMERIC_COLUMNS,
    SEED,
    TARGET,
    TRAIN_SHARES,
    sample_split,
)
from statloom.studies.growth.regression import MODELS


def growth_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including skewness and kurtosis, for growth and each indicator."""
    return shape_summary(ECONOMIES.read(spark, data_dir), NUMERIC_COLUMNS)


def growth_normal_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points for the growth rate."""
    return normal_qq(ECONOMIES.read(spark, data_dir), TARGET, [KEY])


def growth_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among growth and all indicators using pairwise complete rows."""
    return correlations(ECONOMIES.read(spark, data_dir), NUMERIC_COLUMNS)


def growth_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find countries that are box plot outliers in growth or a regression term, as they may distort a fit."""
    economies = ECONOMIES.read(spark, data_dir)
    columns = [TARGET, *MODELS["trade"]]
    return boxplot_outliers(
        economies,
        columns,
        [KEY, "country"],
        materialize(boxplot_statistics(economies, columns)),
    )


def growth_feature_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a simple linear regression of growth on each term and rank the terms by correlation."""
    return target_trends(ECONOMIES.read(spark, data_dir), MODELS["trade"], TARGET)


def growth_sample_split(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Create two independent train/test splits with exactly 11/15 and 2/3 of the rows used for training."""
    economies = ECONOMIES.read(spark, data_dir)
    splits = (
        struct(
            lit(split_no).alias("split_no"),
            sample_split(economies, split_no, seed).alias("split"),
        )
        for split_no in TRAIN_SHARES
    )
    return economies.select(KEY, "country", inline(array(*splits))).select(
        "split_no", KEY, "country", "split"
    )
