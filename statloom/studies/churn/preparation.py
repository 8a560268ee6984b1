"""Exploratory analysis, feature engineering and class rebalancing for the churn study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from statloom.functions.randomness import DEFAULT_SEED
from statloom.operators.association import correlations, independence_tests
from statloom.operators.describe import histograms
from statloom.operators.profile import level_frequencies
from statloom.operators.rebalancing import ClassDraws, repeat_rows
from statloom.operators.reshape import columns_of_kind
from statloom.plans.lineage import materialize
from statloom.sources.output import OutputWriter
from statloom.studies.churn.data import (
    CATEGORICAL_COLUMNS,
    CUSTOMERS,
    KEY,
    LABEL,
    NUMERIC_COLUMNS,
    build_bayes_features,
    charge_edges,
    is_churned,
    filter_labelled,
    read_customers,
    read_tree_customers,
    with_bands,
    fill_missing_total_charges,
)


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ten categorical naive Bayes features for each customer."""
    raw_df = CUSTOMERS.read(spark, data_dir)
    return build_bayes_features(raw_df, charge_edges(raw_df)).distinct()


def churn_level_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per level of each categorical column, including the label."""
    customers = read_customers(spark, data_dir).withColumn(
        "senior_citizen", col("senior_citizen").cast("string")
    )
    frequencies = level_frequencies(
        customers, columns_of_kind(customers, "text", exclude=[KEY])
    )
    return frequencies.withColumnRenamed("n_rows", "n_customers")


def churn_histograms(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Compute histograms of tenure and charges. None is normally distributed, so the Bayes model bins them."""
    return histograms(
        fill_missing_total_charges(read_customers(spark, data_dir)),
        NUMERIC_COLUMNS,
        bins,
    )


def churn_numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of tenure and charges to identify redundant features."""
    return correlations(
        fill_missing_total_charges(read_customers(spark, data_dir)), NUMERIC_COLUMNS
    )


def churn_association_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test all pairs of categorical columns for independence, since naive Bayes double-counts dependent features."""
    raw_df = CUSTOMERS.read(spark, data_dir)
    binned_df = with_bands(raw_df.distinct(), charge_edges(raw_df))
    return independence_tests(
        binned_df, [*CATEGORICAL_COLUMNS, "tenure_bin", "charge_bin"]
    )


def churn_upsample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Upsample the minority class to the majority class size and return the number of copies per customer.

    Writes the upsampled rows as ``balanced``.
    """
    copy_counts = materialize(
        ClassDraws(
            filter_labelled(read_customers(spark, data_dir)), [KEY], LABEL, seed=seed
        ).upsampled()
    )
    OutputWriter(spark, "churn_upsample", out_dir).write(
        "balanced", repeat_rows(copy_counts, "copies")
    )
    return copy_counts.select(KEY, LABEL, "copies")


def churn_smoothed_oversample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate a balanced synthetic training set by resampling customers and adding noise to tenure and charges.

    Smoothing requires at least two customers per class. Writes the samples with all features as ``synthetic``.
    """
    customers = read_tree_customers(spark, data_dir)
    class_sizes = customers.agg(count_if(is_churned()), count_if(~is_churned())).first()
    samples = ClassDraws(
        customers.where(lit(min(class_sizes) >= 2)), [KEY], LABEL, seed=seed
    ).smoothed(NUMERIC_COLUMNS)
    synthetic_df = OutputWriter(spark, "churn_smoothed_oversample", out_dir).write(
        "synthetic", samples.withColumnRenamed(KEY, "source_id")
    )
    return synthetic_df.select("draw_no", LABEL, "source_id", *NUMERIC_COLUMNS)
