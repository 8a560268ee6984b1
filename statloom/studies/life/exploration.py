"""Distributions, collinearity and principal components of the health indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from statloom.functions.randomness import DEFAULT_SEED
from statloom.operators.association import collinear_submatrix, correlations
from statloom.operators.components import Components
from statloom.operators.describe import boxplot_outliers, boxplot_statistics, histograms
from statloom.operators.resampling import (
    REPLICATES,
    bootstrap_means,
    percentile_interval,
    permute_columns,
)
from statloom.operators.stability import bootstrap_intervals, permutation_test
from statloom.sources.output import OutputWriter
from statloom.studies.life.data import (
    HEALTH,
    INDICATORS,
    LABELS,
    PAIR_KEY,
    TARGET,
    TrainingData,
    join_labels,
)

HISTOGRAM_BINS = 25
LEADING_COMPONENTS = 5
TOP_LOADINGS = 10
_INDICATOR_RENAMES = {"column_name": "indicator_name"}


def health_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 25 equal-width bins for each indicator."""
    return histograms(
        HEALTH.read(spark, data_dir), INDICATORS, HISTOGRAM_BINS
    ).withColumnsRenamed(_INDICATOR_RENAMES)


def health_outliers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the values outside each indicator's box-plot fences. Also writes ``box_statistics``."""
    health = HEALTH.read(spark, data_dir)
    box_stats = OutputWriter(spark, "health_outliers", out_dir).write(
        "box_statistics", boxplot_statistics(health, INDICATORS)
    )
    outliers = boxplot_outliers(health, INDICATORS, ["row_id", "country"], box_stats)
    return outliers.withColumnsRenamed({**_INDICATOR_RENAMES, "p25": "q1", "p75": "q3"})


def health_permute_columns(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Permute each indicator across countries, preserving its distribution but breaking its correlations."""
    permuted = permute_columns(HEALTH.read(spark, data_dir), "row_id", INDICATORS, seed)
    return permuted.withColumnsRenamed(
        {**_INDICATOR_RENAMES, "source_key": "source_row_id"}
    )


def life_collinear_features(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Return the correlation submatrix of variables that are strongly correlated with at least one other."""
    correlations_df = correlations(join_labels(spark, data_dir), [*INDICATORS, TARGET])
    return collinear_submatrix(correlations_df, threshold).withColumnsRenamed(
        {"column_a": "variable_a", "column_b": "variable_b"}
    )


def life_bootstrap_means(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    replicates: int = REPLICATES,
) -> DataFrame:
    """Compute mean life expectancy per bootstrap sample (1,000 by default). Writes the 95% percentile ``interval``."""
    means = bootstrap_means(
        LABELS.read(spark, data_dir), ["row_id"], TARGET, replicates, seed
    )
    OutputWriter(spark, "life_bootstrap_means", out_dir).write(
        "interval", percentile_interval(means, "mean")
    )
    return means.withColumnRenamed("mean", "mean_life_exp")


def top_loadings(spark: SparkSession, components: Components) -> DataFrame:
    """Return the indicators with the largest loadings on each leading component, including ties."""
    top_df = components.loading_table(spark, LEADING_COMPONENTS).where(
        col("place") <= TOP_LOADINGS
    )
    return top_df.selectExpr(
        "component", "column_name AS indicator_name", "loading", "place", "eigenvalue"
    )


def life_top_loadings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the top ten loadings for each of the first five components. Writes all ``loadings`` as CSV."""
    components = TrainingData.read(spark, data_dir).components
    OutputWriter(spark, "life_top_loadings", out_dir).write_csv(
        "loadings", components.loading_table(spark)
    )
    return top_loadings(spark, components)


def life_pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled country's life expectancy and first five component scores, for use in a biplot."""
    training = TrainingData.read(spark, data_dir)
    return training.rows.select(
        *PAIR_KEY, TARGET, *training.components.scores(LEADING_COMPONENTS)
    )


def life_pca_permutation_test(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    replicates: int = REPLICATES,
) -> DataFrame:
    """Test which components explain more variance than they do when every indicator is permuted."""
    training = TrainingData.read(spark, data_dir)
    return permutation_test(
        training.rows, PAIR_KEY, training.components, replicates, seed=seed
    )


def life_pca_bootstrap(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    replicates: int = REPLICATES,
) -> DataFrame:
    """Assess component stability with bootstrap intervals for the eigenvalues and cumulative explained variance."""
    training = TrainingData.read(spark, data_dir)
    return bootstrap_intervals(
        training.rows, PAIR_KEY, training.components, replicates, seed
    )
