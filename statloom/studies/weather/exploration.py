"""Exploratory analysis of the weather measures: next-day pairs, summary statistics, PCA and resampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from statloom.functions.randomness import DEFAULT_SEED
from statloom.operators.association import target_trends
from statloom.operators.describe import numeric_summary
from statloom.operators.resampling import REPLICATES, block_resample
from statloom.operators.splits import training_rows
from statloom.operators.stability import (
    first_component_share_interval,
    permutation_test,
)
from statloom.sources.output import OutputWriter
from statloom.studies.weather.data import (
    BLOCK_DAYS,
    DATE,
    STATION_DAY_KEY,
    LEADING_COMPONENTS,
    MEASURES,
    REPORTS,
    STATION,
    TARGET,
    History,
    load_split_pairs,
    load_usable_pairs,
)

_COLUMN_RENAMES = {"column_name": "measure", "n_rows": "n_pairs"}


def weather_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each station day with the next recorded day's maximum temperature, its split and its validation block.

    Writes the same rows with all measures as ``pairs``.
    """
    pairs = OutputWriter(spark, "weather_pairs", out_dir).write(
        "pairs", load_split_pairs(spark, data_dir)
    )
    return pairs.select(
        *STATION_DAY_KEY, "row_id", "tmax", "target_date", TARGET, "split", "block"
    )


def weather_summary_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute exact summary statistics for all raw measures. Writes ``summary`` and ``summary_csv``."""
    writer = OutputWriter(spark, "weather_summary_report", out_dir)
    summary = writer.write(
        "summary",
        numeric_summary(REPORTS.read(spark, data_dir), MEASURES).withColumnsRenamed(
            _COLUMN_RENAMES
        ),
    )
    writer.write_csv("summary_csv", summary)
    return summary


def weather_feature_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the measures by correlation with the next day's maximum temperature, and fit a trend line for each."""
    return target_trends(
        load_usable_pairs(spark, data_dir), MEASURES, TARGET
    ).withColumnsRenamed(_COLUMN_RENAMES)


def weather_block_resample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Resample each station's time series in random 14-day blocks to preserve autocorrelation."""
    resampled = block_resample(
        load_usable_pairs(spark, data_dir).select(*STATION_DAY_KEY, "tmax"),
        STATION,
        DATE,
        BLOCK_DAYS,
        seed,
    )
    return resampled.select(
        STATION, "position", "block_no", col(DATE).alias("source_date"), "tmax"
    )


def weather_pca_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PCA eigenvalues and explained variance ratios, for choosing the number of components."""
    return History.read(spark, data_dir).components.spectrum(spark)


def weather_pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure's loadings and quality of representation on the first four principal components."""
    loadings = History.read(spark, data_dir).components.loading_table(
        spark, LEADING_COMPONENTS
    )
    return loadings.drop("place", "eigenvalue").withColumnsRenamed(_COLUMN_RENAMES)


def weather_pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each station day onto the first four principal components fitted on the training period."""
    history = History.read(spark, data_dir)
    return history.pairs.select(
        *STATION_DAY_KEY, "split", *history.components.scores(LEADING_COMPONENTS)
    )


def weather_parallel_analysis(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    replicates: int = REPLICATES,
) -> DataFrame:
    """Run a permutation test to find components that explain more variance than expected for independent measures."""
    history = History.read(spark, data_dir)
    return permutation_test(
        training_rows(history.pairs),
        ["row_id"],
        history.components,
        replicates,
        seed=seed,
    )


def weather_pca_block_bootstrap(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    replicates: int = REPLICATES,
) -> DataFrame:
    """Block-bootstrap each station to get a 95% confidence interval for the first component's variance share."""
    history = History.read(spark, data_dir)
    interval = first_component_share_interval(
        training_rows(history.pairs),
        STATION,
        DATE,
        history.components,
        BLOCK_DAYS,
        replicates,
        seed,
    )
    return interval.withColumnsRenamed(_COLUMN_RENAMES)
