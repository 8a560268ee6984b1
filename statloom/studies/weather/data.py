"""Load daily station reports and pair each day with the next day's maximum temperature."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from statloom.functions.numeric import all_finite
from statloom.functions.text import parse_date
from statloom.operators.components import (
    Components,
    fit_component_regression,
    principal_components,
)
from statloom.operators.linear import LinearModel
from statloom.operators.moments import Fold, Moments, fold_moments
from statloom.operators.ranking import top_n_per_group, with_lead
from statloom.operators.splits import chronological_split, training_rows
from statloom.plans.lineage import materialize
from statloom.sources.tables import Table

STATION = "station_id"
DATE = "obs_date"
TARGET = "next_tmax"
STATION_DAY_KEY = [STATION, DATE]
TRAIN_SHARE = Fraction(4, 5)
VALIDATION_BLOCKS = 10
LEADING_COMPONENTS = 4
# Resample in blocks of this many consecutive days, because daily weather is autocorrelated.
BLOCK_DAYS = 14

MEASURES = (
    "mean_temp",
    "tmax",
    "tmin",
    "perceived_mean",
    "perceived_max",
    "perceived_min",
    "max_wind_speed",
    "max_wind_gusts",
    "shortwave_radiation",
    "dominant_wind_direction",
    "reference_evapotranspiration",
    "daylight_duration",
    "sunshine_duration",
    "precipitation_sum",
    "snowfall_sum",
    "precipitation_hours",
    "rain_sum",
)
REPORTS = Table(
    "weather_days",
    {
        "row_id": "bigint",
        STATION: "bigint",
        DATE: "string",
        **dict.fromkeys(MEASURES, "double"),
    },
)


def pair_with_next_report(reports: DataFrame) -> DataFrame:
    """Keep the latest report per station and valid date, and add the date and ``tmax`` of the station's next report."""
    valid_reports = reports.withColumn(DATE, parse_date(col(DATE))).dropna(subset=DATE)
    latest_reports = materialize(
        top_n_per_group(valid_reports, STATION_DAY_KEY, [desc("row_id")])
    )
    # Deduplication leaves one row per date, so each station's window partition is small.
    return with_lead(
        latest_reports, [STATION], DATE, None, {DATE: "target_date", "tmax": TARGET}
    )


def load_usable_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the paired days whose measures and target are all finite."""
    return pair_with_next_report(REPORTS.read(spark, data_dir)).where(
        all_finite([*MEASURES, TARGET])
    )


def load_split_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the usable pairs, split them chronologically and assign training rows to consecutive validation blocks."""
    return chronological_split(
        load_usable_pairs(spark, data_dir),
        ["target_date", STATION],
        TRAIN_SHARE,
        VALIDATION_BLOCKS,
    )


def rows_left_out(reports: DataFrame) -> DataFrame:
    """Count the reports that yield a usable pair and those excluded, by reason."""
    daily_counts = reports.groupBy(STATION, parse_date(col(DATE)).alias(DATE)).count()
    dropped_counts = daily_counts.selectExpr(
        f"if({DATE} IS NULL, 'bad date', 'replaced by a later report')",
        f"count - int({DATE} IS NOT NULL)",
    )
    outcome = (
        when(col("target_date").isNull(), "last day of its station")
        .when(col("complete") & all_finite([TARGET]), "used")
        .otherwise("missing measure or target")
    )
    projected = reports.select(
        "row_id", *STATION_DAY_KEY, "tmax", all_finite(MEASURES).alias("complete")
    )
    outcomes = (
        pair_with_next_report(projected)
        .select(outcome.alias("outcome"), lit(1).alias("n"))
        .union(dropped_counts)
    )
    return outcomes.groupBy("outcome").agg(F.sum("n").alias("n_rows"))


@dataclass(frozen=True)
class History:
    """The train/test ``pairs``, with the ``moments`` of the training set and of its validation ``blocks``."""

    pairs: DataFrame
    moments: Moments
    blocks: list[Fold]

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> History:
        """Pair and split the stored reports, then compute the moments for all linear models in a single pass."""
        pairs = load_split_pairs(spark, data_dir)
        return cls(
            pairs,
            *fold_moments(training_rows(pairs), [*MEASURES, TARGET], [col("block")]),
        )

    @property
    def components(self) -> Components:
        """The principal components of the measures in the training period."""
        return principal_components(self.moments, MEASURES)

    def forecast(self, n_components: int | None) -> LinearModel:
        """Fit a regression on the first ``n_components`` components, or on the raw measures if None."""
        return fit_component_regression(self.moments, TARGET, MEASURES, n_components)
