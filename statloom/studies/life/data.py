"""Table schemas, loaders and preprocessed training data for the life-expectancy study."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from statloom.functions.numeric import all_finite, finite_or_null
from statloom.operators.components import Components, principal_components
from statloom.operators.moments import Moments, table_moments
from statloom.operators.preparation import Preprocessor
from statloom.operators.splits import quantile_strata, random_split
from statloom.plans.joins import tiled_join
from statloom.plans.lineage import materialize
from statloom.sources.tables import Table

TARGET = "life_exp"
PAIR_KEY = ["row_id", "label_row_id"]
TRAIN_SHARE = Fraction(4, 5)

INDICATORS = (
    "fertility_rate",
    "health_exp_pc",
    "diabetes_rate",
    "gov_health_exp_pc",
    "priv_health_exp_pc",
    "gni_pc",
    "immun_dpt",
    "immun_hepb3",
    "immun_hib3",
    "immun_measles",
    "immun_pol3",
    "tb_incidence",
    "labor_force_total",
    "net_migration",
    "oop_exp_pc",
    "access_water_basic",
    "access_sanitation",
    "pop_growth",
    "population_total",
    "overweight_rate",
    "hypertension_rate",
    "rural_pop",
    "sex_ratio_birth",
    "alcohol_pc",
    "tb_death_rate",
    "tb_treatment_success",
    "unemployment_rate",
    "urban_pop_growth",
    "urban_pop_total",
)
# Long-tailed indicators that are log-transformed before modelling.
SKEWED_INDICATORS = (
    "fertility_rate",
    "health_exp_pc",
    "diabetes_rate",
    "gov_health_exp_pc",
    "priv_health_exp_pc",
    "gni_pc",
    "tb_incidence",
    "labor_force_total",
    "net_migration",
    "oop_exp_pc",
    "access_water_basic",
    "access_sanitation",
    "population_total",
    "rural_pop",
    "tb_death_rate",
    "urban_pop_total",
)

_HEALTH_COLUMNS = {
    "row_id": "bigint",
    "country": "string",
    **dict.fromkeys(INDICATORS, "double"),
}
HEALTH = Table("health_indicators", _HEALTH_COLUMNS)
UNSEEN = Table("health_unseen", _HEALTH_COLUMNS)
LABELS = Table(
    "life_expectancy", {"row_id": "bigint", "country": "string", TARGET: "double"}
)
CSV_LINES = Table(
    "health_csv_lines", {"file_id": "bigint", "line_no": "int", "line_text": "string"}
)
CSV_HEADERS = Table(
    "indicator_headers", {"header_text": "string", "indicator_name": "string"}
)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read life expectancy by country, replacing non-finite values with null."""
    return LABELS.read(spark, data_dir).select(
        col("row_id").alias("label_row_id"), "country", finite_or_null(TARGET)
    )


def join_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join indicators to labels (many-to-many) on an exact country match. Skewed keys are split into tiles."""
    return tiled_join(
        HEALTH.read(spark, data_dir), read_labels(spark, data_dir), ["country"]
    )


def load_labelled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined rows that have a label, materialised so later passes do not recompute the join."""
    return materialize(
        join_labels(spark, data_dir)
        .where(all_finite([TARGET]))
        .select(*PAIR_KEY, TARGET, *INDICATORS)
    )


def with_quartile_split(labelled_df: DataFrame, seed: int) -> DataFrame:
    """Add the life-expectancy quartile as ``stratum`` and a random ``split`` stratified by it."""
    stratified = labelled_df.withColumn("stratum", quantile_strata(labelled_df, TARGET))
    return stratified.withColumn(
        "split", random_split(stratified, PAIR_KEY, TRAIN_SHARE, seed, "stratum")
    )


@dataclass(frozen=True)
class TrainingData:
    """Preprocessed training ``rows`` and their fitted preprocessor, ``preparation``."""

    preparation: Preprocessor
    rows: DataFrame

    @classmethod
    def of(cls, labelled_df: DataFrame) -> TrainingData:
        """Fit a preprocessor on the given labelled rows and transform them."""
        preprocessor = Preprocessor.fit(labelled_df, INDICATORS, SKEWED_INDICATORS)
        return cls(preprocessor, preprocessor.transform(labelled_df))

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> TrainingData:
        """Load and preprocess all labelled rows."""
        return cls.of(load_labelled_pairs(spark, data_dir))

    @property
    def terms(self) -> list[str]:
        """The indicators with non-zero variance in the training data."""
        return self.preparation.usable

    @cached_property
    def moments(self) -> Moments:
        """The moments of the terms and the target."""
        return table_moments(self.rows, [*self.terms, TARGET])

    @property
    def components(self) -> Components:
        """The principal components of the terms."""
        return principal_components(self.moments, self.terms)
