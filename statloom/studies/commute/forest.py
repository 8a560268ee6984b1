"""Train a random forest to predict car travel and explain its predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from statloom.functions.categories import flag
from statloom.functions.randomness import DEFAULT_SEED
from statloom.operators.explain import sampled_shapley
from statloom.operators.metrics import confusion_metrics
from statloom.operators.reshape import unpivot_numeric
from statloom.operators.surrogates import fit_gower_surrogates
from statloom.operators.trees.forest import Forest
from statloom.plans.lineage import materialize
from statloom.sources.output import OutputWriter
from statloom.studies.commute.data import (
    CAR,
    FEATURES,
    KEY,
    LABEL,
    PUBLIC_TRANSPORT,
    TRIPS,
    clean_trips,
)

N_TREES, MAX_DEPTH = 500, 10


def load_complete_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the trips, dropping rows with missing features."""
    return materialize(clean_trips(TRIPS.read(spark, data_dir)).dropna(subset=FEATURES))


def has_mode() -> Column:
    """Return whether the travel mode is non-null."""
    return col(LABEL).isNotNull()


def is_car(column: str = LABEL) -> Column:
    """Return whether the actual or predicted mode is car."""
    return col(column) == CAR


def fit_forest(
    train_df: DataFrame, n_trees: int, max_depth: int | None, seed: int
) -> Forest:
    """Fit a random forest on labelled trips. Trees are fully grown if ``max_depth`` is None."""
    return Forest.fit(train_df, KEY, FEATURES, is_car(), n_trees, max_depth, seed=seed)


def to_car_predictions(votes: DataFrame) -> DataFrame:
    """Rename the vote count and share to ``car_votes`` and ``p_car``, and add the ``predicted`` mode."""
    votes = votes.withColumnsRenamed(
        {"positive_votes": "car_votes", "vote_share": "p_car"}
    )
    return votes.withColumn(
        "predicted", flag(col("p_car") > 0.5, CAR, PUBLIC_TRANSPORT)
    )


def compute_mode_confusion(predictions: DataFrame) -> DataFrame:
    """Compute confusion matrix counts, rates and ``error`` over the labelled trips."""
    return confusion_metrics(predictions, is_car(), is_car("predicted")).withColumn(
        "error", 1 - col("accuracy")
    )


def score_training_trips(forest: Forest) -> DataFrame:
    """Return the features of each training trip with its car vote share across all trees."""
    return materialize(
        to_car_predictions(forest.with_votes(forest.training)).select(
            *FEATURES, "p_car"
        )
    )


def commute_forest_votes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    n_trees: int = N_TREES,
    max_depth: int | None = MAX_DEPTH,
) -> DataFrame:
    """Score every complete trip, using out-of-bag votes for labelled trips and all trees for unlabelled trips.

    Writes the ``trees`` and their ``out_of_bag`` error.
    """
    writer = OutputWriter(spark, "commute_forest_votes", out_dir)
    trips = load_complete_trips(spark, data_dir)
    forest = fit_forest(trips.where(has_mode()), n_trees, max_depth, seed)
    predictions = to_car_predictions(
        forest.out_of_bag_votes().unionByName(
            forest.with_votes(trips.where(~has_mode()))
        )
    )
    votes = writer.write(
        "votes",
        predictions.select(KEY, LABEL, "n_votes", "car_votes", "p_car", "predicted"),
    )
    writer.write_all(trees=forest.table(), out_of_bag=compute_mode_confusion(votes))
    return votes


def commute_forest_importance(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    n_trees: int = N_TREES,
    max_depth: int | None = MAX_DEPTH,
) -> DataFrame:
    """Rank the trip features by impurity decrease and permutation importance."""
    train_df = load_complete_trips(spark, data_dir).where(has_mode())
    column_mapping = {
        "decrease_among_negatives": "decrease_for_transit",
        "decrease_among_positives": "decrease_for_car",
    }
    return (
        fit_forest(train_df, n_trees, max_depth, seed)
        .importance()
        .withColumnsRenamed(column_mapping)
    )


def commute_shapley(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    n_trees: int = N_TREES,
    max_depth: int | None = MAX_DEPTH,
) -> DataFrame:
    """Compute sampled Shapley values of the car vote share for each unlabelled trip. Writes the ``trees``."""
    trips = load_complete_trips(spark, data_dir)
    train_df = trips.where(has_mode())
    unlabelled_df = trips.where(~has_mode())
    forest = fit_forest(train_df, n_trees, max_depth, seed)
    OutputWriter(spark, "commute_shapley", out_dir).write("trees", forest.table())
    shapley_df = sampled_shapley(
        unlabelled_df, train_df, KEY, FEATURES, forest.predict, seed=seed
    )
    # Force a sort-merge join: Spark's size estimate ignores that unpivoting yields one row per feature,
    # so it would broadcast the result regardless of its actual size.
    return shapley_df.join(
        unpivot_numeric(unlabelled_df, FEATURES, [KEY], "feature").hint("merge"),
        [KEY, "feature"],
    ).select(
        KEY,
        "feature",
        col("value").alias("feature_value"),
        "shapley",
        "std_error",
        flag(col("shapley") > 0, "Positive", "Negative").alias("direction"),
        col("prediction").alias("p_car"),
        "baseline",
    )


def commute_local_surrogate(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    n_trees: int = N_TREES,
    max_depth: int | None = MAX_DEPTH,
) -> DataFrame:
    """Explain the car vote share of each unlabelled trip with a five-feature local lasso surrogate.

    Returns one row per trip and feature. ``effect`` is coefficient times value, ``local_p_car`` is the
    surrogate's prediction, ``p_car`` is the forest's, and ``r2`` measures the surrogate's local fidelity.
    """
    trips = load_complete_trips(spark, data_dir)
    train_df = trips.where(has_mode())
    unlabelled_df = trips.where(~has_mode())
    forest = fit_forest(train_df, n_trees, max_depth, seed)
    surrogates = fit_gower_surrogates(
        score_training_trips(forest), unlabelled_df, KEY, FEATURES, "p_car"
    )
    vote_shares = to_car_predictions(forest.with_votes(unlabelled_df)).select(
        KEY, "p_car"
    )
    return surrogates.withColumnRenamed("prediction", "local_p_car").join(
        vote_shares, KEY
    )
