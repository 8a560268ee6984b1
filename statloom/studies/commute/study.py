"""End-to-end pipeline for the travel mode study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from statloom.functions.randomness import DEFAULT_SEED
from statloom.operators.explain import pick_cases, sampled_shapley
from statloom.operators.profile import class_balance, missing_counts
from statloom.operators.reshape import unpivot_numeric
from statloom.operators.splits import exact_sample
from statloom.operators.surrogates import fit_gower_surrogates_single_pass
from statloom.plans.frames import run_concurrently
from statloom.plans.lineage import materialize
from statloom.plans.ordering import number_rows
from statloom.sources.output import OutputWriter
from statloom.studies.commute.data import FEATURES, KEY, LABEL, TRIPS, clean_trips
from statloom.studies.commute.forest import (
    MAX_DEPTH,
    N_TREES,
    to_car_predictions,
    load_complete_trips,
    fit_forest,
    has_mode,
    compute_mode_confusion,
    score_training_trips,
)


def commute_forest_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    n_trees: int = N_TREES,
    n_cases: int = 10,
    max_depth: int | None = MAX_DEPTH,
) -> DataFrame:
    """Hold out random trips, fit the forest, and explain the first correct and first incorrect holdout prediction.

    Returns one row per held-out case and feature. The two selected cases include both a Shapley value
    and a local linear surrogate effect, so that the two methods can be compared.
    """
    writer = OutputWriter(spark, "commute_forest_study", out_dir)
    labelled_df = load_complete_trips(spark, data_dir).where(has_mode())
    is_holdout = exact_sample(labelled_df, [KEY], n_cases, seed)
    train_df = labelled_df.where(~is_holdout)
    forest = fit_forest(train_df, n_trees, max_depth, seed)

    holdout_df, _ = number_rows(
        to_car_predictions(forest.with_votes(labelled_df.where(is_holdout))),
        [KEY],
        "case_no",
    )
    selected_df = materialize(pick_cases(holdout_df, LABEL, "predicted", KEY))
    cleaned_df = clean_trips(TRIPS.read(spark, data_dir))
    shapley_df, surrogates, _ = run_concurrently(
        spark,
        lambda: materialize(
            sampled_shapley(
                selected_df, train_df, KEY, FEATURES, forest.predict, seed=seed
            )
        ),
        lambda: fit_gower_surrogates_single_pass(
            score_training_trips(forest), selected_df, KEY, FEATURES, "p_car"
        ),
        lambda: writer.write_all(
            importance=forest.importance,
            out_of_bag=compute_mode_confusion(
                to_car_predictions(forest.out_of_bag_votes())
            ),
            held_out_confusion=compute_mode_confusion(holdout_df),
            case_profiles=selected_df,
            missing_values=missing_counts(cleaned_df),
            class_balance=class_balance(cleaned_df, LABEL),
        ),
    )
    joined_df = (
        selected_df.select(KEY, "picked")
        .join(shapley_df.drop("prediction"), KEY)
        .join(surrogates, [KEY, "feature"])
    )
    explanations = writer.write("explanations", joined_df)
    feature_values = unpivot_numeric(
        holdout_df, FEATURES, ["case_no", KEY, LABEL, "p_car", "predicted"], "feature"
    )
    return feature_values.join(explanations, [KEY, "feature"], "left").select(
        col("case_no").cast("int"),
        "feature",
        KEY,
        LABEL,
        col("value").alias("feature_value"),
        "p_car",
        "predicted",
        "picked",
        "shapley",
        "baseline",
        "effect",
    )
