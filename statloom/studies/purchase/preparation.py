"""Feature encoding, train/test splitting and class balancing for the session data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, posexplode, when

from statloom.functions.categories import flag
from statloom.functions.randomness import DEFAULT_SEED
from statloom.operators.encoding import (
    category_levels,
    design_columns,
    positive_weight,
    sparse_design,
)
from statloom.operators.profile import class_balance
from statloom.operators.rebalancing import downsample
from statloom.operators.splits import (
    held_out_rows,
    random_folds,
    random_split,
    training_rows,
)
from statloom.sources.categorical import CategoricalTable
from statloom.sources.output import OutputWriter
from statloom.studies.purchase.data import (
    CATEGORIES,
    FOLDS,
    KEY,
    LABEL,
    MEASURES,
    REPEATS,
    SESSIONS,
    TRAIN_SHARE,
    filter_labelled,
    is_purchase,
)


def session_category_levels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the ordered levels of each categorical column and the label, and save them with the sessions.

    Returns the levels read back from the saved ``sessions`` table.
    """
    sessions = SESSIONS.read(spark, data_dir)
    level_name = when(
        col("column_name") == LABEL, flag(col("level") == "true")
    ).otherwise(col("level"))
    levels = category_levels(sessions, [*CATEGORIES, LABEL]).withColumn(
        "level", level_name
    )
    output_path = OutputWriter(spark, "session_category_levels", out_dir).path(
        "sessions"
    )
    CategoricalTable(sessions, levels).save(output_path)
    return CategoricalTable.load(spark, output_path).levels


def session_design_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the non-zero entries of the dummy-coded design matrix, with each session's class weight.

    Levels and weights are fitted on the labelled sessions. Writes the ordered ``design_columns``.
    """
    sessions = SESSIONS.read(spark, data_dir)
    columns = design_columns(filter_labelled(sessions), MEASURES, CATEGORIES)
    columns = OutputWriter(spark, "session_design_matrix", out_dir).write(
        "design_columns", columns
    )
    weighted = sessions.withColumn(
        "weight", flag(is_purchase(), positive_weight(sessions, LABEL), 1.0)
    )
    entries = sparse_design(weighted, columns, MEASURES, CATEGORIES, [KEY, "weight"])
    return entries.select(KEY, "position", "feature", "value", "weight")


def session_stratified_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the labelled sessions 70/30, stratified by class. Writes ``train``, ``test`` and ``class_balance``."""
    sessions = filter_labelled(SESSIONS.read(spark, data_dir))
    sessions = sessions.withColumn(
        "split", random_split(sessions, [KEY], TRAIN_SHARE, seed, LABEL)
    )
    OutputWriter(spark, "session_stratified_split", out_dir).write_all(
        train=training_rows(sessions).drop("split"),
        test=held_out_rows(sessions).drop("split"),
        class_balance=class_balance(sessions, LABEL, ["split"]),
    )
    return sessions.select(KEY, LABEL, "split")


def session_repeated_folds(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign the labelled sessions to five stratified folds, with three independent repeats."""
    sessions = filter_labelled(SESSIONS.read(spark, data_dir))
    folds = posexplode(
        array(*random_folds(sessions, [KEY], FOLDS, seed, LABEL, REPEATS))
    )
    return sessions.select(KEY, LABEL, folds.alias("at", "fold")).selectExpr(
        "at + 1 AS repeat_no", KEY, LABEL, "fold"
    )


def session_downsample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Flag the sessions retained by downsampling to equal class sizes. Writes the sample as ``balanced``."""
    sessions = filter_labelled(SESSIONS.read(spark, data_dir))
    is_sampled = downsample(sessions, [KEY], LABEL, seed)
    OutputWriter(spark, "session_downsample", out_dir).write(
        "balanced", sessions.where(is_sampled)
    )
    return sessions.select(KEY, LABEL, is_sampled.alias("kept"))
