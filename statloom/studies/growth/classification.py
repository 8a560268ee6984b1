"""Classification of high-growth countries with ridge logistic regression."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from statloom.functions.categories import recode
from statloom.functions.numeric import logistic
from statloom.operators.linear import INTERCEPT, predict_per_model
from statloom.operators.logistic import RidgeLogistic, cross_validate_ridge
from statloom.operators.metrics import confusion_metrics
from statloom.operators.penalized import SEARCH_RESULT_SCHEMA
from statloom.operators.profile import class_balance, row_usage
from statloom.operators.splits import held_out_rows, random_folds, training_rows
from statloom.plans.frames import run_concurrently, create_small_df, union_tagged
from statloom.plans.lineage import materialize
from statloom.sources.output import OutputWriter
from statloom.studies.growth.data import (
    ECONOMIES,
    FOLDS,
    INDICATORS,
    KEY,
    SEED,
    TARGET,
    TRAIN_SHARES,
    is_complete,
    sample_split,
)

LABEL = "growing"
# Annual growth rate (in percent) above which a country is labelled high-growth.
HIGH_GROWTH_THRESHOLD = 2.7
FIXED_PENALTIES = (1.0, 0.1, 0.01)
PENALTY_GRID = np.geomspace(100, 1e-3, 100)


def _build_labelled_rows(raw_df: DataFrame) -> DataFrame:
    """Label the complete rows and drop the growth rate to prevent target leakage."""
    return (
        raw_df.where(is_complete())
        .withColumn(LABEL, (col(TARGET) > HIGH_GROWTH_THRESHOLD).cast("int"))
        .drop(TARGET)
    )


def growth_logistic_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier on all 72 collinear indicators at three penalties and return standardised coefficients."""
    economies = _build_labelled_rows(ECONOMIES.read(spark, data_dir))
    paths = RidgeLogistic(economies, LABEL, INDICATORS, [lit(True)]).fit(
        [0], FIXED_PENALTIES
    )
    rows = [
        (lambda_no, term, penalty, coefficient, fit.log_loss)
        for lambda_no, (penalty, fit) in enumerate(
            zip(FIXED_PENALTIES, paths.get(0, [])), 1
        )
        for term, coefficient in [
            (INTERCEPT, fit.model.level),
            *zip(INDICATORS, fit.standardized),
        ]
    ]
    return create_small_df(
        spark,
        rows,
        "lambda_no int, term string, lambda double, coefficient double, log_loss double",
    )


def growth_class_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Classify high-growth countries on two train/test splits, cross-validating the penalty for each.

    Returns the predicted probability of every complete row per split, under the 'min' and '1se' selection rules.
    """
    writer = OutputWriter(spark, "growth_class_study", out_dir)
    raw_df = ECONOMIES.read(spark, data_dir)
    economies = materialize(_build_labelled_rows(raw_df))
    split_results = run_concurrently(
        spark,
        *(partial(_classify, economies, split_no, seed) for split_no in TRAIN_SHARES),
    )
    predictions, deviances = (
        union_tagged(dict(zip(TRAIN_SHARES, dfs)), "split_no")
        for dfs in zip(*split_results)
    )
    result = writer.write("predictions", predictions)
    writer.write_all(
        deviance=deviances,
        test_metrics=confusion_metrics(
            held_out_rows(result),
            col(LABEL) == 1,
            col("predicted") == 1,
            ["split_no", "rule"],
        ),
        class_counts=class_balance(economies, LABEL),
        rows_left_out=row_usage(raw_df, is_complete()),
    )
    return result


def _classify(
    economies: DataFrame, split_no: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the predictions for one split and the cross-validated deviance of each penalty."""
    spark = economies.sparkSession
    economies = economies.withColumn("split", sample_split(economies, split_no, seed))
    train_df = training_rows(economies)
    (fold,) = random_folds(train_df, [KEY], FOLDS, seed + split_no)
    path, search = cross_validate_ridge(
        train_df, LABEL, INDICATORS, fold, FOLDS, PENALTY_GRID
    )
    penalty_indices = (
        {rule: search.choose(rule)[1] for rule in ("min", "1se")} if search else {}
    )

    models = {rule: path[index].model for rule, index in penalty_indices.items()}
    penalties = {
        rule: float(PENALTY_GRID[index]) for rule, index in penalty_indices.items()
    }
    probability = logistic(col("log_odds"))
    predictions = predict_per_model(
        economies, models, [KEY, LABEL, "split"], "log_odds"
    ).select(
        col("model").alias("rule"),
        KEY,
        LABEL,
        "split",
        recode(col("model"), penalties).cast("double").alias("lambda"),
        probability.alias("probability"),
        (probability > 0.5).cast("int").alias("predicted"),
    )
    deviances = (
        search.table(spark)
        if search
        else create_small_df(spark, [], SEARCH_RESULT_SCHEMA)
    )
    metric_exprs = ("error_mean AS deviance", "error_se AS deviance_se")
    return predictions, deviances.selectExpr(
        "lambda", *metric_exprs, "is_min", "is_1se"
    )
