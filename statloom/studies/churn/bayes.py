"""Naive Bayes churn model: scoring, threshold tuning and prediction explanations."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from statloom.functions.categories import flag
from statloom.functions.randomness import DEFAULT_SEED
from statloom.operators.bayes import (
    NaiveBayes,
    unpivot_by_class,
    posterior_probability,
    level_counts,
    level_probabilities,
)
from statloom.operators.explain import pick_cases, sampled_shapley
from statloom.operators.metrics import (
    CONFUSION_COUNT_COLUMNS,
    best_cutoff,
    threshold_sweep,
)
from statloom.operators.reshape import unpivot_categorical
from statloom.operators.splits import random_folds
from statloom.operators.surrogates import fit_matching_surrogate
from statloom.plans.frames import create_small_df
from statloom.plans.lineage import materialize
from statloom.sources.output import OutputWriter
from statloom.streaming.repeats import deduplicate_stream
from statloom.streaming.sinks import upsert_stream
from statloom.studies.churn.data import (
    BAYES_FEATURES,
    CUSTOMERS,
    KEY,
    LABEL,
    NO,
    YES,
    build_bayes_features,
    charge_edges,
    is_churned,
    filter_labelled,
)
from statloom.studies.churn.preparation import churn_features

FOLDS = 5
ALL_CUT_PERCENTS = range(101)


def _fit_on_all_customers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, NaiveBayes]:
    customers = materialize(churn_features(spark, data_dir))
    return customers, NaiveBayes.fit(customers, BAYES_FEATURES, is_churned())


def churn_bayes_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit naive Bayes on the labelled customers and predict a churn probability for every customer.

    Writes the model to the ``priors`` and ``level_probabilities`` tables.
    """
    customers, model = _fit_on_all_customers(spark, data_dir)
    OutputWriter(spark, "churn_bayes_scores", out_dir).write_all(
        priors=model.priors().drop("model"),
        level_probabilities=unpivot_by_class(model.probabilities, LABEL, YES, NO).drop(
            "model"
        ),
    )
    return model.transform(customers, "p_yes").select(
        KEY, LABEL, "p_yes", flag(col("p_yes") >= 0.5).alias("predicted")
    )


def churn_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and classification metrics at each threshold from 0.10 to 0.90."""
    customers, model = _fit_on_all_customers(spark, data_dir)
    sweep = threshold_sweep(
        model.transform(customers, "p_yes"),
        is_churned(),
        "p_yes",
        range(10, 91),
        slack=1e-12,
    )
    metric_exprs = (
        "recall AS sensitivity",
        "specificity",
        "precision",
        "f1",
        "balanced_accuracy",
    )
    return sweep.selectExpr("cut_percent", *CONFUSION_COUNT_COLUMNS, *metric_exprs)


def churn_oof_threshold(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return out-of-fold predictions together with the threshold that maximizes their kappa.

    Writes the metrics for all 101 thresholds to ``kappa_curve``.
    """
    customers = materialize(filter_labelled(churn_features(spark, data_dir)))
    with_folds = customers.withColumn(
        "fold", random_folds(customers, [KEY], FOLDS, seed, LABEL)[0]
    )
    oof_scores = NaiveBayes.fit_out_of_fold(
        with_folds, BAYES_FEATURES, is_churned(), FOLDS
    ).transform(with_folds, "p_yes", col("fold"))
    sweep = threshold_sweep(oof_scores, is_churned(), "p_yes", ALL_CUT_PERCENTS)
    threshold, kappa = best_cutoff(
        OutputWriter(spark, "churn_oof_threshold", out_dir).write("kappa_curve", sweep)
    ).first()
    result_columns = {
        "threshold": lit(threshold),
        "kappa": lit(kappa),
        "predicted": flag(col("p_yes") >= threshold),
    }
    return oof_scores.select(KEY, LABEL, "fold", "p_yes").withColumns(result_columns)


def churn_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn model's AUC and log loss with all features and with each feature dropped in turn."""
    customers, model = _fit_on_all_customers(spark, data_dir)
    return model.ablation(filter_labelled(customers), is_churned()).selectExpr(
        "dropped", "n_rows AS n_customers", "auc", "log_loss"
    )


def churn_shapley(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate Shapley values for unlabelled customers' churn probabilities, with labelled customers as background."""
    customers, model = _fit_on_all_customers(spark, data_dir)
    evidence_columns = (
        col("evidence")[i].alias(name) for i, name in enumerate(BAYES_FEATURES)
    )
    evidence = model.with_evidence(customers).select(KEY, LABEL, *evidence_columns)
    is_unlabelled = col(LABEL).isNull()
    predict = partial(posterior_probability, model.prior_log_odds())
    shapley_values = sampled_shapley(
        evidence.where(is_unlabelled),
        filter_labelled(evidence),
        KEY,
        BAYES_FEATURES,
        predict,
        seed=seed,
    )
    levels = unpivot_categorical(
        model.transform(customers.where(is_unlabelled), "p_yes"),
        BAYES_FEATURES,
        [KEY, "p_yes"],
        "feature",
    )
    explanations = levels.join(shapley_values.hint("merge"), [KEY, "feature"], "left")
    return explanations.select(KEY, "feature", "level", "p_yes", "shapley", "baseline")


def churn_local_surrogate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain the first correct and first incorrect churn predictions with five-feature local linear surrogates."""
    customers, model = _fit_on_all_customers(spark, data_dir)
    scored = model.transform(filter_labelled(customers), "p_yes").withColumn(
        "predicted", flag(col("p_yes") >= 0.5)
    )
    rows = []
    for case in pick_cases(scored, LABEL, "predicted", KEY).collect():
        penalty, surrogate = fit_matching_surrogate(
            scored, case, BAYES_FEATURES, "p_yes"
        )
        rows += [
            (case.picked, feature, case[KEY], penalty, effect)
            for feature, effect in surrogate.named()[1:]
        ]
    return create_small_df(
        spark,
        rows,
        f"picked string, feature string, {KEY} string, lambda double, effect double",
    )


def churn_bayes_stream_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the stored naive Bayes model with new customers and return its current probabilities.

    The first run saves the bin edges to ``charge_edges``, and later runs reuse them. Rerun with the same
    ``out_dir`` to update ``level_counts`` with the files added since the previous run.
    """
    out = OutputWriter(spark, "churn_bayes_stream_update", out_dir)

    def save_edges(path: str) -> None:
        edges = charge_edges(CUSTOMERS.read(spark, data_dir))
        create_small_df(spark, [[edges]], "edges array<double>").write.parquet(path)

    (edges,) = spark.read.parquet(out.once("charge_edges", save_edges)).first()
    customer_stream = filter_labelled(
        build_bayes_features(
            CUSTOMERS.read_stream(spark, data_dir, files_per_batch), edges
        )
    )
    count_updates = level_counts(
        deduplicate_stream(customer_stream, [KEY]), BAYES_FEATURES, is_churned()
    )
    counts = upsert_stream(
        count_updates, out, "level_counts", ["model", "feature", "level"]
    )
    probabilities = unpivot_by_class(level_probabilities(counts), LABEL, YES, NO)
    return probabilities.drop("model").withColumnRenamed("n_rows", "n_customers")
