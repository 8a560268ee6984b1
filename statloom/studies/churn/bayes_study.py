"""End-to-end studies of the naive Bayes churn model: class rebalancing, metric uncertainty and split stability."""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, lit, posexplode

from statloom.functions.categories import flag
from statloom.functions.randomness import DEFAULT_SEED
from statloom.operators.bayes import NaiveBayes
from statloom.operators.bayes_refits import score_refits, summarize_refits
from statloom.operators.curves import roc_curve
from statloom.operators.metrics import (
    best_cutoff,
    classifier_comparison,
    threshold_sweep,
)
from statloom.operators.profile import class_balance, missing_counts
from statloom.operators.rebalancing import REBALANCINGS, rebalanced_counts
from statloom.operators.resampling import REPLICATES
from statloom.operators.splits import (
    TRAIN,
    held_out_rows,
    expand_training_folds,
    random_folds,
    random_split,
    training_rows,
)
from statloom.plans.frames import run_concurrently, create_small_df
from statloom.plans.lineage import materialize
from statloom.sources.output import OutputWriter
from statloom.studies.churn.bayes import ALL_CUT_PERCENTS, FOLDS
from statloom.studies.churn.data import (
    BAYES_FEATURES,
    KEY,
    LABEL,
    YES,
    is_churned,
    filter_labelled,
    read_customers,
)
from statloom.studies.churn.preparation import (
    churn_association_screen,
    churn_features,
    churn_numeric_correlations,
)

TRAIN_SHARE = Fraction(4, 5)
COMPARED_SHARES = (Fraction(7, 10), TRAIN_SHARE)
VARIANTS = ("baseline", *REBALANCINGS)


def churn_bayes_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare four class balancing variants of the naive Bayes churn model, each at its own tuned threshold.

    Thresholds are tuned on out-of-fold probabilities from the training set, and each fold's training rows are
    rebalanced separately, which prevents leakage from test rows or resampled copies of held-out rows.
    Returns every labelled customer's prediction under each variant.
    """
    out = OutputWriter(spark, "churn_bayes_study", out_dir)
    write_data_profile = partial(
        out.write_all,
        association_screen=lambda: churn_association_screen(spark, data_dir),
        numeric_correlations=lambda: churn_numeric_correlations(spark, data_dir),
        missing_values=lambda: missing_counts(read_customers(spark, data_dir)),
    )
    predictions, _ = run_concurrently(
        spark,
        lambda: _compare_variants(_split_customers(spark, data_dir, seed), out, seed),
        write_data_profile,
    )
    return predictions


def _compare_variants(customers: DataFrame, out: OutputWriter, seed: int) -> DataFrame:
    train_df = training_rows(customers)
    train_df = train_df.withColumn(
        "fold", random_folds(train_df, [KEY], FOLDS, seed, LABEL)[0]
    )

    fold_counts = train_df.groupBy("fold", LABEL, *BAYES_FEATURES).count()
    grouped_by_fit = expand_training_folds(fold_counts, FOLDS).groupBy(
        "fit", LABEL, *BAYES_FEATURES
    )
    pattern_counts = rebalanced_counts(
        grouped_by_fit.agg(F.sum("count").alias("count")), LABEL, ["fit"], seed
    )
    weight = array("count", *REBALANCINGS)[col("variant_no")]
    models = NaiveBayes.fit(
        _explode_variants(pattern_counts),
        BAYES_FEATURES,
        is_churned(),
        weight,
        _model_number(col("fit")),
    )

    oof_scores = models.transform(
        _explode_variants(train_df), "p_yes", _model_number(col("fold"))
    )
    kappa_curves = out.write(
        "kappa_curves",
        threshold_sweep(
            oof_scores, is_churned(), "p_yes", ALL_CUT_PERCENTS, ["variant"]
        ),
    )
    scored = models.transform(
        _explode_variants(customers), "p_yes", _model_number(lit(0))
    )
    predicted = flag(col("p_yes") >= col("threshold")).alias("predicted")
    thresholds = broadcast(best_cutoff(kappa_curves, ["variant"]))
    classified = scored.join(thresholds, "variant").select(
        "variant", KEY, LABEL, "split", "p_yes", "threshold", predicted
    )
    predictions = out.write("predictions", classified)

    test_df = held_out_rows(predictions)
    out.write_all(
        test_metrics=lambda: classifier_comparison(
            test_df, is_churned(), col("predicted") == YES, "p_yes", ["variant"]
        ),
        test_roc_curves=lambda: roc_curve(test_df, is_churned(), "p_yes", ["variant"]),
        class_balance=class_balance(customers, LABEL, ["split"]),
    )
    return predictions


def churn_bayes_uncertainty(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    replicates: int = REPLICATES,
) -> DataFrame:
    """Refit the churn model on bootstrap samples and on permuted labels, and return each refit's test AUC and kappa.

    Writes the bootstrap intervals and permutation p-values to ``uncertainty``.
    """
    out = OutputWriter(spark, "churn_bayes_uncertainty", out_dir)
    customers = _split_customers(spark, data_dir, seed)
    refits = score_refits(
        customers,
        BAYES_FEATURES,
        is_churned(),
        col("split") == TRAIN,
        replicates,
        seed=seed,
    )
    scores = out.write("refits", refits.withColumnRenamed("n_positive", "n_yes"))
    out.write("uncertainty", summarize_refits(scores))
    return scores


def churn_split_stability(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, repeats: int = 5
) -> DataFrame:
    """Compute the churn model's test metrics over repeated random 70/30 and 80/20 splits to show their variability."""
    customers = materialize(filter_labelled(churn_features(spark, data_dir)))
    split_configs = [
        (train_share, repeat)
        for train_share in COMPARED_SHARES
        for repeat in range(repeats)
    ]
    split_fns = (
        partial(random_split, customers, [KEY], train_share, seed + repeat, LABEL)
        for train_share, repeat in split_configs
    )
    with_splits = customers.select(
        "*",
        posexplode(array(*run_concurrently(spark, *split_fns))).alias("plan", "split"),
    )
    models = NaiveBayes.fit(
        training_rows(with_splits), BAYES_FEATURES, is_churned(), model=col("plan")
    )
    scored = materialize(
        models.transform(held_out_rows(with_splits), "p_yes", col("plan")).select(
            "plan", LABEL, "p_yes"
        )
    )
    metrics = classifier_comparison(
        scored, is_churned(), col("p_yes") >= 0.5, "p_yes", ["plan"]
    )
    config_rows = [
        (i, float(train_share), seed + repeat)
        for i, (train_share, repeat) in enumerate(split_configs)
    ]
    return (
        create_small_df(spark, config_rows, "plan int, train_share double, seed bigint")
        .join(metrics, "plan")
        .drop("plan")
    )


def _split_customers(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    customers = materialize(filter_labelled(churn_features(spark, data_dir)))
    return customers.withColumn(
        "split", random_split(customers, [KEY], TRAIN_SHARE, seed, LABEL)
    )


def _explode_variants(df: DataFrame) -> DataFrame:
    return df.select(
        "*", posexplode(lit(list(VARIANTS))).alias("variant_no", "variant")
    )


def _model_number(fit_no: Column) -> Column:
    return col("variant_no") * (FOLDS + 1) + fit_no
