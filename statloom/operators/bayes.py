"""Naive Bayes over categorical features for a binary label.

The model is a table of level counts, so any number of variants (folds, rebalanced training sets)
can be fitted in one aggregation, each identified by an integer ``model`` column.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    get,
    inline,
    lit,
    map_from_arrays,
    struct,
    try_divide,
    try_element_at,
    when,
)

from statloom.functions.literals import (
    complex_literal,
    double_array_literal,
    quote_identifier,
)
from statloom.functions.numeric import logistic
from statloom.operators.curves import area_under_roc, class_sums
from statloom.operators.reshape import unpivot_categorical
from statloom.operators.splits import expand_training_folds
from statloom.plans.frames import collect_bounded, collect_if_small, create_small_df
from statloom.plans.joins import lookup_join
from statloom.plans.lineage import materialize

# Model tables up to this many rows are inlined as literals for scoring; larger ones are joined.
INLINE_ROWS = 2_000
# Without smoothing, a level never observed in a class gets this probability instead of 0.
UNSEEN_PROBABILITY = 0.001


def level_counts(
    df: DataFrame,
    features: Sequence[str],
    actual: Column,
    weight: Column | None = None,
    model: Column | None = None,
) -> DataFrame:
    """Return weighted ``positives`` and ``negatives`` counts per model, feature and level (including null)."""
    weight = lit(1) if weight is None else weight
    weighted_df = df.where(actual.isNotNull() & (weight > 0)).select(
        *map(quote_identifier, features),
        (lit(0) if model is None else model).alias("model"),
        when(actual, weight).otherwise(0).alias("positives"),
        when(actual, 0).otherwise(weight).alias("negatives"),
    )
    long_df = unpivot_categorical(
        weighted_df, features, ["model", "positives", "negatives"], "feature"
    )
    return long_df.groupBy("model", "feature", "level").agg(*class_sums())


def level_probabilities(counts: DataFrame, laplace: float = 1.0) -> DataFrame:
    """Add class sizes and smoothed class-conditional probabilities to the non-null :func:`level_counts`."""
    agg_exprs = ["count(level) AS n_levels"]
    probabilities = {}
    for class_col in ("positives", "negatives"):
        agg_exprs += [
            f"sum({class_col}) AS class_{class_col}",
            f"sum(if(level IS NULL, 0, {class_col})) AS filled_{class_col}",
        ]
        smoothed = try_divide(
            col(class_col) + laplace,
            col(f"filled_{class_col}") + laplace * col("n_levels"),
        )
        probabilities[f"p_{class_col}"] = when(smoothed > 0, smoothed).otherwise(
            UNSEEN_PROBABILITY
        )
    feature_totals = counts.groupBy("model", "feature").agg(*map(expr, agg_exprs))
    joined_df = counts.where("level IS NOT NULL").join(
        broadcast(feature_totals), ["model", "feature"]
    )
    return joined_df.withColumns(probabilities).drop(
        "n_levels", "filled_positives", "filled_negatives"
    )


def unpivot_by_class(
    probabilities: DataFrame, label: str, positive: str, negative: str
) -> DataFrame:
    """Unpivot :func:`level_probabilities` to one row per class, with the class name in the ``label`` column."""
    class_structs = (
        struct(
            lit(name).alias(label),
            col(class_col).alias("n_rows"),
            col(f"class_{class_col}").alias("n_class"),
            col(f"p_{class_col}").alias("probability"),
        )
        for name, class_col in ((positive, "positives"), (negative, "negatives"))
    )
    return probabilities.select(
        "model", "feature", "level", inline(array(*class_structs))
    )


class NaiveBayes:
    """One or more fitted models. Nulls and levels unseen in training do not contribute to the log-odds."""

    def __init__(
        self, counts: DataFrame, features: Sequence[str], laplace: float = 1.0
    ):
        self.features = list(features)
        self.counts = materialize(counts)
        self.probabilities = level_probabilities(self.counts, laplace)
        sizes_df = (
            self.counts.where(col("feature") == features[0])
            .groupBy("model")
            .agg(*class_sums())
        )
        self.class_sizes = {
            model: (positives, negatives)
            for model, positives, negatives in collect_bounded(sizes_df, "models")
        }
        self._evidence = self.probabilities.selectExpr(
            "model", "feature", "level", "ln(p_positives) - ln(p_negatives)"
        )
        self._inline = collect_if_small(self._evidence, INLINE_ROWS)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        actual: Column,
        weight: Column | None = None,
        model: Column | None = None,
        laplace: float = 1.0,
    ) -> NaiveBayes:
        """Fit on rows with a non-null boolean label ``actual``, once per value of ``model`` if given."""
        return cls(level_counts(df, features, actual, weight, model), features, laplace)

    @classmethod
    def fit_out_of_fold(
        cls,
        df: DataFrame,
        features: Sequence[str],
        actual: Column,
        n_folds: int,
        laplace: float = 1.0,
    ) -> NaiveBayes:
        """Fit model 0 on all rows and model k on rows whose ``fold`` is not k, counting each fold only once."""
        fold_counts = level_counts(
            df, features, actual, model=col("fold")
        ).withColumnRenamed("model", "fold")
        counts = expand_training_folds(fold_counts, n_folds).groupBy(
            col("fit").alias("model"), "feature", "level"
        )
        return cls(counts.agg(*class_sums()), features, laplace)

    def prior_log_odds(self, model: int = 0) -> float | None:
        """Return the unsmoothed prior log-odds of the positive class, or None if the model has no rows."""
        if model not in self.class_sizes:
            return None
        log_positives, log_negatives = (
            math.log(size) if size else -math.inf for size in self.class_sizes[model]
        )
        return log_positives - log_negatives

    def priors(self) -> DataFrame:
        """Return the class sizes and positive-class ``prior`` for each model."""
        rows = [
            (model, *sizes, sizes[0] / sum(sizes))
            for model, sizes in self.class_sizes.items()
        ]
        return create_small_df(
            self.counts.sparkSession,
            rows,
            "model int, positives double, negatives double, prior double",
        )

    def with_evidence(self, df: DataFrame, model: Column | None = None) -> DataFrame:
        """Add the ``prior`` log-odds and an ``evidence`` array of per-feature log-likelihood ratios."""
        model_ids = range(max(self.class_sizes, default=0) + 1)
        scoring_df = df.withColumn("_model", lit(0) if model is None else model)
        terms = []
        for feature in self.features:
            level = col(quote_identifier(feature)).cast("string")
            if self._inline is not None:
                terms.append(self._inline_evidence(feature, level, len(model_ids)))
                continue
            lookup_df = self._evidence.where(col("feature") == feature).drop("feature")
            lookup_df = lookup_df.toDF("_model", "_level", f"_term{len(terms)}")
            scoring_df = lookup_join(
                scoring_df.withColumn("_level", level),
                lookup_df,
                ["_model", "_level"],
                "left",
            )
            terms.append(col(f"_term{len(terms)}"))
        return scoring_df.select(
            *map(quote_identifier, df.columns),
            get(
                double_array_literal(map(self.prior_log_odds, model_ids)), "_model"
            ).alias("prior"),
            array(*(coalesce(term, lit(0.0)) for term in terms)).alias("evidence"),
        )

    def _inline_evidence(self, feature: str, level: Column, n_models: int) -> Column:
        evidence_by_level = defaultdict(lambda: [0.0] * n_models)
        for model, feature_name, level_value, evidence in self._inline:
            if feature_name == feature:
                evidence_by_level[level_value][model] = evidence
        return get(
            try_element_at(
                complex_literal(evidence_by_level, "map<string, array<double>>"), level
            ),
            "_model",
        )

    def log_odds(self, excluded_feature: str | None = None) -> Column:
        """Return the log-odds for rows from :meth:`with_evidence`, optionally excluding one feature."""
        terms = (
            f"evidence[{i}]"
            for i, feature in enumerate(self.features)
            if feature != excluded_feature
        )
        return expr(" + ".join(["prior", *terms]))

    def transform(
        self, df: DataFrame, name: str = "probability", model: Column | None = None
    ) -> DataFrame:
        """Add the probability of the positive class under each row's ``model``."""
        return (
            self.with_evidence(df, model)
            .withColumn(name, logistic(self.log_odds()))
            .drop("prior", "evidence")
        )

    def ablation(self, df: DataFrame, actual: Column) -> DataFrame:
        """Compute AUC and log loss on ``df`` for the full model (``dropped`` = 'none') and with each feature dropped.

        Features are conditionally independent in this model, so dropping a term equals refitting without it.
        """
        patterns = df.groupBy(*map(quote_identifier, self.features)).agg(
            count_if(actual).alias("positives"), count_if(~actual).alias("negatives")
        )
        variants = {
            "none": self.log_odds(),
            **{feature: self.log_odds(feature) for feature in self.features},
        }
        scores = explode(
            map_from_arrays(lit(list(variants)), array(*variants.values()))
        )
        counts = (
            self.with_evidence(patterns)
            .select("positives", "negatives", scores.alias("dropped", "threshold"))
            .groupBy("dropped", "threshold")
            .agg(*class_sums())
        )
        n_rows = expr("sum(positives + negatives)")
        total_loss = expr(
            "sum(positives * log1p(exp(-threshold)) + negatives * log1p(exp(threshold)))"
        )
        extra_aggs = [n_rows.alias("n_rows"), (total_loss / n_rows).alias("log_loss")]
        return area_under_roc(counts, ["dropped"], also=extra_aggs).where(
            "auc IS NOT NULL"
        )


def posterior_probability(prior: float, evidence: np.ndarray) -> np.ndarray:
    """Return the positive-class probability for each row of evidence terms, for use inside a task."""
    return (1 + np.tanh((prior + evidence.sum(axis=1)) / 2)) / 2
