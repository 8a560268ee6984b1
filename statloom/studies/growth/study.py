"""End-to-end penalised regression study of economic growth."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count

from statloom.operators.describe import histograms, residual_profile
from statloom.operators.linear import predict_per_model, rank_coefficients
from statloom.operators.metrics import regression_metrics
from statloom.operators.moments import Fold, Moments, fold_moments
from statloom.operators.penalized import (
    SEARCH_RESULT_SCHEMA,
    PenaltySearch,
    elastic_net,
    search_elastic_net,
)
from statloom.operators.profile import missing_counts, row_usage
from statloom.operators.splits import held_out_rows, random_folds, training_rows
from statloom.plans.frames import create_small_df, union_tagged
from statloom.plans.lineage import materialize
from statloom.sources.output import OutputWriter
from statloom.studies.growth.data import (
    ECONOMIES,
    FOLDS,
    INDICATORS,
    KEY,
    SEED,
    TARGET,
    is_complete,
    sample_split,
)
from statloom.studies.growth.exploration import (
    growth_correlation_matrix,
    growth_moments,
)
from statloom.studies.growth.regression import (
    Baselines,
    growth_lasso_cv,
    growth_lasso_path,
)

REPEATS = 5
HISTOGRAM_BINS = 30
NET_ALPHAS = np.linspace(0.0001, 1, 10)
# Penalty grid in target standard deviations, from near-total shrinkage (even for ridge) to almost none.
RELATIVE_PENALTIES = np.geomspace(100, 1e-4, 100)


def growth_regression_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Predict growth from all indicators with ridge and elastic net, at the minimum-error and 1-SE penalties.

    Returns the 'ridge_min', 'ridge_1se', 'net_min' and 'net_1se' predictions for every complete row.
    Also writes the data profile, the least-squares and lasso baselines, and the test metrics.
    """
    writer = OutputWriter(spark, "growth_regression_study", out_dir)
    raw_df = ECONOMIES.read(spark, data_dir)
    economies = materialize(raw_df.where(is_complete()))
    economies = economies.withColumn("split", sample_split(economies, 1, seed))
    train_df = training_rows(economies)
    fold_cols = random_folds(train_df, [KEY], FOLDS, seed, repeats=REPEATS)
    moments, folds = fold_moments(train_df, [*INDICATORS, TARGET], fold_cols)

    searches = _search_penalties(spark, moments, folds) if folds else {}
    model_params = {
        f"{name}_{rule}": search.setting(rule)
        for name, search in searches.items()
        for rule in ("min", "1se")
    }
    models = {
        name: elastic_net(moments, TARGET, INDICATORS, *params)
        for name, params in model_params.items()
    }
    params_df = create_small_df(
        spark,
        [(name, *params) for name, params in model_params.items()],
        "model string, alpha double, lambda double",
    )
    predictions = predict_per_model(economies, models, [KEY, TARGET, "split"]).join(
        broadcast(params_df), "model"
    )
    result = writer.write(
        "predictions",
        predictions.select(
            "model", KEY, TARGET, "split", "alpha", "lambda", "predicted"
        ),
    )

    baselines = Baselines.fit(spark, data_dir)
    empty_results = create_small_df(spark, [], SEARCH_RESULT_SCHEMA)
    cv_results = {
        name: searches[name].table(spark) if searches else empty_results
        for name in ("ridge", "net")
    }
    writer.write_all(
        lasso_cross_validation=lambda: growth_lasso_cv(
            spark, data_dir, writer.folder, seed
        ),
        lasso_path=lambda: growth_lasso_path(spark, data_dir),
        descriptive_statistics=lambda: growth_moments(spark, data_dir),
        correlations=lambda: growth_correlation_matrix(spark, data_dir),
        missing_values=lambda: missing_counts(raw_df),
        least_squares_influence=baselines.influence,
        growth_histogram=lambda: histograms(raw_df, [TARGET], HISTOGRAM_BINS),
        least_squares_residuals=lambda: _residual_quantiles(baselines),
        least_squares_tests=baselines.tests,
        refused_models=baselines.refusals,
        repeated_countries=raw_df.groupBy("country")
        .agg(count("*").alias("n_rows"))
        .where("n_rows > 1"),
        rows_left_out=row_usage(raw_df, is_complete()),
        cross_validation=union_tagged(cv_results, "family"),
        coefficients=rank_coefficients(spark, models),
        test_metrics=regression_metrics(
            held_out_rows(result), TARGET, "predicted", ["model"]
        ),
    )
    return result


def _residual_quantiles(baselines: Baselines) -> DataFrame:
    fitted_df = baselines.influence().selectExpr(
        "model", KEY, "fitted", f"fitted + residual AS {TARGET}"
    )
    return residual_profile(materialize(fitted_df), TARGET, [KEY], HISTOGRAM_BINS)


def _search_penalties(
    spark: SparkSession, moments: Moments, folds: list[Fold]
) -> dict[str, PenaltySearch]:
    penalties = (moments.sd[-1] or 1.0) * RELATIVE_PENALTIES
    first_repeat = [fold for fold in folds if fold.repeat == 1]
    return {
        "ridge": search_elastic_net(
            spark, first_repeat, TARGET, INDICATORS, [0.0], penalties
        ),
        "net": search_elastic_net(
            spark, folds, TARGET, INDICATORS, NET_ALPHAS, penalties, root=True
        ),
    }
