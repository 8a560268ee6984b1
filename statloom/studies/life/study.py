"""End-to-end life-expectancy study and the scoring job for new countries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, col, lit, when

from statloom.functions.numeric import count_not_finite
from statloom.functions.randomness import DEFAULT_SEED
from statloom.operators.linear import (
    LinearModel,
    coefficient_tests,
    predict_per_model,
    rank_coefficients,
)
from statloom.operators.metrics import regression_metrics
from statloom.operators.preparation import Preprocessor
from statloom.operators.profile import missing_counts
from statloom.operators.resampling import REPLICATES
from statloom.operators.splits import held_out_rows, training_rows
from statloom.operators.stability import bootstrap_intervals, permutation_test
from statloom.plans.lineage import materialize
from statloom.sources.output import OutputWriter
from statloom.studies.life.data import (
    HEALTH,
    INDICATORS,
    PAIR_KEY,
    TARGET,
    UNSEEN,
    TrainingData,
    load_labelled_pairs,
    with_quartile_split,
)
from statloom.studies.life.exploration import (
    health_histograms,
    health_outliers,
    life_collinear_features,
    top_loadings,
)
from statloom.studies.life.preparation import (
    count_rows_by_country,
    find_unmatched_countries,
)
from statloom.studies.life.regression import (
    CHOSEN_ALPHA,
    CHOSEN_PENALTY,
    fit_comparison_models,
    fit_elastic_net_model,
    residual_diagnostics,
    tune_elastic_net,
    fit_stepwise_model,
    cross_validate_stepwise,
)


def life_expectancy_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    replicates: int = REPLICATES,
) -> DataFrame:
    """Compare stepwise, principal component and tuned elastic net regression on held-out countries.

    Preprocessing, feature selection and tuning are fitted on training rows only. Returns each model's prediction
    for every labelled country, and writes the diagnostics and the elastic net predictions for unseen countries.
    """
    writer = OutputWriter(spark, "life_expectancy_study", out_dir)
    unseen = UNSEEN.read(spark, data_dir)
    labelled_df = materialize(
        with_quartile_split(load_labelled_pairs(spark, data_dir), seed)
    )
    training = TrainingData.of(training_rows(labelled_df))
    search = tune_elastic_net(training, seed)
    alpha, penalty = search.setting() if search else (CHOSEN_ALPHA, CHOSEN_PENALTY)
    models = fit_comparison_models(training, alpha, penalty)

    is_elastic_net = col("model") == "elastic_net"
    predictions = predict_per_model(
        training.preparation.transform(labelled_df, undefined=0.0),
        models,
        [*PAIR_KEY, TARGET, "split"],
    )
    param_cols = (
        when(is_elastic_net, alpha).alias("alpha"),
        when(is_elastic_net, penalty).alias("lambda"),
    )
    result = writer.write(
        "predictions",
        predictions.select(
            "model", *PAIR_KEY, TARGET, "split", *param_cols, "predicted"
        ),
    )

    writer.write_all(
        eigenvalue_permutation_limits=lambda: permutation_test(
            training.rows, PAIR_KEY, training.components, replicates, seed=seed
        ),
        eigenvalue_bootstrap_limits=lambda: bootstrap_intervals(
            training.rows, PAIR_KEY, training.components, replicates, seed
        ),
        stepwise_fold_errors=lambda: cross_validate_stepwise(training, seed)[1],
        residual_diagnostics=lambda: residual_diagnostics(training.rows, models),
        outliers=lambda: health_outliers(spark, data_dir, writer.folder),
        histograms=lambda: health_histograms(spark, data_dir),
        strong_correlations=lambda: life_collinear_features(spark, data_dir),
        unmatched_countries=lambda: find_unmatched_countries(
            count_rows_by_country(spark, data_dir)
        ),
        missing_values=lambda: missing_counts(HEALTH.read(spark, data_dir)),
        unseen_predictions=lambda: _score(
            unseen, training.preparation, models.get("elastic_net")
        ),
        stepwise_coefficients=coefficient_tests(spark, fit_stepwise_model(training)),
        top_loadings=top_loadings(spark, training.components),
        net_coefficients=rank_coefficients(spark, models).where(
            is_elastic_net & col("position").isNotNull()
        ),
        test_metrics=regression_metrics(
            held_out_rows(result), TARGET, "predicted", ["model"]
        ),
    )
    return result


def life_expectancy_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    alpha: float = CHOSEN_ALPHA,
    penalty: float = CHOSEN_PENALTY,
) -> DataFrame:
    """Fit the elastic net on all labelled countries and predict life expectancy for the unseen ones.

    Fails before fitting if the scoring data is missing an indicator column. ``n_filled`` and
    ``n_undefined`` count the imputed inputs for each prediction. Writes ``predictions`` rounded
    to one decimal place, along with the ``preparation`` statistics and model ``coefficients``.
    """
    unseen = UNSEEN.read(spark, data_dir)
    training = TrainingData.read(spark, data_dir)
    models = fit_elastic_net_model(training, alpha, penalty)
    scored = _score(unseen, training.preparation, models.get("elastic_net"))
    OutputWriter(spark, "life_expectancy_scoring", out_dir).write_all(
        predictions=scored.select(
            "row_id", "country", bround("predicted", 1).alias("life_expectancy")
        ),
        preparation=training.preparation.table(spark),
        coefficients=rank_coefficients(spark, models),
    )
    return scored


def _score(
    df: DataFrame, preprocessor: Preprocessor, model: LinearModel | None
) -> DataFrame:
    preprocessed_df = preprocessor.transform(
        df.withColumn("n_filled", count_not_finite(INDICATORS))
    )
    mean_imputed_df = preprocessed_df.withColumn(
        "n_undefined", count_not_finite(INDICATORS)
    ).fillna(0.0, INDICATORS)
    prediction_col = model.column() if model else lit(None).cast("double")
    return mean_imputed_df.select(
        "row_id",
        "country",
        prediction_col.alias("predicted"),
        "n_filled",
        "n_undefined",
    )
