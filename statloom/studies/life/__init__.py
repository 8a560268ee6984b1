"""Predict life expectancy from health indicators with stepwise selection, PCA and elastic net."""

from statloom.studies.life.exploration import (
    health_histograms,
    health_outliers,
    health_permute_columns,
    life_bootstrap_means,
    life_collinear_features,
    life_pca_bootstrap,
    life_pca_permutation_test,
    life_pca_scores,
    life_top_loadings,
)
from statloom.studies.life.preparation import (
    health_csv_ingest,
    life_label_join,
    life_preprocess,
    life_quantile_split,
)
from statloom.studies.life.regression import (
    life_elastic_net,
    life_elastic_net_search,
    life_interaction_ols,
    life_ols_cross_validation,
    life_residual_profile,
    life_stepwise_aic,
)
from statloom.studies.life.study import life_expectancy_scoring, life_expectancy_study

__all__ = [
    "health_csv_ingest",
    "health_histograms",
    "health_outliers",
    "health_permute_columns",
    "life_bootstrap_means",
    "life_collinear_features",
    "life_elastic_net",
    "life_elastic_net_search",
    "life_expectancy_scoring",
    "life_expectancy_study",
    "life_interaction_ols",
    "life_label_join",
    "life_ols_cross_validation",
    "life_pca_bootstrap",
    "life_pca_permutation_test",
    "life_pca_scores",
    "life_preprocess",
    "life_quantile_split",
    "life_residual_profile",
    "life_stepwise_aic",
    "life_top_loadings",
]
