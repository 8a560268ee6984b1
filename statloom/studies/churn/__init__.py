"""Customer churn prediction with naive Bayes and decision trees."""

from statloom.studies.churn.bayes import (
    churn_bayes_scores,
    churn_bayes_stream_update,
    churn_feature_ablation,
    churn_local_surrogate,
    churn_oof_threshold,
    churn_shapley,
    churn_threshold_sweep,
)
from statloom.studies.churn.bayes_study import (
    churn_bayes_study,
    churn_bayes_uncertainty,
    churn_split_stability,
)
from statloom.studies.churn.preparation import (
    churn_association_screen,
    churn_features,
    churn_histograms,
    churn_level_frequencies,
    churn_numeric_correlations,
    churn_smoothed_oversample,
    churn_upsample,
)

__all__ = [
    "churn_association_screen",
    "churn_bayes_scores",
    "churn_bayes_stream_update",
    "churn_bayes_study",
    "churn_bayes_uncertainty",
    "churn_feature_ablation",
    "churn_features",
    "churn_histograms",
    "churn_level_frequencies",
    "churn_local_surrogate",
    "churn_numeric_correlations",
    "churn_oof_threshold",
    "churn_shapley",
    "churn_smoothed_oversample",
    "churn_split_stability",
    "churn_threshold_sweep",
    "churn_upsample",
]
