"""GDP growth modelling with least squares and penalised regression."""

from statloom.studies.growth.classification import (
    growth_class_study,
    growth_logistic_ridge,
)
from statloom.studies.growth.exploration import (
    growth_correlation_matrix,
    growth_feature_trends,
    growth_moments,
    growth_normal_qq,
    growth_outliers,
    growth_sample_split,
)
from statloom.studies.growth.regression import (
    growth_lasso_cv,
    growth_lasso_path,
    growth_ols_influence,
    growth_ols_models,
    growth_residual_normality,
    growth_vif,
)
from statloom.studies.growth.study import growth_regression_study

__all__ = [
    "growth_class_study",
    "growth_correlation_matrix",
    "growth_feature_trends",
    "growth_lasso_cv",
    "growth_lasso_path",
    "growth_logistic_ridge",
    "growth_moments",
    "growth_normal_qq",
    "growth_ols_influence",
    "growth_ols_models",
    "growth_outliers",
    "growth_regression_study",
    "growth_residual_normality",
    "growth_sample_split",
    "growth_vif",
]
