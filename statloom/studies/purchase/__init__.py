"""Predict purchases from web-shop sessions with k-nearest neighbours, a small decision tree and boosting."""

from statloom.studies.purchase.preparation import (
    session_category_levels,
    session_design_matrix,
    session_downsample,
    session_repeated_folds,
    session_stratified_split,
)
from statloom.studies.purchase.shops import (
    session_stream_profile,
    shop_confusion_metrics,
    shop_purchase_summary,
    shop_quantiles_approx,
    shop_top_sessions,
    shop_traffic_crosstab,
)

__all__ = [
    "session_category_levels",
    "session_design_matrix",
    "session_downsample",
    "session_repeated_folds",
    "session_stratified_split",
    "session_stream_profile",
    "shop_confusion_metrics",
    "shop_purchase_summary",
    "shop_quantiles_approx",
    "shop_top_sessions",
    "shop_traffic_crosstab",
]
