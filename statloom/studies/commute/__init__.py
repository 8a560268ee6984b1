"""Commute mode classification with a random forest and local explanations of its predictions."""

from statloom.studies.commute.data import commute_clean
from statloom.studies.commute.forest import (
    commute_forest_importance,
    commute_forest_votes,
    commute_local_surrogate,
    commute_shapley,
)
from statloom.studies.commute.study import commute_forest_study

__all__ = [
    "commute_clean",
    "commute_forest_importance",
    "commute_forest_study",
    "commute_forest_votes",
    "commute_local_surrogate",
    "commute_shapley",
]
