"""Schema and feature definitions for completed web-shop sessions."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from statloom.operators.trees.tree import Features
from statloom.sources.tables import Table

KEY = "session_id"
SHOP = "shop_id"
LABEL = "revenue"
TRAIN_SHARE = Fraction(7, 10)
FOLDS, REPEATS = 5, 3

_MEASURE_TYPES = {
    "administrative": "int",
    "administrative_duration": "double",
    "informational": "int",
    "informational_duration": "double",
    "product_related": "int",
    "product_related_duration": "double",
    **dict.fromkeys(
        ("bounce_rates", "exit_rates", "page_values", "special_day"), "double"
    ),
}
_CATEGORY_TYPES = {
    "visit_month": "string",
    **dict.fromkeys(
        ("operating_system", "browser", "region_code", "traffic_type"), "int"
    ),
    "visitor_type": "string",
    "weekend": "boolean",
}
SESSIONS = Table(
    "shop_sessions",
    {
        KEY: "bigint",
        SHOP: "bigint",
        "started_at": "timestamp_ntz",
        "logged_at": "timestamp_ntz",
        **_MEASURE_TYPES,
        **_CATEGORY_TYPES,
        LABEL: "boolean",
    },
)
MEASURES = tuple(_MEASURE_TYPES)
CATEGORIES = tuple(_CATEGORY_TYPES)
FEATURES = Features((*MEASURES, *CATEGORIES), MEASURES)

# Page value is derived from later purchases, so it leaks the target and is unavailable during a session.
LEAKY_FEATURE = "page_values"
REAL_TIME_MEASURES = tuple(name for name in MEASURES if name != LEAKY_FEATURE)


def is_purchase() -> Column:
    """Return the label column: true for a purchase, false for no purchase, null if the outcome is unknown."""
    return col(LABEL)


def filter_labelled(sessions: DataFrame) -> DataFrame:
    """Return the sessions with a non-null label."""
    return sessions.where(is_purchase().isNotNull())
