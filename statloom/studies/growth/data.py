"""Schema and train/test splits for the country-level economic indicators."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame

from statloom.functions.numeric import all_finite
from statloom.operators.splits import random_split
from statloom.sources.tables import Table

KEY, TARGET = "row_id", "gdp_growth"
SEED = 555
TRAIN_SHARES = {1: Fraction(11, 15), 2: Fraction(2, 3)}
FOLDS = 10

_INDICATORS_BY_SEX = (
    "contrib_family",
    "emp_agriculture",
    "emp_industry",
    "emp_services",
    "employers",
    "lfpr",
    "own_account",
    "self_emp",
    "unemp_youth",
    "unemployment",
    "vulner_emp",
    "waged_emp",
)
_SHARE_AND_COUNT_INDICATORS = ("pop_0_14", "pop_15_64", "pop_65plus", "rural_pop")
_DEMOGRAPHIC_INDICATORS = (
    "adolescent_fertility",
    "age_dependency",
    "fertility_rate_total",
    "labor_force_total",
    "life_expectancy_female",
    "life_expectancy_male",
    "pop_density",
    "pop_total",
    "population_growth",
    "urban_pct",
    "urban_pop_total",
)
_ECONOMIC_INDICATORS = (
    "gdp_pc_const2005",
    "gdp_pc_ppp",
    "net_trade",
    "export_value_index",
    "export_volume_index",
)
_BUSINESS_INDICATORS = (
    "contract_days",
    "credit_coverage_priv",
    "credit_coverage_pub",
    "credit_info_index",
    "start_business_days",
    "tax_payments",
    "tax_prep_hours",
)
_INFRASTRUCTURE_INDICATORS = (
    "broadband_subs",
    "electricity_access",
    "internet_users",
    "mobile_subs",
    "telephone_lines",
)
INDICATORS = sorted(
    [
        f"{name}_{suffix}"
        for name in _INDICATORS_BY_SEX
        for suffix in ("fem", "male", "total")
    ]
    + [
        f"{name}_{suffix}"
        for name in _SHARE_AND_COUNT_INDICATORS
        for suffix in ("pct", "total")
    ]
    + [
        *_DEMOGRAPHIC_INDICATORS,
        *_ECONOMIC_INDICATORS,
        *_BUSINESS_INDICATORS,
        *_INFRASTRUCTURE_INDICATORS,
    ]
)
NUMERIC_COLUMNS = (TARGET, *INDICATORS)
ECONOMIES = Table(
    "growth_indicators",
    {KEY: "bigint", "country": "string", **dict.fromkeys(NUMERIC_COLUMNS, "double")},
)


def is_complete() -> Column:
    """Return whether the target and all indicators are non-null and finite."""
    return all_finite(NUMERIC_COLUMNS)


def sample_split(economies: DataFrame, split_no: int, seed: int) -> Column:
    """Assign each row to 'train' or 'test' for the given split (1 or 2)."""
    return random_split(
        economies, [KEY], TRAIN_SHARES[split_no], seed, rounding=math.floor
    )
