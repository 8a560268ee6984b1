"""Telecom customer schema and feature engineering for the naive Bayes and decision tree churn models."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from statloom.functions.categories import (
    any_flag,
    bin_by_edges,
    equal_width_edges,
    keep_levels,
    recode,
)
from statloom.functions.numeric import finite_or_null
from statloom.operators.trees.tree import Features
from statloom.plans.lineage import materialize
from statloom.sources.tables import Table

KEY, LABEL = "customer_id", "churn"
YES, NO = "Yes", "No"

GUARDRAIL_COLUMNS = ("online_security", "online_backup", "tech_support")
STREAMING_COLUMNS = ("streaming_tv", "streaming_movies")
CUSTOMERS = Table(
    "telecom_customers",
    {
        KEY: "string",
        "senior_citizen": "int",
        "partner": "string",
        "tenure": "int",
        **dict.fromkeys(
            (
                "phone_service",
                "multiple_lines",
                "internet_service",
                *GUARDRAIL_COLUMNS,
                *STREAMING_COLUMNS,
            ),
            "string",
        ),
        "contract_type": "string",
        "payment_method": "string",
        "monthly_charges": "double",
        "total_charges": "double",
        LABEL: "string",
    },
)
NUMERIC_COLUMNS = ("tenure", "monthly_charges", "total_charges")
CATEGORICAL_COLUMNS = tuple(
    name for name in CUSTOMERS.columns if name not in (KEY, *NUMERIC_COLUMNS)
)
TREE_FEATURES = Features(
    [name for name in CUSTOMERS.columns if name not in (KEY, LABEL)], NUMERIC_COLUMNS
)

PASSTHROUGH_FEATURES = ("partner", "phone_service", "internet_service", "contract_type")
BAYES_FEATURES = (
    *PASSTHROUGH_FEATURES,
    "senior",
    "tenure_bin",
    "charge_bin",
    "payment",
    "streaming",
    "guardrails",
)

# Tenure bins (in months), labels for the four monthly charge bins, and short labels for the payment methods.
TENURE_EDGES = (0, 12, 24, 48, 72)
TENURE_BANDS = ("New", "Early", "Established", "Loyal")
CHARGE_BANDS = ("Low", "Mid", "High", "Very High")
PAYMENT_LABELS = {
    "Electronic check": "E-Check",
    "Mailed check": "Mailed",
    "Bank transfer (automatic)": "BankAuto",
    "Credit card (automatic)": "CardAuto",
}


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the customers. Rows that share an ID are exact duplicates."""
    return CUSTOMERS.read(spark, data_dir).distinct()


def is_churned() -> Column:
    """Return true for churned customers, false for retained customers, and null for any other label."""
    return keep_levels(col(LABEL), (YES, NO)) == YES


def filter_labelled(customers: DataFrame) -> DataFrame:
    """Keep only customers with a valid churn label."""
    return customers.where(col(LABEL).isin(YES, NO))


def charge_edges(customers: DataFrame) -> list[float]:
    """Compute the inner edges of the equal-width monthly charge bins."""
    low, high = customers.agg(
        F.min(finite_or_null("monthly_charges")),
        F.max(finite_or_null("monthly_charges")),
    ).first()
    return equal_width_edges(low or 0.0, high or 0.0, len(CHARGE_BANDS))[1:-1]


def with_bands(customers: DataFrame, inner_edges: Sequence[float]) -> DataFrame:
    """Add ``tenure_bin`` and ``charge_bin``. Charges outside the fitted range fall into the first or last bin."""
    return customers.withColumns(
        {
            "tenure_bin": bin_by_edges(col("tenure"), TENURE_EDGES, TENURE_BANDS),
            "charge_bin": bin_by_edges(
                finite_or_null("monthly_charges"),
                (-math.inf, *inner_edges, math.inf),
                CHARGE_BANDS,
            ),
        }
    )


def build_bayes_features(
    customers: DataFrame, inner_edges: Sequence[float]
) -> DataFrame:
    """Return the ID, cleaned label and ten categorical features.

    Related services are combined because naive Bayes assumes independent features.
    """
    derived_columns = {
        LABEL: keep_levels(col(LABEL), (YES, NO)),
        "senior": recode(col("senior_citizen"), {0: NO, 1: YES}),
        "payment": recode(col("payment_method"), PAYMENT_LABELS),
        "streaming": any_flag(STREAMING_COLUMNS),
        "guardrails": any_flag(GUARDRAIL_COLUMNS),
    }
    return (
        with_bands(customers, inner_edges)
        .withColumns(derived_columns)
        .select(KEY, LABEL, *BAYES_FEATURES)
    )


def fill_missing_total_charges(customers: DataFrame) -> DataFrame:
    """Fill null ``total_charges`` with 0, as these customers have not been billed yet. NaN remains invalid."""
    return customers.withColumn("total_charges", coalesce("total_charges", lit(0.0)))


def read_tree_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labelled customers with complete tree features, materialized so that deduplication runs only once."""
    customers = fill_missing_total_charges(
        filter_labelled(read_customers(spark, data_dir))
    )
    return materialize(customers.where(TREE_FEATURES.complete()))
