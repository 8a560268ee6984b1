"""Per-shop reports. Sessions can be heavily skewed by shop, so no report processes a whole shop in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, count_if

from statloom.functions.numeric import all_finite, finite_or_null, safe_divide
from statloom.functions.text import percent_label
from statloom.operators.metrics import classifier_comparison
from statloom.operators.profile import crosstab
from statloom.operators.quantiles import approximate_quartiles, grouped_quantiles
from statloom.operators.ranking import top_n_with_ties
from statloom.sources.output import OutputWriter
from statloom.streaming.sinks import upsert_stream
from statloom.studies.purchase.data import (
    KEY,
    LEAKY_FEATURE,
    MEASURES,
    SESSIONS,
    SHOP,
    filter_labelled,
    is_purchase,
)


def _class_counts() -> list[Column]:
    n_labelled = count(is_purchase())
    n_purchases = count_if(is_purchase())
    return [
        count("*").alias("n_sessions"),
        n_labelled.alias("n_labelled"),
        n_purchases.alias("n_purchases"),
        safe_divide(n_purchases, n_labelled).alias("purchase_rate"),
    ]


def shop_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise class balance, positive class weight and engagement metrics per shop."""
    sessions = SESSIONS.read(spark, data_dir)
    totals = sessions.groupBy(SHOP).agg(
        *_class_counts(), avg(finite_or_null("exit_rates")).alias("mean_exit_rate")
    )
    medians = grouped_quantiles(
        sessions, "product_related_duration", [SHOP], {"median_product_duration": 0.5}
    )
    n_labelled = col("n_labelled")
    n_purchases = col("n_purchases")
    return totals.join(medians, SHOP, "left").select(
        SHOP,
        "n_sessions",
        n_labelled,
        n_purchases,
        "purchase_rate",
        safe_divide(n_labelled - n_purchases, n_purchases).alias("positive_weight"),
        percent_label(n_purchases, n_labelled).alias("rate_label"),
        "mean_exit_rate",
        "median_product_duration",
    )


def shop_traffic_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions by shop and traffic source, filling missing combinations with 0."""
    return crosstab(
        SESSIONS.read(spark, data_dir), SHOP, "traffic_type"
    ).withColumnRenamed("n_rows", "n_sessions")


def shop_top_sessions(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return each shop's ``top_n`` sessions by product page count, including ties."""
    sessions = SESSIONS.read(spark, data_dir).select(KEY, SHOP, "product_related")
    return top_n_with_ties(sessions, [SHOP], "product_related", KEY, top_n).select(
        *sessions.columns, "place", "is_best"
    )


def shop_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each measure per shop, using sketches with a relative rank error of at most 0.001."""
    quartiles = approximate_quartiles(SESSIONS.read(spark, data_dir), MEASURES, [SHOP])
    return quartiles.withColumnRenamed("column_name", "measure")


def shop_confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-shop classification metrics for predicting a purchase from a positive page value alone."""
    sessions = filter_labelled(SESSIONS.read(spark, data_dir)).where(
        all_finite([LEAKY_FEATURE])
    )
    return classifier_comparison(
        sessions, is_purchase(), col(LEAKY_FEATURE) > 0, LEAKY_FEATURE, [SHOP]
    )


def session_stream_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally aggregate class balance and sparsity per shop and day from the session stream.

    There is no watermark, so late sessions are never dropped; the state holds one row per shop and day.
    Rerun with the same ``out_dir`` to process new files and upsert the results into ``shop_days``.
    """
    day = coalesce("started_at", "logged_at").cast("date").alias("day")
    profile = (
        SESSIONS.read_stream(spark, data_dir, files_per_batch)
        .groupBy(SHOP, day)
        .agg(
            *_class_counts(),
            avg((finite_or_null(LEAKY_FEATURE) == 0).cast("double")).alias(
                "zero_share"
            ),
            avg(finite_or_null("exit_rates")).alias("mean_exit_rate"),
        )
    )
    return upsert_stream(
        profile,
        OutputWriter(spark, "session_stream_profile", out_dir),
        "shop_days",
        [SHOP, "day"],
    )
