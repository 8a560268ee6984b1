"""Ingest, join, split and standardise the health data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from statloom.functions.numeric import all_finite, count_not_finite
from statloom.functions.randomness import DEFAULT_SEED
from statloom.plans.frames import collect_bounded, union_tagged
from statloom.plans.joins import lookup_join
from statloom.plans.lineage import materialize
from statloom.sources.csv import ingest_lines, read_lines
from statloom.sources.output import OutputWriter
from statloom.studies.life.data import (
    CSV_HEADERS,
    CSV_LINES,
    HEALTH,
    INDICATORS,
    LABELS,
    PAIR_KEY,
    TARGET,
    UNSEEN,
    TrainingData,
    join_labels,
    with_quartile_split,
)


def health_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Ingest CSV files with verbose headers and varying column order into one typed table.

    Reads lines from the stored table or, if given, from ``csv_dir``, whose file ids and paths are written
    as ``files``. Writes parsed records as ``indicators`` and rejected lines with their reasons as ``quarantine``.
    """
    writer = OutputWriter(spark, "health_csv_ingest", out_dir)
    if csv_dir:
        lines, files = read_lines(spark, csv_dir)
        writer.write("files", files)
    else:
        lines = CSV_LINES.read(spark, data_dir)
    header_mapping = {
        "Country": "country",
        **dict(collect_bounded(CSV_HEADERS.read(spark, data_dir), "known headers")),
    }
    ingest_result = ingest_lines(lines, header_mapping, ["country"], INDICATORS)
    writer.write("quarantine", ingest_result.rejected)
    return writer.write("indicators", ingest_result.records)


def count_rows_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the indicator rows and label rows for each country."""
    tables = {"indicator": HEALTH, "label": LABELS}
    countries = union_tagged(
        {
            side: table.read(spark, data_dir).select("country")
            for side, table in tables.items()
        },
        "side",
    )
    return countries.groupBy("country").agg(
        *(count_if(col("side") == side).alias(f"n_{side}_rows") for side in tables)
    )


def find_unmatched_countries(counts: DataFrame) -> DataFrame:
    """Filter the output of :func:`count_rows_by_country` to countries missing from either side of the join."""
    return counts.where("n_indicator_rows = 0 OR n_label_rows = 0")


def life_label_join(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join life expectancy to the indicators and report the join fan-out per country.

    Writes the full table as ``joined`` and the countries dropped from either side as ``unmatched_countries``.
    """
    writer = OutputWriter(spark, "life_label_join", out_dir)
    counts = materialize(count_rows_by_country(spark, data_dir))
    writer.write("unmatched_countries", find_unmatched_countries(counts))
    joined = writer.write(
        "joined",
        join_labels(spark, data_dir).select(*PAIR_KEY, "country", TARGET, *INDICATORS),
    )
    fanout_df = counts.selectExpr(
        "country", "n_indicator_rows * n_label_rows AS n_pairs"
    ).where("n_pairs > 1")
    pairs = joined.select(
        *PAIR_KEY, "country", TARGET, count_not_finite(INDICATORS).alias("n_missing")
    )
    return (
        lookup_join(pairs, fanout_df, ["country"], "left")
        .fillna(1, "n_pairs")
        .select(*pairs.columns, "n_pairs")
    )


def life_quantile_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split the labelled countries 80/20, stratified by life-expectancy quartile."""
    labelled_df = (
        join_labels(spark, data_dir)
        .where(all_finite([TARGET]))
        .select(*PAIR_KEY, TARGET)
    )
    return with_quartile_split(materialize(labelled_df), seed)


def life_preprocess(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute, log-transform and standardise the indicators for both labelled and unseen countries.

    The preprocessing statistics are fitted on labelled countries only and written as ``preparation``.
    """
    training = TrainingData.read(spark, data_dir)
    OutputWriter(spark, "life_preprocess", out_dir).write(
        "preparation", training.preparation.table(spark)
    )
    unseen = UNSEEN.read(spark, data_dir).selectExpr(
        "row_id", "-1L AS label_row_id", f"double(NULL) AS {TARGET}", *INDICATORS
    )
    return union_tagged(
        {"train": training.rows, "unseen": training.preparation.transform(unseen)},
        "source",
    )
