"""Schema and cleaning for the commute survey responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from statloom.functions.categories import keep_levels
from statloom.functions.text import parse_number
from statloom.operators.reshape import unpivot_categorical
from statloom.sources.output import OutputWriter
from statloom.sources.tables import Table

KEY, LABEL = "trip_id", "travel_mode"
PUBLIC_TRANSPORT, CAR = 0, 1

TIME_COLUMNS = ("time_pt", "time_car", "time_ratio")
FLAG_COLUMNS = (
    "one_transfer",
    "mult_transfer",
    "walk_500",
    "wait_5",
    "high_freq",
    "dist_20",
    "high_inc",
    "high_ed",
    "woman",
)
FEATURES = (*TIME_COLUMNS, *FLAG_COLUMNS, "age")
TRIPS = Table(
    "commute_trips",
    {
        KEY: "bigint",
        LABEL: "int",
        **dict.fromkeys(TIME_COLUMNS, "string"),
        **dict.fromkeys(FLAG_COLUMNS, "int"),
        "age": "int",
    },
)


def clean_trips(raw_df: DataFrame) -> DataFrame:
    """Parse times as numbers, set unknown modes to null and fill missing ``walk_500`` with 0. No rows are dropped."""
    parsed_times = {
        name: parse_number(col(name), decimal_comma=True) for name in TIME_COLUMNS
    }
    mode = keep_levels(col(LABEL), (PUBLIC_TRANSPORT, CAR))
    return raw_df.withColumns({LABEL: mode, **parsed_times}).fillna(0, "walk_500")


def unreadable_times(raw_df: DataFrame) -> DataFrame:
    """Count the null, non-null and unparseable values in each time column."""
    raw_value = col("level")
    return (
        unpivot_categorical(raw_df, TIME_COLUMNS)
        .groupBy("column_name")
        .agg(
            count_if(raw_value.isNull()).alias("n_missing"),
            count(raw_value).alias("n_texts"),
            (
                count(raw_value) - count(parse_number(raw_value, decimal_comma=True))
            ).alias("n_unreadable"),
        )
    )


def commute_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert raw survey responses with decimal commas into a typed table.

    Writes the table as ``trips`` and the counts of invalid time values as ``unreadable_times``.
    """
    writer = OutputWriter(spark, "commute_clean", out_dir)
    raw_df = TRIPS.read(spark, data_dir)
    writer.write("unreadable_times", unreadable_times(raw_df))
    return writer.write("trips", clean_trips(raw_df))
