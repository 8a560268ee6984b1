"""Top-N rows per group, and lead (next-row) values within a series."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lead, struct

from statloom.plans.joins import lookup_join


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows of each group.

    Spark also applies the limit before the shuffle, so a large group is never sent in full to one task.
    """
    if not by:
        return df.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("_place", row_number).where(col("_place") <= n).drop("_place")


def top_n_with_ties(
    df: DataFrame, by: Sequence[str], value_col: str, key: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group by descending value, including ties, with their rank in ``place``.

    Ranks are computed from value counts, since any number of rows may tie. ``is_best`` flags the
    top-ranked row with the lowest key.
    """
    non_null_df = df.where(col(value_col).isNotNull())
    counts_df = non_null_df.groupBy(*by, value_col).agg(
        count("*").alias("_n"), F.min(key).alias("_first")
    )
    n_preceding = F.sum("_n").over(
        Window.partitionBy(*by).orderBy(desc(value_col))
    ) - col("_n")
    top_values_df = top_n_per_group(counts_df, by, [desc(value_col)], n).withColumn(
        "place", n_preceding + 1
    )
    ranked_df = lookup_join(
        non_null_df, top_values_df.where(col("place") <= n), [*by, value_col]
    )
    rank_cols = {
        "place": col("place").cast("int"),
        "is_best": (col("place") == 1) & (col(key) == col("_first")),
    }
    return ranked_df.withColumns(rank_cols).drop("_n", "_first")


def with_lead(
    df: DataFrame,
    series_cols: Sequence[str],
    time_col: str,
    period: Column | None,
    aliases: Mapping[str, str],
) -> DataFrame:
    """Add columns from the next row of each series, named by ``aliases``; they are null on a series' last row.

    Times must be unique within a series. If a series may be too large for one task, pass ``period`` to split
    it into smaller window partitions; ``period`` must be non-decreasing in time. The last row of each partition
    then gets its lead values from a table of the partitions' first rows.
    """
    if period is None:
        window = Window.partitionBy(*series_cols).orderBy(time_col)
        return df.withColumns(
            {alias: lead(source).over(window) for source, alias in aliases.items()}
        )
    partition_cols = [*series_cols, "_period"]
    payload = struct(col(time_col).alias("_time"), *aliases)
    period_df = df.withColumn("_period", period)
    first_rows_df = period_df.groupBy(partition_cols).agg(F.min(payload).alias("first"))
    next_period_df = first_rows_df.select(
        *partition_cols,
        lead("first")
        .over(Window.partitionBy(*series_cols).orderBy("_period"))
        .alias("_next"),
    )
    lead_in_period = lead(payload).over(
        Window.partitionBy(partition_cols).orderBy(time_col)
    )
    joined_df = period_df.join(next_period_df, partition_cols).withColumn(
        "_next", coalesce(lead_in_period, "_next")
    )
    return joined_df.select(
        *df.columns,
        *(col("_next")[source].alias(alias) for source, alias in aliases.items()),
    )
