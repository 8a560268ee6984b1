"""Distributed row numbers and running sums that avoid single-task sorts.

A standard window sends each group to a single task. This module instead range-partitions rows by sort order in
one shuffle, accumulates within each partition, and adds the totals of preceding partitions as offsets. The
partitions are materialized because Spark resamples the range boundaries on every evaluation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from statloom.functions.literals import complex_literal
from statloom.plans.joins import LookupTable
from statloom.plans.lineage import materialize

WINDOW_ROWS = 250_000
RANGE_ID_COLUMN = "_range"


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "position",
    partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """Return ``df`` with 1-based row numbers, along with its row count. ``order_by`` must have no ties.

    Every partition of the result holds consecutive row numbers in ascending order.
    """
    sorted_df = materialize(_range_partition_and_sort(df, order_by, partitions))
    partition_stats = sorted(
        sorted_df.groupBy("_partition").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    n_rows = 0
    for partition_id, first_row_id, size in partition_stats:
        offsets[partition_id] = n_rows + 1 - first_row_id
        n_rows += size
    row_number = (
        col("_serial") + complex_literal(offsets, "array<bigint>")[col("_partition")]
    )
    return sorted_df.withColumn(name, row_number).drop("_partition", "_serial"), n_rows


def with_group_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_by: Sequence[str],
    name: str = "position",
    size: str = "n_rows",
) -> DataFrame:
    """Add the group size and a 1-based row number within each group, ordered by ``order_by``."""
    counts_df = _range_partition_and_sort(df, [*group_by, *order_by]).selectExpr(
        "*", "1 AS _one", "_serial AS running__one"
    )
    numbered_df = _carry_across_ranges(counts_df, ["_one"], group_by)
    return numbered_df.withColumnsRenamed(
        {"running__one": name, "total__one": size}
    ).drop("_one", RANGE_ID_COLUMN)


def with_running_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sums: Sequence[str],
    group_by: Sequence[str] = (),
    max_group_size: int | None = None,
    keep_range: bool = False,
) -> DataFrame:
    """Add per-group ``running_x`` (including the current row) and ``total_x`` for each integer column x in ``sums``.

    Pass ``max_group_size`` if known, so that a standard window can be used when every group fits in a task.
    ``keep_range`` retains ``RANGE_ID_COLUMN``, which splits groups into ranges that each fit in a task.
    """
    if group_by and max_group_size is not None and max_group_size <= WINDOW_ROWS:
        group_window = (
            Window.partitionBy(RANGE_ID_COLUMN)
            if keep_range
            else Window.partitionBy(*group_by)
        )
        running_window = group_window.orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sums_df = df.withColumn(RANGE_ID_COLUMN, struct(*group_by)).select(
            "*",
            *(
                F.sum(column).over(group_window).alias(f"total_{column}")
                for column in sums
            ),
            *(
                F.sum(column).over(running_window).alias(f"running_{column}")
                for column in sums
            ),
        )
    else:
        sums_df = _carry_across_ranges(
            _sum_within_ranges(
                _range_partition_and_sort(df, [*group_by, *order_by]), sums
            ),
            sums,
            group_by,
        )
    return sums_df if keep_range else sums_df.drop(RANGE_ID_COLUMN)


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str], partitions: int | None = None
) -> DataFrame:
    partitioned_df = (
        df.repartitionByRange(partitions, *order_by)
        if partitions
        else df.repartitionByRange(*order_by)
    )
    id_exprs = (
        "spark_partition_id() AS _partition",
        "monotonically_increasing_id() AS _serial",
    )
    return partitioned_df.sortWithinPartitions(*order_by).selectExpr("*", *id_exprs)


def _sum_within_ranges(sorted_df: DataFrame, sums: Sequence[str]) -> DataFrame:
    """Compute running sums within each partition in its existing order. A window would require a second shuffle."""

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = dict.fromkeys(sums, 0)
        for batch in batches:
            for column in sums:
                running_sum = totals[column] + batch[column].to_numpy().cumsum(
                    dtype="int64"
                )
                totals[column] = running_sum[-1]
                batch = batch.append_column(f"running_{column}", pa.array(running_sum))
            yield batch

    placeholder_exprs = (f"bigint(NULL) AS running_{column}" for column in sums)
    return sorted_df.mapInArrow(
        accumulate, sorted_df.selectExpr("*", *placeholder_exprs).schema
    )


def _carry_across_ranges(
    df: DataFrame, sums: Sequence[str], group_by: Sequence[str]
) -> DataFrame:
    """Convert per-partition running sums into per-group running sums and totals."""
    df = materialize(df).withColumn(RANGE_ID_COLUMN, struct(*group_by, "_partition"))
    range_totals_df = df.groupBy(RANGE_ID_COLUMN).agg(
        *(F.sum(column).alias(column) for column in sums),
        *(
            expr(f"max_by(running_{column}, _serial) AS last_{column}")
            for column in sums
        ),
    )
    # Each group has at most one range per partition, so this window stays small regardless of group size.
    group_window = Window.partitionBy(
        col(RANGE_ID_COLUMN).withField("_partition", lit(0))
    )
    running_window = group_window.orderBy(f"{RANGE_ID_COLUMN}._partition")
    offsets_df = range_totals_df.select(
        RANGE_ID_COLUMN,
        *(F.sum(column).over(group_window).alias(f"total_{column}") for column in sums),
        *(
            (F.sum(column).over(running_window) - col(f"last_{column}")).alias(
                f"shift_{column}"
            )
            for column in sums
        ),
    )
    adjusted_sums = {
        f"running_{column}": col(f"running_{column}") + col(f"shift_{column}")
        for column in sums
    }
    joined_df = LookupTable.of(offsets_df, [RANGE_ID_COLUMN]).join(df, balanced=True)
    return joined_df.withColumns(adjusted_sums).drop(
        "_partition", "_serial", *(f"shift_{column}" for column in sums)
    )
