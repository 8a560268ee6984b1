"""Sweep-line union and intersection of inclusive integer intervals ``[first, last]`` within each group."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit


def find_covered_runs(
    intervals: DataFrame, group_cols: Sequence[str], min_depth: int
) -> DataFrame:
    """Return each group's maximal runs ``[first, last]`` where the total interval weight is at least ``min_depth``."""
    return runs_with_min_depth(
        compute_depth_changes(intervals, group_cols), group_cols, min_depth
    )


def intersect_runs(*runs: DataFrame) -> DataFrame:
    """Intersect several sets of disjoint runs per ``doc_id``."""
    weighted_runs = reduce(DataFrame.unionByName, runs).withColumn("weight", lit(1))
    return find_covered_runs(weighted_runs.repartition("doc_id"), ["doc_id"], len(runs))


def compute_depth_changes(intervals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the position (``place``), delta (``step``) and new total (``cover``) of each group's weight changes."""
    deltas = intervals.selectExpr(
        *group_cols, "stack(2, first, weight, last + 1, -weight) AS (place, step)"
    )
    deltas = (
        deltas.groupBy(*group_cols, "place")
        .agg(F.sum("step").alias("step"))
        .where("step != 0")
    )
    return deltas.withColumn(
        "cover", F.sum("step").over(Window.partitionBy(*group_cols).orderBy("place"))
    )


def runs_with_min_depth(
    depth_changes: DataFrame, group_cols: Sequence[str], min_depth: int
) -> DataFrame:
    """Compute :func:`find_covered_runs` from the output of :func:`compute_depth_changes`.

    The depth changes can be persisted and reused for several values of ``min_depth``.
    """
    boundaries = depth_changes.where(
        f"(cover >= {min_depth}) != (cover - step >= {min_depth})"
    )
    runs = boundaries.withColumn(
        "last", lead("place").over(Window.partitionBy(*group_cols).orderBy("place")) - 1
    )
    return runs.where(col("cover") >= min_depth).select(
        *group_cols, col("place").alias("first"), "last"
    )
