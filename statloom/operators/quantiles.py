"""Exact quantiles without sorting a column or collecting its values on one node.

Spark's ``percentile`` and ``median`` gather every distinct value of a group in a single task.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, expr, floor, when

from statloom.functions.literals import quote_identifier
from statloom.functions.numeric import finite_or_null
from statloom.operators.reshape import unpivot_numeric
from statloom.plans.frames import collect_bounded, create_small_df
from statloom.plans.ordering import with_running_sums

BUCKETS_PER_DOUBLING = 16
PARTS_PER_PASS = 16_384
MAX_INITIAL_BUCKETS = 2_000_000


class OrderStatistics(NamedTuple):
    """The number of values in each group, and the value at each requested (group, rank)."""

    sizes: dict[str, int]
    values: dict[tuple[str, int], Any]


class _RankBucket(NamedTuple):
    """A value range known to contain a target rank, with the ranks of its lower and upper bounds."""

    group: str
    rank: int
    first_rank: int
    last_rank: int
    low: Any
    high: Any

    @property
    def is_settled(self) -> bool:
        return self.low == self.high or self.rank in (self.first_rank, self.last_rank)


def order_statistics(
    df: DataFrame, ranks_fn: Callable[[dict[str, int]], Mapping[str, Iterable[int]]]
) -> OrderStatistics:
    """Find the values at given 1-based ranks for a small number of groups.

    ``df`` needs a string ``group`` column and a ``value`` column. ``ranks_fn`` takes the group sizes and
    returns the target ranks per group. The first pass buckets values by magnitude, and each later pass
    subdivides only the buckets that contain a target rank. Two passes handle a million rows and four
    handle a trillion; only counts are shuffled.
    """
    df = df.select("group", "value").where("value IS NOT NULL")
    magnitude = expr(
        f"struct(signum(value), floor(log2(abs(double(value))) * {BUCKETS_PER_DOUBLING}))"
    )
    histogram_df = df.groupBy("group", magnitude.alias("cell")).agg(
        F.min("value"), F.max("value"), count("*")
    )
    histograms = defaultdict(list)
    for group, *bucket_stats in sorted(
        collect_bounded(
            histogram_df.drop("cell"), "value ranges of all groups", MAX_INITIAL_BUCKETS
        )
    ):
        histograms[group].append(bucket_stats)
    last_ranks = {
        group: list(accumulate(size for _, _, size in histogram))
        for group, histogram in histograms.items()
    }
    sizes = {group: ends[-1] for group, ends in last_ranks.items()}

    buckets = []
    for group, target_ranks in ranks_fn(sizes).items():
        for rank in set(target_ranks):
            idx = bisect_left(last_ranks[group], rank)
            low, high, size = histograms[group][idx]
            buckets.append(
                _RankBucket(
                    group,
                    rank,
                    last_ranks[group][idx] - size + 1,
                    last_ranks[group][idx],
                    low,
                    high,
                )
            )
    while unresolved := [bucket for bucket in buckets if not bucket.is_settled]:
        buckets = [bucket for bucket in buckets if bucket.is_settled] + _refine_buckets(
            df, unresolved
        )
    values = {
        (bucket.group, bucket.rank): (
            bucket.high if bucket.rank == bucket.last_rank else bucket.low
        )
        for bucket in buckets
    }
    return OrderStatistics(sizes, values)


def _refine_buckets(df: DataFrame, cells: list[_RankBucket]) -> list[_RankBucket]:
    """Split each bucket into equal-width sub-buckets and return the one that contains its target rank."""
    value_type = dict(df.dtypes)["value"]
    schema = f"group string, rank bigint, first_rank bigint, last_rank bigint, low {value_type}, high {value_type}"
    joined_df = df.join(
        broadcast(create_small_df(df.sparkSession, cells, schema)), "group"
    )
    sub_bucket = expr(f"floor((value - low) / (high - low) * {PARTS_PER_PASS}) AS part")
    sub_buckets_df = (
        joined_df.where("value BETWEEN low AND high")
        .groupBy("group", "rank", "first_rank", sub_bucket)
        .agg(
            expr("count(*) AS size"),
            expr("min(value) AS low"),
            expr("max(value) AS high"),
        )
        .withColumn(
            "passed",
            F.sum("size").over(Window.partitionBy("group", "rank").orderBy("part")),
        )
    )
    ranked_df = sub_buckets_df.selectExpr(
        "group",
        "rank",
        "first_rank + passed - size AS first",
        "first_rank + passed - 1 AS last",
        "low",
        "high",
    )
    return [
        _RankBucket(*row)
        for row in ranked_df.where("rank BETWEEN first AND last").collect()
    ]


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute exact, linearly interpolated quantiles of each column's finite values, omitting columns with none."""

    def bounding_ranks(n: int, prob: float) -> tuple[int, int]:
        return math.floor(prob * (n - 1)) + 1, math.ceil(prob * (n - 1)) + 1

    def get_target_ranks(sizes: dict[str, int]) -> dict[str, list[int]]:
        return {
            name: [rank for prob in probabilities for rank in bounding_ranks(n, prob)]
            for name, n in sizes.items()
        }

    order_stats = order_statistics(
        unpivot_numeric(df, columns, name="group"), get_target_ranks
    )

    def interpolate(name: str, n: int, prob: float) -> float:
        lower, upper = (
            order_stats.values[name, rank] for rank in bounding_ranks(n, prob)
        )
        return lower + (upper - lower) * (prob * (n - 1) % 1)

    return {
        name: [interpolate(name, n, prob) for prob in probabilities]
        for name, n in order_stats.sizes.items()
    }


def grouped_quantiles(
    df: DataFrame, column: str, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of the finite values for any number of groups."""
    values_df = df.select(*by, finite_or_null(column).alias("value")).where(
        "value IS NOT NULL"
    )
    counts_df = values_df.groupBy(*by, "value").agg(count("*").alias("n"))
    cumulative_df = with_running_sums(counts_df, ["value"], ["n"], by)
    quantiles = []
    for name, prob in probabilities.items():
        position = prob * (col("total_n") - 1)
        lower = F.min(when(col("running_n") > floor(position), col("value")))
        upper = F.min(when(col("running_n") > ceil(position), col("value")))
        quantiles.append((lower + (upper - lower) * F.max(position % 1)).alias(name))
    return cumulative_df.groupBy(*by).agg(*quantiles)


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute the count, min, max and approximate quartiles per group and column, in one pass with bounded state."""
    sketches = [
        expr(
            f"struct(count({c}) AS n_values, min({c}) AS minimum, max({c}) AS maximum,"
            f" percentile_approx({c}, array(0.25, 0.5, 0.75), {math.ceil(1 / rank_error)}) AS quartiles) AS {c}"
        )
        for c in map(quote_identifier, columns)
    ]
    wide_df = df.select(*by, *map(finite_or_null, columns)).groupBy(*by).agg(*sketches)
    long_df = wide_df.unpivot(list(by), None, "column_name", "sketch").select(
        *by, "column_name", "sketch.*"
    )
    quartiles = {
        name: col("quartiles")[i] for i, name in enumerate(("p25", "median", "p75"))
    }
    return long_df.where("n_values > 0").withColumns(quartiles).drop("quartiles")
