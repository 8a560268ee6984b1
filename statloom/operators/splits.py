"""Train/test splits, samples and cross-validation folds of exact size.

A random split orders the rows by a hash of their key and cuts that order at given ranks. Only the
hash values at the cut points are computed, so the result is a plain column expression: the rows are never
shuffled, and any DataFrame that has the key columns can be split the same way. Keys must be unique.
An expression supports a limited number of cut points; ``with_stratified_split`` and ``with_stratified_folds``
produce the same assignments for any number of strata.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    when,
)

from statloom.functions.categories import flag
from statloom.functions.numeric import ntile_bucket
from statloom.functions.randomness import DEFAULT_SEED, random_bits, random_bits_sql
from statloom.operators.quantiles import column_quantiles, order_statistics
from statloom.plans.frames import TooLargeError
from statloom.plans.ordering import number_rows, with_group_position

TRAIN, TEST = "train", "test"
MAX_STRATA = 200

CutPointsFn = Callable[[int, list[int]], Sequence[int]]


def assign_random_buckets(
    df: DataFrame,
    key: Sequence[str],
    cut_points_fn: CutPointsFn,
    seed: int,
    salts: Sequence[str],
    strata: str | None = None,
) -> list[Column]:
    """Return one 0-based bucket expression per salt, each based on an independent random order of every stratum.

    ``cut_points_fn`` takes a stratum's size and the sizes of all strata, and returns the cumulative row counts
    after which a new bucket starts.
    """
    stratum = concat_ws(
        "=", lit("stratum"), *([col(strata).cast("string")] if strata else [])
    )
    hash_exprs = [random_bits_sql(seed, salt, *key) for salt in salts]
    hashed_df = df.select(
        stratum.alias("stratum"),
        posexplode(array(*map(expr, hash_exprs))).alias("draw", "value"),
    )

    def get_target_ranks(sizes: dict[str, int]) -> dict[str, list[int]]:
        if len(sizes) > MAX_STRATA * len(salts):
            raise TooLargeError(
                f"more than {MAX_STRATA} strata in {strata}; use split_within or folds_within"
            )
        return {
            group: [cut for cut in cut_points_fn(n, list(sizes.values())) if cut]
            for group, n in sizes.items()
        }

    order_stats = order_statistics(
        hashed_df.withColumn("group", concat_ws(":", "draw", "stratum")),
        get_target_ranks,
    )
    buckets = [when(lit(False), 0)] * len(salts)
    for group, n in order_stats.sizes.items():
        salt_idx, stratum_name = group.split(":", 1)
        cut_points = sorted(cut_points_fn(n, list(order_stats.sizes.values())))
        hash_expr = hash_exprs[int(salt_idx)]
        when_clauses = "".join(
            f" WHEN {hash_expr} <= {order_stats.values[group, cut]}L THEN {bucket_id}"
            for bucket_id, cut in enumerate(cut_points)
            if cut
        )
        bucket = expr(
            f"CASE WHEN false THEN 0{when_clauses} ELSE {len(cut_points)} END"
        )
        buckets[int(salt_idx)] = buckets[int(salt_idx)].when(
            stratum == stratum_name, bucket
        )
    return buckets


def random_split(
    df: DataFrame,
    key: Sequence[str],
    share: Fraction,
    seed: int = DEFAULT_SEED,
    strata: str | None = None,
    rounding: Callable[[Fraction], int] = math.ceil,
) -> Column:
    """Label exactly ``rounding(share * n)`` of each stratum's n rows as 'train' and the rest as 'test'.

    Splits with different ``share`` values are independent of each other, even with the same seed.
    """
    (bucket,) = assign_random_buckets(
        df, key, lambda n, _: [rounding(share * n)], seed, [f"split {share}"], strata
    )
    return flag(bucket == 0, TRAIN, TEST)


def exact_sample(
    df: DataFrame, key: Sequence[str], size: int, seed: int = DEFAULT_SEED
) -> Column:
    """Return a predicate selecting exactly ``size`` rows without replacement, or all rows if there are fewer."""
    (bucket,) = assign_random_buckets(
        df, key, lambda n, _: [min(size, n)], seed, ["sample"]
    )
    return bucket == 0


def random_folds(
    df: DataFrame,
    key: Sequence[str],
    n_folds: int,
    seed: int = DEFAULT_SEED,
    strata: str | None = None,
    repeats: int = 1,
) -> list[Column]:
    """Return one fold column (1 to ``n_folds``) per repeat. Within a stratum, fold sizes differ by at most one."""

    def get_cut_points(n: int, _: list[int]) -> list[int]:
        return [math.ceil(Fraction(n * fold, n_folds)) for fold in range(1, n_folds)]

    salts = [f"folds {repeat}" for repeat in range(repeats)]
    return [
        bucket + 1
        for bucket in assign_random_buckets(
            df, key, get_cut_points, seed, salts, strata
        )
    ]


def with_stratified_split(
    df: DataFrame,
    key: Sequence[str],
    share: Fraction,
    strata: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column matching :func:`random_split` for any number and size of strata. Requires one sort."""
    is_train = expr(f"(_place - 1) * {share.denominator} < _size * {share.numerator}")
    numbered_df = _with_random_position(df, key, strata, seed, f"split {share}")
    return numbered_df.withColumn("split", flag(is_train, TRAIN, TEST)).drop(
        "_place", "_size"
    )


def with_stratified_folds(
    df: DataFrame,
    key: Sequence[str],
    n_folds: int,
    strata: Sequence[str],
    seed: int = DEFAULT_SEED,
    repeat: int = 0,
) -> DataFrame:
    """Add one repeat of :func:`random_folds` as ``fold``, for any number and size of strata. Requires one sort."""
    fold = expr(f"int((_place - 1) * {n_folds} div _size) + 1")
    return (
        _with_random_position(df, key, strata, seed, f"folds {repeat}")
        .withColumn("fold", fold)
        .drop("_place", "_size")
    )


def _with_random_position(
    df: DataFrame, key: Sequence[str], strata: Sequence[str], seed: int, salt: str
) -> DataFrame:
    return with_group_position(
        df, [random_bits(seed, salt, *key), *key], strata, "_place", "_size"
    )


def expand_training_folds(df: DataFrame, n_folds: int) -> DataFrame:
    """Explode rows with a ``fold`` into training sets: ``fit`` 0 contains every row, and fit k excludes fold k."""
    return df.withColumn("fit", explode(sequence(lit(0), lit(n_folds)))).where(
        "fit != fold"
    )


def quantile_strata(df: DataFrame, column: str, strata: int = 4) -> Column:
    """Bin a numeric target into 1-based strata by its quantiles. Equal values fall in the same stratum."""
    edges = column_quantiles(df, [column], [i / strata for i in range(1, strata)]).get(
        column, []
    )
    return sum(((col(column) > edge).cast("int") for edge in edges), lit(1))


def chronological_split(
    df: DataFrame, order_by: Sequence[str], share: Fraction, n_blocks: int
) -> DataFrame:
    """Add a ``split`` column ('train' for the earliest ``share`` of the rows) and a validation ``block`` column.

    Blocks are consecutive ranges of the training period, numbered from 1; ``block`` is null for test rows.
    """
    numbered_df, n_rows = number_rows(df, order_by, "_position")
    n_train = math.floor(share * n_rows)
    split_cols = {
        "split": flag(col("_position") <= n_train, TRAIN, TEST),
        "block": ntile_bucket("_position", n_train, n_blocks),
    }
    return numbered_df.withColumns(split_cols).drop("_position")


def training_rows(df: DataFrame) -> DataFrame:
    """Return the rows whose ``split`` is 'train'."""
    return df.where(col("split") == TRAIN)


def held_out_rows(df: DataFrame) -> DataFrame:
    """Return the rows whose ``split`` is 'test'."""
    return df.where(col("split") == TEST)
