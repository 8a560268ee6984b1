"""Skew-aware joins between large DataFrames and lookup tables."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from statloom.functions.literals import quote_identifier
from statloom.plans.frames import collect_if_small
from statloom.plans.lineage import materialize

BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 64 << 20
LEAST_ROWS_PER_SALT = 200
ROWS_PER_SALT = 1_000_000
PAIRS_PER_TILE = 65_536
MAX_SHARES = 100_000


@dataclass(frozen=True)
class LookupTable:
    """A lookup table that uses a broadcast join if it is small enough, and a salted join otherwise."""

    table: DataFrame
    on: list[str]
    is_small: bool
    is_empty: bool

    @classmethod
    def of(cls, table: DataFrame, on: Sequence[str]) -> LookupTable:
        """Materialize ``table`` and check its row count and estimated size against the broadcast thresholds."""
        table = materialize(table)
        # A single task stops scanning at the first row past the threshold, regardless of table size.
        limited_df = table.coalesce(1).limit(BROADCAST_ROWS + 1)
        n_rows, n_bytes = limited_df.selectExpr(
            "count(*)", f"sum({_estimated_size_sql('', table.schema)})"
        ).first()
        return cls(
            table,
            list(on),
            n_rows <= BROADCAST_ROWS and (n_bytes or 0) <= BROADCAST_BYTES,
            n_rows == 0,
        )

    def select(self, *expressions: str) -> LookupTable:
        """Return a copy containing only the join keys and the given SQL expressions."""
        return replace(self, table=self.table.selectExpr(*self.on, *expressions))

    def join(
        self,
        df: DataFrame,
        how: str = "inner",
        balanced: bool = False,
        stored: bool = False,
    ) -> DataFrame:
        """Join ``df`` to the lookup table. ``how`` must be 'inner' or one of the left join types.

        Set ``balanced`` to skip hot key detection when the keys cannot be skewed, and ``stored`` to skip checkpointing
        when ``df`` is already materialized.
        """
        if self.is_small:
            return df.join(broadcast(self.table), self.on, how)
        if balanced:
            return df.join(self.table.hint("merge"), self.on, how)
        return salted_join(
            df if stored else materialize(df), self.table.hint("merge"), self.on, how
        )


def lookup_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``table`` using a single-use :class:`LookupTable`."""
    return LookupTable.of(table, on).join(df, how)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join with hot keys salted across tasks. Pass a materialized ``df``, or its keys as ``keys_df``.

    A key is hot if its row count exceeds half the average per task, or ``ROWS_PER_SALT``. Only rows of ``table`` with
    hot keys are replicated. All other keys join as usual.
    """
    on, keys_df = list(on), df if keys_df is None else keys_df
    n_rows = keys_df.count()
    threshold = min(
        max(n_rows // (2 * _get_shuffle_partitions(df)), LEAST_ROWS_PER_SALT),
        ROWS_PER_SALT,
    )
    counts_df = keys_df.groupBy(expr(_key_hash(on))).agg(F.count("*").alias("load"))
    hot_keys, threshold = (
        _find_hot_keys(counts_df, threshold) if n_rows > threshold else ([], threshold)
    )
    if not hot_keys:
        return df.join(table, on, how)
    n_salts = _salt_count(on, {key: load / threshold for key, load in hot_keys})
    # Cast the join keys to matching types so that equal keys have the same hash on both sides.
    table = table.withColumns(
        {name: col(name).cast(df.schema[name].dataType.simpleString()) for name in on}
    )
    salted_df = df.withColumn("_salt", _assign_salt(n_salts))
    replicated_df = table.withColumn("_salt", _explode_salts(n_salts))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run a skew-aware many-to-many inner join. Join key types must match, and both inputs are scanned twice.

    Keys that produce many row pairs are split into tiles that run in different tasks. Spark cannot handle
    this skew itself, because it considers only a task's input size and not its output size.
    """
    on = list(on)
    keys_df = left.selectExpr(f"{_key_hash(on)} AS key", "true AS is_left").union(
        right.selectExpr(_key_hash(on), "false")
    )
    counts_df = keys_df.groupBy("key").agg(
        expr("count_if(is_left) AS n"), expr("count_if(NOT is_left) AS m")
    )
    hot_keys, threshold = _find_hot_keys(
        counts_df.withColumn("load", expr("double(n) * m")), PAIRS_PER_TILE
    )
    if not hot_keys:
        return left.join(right, on)
    n_left_salts = _salt_count(
        on,
        {
            key: n / max(math.sqrt(threshold), threshold / m)
            for key, n, m, _ in hot_keys
        },
    )
    n_right_salts = _salt_count(
        on,
        {
            key: m / max(math.sqrt(threshold), threshold / n)
            for key, n, m, _ in hot_keys
        },
    )
    left = left.withColumn("_row", _assign_salt(n_left_salts)).withColumn(
        "_column", _explode_salts(n_right_salts)
    )
    right = right.withColumn("_column", _assign_salt(n_right_salts)).withColumn(
        "_row", _explode_salts(n_left_salts)
    )
    tile_id = col("_row") * n_right_salts + col("_column")
    # An explicit partition count prevents AQE from coalescing tiles based on their small input size.
    left, right = (
        df.withColumn("_tile", tile_id)
        .drop("_row", "_column")
        .repartition(_get_shuffle_partitions(df), *on, "_tile")
        for df in (left, right)
    )
    return left.join(right.hint("merge"), [*on, "_tile"]).drop("_tile")


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _key_hash(on: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quote_identifier, on))})"


def _find_hot_keys(loads_df: DataFrame, threshold: int) -> tuple[list[Row], int]:
    """Return the keys whose ``load`` exceeds the threshold, along with the threshold used.

    If more than ``MAX_SHARES`` keys qualify, the threshold is raised to the total load divided by ``MAX_SHARES``.
    """
    while (
        hot_keys := collect_if_small(
            loads_df.where(col("load") > threshold), MAX_SHARES
        )
    ) is None:
        threshold = math.ceil(loads_df.agg(F.sum("load")).first()[0] / MAX_SHARES)
    return hot_keys, threshold


def _salt_count(on: Sequence[str], salts_by_hash: Mapping[int, float]) -> Column:
    """Return each row's salt count from ``salts_by_hash``, rounded up to a power of two, or 1 for unlisted keys."""
    hashes_by_count = defaultdict(list)
    for key_hash, count in salts_by_hash.items():
        hashes_by_count[1 << (math.ceil(count) - 1).bit_length()].append(f"{key_hash}L")
    cases = "".join(
        f" WHEN {_key_hash(on)} IN ({', '.join(hashes)}) THEN {count}"
        for count, hashes in hashes_by_count.items()
    )
    return expr(f"CASE WHEN false THEN 1L{cases} ELSE 1 END")


def _assign_salt(n_salts: Column) -> Column:
    """Assign a salt to each row. The hash includes the source partition ID to spread out duplicate rows."""
    return when(
        n_salts > 1, pmod(xxhash64(spark_partition_id(), "*"), n_salts)
    ).otherwise(0)


def _explode_salts(n_salts: Column) -> Column:
    return explode(sequence(lit(0), n_salts - 1))


def _estimated_size_sql(value: str, kind: DataType) -> str:
    """Build SQL that estimates a value's in-memory size in bytes. An empty ``value`` refers to the whole row."""
    if isinstance(kind, StructType):
        return " + ".join(
            _estimated_size_sql(
                f"{value}.{quote_identifier(field.name)}".lstrip("."), field.dataType
            )
            for field in kind
        )
    if isinstance(kind, ArrayType):
        return f"coalesce(aggregate({value}, 16L, (_sum, _item) -> _sum + {_estimated_size_sql('_item', kind.elementType)}), 8)"
    if isinstance(kind, StringType | BinaryType | MapType):
        return f"8 + coalesce(octet_length(string({value})), 0)"
    return "8"
