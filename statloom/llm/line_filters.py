"""Sharded cuckoo filters for arbitrarily large sets of line keys, with one filter per shard.

A key is a pair of integers: ``high`` selects the shard, and ``low`` is inserted into that shard's filter.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    length,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from statloom.llm.cuckoo import CuckooFilter, FilterFullError
from statloom.plans.lineage import materialize
from statloom.plans.partials import rows_by_group

FILTERS_SCHEMA = "shard bigint, slots binary"
KEYS_PER_SHARD = 1_000_000
PROBES_PER_TASK = 2_000_000
BROADCAST_BYTES = 32 << 20

Prefilter = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def build_filters(keys: DataFrame) -> DataFrame:
    """Build one cuckoo filter per shard, deriving the shard count from the number of ``keys``."""
    n_shards = max(1, math.ceil(keys.count() / KEYS_PER_SHARD))

    def build_shard(shard: pa.Table, shard_keys: pa.Table) -> pa.Table:
        return shard.append_column(
            "slots",
            pa.array([CuckooFilter.of(shard_keys["low"].to_numpy()).to_bytes()]),
        )

    shards = (
        keys.sparkSession.range(n_shards, numPartitions=1)
        .toDF("shard")
        .groupBy("shard")
    )
    return shards.cogroup(
        keys.select(_shard_id(n_shards), "low").groupBy("shard")
    ).applyInArrow(build_shard, FILTERS_SCHEMA)


def update_filters(filters: DataFrame, changes: DataFrame) -> DataFrame | None:
    """Insert the keys in ``changes`` where ``enters`` is true and remove the rest. Return None if a filter overflows."""

    def update_shard(shard: pa.Table, keys: pa.Table) -> pa.Table:
        cuckoo_filter = CuckooFilter(shard["slots"][0].as_py())
        cuckoo_filter.remove(keys["low"].filter(pc.invert(keys["enters"])).to_numpy())
        try:
            cuckoo_filter.add(keys["low"].filter(keys["enters"]).to_numpy())
        except FilterFullError:
            return pa.table(
                {"shard": shard["shard"], "slots": pa.nulls(1, pa.binary())}
            )
        return pa.table({"shard": shard["shard"], "slots": [cuckoo_filter.to_bytes()]})

    changes_by_shard = changes.select(
        _shard_id(filters.count()), "low", "enters"
    ).groupBy("shard")
    updated = materialize(
        filters.groupBy("shard")
        .cogroup(changes_by_shard)
        .applyInArrow(update_shard, FILTERS_SCHEMA)
    )
    return updated if updated.where("slots IS NULL").isEmpty() else None


def broadcast_prefilter(filters: DataFrame) -> Prefilter | None:
    """Return a map-side prefilter that keeps possible key matches, or None if the filters are too large to broadcast."""
    n_shards, n_bytes = filters.agg(count("*"), F.sum(length("slots"))).first()
    if n_bytes > BROADCAST_BYTES:
        return None
    broadcast_filters = filters.sparkSession.sparkContext.broadcast(
        dict(filters.collect())
    )

    def prefilter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_filters = {
            shard: CuckooFilter(data) for shard, data in broadcast_filters.value.items()
        }
        for batch in batches:
            for shard, row_indices in rows_by_group(
                batch["high"].to_numpy() % n_shards
            ).items():
                yield batch.take(
                    row_indices[
                        shard_filters[shard].may_hold(
                            batch["low"].to_numpy()[row_indices]
                        )
                    ]
                )

    return prefilter


def prefilter_by_shard(df: DataFrame, filters: DataFrame) -> DataFrame:
    """Return rows whose keys may be in the filters, shuffling by shard to support filters of any size.

    Skewed shards, such as one containing a very common line, are salted and their filter is replicated across tasks.
    """

    def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
        is_candidate = CuckooFilter(shard["slots"][0].as_py()).may_hold(
            probes["low"].to_numpy()
        )
        return probes.filter(is_candidate).drop_columns(["shard", "lane"])

    sharded = materialize(df.select("*", _shard_id(filters.count())))
    salts_per_shard = sharded.groupBy("shard").agg(
        ceil(count("*") / PROBES_PER_TASK).alias("lanes")
    )
    salt_counts = broadcast(materialize(salts_per_shard))
    group_cols = ["shard", "lane"]
    salted = (
        sharded.join(salt_counts, "shard")
        .withColumn("lane", pmod(xxhash64(*df.columns), "lanes"))
        .drop("lanes")
    )
    replicas = filters.join(salt_counts, "shard").withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    )
    return (
        salted.groupBy(group_cols)
        .cogroup(replicas.groupBy(group_cols))
        .applyInArrow(probe_shard, df.schema)
    )


def _shard_id(n_shards: int) -> Column:
    return pmod("high", lit(n_shards)).alias("shard")
