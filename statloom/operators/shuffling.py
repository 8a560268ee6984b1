"""Statistics of a table whose columns are permuted independently over all rows, with new permutations per replicate.

A table too large for one task is sampled from its value counts if those fit in a task (see ``urns``). Otherwise,
since each product needs only two columns, the columns are split into bands and each pair of bands (a *tile*) is sent
to a task once. The task regenerates every replicate from the seed, so a band is permuted identically in all tiles that
contain it, and network traffic does not depend on the number of replicates.

If even two columns are too large for one task, the table is packed into row blocks. For each replicate and column,
every block permutes its values and scatters them across as many buckets (the ``hand`` column) as there are blocks, and
every bucket permutes the values it receives. The number of values sent from a block to a bucket is a hypergeometric
draw that all tasks reproduce from the seed.

With all three strategies, every replicate is an exactly uniform permutation, independent of all others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, explode, sort_array

from statloom.functions.literals import complex_literal
from statloom.functions.numeric import to_double_array
from statloom.operators.resampling import draw_without_replacement
from statloom.operators.urns import estimate_distinct_values, sample_product_sums
from statloom.plans.lineage import materialize
from statloom.plans.ordering import number_rows
from statloom.plans.partials import (
    Partials,
    collect_arrays,
    from_list_array,
    aggregate_partials,
    partition_arrays,
)

BLOCK_VALUES, TILE_VALUES = 4_000_000, 16_000_000
MIN_REPLAYS = 10
# Maximum number of values shuffled per job when scattering to buckets. Each job still runs at least one replicate.
MOVED_VALUES = 1_000_000_000
_FRAGMENT_SCHEMA = "replicate bigint, hand bigint, piece struct<block: bigint, counts: binary, values: binary>"


def permuted_products(
    df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    center: np.ndarray,
    replicates: int,
    seed: int,
) -> np.ndarray:
    """Compute the mean cross-product matrix of the centred columns for each replicate.

    ``df`` must be non-empty and have no missing values.
    """
    p = len(columns)
    block_rows = max(BLOCK_VALUES // len(columns), 1)
    n_rows = df.count()
    max_tile_cols = TILE_VALUES // n_rows
    if max_tile_cols < p and 2 * estimate_distinct_values(df, columns) <= TILE_VALUES:
        return sample_product_sums(df, columns, center, replicates, seed) / n_rows
    numbered_df, _ = number_rows(
        df.select(*key, to_double_array(columns).alias("_values")), key, "_position"
    )
    bands = np.array_split(
        np.arange(p),
        math.ceil(p / (max_tile_cols // 2)) if 2 <= max_tile_cols < p else 1,
    )

    def pack_block(table: pa.Table) -> pa.Table:
        values = (from_list_array(table.sort_by("_position")["_values"], p) - center).T
        id_cols = {
            "block": pa.repeat(table["block"][0], len(bands)),
            "band": np.arange(len(bands), dtype=np.int32),
        }
        return pa.table(
            {**id_cols, "values": [values[band].tobytes() for band in bands]}
        )

    blocks = numbered_df.selectExpr(
        "_position", "_values", f"(_position - 1) div {block_rows} AS block"
    ).groupBy("block")
    blocks = blocks.applyInArrow(pack_block, "block bigint, band int, values binary")
    sizes = np.diff([*range(0, n_rows, block_rows), n_rows])
    if max_tile_cols >= 2:
        return _products_by_replay(blocks, bands, sizes, replicates, seed) / n_rows
    return (
        _products_by_shuffle(materialize(blocks), p, sizes, replicates, seed) / n_rows
    )


def _products_by_replay(
    blocks_df: DataFrame,
    bands: Sequence[np.ndarray],
    sizes: np.ndarray,
    replicates: int,
    seed: int,
) -> np.ndarray:
    """Compute cross-product sums per tile. With fewer tiles than cores, shard the replicates across tile copies."""
    tiles = list(combinations(range(len(bands)), min(len(bands), 2)))
    n_cores = blocks_df.sparkSession.sparkContext.defaultParallelism
    n_shards = max(min(n_cores // len(tiles), replicates // MIN_REPLAYS), 1)
    block_ends = sizes.cumsum()
    tasks = [(tile, shard) for tile in tiles for shard in range(n_shards)]

    def compute_tile_products(batches: Iterator[pa.RecordBatch]) -> Partials:
        values, shard = {}, replicates
        for task_id, block, band, payload in (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        ):
            if band not in values:
                values[band], (_, shard) = (
                    np.empty((len(bands[band]), block_ends[-1])),
                    tasks[task_id],
                )
            values[band][:, block_ends[block] - sizes[block] : block_ends[block]] = (
                np.frombuffer(payload).reshape(-1, sizes[block])
            )
        tile = sorted(values)
        permuted = np.empty((sum(map(len, values.values())), block_ends[-1]))
        for replicate in range(shard, replicates, n_shards):
            for band, out in zip(tile, np.split(permuted, [len(values[tile[0]])])):
                np.random.default_rng([seed, replicate, band]).permuted(
                    values[band], axis=1, out=out
                )
            yield (replicate, *tile), permuted @ permuted.T

    tasks_by_band = [
        [task_id for task_id, (tile, _) in enumerate(tasks) if band in tile]
        for band in range(len(bands))
    ]
    exploded_df = blocks_df.select(
        explode(complex_literal(tasks_by_band, "array<array<int>>")[col("band")]).alias(
            "task"
        ),
        "*",
    )
    tile_sums = collect_arrays(
        partition_arrays(
            exploded_df.repartitionById(len(tasks), "task"), compute_tile_products
        ),
        copies=1,
    )
    products = np.empty((replicates, *[sum(map(len, bands))] * 2))
    for (replicate, *tile), sums in sorted(tile_sums.items()):
        col_indices = np.concatenate([bands[band] for band in tile])
        products[replicate][np.ix_(col_indices, col_indices)] = sums
    return products


def _products_by_shuffle(
    blocks_df: DataFrame, p: int, sizes: np.ndarray, replicates: int, seed: int
) -> np.ndarray:
    totals = {}
    for replicate_batch in batched(
        range(replicates), max(MOVED_VALUES // (sizes.sum() * p), 1)
    ):
        fragments_df = blocks_df.mapInArrow(
            partial(_deal, p, sizes, replicate_batch, seed), _FRAGMENT_SCHEMA
        )
        buckets_df = fragments_df.groupBy("replicate", "hand").agg(
            sort_array(collect_list("piece")).alias("pieces")
        )
        totals |= collect_arrays(
            aggregate_partials(buckets_df, partial(_permute_buckets, p, seed)),
            copies=len(sizes),
        )
    return np.array([totals[replicate,] for replicate in range(replicates)])


def _deal(
    p: int,
    sizes: np.ndarray,
    replicates: Sequence[int],
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block, payload in (
        row
        for batch in batches
        for row in zip(batch["block"].to_pylist(), batch["values"])
    ):
        values = np.frombuffer(payload.as_buffer()).reshape(p, -1)
        for replicate in replicates:
            counts = _bucket_counts([seed, replicate], p, sizes, block)
            permuted = np.random.default_rng([seed, replicate, 1, block]).permuted(
                values, axis=1
            )
            values_by_bucket = np.split(
                _transpose_runs(permuted.ravel(), counts),
                counts.sum(axis=0).cumsum()[:-1],
            )
            fragments = [
                {
                    "block": block,
                    "counts": bucket_counts.tobytes(),
                    "values": bucket_values.tobytes(),
                }
                for bucket_counts, bucket_values in zip(counts.T, values_by_bucket)
            ]
            bucket_ids = np.arange(len(sizes))
            yield pa.record_batch(
                {
                    "replicate": np.full_like(bucket_ids, replicate),
                    "hand": bucket_ids,
                    "piece": fragments,
                }
            )


def _permute_buckets(p: int, seed: int, batch: pa.RecordBatch) -> Partials:
    for replicate, bucket_id, fragments in zip(
        batch["replicate"].to_pylist(), batch["hand"].to_pylist(), batch["pieces"]
    ):
        counts, values = (
            b"".join(fragments.values.field(name).to_pylist())
            for name in ("counts", "values")
        )
        values = _transpose_runs(
            np.frombuffer(values), np.frombuffer(counts, np.int64).reshape(-1, p)
        ).reshape(p, -1)
        permuted = np.random.default_rng([seed, replicate, 2, bucket_id]).permuted(
            values, axis=1
        )
        yield (replicate,), permuted @ permuted.T


def _bucket_counts(
    entropy: Sequence[int], p: int, sizes: np.ndarray, block: int
) -> np.ndarray:
    """Return how many values a block sends to each bucket per column, allocating capacity by bisecting the blocks."""
    low, high, capacities = 0, len(sizes), np.tile(sizes, (p, 1))
    while high - low > 1:
        mid, rng = (low + high) // 2, np.random.default_rng([*entropy, 3, low, high])
        left_counts = np.array(
            [
                draw_without_replacement(rng, capacity, sizes[low:mid].sum())
                for capacity in capacities
            ]
        )
        low, high, capacities = (
            (low, mid, left_counts)
            if block < mid
            else (mid, high, capacities - left_counts)
        )
    return capacities


def _transpose_runs(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Reorder runs of ``values`` from row-major to column-major order, given the matrix of run lengths ``counts``."""
    return values[
        np.argsort(
            np.repeat(np.indices(counts.shape)[1], counts.ravel()), kind="stable"
        )
    ]
