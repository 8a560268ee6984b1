"""Subtrees below the top levels of deep bagged trees, stored in a DataFrame.

A fully grown forest is larger than its training data, so only the top levels of each tree are stored as arrays.
The rest is stored as subtrees keyed by ``tree`` and ``root`` node. A node whose rows fit in one task is grown into a
full subtree; a larger one is split by distributed aggregation into a single-split subtree. A row that reaches an
*exit node* (the root of another subtree) is shuffled to that subtree's shard, so subtrees are never sent to all rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from statloom.functions.randomness import derive_random_bits
from statloom.operators.trees.bagging import (
    ForestSettings,
    find_best_splits,
    make_leaf_nodes,
    split_level,
)
from statloom.operators.trees.ensemble import NO_SPLIT, Nodes
from statloom.plans.frames import choose_task_count
from statloom.plans.joins import LookupTable
from statloom.plans.lineage import materialize
from statloom.plans.partials import (
    Key,
    Partials,
    finalize_arrays,
    aggregate_partials,
    rows_by_group,
)

BRANCH_ROWS = 100_000
SHARD_NODES = 500_000
ROUTED_ROWS = 500_000
SUBTREE_KEY = ["tree", "root"]
# A routed row has a tag and its slots packed into one binary value. In training, tag = 2 * sample count + label.
ROUTED_ROW_SCHEMA = pa.schema(
    {"tree": pa.int32(), "root": pa.int64(), "tag": pa.int64(), "slots": pa.binary()}
)
_NODE_TYPES = (
    pa.int32(),
    pa.int64(),
    pa.int32(),
    pa.float64(),
    pa.bool_(),
    *[pa.float64()] * 3,
)
_NODE_SCHEMA = pa.schema([*zip(Nodes._fields, _NODE_TYPES), ("root", pa.int64())])


def make_routed_batch(
    tree: np.ndarray | int, roots: np.ndarray, tags: np.ndarray, slots: np.ndarray
) -> pa.RecordBatch:
    """Build a ``ROUTED_ROW_SCHEMA`` batch from slots of shape (rows, features)."""
    row_bytes = slots.shape[1] * slots.itemsize
    buffer = pa.py_buffer(slots.tobytes())
    packed_slots = pa.Array.from_buffers(
        pa.binary(row_bytes), len(slots), [None, buffer]
    ).cast(pa.binary())
    return pa.record_batch(
        [np.broadcast_to(tree, len(roots)).astype(np.int32), roots, tags, packed_slots],
        ROUTED_ROW_SCHEMA,
    )


@dataclass(frozen=True)
class Subtrees:
    """Materialized :class:`Nodes` with their ``root``. A threshold is the last left slot; exit nodes have value NaN."""

    nodes: DataFrame
    slot_type: np.dtype

    @classmethod
    def grow(
        cls, rows_df: DataFrame, starts: np.ndarray, settings: ForestSettings, seed: int
    ) -> Subtrees:
        """Grow all subtrees below the exit nodes from in-bag ``ROUTED_ROW_SCHEMA`` rows. ``starts`` are bin offsets."""
        splitter = _NodeSplitter(starts, settings, seed)
        schema = from_arrow_schema(_NODE_SCHEMA)
        node_dfs = []
        while True:
            rows_df = materialize(rows_df)
            large_nodes = LookupTable.of(
                rows_df.groupBy(SUBTREE_KEY).count().where(col("count") > BRANCH_ROWS),
                SUBTREE_KEY,
            )
            n_shards = choose_task_count(
                rows_df.sparkSession,
                rows_df.count(),
                least_rows=10_000,
                most_rows=4 * BRANCH_ROWS,
            )
            small_node_rows_df = large_nodes.join(
                rows_df, "left_anti", stored=True
            ).withColumn("shard", _shard_id(n_shards))
            rows_by_shard = small_node_rows_df.repartitionById(
                n_shards, "shard"
            ).groupBy("shard")
            node_dfs.append(
                materialize(
                    rows_by_shard.applyInArrow(
                        lambda shard: splitter.finish(shard), schema
                    )
                )
            )
            if large_nodes.is_empty:
                return cls(reduce(DataFrame.union, node_dfs), splitter.slot_type)
            histograms = aggregate_partials(
                large_nodes.join(rows_df, "left_semi", stored=True), splitter.histograms
            )
            node_dfs.append(
                materialize(
                    finalize_arrays(
                        histograms, splitter.cut_once, schema, copies=n_shards
                    )
                )
            )
            rows_df = cls(node_dfs[-1], splitter.slot_type)._through(
                large_nodes.join(rows_df, "left_semi", stored=True)
            )
            rows_df = rows_df.where("vote IS NULL").drop("vote")

    def positive_votes(self, rows_df: DataFrame) -> DataFrame:
        """Return the ``tree`` and ``tag`` of the ``ROUTED_ROW_SCHEMA`` rows that reach a leaf predicting 1."""
        rows_df, vote_dfs = materialize(rows_df), []
        while not (vote_dfs and rows_df.isEmpty()):
            routed_df = materialize(self._through(rows_df))
            vote_dfs.append(routed_df.where("vote").select("tree", "tag"))
            rows_df = routed_df.where("vote IS NULL").drop("vote")
        return reduce(DataFrame.union, vote_dfs)

    def _through(self, rows_df: DataFrame) -> DataFrame:
        """Route materialized rows through one subtree, keeping those that reach the next root or a ``vote`` of 1.

        To handle skew, a shard with many rows is replicated and its rows are salted across the replicas by ``lane``.
        """
        spark = rows_df.sparkSession
        slot_type = self.slot_type
        shard = _shard_id(
            choose_task_count(
                spark, self.nodes.count(), least_rows=10_000, most_rows=SHARD_NODES
            )
        )
        rows_df = rows_df.withColumn("shard", shard)
        nodes_df = self.nodes.withColumn("shard", shard)
        replica_counts = LookupTable.of(
            rows_df.groupBy("shard").agg(ceil(count("*") / ROUTED_ROWS).alias("lanes")),
            ["shard"],
        )
        salt = pmod(xxhash64(spark_partition_id(), *ROUTED_ROW_SCHEMA.names), "lanes")
        salted_rows_df = replica_counts.join(rows_df, stored=True).withColumn(
            "lane", salt
        )
        replicated_nodes_df = replica_counts.join(nodes_df, balanced=True).withColumn(
            "lane", expr("explode(sequence(0L, lanes - 1))")
        )

        def route_shard(shard_rows: pa.Table, shard_nodes: pa.Table) -> pa.Table:
            return _route_rows(
                shard_rows,
                shard_nodes.sort_by(
                    [(name, "ascending") for name in (*SUBTREE_KEY, "node_id")]
                ),
                slot_type,
            )

        schema = from_arrow_schema(ROUTED_ROW_SCHEMA).add("vote", "boolean")
        return (
            salted_rows_df.groupBy("shard", "lane")
            .cogroup(replicated_nodes_df.groupBy("shard", "lane"))
            .applyInArrow(route_shard, schema)
        )


@dataclass(frozen=True)
class _NodeSplitter:
    """Splits nodes, seeding feature sampling by tree and node ID so that results do not depend on partitioning."""

    starts: np.ndarray
    settings: ForestSettings
    seed: int

    @property
    def slot_type(self) -> np.dtype:
        return np.min_scalar_type(self.starts[-1])

    def finish(self, rows: pa.Table) -> pa.Table:
        """Grow the full subtrees of all nodes in a shard together, level by level."""
        level, node_indices = _distinct_roots(rows)
        slots = _slots(rows, self.slot_type)
        tags = rows["tag"].to_numpy()
        roots = level.node_id
        node_batches = []
        is_open = np.ones(len(roots), bool)
        while is_open.any():
            candidates, offsets = self._layout(
                level.tree[is_open], level.node_id[is_open]
            )
            histogram = self._histogram(
                candidates, offsets, (is_open.cumsum() - 1)[node_indices], slots, tags
            )
            children, is_open = self._split(
                level, is_open, candidates, offsets, histogram
            )
            node_batches.append(pa.record_batch([*level, roots], _NODE_SCHEMA))
            is_split = level.column != NO_SPLIT
            goes_right = (
                slots[np.arange(len(node_indices)), level.column[node_indices]]
                > level.threshold[node_indices]
            )
            child_indices = 2 * (is_split.cumsum() - 1)[node_indices] + goes_right
            active_rows = np.flatnonzero(is_split[node_indices])
            active_rows = active_rows[is_open[child_indices[active_rows]]]
            level, roots = children, roots[is_split].repeat(2)
            node_indices = child_indices[active_rows]
            slots = slots[active_rows]
            tags = tags[active_rows]
        return pa.Table.from_batches(
            [*node_batches, pa.record_batch([*level, roots], _NODE_SCHEMA)]
        )

    def histograms(self, rows: pa.RecordBatch) -> Partials:
        """Yield each large node's in-bag class counts for every bin of its candidate features."""
        (level, node_indices), slots, tags = (
            _distinct_roots(rows),
            _slots(rows, self.slot_type),
            rows["tag"].to_numpy(),
        )
        for i, row_indices in rows_by_group(node_indices).items():
            layout = self._layout(level.tree[i : i + 1], level.node_id[i : i + 1])
            yield (level.tree[i], level.node_id[i]), self._histogram(
                *layout, 0 * row_indices, slots[row_indices], tags[row_indices]
            )

    def cut_once(self, key: Key, histogram: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield a single-split subtree for a large node, marking its open children as exit nodes."""
        level = make_leaf_nodes(*np.array(key)[:, None], np.zeros(1), np.zeros(1))
        children, is_open = self._split(
            level, np.ones(1, bool), *self._layout(*level[:2]), histogram
        )
        children.value[is_open] = math.nan
        for nodes in (level, children):
            yield pa.record_batch(
                [*nodes, np.full(len(nodes.tree), key[1])], _NODE_SCHEMA
            )

    def _layout(
        self, tree: np.ndarray, node_id: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        node_seeds = derive_random_bits(
            derive_random_bits(tree.astype(np.uint64), self.seed)
            ^ node_id.astype(np.uint64),
            0,
        )
        draws = np.column_stack(
            [
                derive_random_bits(node_seeds, feature_no)
                for feature_no in range(len(self.starts) - 1)
            ]
        )
        candidates = draws.argsort(axis=1)[:, : self.settings.tries]
        return candidates, np.append(0, (np.diff(self.starts) - 1)[candidates].cumsum())

    def _histogram(
        self,
        candidates: np.ndarray,
        offsets: np.ndarray,
        node_indices: np.ndarray,
        slots: np.ndarray,
        tags: np.ndarray,
    ) -> np.ndarray:
        shifts = offsets[:-1].reshape(candidates.shape) - self.starts[candidates]
        flat_indices = (
            2
            * (
                np.take_along_axis(slots, candidates[node_indices], axis=1)
                + shifts[node_indices]
            )
            + (tags % 2)[:, None]
        )
        return np.bincount(
            flat_indices.ravel(),
            (tags // 2).repeat(candidates.shape[1]),
            2 * offsets[-1],
        ).reshape(-1, 2)

    def _split(
        self,
        level: Nodes,
        is_open: np.ndarray,
        candidates: np.ndarray,
        offsets: np.ndarray,
        histogram: np.ndarray,
    ) -> tuple[Nodes, np.ndarray]:
        splits = find_best_splits(candidates, offsets, histogram, self.starts)
        children, is_impure = split_level(level, np.flatnonzero(is_open), splits)
        return children, is_impure & (children.node_id < 1 << self.settings.max_depth)


def _shard_id(n_shards: int) -> Column:
    return pmod(F.hash(*SUBTREE_KEY), lit(n_shards))


def _slots(rows: pa.Table | pa.RecordBatch, slot_type: np.dtype) -> np.ndarray:
    flat_slots = np.frombuffer(
        b"".join(rows["slots"].to_numpy(zero_copy_only=False)), slot_type
    )
    return flat_slots.reshape(len(rows), len(flat_slots) // max(len(rows), 1))


def _distinct_roots(rows: pa.Table | pa.RecordBatch) -> tuple[Nodes, np.ndarray]:
    """Return the distinct subtree roots as unsplit nodes in ascending order, and each row's index into them."""
    node_ids, root_ranks = np.unique(rows["root"].to_numpy(), return_inverse=True)
    keys, node_indices = np.unique(
        rows["tree"].to_numpy() * np.int64(len(node_ids)) + root_ranks,
        return_inverse=True,
    )
    return (
        make_leaf_nodes(
            keys // len(node_ids),
            node_ids[keys % len(node_ids)],
            *np.zeros((2, len(keys))),
        ),
        node_indices,
    )


def _route_rows(rows: pa.Table, nodes: pa.Table, slot_type: np.dtype) -> pa.Table:
    node_id, column, threshold, value = (
        nodes[name].to_numpy() for name in ("node_id", "column", "threshold", "value")
    )
    _, subtree_indices = _distinct_roots(
        pa.concat_tables(
            [nodes.select(SUBTREE_KEY), rows.select(SUBTREE_KEY)],
            promote_options="default",
        )
    )
    # When sorted by node ID, a subtree's root is followed by the children of its splits in (left, right) pairs.
    left_child = 2 * np.cumsum(column != NO_SPLIT) - 1 + subtree_indices[: len(nodes)]
    node_indices = np.flatnonzero(node_id == nodes["root"].to_numpy())[
        subtree_indices[len(nodes) :]
    ]
    slots = _slots(rows, slot_type)
    active_rows = np.arange(len(rows))
    while len(
        active_rows := active_rows[column[node_indices[active_rows]] != NO_SPLIT]
    ):
        active_nodes = node_indices[active_rows]
        node_indices[active_rows] = left_child[active_nodes] + (
            slots[active_rows, column[active_nodes]] > threshold[active_nodes]
        )
    routed_rows = rows.select(ROUTED_ROW_SCHEMA.names).set_column(
        1, "root", pa.array(node_id[node_indices])
    )
    return routed_rows.append_column(
        "vote", pa.array(value[node_indices] > 0, mask=np.isnan(value[node_indices]))
    ).filter(value[node_indices] != 0)
