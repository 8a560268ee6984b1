"""Level-wise training of the top levels of all trees in a random forest, one level per pass.

Tasks build histograms for every open node (one still to be split). These are aggregated per tree on the executors,
and only the best splits are collected. A tree's bootstrap sample is exactly n draws from the indexed rows.
Each task can recompute the draws for its own rows from the seed, so samples are never stored.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from statloom.functions.randomness import random_bits
from statloom.operators.resampling import draw_counts
from statloom.operators.trees.blocks import BLOCKS, Bins, Block, copy_blocks, unpack
from statloom.operators.trees.cuts import GAIN_TOLERANCE
from statloom.operators.trees.ensemble import NO_SPLIT, Ensemble, Nodes, Voters
from statloom.operators.trees.tops import places
from statloom.plans.frames import choose_task_count
from statloom.plans.lineage import materialize
from statloom.plans.ordering import number_rows
from statloom.plans.partials import (
    Key,
    Partials,
    collect_decisions,
    limit_arrow_batch_size,
)

POSITION_COLUMN = "_bag_position"
MAX_UNSPLIT_ROWS = 8_192
# Rows are counted in chunks that fit in the CPU cache and align with the byte boundaries of a bit vector.
COUNT_BLOCK_ROWS = 32_768
# Number of levels per tree stored as arrays. This bounds the array size regardless of the row count.
CROWN_DEPTH = 10


class ForestSettings(NamedTuple):
    """Random forest hyperparameters. ``tries`` is the number of candidate features sampled per split."""

    n_trees: int
    max_depth: int
    tries: int
    bins: int


class BootstrapSamples(NamedTuple):
    """The bootstrap samples of all trees, over ``n_rows`` rows in a random order."""

    seed: int
    n_rows: int

    @classmethod
    def number(
        cls, training: DataFrame, key: str, seed: int
    ) -> tuple[BootstrapSamples, DataFrame]:
        """Return the samples and the rows with a zero-based ``POSITION_COLUMN``, consecutive in each partition."""
        n_tasks = choose_task_count(
            training.sparkSession,
            training.count(),
            least_rows=2_000,
            most_rows=1_000_000,
        )
        indexed_df, n_rows = number_rows(
            training, [random_bits(seed, "forest", key), key], POSITION_COLUMN, n_tasks
        )
        return cls(seed, n_rows), indexed_df.withColumn(
            POSITION_COLUMN, col(POSITION_COLUMN) - 1
        )

    def copies(self, tree: int, positions: np.ndarray) -> np.ndarray:
        """Return how many times each position occurs in a tree's sample. ``positions`` must be consecutive."""
        row_range = range(int(positions[0]), int(positions[-1]) + 1)
        return draw_counts(
            [self.seed, tree], self.n_rows, self.n_rows, 1, row_range, MAX_UNSPLIT_ROWS
        )[0]

    def lacking(self, tree: int, positions: np.ndarray) -> np.ndarray:
        """Return the indices of a tree's out-of-bag rows within ``positions``, which must be consecutive."""
        return np.flatnonzero(self.copies(tree, positions) == 0)


def grow_top_levels(
    indexed_df: DataFrame,
    bins: Bins,
    label: Column,
    samples: BootstrapSamples,
    settings: ForestSettings,
) -> Ensemble:
    """Grow the top levels of each tree by Gini impurity, using its sample from :meth:`BootstrapSamples.number`.

    A leaf's value is its predicted class (0 or 1), or NaN if it still needs to be split.
    """
    spark = indexed_df.sparkSession
    design = bins.design
    if not samples.n_rows:
        return Ensemble(design, Nodes.ordered([]))

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield Block(
                0,
                bins.slots(batch),
                batch["_label"].to_numpy(),
                batch[POSITION_COLUMN].to_numpy(),
            ).pack()

    # On small inputs the histograms are larger than the data, so work is partitioned by tree as well as by row.
    n_shards = choose_task_count(
        spark, samples.n_rows, least_rows=50_000, most_rows=2_000_000
    )
    n_groups = math.ceil(spark.sparkContext.defaultParallelism / n_shards)
    input_df = indexed_df.select(
        *design.inputs(), label.cast("tinyint").alias("_label"), POSITION_COLUMN
    )
    packed_df = input_df.mapInArrow(pack_blocks, BLOCKS)
    blocks_df = materialize(copy_blocks(packed_df, n_groups, n_shards))

    trees = np.arange(settings.n_trees)
    zero_counts = np.zeros(settings.n_trees)
    frontier = make_leaf_nodes(trees, np.ones_like(trees), zero_counts, zero_counts)
    is_open = np.ones(len(trees), bool)
    upper_levels = []
    while is_open.any() and len(upper_levels) < min(settings.max_depth, CROWN_DEPTH):
        context = _LevelContext.of(
            samples, settings, n_groups, bins, upper_levels, frontier, is_open
        )
        with limit_arrow_batch_size(spark):
            splits_by_tree = collect_decisions(
                blocks_df,
                context.histograms,
                context.best_cuts,
                settings.n_trees,
                n_shards,
                keys_repeat=False,
            )
        upper_levels.append(frontier)
        splits = np.hstack([splits_by_tree[key] for key in sorted(splits_by_tree)])
        frontier, is_open = split_level(frontier, np.flatnonzero(is_open), splits)

    frontier.value[is_open & (len(upper_levels) < settings.max_depth)] = math.nan
    nodes = Nodes.ordered([*upper_levels, frontier])
    return Ensemble(
        design, nodes._replace(threshold=bins.upper_edges[nodes.threshold.astype(int)])
    )


@dataclass(frozen=True)
class _LevelContext:
    """State that tasks need to split one level. ``routes`` maps a row to the index of its open node, or to -1."""

    bags: BootstrapSamples
    tries: int
    groups: int
    starts: np.ndarray
    depth: int
    routes: Voters
    n_open: np.ndarray

    @classmethod
    def of(
        cls,
        samples: BootstrapSamples,
        settings: ForestSettings,
        n_groups: int,
        bins: Bins,
        upper_levels: Sequence[Nodes],
        frontier: Nodes,
        is_open: np.ndarray,
    ) -> _LevelContext:
        n_open = np.bincount(frontier.tree[is_open], minlength=settings.n_trees)
        node_indices = np.where(
            is_open,
            is_open.cumsum() - 1 - (n_open.cumsum() - n_open)[frontier.tree],
            -1,
        )
        closed_levels = (
            nodes._replace(value=np.full(len(nodes.tree), -1)) for nodes in upper_levels
        )
        routes = Ensemble(
            bins.design,
            Nodes.ordered([*closed_levels, frontier._replace(value=node_indices)]),
        ).voters
        routes = routes._replace(value=routes.value.astype(np.intp))
        return cls(
            samples,
            settings.tries,
            n_groups,
            bins.starts,
            len(upper_levels),
            routes,
            n_open,
        )

    def histograms(self, batches: Iterator[pa.RecordBatch]) -> Partials:
        """Yield each tree's in-bag class counts for every bin of its open nodes' candidate features."""
        # A shard's rows use far less memory than the histograms of all its trees, so process one tree at a time.
        blocks_by_group = defaultdict(list)
        for block in (
            block for batch in batches for block in _coalesce_blocks(unpack(batch))
        ):
            blocks_by_group[block.group].append(
                (block, self.routes.answers(block.slots, has_missing=False))
            )
        for group, blocks in blocks_by_group.items():
            for tree in range(group, len(self.n_open), self.groups):
                if self.n_open[tree]:
                    yield (tree,), self._histogram(blocks, tree)

    def best_cuts(self, key: Key, histogram: np.ndarray) -> Partials:
        """Yield the result of :func:`find_best_splits` for a tree's open nodes."""
        yield key, find_best_splits(*self._layout(*key), histogram, self.starts)

    def _layout(self, tree: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each open node's candidate features and the offsets of their bins in the tree's histogram."""
        rng = np.random.default_rng([self.bags.seed, tree, self.depth])
        candidates = rng.random((self.n_open[tree], len(self.starts) - 1)).argsort(
            axis=1
        )[:, : self.tries]
        return candidates, np.append(0, (np.diff(self.starts) - 1)[candidates].cumsum())

    def _histogram(
        self, blocks: Sequence[tuple[Block, np.ndarray]], tree: int
    ) -> np.ndarray:
        candidates, offsets = self._layout(tree)
        # Rows outside the open nodes go into scratch bins at the end, which is cheaper than filtering them out.
        shifts = [
            np.append(node_shifts, offsets[-1])
            for node_shifts in (
                offsets[:-1].reshape(candidates.shape) - self.starts[candidates]
            ).T
        ]
        columns = [np.append(node_columns, 0) for node_columns in candidates.T]
        histogram = np.zeros(offsets[-1] + self.starts[1], complex)
        for block, split_bits in blocks:
            sample_counts = self.bags.copies(tree, block.bits)
            for start in range(0, len(sample_counts), COUNT_BLOCK_ROWS):
                chunk_counts = sample_counts[start : start + COUNT_BLOCK_ROWS]
                chunk_bits = split_bits[:, start // 8 : (start + COUNT_BLOCK_ROWS) // 8]
                (top_positions,) = places(
                    self.routes.tops.asked[tree, None], chunk_bits, len(chunk_counts)
                )
                in_bag = np.flatnonzero(chunk_counts > 0)
                row_offsets = (start + in_bag) * block.slots.shape[1]
                node_indices = self.routes.output_from(
                    tree,
                    top_positions.take(in_bag),
                    block.slots,
                    row_offsets,
                    has_missing=False,
                )
                # The two class counts are accumulated in the real and imaginary parts.
                weights = np.array([1, 1j]).take(
                    block.labels[start:].take(in_bag)
                ) * chunk_counts.take(in_bag)
                for column, shift in zip(columns, shifts):
                    np.add.at(
                        histogram,
                        block.slots.take(column.take(node_indices) + row_offsets)
                        + shift.take(node_indices),
                        weights,
                    )
        return histogram[: offsets[-1]].view(float).reshape(-1, 2)


def _coalesce_blocks(blocks: Iterator[Block]) -> Iterator[Block]:
    """Merge blocks with consecutive positions, transposing their slots to shape (rows, features)."""
    runs: list[list[Block]] = []
    for block in sorted(blocks, key=lambda block: block.bits[0]):
        if runs and runs[-1][-1].bits[-1] + 1 == block.bits[0]:
            runs[-1].append(block)
        else:
            runs.append([block])
    for run in runs:
        labels, positions = (
            np.concatenate([getattr(block, name) for block in run])
            for name in ("labels", "bits")
        )
        yield Block(
            run[0].group,
            np.ascontiguousarray(np.hstack([block.slots for block in run]).T),
            labels,
            positions,
        )


def find_best_splits(
    candidates: np.ndarray,
    offsets: np.ndarray,
    histogram: np.ndarray,
    starts: np.ndarray,
) -> np.ndarray:
    """Return each node's best split: column, last left slot, gain, and the counts for the node and its left child.

    ``histogram`` holds class counts for the bins of each node's candidate features, which begin at ``offsets``.
    """
    segment = np.repeat(np.arange(candidates.size), np.diff(offsets))
    cumulative_counts = np.pad(
        [histogram.sum(axis=1).cumsum(), histogram[:, 1].cumsum()], ((0, 0), (1, 0))
    )
    base_counts = cumulative_counts[:, offsets[segment]]
    (left_n, left_positives), (n, positives) = (
        cumulative_counts[:, 1:] - base_counts,
        cumulative_counts[:, offsets[segment + 1]] - base_counts,
    )
    gain = (
        2
        * (left_positives * n - positives * left_n) ** 2
        / np.maximum(left_n * (n - left_n) * n, 1)
    )

    node_indices = segment // candidates.shape[1]
    max_gain_bins = np.flatnonzero(
        gain
        == np.maximum.reduceat(gain, offsets[: -1 : candidates.shape[1]])[node_indices]
    )
    best_bins = max_gain_bins[
        np.unique(node_indices[max_gain_bins], return_index=True)[1]
    ]
    column = candidates.ravel()[segment[best_bins]]
    slot = starts[column] + best_bins - offsets[segment[best_bins]]
    return np.array(
        [
            column,
            slot,
            gain[best_bins],
            n[best_bins],
            positives[best_bins],
            left_n[best_bins],
            left_positives[best_bins],
        ]
    )


def make_leaf_nodes(
    tree: np.ndarray, node_id: np.ndarray, n: np.ndarray, yes: np.ndarray
) -> Nodes:
    """Create leaves that predict their majority class. During training, a split's threshold is its last left slot."""
    split_columns = np.full(len(tree), NO_SPLIT)
    zeros = np.zeros(len(tree))
    majority_class = 1.0 * (2 * yes > n)
    return Nodes(
        tree,
        node_id,
        split_columns,
        zeros.copy(),
        zeros.astype(bool),
        zeros.copy(),
        n.copy(),
        majority_class,
    )


def split_level(
    level: Nodes, open_indices: np.ndarray, splits: np.ndarray
) -> tuple[Nodes, np.ndarray]:
    """Apply splits to a level's open nodes in place, and return their children and a mask of the impure ones."""
    _, _, gain, n, positives, _, _ = splits
    level.cover[open_indices], level.value[open_indices] = n, 2 * positives > n
    has_gain = gain > GAIN_TOLERANCE
    split_indices, (column, slot, gain, n, positives, left_n, left_positives) = (
        open_indices[has_gain],
        splits[:, has_gain],
    )
    (
        level.column[split_indices],
        level.threshold[split_indices],
        level.gain[split_indices],
    ) = (column, slot, gain)
    n = np.column_stack([left_n, n - left_n]).ravel()
    positives = np.column_stack([left_positives, positives - left_positives]).ravel()
    children = make_leaf_nodes(
        np.repeat(level.tree[split_indices], 2),
        (2 * level.node_id[split_indices, None] + [0, 1]).ravel(),
        n,
        positives,
    )
    return children, (positives > 0) & (positives < n)
