"""Permutation of each feature across each tree's out-of-bag rows, without exchanging values between tasks.

A tree only distinguishes values by bin, so its out-of-bag rows are reduced to one histogram per feature. Each chunk of
consecutive rows (keyed by ``hand_no``) samples from the histogram without replacement and permutes its sample locally.
The result is an exactly uniform permutation, in which any row can receive any other's value, and only counts are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, expr, sort_array, struct

from statloom.functions.numeric import to_double_array
from statloom.operators.resampling import draw_without_replacement
from statloom.operators.trees.bagging import POSITION_COLUMN, BootstrapSamples
from statloom.operators.trees.blocks import Bins
from statloom.plans.frames import choose_task_count
from statloom.plans.partials import (
    Partials,
    collect_arrays,
    from_list_array,
    aggregate_partials,
)

LEAST_HAND_ROWS = 4_096
MOST_HAND_ROWS = 131_072
USUAL_HANDS = 1_024


@dataclass(frozen=True)
class FeaturePermutations:
    """Out-of-bag feature permutations for the trees of one forest."""

    bins: Bins
    bags: BootstrapSamples
    n_trees: int

    def hands(self, training: DataFrame, label: Column) -> DataFrame:
        """Group indexed ``training`` rows into one row per chunk, with ``members`` and per-tree bin counts (``deals``)."""
        spark = training.sparkSession
        values = to_double_array(self.bins.design.measures).alias("values")
        oob_histograms = collect_arrays(
            aggregate_partials(training.select(POSITION_COLUMN, values), self._urns)
        )
        trees_df = spark.range(
            self.n_trees,
            numPartitions=min(self.n_trees, spark.sparkContext.defaultParallelism),
        )
        bin_counts_df = trees_df.mapInArrow(
            partial(self._deal, oob_histograms),
            "hand_no bigint, tree bigint, counts binary",
        )
        bin_counts_df = bin_counts_df.groupBy("hand_no").agg(
            expr("sort_array(collect_list((tree, counts))).counts AS deals")
        )

        members = sort_array(
            collect_list(struct(POSITION_COLUMN, label.cast("int"), values))
        ).alias("members")
        chunks_df = training.groupBy(
            expr(f"{POSITION_COLUMN} div {self._hand_rows} AS hand_no")
        ).agg(members)
        n_tasks = choose_task_count(
            spark,
            math.ceil(self.bags.n_rows / self._hand_rows),
            least_rows=1,
            most_rows=8,
        )
        return chunks_df.join(bin_counts_df, "hand_no").repartitionById(
            n_tasks, (col("hand_no") % n_tasks).cast("int")
        )

    def shuffles(
        self, chunks: pa.RecordBatch
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (tree, labels, original values, permuted values) for the out-of-bag rows of each chunk and tree.

        Each value is represented by the upper edge of its bin.
        """
        edges = self.bins.upper_edges
        n_features = len(self.bins.edges)
        for members, counts_by_tree in zip(chunks["members"], chunks["deals"]):
            positions, labels, values = members.values.flatten()
            positions = positions.to_numpy()
            labels = labels.to_numpy()
            values = edges[self.bins.measure_slots(from_list_array(values, n_features))]
            rng = np.random.default_rng([self.bags.seed, self.n_trees, positions[0]])
            for tree, counts in enumerate(counts_by_tree.values):
                oob_indices = self.bags.lacking(tree, positions)
                sampled_values = edges.repeat(np.frombuffer(counts.as_py(), np.uint32))
                yield tree, labels[oob_indices], values[oob_indices], rng.permuted(
                    sampled_values.reshape(n_features, len(oob_indices)), axis=1
                ).T

    @property
    def _hand_rows(self) -> int:
        return min(
            max(self.bags.n_rows // USUAL_HANDS, LEAST_HAND_ROWS), MOST_HAND_ROWS
        )

    def _urns(self, batch: pa.RecordBatch) -> Partials:
        slots = self.bins.measure_slots(
            from_list_array(batch["values"], len(self.bins.edges))
        )
        for tree in range(self.n_trees):
            oob_indices = self.bags.lacking(tree, batch[POSITION_COLUMN].to_numpy())
            yield (tree,), np.bincount(
                slots[oob_indices].ravel(), minlength=self.bins.starts[-1]
            )

    def _deal(
        self, oob_histograms: dict, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for tree in (tree for batch in batches for tree in batch["id"].to_pylist()):
            rng, remaining_counts = np.random.default_rng(
                [self.bags.seed, self.n_trees + 1, tree]
            ), oob_histograms[
                tree,
            ].astype(
                int
            )
            for chunk_index, start in enumerate(
                range(0, self.bags.n_rows, self._hand_rows)
            ):
                n_oob = len(
                    self.bags.lacking(
                        tree,
                        np.arange(
                            start, min(start + self._hand_rows, self.bags.n_rows)
                        ),
                    )
                )
                counts_by_feature = np.split(remaining_counts, self.bins.starts[1:-1])
                counts = np.concatenate(
                    [
                        draw_without_replacement(rng, feature_counts, n_oob)
                        for feature_counts in counts_by_feature
                    ]
                )
                remaining_counts -= counts
                yield pa.record_batch(
                    {
                        "hand_no": [chunk_index],
                        "tree": [tree],
                        "counts": [np.uint32(counts).tobytes()],
                    }
                )
