"""Random forests with out-of-bag votes and feature importances (Breiman 2001), which Spark ML's forest lacks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from statloom.functions.literals import double_array_literal
from statloom.functions.numeric import all_finite, to_double_array
from statloom.functions.randomness import DEFAULT_SEED
from statloom.operators.encoding import Design
from statloom.operators.explain import Predict
from statloom.operators.trees.bagging import (
    POSITION_COLUMN,
    BootstrapSamples,
    ForestSettings,
    grow_top_levels,
)
from statloom.operators.trees.blocks import Bins
from statloom.operators.trees.branches import (
    ROUTED_ROW_SCHEMA,
    Subtrees,
    make_routed_batch,
)
from statloom.operators.trees.donors import FeaturePermutations
from statloom.operators.trees.ensemble import DEEPEST, NO_SPLIT, Ensemble, Voters
from statloom.plans.frames import TooLargeError, create_small_df, repartition_if_small
from statloom.plans.lineage import materialize
from statloom.plans.partials import (
    Partials,
    collect_arrays,
    from_list_array,
    aggregate_partials,
)

MAX_COLLECTED_NODES = 10_000_000
_LABEL_COLUMN = "_bag_label"
_IMPORTANCE_SCHEMA = (
    "feature string, mean_decrease_gini double, mean_decrease_accuracy double, accuracy_std_error double,"
    " gini_place int, accuracy_place int, decrease_among_negatives double, decrease_among_positives double"
)

# Maps a batch to tuples of (tree index, feature values of the rows to evaluate, integer tag for each row).
TreeQueryFn = Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray, np.ndarray]]]


@dataclass(frozen=True)
class Forest:
    """A fitted forest of binary classification trees, with the numbered ``training`` rows that ``bags`` samples from.

    ``ensemble`` holds the top ``CROWN_DEPTH`` levels. A leaf value of NaN means that the tree continues in a subtree,
    which is stored on the executors in ``branches``.
    """

    ensemble: Ensemble
    bins: Bins
    bags: BootstrapSamples
    training: DataFrame
    branches: Subtrees | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: str,
        features: Sequence[str],
        label: Column,
        n_trees: int = 500,
        max_depth: int | None = 10,
        tries: int | None = None,
        max_bins: int = 32,
        seed: int = DEFAULT_SEED,
    ) -> Forest:
        """Fit on labelled rows with finite features, sampling ``tries`` features per split (default: sqrt(n_features)).

        If ``max_depth`` is None, trees grow until no sampled feature splits a leaf or a node ID would overflow 64 bits.
        """
        if max_depth is not None and max_depth < 1:
            raise ValueError("max_depth must be at least 1, or None")
        depth = DEEPEST if max_depth is None else min(max_depth, DEEPEST)
        settings = ForestSettings(
            n_trees, depth, tries or math.isqrt(len(features)), max_bins
        )
        valid_df = df.where(label.isNotNull() & all_finite(features)).withColumn(
            _LABEL_COLUMN, label
        )
        bootstrap, training_df = BootstrapSamples.number(valid_df, key, seed)
        bins = Bins.fit(
            training_df, Design(tuple(features)), bootstrap.n_rows, max_bins
        )
        top_levels = grow_top_levels(
            training_df, bins, col(_LABEL_COLUMN), bootstrap, settings
        )
        if not np.isnan(top_levels.nodes.value).any():
            return cls(top_levels, bins, bootstrap, training_df)

        def iter_in_bag_rows(
            batch: pa.RecordBatch,
        ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
            values = from_list_array(batch["values"], len(features))
            labels = batch[_LABEL_COLUMN].to_numpy(zero_copy_only=False)
            for tree in range(n_trees):
                weights = bootstrap.copies(
                    tree, batch[POSITION_COLUMN].to_numpy()
                ).astype(np.int64)
                yield tree, values[weights > 0], (2 * weights + labels)[weights > 0]

        routed_df = _route_to_subtrees(
            training_df.select(
                POSITION_COLUMN,
                _LABEL_COLUMN,
                to_double_array(features).alias("values"),
            ),
            top_levels,
            bins,
            iter_in_bag_rows,
        )
        return cls(
            top_levels,
            bins,
            bootstrap,
            training_df,
            Subtrees.grow(routed_df, bins.starts, settings, seed),
        )

    def table(self) -> DataFrame:
        """Return one row per node. Split nodes have a ``feature``; leaves store their vote in ``value``."""
        top_nodes_df = self.ensemble.table(self.training.sparkSession)
        if not self.branches:
            return top_nodes_df
        split_fields = {
            "feature": get(lit(list(self.bins.design.measures)), "column"),
            "threshold": double_array_literal(self.bins.upper_edges)[
                col("threshold").cast("int")
            ],
            "missing_right": col("missing_right"),
            "gain": col("gain"),
        }
        is_split = col("column") != NO_SPLIT
        fields = {name: when(is_split, field) for name, field in split_fields.items()}
        subtree_nodes_df = self.branches.nodes.withColumns(
            {**fields, "value": when(~is_split, col("value"))}
        )
        return top_nodes_df.union(subtree_nodes_df.select(top_nodes_df.columns)).where(
            "NOT isnan(value)"
        )

    @property
    def predict(self) -> Predict:
        """A function that maps a feature array to the fraction of trees voting 1.

        It holds all nodes in memory, so forests above ``MAX_COLLECTED_NODES`` are rejected; use :meth:`with_votes`.
        """
        if self.branches and self.branches.nodes.count() > MAX_COLLECTED_NODES:
            raise TooLargeError(
                f"more than {MAX_COLLECTED_NODES:,} nodes; set a max_depth"
            )
        voters = (
            Ensemble.from_table(self.table(), self.bins.design)
            if self.branches
            else self.ensemble
        ).voters
        return lambda values: voters.total(values) / max(voters.n_trees, 1)

    def with_votes(self, df: DataFrame) -> DataFrame:
        """Add ``n_votes``, ``positive_votes`` and ``vote_share`` over all trees. Missing values take the left child."""
        voters = self._crown_voters
        feature_names = self.bins.design.measures

        @arrow_udf("int")
        def count_votes(features: pa.Array) -> pa.Array:
            return pa.array(
                voters.total(from_list_array(features, len(feature_names))).astype(
                    np.int32
                )
            )

        vote_columns = {
            "n_votes": lit(voters.n_trees),
            "positive_votes": count_votes(to_double_array(feature_names)),
        }
        scored_df = repartition_if_small(df, df.count()).withColumns(vote_columns)
        if self.branches:
            indexed_df = materialize(
                scored_df.withColumn("_row_no", monotonically_increasing_id())
            )
            scored_df = self._with_branch_votes(
                indexed_df, "_row_no", lambda tree, row_ids: slice(None)
            ).drop("_row_no")
        return _with_vote_share(scored_df)

    def out_of_bag_votes(self) -> DataFrame:
        """Score each training row as in :meth:`with_votes`, using only the trees for which it is out-of-bag."""
        voters = self._crown_voters
        feature_names = self.bins.design.measures
        bootstrap = self.bags

        @arrow_udf("n_votes int, positive_votes int")
        def count_votes(features: pa.Array, positions: pa.Array) -> pa.Array:
            values = from_list_array(features, len(feature_names))
            votes = np.zeros((2, len(features)), np.int32)
            for tree, predictions in enumerate(voters.outputs(values)):
                is_out_of_bag = bootstrap.copies(tree, positions.to_numpy()) == 0
                votes[0] += is_out_of_bag
                votes[1] += is_out_of_bag & (predictions > 0)
            return pa.StructArray.from_arrays(
                list(votes), ["n_votes", "positive_votes"]
            )

        # The UDF needs consecutive positions, so mark it nondeterministic to prevent filter pushdown past it.
        counts_df = self.training.withColumn(
            "_votes",
            count_votes.asNondeterministic()(
                to_double_array(feature_names), POSITION_COLUMN
            ),
        )
        scored_df = counts_df.select("*", "_votes.*")
        if self.branches:
            scored_df = self._with_branch_votes(
                scored_df, POSITION_COLUMN, bootstrap.lacking
            )
        return _with_vote_share(
            scored_df.drop("_votes", POSITION_COLUMN, _LABEL_COLUMN)
        )

    def importance(self) -> DataFrame:
        """Return each feature's mean decrease in Gini impurity and in out-of-bag accuracy (overall and per class).

        Each feature is permuted independently for each tree, across all of that tree's out-of-bag rows.
        """
        feature_names = self.bins.design.measures
        rows = []
        if self.bags.n_rows and (counts := self._accuracy_counts()).any():
            drops, *drops_by_class = map(
                _accuracy_drops, (counts.sum(axis=1), counts[:, 0], counts[:, 1])
            )
            gini = self._gains() / len(counts)
            ranks = (
                np.argsort(np.argsort(-metric, kind="stable")) + 1
                for metric in (gini, drops.mean(axis=0))
            )
            std_error = drops.std(axis=0) / math.sqrt(len(drops))
            class_means = (class_drops.mean(axis=0) for class_drops in drops_by_class)
            rows = zip(
                feature_names, gini, drops.mean(axis=0), std_error, *ranks, *class_means
            )
        return create_small_df(self.training.sparkSession, rows, _IMPORTANCE_SCHEMA)

    @cached_property
    def _crown_voters(self) -> Voters:
        """The top levels with subtree placeholders voting 0, so that subtrees only need to return positive votes."""
        return self.ensemble.voters._replace(
            value=np.nan_to_num(self.ensemble.nodes.value)
        )

    def _with_branch_votes(
        self, scored_df: DataFrame, id_column: str, select_rows: Callable
    ) -> DataFrame:
        """Add subtree votes to ``positive_votes``. ``select_rows`` uses row IDs to choose the rows each tree scores."""
        feature_names = self.bins.design.measures
        n_trees = self.ensemble.voters.n_trees

        def iter_queries(
            batch: pa.RecordBatch,
        ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
            values = from_list_array(batch["values"], len(feature_names))
            row_ids = batch[id_column].to_numpy()
            for tree in range(n_trees):
                rows = select_rows(tree, row_ids)
                yield tree, values[rows], row_ids[rows]

        positives_df = self._branch_positives(
            scored_df.select(id_column, to_double_array(feature_names).alias("values")),
            iter_queries,
        )
        subtree_votes_df = positives_df.groupBy(col("tag").alias(id_column)).agg(
            count("*").cast("int").alias("_more")
        )
        total = expr("positive_votes + coalesce(_more, 0)")
        return (
            scored_df.join(subtree_votes_df, id_column, "left")
            .withColumn("positive_votes", total)
            .drop("_more")
        )

    def _branch_positives(self, df: DataFrame, query_fn: TreeQueryFn) -> DataFrame:
        return self.branches.positive_votes(
            _route_to_subtrees(df, self.ensemble, self.bins, query_fn)
        )

    def _gains(self) -> np.ndarray:
        gains = self.ensemble.per_column(self.ensemble.nodes.gain)
        if self.branches:
            for column, gain in (
                self.branches.nodes.where("gain > 0")
                .groupBy("column")
                .sum("gain")
                .collect()
            ):
                gains[column] += gain
        return gains

    def _accuracy_counts(self) -> np.ndarray:
        """Count out-of-bag rows and correct predictions per tree and class, before and after permuting each feature."""
        voters = self._crown_voters
        n_features = len(self.bins.edges)
        permutations = FeaturePermutations(self.bins, self.bags, voters.n_trees)
        samples_df = permutations.hands(self.training, col(_LABEL_COLUMN))

        def summarize(batch: pa.RecordBatch) -> Partials:
            return (
                ((tree,), _vote_counts(voters, tree, *arrays))
                for tree, *arrays in permutations.shuffles(batch)
            )

        def iter_queries(
            batch: pa.RecordBatch,
        ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
            """Tag rows with the flat index of the tree's count to increment on a positive vote. Negative tags decrement."""
            for tree, labels, original, permuted in permutations.shuffles(batch):
                (row, feature, changed_rows), baseline_tags = (
                    _changes(original, permuted),
                    labels.astype(np.int64) * (n_features + 2) + 1,
                )
                delta_tags = baseline_tags[row] + feature + 1
                yield tree, np.vstack(
                    [original, changed_rows, original[row]]
                ), np.concatenate([baseline_tags, delta_tags, -delta_tags])

        counts_by_tree = collect_arrays(aggregate_partials(samples_df, summarize))
        counts = np.array([counts_by_tree[tree,] for tree in range(voters.n_trees)])
        if self.branches:
            for tree, tag, n_votes in (
                self._branch_positives(samples_df, iter_queries)
                .groupBy("tree", "tag")
                .count()
                .collect()
            ):
                counts[tree].flat[abs(tag)] += np.sign(tag) * n_votes
        counts[:, :, 2:] += counts[:, :, 1:2]
        counts[:, 0, 1:] = counts[:, 0, :1] - counts[:, 0, 1:]
        return counts


def _route_to_subtrees(
    df: DataFrame, top_levels: Ensemble, bins: Bins, query_fn: TreeQueryFn
) -> DataFrame:
    """Return the queried rows that continue past the top levels into a subtree, using ``ROUTED_ROW_SCHEMA``."""
    voters = top_levels.voters
    node_ids = top_levels.nodes.node_id

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, values, tags in (
            query for batch in batches for query in query_fn(batch)
        ):
            leaves = voters.leaves(tree, values, has_missing=False)
            if len(rows := np.flatnonzero(np.isnan(voters.value[leaves]))):
                yield make_routed_batch(
                    tree,
                    node_ids[leaves[rows]],
                    tags[rows],
                    bins.measure_slots(values[rows]),
                )

    return df.mapInArrow(route, from_arrow_schema(ROUTED_ROW_SCHEMA))


def _with_vote_share(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn("vote_share", try_divide("positive_votes", "n_votes"))


def _changes(
    original: np.ndarray, permuted: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each changed cell's row and feature index, and a copy of its row with only that value permuted."""
    row, feature = np.nonzero(original != permuted)
    changed_rows = original.take(row, axis=0)
    changed_rows[np.arange(len(row)), feature] = permuted[row, feature]
    return row, feature, changed_rows


def _vote_counts(
    voters: Voters,
    tree: int,
    labels: np.ndarray,
    original: np.ndarray,
    permuted: np.ndarray,
) -> np.ndarray:
    """Return a tree's row count, positive votes and change in votes from permuting each feature, per class."""
    (leaves, diverged_cells, rerouted_leaves), n_features = (
        _reroute_permuted_rows(voters, tree, original, permuted),
        original.shape[1],
    )
    votes, (row, feature) = voters.value.take(leaves), np.divmod(
        diverged_cells, n_features
    )
    vote_deltas = np.bincount(
        labels[row] * n_features + feature,
        voters.value.take(rerouted_leaves) - votes[row],
        2 * n_features,
    )
    return np.column_stack(
        [
            np.bincount(labels, minlength=2),
            np.bincount(labels, votes, 2),
            vote_deltas.reshape(2, n_features),
        ]
    )


def _reroute_permuted_rows(
    voters: Voters, tree: int, original: np.ndarray, permuted: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each row's leaf, the cells whose permuted value changes the decision path, and the resulting leaves.

    A permuted row is traversed only from the node where it first diverges from the original path.
    """
    row_offsets = np.arange(len(original)) * original.shape[1]
    values = np.concatenate([original, permuted], axis=None)
    nodes = np.full(len(original), voters.roots[tree])
    on_path = np.ones(original.size, bool)
    diverged_cells = rerouted_offsets = rerouted_nodes = np.empty(0, np.intp)
    for _ in range(voters.depths[tree]):
        cells = voters.source.take(rerouted_nodes) + rerouted_offsets
        rerouted_nodes = voters.left.take(rerouted_nodes) + voters.goes_right(
            rerouted_nodes,
            values.take(cells + (cells == diverged_cells) * original.size),
            False,
        )
        cells = voters.source.take(nodes) + row_offsets
        left_children = voters.left.take(nodes)
        goes_right, permuted_goes_right = voters.goes_right(
            nodes, values.reshape(2, -1).take(cells, axis=1), False
        )
        diverging_rows = np.flatnonzero(
            (goes_right != permuted_goes_right) & on_path.take(cells)
        )
        nodes, on_path[cells[diverging_rows]] = left_children + goes_right, False
        diverged_cells = np.concatenate([diverged_cells, cells[diverging_rows]])
        rerouted_offsets = np.concatenate(
            [rerouted_offsets, row_offsets[diverging_rows]]
        )
        rerouted_nodes = np.concatenate(
            [
                rerouted_nodes,
                left_children[diverging_rows] + permuted_goes_right[diverging_rows],
            ]
        )
    return nodes, diverged_cells, rerouted_nodes


def _accuracy_drops(counts: np.ndarray) -> np.ndarray:
    """Return accuracy decreases (trees x features) for trees with out-of-bag rows, or one NaN row if there are none."""
    oob_counts = counts[counts[:, 0] > 0]
    return (
        (oob_counts[:, 1:2] - oob_counts[:, 2:]) / oob_counts[:, :1]
        if len(oob_counts)
        else np.full_like(counts[:1, 2:], np.nan)
    )
