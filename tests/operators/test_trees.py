from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from statloom.operators.trees import bagging, branches, donors
from statloom.operators.trees.bagging import POSITION_COLUMN
from statloom.operators.trees.forest import Forest
from tests.support.plain_trees import goes_right, parse_stored_trees, predict_tree
from tests.support.tables import to_pandas, to_spark

MEASURES = ["a", "b", "gain"]


@pytest.fixture(scope="module")
def rows():
    """Generate rows whose label depends on a, b and color. Numeric features have few enough values to bin exactly."""
    rng = np.random.default_rng(10)
    pdf = pd.DataFrame(rng.integers(0, 30, (1_500, 3)) / 10, columns=MEASURES)
    pdf["color"] = rng.choice(
        [*"rgbcmy", "rare", "é"], len(pdf), p=[*[0.165] * 6, 0.005, 0.005]
    )
    log_odds = 2 * (pdf.a > 1.5) * pdf.b - 2 + 1.5 * pdf.color.isin(["g", "y"])
    pdf["yes"] = rng.random(len(pdf)) < 1 / (1 + np.exp(-log_odds))
    return pdf.assign(id=pdf.index, twin=-pdf.a, fold=pdf.index % 2 + 1)


@pytest.fixture(scope="module")
def gappy(rows):
    return rows.assign(b=rows.b.mask(rows.yes & (rows.id % 5 == 0)))


def to_dense_matrix(rows, design):
    columns = {
        name: rows[name] if name in rows else rows.color == name.split("=")[1]
        for name in design.names
    }
    return pd.DataFrame(columns).astype(float)


def coded(rows, design):
    return design.coded(pa.RecordBatch.from_pandas(rows[design.sources]))


def get_node_members(tree, features):
    masks = {1: np.ones(len(features), bool)}
    for node_id, node in sorted(tree.items()):
        if node.feature is not None:
            right = goes_right(node, features[node.feature].to_numpy())
            masks[2 * node_id], masks[2 * node_id + 1] = (
                masks[node_id] & ~right,
                masks[node_id] & right,
            )
    return masks


@pytest.mark.parametrize("crown_depth", [10, 1])
def test_forest_nodes_match_bootstrap_counts_and_optimal_splits(
    spark, rows, monkeypatch, crown_depth
):
    monkeypatch.setattr(bagging, "CROWN_DEPTH", crown_depth)
    monkeypatch.setattr(branches, "BRANCH_ROWS", 420)
    monkeypatch.setattr(branches, "ROUTED_ROWS", 2_000)
    df = to_spark(spark, rows)
    forest = Forest.fit(df, "id", MEASURES, col("yes"), n_trees=5, max_depth=4, tries=3)
    positions = to_pandas(forest.training).sort_values("id")[POSITION_COLUMN]
    expected_oob_votes = np.zeros((2, len(rows)))
    for tree_id, tree in enumerate(parse_stored_trees(to_pandas(forest.table()))):
        bootstrap_counts = forest.bags.copies(tree_id, np.arange(len(rows)))[positions]
        assert tree[1].cover == len(rows)
        expected_oob_votes += (bootstrap_counts == 0) * np.array(
            [np.ones(len(rows)), predict_tree(tree, rows)]
        )

        def weighted_gini(mask):
            n = bootstrap_counts[mask].sum()
            n_positive = bootstrap_counts[mask & rows.yes].sum()
            return 2 * n_positive * (n - n_positive) / max(n, 1)

        for node_id, mask in get_node_members(tree, rows).items():
            node = tree[node_id]
            assert node.cover == bootstrap_counts[mask].sum()
            if node.feature is None:
                assert node.value == (
                    2 * bootstrap_counts[mask & rows.yes].sum() > node.cover
                )
                continue
            left_masks = (
                (rows[name] <= value).to_numpy()
                for name in MEASURES
                for value in rows[name].unique()
            )
            min_impurity = min(
                weighted_gini(mask & left) + weighted_gini(mask & ~left)
                for left in left_masks
            )
            assert node.gain == pytest.approx(weighted_gini(mask) - min_impurity)
    votes = to_pandas(forest.out_of_bag_votes()).sort_values("id")
    np.testing.assert_array_equal(
        votes[["n_votes", "positive_votes"]].T, expected_oob_votes
    )
    importance = to_pandas(forest.importance()).set_index("feature")
    accuracy_drops = importance.mean_decrease_accuracy
    by_class = importance[["decrease_among_negatives", "decrease_among_positives"]]
    assert (
        abs(accuracy_drops["gain"]) < 0.02 < accuracy_drops["b"] < accuracy_drops["a"]
    )
    np.testing.assert_allclose(
        by_class @ [1 - rows.yes.mean(), rows.yes.mean()], accuracy_drops, atol=0.005
    )


@pytest.mark.parametrize("hand_rows", [4_096, 1])
def test_each_tree_permutes_across_all_its_out_of_bag_rows(
    spark, monkeypatch, hand_rows
):
    monkeypatch.setattr(donors, "LEAST_HAND_ROWS", hand_rows)
    # All trees make the same perfect split, so permuting a tree's out-of-bag rows adds equally many errors per class.
    df = spark.range(400).selectExpr("id", "id % 2 AS x")
    counts = Forest.fit(df, "id", ["x"], col("x") == 1, n_trees=40)._accuracy_counts()
    added_errors = counts[:, :, 1] - counts[:, :, 2]
    assert (added_errors[:, 0] == added_errors[:, 1]).all() and added_errors.min() > 0
    # With single-row batches, every changed value must have come from another batch.
    assert added_errors.sum() / counts[:, :, 0].sum() == pytest.approx(0.5, abs=0.03)


def test_large_forest_without_depth_limit_grows_until_leaves_are_pure(spark):
    df = spark.range(240).selectExpr(
        "id", "id % 30 AS x", "id div 30 AS y", "(id + id div 30) % 2 = 0 AS yes"
    )
    forest = Forest.fit(
        df, "id", ["x", "y"], col("yes"), n_trees=500, max_depth=None, tries=2
    )
    max_node_id, n_nodes = forest.table().agg(F.max("node_id"), count("*")).first()
    assert (
        max_node_id >= 2**20
        and n_nodes < 500 * 480
        and forest.ensemble.voters.depths.max() == bagging.CROWN_DEPTH
    )
    assert forest.with_votes(df).where("(vote_share > 0.5) != yes").isEmpty()
