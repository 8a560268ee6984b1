"""Recursive reference implementations of decision trees and ensemble scoring, independent of the library code."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd


@dataclass
class Node:
    node_id: int
    rows: dict
    feature: str = None
    gain: float = None
    statistic: float = None
    lower: list = None
    upper: list = None
    threshold: float = None
    margin: float = 1e-9
    children: tuple = ()

    @property
    def path(self):
        return f"{self.node_id:b}"[1:].replace("0", "L").replace("1", "R")

    @property
    def n_rows(self):
        return len(self.rows["yes"])

    @property
    def n_yes(self):
        return int(self.rows["yes"].sum())

    @property
    def errors(self):
        return min(self.n_yes, self.n_rows - self.n_yes)

    def walk(self):
        yield self
        for child in self.children:
            yield from child.walk()

    def table(self):
        return pd.DataFrame(
            {
                "node_id": node.node_id,
                "depth": node.node_id.bit_length() - 1,
                **{
                    name: getattr(node, name)
                    for name in (
                        "n_rows",
                        "n_yes",
                        "feature",
                        "gain",
                        "statistic",
                        "threshold",
                    )
                },
                "left_levels": (
                    "|".join(sorted(node.lower))
                    if node.children and node.threshold is None
                    else None
                ),
            }
            for node in self.walk()
        )

    def leaf(self, row):
        if not self.children:
            return self
        (left, right), value = self.children, row[self.feature]
        majority_child = left if left.n_rows >= right.n_rows else right
        if self.threshold is None:
            return (
                left
                if value in self.lower
                else right if value in self.upper else majority_child
            ).leaf(row)
        if not np.isfinite(value):
            return majority_child.leaf(row)
        return (left if value <= self.threshold - self.margin else right).leaf(row)

    def pruned(self, alpha):
        """Return the smallest subtree that minimises ``errors + alpha * leaves``, along with that cost."""
        as_leaf = Node(self.node_id, self.rows), self.errors + alpha
        if not self.children:
            return as_leaf
        children, costs = zip(*(child.pruned(alpha) for child in self.children))
        return (
            (Node(**{**vars(self), "children": children}), sum(costs))
            if sum(costs) < as_leaf[1] - 1e-9
            else as_leaf
        )

    def at(self, cp):
        return self.pruned(cp * self.errors)[0]

    def subtrees(self):
        """Yield (splits, cp, relative error) from the largest subtree to the root, using weakest-link pruning."""
        tree, alpha = self.pruned(0)[0], Fraction(0)
        while True:
            errors = {
                node.node_id: [leaf.errors for leaf in node.walk() if not leaf.children]
                for node in tree.walk()
            }
            yield len(errors[1]) - 1, float(alpha / self.errors), sum(
                errors[1]
            ) / self.errors
            if not tree.children:
                return
            split_nodes = [node for node in tree.walk() if node.children]
            alpha = min(
                Fraction(
                    node.errors - sum(errors[node.node_id]),
                    len(errors[node.node_id]) - 1,
                )
                for node in split_nodes
            )
            tree = tree.pruned(alpha)[0]


def to_column_arrays(df, features, labels):
    return {
        "yes": np.asarray(labels, bool),
        **{name: df[name].to_numpy() for name in features},
    }


def _count_by_value(rows, feature):
    values, codes = np.unique(rows[feature], return_inverse=True)
    counts = np.bincount(codes)
    positives = np.bincount(codes, rows["yes"])
    order = (
        np.argsort(positives / counts, kind="stable")
        if values.dtype == object
        else np.arange(len(values))
    )
    return values[order], counts[order], positives[order]


def _split(node, features, fit_subtree):
    def impurity(n, n_pos):
        return 2 * n_pos * (n - n_pos) / n

    candidates = []
    n_rows = node.n_rows
    n_yes = node.n_yes
    for feature in features:
        values, counts, positives = _count_by_value(node.rows, feature)
        for split_index, (n_left, left_yes) in enumerate(
            zip(counts.cumsum(), positives.cumsum()), 1
        ):
            if 7 <= n_left <= n_rows - 7:
                gain = (
                    impurity(n_rows, n_yes)
                    - impurity(n_left, left_yes)
                    - impurity(n_rows - n_left, n_yes - left_yes)
                )
                candidates.append((gain, feature, values, split_index))
    best_gain = max((split[0] for split in candidates), default=0)
    if best_gain > 1e-9:
        node.gain, node.feature, values, split_index = next(
            c for c in candidates if c[0] >= best_gain - 1e-9
        )
        node.lower, node.upper = list(values[:split_index]), list(values[split_index:])
        node.threshold = (
            None
            if values.dtype == object
            else (values[split_index - 1] + values[split_index]) / 2
        )
        goes_left = pd.Series(node.rows[node.feature]).isin(node.lower).to_numpy()
        child_rows = (
            {name: column[mask] for name, column in node.rows.items()}
            for mask in (goes_left, ~goes_left)
        )
        node.children = tuple(
            fit_subtree(rows, 2 * node.node_id + offset)
            for offset, rows in enumerate(child_rows)
        )
    return node


def fit_gini_tree(rows, node_id=1):
    node = Node(node_id, rows)
    can_split = node.n_rows >= 20 and node_id < 2**30 and node.errors
    return _split(node, list(rows)[1:], fit_gini_tree) if can_split else node


def fit_conditional_tree(rows, node_id=1, confidence=0.99, min_split=150, max_depth=3):
    node, tests = Node(node_id, rows, margin=0.0), []
    if node.n_rows < min_split or node_id >= 2**max_depth or not node.errors:
        return node
    for feature_index, feature in enumerate(list(rows)[1:]):
        values, counts, positives = _count_by_value(rows, feature)
        if len(values) > 1 and values.dtype == object:
            expected = (
                np.outer([node.n_yes, node.n_rows - node.n_yes], counts) / node.n_rows
            )
            statistic = (
                np.square([positives, counts - positives] - expected) / expected
            ).sum() * (1 - 1 / node.n_rows)
            tests.append(
                (
                    log_chi_square_tail(statistic, len(values) - 1),
                    feature_index,
                    feature,
                    statistic,
                )
            )
        elif len(values) > 1:
            statistic = (node.n_rows - 1) * np.corrcoef(rows[feature], rows["yes"])[
                0, 1
            ] ** 2
            tests.append(
                (log_chi_square_tail(statistic, 1), feature_index, feature, statistic)
            )
    best_test = min(tests, default=(0.0, 0, None, None))
    log_p, _, feature, statistic = next(
        (test for test in tests if test[0] <= best_test[0] * (1 - 1e-9)), best_test
    )
    fit_subtree = partial(
        fit_conditional_tree,
        confidence=confidence,
        min_split=min_split,
        max_depth=max_depth,
    )
    if (1 - math.exp(log_p)) ** (len(rows) - 1) > confidence and _split(
        node, [feature], fit_subtree
    ).children:
        node.statistic, node.threshold = statistic, (
            None if node.threshold is None else node.lower[-1]
        )
    return node


def log_chi_square_tail(statistic, dof):
    """Compute the log chi-square tail probability by integrating the density of the statistic's square root."""
    roots = math.sqrt(statistic) + np.linspace(1e-6, 1, 200_001) ** 3 * (
        40 + 2 * math.sqrt(dof)
    )
    log_density = (
        (dof - 1) * np.log(roots)
        - roots**2 / 2
        - (dof / 2 - 1) * math.log(2)
        - math.lgamma(dof / 2)
    )
    return log_density.max() + math.log(
        np.trapezoid(np.exp(log_density - log_density.max()), roots)
    )


def surrogate_importance(tree):
    features = list(tree.rows)[1:]
    gains = pd.DataFrame(
        0.0, pd.Index(features, name="feature"), ["primary_gain", "surrogate_gain"]
    )
    for node in (node for node in tree.walk() if node.children):
        gains.loc[node.feature, "primary_gain"] += node.gain
        goes_left = pd.Series(node.rows[node.feature]).isin(node.lower).to_numpy()
        baseline, agreements = max(goes_left.sum(), (~goes_left).sum()), {}
        for feature in (feature for feature in features if feature != node.feature):
            column = node.rows[feature]
            if column.dtype == object:
                agreements[feature] = pd.crosstab(column, goes_left).max(axis=1).sum()
            else:
                n_matches = np.array(
                    [
                        ((column <= value) == goes_left).sum()
                        for value in np.unique(column)
                    ]
                )
                agreements[feature] = np.maximum(
                    n_matches, node.n_rows - n_matches
                ).max()
        for feature in sorted(agreements, key=lambda name: -agreements[name])[:5]:
            gains.loc[feature, "surrogate_gain"] += (
                node.gain * (agreements[feature] - baseline) / (node.n_rows - baseline)
            )
    return gains.reset_index()


def parse_stored_trees(nodes):
    """Parse a saved ensemble into one dict per tree, keyed by node ID."""
    return [
        {node.node_id: node for node in tree.itertuples()}
        for _, tree in nodes.groupby("tree")
    ]


def goes_right(node, values):
    return np.where(np.isnan(values), node.missing_right, values > node.threshold)


def predict_tree(tree, design, known_features=None, node_id=1):
    """Return a prediction per row. Splits on columns not in ``known_features`` average their branches by cover."""
    node = tree[node_id]
    if node.feature is None:
        return np.full(len(design), node.value)
    left, right = (
        predict_tree(tree, design, known_features, 2 * node_id + offset)
        for offset in (0, 1)
    )
    if known_features is None or node.feature in known_features:
        return np.where(
            goes_right(node, design[node.feature].to_numpy(float)), right, left
        )
    return (
        left * tree[2 * node_id].cover + right * tree[2 * node_id + 1].cover
    ) / node.cover


def exact_shapley(players, value_fn):
    """Compute exact Shapley values by enumerating every coalition."""
    values = {
        frozenset(c): value_fn(c)
        for size in range(len(players) + 1)
        for c in combinations(players, size)
    }
    return {
        player: sum(
            (values[coalition | {player}] - value)
            / (len(players) * math.comb(len(players) - 1, len(coalition)))
            for coalition, value in values.items()
            if player not in coalition
        )
        for player in players
    }
