from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statloom.operators import resampling, shuffling, urns
from statloom.operators.resampling import draw_without_replacement
from statloom.operators.splits import (
    exact_sample,
    with_stratified_folds,
    random_folds,
    random_split,
    with_stratified_split,
)
from tests.support.tables import assert_same_rows, to_pandas, to_spark

LABELS = ["yes"] * 536 + ["no"] * 1_464 + ["rare"] * 3
ROWS = pd.DataFrame({"id": range(len(LABELS)), "label": LABELS}).eval(
    "x = id % 17 * 1.0"
)


def test_splits_have_exact_sizes_in_every_class(spark):
    df = to_spark(spark, ROWS)
    split_columns = {
        "split": random_split(df, ["id"], Fraction(7, 10), strata="label"),
        "other_seed": random_split(df, ["id"], Fraction(7, 10), seed=1, strata="label"),
        "fold": random_folds(df, ["id"], 10, strata="label")[0],
        "ten": exact_sample(df, ["id"], 10),
        "all": exact_sample(df, ["id"], 10**6),
    }
    result = to_pandas(df.withColumns(split_columns))
    assert result[result.split == "train"].label.value_counts().to_dict() == {
        "yes": 376,
        "no": 1_025,
        "rare": 3,
    }
    assert (result.split == result.other_seed).mean() == pytest.approx(0.58, abs=0.04)
    assert np.ptp(pd.crosstab(result.label, result.fold), axis=1).max() == 1
    assert result.ten.sum() == 10 and result["all"].all()


def test_stratified_split_matches_random_split_and_supports_many_strata(spark):
    df = to_spark(spark, ROWS.assign(shop=ROWS.id % 500))
    train_fraction = Fraction(7, 10)
    stratified_df = with_stratified_folds(
        with_stratified_split(df, ["id"], train_fraction, ["label"]),
        ["id"],
        3,
        ["label"],
    )
    (fold,) = random_folds(df, ["id"], 3, strata="label")
    split_columns = {
        "split": random_split(df, ["id"], train_fraction, strata="label"),
        "fold": fold,
    }
    assert_same_rows(
        to_pandas(stratified_df), to_pandas(df.withColumns(split_columns)), "id"
    )
    train_counts = (
        to_pandas(with_stratified_split(df, ["id"], train_fraction, ["shop"]))
        .query("split == 'train'")
        .shop.value_counts()
    )
    assert train_counts.to_dict() == {shop: 4 if shop < 3 else 3 for shop in range(500)}


@pytest.mark.parametrize(
    ("block_values", "tile_values"), [(4_000, 4_000), (600, 2_000), (600, 1_999)]
)
def test_replicates_are_independent_permutations_of_all_rows(
    spark, monkeypatch, block_values, tile_values
):
    monkeypatch.setattr(shuffling, "TILE_VALUES", tile_values)
    monkeypatch.setattr(shuffling, "BLOCK_VALUES", block_values)
    monkeypatch.setattr(shuffling, "MOVED_VALUES", 600_000)
    df = spark.range(1_000).selectExpr(
        "id", "double(id < 300) AS a", "double(id < 400) AS b"
    )
    products = 1_000 * shuffling.permuted_products(
        df, ["id"], ["a", "b"], np.zeros(2), 600, seed=1
    )
    np.testing.assert_allclose(products[:, [0, 1], [0, 1]], [[300, 400]] * 600)
    z_scores = (products[:, 0, 1] - 120) / np.sqrt(120 * 0.7 * 0.6)
    assert [z_scores.mean(), z_scores.std()] == pytest.approx([0, 1], abs=0.12)
    assert all(
        abs(np.corrcoef(z_scores[lag:], z_scores[:-lag])[0, 1]) < 0.15
        for lag in (1, 2, 300)
    )


def test_tiles_reproduce_the_same_permutation_and_are_sent_once(spark, monkeypatch):
    monkeypatch.setattr(shuffling, "BLOCK_VALUES", 700)
    monkeypatch.setattr(shuffling, "TILE_VALUES", 2_000)
    row_counts = []
    original = shuffling.partition_arrays
    monkeypatch.setattr(
        shuffling,
        "partition_arrays",
        lambda df, func: row_counts.append(df.count()) or original(df, func),
    )
    values = np.random.default_rng(2).normal(size=(5, 500))
    df = to_spark(spark, {"id": range(500), **dict(zip("abcde", values))})
    for replicates in (20, 200):
        actual = shuffling.permuted_products(
            df, ["id"], "abcde", np.zeros(5), replicates, seed=1
        )
        for replicate, products in enumerate(actual):
            column_groups = zip(
                np.array_split(values, 3),
                (np.random.default_rng([1, replicate, i]) for i in range(3)),
            )
            permuted = np.vstack(
                [rng.permuted(group, axis=1) for group, rng in column_groups]
            )
            np.testing.assert_allclose(products, permuted @ permuted.T / 500)
    assert row_counts[0] == row_counts[1]


def test_bucket_counts_are_consistent_across_blocks_and_vary_by_replicate():
    sizes = np.array([300, 300, 300, 100])
    first, second = (
        [
            shuffling._bucket_counts([1, replicate], 2, sizes, block)
            for block in range(4)
        ]
        for replicate in (0, 1)
    )
    assert (np.sum(first, axis=0) == sizes).all() and (
        np.sum(first, axis=2).T == sizes
    ).all()
    assert not np.array_equal(first, second)


@settings(database=None, derandomize=True, deadline=None, max_examples=40)
@given(st.integers(1, 700), st.floats(0, 1), st.integers(1, 20))
def test_resampling_is_independent_of_partition_boundaries(
    n_rows, split_fraction, block_length
):
    boundary = int(split_fraction * n_rows)
    for resample in (
        lambda row_range: resampling.draw_counts([5], n_rows, n_rows, 8, row_range),
        lambda row_range: resampling.block_draw_counts(
            [5], n_rows, block_length, 8, row_range
        ),
    ):
        expected = resample(range(n_rows))
        assert (expected.sum(axis=1) == n_rows).all()
        np.testing.assert_array_equal(
            np.hstack([resample(range(boundary)), resample(range(boundary, n_rows))]),
            expected,
        )


def test_block_bootstrap_samples_uniformly_and_correlates_adjacent_rows():
    counts = resampling.block_draw_counts([1], 300, 14, 20_000, range(300))
    np.testing.assert_allclose(counts.mean(axis=0), 1, atol=0.04)
    correlations = np.corrcoef(counts[:, [0, 299, 7, 150]].T)[0]
    assert (
        correlations[1] > 0.9 and 0.4 < correlations[2] < 0.55 and correlations[3] < 0
    )


def test_draws_without_replacement_are_hypergeometric_beyond_a_billion_rows():
    sizes = np.array([4 * 10**11, 6 * 10**11, 0])
    rng = np.random.default_rng(0)
    counts = np.array(
        [draw_without_replacement(rng, sizes, 3 * 10**11) for _ in range(4_000)]
    )
    assert (counts.sum(axis=1) == 3 * 10**11).all() and not counts[:, 2].any()
    z_scores = (counts[:, 0] - 1.2e11) / np.sqrt(3e11 * 0.4 * 0.6 * 0.7)
    assert [z_scores.mean(), z_scores.std()] == pytest.approx([0, 1], abs=0.05)


def assert_uniform_overlaps(products):
    """Assert that overlaps match independent permutations of two columns with 300 and 400 ones in 1,000 rows."""
    np.testing.assert_allclose(
        products[:, [0, 1], [0, 1]], [[300, 400]] * len(products)
    )
    z_scores = (products[:, 0, 1] - 120) / np.sqrt(120 * 0.7 * 0.6)
    assert [z_scores.mean(), z_scores.std()] == pytest.approx([0, 1], abs=0.12)
    assert all(
        abs(np.corrcoef(z_scores[lag:], z_scores[:-lag])[0, 1]) < 0.15
        for lag in (1, 2, 300)
    )


def test_sends_only_value_counts_for_large_columns(spark, monkeypatch):
    monkeypatch.setattr(shuffling, "TILE_VALUES", 100)
    row_counts, original = [], urns.partition_arrays
    monkeypatch.setattr(
        urns,
        "partition_arrays",
        lambda df, func: row_counts.append(df.count()) or original(df, func),
    )
    input_df = spark.range(1_000).selectExpr(
        "id", "double(id < 300) + 5 AS a", "double(id < 400) AS b"
    )
    assert_uniform_overlaps(
        1_000
        * shuffling.permuted_products(
            input_df, ["id"], "ab", np.array([5, 0]), 600, seed=1
        )
    )
    assert row_counts == [4 * spark.sparkContext.defaultParallelism]


@pytest.mark.parametrize("rows_per_value", [1, 100, 1_000])
def test_batched_sampling_from_value_counts_matches_full_permutation(
    monkeypatch, rows_per_value
):
    monkeypatch.setattr(urns, "STRETCH_ROWS", 70)
    monkeypatch.setattr(urns, "ROWS_PER_VALUE", rows_per_value)
    columns = [
        (np.array([0.0, 1.0]), np.array([1_000 - n_ones, n_ones]))
        for n_ones in (300, 400)
    ]
    assert_uniform_overlaps(
        np.array(
            [
                urns._permuted_product_sums(np.random.default_rng(seed), columns)
                for seed in range(900)
            ]
        )
    )


def test_high_cardinality_columns_fall_back_to_bucketed_permutation(spark, monkeypatch):
    monkeypatch.setattr(shuffling, "TILE_VALUES", 4)
    monkeypatch.setattr(shuffling, "BLOCK_VALUES", 600)
    monkeypatch.setattr(shuffling, "MOVED_VALUES", 600_000)
    df = spark.range(1_000).selectExpr(
        "id", "double(id < 300) AS a", "double(id < 400) AS b"
    )
    assert_uniform_overlaps(
        1_000 * shuffling.permuted_products(df, ["id"], "ab", np.zeros(2), 600, seed=1)
    )
