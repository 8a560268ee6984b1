"""Tests for the shuffle cost and uniformity of permutations generated from value counts."""

from collections import Counter

import numpy as np

from statloom.operators import urns
from tests.operators.test_sampling import assert_uniform_overlaps


class SpyGenerator:
    """Random generator wrapper that records the length of each array it shuffles."""

    def __init__(self, seed):
        self._generator = np.random.default_rng(seed)
        self.lengths = []

    def __getattr__(self, name):
        return getattr(self._generator, name)

    def shuffle(self, values):
        self.lengths.append(len(values))
        self._generator.shuffle(values)


def sample_overlaps(rng):
    """Sample Gram matrices of two 1,000-row binary columns: 300 shuffled ones and 400 fixed leading ones."""
    value_counts = (np.array([0.0, 1.0]), np.array([700, 300]))
    fixed_column = np.arange(1_000) < 400
    samples = (
        np.array(
            [
                np.concatenate(
                    [*urns._iter_permutation_chunks(rng, *value_counts, 1_000)]
                ),
                fixed_column,
            ]
        )
        for _ in range(900)
    )
    return np.array([sample @ sample.T for sample in samples])


def test_chunk_with_dominant_value_skips_shuffle():
    rng = SpyGenerator(1)
    assert_uniform_overlaps(sample_overlaps(rng))
    assert not rng.lengths


def test_large_chunk_is_shuffled_in_blocks(monkeypatch):
    monkeypatch.setattr(urns, "STRETCH_ROWS", 70)
    rng = SpyGenerator(1)
    assert_uniform_overlaps(sample_overlaps(rng))
    assert max(rng.lengths) == 70


def test_large_low_cardinality_column_skips_shuffle_for_most_rows():
    rng = SpyGenerator(1)
    values = np.arange(200.0) - 99.5
    counts = np.full(200, 5_000)
    products = urns._permuted_product_sums(
        rng,
        [(values, counts), (values, counts), (np.ones(1), counts.sum(keepdims=True))],
    )
    assert sum(rng.lengths) < 0.15 * 2 * counts.sum()
    assert (products == products.T).all() and products[2].tolist() == [
        0,
        0,
        counts.sum(),
    ]
    assert (
        products[0, 0] == counts @ values**2
        and 0 < abs(products[0, 1]) < 0.005 * products[0, 0]
    )


def test_roulette_wheel_sampling_matches_uniform_shuffle_overlaps(monkeypatch):
    monkeypatch.setattr(urns, "STRETCH_ROWS", 70)
    monkeypatch.setattr(urns, "SPIN_COST", -1)
    rng = np.random.default_rng(1)
    column_counts = [(np.arange(2.0), np.array([1_000 - n, n])) for n in (300, 400)]
    assert_uniform_overlaps(
        np.array([urns._permuted_product_sums(rng, column_counts) for _ in range(900)])
    )


def test_permutations_are_uniform_when_draws_often_exceed_value_counts(monkeypatch):
    monkeypatch.setattr(urns, "STRETCH_ROWS", 3)
    monkeypatch.setattr(urns, "_wheel", lambda _: (8, np.array([1, 4, 2])))
    rng = np.random.default_rng(2)
    value_counts = (np.arange(3.0), np.array([2, 2, 1]))
    buffer = np.empty(3)
    shuffles = (
        urns._write_permutation(buffer, rng, *value_counts, 3) for _ in range(6_000)
    )
    permutation_counts = Counter(
        tuple(value for n in shuffle for value in buffer[:n]) for shuffle in shuffles
    )
    assert len(permutation_counts) == 30 and all(
        sorted(permutation) == [0, 0, 1, 1, 2] for permutation in permutation_counts
    )
    # 58.3 is the 99.9th percentile of the chi-square distribution with 29 degrees of freedom.
    assert sum((n - 200) ** 2 / 200 for n in permutation_counts.values()) < 58.3
