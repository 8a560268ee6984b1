"""Learned 64-bit binary codes for vectors, and multi-index hash tables for Hamming radius search."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from statloom.llm.arrays import hamming_ball, lengths_to_offsets, concat_ranges

BITS, SUBSTRING_BITS = 64, 16
N_TABLES = BITS // SUBSTRING_BITS
ROTATION_STEPS = 30


@dataclass(frozen=True)
class Quantizer:
    """Iterative quantization (ITQ): PCA followed by a rotation that minimizes the sign quantization error.

    Indexed vectors get an extra component that lifts them onto the unit sphere; for queries it is zero. The
    vector nearest to a query is then the one with the maximum inner product, regardless of vector norms.
    """

    longest: float
    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, max_norm: float, seed: int) -> Quantizer:
        """Fit on a sample of the vectors. No vector's norm may exceed ``max_norm``."""
        lifted = _lift_to_unit_sphere(sample / max_norm)
        centred = lifted - lifted.mean(axis=0)
        axes = np.linalg.eigh(centred.T @ centred)[1][:, -BITS:]
        scores = centred @ axes
        rotation = _nearest_rotation(
            np.random.default_rng(seed).standard_normal((axes.shape[1], BITS))
        )
        for _ in range(ROTATION_STEPS):
            rotation = _nearest_rotation(
                scores.T @ np.where(scores @ rotation > 0, 1.0, -1.0)
            )
        return cls(max_norm, lifted.mean(axis=0), axes @ rotation)

    def row_codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode vectors for indexing."""
        return self._codes(_lift_to_unit_sphere(vectors / self.longest))

    def query_codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode query vectors for search."""
        return self._codes(
            _lift_to_unit_sphere(
                vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            )
        )

    def _codes(self, lifted: np.ndarray) -> np.ndarray:
        return np.packbits((lifted - self.centre) @ self.projection > 0).view(np.uint64)


def substring_radii(radius: int) -> list[int]:
    """Return the probe radius for each substring table that needs to be searched.

    By the pigeonhole principle, two codes within radius r differ by at most (r - i) // m bits in some
    substring i of m. Probing that Hamming ball in each table therefore gives no false negatives.
    """
    if radius >= BITS:
        return [SUBSTRING_BITS]
    return [(radius - table) // N_TABLES for table in range(min(N_TABLES, radius + 1))]


class SubstringTable:
    """Hash table of codes bucketed by one substring, for fixed-radius search.

    Only the first table that can find a pair reports it, so tables can be searched independently without duplicates.
    """

    def __init__(self, codes: np.ndarray, table: int, radius: int):
        self._codes = codes
        self._radius = radius
        self._shift = table * SUBSTRING_BITS
        *self._earlier_radii, self._own_radius = substring_radii(radius)[: table + 1]
        buckets = (codes >> self._shift).astype(np.uint16)
        self._rows = np.argsort(buckets, kind="stable")
        self._occupied = np.unique(buckets)
        self._starts = lengths_to_offsets(
            np.bincount(buckets, minlength=1 << SUBSTRING_BITS)
        )
        # Enumerate the Hamming ball only if it is smaller than the set of occupied buckets; otherwise scan those.
        ball_size = sum(
            math.comb(SUBSTRING_BITS, n) for n in range(self._own_radius + 1)
        )
        self._flips = (
            hamming_ball(range(SUBSTRING_BITS), self._own_radius)
            if ball_size < len(self._occupied)
            else None
        )

    def within(self, code: np.uint64) -> np.ndarray:
        """Return the sorted indices of rows within the radius of ``code`` that this table is the first to find."""
        bucket = (code >> self._shift).astype(np.uint16)
        if self._flips is None:
            buckets = self._occupied[
                np.bitwise_count(self._occupied ^ bucket) <= self._own_radius
            ].astype(np.intp)
        else:
            buckets = (self._flips ^ bucket).astype(np.intp)
        candidates = self._rows[
            concat_ranges(
                self._starts[buckets], self._starts[buckets + 1] - self._starts[buckets]
            )
        ]
        diff_bits = self._codes[candidates] ^ code
        is_match = np.bitwise_count(diff_bits) <= self._radius
        for table, radius in enumerate(self._earlier_radii):
            is_match &= (
                np.bitwise_count(
                    (diff_bits >> table * SUBSTRING_BITS).astype(np.uint16)
                )
                > radius
            )
        return np.sort(candidates[is_match])


def _lift_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [vectors, np.sqrt(np.maximum(1 - np.square(vectors).sum(axis=1), 0))]
    )


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt
