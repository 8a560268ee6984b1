"""Deterministic random numbers derived from a seed and a row key.

``rand`` and ``sample`` depend on partitioning, so their results vary between clusters and can
differ across task retries. Hashing the key makes each row's draw reproducible.
The ``salt`` keeps draws that share a seed independent of each other.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import cos, expr, lit, log, pmod, shiftrightunsigned, sqrt

from statloom.functions.literals import quote_identifier

DEFAULT_SEED = 123

# Increment and multipliers of the SplitMix64 generator (Steele, Lea and Flood 2014).
_INCREMENT = 0x9E3779B97F4A7C15
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def random_bits_sql(seed: int, salt: str, *key_cols: str) -> str:
    """Return :func:`random_bits` as a SQL fragment."""
    stream_id = f"{seed}:{salt}".encode().hex()
    return f"xxhash64(X'{stream_id}', {', '.join(map(quote_identifier, key_cols))})"


def random_bits(seed: int, salt: str, *key_cols: str) -> Column:
    """Draw a uniform 64-bit integer."""
    return expr(random_bits_sql(seed, salt, *key_cols))


def random_index(size: Column | int, seed: int, salt: str, *key_cols: str) -> Column:
    """Draw a uniform integer from 0 to ``size`` - 1."""
    return pmod(random_bits(seed, salt, *key_cols), lit(size))


def random_uniform(seed: int, salt: str, *key_cols: str) -> Column:
    """Draw a uniform value strictly between 0 and 1."""
    return (shiftrightunsigned(random_bits(seed, salt, *key_cols), 12) + 0.5) / 2.0**52


def random_normal(seed: int, salt: str, *key_cols: str) -> Column:
    """Draw a standard normal value using the Box-Muller transform."""
    radius = sqrt(-2 * log(random_uniform(seed, f"{salt}:radius", *key_cols)))
    return radius * cos(2 * math.pi * random_uniform(seed, f"{salt}:angle", *key_cols))


def derive_random_bits(bits: np.ndarray, draw_index: int) -> np.ndarray:
    """Return draw ``draw_index`` of the stream seeded by each row's :func:`random_bits`, for use inside a task."""
    mixed = bits.view(np.uint64) + np.uint64((draw_index + 1) * _INCREMENT % 2**64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))
