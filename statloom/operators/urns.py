"""Random permutations of large columns, generated from their value counts.

Permuting columns independently discards row alignment, so each column is fully described by its value counts. A
replicate draws successive samples from each column without replacement and shuffles each sample, which gives an exactly
uniform permutation. Replicates are split across tasks, each permutes every column once, and only counts are transferred.

When values repeat often, most rows need no shuffling: each draws a random lookup table slot, which holds a value or is
empty. Rows that draw an empty slot are filled from a permutation of the remaining values. Rows are exchangeable and
every value keeps its exact count, so the permutation is still uniform.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    explode,
    lit,
    posexplode,
    sequence,
    xxhash64,
)

from statloom.functions.numeric import to_double_array
from statloom.operators.resampling import draw_without_replacement
from statloom.plans.partials import Partials, collect_arrays, partition_arrays

# Products are summed in chunks of this many rows, small enough to shuffle within the CPU cache.
STRETCH_ROWS = 65_536
# Sampling cost grows with cardinality, so samples have ROWS_PER_VALUE rows per distinct value, rounded up to whole
# chunks. The combined sample size across all columns is capped at roughly HAND_VALUES.
ROWS_PER_VALUE, HAND_VALUES = 12, 16_000_000
# Samples with more chunks than this are too large to shuffle in a single pass within the CPU cache.
SMALL_SAMPLE_CHUNKS = 4
# Approximate number of lookup table slots per distinct value, and the cost of a slot draw relative to shuffling a row.
POCKETS_PER_VALUE, SPIN_COST = 16, 0.35
TILE_ROWS = 256


def estimate_distinct_values(df: DataFrame, columns: Sequence[str]) -> int:
    """Estimate the number of distinct values, summed over ``columns``."""
    return (
        _values(df, columns)
        .select(approx_count_distinct(xxhash64("column_no", "value")))
        .first()[0]
    )


def sample_product_sums(
    df: DataFrame, columns: Sequence[str], means: np.ndarray, replicates: int, seed: int
) -> np.ndarray:
    """Return the cross-product matrix of the centred, independently permuted columns for each replicate.

    The value counts of all columns must fit in a single task; see :func:`estimate_distinct_values`.
    """
    n_partitions = min(df.sparkSession.sparkContext.defaultParallelism, replicates)

    def run_replicates(batches: Iterator[pa.RecordBatch]) -> Partials:
        partition_id, value_counts = _gather_value_counts(
            pa.Table.from_batches(batches), means
        )
        for replicate in range(partition_id, replicates, n_partitions):
            yield (replicate,), _permuted_product_sums(
                np.random.Generator(np.random.SFC64([seed, replicate])), value_counts
            )

    counts_df = _values(df, columns).groupBy("column_no", "value").count()
    replicated_df = counts_df.withColumn(
        "lane", explode(sequence(lit(0), lit(n_partitions - 1)))
    )
    sums_by_replicate = collect_arrays(
        partition_arrays(
            replicated_df.repartitionById(n_partitions, "lane"), run_replicates
        ),
        copies=1,
    )
    return np.array([sums_by_replicate[replicate,] for replicate in range(replicates)])


def _values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(posexplode(to_double_array(columns)).alias("column_no", "value"))


def _gather_value_counts(
    counts: pa.Table, means: np.ndarray
) -> tuple[int, list[tuple[np.ndarray, np.ndarray]]]:
    """Return the partition ID and each column's centred values in ascending order, with their counts."""
    column_indices = counts["column_no"].to_numpy()
    value_counts = []
    for index, mean in enumerate(means):
        column_counts = counts.filter(column_indices == index).sort_by("value")
        value_counts.append(
            (
                column_counts["value"].to_numpy() - mean,
                column_counts["count"].to_numpy(),
            )
        )
    return counts["lane"][0].as_py(), value_counts


def _permuted_product_sums(
    rng: np.random.Generator, value_counts: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    n_rows = value_counts[0][1].sum()
    target_sizes = np.minimum(
        [ROWS_PER_VALUE * len(values) for values, _ in value_counts], n_rows
    )
    sample_sizes = STRETCH_ROWS * np.ceil(
        target_sizes * min(HAND_VALUES / target_sizes.sum(), 1) / STRETCH_ROWS
    ).astype(int)
    buffer = np.zeros(
        (
            len(value_counts),
            math.ceil(min(STRETCH_ROWS, n_rows) / TILE_ROWS) * TILE_ROWS,
        )
    )
    writers = [
        _write_permutation(out, rng, *column_counts, size)
        for out, column_counts, size in zip(buffer, value_counts, sample_sizes)
    ]
    sums = np.zeros((len(value_counts), len(value_counts)))
    tiles = buffer.reshape(len(value_counts), -1, TILE_ROWS).transpose(1, 0, 2)
    for n_written, *_ in zip(*writers):
        buffer[:, n_written:] = 0
        # The diagonal is permutation-invariant. Skipping it lets BLAS use a routine twice as fast for few columns.
        sums[1:, :-1] += (tiles[:, 1:] @ tiles[:, :-1].mT).sum(axis=0)
    return (
        np.tril(sums, -1)
        + np.tril(sums, -1).T
        + np.diag([counts @ np.square(values) for values, counts in value_counts])
    )


def _write_permutation(
    out: np.ndarray,
    rng: np.random.Generator,
    values: np.ndarray,
    counts: np.ndarray,
    sample_size: int,
) -> Iterator[int]:
    """Write a random permutation into ``out`` one chunk at a time, yielding the length of each chunk.

    Uses a lookup table when that is faster. Slot draws are generated twice from the same seed to avoid storing them.
    """
    n_rows, (n_slots, slots_per_value) = counts.sum(), _wheel(counts)
    n_filled = int(slots_per_value.sum())
    shuffle_cost = 1 - counts.max() / n_rows if 2 * counts.max() > n_rows else 1
    if SPIN_COST + 1 - n_filled / n_slots >= shuffle_cost:
        for chunk in _iter_permutation_chunks(rng, values, counts, sample_size):
            out[: len(chunk)] = chunk
            yield len(chunk)
        return
    value_indices = np.arange(len(values)).repeat(slots_per_value)
    remaining_counts = None
    while remaining_counts is None or remaining_counts.min() < 0:
        seed = rng.integers(1 << 62, size=2)
        slot_hits = np.zeros(n_slots, np.int64)
        for slots in _draw_uniform_indices(seed, n_slots, n_rows):
            slot_hits += np.bincount(slots, minlength=n_slots)
        remaining_counts = counts - np.bincount(
            value_indices, slot_hits[:n_filled], len(values)
        ).astype(np.int64)
    lookup = values[value_indices]
    fill_chunks = _iter_permutation_chunks(rng, values, remaining_counts, sample_size)
    fill_values = values[:0]
    for slots in _draw_uniform_indices(seed, n_slots, n_rows):
        lookup.take(slots, out=out[: len(slots)], mode="clip")
        if len(unfilled_rows := np.flatnonzero(slots >= n_filled)) > len(fill_values):
            fill_values = np.concatenate([fill_values, next(fill_chunks)])
        out[unfilled_rows], fill_values = (
            fill_values[: len(unfilled_rows)],
            fill_values[len(unfilled_rows) :],
        )
        yield len(slots)


def _wheel(counts: np.ndarray) -> tuple[int, np.ndarray]:
    """Return the lookup table size and slots per value. A Chernoff bound keeps most attempts within ``counts``."""
    n_slots = 1 << min((POCKETS_PER_VALUE * len(counts)).bit_length(), 16)
    target_counts = np.maximum(
        counts - np.sqrt(2 * (math.log(len(counts)) + 1) * counts), 0
    )
    return n_slots, (target_counts * n_slots / counts.sum()).astype(np.int64)


def _draw_uniform_indices(
    seed: np.ndarray, n_slots: int, n_rows: int
) -> Iterator[np.ndarray]:
    """Yield a uniform random slot index per row, in chunks. Each 64-bit random word provides four indices."""
    bit_generator = np.random.SFC64(seed)
    for start in range(0, n_rows, STRETCH_ROWS):
        size = min(STRETCH_ROWS, n_rows - start)
        yield bit_generator.random_raw(math.ceil(size / 4)).view(np.uint16)[:size] & (
            n_slots - 1
        )


def _iter_permutation_chunks(
    rng: np.random.Generator, values: np.ndarray, counts: np.ndarray, sample_size: int
) -> Iterator[np.ndarray]:
    """Yield a random permutation in chunks by shuffling successive samples drawn without replacement."""
    while n_remaining := counts.sum():
        sample_counts = (
            draw_without_replacement(rng, counts, sample_size)
            if n_remaining > sample_size
            else counts
        )
        counts = counts - sample_counts
        if (
            n_sampled := min(n_remaining, sample_size)
        ) > SMALL_SAMPLE_CHUNKS * STRETCH_ROWS:
            yield from _shuffle_large_sample(rng, values.repeat(sample_counts))
        else:
            yield from np.split(
                _shuffle_small_sample(rng, values, sample_counts),
                range(STRETCH_ROWS, n_sampled, STRETCH_ROWS),
            )


def _shuffle_small_sample(
    rng: np.random.Generator, values: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Uniformly shuffle a small sample. If it has a majority value, draw positions only for the other values."""
    mode_index, n_rows = counts.argmax(), counts.sum()
    if 2 * counts[mode_index] <= n_rows:
        rng.shuffle(sample := values.repeat(counts))
        return sample
    sample = np.full(n_rows, values[mode_index])
    minority_values = np.delete(values, mode_index).repeat(
        np.delete(counts, mode_index)
    )
    sample[rng.choice(n_rows, len(minority_values), replace=False)] = minority_values
    return sample


def _shuffle_large_sample(
    rng: np.random.Generator, hand: np.ndarray
) -> Iterator[np.ndarray]:
    """Uniformly shuffle a large sample in two in-cache passes, which is faster than one out-of-cache pass.

    ``hand`` is split into blocks, each shuffled in place. Each output chunk takes a random number of values from every
    block and is then shuffled itself.
    """
    starts = np.arange(0, len(hand), STRETCH_ROWS)
    ends = np.append(starts[1:], len(hand))
    for block in np.split(hand, starts[1:]):
        rng.shuffle(block)
    while n_remaining := (ends - starts).sum():
        stops = starts + draw_without_replacement(
            rng, ends - starts, min(n_remaining, STRETCH_ROWS)
        )
        chunk = np.concatenate(
            [hand[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())]
        )
        rng.shuffle(chunk)
        yield chunk
        starts = stops
