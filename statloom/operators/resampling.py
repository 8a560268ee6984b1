"""Bootstrap, block bootstrap and column permutation.

Bootstrap replicates are never materialised as rows. The rows are numbered once, and each task computes
how often every replicate draws its own rows: the n draws are recursively split between the two halves
of the row range by a binomial draw, seeded by the range being split. All tasks therefore get consistent
counts without communicating, and every replicate has exactly n draws.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    lit,
    percentile,
    posexplode,
)

from statloom.functions.numeric import all_finite, finite_or_null, to_double_array
from statloom.functions.randomness import DEFAULT_SEED, random_bits, random_index
from statloom.plans.frames import create_small_df, choose_task_count
from statloom.plans.ordering import number_rows, with_group_position
from statloom.plans.partials import (
    Partials,
    collect_arrays,
    from_list_array,
    aggregate_partials,
)

REPLICATES = 1_000
INTERVAL = (0.025, 0.975)
MAX_UNSPLIT_ROWS = 128
CHUNK_ROWS = 2_048

# Maps a chunk's values (rows by columns) and draw counts (replicates by rows) to additive sums per replicate.
WeightedSums = Callable[[np.ndarray, np.ndarray], np.ndarray]


def draw_counts(
    entropy: Sequence[int],
    n_rows: int,
    n_draws: int,
    replicates: int,
    rows: range,
    max_unsplit_rows: int = MAX_UNSPLIT_ROWS,
) -> np.ndarray:
    """Count how often each replicate draws each of ``rows`` in ``n_draws`` uniform draws from all ``n_rows``.

    Ranges of at most ``max_unsplit_rows`` rows are sampled directly. That limit must not exceed 65,536.
    """
    counts = np.empty((replicates, len(rows)))
    # For a single replicate, a scalar gives the same draws as an array at a fraction of the cost.
    stack = [(0, n_rows, n_draws if replicates == 1 else np.full(replicates, n_draws))]
    while stack:
        low, high, draws = stack.pop()
        start = max(low, rows.start)
        stop = min(high, rows.stop)
        if start >= stop:
            continue
        rng = np.random.default_rng([*entropy, low, high])
        width = high - low
        if width > max_unsplit_rows:
            left_draws = rng.binomial(draws, width // 2 / width)
            stack += [
                (low, low + width // 2, left_draws),
                (low + width // 2, high, draws - left_draws),
            ]
            continue
        indices = rng.integers(
            width, size=draws if replicates == 1 else draws.sum(), dtype=np.uint16
        )
        if replicates > 1:
            indices = np.repeat(np.arange(replicates) * width, draws) + indices
        range_counts = np.bincount(indices, minlength=replicates * width).reshape(
            replicates, width
        )
        counts[:, start - rows.start : stop - rows.start] = range_counts[
            :, start - low : stop - low
        ]
    return counts


def block_draw_counts(
    entropy: Sequence[int], n_rows: int, block_length: int, replicates: int, rows: range
) -> np.ndarray:
    """Count draws like :func:`draw_counts`, for a series resampled in circular blocks and truncated to ``n_rows``."""
    n_full_blocks, remainder = divmod(n_rows, block_length)
    last_block_starts = np.random.default_rng([*entropy, n_rows, n_rows]).integers(
        n_rows, size=(replicates, 1)
    )
    counts = np.zeros((replicates, len(rows)))
    last_block = (last_block_starts + np.arange(remainder)) % n_rows - rows.start
    replicate, offset = np.nonzero((last_block >= 0) & (last_block < len(rows)))
    counts[replicate, last_block[replicate, offset]] = 1
    if n_full_blocks:
        # A row is drawn once for every block that starts at it or in the preceding block_length - 1 rows.
        first_start = rows.start - (block_length - 1)
        start_ranges = (
            range(n_rows + first_start, n_rows),
            range(max(first_start, 0), rows.stop),
        )
        start_counts = [
            draw_counts(entropy, n_rows, n_full_blocks, replicates, row_range)
            for row_range in start_ranges
        ]
        cumulative_starts = np.hstack(
            [np.zeros((replicates, 1)), *start_counts]
        ).cumsum(axis=1)
        counts += (
            cumulative_starts[:, block_length:] - cumulative_starts[:, :-block_length]
        )
    return counts


def draw_without_replacement(
    rng: np.random.Generator, sizes: np.ndarray, n_draws: int
) -> np.ndarray:
    """Return the per-bucket counts of a uniform sample of exactly ``n_draws`` rows, drawn without replacement.

    NumPy's hypergeometric sampler needs fewer than a billion rows. For larger populations, binomial draws add
    or remove rows until the total matches; every step treats rows equally, so the sample stays uniform.
    """
    if sizes.sum() < 10**9:
        return rng.multivariate_hypergeometric(sizes, n_draws)
    counts = np.zeros(len(sizes), np.int64)
    while delta := n_draws - counts.sum():
        candidates = sizes - counts if delta > 0 else counts
        counts += np.sign(delta) * rng.binomial(
            candidates, abs(delta) / candidates.sum()
        )
    return counts


def draw_with_replacement(
    rng: np.random.Generator, sizes: np.ndarray, n_draws: int
) -> np.ndarray:
    """Return the per-bucket counts of a uniform sample of ``n_draws`` rows, drawn with replacement."""
    return (
        rng.multinomial(n_draws, sizes / sizes.sum())
        if n_draws
        else np.zeros(len(sizes), np.int64)
    )


def bootstrap_sums(
    df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    sums_fn: WeightedSums,
    replicates: int = REPLICATES,
    seed: int = DEFAULT_SEED,
) -> np.ndarray | None:
    """Compute ``sums_fn`` over each bootstrap replicate's n draws with replacement. Return None if ``df`` is empty."""
    n_tasks = choose_task_count(
        df.sparkSession, df.count(), least_rows=200, most_rows=1_000_000
    )
    numbered_df, n_rows = number_rows(
        df.select(*key, to_double_array(columns).alias("_values")),
        key,
        "_position",
        n_tasks,
    )

    def summarize(batch: pa.RecordBatch) -> Partials:
        values = from_list_array(batch["_values"], len(columns))
        for chunk, rows in _split_consecutive_runs(batch["_position"].to_numpy()):
            yield (0,), sums_fn(
                values[chunk], draw_counts([seed], n_rows, n_rows, replicates, rows)
            )

    return collect_arrays(
        aggregate_partials(numbered_df, summarize), copies=n_tasks
    ).get((0,))


def block_bootstrap_sums(
    df: DataFrame,
    series_col: str,
    time_col: str,
    columns: Sequence[str],
    sums_fn: WeightedSums,
    block_length: int,
    replicates: int = REPLICATES,
    seed: int = DEFAULT_SEED,
) -> np.ndarray | None:
    """Compute ``sums_fn`` per replicate over all series, resampling each series independently in circular blocks."""
    n_tasks = choose_task_count(
        df.sparkSession, df.count(), least_rows=200, most_rows=1_000_000
    )
    numbered_df = with_group_position(
        df.select(series_col, time_col, to_double_array(columns).alias("_values")),
        [time_col],
        [series_col],
        "_position",
        "_size",
    )
    partitioned_df = numbered_df.withColumn(
        "_series", random_bits(seed, "series", series_col)
    ).repartition(n_tasks, "_series", expr(f"_position div {CHUNK_ROWS // 2}"))

    def summarize(batch: pa.RecordBatch) -> Partials:
        values = from_list_array(batch["_values"], len(columns))
        sizes = batch["_size"].to_numpy()
        series_seeds = batch["_series"].to_numpy()
        for chunk, rows in _split_consecutive_runs(
            batch["_position"].to_numpy(), series_seeds
        ):
            entropy = [int(series_seeds[chunk.start]) % 2**64]
            counts = block_draw_counts(
                entropy, int(sizes[chunk.start]), block_length, replicates, rows
            )
            yield (0,), sums_fn(values[chunk], counts)

    partials = aggregate_partials(
        partitioned_df.sortWithinPartitions("_series", "_position"), summarize
    )
    return collect_arrays(partials, copies=n_tasks).get((0,))


def _split_consecutive_runs(
    positions: np.ndarray, series_ids: np.ndarray | None = None
) -> Iterator[tuple[slice, range]]:
    """Split a batch into bounded runs of consecutive positions, yielding each run's slice and 0-based row range."""
    is_boundary = np.diff(positions) != 1
    if series_ids is not None:
        is_boundary |= series_ids[1:] != series_ids[:-1]
    boundaries = [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(positions)]
    for run_start, run_stop in zip(boundaries, boundaries[1:]):
        for start in range(run_start, run_stop, CHUNK_ROWS):
            stop = min(start + CHUNK_ROWS, run_stop)
            yield slice(start, stop), range(positions[start] - 1, positions[stop - 1])


def bootstrap_means(
    df: DataFrame,
    key: Sequence[str],
    column: str,
    replicates: int = REPLICATES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Bootstrap a column's finite values and return each replicate's draw count, distinct row count and ``mean``."""

    def compute_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [counts.sum(axis=1), np.count_nonzero(counts, axis=1), counts @ values]
        )

    totals = bootstrap_sums(
        df.where(all_finite([column])), key, [column], compute_sums, replicates, seed
    )
    numbered_totals = enumerate([] if totals is None else totals, 1)
    rows = [
        (replicate, int(n_draws), int(n_distinct), total / n_draws)
        for replicate, (n_draws, n_distinct, total) in numbered_totals
    ]
    return create_small_df(
        df.sparkSession,
        rows,
        "replicate int, n_draws bigint, n_distinct bigint, mean double",
    )


def percentile_interval(
    replicates_df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean and 95% percentile interval of a statistic that has one row per replicate."""
    lower, upper = (percentile(column, prob) for prob in INTERVAL)
    return replicates_df.groupBy(*by).agg(
        count(column).alias("n_replicates"),
        avg(column).alias("mean"),
        lower.alias("lower"),
        upper.alias("upper"),
    )


def block_resample(
    df: DataFrame,
    series_col: str,
    time_col: str,
    block_length: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw one circular block resample of every series, returning the sampled row for each ``position``."""
    numbered_df = with_group_position(df, [time_col], [series_col])
    block_start = random_index(
        col("n_rows"), seed, "block start", series_col, "block_no"
    )
    blocks_df = numbered_df.selectExpr(
        series_col,
        "position",
        "n_rows",
        f"(position - 1) div {block_length} + 1 AS block_no",
    )
    mapping_df = blocks_df.withColumn(
        "source",
        (block_start + (col("position") - 1) % block_length) % col("n_rows") + 1,
    )
    source_df = numbered_df.drop("n_rows").withColumnRenamed("position", "source")
    return mapping_df.join(source_df, [series_col, "source"]).drop("source", "n_rows")


def permute_columns(
    df: DataFrame, key: str, columns: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Permute each column independently over all rows, returning (key, ``column_name``, ``source_key``, ``value``)."""
    values_df = df.select(
        key,
        posexplode(array(*map(finite_or_null, columns))).alias("column_no", "value"),
    )
    permuted_df, _ = number_rows(
        values_df,
        ["column_no", random_bits(seed, "deal", "column_no", key), key],
        "slot",
    )
    target_df, n_rows = number_rows(df.select(key), [key])
    join_condition = (col("slot") - 1) % max(n_rows, 1) == col("position") - 1
    joined_df = permuted_df.withColumnRenamed(key, "source_key").join(
        target_df, join_condition
    )
    return joined_df.select(
        key,
        lit(list(columns))[col("column_no")].alias("column_name"),
        "source_key",
        "value",
    )
