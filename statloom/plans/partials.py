"""Aggregations whose state is a NumPy array, such as a cross-product matrix or a histogram.

Spark has no partial aggregation for Python aggregates, so these helpers implement it: each task
reduces its Arrow batches to one array per key, and only those arrays are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

Key = tuple[int, ...]
Partials = Iterable[tuple[Key, np.ndarray]]
Summarize = Callable[[pa.RecordBatch], Partials]
SummarizePartition = Callable[[Iterator[pa.RecordBatch]], Partials]
Merge = Callable[[np.ndarray, np.ndarray], np.ndarray]

PARTIALS_SCHEMA = "key array<bigint>, shape array<bigint>, cells binary"
FAN_IN = 256
MAX_COLLECTED_PARTIALS = 16
# Estimated scan tasks per core, used to plan the merge stages. The shuffle partition count is used instead when it
# exceeds the estimated total, e.g. while executors are still starting. This only affects performance.
TASKS_PER_CORE = 32
BUFFER_BYTES = 128 << 20
MAX_BATCH_BYTES = 4 << 20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the Arrow batch size so that rows holding large arrays reach Python a few at a time."""
    previous_limit = spark.conf.get(BATCH_BYTES_CONF)
    spark.conf.set(BATCH_BYTES_CONF, MAX_BATCH_BYTES)
    try:
        yield
    finally:
        if previous_limit != str(MAX_BATCH_BYTES):
            spark.conf.set(BATCH_BYTES_CONF, previous_limit)


def to_matrix(batch: pa.RecordBatch | pa.Table, names: Sequence[str]) -> np.ndarray:
    """Convert the named columns to a float64 array of shape (rows, columns), with nulls as NaN."""
    values = np.empty((len(names), batch.num_rows))
    for row, name in zip(values, names):
        row[:] = batch[name].to_numpy(zero_copy_only=False)
    return values.T


def from_list_array(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to an array of shape (rows, ``width``)."""
    combined = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return combined.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def to_list_array(values: np.ndarray) -> pa.ListArray:
    """Convert a 2D array to an Arrow column with one list per row."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def rows_by_group(
    groups: np.ndarray, rows: np.ndarray | None = None
) -> dict[int, np.ndarray]:
    """Map each group to its row indices, or to the corresponding entries of ``rows`` if given."""
    order = np.argsort(groups, kind="stable")
    group_ids, starts = np.unique(groups[order], return_index=True)
    return dict(
        zip(
            group_ids.tolist(),
            np.split(order if rows is None else rows[order], starts[1:]),
        )
    )


def aggregate_partials(
    df: DataFrame, summarize: Summarize, merge: Merge = np.add
) -> DataFrame:
    """Aggregate map-side: apply ``summarize`` to each batch and merge the results by key within each task."""
    return partition_arrays(
        df, lambda batches: chain.from_iterable(map(summarize, batches)), merge
    )


def partition_arrays(
    df: DataFrame,
    summarize: SummarizePartition,
    merge: Merge = np.add,
    keys_repeat: bool = True,
) -> DataFrame:
    """Like :func:`aggregate_partials`, but ``summarize`` receives an iterator over a partition's batches.

    Set ``keys_repeat`` to False if keys are unique within a task, to emit arrays with minimal buffering.
    """
    buffer_bytes = BUFFER_BYTES if keys_repeat else MAX_BATCH_BYTES
    return df.mapInArrow(
        lambda batches: _encode(_merged(summarize(batches), merge, buffer_bytes)),
        PARTIALS_SCHEMA,
    )


def collect_arrays(
    partials: DataFrame, merge: Merge = np.add, copies: int | None = None
) -> dict[Key, np.ndarray]:
    """Collect one merged array per key. The key count must be bounded by the model (folds, trees), not the data.

    At most ``MAX_COLLECTED_PARTIALS`` arrays per key reach the driver; any more are merged on the executors first.
    If the number of tasks that can emit a key is known, passing it as ``copies`` may avoid that stage.
    """
    if copies is None:
        spark = partials.sparkSession
        estimated_tasks = spark.sparkContext.defaultParallelism * TASKS_PER_CORE
        copies = max(
            estimated_tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
    totals: dict[Key, np.ndarray] = {}
    for key, values in _decode(
        _tree_reduce(partials, merge, copies, MAX_COLLECTED_PARTIALS).toArrow()
    ):
        totals[key] = merge(totals[key], values) if key in totals else values
    return totals


def finalize_arrays(
    partials: DataFrame,
    finalize: Callable[[Key, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
    merge: Merge = np.add,
    n_partitions: int | None = None,
    copies: int = 1,
) -> DataFrame:
    """Merge each key's partials and convert the result to rows on the executors. The key count may be unbounded."""

    def finalize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, group in groupby(
            chain.from_iterable(map(_decode, batches)), itemgetter(0)
        ):
            yield from finalize(key, reduce(merge, map(itemgetter(1), group)))

    partials = _tree_reduce(partials, merge, copies, FAN_IN)
    shuffled = (
        partials.repartition(n_partitions, "key")
        if n_partitions
        else partials.repartition("key")
    )
    return shuffled.sortWithinPartitions("key").mapInArrow(finalize_partition, schema)


def collect_decisions(
    df: DataFrame,
    summarize: SummarizePartition,
    decide: Callable[[Key, np.ndarray], Partials],
    n_keys: int,
    copies: int,
    merge: Merge = np.add,
    keys_repeat: bool = True,
) -> dict[Key, np.ndarray]:
    """Aggregate large arrays, such as histograms, by key and collect the output of ``decide`` for each total.

    Iterative fits call this once per pass, so it picks the cheapest strategy: collect the partials directly if
    there are few, apply ``decide`` map-side if each key is in one partition (``copies`` is 1), or else shuffle.
    """

    def decide_all(totals: dict[Key, np.ndarray]) -> dict[Key, np.ndarray]:
        return dict(decision for total in totals.items() for decision in decide(*total))

    def decide_map_side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode(
            map(
                decide_all,
                _merged(
                    summarize(batches),
                    merge,
                    math.inf if keys_repeat else MAX_BATCH_BYTES,
                ),
            )
        )

    def decide_reduce_side(key: Key, total: np.ndarray) -> Iterator[pa.RecordBatch]:
        return _encode([decide_all({key: total})])

    if copies == 1 and n_keys > MAX_COLLECTED_PARTIALS:
        return collect_arrays(df.mapInArrow(decide_map_side, PARTIALS_SCHEMA), copies=1)
    partials = partition_arrays(df, summarize, merge, keys_repeat)
    if n_keys * copies <= MAX_COLLECTED_PARTIALS:
        return decide_all(collect_arrays(partials, merge, copies))
    n_partitions = min(n_keys, df.sparkSession.sparkContext.defaultParallelism)
    decisions = finalize_arrays(
        partials, decide_reduce_side, PARTIALS_SCHEMA, merge, n_partitions, copies
    )
    return collect_arrays(decisions, copies=1)


def _tree_reduce(
    partials: DataFrame, merge: Merge, copies: int, max_copies: int
) -> DataFrame:
    """Merge partials in stages, ``FAN_IN`` at a time, until at most ``max_copies`` remain per key."""
    while copies > max_copies:
        copies = math.ceil(copies / FAN_IN)
        salted = partials.withColumn("lane", spark_partition_id() % copies).repartition(
            "key", "lane"
        )
        partials = aggregate_partials(salted, _decode, merge)
    return partials


def _decode(batch: pa.RecordBatch | pa.Table) -> Partials:
    for key, shape, cells in zip(
        batch["key"].to_pylist(), batch["shape"].to_pylist(), batch["cells"]
    ):
        yield tuple(key), np.frombuffer(cells.as_buffer()).reshape(shape)


def _merged(
    partials: Partials, merge: Merge, buffer_bytes: float
) -> Iterator[dict[Key, np.ndarray]]:
    """Merge partials by key, flushing the buffer whenever it exceeds ``buffer_bytes``."""
    buffer: dict[Key, np.ndarray] = {}
    used_bytes = 0
    for key, values in partials:
        if key in buffer:
            buffer[key] = merge(buffer[key], values)
            continue
        buffer[key] = values
        used_bytes += values.nbytes
        if used_bytes > buffer_bytes:
            yield buffer
            buffer, used_bytes = {}, 0
    if buffer:
        yield buffer


def _encode(buffers: Iterable[dict[Key, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    int64_list_type = pa.list_(pa.int64())
    for chunk in chain.from_iterable(map(_drain_buffer, buffers)):
        yield pa.record_batch(
            {
                "key": pa.array(list(chunk), int64_list_type),
                "shape": pa.array(
                    [values.shape for values in chunk.values()], int64_list_type
                ),
                "cells": pa.array(
                    [
                        values.astype(float, copy=False).tobytes()
                        for values in chunk.values()
                    ]
                ),
            }
        )


def _drain_buffer(held: dict[Key, np.ndarray]) -> Iterator[dict[Key, np.ndarray]]:
    """Drain a buffer in small chunks, because encoding copies its input several times."""
    return _merged(
        ((key, held.pop(key)) for key in list(held)), np.add, MAX_BATCH_BYTES
    )
