"""Match records to the earliest document with the same key, optimized for data in which nearly all keys are unique."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from statloom.llm.arrays import hash_columns, run_start_mask
from statloom.llm.exchange import Exchange
from statloom.plans.frames import choose_task_count
from statloom.plans.joins import salted_join

RECORDS_PER_SHARD = 1_500_000
# A key with more records than this in one batch is a hot key and is spread across shards to avoid skew.
FEW_RECORDS = 8


class DuplicateKeyFilter:
    """A packed shuffle that keeps only duplicated keys. Records have a ``key``, a ``doc_id`` and the ``places`` columns.

    A *duplicate* is a candidate record whose key also occurs under a smaller id. Duplicates are emitted as rows,
    along with their key's records from the earliest document. A duplicate detected within its own batch goes to a
    random shard, so a key's own shard receives one document's records per batch, however frequent the key is.
    """

    def __init__(self, spark: SparkSession, places: Sequence[str], n_records: int):
        self._names = ["key", "doc_id", *places]
        self._exchange = Exchange(
            choose_task_count(
                spark, n_records, RECORDS_PER_SHARD // 16, RECORDS_PER_SHARD
            )
        )

    def send(
        self, columns: Sequence[np.ndarray], is_candidate: np.ndarray | bool = True
    ) -> pa.RecordBatch:
        """Pack a batch of 64-bit columns into shuffle blocks. Non-candidates can only serve as a key's earliest record."""
        is_candidate = np.broadcast_to(is_candidate, len(columns[0]))
        order, is_earliest, is_duplicate, has_duplicates = _classify_records(
            columns[0], columns[1], is_candidate, np.zeros_like(is_candidate)
        )
        send_mask = is_earliest | is_duplicate
        columns = [
            *(column[order[send_mask]].view(np.uint64) for column in columns),
            is_candidate[order[send_mask]].view(np.uint8),
        ]
        shard_keys, is_duplicate = columns[0].copy(), is_duplicate[send_mask]
        shard_keys[is_duplicate] = hash_columns(
            column[is_duplicate] for column in columns
        )
        return self._exchange.send(
            shard_keys, [*columns, has_duplicates[send_mask].view(np.uint8)]
        )

    def repeats(self, blocks: DataFrame) -> DataFrame:
        """Return the duplicates among all sent records, along with the earliest records for their keys."""
        names = self._names

        def filter_shard(_: int, columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            *columns, is_candidate, has_known_duplicates = columns
            order, is_earliest, is_duplicate, has_duplicates = _classify_records(
                columns[0],
                columns[1].astype(np.int64),
                is_candidate > 0,
                has_known_duplicates > 0,
            )
            selected = order[is_duplicate | is_earliest & has_duplicates]
            yield pa.record_batch(
                [column[selected].astype(np.int64) for column in columns], names
            )

        return self._exchange.receive(
            blocks,
            len(names) + 2,
            filter_shard,
            ", ".join(f"{name} bigint" for name in names),
        )


class RequestedKeyFilter:
    """A packed shuffle of query and source records that keeps only those with a requested ``key``.

    A key is requested if a source has a smaller ``doc_id`` than a query, in which case all its records are emitted.
    Records of a key that is hot within a batch are emitted too, and all but one of them go to random shards.
    """

    def __init__(self, spark: SparkSession, places: Sequence[str], n_records: int):
        self._names = ["key", "doc_id", "asks", *places]
        self._exchange = Exchange(
            choose_task_count(
                spark, n_records, RECORDS_PER_SHARD // 16, RECORDS_PER_SHARD
            )
        )

    def send(self, columns: Sequence[np.ndarray]) -> pa.RecordBatch:
        """Pack a batch of 64-bit columns into shuffle blocks: key, id, 1 for a query or 0 for a source, and positions."""
        columns = [column.view(np.uint64) for column in columns]
        _, first_indices, group_ids, counts = np.unique(
            columns[0], return_index=True, return_inverse=True, return_counts=True
        )
        is_hot = (counts > FEW_RECORDS)[group_ids]
        shard_keys = columns[0].copy()
        shard_keys[is_hot] = hash_columns(column[is_hot] for column in columns)
        shard_keys[first_indices] = columns[0][first_indices]
        return self._exchange.send(shard_keys, [*columns, is_hot.view(np.uint8)])

    def demanded(self, blocks: DataFrame) -> DataFrame:
        """Return all sent records whose key is requested or hot."""
        names = self._names

        def filter_shard(_: int, columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            *columns, is_hot = columns
            order = np.argsort(columns[0])
            id_limits = np.iinfo(np.int64)
            is_group_start = run_start_mask(columns[0][order])
            doc_ids = columns[1][order].astype(np.int64)
            is_query = columns[2][order]
            starts = np.flatnonzero(is_group_start)
            min_source_id = np.minimum.reduceat(
                np.where(is_query, id_limits.max, doc_ids), starts
            )
            max_query_id = np.maximum.reduceat(
                np.where(is_query, doc_ids, id_limits.min), starts
            )
            selected = order[
                (
                    (min_source_id < max_query_id)
                    | np.logical_or.reduceat(is_hot[order], starts)
                )[np.cumsum(is_group_start) - 1]
            ]
            yield pa.record_batch(
                [column[selected].astype(np.int64) for column in columns], names
            )

        return self._exchange.receive(
            blocks,
            len(names) + 1,
            filter_shard,
            ", ".join(f"{name} bigint" for name in names),
        )


def with_earliest_source(repeats: DataFrame) -> DataFrame:
    """Return each duplicate with its key's earliest record as ``source``.

    ``repeats`` is the materialized output of :meth:`DuplicateKeyFilter.repeats`.
    """
    earliest = repeats.groupBy("key").agg(
        F.min(struct(repeats.columns[1:])).alias("source")
    )
    return salted_join(repeats, earliest, ["key"]).where("doc_id > source.doc_id")


def _classify_records(
    keys: np.ndarray,
    doc_ids: np.ndarray,
    is_candidate: np.ndarray,
    has_known_duplicates: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort the records by key, and three masks in that order.

    The masks mark the earliest records, the duplicates, and the records whose key has duplicates, either in this
    input or according to ``has_known_duplicates``.
    """
    order = np.argsort(keys)
    is_group_start = run_start_mask(keys[order])
    doc_ids = doc_ids[order]
    starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    is_earliest = doc_ids == np.minimum.reduceat(doc_ids, starts)[group_ids]
    is_duplicate = is_candidate[order] & ~is_earliest
    has_duplicates = np.zeros(len(starts), bool)
    has_duplicates[group_ids[is_duplicate | has_known_duplicates[order]]] = True
    return order, is_earliest, is_duplicate, has_duplicates[group_ids]
