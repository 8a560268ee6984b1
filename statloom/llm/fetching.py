"""Distributed key lookups in hash arrays that are remote or too large for every worker to memory-map.

Each chunk of work sends the hashes it needs to their shards. One task per shard opens it once and returns the
matching entries. No task holds more than one shard or one chunk's entries, regardless of the table size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from statloom.llm.arrays import run_start_mask
from statloom.llm.exchange import BLOCKS_SCHEMA, Exchange
from statloom.llm.hash_arrays import HashArrays


class FetchedEntries:
    """The entries returned by :func:`fetch_entries` for one chunk."""

    def __init__(self, entries: bytes, width: int):
        self._hashes, *counts = np.frombuffer(entries, np.uint64).reshape(width + 1, -1)
        self._counts = np.pad(np.array(counts, np.int64), ((0, 0), (1, 0)))

    def get(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up hashes that the chunk requested, in the same format as :meth:`HashArrays.get`."""
        insertion_points = np.searchsorted(self._hashes, hashes, side="right")
        return self._counts, insertion_points * (
            np.insert(self._hashes, 0, 0)[insertion_points] == hashes
        )


def fetch_entries(
    chunks: DataFrame,
    n_chunks: int,
    table: HashArrays,
    get_hashes: Callable[[dict], np.ndarray],
) -> DataFrame:
    """For each ``chunk`` in ``range(n_chunks)``, fetch the ``entries`` matching ``get_hashes(row)``."""
    request_exchange = Exchange(table.n_shards)
    response_exchange = Exchange(n_chunks)

    def send_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            hashes = np.sort(get_hashes(row))
            hashes = hashes[run_start_mask(hashes)]
            yield request_exchange.send(
                hashes, [hashes, np.full_like(hashes, row["chunk"])]
            )

    def look_up_hashes(_: int, columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        hashes = columns[0].astype(np.uint64)
        chunk_ids = columns[1]
        counts, indices = table.get(hashes)
        found = np.flatnonzero(indices)
        yield response_exchange.send_to(
            chunk_ids[found],
            [hashes[found], *counts.view(np.uint64).take(indices[found], axis=1)],
        )

    def collect_entries(
        chunk: int, columns: list[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        entries = np.array(columns, np.uint64).take(np.argsort(columns[0]), axis=1)
        yield pa.record_batch({"chunk": [chunk], "entries": [entries.tobytes()]})

    responses = request_exchange.receive(
        chunks.mapInArrow(send_requests, BLOCKS_SCHEMA),
        2,
        look_up_hashes,
        BLOCKS_SCHEMA,
    )
    return response_exchange.receive(
        responses, table.width + 1, collect_entries, "chunk bigint, entries binary"
    )


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dictionaries, converting one at a time because rows can be large."""
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(batch.num_rows)
    )
