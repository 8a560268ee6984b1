"""Pack documents into training sequences with balanced compute cost.

Attention does not cross document boundaries, so a sequence with one long document costs more than one with many
short documents. Each task packs its own partition in pools of a few million tokens, without a shuffle.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    repeat,
    spark_partition_id,
    struct,
    transform,
    unhex,
    when,
)
from tokenizers import Tokenizer

from statloom.llm.batches import map_texts
from statloom.llm.tokenizing import CachingEncoder

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "cost double, ids binary"
)
POOL_TOKENS = 8_000_000
# For n tokens, a transformer layer of width d costs 12*d^2*n for projections and 2*d*n^2 for attention; here d = 2048.
ATTENTION_COST = 1 / (6 * 2048)


class Piece(NamedTuple):
    """A token span from a document in the pool, and its position in a packed sequence."""

    doc: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    capacity: int = 4096,
    attention_cost: float = ATTENTION_COST,
    min_split_tokens: int = 16,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Return one row per document piece, with its sequence id, cost and token ids as little-endian uint32.

    Every row, including duplicates, is packed as its tokens followed by ``eos_id``; a null or empty text yields only
    ``eos_id``. ``start`` is the piece's token offset in the document, and ``offset`` is its offset in the sequence.
    Sequence ids are unique but not consecutive. Sequence assignment depends on the order and
    partitioning of ``docs``, so pass a stored or sorted table to keep task retries deterministic.
    Ties in document length go to the earlier document, and ties in sequence cost go to the earlier sequence.
    Extra columns are ignored regardless of name, and empty input yields empty output.
    """
    encoder = CachingEncoder(
        tokenizer, memory=docs.sparkSession.sparkContext.broadcast([])
    )
    eos_bytes = np.array([eos_id], "<u4").tobytes()

    def pack_partition(
        chunks: Iterator[tuple[pa.Array, list[bytes]]],
    ) -> Iterator[pa.RecordBatch]:
        encoded_docs = (
            (doc_key, ids.tobytes() + eos_bytes)
            for doc_keys, texts in chunks
            for doc_key, ids in zip(doc_keys.to_pylist(), encoder.ids(texts))
        )
        n_sequences = 0
        for pool in _iter_pools(encoded_docs, pool_tokens):
            doc_keys, buffers = zip(*pool)
            lengths = np.array([len(ids) // 4 for ids in buffers])
            pieces = pack_balanced_pieces(
                lengths.tolist(), capacity, attention_cost, min_split_tokens
            )
            doc_idx, start, length, seq_idx, offset = np.array(pieces).T
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        [doc_keys[piece.doc]["doc_id"] for piece in pieces], pa.int64()
                    ),
                    "start": start,
                    "length": length,
                    "doc_tokens": lengths[doc_idx],
                    "sequence_id": (doc_keys[0]["partition"] << 32)
                    + n_sequences
                    + seq_idx,
                    "offset": offset,
                    "cost": piece_cost(length, attention_cost),
                    "ids": [
                        buffers[piece.doc][
                            4 * piece.start : 4 * (piece.start + piece.length)
                        ]
                        for piece in pieces
                    ],
                }
            )
            n_sequences += seq_idx.max() + 1

    return map_texts(
        docs,
        pack_partition,
        PIECES_SCHEMA,
        key=struct("doc_id", spark_partition_id().alias("partition")),
    )


def build_padded_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``piece_lengths`` (for the attention mask) and ``cost``.

    Each sequence is padded to ``capacity`` unless its length is already a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"),
        F.sum("length").alias("n_tokens"),
        F.sum("cost").alias("cost"),
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - col("n_tokens"))
        .cast("int")
    )
    padding = repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length)
    ids = unhex(concat(array_join(transform("pieces.ids", F.hex), ""), padding))
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        col("pieces.length").alias("piece_lengths"),
        "cost",
    )


def piece_cost(length, attention_cost: float):
    """Return a piece's training cost in token equivalents: a linear term plus a quadratic attention term."""
    return length * (1.0 + attention_cost * length)


def pack_balanced_pieces(
    lengths: Sequence[int], capacity: int, attention_cost: float, min_split_tokens: int
) -> list[Piece]:
    """Greedily assign documents, longest first, to the lowest-cost sequence with enough free space.

    Starts with the minimum number of sequences. A document that fits in none is split to fill the emptiest one, and its
    remainder is requeued. A sequence is added only if that piece would be shorter than ``min_split_tokens``.
    """
    pending = [(-length, doc_idx, 0) for doc_idx, length in enumerate(lengths)]
    heapq.heapify(pending)
    n_sequences = -(-sum(lengths) // capacity)
    seq_lengths = [0] * n_sequences
    seq_costs = [0.0] * n_sequences
    # Lengths are non-increasing, so a sequence in the cost heap can fit any later document until it is popped.
    cost_heap: list[tuple[float, int]] = []
    length_heap = [(0, seq_idx) for seq_idx in range(n_sequences)]
    pieces = []
    while pending:
        neg_length, doc_idx, start = heapq.heappop(pending)
        target_length = min(-neg_length, capacity)
        while length_heap and length_heap[0][0] + target_length <= capacity:
            seq_idx = heapq.heappop(length_heap)[1]
            heapq.heappush(cost_heap, (seq_costs[seq_idx], seq_idx))
        if cost_heap:
            seq_idx = heapq.heappop(cost_heap)[1]
        elif capacity - length_heap[0][0] >= max(min_split_tokens, 1):
            seq_idx = heapq.heappop(length_heap)[1]
        else:
            seq_idx = len(seq_lengths)
            seq_lengths.append(0)
            seq_costs.append(0.0)
        length = min(target_length, capacity - seq_lengths[seq_idx])
        pieces.append(Piece(doc_idx, start, length, seq_idx, seq_lengths[seq_idx]))
        seq_lengths[seq_idx] += length
        seq_costs[seq_idx] += piece_cost(length, attention_cost)
        heapq.heappush(length_heap, (seq_lengths[seq_idx], seq_idx))
        if length < -neg_length:
            heapq.heappush(pending, (neg_length + length, doc_idx, start + length))
    return pieces


def _iter_pools(
    encoded_docs: Iterable[tuple[dict, bytes]], pool_tokens: int
) -> Iterator[list[tuple[dict, bytes]]]:
    pool, n_tokens = [], 0
    for doc_key, ids in encoded_docs:
        pool.append((doc_key, ids))
        n_tokens += len(ids) // 4
        if n_tokens >= pool_tokens:
            yield pool
            pool, n_tokens = [], 0
    if pool:
        yield pool
