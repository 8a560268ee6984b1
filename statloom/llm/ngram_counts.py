"""Distributed n-gram counting, including the context statistics needed for Kneser-Ney smoothing.

Counts are pre-aggregated map-side before each shuffle, and n-grams are sharded by the hash of all their
words, so frequent words and contexts do not cause skew. No pruning is applied.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from statloom.llm.arrays import (
    hash_columns,
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
)
from statloom.llm.batches import map_texts
from statloom.llm.exchange import BLOCKS_SCHEMA, Exchange
from statloom.llm.fetching import FetchedEntries
from statloom.llm.hash_arrays import HashArrays
from statloom.llm.words import TokenizedTexts, hash_strings

CHUNK_BYTES = 8 << 20
# Word ids start at 2. Out-of-vocabulary words get id 0, the default for any missing key.
BEGIN, FIRST_WORD = 1, 2
# An n-gram's count, then its context stats: the total count of following words and how many occur 1, 2 and 3+ times.
CONTEXT_WIDTH = 5


def count_words(docs: DataFrame, vocabulary: HashArrays) -> None:
    """Write each token's count and id to ``vocabulary``. Frequent tokens get low ids."""
    exchange = Exchange(vocabulary.n_shards)

    def count_partition(
        chunks: Iterator[tuple[pa.Array, list[bytes]]],
    ) -> Iterator[pa.RecordBatch]:
        for _, texts in chunks:
            hash_idx, hashes, _ = hash_tokens(texts)
            yield exchange.send(hashes, [hashes, np.bincount(hash_idx).view(np.uint64)])

    def reduce_shard(shard: int, columns: list[np.ndarray]) -> list[pa.RecordBatch]:
        hashes, _, (counts,) = _sum_by_hash(
            columns[0].astype(np.uint64), [], columns[1:]
        )
        ranks = np.empty(len(hashes), np.int64)
        ranks[np.argsort(counts, kind="stable")[::-1]] = np.arange(len(hashes))
        vocabulary.write_shard(
            shard, hashes, [counts, FIRST_WORD + ranks * vocabulary.n_shards + shard]
        )
        return []

    exchange.receive(
        map_texts(docs, count_partition, BLOCKS_SCHEMA, CHUNK_BYTES),
        2,
        reduce_shard,
        BLOCKS_SCHEMA,
    ).collect()


def count_ngrams(
    docs: DataFrame, vocabulary: HashArrays, tables: Sequence[HashArrays]
) -> None:
    """Populate ``tables`` (one per n-gram order, unigrams first) in a single job with one shuffle per order.

    The highest order stores raw counts. Lower orders store continuation counts: the number of distinct preceding words.
    """
    exchange = Exchange(tables[-1].n_shards)
    order = len(tables)

    def combine_and_send(
        words: Sequence[np.ndarray], counts: Sequence[np.ndarray | None]
    ) -> pa.RecordBatch:
        hashes, words, counts = _sum_by_hash(hash_columns(words), words, counts)
        return exchange.send(hashes, [*words, *counts])

    def count_partition(
        chunks: Iterator[tuple[pa.Array, list[bytes]]],
    ) -> Iterator[pa.RecordBatch]:
        for _, texts in chunks:
            token_ids, positions, _, _ = encode_tokens(texts, vocabulary, order)
            yield combine_and_send(
                [token_ids[positions - lag] for lag in reversed(range(order))],
                [np.ones(len(positions), bool)],
            )

    def reduce_shard(
        n: int, shard: int, columns: list[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        hashes, words, counts = _sum_by_hash(
            hash_columns(columns[:n]), columns[:n], columns[n:]
        )
        tables[n - 1].write_shard(shard, hashes, counts)
        if n > 1:
            observed = np.flatnonzero(counts[0])
            words, ngram_counts = [column[observed] for column in words], counts[0][
                observed
            ]
            yield combine_and_send(
                words[1:], [ngram_counts > 0, None, None, None, None]
            )
            yield combine_and_send(
                words[:-1],
                [
                    None,
                    ngram_counts,
                    ngram_counts == 1,
                    ngram_counts == 2,
                    ngram_counts >= 3,
                ],
            )

    blocks = map_texts(docs, count_partition, BLOCKS_SCHEMA, CHUNK_BYTES)
    for n in range(order, 0, -1):
        blocks = exchange.receive(
            blocks, n + tables[n - 1].width, partial(reduce_shard, n), BLOCKS_SCHEMA
        )
    blocks.collect()


def encode_tokens(
    texts: Sequence[bytes], vocabulary: HashArrays | FetchedEntries, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Encode the texts as one array of token ids, prefixing each text with ``order - 1`` ``BEGIN`` markers.

    Also returns the token positions in that array, their vocabulary counts, and the number of tokens per text.
    """
    hash_idx, hashes, n_tokens = hash_tokens(texts)
    (counts, word_ids), entry_idx = vocabulary.get(hashes)
    offsets = lengths_to_offsets(n_tokens + order - 1)
    positions = concat_ranges(offsets[:-1] + order - 1, n_tokens)
    token_ids = np.full(
        offsets[-1],
        BEGIN,
        np.promote_types(np.uint32, np.min_scalar_type(word_ids.max())),
    )
    token_ids[positions] = word_ids[entry_idx][hash_idx]
    return token_ids, positions, counts[entry_idx][hash_idx], n_tokens


def hash_tokens(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode each text's words and end token, returning (indices, distinct hashes, tokens per text)."""
    tokenized = TokenizedTexts.of(texts)
    indices, distinct_words = tokenized.numbered()
    # The end token is represented by a space, which can never be a word.
    hashes = np.concatenate(
        [hash_strings(distinct_words), hash_strings(pa.array([b" "]))]
    )
    return (
        np.insert(indices, tokenized.bounds[1:], len(distinct_words)),
        hashes,
        tokenized.counts + 1,
    )


def _sum_by_hash(
    hashes: np.ndarray, words: Sequence[np.ndarray], counts: Sequence[np.ndarray | None]
) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Sum counts by hash, returning one record per hash in ascending order. A None column is treated as zeros."""
    sort_order = np.argsort(hashes)
    run_ends = np.flatnonzero(np.roll(run_start_mask(hashes[sort_order]), -1))
    unique_idx = sort_order[run_ends]

    def sum_column(column: np.ndarray | None) -> np.ndarray:
        if column is None:
            return np.zeros(len(run_ends), np.uint8)
        sums = np.diff(
            np.cumsum(column[sort_order], dtype=np.int64)[run_ends], prepend=0
        )
        return sums.astype(np.min_scalar_type(sums.max(initial=0)))

    return (
        hashes[unique_idx],
        [column[unique_idx] for column in words],
        list(map(sum_column, counts)),
    )
