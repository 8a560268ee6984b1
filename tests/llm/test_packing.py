import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from statloom.llm import queries
from statloom.llm.packing import (
    pack_balanced_pieces,
    pack_documents,
    build_padded_sequences,
    piece_cost,
)
from statloom.llm.tokenizing import load_tokenizer
from tests.llm.corpus import make_documents_df


def decode_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


@settings(deadline=None)
@given(st.lists(st.integers(1, 150), max_size=60), st.integers(0, 20))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(
    lengths, min_split_length
):
    n_sequences = -(-sum(lengths) // 64)
    used = Counter(dict.fromkeys(range(n_sequences), 0))
    cost = Counter()
    remaining = list(lengths)
    for piece in pack_balanced_pieces(lengths, 64, 0.05, min_split_length):
        assert (
            remaining[piece.doc] == max(remaining)
            and piece.start == lengths[piece.doc] - remaining[piece.doc]
        )
        target_length = min(remaining[piece.doc], 64)
        if candidates := [
            sequence for sequence in used if used[sequence] + target_length <= 64
        ]:
            assert piece.length == target_length and piece.sequence == min(
                candidates, key=lambda s: (cost[s], s)
            )
        assert (
            piece.offset == used[piece.sequence]
            and 0 < piece.length <= 64 - piece.offset
        )
        used[piece.sequence] += piece.length
        cost[piece.sequence] += piece_cost(piece.length, 0.05)
        remaining[piece.doc] -= piece.length
    assert not any(remaining)


def test_attention_cost_affects_sequence_assignment():
    def get_last_piece_sequence(attention_cost):
        return pack_balanced_pieces([60, 35, 30, 10], 100, attention_cost, 1)[
            -1
        ].sequence

    assert (get_last_piece_sequence(0.0), get_last_piece_sequence(0.1)) == (0, 1)


def test_sequences_contain_every_token_exactly_once(spark, corpus):
    tokenizer = load_tokenizer(queries.PACKING_TOKENIZER)
    pieces_df = (
        pack_documents(
            make_documents_df(spark, corpus),
            tokenizer,
            2,
            capacity=512,
            pool_tokens=40_000,
        )
        .coalesce(1)
        .cache()
    )
    sequences = {
        row.sequence_id: row
        for row in build_padded_sequences(pieces_df, 512, pad_id=7).collect()
    }

    unpacked, sequence_lengths = Counter(), Counter()
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        ids = decode_token_ids(sequences[piece.sequence_id].ids)[
            piece.offset : piece.offset + piece.length
        ]
        unpacked.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(ids, piece.start)
        )
    pieces_df.unpersist()

    expected = Counter()
    for doc_id, text in corpus:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    assert unpacked == expected
    for sequence_id, n_tokens in sequence_lengths.items():
        padding = [] if n_tokens.bit_count() == 1 else [7] * (512 - n_tokens)
        assert decode_token_ids(sequences[sequence_id].ids)[n_tokens:] == padding
    assert sequence_lengths.total() > 0.98 * 512 * len(sequence_lengths)
    assert pack_documents(make_documents_df(spark, []), tokenizer, 2).collect() == []


def test_query_returns_checksum_of_each_piece(spark, small_dir, corpus):
    tokenizer = load_tokenizer(queries.PACKING_TOKENIZER)
    texts = dict(corpus)
    sequence_lengths = defaultdict(int)
    for piece in queries.packed_pieces(spark, small_dir).collect():
        ids = np.array(
            [*tokenizer.encode(texts[piece.doc_id], add_special_tokens=False).ids, 2],
            "<u4",
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length].tobytes()
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        max(sequence_lengths.values()) <= 4096
        and len(sequence_lengths) <= sum(sequence_lengths.values()) / 4096 + 2
    )
