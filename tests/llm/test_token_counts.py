from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from statloom.llm import queries
from statloom.llm.token_counts import count_tokens
from statloom.llm.tokenizing import CachingEncoder, load_tokenizer
from tests.llm.corpus import row_multiset, make_documents_df, random_text

TOKENIZER_NAMES = [queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
FRAGMENTS = [
    *(
        "a",
        "The",
        " word",
        "é",
        "é",
        "İ",
        "Σ",
        "漢",
        "😀",
        "1",
        "2024",
        "'",
        "'s",
        "'ll",
        "l",
        ".",
        ",",
        "?!",
        "<|",
    ),
    *(
        " ",
        "   ",
        "\n",
        "\r\n",
        "\t",
        " ",
        " ",
        "\x85",
        "\x1c",
        "<|endoftext|>",
        "z" * 70,
        " " * 60,
    ),
]


@pytest.fixture(scope="module", params=TOKENIZER_NAMES)
def encoder(request):
    return CachingEncoder(
        load_tokenizer(request.param), chunk_chars=64, overlap_chars=48
    )


def encode_full_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=40, max_size=200).map("".join))
def test_chunked_and_per_word_encoding_match_full_text_encoding(encoder, text):
    expected = encode_full_text(encoder.tokenizer, text)
    assert [
        token for ids in encoder.spliced(text.encode()) for token in ids
    ] == expected
    assert [ids.tolist() for ids in encoder.ids([b"", text.encode(), b""])] == [
        [],
        expected,
        [],
    ]


def test_chunk_overlap_grows_for_long_word_then_shrinks(encoder):
    text = f"{random_text(100, 1)} {'ab' * 700} {random_text(400, 2)}"
    chunks = list(encoder.spliced(text.encode()))
    assert sum(chunks, []) == encode_full_text(encoder.tokenizer, text)
    assert max(map(len, chunks)) > 300 and len(chunks[1]) < 64 and len(chunks[-2]) < 64


def test_context_dependent_tokenizer_matches_full_text_encoding():
    tokenizer = Tokenizer.from_str(load_tokenizer(TOKENIZER_NAMES[0]).to_str())
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = random_text(80, 3).replace("a", "\n")
    expected = encode_full_text(tokenizer, text)
    tokenizer.enable_truncation(5)
    assert (
        CachingEncoder(tokenizer, 128, 64).ids([text.encode()])[0].tolist() == expected
    )
    assert tokenizer.truncation


def test_token_counts_match_reference_tokenizer(spark, corpus):
    tokenizer = load_tokenizer(TOKENIZER_NAMES[0])
    expected = Counter(
        (doc_id, len((text or "").encode()), len(encode_full_text(tokenizer, text)))
        for doc_id, text in corpus
    )
    assert (
        row_multiset(
            count_tokens(make_documents_df(spark, corpus), tokenizer, chunk_chars=3000),
            "*",
        )
        == expected
    )
    assert count_tokens(make_documents_df(spark, []), tokenizer).collect() == []


def test_query_flags_documents_over_token_limit(spark, small_dir):
    counts = queries.token_counts(spark, small_dir).toPandas()
    assert len(counts) == 200 and 0 < counts.over_limit.sum() < 200
    assert (counts.over_limit == (counts.n_tokens > 512)).all()
