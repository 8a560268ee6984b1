from itertools import product

import pyarrow as pa

from statloom.llm.words import TokenizedTexts, hash_strings


def test_string_hash_depends_on_every_byte_and_ignores_adjacent_strings():
    affixes = product((b"", b"\0", b"a", b"\xff"), repeat=2)
    strings = sorted(
        {
            prefix + fill * n + suffix
            for prefix, suffix in affixes
            for fill in (b"\0", b"a")
            for n in range(20)
        }
    )
    hashes = hash_strings(pa.array(strings)).tolist()
    assert len(set(hashes)) == len(strings)
    assert [hash_strings(pa.array([string])).item() for string in strings] == hashes
    assert hash_strings(pa.array(strings)[7:30]).tolist() == hashes[7:30]


def test_tokens_map_one_to_one_to_hashes(corpus):
    tokenized = TokenizedTexts.of([(text or "").encode() for _, text in corpus])
    tokens = tokenized.values.to_pylist()
    hashes = tokenized.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))
    assert len(TokenizedTexts.of([b"", b" "]).hashes()) == 0
