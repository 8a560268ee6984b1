import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from statloom.llm import queries
from statloom.llm.components import find_connected_components
from statloom.llm.simhash import SimHash
from tests.llm.corpus import (
    row_multiset,
    make_documents_df,
    random_text,
    split_lowercase_words,
)


def reference_fingerprint(text):
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = [{row_idx} for row_idx in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2 and components[
            a
        ] is not components[b]:
            merged = components[a] | components[b]
            for row_idx in merged:
                components[row_idx] = merged
    component_ids = (
        min({rows[row_idx][0] for row_idx in component} - {None}, default=None)
        for component in components
    )
    return [
        (doc_id, fingerprint, component_id)
        for (doc_id, _), fingerprint, component_id in zip(
            rows, fingerprints, component_ids
        )
    ]


@pytest.fixture(scope="module")
def drifting():
    """Return sliding windows over one text, each shifted by two words, with shuffled document IDs."""
    words = random_text(600, 7).split()
    ids = random.Random(1).sample(range(5000, 5060), 60)
    return [
        (doc_id, " ".join(words[2 * step : 2 * step + 400]))
        for step, doc_id in enumerate(ids)
    ]


def test_components_match_all_pairs_reference(spark, corpus, drifting):
    rows = corpus[150:] + drifting
    expected = reference_components(rows)
    result = SimHash().components(make_documents_df(spark, rows)).collect()
    assert Counter(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in result
    ) == Counter(expected)
    assert (
        max(
            len(
                {
                    fingerprint
                    for _, fingerprint, other_id in expected
                    if other_id == component_id
                }
            )
            for _, _, component_id in expected
        )
        > 5
    )


def test_deduplicate_keeps_one_row_per_component(spark):
    text = random_text(50, 1)
    duplicates = [(7, text), (3, text.upper()), (3, text.upper()), (None, text)]
    rows = [*duplicates, (3, "other"), (9, None), (8, " "), (None, "x")]
    docs_df = make_documents_df(spark, rows)
    deduped_df = SimHash().deduplicate(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert row_multiset(deduped_df, "doc_id", "text") == Counter(
        [(3, text.upper()), (3, "other"), (8, " "), (None, "x")]
    )
    assert SimHash().deduplicate(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "settings",
    [SimHash(), SimHash(crowded=4), SimHash(max_distance=3, n_segments=3, crowded=30)],
)
def test_links_match_all_pairs_within_hamming_distance(spark, settings):
    rng = random.Random(2)
    bit_positions = [0, 5, 20, 21, 31, 32, 41, 42, 62, 63]
    bases = [0, rng.getrandbits(64)]
    fingerprints = {
        base ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(0, 4)))
        for base in bases * 80
    }
    signed_df = spark.createDataFrame(
        [(fingerprint - (fingerprint >> 63 << 64),) for fingerprint in fingerprints],
        "fingerprint bigint",
    )
    result = {
        frozenset(fingerprint % 2**64 for fingerprint in edge)
        for edge in settings.links(signed_df).collect()
    }
    pairs = combinations(fingerprints, 2)
    assert result == {
        frozenset((a, b))
        for a, b in pairs
        if (a ^ b).bit_count() <= settings.max_distance
    }


def test_chain_and_star_components_resolve_to_min_node(spark, as_if_large):
    edges = [
        *((node, node + 1) for node in range(12)),
        *((500, node) for node in range(100, 160)),
        (900, 900),
    ]
    roots = dict(
        find_connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 13), 0) | dict.fromkeys(
        [*range(101, 160), 500], 100
    )


def test_query_formats_fingerprints_as_hex(spark, small_dir, corpus):
    expected = Counter(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_components(corpus[:200])
    )
    assert row_multiset(queries.simhash_components(spark, small_dir), "*") == expected
