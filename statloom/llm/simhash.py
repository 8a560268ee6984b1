"""Near-duplicate document detection using SimHash fingerprints and multi-index hashing.

Words are split on ASCII whitespace, and A to Z are lowercased. A fingerprint bit is set if it is set in more than half
of the XXH64 hashes of the text's shingles. A text shorter than a shingle is treated as a single shingle. A text that is
null or has no words gets the fingerprint zero, which is matched like any other.

A task holds each text in memory. Other columns are unaffected, whatever their names, and empty input gives empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    inline,
    isnull,
    lit,
    struct,
)

from statloom.llm.arrays import hamming_ball
from statloom.llm.batches import row_join_key, make_text_udf
from statloom.llm.components import find_connected_components
from statloom.llm.words import TokenizedTexts
from statloom.plans.frames import create_small_df
from statloom.plans.joins import LookupTable, salted_join
from statloom.plans.lineage import materialize

BITS = 64
HASH_SEED = 42
CHUNK_BYTES = 1 << 20
SHINGLES_PER_STEP = 1 << 16


@dataclass(frozen=True)
class SimHash:
    """Fingerprint texts from shingles of ``shingle_words`` words and link those within Hamming distance ``max_distance``.

    The other two settings only affect performance. Fingerprints are indexed by ``n_segments`` segments. A bucket
    with more than ``crowded`` entries is probed for each possible matching fingerprint instead of being scanned.
    """

    shingle_words: int = 3
    max_distance: int = 2
    n_segments: int = 2
    crowded: int = 1024

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

        Rows with a null id are linked like any other. ``component_id`` is null if all ids in the component are null.
        """
        return self._grouped(docs).select(
            "key.doc_id", "fingerprint", col("first.key.doc_id").alias("component_id")
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return exactly one unmodified row per component, the one with the minimum id."""
        canonical_keys = self._grouped(docs).where("key = first.key").select("key")
        rows = docs.select(
            row_join_key().alias("key"), struct("*").alias("row")
        ).dropDuplicates(["key"])
        return rows.join(canonical_keys, "key", "left_semi").select("row.*")

    def fingerprint(self, text: Column | str = "text") -> Column:
        """Return the text's fingerprint as a signed 64-bit integer."""
        return make_text_udf(self._fingerprints, "bigint", CHUNK_BYTES)(text)

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Given distinct fingerprints, return every (``fingerprint``, ``other``) pair within ``max_distance`` at least once.

        By the pigeonhole principle, such a pair differs in at most (max_distance - i) // n_segments bits of some
        segment i. Each fingerprint probes that Hamming ball in each segment's table.
        """
        spark = fingerprints.sparkSession
        flips = inline(
            array(
                *(
                    struct(*map(_mask_literal, pair, ("segment", "flip")))
                    for pair in self._probed_flips()
                )
            )
        )
        probes = fingerprints.select("fingerprint", flips).selectExpr(
            "*", "(fingerprint ^ flip) & segment AS bucket"
        )
        # Probe each pair of distinct buckets in one direction only, from higher to lower.
        probes = probes.where("bucket <= (fingerprint & segment)")
        segments = explode(
            array(
                *(
                    _mask_literal(segment)
                    for segment, flip in self._probed_flips()
                    if not flip
                )
            )
        )
        entries = fingerprints.select(
            col("fingerprint").alias("other"), segments.alias("segment")
        )
        entries = entries.withColumn("bucket", expr("other & segment"))
        join_keys = ["segment", "bucket"]

        hot_buckets = LookupTable.of(
            entries.groupBy(join_keys)
            .count()
            .where(col("count") > self.crowded)
            .select(join_keys),
            join_keys,
        )
        is_match = expr(
            f"bit_count(fingerprint ^ other) <= {self.max_distance} AND (flip != 0 OR other < fingerprint)"
        )
        if hot_buckets.is_empty:
            return (
                probes.join(entries, join_keys)
                .where(is_match)
                .select("fingerprint", "other")
            )

        scan_matches = (
            hot_buckets.join(probes, "left_anti")
            .join(hot_buckets.join(entries, "left_anti"), join_keys)
            .where(is_match)
        )
        candidates = hot_buckets.join(probes, "left_semi").join(
            broadcast(self._flips_elsewhere(spark)), "segment"
        )
        candidates = candidates.withColumn(
            "other", expr("fingerprint ^ flip ^ elsewhere")
        ).where(is_match)
        lookup_matches = candidates.join(
            fingerprints.select(col("fingerprint").alias("other")), "other", "left_semi"
        )
        return scan_matches.select("fingerprint", "other").union(
            lookup_matches.select("fingerprint", "other")
        )

    def _grouped(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``key`` and ``fingerprint``, with its component's canonical row as ``first``.

        Fingerprints are deduplicated first, so each group of exact duplicates is a single graph node.
        """
        fingerprinted = materialize(
            docs.select(
                row_join_key().alias("key"), self.fingerprint().alias("fingerprint")
            )
        )
        earliest = F.min(struct(isnull("key.doc_id").alias("lacks_id"), "key")).alias(
            "first"
        )
        nodes = materialize(fingerprinted.groupBy("fingerprint").agg(earliest))
        roots = find_connected_components(self.links(nodes.select("fingerprint"))).toDF(
            "fingerprint", "root"
        )
        roots = roots.union(roots.select("root", "root").distinct())
        linked = materialize(nodes.join(roots, "fingerprint"))
        canonical = salted_join(
            linked.drop("first"),
            linked.groupBy("root").agg(F.min("first").alias("first")),
            ["root"],
        )
        canonical = (
            nodes.unionByName(canonical.drop("root"))
            .groupBy("fingerprint")
            .agg(F.min("first").alias("first"))
        )
        return salted_join(fingerprinted, materialize(canonical), ["fingerprint"])

    def _segments(self) -> list[range]:
        return [
            range(*bounds)
            for bounds in pairwise(
                BITS * i // self.n_segments for i in range(self.n_segments + 1)
            )
        ]

    def _probed_flips(self) -> Iterator[tuple[int, int]]:
        for segment_index, bits in enumerate(self._segments()):
            for flip in hamming_ball(
                bits, (self.max_distance - segment_index) // self.n_segments
            ).tolist():
                yield sum(1 << bit for bit in bits), flip

    def _flips_elsewhere(self, spark: SparkSession) -> DataFrame:
        """Enumerate the flip masks for the bits outside each segment. The row count depends only on the settings."""
        rows = [
            (_to_signed(sum(1 << bit for bit in bits)), _to_signed(flip))
            for bits in self._segments()
            for flip in hamming_ball(
                (bit for bit in range(BITS) if bit not in bits), self.max_distance
            ).tolist()
        ]
        return create_small_df(spark, rows, "segment bigint, elsewhere bigint")

    def _fingerprints(self, texts: list[bytes]) -> np.ndarray:
        words = TokenizedTexts.of(texts)
        width = self.shingle_words
        separator = pa.scalar(b" ", pa.large_binary())
        fingerprint_bits = np.zeros((len(texts), BITS), bool)
        n_shingles = max(len(words.values) - width + 1, 0)
        shingles = pc.binary_join_element_wise(
            *(words.values[offset : offset + n_shingles] for offset in range(width)),
            separator,
        )
        for text_index, (start, end) in enumerate(pairwise(words.bounds.tolist())):
            if end - start >= width:
                fingerprint_bits[text_index] = _majority_bits(
                    shingles[start : end - width + 1]
                )
            elif end > start:
                fingerprint_bits[text_index] = _majority_bits(
                    pa.array([b" ".join(words.values[start:end].to_pylist())])
                )
        return np.packbits(fingerprint_bits, bitorder="little").view("<i8")


def _majority_bits(shingles: pa.Array) -> np.ndarray:
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(shingles), SHINGLES_PER_STEP):
        chunk = shingles[start : start + SHINGLES_PER_STEP].to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, chunk, repeat(HASH_SEED)), "<u8", len(chunk)
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
    return 2 * bit_counts > len(shingles)


def _to_signed(bits: int) -> int:
    return bits - (bits >> (BITS - 1) << BITS)


def _mask_literal(bits: int, name: str = "mask") -> Column:
    return lit(_to_signed(bits)).cast("bigint").alias(name)
