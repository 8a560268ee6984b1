"""Language identification with hyperdimensional character n-gram profiles.

Each letter maps to a fixed random vector of +1 and -1 values. An n-gram vector is the element-wise product of its
letter vectors, each rotated by its position. A text's profile is the weighted sum of its n-gram vectors, and
a language's prototype is the sum of its texts' profiles. Vectors are derived from code points on demand,
so the model size is independent of the corpus and script.

Each text must fit in a task's memory. Extra columns are ignored regardless of name, and empty input yields empty output.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, posexplode

from statloom.llm.arrays import mix64
from statloom.llm.batches import map_texts, make_text_udf
from statloom.plans.frames import collect_bounded, create_small_df
from statloom.plans.partials import to_list_array

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000
CHUNK_BYTES = 1 << 20
LETTERS_PER_COUNT = 2 << 20
TEXTS_PER_PRODUCT = 512
NGRAMS_PER_PRODUCT = 2048
_CODE_BITS = 21


@dataclass(frozen=True)
class NgramEncoder:
    """Encode character n-grams as hypervectors. ``dimensions`` must be a multiple of 64, and ``n`` at most 3."""

    dimensions: int = 2048
    n: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions % 64 or not 1 <= self.n <= 3:
            raise ValueError(
                "dimensions must be a multiple of 64, and n between 1 and 3"
            )

    def bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the vector for each n-gram, given as code points packed into a single integer."""
        # A set bit encodes -1, so multiplication becomes XOR.
        lane_seeds = mix64(np.arange(self.dimensions // 64) + (self.seed << 32))
        bits = np.zeros((len(ngrams), self.dimensions // 8), np.uint8)
        for pos in range(self.n):
            letters, inverse = np.unique(
                (ngrams >> (pos * _CODE_BITS)) & ((1 << _CODE_BITS) - 1),
                return_inverse=True,
            )
            bits ^= np.roll(
                mix64(mix64(letters)[:, None] ^ lane_seeds).view(np.uint8), pos, axis=1
            )[inverse]
        return (1 - 2 * np.unpackbits(bits, axis=1).view(np.int8)).astype(np.float32)

    def bundle(
        self, texts: Sequence[bytes], group_ids: np.ndarray | None = None
    ) -> np.ndarray:
        """Return one profile per text, or the sum of profiles per group if zero-based ``group_ids`` are given.

        Each n-gram is weighted by the square root of its relative frequency in the text, so common words do not
        dominate and all profiles have similar norms. A text with no letters gets the zero vector.
        """
        rows, cols, counts, ngrams = self._count(texts)
        weights = np.sqrt(counts / np.bincount(rows, counts, len(texts))[rows])
        n_rows, rows = (
            (len(texts), rows)
            if group_ids is None
            else (group_ids.max() + 1, group_ids[rows])
        )

        profiles = np.zeros((n_rows, self.dimensions), np.float32)
        for start in range(0, len(ngrams), NGRAMS_PER_PRODUCT):
            vectors = self.bind(ngrams[start : start + NGRAMS_PER_PRODUCT])
            block = slice(*np.searchsorted(cols, [start, start + len(vectors)]))
            dense = np.bincount(
                rows[block] * len(vectors) + cols[block] - start,
                weights[block],
                n_rows * len(vectors),
            )
            profiles += dense.astype(np.float32).reshape(n_rows, -1) @ vectors
        return profiles

    def _count(
        self, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse counts as (text indices, n-gram ids, counts), sorted by n-gram id, plus the distinct n-grams."""
        codes, text_ids = _extract_letters(texts)
        n_windows = max(len(codes) - self.n + 1, 0)
        ngrams = np.empty(0, np.int64)
        partials = []
        for start in range(0, n_windows + 1, LETTERS_PER_COUNT):
            spans = [
                slice(start + pos, min(start + LETTERS_PER_COUNT, n_windows) + pos)
                for pos in range(self.n)
            ]
            packed = sum(
                codes[span].astype(np.int64) << (pos * _CODE_BITS)
                for pos, span in enumerate(spans)
            )
            valid = (text_ids[spans[0]] == text_ids[spans[-1]]) & (packed != 0)
            n_known = len(ngrams)
            encoded = pa.array(
                np.concatenate([ngrams, packed[valid]])
            ).dictionary_encode()
            ngram_ids = encoded.indices.to_numpy().astype(np.int64)
            ngrams = encoded.dictionary.to_numpy()
            partials.append(
                np.unique(
                    ngram_ids[n_known:] * len(texts) + text_ids[spans[0]][valid],
                    return_counts=True,
                )
            )
        flat_indices, counts = np.hstack(partials)
        if len(partials) > 1:
            flat_indices, inverse = np.unique(flat_indices, return_inverse=True)
            counts = np.bincount(inverse, counts)
        return flat_indices % len(texts), flat_indices // len(texts), counts, ngrams


@dataclass(frozen=True)
class LanguageProfiles:
    """Language classifier with one L2-normalized prototype per language, sorted by language name."""

    space: NgramEncoder
    languages: list[str]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, label: str = "lang", space: NgramEncoder = NgramEncoder()
    ) -> LanguageProfiles:
        """Fit on all rows with a non-null label and at least one letter. Only partial profile sums are shuffled.

        Rejects a label column with more than ``MAX_LANGUAGES`` distinct values, since every task holds all prototypes.
        """
        labelled = docs.select(
            col(label).cast("string").alias("language"), "text"
        ).where("language IS NOT NULL")
        language_rows = collect_bounded(
            labelled.select("language").distinct(), "languages", MAX_LANGUAGES
        )
        languages = sorted(row.language for row in language_rows)
        language_index = create_small_df(
            docs.sparkSession, enumerate(languages), "number bigint, language string"
        )

        def sum_profiles(
            chunks: Iterator[tuple[pa.Array, list[bytes]]],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((len(languages), space.dimensions))
            for language_ids, texts in chunks:
                unique_ids, group_ids = np.unique(
                    language_ids.to_numpy(), return_inverse=True
                )
                totals[unique_ids] += space.bundle(texts, group_ids)
            seen_ids = np.flatnonzero(totals.any(axis=1))
            yield pa.record_batch(
                {"number": seen_ids, "profile": to_list_array(totals[seen_ids])}
            )

        indexed = labelled.join(broadcast(language_index), "language")
        partials = map_texts(
            indexed,
            sum_profiles,
            "number bigint, profile array<double>",
            CHUNK_BYTES,
            key="number",
        )
        sums = (
            partials.select("number", posexplode("profile"))
            .groupBy("number", "pos")
            .sum("col")
            .toArrow()
        )
        prototypes = np.zeros((len(languages), space.dimensions))
        prototypes[sums[0].to_numpy(), sums[1].to_numpy()] = sums[2].to_numpy()
        fitted_ids = np.flatnonzero(prototypes.any(axis=1))
        return cls(
            space,
            [languages[i] for i in fitted_ids],
            _l2_normalize(prototypes[fitted_ids]),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageProfiles:
        """Load a model written to ``folder`` by :meth:`save`."""
        *encoder_params, languages, prototypes = spark.read.parquet(folder).first()
        space = NgramEncoder(*encoder_params)
        return cls(space, languages, np.array(prototypes).reshape(-1, space.dimensions))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder as a single-row Parquet table."""
        schema = "dimensions int, n int, seed bigint, languages array<string>, prototypes array<array<double>>"
        row = (*astuple(self.space), self.languages, self.prototypes.tolist())
        create_small_df(spark, [row], schema).write.parquet(folder)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the nearest language ``lang_pred`` and its cosine ``score`` per row, without a shuffle.

        Ties are broken by language name, and negative similarities are clipped to 0. Null texts and texts with
        no letters get 'und' with score 0, as do all texts if the model has no languages.
        """
        predict_udf = make_text_udf(
            self._nearest, "struct<lang_pred string, score double>", CHUNK_BYTES
        )
        return docs.select("doc_id", predict_udf().alias("nearest")).select(
            "doc_id", "nearest.*"
        )

    def _nearest(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        profiles = _l2_normalize(
            np.vstack(
                [
                    self.space.bundle(batch)
                    for batch in batched(texts, TEXTS_PER_PRODUCT)
                ]
            )
        )
        cosines = profiles @ self.prototypes.T
        labels = np.where(
            profiles.any(axis=1),
            np.array(self.languages, object)[cosines.argmax(axis=1)],
            UNDETERMINED,
        )
        return labels.tolist(), cosines.max(axis=1).clip(0, 1)


def _extract_letters(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased code points of all texts and the text index of each code point.

    A 0 replaces each run of characters other than letters and marks, and pads both ends of each text.
    """
    padded = [f" {text.decode(errors='replace').lower()} " for text in texts]
    padded = [text if any(map(str.isalpha, text)) else " " for text in padded]
    lengths = np.array(list(map(len, padded)))
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    letter_lookup = np.zeros(codes.max() + 1, np.uint32)
    for code in pd.unique(codes).tolist():
        letter_lookup[code] = code * (unicodedata.category(chr(code))[0] in "LM")
    codes = letter_lookup[codes]
    keep_mask = (codes != 0) | np.roll(codes != 0, 1)
    keep_mask[np.cumsum(lengths) - lengths] = True
    return (
        codes[keep_mask],
        np.repeat(np.arange(len(texts), dtype=np.int32), lengths)[keep_mask],
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
