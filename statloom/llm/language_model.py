"""An interpolated modified Kneser-Ney language model for scoring documents by perplexity.

Texts are split on ASCII whitespace, A to Z are lowercased, and one end token is appended per text. Each text must fit
in a task's memory. Columns other than ``doc_id`` and ``text`` are ignored regardless of name.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from statloom.llm.arrays import mix64, lengths_to_offsets
from statloom.llm.batches import replicate_rows, make_text_udf, encode_utf8
from statloom.llm.fetching import FetchedEntries, iter_rows, fetch_entries
from statloom.llm.hash_arrays import (
    HashArrays,
    can_memory_map,
    resolve_file_system,
    qualify_path,
)
from statloom.llm.ngram_counts import (
    CHUNK_BYTES,
    CONTEXT_WIDTH,
    count_ngrams,
    count_words,
    hash_tokens,
    encode_tokens,
)
from statloom.plans.frames import choose_task_count, union_tagged
from statloom.plans.lineage import materialize
from statloom.plans.scratch import eager_shuffle_cleanup
from statloom.sources.output import OutputWriter

TEXT_BYTES_PER_SHARD = 8 << 20
# Roughly what fits in one machine's page cache, which all its workers share.
MAX_MAPPED_BYTES = 64 << 30
# Fallback discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class NgramModel:
    """N-gram counts stored in ``folder``, plus the summary statistics needed to compute probabilities."""

    folder: str
    n_shards: int
    n_tokens: int
    n_words: int
    discounts: list[list[float]]
    empty_context: list[int]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 3,
        folder: str | None = None,
        shard_bytes: int = TEXT_BYTES_PER_SHARD,
    ) -> NgramModel:
        """Count n-grams over all rows, including duplicates, and write them to a new folder shared by all executors.

        One shard is created per ``shard_bytes`` of text, so task size stays bounded as the corpus grows.
        """
        spark = docs.sparkSession
        folder = qualify_path(spark, OutputWriter(spark, "ngram_model", folder).folder)
        fs, path = resolve_file_system(folder)
        if fs.get_file_info(FileSelector(path, allow_not_found=True)):
            raise FileExistsError(f"{folder} is not empty")
        n_shards = choose_task_count(
            spark,
            _total_text_bytes(docs),
            least_rows=shard_bytes // 8,
            most_rows=shard_bytes,
        )
        vocabulary, *tables = _model_tables(folder, n_shards, order)
        with eager_shuffle_cleanup(spark):
            count_words(docs, vocabulary)
            count_ngrams(docs, vocabulary, tables)

        n_keys, totals = _compute_count_stats(spark, [vocabulary, *tables])
        empty_context = [totals[1], n_keys[1][1], n_keys[1][2], sum(n_keys[1][3:])]
        model = cls(
            folder,
            n_shards,
            totals[0],
            sum(n_keys[0]),
            list(map(_estimate_discounts, n_keys[1:])),
            empty_context,
        )
        with fs.open_output_stream(f"{path}/model.json") as sink:
            sink.write(json.dumps(asdict(model)).encode())
        return model

    @classmethod
    def load(cls, folder: str) -> NgramModel:
        """Load a model written to ``folder`` by :meth:`fit`."""
        folder = qualify_path(SparkSession.active(), folder)
        fs, path = resolve_file_system(folder)
        with fs.open_input_stream(f"{path}/model.json") as source:
            return cls(**json.loads(source.read()) | {"folder": folder})

    def score(self, docs: DataFrame, mapped_bytes: int = MAX_MAPPED_BYTES) -> DataFrame:
        """Score every row.

        If the model is on a mounted file system and no larger than ``mapped_bytes``, workers memory-map it to avoid
        a shuffle. Otherwise lookups are shuffled by shard and one task reads each shard. Both give the same scores.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), the text's log10 probability under
        an add-one smoothed unigram model (``base_score``) and under this model (``score``), and its ``perplexity``.
        A null or empty text is scored as a single end token. All out-of-vocabulary words share one extra vocabulary
        entry, so a model fitted on an empty corpus assigns probability 1 to every text.
        """
        tables = _model_tables(self.folder, self.n_shards, len(self.discounts))
        if can_memory_map(self.folder, mapped_bytes):
            score_udf = make_text_udf(
                partial(self._scores, tables), f"struct<{_SCORES_SCHEMA}>", CHUNK_BYTES
            )
            scored = docs.select("doc_id", score_udf().alias("scores")).select(
                "doc_id", "scores.*"
            )
        else:
            scored = self._score_by_fetching(docs, tables)
        return scored.withColumn(
            "perplexity", F.pow(10, -col("score") / col("n_tokens"))
        )

    def _score_by_fetching(
        self, docs: DataFrame, tables: list[HashArrays]
    ) -> DataFrame:
        """Score rows in hash-partitioned chunks, fetching each chunk's word ids and then its n-gram entries.

        Duplicate rows would all hash to the same chunk and cause skew, so they are counted first and scored once.
        """
        order = len(self.discounts)
        n_chunks = _total_text_bytes(docs) // CHUNK_BYTES + 1

        def get_word_hashes(chunk: dict) -> np.ndarray:
            return hash_tokens(chunk["texts"])[1]

        def get_ngram_hashes(n: int, chunk: dict) -> np.ndarray:
            token_ids, *_ = encode_tokens(
                chunk["texts"],
                FetchedEntries(chunk["entries_0"], tables[0].width),
                order,
            )
            return [*_ngram_hashes(token_ids, n)][-1]

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_rows(batches):
                fetched = [
                    FetchedEntries(chunk[f"entries_{n}"], table.width)
                    for n, table in enumerate(tables)
                ]
                columns = [
                    pa.array(chunk["doc_ids"], pa.int64()),
                    *self._scores(fetched, chunk["texts"]),
                ]
                scores = pa.record_batch(
                    columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"]
                )
                yield from replicate_rows(scores, chunk["copies"])

        deduplicated = docs.groupBy("doc_id", encode_utf8().alias("text")).count()
        by_chunk = deduplicated.groupBy(
            pmod(xxhash64("doc_id", "text"), lit(n_chunks)).alias("chunk")
        )
        chunk_docs = by_chunk.agg(
            collect_list(struct(*deduplicated.columns)).alias("docs")
        )
        chunks = chunk_docs.selectExpr(
            "chunk",
            "docs.doc_id AS doc_ids",
            "docs.text AS texts",
            "docs.count AS copies",
        )
        chunks = materialize(chunks)
        word_entries = fetch_entries(chunks, n_chunks, tables[0], get_word_hashes).toDF(
            "chunk", "entries_0"
        )
        chunks = enriched = materialize(chunks.join(word_entries, "chunk"))
        for n in range(1, order + 1):
            ngram_entries = fetch_entries(
                chunks, n_chunks, tables[n], partial(get_ngram_hashes, n)
            )
            enriched = enriched.join(
                ngram_entries.toDF("chunk", f"entries_{n}"), "chunk"
            )
        return enriched.mapInArrow(score_batches, f"doc_id bigint, {_SCORES_SCHEMA}")

    def _scores(
        self, tables: Sequence[HashArrays | FetchedEntries], texts: list[bytes]
    ) -> list[np.ndarray]:
        vocabulary, *ngram_tables = tables
        token_ids, positions, word_counts, n_tokens = encode_tokens(
            texts, vocabulary, len(ngram_tables)
        )
        probs = np.full(len(positions), 1 / (self.n_words + 1))
        contexts = np.array(self.empty_context)[:, None]
        context_idx = np.zeros(len(positions), np.int64)
        for table, discounts, hashes in zip(
            ngram_tables, self.discounts, _ngram_hashes(token_ids, len(ngram_tables))
        ):
            counts, entry_idx = table.get(hashes)
            discounted = (
                counts[0] - np.array([0.0, *discounts])[np.minimum(counts[0], 3)]
            )
            # An unseen context has no counts, so it backs off entirely to the lower-order probability.
            total = np.maximum(contexts[0], 1)
            backoff_mass = np.where(contexts[0] > 0, discounts @ contexts[1:], 1)
            probs = (
                discounted[entry_idx[positions]] + backoff_mass[context_idx] * probs
            ) / total[context_idx]
            contexts = counts[1:]
            context_idx = entry_idx[positions - 1]

        unigram_probs = (word_counts + 1) / (self.n_tokens + self.n_words + 1)
        per_token = (
            (word_counts > 0).astype(np.int64),
            np.log10(unigram_probs),
            np.log10(probs),
        )
        return [
            n_tokens,
            *(
                np.add.reduceat(values, lengths_to_offsets(n_tokens)[:-1])
                for values in per_token
            ),
        ]


def _ngram_hashes(token_ids: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each position, for n from 1 to ``order``."""
    hashes = np.zeros(len(token_ids), np.uint64)
    for _ in range(order):
        hashes = mix64(np.roll(hashes, 1) ^ token_ids)
        yield hashes


def _total_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, counting each end token as an 8-byte word."""
    return docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 8)).first()[0] or 0


def _model_tables(folder: str, n_shards: int, order: int) -> list[HashArrays]:
    """Return the vocabulary table followed by one table per n-gram order."""
    widths = [*[CONTEXT_WIDTH] * (order - 1), 1]
    ngram_tables = (
        HashArrays(f"{folder}/{n}-grams", n_shards, width)
        for n, width in enumerate(widths, 1)
    )
    return [HashArrays(f"{folder}/words", n_shards, 2, check_bits=64), *ngram_tables]


def _compute_count_stats(
    spark: SparkSession, tables: list[HashArrays]
) -> tuple[list[list[int]], list[int]]:
    """Return each table's count-of-counts histogram (buckets 0 to 4 and 5+) and the sum of its counts."""
    counts = union_tagged(
        {i: table.counts_of_counts(spark) for i, table in enumerate(tables)}, "table"
    )
    histogram = counts.groupBy("table", least("count", lit(5))).agg(
        F.sum("n_keys"), expr("sum(count * n_keys)")
    )
    n_keys = [[0] * 6 for _ in tables]
    totals = [0] * len(tables)
    for table_idx, bucket, bucket_size, total in histogram.collect():
        n_keys[table_idx][bucket] = bucket_size
        totals[table_idx] += total
    return n_keys, totals


def _estimate_discounts(n_keys: list[int]) -> list[float]:
    """Estimate discounts from the number of n-grams seen one to four times (Chen and Goodman, 1998)."""
    if all(n_keys[1:5]):
        ratio = n_keys[1] / (n_keys[1] + 2 * n_keys[2])
        estimates = [
            count - (count + 1) * ratio * n_keys[count + 1] / n_keys[count]
            for count in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return estimates
    return list(DEFAULT_DISCOUNTS)
