"""Queries that run each operator over its full input table with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from statloom.llm.batches import limit_batch_size, encode_utf8
from statloom.llm.decontamination import find_contamination
from statloom.llm.language_id import LanguageProfiles
from statloom.llm.language_model import NgramModel
from statloom.llm.line_dedup import LineIndex
from statloom.llm.packing import pack_documents
from statloom.llm.passage_dedup import find_passages, remove_passages
from statloom.llm.simhash import SimHash
from statloom.llm.tables import read_documents, in_fold, read_table
from statloom.llm.token_counts import count_tokens
from statloom.llm.tokenizing import load_tokenizer
from statloom.llm.toxicity import ToxicityModel
from statloom.llm.vector_search import VectorIndex
from statloom.llm.warc.captures import assemble_captures, with_originals
from statloom.llm.warc.reading import get_field_value, read_records
from statloom.llm.warc.writing import PAGE_ID_FIELD, write_archives
from statloom.sources.output import OutputWriter

__all__ = [
    "archived_pages",
    "benchmark_contamination",
    "language_predictions",
    "nearest_vectors",
    "packed_pieces",
    "perplexity_scores",
    "repeated_lines",
    "repeated_passages",
    "simhash_components",
    "token_counts",
    "toxicity_scores",
]

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than ``limit`` tokens."""
    counts = count_tokens(
        read_documents(spark, data_dir),
        load_tokenizer(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, with a digest of the matching item ids."""
    return find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on four of five folds."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    predictions = LanguageProfiles.fit(docs.where(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def perplexity_scores(
    spark: SparkSession, data_dir: str, order: int = 3, model_dir: str | None = None
) -> DataFrame:
    """Score each document with a Kneser-Ney language model trained on six of seven folds."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 7)
    model = NgramModel.fit(docs.where(~held_out), order, model_dir)
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """For every twentieth embedding, find the top ``k`` other embeddings by inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).search(vectors.where(col("vec_id") % 20 == 0), k)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate cluster."""
    components = SimHash().components(read_documents(spark, data_dir))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece after packing into cost-balanced sequences of 4,096 tokens."""
    return build_training_pieces(read_documents(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a grammar tuned on four of five label folds."""
    scored = train_toxicity_model(spark, data_dir).score(
        read_documents(spark, data_dir)
    )
    return scored.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", "predicted", "n_clauses"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's passages of 50+ words that repeat an earlier document, with a digest of the remaining text."""
    docs = read_documents(spark, data_dir)
    return remove_passages(docs, find_passages(docs)).select(
        "doc_id",
        (col("n_removed") > 0).alias("has_repeat"),
        "n_removed",
        sort_array(array_distinct("passages.source_id")).alias("source_doc_ids"),
        "passages",
        sha2(encode_utf8("kept_text"), 256).alias("kept_sha256"),
    )


def repeated_lines(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Count each document's lines that also occur in an earlier document, with a digest of the remaining lines."""
    docs = read_documents(spark, data_dir)
    report = LineIndex.build(docs, folder=index_dir).report(docs)
    return report.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(encode_utf8("kept_text"), 256).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, zstd: bool = True
) -> DataFrame:
    """Archive all pages with payloads deduplicated, then read the archives back and return a summary per page.

    Writes the ``archives``, plus ``records`` and ``captures`` tables that exclude payloads.
    """
    writer = OutputWriter(spark, "archived_pages", out_dir)
    pages = read_table(spark, data_dir, "pages")
    with limit_batch_size(spark):
        write_archives(pages, writer.path("archives"), zstd=zstd)
        records = writer.write(
            "records", read_records(spark, writer.path("archives"), payloads=False)
        )
    captures = with_originals(writer.write("captures", assemble_captures(records)))
    resolved_response = coalesce("original.response", "response")
    return captures.select(
        get_field_value("metadata.fields", PAGE_ID_FIELD)
        .cast("bigint")
        .alias("page_id"),
        *(
            resolved_response[name].alias(name)
            for name in ("payload_bytes", "payload_digest")
        ),
        "response.record_type",
        get_field_value("original.metadata.fields", PAGE_ID_FIELD)
        .cast("bigint")
        .alias("refers_to"),
        expr(
            "n_requests = 1 AND n_metadata = 1 AND response.damage IS NULL AS is_complete"
        ),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents outside the held-out fold."""
    labels = read_table(spark, data_dir, "labels").where(~in_fold(0, 5))
    return ToxicityModel.fit(read_documents(spark, data_dir), labels)


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` using the production tokenizer and add a checksum of each piece's token ids."""
    pieces = pack_documents(
        docs, load_tokenizer(PACKING_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
        "ids",
    )
