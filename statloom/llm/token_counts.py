"""Exact token counts for documents of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length
from tokenizers import Tokenizer

from statloom.llm.batches import make_text_udf
from statloom.llm.tokenizing import CHUNK_CHARS, OVERLAP_CHARS, CachingEncoder


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, including duplicates, without a shuffle.

    Texts longer than ``chunk_chars`` are encoded in chunks that overlap by ``overlap_chars``, or by more if
    they fail to align. Neither setting affects the counts. Null or empty texts have zero bytes and zero tokens.
    Other columns are ignored regardless of their names, and empty input returns an empty DataFrame.
    """
    encoder = CachingEncoder(
        tokenizer,
        chunk_chars,
        overlap_chars,
        docs.sparkSession.sparkContext.broadcast([]),
    )
    token_count_udf = make_text_udf(encoder.counts, "bigint")
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return docs.select(
        "doc_id", n_bytes.alias("n_bytes"), token_count_udf().alias("n_tokens")
    )
