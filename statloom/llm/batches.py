"""Helpers for passing text from Spark to NumPy code in bounded-size batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 4 << 20
MIN_DOCS_PER_TASK = 500
BATCH_ROWS, WIDE_BATCH_ROWS = 65_536, 64
_BATCH_SIZE_CONFIG_KEYS = (
    "spark.sql.parquet.columnarReaderBatchSize",
    "spark.sql.execution.arrow.maxRecordsPerBatch",
)


def encode_utf8(text: Column | str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def row_join_key() -> Column:
    """Build a join key that distinguishes rows even when ``doc_id`` is null or shared by different texts."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def ensure_min_partitions(docs: DataFrame) -> DataFrame:
    """Repartition a stored table that has too few splits to use all cores. Other tables are not shuffled."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    if docs.rdd.getNumPartitions() >= parallelism:
        return docs
    n_partitions = min(parallelism, docs.count() // MIN_DOCS_PER_TASK)
    return (
        docs.repartition(n_partitions).sortWithinPartitions("doc_id")
        if n_partitions > 1
        else docs
    )


@contextmanager
def limit_batch_size(
    spark: SparkSession, most_rows: int = WIDE_BATCH_ROWS
) -> Iterator[None]:
    """Temporarily cap Parquet and Arrow batch sizes. A default-sized batch of full pages takes hundreds of MB."""
    original_conf = {
        name: value
        for name in _BATCH_SIZE_CONFIG_KEYS
        if int(value := spark.conf.get(name)) > most_rows
    }
    for name in original_conf:
        spark.conf.set(name, most_rows)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def make_text_udf(
    func: Callable[[list[bytes]], Iterable],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable:
    """Build an Arrow UDF that calls ``func`` on about ``chunk_bytes`` of complete texts at a time.

    ``func`` returns one value per text or, if ``return_type`` is a struct, one such sequence per field.
    Only the text column is sent to Python, so other columns are unaffected.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def to_arrow_array(result: Iterable) -> pa.Array:
        if not pa.types.is_struct(arrow_type):
            return pa.array(result, arrow_type)
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(result, arrow_type, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=list(arrow_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in chunk_slices(texts, chunk_bytes):
                yield to_arrow_array(func(texts[rows].to_pylist()))
        _release_memory()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    udf = arrow_udf(process_batches, spark_type).asNondeterministic()
    return lambda text="text": udf(encode_utf8(text))


def map_texts(
    docs: DataFrame,
    func: Callable[[Iterator[tuple[pa.Array, list[bytes]]]], Iterator[pa.RecordBatch]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
    key: Column | str | None = None,
) -> DataFrame:
    """Apply ``func`` to each partition as chunks of keys and complete texts. ``key`` defaults to ``doc_id``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(
            (batch["key"][rows], batch["text"][rows].to_pylist())
            for batch in batches
            for rows in chunk_slices(batch["text"], chunk_bytes)
        )
        _release_memory()

    keyed_docs = docs.select(
        col("doc_id").cast("bigint") if key is None else key, encode_utf8()
    )
    return keyed_docs.toDF("key", "text").mapInArrow(process_batches, schema)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Split rows into contiguous slices of at most ``chunk_bytes``, not counting each slice's first text."""
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // chunk_bytes
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def rebatch_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``doc_id`` so that no document is split across batches."""
    pending, last_id = [], None
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        last_doc_start = int(np.searchsorted(doc_ids, doc_ids[-1]))
        if last_doc_start or (pending and doc_ids[0] != last_id):
            yield pa.concat_batches([*pending, batch[:last_doc_start]])
            pending = []
        pending.append(batch[last_doc_start:])
        last_id = doc_ids[-1]
    if pending:
        yield pa.concat_batches(pending)


def replicate_rows(
    batch: pa.RecordBatch, copies: list[int]
) -> Iterator[pa.RecordBatch]:
    """Repeat each row by its count in ``copies``, yielding bounded-size batches."""
    ends = np.cumsum(copies)
    for start in range(0, ends[-1], BATCH_ROWS):
        yield batch.take(
            np.searchsorted(
                ends, np.arange(start, min(start + BATCH_ROWS, ends[-1])), side="right"
            )
        )


def _release_memory() -> None:
    """Return unused memory to the OS so an idle Python worker does not hold it alongside the executor JVM."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
