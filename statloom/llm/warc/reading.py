"""Read WARC archives into a DataFrame of records."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, try_to_timestamp
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statloom.llm.warc.framing import (
    RECORD_BOUNDARY,
    EMPTY_LINE,
    FramedRecord,
    parse_records,
    parse_header_fields,
)
from statloom.llm.warc.writing import CHUNK_BYTES, payload_digest

RECORD_SCHEMA = (
    "file string, record_no bigint, record_type string, record_id string, concurrent_to array<string>,"
    " refers_to string, target_uri string, date string, content_type string, http_head string,"
    " fields array<struct<name string, value string>>, payload_bytes bigint, payload_digest string,"
    " stated_digest string, damage string"
)
PAYLOAD_RECORD_TYPES = ("response", "resource", "conversion")


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read all .warc, .warc.gz and .warc.zst files under ``path`` as one row per record, numbered from 0 in each file.

    HTTP messages are split into ``http_head`` and the raw ``payload``. Blocks of named fields are parsed into
    ``fields``, with lowercase names. Response, resource and conversion records get a ``payload_digest`` computed from
    the bytes read, alongside the ``stated_digest``. Angle brackets are stripped from ids, and missing fields are null.
    Malformed records are kept, with the error in ``damage``. If ``payloads`` is false, payloads are omitted but their
    sizes and digests are still computed.

    Each file is read by one task. Compressed files are streamed, so only individual records are fully loaded into
    memory. Uncompressed files are loaded in full and must be smaller than 2 GB.
    """

    def read_segments(pattern: str, **options: object) -> DataFrame:
        text_df = spark.read.text(
            path, pathGlobFilter=pattern, recursiveFileLookup=True, **options
        )
        return text_df.select(
            col("_metadata.file_path").alias("file"), col("value").cast("binary")
        )

    spark_schema = StructType.fromDDL(
        f"{RECORD_SCHEMA}, payload binary" if payloads else RECORD_SCHEMA
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            pair
            for batch in batches
            for pair in zip(batch["file"].to_pylist(), batch["value"])
        )
        for file, file_rows in groupby(rows, itemgetter(0)):
            # Uncompressed files arrive unsplit, and the line reader can miss a delimiter that spans two buffers.
            records = parse_records(
                segment
                for _, value in file_rows
                for segment in value.as_py().split(RECORD_BOUNDARY)
            )
            for chunk in _chunk_records(enumerate(records)):
                columns = zip(
                    *(
                        (file, record_no, *_record_to_row(record))
                        for record_no, record in chunk
                    )
                )
                yield pa.record_batch(
                    [
                        pa.array(values, field.type)
                        for values, field in zip(columns, arrow_schema)
                    ],
                    arrow_schema,
                )

    raw_df = read_segments("*.warc.{gz,zst}", lineSep=RECORD_BOUNDARY.decode()).union(
        read_segments("*.warc", wholetext=True)
    )
    return raw_df.mapInArrow(parse, spark_schema).withColumn(
        "date", try_to_timestamp("date")
    )


def get_field_value(fields_col: str, name: str) -> Column:
    """Return the first value for the lowercase ``name`` in a record's ``fields`` array, or null if it is missing."""
    return get(F.filter(fields_col, lambda field: field["name"] == name), 0)["value"]


def _chunk_records(
    numbered_records: Iterable[tuple[int, FramedRecord]],
) -> Iterator[list[tuple[int, FramedRecord]]]:
    chunk, size = [], 0
    for record_no, record in numbered_records:
        chunk.append((record_no, record))
        size += len(record.header) + len(record.block)
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _record_to_row(record: FramedRecord) -> tuple:
    """Return the ``RECORD_SCHEMA`` values from ``record_type`` onward, followed by the payload."""
    header_fields = parse_header_fields(record.header)
    header = dict(header_fields)
    payload = record.block
    error = record.damage
    record_type, content_type, stated_digest = (
        header.get(name)
        for name in ("warc-type", "content-type", "warc-payload-digest")
    )

    http_head = fields = None
    media_type = (content_type or "").partition(";")[0].strip().lower()
    if media_type == "application/http":
        http_head, _, payload = payload.partition(EMPTY_LINE)
        http_head = http_head.decode("latin-1")
    elif media_type == "application/warc-fields":
        fields = parse_header_fields(payload)

    digest = payload_digest(payload) if record_type in PAYLOAD_RECORD_TYPES else None
    can_verify = (
        digest
        and stated_digest
        and stated_digest[:5].lower() == "sha1:"
        and len(stated_digest[5:]) == len(digest)
    )
    if can_verify and stated_digest[5:].upper() != digest:
        error = error or "wrong digest"

    record_id, refers_to = (
        header.get(name, "").strip("<>") or None
        for name in ("warc-record-id", "warc-refers-to")
    )
    concurrent_to = [
        value.strip("<>")
        for name, value in header_fields
        if name == "warc-concurrent-to"
    ]
    metadata = (
        header.get("warc-target-uri", "").strip("<>") or None,
        header.get("warc-date"),
        content_type,
    )
    return (
        record_type,
        record_id,
        concurrent_to,
        refers_to,
        *metadata,
        http_head,
        fields,
        len(payload),
        digest,
        stated_digest,
        error,
        payload,
    )
