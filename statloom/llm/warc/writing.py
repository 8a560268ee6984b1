"""Write pages to WARC archives as linked request, response (or revisit) and metadata records."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    sha2,
    struct,
    unhex,
)

from statloom.llm.batches import chunk_slices, encode_utf8
from statloom.llm.warc.framing import serialize_record
from statloom.plans.joins import LookupTable

PAGE_ID_FIELD = "page-id"
# The WARC-Profile URI for a revisit record with an unchanged payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
DEFAULT_TARGET_URI = "about:blank"
# A gzip member ends with its little-endian uncompressed size, so up to this size its last byte is zero.
MAX_GZIP_MEMBER_BYTES = (1 << 24) - 1
CHUNK_BYTES = 1 << 20
COMPRESSION_LEVEL = 1
_GZIP_FORMAT, _LEAST_WINDOW_BITS = 16, 10
_URL_PATTERN = re.compile(r"(?:[^/?#]*//(?:[^/?#]*@)?([^/?#]*))?/?([^#]*)")

# (page id as a string, url)
Page = tuple[str | None, str | None]


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    zstd: bool = False,
) -> None:
    """Write pages (``page_id``, ``url``, ``html``) to a new ``output_dir``, as one ``.warc.gz`` file per partition.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the first page by id (nulls last) and then URL is written as the response, and the rest as revisits.
    Duplicate rows produce duplicate records. The id is stored in the metadata record. The URL is percent-encoded as
    needed and defaults to ``about:blank`` if null. Other columns are ignored, and empty input produces an archive with
    no records. Each page must fit in a task's memory. Records are timestamped with ``captured_at`` (default: now).

    Each record is compressed separately. With ``zstd`` the files are ``.warc.zst``, which fewer tools support but which
    take about a third of the time to write and read.

    Only digests are shuffled, unless there are too many duplicated digests to broadcast. Files are committed by Spark's
    built-in writer, so task retries leave no duplicate output on any file system.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    df = pages.select(
        "page_id", col("url").cast("string"), encode_utf8("html").alias("payload")
    )
    # SHA-1 is vulnerable to collisions, so deduplicate on SHA-256 rather than the digest stored in the records.
    df = df.withColumn("content", unhex(sha2("payload", 256)))
    page_key = struct(isnull("page_id").alias("lacks_id"), "page_id", "url")
    payload_groups = df.where(length("payload") >= min_revisit_bytes).groupBy("content")
    payload_groups = payload_groups.agg(
        F.min(page_key).alias("first"), count("*").alias("n")
    )
    duplicates = LookupTable.of(payload_groups.where("n > 1").drop("n"), ["content"])
    if duplicates.is_empty:
        df = df.withColumn("first", page_key)
    else:
        df = duplicates.join(df, "left").withColumn(
            "first", coalesce("first", page_key)
        )
    captures = df.selectExpr(
        "payload",
        "string(page_id)",
        "url",
        "string(first.page_id) AS id",
        "first.url AS at",
    )

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = (
            partial(_compress_zstd, zstandard.ZstdCompressor(COMPRESSION_LEVEL))
            if zstd
            else _compress_gzip
        )
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_slices(batch["payload"], CHUNK_BYTES)
        ):
            page_records = (
                _build_records(date, row[0], row[1:3], row[3:])
                for row in zip(*chunk.to_pydict().values())
            )
            members = [
                b"".join(map(compress, records))[:-1] for records in page_records
            ]
            yield pa.record_batch({"members": pa.array(members, pa.binary())})

    # Each row's trailing zero byte is stripped above because the text writer adds it back as the line separator.
    captures.mapInArrow(serialize, "members binary").selectExpr(
        "string(members)"
    ).write.text(output_dir, "none", "\0")
    _rename_part_files(
        pages.sparkSession, output_dir, ".warc.zst" if zstd else ".warc.gz"
    )


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, as used in WARC headers."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _record_id_prefix(date: str, digest: str, page: Page) -> str:
    """Return a capture's record id prefix (all but the last digit), which is deterministic across task retries."""
    digits = hashlib.sha256(repr((date, digest, page)).encode()).hexdigest()
    return f"urn:uuid:{digits[:8]}-{digits[8:12]}-8{digits[12:15]}-8{digits[15:18]}-{digits[18:29]}"


def _build_records(
    date: str, payload: bytes, page: Page, original: Page
) -> Iterator[bytes]:
    (page_id, url), digest = page, payload_digest(payload)
    target_uri = _encode_target_uri(url)
    id_prefix = _record_id_prefix(date, digest, page)

    def build_record(
        index: int,
        record_type: str,
        content_type: str,
        block: bytes,
        extra_fields: dict[str, str],
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": f"<{id_prefix}{index}>",
            "WARC-Date": date,
        }
        if index:
            fields["WARC-Concurrent-To"] = f"<{id_prefix}{index - 1}>"
        return serialize_record(
            {
                **fields,
                "WARC-Target-URI": target_uri,
                **extra_fields,
                "Content-Type": content_type,
            },
            block,
        )

    host, path = _URL_PATTERN.match(target_uri).groups("")
    http_request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    yield build_record(
        0, "request", "application/http;msgtype=request", http_request.encode(), {}
    )

    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    record_type, response_fields = "response", {"WARC-Payload-Digest": f"sha1:{digest}"}
    if original != page:
        record_type, payload = "revisit", b""
        response_fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": f"<{_record_id_prefix(date, digest, original)}1>",
            "WARC-Refers-To-Target-URI": _encode_target_uri(original[1]),
            "WARC-Refers-To-Date": date,
        }
    yield build_record(
        1,
        record_type,
        "application/http;msgtype=response",
        http_head.encode() + payload,
        response_fields,
    )

    metadata = "" if page_id is None else f"{PAGE_ID_FIELD}: {quote(page_id)}\r\n"
    yield build_record(2, "metadata", "application/warc-fields", metadata.encode(), {})


def _encode_target_uri(url: str | None) -> str:
    return quote(url or DEFAULT_TARGET_URI, safe="%:/?#[]@!$&'()*+,;=")


def _compress_gzip(record: bytes) -> bytes:
    """Compress a record into one gzip member (several if oversized). The window is sized to the record for speed."""
    window_bits = min(max(len(record).bit_length(), _LEAST_WINDOW_BITS), zlib.MAX_WBITS)
    members = []
    for start in range(0, len(record), MAX_GZIP_MEMBER_BYTES):
        compressor = zlib.compressobj(
            COMPRESSION_LEVEL,
            wbits=_GZIP_FORMAT + window_bits,
            memLevel=window_bits - 7,
        )
        members += [
            compressor.compress(record[start : start + MAX_GZIP_MEMBER_BYTES]),
            compressor.flush(),
        ]
    return b"".join(members)


def _compress_zstd(compressor: zstandard.ZstdCompressor, record: bytes) -> bytes:
    """Compress a record into one zstd frame. The frame ends with an empty block, so its last byte is zero."""
    frame = compressor.compressobj(len(record))
    return b"".join(
        [
            frame.compress(record),
            frame.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            frame.flush(),
        ]
    )


def _rename_part_files(spark: SparkSession, output_dir: str, extension: str) -> None:
    """Replace each part file's ``.txt`` suffix with ``extension`` so readers can detect the format."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(output_dir).getFileSystem(spark._jsc.hadoopConfiguration())
    for status in fs.listStatus(hadoop_path(output_dir)):
        part_path = status.getPath()
        if (name := part_path.getName()).endswith(".txt"):
            if not fs.rename(
                part_path,
                hadoop_path(
                    part_path.getParent(), name.removesuffix(".txt") + extension
                ),
            ):
                raise OSError(f"cannot rename {part_path}")
