"""WARC record framing: a version line, header fields, an empty line, a block of Content-Length bytes and two CRLFs."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

EMPTY_LINE = b"\r\n\r\n"
MAGIC = b"WARC/"
# Delimiter between records. A block may contain the same bytes, so only Content-Length determines where it ends.
RECORD_BOUNDARY = EMPTY_LINE + MAGIC

_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*(?:\r\n|$)", re.IGNORECASE
)


class FramedRecord(NamedTuple):
    """A record's header and content block. For a malformed record, ``damage`` describes the error."""

    header: bytes
    block: bytes
    damage: str | None = None


def serialize_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a complete WARC record. Field values must not contain line breaks."""
    lines = "".join([f"{name}: {value}\r\n" for name, value in fields.items()])
    return b"".join(
        [
            f"WARC/1.1\r\n{lines}Content-Length: {len(block)}".encode(),
            EMPTY_LINE,
            block,
            EMPTY_LINE,
        ]
    )


def parse_records(segments: Iterable[bytes]) -> Iterator[FramedRecord]:
    """Parse the records of one file from its contents split on ``RECORD_BOUNDARY``.

    After a malformed record, parsing resumes at the first delimiter past its declared length.
    """
    segments, prefix = iter(segments), b""
    for segment in segments:
        parts, prefix = [prefix + segment], MAGIC
        header, _, rest = parts[0].partition(EMPTY_LINE)
        # If the block starts like a record, the split consumed all or part of the preceding empty line.
        header = header.removesuffix(b"\r\n")
        length_match = (
            _CONTENT_LENGTH_PATTERN.search(header) if header.startswith(MAGIC) else None
        )
        if not length_match:
            yield FramedRecord(header, rest, "unreadable header")
            continue
        start = len(header) + len(EMPTY_LINE)
        size = len(parts[0])
        end = start + int(length_match[1])
        while size < end and (next_segment := next(segments, None)) is not None:
            parts.append(next_segment)
            size += len(RECORD_BOUNDARY) + len(next_segment)
        record = RECORD_BOUNDARY.join(parts)
        if size < end:
            yield FramedRecord(header, record[start:], "cut short")
        elif record[end:].strip(b"\r\n"):
            yield FramedRecord(header, record[start:], "wrong length")
        else:
            yield FramedRecord(header, record[start:end])


def parse_header_fields(lines: bytes) -> list[tuple[str, str]]:
    """Parse fields into (lowercase name, value) pairs. Lines starting with a space or tab are continuation lines."""
    unfolded = (
        lines.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    split_lines = (line.partition(":") for line in unfolded.split("\r\n"))
    return [
        (name.lower(), value.strip(" \t"))
        for name, colon, value in split_lines
        if colon
    ]
