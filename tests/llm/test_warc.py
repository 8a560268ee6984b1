"""All pages and archives in these tests are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import re
import zlib
from collections import Counter
from datetime import UTC, datetime

import duckdb
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from statloom.llm import queries, sql
from statloom.llm.warc import writing
from statloom.llm.warc.captures import (
    assemble_captures,
    capture_members,
    with_originals,
)
from statloom.llm.warc.framing import (
    RECORD_BOUNDARY,
    parse_records,
    parse_header_fields,
    serialize_record,
)
from statloom.llm.warc.reading import read_records
from statloom.llm.warc.writing import MAX_GZIP_MEMBER_BYTES, write_archives
from statloom.plans.lineage import materialize
from tests.llm.corpus import row_multiset

RECORD_LIKE_PAYLOAD = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\ny\r\n\r\nWARC/"
EDGE_CASE_PAGES = [
    (-1, "https://example.org/a b\r\nWARC-Type: forged#top", "<p>é 漢字 😀\x00</p>"),
    (-2, None, None),
    (-3, "", ""),
    (-4, "https://example.org/nested", RECORD_LIKE_PAYLOAD),
    (-5, "https://example.org/ends", "\r\n\r\n"),
    (-6, "https://example.org/twice", "twice"),
    (-6, "https://example.org/twice", "twice"),
    (None, "https://example.org/no-id", "twice"),
    *(
        (10_000 + i, f"https://example.org/copy/{i}", "<h1>Not found</h1>")
        for i in range(90, 0, -1)
    ),
]


def make_pages_df(spark, rows):
    pages = spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).coalesce(3)
    return pages.selectExpr(
        "*", *(f"'{name}' AS {name}" for name in ("payload", "content", "first", "n"))
    )


def make_warc_record(
    record_type,
    record_id,
    *concurrent_ids,
    block=b"",
    date="2024-01-01T00:00:00Z",
    more="",
):
    links = "".join(
        f"WARC-Concurrent-To: <{concurrent_id}>\r\n" for concurrent_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\nWARC-Date: {date}\r\n{links}{more}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        assert decompressor.eof
        data = decompressor.unused_data


@settings(max_examples=1_000)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"\r\n", b"WARC/", RECORD_BOUNDARY, b"\xff\x00"])
        ).map(b"".join),
        min_size=1,
    )
)
def test_framing_round_trips_arbitrary_blocks(blocks):
    archive = b"".join(
        serialize_record({"WARC-Type": "resource"}, block) for block in blocks
    )
    assert [record[1:] for record in parse_records(archive.split(RECORD_BOUNDARY))] == [
        (block, None) for block in blocks
    ]


def test_flags_corrupt_records_and_parses_adjacent_records():
    valid = make_warc_record("resource", "a", block=b"whole")
    raw_records = [
        b"junk\r\n\r\n",
        valid,
        valid.replace(b"Length: 5", b"Length: 2"),
        valid.replace(b": 5", b": x"),
        valid,
    ]
    errors = [
        record.damage
        for record in parse_records(
            b"".join([*raw_records, valid[:-7]]).split(RECORD_BOUNDARY)
        )
    ]
    assert errors == [
        "unreadable header",
        None,
        "wrong length",
        "unreadable header",
        None,
        "cut short",
    ]
    assert parse_header_fields(b"WARC/1.0\r\nA: one\r\n\ttwo\r\nA:b:c") == [
        ("a", "one two"),
        ("a", "b:c"),
    ]


@pytest.mark.parametrize("plans", [(), ("as_if_large",)], ids=["broadcast", "salted"])
def test_pages_round_trip_with_deduplicated_payloads(
    spark, small_dir, tmp_path, request, plans
):
    list(map(request.getfixturevalue, plans))
    rows = [
        *zip(*pq.read_table(f"{small_dir}/pages.parquet").to_pydict().values()),
        *EDGE_CASE_PAGES,
    ]
    make_pages_df(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    expected = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = min(
            other_id
            for other_id, _, text in rows
            if (text or "") == (html or "") and other_id is not None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        expected[page_id, len(payload), digest, *type_and_reference, True] += 1
    assert row_multiset(queries.archived_pages(spark, str(tmp_path)), "*") == expected
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW pages AS FROM '{tmp_path}/pages.parquet/*.parquet'"
        )
        assert Counter(connection.sql(sql.ARCHIVED_PAGES).fetchall()) == expected


def test_writes_one_well_formed_record_per_gzip_member(spark, tmp_path):
    write_archives(
        make_pages_df(spark, EDGE_CASE_PAGES),
        f"{tmp_path}/crawl",
        datetime(2024, 5, 6, tzinfo=UTC),
        6,
    )
    type_counts = Counter()
    files = list(tmp_path.glob("crawl/part-*"))
    assert all(file.name.endswith(".warc.gz") for file in files)
    for member in (
        member for file in files for member in gzip_members(file.read_bytes())
    ):
        header, length, block = re.match(
            rb"(?s)WARC/1\.1\r\n(.*?)Content-Length: (\d+)\r\n\r\n(.*)", member
        ).groups()
        fields = dict(
            line.split(": ", 1) for line in header.decode("ascii").splitlines()
        )
        assert (
            block[int(length) :] == b"\r\n\r\n"
            and fields["WARC-Date"] == "2024-05-06T00:00:00Z"
        )
        assert re.fullmatch(
            r"<urn:uuid:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}>",
            fields["WARC-Record-ID"],
        )
        type_counts[fields["WARC-Type"]] += 1
    assert type_counts == {"request": 98, "metadata": 98, "response": 9, "revisit": 89}


@pytest.mark.parametrize(
    "size",
    [1, 2**17 - 1, 2**17, 2**18, MAX_GZIP_MEMBER_BYTES, MAX_GZIP_MEMBER_BYTES + 1],
)
def test_every_compressed_record_ends_with_the_row_separator(size):
    assert (
        writing._compress_gzip(b"x" * size)[-1]
        == writing._compress_zstd(zstandard.ZstdCompressor(1), b"x" * size)[-1]
        == 0
    )


@pytest.mark.parametrize("zstd", [False, True])
def test_payloads_of_any_size_round_trip_exactly(spark, tmp_path, zstd):
    rows = [
        *EDGE_CASE_PAGES[:6],
        (7, "https://example.org/huge", "long " * (MAX_GZIP_MEMBER_BYTES // 5 + 9)),
    ]
    write_archives(
        make_pages_df(spark, rows), f"{tmp_path}/crawl", min_revisit_bytes=1, zstd=zstd
    )
    responses = read_records(spark, f"{tmp_path}/crawl").where(
        "record_type = 'response'"
    )
    assert row_multiset(responses, "payload", "damage") == Counter(
        ((html or "").encode(), None) for _, _, html in rows
    )


def test_assembles_captures_across_files_from_links_in_either_direction(
    spark, tmp_path
):
    content_type_header = "Content-Type: application/warc-fields\r\n"
    plain_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record(
            "response",
            "a",
            "a-request",
            block=bytes(range(256)),
            more=f"WARC-Payload-Digest: sha1:{'A' * 32}\r\n",
        ),
        make_warc_record("request", "b-request", "b"),
        make_warc_record(
            "metadata",
            "c-metadata",
            "c-request",
            block=b"Link: x\r\nLink: y\r\n",
            more=content_type_header,
        ),
        make_warc_record("revisit", "d", "absent", more="WARC-Refers-To: <a>\r\n"),
        make_warc_record(
            "revisit", "e", more="WARC-Refers-To: <absent>\r\n", date="never"
        ),
        make_warc_record("request", "unanswered"),
    ]
    gzip_records = [
        *[make_warc_record("request", "a-request", "a")] * 2,
        make_warc_record("metadata", "a-metadata", "a", "a-request"),
        make_warc_record("response", "b"),
        *(
            make_warc_record(
                "metadata", f"b-{n}", "b", date=f"{2500 - n}-01-01T00:00:00Z"
            )
            for n in range(400)
        ),
        make_warc_record("request", "c-request"),
        make_warc_record("resource", "c", "c-request"),
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))
    records = materialize(read_records(spark, str(tmp_path)))
    captures = materialize(with_originals(materialize(assemble_captures(records))))
    columns = (
        "request.record_id",
        "metadata.record_id",
        "n_requests",
        "n_metadata",
        "original.response.record_id",
    )
    assert sorted(captures.select("capture_id", *columns).collect()) == [
        ("a", "a-request", "a-metadata", 1, 1, None),
        ("b", "b-request", "b-399", 1, 400, None),
        ("c", "c-request", "c-metadata", 1, 1, None),
        ("d", None, None, 0, 0, "a"),
        ("e", None, None, 0, 0, None),
    ]
    by_id = {row.capture_id: row for row in captures.collect()}
    assert (by_id["d"].original.response.payload, by_id["a"].response.damage) == (
        bytes(range(256)),
        "wrong digest",
    )
    assert (
        by_id["c"].metadata.fields == [("link", "x"), ("link", "y")]
        and by_id["e"].date is None
    )
    assert capture_members(records).count() == 405


@pytest.mark.parametrize("zstd", [False, True])
def test_empty_table(spark, tmp_path, zstd):
    write_archives(make_pages_df(spark, []), f"{tmp_path}/crawl", zstd=zstd)
    assert assemble_captures(read_records(spark, f"{tmp_path}/crawl")).collect() == []
