"""Tests for WARC round trips and grouping records into captures. All pages and records are synthetic."""

import gzip
import hashlib
import re
import tracemalloc

import pyarrow as pa
import pytest

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import generate_text, table
from wardline.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from wardline.llm.warc_captures import (
    archive_pages,
    assemble_captures,
    resolve_revisits,
)
from wardline.llm.warc_files import BATCH_BYTES, _read_archive, read_warc

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00é" + "x" * 100
PAGES = [
    (5, "https://a.example/5", WARC_LIKE_PAYLOAD),
    (2, "https://a.example/2?q=é#top", WARC_LIKE_PAYLOAD),
    (9, None, WARC_LIKE_PAYLOAD),
    (10, "https://b.example", "é" * 50),
    (11, "https://b.example", "é" * 50),
    (12, "https://c.example", "x" * 99),
    (13, "https://c.example", "x" * 99),
    (14, "no url", None),
    (15, "https://d.example", ""),
    (16, "https://e.example", generate_text(1, 200_000)),
]


def record(
    record_type: str, record_id: str, *concurrent_to: str, block: bytes = b""
) -> bytes:
    headers = [
        f"WARC-Type: {record_type}",
        f"warc-record-id: <{record_id}>",
        f"Content-Length: {len(block)}",
    ]
    headers += [f"WARC-Concurrent-To:\r\n <{linked_id}>" for linked_id in concurrent_to]
    return "\r\n".join(["WARC/1.0", *headers, "", ""]).encode() + block + b"\r\n\r\n"


def test_pages_round_trip_through_warc(spark, shuffled_lookups, tmp_path):
    rows = [*PAGES, (None, "https://a.example/\r\nWARC-Type: x", WARC_LIKE_PAYLOAD)]
    archive_pages(table(spark, [*rows, rows[1]], PAGE_SCHEMA), str(tmp_path / "crawl"))
    actual = []
    for capture in resolve_revisits(
        assemble_captures(read_warc(spark, str(tmp_path / "crawl")))
    ).collect():
        (request,), (metadata,) = capture.requests, capture.metadata
        assert (
            request.start_line.startswith("GET /")
            and request.target_uri == capture.response.target_uri
        )
        payload = (capture.original or capture).response.payload
        actual.append(
            (metadata.fields.get("page-id"), capture.response.record_type, payload)
        )
    expected = [
        (
            page_id and str(page_id),
            "revisit" if page_id in (5, 9, 11, None) else "response",
            (html or "").encode(),
        )
        for page_id, _, html in rows
    ]
    assert_same_rows(actual, expected)


def test_output_conforms_to_warc_format(spark, tmp_path):
    archive_pages(table(spark, PAGES[:1], PAGE_SCHEMA), str(tmp_path / "crawl"))
    buffer = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "crawl").glob("part-*")
    )
    actual = []
    while buffer:
        header_bytes, _, buffer = buffer.partition(b"\r\n\r\n")
        version, *lines = header_bytes.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        size = int(headers["Content-Length"])
        assert (
            version == "WARC/1.1"
            and buffer[size : size + 4] == b"\r\n\r\n"
            and "WARC-Date" in headers
        )
        assert re.fullmatch("<urn:uuid:[0-9a-f-]{36}>", headers["WARC-Record-ID"])
        actual = [*actual, (headers["WARC-Type"], headers.get("WARC-Payload-Digest"))]
        buffer = buffer[size + 4 :]
    digest = "sha256:" + hashlib.sha256(WARC_LIKE_PAYLOAD.encode()).hexdigest()
    assert actual == [("request", None), ("response", digest), ("metadata", None)]


def test_concurrent_to_links_resolve_bidirectionally_across_files(spark, tmp_path):
    first_file = [
        record("warcinfo", "info"),
        record("response", "r1", "q1", "all"),
        record("metadata", "m2", "q2"),
    ]
    second_file = [
        record("request", "q1"),
        record("request", "q2", "r2"),
        record("revisit", "r2", "all"),
    ]
    second_file += [
        record("metadata", "all"),
        record("request", "q3", "lost"),
        record("metadata", "m3", "lost"),
    ]
    second_file += [
        record("request", "q1"),
        record("resource", "r4"),
        record("conversion", "c4", "r4"),
    ]
    oversized_capture = [
        record("response", "r5"),
        *(record("metadata", f"n{i}", "r5") for i in range(30)),
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first_file + oversized_capture))
    (tmp_path / "second.warc.gz").write_bytes(b"".join(map(gzip.compress, second_file)))
    captures = assemble_captures(
        read_warc(spark, str(tmp_path)), max_nested=10
    ).collect()

    def get_record_ids(capture):
        nested_ids = [
            [row.record_id for row in capture[column]]
            for column in ("requests", "metadata", "others")
        ]
        return capture.response and capture.response.record_id, *nested_ids

    assert_same_rows(
        [get_record_ids(capture) for capture in captures if capture.capture_id != "r5"],
        [
            ("r1", ["q1"], ["all"], []),
            ("r2", ["q2"], ["all", "m2"], []),
            (None, ["q3"], ["m3"], []),
            ("r4", [], [], ["c4"]),
            (None, [], [], ["info"]),
        ],
    )
    parts = sorted(
        (row.part, bool(row.response), len(row.metadata))
        for row in captures
        if row.capture_id == "r5"
    )
    assert [part[:2] for part in parts] == [(0, True), (1, False), (2, False)] and sum(
        part[2] for part in parts
    ) == 30


def test_corrupt_archives_report_errors(spark, tmp_path):
    # These files are corrupted on purpose.
    (tmp_path / "cut.warc").write_bytes(
        record("resource", "whole") + record("resource", "cut", block=b"abc")[:-5]
    )
    (tmp_path / "unsized.warc").write_bytes(
        record("resource", "unsized").replace(b": 0", b": x")
    )
    (tmp_path / "broken.warc.gz").write_bytes(
        gzip.compress(record("resource", "before")) + b"\x1f\x8b\x08"
    )
    errors = {
        row.record_id.rpartition("/")[2]: row.error
        for row in read_warc(spark, str(tmp_path)).collect()
    }
    assert errors.pop("broken.warc.gz#1").startswith("damaged archive")
    assert errors == {
        "whole": None,
        "cut": "cut short",
        "unsized": "no valid length",
        "before": None,
    }


@pytest.mark.parametrize("store", [bytes, gzip.compress])
def test_corrupt_content_length_does_not_overallocate_memory(store):
    # Content-Length is corrupted on purpose.
    archive = store(
        record("resource", "huge", block=b"abc").replace(b": 3", b": 9000000000")
    )
    tracemalloc.start()
    try:
        (row,) = _read_archive(pa.py_buffer(archive))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert row["error"] == "cut short" and row["payload"].startswith(b"abc")
    assert peak_bytes < 4 * BATCH_BYTES


def test_archived_pages_matches_reference_sql(spark, small_tables, tmp_path):
    base_df = spark.read.parquet(f"{small_tables}/pages.parquet").selectExpr(
        "page_id + 100", "url", "html"
    )
    edge_cases_df = table(spark, PAGES, PAGE_SCHEMA).select("page_id", "url", "html")
    edge_cases_df.union(base_df).write.parquet(f"{tmp_path}/pages.parquet")
    assert_matches_sql(
        archived_pages(spark, str(tmp_path)), ARCHIVED_PAGES_SQL, str(tmp_path)
    )


def test_empty_input_produces_no_captures(spark, tmp_path):
    table(spark, [], PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).isEmpty()
