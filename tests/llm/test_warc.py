import gzip
import hashlib
from datetime import datetime, timezone

import pytest

from tests.llm.corpus import collect_sorted, table
from tillbook.llm.captures import assemble_captures, resolve_revisits
from tillbook.llm.warc import read_records, write_archives

PAGES_SCHEMA = "page_id bigint, url string, html string"
CRAWL_TIMESTAMP = datetime(2024, 5, 1, tzinfo=timezone.utc)


def make_warc_record(record_type, record_id, block, *extra_headers):
    """Build a raw WARC record that simulates third-party crawler output."""
    content_type = (
        "application/warc-fields"
        if record_type == "metadata"
        else "application/http; msgtype=response"
    )
    headers = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        f"Content-Type: {content_type}",
        *extra_headers,
    ]
    return (
        "\r\n".join([*headers, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


def test_round_trip_preserves_pages(spark, tmp_path):
    duplicate_html = "é" * 50
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00"
    pages = [
        (9, "http://a.example/9", duplicate_html),
        (2, "http://a.example/é x\r\nWARC-Type: metadata", duplicate_html),
        (None, "http://a.example/", duplicate_html),
        *[(3, "http://a.example/3", "x" * 99)] * 2,
        (4, None, None),
        (5, "", warc_like_html),
        (6, "http://a.example/6", "long " * 2_000_000),
    ]
    folder = str(tmp_path / "with space")
    assert write_archives(
        table(spark, PAGES_SCHEMA, pages), folder, CRAWL_TIMESTAMP
    ).groupBy().sum("captures").first()[0] == len(pages)
    captures = (
        resolve_revisits(assemble_captures(read_records(spark, folder)))
        .toArrow()
        .to_pylist()
    )
    payloads_by_id = {
        capture["capture_id"]: capture["response"]["payload"] for capture in captures
    }
    actual = sorted(
        (
            capture["metadata"][0]["head"],
            payloads_by_id[capture["original"]["capture_id"]],
        )
        for capture in captures
    )
    expected = [
        (f"page-id: {page_id}\r\n" if page_id else "", (html or "").encode())
        for page_id, _, html in pages
    ]
    assert actual == sorted(expected)
    revisits = [
        capture
        for capture in captures
        if capture["response"]["record_type"] == "revisit"
    ]
    assert [capture["original"]["metadata"][0]["head"] for capture in revisits] == [
        "page-id: 2\r\n"
    ] * 2
    assert (
        revisits[0]["original"]["payload_digest"]
        == hashlib.sha256(duplicate_html.encode()).hexdigest()
    )
    assert all(
        len(capture["requests"]) == 1 and capture["response"]["status"] == 200
        for capture in captures
    )
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "with space").glob("*.warc.gz")
    )
    assert (
        archive_bytes.count(duplicate_html.encode()) == 1
        and b"WARC-Date: 2024-05-01T00:00:00Z\r\n" in archive_bytes
    )


def test_records_are_joined_in_either_direction_and_across_files(spark, tmp_path):
    request = make_warc_record("request", "q1", b"GET /1 HTTP/1.1\r\n\r\n")
    plain_file_records = [
        request,
        make_warc_record(
            "response", "r2", b"HTTP/1.1 404 Gone\ncontent-type: text/plain\n\ntwo"
        ),
        make_warc_record("metadata", "stray", b"a: 0", "WARC-Concurrent-To: <nowhere>"),
        make_warc_record(
            "metadata",
            "both",
            b"a: 1",
            "WARC-Concurrent-To: <r1>",
            "WARC-Concurrent-To:",
            "\t<r2>",
        ),
    ]
    gzip_file_records = [
        make_warc_record("metadata", "via", b"a: 2", "WARC-Concurrent-To: <q1>"),
        make_warc_record(
            "request", "q2", b"GET /2 HTTP/1.1\r\n\r\n", "WARC-Concurrent-To: <r2>"
        ),
        make_warc_record(
            "response", "r1", b"HTTP/1.1 200 OK\r\n\r\none", "WARC-Concurrent-To: <q1>"
        ),
        make_warc_record(
            "revisit", "r3", b"HTTP/1.1 200 OK\r\n\r\n", "WARC-Refers-To: <elsewhere>"
        ),
        request,
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(plain_file_records))
    (tmp_path / "packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, gzip_file_records))
    )
    captures = collect_sorted(
        resolve_revisits(assemble_captures(read_records(spark, str(tmp_path)))),
        "capture_id",
    )
    assert [
        [record["record_id"] for record in capture["requests"] + capture["metadata"]]
        for capture in captures
    ] == [
        ["<q1>", "<both>", "<via>"],
        ["<q2>", "<both>"],
        [],
    ]
    assert {
        "status": 404,
        "content_type": "text/plain",
        "payload": b"two",
    }.items() <= captures[1]["response"].items()
    assert captures[2]["original"] is None


def test_corrupt_files_yield_complete_records_and_an_error_record(spark, tmp_path):
    # These files are deliberately corrupt.
    valid_record = make_warc_record(
        "response", "r", b"HTTP/1.1 200 OK\r\n\r\nsome payload"
    )
    (tmp_path / "cut.warc").write_bytes(valid_record + valid_record[:-9])
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:-40]
    )
    (tmp_path / "foreign.warc.gz").write_bytes(b"<html>")
    record_type_counts = (
        read_records(spark, str(tmp_path)).groupBy("record_type").count().collect()
    )
    assert dict(record_type_counts) == {"response": 2, "damaged": 3}


def test_write_rejects_non_empty_output_directory(spark, tmp_path):
    (tmp_path / "earlier.warc").touch()
    with pytest.raises(FileExistsError):
        write_archives(table(spark, PAGES_SCHEMA, []), str(tmp_path), CRAWL_TIMESTAMP)
