"""Read and write WARC 1.1 (ISO 28500) web archives, streaming one record at a time with one file per task."""

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from functools import partial
from itertools import chain, takewhile
from string import punctuation
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.functions.columns import derive_columns, named
from tillbook.llm.frames import slice_texts
from tillbook.sinks.files import TaskFolder
from tillbook.sinks.folders import Folder
from tillbook.workspace import materialize_table

# Smaller payloads are not deduplicated, because a revisit record would save no space.
MIN_REVISIT_BYTES = 100

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "date": pa.string(),
        "target_uri": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "head": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIELDS_CONTENT_TYPE = "application/warc-fields"
_HEADER_TERMINATOR = re.compile(rb"\r?\n\r?\n")
_BATCH_BYTES = 8 << 20
_MAX_LINE_BYTES = 1 << 24


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Archive `pages` (`page_id`, `url`, `html`) in a new or empty `folder`. Returns the `captures` count per `file`.

    Each page produces a request, a response and a metadata record containing its `page-id`. Payloads are
    deduplicated: the page with the lowest (ID, URL) gets the response record and the others get revisit records.
    Null html becomes an empty payload, a null URL is written as about:blank, and null IDs sort last. Duplicate rows
    are each written, and pages are never truncated. Other columns are ignored, and empty input produces no files.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names("."):
        raise FileExistsError(f"{folder} is not empty")
    target.create()
    payloads_df = pages.selectExpr("page_id", "url", "binary(nvl(html, '')) AS payload")
    payloads_df = derive_columns(payloads_df, digest="sha2(payload, 256)")
    originals_df = materialize_table(
        payloads_df.where(f"length(payload) >= {min_revisit_bytes}")
        .groupBy("digest")
        .agg(
            *named(
                copies="count(*)", first="min(struct(page_id IS NULL, page_id, url))"
            )
        )
        .where("copies > 1")
        .selectExpr("digest", "struct(first.page_id, first.url) AS original")
    )
    captures_df = derive_columns(
        payloads_df.join(originals_df, "digest", "left"),
        original="nullif(original, struct(page_id, url))",
    )
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    manifest_df = captures_df.mapInArrow(
        partial(_write_file, target.uri, date), "file string, captures bigint"
    )
    return materialize_table(manifest_df)


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Recursively read all .warc and .warc.gz files in `folder` into a DataFrame with `RECORD_SCHEMA`.

    `head` holds the HTTP message header, or the entire block of a warc-fields record. Payload size and SHA-256 are
    computed even if `payloads` is False. A corrupt file yields its complete records, followed by a record of type
    `damaged` with the error message in `head`.
    """
    files_df = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    uris_df = files_df.selectExpr("_metadata.file_path AS uri")
    return uris_df.mapInArrow(
        partial(_read_files, payloads), from_arrow_schema(RECORD_SCHEMA)
    )


def _write_file(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a WARC file named by partition ID, so that a task retry overwrites the earlier attempt."""
    pages = (
        page
        for batch in batches
        for chunk in slice_texts(batch["payload"])
        for page in batch[chunk].to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    filename = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
    capture_count = 0
    info_fields = {
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": _FIELDS_CONTENT_TYPE,
    }
    with TaskFolder(folder).creating(filename) as stream:
        stream.write(
            _serialize_record(
                "warcinfo",
                _record_id(folder, filename),
                info_fields,
                _serialize_fields({"format": "WARC File Format 1.1"}),
            )
        )
        for page in chain([first_page], pages):
            stream.write(b"".join(_serialize_capture(date, **page)))
            capture_count += 1
    yield pa.record_batch({"file": [filename], "captures": [capture_count]})


def _serialize_capture(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: Mapping | None,
) -> Iterator[bytes]:
    uri = _target_uri(url)
    response_id = _record_id(page_id, url, digest)
    common_fields = {"WARC-Date": date, "WARC-Target-URI": uri}
    concurrent_fields = common_fields | {"WARC-Concurrent-To": response_id}
    host, _, resource = uri.partition("://")[2].partition("#")[0].partition("/")
    request = _serialize_header(f"GET /{resource} HTTP/1.1", {"Host": host})
    fields = concurrent_fields | {"Content-Type": "application/http;msgtype=request"}
    yield _serialize_record(
        "request", _record_id(response_id, "request"), fields, request
    )
    fields = common_fields | {
        "Content-Type": "application/http;msgtype=response",
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    header = _serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], original["url"], digest),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
        yield _serialize_record("revisit", response_id, fields, header)
    else:
        yield _serialize_record("response", response_id, fields, header + payload)
    metadata = _serialize_fields({} if page_id is None else {"page-id": page_id})
    yield _serialize_record(
        "metadata",
        _record_id(response_id, "metadata"),
        concurrent_fields | {"Content-Type": _FIELDS_CONTENT_TYPE},
        metadata,
    )


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=punctuation)


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _serialize_record(
    record_type: str, record_id: str, fields: Mapping[str, object], block: bytes
) -> bytes:
    """Serialize a record as a separate gzip member, so that other tools can seek to it."""
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        **fields,
        "Content-Length": len(block),
    }
    return gzip.compress(
        _serialize_header("WARC/1.1", fields) + block + b"\r\n\r\n",
        compresslevel=1,
        mtime=0,
    )


def _serialize_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    return f"{start_line}\r\n".encode() + _serialize_fields(fields) + b"\r\n"


def _serialize_fields(fields: Mapping[str, object]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in fields.items()).encode()


def _read_files(
    payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
        for record in _read_file(uri):
            buffered_bytes += len(record["head"]) + record["payload_bytes"] + len(uri)
            buffer.append(
                record
                | {"file": uri, "payload": record["payload"] if payloads else None}
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
                buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)


def _read_file(uri: str) -> Iterator[dict]:
    folder, _, filename = uri.rpartition("/")
    with io.BufferedReader(
        TaskFolder(folder).open(unquote(filename)), 1 << 20
    ) as reader:
        stream = gzip.GzipFile(fileobj=reader) if filename.endswith(".gz") else reader
        try:
            while fields := _read_fields(stream):
                yield _parse_record(
                    fields,
                    _read_block(stream, int(fields.get("content-length", [""])[0])),
                )
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            yield {
                "record_type": "damaged",
                "head": str(exc),
                "payload_bytes": 0,
                "payload": b"",
            }


def _read_fields(stream: io.BufferedIOBase) -> dict[str, list[str]]:
    """Read the next record's header values, keyed by lowercase field name. Returns an empty dict at EOF."""
    lines = (
        line.decode(errors="replace")
        for line in iter(lambda: stream.readline(_MAX_LINE_BYTES), b"")
    )
    version = next((line for line in lines if line.strip()), None)
    if version is None:
        return {}
    if not version.startswith("WARC/"):
        raise ValueError("a record does not begin with its WARC version")
    name = "version"
    fields = defaultdict(list, version=[version])
    for line in takewhile(str.strip, lines):
        if line[0] in " \t":
            fields[name][-1] = f"{fields[name][-1]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()].append(value.strip())
    return dict(fields)


def _read_block(stream: io.BufferedIOBase, length: int) -> bytes:
    """Read `length` bytes in chunks, so that a corrupt Content-Length cannot allocate more than the file contains."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise EOFError("a record is not as long as it declares")
    return b"".join(chunks)


def _parse_record(fields: Mapping[str, list[str]], block: bytes) -> dict:
    first_values = {name: values[0] for name, values in fields.items()}
    content_type = first_values.get("content-type", "").lower()
    if content_type.startswith("application/http"):
        header, payload, *_ = *_HEADER_TERMINATOR.split(block, 1), b""
    else:
        header, payload = (
            (block, b"")
            if content_type.startswith(_FIELDS_CONTENT_TYPE)
            else (b"", block)
        )
    return {
        "record_id": first_values.get("warc-record-id"),
        "record_type": first_values.get("warc-type"),
        "date": first_values.get("warc-date"),
        "target_uri": first_values.get("warc-target-uri"),
        "concurrent_to": fields.get("warc-concurrent-to", []),
        "refers_to": first_values.get("warc-refers-to"),
        "head": header.decode(errors="replace"),
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
        "payload": payload,
    }
