"""Read and write web archives (WARC, ISO 28500) on any file system that Spark supports."""

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

VERSION = "WARC/1.1"
LINE_END = "\r\n"
GZIP_MAGIC = b"\x1f\x8b"
RECORDS_PER_FILE = 30_000
BATCH_BYTES = 8 * 1024 * 1024
HEADER_BYTES = 2048

# ``fields`` are the HTTP headers of a message, or the named fields of a metadata or warcinfo record.
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "other_headers": pa.map_(pa.string(), pa.string()),
        "start_line": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def format_header_lines(fields: Mapping[str, Column | str]) -> Column:
    """Format fields as ``Name: value`` lines, skipping null values and percent-encoding CR and LF in values."""
    lines = []
    for name, value in fields.items():
        text = F.replace(
            F.replace(F.lit(value).cast("string"), F.lit("\r"), F.lit("%0D")),
            F.lit("\n"),
            F.lit("%0A"),
        )
        lines.append(F.concat(F.lit(f"{name}: "), text, F.lit(LINE_END)))
    return F.concat_ws("", *lines)


def write_warc(
    records: DataFrame,
    path: str,
    compress: bool = True,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write ``headers`` (see ``format_header_lines``) and binary ``block`` columns as WARC files in a new directory.

    Each part file is a complete archive, compressed as one gzip stream. Spark's text writer passes the
    bytes through unchanged and commits the files, so a lost executor leaves no partial archive.
    """
    length_header = format_header_lines({"Content-Length": F.length("block")})
    record_header = F.concat(
        F.lit(VERSION + LINE_END), "headers", length_header, F.lit(LINE_END)
    ).cast("binary")
    writer = records.select(F.concat(record_header, "block").cast("string")).write
    writer = writer.option("maxRecordsPerFile", records_per_file).option(
        "zlib.compress.level", "BEST_SPEED"
    )
    writer.text(path, compression="gzip" if compress else "none", lineSep=2 * LINE_END)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the WARC files under ``path``, plain or with any gzip layout, as one ``RECORD_SCHEMA`` row per record.

    The payload is the raw HTTP body, or the whole block for non-HTTP records. Its size and SHA-256
    are computed from the bytes read; if ``payloads`` is false, the bytes themselves are omitted.
    Header names are lowercased. A missing record id defaults to the file path and record index.

    Corruption is reported in ``error``: truncated records and those without a valid length are
    flagged, and a file that cannot be fully decompressed gets a final row with a null type. A task
    loads one raw file at a time, which Spark limits to 2 GB, and decompresses it as a stream.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for index, row in enumerate(_read_archive(content.as_buffer())):
                    buffered_bytes += len(row.get("payload", b"")) + HEADER_BYTES
                    row["record_id"] = row.get("record_id") or f"{file_path}#{index}"
                    rows.append(row if payloads else row | {"payload": None})
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select("path", "content").mapInArrow(
        parse_batches, from_arrow_schema(RECORD_SCHEMA)
    )


def _read_archive(content: pa.Buffer) -> Iterator[dict]:
    raw_stream = pa.BufferReader(content)
    is_gzipped = content[: len(GZIP_MAGIC)].to_pybytes() == GZIP_MAGIC
    stream = (
        gzip.GzipFile(fileobj=raw_stream)
        if is_gzipped
        else io.BufferedReader(raw_stream)
    )
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield _read_record(stream)
    except (EOFError, gzip.BadGzipFile, zlib.error) as exc:
        yield {"error": f"damaged archive: {exc}"}


def _read_record(stream: BinaryIO) -> dict:
    headers = _read_fields(stream)
    content_length = headers.pop("content-length", "")
    if content_length.isdecimal() and len(content_length) <= 10:
        block = _read_block(stream, int(content_length))
        error = "cut short" if len(block) < int(content_length) else None
    else:
        block, error = b"", "no valid length"

    content_type = headers.get("content-type", "").lower()
    body = io.BytesIO(block)
    start_line, fields, payload = None, {}, block
    if content_type.startswith("application/http"):
        start_line = body.readline().decode(errors="replace").strip()
        fields = _read_fields(body)
        payload = body.read()
    elif content_type.startswith("application/warc-fields"):
        fields = _read_fields(body)

    def unwrap_uri(value: str) -> str | None:
        return (
            value[1:-1]
            if value.startswith("<") and value.endswith(">")
            else value or None
        )

    return {
        "record_id": unwrap_uri(headers.pop("warc-record-id", "")),
        "record_type": headers.pop("warc-type", "").lower() or None,
        "target_uri": unwrap_uri(headers.pop("warc-target-uri", "")),
        "date": headers.pop("warc-date", None),
        "concurrent_to": [
            unwrap_uri(value) for value in headers.pop("warc-concurrent-to", "").split()
        ],
        "refers_to": unwrap_uri(headers.pop("warc-refers-to", "")),
        "other_headers": headers,
        "start_line": start_line,
        "fields": fields,
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
        "payload": payload,
        "error": error,
    }


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read in chunks, since a single read allocates all ``length`` bytes even if a corrupt header overstates it."""
    chunks = []
    while length and (chunk := stream.read(min(length, BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _read_fields(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse ``Name: value`` lines up to an empty line. Unfold continuations and join repeated fields with newlines."""
    fields, name = {}, None
    for raw_line in lines:
        line = raw_line.decode(errors="replace").rstrip(LINE_END)
        if not line:
            break
        if line[0] in " \t" and name is not None:
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name, value = name.strip().lower(), value.strip()
            fields[name] = f"{fields[name]}\n{value}" if name in fields else value
    return fields
