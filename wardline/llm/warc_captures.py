"""Write and assemble WARC captures: the request, response and metadata records of a single page fetch."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.documents import utf8_bytes
from wardline.llm.warc_files import (
    LINE_END,
    RECORD_SCHEMA,
    format_header_lines,
    write_warc,
)
from wardline.operators.graphs import connected_components
from wardline.operators.lookups import join_lookup
from wardline.sources.scratch import materialize

# Record types that contain or reference the fetched content.
CAPTURE_TYPES = ("response", "revisit", "resource")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MIN_REVISIT_BYTES = 100
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
PAGE_ID_FIELD = "page-id"
MAX_NESTED_RECORDS = 1000


def archive_pages(
    pages: DataFrame,
    path: str,
    date: str = UNKNOWN_DATE,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write each ``page_id, url, html`` row as a capture to a new directory of WARC files.

    A capture is a request, a response, and a metadata record that holds the page's id. Payloads of
    at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id stores the payload,
    and the others get a revisit record that refers to it.

    Null html is treated as empty, a null url or id field is omitted, and null ids sort last. Record
    ids are derived from the row, so duplicate rows produce duplicate records. Other columns are
    ignored. Long pages are not truncated, and empty input produces an empty archive.
    """
    df = pages.select("page_id", "url", utf8_bytes("html").alias("payload"))
    df = df.withColumn("digest", F.sha2("payload", 256))
    df = df.withColumn("identity", F.to_json(F.struct("page_id", "url", "digest")))
    sort_key = F.struct(
        F.isnull("page_id").alias("is_unnumbered"), "page_id", "identity", "url"
    )
    by_digest = df.filter(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.min(sort_key).alias("original"), F.count("*").alias("copies")
    ).filter("copies > 1")
    df = join_lookup(df, materialize(originals), ["digest"], ["identity"])
    write_warc(df.select(F.inline(_capture_records(date))), path)


def _record_id(identity_col: str, role: str) -> Column:
    """Build a name-based UUID (RFC 9562, version 8)."""
    digest = F.sha2(F.concat(F.lit(role), identity_col), 256)
    return F.regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-a$4-$5>"
    )


def _capture_records(date: str) -> Column:
    def build_record(
        record_type: str,
        role: str,
        headers: Mapping[str, Column | str],
        *block_parts: Column
    ) -> Column:
        common_headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id("identity", role),
            "WARC-Date": date,
        }
        lines = format_header_lines(
            {**common_headers, "WARC-Target-URI": F.col("url"), **headers}
        )
        return F.struct(
            lines.alias("headers"),
            F.concat(*(part.cast("binary") for part in block_parts)).alias("block"),
        )

    def format_http_head(
        start_line: Column, fields: Mapping[str, Column | str]
    ) -> Column:
        return F.concat(
            start_line, F.lit(LINE_END), format_header_lines(fields), F.lit(LINE_END)
        )

    host, target = (
        F.regexp_extract("url", r"^[\w+.-]+://([^/?#\s]*)/?([^#\s]*)", group)
        for group in (1, 2)
    )
    request_head = format_http_head(
        F.concat_ws("", F.lit("GET /"), target, F.lit(" HTTP/1.1")), {"Host": host}
    )
    entity_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.length("payload"),
    }
    response_head = format_http_head(F.lit("HTTP/1.1 200 OK"), entity_headers)
    concurrent_header = {"WARC-Concurrent-To": _record_id("identity", "capture")}
    capture_headers = {
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "Content-Type": "application/http; msgtype=response",
    }
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id("original.identity", "capture"),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
    }
    revisit = build_record(
        "revisit", "capture", capture_headers | revisit_headers, response_head
    )
    response = build_record(
        "response", "capture", capture_headers, response_head, F.col("payload")
    )
    metadata_block = format_header_lines({PAGE_ID_FIELD: F.col("page_id")})
    return F.array(
        build_record(
            "request",
            "request",
            concurrent_header | {"Content-Type": "application/http; msgtype=request"},
            request_head,
        ),
        F.when(F.col("original.identity") != F.col("identity"), revisit).otherwise(
            response
        ),
        build_record(
            "metadata",
            "metadata",
            concurrent_header | {"Content-Type": "application/warc-fields"},
            metadata_block,
        ),
    )


def assemble_captures(
    records: DataFrame, max_nested: int = MAX_NESTED_RECORDS
) -> DataFrame:
    """Group ``read_warc`` rows by capture into ``capture_id, part, response, requests, metadata, others``.

    Every response, revisit or resource record is a capture. Any other record belongs to each
    capture it is linked to by WARC-Concurrent-To. Links are followed in both directions, across
    files, and transitively through other non-capture records. Records with no linked capture are
    kept in a row with a null ``response``. Records are deduplicated by id.

    A capture normally has one row, with ``part`` 0. If more than ``max_nested`` records belong to
    it, they are split across additional parts, which have no ``response``.
    """
    record_struct = F.struct(
        *(name for name in RECORD_SCHEMA.names if name != "concurrent_to")
    ).alias("record")
    is_capture = F.coalesce(
        F.col("record_type").isin(*CAPTURE_TYPES), F.lit(False)
    ).alias("is_capture")
    records = materialize(
        records.select("record_id", "concurrent_to", is_capture, record_struct)
    )
    assignments = _map_records_to_captures(records)
    oversized_captures = (
        assignments.groupBy("capture_id").count().filter(F.col("count") > max_nested)
    )
    n_parts = F.coalesce(F.ceil(F.col("count") / max_nested), F.lit(1))
    assignments = join_lookup(
        assignments, materialize(oversized_captures), ["capture_id"], ["record_id"]
    )
    assignments = assignments.select(
        "record_id",
        "capture_id",
        F.pmod(F.hash("record_id"), n_parts).cast("int").alias("part"),
    )

    assigned_records = records.dropDuplicates(["record_id"]).join(
        assignments, "record_id", "left"
    )
    nested = assigned_records.groupBy(
        F.coalesce("capture_id", "record_id").alias("capture_id"),
        F.coalesce("part", F.lit(0)).alias("part"),
    ).agg(F.collect_list("record").alias("records"))
    sort_by_id = "array_sort(records, (a, b) -> IF(a.record_id < b.record_id, -1, int(a.record_id > b.record_id)))"
    known_types = (*CAPTURE_TYPES, "request", "metadata")
    return nested.withColumn("records", F.expr(sort_by_id)).select(
        "capture_id",
        "part",
        F.get(
            F.filter("records", lambda x: x.record_type.isin(*CAPTURE_TYPES)), 0
        ).alias("response"),
        F.filter("records", lambda x: x.record_type == "request").alias("requests"),
        F.filter("records", lambda x: x.record_type == "metadata").alias("metadata"),
        F.filter(
            "records",
            lambda x: x.record_type.isNull() | ~x.record_type.isin(*known_types),
        ).alias("others"),
    )


def _map_records_to_captures(records: DataFrame) -> DataFrame:
    """Return ``record_id, capture_id`` pairs for linked non-capture records."""
    edges = records.selectExpr(
        "record_id AS src",
        "is_capture AS from_capture",
        "explode(concurrent_to) AS dst",
    )
    captures = (
        records.filter("is_capture")
        .selectExpr("record_id AS dst", "is_capture AS to_capture")
        .distinct()
    )
    edges = materialize(
        join_lookup(edges, captures, ["dst"], ["src"]).fillna({"to_capture": False})
    )
    components = connected_components(
        edges.filter("NOT from_capture AND NOT to_capture")
    )
    components = materialize(
        components.selectExpr("node AS record_id", "component AS chain")
    )
    direct = edges.filter("from_capture <> to_capture").selectExpr(
        "IF(to_capture, src, dst) AS record_id",
        "IF(to_capture, dst, src) AS capture_id",
    )
    component_captures = (
        join_lookup(direct, components, ["record_id"], ["capture_id"], "inner")
        .drop("record_id")
        .distinct()
    )
    transitive = join_lookup(
        components, materialize(component_captures), ["chain"], ["record_id"]
    )
    return materialize(
        direct.union(
            transitive.select("record_id", F.coalesce("capture_id", "chain"))
        ).distinct()
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add an ``original`` column with the ``response`` and ``metadata`` of the referenced capture, if present."""
    captures = materialize(
        captures.drop("original").withColumn("original_id", F.col("response.refers_to"))
    )
    referenced_ids = (
        captures.select(F.col("original_id").alias("capture_id")).dropna().distinct()
    )
    originals = captures.filter("part = 0").join(referenced_ids, "capture_id", "semi")
    originals = originals.selectExpr(
        "capture_id AS original_id", "struct(response, metadata) AS original"
    )
    return join_lookup(
        captures, materialize(originals), ["original_id"], ["capture_id"]
    ).drop("original_id")
