"""Write pages as WARC captures and read WARC archives into a DataFrame of records.

Both use Spark's built-in file reader and writer, so they support any storage the cluster can
access, and a failed task leaves no partially written archive.
"""

from __future__ import annotations

import re
import string
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import count, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha1,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from platmark.llm.ragged import rebatch_by_bytes
from platmark.llm.raw_files import unsplit_reader, write_null_terminated
from platmark.llm.texts import BLOCK_BYTES
from platmark.llm.warc_format import (
    RECORD_MARKER,
    Record,
    compose,
    format_digest,
    parse,
)
from platmark.operators.joins import measured, allow_skew_join
from platmark.runtime import materialize

RECORD_SCHEMA = pa.schema(
    dict.fromkeys(("file", *Record._fields), pa.string())
    | {"concurrent_to": pa.list_(pa.string()), "payload": pa.binary()}
)
NO_URL = "about:blank"

_HOST_AND_PATH = re.compile(r"(?:[^:/?#]+://([^/?#]*))?/?([^#]*)")


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    gzip_level: int = 1,
) -> None:
    """Write ``(page_id, url, html)`` rows to a new directory of ``.warc.gz`` files.

    Each page produces a request, a response with the UTF-8 html, and a metadata record with the
    page id, linked by ``WARC-Concurrent-To``. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: one page with the largest id stores the payload and the rest become revisits.

    A null html is written as empty, a null or empty url becomes ``NO_URL``, and null ids sort
    lowest. Duplicate rows each get their own capture; on a tie for the largest id, one row with the
    url that sorts last becomes the response. There is no page size limit. Other columns are ignored,
    and empty input produces archives with no records.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer = _CrawlWriter(uuid.uuid4(), date, gzip_level)
    captures = _mark_revisits(pages, min_revisit_bytes)

    # A gzip member ends with its length, so the last byte of a short metadata record is zero.
    write_null_terminated(
        captures.mapInArrow(writer.unterminated, "value binary"), output_dir, ".warc.gz"
    )


def read_warc(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read all records from the ``.warc.gz`` and ``.warc`` files at ``paths`` as ``RECORD_SCHEMA``.

    Each file is streamed by a single task, regardless of size. Corrupt records are returned with
    ``error`` set. ``payload_bytes`` and the hexadecimal ``payload_digest`` are computed from the
    bytes that were read, not copied from the headers.
    """
    compressed = spark.read.text(
        paths, lineSep=RECORD_MARKER.decode(), pathGlobFilter="*.warc.gz"
    )
    uncompressed = unsplit_reader(spark).text(
        paths, lineSep=RECORD_MARKER.decode(), pathGlobFilter="*.warc"
    )
    columns = ("_metadata.file_path", "CAST(value AS binary)")
    fragments = compressed.selectExpr(*columns).union(uncompressed.selectExpr(*columns))
    records = fragments.mapInArrow(_parse_files, from_arrow_schema(RECORD_SCHEMA))
    payload_bytes = octet_length("payload").cast("long")
    return records.withColumns(
        {"payload_bytes": payload_bytes, "payload_digest": sha1("payload")}
    )


def _mark_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return each page with its payload and ``shared`` (duplicate payload) and ``revisit`` flags.

    Duplicate payloads are detected in an initial scan that keeps their digests, not their content.
    """
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    hashed_pages = pages.select("page_id", "url", payload).withColumn(
        "digest", sha1("payload")
    )
    originals = materialize(
        hashed_pages.where(octet_length("payload") >= min_bytes)
        .groupBy("digest", "page_id", "url")
        .count()
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url", "count")).alias("top"),
            F.sum("count").alias("n"),
        )
        .where("n > 1")
    )
    is_original = expr("page_id <=> top.page_id AND url <=> top.url")
    flagged = hashed_pages.join(measured(originals), "digest", "left").select(
        *hashed_pages.columns,
        col("top.url").alias("original_url"),
        col("top").isNotNull().alias("shared"),
        (col("top").isNotNull() & ~is_original).alias("revisit"),
        (is_original & (col("top.count") > 1)).eqNullSafe(True).alias("tied"),
    )
    if originals.where("top.count > 1").isEmpty():
        return flagged

    # Exact duplicate rows need a generated row id as a tie-breaker. Materialize to keep it stable.
    duplicates = materialize(
        flagged.where("tied").withColumn("twin", monotonically_increasing_id())
    )
    min_row_ids = allow_skew_join(
        duplicates.groupBy("digest").agg(F.min("twin").alias("first"))
    )
    resolved_ties = duplicates.join(min_row_ids, "digest").withColumn(
        "revisit", expr("twin != first")
    )
    return flagged.where("NOT tied").union(resolved_ties.select(flagged.columns))


@dataclass(frozen=True)
class _CrawlWriter:
    """Serialises pages as WARC captures for a single run.

    Record ids are derived from the run id and row id. The record that stores a shared payload uses
    the digest instead of the row id, so any task can reference it.
    """

    name: uuid.UUID
    date: str
    gzip_level: int

    def unterminated(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        row_ids = (f"{TaskContext.get().partitionId()}-{index}" for index in count())
        for batch in rebatch_by_bytes(batches, "payload", BLOCK_BYTES):
            captures = map(self._capture, batch.to_pylist(), row_ids)
            yield pa.record_batch({"value": [capture[:-1] for capture in captures]})

    def _capture(self, page: dict, row_id: str) -> bytes:
        capture_key = (
            page["digest"] if page["shared"] and not page["revisit"] else row_id
        )
        uri = _encode_uri(page["url"])
        host, path = _HOST_AND_PATH.match(uri).groups("")
        request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
        response = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        response += b"Content-Length: %d\r\n\r\n" % len(page["payload"])
        metadata = (
            b""
            if page["page_id"] is None
            else f"page-id: {page['page_id']}\r\n".encode()
        )

        response_fields = {
            "WARC-Payload-Digest": format_digest(bytes.fromhex(page["digest"]))
        }
        if not page["revisit"]:
            response += page["payload"]
        else:
            response_fields |= {
                "WARC-Type": "revisit",
                "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                "WARC-Refers-To": self._id(page["digest"], "response"),
                "WARC-Refers-To-Target-URI": _encode_uri(page["original_url"]),
                "WARC-Refers-To-Date": self.date,
            }

        def encode_record(
            record_type: str, content_type: str, fields: dict, block: bytes
        ) -> bytes:
            common_fields = {
                "WARC-Type": record_type,
                "WARC-Record-ID": self._id(capture_key, record_type),
                "WARC-Date": self.date,
                "WARC-Target-URI": uri,
                "Content-Type": content_type,
            }
            return compose(common_fields | fields, block, self.gzip_level)

        concurrent_to = {"WARC-Concurrent-To": self._id(capture_key, "response")}
        return (
            encode_record(
                "request", "application/http;msgtype=request", concurrent_to, request
            )
            + encode_record(
                "response",
                "application/http;msgtype=response",
                response_fields,
                response,
            )
            + encode_record(
                "metadata", "application/warc-fields", concurrent_to, metadata
            )
        )

    def _id(self, capture_key: str, record_type: str) -> str:
        return f"<{uuid.uuid5(self.name, f'{capture_key} {record_type}').urn}>"


def _encode_uri(url: str | None) -> str:
    """Percent-encode whitespace, control characters and non-ASCII characters in the URL."""
    return quote(url or NO_URL, safe=string.punctuation)


def _parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fragments = (
        (file_path.as_py(), fragment)
        for batch in batches
        for file_path, value in zip(*batch.columns, strict=True)
        for fragment in value.as_py().split(RECORD_MARKER)
    )
    rows, buffered_bytes = [], 0
    for file_path, file_fragments in groupby(fragments, itemgetter(0)):
        for record in parse(map(itemgetter(1), file_fragments)):
            rows.append((file_path, *record))
            buffered_bytes += len(record.payload) + len(record.warc_headers or "")
            if buffered_bytes >= BLOCK_BYTES:
                yield _to_record_batch(rows)
                rows, buffered_bytes = [], 0
    yield _to_record_batch(rows)


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(RECORD_SCHEMA)))
