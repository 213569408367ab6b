"""Test the WARC format, lossless round trips and capture assembly using synthetic data."""

import gzip
import hashlib
import zlib

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import coalesce, col, size

from platmark.llm import queries
from platmark.llm.captures import assemble_captures, metadata_field, resolve_revisits
from platmark.llm.warc import read_warc, write_warc
from platmark.llm.warc_format import RECORD_MARKER, compose, format_digest, parse
from platmark.runtime import configured, create_local_dataframe
from tests.helpers import assert_rows_equal
from tests.llm.corpus import generate_text, with_conflicting_columns

# Page content that looks like a WARC record boundary and header.
EMBEDDED_WARC_HEADER = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\x00 é WARC/1."
)
CHUNKED_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"
PAGES = [
    (1, "https://a.example/x?y=1#z", "é" * 500),
    (2, "https://a.example/WARC/1.0 ü\r\nInjected: 1", "é" * 500),
    (3, None, "é" * 500),
    (3, None, "é" * 500),
    (None, "", "é" * 500),
    (4, "no scheme", "x" * 999),
    (5, "http://[broken", "x" * 999),
    (6, "https://b.example", None),
    (7, "https://b.example", ""),
    (8, "https://b.example", EMBEDDED_WARC_HEADER),
    (-9, "https://b.example", generate_text(1, 500_000)),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(
            spark, rows, "page_id long, url string, html string"
        ).coalesce(3)
    )


def make_warc_record(
    record_id, record_type, *concurrent_ids, block=b"", length=None, field=None
):
    header = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID:\r\n <{record_id}>\r\n"
    )
    header += f"{field}\r\n" if field else ""
    header += "".join(
        f"WARC-Concurrent-To: <{other_id}>\r\n" for other_id in concurrent_ids
    )
    return (
        f"{header}Content-Length: {length or len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def run_reference_query(pages_path):
    with duckdb.connect() as connection:
        connection.read_parquet(pages_path).to_view("pages")
        return pa.table(connection.sql(queries.ARCHIVED_PAGES_SQL))


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "crawl"
    write_warc(make_pages_df(spark, PAGES), str(archive_dir))
    return archive_dir


def test_every_record_is_a_well_formed_gzip_member(archive):
    records = []
    for data in (path.read_bytes() for path in archive.glob("*.warc.gz")):
        while data:
            decompressor = zlib.decompressobj(31)
            records.append(decompressor.decompress(data))
            assert decompressor.eof
            data = decompressor.unused_data
    assert len(records) == 3 * len(PAGES)
    for record in records:
        header, _, rest = record.partition(b"\r\n\r\n")
        version, *lines = header.decode("ascii").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1"
        assert {"WARC-Record-ID", "WARC-Date", "WARC-Type"} < fields.keys()
        assert (
            rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            and "Injected" not in fields
        )


def test_edge_case_pages_round_trip_losslessly(spark, archive):
    captures = resolve_revisits(assemble_captures(read_warc(spark, str(archive))))
    restored = captures.select(
        metadata_field("metadata", "page-id").cast("long"),
        coalesce("original.response.payload", "response.payload"),
        size("requests"),
    )
    assert_rows_equal(
        restored, [(page_id, (html or "").encode(), 1) for page_id, _, html in PAGES]
    )
    revisits = captures.where("response.record_type = 'revisit'")
    actual = revisits.select(
        "response.payload_bytes", metadata_field("original.metadata", "page-id")
    )
    assert_rows_equal(actual, [(0, "3")] * 4)


def test_records_are_joined_across_files_and_in_either_direction(spark, tmp_path):
    first = [
        make_warc_record("info", "warcinfo"),
        make_warc_record("a", "response", "a-ask"),
        make_warc_record("b", "resource"),
    ]
    first += [
        make_warc_record("lone", "request", "gone"),
        make_warc_record("a-note", "metadata", "a", "a-ask"),
    ]
    second = [
        make_warc_record("a-ask", "request"),
        make_warc_record("a-far", "metadata", "a-ask"),
        *first[-1:],
    ]
    second += [
        make_warc_record("c-ask", "request", "c"),
        make_warc_record("c", "revisit", "c-ask"),
        first[2],
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first))
    (tmp_path / "second.warc.gz").write_bytes(gzip.compress(b"".join(second)))
    captures = resolve_revisits(assemble_captures(read_warc(spark, str(tmp_path))))
    id_columns = [
        col(f"{part}.record_id").alias(part)
        for part in ("response", "requests", "metadata")
    ]
    expected = [
        ("<a>", ["<a-ask>"], ["<a-far>", "<a-note>"], None),
        ("<b>", [], [], None),
        ("<c>", ["<c-ask>"], [], None),
        (None, ["<lone>"], [], None),
    ]
    assert_rows_equal(captures.select(*id_columns, "original.capture_id"), expected)


def test_parser_reports_corrupt_records_and_continues():
    # Two valid records surrounded by deliberately corrupted ones.
    parts = [
        b"junk",
        make_warc_record("a", "resource", block=b"too long", length=3),
        make_warc_record("b", "resource"),
    ]
    parts += [
        make_warc_record("c", "resource", length="many"),
        make_warc_record("d", "resource", block=RECORD_MARKER * 3),
    ]
    parts += [make_warc_record("e", "resource", block=b"cut", length=99)]
    actual = [
        (record.record_id, record.error)
        for record in parse(b"".join(parts).split(RECORD_MARKER))
    ]
    assert actual == [
        (None, "no version line"),
        ("<a>", "wrong length"),
        ("<b>", None),
        ("<c>", "no content length"),
        ("<d>", None),
        ("<e>", "truncated"),
    ]


@pytest.mark.parametrize("length", [20, 120, 10**12])
def test_truncated_record_does_not_consume_subsequent_records(length):
    # The first record is deliberately truncated.
    parts = [make_warc_record("cut", "resource", block=b"abc", length=length)]
    parts += [
        make_warc_record(record_id, "resource", block=RECORD_MARKER + b"0")
        for record_id in "abc"
    ]
    actual = [
        (record.payload, record.error)
        for record in parse(b"".join(parts).split(RECORD_MARKER))
    ]
    assert actual == [
        (b"abc\r\n\r\n", "truncated"),
        *[(RECORD_MARKER + b"0", None)] * 3,
    ]


@pytest.mark.parametrize(
    ("label", "error"),
    [
        (format_digest(hashlib.sha1(b"sound").digest()), "wrong digest"),
        (f"SHA-256:{hashlib.sha256(b'sound').hexdigest()}", "wrong digest"),
        ("unheard-of:1234", None),
    ],
)
def test_block_digest_detects_a_corrupted_byte(label, error):
    # The second block is deliberately corrupted.
    field = f"WARC-Block-Digest: {label}"
    parts = [
        make_warc_record("a", "resource", block=block, field=field)
        for block in (b"sound", b"sOund")
    ]
    assert [record.error for record in parse(b"".join(parts).split(RECORD_MARKER))] == [
        None,
        error,
    ]


@pytest.mark.parametrize(
    ("message", "payload"),
    [
        (
            CHUNKED_HTTP_HEADER + b"3;x=y\r\n<p>\r\nA\r\n0\r\n\r\n.</p>\r\n0\r\n\r\n",
            b"<p>0\r\n\r\n.</p>",
        ),
        (CHUNKED_HTTP_HEADER + b"0\r\nTrailer: 1\r\n\r\n", b""),
        (
            CHUNKED_HTTP_HEADER + b"<p>joined by the crawler</p>",
            b"<p>joined by the crawler</p>",
        ),
        (
            CHUNKED_HTTP_HEADER + b"ffffffffffffffffff\r\ncut",
            b"ffffffffffffffffff\r\ncut",
        ),
        (b"HTTP/1.1 200 OK\r\n\r\n1\r\na\r\n0\r\n\r\n", b"1\r\na\r\n0\r\n\r\n"),
        (b"HTTP/1.0 200 OK\nServer: old\n\n\n<p>\r\n\r\n</p>", b"\n<p>\r\n\r\n</p>"),
        (b"HTTP/1.1 204 No Content", b""),
    ],
)
def test_payload_is_the_http_body_regardless_of_transfer_encoding(message, payload):
    raw_record = make_warc_record(
        "a", "response", block=message, field="Content-Type: application/http"
    )
    (record,) = parse(raw_record.split(RECORD_MARKER))
    assert (record.payload, record.error) == (payload, None)
    assert record.http_headers.startswith(
        "HTTP/1."
    ) and not record.http_headers.endswith("\r")


@pytest.mark.parametrize("rows", [PAGES, []], ids=["odd", "empty"])
def test_query_matches_reference_sql_on_edge_case_pages(spark, tmp_path, rows):
    make_pages_df(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    result = queries.warc_round_trip(spark, str(tmp_path)).toArrow()
    assert_rows_equal(
        result, run_reference_query(f"{tmp_path}/pages.parquet/*.parquet")
    )
    assert (
        not rows
        or hashlib.sha1(b"").hexdigest() in result["payload_digest"].to_pylist()
    )


def test_query_matches_reference_sql(spark, small_dir):
    assert_rows_equal(
        queries.warc_round_trip(spark, small_dir),
        run_reference_query(f"{small_dir}/pages.parquet"),
    )


def test_uncompressed_archive_is_read_by_one_task_regardless_of_split_size(
    spark, tmp_path
):
    blocks = [b"%d quotes WARC/1.1\r\n\r\n" % i * 50 for i in range(40)]
    members = b"".join(compose({"WARC-Type": "resource"}, block, 1) for block in blocks)
    for name in ("one.warc", "two.warc"):
        (tmp_path / name).write_bytes(gzip.decompress(members))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        records = read_warc(spark, str(tmp_path))
        assert records.rdd.getNumPartitions() == 2
        assert_rows_equal(
            records.select("payload", "error"), [(block, None) for block in blocks * 2]
        )
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "4k"
