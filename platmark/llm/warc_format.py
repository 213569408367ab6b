"""The bytes of WARC records (ISO 28500), as tasks compose and parse them."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

RECORD_MARKER = b"WARC/1."
DOUBLE_CRLF = b"\r\n\r\n"

_GZIP_WBITS = 31
_HEADER_FOLD = re.compile(r"\r\n[ \t]+")
_HTTP_HEADER_END = re.compile(rb"\n\r?\n")
_CHUNKED = re.compile(rb"(?i)\ntransfer-encoding:[^\n]*\bchunked\b")
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")

# The hash functions that crawlers name in digest headers, and the ways they write the value.
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_DIGEST_ENCODERS = (base64.b32encode, base64.b16encode, base64.b64encode)


class Record(NamedTuple):
    """A parsed record.

    The payload of an HTTP message is its body, put together again if it was sent in chunks; that
    of anything else is the block.
    """

    record_id: str | None = None
    record_type: str | None = None
    target_uri: str | None = None
    date: str | None = None
    refers_to: str | None = None
    concurrent_to: tuple[str, ...] = ()
    warc_headers: str | None = None
    http_headers: str | None = None
    payload: bytes = b""
    error: str | None = None


def format_digest(sha1: bytes) -> str:
    """A SHA-1 as the digest headers carry it."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def compose(fields: Mapping[str, str], block: bytes, level: int) -> bytes:
    """One record as a gzip member of its own, so that an index can point straight at it."""
    closing = {
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in {**fields, **closing}.items()
    )
    return zlib.compress(
        b"".join(
            [RECORD_MARKER, b"1", header.encode(), DOUBLE_CRLF, block, DOUBLE_CRLF]
        ),
        level,
        _GZIP_WBITS,
    )


def parse(fragments: Iterable[bytes]) -> Iterator[Record]:
    """The records of one file that was cut at every ``MARK``.

    The mark may also occur inside a record, so fragments are joined again until the declared
    length is reached. What is no sound record, or does not match its block digest, comes out with
    an ``error``. Parsing goes on at the next mark, so a wrong length costs no other record.
    """
    fragments, put_back = iter(fragments), deque()

    def take() -> bytes | None:
        return put_back.popleft() if put_back else next(fragments, None)

    if (preamble := next(fragments, b"")).strip():
        yield Record(payload=preamble, error="no version line")
    for fragment in iter(take, None):
        data = bytearray(RECORD_MARKER + fragment)
        while DOUBLE_CRLF not in data and (more := take()) is not None:
            data += RECORD_MARKER + more
        header = bytes(data[: data.find(DOUBLE_CRLF)] if DOUBLE_CRLF in data else data)
        text = header.decode(errors="replace")
        fields = _fields(text)
        start = len(header) + len(DOUBLE_CRLF)
        length = dict(fields).get("content-length", "")
        if not (length.isascii() and length.isdigit()):
            yield _build_record(text, fields, bytes(data[start:]), "no content length")
            continue
        end = start + int(length)
        while len(data) < end and (more := take()) is not None:
            data += RECORD_MARKER + more
        if len(data) >= end and not data[end:].strip():
            yield _build_record(text, fields, bytes(data[start:end]), None)
            continue
        block, *following = bytes(data[start:]).split(RECORD_MARKER)
        put_back.extendleft(reversed(following))
        error = "truncated" if start + len(block) < end else "wrong length"
        yield _build_record(text, fields, block, error)


def _fields(header: str) -> list[tuple[str, str]]:
    lines = (
        line.partition(":") for line in _HEADER_FOLD.sub(" ", header).split("\r\n")[1:]
    )
    return [(name.strip().lower(), value.strip()) for name, _, value in lines]


def _is_digest_mismatch(label: str, block: bytes) -> bool:
    """Whether a labelled digest is that of other bytes. One of an unknown kind says nothing."""
    algorithm, _, stated = label.lower().rstrip("=").partition(":")
    if (algorithm := algorithm.replace("-", "")) not in _DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, block).digest()
    return stated.encode() not in (
        write(digest).lower().rstrip(b"=") for write in _DIGEST_ENCODERS
    )


def _split_http_message(block: bytes) -> tuple[str, bytes]:
    """The head and the body. Some servers end their lines with a line feed alone."""
    head, body, *_ = *_HTTP_HEADER_END.split(block, 1), b""
    body = _decode_chunked(body) if _CHUNKED.search(head) else body
    return head.removesuffix(b"\r").decode(errors="replace"), body


def _decode_chunked(body: bytes) -> bytes:
    """The chunks joined. A body that is not in whole chunks, despite its header, stays as it is."""
    chunks, at = [], 0
    while line := _CHUNK_SIZE.match(body, at):
        end = line.end() + int(line[1], 16)
        if end == line.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[line.end() : end])
        at = end + 2
    return body


def _build_record(
    header: str, fields: list[tuple[str, str]], block: bytes, error: str | None
) -> Record:
    named, http = dict(fields), None
    if not error and _is_digest_mismatch(named.get("warc-block-digest", ""), block):
        error = "wrong digest"
    if named.get("content-type", "").lower().startswith("application/http"):
        http, block = _split_http_message(block)
    return Record(
        named.get("warc-record-id"),
        named.get("warc-type"),
        named.get("warc-target-uri"),
        named.get("warc-date"),
        named.get("warc-refers-to"),
        tuple(value for name, value in fields if name == "warc-concurrent-to"),
        header,
        http,
        block,
        error,
    )
