"""Derived records of a web archive: metadata and plain text for every stored response.

Each response gives two new records that name it as their source: a ``metadata`` record
with the response's status, headers, digests, title and links, and a ``conversion`` record
with the page's text. Record ids follow from the response's id, so a repeated run makes the
same records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.html import read_page

RECORD = (
    "record_id string, warc_type string, refers_to string, target_uri string, warc_date string, content_type string, "
    "block_digest string, source_digest string, content binary, record binary"
)
_COLUMNS = [field.split(" ")[0] for field in RECORD.split(", ")]


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_response(stored: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and body of a stored HTTP response. Content that doesn't start
    with a status line is all body."""
    if not stored.startswith(b"HTTP/"):
        return "", [], stored
    head, _, body = stored.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers = [(name.strip(), value.strip()) for name, colon, value in (line.partition(":") for line in lines) if colon]
    return status, headers, body


def _unchunked(body: bytes) -> bytes:
    """The chunks of a body put together; a body that doesn't start with a chunk stays."""
    parts, at = [], 0
    while found := _CHUNK.match(body, at):
        size = int(found[1], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[found.end() : found.end() + size])
        at = found.end() + size
    return b"".join(parts) or body


def _inflated(body: bytes, bits: int) -> Iterator[bytes]:
    tool = zlib.decompressobj(bits)
    for at in range(0, len(body), 1 << 16):
        piece = body[at : at + (1 << 16)]
        while piece:
            yield tool.decompress(piece)
            piece = tool.unused_data
            if tool.eof:
                tool = zlib.decompressobj(bits)


def _unpacked(body: bytes, codec: str) -> Iterator[bytes]:
    stream = pa.CompressedInputStream(pa.BufferReader(body), codec)
    while piece := stream.read(1 << 16):
        yield piece


_CHUNK = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]+)[ \t]*(?:;[^\n]*)?\r?\n")
#: Ways to read each coding; the next is tried where one finds nothing.
_CODINGS = {
    "gzip": [lambda x: _inflated(x, 47)],
    "deflate": [lambda x: _inflated(x, 47), lambda x: _inflated(x, -15)],
    "br": [lambda x: _unpacked(x, "brotli")],
    "zstd": [lambda x: _unpacked(x, "zstd")],
}


def decoded(headers: list[tuple[str, str]], name: str, body: bytes) -> bytes:
    """The body without the codings that the header ``name`` lists, last one first.

    Of a damaged body the readable start is returned. Archives may store a body decoded and
    keep its headers, so one that isn't in the named coding stays, as with unknown codings.
    """
    codings = [x.strip().lower().removeprefix("x-") for key, value in headers if key.lower() == name for x in value.split(",")]
    for coding in reversed(codings):
        if coding == "chunked":
            body = _unchunked(body)
        for read in _CODINGS.get(coding, []):
            parts: list[bytes] = []
            try:
                for part in read(body):
                    parts.append(part)
            except (zlib.error, OSError, ValueError):
                if not any(parts):
                    continue
            body = b"".join(parts)
            break
    return body


def _text(headers: list[tuple[str, str]], body: bytes) -> str:
    """The body as text, by the character set that its headers name (UTF-8 if none or unknown)."""
    kind = next((value for name, value in headers if name.lower() == "content-type"), "")
    charset = kind.lower().partition("charset=")[2].split(";")[0].strip("\"' ") or "utf-8"
    try:
        return body.decode(charset, "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def _line(value: str) -> str:
    return " ".join(value.split())


def _record(kind: str, source: str, uri: str, date: str, content_type: str, content: bytes, source_digest: str) -> tuple:
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source} {uri}')}>"
    block = digest(content)
    fields = [
        ("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Date", date), ("WARC-Target-URI", uri),
        ("WARC-Refers-To", source), ("WARC-Block-Digest", block), ("Content-Type", content_type), ("Content-Length", str(len(content))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {_line(value)}\r\n" for name, value in fields if value)
    return record_id, kind, source, uri, date, content_type, block, source_digest, content, head.encode() + b"\r\n" + content + b"\r\n\r\n"


def derived_records(record_id: str | None, uri: str | None, date: str | None, payload_digest: str | None, stored: bytes | None) -> list[tuple]:
    """The metadata and the conversion record of one response."""
    source, uri, date = record_id or "", uri or "", date or ""
    status, headers, body = split_response(stored or b"")
    body = decoded(headers, "transfer-encoding", body)
    page = read_page(_text(headers, decoded(headers, "content-encoding", body)))
    source_digest = payload_digest or digest(body)
    facts = [
        ("source-status", status), *((f"source-header-{name}", value) for name, value in headers),
        ("source-payload-digest", source_digest), ("title", page.title), ("language", page.language),
        *(("outlink", link) for link in page.links),
    ]
    metadata = "".join(f"{name}: {_line(value)}\r\n" for name, value in facts if value).encode()
    text = "\n".join(x.text for x in page.blocks).encode("utf-8", "replace")
    return [
        _record("metadata", source, uri, date, "application/warc-fields", metadata, source_digest),
        _record("conversion", source, uri, date, "text/plain; charset=utf-8", text, source_digest),
    ]


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for every row of ``responses``: ``record_id, warc_type, refers_to,
    target_uri, warc_date, content_type, block_digest, source_digest, content, record``.

    ``responses`` has ``record_id``, ``target_uri``, ``warc_date``, ``payload_digest`` and
    ``content`` (the stored HTTP response); other columns are ignored. A payload digest that
    is missing is computed from the body without its transfer coding. Null fields count as empty and are left out of the headers, and
    a response without content gives records without text. ``record`` is the whole record
    as a web archive stores it.
    """
    chosen = responses.select("record_id", "target_uri", "warc_date", "payload_digest", F.col("content").cast("binary").alias("content"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string()] * 8 + [pa.binary()] * 2
        for batch in batches:
            for start in range(0, batch.num_rows, 128):
                rows = batch.slice(start, 128).to_pylist()
                made = [record for row in rows for record in derived_records(*row.values())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*made, strict=True), kinds, strict=True)], names=_COLUMNS)

    return chosen.mapInArrow(run, RECORD)
