"""Derived web-archive records: metadata and plain text of archived responses.

Each response gives a ``metadata`` record and a ``conversion`` record.  Both
refer to the response by its record id, repeat its target address and date, and
carry digests of their own content, so that the archive's links stay whole.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

VERSION = "WARC/1.1"
_NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the standard namespace of URLs

# A head may lack its end tag; besides these elements it holds only tags without text.
_DROPPED = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BREAKS = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|nav|header|footer|blockquote|pre|body)\b[^>]*>", re.I)
_TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.S | re.I)
_LANGUAGE = re.compile(r"<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z-]+)", re.I)
_LINK = re.compile(r"<a\b[^>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;.*)?", re.S)
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.I)

RECORD_FIELDS = (
    "record_id string, warc_type string, refers_to string, target_uri string, warc_date string, content_type string, "
    "payload_digest string, block_digest string, content_length bigint, block binary, record binary"
)


@dataclass
class Record:
    headers: dict[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        lines = [VERSION, *(f"{k}: {v}" for k, v in self.headers.items())]
        return "\r\n".join(lines).encode() + b"\r\n\r\n" + self.block + b"\r\n\r\n"


def parse_record(data: bytes) -> Record:
    """Read back one record; header names keep their case, folded header lines are joined.

    Without a valid length the block ends with the data.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    headers: dict[str, str] = {}
    name = ""
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        if line[:1] in (" ", "\t") and name:
            headers[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            headers[name] = value.strip()
    lower = {k.lower(): v for k, v in headers.items()}
    length = lower.get("content-length", "")
    return Record(headers, rest[: int(length)] if length.isascii() and length.isdigit() else rest)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def http_parts(block: bytes) -> tuple[int | None, list[tuple[str, str]], bytes]:
    """Status, headers (names in lower case, repeated ones each on its own) and body of an HTTP response."""
    if not block.startswith(b"HTTP/"):
        return None, [], block
    head, _, body = block.partition(b"\r\n\r\n")
    first, *lines = head.decode("latin-1").split("\r\n")
    status = first.split()[1] if len(first.split()) > 1 else ""
    headers = [(k.strip().lower(), v.strip()) for k, _, v in (line.partition(":") for line in lines)]
    return int(status) if status.isdigit() else None, headers, body


def _joined_chunks(body: bytes) -> bytes:
    """The content of a chunked body; one that a crawler has joined already stays as it is."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = _CHUNK_SIZE.fullmatch(body[at:end]) if end >= 0 else None
        if size is None:
            return b"".join(parts) if parts else body
        length = int(size[1], 16)
        if length == 0:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + length])
        at = end + 2 + length + 2


def content(headers: dict[str, str], body: bytes) -> bytes | None:
    """The body without its transfer and content encodings; null if one of them is unknown.

    A body that was cut short gives what can be read of it, and one that a crawler has unpacked already stays.
    """
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _joined_chunks(body)
    for name in reversed(headers.get("content-encoding", "").lower().split(",")):
        name = name.strip()
        if name in ("gzip", "x-gzip", "deflate"):
            # 47 reads gzip and zlib heads; some servers send deflated data without a head.
            for bits in (47, -15) if name == "deflate" else (47,):
                try:
                    body = zlib.decompressobj(bits).decompress(body)
                    break
                except zlib.error:
                    continue
        elif name not in ("", "identity"):
            return None
    return body


def is_text(content_type: str | None) -> bool:
    """Whether a content type, in any case, stands for text; a missing one does."""
    kind = (content_type or "text/html").partition(";")[0].strip().lower()
    return kind.startswith("text/") or kind.endswith(("html", "xml", "json", "javascript"))


def plain_text(markup: str) -> str:
    """Visible text of a page, one line for each block of it."""
    text = _TAG.sub("", _BREAKS.sub("\n", _DROPPED.sub(" ", markup)))
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def _derived(kind: str, source: dict[str, str], content_type: str, block: bytes) -> Record:
    refers_to = source.get("warc-record-id", "")
    name = uuid.uuid5(_NAMESPACE, f"{refers_to} {source.get('warc-target-uri', '')} {source.get('warc-date', '')} {kind}")
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:uuid:{name}>",
        "WARC-Refers-To": refers_to,
        "WARC-Target-URI": source.get("warc-target-uri", ""),
        "WARC-Date": source.get("warc-date", ""),
        "WARC-Warcinfo-ID": source.get("warc-warcinfo-id", ""),
        "WARC-Block-Digest": digest(block),
        "Content-Type": content_type,
    }
    return Record({k: v for k, v in headers.items() if v} | {"Content-Length": str(len(block))}, block)


def derivatives(response: Record) -> Iterator[Record]:
    """The metadata record of one response, and the conversion record if its content is text.

    The metadata record holds the source's HTTP status and headers, its payload
    digest, and the page's title, language and links, as ``name: value`` lines.
    """
    source = {k.lower(): v for k, v in response.headers.items()}
    status, http, body = http_parts(response.block)
    kind = dict(http).get("content-type")
    plain = content(dict(http), body) if is_text(kind) else None
    charset = _CHARSET.search(kind or "")
    try:
        markup = (plain or b"").decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        markup = (plain or b"").decode("utf-8", "replace")
    payload = source.get("warc-payload-digest") or digest(body)
    title, language = _TITLE.search(markup), _LANGUAGE.search(markup)
    fields = [("source-payload-digest", payload), ("source-block-digest", source.get("warc-block-digest") or digest(response.block))]
    fields += [("http-status", str(status))] if status is not None else []
    fields += [(f"http-header-{k}", v) for k, v in http]
    fields += [("title", " ".join(html.unescape(title[1]).split()))] if title else []
    fields += [("language", language[1])] if language else []
    fields += [("outlink", " ".join(html.unescape(a or b or c).split())) for a, b, c in _LINK.findall(markup)]
    block = "".join(f"{k}: {v}\r\n" for k, v in fields).encode()
    yield _derived("metadata", source, "application/warc-fields", block)
    if plain is None:
        return
    text = plain_text(markup) if kind is None or "html" in kind.lower() else markup
    yield _derived("conversion", source, "text/plain; charset=UTF-8", text.encode("utf-8", "replace"))


def derived_records(responses: DataFrame, id_column: str, record_column: str = "record") -> DataFrame:
    """Two rows, metadata and conversion, for each archived response; images and other data without text have no conversion.

    ``record_column`` holds whole response records as bytes.  Null and empty records
    give nothing; a record without an HTTP head counts as a bare page.  Record ids are a
    function of the source, so a repeated run, or a repeated row, gives equal records.
    ``record`` is the complete derived record, ready to be appended to an archive file.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORD_FIELDS.split(", ")]
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                own, rows = [], []
                for k, data in enumerate(part.column("record").to_pylist()):
                    for r in derivatives(parse_record(data)) if data else ():
                        h = r.headers
                        named = ("WARC-Record-ID", "WARC-Type", "WARC-Refers-To", "WARC-Target-URI", "WARC-Date", "Content-Type")
                        payload = r.block.partition(b"\r\n")[0].partition(b": ")[2].decode() if h["WARC-Type"] == "metadata" else None
                        own.append(k)
                        rows.append((*(h.get(n) for n in named), payload, h["WARC-Block-Digest"], len(r.block), r.block, r.to_bytes()))
                if rows:
                    kinds = [pa.string()] * 8 + [pa.int64(), pa.binary(), pa.binary()]
                    columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]
                    yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(own)), *columns], names=["id", *names])

    source = responses.select(responses[id_column].alias("id"), responses[record_column].alias("record"))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(convert, f"id {id_type}, {RECORD_FIELDS}").withColumnRenamed("id", id_column)
