"""Derivative WARC records: metadata and plain text of archived web responses.

Each response record yields a ``metadata`` record with its title, links and
source headers and a ``conversion`` record with its text.  Both refer to the
response by its record id and keep its target, date and payload digest.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = (
    "record_type string, record_id string, refers_to string, target_uri string, date string, content_type string, "
    "payload_digest string, block_digest string, content_length bigint, problem string, record binary"
)

_UNSEEN = r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\%d\s*>|\Z)"
#: The end tag of a head may be missing; the first text or tag that can't stand in a head then ends it.
_HEAD = rf"<head\b[^>]*>(?:\s|{_UNSEEN % 2}|<title\b.*?(?:</title\s*>|(?=<body\b|</head\s*>)|\Z)|</?(?:meta|link|base)\b[^>]*>|<[!?][^>]*>)*+"
_HIDDEN = re.compile(rf"{_UNSEEN % 1}|{_HEAD}", re.S | re.I)
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|nav|header|footer|title|blockquote|pre|hr|dd|dt)\b[^>]*>", re.I)
_TAG = re.compile(r"<[!/?a-zA-Z][^>]*>")
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.S | re.I)
_LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_CHUNK = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)


def digest(data: bytes) -> str:
    """A SHA-1 digest as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def write_record(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """One WARC 1.1 record; its digest and length are added."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers), f"WARC-Block-Digest: {digest(block)}", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(lines: bytes) -> list[tuple[str, str]]:
    """Header names and values; folded lines continue the one before."""
    flat = re.sub(r"\r?\n[ \t]+", " ", lines.decode("utf-8", "replace"))
    return [(k.strip(), v.strip()) for k, colon, v in (x.partition(":") for x in re.split(r"\r?\n", flat)) if colon]


def read_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers, by lower-case name, and block of one WARC record; ValueError if it isn't one."""
    head, blank, rest = record.partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/") or not blank:
        raise ValueError("not a WARC record")
    headers = {k.lower(): v for k, v in _headers(head.partition(b"\r\n")[2])}
    length = headers.get("content-length", "")
    if not re.fullmatch(r"[0-9]+", length) or int(length) > len(rest):
        raise ValueError("the block is shorter than its Content-Length, or has none")
    return headers, rest[: int(length)]


def _unchunked(data: bytes) -> bytes:
    """The body of a chunked message; a body without chunk sizes was put together when it was archived."""
    out, at = [], 0
    while size := _CHUNK.match(data, at):
        length = int(size[1], 16)
        if not length:
            break
        out.append(data[size.end() : size.end() + length])
        at = size.end() + length + 2
    return b"".join(out) if out or size else data


def _inflated(data: bytes) -> bytes:
    """Decompressed gzip or deflate data; of a body that was cut off, what can be read."""
    out = []
    while data:
        # 47 tells gzip and zlib headers apart; some servers send deflate without either.
        bare = not data.startswith(b"\x1f\x8b") and (data[0] & 15 != 8 or int.from_bytes(data[:2]) % 31)
        stream = zlib.decompressobj(-15 if bare else 47)
        out.append(stream.decompress(data))
        data = stream.unused_data if stream.unused_data.startswith(b"\x1f\x8b") else b""
    return b"".join(out)


def decoded(payload: bytes, headers: list[tuple[str, str]]) -> bytes:
    """A response's body without its transfer and content encodings; ValueError for one that isn't known or is damaged."""
    codings = {"transfer-encoding": [], "content-encoding": []}
    for name, value in headers:
        if name.lower() in codings:
            codings[name.lower()] += [c.strip().lower() for c in value.split(",") if c.strip()]
    for coding in [*reversed(codings["transfer-encoding"]), *reversed(codings["content-encoding"])]:
        if coding == "chunked":
            payload = _unchunked(payload)
        elif coding in ("gzip", "x-gzip", "deflate"):
            try:
                payload = _inflated(payload)
            except zlib.error as problem:
                raise ValueError(f"damaged {coding} payload: {problem}") from None
        elif coding != "identity":
            raise ValueError(f"unknown encoding {coding}")
    return payload


def plain_text(page: str) -> str:
    """The visible text of an HTML page: a line per block, spaces collapsed, character references resolved."""
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", re.sub(r"\s+", " ", _HIDDEN.sub(" ", page)))))
    return "\n".join(x for x in (" ".join(line.split()) for line in text.split("\n")) if x)


def derivatives(record: bytes | None) -> list[dict]:
    """The metadata and conversion records of one response record; none of other types; a problem row if it can't be read."""
    try:
        headers, block = read_record(record or b"")
        if headers.get("warc-type") != "response":
            return []
        source, target = headers["warc-record-id"], headers.get("warc-target-uri", "")
        head, blank, payload = block.partition(b"\r\n\r\n")
        if not blank:
            raise ValueError("the response has no end of headers")
        http = _headers(head.partition(b"\r\n")[2])
        given = headers.get("warc-payload-digest") or digest(payload)
        payload = decoded(payload, http)
    except (ValueError, KeyError) as problem:
        return [{"problem": str(problem)}]
    kind = next((v for k, v in http if k.lower() == "content-type"), "")
    named = _CHARSET.search(kind) or _CHARSET.search(payload[:1024].decode("latin-1"))
    try:
        page = payload.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        page = payload.decode("utf-8", "replace")
    title = _TITLE.search(page)
    links = dict.fromkeys(html.unescape(a or b or c).strip() for a, b, c in _LINK.findall(_HIDDEN.sub(" ", page)))
    fields = [("title", " ".join(html.unescape(title[1]).split()))] if title else []
    fields += [("source-payload-digest", given), *((f"http-{k.lower()}", v) for k, v in http)]
    for link in links:
        try:
            fields.append(("outlink", re.sub(r"\s", "%20", urljoin(target, link))))
        except ValueError:  # an address that can't be resolved is kept as it is written
            fields.append(("outlink", re.sub(r"\s", "%20", link)))
    is_text = not kind or re.search(r"html|text|xml", kind, re.I)
    text = (plain_text(page) if "html" in kind.lower() or not kind else page) if is_text else ""
    bodies = [("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields))]
    bodies += [("conversion", "text/plain; charset=UTF-8", text)] if is_text else []
    out = []
    for name, content, body in bodies:
        own = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {name}').urn}>"
        block, date = body.encode("utf-8", "replace"), headers.get("warc-date", "")
        lines = [("WARC-Type", name), ("WARC-Record-ID", own), ("WARC-Refers-To", source), ("WARC-Target-URI", target), ("WARC-Date", date)]
        out.append({
            "record_type": name, "record_id": own, "refers_to": source, "target_uri": target, "date": date, "content_type": content,
            "payload_digest": given, "block_digest": digest(block), "content_length": len(block),
            "record": write_record([*((k, v) for k, v in lines if v), ("Content-Type", content)], block),
        })
    return out


def build_derivatives(records: DataFrame) -> DataFrame:
    """Derivative records of a table with one WARC record a row in the binary column ``record``.

    Chunked, gzip and deflate bodies are decoded.  Rows that aren't responses
    yield nothing.  A null or damaged record, or one in another encoding,
    yields one row that only states the problem.  An empty table gives no
    rows.  Equal records yield equal
    derivatives with equal ids, so a repeated run or row can be told.  Media
    that isn't text gets no conversion record.
    """
    names = [f.split()[0] for f in SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = [d for r in batch.column("record").slice(start, 500) for d in derivatives(r.as_py())]
                columns = [[r.get(n) for r in rows] for n in names]
                kinds = [pa.binary() if n == "record" else pa.int64() if n == "content_length" else pa.string() for n in names]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return records.select(F.col("record").cast("binary").alias("record")).mapInArrow(run, SCHEMA)
