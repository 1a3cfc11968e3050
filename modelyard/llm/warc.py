"""Derivatives of web archives: metadata and plain text for every response.

Each WARC response record gives a metadata record, a JSON envelope of its
headers and, for pages, title and links, and a conversion record with the
text of pages and text files. Both refer to the response by its record id and
carry its target and date; the envelope keeps all source headers, digests among
them. Ids follow from the response's id, so a repeated task writes the same.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.html_text import visible_text
from modelyard.llm.tables import column

LINK = re.compile(r"<(a|area|link|img|script|iframe|frame|embed|source)\s(?:[^>]*?\s)?(href|src)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
TITLE = re.compile(r"<title[^>]*>([^<]*)", re.I)
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
FIELDS = ["warc_type", "record_id", "refers_to", "target_uri", "date", "content_type", "block_digest", "truncated", "content"]
#: The bytes of a payload or text that one value can hold: Spark's 2 GiB, less room for a record's header lines.
MAX_HELD = (1 << 31) - (1 << 20)
#: Payloads are unpacked in steps of so many packed bytes, and records handed on at so many characters.
STEP, BATCH_CHARS = 1 << 16, 1 << 26
GZIP = b"\x1f\x8b"


class Payload(NamedTuple):
    """A message's body, the length and digest of all that was unpacked, and why the body ends early, if it does."""
    body: bytes
    length: int
    digest: str
    truncated: str | None = None


def digest(content: bytes) -> str:
    """SHA-1 in base 32, as web archives label their blocks."""
    return _label(hashlib.sha1(content))


def _label(sha) -> str:
    return "sha1:" + base64.b32encode(sha.digest()).decode()


def http_message(block: bytes, max_held: int = MAX_HELD) -> tuple[str, dict[str, str], Payload]:
    """Status line, headers with lower-case names, and body with its encodings undone."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers: dict[str, str] = {}
    for name, colon, value in (line.partition(":") for line in lines):
        if colon:
            name = name.strip().lower()
            headers[name] = f"{headers[name]}, {value.strip()}" if name in headers else value.strip()
    if headers.get("transfer-encoding", "").lower() == "chunked":
        body = _unchunked(body)
    if headers.get("content-encoding", "").lower() in ("gzip", "x-gzip", "deflate"):
        return status, headers, _unpacked(body, max_held)
    return status, headers, Payload(body, len(body), digest(body))


def _unpacked(body: bytes, max_held: int) -> Payload:
    """All members of a packed body. What ``max_held`` leaves out still counts for length and digest."""
    parts, length, sha, at, truncated = [], 0, hashlib.sha1(), 0, None
    while at < len(body) and (at == 0 or body.startswith(GZIP, at)):
        member = zlib.decompressobj(wbits=47)
        while at < len(body) and not member.eof:
            step = body[at:at + STEP]
            try:
                part = member.decompress(step)
            except zlib.error:
                if not (length and body.startswith(GZIP)):
                    # Archives also keep bodies that were unpacked under their old header.
                    return Payload(body, len(body), digest(body))
                at = len(body)
                break
            if length < max_held:
                parts.append(part[:max_held - length])
            length += len(part)
            sha.update(part)
            at += len(step) - len(member.unused_data)
        if not member.eof:
            truncated = "unspecified"
    return Payload(b"".join(parts), length, _label(sha), "length" if length > max_held else truncated)


def _unchunked(body: bytes) -> bytes:
    parts, at = [], 0
    while found := re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n").match(body, at):
        size = int(found[1], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[found.end():found.end() + size])
        at = found.end() + size + 2
    return b"".join(parts) if parts else body


def _decoded(body: bytes, content_type: str) -> str:
    named = CHARSET.search(content_type) or CHARSET.search(body[:2048].decode("latin-1"))
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def derivatives(record_id: str, headers: dict[str, str], block: bytes, max_held: int = MAX_HELD) -> list[tuple]:
    """The metadata record of a response, and the conversion record if it has text."""
    status, http, (body, length, entity_digest, truncated) = http_message(block, max_held)
    kind = http.get("content-type", "")
    envelope: dict = {"WARC-Header-Metadata": headers, "Payload-Metadata": {
        "HTTP-Response-Metadata": {"Status": status, "Headers": http, "Entity-Length": length, "Entity-Digest": entity_digest}}}
    if truncated:
        envelope["Payload-Metadata"]["Truncated"] = truncated
    text = None
    if "html" in kind.lower():
        page = _decoded(body, kind)
        title = TITLE.search(page)
        envelope["Payload-Metadata"]["HTML-Metadata"] = {
            "Title": title[1].strip() if title else None,
            "Links": [{"path": f"{m[1].upper()}@/{m[2].lower()}", "url": m[3] or m[4] or m[5] or ""} for m in LINK.finditer(page)]}
        text = visible_text(page)
    elif kind.lower().startswith("text/"):
        text = _decoded(body, kind)
    records = [("metadata", "application/json", None, json.dumps(envelope, ensure_ascii=False, sort_keys=True))]
    if text is not None:
        if len(encoded := text.encode()) > max_held:
            text, truncated = encoded[:max_held].decode(errors="ignore"), "length"
        records.append(("conversion", "text/plain", truncated, text))
    return [(name, f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id} {name}')}>", record_id,
             headers.get("WARC-Target-URI"), headers.get("WARC-Date"), content_type, digest(content.encode()), cut, content)
            for name, content_type, cut, content in records]


def build_derivatives(responses: DataFrame, id_col: str = "record_id", headers_col: str = "headers",
                      block_col: str = "block", max_held: int = MAX_HELD) -> DataFrame:
    """The derived records of all responses: record id, map of WARC headers, and HTTP message.

    A response without a block or headers counts as having empty ones and still
    gets its metadata record. Repeated responses give repeated records with equal ids.

    Payloads are unpacked whole. Only where one, or its text, has more than
    ``max_held`` bytes, or its packed data is damaged, does the text end early;
    ``truncated`` then says why, in the words of WARC-Truncated, and so does the
    envelope of a payload that was cut.
    Tasks with little memory may need a lower ``max_held`` against compressed bombs.
    """
    rows = responses.select(F.coalesce(column(id_col), F.lit("")).alias("id"), column(headers_col).alias("headers"),
                            column(block_col).alias("block"))

    def table(records):
        return pa.RecordBatch.from_arrays([pa.array(values, pa.string()) for values in zip(*records)], FIELDS)

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                records, chars = [], 0
                for record_id, headers, block in zip(*(c.to_pylist() for c in batch.slice(at, 128).columns)):
                    for record in derivatives(record_id, dict(headers or {}), block or b"", max_held):
                        if records and chars + len(record[-1]) > BATCH_CHARS:
                            yield table(records)
                            records, chars = [], 0
                        records.append(record)
                        chars += len(record[-1])
                yield table(records)

    return rows.mapInArrow(run, ", ".join(f"{name} string" for name in FIELDS))


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write derived records as WARC/1.1 files, one per task, into the new folder ``path``."""
    field = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))).otherwise("")
    record = F.concat(
        F.lit("WARC/1.1\r\n"), field("WARC-Type", F.col("warc_type")), field("WARC-Record-ID", F.col("record_id")),
        field("WARC-Refers-To", F.col("refers_to")), field("WARC-Target-URI", F.col("target_uri")),
        field("WARC-Date", F.col("date")), field("WARC-Block-Digest", F.col("block_digest")),
        field("WARC-Truncated", F.col("truncated")),
        field("Content-Type", F.col("content_type")), field("Content-Length", F.octet_length("content")),
        F.lit("\r\n"), F.col("content"))
    records.select(record.alias("value")).write.text(path, compression=compression, lineSep="\r\n\r\n")
