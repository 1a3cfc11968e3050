"""Derived records keep their link to the response, its headers and digests."""

import gzip
import json
import zlib
from pathlib import Path

from modelyard.llm import warc

#: Made-up archive records.
PAGE = "<title>T é</title><a href='/x?a=1'>link</a> <img src=i.png><p>text"
HEADERS = {"WARC-Target-URI": "http://a.example/", "WARC-Date": "2020-01-01T00:00:00Z", "WARC-Payload-Digest": "sha1:AAAA"}


def message(body, *headers):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


ROWS = [
    ("<urn:a>", HEADERS, message(PAGE.encode("latin-1"), "Content-Type: text/html; charset=latin-1")),
    ("<urn:b>", HEADERS, message(gzip.compress(PAGE.encode()), "Content-Type: text/html", "Content-Encoding: gzip")),
    ("<urn:c>", HEADERS, message(b"5;x\r\nplain\r\n3\r\n ok\r\n0\r\n\r\n", "content-type: text/plain", "Transfer-Encoding: chunked")),
    ("<urn:d>", HEADERS, message(b"\x00\xff", "Content-Type: image/png")),
    ("<urn:e>", None, None),
    ("<urn:e>", None, None),
]
SCHEMA = "record_id string, headers map<string,string>, block binary"


def test_records(spark):
    got = warc.build_derivatives(spark.createDataFrame(ROWS, SCHEMA)).collect()
    kinds = {(r.refers_to, r.warc_type): r for r in got}
    assert sorted(kinds) == [(f"<urn:{x}>", k) for x, k in (
        ("a", "conversion"), ("a", "metadata"), ("b", "conversion"), ("b", "metadata"), ("c", "conversion"), ("c", "metadata"),
        ("d", "metadata"), ("e", "metadata"))]
    assert len(got) == 9 and len({r.record_id for r in got}) == 8
    assert kinds["<urn:a>", "conversion"].content == kinds["<urn:b>", "conversion"].content == "link\n\ntext"
    assert kinds["<urn:c>", "conversion"].content == "plain ok"
    envelope = json.loads(kinds["<urn:a>", "metadata"].content)
    assert envelope["WARC-Header-Metadata"] == HEADERS
    assert envelope["Payload-Metadata"]["HTML-Metadata"] == {
        "Title": "T é", "Links": [{"path": "A@/href", "url": "/x?a=1"}, {"path": "IMG@/src", "url": "i.png"}]}
    assert kinds["<urn:a>", "conversion"].target_uri == "http://a.example/"
    assert warc.build_derivatives(spark.createDataFrame([], SCHEMA)).count() == 0


def packed_text(body, **limit):
    """The payload's envelope and the conversion record's mark and text."""
    metadata, conversion = warc.derivatives("<urn:p>", {}, message(body, "Content-Type: text/plain", "Content-Encoding: gzip"), **limit)
    return json.loads(metadata[-1])["Payload-Metadata"], conversion[-2], conversion[-1]


def test_packed_payloads_are_whole():
    many = [f"part {i}\n" * (i % 7) for i in range(3000)]
    large = "0123456789abcdef" * ((1 << 24) + 1)
    for text, body in (("".join(many), b"".join(gzip.compress(t.encode()) for t in many)), (large, gzip.compress(large.encode(), 1))):
        envelope, mark, got = packed_text(body)
        assert got == text and mark is None and "Truncated" not in envelope
        assert envelope["HTTP-Response-Metadata"]["Entity-Length"] == len(text)
        assert envelope["HTTP-Response-Metadata"]["Entity-Digest"] == warc.digest(text.encode())


def test_payloads_that_end_early_are_marked(spark):
    """The second body is made-up damage: its last member is cut off."""
    members = gzip.compress(b"first ") + gzip.compress("sécond".encode())
    envelope, mark, text = packed_text(members, max_held=8)
    assert (envelope["Truncated"], mark, text[:7]) == ("length", "length", "first s")
    assert envelope["HTTP-Response-Metadata"]["Entity-Length"] == 13
    assert envelope["HTTP-Response-Metadata"]["Entity-Digest"] == warc.digest("first sécond".encode())
    envelope, mark, text = packed_text(members[:-12])
    assert (envelope["Truncated"], mark) == ("unspecified", "unspecified") and text.startswith("first ")
    assert packed_text(b"not packed")[1:] == (None, "not packed")
    row = ("<urn:p>", {}, message(members, "Content-Type: text/plain", "Content-Encoding: gzip"))
    got = warc.build_derivatives(spark.createDataFrame([row], SCHEMA), max_held=8).where("warc_type = 'conversion'").collect()
    assert [r.truncated for r in got] == ["length"]


def test_files(spark, tmp_path):
    records = warc.build_derivatives(spark.createDataFrame(ROWS, SCHEMA))
    warc.write_warc(records, str(tmp_path / "out"))
    data = b"".join(zlib.decompressobj(wbits=31).decompress(p.read_bytes()) for p in Path(tmp_path, "out").glob("*.gz"))
    count = 0
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        assert head.startswith(b"WARC/1.1\r\n") and rest[size:size + 4] == b"\r\n\r\n"
        assert warc.digest(rest[:size]) == fields["WARC-Block-Digest"] and fields["WARC-Refers-To"].startswith("<urn:")
        data, count = rest[size + 4:], count + 1
    assert count == 9
