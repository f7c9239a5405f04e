"""ARC files of both versions, converted to WARC and read back."""

from __future__ import annotations

import gzip
import hashlib

from pkgvault.llm import archives

#: Made up for this test: blank lines and a text like a record header inside a payload.
PAGE = b"<html>\r\n\r\nWARC/1.1\r\n" + b"x" * 120 + b"\n\n\n"


def record(fields: list[str], payload: bytes) -> bytes:
    block = b"HTTP/1.1 200 OK\r\nServer: test\r\n\r\n" + payload
    return " ".join([*fields, str(len(block))]).encode() + b"\n" + block + b"\n"


def archive(version: int, records: list[bytes]) -> bytes:
    about = f"{version} 0 Test\nURL fields\n\n".encode()
    return f"filedesc://t.arc 0.0.0.0 20260101000000 text/plain {len(about)}\n".encode() + about + b"".join(records)


def test_both_versions_convert_and_read_back(spark, tmp_path):
    old = ["http://a.example/with space", "192.0.2.1", "20260103000000", "text/html"]
    new = ["http://b.example/", "192.0.2.2", "20260102000000", "text/html", "200", "-", "-", "0", "t.arc"]
    (tmp_path / "arc").mkdir()
    with gzip.open(tmp_path / "arc" / "one.arc.gz", "wb") as f:
        f.write(archive(1, [record(old, PAGE), record(["http://short.example/", *old[1:]], b"tiny")]))
    with gzip.open(tmp_path / "arc" / "two.arc.gz", "wb") as f:
        f.write(archive(2, [record(new, PAGE), record(["http://empty.example/", *new[1:]], b"")]))
    read = archives.read_arc(spark, str(tmp_path / "arc"))
    assert {(r.url, bytes(r.payload)) for r in read.collect()} == {
        (old[0], PAGE), ("http://short.example/", b"tiny"), (new[0], PAGE), ("http://empty.example/", b"")}
    archives.write_warc(read, str(tmp_path / "warc"))
    found = {r.target_uri: r for r in archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert len(found) == 4
    kept, again = found[new[0]], found[old[0]]
    assert kept.record_type == "response" and bytes(kept.payload) == PAGE
    assert kept.warc_date == "2026-01-02T00:00:00Z"
    assert again.record_type == "revisit" and not again.payload and again.refers_to == kept.record_id
    assert again.payload_digest == "sha256:" + hashlib.sha256(PAGE).hexdigest()
    assert again.header["WARC-Payload-Length"] == str(len(PAGE))


def test_no_records(spark, tmp_path):
    archives.write_warc(spark.createDataFrame([], archives.ARC_SCHEMA), str(tmp_path / "warc"))
    assert archives.read_warc(spark, str(tmp_path / "warc")).count() == 0


def test_payloads_are_measured_and_equal_records_told_apart(spark, tmp_path):
    fields = ["http://a.example/", "192.0.2.1", "20260103000000", "text/html"]
    (tmp_path / "arc").mkdir()
    with gzip.open(tmp_path / "arc" / "one.arc.gz", "wb") as f:
        f.write(archive(1, [record(fields, PAGE), record(fields, PAGE), record(fields, b"short")]))
    archives.write_warc(archives.read_arc(spark, str(tmp_path / "arc")), str(tmp_path / "warc"))
    found = archives.payload_facts(archives.read_warc(spark, str(tmp_path / "warc"))).collect()
    assert len({r.record_id for r in found}) == 3
    digests = {len(x): hashlib.sha256(x).hexdigest() for x in (PAGE, b"short")}
    assert all(r.payload_sha256 == digests[r.payload_bytes] for r in found)
    again, = (r for r in found if r.record_type == "revisit")
    assert again.payload_bytes == len(PAGE) and bytes(again.original).startswith(b"HTTP/1.1") and again.refers_to != again.record_id
