"""Readers and parsers: exact round trips and hand-traced cases."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pkgvault.operators import builds as B
from pkgvault.plans import jobs
from pkgvault.sources import change_lists as C
from pkgvault.sources import files
from pkgvault.sources.manifests import parse_manifest_text, parse_source_manifests
from pkgvault.sources.rpm_headers import encode_header, extract_headers, header_bytes, parse_header
from tests.conftest import assert_same_rows, spark_rows, tables_dir


def test_header_round_trip_through_spark(spark):
    # made-up packages covering epoch, empty arrays and non-ASCII text
    pkgs = [("ring", "1.0", "2", None, ["ring", "libring.so.1"], ["bolt"]),
            ("bolt-debuginfo", "3", "1.x", 7, [], []),
            ("novaé", "0.1", "5", 0, ["a"], ["b", "c", "d"])]
    rows = [(1, "rpm", f"{p[0]}.rpm", bytearray(encode_header(*p))) for p in pkgs]
    rows.append((1, "rpm", "broken.rpm", bytearray(b"\xed\xab\xee\xdb not a header")))
    rows.append((1, "rpm", "notes.txt", bytearray(b"text")))
    df = spark.createDataFrame(rows, "build_id long, stage string, file_name string, content binary")
    got = {r.file_name: r for r in extract_headers(df).collect()}
    assert set(got) == {"ring.rpm", "bolt-debuginfo.rpm", "novaé.rpm", "broken.rpm"}
    assert got["ring.rpm"].epoch is None and got["ring.rpm"].provides == ["ring", "libring.so.1"]
    assert got["bolt-debuginfo.rpm"].epoch == "7" and got["bolt-debuginfo.rpm"].requires == []
    assert got["novaé.rpm"].requires == ["b", "c", "d"]
    assert got["broken.rpm"].name is None and got["broken.rpm"].provides is None
    assert got["ring.rpm"].sha1 == __import__("hashlib").sha1(rows[0][3]).hexdigest()


def test_headers_of_real_artifacts_parse(spark):
    arts = jobs.extract_headers(spark, tables_dir("sf0.01"))
    total = arts.count()
    named = arts.where(F.col("name").isNotNull()).count()
    assert total > 0 and named >= 0.8 * total


def test_parse_header_rejects_truncation():
    blob = encode_header("x", "1", "1", provides=["x"])
    assert parse_header(blob)["name"] == "x"
    assert parse_header(blob[:-3]) is None
    assert parse_header(None) is None


def test_manifest_cases():
    # made-up manifests: quoted names, an all-digit hash, tabs, no sources key
    assert parse_manifest_text('sources:\n  "a.tar.gz": 0123\n  b.zip: \'ff\'\n') == [
        ("a.tar.gz", "0123", None), ("b.zip", "ff", None)]
    assert parse_manifest_text("sources:\n  a: 1\n  a: 2\n") == [("a", "2", None)]
    bad = parse_manifest_text("sources:\n\ta: 1\n")
    assert len(bad) == 1 and bad[0][0] is None and bad[0][2]
    assert parse_manifest_text("other:\n  a: 1\n") == []
    assert parse_manifest_text("") == [] and parse_manifest_text(None) == []


def test_manifests_of_tables(spark):
    refs = parse_source_manifests(jobs._t(spark, tables_dir("odd")).project_files)
    rows = refs.collect()
    assert all((r.error is None) == (r.path is not None) for r in rows)


def test_change_list_tokens(spark):
    # made-up lists: mixed white space, repeats, an upper-case hash, blank body
    h = "a" * 40
    rows = [(7, "i586", "new", f" {h}\t\r\n{h.upper()}  zz ", None),
            (7, "i586", "new", f" {h}\t\r\n{h.upper()}  zz ", None),
            (7, "x86_64", "old", "a.rpm\nb.rpm", None),
            (8, "SRPMS", "new", " \n ", None)]
    df = spark.createDataFrame(rows, "publish_id long, arch string, kind string, body string, "
                                     "received_at timestamp")
    got = sorted(tuple(r) for r in C.scan_change_lists(df).collect())
    assert got == [(7, "i586", "add", 0, h, True), (7, "i586", "add", 1, h.upper(), False),
                   (7, "i586", "add", 2, "zz", False),
                   (7, "x86_64", "remove", 0, "a.rpm", True),
                   (7, "x86_64", "remove", 1, "b.rpm", True)]


def test_list_files_read_back_to_table(spark):
    source = tables_dir("sf0.01")
    table = pq.read_table(os.path.join(source, "change_lists.parquet")).to_pylist()
    root = tempfile.mkdtemp(prefix="pkgvault-lists-")
    written = {}
    for row in table:
        key = (row["publish_id"], row["kind"], row["arch"])
        written[key] = row["body"]
    for (pid, kind, arch), body in written.items():
        os.makedirs(os.path.join(root, str(pid)), exist_ok=True)
        with open(os.path.join(root, str(pid), f"{kind}.{arch}.list"), "w") as fh:
            fh.write(body)
    lists = C.read_list_files(spark, root)
    got = C.scan_change_lists(lists).drop("valid")
    expected = jobs.scan_change_lists(spark, source).drop("valid")
    columns, actual = spark_rows(got)
    _, want = spark_rows(expected, columns)
    assert_same_rows(actual, want, "list files")


def test_artifact_files_read_back_to_table(spark):
    source = tables_dir("sf0.001")
    arts = pq.read_table(os.path.join(source, "build_artifacts.parquet")).to_pylist()
    root = tempfile.mkdtemp(prefix="pkgvault-artifacts-")
    kept = []
    for row in arts:
        if not row["content"] or row["file_name"].startswith((".", "_")):
            continue
        folder = os.path.join(root, str(row["build_id"]), row["stage"])
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, row["file_name"]), "wb") as fh:
            fh.write(row["content"])
        kept.append(row)
    scanned = B.fingerprint(files.scan_artifacts(spark, root)).drop("content")
    columns, actual = spark_rows(scanned)
    expected = B.fingerprint(jobs._t(spark, source).build_artifacts).drop("content")
    _, want = spark_rows(expected, columns)
    want_keys = {(r["build_id"], r["stage"], r["file_name"]) for r in kept}
    want = [w for w in want if (w[columns.index("build_id")], w[columns.index("stage")],
                                w[columns.index("file_name")]) in want_keys]
    assert_same_rows(actual, sorted(set(want), key=repr), "artifact files")


def test_artifact_scan_opens_only_files_that_are_asked_for(spark, tmp_path):
    names = ["a b.log", "g++^1~2%41.log", "é#?.log", *[f"{i}.rpm" for i in range(300)]]
    for i, name in enumerate(names):
        folder = tmp_path / "group" / str(i % 7) / "rpm"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(name.encode())
    scanned = files.scan_artifacts(spark, str(tmp_path))
    assert {(r.build_id, r.stage, r.file_name, bytes(r.content)) for r in scanned.collect()} == {
        (i % 7, "rpm", name, name.encode()) for i, name in enumerate(names)}
    for i, name in enumerate(names[3:], 3):
        (tmp_path / "group" / str(i % 7) / "rpm" / name).unlink()
    logs = scanned.where("stage = 'rpm' and endswith(file_name, '.log')")
    assert {r.file_name for r in logs.collect()} == set(names[:3])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalog_round_trip(spark, folder):
    where = tables_dir(folder)
    columns, actual = spark_rows(jobs.catalog_roundtrip(spark, where))
    _, expected = spark_rows(jobs._t(spark, where).repo_catalog.select(*columns).distinct(), columns)
    assert_same_rows(actual, expected, "catalog round trip")
    schema = jobs.catalog_roundtrip(spark, where).schema
    assert schema["is_debug"].dataType.typeName() == "boolean"


def test_url_redaction_cases(spark):
    # made-up URLs with and without credentials
    urls = ["https://tok:@h/p", "https://u:pw@h/p", "https://h/a@b", "git://h/x.git", None]
    df = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "build_id long, git_url string")
    got = {r.build_id: (r.git_url_redacted, r.has_credentials)
           for r in B.redact_urls(df, "git_url", "git_url_redacted").collect()}
    assert got[0] == ("https://[FILTERED]@h/p", True)
    assert got[1] == ("https://[FILTERED]@h/p", True)
    assert got[2] == ("https://h/a@b", False)
    assert got[3] == ("git://h/x.git", False)


def test_misses_of_two_lists_for_one_architecture_count_once(spark):
    from pkgvault import schemas
    from pkgvault.operators.publish import admit_publishes
    request = [(1, "r", "t", "p", None, None, None, None, False, False, None)]
    lists = [(1, "i586", "new", "aaa", None), (1, "i586", "new", "bbb", None)]
    gated = admit_publishes(spark.createDataFrame(request, schemas.RAW["publish_requests"]),
                            spark.createDataFrame(lists, schemas.RAW["change_lists"]),
                            spark.createDataFrame([], schemas.RAW["blob_store"]))
    assert [r.n_missing for r in gated.collect()] == [1]


def test_parser_receives_only_the_headers(spark):
    package = encode_header("big", "1", "2", 3, ["big", "x"], ["y"])
    rows = spark.createDataFrame(
        [(package + bytes(5_000_000),), (package,), (package[:-1],), (b"",), (None,)], "content binary")
    found = [r.part and bytes(r.part) for r in rows.select(header_bytes("content").alias("part")).collect()]
    assert found == [package, package, None, None, None]
