"""Conversion of legacy ARC web archives to WARC, and a WARC reader.

An ARC file is a sequence of records: one header line, then as many bytes as
the line declares. Its first record names the format version, which decides
what fields later header lines have. WARC records carry more: an identifier, an
ISO timestamp, a type and digests. The converter derives them from the ARC
record, so converting an archive again gives the same WARC records.

Both formats are read and written as gzip files through Spark's text source, so
they can lie in any store that Spark reaches. A file is parsed from its start to
its end by one task, holding one record at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pkgvault.session import ship_package

#: Fields of a record's header line by ARC version.
ARC_FIELDS = {
    1: ["url", "ip", "date", "content_type", "length"],
    2: ["url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset",
        "filename", "length"],
}
#: Payloads shorter than this are stored in full even if another record has them.
MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARC_SCHEMA = ("url string, ip string, archived_at string, content_type string, place string, "
              "http_header binary, payload binary")
WARC_SCHEMA = ("record_id string, record_type string, target_uri string, warc_date string, "
               "refers_to string, payload_digest string, header map<string,string>, "
               "http_header binary, payload binary")


class _Bytes:
    """The bytes of one file, taken line by line or by count as they arrive."""

    def __init__(self, lines: Iterator[bytes]):
        self.lines, self.rest = lines, b""

    def line(self) -> bytes | None:
        if self.rest:
            line, _, self.rest = self.rest.partition(b"\n")
            return line
        return next(self.lines, None)

    def take(self, count: int) -> bytes:
        parts, size = [self.rest], len(self.rest)
        while size < count:
            line = next(self.lines, None)
            if line is None:
                break
            parts += [line, b"\n"]
            size += len(line) + 1
        data = b"".join(parts)
        self.rest = data[count:]
        return data[:count]


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header (with its closing blank line) and payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    header, mark, payload = block.partition(b"\r\n\r\n")
    return header + mark, payload


def parse_arc(data: _Bytes) -> Iterator[tuple]:
    """Records of one ARC file as tuples of ``ARC_SCHEMA``.

    Fields are counted from the right, since URLs may hold spaces. Lines that
    aren't headers are skipped, which finds the next record after a damaged one.
    ``place`` is the record's number in the file.
    """
    fields, number = ARC_FIELDS[1], 0
    while (line := data.line()) is not None:
        parts = line.decode("utf-8", "replace").rstrip("\r").rsplit(" ", len(fields) - 1)
        if line.startswith(b"filedesc://"):
            parts = line.decode("utf-8", "replace").split()
            block = data.take(int(parts[-1]) if parts[-1].isdigit() else 0)
            fields = ARC_FIELDS.get(int(block[:1]) if block[:1].isdigit() else 1, ARC_FIELDS[1])
        elif len(parts) == len(fields) and parts[-1].isdigit():
            record = dict(zip(fields, parts))
            header, payload = _split_http(data.take(int(record["length"])))
            number += 1
            yield (record["url"], record["ip"], record["date"], record["content_type"], str(number), header, payload)


def parse_warc(data: _Bytes) -> Iterator[tuple]:
    """Records of one WARC file as tuples of ``WARC_SCHEMA``."""
    while (line := data.line()) is not None:
        if not line.startswith(b"WARC/"):
            continue
        named = {}
        while (line := data.line()) and line.strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            named[name.strip()] = value.strip()
        header, payload = _split_http(data.take(int(named.get("Content-Length", 0))))
        yield (named.get("WARC-Record-ID"), named.get("WARC-Type"), named.get("WARC-Target-URI"),
               named.get("WARC-Date"), named.get("WARC-Refers-To"), named.get("WARC-Payload-Digest"),
               list(named.items()), header, payload)


def _read(spark: SparkSession, path: str, parse: Callable[[_Bytes], Iterator[tuple]], schema: str) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    ship_package(spark)
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = ((f, x) for b in batches for f, x in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        ahead = next(lines, None)
        while ahead is not None:
            file = ahead[0]

            def of_file() -> Iterator[bytes]:
                nonlocal ahead
                while ahead is not None and ahead[0] == file:
                    line, ahead = ahead[1], next(lines, None)
                    yield line

            rows, size = [], 0
            for row in parse(_Bytes(of_file())):
                rows.append(row)
                size += len(row[-1])
                if size > 1 << 22 or len(rows) >= 1000:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), arrow.types)), schema=arrow)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), arrow.types)), schema=arrow)

    # A gzip file can't be split, so one task sees all its lines in order.
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.xxhash64(F.input_file_name()), F.col("value").cast("binary"))
            .mapInArrow(records, schema))


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the gzip ARC files (version 1 or 2) under ``path``. ``place`` tells a
    record's file and number, so no two records are alike in all columns."""
    file = F.substring_index(F.input_file_name(), "/", -1)
    return _read(spark, path, parse_arc, ARC_SCHEMA).withColumn("place", F.concat_ws("#", file, "place"))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the gzip WARC files under ``path``."""
    return _read(spark, path, parse_warc, WARC_SCHEMA)


def _record_id(*parts: Column) -> Column:
    """A name-based UUID: the same record always gets the same one."""
    name = F.sha2(F.concat_ws(" ", *parts), 256)
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        name, r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*$", "$1-$2-8$3-8$4-$5"), F.lit(">"))


def write_warc(records: DataFrame, path: str, *, order: Column | None = None) -> None:
    """Write ARC ``records`` (columns of ``ARC_SCHEMA``) as gzip WARC files.

    Of records with equal payloads of at least ``MIN_REVISIT_BYTES`` bytes, the
    first by ``order`` (by default date, then URL) keeps its payload as a
    ``response``; the others become ``revisit`` records with their HTTP header
    only, which refer to it. ``WARC-Payload-Length`` tells the full length.

    Null fields count as empty; a date that isn't 14 digits becomes the year
    1970. Records that agree in URL, date, payload and ``place`` share their identifier.
    An empty input gives an archive without records.
    """
    text = lambda name: F.coalesce(F.col(name), F.lit(""))
    payload = F.coalesce("payload", F.lit(b""))
    stamp = F.coalesce(F.try_to_timestamp("archived_at", F.lit("yyyyMMddHHmmss")), F.lit(0).cast("timestamp"))
    order = F.struct(stamp, text("url")) if order is None else order
    facts = (records.withColumn("payload", payload)
             .withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.length("payload"))
             .withColumn("rank_by", order)
             .withColumn("id", _record_id(text("url"), text("archived_at"), F.col("digest"), text("place"))))
    firsts = (facts.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy(F.col("digest").alias("same"))
              .agg(F.min(F.struct("rank_by", "id")).alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("same", "first"))
    joined = facts.join(firsts, F.col("digest") == F.col("same"), "left")
    revisit = F.col("first").isNotNull() & (F.struct("rank_by", "id") != F.col("first"))
    block = F.concat(F.coalesce("http_header", F.lit(b"")), F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    line = lambda name, value: F.concat(F.lit(name + ": "), value, F.lit("\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.col("id")),
        line("WARC-Date", F.date_format(stamp, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", text("url")),
        line("WARC-IP-Address", text("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        line("WARC-Payload-Length", F.col("size").cast("string")),
        F.when(revisit, F.concat(line("WARC-Refers-To", F.col("first.id")),
                                 line("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.length(block).cast("string")), F.lit("\r\n"))
    # Records end in two line breaks, of which the text writer adds the last character.
    (joined.select(F.concat(header.cast("binary"), block, F.lit(b"\r\n\r")).cast("string").alias("value"))
     .write.option("compression", "gzip").option("lineSep", "\n").text(path))


def payload_facts(records: DataFrame) -> DataFrame:
    """``records`` of :func:`read_warc` with ``payload_bytes`` and ``payload_sha256`` as
    measured from the payloads that were read, and ``original``: the HTTP header of the
    record that a revisit refers to, whose payload is measured for it.

    A revisit whose original is missing has nulls in all three.
    """
    whole = F.col("record_type") == "response"
    measured = records.withColumn("measured", F.when(whole, F.struct(
        F.length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_sha256"),
        F.lit(None).cast("binary").alias("original"))))
    kept = measured.where(whole).select(F.col("record_id").alias("kept_id"), F.struct(
        "measured.payload_bytes", "measured.payload_sha256", F.col("http_header").alias("original")).alias("kept"))
    return (measured.drop("payload").join(kept, F.col("refers_to") == F.col("kept_id"), "left")
            .withColumn("facts", F.coalesce("measured", "kept")).select("*", "facts.*")
            .drop("measured", "kept", "kept_id", "facts"))
