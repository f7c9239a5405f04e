"""Binary package headers.

A package file starts with a 96-byte lead (magic ``ed ab ee db``), then a
signature header padded to a multiple of 8 bytes, then the main header. A
header is the magic ``8e ad e8 01``, 4 reserved bytes, a big-endian entry
count and data size, 16-byte entries ``(tag, type, offset, count)`` and the
data block. The tags read here are listed in ``HEADER_TAGS``.

The headers' ends follow from their counts, which Spark reads itself. Only the
bytes up to there go to a vectorised pandas UDF, in the scan stage, and callers
drop the content afterwards, so payloads reach neither Python nor a shuffle.
"""

from __future__ import annotations

import struct

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from pkgvault import schemas
from pkgvault.session import ship_package

LEAD_MAGIC = b"\xed\xab\xee\xdb"
LEAD_SIZE = 96
HEADER_MAGIC = b"\x8e\xad\xe8\x01"
#: Header tags of the package fields we read.
HEADER_TAGS = {1000: "name", 1001: "version", 1002: "release", 1003: "epoch",
               1047: "provides", 1049: "requires"}
#: Header entry types used by those tags.
TYPE_INT32, TYPE_STRING, TYPE_STRING_ARRAY = 4, 6, 8


def _read_header(blob: bytes, start: int) -> tuple[dict, int]:
    """Parse one header at ``start``; return its entries and the end offset."""
    if blob[start:start + 4] != HEADER_MAGIC:
        raise ValueError("bad header magic")
    count, size = struct.unpack_from(">II", blob, start + 8)
    index_start = start + 16
    data_start = index_start + 16 * count
    end = data_start + size
    if end > len(blob):
        raise ValueError("truncated header")
    entries = {}
    for i in range(count):
        tag, kind, offset, n = struct.unpack_from(">IIII", blob, index_start + 16 * i)
        entries[tag] = (kind, data_start + offset, n)
    return entries, end


def _strings(blob: bytes, offset: int, n: int, end: int) -> list[str]:
    out = []
    for _ in range(n):
        stop = blob.index(b"\x00", offset, end)
        out.append(blob[offset:stop].decode("utf-8"))
        offset = stop + 1
    return out


def parse_header(blob: bytes | None) -> dict | None:
    """Header fields of one package file, or None when it does not parse."""
    if blob is None or blob[:4] != LEAD_MAGIC or len(blob) < LEAD_SIZE:
        return None
    try:
        _, sig_end = _read_header(blob, LEAD_SIZE)
        main_start = sig_end + (-sig_end % 8)
        entries, end = _read_header(blob, main_start)
        fields: dict = {"epoch": None, "provides": [], "requires": []}
        for tag, field in HEADER_TAGS.items():
            if tag not in entries:
                continue
            kind, offset, n = entries[tag]
            if kind == TYPE_INT32:
                fields[field] = str(struct.unpack_from(">i", blob, offset)[0])
            elif kind == TYPE_STRING:
                fields[field] = _strings(blob, offset, 1, end)[0]
            elif kind == TYPE_STRING_ARRAY:
                fields[field] = _strings(blob, offset, n, end)
        if not fields.get("name"):
            return None
        return {k: fields.get(k) for k in schemas.HEADER.fieldNames()}
    except (ValueError, struct.error, UnicodeDecodeError, IndexError):
        return None


@pandas_udf(schemas.HEADER)
def _header_udf(content: pd.Series) -> pd.DataFrame:
    rows = [parse_header(b) for b in content]
    empty = dict.fromkeys(schemas.HEADER.fieldNames())
    return pd.DataFrame([r if r is not None else empty for r in rows],
                        columns=schemas.HEADER.fieldNames())


def _header_end(content: Column, start: Column) -> Column:
    """End of the header at 0-based ``start``, from its counts; null if none is there."""
    number = lambda at: F.conv(F.hex(F.substring(content, start + at + 1, F.lit(4))), 16, 10).cast("long")
    size = 16 + 16 * number(8) + number(12)
    found = F.substring(content, start + 1, F.lit(4)) == F.lit(HEADER_MAGIC)
    return F.when(found & (start + size <= F.length(content)), (start + size).cast("int"))


def header_bytes(content) -> Column:
    """The part of a package file up to the end of its main header; null if it has no
    whole header. Only this part needs parsing, however large the file is."""
    content = F.col(content) if isinstance(content, str) else content
    signature = _header_end(content, F.lit(LEAD_SIZE))
    return F.substring(content, F.lit(1), _header_end(content, signature + F.pmod(-signature, F.lit(8))))


def header_struct(content) -> Column:
    """Struct column ``name, epoch, version, release, provides, requires``."""
    # Else a filter on a header field would parse every file a second time.
    once = _header_udf.asNondeterministic()
    return once(header_bytes(content))


def extract_headers(artifacts: DataFrame) -> DataFrame:
    """Package files (``.rpm``) with their content hash and header fields.

    Unparseable files keep their row with null header fields. The content
    column is dropped here, before any later shuffle.
    """
    ship_package(artifacts.sparkSession)
    packages = artifacts.where(F.col("file_name").endswith(".rpm"))
    parsed = packages.select(
        "build_id", "stage", "file_name",
        F.sha1("content").alias("sha1"),
        header_struct("content").alias("h"),
    )
    return parsed.select("build_id", "stage", "file_name", "sha1",
                         *[F.col(f"h.{f}").alias(f) for f in schemas.HEADER.fieldNames()])


def encode_header(name: str, version: str, release: str, epoch: int | None = None,
                  provides: list[str] | None = None,
                  requires: list[str] | None = None) -> bytes:
    """Build a package file holding the given header fields.

    The inverse of :func:`parse_header`, for producing package files from
    store metadata (fixtures, re-exports).
    """
    def header(items: list[tuple[int, int, bytes, int]]) -> bytes:
        index, data = b"", b""
        for tag, kind, payload, n in items:
            if kind == TYPE_INT32:
                data += b"\x00" * (-len(data) % 4)
            index += struct.pack(">IIII", tag, kind, len(data), n)
            data += payload
        return HEADER_MAGIC + b"\x00" * 4 + struct.pack(">II", len(items), len(data)) + index + data

    items = [(1000, TYPE_STRING, name.encode() + b"\x00", 1),
             (1001, TYPE_STRING, version.encode() + b"\x00", 1),
             (1002, TYPE_STRING, release.encode() + b"\x00", 1)]
    if epoch is not None:
        items.append((1003, TYPE_INT32, struct.pack(">i", epoch), 1))
    for tag, values in ((1047, provides), (1049, requires)):
        if values:
            items.append((tag, TYPE_STRING_ARRAY,
                          b"".join(v.encode() + b"\x00" for v in values), len(values)))
    lead = LEAD_MAGIC + b"\x03\x00" + b"\x00" * (LEAD_SIZE - 6)
    signature = header([])
    signature += b"\x00" * (-len(signature) % 8)
    return lead + signature + header(items)
