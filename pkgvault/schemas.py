"""Explicit schemas of the raw tables and of the derived tables.

Every read passes one of these, so a type never depends on inference from
data or from directory names.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, L, I, B, T = StringType(), LongType(), IntegerType(), BooleanType(), TimestampType()
STRINGS = ArrayType(StringType())

#: The partition key of the catalog: a tree (platform root), a repository,
#: the debug flag, the architecture directory and the release channel.
PARTITION_KEY = ["tree", "repo", "is_debug", "arch", "channel"]
#: A catalog row is identified by its partition and file name.
CATALOG_KEY = PARTITION_KEY + ["fullname"]
CATALOG_COLUMNS = CATALOG_KEY + ["sha1"]
#: Partitions grouped without the debug flag (dependency graphs span both).
GROUP_KEY = ["tree", "repo", "arch", "channel"]

#: Architecture directories of a repository tree, in publishing order.
ARCHES = ["SRPMS", "i586", "x86_64"]
#: Release channels in order.
CHANNELS = ["release", "updates", "testing"]


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


def _key_fields() -> list[tuple]:
    return [("tree", S), ("repo", S), ("is_debug", B), ("arch", S), ("channel", S)]


RAW = {
    "repo_catalog": _struct(*_key_fields(), ("fullname", S), ("sha1", S),
                            ("listed_at", T)),
    "blob_store": _struct(("sha1", S), ("fullname", S), ("name", S), ("epoch", S),
                          ("version", S), ("release", S), ("arch", S),
                          ("provides", STRINGS), ("requires", STRINGS),
                          ("size_bytes", L), ("uri", S), ("uploaded_at", T)),
    "store_responses": _struct(("sha1", S), ("body", S), ("fetched_at", T)),
    "publish_requests": _struct(("publish_id", L), ("repository_name", S),
                                ("save_to_platform", S), ("build_for_platform", S),
                                ("released", S), ("testing", S), ("is_container", S),
                                ("regenerate_metadata", S), ("key_present", B),
                                ("mirror_locked", B), ("requested_at", T)),
    "change_lists": _struct(("publish_id", L), ("arch", S), ("kind", S), ("body", S),
                            ("received_at", T)),
    "publish_journal": _struct(("publish_id", L), ("action", S), *_key_fields(),
                               ("fullname", S), ("sha1", S), ("logged_at", T)),
    "index_results": _struct(("publish_id", L), *_key_fields(), ("code", I)),
    "build_runs": _struct(("build_id", L), ("git_url", S), ("commit_hash", S),
                          ("uname", S), ("email", S), ("platform", S), ("arch", S),
                          ("srpm_code", I), ("rpm_code", I), ("test_code", I),
                          ("started_at", T)),
    "project_files": _struct(("build_id", L), ("path", S), ("size_bytes", L),
                             ("sha1", S), ("text", S)),
    "build_artifacts": _struct(("build_id", L), ("stage", S), ("file_name", S),
                               ("content", BinaryType())),
    "build_media": _struct(("build_id", L), ("pos", I), ("name", S), ("url", S)),
    "repo_endpoints": _struct(*_key_fields(), ("name", S), ("url", S)),
    "stored_index": _struct(*_key_fields(), ("fullname", S), ("sha1", S), ("name", S),
                            ("epoch", S), ("version", S), ("release", S),
                            ("provides", STRINGS), ("requires", STRINGS)),
}

CATALOG = _struct(*_key_fields(), ("fullname", S), ("sha1", S))
JOURNAL = _struct(("publish_id", L), ("action", S), *_key_fields(), ("fullname", S),
                  ("sha1", S))
HEADER = _struct(("name", S), ("epoch", S), ("version", S), ("release", S),
                 ("provides", STRINGS), ("requires", STRINGS))
#: A package index row: its catalog row followed by the header fields.
INDEX = StructType(CATALOG.fields + HEADER.fields)
SOURCE_REFS = _struct(("build_id", L), ("path", S), ("sha1", S), ("error", S))
TOKENS = _struct(("publish_id", L), ("arch", S), ("op", S), ("pos", I), ("token", S),
                 ("valid", B))
