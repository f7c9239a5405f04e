"""Change lists: per publish and architecture, a list of hashes to add (``new``)
and a list of file names to remove (``old``), separated by any white space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pkgvault.functions import is_hex_sha1, list_tokens

#: Layout of raw list files: ``<root>/<publish_id>/<kind>.<arch>.list``.
LIST_FILE_PATTERN = r"/([0-9]+)/(new|old)\.([^/.]+)\.list$"


def read_list_files(spark: SparkSession, root: str) -> DataFrame:
    """Read raw list files under ``root`` into the ``change_lists`` table shape.

    Each file becomes one row: publish id, kind and architecture come from
    the path, the body is the whole text, and ``received_at`` is the file's
    modification time. Zero-byte files yield no row, which matches their
    meaning: an empty list changes nothing.
    """
    raw = (spark.read.schema(StructType([StructField("value", StringType())]))
           .option("recursiveFileLookup", True)
           .option("pathGlobFilter", "*.list")
           .text(root, wholetext=True))
    path = F.col("_metadata.file_path")
    return raw.select(
        F.regexp_extract(path, LIST_FILE_PATTERN, 1).cast("long").alias("publish_id"),
        F.regexp_extract(path, LIST_FILE_PATTERN, 3).alias("arch"),
        F.regexp_extract(path, LIST_FILE_PATTERN, 2).alias("kind"),
        F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").alias("received_at"),
    )


def write_draft_lists(tokens: DataFrame, path: str, keys: list[str]) -> None:
    """Write the ``token`` column as list text, one token a line, in one folder per
    combination of ``keys``. A long list becomes several files of its folder."""
    (tokens.select(*keys, "token").distinct().hint("rebalance", *keys)
     .write.mode("errorifexists").partitionBy(*keys).text(path))


def distinct_lists(change_lists: DataFrame) -> DataFrame:
    """One row per list file: repeated deliveries of the same file count once."""
    return (change_lists
            .select("publish_id", "arch", "kind", "body")
            .dropDuplicates(["publish_id", "arch", "kind", "body"]))


def scan_change_lists(change_lists: DataFrame) -> DataFrame:
    """One row per token: publish, architecture, operation, position, validity.

    ``op`` is ``add`` for ``new`` lists (tokens are content hashes) and
    ``remove`` for ``old`` lists (tokens are file names). ``pos`` is the
    0-based token position in its list. An ``add`` token that is not exactly
    40 lower-case hex digits is kept with ``valid`` false, so callers can
    quarantine it with its origin. Blank lists give no rows.
    """
    return list_tokens_of(distinct_lists(change_lists))


def list_tokens_of(lists: DataFrame) -> DataFrame:
    """Tokens of already de-duplicated list rows (see :func:`scan_change_lists`)."""
    exploded = lists.select(
        "publish_id", "arch",
        F.when(F.col("kind") == "new", F.lit("add"))
         .when(F.col("kind") == "old", F.lit("remove")).alias("op"),
        F.posexplode(list_tokens("body")).alias("pos", "token"),
    )
    return (exploded
            .where(F.col("op").isNotNull())
            .select("publish_id", "arch", "op", F.col("pos").cast("int").alias("pos"),
                    "token",
                    ((F.col("op") == "remove") | is_hex_sha1("token")).alias("valid")))


def added_tokens(change_lists: DataFrame) -> DataFrame:
    """Tokens of ``new`` lists: ``publish_id, arch, pos, token``."""
    return (scan_change_lists(change_lists.where(F.col("kind") == "new"))
            .select("publish_id", "arch", "pos", "token"))


def removed_tokens(change_lists: DataFrame) -> DataFrame:
    """Tokens of ``old`` lists: ``publish_id, arch, pos, token``."""
    return (scan_change_lists(change_lists.where(F.col("kind") == "old"))
            .select("publish_id", "arch", "pos", "token"))


def quarantine(tokens: DataFrame) -> DataFrame:
    """Invalid hash tokens with their origin (publish, architecture, position)."""
    return tokens.where(~F.col("valid"))
