"""Package indexes: the per-partition list of package files with their header
fields, its comparable summary, and its incremental refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pkgvault.functions import index_term, is_package_file
from pkgvault.operators.publish import distinct_catalog
from pkgvault.schemas import CATALOG_COLUMNS, CATALOG_KEY, PARTITION_KEY
from pkgvault.session import stored

#: Header columns an index row carries from the store.
HEADER_COLUMNS = ["name", "epoch", "version", "release", "provides", "requires"]
INDEX_COLUMNS = CATALOG_COLUMNS + HEADER_COLUMNS


def _with_headers(packages: DataFrame, store: DataFrame) -> DataFrame:
    """The distinct ``packages`` that the store holds. Dealt out by hash, copies meet
    where the headers do: one shuffle serves both."""
    headers = store.select("sha1", *HEADER_COLUMNS)
    return distinct_catalog(packages.repartition("sha1")).join(headers, "sha1").select(*INDEX_COLUMNS)


def _package_files(catalog: DataFrame) -> DataFrame:
    return catalog.where(is_package_file("fullname") & F.col("sha1").isNotNull())


def build_index_rows(catalog: DataFrame, store: DataFrame) -> DataFrame:
    """The full index: one row per distinct catalog package file (``.rpm``)
    whose content is in the store, with its header fields. Files without a
    hash, with an unknown hash, or that are not packages are left out."""
    return _with_headers(_package_files(catalog), store)


def summarize_index(index_rows: DataFrame) -> DataFrame:
    """Per partition: package count and an order-independent checksum
    (XOR of :func:`pkgvault.functions.index_term` over rows)."""
    return (index_rows.groupBy(*PARTITION_KEY)
            .agg(F.count(F.lit(1)).alias("n_packages"),
                 F.bit_xor(index_term("fullname", "sha1")).alias("checksum")))


def build_index(catalog: DataFrame, store: DataFrame) -> DataFrame:
    """Summary of the full index of every partition."""
    return summarize_index(build_index_rows(catalog, store))


def refresh_index(old_index: DataFrame, new_catalog: DataFrame, store: DataFrame,
                  touched: DataFrame) -> DataFrame:
    """Bring an index up to date with a changed catalog.

    ``touched`` lists partitions (``PARTITION_KEY`` plus ``mode``) changed
    since ``old_index`` was built. In ``update`` partitions unchanged rows
    are reused, vanished rows dropped, and headers are looked up only for
    new rows; ``full`` partitions are rebuilt from the store; every other
    partition passes through. The result equals a full rebuild as long as
    ``touched`` covers every changed partition.
    """
    modes = stored(touched.groupBy(*PARTITION_KEY).agg(F.max(F.col("mode") == "full").alias("full")))
    standing = (old_index.join(modes, PARTITION_KEY, "left")
                .where("full is null or (not full and sha1 is not null)"))
    packages = _package_files(new_catalog).join(modes, PARTITION_KEY)
    # Only keys are compared, and only in ``update`` partitions; the old rows and their
    # headers stay where they are unless many of them vanished.
    changes = stored(
        distinct_catalog(packages.where("not full")).withColumn("is_new", F.lit(True))
        .join(standing.where("not full").select(*CATALOG_COLUMNS, F.lit(True).alias("is_old")), CATALOG_COLUMNS, "full")
        .where("is_new is null or is_old is null").select(*CATALOG_COLUMNS, "is_new"))
    kept = standing.join(changes.where("is_new is null").select(*CATALOG_COLUMNS), CATALOG_COLUMNS, "left_anti")
    added = packages.where("full").select(*CATALOG_COLUMNS).unionByName(
        changes.where("is_new").select(*CATALOG_COLUMNS))
    return kept.select(*INDEX_COLUMNS).unionByName(_with_headers(added, store))


def partitions_to_index(touched: DataFrame, stored_index: DataFrame,
                        catalog: DataFrame) -> DataFrame:
    """The partitions to bring up to date in ``stored_index``: those of ``touched``,
    or every partition of ``catalog`` in ``full`` mode if nothing is stored yet."""
    if stored_index.isEmpty():
        return catalog.select(*PARTITION_KEY).distinct().withColumn("mode", F.lit("full"))
    return touched.select(*PARTITION_KEY, "mode")


def read_group_files(spark: SparkSession, root: str) -> DataFrame:
    """Package groups of every platform's group file as ``tree, group_id, name``.

    Files live under ``<root>/tree=<tree>/``; each holds ``<group>`` elements
    (``<group><id>…</id><packagelist><packagereq>name</packagereq>…``), read
    as rows by the XML source, so a large file is split across tasks.
    """
    groups = (spark.read.format("xml").option("rowTag", "group")
              .schema("id string, packagelist struct<packagereq: array<string>>, tree string")
              .load(root))
    return (groups.select("tree", F.col("id").alias("group_id"),
                          F.explode("packagelist.packagereq").alias("name"))
            .where(F.col("name").isNotNull())
            .select("tree", "group_id", F.trim("name").alias("name"))
            .distinct())


def attach_groups(index_rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Index rows with ``group_ids``: the sorted groups listing the package
    name in the group file of the row's tree; ungrouped packages get ``[]``.

    ``groups`` holds ``tree, group_id, name``.
    """
    per_name = (groups.groupBy("tree", "name")
                .agg(F.array_sort(F.collect_set("group_id")).alias("group_ids")))
    return (index_rows.join(per_name, ["tree", "name"], "left")
            .withColumn("group_ids",
                        F.coalesce("group_ids", F.array().cast("array<string>")))
            .select(*INDEX_COLUMNS, "group_ids"))


def resign_worklist(catalog: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Published packages due for re-signing in the chosen ``(tree, repo)``
    pairs (default: all): package files with a hash in ``release`` and
    ``updates``, main and debug, never ``testing``."""
    rows = distinct_catalog(catalog).where(
        F.col("channel").isin("release", "updates")
        & is_package_file("fullname") & F.col("sha1").isNotNull())
    if pairs is not None:
        rows = rows.join(pairs.select("tree", "repo").distinct(), ["tree", "repo"],
                         "left_semi")
    return rows.select(*CATALOG_COLUMNS)


def resign_backlog(catalog: DataFrame, pairs: DataFrame | None = None,
                   as_of: dt.datetime | None = None) -> DataFrame:
    """Packages due for re-signing with their age in whole days at ``as_of``
    (default: the latest listing) and their ``position`` in the backlog of
    their tree, repository and channel, the oldest first.

    Packages listed at the same instant share a position. Positions add up the
    packages of earlier days, of earlier seconds of the day and of earlier instants
    of the second, so no task orders more than a day's seconds or a second's
    instants, however many packages one repository has.
    """
    latest = F.lit(as_of) if as_of else catalog.select(F.max("listed_at")).scalar()
    listed = catalog.groupBy(*CATALOG_COLUMNS).agg(F.min("listed_at").alias("listed_at"))
    due = (resign_worklist(catalog, pairs).join(listed, CATALOG_COLUMNS)
           .withColumn("as_of", latest).where(F.col("listed_at") <= F.col("as_of")))
    queue = ["tree", "repo", "channel"]
    second = F.unix_seconds("listed_at")
    places = (due.groupBy(*queue, "listed_at").agg(F.count(F.lit(1)).alias("n"))
              .select(*queue, F.floor(second / F.lit(86_400)).alias("day"),
                      second.alias("second"), "listed_at", "n")
              .withColumn("position", F.lit(1).cast("long")))
    for within, step in ((queue, "day"), ([*queue, "day"], "second"),
                         ([*queue, "day", "second"], "listed_at")):
        places = (places.join(_count_before(places, within, step), [*within, step])
                  .withColumn("position", F.col("position") + F.col("before")).drop("before"))
    age = F.floor((F.unix_micros("as_of") - F.unix_micros("listed_at")) / F.lit(86_400_000_000))
    return due.join(places.select(*queue, "listed_at", "position"), [*queue, "listed_at"]).select(
        *CATALOG_COLUMNS, "listed_at", age.cast("long").alias("age_days"), "position")


def _count_before(counts: DataFrame, within: list[str], step: str) -> DataFrame:
    """``before``: the sum of ``n`` over smaller values of ``step`` in the same ``within``."""
    earlier = Window.partitionBy(*within).orderBy(step).rowsBetween(Window.unboundedPreceding, -1)
    return (counts.groupBy(*within, step).agg(F.sum("n").alias("n"))
            .select(*within, step, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))


def index_drift(stored: DataFrame, catalog: DataFrame, store: DataFrame) -> DataFrame:
    """Partitions whose stored index differs from a full rebuild of the catalog,
    with package count and checksum of both; a side without rows has zeros."""
    was = summarize_index(stored).withColumnsRenamed(
        {"n_packages": "stored_packages", "checksum": "stored_checksum"})
    now = build_index(catalog, store).withColumnsRenamed(
        {"n_packages": "rebuilt_packages", "checksum": "rebuilt_checksum"})
    return (was.join(now, PARTITION_KEY, "full").fillna(0)
            .where("stored_packages <> rebuilt_packages or stored_checksum <> rebuilt_checksum"))


def index_differences(stored: DataFrame, catalog: DataFrame, store: DataFrame) -> DataFrame:
    """Every file that only one of the stored index and a full rebuild holds, or that
    both hold with different content: ``stored_sha1`` and ``rebuilt_sha1``, null on
    the side that lacks the file.

    Header fields are not compared, so the rebuild needs no headers from the store,
    only the hashes it holds. Each side is shuffled once, by partition and name.
    """
    packages = distinct_catalog(catalog).where(is_package_file("fullname"))
    rebuilt = packages.join(store.select("sha1"), "sha1", "left_semi").select(
        *CATALOG_KEY, F.col("sha1").alias("rebuilt_sha1"))
    return (stored.select(*CATALOG_KEY, F.col("sha1").alias("stored_sha1"))
            .join(rebuilt, CATALOG_KEY, "full").where("not stored_sha1 <=> rebuilt_sha1")
            .select(*CATALOG_KEY, "stored_sha1", "rebuilt_sha1"))


__all__ = ["CATALOG_KEY", "HEADER_COLUMNS", "INDEX_COLUMNS", "attach_groups",
           "build_index", "build_index_rows", "index_differences", "index_drift",
           "partitions_to_index", "read_group_files", "refresh_index", "resign_backlog", "resign_worklist", "summarize_index"]
