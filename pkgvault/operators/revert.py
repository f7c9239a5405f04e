"""Undoing publishes from the journal alone.

Undoing one publish deletes the rows it added, then restores the rows it
removed or replaced with their old content. Each undo overwrites a touched
key completely (absent, or old content), so when several publishes are undone
latest first, a key ends as the *last undone* publish touching it left it:
the earliest of them. That lets a whole set of publishes be undone with one
aggregation per key instead of one pass per publish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgvault.operators.publish import ADDED, distinct_catalog
from pkgvault.schemas import CATALOG_COLUMNS, CATALOG_KEY, GROUP_KEY


def latest_per_target(journal: DataFrame) -> DataFrame:
    """Publishes that are the latest (by ``logged_at``, then id) to touch
    their ``(tree, repo, arch, channel)``: those that may be undone safely."""
    latest = F.max_by("publish_id", F.struct("logged_at", "publish_id"))
    return (journal.groupBy(*GROUP_KEY).agg(latest.alias("publish_id"))
            .select("publish_id").distinct())


def failed_publishes(index_results: DataFrame) -> DataFrame:
    """Publishes with at least one non-zero recorded index result."""
    return (index_results.where(F.col("code").isNotNull() & (F.col("code") != 0))
            .select("publish_id").distinct())


def revert_changes(catalog: DataFrame, journal: DataFrame,
                   publishes: DataFrame | None = None) -> DataFrame:
    """The catalog with the chosen publishes undone, latest first.

    ``publishes`` holds a ``publish_id`` column; by default every publish
    that is the latest to touch its target. Publishes are ordered by their
    latest ``logged_at``, then id.
    """
    if publishes is None:
        publishes = latest_per_target(journal)
    chosen = journal.join(publishes.select("publish_id").distinct(), "publish_id",
                          "left_semi")
    # order of undo: latest first; the earliest undone publish acts last
    rank = chosen.groupBy("publish_id").agg(F.max("logged_at").alias("t_publish"))
    rows = chosen.join(rank, "publish_id")
    restores = F.col("action") != ADDED
    per_publish = (rows.groupBy(*CATALOG_KEY, "publish_id", "t_publish")
                   .agg(F.max(restores).alias("restores"),
                        F.min_by(F.when(restores, F.col("sha1")),
                                 F.when(restores, F.col("logged_at"))).alias("old_sha1")))
    effect = F.min_by(F.struct("restores", "old_sha1"), F.struct("t_publish", "publish_id"))
    final = (per_publish.groupBy(*CATALOG_KEY).agg(effect.alias("e")))
    touched = final.select(*CATALOG_KEY)
    restored = (final.where(F.col("e.restores"))
                .select(*CATALOG_KEY, F.col("e.old_sha1").alias("sha1")))
    return (distinct_catalog(catalog).join(touched, CATALOG_KEY, "left_anti")
            .unionByName(restored)
            .select(*CATALOG_COLUMNS))


def rollback_failed(catalog: DataFrame, journal: DataFrame, index_results: DataFrame,
                    already_reverted: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Undo every publish whose re-indexing failed.

    Returns ``(restored_catalog, reverted_ids)``. Publishes listed in
    ``already_reverted`` are skipped, so rolling back twice is a no-op.
    """
    failed = failed_publishes(index_results)
    if already_reverted is not None:
        failed = failed.join(already_reverted.select("publish_id"), "publish_id",
                             "left_anti")
    return revert_changes(catalog, journal, failed), failed


def snapshot_at(catalog: DataFrame, journal: DataFrame, t) -> DataFrame:
    """The catalog as it stood at time ``t``: undo every publish whose
    earliest journal row is later than ``t``, latest first."""
    starts = journal.groupBy("publish_id").agg(F.min("logged_at").alias("t_first"))
    later = starts.where(F.col("t_first") > F.lit(t).cast("timestamp"))
    return revert_changes(catalog, journal, later)
