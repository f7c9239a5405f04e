"""Catalog, store, journal and build audits. Each is one or two partial
aggregations or anti joins, so a hot key is combined map-side before any
shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pkgvault.functions import credential_host, normalize_repo_url
from pkgvault.operators.builds import credential_urls
from pkgvault.operators.publish import DEBUG_MARKER, DEBUG_SPLIT_PLATFORM, distinct_catalog
from pkgvault.schemas import CATALOG_COLUMNS
from pkgvault.sources.change_lists import added_tokens
from pkgvault.sources.store_responses import classify_responses


def orphan_catalog_rows(catalog: DataFrame, store: DataFrame) -> DataFrame:
    """Catalog rows that cannot be re-indexed or restored: no hash
    (``no_hash``) or a hash the store does not hold (``unknown_hash``)."""
    rows = distinct_catalog(catalog)
    no_hash = rows.where(F.col("sha1").isNull()).withColumn("reason", F.lit("no_hash"))
    unknown = (rows.where(F.col("sha1").isNotNull())
               .join(store.select("sha1"), "sha1", "left_anti")
               .select(*CATALOG_COLUMNS)
               .withColumn("reason", F.lit("unknown_hash")))
    return no_hash.unionByName(unknown)


def unreferenced_blobs(store: DataFrame, catalog: DataFrame, journal: DataFrame,
                       change_lists: DataFrame) -> DataFrame:
    """Blobs no catalog row, journal row or pending addition references."""
    refs = (catalog.select("sha1")
            .unionByName(journal.select("sha1"))
            .unionByName(added_tokens(change_lists).select(F.col("token").alias("sha1")))
            .where(F.col("sha1").isNotNull())
            # combined map-side; the shuffle it needs is the one the anti join uses
            .distinct())
    return (store.join(refs, "sha1", "left_anti")
            .select("sha1", "fullname", "size_bytes", "uploaded_at"))


def duplicate_content(catalog: DataFrame) -> DataFrame:
    """Hashes published under at least two file names anywhere."""
    rows = distinct_catalog(catalog).where(F.col("sha1").isNotNull())
    return (rows.groupBy("sha1")
            .agg(F.count_distinct("fullname").alias("n_names"),
                 F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_names") >= 2))


def name_conflicts(catalog: DataFrame) -> DataFrame:
    """File names with different content across repositories of one tree
    and architecture."""
    rows = distinct_catalog(catalog).where(F.col("sha1").isNotNull())
    return (rows.groupBy("tree", "arch", "fullname")
            .agg(F.count_distinct("sha1").alias("n_hashes"),
                 F.count_distinct("repo", "is_debug", "channel").alias("n_partitions"))
            .where(F.col("n_hashes") >= 2))


def coexisting_versions(index_rows: DataFrame) -> DataFrame:
    """Package names present in one partition under several file names."""
    return (index_rows.groupBy("tree", "repo", "is_debug", "arch", "channel", "name")
            .agg(F.array_sort(F.collect_set("fullname")).alias("fullnames"))
            .withColumn("n_files", F.size("fullnames").cast("long"))
            .where(F.col("n_files") >= 2)
            .select("tree", "repo", "is_debug", "arch", "channel", "name", "n_files",
                    "fullnames"))


def debug_split_audit(index_rows: DataFrame,
                      debug_tree: str = DEBUG_SPLIT_PLATFORM) -> DataFrame:
    """Indexed packages placed against their tree's debug-split rule."""
    expected = ((F.col("tree") == debug_tree) & (F.col("channel") != "testing")
                & F.coalesce(F.col("name").contains(DEBUG_MARKER), F.lit(False)))
    return (index_rows.withColumn("expected", expected)
            .where(F.col("is_debug") != F.col("expected"))
            .select(*CATALOG_COLUMNS[:-1],
                    F.when(F.col("expected"), F.lit("debug_in_main"))
                     .otherwise(F.lit("main_in_debug")).alias("problem")))


def testing_overlap(catalog: DataFrame) -> DataFrame:
    """Main ``testing`` rows whose identical file (same name and hash) is
    already in ``release`` or ``updates`` of the same repository."""
    rows = distinct_catalog(catalog)
    key = ["tree", "repo", "arch", "fullname", "sha1"]
    published = (rows.where(F.col("channel").isin("release", "updates")
                            & F.col("sha1").isNotNull())
                 .groupBy(*key)
                 .agg(F.max(F.col("channel") == "updates").alias("in_updates")))
    testing = rows.where((F.col("channel") == "testing") & ~F.col("is_debug"))
    return (testing.join(published, key)
            .select("tree", "repo", "arch", "fullname",
                    F.when(F.col("in_updates"), F.lit("updates"))
                     .otherwise(F.lit("release")).alias("in_channel")))


def credential_leaks(builds: DataFrame, media: DataFrame) -> DataFrame:
    """URLs carrying credentials per source (``git`` or ``media``) and host."""
    urls = credential_urls(builds, media).withColumn("host", credential_host("url"))
    return (urls.groupBy("source", "host")
            .agg(F.count(F.lit(1)).alias("n_urls"),
                 F.count_distinct("build_id").alias("n_builds")))


def matched_media(media: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Media rows joined to the partition whose endpoint URL they name
    (user information and one trailing ``/`` ignored on both sides)."""
    eps = endpoints.select("tree", "repo", "is_debug", "arch", "channel",
                           normalize_repo_url("url").alias("norm_url"))
    return (media.select("build_id", "pos", normalize_repo_url("url").alias("norm_url"))
            .join(eps, "norm_url"))


def endpoint_coverage(media: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Media entries that point at no published repository partition."""
    eps = endpoints.select(normalize_repo_url("url").alias("norm_url")).distinct()
    return (media.withColumn("norm_url", normalize_repo_url("url"))
            .join(eps, "norm_url", "left_anti")
            .select("build_id", "pos", "name", "url")
            .dropDuplicates(["build_id", "pos"]))


def late_change_lists(change_lists: DataFrame, requests: DataFrame,
                      allowed_delay_seconds: int = 3600) -> DataFrame:
    """Lists received later than their request plus the allowed delay."""
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("requested_at"))
                    / F.lit(1_000_000)).cast("long")
    return (change_lists.select("publish_id", "arch", "kind", "received_at").distinct()
            .join(requests.select("publish_id", "requested_at"), "publish_id")
            .withColumn("delay_seconds", delay)
            .where(F.unix_micros("received_at")
                   > F.unix_micros("requested_at") + F.lit(allowed_delay_seconds * 1_000_000))
            .select("publish_id", "arch", "kind", "received_at", "delay_seconds"))


def utc_month_start(ts) -> F.Column:
    """First instant (UTC) of the month of ``ts``, whatever the session zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
    first = F.make_date(F.year(day), F.month(day), F.lit(1))
    return F.timestamp_seconds(F.unix_date(first).cast("long") * F.lit(86_400))


def utc_day(ts) -> F.Column:
    """Calendar day (UTC) of ``ts``, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts) -> F.Column:
    """``ts`` truncated to the UTC hour."""
    hour = F.floor(F.unix_micros(ts) / F.lit(3_600_000_000))
    return F.timestamp_micros(hour * F.lit(3_600_000_000))


def journal_monthly_activity(journal: DataFrame) -> DataFrame:
    """Monthly counts of journal rows and publishes per tree and action."""
    return (journal.distinct()
            .withColumn("month", utc_month_start("logged_at"))
            .groupBy("month", "tree", "action")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("publish_id").alias("n_publishes")))


def repo_growth_monthly(journal: DataFrame, store: DataFrame) -> DataFrame:
    """Per repository ``(tree, repo)`` and UTC month of the journal: files
    added and dropped (replaced or removed) and their bytes, sized through
    the store, with the net change; hashes the store does not size count in
    ``n_unsized``. Distinct journal rows; one aggregation combined map-side
    after a join on the hash."""
    rows = (journal.distinct()
            .withColumn("month", utc_month_start("logged_at"))
            .join(store.select("sha1", "size_bytes"), "sha1", "left"))
    added = F.col("action") == "added"
    dropped = F.col("action").isin("replaced", "removed")
    size = F.coalesce(F.col("size_bytes"), F.lit(0))
    return (rows.groupBy("tree", "repo", "month")
            .agg(F.count_if(added).alias("n_added"),
                 F.count_if(dropped).alias("n_dropped"),
                 F.sum(F.when(added, size).otherwise(0)).cast("long").alias("bytes_added"),
                 F.sum(F.when(dropped, size).otherwise(0)).cast("long").alias("bytes_dropped"),
                 F.count_if(F.col("size_bytes").isNull()).alias("n_unsized"))
            .withColumn("net_bytes", F.col("bytes_added") - F.col("bytes_dropped")))


def store_lookup_status(responses: DataFrame) -> DataFrame:
    """Latest known store state per hash, with lookup and failure counts.

    The latest response wins, ignoring ``invalid`` ones when any other
    exists; ties prefer ``found`` over ``missing``, then the smallest name.
    """
    rows = classify_responses(responses)
    return lookup_status_from_states(rows)


def lookup_status_from_states(rows: DataFrame) -> DataFrame:
    """:func:`store_lookup_status` over rows that already carry ``state``."""
    rank = F.when(F.col("state") == "found", F.lit(0)).otherwise(F.lit(1))
    order = F.struct((-F.unix_micros("fetched_at")).alias("t"), rank.alias("r"),
                     F.col("fullname").alias("f"))
    pick = F.struct(F.col("state").alias("state"), F.col("fullname").alias("fullname"))
    valid = F.col("state") != "invalid"
    agg = rows.groupBy("sha1").agg(
        F.count(F.lit(1)).alias("n_lookups"),
        F.count_if(~valid).alias("n_invalid"),
        F.min_by(pick, F.when(valid, order)).alias("best_valid"),
        F.min_by(pick, order).alias("best_any"))
    last = F.coalesce(F.col("best_valid"), F.col("best_any"))
    return agg.select("sha1", "n_lookups", "n_invalid",
                      last["state"].alias("last_state"),
                      last["fullname"].alias("last_fullname"))


def rebuild_flips(outcomes: DataFrame) -> DataFrame:
    """Commits built more than once with disagreeing outcomes."""
    latest = F.max_by("outcome", F.struct("started_at", "build_id"))
    return (outcomes.groupBy("git_url", "commit_hash")
            .agg(F.count(F.lit(1)).alias("n_builds"),
                 F.count_distinct("outcome").alias("n_outcomes"),
                 latest.alias("last_outcome"))
            .where((F.col("n_builds") >= 2) & (F.col("n_outcomes") >= 2)))


def build_success_rates(outcomes: DataFrame) -> DataFrame:
    """Share of builds per outcome within each platform and architecture.

    The window runs over the aggregated counts, a few rows per group."""
    counts = (outcomes.groupBy("platform", "arch", "outcome")
              .agg(F.count(F.lit(1)).alias("n_builds")))
    total = F.sum("n_builds").over(Window.partitionBy("platform", "arch"))
    return counts.withColumn("share", F.col("n_builds") / total)
