"""One job per named query: each takes ``(spark, tables_dir)``, reads the
tables it needs from ``tables_dir`` (``<name>.parquet`` each) with explicit
schemas, and returns the result DataFrame without collecting it.

Jobs that must write (new catalogs, journals, manifests, worklists) write
under a fresh folder inside the session's checkpoint directory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pkgvault.operators import audits as A
from pkgvault.operators import builds as B
from pkgvault.operators import deps as D
from pkgvault.operators import failures as Y
from pkgvault.operators import index as X
from pkgvault.operators import model as M
from pkgvault.operators import projects as J
from pkgvault.operators import publish as P
from pkgvault.operators import revert as R
from pkgvault.operators import sketches as S
from pkgvault.plans import entrypoints as E
from pkgvault.schemas import GROUP_KEY
from pkgvault.session import cut_lineage, fresh_path
from pkgvault.sources import Tables
from pkgvault.sources import change_lists as C
from pkgvault.sources.files import read_catalog, write_catalog
from pkgvault.sources.manifests import parse_source_manifests as parse_manifests
from pkgvault.sources.rpm_headers import extract_headers as parse_headers
from pkgvault.sources.store_responses import parse_store_responses as parse_responses

#: Point in time the snapshot job rebuilds by default.
SNAPSHOT_AT = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
#: Base URL under which container repositories are advertised.
CONTAINER_BASE_URL = "http://mirror.example.test"


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# --- publish -----------------------------------------------------------------

def _gated(t: Tables) -> DataFrame:
    return P.admit_publishes(t.publish_requests, t.change_lists, t.blob_store)


def route_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target, channel, debug split and signing per publish request."""
    return P.route_channel(_t(spark, tables_dir).publish_requests).select(
        "publish_id", "tree", "repo", "channel", "use_debug", "sign", "is_container",
        "regenerate")


def route_debug(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Added hashes resolved to packages and routed to debug or main."""
    t = _t(spark, tables_dir)
    return P.route_debug(t.publish_requests, t.change_lists, t.blob_store)


def missing_artifacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every added hash the store lacks."""
    t = _t(spark, tables_dir)
    return P.missing_artifacts(t.change_lists, t.blob_store)


def admit_publishes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The publish gate's verdict per request."""
    return _gated(_t(spark, tables_dir)).select("publish_id", "n_missing", "verdict")


def resolve_additions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named catalog rows added by admitted publishes."""
    t = _t(spark, tables_dir)
    return (P.resolve_additions(_gated(t), t.change_lists, t.blob_store)
            .select("publish_id", "tree", "repo", "is_debug", "arch", "channel",
                    "fullname", "sha1", "name"))


def retire_packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live catalog rows removed by admitted publishes."""
    t = _t(spark, tables_dir)
    return P.retire_packages(_gated(t), t.change_lists, t.repo_catalog)


def _applied(t: Tables) -> tuple[DataFrame, DataFrame]:
    return P.apply_changes(t.repo_catalog, _gated(t), t.change_lists, t.blob_store)


def apply_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog after every admitted publish, written to a new location
    together with its journal."""
    t = _t(spark, tables_dir)
    out = fresh_path(spark, "apply_changes")
    _, new_catalog, _ = E.apply_and_store(spark, t.publish_requests, t.change_lists,
                                          t.blob_store, t.repo_catalog, out)
    return new_catalog


def apply_journal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journal of removed, replaced and added rows of the admitted publishes."""
    return _applied(_t(spark, tables_dir))[1]


def catalog_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packages per architecture, channel and debug flag after the pending
    publishes apply."""
    new_catalog, _ = _applied(_t(spark, tables_dir))
    return (new_catalog.groupBy("arch", "channel", "is_debug")
            .agg(F.count(F.lit(1)).alias("n_packages")))


def publish_size_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes each admitted publish adds to and drops from each
    partition, for mirror capacity planning before the batch runs."""
    t = _t(spark, tables_dir)
    _, journal = _applied(t)
    return P.publish_size_delta(journal, t.blob_store)


def publish_cost_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending publishes that change a repository by more bytes than its
    past publishes usually do."""
    t = _t(spark, tables_dir)
    _, journal = _applied(t)
    return P.publish_cost_outliers(P.publish_size_delta(journal, t.blob_store),
                                   t.publish_journal, t.blob_store)


def touched_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions each admitted publish must re-index, and how."""
    t = _t(spark, tables_dir)
    return P.touched_partitions(_gated(t), t.change_lists, t.repo_catalog)


def container_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Endpoints advertised for admitted container publishes."""
    t = _t(spark, tables_dir)
    return P.container_view(_gated(t), t.change_lists, CONTAINER_BASE_URL)


def publish_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exit code per earlier publish from its index results."""
    return P.publish_outcomes(_t(spark, tables_dir).index_results)


def publish_batch_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes competing for one target within an hour."""
    return P.publish_batch_conflicts(_t(spark, tables_dir).publish_requests)


def publish_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The publish entry point over all requests; returns the report."""
    t = _t(spark, tables_dir)
    out = fresh_path(spark, "publish_run")
    return E.publish_run(spark, t.publish_requests, t.change_lists, t.blob_store,
                         t.repo_catalog, out, stored_index=t.stored_index)["report"]


def reindex_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored index brought up to date with the pending batch."""
    t = _t(spark, tables_dir)
    return E.publish_run(spark, t.publish_requests, t.change_lists, t.blob_store, t.repo_catalog,
                         fresh_path(spark, "reindex_run"), stored_index=t.stored_index)["index"]


def promotion_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Testing packages that can be released together, and what keeps back the rest."""
    return E.promotion_run(spark, _index_rows(_t(spark, tables_dir)), fresh_path(spark, "promotion_run"))


def retire_superseded_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Package files that a newer version in their partition supersedes."""
    return E.retire_superseded_run(spark, _index_rows(_t(spark, tables_dir)),
                                   fresh_path(spark, "retire_superseded_run"))


# --- undo --------------------------------------------------------------------

def revert_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog with the latest publish of every target undone."""
    t = _t(spark, tables_dir)
    return R.revert_changes(t.repo_catalog, t.publish_journal)


def rollback_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog with every publish whose re-indexing failed undone."""
    t = _t(spark, tables_dir)
    out = fresh_path(spark, "rollback_run")
    return E.rollback_run(spark, t.repo_catalog, t.publish_journal, t.index_results, out)


def catalog_snapshot_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog as it stood at :data:`SNAPSHOT_AT`."""
    t = _t(spark, tables_dir)
    return R.snapshot_at(t.repo_catalog, t.publish_journal, SNAPSHOT_AT)


def catalog_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct catalog stored partitioned and read back."""
    t = _t(spark, tables_dir)
    path = fresh_path(spark, "catalog")
    write_catalog(P.distinct_catalog(t.repo_catalog), path)
    return read_catalog(spark, path)


def resign_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packages due for re-signing in every repository."""
    t = _t(spark, tables_dir)
    return E.resign_run(spark, t.repo_catalog, fresh_path(spark, "resign_run"))


# --- index -------------------------------------------------------------------

def _index_rows(t: Tables) -> DataFrame:
    return X.build_index_rows(t.repo_catalog, t.blob_store)


def build_index_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full package index of every partition."""
    return _index_rows(_t(spark, tables_dir))


def build_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Package count and checksum per partition."""
    return X.summarize_index(_index_rows(_t(spark, tables_dir)))


def refresh_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index refreshed incrementally after the admitted publishes."""
    t = _t(spark, tables_dir)
    gated = _gated(t)
    new_catalog, _ = P.apply_changes(t.repo_catalog, gated, t.change_lists, t.blob_store)
    touched = P.touched_partitions(gated, t.change_lists, t.repo_catalog)
    return X.refresh_index(_index_rows(t), new_catalog, t.blob_store, touched)


# --- audits ------------------------------------------------------------------

def orphan_catalog_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows with no or an unknown content hash."""
    t = _t(spark, tables_dir)
    return A.orphan_catalog_rows(t.repo_catalog, t.blob_store)


def unreferenced_blobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store blobs nothing references."""
    t = _t(spark, tables_dir)
    return A.unreferenced_blobs(t.blob_store, t.repo_catalog, t.publish_journal,
                                t.change_lists)


def duplicate_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashes published under several file names."""
    return A.duplicate_content(_t(spark, tables_dir).repo_catalog)


def name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File names with different content within one tree and architecture."""
    return A.name_conflicts(_t(spark, tables_dir).repo_catalog)


def coexisting_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packages present under several file names in one partition."""
    return A.coexisting_versions(_index_rows(_t(spark, tables_dir)))


def debug_split_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indexed packages on the wrong side of the debug split."""
    return A.debug_split_audit(_index_rows(_t(spark, tables_dir)))


def testing_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Testing packages already published unchanged."""
    return A.testing_overlap(_t(spark, tables_dir).repo_catalog)


def store_lookup_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest store state per looked-up hash."""
    return A.store_lookup_status(_t(spark, tables_dir).store_responses)


def late_change_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lists received more than an hour after their request."""
    t = _t(spark, tables_dir)
    return A.late_change_lists(t.change_lists, t.publish_requests)


def journal_monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly journal volume per tree and action."""
    return A.journal_monthly_activity(_t(spark, tables_dir).publish_journal)


def repo_growth_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly files and bytes each repository gained and dropped."""
    t = _t(spark, tables_dir)
    return A.repo_growth_monthly(t.publish_journal, t.blob_store)


def credential_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs with credentials per source and host."""
    t = _t(spark, tables_dir)
    return A.credential_leaks(t.build_runs, t.build_media)


def endpoint_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build media entries that reach no published partition."""
    t = _t(spark, tables_dir)
    return A.endpoint_coverage(t.build_media, t.repo_endpoints)


# --- dependency graphs -------------------------------------------------------

def dependency_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything each package needs, directly or not, within its group."""
    return D.dependency_closure(_index_rows(_t(spark, tables_dir)))


def dependency_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packages on dependency cycles, grouped by component."""
    return D.find_package_cycles(_index_rows(_t(spark, tables_dir)))


def install_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Install order level of each package within its group."""
    return D.install_levels(_index_rows(_t(spark, tables_dir)))


def visible_packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packages each build can draw on through its media list."""
    t = _t(spark, tables_dir)
    matched = A.matched_media(t.build_media, t.repo_endpoints)
    return D.visible_packages(matched, t.repo_catalog, t.blob_store)


def _delivered(t: Tables) -> DataFrame:
    checks = B.check_single_spec(t.build_runs, t.project_files)
    outcomes = B.build_outcomes(t.build_runs, checks).where(F.col("has_manifest"))
    return (B.delivered_packages(t.build_artifacts)
            .join(outcomes.select("build_id"), "build_id", "left_semi"))


def unmet_requirements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requirements of delivered packages nothing visible provides."""
    t = _t(spark, tables_dir)
    matched = A.matched_media(t.build_media, t.repo_endpoints)
    return D.unmet_requirements(_delivered(t), matched, t.repo_catalog, t.blob_store)


def lost_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requirements nothing meets, and the publish that took the last provider."""
    t = _t(spark, tables_dir)
    return D.lost_providers(_index_rows(t), t.publish_journal, t.blob_store)


def removal_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requirements the pending publishes would leave unmet."""
    t = _t(spark, tables_dir)
    gated = _gated(t)
    new_catalog, _ = P.apply_changes(t.repo_catalog, gated, t.change_lists, t.blob_store)
    groups = P.touched_partitions(gated, t.change_lists, t.repo_catalog).select(*GROUP_KEY)
    before = X.build_index_rows(t.repo_catalog, t.blob_store)
    after = X.build_index_rows(new_catalog, t.blob_store)
    return D.removal_impact(before, after, groups)


# --- sketches and model -------------------------------------------------------

def approx_distinct_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct package names per repository."""
    return S.approx_distinct_names(_index_rows(_t(spark, tables_dir)))


def approx_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of blob size per architecture."""
    return S.approx_size_quantiles(_t(spark, tables_dir).blob_store)


def approx_top_requirements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most required capability names."""
    return S.approx_top_requirements(_t(spark, tables_dir).blob_store)


def approx_repo_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of repositories with largely the same content."""
    return S.approx_repo_similarity(_t(spark, tables_dir).repo_catalog)


def build_failure_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary-stage failure scores of builds from a time-split model."""
    t = _t(spark, tables_dir)
    return M.build_failure_model(t.build_runs, t.project_files)


# --- builds ------------------------------------------------------------------

def check_single_spec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spec-file check per build."""
    t = _t(spark, tables_dir)
    return B.check_single_spec(t.build_runs, t.project_files)


def _outcomes(t: Tables) -> DataFrame:
    return B.build_outcomes(t.build_runs, B.check_single_spec(t.build_runs, t.project_files))


def build_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome and exit code per build."""
    return _outcomes(_t(spark, tables_dir)).select("build_id", "outcome", "exit_code",
                                                   "has_manifest")


def build_success_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of outcomes per platform and architecture."""
    return A.build_success_rates(_outcomes(_t(spark, tables_dir)))


def rebuild_flips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits whose rebuilds disagree."""
    return A.rebuild_flips(_outcomes(_t(spark, tables_dir)))


def _packages(t: Tables) -> DataFrame:
    # Read several times by the jobs below; payloads should be parsed once.
    return cut_lineage(B.delivered_packages(t.build_artifacts))


def draft_updates_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes that bring each project's latest build into testing."""
    t = _t(spark, tables_dir)
    return E.draft_updates_run(spark, _outcomes(t), _packages(t), _index_rows(t), t.repo_catalog,
                               fresh_path(spark, "draft_updates_run"))


def stale_rebuild_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wave in which each project must be rebuilt, if at all."""
    t = _t(spark, tables_dir)
    return J.rebuild_waves(_outcomes(t), _packages(t))


def build_break_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes between a failed build and the last good one of its project."""
    t = _t(spark, tables_dir)
    return J.build_break_suspects(_outcomes(t), _packages(t), A.matched_media(t.build_media, t.repo_endpoints),
                                  t.publish_journal, t.blob_store)


def failure_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed builds by the cause they share with others."""
    t = _t(spark, tables_dir)
    return Y.failure_signatures(_outcomes(t), t.build_artifacts, t.blob_store)


def build_failure_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of days with a steady build failure rate per platform."""
    return Y.build_failure_shifts(_outcomes(_t(spark, tables_dir)))


def extract_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header fields of every package file."""
    return parse_headers(_t(spark, tables_dir).build_artifacts)


def fingerprint_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content address and size of every build artifact."""
    arts = _t(spark, tables_dir).build_artifacts
    return B.fingerprint(arts).select("build_id", "stage", "file_name", "sha1", "size_bytes")


def select_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packages each build delivers."""
    return (B.delivered_packages(_t(spark, tables_dir).build_artifacts)
            .select("build_id", "stage", "file_name", "sha1"))


def export_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON manifest per build, also written as one JSON Lines document
    per build."""
    manifests = B.export_manifests(
        B.delivered_packages(_t(spark, tables_dir).build_artifacts))
    path = fresh_path(spark, "manifests")
    manifests.write.json(path)
    return spark.read.schema("build_id long, json string").json(path)


def collect_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log files of both stages under distinct names."""
    return B.collect_logs(_t(spark, tables_dir).build_artifacts).drop("content")


def redact_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build source URLs with credentials hidden."""
    runs = _t(spark, tables_dir).build_runs
    return B.redact_urls(runs, "git_url", "git_url_redacted").select(
        "build_id", "git_url_redacted", "has_credentials")


def resolve_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project files overlaid with their manifest's sources."""
    t = _t(spark, tables_dir)
    return B.resolve_sources(t.project_files, parse_manifests(t.project_files), t.blob_store)


def build_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The build entry point over all builds."""
    t = _t(spark, tables_dir)
    return E.build_run(spark, t.build_runs, t.project_files, t.build_artifacts,
                       fresh_path(spark, "build_run"))


# --- raw inputs --------------------------------------------------------------

def scan_change_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change lists split into validated tokens."""
    return C.scan_change_lists(_t(spark, tables_dir).change_lists)


def parse_store_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store lookup bodies turned into states and file names."""
    return parse_responses(_t(spark, tables_dir).store_responses)


def parse_source_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source manifests parsed into one row per declared source."""
    return parse_manifests(_t(spark, tables_dir).project_files)


def index_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions whose stored index no longer matches the catalog."""
    t = _t(spark, tables_dir)
    return X.index_drift(t.stored_index, t.repo_catalog, t.blob_store)


def index_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files on which the stored index and a full rebuild disagree."""
    t = _t(spark, tables_dir)
    return X.index_differences(t.stored_index, t.repo_catalog, t.blob_store)


def resign_backlog_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every package due for re-signing, by age within its repository and channel."""
    return X.resign_backlog(_t(spark, tables_dir).repo_catalog)
