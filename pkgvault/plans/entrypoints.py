"""The entry points: publish, rollback, re-sign, build, and drafting change lists.

Each runs over a whole table of publishes or builds in one Spark job and
writes its outputs under an output folder through committed attempts
(:mod:`pkgvault.plans.commits`). Each run has an id: repeating a stopped run
under the same id reuses what it had committed, so rows are neither duplicated
nor lost, while another id is another run. Without an id every call is a new
run.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pkgvault import schemas
from pkgvault.operators import builds as B
from pkgvault.operators import index as X
from pkgvault.operators import projects as J
from pkgvault.operators import publish as P
from pkgvault.operators import releases as L
from pkgvault.operators import revert as R
from pkgvault.plans.commits import committed_attempts, read_committed, write_committed
from pkgvault.sources.change_lists import write_draft_lists
from pkgvault.sources.files import read_catalog, write_catalog


def _catalog_writer(df: DataFrame, path: str) -> None:
    write_catalog(df, path)


def _tag(run_id: str | None) -> str:
    return f"{run_id or uuid.uuid4().hex}-"


def current_catalog(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The catalog that the latest publish or rollback under ``out_dir`` left,
    or None before the first."""
    paths = committed_attempts(spark, os.path.join(out_dir, "catalog"))
    return read_catalog(spark, paths[-1]) if paths else None


def apply_and_store(spark: SparkSession, requests: DataFrame, change_lists: DataFrame,
                    store: DataFrame, catalog: DataFrame, out_dir: str,
                    run_id: str | None = None,
                    undone: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Gate every request and apply the admitted ones; write the journal and
    the new catalog (partitioned by architecture and channel) under
    ``out_dir`` and return ``(gated, new_catalog, journal)`` read back from
    what was written. Publishes whose id is in ``undone`` leave no trace in
    either."""
    gated = P.admit_publishes(requests, change_lists, store)
    standing = gated if undone is None else gated.join(undone, "publish_id", "left_anti")
    new_catalog, journal = P.apply_changes(catalog, standing, change_lists, store)

    tag = _tag(run_id)
    path = write_committed(journal, os.path.join(out_dir, "journal"), tag=tag)
    journal = spark.read.schema(schemas.JOURNAL).parquet(path)
    path = write_committed(new_catalog, os.path.join(out_dir, "catalog"), _catalog_writer, tag=tag)
    new_catalog = read_catalog(spark, path)
    return gated, new_catalog, journal


def publish_run(spark: SparkSession, requests: DataFrame, change_lists: DataFrame,
                store: DataFrame, catalog: DataFrame, out_dir: str,
                run_id: str | None = None,
                stored_index: DataFrame | None = None) -> dict[str, DataFrame]:
    """Route and gate every request, apply the admitted ones, journal them,
    re-index the touched partitions and report each publish.

    Writes ``catalog`` (partitioned by architecture and channel),
    ``journal`` and ``index`` under ``out_dir`` and returns them with the
    per-publish ``report`` and the ``touched`` partitions.

    ``stored_index`` is the index of ``catalog``, such as the one an earlier
    run returned. With it, headers are looked up only for what the batch
    changes; if it has no rows, everything is indexed. Without it, the old
    index is built from catalog and store first.
    """
    run_id = run_id or uuid.uuid4().hex
    gated, new_catalog, journal = apply_and_store(spark, requests, change_lists, store,
                                                  catalog, out_dir, run_id)

    touched = P.touched_partitions(gated, change_lists, catalog)
    if stored_index is None:
        stored_index, stale = X.build_index_rows(catalog, store), touched
    else:
        stale = X.partitions_to_index(touched, stored_index, new_catalog)
    index = X.refresh_index(stored_index, new_catalog, store, stale)
    index_dir = os.path.join(out_dir, "index")
    index_path = write_committed(index, index_dir,
                                 lambda df, p: df.write.partitionBy("arch", "channel").parquet(p),
                                 tag=_tag(run_id))
    index = spark.read.schema(schemas.INDEX).parquet(index_path).select(*X.INDEX_COLUMNS)

    report = P.publish_report(gated, journal)
    return {"report": report, "catalog": new_catalog, "journal": journal,
            "index": index, "touched": touched}


def guarded_publish_run(spark: SparkSession, requests: DataFrame, change_lists: DataFrame,
                        store: DataFrame, catalog: DataFrame, index_results: DataFrame,
                        out_dir: str, run_id: str | None = None) -> dict[str, DataFrame]:
    """Publish a batch of which only what could be indexed stands.

    ``index_results`` holds the exit code of indexing each publish's partitions. A
    publish with a failed one is undone before the next publish runs, so later ones
    find the catalog as if it had never been: what it added is gone, and what it
    replaced or removed is back. As a publish sees nothing of those undone before
    it, they are left out of the sequence instead of being applied and reverted.

    Writes ``catalog`` and ``journal``, which holds only publishes that stand, under
    ``out_dir`` and returns them with the ``report``. Repeated under the same
    ``run_id`` after a stop, it yields the same tables.
    """
    gated, new_catalog, journal = apply_and_store(
        spark, requests, change_lists, store, catalog, out_dir, run_id,
        undone=R.failed_publishes(index_results))
    return {"report": P.guarded_report(gated, index_results), "catalog": new_catalog,
            "journal": journal}


def _draft(spark: SparkSession, packages: DataFrame, keys: list[str], out_dir: str, run_id: str | None,
           **lists: tuple[str, str]) -> DataFrame:
    """Write ``packages`` and lists per ``keys``: each of ``lists`` names a kind of list,
    the column whose values it holds and the packages that are on it."""
    tag = _tag(run_id)
    packages = spark.read.schema(packages.schema).parquet(
        write_committed(packages, os.path.join(out_dir, "packages"), tag=tag))
    for kind, (token, chosen) in lists.items():
        write_committed(packages.where(chosen).select(*keys, F.col(token).alias("token")), os.path.join(out_dir, kind),
                        lambda df, path: write_draft_lists(df, path, keys), tag=tag)
    return packages


def promotion_run(spark: SparkSession, index_rows: DataFrame, out_dir: str,
                  run_id: str | None = None) -> DataFrame:
    """Find the testing packages that can be released together and write their hashes
    as ``new`` lists per tree, repository and architecture under ``out_dir/new``."""
    return _draft(spark, L.promotable_packages(index_rows), L.RELEASE_GROUP, out_dir, run_id,
                  new=("sha1", "promotable"))


def retire_superseded_run(spark: SparkSession, index_rows: DataFrame, out_dir: str,
                          run_id: str | None = None) -> DataFrame:
    """Find the package files that newer versions supersede and write their names as
    ``old`` lists per tree, repository, channel and architecture under ``out_dir/old``."""
    return _draft(spark, L.superseded_packages(index_rows), schemas.GROUP_KEY, out_dir, run_id,
                  old=("fullname", "true"))


def draft_updates_run(spark: SparkSession, builds: DataFrame, packages: DataFrame, index_rows: DataFrame,
                      catalog: DataFrame, out_dir: str, run_id: str | None = None) -> DataFrame:
    """Draft the lists that bring the latest builds into testing: hashes to add under
    ``out_dir/new`` and file names to remove under ``out_dir/old``."""
    return _draft(spark, J.draft_updates(builds, packages, index_rows, catalog), J.TARGET, out_dir, run_id,
                  new=("sha1", "op = 'add'"), old=("fullname", "op = 'remove'"))


def rollback_run(spark: SparkSession, catalog: DataFrame, journal: DataFrame,
                 index_results: DataFrame, out_dir: str) -> DataFrame:
    """Undo every publish whose re-indexing failed, from the journal alone.

    Publishes are marked under ``out_dir/reverted`` once undone, so running
    the rollback again skips them. The restored catalog is written to a new
    attempt under ``out_dir/catalog`` and returned.
    """
    reverted_dir = os.path.join(out_dir, "reverted")
    already = read_committed(spark, reverted_dir, "publish_id long")
    restored, newly = R.rollback_failed(catalog, journal, index_results, already)
    path = write_committed(restored, os.path.join(out_dir, "catalog"), _catalog_writer,
                           reuse=False)
    write_committed(newly, reverted_dir, reuse=False)
    return read_catalog(spark, path)


def resign_run(spark: SparkSession, catalog: DataFrame, out_dir: str,
               pairs: DataFrame | None = None, run_id: str | None = None) -> DataFrame:
    """List packages due for re-signing and write the list grouped by
    partition, one folder per architecture, channel and debug flag."""
    work = X.resign_worklist(catalog, pairs)
    path = write_committed(
        work, os.path.join(out_dir, "worklist"),
        lambda df, p: df.write.partitionBy("arch", "channel", "is_debug").parquet(p),
        tag=_tag(run_id))
    return (spark.read.schema(schemas.CATALOG).parquet(path)
            .select(*schemas.CATALOG_COLUMNS))


def build_run(spark: SparkSession, builds: DataFrame, project_files: DataFrame,
              artifacts: DataFrame, out_dir: str, run_id: str | None = None) -> DataFrame:
    """Spec check, stage outcomes, exit code and manifest of every build.

    Writes one JSON manifest document per delivered build as JSON Lines
    under ``out_dir/manifests`` (one line ``{"build_id": …, "packages": […]}``
    per build, so millions of builds do not become millions of folders) and
    the merged logs of both stages as one table under ``out_dir/logs``.
    Package headers are parsed in the scan stage and payloads are dropped
    before any shuffle.
    """
    checks = B.check_single_spec(builds, project_files)
    outcomes = B.build_outcomes(builds, checks)
    manifests = B.export_manifests(B.delivered_packages(artifacts))
    result = (outcomes.join(manifests, "build_id", "left")
              .select("build_id", F.col("n_specs").cast("long"), "outcome", "exit_code",
                      F.when(F.col("has_manifest"), F.coalesce("json", F.lit("[]"))).alias("manifest")))
    tag = _tag(run_id)
    result_path = write_committed(result, os.path.join(out_dir, "outcomes"), tag=tag)
    result = spark.read.parquet(result_path)
    documents = result.where(F.col("manifest").isNotNull()).select(
        F.concat(F.lit('{"build_id":'), F.col("build_id").cast("string"),
                 F.lit(',"packages":'), F.col("manifest"), F.lit("}")).alias("value"))
    write_committed(documents, os.path.join(out_dir, "manifests"),
                    lambda df, p: df.write.text(p), tag=tag)
    write_committed(B.collect_logs(artifacts), os.path.join(out_dir, "logs"), tag=tag)
    return result
