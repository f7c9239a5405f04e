"""Publishes whose indexing fails leave no trace; the stored index is brought up to
date without looking up what has not changed."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from pkgvault.operators import index as X
from pkgvault.operators import publish as P
from pkgvault.plans import entrypoints as E
from pkgvault.plans import jobs
from pkgvault.schemas import CATALOG_COLUMNS, PARTITION_KEY
from pkgvault.sources import Tables
from tests.conftest import tables_dir
from tests.models import apply_model


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_failed_publishes_leave_no_trace(spark, folder):
    t = Tables(spark, tables_dir(folder))
    touched = P.touched_partitions(
        P.admit_publishes(t.publish_requests, t.change_lists, t.blob_store), t.change_lists, t.repo_catalog)
    # Made-up results: a third of the publishes fail in their last architecture
    results = touched.select("publish_id", *PARTITION_KEY, F.when(F.col("arch") == "SRPMS", None)
                             .otherwise(F.when(F.col("publish_id") % 3 == 0, 7).otherwise(0)).alias("code"))
    failed = {r.publish_id for r in results.where("code <> 0").select("publish_id").collect()}
    assert failed
    out = tempfile.mkdtemp(prefix="pkgvault-guarded-")
    args = (spark, t.publish_requests, t.change_lists, t.blob_store, t.repo_catalog, results, out, "run")
    found = E.guarded_publish_run(*args)
    catalog, journal = apply_model(tables_dir(folder), failed.__contains__)
    assert _rows(found["catalog"]) == sorted(((*k, v) for k, v in catalog.items()), key=repr)
    assert _rows(found["journal"]) == sorted(journal, key=repr)
    again = E.guarded_publish_run(*args)
    assert _rows(again["catalog"]) == _rows(found["catalog"])
    states = {r.publish_id: (r.state, r.exit_code) for r in found["report"].collect()}
    assert {p for p, s in states.items() if s == ("undone", 7)} == failed
    assert {r.publish_id for r in found["report"].collect() if r.verdict != "admitted"} == {
        p for p, s in states.items() if s == ("rejected", 1)}


def reindex_model(catalog, store, stored, touched):
    """Entries of the new index, one partition and file at a time."""
    modes = {}
    for r in touched:
        key = tuple(r[c] for c in PARTITION_KEY)
        modes[key] = "full" if "full" in (r.mode, modes.get(key)) else "update"
    if not stored:
        modes = {k[:5]: "full" for k in catalog}
    kept = {tuple(r[:7]): tuple(r) for r in stored}
    out = [row for key, row in kept.items() if key[:5] not in modes]
    for key, sha1 in catalog.items():
        if key[:5] in modes and key[5].endswith(".rpm"):
            if modes[key[:5]] == "update" and (*key, sha1) in kept:
                out.append(kept[(*key, sha1)])
            elif sha1 in store:
                out.append((*key, sha1, *(store[sha1][c] for c in X.HEADER_COLUMNS)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("empty", [False, True])
def test_reindex_equals_model(spark, folder, empty):
    t = Tables(spark, tables_dir(folder))
    stored = t.stored_index.limit(0) if empty else t.stored_index
    found = E.publish_run(spark, t.publish_requests, t.change_lists, t.blob_store, t.repo_catalog,
                          tempfile.mkdtemp(prefix="pkgvault-reindex-"), stored_index=stored)
    store = {r.sha1: r for r in t.blob_store.collect()}
    touched = jobs.touched_partitions(spark, tables_dir(folder)).collect()
    assert _rows(found["index"]) == reindex_model(apply_model(tables_dir(folder))[0], store,
                                                  stored.collect(), touched)


def test_unchanged_packages_need_no_store(spark):
    t = Tables(spark, tables_dir("sf0.01"))
    index = X.build_index_rows(t.repo_catalog, t.blob_store).cache()
    touched = index.select(*PARTITION_KEY).distinct().withColumn("mode", F.lit("update"))
    gone = index.where("fullname like '%a%'").select("sha1").distinct()
    old = index.where(F.col("fullname").like("%a%"))
    # The store has lost everything the old index holds
    lossy = t.blob_store.join(gone, "sha1", "left_anti")
    assert _rows(X.refresh_index(old, t.repo_catalog, lossy, touched)) == _rows(index)
    index.unpersist()


def test_differences_repair_a_stored_index(spark):
    t = Tables(spark, tables_dir("odd"))
    differences = X.index_differences(t.stored_index, t.repo_catalog, t.blob_store).collect()
    files = {tuple(r[:7]) for r in t.stored_index.collect()}
    files -= {(*r[:6], r.stored_sha1) for r in differences}
    files |= {(*r[:6], r.rebuilt_sha1) for r in differences if r.rebuilt_sha1 is not None}
    rebuilt = X.build_index_rows(t.repo_catalog, t.blob_store)
    assert files == {tuple(r) for r in rebuilt.select(*CATALOG_COLUMNS).collect()}
    assert X.index_differences(rebuilt, t.repo_catalog, t.blob_store).count() == 0
