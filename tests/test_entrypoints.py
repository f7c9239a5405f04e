"""Entry points survive reruns: the same output folder yields the same rows
without duplicates, and a second rollback changes nothing."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from pkgvault.operators.index import build_index_rows
from pkgvault.plans import entrypoints as E
from pkgvault.sources import Tables
from tests.conftest import tables_dir


def _rows(df):
    rows = [tuple(r) for r in df.collect()]
    return sorted(rows, key=repr)


def test_publish_rerun_reuses_committed_outputs(spark):
    t = Tables(spark, tables_dir("sf0.01"))
    out = tempfile.mkdtemp(prefix="pkgvault-publish-")
    first = E.publish_run(spark, t.publish_requests, t.change_lists, t.blob_store,
                          t.repo_catalog, out, run_id="first")
    cat1, jour1 = _rows(first["catalog"]), _rows(first["journal"])
    second = E.publish_run(spark, t.publish_requests, t.change_lists, t.blob_store,
                           t.repo_catalog, out, run_id="first")
    cat2, jour2 = _rows(second["catalog"]), _rows(second["journal"])
    assert cat1 == cat2 and jour1 == jour2
    assert len(set(cat2)) == len(cat2) and len(set(jour2)) == len(jour2)


def test_second_rollback_is_a_no_op(spark):
    t = Tables(spark, tables_dir("sf0.01"))
    out = tempfile.mkdtemp(prefix="pkgvault-rollback-")
    restored = E.rollback_run(spark, t.repo_catalog, t.publish_journal, t.index_results, out)
    once = _rows(restored)
    again = E.rollback_run(spark, restored, t.publish_journal, t.index_results, out)
    assert _rows(again) == once


def test_second_batch_in_one_folder_applies(spark):
    t = Tables(spark, tables_dir("sf0.01"))
    out = tempfile.mkdtemp(prefix="pkgvault-batches-")
    halves = [t.publish_requests.where(F.col("publish_id") % 2 == i) for i in (0, 1)]
    catalog, reported = t.repo_catalog, []
    for requests in halves:
        run = E.publish_run(spark, requests, t.change_lists, t.blob_store, catalog, out)
        alone = E.publish_run(spark, requests, t.change_lists, t.blob_store, catalog,
                              tempfile.mkdtemp(prefix="pkgvault-alone-"))
        assert _rows(run["report"]) == _rows(alone["report"])
        assert _rows(E.current_catalog(spark, out)) == _rows(run["catalog"])
        catalog = run["catalog"]
        reported.append(run["journal"].count())
    assert all(reported)


def test_publishing_onto_a_stored_index_equals_a_full_rebuild(spark):
    t = Tables(spark, tables_dir("sf0.01"))
    catalog, index = t.repo_catalog, None
    for i in (0, 1):
        run = E.publish_run(spark, t.publish_requests.where(F.col("publish_id") % 2 == i), t.change_lists,
                            t.blob_store, catalog, tempfile.mkdtemp(prefix="pkgvault-index-"), stored_index=index)
        catalog, index = run["catalog"], run["index"]
    assert _rows(index) == _rows(build_index_rows(catalog, t.blob_store))
