"""The set-wise publish and undo operators agree with one-publish-at-a-time
models of the same rules, on whole table folders."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from pkgvault.plans import jobs
from tests import models
from tests.conftest import tables_dir

FOLDERS = [f for f in ("sf0.001", "sf0.01", "odd") if os.path.isdir(tables_dir(f))]


def _catalog_rows(df) -> set:
    out = set()
    for r in df.toPandas().itertuples(index=False):
        out.add((r.tree, r.repo, bool(r.is_debug), r.arch, r.channel, r.fullname,
                 None if pd.isna(r.sha1) else r.sha1))
    return out


def _as_rows(catalog: dict) -> set:
    return {(*k, v) for k, v in catalog.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_apply_changes_matches_sequential_model(spark, folder):
    where = tables_dir(folder)
    expected, _ = models.apply_model(where)
    assert _catalog_rows(jobs.apply_changes(spark, where)) == _as_rows(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_apply_journal_matches_sequential_model(spark, folder):
    where = tables_dir(folder)
    _, expected = models.apply_model(where)
    got = set()
    for r in jobs.apply_journal(spark, where).toPandas().itertuples(index=False):
        got.add((r.publish_id, r.action, r.tree, r.repo, bool(r.is_debug), r.arch, r.channel,
                 r.fullname, None if pd.isna(r.sha1) else r.sha1))
    assert got == set(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_partition_counts_follow_applied_catalog(spark, folder):
    where = tables_dir(folder)
    expected, _ = models.apply_model(where)
    counts = {}
    for (tree, repo, dbg, arch, channel, name) in expected:
        counts[(arch, channel, dbg)] = counts.get((arch, channel, dbg), 0) + 1
    got = {(r.arch, r.channel, bool(r.is_debug)): r.n_packages
           for r in jobs.catalog_partition_counts(spark, where).collect()}
    assert got == counts


@pytest.mark.parametrize("folder", FOLDERS)
def test_publish_run_report_matches_model(spark, folder):
    where = tables_dir(folder)
    _, journal = models.apply_model(where)
    report = {r.publish_id: r for r in jobs.publish_run(spark, where).collect()}
    reqs = models.load(where, "publish_requests")
    assert set(report) == set(reqs.publish_id)
    for pid, r in report.items():
        mine = [j for j in journal if j[0] == pid]
        assert r.n_added == sum(1 for j in mine if j[1] == "added")
        assert r.n_replaced == sum(1 for j in mine if j[1] == "replaced")
        assert r.n_removed == sum(1 for j in mine if j[1] == "removed")


@pytest.mark.parametrize("folder", FOLDERS)
def test_revert_changes_matches_model(spark, folder):
    where = tables_dir(folder)
    journal = models.load(where, "publish_journal")
    live = models.catalog_dict(models.load(where, "repo_catalog"))
    latest = (journal.sort_values(["logged_at", "publish_id"])
              .groupby(["tree", "repo", "arch", "channel"]).tail(1).publish_id)
    expected = models.revert_model(live, journal, set(latest), models.undo_order(journal))
    assert _catalog_rows(jobs.revert_changes(spark, where)) == _as_rows(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_rollback_matches_model(spark, folder):
    where = tables_dir(folder)
    journal = models.load(where, "publish_journal")
    results = models.load(where, "index_results")
    failed = set(results[results.code.notna() & (results.code != 0)].publish_id)
    live = models.catalog_dict(models.load(where, "repo_catalog"))
    expected = models.revert_model(live, journal, failed, models.undo_order(journal))
    assert _catalog_rows(jobs.rollback_run(spark, where)) == _as_rows(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_snapshot_matches_model(spark, folder):
    where = tables_dir(folder)
    journal = models.load(where, "publish_journal")
    t = pd.Timestamp(jobs.SNAPSHOT_AT)
    first = journal.groupby("publish_id")["logged_at"].min()
    later = set(first[first > t].index)
    live = models.catalog_dict(models.load(where, "repo_catalog"))
    expected = models.revert_model(live, journal, later, models.undo_order(journal))
    assert _catalog_rows(jobs.catalog_snapshot_at(spark, where)) == _as_rows(expected)


def test_snapshot_time_is_utc():
    assert jobs.SNAPSHOT_AT.utcoffset() == dt.timedelta(0)
