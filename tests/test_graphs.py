"""Dependency closure, cycles and install levels against a breadth-first
model, on whole table folders and on a hand-made graph with a cycle."""

from __future__ import annotations

import os

import pytest
from pkgvault.operators import index as X
from pkgvault.plans import jobs
from tests import models
from tests.conftest import tables_dir

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(tables_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
def test_closure_matches_breadth_first_search(spark, folder):
    where = tables_dir(folder)
    index = jobs.build_index_rows(spark, where).toPandas()
    expected = models.closure_model(index)
    got = {(r.tree, r.repo, r.arch, r.channel, r.fullname, r.needs): r.depth
           for r in jobs.dependency_closure(spark, where).collect()}
    assert got == expected


def _index(spark, rows):
    """Index rows of one group from (fullname, provides, requires)."""
    data = [("t", "r", False, "x86_64", "release", name, "s" + name, name, None, "1", "1",
             provides, requires) for name, provides, requires in rows]
    return spark.createDataFrame(data, X.build_index_rows(
        spark.createDataFrame([], "tree string, repo string, is_debug boolean, arch string, "
                                  "channel string, fullname string, sha1 string"),
        spark.createDataFrame([], "sha1 string, name string, epoch string, version string, "
                                  "release string, provides array<string>, "
                                  "requires array<string>")).schema)


def _cycle_rows(df):
    return {(r.tree, r.repo, r.arch, r.channel, r.fullname, r.cycle_id, r.size)
            for r in df.collect()}


def _keep_tables(monkeypatch, module, name):
    """The tables that ``module`` writes through its function ``name``."""
    tables, write = [], getattr(module, name)
    monkeypatch.setattr(module, name, lambda df: tables.append(write(df)) or tables[-1])
    return tables


def test_refresh_writes_only_changed_keys(spark, monkeypatch):
    # made-up packages: p0 goes and p8 comes
    old, new = (_index(spark, [(f"p{i}.rpm", [], []) for i in ids]) for ids in (range(8), range(1, 9)))
    tables = _keep_tables(monkeypatch, X, "stored")
    touched = old.select("tree", "repo", "is_debug", "arch", "channel").distinct().selectExpr("*", "'update' as mode")
    got = X.refresh_index(old, new.select(*X.CATALOG_COLUMNS), new, touched)
    assert {r.fullname for r in got.collect()} == {f"p{i}.rpm" for i in range(1, 9)} and got.count() == 8
    assert [t.count() for t in tables] == [1, 2]


def test_refresh_compares_no_keys_of_partitions_rebuilt_in_full(spark, monkeypatch):
    # made-up packages: p0 goes and p8 comes, listed twice
    old, new = (_index(spark, [(f"p{i}.rpm", [], []) for i in ids]) for ids in (range(8), range(1, 9)))
    tables = _keep_tables(monkeypatch, X, "stored")
    touched = old.select("tree", "repo", "is_debug", "arch", "channel").distinct().selectExpr("*", "'full' as mode")
    catalog = new.select(*X.CATALOG_COLUMNS)
    got = X.refresh_index(old, catalog.unionByName(catalog), new, touched)
    assert sorted(r.fullname for r in got.collect()) == [f"p{i}.rpm" for i in range(1, 9)]
    assert [t.count() for t in tables] == [1, 0]


def test_index_rows_shuffle_catalog_and_store_once_each(spark):
    index = _index(spark, [("a.rpm", ["A"], []), ("b.rpm", ["B"], ["A"])])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = X.build_index_rows(index.select(*X.CATALOG_COLUMNS), index)
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning") == 2
