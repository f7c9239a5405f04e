"""Approximate queries stay within their stated error bounds of the exact
answers, computed here by brute force."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest

from pkgvault.operators import sketches as S
from pkgvault.plans import jobs
from tests import models
from tests.conftest import tables_dir

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(tables_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_names_within_five_percent(spark, folder):
    where = tables_dir(folder)
    index = jobs.build_index_rows(spark, where).toPandas()
    exact = index.groupby(["tree", "repo"])["name"].nunique().to_dict()
    got = {(r.tree, r.repo): r.approx_names for r in jobs.approx_distinct_names(spark, where).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n < 100:
            assert got[key] == n
        assert abs(got[key] - n) <= 0.05 * n


def test_distinct_names_large_group_uses_sketch(spark):
    rows = [("t", "big", f"pkg{i}") for i in range(5000)] + [("t", "small", "x")] * 3
    df = spark.createDataFrame(rows, "tree string, repo string, name string")
    got = {r.repo: r.approx_names for r in S.approx_distinct_names(df).collect()}
    assert got["small"] == 1 and abs(got["big"] - 5000) <= 250


@pytest.mark.parametrize("folder", FOLDERS)
def test_size_quantile_ranks(spark, folder):
    where = tables_dir(folder)
    store = models.load(where, "blob_store")
    for r in jobs.approx_size_quantiles(spark, where).collect():
        sizes = np.sort(store[store.arch == r.arch].size_bytes.to_numpy())
        n = len(sizes)
        assert r.n == n
        for q, value in ((0.5, r.p50), (0.99, r.p99)):
            lo = np.searchsorted(sizes, value, "left")
            hi = np.searchsorted(sizes, value, "right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_requirements_bounds(spark, folder):
    where = tables_dir(folder)
    store = models.load(where, "blob_store")
    n = len(store)
    counts = {}
    for reqs in store.requires:
        for name in set(reqs):
            counts[name] = counts.get(name, 0) + 1
    got = {r.requirement: r.est_count for r in jobs.approx_top_requirements(spark, where).collect()}
    for name, c in counts.items():
        if c > 0.001 * n:
            assert name in got
        if c < 0.0005 * n:
            assert name not in got
    for name, est in got.items():
        assert counts[name] - 0.001 * n <= est <= counts[name]


@pytest.mark.parametrize("folder", FOLDERS)
def test_repo_similarity_bounds(spark, folder):
    where = tables_dir(folder)
    cat = models.load(where, "repo_catalog")
    cat = cat[cat.sha1.notna()]
    sets = {}
    for tree, repo, sha1 in cat[["tree", "repo", "sha1"]].itertuples(index=False):
        sets.setdefault(f"{tree}/{repo}", set()).add(sha1)
    got = {(r.repo_a, r.repo_b): r.est_jaccard for r in jobs.approx_repo_similarity(spark, where).collect()}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.55:
            assert (a, b) in got
        if j < 0.45:
            assert (a, b) not in got
        if (a, b) in got:
            assert abs(got[(a, b)] - j) <= 0.05


def test_repo_similarity_finds_copies(spark):
    # made-up repositories: a fork sharing 90% of a base, a stale copy at 60%
    base = [f"h{i:04d}" for i in range(2000)]
    rows = [("t", "base", h) for h in base]
    rows += [("t", "fork", h) for h in base[:1800]] + [("t", "fork", f"f{i}") for i in range(200)]
    rows += [("t", "stale", h) for h in base[:1500]] + [("t", "stale", f"s{i}") for i in range(500)]
    rows += [("t", "other", f"o{i}") for i in range(2000)]
    df = spark.createDataFrame(rows, "tree string, repo string, sha1 string")
    got = {(r.repo_a, r.repo_b): r.est_jaccard for r in S.approx_repo_similarity(df).collect()}
    assert abs(got[("t/base", "t/fork")] - 1800 / 2200) <= 0.05
    assert abs(got[("t/base", "t/stale")] - 1500 / 2500) <= 0.05
    assert ("t/base", "t/other") not in got


def test_repositories_sharing_one_package_are_rarely_compared(spark):
    # made-up repositories: 25 packages each, one of them common to all
    rows = [(f"r{r:03d}", "common" if i == 0 else f"{r}-{i}") for r in range(400) for i in range(25)]
    pairs = S.similar_candidates(spark.createDataFrame(rows, "rk string, sha1 string"), "rk", "sha1")
    assert pairs.count() < 0.1 * 400 * 399 / 2
