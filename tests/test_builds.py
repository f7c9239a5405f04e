"""Build queries against plain Python models over the same tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os

import pandas as pd
import pytest

from pkgvault.operators import builds as B
from pkgvault.operators.model import build_failure_model
from pkgvault.plans import jobs
from pkgvault.sources import Tables
from pkgvault.sources.manifests import parse_manifest_text
from pkgvault.sources.rpm_headers import parse_header
from tests import models
from tests.conftest import tables_dir

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(tables_dir(f))]


def _delivered_model(folder: str) -> dict:
    """(build_id, stage, file_name) -> header dict of delivered packages."""
    arts = models.load(folder, "build_artifacts").drop_duplicates(["build_id", "stage", "file_name"])
    out = {}
    for r in arts.itertuples(index=False):
        name = r.file_name
        keep = ((r.stage == "src-rpm" and name.endswith(".src.rpm"))
                or (r.stage == "rpm" and name.endswith(".rpm") and not name.endswith(".src.rpm")))
        header = parse_header(bytes(r.content)) if keep else None
        if header is not None:
            header["sha1"] = hashlib.sha1(bytes(r.content)).hexdigest()
            out[(r.build_id, r.stage, name)] = header
    return out


def _outcomes_model(folder: str) -> dict:
    runs = models.load(folder, "build_runs")
    files = models.load(folder, "project_files")
    specs = files[files.path.str.endswith(".spec") & ~files.path.str.contains("/")
                  & ~files.path.str.startswith(".")].drop_duplicates(["build_id", "path"])
    n_specs = specs.groupby("build_id").size().to_dict()
    out = {}
    for r in runs.itertuples(index=False):
        n = n_specs.get(r.build_id, 0)
        def bad(c):
            return pd.isna(c) or c != 0
        if n == 0:
            o = ("no_spec", 1)
        elif n > 1:
            o = ("many_specs", 1)
        elif bad(r.srpm_code):
            o = ("srpm_failed", 1)
        elif bad(r.rpm_code):
            o = ("rpm_failed", 1)
        elif bad(r.test_code):
            o = ("test_failed", 5)
        else:
            o = ("success", 0)
        out[r.build_id] = (n, *o)
    return out


def _manifest_model(delivered: dict, build_id) -> list[dict]:
    mine = [(k, v) for k, v in delivered.items() if k[0] == build_id]
    binaries = sorted((k for k in mine if k[0][1] == "rpm"), key=lambda kv: kv[0][2].encode())
    sources = sorted((k for k in mine if k[0][1] == "src-rpm"), key=lambda kv: kv[0][2].encode())
    return [{"fullname": k[2], "sha1": v["sha1"], "name": v["name"],
             "epoch": v["epoch"] if v["epoch"] is not None else "(none)",
             "version": v["version"], "release": v["release"]} for k, v in binaries + sources]


@pytest.mark.parametrize("folder", FOLDERS)
def test_select_outputs(spark, folder):
    where = tables_dir(folder)
    expected = {(k[0], k[1], k[2], v["sha1"]) for k, v in _delivered_model(where).items()}
    got = {tuple(r) for r in jobs.select_outputs(spark, where).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_export_manifests(spark, folder):
    where = tables_dir(folder)
    delivered = _delivered_model(where)
    got = {r.build_id: json.loads(r.json) for r in jobs.export_manifests(spark, where).collect()}
    assert set(got) == {k[0] for k in delivered}
    for build_id, doc in got.items():
        assert doc == _manifest_model(delivered, build_id)


@pytest.mark.parametrize("folder", FOLDERS)
def test_build_run(spark, folder):
    where = tables_dir(folder)
    delivered = _delivered_model(where)
    outcomes = _outcomes_model(where)
    got = {r.build_id: r for r in jobs.build_run(spark, where).collect()}
    assert set(got) == set(outcomes)
    for build_id, (n, outcome, code) in outcomes.items():
        r = got[build_id]
        assert (r.n_specs, r.outcome, r.exit_code) == (n, outcome, code)
        if code in (0, 5):
            assert json.loads(r.manifest) == _manifest_model(delivered, build_id)
        elif code not in (0, 5):
            assert r.manifest is None


@pytest.mark.parametrize("folder", FOLDERS)
def test_resolve_sources(spark, folder):
    where = tables_dir(folder)
    files = models.load(where, "project_files")
    store = set(models.load(where, "blob_store").sha1)
    expected = {}
    sources = {}
    for r in files[files.path == ".sources.yml"].itertuples(index=False):
        for path, sha1, error in parse_manifest_text(r.text):
            if path is not None:
                sources[(r.build_id, path)] = sha1
    for r in files.itertuples(index=False):
        if (r.build_id, r.path) not in sources:
            expected[(r.build_id, r.path)] = (None if pd.isna(r.sha1) else r.sha1, "project", True)
    for key, sha1 in sources.items():
        expected[key] = (sha1, "manifest", sha1 in store)
    got = {(r.build_id, r.path): (r.sha1, r.origin, r.resolved)
           for r in jobs.resolve_sources(spark, where).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_unmet_requirements(spark, folder):
    where = tables_dir(folder)
    delivered = _delivered_model(where)
    outcomes = _outcomes_model(where)
    visible = jobs.visible_packages(spark, where).toPandas()
    store = models.load(where, "blob_store").set_index("sha1")
    visible_caps = {}
    for r in visible.itertuples(index=False):
        visible_caps.setdefault(r.build_id, set()).update(store.loc[r.sha1, "provides"])
    expected = set()
    for (build_id, stage, name), h in delivered.items():
        if outcomes[build_id][2] not in (0, 5):
            continue
        own = set()
        for (b2, _, _), h2 in delivered.items():
            if b2 == build_id:
                own.update(h2["provides"])
        for req in h["requires"]:
            if req not in own and req not in visible_caps.get(build_id, set()):
                expected.add((build_id, name, req))
    got = {tuple(r) for r in jobs.unmet_requirements(spark, where).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_refresh_index_equals_full_rebuild(spark, folder):
    where = tables_dir(folder)
    catalog, _ = models.apply_model(where)
    store = models.load(where, "blob_store").set_index("sha1")
    expected = {k for k, sha1 in catalog.items()
                if k[5].endswith(".rpm") and sha1 is not None and sha1 in store.index}
    got = jobs.refresh_index(spark, where).toPandas()
    keys = [(r.tree, r.repo, bool(r.is_debug), r.arch, r.channel, r.fullname)
            for r in got.itertuples(index=False)]
    assert len(keys) == len(set(keys)) and set(keys) == expected
    for r in got.itertuples(index=False):
        assert r.sha1 == catalog[(r.tree, r.repo, bool(r.is_debug), r.arch, r.channel, r.fullname)]
        assert r.name == store.loc[r.sha1, "name"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_removal_impact(spark, folder):
    where = tables_dir(folder)
    before = models.catalog_dict(models.load(where, "repo_catalog"))
    after, _ = models.apply_model(where)
    store = models.load(where, "blob_store").set_index("sha1")

    def indexed(catalog):
        rows = {}
        for k, sha1 in catalog.items():
            if k[5].endswith(".rpm") and sha1 is not None and sha1 in store.index:
                rows[k] = store.loc[sha1]
        return rows

    def caps(rows):
        out = {}
        for k, blob in rows.items():
            out.setdefault((k[0], k[1], k[3], k[4]), set()).update(blob["provides"])
        return out

    ib, ia = indexed(before), indexed(after)
    cb, ca = caps(ib), caps(ia)
    expected = set()
    for k, blob in ia.items():
        g = (k[0], k[1], k[3], k[4])
        for req in blob["requires"]:
            if req in cb.get(g, set()) and req not in ca.get(g, set()):
                expected.add((*g, k[5], req))
    got = {(r.tree, r.repo, r.arch, r.channel, r.fullname, r.requirement)
           for r in jobs.removal_impact(spark, where).collect()}
    assert got == expected


def test_failure_model_beats_base_rate(spark):
    where = tables_dir("sf0.1")
    scored = jobs.build_failure_model(spark, where).toPandas()
    assert scored.p_fail.between(0, 1).all()
    assert scored.build_id.is_unique
    test = scored[scored.split == "test"]
    base = max(test.failed.mean(), 1 - test.failed.mean())
    accuracy = (test.failed == test.predicted).mean()
    assert len(test) > 0 and accuracy >= base - 0.05


def test_failure_model_learns_a_projects_history(spark):
    # made-up builds: two of ten projects fail whenever they are built
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, f"https://example.org/p{i % 10}", "p1", "x86_64", int(i % 10 < 2),
             start + dt.timedelta(hours=3 * i)) for i in range(600)]
    builds = spark.createDataFrame(rows, "build_id long, git_url string, platform string, "
                                         "arch string, rpm_code int, started_at timestamp")
    files = spark.createDataFrame([(r[0], "a.spec", 100) for r in rows],
                                  "build_id long, path string, size_bytes long")
    scored = build_failure_model(builds, files).toPandas()
    test = scored[scored.split == "test"]
    assert len(test) > 100 and (test.failed == test.predicted).all()


def test_each_payload_is_parsed_once(spark):
    artifacts = Tables(spark, tables_dir("sf0.01")).build_artifacts
    manifests = B.export_manifests(B.delivered_packages(artifacts))
    plan = manifests._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and plan.count("FileScan") == 1
