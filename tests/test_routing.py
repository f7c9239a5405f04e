"""Where publishes go, what they touch and how the backlog is ordered, on small rows
made up for these tests, with the expected rows written out."""

from __future__ import annotations

import datetime as dt

import pytest

from pkgvault.operators import index as X
from pkgvault.operators import publish as P
from pkgvault.schemas import RAW

DAY = dt.datetime(2026, 3, 1, 12)


@pytest.fixture(scope="module")
def requests(spark):
    split = "orbit-server7"
    rows = [  # id, repository, tree, built for, released, testing, container, regenerate, key, locked
        (1, "main", "orbit", split, "true", "false", None, None, True, False),
        (2, "main", "orbit", split, "true", "true", None, "true", True, False),
        (3, "extra", "orbit", "other", "TRUE", " true", "1", "", True, None),
        (4, "main", "home", split, None, None, "true", "true", None, False),
        (5, "main", "orbit", None, "false", "", None, "true", False, True),
    ]
    return spark.createDataFrame([(*r, DAY) for r in rows], RAW["publish_requests"])


@pytest.fixture(scope="module")
def lists(spark):
    rows = [(1, "i586", "new", "aa"), (1, "x86_64", "old", " \r\n\t "), (1, "i586", "old", "gone.rpm"),
            (2, "SRPMS", "old", "gone.src.rpm"), (4, "x86_64", "new", "aa"), (4, "i586", "new", None),
            (5, "i586", "new", "aa"), (9, "i586", "new", "aa")]
    return spark.createDataFrame([(*r, DAY) for r in [*rows, rows[0]]], RAW["change_lists"])


@pytest.fixture(scope="module")
def gated(spark, requests, lists):
    store = spark.createDataFrame([("aa", "a.rpm", "a")], "sha1 string, fullname string, name string")
    return P.admit_publishes(requests, lists, store)


def test_flags_choose_channel_split_and_signing(requests):
    found = {r.publish_id: (r.tree, r.repo, r.channel, r.use_debug, r.sign, r.is_container, r.regenerate)
             for r in P.route_channel(requests).collect()}
    assert found == {
        1: ("orbit", "main", "updates", True, True, False, False),
        2: ("orbit", "main", "testing", False, False, False, True),
        3: ("orbit", "extra", "release", False, True, False, False),
        4: ("home", "main", "release", True, False, True, True),
        5: ("orbit", "main", "release", False, False, False, True),
    }


def test_partitions_to_index(spark, gated, lists):
    catalog = spark.createDataFrame(
        [("orbit", "main", False, "i586", "testing", "t.rpm", "tt", DAY)], RAW["repo_catalog"])
    found = {tuple(r) for r in P.touched_partitions(gated, lists, catalog)
             .select("publish_id", "tree", "repo", "is_debug", "arch", "channel", "mode").collect()}
    assert found == (
        # the blank list of publish 1 touches nothing; its split adds the debug twin
        {(1, "orbit", "main", debug, "i586", "updates", "update") for debug in (False, True)}
        # regeneration takes every architecture
        | {(2, "orbit", "main", False, arch, "testing", "full") for arch in ("SRPMS", "i586", "x86_64")}
        # but only the listed ones of a container
        | {(4, "home", "main", debug, "x86_64", "release", "full") for debug in (False, True)})


def test_container_endpoints(gated, lists):
    found = {tuple(r) for r in P.container_view(gated, lists, "http://m.test/").collect()}
    assert found == {
        (4, "x86_64", False, "container-4-x86_64", "http://m.test/home/container/4/x86_64/main/release"),
        (4, "x86_64", True, "container-4-x86_64-debug", "http://m.test/home/container/4/x86_64/debug_main/release")}


def test_first_failure_gives_the_exit_code(spark):
    rows = [(1, "x86_64", False, 3), (1, "i586", True, 5), (1, "i586", False, 0), (1, "SRPMS", False, None),
            (2, "i586", False, 0), (3, "i586", False, None)]
    results = spark.createDataFrame(
        [(p, "t", "r", debug, arch, "release", code) for p, arch, debug, code in rows], RAW["index_results"])
    assert {tuple(r) for r in P.publish_outcomes(results).collect()} == {(1, 5, True), (2, 0, False), (3, 0, False)}


def test_backlog_positions(spark):
    at = [DAY + dt.timedelta(days=d, seconds=s, microseconds=u)
          for d, s, u in [(0, 0, 0), (0, 0, 0), (0, 0, 7), (0, 5, 1), (0, 5, 0), (2, 0, 0), (2, -1, 3), (5, 0, 0)]]
    rows = [("t", repo, i % 2 == 0, "i586", "release", f"p{i}.rpm", f"s{i}", t)
            for repo in ("a", "b") for i, t in enumerate(at) if repo == "a" or i > 2]
    catalog = spark.createDataFrame([*rows, rows[0]], RAW["repo_catalog"])
    as_of = DAY + dt.timedelta(days=4)
    due = [r for r in rows if r[7] <= as_of]
    expected = {(r[1], r[5], (as_of - r[7]).days, 1 + sum(o[1] == r[1] and o[7] < r[7] for o in due)) for r in due}
    found = X.resign_backlog(catalog, as_of=as_of).collect()
    assert len(found) == len(due)
    assert {(r.repo, r.fullname, r.age_days, r.position) for r in found} == expected
