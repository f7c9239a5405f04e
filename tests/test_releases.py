"""Version ordering, promotion out of testing and retirement of old versions, each
compared with a plain model that works on one package at a time."""

from __future__ import annotations

import functools
import os
import re
import tempfile
from collections import defaultdict

import pytest

from pkgvault.functions import version_key
from pkgvault.operators.releases import promotable_packages, superseded_packages
from pkgvault.plans import entrypoints as E
from pkgvault.plans import jobs
from pkgvault.schemas import INDEX
from tests.conftest import tables_dir

FOLDERS = ["sf0.01", "odd"]


def compare(a: str, b: str) -> int:
    """-1, 0 or 1 for an older, equal or newer version text, token by token."""
    split = re.compile(r"[0-9]+|[A-Za-z]+|~").findall
    left, right = split(a) + [""], split(b) + [""]
    rank = {"~": 0, "": 1}
    for x, y in zip(left, right):
        kinds = [rank.get(t, 3 if t.isdigit() else 2) for t in (x, y)]
        if kinds[0] != kinds[1]:
            return -1 if kinds[0] < kinds[1] else 1
        if kinds[0] == 3:
            x, y = int(x), int(y)
        if x != y:
            return -1 if x < y else 1
    return 0


def test_version_order(spark):
    versions = ["1.9", "1.10", "1.0~rc1", "1.0", "1.05", "1_5", "1.0a", "1.0.1", "", "~", "~~", "a", "ab", "B",
                "0", "00", "1" + "0" * 40, "9" * 40, "1.0~", "1..0", "é1.0", "2", "1.0~rc10", "1.0~rc9"]
    rows = spark.createDataFrame([(v,) for v in versions], "v string").select("v", version_key("v").alias("k"))
    pairs = rows.alias("a").join(rows.withColumnsRenamed({"v": "w", "k": "l"}), how="cross")
    for r in pairs.selectExpr("v", "w", "case when k < l then -1 when k = l then 0 else 1 end as c").collect():
        assert r.c == compare(r.v, r.w), r
    assert compare("1.10", "1.9") == 1 and compare("1.0~rc1", "1.0") == -1 and compare("1.05", "1_5") == 0


def promotable_model(index) -> dict:
    """Take blocked packages out of testing, one pass after another."""
    groups = defaultdict(list)
    for r in index:
        groups[r.tree, r.repo, r.arch].append(r)
    out = {}
    for rows in groups.values():
        published = {c for r in rows if r.channel != "testing" for c in r.provides}
        left = [r for r in rows if r.channel == "testing"]
        candidates = list(left)
        while True:
            given = published.union(*(r.provides for r in left))
            stay = [r for r in left if {c for c in r.requires if c is not None} <= given]
            if len(stay) == len(left):
                break
            left = stay
        for r in candidates:
            out[tuple(r[:7])] = sorted({c for c in r.requires if c is not None} - given - set(r.provides))
    return out


def _index(spark, packages):
    """Made-up packages: (channel, name, provides, requires)."""
    return spark.createDataFrame(
        [("t", "r", False, "i586", channel, f"{name}.rpm", f"h{name}", name, None, "1", "1", gives, needs)
         for channel, name, gives, needs in packages], INDEX)


def test_packages_that_need_each_other_move_together(spark):
    index = _index(spark, [
        ("release", "base", ["base"], ["gone"]),
        ("testing", "a", ["a"], ["b", "base", None]), ("testing", "b", ["b"], ["a"]),
        ("testing", "c", ["c", "x"], ["d", "x"]), ("testing", "d", ["d"], ["e"]),
        ("testing", "e", ["e"], ["nothing", "c"]), ("testing", "f", ["d"], ["c"]),
        ("testing", "g", ["g"], ["e", "h"]), ("testing", "h", ["h"], [])])
    found = {tuple(r[:7]): r.blocked_by for r in promotable_packages(index).collect()}
    assert found == promotable_model(index.collect())
    assert {k[5]: v for k, v in found.items()} == {
        "a.rpm": [], "b.rpm": [], "c.rpm": [], "d.rpm": ["e"], "e.rpm": ["nothing"], "f.rpm": [],
        "g.rpm": ["e"], "h.rpm": []}


def test_a_chain_of_losses_blocks_everything_on_it(spark):
    chain = [("testing", f"p{i}", [f"p{i}"], [f"p{i + 1}"]) for i in range(6)]
    found = promotable_packages(_index(spark, chain)).collect()
    assert len(found) == 6 and not any(r.promotable for r in found)
    assert promotable_packages(_index(spark, [])).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_promotion_equals_model(spark, folder):
    index = jobs.build_index_rows(spark, tables_dir(folder)).collect()
    found = jobs.promotion_run(spark, tables_dir(folder)).collect()
    expected = promotable_model(index)
    assert {tuple(r[:7]): r.blocked_by for r in found} == expected and len(found) == len(expected)
    assert all(r.promotable == (not r.blocked_by) for r in found)


@pytest.mark.parametrize("folder", FOLDERS)
def test_superseded_equals_model(spark, folder):
    groups = defaultdict(list)
    for r in jobs.build_index_rows(spark, tables_dir(folder)).collect():
        groups[(*r[:5], r.name)].append(r)

    def order(a, b):
        parts = zip((a.epoch or "0", a.version, a.release), (b.epoch or "0", b.version, b.release))
        return next((c for x, y in parts if (c := compare(x, y))), 0)

    expected = set()
    for rows in groups.values():
        newest = max(rows, key=functools.cmp_to_key(order))
        best = min(r.fullname for r in rows if order(r, newest) == 0)
        expected |= {(*r[:7], best) for r in rows if order(r, newest) < 0}
    found = [tuple(r) for r in jobs.retire_superseded_run(spark, tables_dir(folder)).collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_lists_hold_one_token_a_line(spark):
    index = _index(spark, [("testing", "a", ["a"], []), ("testing", "b", ["b"], ["missing"])])
    out = tempfile.mkdtemp(prefix="pkgvault-promotion-")
    first = E.promotion_run(spark, index, out, run_id="run").collect()
    assert E.promotion_run(spark, index, out, run_id="run").collect() == first
    lists = spark.read.text(os.path.join(out, "new", "attempt=*")).select("value", "tree", "repo", "arch")
    assert [tuple(r) for r in lists.collect()] == [("ha", "t", "r", "i586")]
    assert superseded_packages(index.limit(0)).count() == 0
