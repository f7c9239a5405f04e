"""Batch conflicts against a brute-force comparison of every pair, on
made-up requests with bursts, publishes at the same instant, windows of
zero and of one second, and timestamps one microsecond apart."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from pkgvault import schemas
from pkgvault.operators import publish as P
from pkgvault.sources.tables import read_table
from tests.conftest import tables_dir

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _requests(rng: random.Random, n: int, window: int) -> list[tuple]:
    rows = []
    for i in range(n):
        offset = rng.choice([rng.randint(0, 3 * max(window, 1)), 0, window, 2 * window,
                             rng.randint(0, 10)])
        at = T0 + dt.timedelta(seconds=offset, microseconds=rng.choice([0, 0, 1]))
        rows.append((1000 - 3 * i, rng.choice(["a", "b"]), "t", "p",
                     rng.choice(["true", None, "True"]), rng.choice(["false", "true"]),
                     "false", "false", True, False, at))
    return rows


def _brute_force(rows: list[tuple], window: int) -> set[tuple]:
    def channel(r):
        return "testing" if r[5] == "true" else "updates" if r[4] == "true" else "release"
    found = {}
    for a in rows:
        for b in rows:
            if (a[0] != b[0] and a[1] == b[1] and a[2] == b[2] and channel(a) == channel(b)
                    and abs(a[10] - b[10]) <= dt.timedelta(seconds=window)):
                n, first = found.get(a[0], (0, None))
                found[a[0]] = (n + 1, b[0] if first is None else min(first, b[0]))
    by_id = {r[0]: r for r in rows}
    return {(pid, by_id[pid][2], by_id[pid][1], channel(by_id[pid]), n, first)
            for pid, (n, first) in found.items()}


@pytest.mark.parametrize("seed,n,window", [(1, 40, 0), (2, 40, 1), (3, 60, 5), (4, 30, 3600),
                                           (5, 1, 60), (6, 80, 2)])
def test_conflicts_match_every_pair(spark, seed, n, window):
    rows = _requests(random.Random(seed), n, window)
    df = spark.createDataFrame(rows, schemas.RAW["publish_requests"])
    got = {tuple(r) for r in P.publish_batch_conflicts(df, window).collect()}
    assert got == _brute_force(rows, window)


def test_dyadic_cover_is_exact(spark):
    rng = random.Random(11)
    ranges = [(lo, lo + rng.randint(-2, 300)) for lo in (rng.randint(0, 10_000) for _ in range(60))]
    ranges += [(5, 5), (0, 0), (7, 6), (1 << 40, (1 << 40) + 3_600_000_000)]
    df = spark.createDataFrame(ranges, "lo long, hi long")
    levels = 34
    rows = df.select("lo", "hi", P.dyadic_cover(F.col("lo"), F.col("hi"), levels)
                     .alias("cover")).collect()
    for r in rows:
        spans = sorted((c.idx << c.level, ((c.idx + 1) << c.level) - 1) for c in r.cover)
        if r.lo > r.hi:
            assert spans == []
            continue
        assert spans[0][0] == r.lo and spans[-1][1] == r.hi
        assert all(a[1] + 1 == b[0] for a, b in zip(spans, spans[1:]))
        assert len(spans) <= 2 * levels


def test_interval_counts_are_not_broadcast(spark):
    # the table is small, but not the counts made from it
    df = P.publish_batch_conflicts(read_table(spark, tables_dir("sf0.001"), "publish_requests"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
