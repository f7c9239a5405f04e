"""Causes of failed builds and shifts in failure rates, against plain models and on
made-up builds whose causes and shifts are known."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from pkgvault.operators.failures import build_failure_shifts, failure_signatures
from pkgvault.plans import jobs
from pkgvault.sources import Tables
from tests.conftest import tables_dir

STAGES = {"srpm_failed": "src-rpm", "rpm_failed": "rpm"}


def pattern_of(line: str, names: set) -> str:
    def star(word):
        bare = word.rstrip(":,.")
        return "*" if bare in names or any(not c.isalpha() for c in bare) else word
    return " ".join(map(star, line.split()))


def signatures_model(outcomes: dict, logs: list, names: set) -> dict:
    seen = defaultdict(dict)  # (build, stage) -> pattern -> first place
    for build, stage, name, content in sorted(logs, key=lambda r: (r[0], r[1], r[2].encode())):
        for i, line in enumerate(bytes(content).decode("utf-8", "replace").split("\n")):
            if line.split():
                seen[build, stage].setdefault(pattern_of(line, names), (name.encode(), i))
    good = Counter(p for b, o in outcomes.items() if o == "success" for p in {*seen[b, "rpm"], *seen[b, "src-rpm"]})
    failed = {b: STAGES[o] for b, o in outcomes.items() if o in STAGES}
    shared = Counter(p for b, stage in failed.items() for p in seen[b, stage])
    causes = {b: (stage, min(seen[b, stage], default="", key=lambda p, b=b, stage=stage: (
        good[p], shared[p] < 2, seen[b, stage][p]))) for b, stage in failed.items()}
    sizes = Counter(causes.values())
    return {b: (*c, sizes[c]) for b, c in causes.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_signatures_equal_model(spark, folder):
    t = Tables(spark, tables_dir(folder))
    outcomes = {r.build_id: r.outcome for r in jobs.build_outcomes(spark, tables_dir(folder)).collect()}
    logs = [tuple(r) for r in t.build_artifacts.where("file_name like '%.log'").collect()]
    names = {r.name for r in t.blob_store.select("name").collect()}
    found = jobs.failure_signatures(spark, tables_dir(folder)).collect()
    expected = signatures_model(outcomes, logs, names)
    assert {r.build_id: tuple(r[1:]) for r in found} == expected and len(found) == len(expected)


def test_made_up_failures_are_grouped_by_cause(spark):
    # Made-up logs: two known causes among steps that every build prints
    dice, outcomes, logs, truth = random.Random(1), {}, [], {}
    for b in range(60):
        cause = ("disk", "header", None)[b % 3]
        steps = [f"step {i} of {dice.randrange(99)}: ok, ångström" for i in range(dice.randrange(3, 9))]
        error = {"disk": f"No space left writing /tmp/x{b}, {b} blocks", "header": f"cannot find header for zlib: line {b}",
                 None: "all tests passed"}[cause]
        steps.insert(dice.randrange(len(steps)), error)
        outcomes[b] = "success" if cause is None else "rpm_failed"
        logs.append((b, "rpm", "build.log", bytearray("\n".join(steps).encode() + b"\n\xff\xfe broken")))
        truth[b] = cause
    outcomes[99] = "srpm_failed"  # left no logs
    found = failure_signatures(spark.createDataFrame(list(outcomes.items()), "build_id long, outcome string"),
                               spark.createDataFrame(logs, "build_id long, stage string, file_name string, content binary"),
                               spark.createDataFrame([("zlib",), ("lib2",)], "name string")).collect()
    assert {r.cause: {truth.get(x.build_id) for x in found if x.cause == r.cause} for r in found} == {
        "No space left writing * * blocks": {"disk"}, "cannot find header for * line *": {"header"}, "": {None}}
    assert {r.n_builds for r in found} == {20, 1}
    assert {r.build_id: tuple(r[1:]) for r in found} == signatures_model(outcomes, logs, {"zlib", "lib2"})


def shifts_model(days: list, min_gain: float) -> list:
    """Cut one stretch of (day, builds, failed), trying every day."""
    def gain(cut):
        total = sum(n for _, n, _ in days)
        table = [[sum(f for _, _, f in part), sum(n - f for _, n, f in part)] for part in (days[:cut], days[cut:])]
        return 2 * sum(x * math.log(x * total / (sum(row) * sum(r[i] for r in table)))
                       for row in table for i, x in enumerate(row) if x)
    gains = [gain(cut) for cut in range(1, len(days))]
    if not gains or max(gains) < min_gain:
        return [(days[0][0], days[-1][0], sum(n for _, n, _ in days), sum(f for _, _, f in days))]
    cut = next(i for i, g in enumerate(gains, 1) if g >= max(gains) - 1e-9)
    return shifts_model(days[:cut], min_gain) + shifts_model(days[cut:], min_gain)


@pytest.mark.parametrize("min_gain", [20.0, 3.0])
def test_shifts(spark, min_gain):
    # Made-up builds: one platform shifts twice, one is steady, one always fails
    dice, rows, start = random.Random(5), [], dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rates = {"shifting": lambda d: 0.6 if 20 <= d < 35 else 0.05, "steady": lambda d: 0.2, "broken": lambda d: 1.0}
    for platform, rate in rates.items():
        for d in range(60):
            rows += [(platform, start + dt.timedelta(days=d, hours=dice.randrange(24)), 5 * int(dice.random() < rate(d)))
                     for _ in range(dice.randrange(12))]
    table = spark.createDataFrame(rows, "platform string, started_at timestamp, exit_code int")
    found = sorted(tuple(r) for r in build_failure_shifts(table, min_gain).collect())
    expected = []
    for platform in rates:
        days = defaultdict(lambda: [0, 0])
        for p, t, code in rows:
            if p == platform:
                days[t.date()][0] += 1
                days[t.date()][1] += code != 0
        expected += [(platform, *r, r[3] / r[2]) for r in shifts_model([(d, *v) for d, v in sorted(days.items())], min_gain)]
    assert found == sorted(expected)
    if min_gain == 20:
        assert Counter(r[0] for r in found) == {"shifting": 3, "steady": 1, "broken": 1}


def test_shifts_over_the_tables(spark):
    found = jobs.build_failure_shifts(spark, tables_dir("odd")).collect()
    assert sum(r.n_builds for r in found) == Tables(spark, tables_dir("odd")).build_runs.count()
