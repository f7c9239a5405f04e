"""Properties: undoing applied publishes restores the catalog, keys stay
unique, and the input's partitioning does not change any result."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pkgvault import schemas
from pkgvault.operators import publish as P
from pkgvault.operators import revert as R
from pkgvault.plans import jobs
from tests.conftest import tables_dir

NAMES = [f"p{i}-1-1.x86_64.rpm" for i in range(6)] + ["notes.txt", "p0-debuginfo-1-1.x86_64.rpm"]
HASHES = [f"{i:040x}" for i in range(1, 13)]
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

catalog_rows = st.lists(st.tuples(st.sampled_from(["r1", "r2"]), st.booleans(),
                                  st.sampled_from(["i586", "x86_64"]),
                                  st.sampled_from(NAMES),
                                  st.one_of(st.none(), st.sampled_from(HASHES))),
                        max_size=12)
publish = st.tuples(st.sampled_from(["r1", "r2"]), st.booleans(),
                    st.lists(st.tuples(st.sampled_from(["i586", "x86_64"]),
                                       st.sampled_from(HASHES + ["f" * 40])), max_size=4),
                    st.lists(st.tuples(st.sampled_from(["i586", "x86_64"]),
                                       st.sampled_from(NAMES)), max_size=4))


def _inputs(spark, cat, pubs):
    # made-up catalog, store and publishes: every hash names one stored package
    store = [(h, NAMES[i % len(NAMES)], NAMES[i % len(NAMES)].split("-1-1")[0], None, "1", "1",
              "x86_64", [], [], 1, None, T0) for i, h in enumerate(HASHES)]
    # rows equal in their key are copies: the first hash drawn for a key holds
    # for every repeated row of it
    first_hash = {}
    for repo, dbg, arch, name, sha1 in cat:
        first_hash.setdefault((repo, dbg, arch, name), sha1)
    catalog = [("t", repo, dbg, arch, "release", name, first_hash[(repo, dbg, arch, name)], T0)
               for repo, dbg, arch, name, _ in cat]
    requests, lists = [], []
    for i, (repo, split, adds, removes) in enumerate(pubs):
        pid = 100 + i
        requests.append((pid, repo, "t", "orbit-server7" if split else "other", "false", "false",
                         "false", "false", True, False, T0 + dt.timedelta(minutes=i)))
        for arch in ("i586", "x86_64"):
            new = " ".join(h for a, h in adds if a == arch)
            old = "\n".join(n for a, n in removes if a == arch)
            lists.append((pid, arch, "new", new, T0))
            lists.append((pid, arch, "old", old, T0))
    mk = spark.createDataFrame
    return (mk(catalog, schemas.RAW["repo_catalog"]), mk(store, schemas.RAW["blob_store"]),
            mk(requests, schemas.RAW["publish_requests"]), mk(lists, schemas.RAW["change_lists"]))


def _set(df):
    return {tuple(r) for r in df.select(*schemas.CATALOG_COLUMNS).collect()}


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(cat=catalog_rows, pubs=st.lists(publish, min_size=1, max_size=3))
def test_revert_after_apply_is_identity(spark, cat, pubs):
    catalog, store, requests, lists = _inputs(spark, cat, pubs)
    gated = P.admit_publishes(requests, lists, store)
    new_catalog, journal = P.apply_changes(catalog, gated, lists, store)
    after = _set(new_catalog)
    keys = [r[:6] for r in after]
    assert len(keys) == len(set(keys))
    logged = (journal.join(requests.select("publish_id", F.col("requested_at").alias("logged_at")),
                           "publish_id"))
    undone = R.revert_changes(new_catalog, logged, journal.select("publish_id").distinct())
    assert _set(undone) == _set(P.distinct_catalog(catalog))


def test_repartitioned_input_gives_same_catalog(spark):
    where = tables_dir("sf0.01")
    t = jobs._t(spark, where)
    gated = P.admit_publishes(t.publish_requests, t.change_lists, t.blob_store)
    one, _ = P.apply_changes(t.repo_catalog.repartition(1), gated, t.change_lists, t.blob_store)
    many, _ = P.apply_changes(t.repo_catalog.repartition(13, "fullname"), gated,
                              t.change_lists.repartition(5), t.blob_store)
    assert _set(one) == _set(many)


def _exchange_inputs(df) -> list[str]:
    text = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    blocks = text.split("\n\n")
    return [b for b in blocks if "Exchange" in b.split("\n")[0]]


def test_no_payload_in_shuffles(spark):
    where = tables_dir("sf0.001")
    for name in ["select_outputs", "export_manifests", "unmet_requirements", "collect_logs"]:
        df = getattr(jobs, name)(spark, where)
        for block in _exchange_inputs(df):
            assert "content#" not in block, (name, block)


def test_no_cartesian_or_row_python(spark):
    where = tables_dir("sf0.001")
    for name in ["apply_journal", "refresh_index", "publish_batch_conflicts", "visible_packages",
                 "approx_repo_similarity", "testing_overlap", "removal_impact",
                 "publish_size_delta", "repo_growth_monthly", "publish_cost_outliers",
                 "dependency_cycles", "install_levels"]:
        plan = getattr(jobs, name)(spark, where)._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, name
        assert "BatchEvalPython" not in plan, name


def _journal_set(df):
    return {tuple(r) for r in df.select("publish_id", "action", *schemas.CATALOG_COLUMNS).collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_small_order_buckets_give_same_result(spark, folder):
    # with one, two or three publishes per bucket nearly every predecessor
    # comes from the state carried across buckets
    t = jobs._t(spark, tables_dir(folder))
    gated = P.admit_publishes(t.publish_requests, t.change_lists, t.blob_store)
    whole, whole_journal = P.apply_changes(t.repo_catalog, gated, t.change_lists, t.blob_store)
    expected, expected_journal = _set(whole), _journal_set(whole_journal)
    for size in (1, 2, 3):
        cat, journal = P.apply_changes(t.repo_catalog, gated, t.change_lists, t.blob_store,
                                       bucket_size=size)
        assert _set(cat) == expected, size
        assert _journal_set(journal) == expected_journal, size


def test_publish_order_is_dense_and_ordered(spark):
    where = tables_dir("sf0.01")
    t = jobs._t(spark, where)
    gated = P.admit_publishes(t.publish_requests, t.change_lists, t.blob_store)
    ranks = {r.publish_id: r.rank for r in P.publish_order(gated).collect()}
    admitted = sorted((r.requested_at, r.publish_id)
                      for r in gated.where(F.col("verdict") == P.ADMITTED).collect())
    assert ranks == {pid: i for i, (_, pid) in enumerate(admitted)}


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(cat=catalog_rows, pubs=st.lists(publish, min_size=2, max_size=4))
def test_one_publish_per_bucket_on_generated_batches(spark, cat, pubs):
    catalog, store, requests, lists = _inputs(spark, cat, pubs)
    gated = P.admit_publishes(requests, lists, store)
    whole, whole_journal = P.apply_changes(catalog, gated, lists, store)
    split, split_journal = P.apply_changes(catalog, gated, lists, store, bucket_size=1)
    assert _set(split) == _set(whole)
    assert _journal_set(split_journal) == _journal_set(whole_journal)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(cat=catalog_rows, pubs=st.lists(publish, min_size=1, max_size=4),
       locked=st.lists(st.booleans(), min_size=4, max_size=4))
def test_rejected_publishes_change_nothing(spark, cat, pubs, locked):
    catalog, store, requests, lists = _inputs(spark, cat, pubs)
    lock = F.col("publish_id").isin([100 + i for i, on in enumerate(locked) if on])
    requests = requests.withColumn("mirror_locked", lock)
    gated = P.admit_publishes(requests, lists, store)
    whole, whole_journal = P.apply_changes(catalog, gated, lists, store)

    kept = gated.where(F.col("verdict") == P.ADMITTED).select("publish_id")
    requests_kept = requests.join(kept, "publish_id", "left_semi")
    lists_kept = lists.join(kept, "publish_id", "left_semi")
    gated_kept = P.admit_publishes(requests_kept, lists_kept, store)
    alone, alone_journal = P.apply_changes(catalog, gated_kept, lists_kept, store)
    assert _set(alone) == _set(whole)
    assert _journal_set(alone_journal) == _journal_set(whole_journal)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(cat=catalog_rows, pubs=st.lists(publish, min_size=1, max_size=3))
def test_applying_twice_gives_the_catalog_of_once(spark, cat, pubs):
    catalog, store, requests, lists = _inputs(spark, cat, pubs)
    gated = P.admit_publishes(requests, lists, store)
    once, _ = P.apply_changes(catalog, gated, lists, store)
    twice, _ = P.apply_changes(once, gated, lists, store)
    assert _set(twice) == _set(once)
