"""Publish cost outliers against a brute force in pandas: each past
publish's net bytes per repository from the journal and the store, the
repository's exact 99th percentile of their absolute values (small groups,
where the quantile summary is exact), and the pending publishes above it."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from pkgvault.plans import jobs
from tests.conftest import tables_dir

FOLDERS = [f for f in ("odd", "sf0.1") if os.path.isdir(tables_dir(f))]


def _net(journal: pd.DataFrame, store: pd.DataFrame) -> pd.DataFrame:
    rows = journal.merge(store[["sha1", "size_bytes"]], on="sha1", how="left")
    size = rows["size_bytes"].fillna(0)
    sign = rows["action"].map({"added": 1, "replaced": -1, "removed": -1}).fillna(0)
    rows = rows.assign(net_bytes=size * sign)
    return rows.groupby(["publish_id", "tree", "repo"], as_index=False)["net_bytes"].sum()


@pytest.mark.parametrize("folder", FOLDERS)
def test_outliers_match_brute_force(spark, folder):
    where = tables_dir(folder)
    journal = pd.read_parquet(os.path.join(where, "publish_journal.parquet"))
    journal = journal[["publish_id", "action", "tree", "repo", "is_debug", "arch", "channel",
                       "fullname", "sha1", "logged_at"]].drop_duplicates()
    store = pd.read_parquet(os.path.join(where, "blob_store.parquet"))
    past = _net(journal, store)
    pending = (jobs.publish_size_delta(spark, where).toPandas()
               .groupby(["publish_id", "tree", "repo"], as_index=False)["net_bytes"].sum())

    expected = set()
    for (tree, repo), group in past.groupby(["tree", "repo"]):
        values = sorted(abs(group["net_bytes"]).tolist())
        if len(values) < 5:
            continue
        high = values[math.ceil(0.99 * len(values)) - 1]
        usual = values[math.ceil(0.5 * len(values)) - 1]
        mine = pending[(pending["tree"] == tree) & (pending["repo"] == repo)]
        for row in mine.itertuples(index=False):
            if abs(row.net_bytes) > high:
                expected.add((row.publish_id, tree, repo, int(row.net_bytes), len(values),
                              int(usual), int(high)))

    got = {(r.publish_id, r.tree, r.repo, r.net_bytes, r.n_history, r.usual_bytes, r.high_bytes)
           for r in jobs.publish_cost_outliers(spark, where).collect()}
    assert got == expected
    if folder == "sf0.1":
        assert got
