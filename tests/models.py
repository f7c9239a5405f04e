"""Row-at-a-time models of the publish, undo and dependency rules, written as
plainly as possible in Python, to check the set-wise Spark operators."""

from __future__ import annotations

import os
import re
from collections import defaultdict, deque

import pandas as pd

TOKEN = re.compile(r"[^ \t\r\n]+")
KEY = ["tree", "repo", "is_debug", "arch", "channel", "fullname"]


def load(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def flag(v) -> bool:
    return v == "true"


def catalog_dict(catalog: pd.DataFrame) -> dict:
    live = {}
    for r in catalog[KEY + ["sha1"]].drop_duplicates().itertuples(index=False):
        sha1 = None if pd.isna(r.sha1) else r.sha1
        live[(r.tree, r.repo, bool(r.is_debug), r.arch, r.channel, r.fullname)] = sha1
    return live


def lists_of(change_lists: pd.DataFrame) -> dict:
    out = defaultdict(list)
    seen = set()
    for r in change_lists.itertuples(index=False):
        ident = (r.publish_id, r.arch, r.kind, r.body)
        if ident in seen:
            continue
        seen.add(ident)
        out[r.publish_id].append((r.arch, r.kind, TOKEN.findall(r.body or "")))
    return out


def apply_model(folder: str, fails=lambda publish_id: False):
    """Apply every admitted publish one after another; return (catalog, journal).

    A publish that ``fails`` is applied, then undone: the catalog goes back to what it
    was and the journal forgets it."""
    catalog = catalog_dict(load(folder, "repo_catalog"))
    store = {r.sha1: r for r in load(folder, "blob_store").itertuples(index=False)}
    lists = lists_of(load(folder, "change_lists"))
    reqs = load(folder, "publish_requests").sort_values(["requested_at", "publish_id"])
    journal = []
    for req in reqs.itertuples(index=False):
        pid = req.publish_id
        my = lists.get(pid, [])
        if req.mirror_locked:
            continue
        if any(tok not in store for arch, kind, toks in my if kind == "new" for tok in toks):
            continue
        testing = flag(req.testing)
        channel = "testing" if testing else ("updates" if flag(req.released) else "release")
        use_debug = req.build_for_platform == "orbit-server7" and not testing
        tree, repo = req.save_to_platform, req.repository_name
        # resolve additions: per arch, later position wins per file name
        adds = {}
        for arch, kind, toks in my:
            if kind != "new":
                continue
            for tok in toks:
                blob = store[tok]
                if use_debug and not blob.fullname.endswith(".rpm"):
                    continue
                is_debug = bool(use_debug and "debuginfo" in blob.name)
                adds[(tree, repo, is_debug, arch, channel, blob.fullname)] = tok
        before, journal_before = dict(catalog), len(journal)
        removed = set()
        for arch, kind, toks in my:
            if kind != "old":
                continue
            for tok in toks:
                for dbg in ([False, True] if use_debug else [False]):
                    k = (tree, repo, dbg, arch, channel, tok)
                    if k in catalog:
                        del catalog[k]
                        removed.add(k)
        for k in removed:
            if k not in adds:
                journal.append((pid, "removed", *k, before[k]))
        for k, sha1 in adds.items():
            if k in before:
                journal.append((pid, "replaced", *k, before[k]))
            journal.append((pid, "added", *k, sha1))
            catalog[k] = sha1
        if fails(pid):
            catalog = before
            del journal[journal_before:]
    return catalog, journal


def revert_model(catalog: dict, journal: pd.DataFrame, publish_ids, order_desc) -> dict:
    """Undo ``publish_ids`` in the given order: delete additions, then restore."""
    catalog = dict(catalog)
    for pid in order_desc:
        if pid not in publish_ids:
            continue
        rows = journal[journal.publish_id == pid].sort_values("logged_at")
        for r in rows.itertuples(index=False):
            if r.action == "added":
                catalog.pop((r.tree, r.repo, bool(r.is_debug), r.arch, r.channel, r.fullname), None)
        restored = set()
        for r in rows.itertuples(index=False):
            if r.action != "added":
                k = (r.tree, r.repo, bool(r.is_debug), r.arch, r.channel, r.fullname)
                if k in restored:
                    continue
                restored.add(k)
                catalog[k] = None if pd.isna(r.sha1) else r.sha1
    return catalog


def undo_order(journal: pd.DataFrame) -> list:
    """Publish ids, latest logged_at (then highest id) first."""
    last = journal.groupby("publish_id")["logged_at"].max().reset_index()
    last = last.sort_values(["logged_at", "publish_id"], ascending=False)
    return list(last.publish_id)


def closure_model(index_rows: pd.DataFrame) -> dict:
    """(tree, repo, arch, channel, src, dst) -> least number of steps (BFS)."""
    groups = defaultdict(list)
    for r in index_rows.itertuples(index=False):
        groups[(r.tree, r.repo, r.arch, r.channel)].append(r)
    out = {}
    for g, rows in groups.items():
        providers = defaultdict(set)
        for r in rows:
            for cap in r.provides:
                providers[cap].add(r.fullname)
        edges = defaultdict(set)
        for r in rows:
            for req in r.requires:
                for dst in providers.get(req, ()):
                    if dst != r.fullname:
                        edges[r.fullname].add(dst)
        for src in {r.fullname for r in rows}:
            dist = {}
            queue = deque([(n, 1) for n in edges.get(src, ())])
            while queue:
                node, d = queue.popleft()
                if node in dist:
                    continue
                dist[node] = d
                for nxt in edges.get(node, ()):
                    if nxt not in dist:
                        queue.append((nxt, d + 1))
            for dst, d in dist.items():
                out[(*g, src, dst)] = d
    return out
