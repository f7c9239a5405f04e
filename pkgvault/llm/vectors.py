"""Exact top-k search by inner product with cover trees over queries and data.

Data vectors are dealt to cells by their nearest pivot. In each cell a cover
tree is built over the data and another over the queries that may find
something there. Both are walked together: for vectors q and r in balls around
a and b with radii s and t, <q, r> is at most <a, b> + s|b| + t|q|. A pair of
nodes is skipped if this falls below the worst kth score of its queries. How
much is skipped depends on the vectors: clusters are, evenly spread ones aren't.

The pivots and a first lower bound for every query come from a bounded sample of
the data. They decide how much is skipped, never what is found: every data
vector is in a cell, and a cell is left out for a query only by the same bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pkgvault.session import ship_package

SAMPLE_VECTORS = 4096
#: Pivots for up to so many vectors each, but no fewer and no more than these.
CELL_VECTORS = 5_000
CELLS = 32
MOST_CELLS = 512
#: Data vectors and queries that one task's group holds on average, at most.
GROUP_VECTORS = 20_000
#: A node of more vectors has children, up to so many.
LEAF = 256
FAN_OUT = 16


def whole_number_vector(vector: Column, scale: int = 64) -> Column:
    """Components times ``scale``, rounded down; null if the vector is null or
    has a null or non-finite component."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~F.coalesce(bad, F.lit(False)), scaled)


def farthest_first(x: np.ndarray, count: int) -> np.ndarray:
    """Numbers of rows of ``x`` picked one by one, each farthest from those before."""
    chosen, gap = [0], np.full(len(x), np.inf)
    while len(chosen) < min(count, len(x)):
        gap = np.minimum(gap, ((x - x[chosen[-1]]) ** 2).sum(1))
        if not gap.max():
            break
        chosen.append(int(gap.argmax()))
    return np.array(chosen)


class CoverNode:
    """Rows ``rows`` of ``x``, all within ``radius`` of ``centre``.

    Children's centres are picked farthest first, so they lie at least as far apart as
    any row lies from its own. Every row goes to the child with the nearest centre.
    """

    def __init__(self, x: np.ndarray, rows: np.ndarray, centre: int):
        self.rows, self.centre = rows, x[centre]
        members = x[rows]
        self.norm = float(np.sqrt(self.centre @ self.centre))
        self.reach = float(np.sqrt((members * members).sum(1).max(initial=0)))  # largest norm
        self.radius = float(np.sqrt(((members - self.centre) ** 2).sum(1).max(initial=0)))
        self.children: list[CoverNode] = []
        if len(rows) > LEAF and self.radius:
            chosen = farthest_first(members, FAN_OUT)
            owner = ((members[chosen] ** 2).sum(1) - 2 * members @ members[chosen].T).argmin(1)
            self.children = [CoverNode(x, rows[owner == i], rows[c]) for i, c in enumerate(chosen)]


def most_similar(q: CoverNode, r: CoverNode) -> float:
    """No inner product between members of ``q`` and ``r`` is larger."""
    between = q.centre @ r.centre
    # The margin covers rounding in radii and norms; scores themselves are exact.
    return min(between + q.radius * r.norm + r.radius * q.reach, between + r.radius * q.norm + q.radius * r.reach) + 1e-3


def search_trees(queries: np.ndarray, floor: np.ndarray, data: np.ndarray, ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Best ``k`` (scores, ids) in ``data`` per query, ties to smaller ids, and the
    number of node pairs skipped.

    ``floor`` holds scores that each query is known to reach ``k`` times.
    Missing results have score -inf.
    """
    order = np.argsort(ids, kind="stable")
    data, ids = data[order], ids[order]
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    worst = floor.astype(float).copy()
    pairs = [(CoverNode(queries, np.arange(len(queries)), 0), CoverNode(data, np.arange(len(data)), 0))]
    skipped = 0
    while pairs:
        q, r = pairs.pop()
        if most_similar(q, r) < worst[q.rows].min():
            skipped += 1
            continue
        if r.children and (not q.children or r.radius >= q.radius):
            # The most promising child is visited first and raises the bar for the others.
            pairs += sorted(((q, c) for c in r.children), key=lambda p: p[0].centre @ p[1].centre)
        elif q.children:
            pairs += [(c, r) for c in q.children]
        else:
            all_scores = np.concatenate((scores[q.rows], queries[q.rows] @ data[r.rows].T), 1)
            all_ids = np.concatenate((found[q.rows], np.broadcast_to(ids[r.rows], (len(q.rows), len(r.rows)))), 1)
            best = np.lexsort((all_ids, -all_scores))[:, :k]
            scores[q.rows] = np.take_along_axis(all_scores, best, 1)
            found[q.rows] = np.take_along_axis(all_ids, best, 1)
            worst[q.rows] = np.maximum(worst[q.rows], scores[q.rows, -1])
    return scores, found, skipped


def top_inner_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` largest inner products of every query with all other rows.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers, of one length);
    ``is_query`` picks the queries among them. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``, and a
    query with fewer than ``k`` other rows gets all of them.

    Rows with a null ``vec_id`` or ``vector`` take no part. Repeated ids count
    once, with the first vector in sort order. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = (vectors.where("vec_id is not null and vector is not null")
            .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
            .agg(F.min(F.col("vector").cast("array<double>")).alias("vector")))
    total, n_queries = rows.agg(F.count("*"), F.count_if(is_query)).first()
    sample = np.array([r["vector"] for r in rows.select("vector", "vec_id").orderBy(
        F.xxhash64("vec_id")).limit(SAMPLE_VECTORS).collect()], float)
    schema = "query_id long, rank int, vec_id long, score long"
    if not total or not n_queries or not sample.size:
        return spark.createDataFrame([], schema)
    pivots = sample[farthest_first(sample, min(max(CELLS, total // CELL_VECTORS), MOST_CELLS))]
    query_groups = -(-n_queries // GROUP_VECTORS)

    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch.to_numpy()) if len(batch) else np.zeros((0, pivots.shape[1]))
            gap = np.maximum((x * x).sum(1)[:, None] - 2 * x @ pivots.T + (pivots * pivots).sum(1), 0)
            yield pd.DataFrame({"cell": gap.argmin(1), "gap": np.sqrt(gap.min(1, initial=np.inf))})

    dealt = rows.withColumn("near", F.pandas_udf(nearest, "cell int, gap double")("vector"))
    held = {r["cell"]: r for r in dealt.groupBy("near.cell").agg(
        F.max("near.gap").alias("radius"), F.count("*").alias("n")).collect()}
    cells = np.array(sorted(held))
    radii, centres = np.array([held[c]["radius"] for c in cells]), pivots[cells]
    # A cell of many alike vectors is cut into groups that tasks can hold.
    groups = F.array(*[F.lit(-(-held[c]["n"] // GROUP_VECTORS) if c in held else 1) for c in range(len(pivots))])
    groups_of = lambda cell: F.get(groups, cell)
    centre_norms = np.sqrt((centres ** 2).sum(1))

    def routed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        """A score that each query reaches ``k`` times without itself, and the
        cells where it may find as much."""
        for batch in batches:
            x = np.stack(batch.to_numpy()) if len(batch) else np.zeros((0, pivots.shape[1]))
            scores = x @ sample.T
            # The query may itself be in the sample: one more score than k is needed.
            floor = (np.partition(scores, -k - 1, 1)[:, -k - 1] if len(sample) > k
                     else np.full(len(x), -np.inf))
            bound = x @ centres.T + np.sqrt((x * x).sum(1))[:, None] * radii + 1e-3
            yield pd.DataFrame({"floor": floor, "cells": [cells[b >= f].tolist() for b, f in zip(bound, floor)]})

    queries = (rows.where(is_query)
               .withColumn("route", F.pandas_udf(routed, "floor double, cells array<int>")("vector"))
               .select("vec_id", "vector", "route.floor", F.explode("route.cells").alias("cell"))
               .select("*", F.explode(F.sequence(F.lit(0), groups_of(F.col("cell")) - 1)).alias("part"),
                       F.pmod(F.xxhash64("vec_id"), F.lit(query_groups)).cast("int").alias("block")))
    data = dealt.select("vec_id", "vector", "near.cell",
                        F.pmod(F.xxhash64("vec_id"), groups_of(F.col("near.cell"))).cast("int").alias("part"),
                        F.explode(F.sequence(F.lit(0), F.lit(query_groups - 1))).alias("block"))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        if not len(asked) or not len(held):
            return empty
        # One more than k, as the query itself may be among the results.
        scores, ids, _ = search_trees(np.stack(asked["vector"].to_numpy()), asked["floor"].to_numpy(),
                                   np.stack(held["vector"].to_numpy()), held["vec_id"].to_numpy(), k + 1)
        who = np.repeat(asked["vec_id"].to_numpy(), k + 1)
        real = np.isfinite(scores.ravel()) & (ids.ravel() != who)
        return pd.DataFrame({"query_id": who[real], "vec_id": ids.ravel()[real],
                             "score": scores.ravel()[real].astype("int64")})

    keys = ["cell", "part", "block"]
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (queries.groupBy(*keys).cogroup(data.groupBy(*keys))
            .applyInPandas(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
