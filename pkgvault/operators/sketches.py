"""Approximate answers for dashboards, computed with mergeable summaries that
Spark combines map-side (HyperLogLog++, quantile summaries, min-hash
signatures), so no group is ever gathered into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgvault.session import cut_lineage

#: Relative standard deviation asked of HyperLogLog++ (about 16k registers).
HLL_RSD = 0.01
#: Groups whose estimate is below this are counted exactly.
EXACT_BELOW = 1000
#: Accuracy of the quantile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
#: Hash functions of a min-hash signature, and how many make a band.
MINHASHES = 128
BAND_HASHES = 2


def approx_distinct_names(index_rows: DataFrame) -> DataFrame:
    """Estimated distinct package names per ``(tree, repo)``.

    HyperLogLog++ per group; groups with a small estimate are then counted
    exactly over just their rows, so small repositories get exact counts.
    """
    est = (index_rows.groupBy("tree", "repo")
           .agg(F.approx_count_distinct("name", HLL_RSD).alias("est")))
    small = est.where(F.col("est") < EXACT_BELOW).select("tree", "repo")
    exact = (index_rows.join(small, ["tree", "repo"], "left_semi")
             .groupBy("tree", "repo").agg(F.count_distinct("name").alias("exact")))
    return (est.join(exact, ["tree", "repo"], "left")
            .select("tree", "repo",
                    F.coalesce("exact", "est").cast("long").alias("approx_names")))


def approx_size_quantiles(store: DataFrame) -> DataFrame:
    """Approximate median and 99th percentile of blob size per architecture."""
    q = F.percentile_approx("size_bytes", [0.5, 0.99], QUANTILE_ACCURACY)
    return (store.groupBy("arch")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("arch", "n", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p99")))


def approx_top_requirements(store: DataFrame, share: float = 0.001) -> DataFrame:
    """Requirement names counted once per blob whose count exceeds ``share``
    of all blobs.

    Counting is an aggregation combined map-side, holding one counter per
    distinct name and task (spilling when needed); counts are exact, so they
    never over- or under-count.
    """
    per_blob = store.select("sha1", F.explode(F.array_distinct("requires")).alias("requirement"))
    counts = per_blob.groupBy("requirement").agg(F.count(F.lit(1)).alias("est_count"))
    n_blobs = store.select(F.count(F.lit(1))).scalar()
    return (counts.where(F.col("est_count") > n_blobs * F.lit(share))
            .select("requirement", "est_count"))


def similar_candidates(sets: DataFrame, key: str, item: str) -> DataFrame:
    """Pairs ``(a, b)`` of sets whose min-hash signatures agree on a whole band.

    Each hash function keeps a set's smallest value, so two sets of Jaccard
    similarity J agree on one with probability J and on a band of two with J².
    With 64 bands, a pair at 0.5 is missed once in 10⁸ and one at 0.02 is
    compared once in 40. ``sets`` has one row per set (``key``) and ``item``.
    """
    smallest = [F.min(F.xxhash64(F.lit(i), "h")).alias(f"m{i}") for i in range(MINHASHES)]
    signatures = sets.select(key, F.xxhash64(item).alias("h")).groupBy(key).agg(*smallest)
    bands = [F.xxhash64(F.lit(i), *(f"m{j}" for j in range(i, i + BAND_HASHES)))
             for i in range(0, MINHASHES, BAND_HASHES)]
    buckets = cut_lineage(signatures.select(key, F.explode(F.array(*bands)).alias("bucket")))
    return (buckets.withColumnRenamed(key, "a").join(buckets.withColumnRenamed(key, "b"), "bucket")
            .where("a < b").select("a", "b").distinct())


def approx_repo_similarity(catalog: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Pairs of repositories (``tree/repo``) whose sets of content hashes have
    Jaccard similarity of at least ``threshold``.

    Min-hash signatures pick the pairs to compare (a pair may be missed with
    the small probability :func:`similar_candidates` gives); their similarity
    is then computed from the sets themselves.
    """
    sets = cut_lineage(catalog.where(F.col("sha1").isNotNull())
                       .select(F.concat_ws("/", "tree", "repo").alias("rk"), "sha1").distinct())
    sizes = sets.groupBy("rk").agg(F.count(F.lit(1)).alias("n"))
    shared = (similar_candidates(sets, "rk", "sha1")
              .join(sets.select(F.col("rk").alias("a"), "sha1"), "a")
              .join(sets.select(F.col("rk").alias("b"), "sha1"), ["b", "sha1"])
              .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_both")))
    est = (shared.join(sizes.select(F.col("rk").alias("a"), F.col("n").alias("n_a")), "a")
           .join(sizes.select(F.col("rk").alias("b"), F.col("n").alias("n_b")), "b")
           .withColumn("est", F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))))
    return (est.where(F.col("est") >= F.lit(threshold))
            .select(F.col("a").alias("repo_a"), F.col("b").alias("repo_b"),
                    F.col("est").alias("est_jaccard")))
