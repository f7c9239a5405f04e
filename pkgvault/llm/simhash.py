"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's 64-bit fingerprint is the majority vote of its word shingles'
hashes. Fingerprints that differ in few bits link their documents, directly or
through others.

Finding the links takes three steps:

1. *Overlapping shards.* The 64 bits are cut into ``N_BANDS`` bands. Up to
   ``max_bits`` differing bits touch as many bands at most, so two linked
   fingerprints agree on at least ``N_BANDS - max_bits`` bands. Each fingerprint
   goes to one shard for every such choice of bands, hence every linked pair
   meets in a shard.
2. *Vantage-point trees.* A large shard is split by Hamming distance from a
   vantage point. The triangle inequality bounds which side a partner can be
   on; fingerprints near the boundary go to both sides.
3. *Components.* Each shard reports its connected groups as stars, which are
   joined across shards by repeated star contraction.

Equal fingerprints are merged before all this, so a group of copies costs no
more than one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgvault.session import cut_lineage, fresh_path, ship_package

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
N_BANDS = 6
#: Groups up to this size are compared pair by pair, without a tree.
SMALL_GROUP = 8
#: A tree node of at most so many fingerprints is searched directly.
LEAF = 1024
#: Hashes voted on at a time, which bounds the memory of very long texts.
VOTE_BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of UTF-8 ``text`` as an unsigned integer; 0 without words.

    ``bytes.lower`` and ``bytes.split`` touch ASCII letters and white space
    only, whatever the language of the text.
    """
    from xxhash import xxh64_intdigest

    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    last = ends[-n:]
    votes = np.zeros(64, np.int64)
    for at in range(0, n, VOTE_BLOCK):
        hashes = np.array([xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in
                           zip(starts[at:at + VOTE_BLOCK][:n - at].tolist(),
                               last[at:at + VOTE_BLOCK].tolist())], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > n).view("<u8")[0])


def _unvisited_groups(x: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Connected groups of two or more in ``x``, each grown from one member by
    searching only what no group holds yet."""
    while len(x):
        group, todo, x = [x[0]], [x[0]], x[1:]
        while todo and len(x):
            near = np.bitwise_count(x ^ todo.pop()) <= max_bits
            if near.any():
                group.extend(x[near])
                todo.extend(x[near])
                x = x[~near]
        if len(group) > 1:
            yield np.array(group, np.uint64)


def linked_groups(x: np.ndarray, max_bits: int = MAX_BITS) -> Iterator[np.ndarray]:
    """Groups of fingerprints connected within ``x`` (distinct, unsigned).

    Each node of the tree splits its fingerprints by distance from a vantage
    point. Two within ``max_bits`` of each other differ by no more than that in
    their distance from it, so the inner side also takes a rim of that width
    and no pair is separated. Groups may overlap; together they connect all
    that is connected.
    """
    nodes = [x]
    while nodes:
        x = nodes.pop()
        if len(x) <= LEAF:
            yield from _unvisited_groups(x, max_bits)
            continue
        distance = np.bitwise_count(x ^ x[0]).astype(np.int64)
        cut = int(np.median(distance))
        inner, outer = x[distance <= cut + max_bits], x[distance > cut]
        if len(inner) > 0.8 * len(x):  # the rim holds nearly all: splitting doesn't pay
            yield from _unvisited_groups(x, max_bits)
        else:
            nodes += [inner, outer]


def _shard_stars(key: np.ndarray, x: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (member, smallest member) in shards given as runs of equal keys."""
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    sizes = np.diff(np.concatenate((first, [len(key)])))
    size = np.repeat(sizes, sizes)
    high, low = [], []
    for step in range(1, SMALL_GROUP):
        a, b = slice(None, -step), slice(step, None)
        near = (key[a] == key[b]) & (size[a] <= SMALL_GROUP)
        near[near] = np.bitwise_count(x[a][near] ^ x[b][near]) <= max_bits
        low.append(np.minimum(x[a][near], x[b][near]))
        high.append(np.maximum(x[a][near], x[b][near]))
    for at, n in zip(first[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        for group in linked_groups(x[at:at + n], max_bits):
            centre = group.min()
            others = group[group != centre]
            high.append(others)
            low.append(np.full(len(others), centre))
    return np.concatenate(high), np.concatenate(low)


def _links(frame: DataFrame, max_bits: int) -> DataFrame:
    """Links among the distinct fingerprints (column ``fp``) of ``frame``."""
    edges = [round(64 * i / N_BANDS) for i in range(N_BANDS + 1)]
    band = [F.shiftrightunsigned("fp", a).bitwiseAND(F.lit((1 << (b - a)) - 1))
            for a, b in zip(edges, edges[1:])]
    shards = [F.xxhash64(F.lit(i), *(band[j] for j in chosen))
              for i, chosen in enumerate(combinations(range(N_BANDS), N_BANDS - max_bits))]

    def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, x = np.empty(0, np.int64), np.empty(0, np.uint64)

        def found(k, v):
            high, low = _shard_stars(k, v, max_bits)
            return pa.RecordBatch.from_arrays(
                [pa.array(high.view(np.int64)), pa.array(low.view(np.int64))], ["a", "b"])

        for batch in batches:
            key = np.concatenate((key, batch.column(0).to_numpy()))
            x = np.concatenate((x, batch.column(1).to_numpy().view(np.uint64)))
            done = int(np.searchsorted(key, key[-1])) if len(key) else 0
            if done:  # the last shard may go on in the next batch
                yield found(key[:done], x[:done])
                key, x = key[done:], x[done:]
        if len(key):
            yield found(key, x)

    return (frame.select(F.explode(F.array(*shards)).alias("shard"), "fp")
            .repartition("shard").sortWithinPartitions("shard")
            .mapInArrow(stars, "a long, b long").distinct())


def _contract(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node, root being its component's smallest.

    Alternates between linking each node's larger neighbours to its smallest
    one and linking its smaller neighbours to their smallest. The number of
    rounds grows with the logarithm of a component's size.
    """
    def stars(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        joined = edges.join(least, "a").select("a", "b", F.least("a", "least").alias("least"))
        if larger:
            moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
                least.select("a", F.col("least").alias("b")))
        return moved.where("a != b").distinct()

    state = None
    while True:
        links = cut_lineage(stars(stars(links, True), False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def near_duplicates(docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``docs``.

    Returns ``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the
    smallest ``doc_id`` reachable through fingerprints that differ in at most
    ``max_bits`` bits (fewer than ``N_BANDS``).

    Null, empty and blank texts have fingerprint zero and link like any other.
    A text of fewer than ``shingle_words`` words is one shingle. Repeated rows
    and ids each get their row. A row without id belongs to its group but never
    names it; a group without any id has a null ``component_id``.
    """
    if not 0 <= max_bits < N_BANDS:
        raise ValueError(f"max_bits must be from 0 to {N_BANDS - 1}")
    spark = docs.sparkSession
    ship_package(spark)

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fp"])

    path = fresh_path(spark, "fingerprints")
    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
     .mapInArrow(voted, "doc_id long, fp long").write.parquet(path))
    rows = spark.read.schema("doc_id long, fp long").parquet(path)
    distinct = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    # Unsigned order doesn't matter here: any fixed order names a root.
    roots = _contract(_links(distinct, max_bits))
    member = distinct.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    group = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = member.join(group, "root").select(F.col("fp").alias("named"), "component_id")
    return rows.join(named, F.col("fp") == F.col("named")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
