"""Language-model scores of documents by stupid backoff over corpus counts.

A word scores its count after the previous word over that word's count. A pair
seen fewer than ``MIN_COUNT`` times in the corpus backs off to the word's share
of all words, times a fixed factor.

Counts come from the whole corpus. Documents are gathered in blocks of bounded
size; each block sends every distinct n-gram once, with its count, to the table
partition of the n-gram's hash. There the counts are summed and joined back to
the blocks that asked, which add up their documents' scores. A very frequent
n-gram so costs one row per block, not one per occurrence.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgvault.session import fresh_path, ship_package

BACKOFF = 0.4
MIN_COUNT = 2
#: Words in a block of documents. A longer document is a block of its own.
BLOCK_WORDS = 1 << 21
#: Words of the corpus per partition of the count table.
PARTITION_WORDS = 1 << 21

BLOCKS = "block string, doc_ids array<long>, sizes array<long>, vocabulary binary, words binary"


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents: word hashes once, and each word as its number."""
    from xxhash import xxh64_intdigest

    def block() -> pa.RecordBatch:
        hashes = np.fromiter(map(xxh64_intdigest, number), np.uint64, len(number))
        row = [[uuid.uuid4().hex], [ids], [sizes], [hashes.tobytes()],
               [_packed(np.concatenate(words).astype(np.uint32))]]
        kinds = [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays(list(map(pa.array, row, kinds)),
                                          ["block", "doc_ids", "sizes", "vocabulary", "words"])

    ids, sizes, words, number, held = [], [], [], {}, 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = (text.as_py() or b"").lower().split()
            ids.append(doc_id)
            sizes.append(len(found))
            words.append(np.array([number.setdefault(w, len(number)) for w in found], np.uint32))
            held += len(found)
            if held >= BLOCK_WORDS:
                yield block()
                ids, sizes, words, number, held = [], [], [], {}, 0
    if ids:
        yield block()


def _packed(numbers: np.ndarray) -> bytes:
    """Small numbers compress well, which keeps shuffles small."""
    return zlib.compress(numbers.tobytes(), 1)


class _Ngrams:
    """Distinct words and word pairs of a block, in the order of their table
    partitions. The same block always gives the same order."""

    def __init__(self, sizes: np.ndarray, vocabulary: bytes, words: bytes, partitions: int):
        self.vocabulary = np.frombuffer(vocabulary, np.uint64)
        self.words = np.frombuffer(zlib.decompress(words), np.uint32).astype(np.int64)
        n = max(1, len(self.vocabulary))
        #: Whether a word has another before it in its document.
        self.follows = np.ones(len(self.words), bool)
        starts = np.cumsum(sizes) - sizes
        self.follows[starts[sizes > 0]] = False
        at = np.flatnonzero(self.follows)
        pairs, self.pair_of, counts = np.unique(
            self.words[at - 1] * n + self.words[at], return_inverse=True, return_counts=True)
        mixed = self.vocabulary[pairs // n] * np.uint64(0x9E3779B97F4A7C15) ^ self.vocabulary[pairs % n]
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        self.hashes = np.concatenate((self.vocabulary, mixed ^ mixed >> np.uint64(32)))
        self.counts = np.concatenate((np.bincount(self.words, minlength=len(self.vocabulary)), counts))
        partition = (self.hashes % np.uint64(partitions)).astype(np.int64)
        self.order = np.argsort(partition, kind="stable")
        self.partitions, self.cuts = np.unique(partition[self.order], return_index=True)


def score_documents(docs: DataFrame, *, min_count: int = MIN_COUNT, backoff: float = BACKOFF) -> DataFrame:
    """``doc_id, n_words, log_score`` (natural log, summed over all words) and
    ``score`` (its mean per word) of every row.

    Words are compared in lower case. Null and blank texts have no
    words, a ``log_score`` of 0 and a null ``score``. Repeated rows are counted
    and scored like different documents; null ids are kept.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = fresh_path(spark, "word-blocks")
    (docs.select(F.col("doc_id").cast("long"), F.lower("text").cast("binary"))
     .mapInArrow(_gather, BLOCKS).write.option("compression", "zstd").parquet(path))
    blocks = spark.read.schema(BLOCKS).parquet(path)
    total = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    partitions = max(1, -(-total // PARTITION_WORDS))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                grams = _Ngrams(np.array(row["sizes"], np.int64), row["vocabulary"], row["words"], partitions)
                hashes, counts = grams.hashes[grams.order], grams.counts[grams.order].astype(np.uint32)
                cut = lambda a, pack: [pack(x) for x in np.split(a, grams.cuts[1:])] if len(a) else []
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams.partitions, pa.int64()), pa.array([row["block"]] * len(grams.partitions), pa.string()),
                     pa.array(cut(hashes, np.ndarray.tobytes), pa.binary()), pa.array(cut(counts, _packed), pa.binary())],
                    ["partition", "block", "hashes", "counts"])

    def count(frame: pd.DataFrame) -> pd.DataFrame:
        hashes = np.frombuffer(b"".join(frame["hashes"]), np.uint64)
        counts = np.frombuffer(b"".join(map(zlib.decompress, frame["counts"])), np.uint32)
        _, which = np.unique(hashes, return_inverse=True)
        totals = np.bincount(which, counts)[which].astype(np.int64)
        ends = np.cumsum(frame["hashes"].map(len).to_numpy() // 8)
        return frame[["partition", "block"]].assign(
            totals=[_packed(x) for x in np.split(totals, ends[:-1])])

    def add_up(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = block.iloc[0]
        sizes = np.array(row["sizes"], np.int64)
        sums = np.zeros(len(sizes))
        if sizes.sum():
            grams = _Ngrams(sizes, row["vocabulary"], row["words"], partitions)
            counts = np.empty(len(grams.hashes))
            counts[grams.order] = np.frombuffer(
                b"".join(map(zlib.decompress, answers.sort_values("partition")["totals"])), np.int64)
            single, pair = counts[:len(grams.vocabulary)], counts[len(grams.vocabulary):]
            logs = np.log(backoff * single[grams.words] / total)
            at = np.flatnonzero(grams.follows)
            seen = pair[grams.pair_of]
            known = seen >= min_count
            logs[at[known]] = np.log(seen[known] / single[grams.words[at[known] - 1]])
            some = sizes > 0
            sums[some] = np.add.reduceat(logs, (np.cumsum(sizes) - sizes)[some])
        return pd.DataFrame({"doc_id": pd.array(row["doc_ids"], "Int64"), "n_words": sizes, "log_score": sums})

    answers = (blocks.mapInArrow(ask, "partition long, block string, hashes binary, counts binary")
               .groupBy("partition").applyInPandas(count, "partition long, block string, totals binary"))
    return (blocks.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInPandas(add_up, "doc_id long, n_words long, log_score double")
            .withColumn("score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words"))))
