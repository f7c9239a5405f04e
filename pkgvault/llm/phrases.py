"""Phrase collocation mining: word sequences that occur together more often than
their parts would by chance.

Every word position is one padded window: its word and the up to four that follow
within its piece of text, in five columns. Only these longest windows are counted.
A ROLLUP over the columns then adds up the counts of all shorter phrases, as a phrase
occurs as often as all windows that begin with it.

Most windows are cut short before they are counted: a phrase that begins with a rare
one is rare itself. Which phrases may be frequent is known from two earlier passes that
count hashed phrases in tables of fixed size, first words and pairs, then phrases made of
frequent pairs. Those that share a place in a table only make windows longer than needed:
counts stay exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pkgvault.session import fresh_path, ship_package

#: Words in the longest phrase, and so window columns.
LONGEST = 5
COLUMNS = [f"w{i}" for i in range(1, LONGEST + 1)]
MIN_COUNT = 100
#: A phrase goes if a longer one around it occurs at least this often, in percent of it.
ABSORBED_PERCENT = 100
TOP = 2000
#: Places for hashed phrases, as a power of two. The filters that tasks get have one bit
#: each. Once most places are shared by ``MIN_COUNT`` phrases they no longer cut windows,
#: which then take more space, so corpora of many billions of words want more places.
PLACE_BITS = 25
BLOCK_BITS = 16
#: Bytes of text split at a time, and windows and words that a task holds.
TEXT_BLOCK = 1 << 22
WINDOW_BLOCK = 1 << 21
MAX_VOCABULARY = 1_000_000

BREAK = b"\xff"  # in no UTF-8 text
#: A-Z become lower case, ends of pieces a break and tabs a space.
CHARACTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r\t",
                             b"abcdefghijklmnopqrstuvwxyz" + BREAK * 10 + b" ")


def mix(hashes: np.ndarray, following: np.ndarray | None = None) -> np.ndarray:
    """Hashes of words, or of phrases and the word ``following`` each."""
    following = np.uint64(0) if following is None else following + np.uint64(1)
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15) + following * np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def place(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - PLACE_BITS)


def may_be_frequent(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    at = place(hashes)
    return (bits[at >> np.uint64(3)] >> (7 - (at & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)


class Vocabulary(dict):
    """Numbers a language's words in order of appearance; a break is 0, no word is 1.

    ``filters`` holds bits for words and pairs, then for longer phrases, or fewer.
    """

    def __init__(self, language: str, filters: tuple[np.ndarray, ...] = ()):
        self.language, self.seed, self.filters = language, crc32(language.encode() + b"\0"), filters
        self.words: list[bytes] = []
        self.hash, self.often = np.zeros(0, np.uint64), np.zeros(0, bool)
        self[BREAK], self[b""]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append(word)
        return number

    def number(self, tokens: list[bytes]) -> np.ndarray:
        """Numbers of ``tokens``, whose hashes are alike in every task."""
        ids = np.fromiter(map(self.__getitem__, tokens), np.int32, len(tokens))
        new = mix(np.fromiter((crc32(w, self.seed) for w in self.words[len(self.hash):]), np.uint64))
        self.hash = np.concatenate((self.hash, new))
        if self.filters:
            self.often = np.concatenate((self.often, may_be_frequent(new, self.filters[0])))
            self.often[:2] = False
        return ids

    def phrases(self, ids: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per length from 2, where phrases start in ``ids`` that the filters don't rule
        out, and their hashes. A phrase needs frequent pairs and a frequent beginning."""
        real = self.often[ids]
        at = np.flatnonzero(real[:-1] & real[1:])
        hashes = mix(self.hash[ids[at]], self.hash[ids[at + 1]])
        kept = may_be_frequent(hashes, self.filters[0])
        at, hashes = at[kept], hashes[kept]
        pairs = np.zeros(len(ids) + LONGEST, bool)
        pairs[at] = True
        yield 2, at, hashes
        for length in range(3, LONGEST + 1):
            at, hashes = (x[pairs[at + length - 2]] for x in (at, hashes))
            hashes = mix(hashes, self.hash[ids[at + length - 1]])
            for bits in self.filters[1:]:
                kept = may_be_frequent(hashes, bits)
                at, hashes = at[kept], hashes[kept]
            yield length, at, hashes


def is_full(live: dict[str, Vocabulary]) -> bool:
    return sum(len(v.words) for v in live.values()) > MAX_VOCABULARY


def split_texts(batches: Iterator[pa.RecordBatch], live: dict[str, Vocabulary],
                filters: tuple[np.ndarray, ...] = ()) -> Iterator[tuple[Vocabulary, np.ndarray]]:
    """Word numbers of all texts, with breaks around pieces, a block of texts of one
    language at a time. Full vocabularies leave ``live`` once a block is done."""
    for batch in batches:
        texts = defaultdict(list)
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            texts[language].append(text)
        for language, found in texts.items():
            ends = np.cumsum([len(t) for t in found]) // TEXT_BLOCK
            cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(found)]
            for a, b in zip(cuts, cuts[1:]):
                if language not in live:
                    live[language] = Vocabulary(language, filters)
                words = live[language]
                block = BREAK.join([b"", *found[a:b], b""]).translate(CHARACTERS)
                yield words, words.number(block.replace(BREAK, b" " + BREAK + b" ").split())
                if is_full(live):
                    live.clear()


def frequent_places(docs: DataFrame, min_count: int, filters: tuple[np.ndarray, ...] = ()) -> np.ndarray:
    """One bit per place: whether the phrases that hash there reach ``min_count``, those
    of one and two words without ``filters`` and longer ones with the filter for these.
    A place's count ends there, so it needs few bytes."""
    kind = np.min_scalar_type(2 * min_count)
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, live = np.zeros(1 << PLACE_BITS, kind), {}

        def add(hashes: np.ndarray) -> None:
            places, n = np.unique(place(hashes), return_counts=True)
            counts[places] = np.minimum(counts[places] + np.minimum(n, min_count), min_count)

        for words, ids in split_texts(batches, live, shared.value):
            if words.filters:
                for length, _, hashes in words.phrases(ids):
                    if length > 2:
                        add(hashes)
            else:
                add(words.hash[ids])
                pair = np.flatnonzero((ids[:-1] != 0) & (ids[1:] != 0))
                add(mix(words.hash[ids[pair]], words.hash[ids[pair + 1]]))
        used = np.flatnonzero(counts)
        blocks, starts = np.unique(used >> BLOCK_BITS, return_index=True)
        inside = (used & ((1 << BLOCK_BITS) - 1)).astype(np.uint16)
        if len(blocks):
            yield pa.RecordBatch.from_arrays([
                pa.array(blocks.astype(np.int32)), *(pa.array([part.tobytes() for part in np.split(x, starts[1:])])
                                                     for x in (inside, counts[used]))], ["block", "places", "counts"])

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(1 << BLOCK_BITS, np.int64)
        for places, counts in zip(parts["places"], parts["counts"]):
            total[np.frombuffer(places, np.uint16)] += np.frombuffer(counts, kind)
        return pd.DataFrame({"block": parts["block"][:1], "bits": [np.packbits(total >= min_count).tobytes()]})

    bits = np.zeros((1 << (PLACE_BITS - BLOCK_BITS), 1 << (BLOCK_BITS - 3)), np.uint8)
    for r in (docs.mapInArrow(count, "block int, places binary, counts binary")
              .groupBy("block").applyInPandas(merge, "block int, bits binary").collect()):
        bits[r["block"]] = np.frombuffer(r["bits"], np.uint8)
    return bits.ravel()


def task_windows(docs: DataFrame, min_count: int, held: int = WINDOW_BLOCK) -> DataFrame:
    """Windows as :func:`count_windows` gives them, but with a count per task, or several
    where more than about ``held`` windows differ."""
    short = frequent_places(docs, min_count)
    # Every task passes on each frequent phrase that it meets. With one task per core, these
    # rows don't grow with the number of tasks as well as with that of phrases.
    docs = docs.coalesce(docs.sparkSession.sparkContext.defaultParallelism)
    filters = short, frequent_places(docs, min_count, (short,))
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def windows(words: Vocabulary, ids: np.ndarray) -> np.ndarray:
        columns = np.ones((LONGEST, len(ids)), np.int32)
        columns[0] = np.where(words.often[ids], ids, 1)
        for length, at, _ in words.phrases(ids):
            columns[length - 1, at] = ids[at + length - 1]
        return columns[:, ids != 0]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        live, waiting = {}, {}

        def add_up() -> None:
            for language, table in waiting.items():
                table = pa.concat_tables(table).group_by(COLUMNS, use_threads=False).aggregate([("n", "sum")])
                waiting[language] = [table.rename_columns([*COLUMNS, "n"])]

        def n_waiting() -> int:
            return sum(t.num_rows for tables in waiting.values() for t in tables)

        def counted() -> Iterator[pa.RecordBatch]:
            add_up()
            for language, (table,) in waiting.items():
                names = pa.array(live[language].words, pa.binary())
                for part in table.to_batches(max_chunksize=100_000):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([language] * part.num_rows), *(names.take(part.column(c)) for c in COLUMNS),
                         part.column("n")], ["lang", *COLUMNS, "n"])
            waiting.clear()

        for words, ids in split_texts(batches, live, shared.value):
            found = windows(words, ids)
            waiting.setdefault(words.language, []).append(
                pa.table([*found, np.ones(found.shape[1], np.int64)], [*COLUMNS, "n"]))
            many = n_waiting() > held
            if many:
                add_up()
            # Few different windows stay, as most come again in later texts
            if is_full(live) or many and n_waiting() > held // 2:
                yield from counted()
        yield from counted()

    return docs.mapInArrow(count, f"lang string, {', '.join(c + ' binary' for c in COLUMNS)}, n long")


def count_windows(docs: DataFrame, min_count: int) -> DataFrame:
    """Padded windows and how often they occur: ``lang``, ``w1`` to ``w5`` and ``n``.

    ``docs`` has ``lang`` and ``text`` (binary), neither null. A window is padded with
    empty words after its piece's end and from where it is too rare to be a phrase. One
    that starts with a rare word is empty throughout.
    """
    return task_windows(docs, min_count).groupBy(
        "lang", *[F.col(c).cast("string").alias(c) for c in COLUMNS]).agg(F.sum("n").alias("n"))


def phrase_counts(windows: DataFrame) -> DataFrame:
    """``lang``, ``length``, ``words`` and ``n`` of every phrase that windows begin
    with; the one of length 0 holds the number of all words."""
    words = F.array_compact(F.array(*COLUMNS))
    return (windows.rollup("lang", *COLUMNS).agg(F.sum("n").alias("n"))
            .select("lang", F.size(words).alias("length"), words.alias("words"), "n")
            .where("lang is not null and (length = 0 or element_at(words, -1) <> '')"))


def score_phrases(counts: DataFrame, *, min_count: int = MIN_COUNT, absorbed_percent: int = ABSORBED_PERCENT,
                  top: int = TOP) -> DataFrame:
    """The best phrases per language from :func:`phrase_counts`; see :func:`mine_phrases`."""
    joined = lambda words: F.array_join(words, " ")
    totals = counts.where("length = 0").select("lang", F.col("n").alias("total"))
    known = counts.where((F.col("length") > 0) & (F.col("n") >= min_count))
    parts = known.select("lang", joined("words").alias("part"), F.col("n").alias("n_part"))
    phrases = known.where("length > 1")
    shorter = F.explode(F.array(F.expr("slice(words, 1, length - 1)"), F.expr("slice(words, 2, length - 1)")))
    around = (phrases.where("length > 2").select("lang", shorter.alias("words"), "n")
              .groupBy("lang", joined("words").alias("phrase")).agg(F.max("n").alias("around")))
    cuts = phrases.select("lang", joined("words").alias("phrase"), F.col("n").alias("a"), F.explode(F.expr(
        "transform(sequence(1, length - 1), k -> struct(k, array_join(slice(words, 1, k), ' ') as first,"
        " array_join(slice(words, k + 1, length), ' ') as rest))")).alias("cut")).select("*", "cut.*")
    # Decimals, as the products may pass 64 bits
    score = F.expr("(cast(a as decimal(19, 0)) * cast(total as decimal(19, 0)) * 1000)"
                   " div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (cuts.join(parts.withColumnsRenamed({"part": "first", "n_part": "l"}), ["lang", "first"])
            .join(parts.withColumnsRenamed({"part": "rest", "n_part": "r"}), ["lang", "rest"])
            .join(totals, "lang").withColumn("score", score)
            .groupBy("lang", "phrase", "a", F.col("total").alias("n"))
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .join(around, ["lang", "phrase"], "left")
            .where((100 * F.coalesce("around", F.lit(0)) < absorbed_percent * F.col("a")))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def mine_phrases(docs: DataFrame, *, min_count: int = MIN_COUNT, absorbed_percent: int = ABSORBED_PERCENT,
                 top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to five words of each language.

    ``docs`` has ``text`` and ``lang``. Texts are split into pieces at ``.,;:!?`` and
    line ends, and pieces into words at spaces and tabs, with A-Z in lower case. A phrase
    occurs ``a`` times, at least ``min_count``. Cut in two parts that occur ``l`` and ``r``
    times among ``n`` words, it scores ``1000 * a * n / (l * r)``, rounded down; its
    lowest-scoring cut counts, the first if several are. A phrase is left out if a longer
    one around it occurs in ``absorbed_percent`` of its places. Ties in score go to the more
    frequent phrase, then to the first in bytewise order.

    A null ``lang`` is ``und``. Null and empty texts hold no words; repeated rows count as
    often as they occur. An empty table gives no phrases. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    # One folder per length, so Spark knows that the totals of length 0 are few rows
    path = fresh_path(docs.sparkSession, "phrase-counts")
    (phrase_counts(count_windows(texts, min_count)).where(f"length = 0 or n >= {int(min_count)}")
     .write.partitionBy("length").parquet(path))
    counts = docs.sparkSession.read.schema("lang string, words array<string>, n long, length int").parquet(path)
    return score_phrases(counts, min_count=min_count, absorbed_percent=absorbed_percent, top=top)
