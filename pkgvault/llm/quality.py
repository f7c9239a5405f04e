"""Quality rules: repetition rules and an importance ratio against trusted text.

Every document gets countable facts (words, symbols, repeated lines and word
windows) and a score: the mean log-likelihood ratio of its hashed word 1- and
2-grams between two multinomials, one counted over trusted documents and one
over the whole corpus. Text made of n-grams that trusted documents lack scores
low. The score is length-normalised and compared with a threshold.

A quarter of the trusted documents is left out of the count. Their scores show where
good text lies that the ratios never saw, which is lower and wider the less text there
is to count. The threshold is ``MIN_RATIO``, or ``SPREADS`` spreads below their median if
that is lower. Median and spread hardly move when a few of them are labelled wrongly.

Everything runs as DataFrame expressions; no Python code sees a row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pkgvault.llm.texts import words
from pkgvault.session import stored

#: Buckets that word n-grams are hashed to.
N_BUCKETS = 10_000
#: Added to every bucket's count over trusted text, and in proportion to the other.
SMOOTHING = 1.0
#: Mean log-likelihood ratio below which a document is rejected, unless trusted
#: documents left out of the count score lower.
MIN_RATIO = -0.05
#: How far below the median of the left-out trusted documents a good one may score, in
#: median absolute deviations scaled to match a standard deviation.
SPREADS = 6.0
MAD_SCALE = 1.4826
#: Words in a window, for finding text that repeats within a document.
WINDOW = 5
#: Documents shorter than this many words fail the base rules.
MIN_WORDS = 10
#: Largest percentage of words that may lie in repeated windows.
MAX_REPEATED_PERCENT = 20
SYMBOLS = r"[#*$%&|<>]"
#: Bitmaps that hashed ids are marked in, of 32,768 bits each. With many more than their
#: 33 million bits of ids, texts are no longer told apart by them and all are shuffled.
ID_BITMAPS = 1024
BITMAP_BITS = 32_768


def _starts_covered(starts: Column) -> Column:
    """Words covered by windows that begin at the ascending ``starts``."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(starts, zero, lambda a, at: F.struct(
        (at + WINDOW).alias("end"),
        (a["n"] + F.least(F.lit(WINDOW), at + WINDOW - a["end"])).alias("n")))["n"]


def _repeated_starts(ordered: str) -> Column:
    """Where windows start that occur more than once; ``ordered`` names the
    column of all windows as (hash, start), sorted."""
    twin = lambda e, i: F.coalesce(F.get(ordered, i)["hash"] == e["hash"], F.lit(False))
    return F.sort_array(F.transform(
        F.filter(ordered, lambda e, i: twin(e, i - 1) | twin(e, i + 1)), lambda e: e["start"]))


def _trusted_ids(trusted: DataFrame) -> DataFrame:
    """Every trusted id once, and whether it is left out of the count."""
    return stored(trusted.select(F.col("doc_id").alias("trusted_id")).where("trusted_id is not null").distinct()
                  .withColumn("left_out", F.pmod(F.xxhash64("trusted_id", F.lit(1)), F.lit(4)) == 0))


def _sift(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``doc_id`` and ``text`` of the ``docs`` whose id may be in ``ids``, and of those
    whose id is not.

    Only bitmaps of hashed ids go to the texts, 4 MB at most, so that a join with the
    ids themselves need not shuffle the texts of the whole corpus.
    """
    def place(name: str) -> Column:
        return F.pmod(F.xxhash64(F.col(name).cast("string")), F.lit(ID_BITMAPS * BITMAP_BITS))

    bitmaps = (ids.select(place("trusted_id").alias("place"))
               .groupBy(F.expr(f"place div {BITMAP_BITS}").alias("part"))
               .agg(F.bitmap_construct_agg(F.col("place") % BITMAP_BITS).alias("bitmap")))
    byte = F.conv(F.hex(F.expr(f"substring(bitmap, cast(place % {BITMAP_BITS} div 8 as int) + 1, 1)")), 16, 10)
    marked = F.coalesce(F.expr("shiftleft(1, cast(place % 8 as int))").bitwiseAND(byte.cast("int")) != 0, F.lit(False))
    placed = (docs.select("doc_id", "text", place("doc_id").alias("place"))
              .withColumn("part", F.expr(f"place div {BITMAP_BITS}"))
              .join(F.broadcast(bitmaps), "part", "left"))
    return tuple(placed.where(which).select("doc_id", "text") for which in (marked, ~marked))


def _median(numbers: DataFrame, value: Column) -> float | None:
    """The median of ``value``, from summaries that tasks merge: exact for some ten
    thousand numbers, and within a hundred-thousandth of all ranks for more."""
    low, high = (F.percentile_approx(sign * value, 0.5, 100_000) for sign in (1, -1))
    return numbers.select(((low - high) / 2)).first()[0]


def ngram_log_ratios(docs: DataFrame, trusted_ids: DataFrame, *, n_buckets: int = N_BUCKETS) -> list[float]:
    """Per bucket, the log of its share in trusted documents over its share in
    all documents. Runs one job; only ``n_buckets`` sums reach the driver.

    ``trusted_ids`` comes from :func:`_trusted_ids`; ids absent in ``docs`` add
    nothing. The quarter that is left out counts as any other document.
    Without any trusted text all ratios are 0.
    """
    counted = trusted_ids.where("not left_out")
    likely, others = _sift(docs, counted)
    seen = (likely.join(counted.hint("merge"), F.col("doc_id") == F.col("trusted_id"), "left")
            .select(F.col("trusted_id").isNotNull().cast("long").alias("is_trusted"), "text")
            .unionByName(others.select(F.lit(0).cast("long").alias("is_trusted"), "text"))
            .select("is_trusted", words(F.col("text")).alias("w"))
            .select("is_trusted", F.inline(F.arrays_zip(
                "w", F.slice("w", 2, F.size("w")).alias("following"))))
            .select("is_trusted", F.explode(F.array(
                F.xxhash64("w"), F.xxhash64("w", "following"))).alias("ngram"))
            .groupBy(F.pmod("ngram", F.lit(n_buckets)).alias("bucket"))
            .agg(F.count("*").alias("n_all"), F.sum("is_trusted").alias("n_trusted")))
    counts = {r["bucket"]: (r["n_all"], r["n_trusted"]) for r in seen.collect()}
    n_all, n_trusted = (sum(n[i] for n in counts.values()) for i in (0, 1))
    if not n_trusted:
        return [0.0] * n_buckets
    scale = n_all / n_trusted
    # Smoothing in proportion to the totals leaves a bucket without evidence at 0.
    return [math.log(scale * (t + SMOOTHING) / (n + SMOOTHING * scale))
            for n, t in (counts.get(b, (0, 0)) for b in range(n_buckets))]


def _judged(docs: DataFrame, ratios: list[float], min_ratio: float) -> DataFrame:
    """``docs`` with the column ``quality``, by given ratios and threshold."""
    n_buckets = len(ratios)
    # One constant of n_buckets numbers; as single literals they would swell the plan.
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    bucket = lambda h: F.pmod(h, F.lit(n_buckets)).cast("int")
    add = lambda total, h: total + F.get(table, bucket(h))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    lines = F.filter(F.split("text", "\n"), lambda x: F.rlike(x, F.lit(r"[^\x20\x09-\x0D]")))
    # Always true. Spark never moves a filter past a row number, so a filter on the
    # verdict isn't rewritten into one that repeats all the steps below.
    unmoved = F.monotonically_increasing_id() >= 0
    facts = ["n_words", "word_chars", "n_symbols", "n_dup_lines"]
    # Arrays used more than once are columns of their own, so each is computed
    # once, and each is dropped as soon as it is no longer needed.
    return (docs.drop("quality").select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
            .select("row", words(F.col("text")).alias("w"), lines.alias("lines"),
                    F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"))
            .select("row", "n_symbols",
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    F.size("w").cast("long").alias("n_words"),
                    F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
                    F.transform("w", lambda w: F.xxhash64(w)).alias("h"),
                    F.transform("w", lambda w, i: F.xxhash64(w, F.get("w", i + 1))).alias("pairs"))
            .select("row", *facts, F.slice(
                F.transform("pairs", lambda p, i: F.xxhash64(
                    p, F.get("pairs", i + 2), F.get("h", i + 4))),
                1, F.greatest(F.size("h") - (WINDOW - 1), F.lit(0))).alias("windows"),
                (F.aggregate("pairs", F.aggregate("h", F.lit(0.0), add), add)
                 / F.greatest(2 * F.size("h"), F.lit(1))).alias("ratio"))
            .select("row", *facts, "ratio",
                    F.when(F.size(F.array_distinct("windows")) < F.size("windows"),
                           F.sort_array(F.transform("windows", lambda h, i: F.struct(
                               h.alias("hash"), i.alias("start"))))).alias("ordered"))
            .select("row", *facts, "ratio", F.when(F.col("ordered").isNull(), 0)
                    .otherwise(_starts_covered(_repeated_starts("ordered")))
                    .cast("long").alias("n_repeat_words"))
            .select("row.*", F.struct(
                *facts, "n_repeat_words", failed.alias("base_failed"), "ratio",
                (~failed & (F.col("ratio") >= min_ratio) & unmoved).alias("kept")).alias("quality")))


def judge_quality(docs: DataFrame, trusted: DataFrame, *, min_ratio: float = MIN_RATIO,
                  n_buckets: int = N_BUCKETS) -> DataFrame:
    """``docs`` with a struct column ``quality`` holding each row's verdict.

    Fields: ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words``, ``base_failed``, ``ratio`` (mean log-likelihood ratio
    per n-gram; 0 without words) and ``kept``.

    Null and blank texts have no words and fail the base rules. Repeated rows
    and null ids are judged like any other row; an empty table gives an empty
    result. A ratio of ``min_ratio`` or more is always good enough. Columns of
    ``docs`` other than ``quality`` are left as they are.
    """
    trusted_ids = _trusted_ids(trusted)
    ratios = ngram_log_ratios(docs, trusted_ids, n_buckets=n_buckets)
    left_out = trusted_ids.where("left_out")
    unseen = _sift(docs, left_out)[0].join(
        left_out.hint("merge"), F.col("doc_id") == F.col("trusted_id"), "left_semi")
    seen = stored(_judged(unseen, ratios, min_ratio).where("not quality.base_failed").select("quality.ratio"))
    middle = _median(seen, F.col("ratio"))
    if middle is not None:
        spread = _median(seen, F.abs(F.col("ratio") - F.lit(middle)))
        min_ratio = min(min_ratio, middle - SPREADS * MAD_SCALE * spread)
    return _judged(docs, ratios, min_ratio)
