"""Phrase mining against a version that lists every phrase of every piece."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from pkgvault.llm import phrases
from pkgvault.llm.phrases import mine_phrases, score_phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ranked(counts: dict, totals: dict, min_count: int, top: int) -> list[tuple]:
    found = []
    for (lang, p), a in counts.items():
        longer = [b for (m, q), b in counts.items() if m == lang and len(q) > len(p) and b >= min_count
                  and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))]
        if len(p) > 1 and a >= min_count and max(longer, default=0) < a:
            n = totals[lang]
            score, _, l, r = min((1000 * a * n // (counts[lang, p[:k]] * counts[lang, p[k:]]), k,
                                  counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p)))
            found.append((lang, -score, -a, " ".join(p).encode(), l, r, n))
    out, place = [], Counter()
    for lang, score, a, p, l, r, n in sorted(found):
        place[lang] += 1
        if place[lang] <= top:
            out.append((lang, place[lang], p.decode(), -a, l, r, n, -score))
    return out


def brute_force(rows, min_count, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    return ranked(counts, totals, min_count, top)


@pytest.fixture(scope="module")
def rows():
    dice = random.Random(4)
    vocabulary = ["New", "york", "été", "\U0001f389", "a", "b", "the", "of", "x\x00", "\x1c", "É", "\xa0", "-"]
    out = []
    for _ in range(300):
        words = [dice.choice(vocabulary) for _ in range(dice.randrange(30))]
        words += ["new", "York", "city", "hall"] * dice.randrange(3) + ["ha"] * dice.randrange(6)
        out.append(("".join(w + dice.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r"]) for w in words),
                    dice.choice(["en", "fr", None])))
    return [*out, *out[:5], (None, "en"), ("", None), (" . ", "de"), ("word " * 3000, "es"), ("BIG " * 4, "und")]


@pytest.mark.parametrize("top", [7, 2000])
def test_equals_brute_force(spark, rows, top):
    docs = spark.createDataFrame([(*r, -1) for r in rows], "text string, lang string, n int").repartition(3)
    found = mine_phrases(docs, min_count=12, top=top).collect()
    assert sorted(map(tuple, found)) == sorted(brute_force(rows, 12, top))
    assert len(found) > 20


def test_windows_are_counted_once_per_core(spark):
    docs = spark.createDataFrame([("en" if i % 2 else "fr", b"to be or not to be") for i in range(600)],
                                 "lang string, text binary").repartition(60)
    # Six windows begin with one of the words, and those of both languages differ
    assert phrases.task_windows(docs, 100).count() <= 12 * spark.sparkContext.defaultParallelism
    totals = [Counter(), Counter()]
    for total, held in zip(totals, (phrases.WINDOW_BLOCK, 3)):
        for *window, n in phrases.task_windows(docs, 100, held).collect():
            total[tuple(map(str, window))] += n
    assert totals[0] == totals[1] and set(totals[0].values()) == {300}


def test_full_vocabularies_are_given_up(monkeypatch):
    monkeypatch.setattr(phrases, "MAX_VOCABULARY", 3)
    monkeypatch.setattr(phrases, "TEXT_BLOCK", 4)
    batch = pa.record_batch({"lang": ["en", "en"], "text": [b"in New\tYork, (now", b"New york."]})
    live = {}
    split = [[v.words[i] for i in ids] for v, ids in phrases.split_texts(iter([batch]), live)]
    end = phrases.BREAK
    assert split == [[end, b"in", b"new", b"york", end, b"(now", end], [end, b"new", b"york", end, end]]
    assert not live


def test_large_counts_are_exact(spark):
    # Made-up counts whose products pass 64 bits
    counts = {("en", ()): 9 * 10**15, ("en", ("a",)): 7 * 10**12 + 1, ("en", ("b",)): 3 * 10**12 + 7,
              ("en", ("a", "b")): 10**12 + 3, ("en", ("c",)): 10**13, ("en", ("b", "c")): 2 * 10**12 + 1,
              ("en", ("a", "b", "c")): 10**12 + 1}
    table = spark.createDataFrame([(k[0], len(k[1]), list(k[1]), n) for k, n in counts.items()],
                                  "lang string, length int, words array<string>, n long")
    words = defaultdict(int, {k: n for k, n in counts.items() if k[1]})
    assert sorted(map(tuple, score_phrases(table).collect())) == ranked(words, {"en": 9 * 10**15}, 100, 2000)


def test_no_text(spark):
    schema = "text string, lang string"
    assert mine_phrases(spark.createDataFrame([], schema)).count() == 0
    assert mine_phrases(spark.createDataFrame([(None, None), ("a", "en")], schema), min_count=1).count() == 0
