"""Text operators against brute-force versions on small rows made up here,
with nulls, blank and repeated texts, clashing columns and empty tables."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pkgvault.llm import backoff, bpe, jobs, language, lines, packing, quality, simhash, urls, vectors

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PROSE = "the quick brown fox jumps over the lazy dog while seven wizards quietly mix strange potions at dawn"
#: Made up for these tests.
TEXTS = [
    PROSE, PROSE, PROSE + " again", None, "", " \t\n ", "one two", "Été naïve \U0001f389 日本語",
    "a b c d e " * 40, "first line\nsecond line\nthird line\nfourth line",
    "intro\nfirst line\nsecond line \nthird line\nend", "x" * 5000, "<|endoftext|> stop", "# $ % & same\nsame\nsame",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"src{i % 3}", None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], (None, PROSE, None, None, None)], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return [w for w in re.split("[\x20\x09-\x0d]+", text or "") if w]


def test_quality_facts(docs, empty):
    clashing = docs.withColumn("quality", F.lit("old")).withColumn("n_words", F.lit(-1))
    judged = quality.judge_quality(clashing, docs.select("doc_id")).collect()
    assert len(judged) == docs.count()
    for r in judged:
        words = words_of(r.text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        repeated = Counter(windows)
        covered = {j for i, w in enumerate(windows) if repeated[w] > 1 for j in range(i, i + 5)}
        kept = [x for x in (r.text or "").split("\n") if words_of(x)]
        q = r.quality
        assert (q.n_words, q.word_chars, q.n_dup_lines, q.n_repeat_words) == (
            len(words), sum(map(len, words)), len(kept) - len(set(kept)), len(covered))
        assert q.n_symbols == len(re.findall("[#*$%&|<>]", r.text or ""))
        assert q.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert quality.judge_quality(empty, empty).count() == 0


def test_quality_rejects_what_trusted_text_lacks(spark):
    good = [(i, " ".join(PROSE.split()[i % 5:]), None, None, None) for i in range(40)]
    junk = [(100 + i, " ".join(f"{w}%%%{i}" for w in PROSE.split()), None, None, None) for i in range(10)]
    table = spark.createDataFrame(good + junk, SCHEMA)
    kept = quality.judge_quality(table, table.where("doc_id < 20").select("doc_id")).where("quality.kept")
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in good}


def test_quality_threshold_follows_unseen_trusted_text(spark):
    rng = np.random.default_rng(4)
    common, rare = PROSE.split(), [f"r{i}" for i in range(100)]
    # Made up: good texts, and bad ones in which every tenth word is unknown to good ones.
    text = lambda bad: " ".join(rng.choice(rare if bad and i % 10 == 0 else common) for i in range(200))
    rows = [(i, text(i >= 300), None, None, None) for i in range(330)]
    table = spark.createDataFrame(rows, SCHEMA)
    judged = quality.judge_quality(table, table.where("doc_id < 200").select("doc_id")).select("doc_id", "quality.*").collect()
    assert all(r.kept for r in judged if r.doc_id < 300 and not r.base_failed)
    assert not any(r.kept for r in judged if r.doc_id >= 300)
    assert max(r.ratio for r in judged if r.doc_id >= 300) > -0.15


@pytest.mark.parametrize("size", [40, 400])
def test_few_wrong_labels_change_no_quality_verdict(spark, size):
    rng = np.random.default_rng(6)
    common, rare = PROSE.split(), [f"r{i}" for i in range(300)]
    # Made up: good texts, and bad ones in which every third word is unknown to good ones.
    text = lambda bad: " ".join(rng.choice(rare if bad and i % 3 == 0 else common) for i in range(80))
    rows = [(i, text(i >= size), None, None, None) for i in range(size + size // 5)]
    table = spark.createDataFrame(rows, SCHEMA)
    # One bad document among those left out of the count
    ids = table.selectExpr("doc_id", "pmod(xxhash64(doc_id, 1), 4) = 0 as left_out")
    wrong = ids.where(f"doc_id >= {size} and left_out").orderBy("doc_id").limit(max(1, size // 100)).select("doc_id")
    right = table.where(f"doc_id < {size}").select("doc_id")
    kept = [{r.doc_id for r in quality.judge_quality(table, trusted).where("quality.kept").collect()}
            for trusted in (right, right.unionByName(wrong))]
    assert kept[0] == kept[1] and len([i for i in kept[0] if i >= size]) == 0 and len(kept[0]) > 0.9 * size


def test_language_of_mixed_text(spark, docs, empty):
    spoken = {"en": "the cat and the dog were with that man in this house of his",
              "de": "der hund und die katze waren mit dem mann nicht in diesem haus"}
    rows = [(i, " ".join(text.split()[i % 6:]), lang, None, None)
            for lang, text in spoken.items() for i in range(60)]
    model = language.fit_language_model(spark.createDataFrame(rows, SCHEMA))
    asked = spark.createDataFrame([
        (1, "the man and the house", None, None, None), (2, "die katze und der hund " * 500, None, None, None),
        (3, "the dog with the cat und der mann", None, None, None), (4, "12 34 !", None, None, None),
        (5, None, None, None, None), (6, "\u00bd \u00b2 \u2460", None, None, None)], SCHEMA)
    found = {r.doc_id: r.language for r in language.identify_language(asked, model).collect()}
    assert [found[i].lang for i in range(1, 7)] == ["en", "de", "en", "und", "und", "und"]
    assert found[3].shares["de"] > 0.2 and all(0 <= x.score <= 1 for x in found.values())
    salad = " ".join("".join(w) for w in zip("qxzjvkwy" * 4, "vkqjxzyw" * 4, "zzxqjjkk" * 4))
    strange = asked.selectExpr("doc_id").limit(1).withColumn("text", F.lit(salad))
    assert found[1].familiar and found[2].familiar and not found[4].familiar
    assert not language.identify_language(strange, model).first().language.familiar
    nothing = language.fit_language_model(empty)
    assert {r.language.lang for r in language.identify_language(docs, nothing).collect()} == {"und"}


def test_repeated_lines_keep_their_first_place(docs, empty):
    found = {r.doc_id: r for r in lines.remove_repeated_lines(docs).collect()}
    assert found[9].text == TEXTS[9]
    assert found[10].text == "intro\nend" and found[10].removed_lines == 3
    assert found[1].text == "" and found[0].text == PROSE and found[3].text is None
    assert lines.remove_repeated_lines(empty).count() == 0


def reference_fingerprint(text, n=4):
    from xxhash import xxh64_intdigest
    words = words_of("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    hashes = [xxh64_intdigest(" ".join(words[i:i + n]).encode(), 42) for i in range(max(1, len(words) - n + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(docs, empty):
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    prints = {i: reference_fingerprint(t) for i, t in enumerate(TEXTS)}
    for r in found:
        if r.doc_id is not None:
            assert int(r.fingerprint, 16) == prints[r.doc_id]
    assert {r.component_id for r in found if r.doc_id in (0, 1, None)} == {0}
    assert {r.component_id for r in found if r.doc_id in (3, 4, 5)} == {3}
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("spread", [3, 12, 64])
def test_trees_lose_no_link(spread):
    rng = np.random.default_rng(spread)
    flips = rng.random((3000, 64)) < spread / 128
    x = np.unique(np.packbits(flips, axis=1).view("<u8").ravel())
    parent = {int(v): int(v) for v in x}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for group in simhash.linked_groups(x, 4):
        for v in group.tolist():
            parent[root(v)] = root(int(group[0]))
    for v in x[:300]:
        for near in x[np.bitwise_count(x ^ v) <= 4].tolist():
            assert root(int(v)) == root(near)


def test_bpe_equals_the_library(docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    library = Tokenizer.from_file(path)
    for r in bpe.encode_texts(docs).collect():
        if r.doc_id is not None:
            ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
            assert r.ids == ids and r.n_tokens == len(ids)


def test_best_fit_respects_conflicts(docs, empty):
    items = docs.select("doc_id", "source", F.size(F.split("text", " ")).alias("n_words"),
                        F.xxhash64("text").alias("duplicate_group"))
    placed = packing.pack_documents(items, sequence_words=64, least_full=0).collect()
    bins = defaultdict(list)
    for r in placed:
        bins[r.sequence_id].append(r)
    for held in bins.values():
        assert sum(r.n_words for r in held) <= 64
        sources = [r.doc_id % 3 for r in held if r.doc_id is not None]
        assert len(sources) == len(set(sources))
    assert sum(r.n_words for r in placed) == items.where("n_words > 0").agg(F.sum("n_words")).first()[0]
    assert packing.pack_documents(items.limit(0)).count() == 0


def test_near_copies_never_share_a_sequence(spark, tmp_path):
    rng = np.random.default_rng(8)
    rows = []
    for i in range(40):  # made up: random words, and a copy of each text with one word changed
        text = [f"w{w}" for w in rng.integers(0, 5000, 120)]
        edited = [*text[:60], "changed", *text[61:]]
        rows += [(2 * i, " ".join(text), "en", f"a{i}", 0), (2 * i + 1, " ".join(edited), "en", f"b{i}", 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    placed = jobs.packed_sequences(spark, str(tmp_path)).collect()
    assert sum(r.n_words for r in placed) == 80 * 120
    assert len({(r.sequence_id, r.doc_id // 2) for r in placed}) == 80
    assert len({r.sequence_id for r in placed}) == 10  # eight texts fit in each


def test_one_large_source_leaves_sequences_full(spark):
    rng = np.random.default_rng(3)
    rows = [(i, int(rng.integers(20, 500)), "big" if i % 5 else f"s{i}", i // 2 if i < 200 else None) for i in range(3000)]
    items = spark.createDataFrame(rows, "doc_id long, n_words long, source string, duplicate_group long")
    placed = packing.pack_documents(items).toPandas()
    assert placed.n_words.sum() == sum(r[1] for r in rows)
    assert placed.n_words.sum() > 0.9 * 1024 * placed.sequence_id.nunique()
    copies = placed[placed.doc_id < 200]
    assert not copies.assign(group=copies.doc_id // 2).duplicated(["sequence_id", "group"]).any()


def test_tightest_compatible_bin():
    bins = packing.best_fit(np.array([60, 50, 40, 38]), [1, 2, 1, 4], 100)
    assert bins.tolist() == [0, 1, 1, 0]


def test_url_rules_and_terms(spark):
    rules = [urls.UrlRule("block", "example.com", "/en/"), urls.UrlRule("allow", "www.example.com", "/en/")]
    asked = {"http://Blog.Example.com/en/x": "block", "https://www.example.com/en/": "allow",
             "http://notexample.com/en/": "allow", "http://x.org/porn?a": "block", "http://pornic.org/": "allow",
             "http://free-casino.org/": "block", "http://free.org/": "allow", "nothing": "allow", None: "allow",
             "http://casino-win.org/": "block", "http://casino.org/casino": "allow", "http://free-hot-win.org/": "allow"}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(asked)], "page_id long, url string")
    found = {r.url: r.judged for r in urls.judge_urls(pages, rules).collect()}
    assert {u: j.verdict for u, j in found.items()} == asked
    assert found["nothing"].host == "" and found[None].path == ""


def test_terms_from_a_file(spark, tmp_path):
    (tmp_path / "terms.txt").write_text("warez\nSlots\t1.5\n\nfree\t0.5\n")
    strict, soft = urls.read_terms(spark, str(tmp_path))
    assert strict == ["warez"] and soft == {"Slots": 1.5, "free": 0.5}
    pages = spark.createDataFrame([("http://a.org/free-slots",), ("http://a.org/casino-poker",)], "url string")
    found = urls.judge_urls(pages, strict_terms=strict, soft_terms=soft).select("judged.*").collect()
    assert [(r.verdict, r.soft_hits, r.soft_weight) for r in found] == [("block", 2, 2.0), ("allow", 0, 0.0)]
    assert urls.judge_urls(pages.limit(0)).count() == 0


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    x = np.concatenate((rng.integers(-20, 20, (150, 8)), np.full((30, 8), 5)))
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)] + [(500, None), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = defaultdict(list)
    for r in vectors.top_inner_products(table, F.col("vec_id") % 20 == 0, 20).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    for q in range(0, len(x), 20):
        order = sorted((-int(x[q] @ x[i]), i) for i in range(len(x)) if i != q)[:20]
        assert found[q] == [(i, -s) for s, i in order]


def test_trees_skip_other_clusters():
    rng = np.random.default_rng(8)
    centres = rng.normal(0, 300, (40, 16))
    data = np.floor(centres[rng.integers(0, 40, 8000)] + rng.normal(0, 5, (8000, 16)))
    ids, asked = rng.permutation(8000), data[:700]
    scores, found, skipped = vectors.search_trees(asked, np.full(700, -np.inf), data, ids, 5)
    exact = asked @ data.T
    best = np.lexsort((np.broadcast_to(ids, exact.shape), -exact))[:, :5]
    assert (scores == np.take_along_axis(exact, best, 1)).all() and (found == ids[best]).all()
    assert skipped > 100


def test_all_embeddings_searched(spark, tmp_path):
    """The job scales by 64 and leaves out vectors with nulls and non-finite parts."""
    rng = np.random.default_rng(9)
    parts = [[float(c) for c in v] for v in rng.normal(0, 1, (90, 4))]
    parts[7][2], parts[8][0], parts[9][1], parts[20] = None, float("nan"), float("inf"), None
    table = spark.createDataFrame([(i, v, i) for i, v in enumerate(parts)], "vec_id long, embedding array<float>, score int")
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    kept = {i: [math.floor(64 * float(np.float32(c))) for c in v] for i, v in enumerate(parts)
            if v and all(c is not None and math.isfinite(c) for c in v)}
    expected = []
    for q in (i for i in kept if i % 20 == 0):
        ranked = sorted((-sum(a * b for a, b in zip(kept[q], v)), i) for i, v in kept.items() if i != q)
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(ranked[:20], 1)]
    assert sorted(map(tuple, jobs.most_similar_vectors(spark, str(tmp_path)).collect())) == expected


def test_backoff_scores(docs, empty):
    texts = [r.text for r in docs.collect()]
    split = [words_of((t or "").lower()) for t in texts]
    single, pair = Counter(w for s in split for w in s), Counter(p for s in split for p in zip(s, s[1:]))
    total = sum(single.values())

    def expected(s):
        return sum(math.log(pair[p, w] / single[p]) if p is not None and pair[p, w] >= 2
                   else math.log(0.4 * single[w] / total) for p, w in zip([None, *s], s))

    found = backoff.score_documents(docs).collect()
    assert sorted(round(r.log_score, 6) for r in found) == pytest.approx(sorted(round(expected(s), 6) for s in split))
    assert backoff.score_documents(empty).count() == 0


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    rng = np.random.default_rng(5)
    vocabulary = PROSE.split()
    rows = [(i, " ".join(rng.choice(vocabulary, 60)), "en", f"s{i % 4}", 0) for i in range(30)]
    rows += [(100, rows[3][1], "en", "s9", 0), (101, "short", "en", "s9", 0), (102, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    placed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in placed} == set(range(30))
    assert {r.doc_id: r.text for r in placed} == {i: rows[i][1] for i in range(30)}


def test_stages_take_empty_tables_and_clashing_columns(spark, tmp_path):
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    odd = [(1, PROSE, "en", "s", 1, "a", "b", "c", 2), (None, None, None, None, None, None, None, None, None)]
    docs = spark.createDataFrame(odd + odd, SCHEMA + ", quality string, language string, removed_lines string, n_words int")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns or stage is corpus_pipeline.pack_sequences
        assert {r.doc_id for r in found.collect()} <= {1, None}


def test_pieces_of_a_long_text(spark):
    text = "  " + "\n".join(" ".join(f"w{i}" for i in range(j, j + 7)) for j in range(0, 140_000, 7)) + " \t"
    docs = spark.createDataFrame([(1, text), (2, " "), (3, None), (4, "a  b\nc")], "doc_id long, text string")
    found = packing.piece_texts(docs).orderBy("doc_id", "first_word").collect()
    assert "".join(r.text for r in found if r.doc_id == 1) == text.rstrip()
    assert all(r.text.split()[0] == f"w{r.first_word}" for r in found if r.doc_id == 1) and found[-1].text == "a  b\nc"


def test_every_trusted_document_counts(spark):
    ids = spark.range(24_000).withColumnRenamed("id", "doc_id")
    assert quality._trusted_ids(ids.union(ids)).count() == 24_000
    # made-up scores
    assert quality._median(spark.createDataFrame([(x,) for x in (4.0, 1.0, 9.0, 2.0)], "x double"), F.col("x")) == 3.0


def test_only_texts_that_may_be_trusted_are_joined_with_ids(spark):
    docs = spark.range(5_000).selectExpr("if(id = 7, null, id) as doc_id", "concat('text ', id) as text")
    ids = quality._trusted_ids(spark.range(100, 5_100, 50).withColumnRenamed("id", "doc_id"))
    likely, others = ({(r.doc_id, r.text) for r in part.collect()} for part in quality._sift(docs, ids))
    assert {(i, f"text {i}") for i in range(100, 5_000, 50)} <= likely and len(likely) < 110
    assert not likely & others and len(likely) + len(others) == 5_000 and (None, "text 7") in others
