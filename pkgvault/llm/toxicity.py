"""Toxic spans and document scores from a linear-chain conditional random field.

Documents are labelled, words are not. A word of a toxic document counts as toxic if
it, or one of its beginnings, stands in toxic documents far more often than in clean
ones, counted over distinct surroundings so that copies of a document add nothing. On
these labelled words a chain is trained that tags every word as toxic or not, by the
word, its affixes and letters, and its neighbours' tags. Forward-backward gives each
word's probability. Their sum and the length of the text make a document's score, by
a logistic regression on labelled documents that the chain never saw.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pkgvault.llm.language import CHAIN, marginals
from pkgvault.llm.texts import words
from pkgvault.session import ship_package

#: Labelled documents per label that a model is fitted on, at most, and the words taken
#: from each, from anywhere in its text.
SAMPLE_DOCUMENTS = 2000
SAMPLE_WORDS = 400
#: Chains of clean words in training for each one with toxic words.
CLEAN_CHAINS = 2
#: How many times as common in toxic documents a toxic word or beginning is, at least.
MIN_LIFT = 4.0
LONGEST_PREFIX = 7
MIN_SEEN = 3
STEPS = 60
PENALTY = 1e-4
#: Distinct words whose evidence a worker remembers, and characters tagged at a time.
REMEMBERED_WORDS = 500_000
TEXT_BLOCK = 1 << 21
#: A word is in a toxic span from this probability, a document toxic from this score.
TOXIC_WORD = 0.5
TOXIC_SCORE = 0.7

WORD = re.compile(r"[^\W\d_]+")


def prefixes(word: str) -> list[str]:
    return [word[:k] for k in range(2, min(len(word), LONGEST_PREFIX + 1))]


def word_features(word: str) -> list[str]:
    """The word, its beginnings, endings of up to three letters and letter triples."""
    return ["=" + word, *("<" + p for p in prefixes(word)), ">" + word[-1:], ">" + word[-2:], ">" + word[-3:],
            *(word[i:i + 3] for i in range(len(word) - 2))]


def toxic_marks(toxic: list[list[str]], clean: list[list[str]]) -> set[str]:
    """Words (with ``=``) and beginnings that mark toxic documents.

    Both are counted once per distinct pair of neighbours. One counts as a mark if it is
    at least ``MIN_LIFT`` times as common in toxic documents and a likelihood-ratio test
    rules out chance, allowing for the number of words and beginnings tested.
    """
    counts, sizes = [], []
    for docs in (toxic, clean):
        around = {c for d in docs for c in zip(["", *d], d, [*d[1:], ""])}
        seen = Counter(w for _, w, _ in around)
        found = Counter({"=" + w: n for w, n in seen.items()})
        for w, n in seen.items():
            for p in prefixes(w):
                found[p] += n
        counts.append(found)
        sizes.append(max(len(around), 1))
    share = sizes[0] / sum(sizes)
    needed = 2 * math.log(100 * max(len(counts[0]), 1))
    marks = set()
    for mark, a in counts[0].items():
        b = counts[1][mark]
        expected = (a + b) * share
        gain = 2 * (a * math.log(a / expected) + (b * math.log(b / (a + b - expected)) if b else 0))
        if gain > needed and a * sizes[1] >= MIN_LIFT * (b + 0.5) * sizes[0]:
            marks.add(mark)
    return marks


class ToxicityModel:
    """Weights of a fitted model; pickled to the workers."""

    def __init__(self, features: dict[str, int], weights: np.ndarray, moves: np.ndarray, scale: np.ndarray):
        self.features, self.weights, self.moves, self.scale = features, weights, moves, scale
        self.known: dict[str, int] = {}
        self.evidence = np.zeros(0, np.float32)

    def __getstate__(self):
        return self.features, self.weights, self.moves, self.scale

    def __setstate__(self, state):
        self.__init__(*state)

    def _learn(self, new: list[str]) -> None:
        ids, ends, get, last = [], [], self.features.get, len(self.features)  # the last weight is zero
        for word in new:
            self.known[word] = len(self.known)
            ids += [i for f in word_features(word) if (i := get(f)) is not None] or [last]
            ends.append(len(ids))
        if ends:
            sums = np.add.reduceat(self.weights[ids], [0, *ends[:-1]])
            self.evidence = np.concatenate((self.evidence, sums.astype(np.float32)))

    def tag(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Per text, the probability of each of its words to be toxic."""
        distinct = set().union(*texts)
        if len(self.known) + len(distinct) > REMEMBERED_WORDS:
            self.known, self.evidence = {}, self.evidence[:0]
        self._learn([w for w in distinct if w not in self.known])
        sizes = np.array([len(t) for t in texts], np.int64)
        if not sizes.sum():
            return [np.zeros(0)] * len(texts)
        # Each text fills whole chains; its last one may end early.
        starts = np.cumsum(-(-sizes // CHAIN) * CHAIN) - -(-sizes // CHAIN) * CHAIN
        at = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        length = -(-(at[-1] + 1) // CHAIN) * CHAIN
        evidence, valid = np.zeros((length, 2), np.float32), np.zeros(length, bool)
        evidence[at, 1] = self.evidence[np.fromiter((self.known[w] for t in texts for w in t), np.int64, sizes.sum())]
        valid[at] = True
        found, _ = marginals(evidence.reshape(-1, CHAIN, 2), valid.reshape(-1, CHAIN), self.moves.astype(np.float32))
        return np.split(found.reshape(-1, 2)[at, 1].astype(float), np.cumsum(sizes)[:-1])

    def score(self, tagged: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-(document_facts(tagged) @ self.scale)))


def document_facts(tagged: list[np.ndarray]) -> np.ndarray:
    """What a document's score depends on: toxic words expected, and all words."""
    toxic, total = (np.array([f(t) for t in tagged], float) for f in (np.sum, len))
    return np.column_stack((np.ones(len(tagged)), np.log1p(toxic), np.minimum(toxic, 3), np.log1p(total)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    weights, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (p - y) + ridge @ weights)
    return weights


def fit_chain(tokens: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Fit the chain to ``tokens`` (whole chains of them) and their tags."""
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(tokens))}
    word = np.fromiter((vocabulary[w] for w in tokens), np.int64, len(tokens))
    uses = np.bincount(word, minlength=len(vocabulary))
    seen = Counter()
    for w, n in zip(vocabulary, uses.tolist()):
        for f in set(word_features(w)):
            seen[f] += n
    features = {f: i for i, f in enumerate(sorted(f for f, n in seen.items() if n >= MIN_SEEN))}
    model = ToxicityModel(features, np.zeros(len(features) + 1), np.zeros((2, 2)), np.zeros(4))
    if not tokens:
        return model
    ids = [[features.get(f, len(features)) for f in word_features(w)] for w in vocabulary]
    sizes = [len(i) for i in ids]
    flat, owner, starts = np.concatenate(ids), np.repeat(np.arange(len(ids)), sizes), np.cumsum([0, *sizes[:-1]])
    right = np.eye(2)[toxic.astype(int)].reshape(-1, CHAIN, 2)
    valid = np.ones(right.shape[:2], bool)
    moved = np.einsum("cti,ctj->ij", right[:, :-1], right[:, 1:])
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (model.weights, model.moves)]
    for t in range(1, STEPS + 1):
        evidence = np.zeros((len(word), 2))
        evidence[:, 1] = np.add.reduceat(model.weights[flat], starts)[word]
        found, counts = marginals(evidence.reshape(right.shape), valid, model.moves)
        miss = np.bincount(word, (found - right)[:, :, 1].ravel(), len(vocabulary))
        slope = np.bincount(flat, miss[owner], len(features) + 1) / len(tokens)
        slope[-1] = 0  # the weight of unknown features stays zero
        for p, g, (mean, square) in zip((model.weights, model.moves), (slope, (counts - moved) / len(tokens)), moments):
            g = g + PENALTY * p
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            p -= 0.1 * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
    return model


def fit_documents(docs: list[tuple[int, list[str]]], seed: int = 3) -> ToxicityModel:
    """Fit a model to ``(label, words)`` documents. Two thirds of them train the chain
    and the rest the score; with fewer than ten toxic ones, all serve for both."""
    order = np.random.default_rng(seed).permutation(len(docs))
    docs = [docs[i] for i in order]
    few = sum(label for label, _ in docs) < 10
    train, rest = (docs, docs) if few else (docs[len(docs) // 3:], docs[:len(docs) // 3])
    marks = toxic_marks(*([d for label, d in train if label == wanted] for wanted in (1, 0)))
    marked = {w for _, d in train for w in set(d) if "=" + w in marks or not marks.isdisjoint(prefixes(w))}
    chains: dict[bool, list] = {True: [], False: []}
    for label, d in train:
        for at in range(0, len(d) - CHAIN + 1, CHAIN):
            tags = [label == 1 and w in marked for w in d[at:at + CHAIN]]
            chains[any(tags)].append((d[at:at + CHAIN], tags))
    # Clean words that look toxic teach more than others.
    clean = sorted(chains[False], key=lambda c: -sum(w in marked for w in c[0]))
    chosen = chains[True] + clean[:len(chains[True])] + clean[len(chains[True])::max(
        1, len(clean) // max(1, CLEAN_CHAINS * len(chains[True])))]
    model = fit_chain([w for c, _ in chosen for w in c], np.array([t for _, tags in chosen for t in tags], bool))
    tagged = [t for at in range(0, len(rest), 500) for t in model.tag([d for _, d in rest[at:at + 500]])]
    if rest:
        model.scale = fit_logistic(document_facts(tagged), np.array([label for label, _ in rest], float))
    return model


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, *,
                       sample_documents: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Fit a model on the ``text`` of ``docs`` and the ``toxic`` flag (0 or 1) that
    ``labels`` gives for their ``doc_id``.

    At most ``sample_documents`` documents per flag are used, those with the smallest
    hashes of ``doc_id``, and ``SAMPLE_WORDS`` words of each. Null ids, flags and texts
    are passed over. Without both flags the model gives every text the same low or high
    score that its labels suggest, and 0.5 without labels.
    """
    usable = labels.where("doc_id is not null and toxic in (0, 1)").select("toxic", "doc_id").distinct()
    sizes = usable.groupBy("toxic").agg(F.count("*").alias("n"))
    # Ids with small hashes, about twice as many as needed, are picked first, so that
    # ranking takes no more rows the larger the table is.
    share = F.least(2 * sample_documents / F.col("n"), F.lit(1.0))
    place = Window.partitionBy("toxic").orderBy("hash", "doc_id")
    chosen = (usable.withColumn("hash", F.xxhash64("doc_id")).join(F.broadcast(sizes), "toxic")
              .where(F.col("hash").cast("double") <= (2 * share - 1) * 2.0 ** 63)
              .withColumn("place", F.row_number().over(place))
              .where(F.col("place") <= sample_documents).select("toxic", "doc_id"))
    found = (docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select("toxic", "doc_id", words(F.col("text")).alias("w")))
    spare = F.greatest(F.size("w") - SAMPLE_WORDS, F.lit(0)) + 1
    spans = found.select("toxic", F.array_join(F.slice(
        "w", F.pmod(F.xxhash64("doc_id"), spare).cast("int") + 1, SAMPLE_WORDS), " ").alias("span"))
    return fit_documents(sorted((r["toxic"], WORD.findall(r["span"].lower())) for r in spans.collect()))


def tag_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a struct column ``toxicity``: ``score`` (0 to 1, higher for texts
    likelier to be toxic), ``toxic`` (``score`` is ``TOXIC_SCORE`` or more), ``n_toxic``
    (toxic words expected) and ``spans``, the offending runs of words as ``start`` and
    ``end`` (character offsets in ``text``, the end excluded).

    Only ``text`` is looked at, all of it. Null and empty texts have no spans and get the
    score of a text without words. Repeated rows get equal results; other columns stay as
    they are, but for an earlier ``toxicity``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def spans_of(text: str, toxic: np.ndarray) -> list[dict]:
        spans, before = [], -2
        for i, m in enumerate(WORD.finditer(text)):
            if toxic[i] >= TOXIC_WORD:
                if before == i - 1:
                    spans[-1]["end"] = m.end()
                else:
                    spans.append({"start": m.start(), "end": m.end()})
                before = i
        return spans

    @F.pandas_udf("score double, toxic boolean, n_toxic double, spans array<struct<start: int, end: int>>")
    def tagged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in batches:
            texts, found = batch.fillna("").tolist(), []
            ends = np.cumsum([len(t) for t in texts]) // TEXT_BLOCK
            cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
            for a, b in zip(cuts, cuts[1:]):
                found += model.tag([[w.lower() for w in WORD.findall(t)] for t in texts[a:b]]) if a < b else []
            scores = model.score(found)
            yield pd.DataFrame({
                "score": scores, "toxic": scores >= TOXIC_SCORE, "n_toxic": [float(t.sum()) for t in found],
                "spans": [spans_of(text, t) if t.max(initial=0) >= TOXIC_WORD else [] for text, t in zip(texts, found)]})

    # Else a filter on the result would run the model a second time.
    once = tagged.asNondeterministic()
    return docs.drop("toxicity").withColumn("toxicity", once("text"))
