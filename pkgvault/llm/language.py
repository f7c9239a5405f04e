"""Language identification of mixed-language text, word by word.

A linear-chain conditional random field labels every word with a language.
Evidence for a word comes from its affixes, its character n-grams and, for
common words, the word itself (the lexicon); learned transitions say how likely
neighbouring words are to share a language. Forward-backward turns both into
probabilities per word, and a document's language is the one with most words.

The model is small and fitted on a bounded sample of labelled documents;
prediction reads every word of every text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pkgvault.llm.texts import words
from pkgvault.session import ship_package

#: Labelled documents per language that a model is fitted on, at most, and the
#: words taken from each, from anywhere in its text.
SAMPLE_DOCUMENTS = 600
SAMPLE_WORDS = 48
#: Features and words seen less often in the sample are not learned.
MIN_SEEN = 3
#: Words in one chain. Long texts are labelled in chains of this length.
CHAIN = 64
STEPS = 60
PENALTY = 1e-4
#: Distinct words whose evidence a worker remembers.
REMEMBERED_WORDS = 500_000
#: Characters of text labelled at a time.
TEXT_BLOCK = 1 << 21
#: How much smaller a text's share of familiar features may be than that of unseen spans
#: in the learned languages, for the text to be in one of them.
UNFAMILIAR = 0.15
UNDETERMINED = "und"

find_words = re.compile(r"[^\W\d_]+").findall


def word_features(word: str) -> list[str]:
    """The word itself, its prefixes and suffixes up to three letters, and its
    character pairs and triples."""
    pairs = [word[i:i + 2] for i in range(len(word) - 1)]
    triples = [word[i:i + 3] for i in range(len(word) - 2)]
    return ["=" + word, "<" + word[:1], "<" + word[:2], "<" + word[:3],
            ">" + word[-1:], ">" + word[-2:], ">" + word[-3:], *word, *pairs, *triples]


def marginals(evidence: np.ndarray, valid: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, ...]:
    """Forward-backward over many chains at once.

    ``evidence`` is (chains, length, languages), ``valid`` marks the words of
    each chain, which come first, and ``moves`` scores transitions. Returns the
    languages' probabilities per word and the expected count of each move.
    """
    n, length, _ = evidence.shape
    weight = np.exp(evidence - evidence.max(2, keepdims=True))
    step = np.exp(moves)
    ahead, back = np.empty_like(weight), np.ones_like(weight)
    ahead[:, 0] = weight[:, 0] / weight[:, 0].sum(1, keepdims=True)
    for t in range(1, length):
        a = weight[:, t] * (ahead[:, t - 1] @ step)
        ahead[:, t] = a / a.sum(1, keepdims=True)
    counts = np.zeros_like(step)
    for t in range(length - 2, -1, -1):
        arriving = weight[:, t + 1] * back[:, t + 1]
        b = arriving @ step.T
        pair = (ahead[:, t] * valid[:, t + 1, None] / (ahead[:, t] * b).sum(1, keepdims=True)).T @ arriving
        counts += pair * step
        back[:, t] = np.where(valid[:, t + 1, None], b / b.sum(1, keepdims=True), 1)
    found = ahead * back
    found *= valid[:, :, None] / found.sum(2, keepdims=True)
    return found, counts


class LanguageModel:
    """Weights of a fitted model; pickled to the workers."""

    def __init__(self, languages: list[str], features: dict[str, int], weights: np.ndarray,
                 moves: np.ndarray, least_familiar: float = 0.0):
        self.languages, self.features, self.weights, self.moves = languages, features, weights, moves
        self.least_familiar = least_familiar
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.evidence = np.zeros((0, len(self.languages)), np.float32)
        self.familiar = np.zeros(0, np.float32)

    def __getstate__(self):
        return self.languages, self.features, self.weights, self.moves, self.least_familiar

    def __setstate__(self, state):
        self.__init__(*state)

    def _learn(self, new: Iterable[str]) -> None:
        ids, ends, familiar = [], [], []
        get, last = self.features.get, len(self.features)  # the last row is zero
        for word in new:
            self.known[word] = len(self.known)
            features = word_features(word)
            found = [i for f in features if (i := get(f)) is not None]
            familiar.append(len(found) / len(features))
            ids += found or [last]
            ends.append(len(ids))
        self.familiar = np.concatenate((self.familiar, np.array(familiar, np.float32)))
        if ends:
            sums = np.add.reduceat(self.weights[ids], [0, *ends[:-1]])
            self.evidence = np.concatenate((self.evidence, sums.astype(np.float32)))

    def label(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per text, the share of its words in each language, and the share of its words'
        features that the model knows; zeros without words."""
        split = [find_words(t.lower()) for t in texts]
        distinct = set().union(*split)
        if len(self.known) + len(distinct) > REMEMBERED_WORDS:
            self._forget()
        self._learn(w for w in distinct if w not in self.known)
        sizes = np.array([len(s) for s in split])
        chains = -(-sizes // CHAIN)
        shares = np.zeros((len(texts), len(self.languages)))
        familiar = np.zeros(len(texts))
        if not chains.sum() or not self.languages:
            return shares, familiar
        # Each text fills whole chains; its last one may end early.
        starts = (np.cumsum(chains) - chains) * CHAIN
        at = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        rows = np.zeros(chains.sum() * CHAIN, np.int64)
        rows[at] = words = np.fromiter((self.known[w] for s in split for w in s), np.int64, sizes.sum())
        valid = np.zeros(len(rows), bool)
        valid[at] = True
        found, _ = marginals(self.evidence[rows].reshape(-1, CHAIN, len(self.languages)),
                             valid.reshape(-1, CHAIN), self.moves.astype(np.float32))
        some = np.flatnonzero(chains)
        shares[some] = np.add.reduceat(found.sum(1, dtype=float), starts[some] // CHAIN) / sizes[some, None]
        familiar[some] = np.add.reduceat(self.familiar[words], (np.cumsum(sizes) - sizes)[some], dtype=float) / sizes[some]
        return shares, familiar


def typical_share(tokens: list[str]) -> float:
    """Share of features in the second half of ``tokens`` that the first half teaches."""
    half = len(tokens) // 2
    seen = Counter(f for w in tokens[:half] for f in set(word_features(w)))
    asked = [f for w in tokens[half:] for f in word_features(w)]
    return sum(seen[f] >= MIN_SEEN for f in asked) / max(1, len(asked))


def fit_spans(spans: list[tuple[str, list[str]]], seed: int = 7) -> LanguageModel:
    """Fit a model to ``(language, words)`` spans.

    Training chains join pieces of random spans, so that languages switch
    within them as they do in mixed text.
    """
    languages = sorted({lang for lang, _ in spans})
    number = {lang: i for i, lang in enumerate(languages)}
    pieces = [(number[lang], span[at:at + SAMPLE_WORDS // 3]) for lang, span in spans
              for at in range(0, len(span), SAMPLE_WORDS // 3)]
    order = np.random.default_rng(seed).permutation(len(pieces))
    tokens = [(w, lang) for i in order for lang, piece in [pieces[i]] for w in piece]
    seen = Counter(f for w, _ in tokens for f in set(word_features(w)))
    features = {f: i for i, f in enumerate(sorted(f for f, n in seen.items() if n >= MIN_SEEN))}
    n_languages = len(languages)
    model = LanguageModel(languages, features, np.zeros((len(features) + 1, n_languages)),
                          np.zeros((n_languages, n_languages)))
    if not tokens:
        return model
    model.least_familiar = typical_share([w for w, _ in tokens]) - UNFAMILIAR
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for w, _ in tokens))}
    ids = [[features.get(f, len(features)) for f in word_features(w)] for w in vocabulary]
    ends = np.cumsum([len(i) for i in ids])
    flat, owner = np.concatenate(ids), np.repeat(np.arange(len(ids)), [len(i) for i in ids])
    n_chains = -(-len(tokens) // CHAIN)
    word, truth = np.zeros(n_chains * CHAIN, np.int64), np.zeros(n_chains * CHAIN, np.int64)
    word[:len(tokens)] = [vocabulary[w] for w, _ in tokens]
    truth[:len(tokens)] = [lang for _, lang in tokens]
    valid = (np.arange(n_chains * CHAIN) < len(tokens)).reshape(-1, CHAIN)
    right = np.eye(n_languages)[truth].reshape(-1, CHAIN, n_languages) * valid[:, :, None]
    moved = np.einsum("cti,ctj->ij", right[:, :-1], right[:, 1:])
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (model.weights, model.moves)]
    for t in range(1, STEPS + 1):
        evidence = np.add.reduceat(model.weights[flat], np.concatenate(([0], ends[:-1])))
        found, counts = marginals(evidence[word].reshape(right.shape), valid, model.moves)
        miss = (found - right).reshape(-1, n_languages)
        by_word = np.stack([np.bincount(word, miss[:, k], len(vocabulary)) for k in range(n_languages)], 1)
        slope = np.stack([np.bincount(flat, by_word[owner, k], len(features) + 1)
                          for k in range(n_languages)], 1) / len(tokens)
        slope[-1] = 0  # the row of unknown features stays zero
        for p, g, (mean, square) in zip((model.weights, model.moves),
                                        (slope, (counts - moved) / len(tokens)), moments):
            g = g + PENALTY * p
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            p -= 0.1 * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
    return model


def fit_language_model(labelled: DataFrame, *, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of ``labelled``.

    At most ``sample_documents`` documents per language are used, those with
    the smallest hashes of ``doc_id``. Rows with a null in any of the three
    columns are passed over. Without any usable row the model knows no language.
    """
    usable = labelled.where("doc_id is not null and text is not null and lang is not null")
    # Ids with small hashes, about twice as many as needed, are picked out first, so
    # ranking a language's documents takes no more rows the larger the table is.
    sizes = usable.groupBy("lang").agg(F.approx_count_distinct("doc_id").alias("n"))
    share = F.least(2 * sample_documents / F.col("n"), F.lit(1.0))
    few = F.xxhash64("doc_id").cast("double") <= (2 * share - 1) * 2.0 ** 63
    place = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (usable.select("lang", "doc_id").join(F.broadcast(sizes), "lang").where(few)
              .select("lang", "doc_id").distinct().withColumn("place", F.row_number().over(place))
              .where(F.col("place") <= sample_documents).select("lang", "doc_id"))
    found = (usable.select("lang", "doc_id", "text").join(F.broadcast(chosen), ["lang", "doc_id"])
             .select("lang", "doc_id", words(F.col("text")).alias("w")))
    spare = F.greatest(F.size("w") - SAMPLE_WORDS, F.lit(0)) + 1
    spans = found.select("lang", F.array_join(F.slice(
        "w", F.pmod(F.xxhash64("doc_id"), spare).cast("int") + 1, SAMPLE_WORDS), " ").alias("span"))
    return fit_spans(sorted((r["lang"], find_words(r["span"].lower())) for r in spans.collect()))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with a struct column ``language``: ``lang`` (most probable
    language), ``score`` (its share of the words, 0 to 1), ``shares`` (share by
    language) and ``familiar``, false for text in a language that the model never learned.

    Only ``text`` is looked at, all of it. A null text or one without a letter
    is ``und`` with score 0; so is every text if the model knows no language.
    Equal shares go to the language first in alphabetical order. Repeated rows
    get equal results; other columns stay as they are, but for an earlier
    ``language``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, shares map<string,double>, familiar boolean")
    def labelled(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for texts in batches:
            # Fractions and other numeric signs are word characters, but not letters.
            texts = [t if any(map(str.isalpha, t)) else "" for t in texts.fillna("")]
            sizes = np.cumsum([len(t) for t in texts]) // TEXT_BLOCK
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]
            parts = [model.label(texts[a:b]) for a, b in zip(cuts, cuts[1:]) if a < b] or [model.label([])]
            shares, familiar = map(np.concatenate, zip(*parts))
            names = np.array([*model.languages, UNDETERMINED], object)
            known = shares.sum(1) > 0
            best = np.where(known, shares.argmax(1) if len(model.languages) else 0, len(model.languages))
            top = shares.max(1, initial=0)
            yield pd.DataFrame({
                "lang": names[best], "score": np.minimum(top, 1.0),
                "shares": [dict(zip(model.languages, s)) if k else {} for s, k in zip(shares.tolist(), known)],
                "familiar": known & (familiar >= model.least_familiar)})

    # Else a filter on the result would run the model a second time.
    once = labelled.asNondeterministic()
    return docs.drop("language").withColumn("language", once("text"))
