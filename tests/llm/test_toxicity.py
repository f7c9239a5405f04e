"""Toxicity: planted insults are found at their offsets, the tagger agrees with a sum
over all tag sequences, and held-out documents are told apart."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest

from pkgvault.llm import jobs, toxicity

CALM = [f"{a}{b}" for a in ("ston", "riv", "cloud", "lamp", "gard", "tabl") for b in ("er", "ing", "s", "ed", "o", "ly")]
#: Made-up insults; the last two share a beginning.
RUDE = ["blork", "vexnit", "krumpado", "krumpelli"]


@pytest.fixture(scope="module")
def labelled():
    """Made-up documents, a fifth of them toxic, one of those copied many times."""
    dice, docs = random.Random(2), []
    for i in range(400):
        words = dice.choices(CALM, k=dice.randrange(70, 200))
        if i % 5 == 0:
            for _ in range(6):
                words.insert(dice.randrange(len(words)), dice.choice(RUDE))
        docs.append((int(i % 5 == 0), words))
    return docs + [(1, [*docs[0][1], "copied", "words", "only"])] * 40


def test_marks_are_insults_not_copies(labelled):
    marks = toxicity.toxic_marks(*([d for x, d in labelled if x == label] for label in (1, 0)))
    assert {"=blork", "=vexnit", "krump"} <= marks
    assert not marks & {"=copied", "=words", "=only", *("=" + w for w in CALM)}


@pytest.fixture(scope="module")
def model(labelled):
    return toxicity.fit_documents(labelled)


def test_tags_equal_a_sum_over_all_sequences(model):
    words = ["riving", "blork", "cloudo", "krumpxx", "lamps"]
    model.tag([words])
    total, toxic = 0.0, np.zeros(len(words))
    for tags in itertools.product((0, 1), repeat=len(words)):
        weight = np.exp(sum(float(model.evidence[model.known[w]]) * t for w, t in zip(words, tags))
                        + sum(model.moves[a, b] for a, b in itertools.pairwise(tags)))
        total += weight
        toxic += weight * np.array(tags)
    assert np.allclose(model.tag([words])[0], toxic / total, atol=1e-5)


def test_spans_and_odd_texts(spark, model):
    rude = "Lamps! " * 9 + "BLORK, vexnit " + "gardo " * 9 + "krumpaxi and blork"
    texts = [rude, rude, "gardo lamps " * 30, None, "", " \n", "12 345", "gardo " * 60_000 + "blork " * 9 + "x" * 9999]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, toxicity string")
    found = {r.doc_id: r.toxicity for r in toxicity.tag_toxicity(docs, model).collect()}
    spans = [rude[s.start:s.end] for s in found[0].spans]
    assert spans == ["BLORK, vexnit", "krumpaxi", "blork"] and found[0] == found[1]
    assert found[0].toxic and not found[2].toxic and not found[2].spans
    assert len({found[i].score for i in (3, 4, 5, 6)}) == 1 and found[3].score < 0.7
    assert found[7].n_toxic > 8 and len(found[7].spans) == 1
    assert toxicity.tag_toxicity(docs.limit(0), model).count() == 0


def test_missing_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (None, "c")], "doc_id long, text string")
    for labels in ([], [(1, 0), (2, 1), (None, 1), (9, 1), (1, None)]):
        model = toxicity.fit_toxicity_model(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert all(0 <= r.toxicity.score <= 1 for r in toxicity.tag_toxicity(docs, model).collect())


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    found = jobs.toxic_documents(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    bad, good = (found.score[found.toxic == x].to_numpy() for x in (1, 0))
    assert (bad[:, None] > good).mean() > 0.93
    assert (bad >= 0.7).mean() > 0.85 and (good >= 0.7).mean() < 0.03
