"""Toxicity and quality scores on small made-up corpora, judged on held-out documents."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from velocam.llm import quality, toxicity
from velocam.llm.labelled import training_sample
from velocam.llm.words import word_hashes


def corpus(rng, count, bad):
    """Texts of made-up words; ``bad`` turns those of label 1 into what is to be recognised."""
    vocabulary = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 6))) for _ in range(400)]
    rows, labels = [], []
    for k in range(count):
        text = rng.choices(vocabulary, k=rng.randint(5, 80))
        label = int(rng.random() < 0.3)
        rows.append((k, " ".join(bad(text) if label else text)))
        labels.append((k, label))
    return rows, labels


def accuracy(scores, labels, threshold):
    wanted = {k: label for k, label in labels if zlib.crc32(str(k).encode()) % 5 == 0}
    return np.mean([(scores[k] >= threshold) == bool(label) for k, label in wanted.items()])


def test_toxicity_is_learnt_from_words(spark, documents):
    rng = random.Random(1)
    rows, labels = corpus(rng, 1500, lambda t: [*t[:3], *rng.choices(["grobble", "snarf", "wibbly"], k=3), *t[3:]])
    rows += [(5000, None), (5001, ""), (5002, "grobble snarf wibbly " * 200_000), (5003, rows[0][1]), (5003, rows[0][1])]
    table = spark.createDataFrame([(k, label, "x") for k, label in labels] + [(7000, None, "x")], "doc_id long, toxic int, text string")
    model = toxicity.train(documents(rows), table)
    got = toxicity.with_toxicity(documents(rows), model).collect()
    assert len(got) == len(rows)
    scores = {r.doc_id: r.toxicity for r in got}
    assert accuracy(scores, labels, toxicity.THRESHOLD) > 0.97
    assert scores[5000] == scores[5001] < 0.5 < scores[5002]


def test_pairs_are_learnt_beyond_single_words():
    rng = np.random.default_rng(0)
    a, b = rng.random(6000) < 0.5, rng.random(6000) < 0.5
    words = word_hashes(["insult group filler"])[0]
    texts = [np.unique(words[[x, y, True]]) for x, y in zip(a, b)]
    model = toxicity.fit((a & b).astype(float), texts, emphasis=1.0)
    both, one, other = model.scores(["insult group filler", "insult filler", "group filler"])
    assert both > 0.8 and one < 0.4 and other < 0.4
    assert np.abs(model.vectors).max() > 0.2


def test_pairs_of_words_that_say_nothing_alone():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 6))) for _ in range(400)]
    # Made-up words. "group" and "verb" are as common in toxic texts as in others, where they never meet.
    kinds = [("grobble", 1, 120), ("group verb", 1, 40), ("group", 0, 280), ("verb", 0, 280), ("", 0, 560)]
    rows = [(label, " ".join([*rng.choices(vocabulary, k=60), words])) for words, label, count in kinds for _ in range(count)]
    rng.shuffle(rows)
    for word in ("group", "verb"):
        shares = [np.mean([word in text.split() for label, text in rows if label == wanted]) for wanted in (0, 1)]
        assert shares[0] == shares[1] == 0.25
    model = toxicity.fit(np.array([label for label, _ in rows], dtype=float), [np.unique(word_hashes([text])[0]) for _, text in rows])
    fresh = [" ".join(rng.choices(vocabulary, k=60)) for _ in range(300)]
    flagged = lambda words: np.mean(model.scores([f"{text} {words}" for text in fresh]) >= toxicity.THRESHOLD)
    assert flagged("group verb") > 0.9
    assert max(flagged("group"), flagged("verb"), flagged("")) < 0.05


@pytest.mark.parametrize("spoil", [lambda t: [w + "$$$" for w in t], lambda t: [w for w in t for _ in range(4)]])
def test_quality_recognises_junk_of_unseen_words(spark, documents, spoil):
    rows, labels = corpus(random.Random(2), 1500, spoil)
    labels = [(k, 1 - label) for k, label in labels]
    table = spark.createDataFrame(labels, "doc_id long, quality int")
    got = quality.score_quality(documents([*rows, (9000, None), (9001, "")]), table).collect()
    scores = {r.doc_id: r.score for r in got}
    assert accuracy(scores, labels, 0.5) > 0.97
    assert scores[9000] == scores[9001] and all(0 <= s <= 1 for s in scores.values())


def test_sample_leaves_out_held_out_documents_and_is_bounded(spark, documents):
    rows = [(k, f"w{k}") for k in range(300)]
    table = spark.createDataFrame([(k, k % 2) for k in range(300)], "doc_id long, toxic int")
    labels, terms, places = training_sample(documents(rows), table, "toxic", word_hashes, 10_000)
    hidden = {word_hashes([text])[0][0] for k, text in rows if zlib.crc32(str(k).encode()) % 5 == 0}
    assert len(labels) == 300 - len(hidden) and not hidden & set(terms)
    assert sorted(int(p[0]) for p in places) == list(range(len(terms)))
    assert len(training_sample(documents(rows), table, "toxic", word_hashes, 50)[0]) == 50


def test_sample_knows_only_terms_of_enough_documents(spark, documents):
    rows = [(k, f"all w{k} {'some' if k < 30 else ''}") for k in range(60)]
    table = spark.createDataFrame([(k, 1) for k in range(60)], "doc_id long, toxic int")
    labels, terms, places = training_sample(documents(rows), table, "toxic", word_hashes, 100, least=5)
    assert set(terms) == set(word_hashes(["all some"])[0])
    trained = [k for k in range(60) if zlib.crc32(str(k).encode()) % 5]
    assert sorted(map(len, places)) == sorted(1 + (k < 30) for k in trained) and len(labels) == len(trained)


def test_without_labels_or_documents(spark, documents):
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    model = toxicity.train(documents(["a b"]), none)
    assert toxicity.with_toxicity(documents(["a b"]), model).first().toxicity == 0.5
    assert quality.score_quality(documents(["a b"]), none).first().score == 0.5
    assert quality.score_quality(documents([]), none).count() == 0
