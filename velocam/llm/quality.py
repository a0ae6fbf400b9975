"""Score the quality of texts by logistic regression over hashed word n-grams.

Terms are single words, runs of punctuation and pairs of successive words. A
word that repeats the one before it counts as one shared "again" term, so
stuttering is recognised whatever word it repeats. The weights are learnt by
following the regularised leader; most stay exactly zero, which makes a score
a short sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocam.llm.decontamination import Lookup
from velocam.llm.documents import read_texts
from velocam.llm.labelled import FollowTheLeader, held_out, sigmoid, training_sample
from velocam.llm.words import GAP, mixed, shingle_hashes, slices, word_hashes

# Runs of ASCII punctuation are the words under this table.
PUNCTUATION = bytes(c if 33 <= c < 127 and not chr(c).isalnum() else GAP for c in range(256))
AGAIN = np.uint64(0xA6A1)
THRESHOLD = 0.3


def ngram_terms(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's terms, and where each text's terms start."""
    words, firsts = word_hashes(texts)
    again = np.zeros(len(words), dtype=bool)
    again[1:] = words[1:] == words[:-1]
    again[firsts[firsts < len(words)]] = False
    words = np.where(again, AGAIN, words)
    pairs = shingle_hashes(words, 2)
    marks, mark_firsts = word_hashes(texts, PUNCTUATION)
    marks = mixed(marks)
    parts, counts = [], []
    for a, b, c, d in zip(firsts, firsts[1:], mark_firsts, mark_firsts[1:]):
        parts += [words[a:b], pairs[a : max(a, b - 1)], marks[c:d]]
        counts.append(b - a + max(0, b - a - 1) + d - c)
    return np.concatenate([*parts, np.empty(0, np.uint64)]), np.cumsum([0, *counts])


@dataclass
class QualityModel:
    terms: np.ndarray  # sorted hashes of the terms that count
    weights: np.ndarray
    bias: float

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability of good quality of each text; each distinct term counts once."""
        totals = np.full(len(texts), self.bias)
        if len(self.terms):
            values, firsts = ngram_terms(texts)
            at, term = Lookup(self.terms).find(values)
            text = np.searchsorted(firsts, at, side="right") - 1
            distinct = np.unique(text * len(self.terms) + term)
            text, term = np.divmod(distinct, len(self.terms))
            totals += np.bincount(text, self.weights[term], minlength=len(texts))
        return sigmoid(totals)


# Terms of fewer documents than this are not learnt.
LEAST_DOCUMENTS = 5


def fit(labels: np.ndarray, terms: np.ndarray, places: list[np.ndarray], epochs: int = 3, l1: float = 3.0) -> QualityModel:
    """Learn from labelled documents, given by the indexes of their ``terms``. Without any, every score is one half."""
    model, bias = FollowTheLeader(len(terms), l1=l1), FollowTheLeader(1, l1=0.0)
    first = np.zeros(1, dtype=int)
    for _ in range(epochs):
        for label, at in zip(labels, places, strict=True):
            weights, base = model.weights(at), bias.weights(first)
            gradient = sigmoid(base[0] + weights.sum()) - label
            model.learn(at, gradient, weights)
            bias.learn(first, gradient, base)
    weights = model.weights()
    used = np.flatnonzero(weights)
    return QualityModel(terms[used], weights[used], float(bias.weights()[0]))


def score_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = 20_000) -> DataFrame:
    """``doc_id`` and a quality ``score`` between 0 and 1 for each row of ``documents``.

    Only ``text`` is scored, in whole. ``labels`` has ``doc_id`` and the 0/1
    column ``label``; the model learns from at most ``sample_rows`` documents
    that are not held out. NULL and empty texts get the score of a text
    without any known term; so does every text if there are no labels.
    """
    model = fit(*training_sample(documents, labels, label, ngram_terms, sample_rows, LEAST_DOCUMENTS))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": shared.value.scores(frame["text"].tolist())})

    return documents.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document under ``root``, learnt from the labels there."""
    scores = score_quality(read_texts(spark, root), spark.read.parquet(f"{root}/labels.parquet"))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
