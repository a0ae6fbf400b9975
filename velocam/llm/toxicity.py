"""Score the toxicity of texts by a factorization machine over hashed words.

Beside a weight for each word, the machine learns a short vector for it; the
product of two words' vectors is the weight of their meeting in one text. So
an insult can count more next to the mention of a group than either alone.

Two kinds of words take part in pairs: those with a weight of their own, and
those that say nothing alone but do so together, which are found among the
texts that the other words misjudge. Leaving out all further words keeps the
model small and long texts from gathering noise.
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
from velocam.llm.labelled import FollowTheLeader, held_out, index_terms, sigmoid, training_sample
from velocam.llm.words import slices, word_hashes

THRESHOLD = 0.5
# Words of fewer documents than this are not learnt.
LEAST_DOCUMENTS = 5


def pair_score(vectors: np.ndarray) -> float:
    """Sum of the products of all pairs of rows."""
    total = vectors.sum(axis=0)
    return 0.5 * float(total @ total - (vectors * vectors).sum())


@dataclass
class ToxicityModel:
    terms: np.ndarray  # sorted hashes of the words that count
    weights: np.ndarray
    vectors: np.ndarray
    bias: float

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability of toxicity of each text; each distinct word counts once."""
        totals = np.full(len(texts), self.bias)
        if len(self.terms):
            hashes, firsts = word_hashes(texts)
            at, term = Lookup(self.terms).find(hashes)
            text = np.searchsorted(firsts, at, side="right") - 1
            distinct = np.unique(text * len(self.terms) + term)
            text, term = np.divmod(distinct, len(self.terms))
            totals += np.bincount(text, self.weights[term], minlength=len(texts))
            for k in range(self.vectors.shape[1]):
                value = self.vectors[term, k]
                sums = np.bincount(text, value, minlength=len(texts))
                totals += 0.5 * (sums * sums - np.bincount(text, value * value, minlength=len(texts)))
        return sigmoid(totals)


def telling_pairs(labels: np.ndarray, places: list[np.ndarray], size: int, called: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Pairs of terms whose meeting tells the label of misjudged documents, and that label.

    ``called`` has the label that each document got from the other terms. Among those called
    the same, a pair counts if its documents have the other label far more often
    than those of either term, by Chernoff's bound for as many pairs as there are.
    """
    found = []
    for label in (0, 1):
        pool = np.concatenate([np.flatnonzero((called != label) & (labels == label)), np.flatnonzero((called != label) & (labels != label))])
        wrong = int((labels[pool] == label).sum())
        if wrong < least:
            continue
        total, misses = (np.bincount(np.concatenate([places[d] for d in part]), minlength=size) for part in (pool, pool[:wrong]))
        terms = np.flatnonzero(misses >= least)
        if len(terms) < 2:
            continue
        # One bit for each document, the misjudged ones in words of their own.
        first = -(-wrong // 64)
        bits = np.zeros((len(terms), first + -(-(len(pool) - wrong) // 64)), dtype=np.uint64)
        row = np.full(size, -1)
        row[terms] = np.arange(len(terms))
        for k, d in enumerate(pool):
            at = k if k < wrong else first * 64 + k - wrong
            rows = row[places[d]]
            bits[rows[rows >= 0], at // 64] |= np.uint64(1 << at % 64)
        rate = misses[terms] / total[terms]
        limit = 2 * np.log(size) + 5
        head = np.ascontiguousarray(bits[:, :first])
        for k in range(len(terms) - 1):
            expected = np.maximum(rate[k + 1 :], rate[k])
            hits = np.bitwise_count(head[k + 1 :] & head[k]).sum(axis=1, dtype=np.int64)
            # No pair can exceed the bound that would not do so if it only met in misjudged documents.
            other = np.flatnonzero(hits * -np.log(expected) > limit)
            hits, expected = hits[other], expected[other]
            others = np.bitwise_count(bits[k + 1 + other, first:] & bits[k, first:]).sum(axis=1, dtype=np.int64)
            share = hits / (hits + others)
            surprise = hits * np.log(share / expected) + others * np.log(np.where(others > 0, 1 - share, 1) / (1 - expected))
            found += [(int(terms[k]), int(terms[k + 1 + j]), label) for j in other[(share > expected) & (surprise > limit)]]
    return found


def starting_vectors(pairs: list[tuple[int, int, int]], size: int, factors: int) -> np.ndarray:
    """Small random vectors, but for ``pairs`` long ones whose product speaks for the pair's label."""
    rng = np.random.default_rng(3)
    vectors, known = rng.normal(0, 0.05, (size, factors)), set()
    for a, b, label in pairs:
        if b in known:
            a, b = b, a
        if a not in known:
            direction = rng.normal(size=factors)
            vectors[a] = 2 * direction / np.linalg.norm(direction)
        if b not in known:
            vectors[b] = vectors[a] if label else -vectors[a]
        known |= {a, b}
    return vectors


def learn(
    labels: np.ndarray,
    terms: np.ndarray,
    places: list[np.ndarray],
    pairs: list[tuple[int, int, int]],
    factors: int,
    epochs: int,
    l1: float,
    rate: float,
    emphasis: float,
) -> tuple[ToxicityModel, np.ndarray]:
    """One training run, in which the terms of ``pairs`` have vectors whatever their weight.

    Also returns how each document was judged just before it was first learnt from.
    """
    called = np.zeros(len(labels), dtype=bool)
    linear, bias = FollowTheLeader(len(terms), rate=1.0, l1=l1), FollowTheLeader(1, l1=0.0)
    vectors = starting_vectors(pairs, len(terms), factors)
    paired = np.zeros(len(terms), dtype=bool)
    paired[[term for a, b, _ in pairs for term in (a, b)]] = True
    squares = np.ones((len(terms), factors))
    first = np.zeros(1, dtype=int)
    for epoch in range(epochs):
        for k, (label, at) in enumerate(zip(labels, places, strict=True)):
            weights, base = linear.weights(at), bias.weights(first)
            active = at[(weights != 0) | paired[at]]
            own = vectors[active]
            score = sigmoid(base[0] + weights.sum() + pair_score(own))
            if epoch == 0:
                called[k] = score >= THRESHOLD
            gradient = (score - label) * (emphasis if label else 1)
            linear.learn(at, gradient, weights)
            bias.learn(first, gradient, base)
            if len(active) > 1:
                slope = gradient * (own.sum(axis=0) - own) + 0.01 * own
                squares[active] += slope * slope
                vectors[active] -= rate * slope / np.sqrt(squares[active])
    weights = linear.weights()
    used = np.flatnonzero((weights != 0) | paired)
    return ToxicityModel(terms[used], weights[used], vectors[used], float(bias.weights()[0])), called


def fit(labels: np.ndarray, documents: list[np.ndarray], least: int = LEAST_DOCUMENTS, **settings) -> ToxicityModel:
    """Learn from the words of labelled documents; see :func:`fit_indexed`."""
    return fit_indexed(labels, *index_terms(documents, least), **settings)


def fit_indexed(
    labels: np.ndarray,
    terms: np.ndarray,
    places: list[np.ndarray],
    factors: int = 4,
    epochs: int = 4,
    l1: float = 12.0,
    rate: float = 0.05,
    emphasis: float = 4.0,
) -> ToxicityModel:
    """Learn from labelled documents, given by the indexes of their ``terms``. Without any, every score is one half.

    ``emphasis`` is how much more a toxic document counts than another one, as
    they are the fewer.
    """
    pairs: list[tuple[int, int, int]] = []
    while True:
        model, called = learn(labels, terms, places, pairs, factors, epochs, l1, rate, emphasis)
        more = [pair for pair in telling_pairs(labels, places, len(terms), called, LEAST_DOCUMENTS) if pair not in pairs]
        if not more:
            return model
        pairs += more


def train(documents: DataFrame, labels: DataFrame, label: str = "toxic", sample_rows: int = 20_000) -> ToxicityModel:
    """Learn from at most ``sample_rows`` labelled documents that are not held out."""
    return fit_indexed(*training_sample(documents, labels, label, word_hashes, sample_rows, LEAST_DOCUMENTS))


def with_toxicity(documents: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``documents`` with the probability that each text is toxic, judged in whole.

    NULL and empty texts get the score of a text without any known word.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = slices([pd.DataFrame({"text": texts})])
        return pd.Series(np.concatenate([*(shared.value.scores(p["text"].tolist()) for p in parts), np.empty(0)]))

    # Not deterministic for Spark, which would else score twice where a filter follows.
    return documents.withColumn(column, score.asNondeterministic()("text"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document under ``root``, learnt from the labels there."""
    documents = read_texts(spark, root)
    model = train(documents, spark.read.parquet(f"{root}/labels.parquet"))
    scores = with_toxicity(documents.select("doc_id", "text"), model, "score")
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
