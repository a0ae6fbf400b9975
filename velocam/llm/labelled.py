"""What the text classifiers share: folds, a bounded training sample and sparse online learning."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocam.llm.words import slices
from velocam.session import stored

# Hashes of each text's terms in a row, and where each text's terms start.
Terms = Callable[[Sequence[str | None]], tuple[np.ndarray, np.ndarray]]


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of them, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def training_sample(
    documents: DataFrame, labels: DataFrame, label: str, terms: Terms, rows: int, least: int = 1
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Labels, known terms and each document's terms of at most ``rows`` labelled documents, in random order.

    The documents are those with the smallest hashes of their ids among all
    that have a label and are not held out. Known terms are sorted hashes of
    those that at least ``least`` of the documents have; a document's terms are
    indexes of them. Rare terms are dropped before anything comes to the
    driver, and what it gets is bounded by ``rows``.
    """
    usable = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = usable.select("doc_id", F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # At most ``rows`` pairs of numbers, small enough for every executor.
    picked = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def extract(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            values, firsts = terms(frame["text"].tolist())
            lists = [np.unique(values[a:b]).tobytes() for a, b in zip(firsts, firsts[1:])]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "label": frame["label"], "terms": lists})

    def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found, n = np.unique(np.frombuffer(b"".join(frame["terms"]), dtype=np.uint64), return_counts=True)
            yield pd.DataFrame({"term": found.view(np.int64), "n": n})

    sample = stored(picked.mapInPandas(extract, "doc_id long, label int, terms binary"), "training-terms")
    counts = sample.select("terms").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    frequent = counts.where(F.col("n") >= least).select("term").toPandas()["term"].to_numpy(dtype=np.int64)
    known = np.sort(frequent.view(np.uint64))
    shared = documents.sparkSession.sparkContext.broadcast(known)

    def index(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            places = [places_of(np.frombuffer(t, dtype=np.uint64), shared.value).tobytes() for t in frame["terms"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "label": frame["label"], "places": places})

    indexed = sample.mapInPandas(index, "doc_id long, label int, places binary").toPandas()
    indexed = indexed.sort_values(["doc_id", "label"]).sample(frac=1, random_state=7)
    return indexed["label"].to_numpy(dtype=float), known, [np.frombuffer(t, dtype=np.int32) for t in indexed["places"]]


def places_of(document: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Indexes in the sorted ``terms`` of those that ``document`` has."""
    if not len(terms):
        return np.empty(0, np.int32)
    places = np.minimum(np.searchsorted(terms, document), len(terms) - 1)
    return places[terms[places] == document].astype(np.int32)


def index_terms(documents: list[np.ndarray], least: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sorted terms that at least ``least`` documents have, and each document's as indexes."""
    terms, counts = np.unique(np.concatenate([*documents, np.empty(0, np.uint64)]), return_counts=True)
    terms = terms[counts >= least]
    return terms, [places_of(d, terms) for d in documents]


class FollowTheLeader:
    """Weights learnt online by the follow-the-regularised-leader rule.

    Each coordinate has its own learning rate. The L1 term keeps the weight
    of a coordinate at exactly zero until its gradients agree enough.
    """

    def __init__(self, size: int, rate: float = 0.3, l1: float = 1.0, l2: float = 0.1):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.z, self.n = np.zeros(size), np.zeros(size)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((1 + np.sqrt(self.n[at])) / self.rate + self.l2)

    def learn(self, at: np.ndarray, gradient: float, weights: np.ndarray) -> None:
        n = self.n[at]
        more = n + gradient * gradient
        self.z[at] += gradient - (np.sqrt(more) - np.sqrt(n)) / self.rate * weights
        self.n[at] = more


def sigmoid(score):
    return 1 / (1 + np.exp(-np.clip(score, -35, 35)))
