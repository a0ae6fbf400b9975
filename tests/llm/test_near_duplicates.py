"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from velocam.llm import components
from velocam.llm import near_duplicates as module
from velocam.llm.components import connected_components
from velocam.llm.id_filter import maybe_listed
from velocam.llm.near_duplicates import estimated_similarity, near_duplicates, shingle_sets, sketch


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def brute_force(rows, width, percent):
    sets = {}
    for doc_id, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0]
    return {k: (len(sets[k]), root) for k, root in roots(ids, links).items()}


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_all_pairs(spark, documents, width, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 20)
    rng = random.Random(width)
    vocabulary = [f"w{k}" for k in range(300)]
    rows = [(1000 + k, t) for k, t in enumerate([None, "", " \n", "One", "one", "one two", "ONE\ttwo", "é", "two one"])]
    for size in (6, 25, 120, 400):
        for _ in range(6):
            base = rng.choices(vocabulary, k=size)
            for _ in range(rng.choice([1, 2, 12])):
                text = [rng.choice(vocabulary) if rng.random() < 0.05 else w for w in base]
                rows.append((len(rows), " ".join(text)))
    # One large family whose members are on both sides of the limit.
    base = rng.choices(vocabulary, k=150)
    for k in range(150):
        rows.append((len(rows), " ".join(rng.choice(vocabulary) if rng.random() < k / 900 else w for w in base)))
    rows += [(len(rows) + k, rows[-1][1]) for k in range(5)]
    rng.shuffle(rows)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(rows), width=width).collect()}
    assert got == brute_force(rows, width, 80)


def test_empty_table(documents):
    assert near_duplicates(documents([])).count() == 0


def test_estimate_follows_the_true_similarity():
    rng = np.random.default_rng(1)
    for size in (30, 300, 20_000):
        for share in (0.2, 0.8, 1.0):
            errors = []
            for _ in range(30):
                pool = rng.integers(0, 2**64, size, dtype=np.uint64)
                alone = int(size * (1 - share) / 2)
                a, b = np.sort(pool[alone:]), np.sort(pool[: size - alone])
                true = len(np.intersect1d(a, b)) / size
                x, y = ([sketch(s).tobytes()] for s in (a, b))
                errors.append(estimated_similarity(x, y)[0] - true)
            assert abs(np.mean(errors)) < 0.05


@pytest.mark.parametrize("task_links", [0, components.TASK_LINKS])
def test_components(spark, task_links, monkeypatch):
    monkeypatch.setattr(components, "TASK_LINKS", task_links)
    rng = random.Random(9)
    links = [(rng.randrange(3000), rng.randrange(3000)) for _ in range(1400)] + [(k, k + 1) for k in range(5000, 5300)] + [(1, 1)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for link in links for n in link}
    assert {n: got.get(n, n) for n in nodes} == roots(nodes, links)


def test_short_texts_are_one_shingle():
    assert [len(s) for s in shingle_sets(["a", "a b", "a b c", "", None, "a b a b a"], 3)] == [1, 1, 1, 0, 0, 2]


def jobs_of(spark, run):
    """The number of Spark jobs that ``run`` starts."""
    spark.sparkContext.setJobGroup("counted", "")
    try:
        run()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup("counted"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_few_links_and_ids_take_few_jobs(spark):
    """However many partitions there are, and however long the chain of links is."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        links = spark.range(200).selectExpr("id AS a", "id + 1 AS b")
        assert jobs_of(spark, lambda: connected_components(links)) < 10
        assert jobs_of(spark, lambda: maybe_listed(spark.range(100), F.col("id"))) < 10
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
