"""Nearest neighbours against brute force, and the curve they are found along."""

from __future__ import annotations

import itertools
import math

import numpy as np

from velocam.llm import nearest_neighbours as module
from velocam.llm.nearest_neighbours import hilbert_keys, nearest

SCHEMA = "vec_id long, embedding array<float>, score int"


def test_the_curve_visits_every_cell_in_single_steps():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    keys = hilbert_keys(cells, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(module, "WINDOW", 64)
    rng = np.random.default_rng(5)
    data = rng.normal(size=(900, 12)).astype(np.float32)
    data[300:500] = data[300]
    data[500:700] = data[500] + 0.01 * data[500:700]
    rows = [(k, v.tolist(), 0) for k, v in enumerate(data)]
    odd = [None, [], [0.0] * 12, [math.nan] * 12, [math.inf] + [1.0] * 11, [None] + [1.0] * 11, [1.0] * 3]
    rows += [(2000 + 20 * k, v, 0) for k, v in enumerate(odd)] + [rows[40]]
    got = nearest(spark.createDataFrame(rows, SCHEMA), "vec_id % 20 = 0", count=7, queries_per_pass=20).collect()
    wide = data.astype(float)
    expected = {}
    for q in range(0, 900, 20):
        scores = (wide * wide[q]).sum(axis=1)
        order = sorted((k for k in range(900) if k != q), key=lambda k: (-scores[k], k))[:7]
        expected |= {(q, rank + 1): (k, scores[k]) for rank, k in enumerate(order)}
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got}
    assert {k: v[0] for k, v in found.items()} == {k: v[0] for k, v in expected.items()}
    assert all(math.isclose(found[k][1], expected[k][1], rel_tol=1e-12) for k in found)


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 0), (1, [0.5, 0.0], 0), (3, [2.0, 0.0], 0)], SCHEMA)
    got = nearest(few, "vec_id % 20 = 0").orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 3, 2.0), (0, 2, 1, 0.5)]
    assert nearest(few.limit(0), "vec_id % 20 = 0").count() == 0
