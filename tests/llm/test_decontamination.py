"""Decontamination against a brute-force search for every window."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from velocam.llm.decontamination import find_contamination
from velocam.llm.words import ALPHANUMERIC, SPACED, word_hashes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(documents, benchmark):
    out = []
    for doc_id, text in documents:
        w, hit, items = words(text), set(), set()
        for item_id, item in benchmark:
            b = words(item)
            size = min(10, len(b))
            windows = {tuple(b[k : k + size]) for k in range(len(b) - size + 1)} if size else ()
            for k in range(len(w) - size + 1):
                if tuple(w[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    if item_id is not None:
                        items.add(str(item_id))
        out.append((doc_id, len(w), len(hit), len(items), sorted(items), bool(hit)))
    return sorted(out)


@pytest.mark.parametrize("block", [2_000_000, 300])
def test_matches_brute_force(spark, documents, block):
    rng = random.Random(11)
    vocabulary = ["the", "of", "Über", "a1", "it's", "x", "Ünd", "is"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(k, text(rng.choice([0, 1, 2, 4, 9, 10, 11, 30]))) for k in range(25)]
    items += [(3, items[5][1]), (None, text(12)), (90, None), (91, ""), (92, "!!")]
    docs = [(k, text(rng.randint(0, 60)) + " " + (rng.choice(items)[1] or "")[: rng.randint(0, 90)].upper()) for k in range(60)]
    docs += [(100, None), (101, ""), (102, " . "), (103, items[7][1]), (103, items[7][1])]
    benchmark = spark.createDataFrame([(a, b, 1) for a, b in items], "item_id long, text string, doc_id int")
    got = find_contamination(documents(docs), benchmark, block_characters=block).collect()
    assert sorted(map(tuple, got)) == brute_force(docs, items)


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(documents([]), none).count() == 0
    row = find_contamination(documents(["some words"]), none).first()
    assert (row.n_words, row.n_hit, row.contaminated) == (2, 0, False)


@pytest.mark.parametrize("table, pattern", [(ALPHANUMERIC, WORD), (SPACED, re.compile(r"[^\x20\x09-\x0D]+"))])
def test_word_hashes_agree_with_the_pattern(table, pattern):
    texts = ["A b\x1cC  d\x0b", None, "", "x" * 10, "aab aba baa b", "ÀÉ z é_é", "w " * 1_500_000, "y" * 5_000_000 + " b"]
    hashes, firsts = word_hashes(texts, table)
    known: dict[str, int] = {}
    for text, a, b in zip(texts, firsts, firsts[1:]):
        found = pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        assert len(found) == b - a
        for word, value in zip(found, hashes[a:b].tolist()):
            assert known.setdefault(word, value) == value
    assert len(set(known.values())) == len(known)
    assert hashes.dtype == np.uint64
