"""Spelling variants against a comparison of all pairs of words. All words are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from velocam.llm.spelling import count_words, group_spellings, node_pairs


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_groups(counts: dict[str, int]) -> set[tuple]:
    """The same result from every pair of words."""
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return rows


def test_variants_match_a_comparison_of_all_pairs(spark, documents):
    choose = random.Random(11)
    words = {"".join(choose.choices("abé", k=choose.randrange(5, 8))) for _ in range(250)} | {"aaaaa", "aaaaaa", "aaaaaaa"}
    text = [w for w in sorted(words) for _ in range(choose.choice([1, 3, 3, 6, 7, 14, 30]))]
    choose.shuffle(text)
    rows = [" ".join(text[i : i + 50]) for i in range(0, len(text), 50)]
    expected = plain_groups({w: n for w, n in Counter(text).items() if n >= 3})
    got = group_spellings(documents([*rows, None, ""]))
    assert {tuple(r) for r in got.collect()} == expected
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]


def test_forms_are_followed_to_the_last(spark, documents):
    # A chain of four words, each twice as frequent as the one before it.
    chain = ["abcde", "abcdef", "abcdefg", "abcdefgh"]
    text = " ".join(" ".join([w] * 3 * 2**k) for k, w in enumerate(chain))
    got = {r.word: (r.form, r.root) for r in group_spellings(documents([text])).collect()}
    assert got == {
        "abcde": ("abcdef", "abcdefgh"),
        "abcdef": ("abcdefg", "abcdefgh"),
        "abcdefg": ("abcdefgh", "abcdefgh"),
        "abcdefgh": (None, "abcdefgh"),
    }


def test_words_are_runs_of_latin_letters(spark, documents):
    long = "x" + "y" * 3000
    text = f"Straße STRASSE straße, ÉCOLE École école {long} " + "wordy1 " * 4
    got = {(r.word, r.n) for r in count_words(documents([text]), occurrences=1).collect()}
    # Only A-Z is lower-cased, so a capital with an accent stays.
    assert got == {("straße", 2), ("strasse", 1), ("École", 2), ("école", 1), (long, 1), ("wordy", 4)}


def test_each_word_has_a_pair_for_every_letter_and_cut():
    pairs = node_pairs(["abba", "abca"])
    assert len(pairs) == 2 * (4 + 5)
    skips = pairs[pairs["kind"] > 0]
    shared = set(map(tuple, skips[skips["row"] == 0][["prefix", "suffix"]].values)) & set(map(tuple, skips[skips["row"] == 1][["prefix", "suffix"]].values))
    assert len(shared) == 1  # ab_a


def test_extra_columns_and_empty_tables(spark):
    rows = spark.createDataFrame([("words words words", 1, "x")], "text string, n long, word string")
    assert [tuple(r) for r in group_spellings(rows).collect()] == [("words", None, "words", 3, 0, None)]
    assert group_spellings(rows.limit(0)).count() == 0


def test_a_ratio_that_could_lead_back_is_refused(spark, documents):
    with pytest.raises(ValueError):
        group_spellings(documents(["a"]), ratio=1)
