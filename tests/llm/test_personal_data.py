"""Personal data spans. All names and numbers here are made up for the tests."""

from __future__ import annotations

import random
import re

from velocam.llm.personal_data import base_spans, find_personal_data, passes_luhn


def plain_spans(text):
    """The four patterns, applied one match at a time."""
    digits = lambda m: re.findall("[0-9]", m[0])
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and passes_luhn("".join(digits(m)))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return [(kind, *m.span()) for kind, pattern, good in rules for m in re.finditer(pattern, text) if good(m)]


def test_very_long_numbers():
    zeros = "0" * 5000
    assert base_spans(f"{zeros}1.1.1.1") == [("ip", 0, 5007)]
    assert base_spans(f"{zeros}256.1.1.1") == []
    # Takes no longer than the text is long.
    assert base_spans("7" * 1_000_000) == []


def test_patterns_match_a_plain_scan():
    rng = random.Random(8)
    parts = ["a", "é", "@", ".", "b-c", " ", "-", "12", "255", "256", "007", "+", "(", ")", "4111", "1111", "555", "\n", "x.y"]
    for _ in range(6000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 22)))
        assert base_spans(text) == plain_spans(text), repr(text)
    assert base_spans("pay 4111 1111-11111111 now") == [("card", 4, 22)]
    assert not passes_luhn("4111111111111112")


def test_contexts_reveal_identifiers_of_other_forms(spark, documents):
    rng = random.Random(3)
    texts = [f"Please write to me at u{k}@mail.example.com today" for k in range(12)]
    texts += ["Then write to me at user-20394 today", "she gave badge user-20394 away"]
    texts += [f"The order number {rng.randrange(10**6, 10**7)} was sent" for _ in range(40)]
    texts += [None, "", "1234 " * 50_000]
    rows = list(enumerate(texts)) + [(12, texts[12])]
    got = find_personal_data(documents(rows)).collect()
    assert len(got) == len(rows)
    learned = {(r.doc_id, s.start, s.end) for r in got for s in r.spans if s.kind == "learned"}
    assert learned == {(12, 20, 30), (13, 15, 25)}
    assert all([s.kind for s in r.spans] == ["email"] for r in got if r.doc_id < 12)
    assert find_personal_data(documents([])).count() == 0


def test_a_label_on_its_line_is_context_enough(spark, documents):
    texts = [f"Contact: u{k}@mail.example.com\nthanks" for k in range(12)]
    texts += ["Contact: user-20394\nthanks", "hello\nContact: user-70511", "Contact: user-81234 or so"]
    texts += [f"Order: {k}\nthanks" for k in range(10**6, 10**6 + 40)]
    got = find_personal_data(documents(texts)).collect()
    assert {(r.doc_id, s.start, s.end) for r in got for s in r.spans if s.kind == "learned"} == {(12, 9, 19), (13, 15, 25), (14, 9, 19)}


def test_long_chains_of_contexts_are_followed_to_their_end(spark, documents):
    names = ["ask", "call", "find", "meet", "pay", "see", "write"]
    people = ["ann@mail.example.com", *(f"user-{20000 + k}" for k in range(len(names)))]
    # Each context is shared by an identifier and the next one.
    texts = [f"please {name} {person}" for k, name in enumerate(names) for person in people[k : k + 2]]
    got = find_personal_data(documents(texts), support=1, confidence=0.5).collect()
    assert len(got) == len(texts) and all(len(r.spans) == 1 for r in got)
