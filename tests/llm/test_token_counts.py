"""Token counts equal those of the vocabulary's own tokenizer library."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from velocam.llm.token_counts import TokenCounter, count_tokens, split
from velocam.llm.tokens import vocabulary_file

PATH = vocabulary_file("byte_bpe_50k.json")

TEXTS = [
    "The quick brown fox doesn't jump; it's 12345 and 67,890.",
    "  leading, double  spaces and trailing   ",
    "naïve café – Größe, coração, 東京都, привет, 🙂🙂 é",
    "a" * 5000 + "\n" * 3000 + "=" * 999 + " " * 2000 + "x",
    "tab\tand\x1c\x1dcontrol\x85 wide　spaces\x00",
    "before<|endoftext|>after <|endoftext|><|endoftext|> <|endoftext",
    "",
    None,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def counter():
    with open(PATH, encoding="utf-8") as file:
        return TokenCounter(file.read())


def test_counts_match_the_library(spark, documents, library):
    rows = {r.doc_id: r for r in count_tokens(documents(TEXTS), PATH).collect()}
    for k, text in enumerate(TEXTS):
        assert rows[k].n_tokens == len(library.encode(text or "", add_special_tokens=False).ids)
        assert rows[k].n_bytes == len((text or "").encode())


def test_random_strings_match_the_library(counter, library):
    choose = random.Random(5)
    letters = "aeinorst hl\n  .,'sd09éß東🙂"
    for _ in range(300):
        text = "".join(choose.choices(letters, k=choose.randrange(1, 200)))
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), text


def test_every_character_is_split_as_the_library_does(library):
    for code in [*range(0x3100), *range(0x1F600, 0x1F650)]:
        text = "a {0}{0}b 1{0}. {0} {0}".format(chr(code))
        theirs = [text[a:b] for _, (a, b) in library.pre_tokenizer.pre_tokenize_str(text)]
        assert list(split(text)) == theirs, hex(code)


def test_a_very_long_word_takes_seconds_at_most(counter):
    assert counter.count("ab" * 300_000) < 600_000


def test_other_columns_repeats_and_empty_tables(spark):
    rows = [(1, "two words", 5), (1, "two words", 5)]
    repeated = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")
    assert [(r.doc_id, r.n_tokens) for r in count_tokens(repeated, PATH).collect()] == [(1, 2), (1, 2)]
    assert count_tokens(repeated.limit(0), PATH).count() == 0


def test_other_kinds_of_vocabulary_are_refused():
    with open(vocabulary_file("word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    with pytest.raises(ValueError):
        TokenCounter(content)
