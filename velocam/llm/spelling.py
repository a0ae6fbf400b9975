"""Group spelling variants of the words of a corpus.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. They are found through a dictionary of trie nodes: all prefixes of the
vocabulary form a trie, and all suffixes form another one. A word with one
letter skipped is a pair of a prefix node and a suffix node, and so is a word cut
between two letters. Near words share such a pair: both skip the replaced letter,
or one skips the letter that the other lacks at a cut.

A node's number follows from its parent's number and its letter, so every task
numbers the tries alike without seeing the rest of the vocabulary. A pair has at
most one word for each letter of the alphabet and one cut word, whatever the size
of the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocam.llm.words import mixed, slices
from velocam.session import stored

WORD = re.compile(r"[A-Za-zÀ-ÿ]+")
LOWER = {c: c + 32 for c in range(65, 91)}
LONG_TEXT = 1_000_000
# Distinct words a task holds before it passes their counts on.
HELD_WORDS = 300_000


def lower_ascii(word: str) -> str:
    """``word`` with A-Z lower-cased and every other letter as it is."""
    return word.lower() if word.isascii() else word.translate(LOWER)


def count_words(documents: DataFrame, letters: int = 5, occurrences: int = 3) -> DataFrame:
    """``word, n`` of all words of ``text`` with enough letters and occurrences.

    Words are runs of Latin letters with A-Z lower-cased, taken from whole
    texts; NULL and empty texts have none. Repeated rows count repeatedly.
    """

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = Counter()

        def counted() -> pd.DataFrame:
            long = [(lower_ascii(word), n) for word, n in held.items() if len(word) >= letters]
            held.clear()
            return pd.DataFrame(long, columns=["word", "n"]).astype({"n": "int64"})

        for frame in slices(frames):
            for text in frame["text"]:
                if text:
                    held.update(WORD.findall(text) if len(text) < LONG_TEXT else (m[0] for m in WORD.finditer(text)))
            if len(held) >= HELD_WORDS:
                yield counted()
        yield counted()

    parts = documents.select("text").mapInPandas(run, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= occurrences)


def node_numbers(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Trie nodes along each word, from the root to the whole word.

    ``letters`` holds the code points of all words in a row. Word ``k`` has
    ``lengths[k] + 1`` nodes, from place ``starts[k] + k`` on.
    """
    nodes = np.zeros(len(letters) + len(lengths), dtype=np.uint64)
    rows = np.argsort(-lengths, kind="stable")
    at, first = (starts + np.arange(len(starts)))[rows], starts[rows]
    longer = np.searchsorted(-lengths[rows], -np.arange(lengths.max(initial=0)), side="left")
    for depth, active in enumerate(longer):
        parent = nodes[at[:active] + depth]
        nodes[at[:active] + depth + 1] = mixed(parent * np.uint64(0x9E3779B97F4A7C15) + letters[first[:active] + depth] + np.uint64(1))
    return nodes


def node_pairs(words: list[str]) -> pd.DataFrame:
    """``row, prefix, suffix, kind`` of every way to skip a letter of a word or to cut it.

    ``row`` is the word's place in ``words``. ``kind`` is 0 for a cut, and 2 for
    a skipped letter, or 1 if that letter repeats the one before it: leaving out
    either of two equal letters gives the same word, and this counts it once.
    """
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    starts = np.cumsum(lengths) - lengths
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    forward = node_numbers(letters, starts, lengths)
    # Suffixes are prefixes of the reversed words.
    backward = node_numbers(letters[::-1], len(letters) - starts[::-1] - lengths[::-1], lengths[::-1])[::-1]
    row = np.repeat(np.arange(len(words)), lengths + 1)
    end = np.zeros(len(row), dtype=bool)
    end[starts + np.arange(len(words)) + lengths] = True
    skip = np.flatnonzero(~end)
    first = np.zeros(len(letters), dtype=bool)
    first[starts[lengths > 0]] = True
    fresh = first | (letters != np.roll(letters, 1))
    cuts = pd.DataFrame({"row": row, "prefix": forward.view(np.int64), "suffix": backward.view(np.int64), "kind": 0})
    skips = {"row": row[skip], "prefix": forward[skip].view(np.int64), "suffix": backward[skip + 1].view(np.int64), "kind": 1 + fresh}
    return pd.concat([cuts, pd.DataFrame(skips)])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n, n_near, best`` of each row of ``vocabulary`` (distinct ``word``, and ``n``).

    ``n_near`` is the number of its near words and ``best`` the one with the
    largest ``n``, ties going to the smallest in code-point order: a struct
    ``rank, word`` with ``rank = -n``, NULL without near words.
    """

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, "word", 200_000):
            pairs = node_pairs(frame["word"].tolist())
            own = frame.iloc[pairs["row"]]
            yield pd.DataFrame({"word": own["word"].array, "n": own["n"].array, **{c: pairs[c].array for c in ("prefix", "suffix", "kind")}})

    pairs = vocabulary.select("word", "n").mapInPandas(run, "word string, n long, prefix long, suffix long, kind int")
    member = F.struct((-F.col("n")).alias("rank"), "word", "kind")
    met = pairs.groupBy("prefix", "suffix").agg(F.sort_array(F.collect_list(member)).alias("all")).where(F.size("all") > 1)
    # Every list is sorted, so its first entry is the best one.
    met = met.select(
        F.filter("all", lambda m: m["kind"] > 0).alias("skipped"),
        F.filter("all", lambda m: m["kind"] == 2).alias("fresh"),
        F.get(F.filter("all", lambda m: m["kind"] == 0), F.lit(0)).alias("cut"),
    )
    name = lambda m: F.when(m.isNotNull(), F.struct(m["rank"].alias("rank"), m["word"].alias("word")))
    row = lambda m, near, best: F.struct(m["word"].alias("word"), (-m["rank"]).alias("n"), near.cast("long").alias("n_near"), best.alias("best"))

    def of_skipped(m, place):
        other = name(F.get("skipped", F.when(place == 0, 1).otherwise(0)))
        lacks = (m["kind"] == 2) & F.col("cut").isNotNull()
        return row(m, F.size("skipped") - 1 + lacks.cast("int"), F.least(other, F.when(lacks, name(F.col("cut")))))

    of_cut = row(F.col("cut"), F.size("fresh"), name(F.get("fresh", F.lit(0))))
    rows = F.concat(F.transform("skipped", of_skipped), F.when(F.col("cut").isNotNull(), F.array(of_cut)).otherwise(F.array()))
    found = met.select(F.inline(rows)).where("n_near > 0")
    alone = vocabulary.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("struct<rank: long, word: string>").alias("best"))
    return found.union(alone).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for each row of ``forms`` (``word, form``): the end of its chain of forms.

    Every round follows twice as many forms as the one before it.
    """
    links = stored(forms.toDF("word", "root"), "spelling-forms")
    while True:
        further = links.join(links.toDF("root", "next"), "root", "left")
        moved = stored(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-forms")
        if moved.where("moved").isEmpty():
            return links
        links = moved.select("word", "root")


def group_spellings(documents: DataFrame, letters: int = 5, occurrences: int = 3, ratio: int = 2) -> DataFrame:
    """The spelling variants among the words of ``documents``: ``word, form, root, n, n_near, form_n``.

    Covers all words of ``text`` with at least ``letters`` letters and
    ``occurrences`` occurrences. A word's ``form`` is its most frequent near
    word, if that is at least ``ratio`` times as frequent, and ``root`` is where
    the forms of forms end, the word itself if it has none. ``ratio`` must be
    above 1, so that forms never lead back. An empty table has no words;
    columns other than ``text`` are ignored.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    near = near_words(stored(count_words(documents, letters, occurrences), "spelling-words"))
    known = (-F.col("best.rank")) >= ratio * F.col("n")
    near = stored(near.select("word", F.when(known, F.col("best.word")).alias("form"), "n", "n_near", F.when(known, -F.col("best.rank")).alias("form_n")), "spelling-near")
    roots = last_forms(near.where("form IS NOT NULL").select("word", "form"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
