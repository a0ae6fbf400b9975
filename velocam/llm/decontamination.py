"""Find benchmark items inside training documents by a prefix-filtered set join.

A benchmark item is a set of windows of ten successive words; a shorter item
is one window. A document contains a window only if it contains each of the
window's shingles, so it is enough to look for one of them: the rarest, by
their counts over all documents. Where it occurs, its place in the window says
where the window would have to start (positional bound) and whether the
document has enough words around it (length bound). What remains is compared
word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocam.llm.documents import read_texts
from velocam.llm.words import shingle_hashes, slices, word_hashes

WINDOW = 10
SHINGLE = 3


@dataclass
class Lookup:
    """Positions of known 64-bit keys among many others, with a bit table in front."""

    keys: np.ndarray  # sorted, distinct

    def __post_init__(self):
        self.mask = np.uint64((1 << max(16, int(len(self.keys)).bit_length() + 4)) - 1)
        self.seen = np.zeros(int(self.mask) + 1, dtype=bool)
        self.seen[self.keys & self.mask] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexes of the values that are keys, and the index of each one's key."""
        at = np.flatnonzero(self.seen[values & self.mask])
        key = np.searchsorted(self.keys, values[at])
        good = self.keys[np.minimum(key, len(self.keys) - 1)] == values[at]
        return at[good], key[good]


@dataclass
class Windows:
    """The distinct windows of one length of a block of benchmark items."""

    words: np.ndarray  # one row of word hashes for each window
    items: list[list[str]]  # names of the items that have the window

    @property
    def width(self) -> int:
        return min(SHINGLE, self.words.shape[1])

    def shingles(self) -> np.ndarray:
        """Hashes of each window's shingles, one row for each window."""
        count = self.words.shape[1] - self.width + 1
        return np.stack([shingle_hashes(self.words[:, k : k + self.width].ravel(), self.width)[:: self.width] for k in range(count)], axis=1)


def item_windows(items: list[tuple[object, str | None]], window: int = WINDOW) -> list[Windows]:
    """Windows of ``(item_id, text)`` pairs, by length. Items without words have none."""
    hashes, firsts = word_hashes([text for _, text in items])
    found: dict[int, dict[bytes, set[str]]] = {}
    for (item_id, _), a, b in zip(items, firsts, firsts[1:]):
        length = min(window, b - a)
        for k in range(a, b - length + 1) if length else ():
            owners = found.setdefault(length, {}).setdefault(hashes[k : k + length].tobytes(), set())
            if item_id is not None:
                owners.add(str(item_id))
    return [
        Windows(np.frombuffer(b"".join(known), dtype=np.uint64).reshape(len(known), length), [sorted(o) for o in known.values()])
        for length, known in found.items()
    ]


def shingle_counts(documents: DataFrame, keys: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """How often each shingle of ``keys`` (sorted hashes by width) occurs in all documents."""
    shared = documents.sparkSession.sparkContext.broadcast(keys)

    def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lookups = {width: Lookup(known) for width, known in shared.value.items()}
        totals = {width: np.zeros(len(known), dtype=np.int64) for width, known in shared.value.items()}
        for frame in slices(frames):
            hashes, _ = word_hashes(frame["text"].tolist())
            for width, lookup in lookups.items():
                totals[width] += np.bincount(lookup.find(shingle_hashes(hashes, width))[1], minlength=len(lookup.keys))
        for width, total in totals.items():
            at = np.flatnonzero(total)
            yield pd.DataFrame({"width": np.full(len(at), width), "key": at, "n": total[at]})

    rows = documents.select("text").mapInPandas(count, "width int, key long, n long").groupBy("width", "key").agg(F.sum("n").alias("n"))
    counts = {width: np.zeros(len(known), dtype=np.int64) for width, known in keys.items()}
    for row in rows.toLocalIterator():
        counts[row["width"]][row["key"]] = row["n"]
    return counts


def find_windows(hashes: np.ndarray, firsts: np.ndarray, windows: Windows, lookup: Lookup, order: np.ndarray, places: np.ndarray, bounds: np.ndarray):
    """Start word, document and window of every occurrence of ``windows``.

    ``lookup`` has the windows' prefix shingles; windows ``order[bounds[k]:
    bounds[k + 1]]`` have the ``k``-th of them, at the offsets ``places``.
    """
    length = windows.words.shape[1]
    at, key = lookup.find(shingle_hashes(hashes, windows.width))
    repeats = bounds[key + 1] - bounds[key]
    entry = np.repeat(bounds[key], repeats) + np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
    at, window = np.repeat(at, repeats), order[entry]
    document = np.searchsorted(firsts, at, side="right") - 1
    start = at - places[entry]
    fits = (start >= firsts[document]) & (start + length <= firsts[document + 1])
    start, document, window = start[fits], document[fits], window[fits]
    for k in range(length):
        same = hashes[start + k] == windows.words[window, k]
        start, document, window = start[same], document[same], window[same]
    return start, document, window


def scan_block(documents: DataFrame, items: list[tuple[object, str | None]], window: int) -> DataFrame:
    """Hit word positions and found items of every document, for one block of items."""
    groups = item_windows(items, window)
    widths = {g.width for g in groups}
    keys = {w: np.unique(np.concatenate([g.shingles().ravel() for g in groups if g.width == w])) for w in widths}
    counts = shingle_counts(documents, keys) if keys else {}
    plans = []
    for g in groups:
        shingles = g.shingles()
        rarity = counts[g.width][np.searchsorted(keys[g.width], shingles)]
        place = np.argmin(rarity, axis=1)
        prefix = shingles[np.arange(len(place)), place]
        order = np.argsort(prefix, kind="stable")
        distinct, bounds = np.unique(prefix[order], return_index=True)
        plans.append((g, distinct, order, place[order], np.append(bounds, len(order))))
    shared = documents.sparkSession.sparkContext.broadcast(plans)

    def scan(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ready = [(g, Lookup(distinct), order, places, bounds) for g, distinct, order, places, bounds in shared.value]
        for frame in slices(frames):
            hashes, firsts = word_hashes(frame["text"].tolist())
            hits: list[set[int]] = [set() for _ in range(len(frame))]
            found: list[set[str]] = [set() for _ in range(len(frame))]
            for g, lookup, order, places, bounds in ready:
                for start, document, w in zip(*find_windows(hashes, firsts, g, lookup, order, places, bounds), strict=True):
                    first = int(start - firsts[document])
                    hits[document].update(range(first, first + g.words.shape[1]))
                    found[document].update(g.items[w])
            yield pd.DataFrame(
                {"doc_id": frame["doc_id"].to_numpy(), "digest": frame["digest"].to_numpy(), "n_words": np.diff(firsts), "hits": list(map(list, hits)), "items": list(map(list, found))}
            )

    return documents.withColumn("digest", F.xxhash64("text")).mapInPandas(scan, "doc_id long, digest long, n_words long, hits array<int>, items array<string>")


def blocks(items: Iterable[tuple[object, str | None]], characters: int) -> Iterator[list[tuple[object, str | None]]]:
    """``items`` in lists of about ``characters`` characters of text, with one item at least."""
    block, size = [], 0
    for item in items:
        more = len(item[1] or "") + 1
        if block and size + more > characters:
            yield block
            block, size = [], 0
        block.append(item)
        size += more
    if block:
        yield block


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_characters: int = 2_000_000) -> DataFrame:
    """Benchmark items that occur in each document, and the words they cover.

    ``documents`` has ``doc_id, text``; ``benchmark`` has ``item_id, text``;
    further columns are ignored. The result has a row for each row of
    ``documents``: ``doc_id, n_words, n_hit`` (words inside any found window),
    ``n_items, items`` (their ids as sorted strings) and ``contaminated``.
    NULL, empty and wordless texts hit nothing and are hit by nothing. Items
    that repeat an id count once; items without an id mark words, but are not
    listed.

    Executors get the benchmark in blocks of ``block_characters`` characters of
    text, which bounds the windows of each, with one pass over the documents for
    every block. So neither the number of items nor their length is limited by memory.
    """
    pairs = documents.select("doc_id", "text")
    items = map(tuple, benchmark.select("item_id", "text").toLocalIterator())
    scans = [scan_block(pairs, block, window) for block in blocks(items, block_characters)] or [scan_block(pairs, [], window)]
    found = scans[0]
    for more in scans[1:]:
        found = found.unionByName(more)
    # Equal rows of the input meet in one group; each gives its own row again.
    return (
        found.groupBy("doc_id", "digest", "n_words")
        .agg(F.flatten(F.collect_list("hits")).alias("hits"), F.flatten(F.collect_list("items")).alias("items"), F.count("*").alias("n"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), (F.col("n") / len(scans)).cast("int"))))
        .withColumn("items", F.array_sort(F.array_distinct("items")))
        .select(
            "doc_id",
            "n_words",
            F.size(F.array_distinct("hits")).cast("long").alias("n_hit"),
            F.size("items").cast("long").alias("n_items"),
            "items",
            (F.size("hits") > 0).alias("contaminated"),
        )
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document under ``root`` comes from the benchmark there."""
    found = find_contamination(read_texts(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
    digest = F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest, "contaminated")
