"""Pack tokenized documents into fixed-length training sequences.

Documents become token ids with a separator behind each. Only documents
longer than a sequence are cut, into full sequences and one shorter first
piece. The short pieces are then packed by a grouping genetic algorithm: a
solution is a set of bins, and crossover copies whole well-filled bins of one
parent into the other, dissolves the bins that now hold a document twice and
best-fits what they displaced.

The pieces are dealt at random into chunks of bounded size. Several islands
evolve each chunk on their own, pass their best solution on to the next
island of the chunk after every epoch, and the best of them all wins.
"""

from __future__ import annotations

import math
import random
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocam.llm.documents import free_name, read_texts
from velocam.llm.tokens import load_encoding, ordinary_ids, vocabulary_file
from velocam.session import stored

CAPACITY = 2048
SEPARATOR = 0


def token_pieces(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Token counts and checksums of every piece of every document.

    Returns ``doc_id, piece, start, length, ids_crc32``: the piece's number,
    the ids of its document before it, its own ids and the CRC-32 of those as
    little-endian unsigned 32-bit numbers. NULL text counts as empty, which
    leaves the separator alone. Other columns are ignored.
    """
    with open(vocabulary, "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())

    def pieces(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(ranks.value)
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
                ids = array("I", ordinary_ids(encoding, text) if text else ())
                ids.append(SEPARATOR)
                data, end = memoryview(ids).cast("B"), (len(ids) - 1) % capacity + 1
                start = 0
                for piece in range(-(-len(ids) // capacity)):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(data[4 * start : 4 * end])))
                    start, end = end, end + capacity
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return documents.select("doc_id", "text").mapInPandas(pieces, schema)


class Bins:
    """Bins under construction, found by best fit through a bit mask of their free space."""

    def __init__(self, lengths: list[int], capacity: int, bins: list[list[int]] = ()):
        self.lengths, self.capacity, self.mask = lengths, capacity, 0
        self.by_space: dict[int, list[list[int]]] = {}
        self.full: list[list[int]] = []
        for items in bins:
            self._put(items, capacity - sum(map(lengths.__getitem__, items)))

    def _put(self, items: list[int], space: int) -> None:
        if not space:
            self.full.append(items)
            return
        self.by_space.setdefault(space, []).append(items)
        self.mask |= 1 << space

    def add(self, item: int) -> None:
        """Put ``item`` where it leaves the least space, or into a new bin."""
        length = self.lengths[item]
        fitting = self.mask >> length
        if not fitting:
            self._put([item], self.capacity - length)
            return
        space = length + (fitting & -fitting).bit_length() - 1
        same = self.by_space[space]
        items = same.pop()
        if not same:
            self.mask ^= 1 << space
        self._put([*items, item], space - length)

    def all(self) -> list[list[int]]:
        return self.full + [items for same in self.by_space.values() for items in same]


def best_fit(lengths: list[int], capacity: int, items: Iterable[int], bins: list[list[int]] = ()) -> list[list[int]]:
    """``bins`` with ``items`` added in the given order, each by best fit."""
    out = Bins(lengths, capacity, bins)
    for item in items:
        out.add(item)
    return out.all()


def fitness(lengths: list[int], capacity: int, bins: list[list[int]]) -> tuple[int, float]:
    """Fewer bins are better; among equals, fuller bins beside emptier ones."""
    return -len(bins), sum((sum(map(lengths.__getitem__, b)) / capacity) ** 2 for b in bins)


def crossover(
    lengths: list[int], capacity: int, mother: list[list[int]], father: list[list[int]], share: float, rng: random.Random
) -> list[list[int]]:
    """``mother`` with a share of the fullest bins of ``father`` copied in whole."""
    known = {frozenset(b) for b in mother}
    spaces = [(capacity - sum(map(lengths.__getitem__, b)), rng.random(), b) for b in father if frozenset(b) not in known]
    injected = [b for _, _, b in sorted(spaces)[: math.ceil(share * len(spaces))]]
    placed = {item for b in injected for item in b}
    kept, displaced = [], []
    for b in mother:
        if placed.isdisjoint(b):
            kept.append(b)
        else:
            displaced += [item for item in b if item not in placed]
    # The emptiest bins are dissolved too, which gives their documents another chance.
    kept.sort(key=lambda b: sum(map(lengths.__getitem__, b)))
    loose = rng.randrange(len(kept) // 20 + 2)
    displaced += [item for b in kept[:loose] for item in b]
    displaced.sort(key=lambda item: -lengths[item] * rng.uniform(0.9, 1.0))
    return best_fit(lengths, capacity, displaced, kept[loose:] + injected)


def evolve(
    lengths: list[int], capacity: int, migrants: list[list[list[int]]], seed: int, generations: int, population: int
) -> list[list[int]]:
    """The best solution an island finds, starting from ``migrants`` and random ones."""
    rng, items = random.Random(seed), range(len(lengths))
    least = math.ceil(sum(lengths) / capacity)
    people = list(migrants) or [best_fit(lengths, capacity, sorted(items, key=lambda i: -lengths[i]))]
    while len(people) < population and min(map(len, people)) > least:
        spread = rng.uniform(0.5, 1.0)
        people.append(best_fit(lengths, capacity, sorted(items, key=lambda i: -lengths[i] * rng.uniform(spread, 1.0))))
    ranked = sorted(((fitness(lengths, capacity, p), k, p) for k, p in enumerate(people)), reverse=True)
    for born in range(generations):
        if len(ranked[0][2]) <= least:
            break
        mother, father = (ranked[min(rng.randrange(len(ranked)), rng.randrange(len(ranked)))][2] for _ in range(2))
        child = crossover(lengths, capacity, mother, father, rng.uniform(0.1, 0.6), rng)
        ranked[-1] = (fitness(lengths, capacity, child), population + born, child)
        ranked.sort(reverse=True)
    return ranked[0][2]


def pack(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    chunk_size: int = 16_384,
    islands: int = 2,
    epochs: int = 2,
    generations: int = 16,
    population: int = 6,
) -> DataFrame:
    """Give each row of ``pieces`` a ``sequence_id`` and its ``offset`` there.

    ``pieces`` needs a column ``length`` between 1 and ``capacity``; its other
    columns come back unchanged. Rows may repeat: each is packed on its own.
    An empty table gives an empty result. Offsets run without gaps from 0. If
    ``pieces`` has a column of either name, the new one gets an underscore added.
    """
    row, sequence, offset = (free_name(pieces, name) for name in ("sequence_row", "sequence_id", "offset"))
    numbered = stored(pieces.withColumn(row, F.monotonically_increasing_id()), "packing-pieces")
    short = numbered.where(F.col("length") < capacity).select(F.col(row).alias("sequence_row"), F.col("length").cast("int"))
    chunks = max(1, round(short.count() / chunk_size))
    state = (
        short.groupBy(F.pmod(F.xxhash64("sequence_row"), F.lit(chunks)).alias("chunk"))
        .agg(F.sort_array(F.collect_list(F.struct("sequence_row", "length"))).alias("items"))
        .select("chunk", F.col("items.sequence_row").alias("ids"), F.col("items.length").alias("lengths"))
        .withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))))
        .withColumn("migrants", F.lit(None).cast("array<array<array<int>>>"))
        .repartition("chunk", "island")
    )
    schema = "chunk long, island int, ids array<long>, lengths array<int>, best array<array<int>>"
    for epoch in range(epochs):

        def run(frames: Iterable[pd.DataFrame], epoch: int = epoch) -> Iterator[pd.DataFrame]:
            for frame in frames:
                best = []
                for row in frame.itertuples():
                    migrants = [[list(map(int, b)) for b in m] for m in row.migrants] if row.migrants is not None else []
                    seed = (row.chunk * islands + row.island) * epochs + epoch
                    best.append(evolve(list(map(int, row.lengths)), capacity, migrants, seed, generations, population))
                yield frame[["chunk", "island", "ids", "lengths"]].assign(best=best)

        state = state.mapInPandas(run, schema)
        if epoch < epochs - 1:
            # The elite of an island also settles on the next island of its chunk.
            here = F.struct("island", "ids", "lengths", F.array("best").alias("migrants"))
            there = F.struct(((F.col("island") + 1) % islands).alias("island"), "ids", "lengths", F.array("best").alias("migrants"))
            state = (
                state.select("chunk", F.explode(F.array(here, there)).alias("s"))
                .select("chunk", "s.*")
                .groupBy("chunk", "island")
                .agg(F.first("ids").alias("ids"), F.first("lengths").alias("lengths"), F.flatten(F.collect_list("migrants")).alias("migrants"))
            )
    best = state.groupBy("chunk").agg(F.min_by(F.struct("ids", "lengths", "best"), F.struct(F.size("best"), "island")).alias("s"))

    def places(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for solution in frame["s"]:
                ids, lengths = np.asarray(solution["ids"]), np.asarray(solution["lengths"], dtype=np.int64)
                order = np.concatenate([np.asarray(b, dtype=np.int64) for b in solution["best"]])
                firsts = np.cumsum([0, *(len(b) for b in solution["best"])])[:-1]
                sizes = np.diff(firsts, append=len(order))
                before = np.cumsum(lengths[order]) - lengths[order]
                yield pd.DataFrame(
                    {
                        "sequence_row": ids[order],
                        "sequence_id": np.repeat(ids[order[firsts]], sizes),
                        "offset": before - np.repeat(before[firsts], sizes),
                    }
                )

    packed = best.select("s").mapInPandas(places, "sequence_row long, sequence_id long, offset long")
    # A full piece is a sequence of its own, numbered like all others by its first row.
    return (
        numbered.join(packed.toDF(row, sequence, offset), row, "left")
        .withColumn(sequence, F.coalesce(sequence, row))
        .withColumn(offset, F.coalesce(offset, F.lit(0).cast("long")))
        .drop(row)
    )


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of ``documents`` under ``root`` with its place in a 2048-token sequence."""
    documents = read_texts(spark, root)
    return pack(token_pieces(documents, vocabulary_file()))
