"""Group near-duplicate documents by HyperMinHash sketches and exact checks.

A document is the set of its word shingles. Its sketch has a register for
each of 240 buckets: the smallest hash in the bucket, kept as the number of
leading zeros and the ten bits after them. Documents that agree on a whole band
of registers are compared: first by the similarity that their registers
suggest, corrected for registers that agree by chance, then by their full sets.

A band that thousands of documents share would give millions of pairs. What is
wanted are groups, though, and these need far fewer links:

1. Documents with equal sets are one node from the start.
2. Each node is checked against the one other node it resembles most among the
   first members of its bands. This joins most near copies.
3. Groups that still meet in some band form a cluster. All members outside of
   its largest group are compared with the whole cluster, in blocks of bounded
   size that return links between groups rather than pairs of documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocam.llm.components import connected_components
from velocam.llm.documents import read_texts
from velocam.llm.id_filter import maybe_listed
from velocam.llm.words import SPACED, mixed, shingle_hashes, slices, word_hashes
from velocam.session import stored

# A pair with similarity 0.8 shares none of the bands once in 200,000 times.
BANDS, ROWS = 40, 6
REGISTERS = BANDS * ROWS
MANTISSA = 10
# How often registers of unrelated sets agree: half of all have no leading zero,
# a quarter have one and so on, and the bits after them are evenly spread.
CHANCE = 2.0**-MANTISSA / 3
BLOCK = 500

# The order in which an empty bucket looks for another one to borrow from.
_PROBES = np.stack([np.random.default_rng(k).permutation(REGISTERS) for k in range(REGISTERS)])


def shingle_sets(texts: list[str | None], width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; of all its words if they are fewer than ``width``."""
    words, firsts = word_hashes(texts, SPACED)
    shingles = shingle_hashes(words, width)
    for a, b in zip(firsts, firsts[1:]):
        if b - a >= width:
            yield np.unique(shingles[a : b - width + 1])
        else:
            yield mixed(shingle_hashes(words[a:b], b - a) + np.uint64(b - a)) if b > a else words[:0]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Registers of a non-empty sorted set of 64-bit hashes."""
    scaled = (shingles >> np.uint64(16)) * np.uint64(REGISTERS)
    bucket = (scaled >> np.uint64(48)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    # The hashes are sorted, so the first of a bucket is its smallest.
    value = (scaled[first] >> np.uint64(16)) & np.uint64(0xFFFFFFFF)
    zeros = 32 - np.frexp(value.astype(np.float64))[1]
    bits = (value << zeros.astype(np.uint64)) >> np.uint64(31 - MANTISSA) & np.uint64(2**MANTISSA - 1)
    registers, filled = np.zeros(REGISTERS, dtype=np.uint16), np.zeros(REGISTERS, dtype=bool)
    registers[bucket[first]] = zeros << MANTISSA | bits.astype(np.int64)
    filled[bucket[first]] = True
    lent, empty = registers.copy(), np.flatnonzero(~filled)
    for step in range(0, REGISTERS, 16):
        if not len(empty):
            break
        probes = _PROBES[empty, step : step + 16]
        found = filled[probes]
        ready = found.any(axis=1)
        lent[empty[ready]] = registers[probes[ready, found[ready].argmax(axis=1)]]
        empty = empty[~ready]
    return lent


def sketches(documents: DataFrame, width: int) -> DataFrame:
    """Set size, set digest and registers of each row of ``documents``."""

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            rows = []
            for doc_id, shingles in zip(frame["doc_id"], shingle_sets(frame["text"].tolist(), width), strict=True):
                data = (xxhash.xxh3_128_digest(shingles.tobytes()), sketch(shingles).tobytes()) if len(shingles) else (None, None)
                rows.append((doc_id, len(shingles), *data))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "registers"])

    return documents.select("doc_id", "text").mapInPandas(run, "doc_id long, n_shingles long, digest binary, registers binary")


def band_keys(nodes: DataFrame) -> DataFrame:
    """A row ``key, node`` for each band of each node."""

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 2000):
                part = frame.iloc[at : at + 2000]
                registers = np.frombuffer(b"".join(part["registers"]), dtype=np.uint16).reshape(-1, BANDS, ROWS).astype(np.uint64)
                keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), registers.shape[:2]).copy()
                for k in range(ROWS):
                    keys = mixed(keys * np.uint64(65_537) + registers[:, :, k])
                yield pd.DataFrame({"key": keys.ravel().view(np.int64), "node": np.repeat(part["node"].to_numpy(), BANDS)})

    return nodes.select("node", "registers").mapInPandas(run, "key long, node long")


def estimated_similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    """Jaccard similarity that two sketches suggest, without agreements by chance."""
    if not len(a):
        return pd.Series([], dtype=float)
    x, y = (np.frombuffer(b"".join(s), dtype=np.uint16).reshape(-1, REGISTERS) for s in (a, b))
    return pd.Series(((x == y).mean(axis=1) - CHANCE) / (1 - CHANCE))


def may_link(similarity: Column, size: Column, other: Column, percent: int) -> Column:
    """Whether a pair can reach ``percent``, five standard errors of the estimate allowed."""
    smaller, larger = F.least(size, other), F.greatest(size, other)
    error = F.sqrt(F.lit(percent / 100 * (1 - percent / 100)) / F.least(smaller, F.lit(REGISTERS)))
    return (100 * smaller >= percent * larger) & (similarity >= percent / 100 - 5 * error)


def links_in_block(frame: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between groups that rows marked ``outside`` have with any other row.

    ``frame`` has ``component, outside, shingles``. Two sets are linked if
    100 * intersection >= percent * union.
    """
    rows = frame[~frame["outside"]]
    sets = [np.frombuffer(s, dtype=np.uint64) for s in rows["shingles"]]
    sizes, groups = np.array([len(s) for s in sets]), rows["component"].to_numpy()
    values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    links = set()
    for component, data in frame.loc[frame["outside"], ["component", "shingles"]].itertuples(index=False):
        own = np.frombuffer(data, dtype=np.uint64)
        low, high = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
        counts = high - low
        at = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        common = np.bincount(owners[at], minlength=len(sets))
        linked = 100 * common >= percent * (sizes + len(own) - common)
        links.update((component, other) for other in np.unique(groups[linked]) if other != component)
    return pd.DataFrame(list(links), columns=["a", "b"]).astype("int64")


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap: ``doc_id, n_shingles, component_id``.

    Two documents are linked if 100 * intersection >= percent * union of their
    sets of ``width``-word shingles; words are runs without white space, with
    A-Z lower-cased, and a shorter text is one shingle. ``component_id`` is the
    smallest ``doc_id`` that a document reaches over links, itself included.
    Texts that are NULL or without words are linked with nothing. Each row of
    ``documents`` gives one row; rows that share a ``doc_id`` count as linked.
    Columns other than ``doc_id, text`` are ignored.
    """
    signed = stored(sketches(documents, width), "near-sketches")
    described = signed.where("digest IS NOT NULL")
    # A set that only one document has is a node as it stands. Only the sketches of others are shuffled.
    repeated = maybe_listed(described.groupBy("digest").count().where("count > 1").select("digest"), F.col("digest"))
    once = described.where(~repeated).select("digest", F.col("doc_id").alias("node"), F.col("n_shingles").alias("size"), "registers")
    copies = described.where(repeated).groupBy("digest")
    copies = copies.agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"), F.first("registers").alias("registers"))
    nodes = stored(once.union(copies), "near-nodes")

    # The first member of each band that several nodes share; mates are the others.
    # Dealt once for both the count and the join, which would ask for rows without NULL by itself.
    keys = band_keys(nodes).where("key IS NOT NULL AND node IS NOT NULL").repartition("key")
    shared = keys.groupBy("key").agg(F.min_by("node", F.xxhash64("node")).alias("first"), F.count("*").alias("members")).where("members > 1")
    mates = keys.join(shared, "key").where("node <> first").groupBy("node", "first").agg(F.max("members").alias("members"))
    mates = stored(mates, "near-mates")

    # Sketches and full sets are only needed for nodes that share a band with another one.
    involved = stored(mates.select("node").union(mates.select("first")).distinct(), "near-involved")
    sketched = nodes.where(maybe_listed(involved, F.col("node"))).select("node", "size", "registers")
    pairs = mates.join(sketched, "node").join(sketched.toDF("first", "first_size", "first_registers"), "first")
    # Not deterministic for Spark, which would else compute it twice: to filter and to return it.
    estimate = F.pandas_udf(estimated_similarity, "double").asNondeterministic()
    pairs = pairs.withColumn("similarity", estimate("registers", "first_registers"))
    pairs = pairs.where(may_link(F.col("similarity"), F.col("size"), F.col("first_size"), percent)).select("node", "first", "similarity")
    likely = stored(pairs, "near-pairs")
    best = likely.groupBy("node").agg(F.max_by("first", F.struct("similarity", "first")).alias("first"))

    def full_sets(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            sets = [s.tobytes() for s in shingle_sets(frame["text"].tolist(), width)]
            yield pd.DataFrame({"node": frame["doc_id"], "shingles": sets})

    # Sets of a few other documents do no harm: all joins below are by node, and this way no text is shuffled.
    texts = documents.where(maybe_listed(involved, F.col("doc_id")))
    sets = stored(texts.select("doc_id", "text").mapInPandas(full_sets, "node long, shingles binary"), "near-sets")

    @F.pandas_udf("boolean")
    def linked(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b, strict=True):
            x, y = np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)
            common = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * common >= percent * (len(x) + len(y) - common))
        return pd.Series(out, dtype=bool)

    def sets_of(listed: DataFrame) -> DataFrame:
        """Few full sets but those of ``listed`` nodes, so that joins need not shuffle the others."""
        return sets.where(maybe_listed(listed, F.col("node")))

    best = stored(best, "near-best")
    paired = sets_of(best.select("node").union(best.select("first")))
    checked = best.join(paired, "node").join(paired.toDF("first", "first_shingles"), "first")
    groups = connected_components(checked.where(linked("shingles", "first_shingles")).select(F.col("node").alias("a"), F.col("first").alias("b")))

    # Groups that meet in a band of three or more, or whose likely pair was not the best one.
    open_pairs = mates.where("members > 2").select("node", "first").union(likely.join(best, ["node", "first"], "left_anti").select("node", "first"))
    group_of = lambda name: F.coalesce(f"{name}_group", name)
    ends = open_pairs.join(groups.toDF("node", "node_group"), "node", "left").join(groups.toDF("first", "first_group"), "first", "left")
    meetings = ends.select(group_of("node").alias("a"), group_of("first").alias("b")).where("a <> b").distinct()
    clusters = connected_components(meetings)
    clusters = stored(clusters.union(clusters.select("component", "component")).distinct(), "near-clusters")

    members = involved.join(groups, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    members = stored(members.join(clusters.toDF("component", "cluster"), "component"), "near-members")
    counts = members.groupBy("cluster", "component").count()
    counts = counts.groupBy("cluster").agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.sum("count").alias("all"), F.max("count").alias("most"))
    blocks = lambda number: F.ceil(number / BLOCK).cast("int")
    spread = members.join(counts, "cluster").withColumns({"rows": blocks(F.col("all") - F.col("most")), "columns": blocks(F.col("all")), "deal": F.xxhash64("node")})
    across = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    own = lambda count: F.pmod("deal", F.col(count)).cast("int")
    cell = ["cluster", "component", "node"]
    outside = spread.where("component <> largest").select(*cell, F.lit(True).alias("outside"), own("rows").alias("i"), F.explode(across("columns")).alias("j"))
    inside = spread.select(*cell, F.lit(False).alias("outside"), own("columns").alias("j"), F.explode(across("rows")).alias("i"))
    tiles = outside.unionByName(inside).join(sets_of(members.select("node")), "node")
    found = tiles.groupBy("cluster", "i", "j").applyInPandas(lambda frame: links_in_block(frame, percent), "a long, b long")
    merged = connected_components(found)

    final = groups.join(merged.toDF("component", "merged"), "component", "left").select("node", F.coalesce("merged", "component").alias("component"))
    final = final.union(merged.join(groups.select("node"), "node", "left_anti"))
    labelled = nodes.select("digest", "node").join(final, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    return signed.join(labelled, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents under ``root`` by their word pairs; one of each is kept."""
    found = near_duplicates(read_texts(spark, root), width=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
