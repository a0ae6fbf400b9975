"""Find the vectors with the largest inner product along several space-filling curves.

Vectors are projected to a few dimensions and ordered along Hilbert curves,
each over another projection and shift, so that most near vectors are close in
at least one order. Spark partitions each order by range, and a query is
compared with its own window of the order and the two next to it. The best of
all curves are merged.

Vectors of high dimension without any structure have no order that keeps near
ones together. The merged result is therefore only a lower bound: each query
then visits the windows that can still hold a better vector, judged by their
centre and radius, and so gets its exact neighbours.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocam.session import stored

AXES, BITS = 7, 8
WINDOW = 1024
# Rounding of inner products, relative to the lengths of both vectors.
SLACK = 1e-9

FOUND = "query_id long, vec_id long, score double"


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places along the Hilbert curve of points with integer coordinates below ``2**bits``."""
    axes = points.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in axes:
            upper = (axis >> level) & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(upper, low, swap)
            axis ^= swap
    for k in range(1, len(axes)):
        axes[k] ^= axes[k - 1]
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    axes ^= turn
    key = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | (axis >> level) & 1
    return key


def curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Keys of ``vectors`` on the curve of that number, by direction alone."""
    rng = np.random.default_rng(curve)
    projection, shift = rng.normal(size=(vectors.shape[1], AXES)), rng.random(AXES)
    # The largest component is taken out first, as squares of huge ones overflow.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    spread = np.tanh(0.8 * scaled @ projection / np.linalg.norm(scaled, axis=1, keepdims=True))
    return hilbert_keys(((spread + 1) / 2 + shift) / 2 * (2**BITS - 1))


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, embedding`` as doubles, without vectors that have no direction.

    Those are NULL and zero vectors, and any with a NULL or non-finite
    component. Of the others, the most common length stays.
    """
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = rows.where("vec_id IS NOT NULL").where(finite & F.exists("embedding", lambda x: x != 0))
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("embedding") == (sizes["size"] if sizes else 0))


def windows(frames: Iterable[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Successive runs of ``size`` rows, the last one shorter."""
    rest = None
    for frame in frames:
        rest = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        while len(rest) >= size:
            yield rest.iloc[:size]
            rest = rest.iloc[size:]
    if rest is not None and len(rest):
        yield rest


def arrays(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Ids of ``rows`` and their vectors as a matrix."""
    return rows["vec_id"].to_numpy(), np.stack(rows["embedding"])


def best_matches(
    queries: tuple[np.ndarray, np.ndarray], floors: np.ndarray, ids: np.ndarray, vectors: np.ndarray, count: int
) -> pd.DataFrame:
    """The ``count`` best of ``vectors`` for each query that score at least its floor."""
    query_ids, query_vectors = queries
    rough = query_vectors @ vectors.T
    slack = SLACK * np.linalg.norm(query_vectors, axis=1) * np.linalg.norm(vectors, axis=1).max()
    if len(ids) > count:
        floors = np.maximum(floors, np.partition(rough, len(ids) - count - 1, axis=1)[:, len(ids) - count - 1])
    query, vector = np.nonzero(rough >= (floors - slack)[:, None])
    other = query_ids[query] != ids[vector]
    query, vector = query[other], vector[other]
    # Summed alike for every pair, so that equal vectors get equal scores.
    score = np.concatenate([(query_vectors[query[k : k + 8192]] * vectors[vector[k : k + 8192]]).sum(axis=1) for k in range(0, len(query), 8192)] or [[]])
    order = np.lexsort((ids[vector], -score, query))
    query, vector, score = query[order], vector[order], score[order]
    first = np.searchsorted(query, query)
    top = np.arange(len(query)) - first < count
    return pd.DataFrame({"query_id": query_ids[query[top]], "vec_id": ids[vector[top]], "score": score[top]})


def ranked(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` best rows of each query, with their ``rank``."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def nearest(embeddings: DataFrame, is_query: str, count: int = 20, curves: int = 3, queries_per_pass: int = 20_000) -> DataFrame:
    """The ``count`` vectors with the largest inner product for each query.

    ``embeddings`` has ``vec_id, embedding``; rows that meet the SQL condition
    ``is_query`` are the queries, and all other rows than a query's own are its
    candidates. Returns ``query_id, rank, vec_id, score``; equal scores are
    ranked by ``vec_id``. Vectors without direction take no part, further
    columns are ignored, and of rows that repeat an id one is used.

    Every ``queries_per_pass`` queries cost a pass over the stored windows.
    """
    vectors = stored(usable_vectors(embeddings).dropDuplicates(["vec_id"]), "vectors")

    def ordered(curve: int) -> DataFrame:
        key = F.pandas_udf(lambda v: pd.Series(curve_keys(np.stack(v), curve) if len(v) else [], dtype="int64"), "long")
        keyed = vectors.withColumns({"key": key("embedding"), "query": F.expr(is_query)})
        # With the id behind the key, even a vector that is very common spreads over partitions.
        return keyed.repartitionByRange("key", "vec_id").sortWithinPartitions("key", "vec_id")

    def neighbours(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = now = None
        for after in chain(windows(frames, WINDOW), [None]):
            if now is not None and now["query"].any():
                near = pd.concat([w for w in (before, now, after) if w is not None])
                asked = arrays(now[now["query"]])
                yield best_matches(asked, np.full(len(asked[0]), -np.inf), *arrays(near), count)
            before, now = now, after

    found = None
    for curve in range(curves):
        part = ordered(curve).mapInPandas(neighbours, FOUND)
        found = part if found is None else found.union(part)
    found = stored(ranked(found.distinct(), count).select("query_id", "vec_id", "score"), "neighbours")
    bounds = found.groupBy("query_id").agg(F.min("score").alias("floor"), F.count("*").alias("n"))
    floor = F.when(F.col("n") >= count, F.col("floor")).otherwise(float("-inf")).alias("floor")
    asking = vectors.where(is_query).join(bounds, F.col("vec_id") == F.col("query_id"), "left").select("vec_id", "embedding", floor)
    asking = stored(asking.withColumn("deal", F.xxhash64("vec_id")), "queries")
    passes = max(1, -(-asking.count() // queries_per_pass))
    order = stored(ordered(0).select("vec_id", "embedding"), "windows")

    exact = None
    for number in range(passes):
        block = asking.where(F.pmod("deal", F.lit(passes)) == number).select("vec_id", "embedding", "floor").toPandas()
        if not len(block):
            continue
        shared = order.sparkSession.sparkContext.broadcast((block["vec_id"].to_numpy(), np.stack(block["embedding"]), block["floor"].to_numpy()))

        def visit(frames: Iterable[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            query_ids, query_vectors, floors = shared.value
            lengths = np.linalg.norm(query_vectors, axis=1)
            for ids, data in map(arrays, windows(frames, WINDOW)):
                centre = data.mean(axis=0)
                radius = np.linalg.norm(data - centre, axis=1).max()
                open_queries = np.flatnonzero(query_vectors @ centre + lengths * radius * (1 + SLACK) + SLACK * lengths >= floors)
                for k in range(0, len(open_queries), 2048):
                    at = open_queries[k : k + 2048]
                    yield best_matches((query_ids[at], query_vectors[at]), floors[at], ids, data, count)

        # Stored before the next pass starts, so that memory holds one block of queries at a time.
        part = stored(ranked(order.mapInPandas(visit, FOUND), count), "matches")
        shared.destroy()
        exact = part if exact is None else exact.union(part)
    return (exact if exact is not None else ranked(found, count)).select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth row of ``embeddings`` under ``root``."""
    return nearest(spark.read.parquet(f"{root}/embeddings.parquet"), "vec_id % 20 = 0")
