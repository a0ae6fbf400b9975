"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocam.session import stored

# Up to so many links are one task's work, of about a hundred megabytes. Rounds over all machines would take longer.
TASK_LINKS = 1_000_000


def stars(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``node, component`` of the links ``a, b`` in ``frames``, without the smallest node of each component."""
    links = [frame[["a", "b"]].to_numpy() for frame in frames]
    if not links:
        return
    nodes, ends = np.unique(np.concatenate(links), return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    # Nodes are sorted, so the smallest of a component has the smallest number. Every node knows the root of its tree.
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]
    inner = root != np.arange(len(nodes))
    yield pd.DataFrame({"node": nodes[inner], "component": nodes[root[inner]]})


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node, component``.

    ``links`` has the long columns ``a, b`` in any order and may repeat. Nodes
    that are the smallest of their component are left out, as are nodes
    without links.

    A few links are followed in one task. For more, each round connects the
    larger neighbours of every node, and then the smaller ones, to its smallest
    neighbour, until the links form stars. A round reads and writes about as
    many rows as there are links, whatever the number of neighbours that one
    node has.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "links"), None
    if links.count() <= TASK_LINKS:
        return stored(links.coalesce(1).mapInPandas(stars, "node long, component long"), "components")
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("m"))
        links = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = links.groupBy("a").agg(F.min("b").alias("m"))
        lower = links.join(smallest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(lower.union(smallest).distinct(), "links")
        after = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if after == before or not after[0]:
            return links.toDF("node", "component")
        before = after
