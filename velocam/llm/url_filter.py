"""Judge page URLs by lists of sites, held as cascades of Bloom filters.

The first filter of a cascade encodes the listed keys. Some keys that are not
listed pass it too; as every key that any page can ask for is known, these
false positives can be found, and the second filter encodes them. The listed
keys that wrongly pass the second go into a third, and so on until no filter
has a false positive left. The first filter that a key fails to pass then
tells exactly whether it is listed, so pages need no join with the lists.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocam.llm.words import mixed
from velocam.session import stored

HASHES = 7

# Site rules as (host, path, verdict). A rule holds for its host and all
# subdomains where the URL's path starts with the rule's; the longest wins.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

# Sites known for gambling, pill and tracking spam, blocked where no rule speaks.
BLOCKED_SITES = [
    f"{name}.example.{suffix}" for name in ("ads-track", "casino-win", "cheap-pills", "free-bets") for suffix in ("com", "net", "org")
]


def url_host(url: Column) -> Column:
    """Host between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to the next ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)://[^/?#]*([^?#]*)", 1)


def site_keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """Keys under which a URL can be listed: a host suffix and the path's beginning.

    ``shapes`` has the numbers of host labels and of path characters that
    listed keys have.
    """
    labels = F.size(F.split(host, r"\."))
    keys = [
        F.when((host != "") & (labels >= n) & (F.length(path) >= p), F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, p)))
        for n, p in shapes
    ]
    return F.array_compact(F.array(*keys).cast("array<string>"))


def key_hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("h1"), F.xxhash64(key, F.lit(1)).alias("h2")]


def _bits(h1: np.ndarray, h2: np.ndarray, level: int, size: int) -> np.ndarray:
    """Bits of each key in the filter of ``level``, one row for each key."""
    seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    a, b = mixed(h1.astype(np.uint64) + seed), mixed(h2.astype(np.uint64) ^ seed) | np.uint64(1)
    return (a[:, None] + np.arange(HASHES, dtype=np.uint64) * b[:, None]) % np.uint64(size)


def passes(filters: list[np.ndarray], level: int, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
    """Whether each key passes the filter of ``level``."""
    bits = _bits(h1, h2, level, 64 * len(filters[level]))
    words = filters[level][(bits >> np.uint64(6)).astype(np.int64)]
    return ((words >> (bits & np.uint64(63))) & np.uint64(1)).all(axis=1)


def listed(filters: list[np.ndarray], h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
    """Whether each key of the universe is in the list that ``filters`` encode."""
    answer, open_keys = np.zeros(len(h1), dtype=bool), np.arange(len(h1))
    for level in range(len(filters)):
        open_keys = open_keys[passes(filters, level, h1[open_keys], h2[open_keys])]
        answer[open_keys] = level % 2 == 0
    return answer


def _encode(keys: DataFrame, level: int, bits_per_key: int) -> np.ndarray:
    """A Bloom filter of the column ``key``; its size is set by the number of keys."""
    size = 64 * max(1, -(-keys.count() * bits_per_key // 64))

    def masks(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            bits = np.unique(_bits(frame["h1"].to_numpy(), frame["h2"].to_numpy(), level, size))
            yield pd.DataFrame({"word": bits >> np.uint64(6), "mask": (np.uint64(1) << (bits & np.uint64(63))).view(np.int64)})

    words = keys.select(*key_hashes(F.col("key"))).mapInPandas(masks, "word long, mask long").groupBy("word").agg(F.bit_or("mask").alias("mask"))
    out = np.zeros(size // 64, dtype=np.uint64)
    for row in words.toLocalIterator():
        out[row["word"]] = row["mask"] % 2**64
    return out


def _passing(keys: DataFrame, filters: list[np.ndarray], level: int) -> DataFrame:
    """The distinct keys that pass the filter of ``level``."""
    shared = keys.sparkSession.sparkContext.broadcast(filters)

    @F.pandas_udf("boolean")
    def test(h1: pd.Series, h2: pd.Series) -> pd.Series:
        return pd.Series(passes(shared.value, level, h1.to_numpy(), h2.to_numpy()))

    return keys.where(test(*key_hashes(F.col("key")))).distinct()


def build_cascade(universe: DataFrame, keys: DataFrame, bits_per_key: int = 12) -> list[np.ndarray]:
    """Filters that tell exactly which keys of ``universe`` are among ``keys``.

    Both tables have a column ``key`` that may repeat. The filters take about
    ``bits_per_key`` bits for each listed key in all, whatever the size of the
    universe, of which only the false positives are ever gathered.
    """
    inside = stored(keys.select("key").where("key IS NOT NULL").distinct(), "url-listed")
    filters = [_encode(inside, 0, bits_per_key)]
    outside = stored(_passing(universe.select("key"), filters, 0).join(inside, "key", "left_anti"), "url-false-positives")
    while not outside.isEmpty():
        # What must pass the next filter is what wrongly passed the last one.
        filters.append(_encode(outside, len(filters), bits_per_key))
        inside, outside = outside, stored(_passing(inside, filters, len(filters) - 1), "url-false-positives")
    return filters


def judge_urls(pages: DataFrame, rules: DataFrame, blocked: DataFrame, bits_per_key: int = 12) -> DataFrame:
    """Host, path, deciding rule and verdict for each row of ``pages``.

    ``pages`` has ``page_id, url``; ``rules`` has ``host, path, verdict``
    (``allow`` or ``block``); ``blocked`` has ``host, path`` of sites that are
    blocked where no rule holds. All other pages are allowed. The longest rule
    wins, and of two as long the one with the longer host. Host and path of a
    URL that is NULL or lacks ``://`` are empty, and nothing holds for it.

    The numbers of labels and path characters that occur in the lists are
    gathered; they are few, however long the lists are.
    """
    lists = {
        "allow": rules.where("verdict = 'allow'"),
        "block": rules.where("verdict = 'block'"),
        "site": blocked,
    }
    shape = F.struct(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("characters")).alias("shape")
    shapes = {s["shape"] for frame in lists.values() for s in frame.select(shape).distinct().collect()}
    shapes = sorted((s["labels"], s["characters"]) for s in shapes)
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = urls.withColumn("keys", site_keys(F.col("host"), F.col("path"), shapes))
    universe = urls.select(F.explode("keys").alias("key"))
    key = F.concat("host", "path").alias("key")
    cascades = pages.sparkSession.sparkContext.broadcast(
        {name: build_cascade(universe, frame.select(key), bits_per_key) for name, frame in lists.items()}
    )

    def judge(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            counts = frame["keys"].str.len().to_numpy(dtype=np.int64)
            row = np.repeat(np.arange(len(frame)), counts)
            keys, h1, h2 = (np.concatenate([*frame[c], np.empty(0, t)]) for c, t in (("keys", object), ("h1", np.int64), ("h2", np.int64)))
            rule, verdict = np.full(len(frame), None, dtype=object), np.full(len(frame), "allow", dtype=object)
            found = {name: listed(filters, h1.astype(np.int64), h2.astype(np.int64)) for name, filters in cascades.value.items()}
            verdict[row[found["site"]]] = "block"
            hits = np.flatnonzero(found["allow"] | found["block"])
            for k in sorted(hits, key=lambda k: (len(keys[k]), keys[k].index("/") if "/" in keys[k] else len(keys[k]))):
                rule[row[k]], verdict[row[k]] = keys[k], "allow" if found["allow"][k] else "block"
            yield frame[["page_id", "host", "path"]].assign(rule=rule, verdict=verdict)

    hashes = {"h1": F.transform("keys", lambda k: key_hashes(k)[0]), "h2": F.transform("keys", lambda k: key_hashes(k)[1])}
    return urls.withColumns(hashes).mapInPandas(judge, "page_id long, host string, path string, rule string, verdict string")


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every row of ``pages`` under ``root`` by the site rules above."""
    return judge_urls(
        spark.read.parquet(f"{root}/pages.parquet"),
        spark.createDataFrame(RULES, "host string, path string, verdict string"),
        spark.createDataFrame([(site, "") for site in BLOCKED_SITES], "host string, path string"),
    )
