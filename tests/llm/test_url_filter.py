"""URL verdicts and exact membership in the Bloom filter cascade."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from velocam.llm.url_filter import build_cascade, judge_pages, judge_urls, key_hashes, listed

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"), ("a.b", "/", "block"), ("b", "/xy", "allow")]


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(30_000).select(F.concat(F.lit("k"), "id").alias("key"))
    keys = universe.where("hash(key) % 10 = 0")
    filters = build_cascade(universe.union(keys), keys.union(keys), bits_per_key=4)
    assert len(filters) > 2
    rows = universe.select("key", *key_hashes(F.col("key")), (F.expr("hash(key) % 10 = 0")).alias("want")).toPandas()
    assert (listed(filters, rows.h1.to_numpy(), rows.h2.to_numpy()) == rows.want.to_numpy()).all()


def test_verdicts(spark):
    cases = [
        ("http://x.example.net/en/1", "x.example.net", "/en/1", "example.net/en/", "allow"),
        ("http://EXAMPLE.net/de/1?a=/en/", "example.net", "/de/1", "net/", "block"),
        ("http://net", "net", "", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("https://www.example.com/de/#x", "www.example.com", "/de/", "example.com/de/", "block"),
        ("https://spam.org/fr/", "spam.org", "/fr/", "org/fr/", "allow"),
        ("https://www.spam.org/en/", "www.spam.org", "/en/", None, "block"),
        ("https://notspam.org/en/", "notspam.org", "/en/", None, "allow"),
        ("https://a.b/xy", "a.b", "/xy", "a.b/", "block"),
        ("x?u=://y.net/a://b", "y.net", "/a://b", "net/", "block"),
        ("http:/net/", "", "", None, "allow"),
        ("://", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(k, c[0], "h", "v") for k, c in enumerate(cases)], "page_id long, url string, host string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    blocked = spark.createDataFrame([("spam.org", "/")], "host string, path string")
    got = judge_urls(pages, rules, blocked, bits_per_key=random.Random(1).randint(1, 3)).collect()
    assert {r.page_id: tuple(r)[1:] for r in got} == {k: c[1:] for k, c in enumerate(cases)}
    assert judge_urls(pages.limit(0), rules, blocked).count() == 0
    none = judge_urls(pages, rules.limit(0), blocked.limit(0)).select("verdict").distinct().collect()
    assert [r.verdict for r in none] == ["allow"]


def test_no_filter_lists_nothing():
    assert not listed([np.zeros(1, np.uint64)], np.arange(5), np.arange(5)).any()


def test_blocked_sites_need_no_path(spark, workdir):
    urls = ["http://casino-win.example.com", "http://www.casino-win.example.com?x=1", "http://casino-win.example.com/a", "http://example.com"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{workdir}/pages.parquet")
    verdicts = {r.page_id: r.verdict for r in judge_pages(spark, workdir).collect()}
    assert verdicts == {0: "block", 1: "block", 2: "block", 3: "allow"}
