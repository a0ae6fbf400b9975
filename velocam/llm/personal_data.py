"""Find personal data by patterns, and learn from them where more of it stands.

Mail and network addresses, card and phone numbers have a form of their own.
They are the seeds. The words around them are lexical patterns, such as "call
me at _"; where such a pattern mostly surrounds known personal data, another
identifier in the same place is personal data too, whatever its form. Found
identifiers make further patterns trustworthy wherever else they stand, so the
graph of patterns and identifiers is scored in several rounds.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocam.llm.documents import read_texts
from velocam.session import stored

# The order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "learned")

MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
DIGIT = re.compile(r"[0-9]")
# The first digit of a run starts any match in it, so others need not be tried.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Anything else that may identify someone: an unbroken string with four digits or more.
IDENTIFIER = re.compile(r"[A-Za-z0-9](?:[A-Za-z0-9/_-]*[A-Za-z0-9])?")

MENTIONS = "array<struct<kind: string, start: int, end: int, instance: long, patterns: array<string>>>"


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mail_spans(text: str) -> Iterator[tuple[int, int]]:
    """Mail addresses, found from their ``@``."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in MAIL_NAME:
            start -= 1
        host = MAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
            done = host.end()
        at = text.find("@", max(at + 1, done))


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of what the patterns find, by kind and then start.

    Positions are code points and ends are exclusive. Matches of one kind do
    not overlap; one that fails its check is dropped as a whole.
    """
    if not text:
        return []
    spans = [("email", *span) for span in mail_spans(text)]
    if DIGIT.search(text):
        spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 13:
                digits = m[0].replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and passes_luhn(digits):
                    spans.append(("card", *m.span()))
        if "+" in text:
            spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(DIGIT.findall(m[0])) <= 15]
    return spans


def lexical_patterns(text: str, start: int, end: int) -> list[str]:
    """Words next to a span: the two before it, and one on either side.

    The start and the end of a line, written as a line feed, count as words, so
    a label such as "passport:" is enough. They are no context on their own, nor
    are words with digits.
    """
    _, line_start, words = text[max(0, start - 60) : start].rpartition("\n")
    before = [*(["\n"] if line_start or start <= 60 else []), *words.lower().split()][-2:]
    words, line_end, _ = text[end : end + 30].partition("\n")
    after = [*words.lower().split(), *(["\n"] if line_end or end + 30 >= len(text) else [])][:1]
    patterns = []
    if len(before) == 2:
        patterns.append(f"{before[0]} {before[1]} _")
    if before and after and (before[-1] != "\n" or after[0] != "\n"):
        patterns.append(f"{before[-1]} _ {after[0]}")
    return [p for p in patterns if not DIGIT.search(p)]


def find_mentions(text: str | None) -> list[tuple[str, int, int, int, list[str]]]:
    """Base spans, and other identifiers as kind ``""``, each with its digest and patterns."""
    base = base_spans(text)
    if not text or not (base or DIGIT.search(text)):
        return []
    spans, taken = list(base), sorted(span[1:] for span in base)
    place = 0
    for m in IDENTIFIER.finditer(text):
        if m.end() - m.start() >= 4 and len(DIGIT.findall(m[0])) >= 4:
            while place < len(taken) and taken[place][1] <= m.start():
                place += 1
            if place == len(taken) or m.end() <= taken[place][0]:
                spans.append(("", *m.span()))
    instance = lambda a, b: xxhash.xxh3_64_intdigest(text[a:b].encode("utf-8", "replace")) - 2**63
    return [(kind, a, b, instance(a, b), lexical_patterns(text, a, b)) for kind, a, b in spans]


def trusted_instances(mentions: DataFrame, support: int, confidence: float) -> DataFrame:
    """Identifiers that trusted patterns surround: the column ``instance``.

    ``mentions`` has ``instance, seed, pattern``. A pattern's confidence is
    the share of known personal data among the distinct identifiers in its
    place; it is trusted from ``support`` known ones on. Each round takes what
    the last one found as known, until one finds nothing new.
    """
    edges = stored(mentions.groupBy("pattern", "instance").agg(F.max("seed").alias("known")), "personal-edges")
    # Patterns that surround known data only have nothing to find.
    useful = edges.groupBy("pattern").agg(F.min("known").alias("all"), F.count("*").alias("n")).where(~F.col("all") & (F.col("n") > support))
    edges = stored(edges.join(useful.select("pattern"), "pattern", "left_semi"), "personal-edges")
    found = None
    while True:
        scores = edges.groupBy("pattern").agg(F.sum(F.col("known").cast("int")).alias("good"), F.count("*").alias("n"))
        trusted = scores.where((F.col("good") >= support) & (F.col("good") >= confidence * F.col("n"))).select("pattern")
        new = stored(edges.where("NOT known").join(trusted, "pattern", "left_semi").select("instance").distinct(), "personal-found")
        if new.isEmpty():
            break
        found = new if found is None else found.union(new)
        known = F.col("known") | F.col("new").isNotNull()
        edges = stored(edges.join(new.withColumn("new", F.lit(True)), "instance", "left").select("pattern", "instance", known.alias("known")), "personal-edges")
    return found.distinct() if found is not None else edges.select("instance").limit(0)


def find_personal_data(documents: DataFrame, support: int = 5, confidence: float = 0.8) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) of personal data in each row of ``documents``.

    Spans are ordered by kind, as in ``KINDS``, and then start; those that only
    their surroundings give away are of kind ``learned``. NULL and empty texts
    have none. Reads ``doc_id, text`` and ignores further columns; repeated
    rows are returned one by one.
    """

    def scan(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ("kind", "start", "end", "instance", "patterns")
        for frame in frames:
            found = [[dict(zip(names, m, strict=True)) for m in find_mentions(text)] for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "mentions": found})

    scanned = documents.select("doc_id", "text").mapInPandas(scan, f"doc_id long, mentions {MENTIONS}")
    scanned = stored(scanned.withColumn("row", F.monotonically_increasing_id()), "personal-mentions")
    each = scanned.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    graph = each.select("instance", (F.col("kind") != "").alias("seed"), F.explode("patterns").alias("pattern"))
    trusted = trusted_instances(graph, support, confidence)
    place = F.struct(F.lit("learned").alias("kind"), "start", "end")
    learned = each.where("kind = ''").join(trusted, "instance", "left_semi").groupBy("row").agg(F.sort_array(F.collect_list(place)).alias("learned"))
    base = F.transform(F.filter("mentions", lambda m: m["kind"] != ""), lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    spans = F.when(F.col("learned").isNull(), base).otherwise(F.concat(base, "learned"))
    return scanned.join(learned, "row", "left").select("doc_id", spans.alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document under ``root``: counts by pattern, and where it is."""
    found = find_personal_data(read_texts(spark, root))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "learned")
    counts = [count(kind) for kind in KINDS[:-1]]
    return found.select("doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
