"""Find credentials in texts by patterns and by how badly a tokenizer compresses them.

Passwords in assignments, cloud access keys and long hexadecimal strings have
a form of their own. Other keys look like nothing but noise, and noise needs
many tokens: a vocabulary learnt from text gives words three or four
characters a token, and random strings fewer than two. Strings that are
random by design, but no secrets, are left out first: digests of the usual
lengths, UUIDs and identifiers made of words and numbers.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocam.llm.documents import free_name, read_texts
from velocam.llm.tokens import load_encoding, ordinary_ids, vocabulary_file

# The order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")
MASK = "[SECRET]"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# Strings that may be keys: long and unbroken but for inner dots. Full stops behind them are left out.
LEAST_LENGTH = 20
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/_=.-]{20})[A-Za-z0-9+/_=-]+(?:\.[A-Za-z0-9+/_=-]+)*")
DIGIT = re.compile(r"[0-9]")
# A host name at the start of a candidate, and what follows the name in a mail address.
HOST = re.compile(r"/*([a-z0-9-]+\.)+[a-z]{2,}(?![A-Za-z0-9+_=.-])")
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+\.[A-Za-z0-9-]")
# Hexadecimal digests by their number of digits: MD5, SHA-1, SHA-224, SHA-256, SHA-384, SHA-512.
DIGEST = re.compile(r"[0-9A-Fa-f]+")
DIGEST_LENGTHS = {32, 40, 56, 64, 96, 128}
UUID = re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
# Words and numbers joined by separators, as in file names, slugs and constants.
IDENTIFIER = re.compile(r"([A-Z]?[a-z]+|[A-Z]+|[0-9]+)([+/_=-]+([A-Z]?[a-z]+|[A-Z]+|[0-9]+))*[+/_=-]*")

CHARACTERS_PER_TOKEN = 1.8


def is_known_form(text: str) -> bool:
    """Whether ``text`` is a UUID, a digest or an identifier made of words and numbers."""
    return bool(UUID.fullmatch(text) or IDENTIFIER.fullmatch(text) or (len(text) in DIGEST_LENGTHS and DIGEST.fullmatch(text)))


def is_noise(encoding: tiktoken.Encoding, text: str, limit: float) -> bool:
    """Whether ``text`` is random by its token count and not made of known forms.

    Short pieces between dots, as in versions and file names, do not make it random.
    """
    pieces = text.split(".")
    if all(is_known_form(p) or (len(pieces) > 1 and len(p) < 8) for p in pieces):
        return False
    return len(text) < limit * len(ordinary_ids(encoding, text))


def candidates(text: str) -> Iterator[list[tuple[int, int]]]:
    """Places of strings that may be keys, each followed by those of its pieces between dots."""
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        host = HOST.match(text, start, end)
        if host:
            start = host.end()
        if end - start < LEAST_LENGTH or MAIL_HOST.match(text, end):
            continue
        places = [(start, end)]
        if "." in text[start:end]:
            places += [(start + p.start(), start + p.end()) for p in re.finditer(r"[^.]+", text[start:end])]
        yield [(a, b) for a, b in places if b - a >= LEAST_LENGTH and DIGIT.search(text, a, b)]


def merged_stretches(spans: Iterable[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends, both in order, of the stretches that ``spans`` cover."""
    starts, ends = [], []
    for start, end in sorted(spans):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def find_spans(text: str | None, encoding: tiktoken.Encoding, limit: float = CHARACTERS_PER_TOKEN) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret in ``text``, by start and then kind.

    Positions are code points and ends are exclusive. Spans of different
    kinds may overlap, but ``random`` ones overlap with none.
    """
    if not text:
        return []
    spans = []
    lowered = text.lower()
    if any(hint in lowered for hint in _ASSIGN_HINTS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    starts, ends = merged_stretches(span[1:] for span in spans)
    for places in candidates(text):
        done = 0
        for start, end in places:
            # Pieces of a string that is random as a whole are not listed again.
            behind = bisect_right(ends, start)
            free = behind == len(ends) or end <= starts[behind]
            if start >= done and free and is_noise(encoding, text[start:end], limit):
                spans.append(("random", start, end))
                done = end
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(documents: DataFrame, vocabulary: str, limit: float = CHARACTERS_PER_TOKEN) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) for each row of ``documents``.

    Reads ``doc_id, text`` and ignores further columns. NULL and empty texts
    have an empty list. Repeated rows are scanned one by one.
    """
    with open(vocabulary, "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())

    def scan(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(ranks.value)
        for frame in frames:
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t, encoding, limit)] for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "spans": spans})

    return documents.select("doc_id", "text").mapInPandas(scan, "doc_id long, spans array<struct<kind: string, start: int, end: int>>")


def mask_secrets(documents: DataFrame, vocabulary: str, limit: float = CHARACTERS_PER_TOKEN) -> DataFrame:
    """``documents`` with each stretch of secret text replaced by ``[SECRET]``.

    All columns come back; ``n_chars`` follows the new length where the text
    changed. Texts without secrets, NULL ones included, stay as they are.
    """
    with open(vocabulary, "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("string")
    def masked(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load_encoding(ranks.value)
        for series in texts:
            out = []
            for text in series:
                parts, done = [], 0
                for _, start, end in find_spans(text, encoding, limit):
                    if start >= done:
                        parts += [text[done:start], MASK]
                    done = max(done, end)
                out.append("".join([*parts, text[done:]]) if parts else text)
            yield pd.Series(out, dtype=object)

    name = free_name(documents, "masked_text")
    changed = ~F.col("text").eqNullSafe(F.col(name))
    # Not deterministic for Spark, which would else mask once for each use of the column.
    named = documents.withColumn(name, masked.asNondeterministic()("text"))
    if "n_chars" in documents.columns:
        length = F.when(changed, F.length(name)).otherwise(F.col("n_chars"))
        named = named.withColumn("n_chars", length.cast(documents.schema["n_chars"].dataType))
    return named.withColumn("text", F.col(name)).select(*documents.columns)


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document under ``root``: counts by pattern, and where they are."""
    found = find_secrets(read_texts(spark, root), vocabulary_file())
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans")
    )
