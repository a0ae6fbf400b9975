"""Count the tokens of texts by byte-pair merging, without producing their ids.

A piece of text starts as a linked list of byte symbols. A heap holds the rank of
every adjacent pair that the vocabulary can merge. The pair of lowest rank is
merged, its new neighbours enter the heap, and so on until no pair is left. The
number of tokens is the number of bytes less the number of merges. A piece of
any length takes time in proportion to its length and the heap's depth.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from velocam.llm.documents import read_texts
from velocam.llm.tokens import vocabulary_file
from velocam.llm.words import slices

# Texts of these characters alone are split here; the library splits all others,
# since its tables of letters and digits differ from Python's in rarer scripts.
COMMON = [*range(0x500), *range(0x2010, 0x2028)]


def _class(*kinds: str) -> str:
    """A character class of the common characters in some of Unicode's categories."""
    return "".join(re.escape(chr(c)) for c in COMMON if unicodedata.category(chr(c))[0] in kinds)


LETTER, DIGIT, SPACE = _class("L"), _class("N"), r"\t-\r \x85\xa0"
# No two of the first four can match at one place, so the most frequent comes first.
PIECES = re.compile(
    f" ?[{LETTER}]+| ?[{DIGIT}]+|'(?:[stmd]|re|ve|ll)| ?[^{SPACE}{LETTER}{DIGIT}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
RARE = re.compile(r"[^\x00-\u04ff\u2010-\u2027]")

# Lengths of recent short pieces that a worker remembers, about 120 MB.
REMEMBERED, SHORT = 1_000_000, 40
LONG_TEXT = 1_000_000
SLOT = 1 << 32

_library_splitter = ByteLevel(add_prefix_space=False)


def byte_symbols() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from code point 256 on, in order.
    """
    spare = iter(range(256, 512))
    printable = lambda b: 33 <= b <= 126 or 161 <= b <= 255 and b != 173
    return [chr(b if printable(b) else next(spare)) for b in range(256)]


def split(text: str) -> Iterable[str]:
    """The pieces of ``text`` in which merges happen."""
    if RARE.search(text):
        return (text[a:b] for _, (a, b) in _library_splitter.pre_tokenize_str(text))
    return PIECES.findall(text) if len(text) < LONG_TEXT else (m[0] for m in PIECES.finditer(text))


class TokenCounter(dict):
    """Token counts under a byte-level BPE vocabulary, given as its JSON text.

    Maps short pieces seen lately to their number of tokens.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        content = json.loads(vocabulary)
        if content["model"]["type"] != "BPE" or (content["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError("not a byte-level BPE vocabulary")
        ids = content["model"]["vocab"]
        self.bytes = [ids[c] for c in byte_symbols()]
        self.width = max(ids.values()) + 1
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in content["model"]["merges"]]
        # Ranks are kept as multiples of SLOT, so that rank and place fit in one heap entry.
        self.ranks = {ids[a] * self.width + ids[b]: rank * SLOT for rank, (a, b) in enumerate(pairs)}
        self.merged = {rank * SLOT: ids[a + b] for rank, (a, b) in enumerate(pairs)}
        special = [re.escape(token["content"]) for token in content["added_tokens"]]
        self.special = re.compile("|".join(sorted(special, key=len, reverse=True))) if special else None

    def __missing__(self, piece: str) -> int:
        count = self.piece_length(piece.encode("utf-8", "replace"))
        if len(piece) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = count
        return count

    def piece_length(self, piece: bytes) -> int:
        """Tokens of one piece: its bytes less the merges that apply to it."""
        rank_of, width, size = self.ranks.get, self.width, len(piece)
        symbols = [self.bytes[b] for b in piece]
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = []
        for at, pair in enumerate(zip(symbols, symbols[1:])):
            rank = rank_of(pair[0] * width + pair[1])
            if rank is not None:
                heap.append(rank + at)
        heapify(heap)
        count = size
        while heap:
            entry = heappop(heap)
            left = entry % SLOT
            right = after[left]
            # Earlier merges may have used up either symbol of the pair.
            if right == size or symbols[left] < 0 or rank_of(symbols[left] * width + symbols[right]) != entry - left:
                continue
            symbols[left] = symbol = self.merged[entry - left]
            symbols[right] = -1
            after[left] = following = after[right]
            count -= 1
            if following < size:
                before[following] = left
                rank = rank_of(symbol * width + symbols[following])
                if rank is not None:
                    heappush(heap, rank + left)
            if left:
                rank = rank_of(symbols[before[left]] * width + symbol)
                if rank is not None:
                    heappush(heap, rank + before[left])
        return count

    def count(self, text: str | None) -> int:
        """Tokens of ``text``; a special token written out in it counts as one."""
        if not text:
            return 0
        parts = self.special.split(text) if self.special else [text]
        total = len(parts) - 1
        for part in parts:
            total += sum(map(self.__getitem__, split(part)))
        return total


_counters: dict[int, TokenCounter] = {}


def count_tokens(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of each row of ``documents``.

    ``vocabulary`` is the path of a byte-level BPE tokenizer file in JSON form.
    Whole texts are counted. NULL and empty texts have no bytes and no tokens;
    repeated rows are returned one by one, and other columns are ignored.
    """
    content = Path(vocabulary).read_text(encoding="utf-8")
    shared = documents.sparkSession.sparkContext.broadcast(content)

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A worker serves many tasks, so what it remembers is kept for the next one.
        key = hash(shared.value)
        if key not in _counters:
            _counters.clear()
            _counters[key] = TokenCounter(shared.value)
        counter = _counters[key]
        for frame in slices(frames):
            counts = [counter.count(text) for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n_bytes": frame["n_bytes"], "n_tokens": counts})

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return documents.select("doc_id", "text", size).mapInPandas(run, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, root: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document under ``root``, and whether it has more than ``limit`` tokens."""
    counted = count_tokens(read_texts(spark, root), vocabulary_file("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
