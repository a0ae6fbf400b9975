"""Byte-level BPE token ids of texts, from public vocabulary files."""

from __future__ import annotations

import base64
import os
import re

import tiktoken

# How byte-level BPE vocabularies of this family split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The splitter looks ahead over white space and gives up on runs of several
# hundred thousand characters, so longer ones are cut out for it.
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{100000,}")


def vocabulary_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """An encoding without special tokens from the content of a ``.tiktoken`` rank file."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def ordinary_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of ``text`` of any length."""
    if len(text) < 100_000:
        return encoding.encode_ordinary(text)
    ids, done = [], 0
    for run in _LONG_SPACE.finditer(text):
        # The last space before a word belongs to that word.
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[done : run.start()])
        ids += encoding._encode_single_piece(text[run.start() : end])
        done = end
    return ids + encoding.encode_ordinary(text[done:])
