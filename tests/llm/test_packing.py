"""Packing: every token has exactly one place, and few sequences are used."""

from __future__ import annotations

import math
import os
import random
import zlib
from array import array
from collections import defaultdict

from tokenizers import Tokenizer

from velocam.llm.packing import best_fit, crossover, pack, token_pieces
from velocam.llm.tokens import vocabulary_file


def test_pieces_carry_the_ids_of_the_public_tokenizer(documents):
    texts = ["", None, "It's  a\ttest \n\n of 12345 words, <|endoftext|>", "word " * 700, "é🙂 ½", " " * 150_000 + "x", "copy", "copy"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = defaultdict(list)
    for r in token_pieces(documents(texts), vocabulary_file(), capacity=64).collect():
        rows[r.doc_id].append(r)
    assert set(rows) == set(range(len(texts)))
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        got = sorted(rows[doc_id], key=lambda r: r.piece)
        assert [r.piece for r in got] == list(range(math.ceil(len(ids) / 64)))
        assert all(r.length == 64 for r in got[1:])
        assert got[0].start == 0 and got[-1].start + got[-1].length == len(ids)
        for r in got:
            assert r.ids_crc32 == zlib.crc32(array("I", ids[r.start : r.start + r.length]).tobytes())


def test_sequences_have_no_gaps_and_repeated_rows_are_all_packed(spark):
    rng = random.Random(5)
    rows = [(k // 2, rng.randint(1, 100), "x") for k in range(900)] + [(7, 100, "full")] * 3
    out = pack(spark.createDataFrame(rows, "doc_id long, length long, offset_note string"), capacity=100, chunk_size=200).collect()
    assert sorted((r.doc_id, r.length, r.offset_note) for r in out) == sorted(rows)
    sequences = defaultdict(list)
    for r in out:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 100
    assert len(sequences) <= 1.03 * sum(r[1] for r in rows) / 100 + 1


def test_columns_of_the_caller_keep_their_names(spark):
    rows = [(60, "a", "b", "c"), (40, "d", "e", "f"), (100, "g", "h", "i")]
    out = pack(spark.createDataFrame(rows, "length long, offset string, sequence_id string, sequence_row string"), capacity=100)
    assert sorted(out.select("length", "offset", "sequence_id", "sequence_row").collect()) == sorted(rows)
    assert {(r.length, r.offset_) for r in out.collect()} in ({(60, 0), (40, 60), (100, 0)}, {(40, 0), (60, 40), (100, 0)})


def test_an_empty_table_gives_no_sequence(documents):
    assert pack(token_pieces(documents([]), vocabulary_file())).count() == 0


def test_crossover_copies_whole_bins_and_keeps_every_item_once():
    rng = random.Random(3)
    lengths = [rng.randint(1, 60) for _ in range(300)]
    mother, father = (best_fit(lengths, 60, rng.sample(range(300), 300)) for _ in range(2))
    child = crossover(lengths, 60, mother, father, 0.5, rng)
    assert sorted(i for b in child for i in b) == list(range(300))
    assert all(sum(lengths[i] for i in b) <= 60 for b in child)
    full = {frozenset(b) for b in father if sum(lengths[i] for i in b) == 60} - {frozenset(b) for b in mother}
    assert len(full & {frozenset(b) for b in child}) >= len(full) // 2
