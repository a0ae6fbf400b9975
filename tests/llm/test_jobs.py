"""The ready-made jobs over a folder of tables, every column against a plain version.

All texts and pages are made up for the test.
"""

from __future__ import annotations

import hashlib
import math
import os
import zlib
from array import array
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from velocam.llm import decontamination, packing, toxicity, warc

TEXTS = [None, "", "a plain text of a few words", "a plain text of a few words", "long " * 5000, "One two three four five six seven eight nine ten ELEVEN.", "é🙂"]


@pytest.fixture()
def folder(spark, workdir):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(2).write.parquet(f"{workdir}/documents.parquet")
    return workdir


def test_packed_documents(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for text in TEXTS]
    rows = packing.pack_documents(spark, folder).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(array("I", ids[r.doc_id][r.start : r.start + r.length]).tobytes())
    for doc_id, tokens in enumerate(ids):
        got = sorted(pieces[doc_id], key=lambda r: r.piece)
        assert [r.piece for r in got] == list(range(math.ceil(len(tokens) / 2048)))
        assert [r.start for r in got] == [sum(p.length for p in got[:k]) for k in range(len(got))]
        assert sum(r.length for r in got) == len(tokens)
    for places in sequences.values():
        places.sort()
        assert [offset for offset, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
    # The least number there can be.
    assert len(sequences) == math.ceil(sum(map(len, ids)) / 2048)


def test_archived_pages(spark, workdir):
    # A frequent payload, one of exactly 100 bytes, one of 99, and pages without any.
    html = ["<p>same</p>" * 20] * 50 + ["é" * 50] * 2 + ["x" * 99] * 2 + [None, "", "y" * 300]
    pages = [(k * 7 % 101, f"http://h/{k}", text) for k, text in enumerate(html)]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3).write.parquet(f"{workdir}/pages.parquet")
    expected = set()
    for page_id, _, text in pages:
        payload = (text or "").encode()
        first = min(other for other, _, more in pages if (more or "") == (text or ""))
        again = len(payload) >= 100 and first != page_id
        expected.add((page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", first if again else None))
    got = warc.archived_pages(spark, workdir)
    assert got.columns[:5] == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert {tuple(r)[:5] for r in got.collect()} == expected and got.count() == len(pages)


def test_contaminated_documents(spark, folder):
    items = [(10, "two three four five six seven eight nine ten eleven"), (9, "ten eleven"), (8, "a plain text"), (7, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    words = [0, 0, 7, 7, 5000, 11, 1]
    found = {2: (3, ["8"]), 3: (3, ["8"]), 5: (10, ["10", "9"])}
    expected = []
    for doc_id, n_words in enumerate(words):
        hit, listed = found.get(doc_id, (0, []))
        expected.append((doc_id, n_words, hit, len(listed), hashlib.sha256(",".join(listed).encode()).hexdigest(), hit > 0))
    assert sorted(map(tuple, decontamination.contaminated_documents(spark, folder).collect())) == expected


def test_document_toxicity(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = toxicity.document_toxicity(spark, root).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id").collect())
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)
