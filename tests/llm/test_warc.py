"""WARC round trip through whole-file streams and single members."""

from __future__ import annotations

import gzip
import hashlib

from pyarrow import fs

from velocam.llm.warc import normalise, read_pages, read_records, write_archives
from velocam.session import fresh_folder


def test_round_trip(spark):
    long = "<p>é🙂\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n</p>" * 5
    html = {1: "", 2: None, 3: long, 4: "short", 5: "short", 7: long, 8: long, 9: "\n", 10: "a" * 99, 11: "a" * 99, 12: "b" * 100, 13: "b" * 100, 14: "x" * 3_000_000}
    urls = {3: None, 4: "http://a/\r\nWARC-Type: x", 5: ""}
    rows = [(k, urls.get(k, f"http://h/{k}"), text, "d") for k, text in html.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)
    folder = fresh_folder(spark, "warc-test")
    write_archives(pages, f"{folder}/a", records_per_file=3)
    index = normalise(spark, f"{folder}/a", f"{folder}/b")
    got = {r.page_id: r for r in read_pages(index).collect()}
    assert set(got) == set(html)
    refers = {7: 3, 8: 3, 13: 12}
    for k, text in html.items():
        payload = (text or "").encode()
        assert got[k].payload_bytes == len(payload)
        assert got[k].payload_digest == hashlib.sha256(payload).hexdigest()
        assert got[k].record_type == ("revisit" if k in refers else "response")
        assert got[k].refers_to == refers.get(k)
        assert got[k].html == (None if k in refers else text or "")
    # Members lie side by side, so a whole archive is still one valid gzip file.
    for archive in {r.archive for r in index.collect()}:
        store, path = fs.FileSystem.from_uri(archive)
        with store.open_input_stream(path, compression=None) as file, gzip.GzipFile(fileobj=file) as stream:
            assert len(list(read_records(stream))) == index.where(index.archive == archive).count()


def test_no_pages(spark):
    folder = fresh_folder(spark, "warc-test")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{folder}/a")
    assert read_pages(normalise(spark, f"{folder}/a", f"{folder}/b")).count() == 0
