"""Web archives: write pages as WARC, give each record its own gzip member, read them back.

Text writers compress a whole file as one gzip stream, which can only be read
from its start. The normaliser inflates each such stream once, writes every
record again as a gzip member of its own and notes where the member lies. With
that index any record can be read alone.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocam.llm.documents import read_texts
from velocam.llm.id_filter import maybe_listed
from velocam.session import fresh_folder, stored

# Payloads of fewer bytes are stored again rather than referred to.
LEAST_SHARED = 100
# Tasks that the pages of one payload are dealt to.
PARTS = 16
CAPTURED = "1970-01-01T00:00:00Z"
INDEX = "archive string, offset long, length long, record_id string, record_type string"


def with_first_copies(pages: DataFrame) -> DataFrame:
    """``page_id, url, html`` with the payload's digest, size and first page of equal payload.

    NULL html is an empty payload. Payloads under ``LEAST_SHARED`` bytes have
    no ``first_id``; nor have pages that share their payload with none before.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumns(
        {"digest": F.sha2("html", 256), "bytes": F.octet_length("html")}
    )
    repeated = (
        rows.where(F.col("bytes") >= LEAST_SHARED)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
        .where("first_id < last_id")
        .drop("last_id")
    )
    repeated = stored(repeated, "repeated-payloads")
    # Only pages that may share their payload are moved, those of a frequent payload to several tasks.
    listed = maybe_listed(repeated, F.col("digest"))
    part = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    suspects = rows.where(listed).withColumn("part", F.pmod(F.xxhash64("page_id"), F.lit(PARTS)).cast("int"))
    joined = suspects.join(repeated.withColumn("part", part), ["digest", "part"], "left").select(*rows.columns, "first_id")
    joined = joined.withColumn("first_id", F.when(F.col("first_id") < F.col("page_id"), F.col("first_id")))
    return joined.unionByName(rows.where(~listed).withColumn("first_id", F.lit(None).cast(repeated.schema["first_id"].dataType)))


def write_archives(pages: DataFrame, folder: str, records_per_file: int = 100_000) -> None:
    """Write a record for each row of ``pages`` to gzip-compressed WARC files in ``folder``.

    A page is a ``response`` with its html as payload, or a ``revisit`` that
    refers to the page with the same payload and the smallest id. The HTTP
    header of either gives the payload's size.
    """
    revisit = F.col("first_id").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "bytes", F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), "page_id", F.lit(">")),
        F.lit(f"WARC-Date: {CAPTURED}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\s\p{Cntrl}]", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.concat(F.lit("WARC-Refers-To: <urn:page:"), "first_id", F.lit(">")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block")),
    ]
    # Lines that are NULL are left out; the writer adds the record's last line feed.
    record = F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), "block", F.lit("\r\n\r"))
    writer = with_first_copies(pages).withColumn("block", block).select(record.alias("value")).write
    writer.option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(folder)


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Headers by lower-case name, raw header lines and content of each WARC record of a stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        head = [line]
        while (line := stream.readline()).strip():
            head.append(line)
        pairs = (h.decode("utf-8", "replace").partition(":") for h in head[1:])
        headers = {name.strip().lower(): value.strip() for name, _, value in pairs}
        size = int(headers["content-length"])
        content = stream.read(size)
        if len(content) < size:
            raise EOFError(f"the archive ends within record {headers.get('warc-record-id')}")
        yield headers, b"".join(head), content


def normalise(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy the archives in ``source`` to ``target`` with one gzip member for each record.

    Returns the offset index, which is stored beside the archives in
    ``target``/index: where each member lies, its record's id and type. A file
    is read as a stream, so only one record is in memory at a time. A task
    that is run again writes a file of another name, and the index names only
    files of tasks that ended well.
    """

    def rewrite(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = fs.FileSystem.from_uri(target)
        store.create_dir(folder, recursive=True)
        for path in (p for frame in frames for p in frame["path"]):
            name = f"{uuid.uuid4().hex}.warc.gz"
            rows, offset = [], 0
            origin, place = fs.FileSystem.from_uri(path)
            with (
                origin.open_input_stream(place, compression=None) as packed,
                gzip.GzipFile(fileobj=packed) as stream,
                store.open_output_stream(f"{folder}/{name}", compression=None) as out,
            ):
                for headers, head, content in read_records(stream):
                    member = gzip.compress(head + b"\r\n" + content + b"\r\n\r\n", 6, mtime=0)
                    out.write(member)
                    rows.append((f"{target}/{name}", offset, len(member), headers.get("warc-record-id"), headers.get("warc-type")))
                    offset += len(member)
            yield pd.DataFrame(rows, columns=["archive", "offset", "length", "record_id", "record_type"])

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    # A number of partitions is given, as Spark would else merge them: paths are short, files are not.
    archives.repartition(max(1, archives.count()), "path").mapInPandas(rewrite, INDEX).write.parquet(f"{target}/index")
    return spark.read.schema(INDEX).parquet(f"{target}/index")


def read_pages(index: DataFrame) -> DataFrame:
    """Payload facts of every indexed record, each read from its own gzip member.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``
    and ``html``, which revisits leave NULL. The digest of a response is taken
    from the payload read and must be the one that its header names.
    """

    def number(urn: str | None) -> int | None:
        return int(urn.strip("<>").rpartition(":")[2]) if urn else None

    def read(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for archive, members in frame.groupby("archive", sort=False):
                store, place = fs.FileSystem.from_uri(archive)
                with store.open_input_file(place) as file:
                    for offset, length in zip(members["offset"], members["length"], strict=True):
                        file.seek(offset)
                        member = gzip.GzipFile(fileobj=io.BytesIO(file.read(length)))
                        headers, _, content = next(read_records(member))
                        http, _, payload = content.partition(b"\r\n\r\n")
                        digest = headers["warc-payload-digest"].removeprefix("sha256:")
                        size = int(http.rpartition(b"Content-Length: ")[2])
                        response = headers["warc-type"] == "response"
                        if response and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
                            raise ValueError(f"record {headers['warc-record-id']} of {archive} is damaged")
                        html = payload.decode("utf-8") if response else None
                        rows.append((number(headers["warc-record-id"]), size, digest, headers["warc-type"], number(headers.get("warc-refers-to")), html))
            yield pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"]).astype({"refers_to": "Int64"})

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"
    # Members of an archive are read in their order, and archives by as many tasks as there are.
    archives = index.agg(F.count_distinct("archive")).first()[0]
    spread = index.repartition(max(1, archives), "archive").sortWithinPartitions("archive", "offset")
    return spread.mapInPandas(read, schema)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every row of ``pages`` under ``root`` and return what the archives hold."""
    folder = fresh_folder(spark, "warc")
    write_archives(read_texts(spark, root, "pages"), f"{folder}/streams")
    return read_pages(normalise(spark, f"{folder}/streams", f"{folder}/members")).drop("html")
