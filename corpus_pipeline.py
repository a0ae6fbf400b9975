"""Clean a document table and pack what is left into training sequences.

Each stage takes all documents that the stage before it kept, and its result
is written before the next one starts, so a lost executor costs no more than
the work of one stage.

NULL and empty texts pass every stage and are packed as documents without words.
Rows that repeat an id and a text are near duplicates, so one of them stays. An
empty table gives an empty result. Columns other than ``doc_id`` and ``text`` come
back as they are, whatever their names, up to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocam.llm import decontamination, near_duplicates, packing, secret_scan, toxicity
from velocam.llm.documents import free_name, read_texts, small_batches
from velocam.llm.id_filter import only, without
from velocam.llm.tokens import vocabulary_file
from velocam.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely harmless than toxic, judged by what the labels teach."""
    small_batches(spark)
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = free_name(docs, "toxicity")
    return toxicity.with_toxicity(docs, model, score).where(F.col(score) < toxicity.THRESHOLD).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    small_batches(spark)
    groups = stored(near_duplicates.near_duplicates(docs).select("doc_id", "component_id"), "groups")
    dropped = groups.where("doc_id <> component_id").select("doc_id")
    # The document that stays can itself be in the table several times.
    repeated = groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = stored(repeated, "repeated")
    once = only(docs, repeated).dropDuplicates(["doc_id"]).select(*docs.columns)
    return without(docs, stored(dropped.union(repeated), "dropped")).union(once)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    small_batches(spark)
    found = decontamination.find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return without(docs, stored(found.where("contaminated").select("doc_id"), "dropped"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    small_batches(spark)
    return secret_scan.mask_secrets(docs, vocabulary_file())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in a sequence of 2048 tokens."""
    small_batches(spark)
    return packing.pack(packing.token_pieces(docs, vocabulary_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages in order to the table ``documents`` in ``sf_dir``."""
    docs = read_texts(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
