"""From raw documents to token ids: filter, deduplicate, redact, mix, encode.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables
that a stage learns from, and works on all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe, credentials, jobs, mixing, simhash, toxicity
from starmart.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents less likely than not to be toxic."""
    found = toxicity.fit_toxicity(docs, jobs.table(spark, folder, "labels"))(F.col("text"))
    return docs.where(found["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each near-duplicate group: that of the smallest id, a row without an id only if none has one.

    Rows are told apart by where they are stored, since ids may be missing or repeat.
    """
    numbered = docs.withColumn("_stored_at", F.monotonically_increasing_id())
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_stored_at")
    groups = simhash.near_duplicates(numbered.select(row.alias("doc_id"), "text"), shingle=3, distance=2)
    later = groups.where("doc_id <> component_id").select("doc_id._stored_at")
    return numbered.join(later, "_stored_at", "left_anti").select(*docs.columns)


def redact_credentials(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials replaced by a marker."""
    return credentials.redact(docs)


def draw_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn so that tokens follow the target shares of source, language and form."""
    mixed = mixing.mix(docs, mixing.writing_form(F.col("text")), jobs.LANGUAGE_SHARES, jobs.FORM_SHARES)
    return mixed.where("mix.drawn").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, packed as little-endian unsigned 32-bit integers."""
    ids = bpe.encoded(spark, F.col("text"), jobs.tokenizer_path("byte_bpe_50k.json"))
    return docs.select("doc_id", "lang", "source", ids.alias("ids")).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("credentials", redact_credentials),
    ("mixing", draw_mix),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``, each written before the next reads it."""
    docs = jobs.table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), "corpus")
    return docs
