"""Published queries of this package: each takes ``(spark, folder)`` and returns a DataFrame.

They read whole tables from the folder, run one operator with production
settings and state its result as ids, counts and digests that are easy to
compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe, byte_pairs, credentials, fill_in_middle, mixing, page_text, phrases, repeats, simhash, top_scores, toxicity, vector_groups

#: Longest text, in tokens, that fits one training sequence.
SEQUENCE_TOKENS = 2048


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credential spans of every document: counts of the strong kinds, their digest, and all spans."""
    found = credentials.find_credentials(table(spark, folder, "documents"))
    strong = F.filter("spans", lambda s: s["strong"])

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind):
        return F.size(F.filter(strong, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [counted(kind) for kind, *_ in credentials.STRONG]
    return found.select("doc_id", *counts, F.sha2(written(strong), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its near-duplicate group."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, distance=2)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    docs = table(spark, folder, "documents")
    counted = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        bpe.token_count(spark, F.col("text"), tokenizer_path("word_bpe_49k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def encoded_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    path = tokenizer_path("byte_bpe_50k.json")
    ids = table(spark, folder, "documents").select("doc_id", bpe.encoded(spark, F.col("text"), path).alias("ids"))
    return ids.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decoded(spark, F.col("ids"), path), 256).alias("decoded_sha256"))


#: Target shares of tokens; what is named nowhere shares the rest.
LANGUAGE_SHARES = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.1}
FORM_SHARES = {"article": 0.55, "long form": 0.3, "note": 0.1, "list": 0.03}


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth."""
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    found = toxicity.fit_toxicity(docs, labels.where(~held_out))(F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.examples", "found.terms")


def mixed_sample(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is to enter the training mix, and whether it does."""
    mixed = mixing.mix(table(spark, folder, "documents"), mixing.writing_form(F.col("text")), LANGUAGE_SHARES, FORM_SHARES)
    return mixed.select("doc_id", "mix.*")


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.9 or more."""
    return vector_groups.group_vectors(table(spark, folder, "embeddings"), least=0.9)


def highest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    return top_scores.top_scores(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, folder, "pages").select("page_id", "url", page_text.page_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes or more that came before."""
    cleaned = repeats.remove_repeats(table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document by a file of byte ranks, and the bytes they decode to, as digests."""
    docs = table(spark, folder, "documents")
    encoder = byte_pairs.ByteEncoder(spark, byte_pairs.read_ranks(tokenizer_path("byte_bpe_50k.tiktoken")))
    encoder.learn(docs)
    ids = docs.select("doc_id", encoder.encode(F.col("text")).alias("ids"))
    digests = ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(encoder.pack(F.col("ids")), 256).alias("ids_sha256"),
                         F.sha2(encoder.decode(F.col("ids")), 256).alias("decoded_sha256"))
    encoder.release()
    return digests


def filled_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged for fill-in-the-middle training, and that its text can be restored."""
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    made = docs.select("doc_id", fill_in_middle.rearranged(F.col("text"), F.concat(F.lit("1:"), F.col("doc_id").cast("string"))).alias("made"))
    made = made.select("doc_id", "made.*")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of every language whose words most often come together."""
    return phrases.collocations(table(spark, folder, "documents"), least=30, longest=4, top=2000)
