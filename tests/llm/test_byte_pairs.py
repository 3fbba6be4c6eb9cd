"""Encoding by byte ranks against the library that the rank files are made for."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from starmart.llm import byte_pairs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LETTERS = " \n\t'abcsdtrevm1290.,!?éüßΣ中🙂́      "
# Made-up texts: white space of all kinds, special-token strings, long words of one and of many letters.
TEXTS = [None, "", " ", "x" * 3000, "=" * 777, " " * 1501 + "a", "ab" * 400, "中文字" * 200, "a<|endoftext|> b", "don't 'S\n\n x\u0085y \x1c1²½", "same", "same"]


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def encoder(spark, ranks):
    return byte_pairs.ByteEncoder(spark, ranks)


def test_encoding_equals_library_and_decodes_back(spark, ranks, encoder):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choice(LETTERS) for _ in range(rng.randint(1, 300))) for _ in range(150)]
    texts += ["".join(rng.choice("etaoinshr") for _ in range(size)) for size in (199, 200, 201, 1000)]
    docs = spark.createDataFrame([(t, "junk") for t in texts], "text string, ids string").repartition(4)
    for learned in (False, True):
        if learned:
            encoder.learn(docs)
        rows = docs.select("text", encoder.encode(F.col("text")).alias("ids"))
        rows = rows.select("*", encoder.decode(F.col("ids")).alias("back"), encoder.pack(F.col("ids")).alias("packed")).collect()
        assert len(rows) == len(texts)
        for row in rows:
            assert row["ids"] == library.encode_ordinary(row["text"] or "")
            assert bytes(row["back"]).decode() == (row["text"] or "")
            assert bytes(row["packed"]) == b"".join(i.to_bytes(4, "little") for i in row["ids"])


def test_no_texts(spark, encoder):
    docs = spark.createDataFrame([], "text string")
    encoder.learn(docs)
    assert docs.select(encoder.encode(F.col("text"))).collect() == []


def test_release_gives_constants_back_and_keeps_built_rows(spark):
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b"abab": 257}
    encoder = byte_pairs.ByteEncoder(spark, ranks)
    docs = spark.createDataFrame([("ababab",)], "text string")
    encoder.learn(docs)
    names = list(encoder.variables)
    rows = docs.select(encoder.encode(F.col("text")).alias("ids")).select("ids", encoder.decode(F.col("ids")).alias("back"))
    encoder.release()
    assert [tuple(row) for row in rows.collect()] == [([257, 256], b"ababab")]
    assert names
    for name in names:
        with pytest.raises(AnalysisException):
            spark.sql(f"SELECT {name}")
