"""The corpus pipeline from end to end on a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_filters_redacts_and_encodes(spark, tmp_path):
    rng = random.Random(11)
    words = ["word%d" % i for i in range(300)]
    docs, labels = [], []
    for i in range(300):
        text = [rng.choice(words) for _ in range(60)]
        if i % 6 == 0:
            text[5:5] = ["zorgish", "vilenik"]  # invented insults
        docs.append((i, " ".join(text), "en", f"s{i % 3}", 0))
        labels.append((i, int(i % 6 == 0)))
    docs += [(400 + i, docs[1][1], "en", "s0", 0) for i in range(20)]  # copies of a clean document
    docs += [(500, None, None, None, None), (501, docs[2][1] + " password=abcdef123456", "en", "s1", 0)]  # a made-up credential
    folder = f"file://{tmp_path}"
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")

    kept = corpus_pipeline.drop_toxic(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert {r["doc_id"] for r in kept.select("doc_id").collect()} == {d[0] for d in docs if d[0] >= 300 or d[0] % 6}
    unique = corpus_pipeline.drop_near_duplicates(spark, kept, folder)
    assert not {r["doc_id"] for r in unique.select("doc_id").collect()} & set(range(400, 420))
    clean = corpus_pipeline.redact_credentials(spark, unique, folder)
    assert clean.where("text like '%abcdef123456%'").count() == 0 and clean.columns == kept.columns

    result = corpus_pipeline.run(spark, folder)
    assert 50 < result.count() < unique.count()
    assert result.where("n_tokens = 0 or n_tokens * 4 <> octet_length(ids)").count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark, tmp_path):
    texts = ["alpha beta gamma delta epsilon", "one two three four five six", "entirely other words stand here now"]
    rows = [(3, texts[0]), (1, texts[0]), (1, texts[0]), (1, texts[1]), (2, texts[1]), (None, texts[2]), (None, texts[2]), (None, texts[0])]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"file://{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"file://{tmp_path}/documents.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([(1, texts[0]), (1, texts[1]), (None, texts[2])], key=repr)
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0
