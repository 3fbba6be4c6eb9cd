"""Field and number parsing, CSV round trips and sketches on made-up odd values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.functions import parse_number
from starmart.operators import joins
from starmart.plans import mart
from starmart.sources.files import export_csv, read_csv


def test_only_decimal_numbers_are_numbers(spark):
    texts = {"12": 12.0, " \t-1.5e2": -150.0, ".5": 0.5, "7.": 7.0, "12d": None, "0x1p3": None, "inf": None, "NaN": None, "1,200": None, "": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_number("t").alias("n")).collect()
    assert {r["t"]: r["n"] for r in rows} == texts


def test_csv_keeps_nulls_empty_text_and_line_breaks(spark, tmp_path):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, 'two\nlines, "quoted"'), (4, " a ")], "id int, text string")
    export_csv(rows, f"file://{tmp_path}/out")
    assert sorted(read_csv(spark, f"file://{tmp_path}/out", rows.schema).collect()) == sorted(rows.collect())


def test_sketch_counts_an_empty_name(spark):
    silver = spark.createDataFrame([("", "A"), ("x", "A"), (None, "A")], "company_name string, industry_clean string").select(
        "*", F.to_date(F.lit("2024-01-01")).alias("date_layoffs"), F.lit("X").alias("country"), F.lit(1).cast("decimal(18,4)").alias("laid_off_count"))
    assert mart.approx_comparison_mart(silver).first()["approx_companies"] == pytest.approx(2)


def test_streams_join_sides_above_the_broadcast_bound(spark, tmp_path):
    left = spark.createDataFrame([(i % 5, i) for i in range(50)], "k int, v int")
    left.write.parquet(f"file://{tmp_path}/in")
    right = spark.createDataFrame([(i, i * 10) for i in range(4)], "r_k int, w int")
    stream = spark.readStream.schema(left.schema).parquet(f"file://{tmp_path}/in")
    joined = joins.skew_aware_left_join(stream, right, ["k"], ["r_k"], max_broadcast_rows=2)
    query = joined.writeStream.format("memory").queryName("joined_stream").trigger(availableNow=True).start()
    query.awaitTermination()
    want = joins.skew_aware_left_join(left, right, ["k"], ["r_k"], max_broadcast_rows=2, hot_key_rows=5)
    assert sorted(spark.table("joined_stream").collect(), key=str) == sorted(want.collect(), key=str)
