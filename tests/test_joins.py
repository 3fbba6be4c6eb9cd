"""Skew-aware left join against a plain left join."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.operators.joins import skew_aware_left_join
from tests.conftest import rows_of


def test_skew_aware_join_equals_plain_join(spark, capsys):
    # Made-up rows: key "hot" holds a third of them, some keys are null or unmatched.
    left = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 101 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 200).cast("string")))
        .alias("name"),
        (F.col("id") % 2).cast("string").alias("grp"),
        F.col("id").alias("v"),
    )
    right = spark.range(190).select(
        F.concat(F.lit("k"), F.col("id").cast("string")).alias("r_name"),
        (F.col("id") % 2).cast("string").alias("r_grp"),
        (F.col("id") * 10).alias("r_value"),
    ).unionByName(spark.createDataFrame([("hot", "0", -1), ("hot", "1", -2)], "r_name string, r_grp string, r_value long"))
    cond = (F.col("name") == F.col("r_name")) & (F.col("grp") == F.col("r_grp"))
    plain = left.join(right, cond, "left")
    split = skew_aware_left_join(left, right, ["name", "grp"], ["r_name", "r_grp"], max_broadcast_rows=10, hot_key_rows=300)
    assert rows_of(split) == rows_of(plain)
    small = skew_aware_left_join(left, right, ["name", "grp"], ["r_name", "r_grp"])
    assert rows_of(small) == rows_of(plain)
    capsys.readouterr()
    split.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan


def test_fact_is_the_same_when_dimensions_exceed_the_broadcast_bound(spark, sf_small, monkeypatch):
    from starmart import jobs
    from starmart.operators import joins
    from starmart.plans import star

    built = jobs.Star(spark, sf_small)
    want = rows_of(star.fact_rows(built.silver, built.company, built.industry, built.location, built.date))
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 5)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    got = rows_of(star.fact_rows(built.silver, built.company, built.industry, built.location, built.date))
    assert got == want


def test_null_safe_skew_aware_join_matches_nulls(spark):
    # Made-up rows: null keys on both sides must meet, and a hot key takes a third of the rows.
    left = spark.range(600).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("c"), (F.col("id") % 20).cast("string"))).alias("city"),
        F.col("id").alias("v"),
    )
    right = spark.createDataFrame(
        [("hot", 1.0), (None, 2.0)] + [(f"c{i}", float(i)) for i in range(15)], "r_city string, lat double"
    )
    plain = left.join(right, F.col("city").eqNullSafe(F.col("r_city")), "left")
    split = skew_aware_left_join(left, right, ["city"], ["r_city"], max_broadcast_rows=3, hot_key_rows=100, null_safe=True)
    assert rows_of(split) == rows_of(plain)


def test_hot_keys_are_counted_from_cheaper_rows(spark):
    # Made-up rows: a third of them share one key.
    keys = spark.range(300).select(F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("city"))
    right = spark.createDataFrame([("hot", 1), ("hot", 2), ("7", 3), ("8", 4)], "r_city string, place int")
    got = skew_aware_left_join(keys, right, ["city"], ["r_city"], max_broadcast_rows=1, hot_key_rows=50, keys_from=keys.select("city"))
    assert rows_of(got) == rows_of(keys.join(right, F.col("city") == F.col("r_city"), "left"))


def test_bronze_is_the_same_when_the_lookup_exceeds_the_broadcast_bound(spark, sf_small, monkeypatch):
    from starmart import jobs
    from starmart.operators import joins

    want = rows_of(jobs.ingest_bronze(spark, sf_small))
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 50)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    assert rows_of(jobs.ingest_bronze(spark, sf_small)) == want
