"""Quality checks must be seen failing; keys must be dense under any partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.keys import dense_key, extend_keys
from starmart.plans import audits, star
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def built(spark, sf_small):
    return jobs.Star(spark, sf_small)


def _failures(report):
    return {r["check_name"]: r["failures"] for r in report.collect()}


def test_suite_reports_24_checks(spark, built):
    from starmart.plans.mart import comparison_mart

    report = audits.quality_suite(built.fact, built.company, built.industry, built.location, built.date,
                                  comparison_mart(built.silver))
    rows = report.collect()
    assert len(rows) == 24
    for r in rows:
        assert r["should_warn"] == r["should_error"] == (r["failures"] != 0)
    failing = {name for name, n in _failures(report).items() if n}
    assert failing <= {"not_null_fact_layoffs_company_id", "not_null_fact_layoffs_industry_id", "assert_valid_coordinates"}
    nulls = built.fact.where(F.col("company_id").isNull()).count()
    assert _failures(report)["not_null_fact_layoffs_company_id"] == nulls


def test_unique_and_relationship_checks_fail_on_broken_star(spark, built):
    from starmart.plans.mart import comparison_mart

    dup_company = built.company.unionByName(built.company.limit(2))
    first_industry = built.industry.agg(F.min("industry_id")).first()[0]
    fewer_industries = built.industry.where(F.col("industry_id") != first_industry)
    report = _failures(audits.quality_suite(built.fact, dup_company, fewer_industries, built.location, built.date,
                                            comparison_mart(built.silver)))
    assert report["unique_dim_company_company_id"] == 2
    orphans = built.fact.where(F.col("industry_id") == first_industry).count()
    assert orphans > 0 and report["relationships_fact_layoffs_industry_id"] == orphans
    listed = audits.orphan_fact_keys(built.fact, built.company, fewer_industries, built.location, built.date)
    assert listed.where(F.col("key_name") == "industry_id").count() == orphans


def test_unresolved_keys_match_not_null_counts(spark, built):
    rows = audits.unresolved_fact_keys(built.fact)
    counts = {r[0]: r[1] for r in rows.groupBy("missing_key").count().collect()}
    assert counts.get("company_id", 0) == built.fact.where(F.col("company_id").isNull()).count()
    assert counts.get("industry_id", 0) == built.fact.where(F.col("industry_id").isNull()).count()


def test_parity_and_fanout_report_agree(spark, sf_small, built):
    parity = jobs.row_parity(spark, sf_small).first()
    extra = audits.location_fanout_report(built.silver, built.location).agg(F.sum("extra_fact_rows")).first()[0] or 0
    assert parity["fact_rows"] - built.silver.count() == extra
    assert parity["parity"] == (parity["bronze_rows"] == parity["fact_rows"])


@pytest.mark.parametrize("parts", [1, 3, 8, 17])
def test_dense_key_equals_global_row_number(spark, sf_small, parts):
    silver = jobs.silver_standardized(spark, sf_small)
    members = silver.select("location_hq", "country").distinct()
    keyed = dense_key(members, "k", order_by=["location_hq", "country"], num_partitions=parts)
    got = sorted((r["k"], r["location_hq"], r["country"]) for r in keyed.collect())
    # Reference numbering: Python sorts by code point, nulls last.
    ordered = sorted(members.collect(), key=lambda r: tuple((v is None, v or "") for v in r))
    want = [(i + 1, r[0], r[1]) for i, r in enumerate(ordered)]
    assert got == want


def test_unordered_dense_key_numbers_rows_where_they_lie(spark, built):
    # Made-up rows: a third of them identical copies.
    df = spark.range(300).select((F.col("id") % 3 == 0).cast("int").alias("a")).repartition(7)
    keyed = dense_key(df, "k")
    assert sorted(r["k"] for r in keyed.collect()) == list(range(1, 301))


def test_fact_ids_follow_source_positions_under_any_partitioning(spark, built):
    a = rows_of(star.fact_layoffs(built.silver, built.company, built.industry, built.location, built.date,
                                  num_partitions=3, silver_is_stored=True))
    b = rows_of(star.fact_layoffs(built.silver, built.company, built.industry, built.location, built.date,
                                  num_partitions=11, silver_is_stored=True))
    c = rows_of(built.fact)
    assert a == b == c


def test_fact_ids_run_on_over_blocks_of_rows_without_a_staged_copy(spark, built, monkeypatch):
    monkeypatch.setattr(star, "NUMBERED_ROWS", 7, raising=False)
    fact = star.fact_layoffs(built.silver, built.company, built.industry, built.location, built.date, num_partitions=3, silver_is_stored=True)
    assert set(built.silver.inputFiles()) <= set(fact.inputFiles())
    assert rows_of(fact) == rows_of(built.fact)


def test_members_to_be_keyed_are_computed_once(spark):
    # Made-up members, which come from no file.
    members = spark.range(50).select((F.col("id") % 9).alias("a")).distinct()
    keyed = dense_key(members, "k", order_by=["a"])
    assert keyed.inputFiles()
    assert sorted(tuple(r) for r in keyed.collect()) == [(i + 1, i) for i in range(9)]


def test_extend_keys_numbers_new_members_after_the_largest(spark):
    # Made-up members.
    old = spark.createDataFrame([(1, "b"), (2, "d")], "id long, name string")
    new = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "name string")
    got = sorted(tuple(r) for r in extend_keys(old, new, "id", ["name"]).collect())
    assert got == [(1, "b"), (2, "d"), (3, "a"), (4, "c"), (5, None)]
