"""The bronze-to-mart build against an independent SQL statement of each table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import bronze, mart, star
from tests.conftest import assert_same_rows, rows_of

FOLDERS = ["sf_small", "sf_odd"]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def test_bronze_matches_sql(spark, folder):
    assert_same_rows(jobs.ingest_bronze(spark, folder), bronze.BRONZE_ROWS_SQL, folder)


LABELS = {  # raw industry and stage, and what they become
    "industry": {"Finance": "Fintech", "consumer FINANCE": "Fintech", "Fintech": "Fintech", "fintech": "fintech",
                 "Financial Services": "Financial Services", "Transportion": "Transportation", "Transportation": "Transportation",
                 "Logistic": "Logistic", " Retail": " Retail", None: None},
    "stage": {"Seed": "Early Stage", "Series A": "Early Stage", "Series B": "Growth Stage", "Series D": "Growth Stage",
              "Series E": "Late Stage", "Series J": "Late Stage"},
}


def test_silver_recodes_labels(spark, folder):
    stored = jobs.silver_standardized(spark, folder)
    assert spark.table("silver.layoffs_standardized").count() == stored.count() == jobs.bronze_rows(spark, folder).count()
    for raw, new, known in (("industry", "industry_clean", LABELS["industry"]), ("funding_stage", "stage_group", LABELS["stage"])):
        found = {r[0]: r[1] for r in stored.select(raw, new).distinct().collect()}
        assert {k: found[k] for k in known if k in found} == {k: v for k, v in known.items() if k in found}


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.dim_company, star.DIM_COMPANY_SQL),
        (jobs.dim_industry, star.DIM_INDUSTRY_SQL),
        (jobs.dim_location, star.DIM_LOCATION_SQL),
        (jobs.dim_date, star.DIM_DATE_SQL),
        (jobs.comparison_mart, mart.COMPARISON_MART_SQL),
        (jobs.map_extract, star.MAP_EXTRACT_SQL),
    ],
)
def test_tables_match_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), sql, folder)


def test_fact_matches_sql_and_ids_are_dense(spark, folder):
    fact = jobs.fact_layoffs(spark, folder)
    assert_same_rows(fact.drop("fact_id"), star.FACT_ROWS_SQL, folder)
    ids = sorted(r[0] for r in fact.select("fact_id").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_fact_ids_repeat_across_runs(spark, sf_small):
    first = rows_of(jobs.fact_layoffs(spark, sf_small))
    second = rows_of(jobs.fact_layoffs(spark, sf_small))
    assert first == second


def test_mart_total_equals_included_rows(spark, sf_small):
    s = jobs.silver_standardized(spark, sf_small)
    included = s.where(F.col("date_layoffs").isNotNull() & F.col("industry_clean").isNotNull())
    want = included.agg(F.sum(F.coalesce("laid_off_count", F.lit(0)))).first()[0]
    got = mart.comparison_mart(s).agg(F.sum("total_layoffs")).first()[0]
    assert got == want
