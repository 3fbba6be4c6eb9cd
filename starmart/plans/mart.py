"""The quarterly comparison mart: one focus country against the rest of the world."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import FOCUS_COUNTRY, REST_SCOPE, region_scope

MART_KEY = ["year", "quarter", "industry", "region_scope"]

# Log2 of the number of buckets of the distinct-count sketch. Small groups are
# kept as exact coupon lists; large ones have a relative standard error of
# about 1.04 / sqrt(2 ** 16) = 0.4%, far inside a 5% budget per group.
SKETCH_LG_K = 16


def mart_input(silver: DataFrame, focus: str = FOCUS_COUNTRY, rest: str = REST_SCOPE) -> DataFrame:
    """Dated rows with an industry, at the mart grain plus company and headcount."""
    d = F.col("date_layoffs")
    return silver.where(d.isNotNull() & F.col("industry_clean").isNotNull()).select(
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.col("industry_clean").alias("industry"),
        region_scope("country", focus, rest).alias("region_scope"),
        "company_name",
        F.coalesce(F.col("laid_off_count"), F.lit(0).cast("decimal(18,4)")).alias("laid_off"),
    )


def comparison_mart(silver: DataFrame, focus: str = FOCUS_COUNTRY, rest: str = REST_SCOPE) -> DataFrame:
    """Per year, quarter, industry and scope: exact distinct companies and total headcount.

    The year comes from the event date. Scope is the focus country for an exact
    match, the rest label otherwise (null country included). Repeated rows add
    to the headcount each time.
    """
    return (
        mart_input(silver, focus, rest)
        .groupBy(*MART_KEY)
        .agg(
            F.count_distinct("company_name").cast("long").alias("total_companies_impacted"),
            F.sum("laid_off").cast("decimal(28,4)").alias("total_layoffs"),
        )
    )


def approx_comparison_mart(silver: DataFrame, focus: str = FOCUS_COUNTRY, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """The mart with a sketch estimate of distinct companies: one shuffle of mergeable sketches.

    Each group keeps a HyperLogLog sketch instead of its set of names, so the
    partial aggregates stay a few kilobytes per group however many companies
    a group holds; headcount stays exact. Sketches skip empty text, so every
    name gets the same first character.
    """
    return (
        mart_input(silver, focus)
        .groupBy(*MART_KEY)
        .agg(
            F.hll_sketch_agg(F.concat(F.lit("="), "company_name"), lg_k).alias("_sketch"),
            F.sum("laid_off").cast("decimal(28,4)").alias("total_layoffs"),
        )
        .select(
            *MART_KEY,
            F.hll_sketch_estimate("_sketch").cast("double").alias("approx_companies"),
            "total_layoffs",
        )
    )


def _mart_sql(focus: str = FOCUS_COUNTRY) -> str:
    from starmart.plans.silver import SILVER_ROWS_SQL

    return f"""
SELECT CAST(year(date_layoffs) AS INTEGER) AS year, CAST(quarter(date_layoffs) AS INTEGER) AS quarter,
       industry_clean AS industry,
       CASE WHEN country = '{focus}' THEN '{focus}' ELSE '{REST_SCOPE}' END AS region_scope,
       CAST(count(DISTINCT company_name) AS BIGINT) AS total_companies_impacted,
       CAST(sum(coalesce(laid_off_count, 0)) AS DECIMAL(28,4)) AS total_layoffs
FROM ({SILVER_ROWS_SQL}) s
WHERE date_layoffs IS NOT NULL AND industry_clean IS NOT NULL
GROUP BY ALL"""


# Reference SQL (DuckDB dialect) for the comparison mart.
COMPARISON_MART_SQL = _mart_sql()
