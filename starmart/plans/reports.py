"""Analytical reports over silver and the comparison mart.

Reports that read the mart take the stored, pre-aggregated table, so they
scan hundreds of rows however large the event history grows. Reports over
silver aggregate with partial (map-side) aggregation first, so a company or
country holding a large share of all rows is collapsed before any shuffle.
Windows run only over already-aggregated, bounded inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import FOCUS_COUNTRY, REST_SCOPE, region_scope, size_bucket
from starmart.plans.star import decimal_coordinate, location_members

def _laid_off() -> Column:
    """Headcount with a missing value counted as zero."""
    return F.coalesce(F.col("laid_off_count"), F.lit(0).cast("decimal(18,4)"))


def _quarter_index(year: str = "year", quarter: str = "quarter") -> Column:
    return F.col(year) * 4 + F.col(quarter)


# ---------------------------------------------------------------- mart reports


def mart_slice(mart: DataFrame, year: int = 2023, scope: str = FOCUS_COUNTRY, industry: str = "Fintech") -> DataFrame:
    """One sector's quarters for one year and scope, in quarter order."""
    return mart.where(
        (F.col("year") == year) & (F.col("region_scope") == scope) & (F.col("industry") == industry)
    ).orderBy("quarter")


def sector_comparison(mart: DataFrame, year: int = 2023) -> DataFrame:
    """Per industry and scope of one year: summed quarterly company counts and headcount.

    A company hit in two quarters counts twice in ``companies``: the measure
    sums stored quarterly distinct counts.
    """
    return (
        mart.where(F.col("year") == year)
        .groupBy("industry", "region_scope")
        .agg(
            F.sum("total_companies_impacted").cast("long").alias("companies"),
            F.sum("total_layoffs").cast("decimal(38,4)").alias("layoffs"),
        )
        .orderBy(F.col("layoffs").desc_nulls_last(), "industry", "region_scope")
    )


def sector_concentration(mart: DataFrame) -> DataFrame:
    """Number of distinct sectors hit per scope over the whole period."""
    return mart.groupBy("region_scope").agg(F.count_distinct("industry").cast("long").alias("sectors"))


def focus_ratio(mart: DataFrame, focus: str = FOCUS_COUNTRY, rest: str = REST_SCOPE) -> DataFrame:
    """Focus headcount divided by the rest's headcount per sector and quarter (null when the rest is 0)."""
    zero = F.lit(0).cast("decimal(28,4)")

    def by_scope(scope: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("region_scope") == scope, F.col("total_layoffs"))), zero)

    out = mart.groupBy("year", "quarter", "industry").agg(
        by_scope(focus).cast("decimal(28,4)").alias("focus_layoffs"),
        by_scope(rest).cast("decimal(28,4)").alias("rest_layoffs"),
    )
    ratio = F.when(
        F.col("rest_layoffs") != 0, F.col("focus_layoffs").cast("double") / F.col("rest_layoffs").cast("double")
    )
    return out.withColumn("ratio", ratio)


def onset_lag(mart: DataFrame, focus: str = FOCUS_COUNTRY, rest: str = REST_SCOPE) -> DataFrame:
    """Quarters from the rest's first layoffs in a sector to the focus country's first."""
    def first(scope: str) -> Column:
        return F.min(F.when(F.col("region_scope") == scope, F.struct(F.col("year"), F.col("quarter"))))

    firsts = mart.groupBy("industry").agg(first(rest).alias("r"), first(focus).alias("f"))
    return firsts.where(F.col("r").isNotNull() & F.col("f").isNotNull()).select(
        "industry",
        F.col("r.year").alias("rest_year"),
        F.col("r.quarter").alias("rest_quarter"),
        F.col("f.year").alias("focus_year"),
        F.col("f.quarter").alias("focus_quarter"),
        ((F.col("f.year") * 4 + F.col("f.quarter")) - (F.col("r.year") * 4 + F.col("r.quarter")))
        .cast("int")
        .alias("lag_quarters"),
    )


def _scope_quarters(mart: DataFrame) -> DataFrame:
    return mart.groupBy("region_scope", "year", "quarter").agg(
        F.sum("total_layoffs").cast("decimal(38,4)").alias("total_layoffs")
    )


def quarter_over_quarter_change(mart: DataFrame) -> DataFrame:
    """Per scope and quarter: headcount and its change from the immediately preceding calendar quarter."""
    per = _scope_quarters(mart).withColumn("_q", _quarter_index())
    prev = per.select(
        "region_scope", (F.col("_q") + 1).alias("_q"), F.col("total_layoffs").alias("previous_layoffs")
    )
    return per.join(prev, ["region_scope", "_q"], "left").select(
        "region_scope",
        "year",
        "quarter",
        "total_layoffs",
        "previous_layoffs",
        (F.col("total_layoffs") - F.col("previous_layoffs")).cast("decimal(38,4)").alias("change"),
    )


def cumulative_layoffs_by_scope(mart: DataFrame) -> DataFrame:
    """Running headcount per scope, quarter by quarter (windows over a few dozen rows per scope)."""
    per = _scope_quarters(mart)
    w = Window.partitionBy("region_scope").orderBy("year", "quarter").rowsBetween(Window.unboundedPreceding, 0)
    return per.select(
        "region_scope",
        "year",
        "quarter",
        F.col("total_layoffs").alias("quarter_layoffs"),
        F.sum("total_layoffs").over(w).cast("decimal(38,4)").alias("cumulative_layoffs"),
    )


def top_industries_per_quarter(mart: DataFrame, top: int = 3) -> DataFrame:
    """Industries ranked in the top ``top`` per quarter by headcount over both scopes, ties kept."""
    per = mart.groupBy("year", "quarter", "industry").agg(
        F.sum("total_layoffs").cast("decimal(38,4)").alias("total_layoffs")
    )
    w = Window.partitionBy("year", "quarter").orderBy(F.col("total_layoffs").desc())
    return per.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= top)


# ---------------------------------------------------------------- silver reports


def top_events(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest single events with company, industry and year; ties broken by name.

    Events lacking a company, industry or date are left out. An event whose
    place is listed several times counts once for each, as in the fact table;
    only the ``k`` leading events are looked up for that, so the star is not needed.
    """
    place = [F.col("location_hq").alias("city"), "country", decimal_coordinate("latitude").alias("latitude"),
             decimal_coordinate("longitude").alias("longitude")]
    order = [F.col("total_laid_off").desc(), "company_name", "industry_name", "year"]
    leading = silver.where("company_name is not null and industry_clean is not null and date_layoffs is not null").select(
        "company_name",
        F.coalesce("laid_off_count", F.lit(0).cast("decimal(18,4)")).alias("total_laid_off"),
        F.col("industry_clean").alias("industry_name"),
        F.year("date_layoffs").alias("year"),
        F.struct(*place).alias("place"),
    ).orderBy(*order).limit(k)
    places = location_members(silver).select(F.struct("city", "country", "latitude", "longitude").alias("place"), "continent")
    wanted = F.broadcast(leading.select("place").distinct())
    listed = places.join(wanted, "place", "left_semi").distinct().groupBy("place").count()
    # A place with a missing part matches nothing in the fact table and so counts once.
    whole = F.col("place.country").isNotNull() & F.col("place.latitude").isNotNull() & F.col("place.longitude").isNotNull()
    times = F.when(whole, F.coalesce("count", F.lit(1))).otherwise(1).cast("int")
    repeated = leading.join(F.broadcast(listed), "place", "left").withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times)))
    return _positions(repeated.select("company_name", "total_laid_off", "industry_name", "year"), order, k)


def _positions(df: DataFrame, order: list, k: int) -> DataFrame:
    """First ``k`` rows under ``order`` with their 1-based position."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("position"), *df.columns)


def top_companies_by_total(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` companies with the largest total headcount over all their events."""
    totals = (
        silver.where(F.col("company_name").isNotNull())
        .groupBy("company_name")
        .agg(
            F.sum(_laid_off()).cast("decimal(28,4)").alias("total_laid_off"),
            F.count(F.lit(1)).alias("events"),
        )
    )
    return _positions(totals, [F.col("total_laid_off").desc(), "company_name"], k)


def yearly_scope_totals(silver: DataFrame, focus: str = FOCUS_COUNTRY) -> DataFrame:
    """Per year and scope: events, distinct companies over the whole year, headcount."""
    d = F.col("date_layoffs")
    return (
        silver.where(d.isNotNull())
        .groupBy(F.year(d).alias("year"), region_scope("country", focus).alias("region_scope"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("company_name").cast("long").alias("companies"),
            F.sum(_laid_off()).cast("decimal(28,4)").alias("total_layoffs"),
        )
    )


def country_quarter_layoffs(silver: DataFrame) -> DataFrame:
    """Per country and calendar quarter: events, distinct companies, headcount."""
    d = F.col("date_layoffs")
    return (
        silver.where(d.isNotNull())
        .groupBy("country", F.year(d).alias("year"), F.quarter(d).alias("quarter"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("company_name").cast("long").alias("companies"),
            F.sum(_laid_off()).cast("decimal(28,4)").alias("total_layoffs"),
        )
    )


def company_layoff_history(silver: DataFrame) -> DataFrame:
    """Per company: events, headcount, first and last dates, largest percentage, stage groups."""
    return (
        silver.where(F.col("company_name").isNotNull())
        .groupBy("company_name")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.sum(_laid_off()).cast("decimal(28,4)").alias("total_laid_off"),
            F.min("date_layoffs").alias("first_date"),
            F.max("date_layoffs").alias("last_date"),
            F.max("layoff_percentage").alias("max_percentage"),
            F.count_distinct("stage_group").cast("long").alias("stage_groups"),
        )
    )


def repeat_layoff_companies(silver: DataFrame, min_quarters: int = 2) -> DataFrame:
    """Companies with layoffs in at least ``min_quarters`` distinct quarters, with the first and last."""
    d = F.col("date_layoffs")
    q = F.struct(F.year(d).alias("y"), F.quarter(d).alias("q"))
    per = (
        silver.where(F.col("company_name").isNotNull() & d.isNotNull())
        .groupBy("company_name")
        .agg(F.count_distinct(q).cast("long").alias("quarters"), F.min(q).alias("first"), F.max(q).alias("last"))
    )
    return per.where(F.col("quarters") >= min_quarters).select(
        "company_name",
        "quarters",
        F.col("first.y").alias("first_year"),
        F.col("first.q").alias("first_quarter"),
        F.col("last.y").alias("last_year"),
        F.col("last.q").alias("last_quarter"),
    )


def industry_stage_matrix(silver: DataFrame) -> DataFrame:
    """Recoded industry by stage group: events, distinct companies, headcount."""
    return silver.groupBy("industry_clean", "stage_group").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("company_name").cast("long").alias("companies"),
        F.sum(_laid_off()).cast("decimal(28,4)").alias("total_layoffs"),
    )


def city_hotspots(silver: DataFrame) -> DataFrame:
    """Per city and country: events, companies, headcount and distinct coordinate pairs."""
    return (
        silver.where(F.col("location_hq").isNotNull())
        .groupBy(F.col("location_hq").alias("city"), "country")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("company_name").cast("long").alias("companies"),
            F.sum(_laid_off()).cast("decimal(28,4)").alias("total_layoffs"),
            F.count_distinct("latitude", "longitude").cast("long").alias("coordinate_pairs"),
        )
    )


def country_rank_per_year(silver: DataFrame) -> DataFrame:
    """Countries ranked by headcount within each year (rank = 1 + countries strictly larger)."""
    d = F.col("date_layoffs")
    per = (
        silver.where(d.isNotNull() & F.col("country").isNotNull())
        .groupBy(F.year(d).alias("year"), "country")
        .agg(F.sum(_laid_off()).cast("decimal(28,4)").alias("total_layoffs"))
    )
    w = Window.partitionBy("year").orderBy(F.col("total_layoffs").desc())
    return per.withColumn("rank", F.rank().over(w).cast("int"))


def largest_event_per_company(silver: DataFrame) -> DataFrame:
    """Each company's largest event and the earliest date it reached that size.

    One aggregate: the maximum of (headcount, minus day number) picks the
    largest headcount and, among its rows, the earliest date; undated rows
    lose to dated ones.
    """
    best = F.max(
        F.when(
            F.col("laid_off_count").isNotNull(),
            F.struct(F.col("laid_off_count").alias("n"), (-F.unix_date("date_layoffs")).alias("neg_day")),
        )
    )
    per = silver.where(F.col("company_name").isNotNull()).groupBy("company_name").agg(best.alias("b"))
    return per.select(
        "company_name",
        F.col("b.n").alias("max_laid_off"),
        F.date_from_unix_date(-F.col("b.neg_day")).alias("date_of_max"),
    )


def funding_by_stage(silver: DataFrame) -> DataFrame:
    """Per stage group: events, companies, funds, headcount and headcount per million raised."""
    per = silver.groupBy("stage_group").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("company_name").cast("long").alias("companies"),
        F.sum("funds_raised_mil").cast("decimal(28,4)").alias("total_funds"),
        F.sum(_laid_off()).cast("decimal(28,4)").alias("total_layoffs"),
    )
    ratio = F.when(
        F.col("total_funds") != 0, F.col("total_layoffs").cast("double") / F.col("total_funds").cast("double")
    )
    return per.withColumn("layoffs_per_million", ratio)


def layoff_size_buckets(silver: DataFrame, focus: str = FOCUS_COUNTRY) -> DataFrame:
    """Events per scope and fixed headcount bucket."""
    return silver.groupBy(
        region_scope("country", focus).alias("region_scope"), size_bucket("laid_off_count").alias("size_bucket")
    ).agg(F.count(F.lit(1)).alias("events"))


def split_company_keys(company: DataFrame) -> DataFrame:
    """Companies carried under several company keys because their stage group changed.

    The company dimension's grain is (name, stage group), so a company that
    moved from one funding stage group to another has one key per group;
    analysts counting companies by key should know which ones. The groups of
    one company are at most the six stage groups, so listing them is bounded.
    """
    return (
        company.groupBy("company_name")
        .agg(
            F.count(F.lit(1)).alias("keys"),
            F.array_sort(F.collect_list("stage_group")).alias("stage_groups"),
            F.min("company_id").alias("first_key"),
            F.max("company_id").alias("last_key"),
        )
        .where(F.col("keys") > 1)
    )


def monthly_layoff_trend(silver: DataFrame, focus: str = FOCUS_COUNTRY) -> DataFrame:
    """Per calendar month and scope: events, distinct companies and headcount."""
    d = F.col("date_layoffs")
    return (
        silver.where(d.isNotNull())
        .groupBy(
            F.year(d).alias("year"), F.month(d).alias("month"), region_scope("country", focus).alias("region_scope")
        )
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("company_name").cast("long").alias("companies"),
            F.sum(_laid_off()).cast("decimal(28,4)").alias("total_layoffs"),
        )
    )


APPROX_ACCURACY = 10000


def approx_layoff_quantiles(silver: DataFrame, focus: str = FOCUS_COUNTRY, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of event size per industry and scope.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so
    a hot group costs a bounded sketch, not a sort of its rows.
    """
    q = F.percentile_approx(F.col("laid_off_count").cast("double"), [0.5, 0.9], accuracy)
    per = (
        silver.where(F.col("industry_clean").isNotNull() & F.col("laid_off_count").isNotNull())
        .groupBy(F.col("industry_clean").alias("industry"), region_scope("country", focus).alias("region_scope"))
        .agg(F.count(F.lit(1)).alias("events"), q.alias("q"))
    )
    return per.select("industry", "region_scope", "events", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the same reports over the source tables, used by tests.


def _reference_sql() -> dict[str, str]:
    from starmart.plans.mart import COMPARISON_MART_SQL
    from starmart.plans.silver import SILVER_ROWS_SQL
    from starmart.plans.star import DIM_COMPANY_SQL, DIM_DATE_SQL, DIM_INDUSTRY_SQL, FACT_ROWS_SQL

    mart = f"({COMPARISON_MART_SQL})"
    silver = f"({SILVER_ROWS_SQL})"
    lo = "coalesce(laid_off_count, 0)"
    scope = "CASE WHEN country = 'Indonesia' THEN 'Indonesia' ELSE 'Global' END"
    scope_q = f"""SELECT region_scope, year, quarter, CAST(sum(total_layoffs) AS DECIMAL(38,4)) AS total_layoffs
                  FROM {mart} m GROUP BY ALL"""
    fact_named = f"""
SELECT c.company_name, f.total_laid_off, i.industry_name, d.year
FROM ({FACT_ROWS_SQL}) f
JOIN ({DIM_COMPANY_SQL}) c USING (company_id)
JOIN ({DIM_INDUSTRY_SQL}) i USING (industry_id)
JOIN ({DIM_DATE_SQL}) d USING (date_id)"""
    return {
        "split_company_keys": f"""
SELECT company_name, count(*) AS keys, list_sort(list(stage_group)) AS stage_groups,
       min(company_id) AS first_key, max(company_id) AS last_key
FROM ({DIM_COMPANY_SQL}) c GROUP BY ALL HAVING count(*) > 1""",
        "monthly_layoff_trend": f"""
SELECT CAST(year(date_layoffs) AS INTEGER) AS year, CAST(month(date_layoffs) AS INTEGER) AS month,
       {scope} AS region_scope, count(*) AS events, count(DISTINCT company_name) AS companies,
       CAST(sum({lo}) AS DECIMAL(28,4)) AS total_layoffs
FROM {silver} s WHERE date_layoffs IS NOT NULL GROUP BY ALL""",
        "mart_slice": f"SELECT * FROM {mart} m WHERE year = 2023 AND region_scope = 'Indonesia' AND industry = 'Fintech'",
        "sector_comparison": f"""
SELECT industry, region_scope, CAST(sum(total_companies_impacted) AS BIGINT) AS companies,
       CAST(sum(total_layoffs) AS DECIMAL(38,4)) AS layoffs
FROM {mart} m WHERE year = 2023 GROUP BY ALL""",
        "sector_concentration": f"""
SELECT region_scope, CAST(count(DISTINCT industry) AS BIGINT) AS sectors FROM {mart} m GROUP BY ALL""",
        "focus_ratio": f"""
SELECT year, quarter, industry, focus_layoffs, rest_layoffs,
       CASE WHEN rest_layoffs <> 0 THEN CAST(focus_layoffs AS DOUBLE) / CAST(rest_layoffs AS DOUBLE) END AS ratio
FROM (SELECT year, quarter, industry,
             CAST(coalesce(sum(total_layoffs) FILTER (WHERE region_scope = 'Indonesia'), 0) AS DECIMAL(28,4)) AS focus_layoffs,
             CAST(coalesce(sum(total_layoffs) FILTER (WHERE region_scope = 'Global'), 0) AS DECIMAL(28,4)) AS rest_layoffs
      FROM {mart} m GROUP BY ALL) t""",
        "onset_lag": f"""
SELECT industry, r.year AS rest_year, r.quarter AS rest_quarter, f.year AS focus_year, f.quarter AS focus_quarter,
       CAST((f.year * 4 + f.quarter) - (r.year * 4 + r.quarter) AS INTEGER) AS lag_quarters
FROM (SELECT industry, min({{'year': year, 'quarter': quarter}}) AS r FROM {mart} m WHERE region_scope = 'Global' GROUP BY ALL) a
JOIN (SELECT industry, min({{'year': year, 'quarter': quarter}}) AS f FROM {mart} m WHERE region_scope = 'Indonesia' GROUP BY ALL) b
USING (industry)""",
        "quarter_over_quarter_change": f"""
SELECT a.region_scope, a.year, a.quarter, a.total_layoffs, b.total_layoffs AS previous_layoffs,
       CAST(a.total_layoffs - b.total_layoffs AS DECIMAL(38,4)) AS change
FROM ({scope_q}) a LEFT JOIN ({scope_q}) b
  ON a.region_scope = b.region_scope AND a.year * 4 + a.quarter - 1 = b.year * 4 + b.quarter""",
        "cumulative_layoffs_by_scope": f"""
SELECT region_scope, year, quarter, total_layoffs AS quarter_layoffs,
       CAST(sum(total_layoffs) OVER (PARTITION BY region_scope ORDER BY year, quarter
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS cumulative_layoffs
FROM ({scope_q}) s""",
        "top_industries_per_quarter": f"""
SELECT * FROM (
  SELECT year, quarter, industry, total_layoffs,
         CAST(rank() OVER (PARTITION BY year, quarter ORDER BY total_layoffs DESC) AS INTEGER) AS rank
  FROM (SELECT year, quarter, industry, CAST(sum(total_layoffs) AS DECIMAL(38,4)) AS total_layoffs
        FROM {mart} m GROUP BY ALL) t) r
WHERE rank <= 3""",
        "top_events": f"""
SELECT CAST(row_number() OVER (ORDER BY total_laid_off DESC, company_name, industry_name, year) AS INTEGER) AS position,
       company_name, total_laid_off, industry_name, year
FROM ({fact_named}) t
ORDER BY total_laid_off DESC, company_name, industry_name, year LIMIT 10""",
        "top_companies_by_total": f"""
SELECT CAST(row_number() OVER (ORDER BY total_laid_off DESC, company_name) AS INTEGER) AS position, *
FROM (SELECT company_name, CAST(sum({lo}) AS DECIMAL(28,4)) AS total_laid_off, count(*) AS events
      FROM {silver} s WHERE company_name IS NOT NULL GROUP BY ALL) t
ORDER BY total_laid_off DESC, company_name LIMIT 10""",
        "yearly_scope_totals": f"""
SELECT CAST(year(date_layoffs) AS INTEGER) AS year, {scope} AS region_scope, count(*) AS events,
       count(DISTINCT company_name) AS companies, CAST(sum({lo}) AS DECIMAL(28,4)) AS total_layoffs
FROM {silver} s WHERE date_layoffs IS NOT NULL GROUP BY ALL""",
        "country_quarter_layoffs": f"""
SELECT country, CAST(year(date_layoffs) AS INTEGER) AS year, CAST(quarter(date_layoffs) AS INTEGER) AS quarter,
       count(*) AS events, count(DISTINCT company_name) AS companies, CAST(sum({lo}) AS DECIMAL(28,4)) AS total_layoffs
FROM {silver} s WHERE date_layoffs IS NOT NULL GROUP BY ALL""",
        "company_layoff_history": f"""
SELECT company_name, count(*) AS events, CAST(sum({lo}) AS DECIMAL(28,4)) AS total_laid_off,
       min(date_layoffs) AS first_date, max(date_layoffs) AS last_date, max(layoff_percentage) AS max_percentage,
       count(DISTINCT stage_group) AS stage_groups
FROM {silver} s WHERE company_name IS NOT NULL GROUP BY ALL""",
        "repeat_layoff_companies": f"""
SELECT company_name, quarters, f.y AS first_year, f.q AS first_quarter, l.y AS last_year, l.q AS last_quarter
FROM (SELECT company_name,
             count(DISTINCT {{'y': year(date_layoffs), 'q': quarter(date_layoffs)}}) AS quarters,
             min({{'y': CAST(year(date_layoffs) AS INTEGER), 'q': CAST(quarter(date_layoffs) AS INTEGER)}}) AS f,
             max({{'y': CAST(year(date_layoffs) AS INTEGER), 'q': CAST(quarter(date_layoffs) AS INTEGER)}}) AS l
      FROM {silver} s WHERE company_name IS NOT NULL AND date_layoffs IS NOT NULL GROUP BY ALL) t
WHERE quarters >= 2""",
        "industry_stage_matrix": f"""
SELECT industry_clean, stage_group, count(*) AS events, count(DISTINCT company_name) AS companies,
       CAST(sum({lo}) AS DECIMAL(28,4)) AS total_layoffs
FROM {silver} s GROUP BY ALL""",
        "city_hotspots": f"""
SELECT location_hq AS city, country, count(*) AS events, count(DISTINCT company_name) AS companies,
       CAST(sum({lo}) AS DECIMAL(28,4)) AS total_layoffs,
       count(DISTINCT CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL
                           THEN {{'a': latitude, 'b': longitude}} END) AS coordinate_pairs
FROM {silver} s WHERE location_hq IS NOT NULL GROUP BY ALL""",
        "country_rank_per_year": f"""
SELECT year, country, total_layoffs,
       CAST(rank() OVER (PARTITION BY year ORDER BY total_layoffs DESC) AS INTEGER) AS rank
FROM (SELECT CAST(year(date_layoffs) AS INTEGER) AS year, country, CAST(sum({lo}) AS DECIMAL(28,4)) AS total_layoffs
      FROM {silver} s WHERE date_layoffs IS NOT NULL AND country IS NOT NULL GROUP BY ALL) t""",
        "largest_event_per_company": f"""
SELECT a.company_name, a.max_laid_off,
       (SELECT min(s2.date_layoffs) FROM {silver} s2
        WHERE s2.company_name = a.company_name AND s2.laid_off_count = a.max_laid_off) AS date_of_max
FROM (SELECT company_name, max(laid_off_count) AS max_laid_off FROM {silver} s
      WHERE company_name IS NOT NULL GROUP BY ALL) a""",
        "funding_by_stage": f"""
SELECT stage_group, events, companies, total_funds, total_layoffs,
       CASE WHEN total_funds <> 0 THEN CAST(total_layoffs AS DOUBLE) / CAST(total_funds AS DOUBLE) END AS layoffs_per_million
FROM (SELECT stage_group, count(*) AS events, count(DISTINCT company_name) AS companies,
             CAST(sum(funds_raised_mil) AS DECIMAL(28,4)) AS total_funds, CAST(sum({lo}) AS DECIMAL(28,4)) AS total_layoffs
      FROM {silver} s GROUP BY ALL) t""",
        "layoff_size_buckets": f"""
SELECT {scope} AS region_scope,
       CASE WHEN laid_off_count IS NULL THEN 'unknown' WHEN laid_off_count < 0 THEN 'negative'
            WHEN laid_off_count = 0 THEN '0' WHEN laid_off_count < 50 THEN '1-49'
            WHEN laid_off_count < 100 THEN '50-99' WHEN laid_off_count < 500 THEN '100-499'
            WHEN laid_off_count < 1000 THEN '500-999' ELSE '1000+' END AS size_bucket,
       count(*) AS events
FROM {silver} s GROUP BY ALL""",
    }


REPORT_SQL = _reference_sql()
