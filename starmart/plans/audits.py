"""Data-quality audits: the warehouse's check suite and reports on dirty input.

Checks return violation rows; the suite counts them per check in one job.
Audits over raw events aggregate with partial aggregation, so a city or
country holding a large share of the rows is collapsed map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import nan_to_null, parse_event_date, strip_unicode
from starmart.operators.joins import bounded_broadcast
from starmart.operators.quality import (
    Check,
    NotNullChecks,
    RelationshipChecks,
    check_coordinates,
    check_relationship,
    check_unique,
    quality_report,
)
from starmart.plans.bronze import ingest_bronze
from starmart.plans.star import decimal_coordinate


# ---------------------------------------------------------------- checks on the star


def dimension_keys(company: DataFrame, industry: DataFrame, location: DataFrame, date: DataFrame) -> list:
    """(fact column, dimension table name, dimension rows) for the four foreign keys."""
    return [
        ("company_id", "dim_company", company),
        ("industry_id", "dim_industry", industry),
        ("location_id", "dim_location", location),
        ("date_id", "dim_date", date),
    ]


def quality_suite(
    fact: DataFrame,
    company: DataFrame,
    industry: DataFrame,
    location: DataFrame,
    date: DataFrame,
    mart: DataFrame,
    mart_name: str = "comparison_mart",
) -> DataFrame:
    """The 24 checks of the warehouse, one row per check with its failure count."""
    checks = [
        NotNullChecks("fact_layoffs", fact, ["fact_id", "company_id", "industry_id"]),
        NotNullChecks("dim_company", company, ["company_id", "company_name"]),
        NotNullChecks("dim_industry", industry, ["industry_id", "industry_name"]),
        NotNullChecks("dim_location", location, ["location_id"]),
        NotNullChecks("dim_date", date, ["date_id", "full_date"]),
        NotNullChecks(mart_name, mart, ["year", "quarter", "industry", "region_scope"]),
    ]
    for table, df, key in (
        ("fact_layoffs", fact, "fact_id"),
        ("dim_company", company, "company_id"),
        ("dim_industry", industry, "industry_id"),
        ("dim_location", location, "location_id"),
        ("dim_date", date, "date_id"),
    ):
        checks.append(Check(f"unique_{table}_{key}", check_unique(df, key)))
    links = [(column, dim, column) for column, _, dim in dimension_keys(company, industry, location, date)]
    checks.append(RelationshipChecks("fact_layoffs", fact, links))
    checks.append(Check("assert_valid_coordinates", check_coordinates(location)))
    return quality_report(checks)


def unresolved_fact_keys(fact: DataFrame) -> DataFrame:
    """One row per fact row and missing company or industry key (two rows when both are missing)."""
    missing = F.array_compact(
        F.array(
            F.when(F.col("company_id").isNull(), F.lit("company_id")),
            F.when(F.col("industry_id").isNull(), F.lit("industry_id")),
        )
    )
    return fact.where(F.col("company_id").isNull() | F.col("industry_id").isNull()).select(
        F.explode(missing).alias("missing_key"),
        "company_id",
        "industry_id",
        "location_id",
        "date_id",
        "total_laid_off",
        "percentage",
        "funds_raised",
    )


def orphan_fact_keys(
    fact: DataFrame, company: DataFrame, industry: DataFrame, location: DataFrame, date: DataFrame
) -> DataFrame:
    """Fact rows whose non-null key has no row in its dimension, labelled by key."""
    parts = [
        check_relationship(fact, column, dim, column).select(F.lit(column).alias("key_name"), "from_field")
        for column, _, dim in dimension_keys(company, industry, location, date)
    ]
    return reduce(DataFrame.unionByName, parts)


def coordinate_violations(location: DataFrame) -> DataFrame:
    """Location rows with a coordinate outside the valid range."""
    return check_coordinates(location)


def location_fanout_report(silver: DataFrame, location: DataFrame) -> DataFrame:
    """Location join keys matching several dimension rows, and the fact rows they add."""
    key = ["city", "country", "latitude", "longitude"]
    keys = silver.select(
        F.col("location_hq").alias("city"),
        "country",
        decimal_coordinate("latitude").alias("latitude"),
        decimal_coordinate("longitude").alias("longitude"),
    ).where(F.col("city").isNotNull() & F.col("country").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    silver_rows = keys.groupBy(*key).agg(F.count(F.lit(1)).alias("silver_rows"))
    matches = (
        location.where(F.col("city").isNotNull() & F.col("country").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("matches"))
        .where(F.col("matches") > 1)
    )
    return matches.join(silver_rows, key).select(
        *key,
        "matches",
        "silver_rows",
        (F.col("silver_rows") * (F.col("matches") - 1)).alias("extra_fact_rows"),
    )


def row_count_census(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, count`` for each named table, evaluated as one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("count")).select(F.lit(name).alias("table_name"), "count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def row_parity(bronze: DataFrame, fact: DataFrame) -> DataFrame:
    """Bronze and fact row counts and whether they agree (evidence of no location fan-out)."""
    tagged = bronze.select(F.lit(1).alias("_b"), F.lit(0).alias("_f")).unionByName(
        fact.select(F.lit(0).alias("_b"), F.lit(1).alias("_f"))
    )
    counts = tagged.agg(F.sum("_b").cast("long").alias("bronze_rows"), F.sum("_f").cast("long").alias("fact_rows"))
    return counts.select(
        F.coalesce("bronze_rows", F.lit(0).cast("long")).alias("bronze_rows"),
        F.coalesce("fact_rows", F.lit(0).cast("long")).alias("fact_rows"),
    ).withColumn("parity", F.col("bronze_rows") == F.col("fact_rows"))


# ---------------------------------------------------------------- audits of raw input


def duplicate_lookup_cities(lookup: DataFrame) -> DataFrame:
    """Stripped lookup names held by more than one row: each multiplies matching events at ingest."""
    return check_unique(lookup.select(strip_unicode("location_HQ").alias("city")), "city")


def unmatched_cities(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Stripped event cities with no lookup row, with affected rows and rows lacking a coordinate."""
    names = bounded_broadcast(lookup.select(strip_unicode("location_HQ").alias("_name")).distinct())
    cities = events.select(
        strip_unicode("Location_HQ").alias("city"),
        (nan_to_null("latitude").isNull() | nan_to_null("longitude").isNull()).alias("_missing"),
    ).where(F.col("city").isNotNull())
    return (
        cities.join(names, F.col("city") == F.col("_name"), "left_anti")
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("events"), F.count_if("_missing").alias("missing_coordinates"))
    )


def coordinate_fill_sources(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """How many bronze rows took each coordinate from the event, the lookup, or nowhere."""
    return (
        ingest_bronze(events, lookup, with_sources=True)
        .groupBy("latitude_source", "longitude_source")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def industry_recode_audit(silver: DataFrame) -> DataFrame:
    """Each raw industry label, what it became and how many rows carry it."""
    return silver.groupBy("industry", "industry_clean").agg(F.count(F.lit(1)).alias("rows")).select(
        "industry",
        "industry_clean",
        "rows",
        F.coalesce(F.col("industry_clean") != F.col("industry"), F.lit(False)).alias("changed"),
    )


def stage_recode_audit(silver: DataFrame) -> DataFrame:
    """Each raw funding stage, its group and its row count."""
    return silver.groupBy("funding_stage", "stage_group").agg(F.count(F.lit(1)).alias("rows"))


def unparseable_dates(events: DataFrame) -> DataFrame:
    """Rows whose date text is present but not a readable date."""
    return events.where(F.col("Date_layoffs").isNotNull() & parse_event_date("Date_layoffs").isNull()).select(
        "event_no", F.col("Date_layoffs").alias("date_text"), "Date_added"
    )


def year_column_mismatch(events: DataFrame) -> DataFrame:
    """Rows whose typed Year disagrees with the year of the parsed event date."""
    parsed = events.select("event_no", parse_event_date("Date_layoffs").alias("event_date"), "Year")
    return parsed.where(
        F.col("event_date").isNotNull() & F.col("Year").isNotNull() & (F.year("event_date") != F.col("Year"))
    ).select("event_no", "event_date", "Year", F.year("event_date").alias("date_year"))


def late_arrivals(events: DataFrame, min_lag_days: int = 90) -> DataFrame:
    """Rows recorded at least ``min_lag_days`` whole days after the event date."""
    parsed = events.select(
        "event_no", parse_event_date("Date_layoffs").alias("event_date"), "Date_added"
    ).withColumn("lag_days", F.datediff(F.to_date("Date_added"), F.col("event_date")).cast("int"))
    return parsed.where(F.col("event_date").isNotNull() & (F.col("lag_days") >= min_lag_days))


def size_inconsistency(events: DataFrame) -> DataFrame:
    """Rows whose staff before minus laid off differs from staff after."""
    laid_off = nan_to_null("Laid_Off")
    before, after = F.col("Company_Size_before_Layoffs"), F.col("Company_Size_after_layoffs")
    gap = before.cast("double") - laid_off - after.cast("double")
    return events.where(before.isNotNull() & after.isNotNull() & laid_off.isNotNull() & (gap != 0)).select(
        "event_no",
        before.alias("size_before"),
        after.alias("size_after"),
        laid_off.alias("laid_off"),
        gap.alias("gap"),
    )


def continent_conflicts(events: DataFrame) -> DataFrame:
    """Countries listed under two or more continents (a bounded set per country)."""
    per = (
        events.where(F.col("Country").isNotNull() & F.col("Continent").isNotNull())
        .groupBy(F.col("Country").alias("country"))
        .agg(F.array_sort(F.collect_set("Continent")).alias("continents"), F.count(F.lit(1)).alias("rows"))
    )
    return per.where(F.size("continents") >= 2)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the same audits over the source tables, used by tests.


def _reference_sql() -> dict[str, str]:
    from starmart.plans.bronze import EVENT_DATE_SQL, _nan_sql, _strip_sql
    from starmart.plans.silver import SILVER_ROWS_SQL
    from starmart.plans.star import DIM_LOCATION_SQL, FACT_ROWS_SQL

    silver = f"({SILVER_ROWS_SQL})"
    parsed = f"SELECT *, {EVENT_DATE_SQL} AS event_date FROM layoff_events"
    lookup_names = f"SELECT DISTINCT {_strip_sql('location_HQ')} AS name FROM city_coordinates"
    fill = f"""
SELECT CASE WHEN e.lat IS NOT NULL THEN 'own' WHEN l.lat IS NOT NULL THEN 'lookup' ELSE 'none' END AS latitude_source,
       CASE WHEN e.lon IS NOT NULL THEN 'own' WHEN l.lon IS NOT NULL THEN 'lookup' ELSE 'none' END AS longitude_source,
       count(*) AS rows
FROM (SELECT {_strip_sql('Location_HQ')} AS city, {_nan_sql('latitude')} AS lat, {_nan_sql('longitude')} AS lon
      FROM layoff_events) e
LEFT JOIN (SELECT {_strip_sql('location_HQ')} AS city,
                  {_nan_sql(f"TRY_CAST({_strip_sql('latitude')} AS DOUBLE)")} AS lat,
                  {_nan_sql(f"TRY_CAST({_strip_sql('longitude')} AS DOUBLE)")} AS lon
           FROM city_coordinates) l ON e.city IS NOT DISTINCT FROM l.city
GROUP BY ALL"""
    keyed = f"""
SELECT location_hq AS city, country, CAST(latitude AS DECIMAL(18,7)) AS latitude,
       CAST(longitude AS DECIMAL(18,7)) AS longitude FROM {silver} s"""
    return {
        "unresolved_fact_keys": f"""
SELECT 'company_id' AS missing_key, * FROM ({FACT_ROWS_SQL}) f WHERE company_id IS NULL
UNION ALL
SELECT 'industry_id' AS missing_key, * FROM ({FACT_ROWS_SQL}) f WHERE industry_id IS NULL""",
        "coordinate_violations": f"""
SELECT * FROM ({DIM_LOCATION_SQL}) l
WHERE latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180""",
        "location_fanout_report": f"""
SELECT city, country, latitude, longitude, matches, silver_rows, silver_rows * (matches - 1) AS extra_fact_rows
FROM (SELECT city, country, latitude, longitude, count(*) AS matches FROM ({DIM_LOCATION_SQL}) l
      WHERE country IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL HAVING count(*) > 1) m
JOIN (SELECT city, country, latitude, longitude, count(*) AS silver_rows FROM ({keyed}) k
      WHERE city IS NOT NULL AND country IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL) s
USING (city, country, latitude, longitude)""",
        "duplicate_lookup_cities": f"""
SELECT {_strip_sql('location_HQ')} AS unique_field, count(*) AS n_records
FROM city_coordinates WHERE location_HQ IS NOT NULL GROUP BY ALL HAVING count(*) > 1""",
        "unmatched_cities": f"""
SELECT city, count(*) AS events,
       count(*) FILTER (WHERE latitude IS NULL OR isnan(latitude) OR longitude IS NULL OR isnan(longitude)) AS missing_coordinates
FROM (SELECT {_strip_sql('Location_HQ')} AS city, latitude, longitude FROM layoff_events) e
WHERE city IS NOT NULL AND city NOT IN ({lookup_names})
GROUP BY ALL""",
        "coordinate_fill_sources": fill,
        "industry_recode_audit": f"""
SELECT industry, industry_clean, count(*) AS rows, coalesce(industry_clean <> industry, false) AS changed
FROM {silver} s GROUP BY ALL""",
        "stage_recode_audit": f"SELECT funding_stage, stage_group, count(*) AS rows FROM {silver} s GROUP BY ALL",
        "unparseable_dates": f"""
SELECT event_no, Date_layoffs AS date_text, Date_added FROM ({parsed}) p
WHERE Date_layoffs IS NOT NULL AND event_date IS NULL""",
        "year_column_mismatch": f"""
SELECT event_no, event_date, Year, CAST(year(event_date) AS INTEGER) AS date_year FROM ({parsed}) p
WHERE event_date IS NOT NULL AND Year IS NOT NULL AND Year <> year(event_date)""",
        "late_arrivals": f"""
SELECT event_no, event_date, Date_added, CAST(CAST(Date_added AS DATE) - event_date AS INTEGER) AS lag_days
FROM ({parsed}) p WHERE event_date IS NOT NULL AND CAST(Date_added AS DATE) - event_date >= 90""",
        "size_inconsistency": f"""
SELECT event_no, Company_Size_before_Layoffs AS size_before, Company_Size_after_layoffs AS size_after,
       Laid_Off AS laid_off,
       CAST(Company_Size_before_Layoffs AS DOUBLE) - Laid_Off - CAST(Company_Size_after_layoffs AS DOUBLE) AS gap
FROM layoff_events
WHERE Company_Size_before_Layoffs IS NOT NULL AND Company_Size_after_layoffs IS NOT NULL
  AND Laid_Off IS NOT NULL AND NOT isnan(Laid_Off)
  AND CAST(Company_Size_before_Layoffs AS DOUBLE) - Laid_Off <> CAST(Company_Size_after_layoffs AS DOUBLE)""",
        "continent_conflicts": """
SELECT Country AS country, list_sort(list(DISTINCT Continent)) AS continents, count(*) AS rows
FROM layoff_events WHERE Country IS NOT NULL AND Continent IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT Continent) >= 2""",
        "lookup_coordinate_parse": f"""
SELECT city, Region AS region, State AS state, Country AS country, Continent AS continent, latitude, longitude,
       coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false) AS in_range
FROM (SELECT {_strip_sql('location_HQ')} AS city, Region, State, Country, Continent,
             {_nan_sql(f"TRY_CAST({_strip_sql('latitude')} AS DOUBLE)")} AS latitude,
             {_nan_sql(f"TRY_CAST({_strip_sql('longitude')} AS DOUBLE)")} AS longitude
      FROM city_coordinates) c""",
    }


AUDIT_SQL = _reference_sql()


def _star_check_sql() -> dict[str, str]:
    from starmart.plans.bronze import BRONZE_ROWS_SQL
    from starmart.plans.mart import COMPARISON_MART_SQL
    from starmart.plans.star import DIM_COMPANY_SQL, DIM_DATE_SQL, DIM_INDUSTRY_SQL, DIM_LOCATION_SQL, FACT_ROWS_SQL

    tables = {
        "fact_layoffs": f"SELECT CAST(row_number() OVER () AS BIGINT) AS fact_id, * FROM ({FACT_ROWS_SQL}) f",
        "dim_company": DIM_COMPANY_SQL,
        "dim_industry": DIM_INDUSTRY_SQL,
        "dim_location": DIM_LOCATION_SQL,
        "dim_date": DIM_DATE_SQL,
        "comparison_mart": COMPARISON_MART_SQL,
    }
    ctes = "WITH " + ", ".join(f"{name} AS ({sql})" for name, sql in tables.items())
    checks = []
    not_null = {
        "fact_layoffs": ["fact_id", "company_id", "industry_id"],
        "dim_company": ["company_id", "company_name"],
        "dim_industry": ["industry_id", "industry_name"],
        "dim_location": ["location_id"],
        "dim_date": ["date_id", "full_date"],
        "comparison_mart": ["year", "quarter", "industry", "region_scope"],
    }
    for table, cols in not_null.items():
        for c in cols:
            checks.append((f"not_null_{table}_{c}", f"SELECT count(*) FROM {table} WHERE {c} IS NULL"))
    for table, key in (("fact_layoffs", "fact_id"), ("dim_company", "company_id"), ("dim_industry", "industry_id"),
                       ("dim_location", "location_id"), ("dim_date", "date_id")):
        checks.append((f"unique_{table}_{key}",
                       f"SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1) d"))
    orphans = []
    for key, dim in (("company_id", "dim_company"), ("industry_id", "dim_industry"),
                     ("location_id", "dim_location"), ("date_id", "dim_date")):
        orphan = f"SELECT f.{key} AS from_field FROM fact_layoffs f WHERE f.{key} IS NOT NULL AND f.{key} NOT IN (SELECT {key} FROM {dim})"
        orphans.append(f"SELECT '{key}' AS key_name, from_field FROM ({orphan}) o")
        checks.append((f"relationships_fact_layoffs_{key}", f"SELECT count(*) FROM ({orphan}) o"))
    checks.append(("assert_valid_coordinates",
                   "SELECT count(*) FROM dim_location WHERE latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180"))
    suite = ctes + " " + " UNION ALL ".join(
        f"SELECT '{name}' AS check_name, CAST(({sql}) AS BIGINT) AS failures, ({sql}) <> 0 AS should_warn, ({sql}) <> 0 AS should_error"
        for name, sql in checks
    )
    census_tables = {"bronze_layoffs": f"({BRONZE_ROWS_SQL})", **{k: k for k in tables if k != "fact_layoffs"},
                     "fact_layoffs": "fact_layoffs"}
    census = ctes + " " + " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS count FROM {src} t" for name, src in census_tables.items()
    )
    parity = ctes + f""" SELECT b.n AS bronze_rows, f.n AS fact_rows, b.n = f.n AS parity
FROM (SELECT CAST(count(*) AS BIGINT) AS n FROM ({BRONZE_ROWS_SQL}) x) b, (SELECT CAST(count(*) AS BIGINT) AS n FROM fact_layoffs) f"""
    return {
        "quality_suite": suite,
        "row_count_census": census,
        "row_parity": parity,
        "orphan_fact_keys": ctes + " " + " UNION ALL ".join(orphans),
    }


AUDIT_SQL.update(_star_check_sql())
