"""Star schema: four dimensions with dense keys, the fact and the flat map extract.

Dimensions come from ``distinct`` (partial aggregation collapses hot values
before the shuffle) and ``dense_key`` (no single-partition window over large
inputs). The fact attaches keys with left joins: dimensions under the
broadcast bound are broadcast; the company and location dimensions, which
grow with the data, otherwise take a shuffle join with their hot keys split
off and joined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import bounded_broadcast, skew_aware_left_join
from starmart.operators.keys import dense_key
from starmart.schema import COORDINATE
from starmart.session import materialize


def decimal_coordinate(column: str) -> Column:
    """A coordinate rounded half away from zero to 7 decimals, as used in join keys."""
    return F.col(column).try_cast(COORDINATE)


def dim_company(silver: DataFrame, num_partitions: int | None = None, silver_rows: int | None = None) -> DataFrame:
    """One row per (company_name, stage_group) with a present name, keyed in that order.

    ``silver_rows``, when known, bounds the member count for key assignment
    (every dimension builder takes it).
    """
    members = silver.where(F.col("company_name").isNotNull()).select("company_name", "stage_group").distinct()
    return dense_key(
        members, "company_id", order_by=["company_name", "stage_group"], num_partitions=num_partitions, max_rows=silver_rows
    )


def dim_industry(silver: DataFrame, num_partitions: int | None = None, silver_rows: int | None = None) -> DataFrame:
    """One row per non-null recoded industry, keyed in name order."""
    members = (
        silver.where(F.col("industry_clean").isNotNull())
        .select(F.col("industry_clean").alias("industry_name"))
        .distinct()
    )
    return dense_key(
        members, "industry_id", order_by=["industry_name"], num_partitions=num_partitions, max_rows=silver_rows
    )


LOCATION_COLUMNS = ["city", "country", "continent", "latitude", "longitude"]


def location_members(silver: DataFrame) -> DataFrame:
    """Silver rows with a city, projected to the location grain (not yet distinct)."""
    return silver.where(F.col("location_hq").isNotNull()).select(
        F.col("location_hq").alias("city"),
        "country",
        "continent",
        decimal_coordinate("latitude").alias("latitude"),
        decimal_coordinate("longitude").alias("longitude"),
    )


def dim_location(silver: DataFrame, num_partitions: int | None = None, silver_rows: int | None = None) -> DataFrame:
    """One row per distinct place, keyed by city, country, continent, coordinates (nulls last)."""
    return dense_key(
        location_members(silver).distinct(),
        "location_id",
        order_by=LOCATION_COLUMNS,
        num_partitions=num_partitions,
        max_rows=silver_rows,
    )


def dim_date(silver: DataFrame, num_partitions: int | None = None, silver_rows: int | None = None) -> DataFrame:
    """One row per observed event date with day, month, quarter and year."""
    dates = silver.where(F.col("date_layoffs").isNotNull()).select(F.col("date_layoffs").alias("full_date")).distinct()
    keyed = dense_key(dates, "date_id", order_by=["full_date"], num_partitions=num_partitions, max_rows=silver_rows)
    d = F.col("full_date")
    return keyed.select(
        "date_id",
        "full_date",
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
    )


def fact_rows(
    silver: DataFrame,
    company: DataFrame,
    industry: DataFrame,
    location: DataFrame,
    date: DataFrame,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Silver rows with their four surrogate keys and three measures, before numbering.

    Plain equality: a null key part gives a null key. Continent is not part of
    the location match, so a place listed under k continents yields k rows.
    Columns of ``silver`` in ``carry`` come first in the result.
    """
    s = silver.select(
        *carry,
        "company_name",
        "stage_group",
        "industry_clean",
        F.col("location_hq").alias("_city"),
        F.col("country").alias("_country"),
        decimal_coordinate("latitude").alias("_lat"),
        decimal_coordinate("longitude").alias("_lon"),
        "date_layoffs",
        "laid_off_count",
        "layoff_percentage",
        "funds_raised_mil",
    )
    c = company.select("company_id", F.col("company_name").alias("_c_name"), F.col("stage_group").alias("_c_stage"))
    i = bounded_broadcast(industry.select("industry_id", F.col("industry_name").alias("_i_name")))
    d = bounded_broadcast(date.select("date_id", F.col("full_date").alias("_d_date")))
    loc = location.select(
        "location_id",
        F.col("city").alias("_l_city"),
        F.col("country").alias("_l_country"),
        F.col("latitude").alias("_l_lat"),
        F.col("longitude").alias("_l_lon"),
    )
    # Company and location dimensions grow with the data: above the broadcast
    # bound they take a shuffle join with hot keys split off (see
    # skew_aware_left_join); industries and dates stay small.
    joined = skew_aware_left_join(s, c, ["company_name", "stage_group"], ["_c_name", "_c_stage"])
    joined = joined.join(i, F.col("industry_clean") == F.col("_i_name"), "left").join(
        d, F.col("date_layoffs") == F.col("_d_date"), "left"
    )
    joined = skew_aware_left_join(
        joined, loc, ["_city", "_country", "_lat", "_lon"], ["_l_city", "_l_country", "_l_lat", "_l_lon"], keys_from=s
    )
    return joined.select(
        *carry,
        "company_id",
        "industry_id",
        "location_id",
        "date_id",
        F.coalesce(F.col("laid_off_count"), F.lit(0).cast("decimal(18,4)")).alias("total_laid_off"),
        F.col("layoff_percentage").alias("percentage"),
        F.col("funds_raised_mil").alias("funds_raised"),
    )


#: Stored silver rows whose facts one task numbers together.
NUMBERED_ROWS = 250_000


def _first_numbers(silver: DataFrame, location: DataFrame) -> DataFrame:
    """How many facts come before each block of ``NUMBERED_ROWS`` stored silver rows, as ``_before``.

    ``silver`` has its position as ``_file`` and ``_block``. One of its rows yields one fact, or as
    many as there are places with its city, country and coordinates.
    """
    keys = ["city", "country", "latitude", "longitude"]
    shared = location.groupBy(*[F.col(k).alias(f"_at_{k}") for k in keys]).agg(F.count("*").alias("_facts")).where("_facts > 1")
    places = silver.select(
        "_file",
        "_block",
        F.col("location_hq").alias("city"),
        "country",
        decimal_coordinate("latitude").alias("latitude"),
        decimal_coordinate("longitude").alias("longitude"),
    )
    counted = skew_aware_left_join(places, shared, keys, [f"_at_{k}" for k in keys])
    blocks = counted.groupBy("_file", "_block").agg(F.sum(F.coalesce("_facts", F.lit(1))).alias("_size"))
    # One row per block: a small table, so one task can add it up.
    earlier = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select("_file", "_block", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))


def fact_layoffs(
    silver: DataFrame,
    company: DataFrame,
    industry: DataFrame,
    location: DataFrame,
    date: DataFrame,
    num_partitions: int | None = None,
    silver_is_stored: bool = False,
) -> DataFrame:
    """The fact table: ``fact_id`` numbers its rows 1..N, repeatably across runs.

    Rows are numbered in the order of their stored silver row (file, row
    index) and matched place, a unique key. Each block of silver rows is numbered by
    itself, after the facts of all blocks before it, so facts are shuffled once and blocks
    spread evenly over tasks even when many rows are identical copies. Unless
    ``silver_is_stored`` says that ``silver`` is a read of stored files, columns
    chosen or computed row by row, it is first written to the shared checkpoint folder. ``num_partitions`` fixes
    the number of tasks that number the rows.
    """
    if not silver_is_stored:
        silver = materialize(silver, "silver")
    row = F.col("_metadata.row_index")
    placed = silver.select("*", F.col("_metadata.file_path").alias("_file"), F.floor(row / NUMBERED_ROWS).alias("_block"), row.alias("_row"))
    # No two blocks start at the same number, so it stands for the block from here on.
    placed = placed.join(F.broadcast(_first_numbers(placed, location)), ["_file", "_block"])
    rows = fact_rows(placed, company, industry, location, date, carry=["_before", "_row"])
    if num_partitions is not None:
        rows = rows.repartition(num_partitions, "_before")
    within = Window.partitionBy("_before").orderBy("_row", "location_id")
    return rows.select((F.col("_before") + F.row_number().over(within)).alias("fact_id"), *rows.columns[2:])


def map_extract(
    fact: DataFrame, company: DataFrame, industry: DataFrame, location: DataFrame, date: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Every fact row with its company, industry, place and period attributes, after its own columns in ``carry``."""
    c = bounded_broadcast(company.select("company_id", "company_name", "stage_group"))
    i = bounded_broadcast(industry.select("industry_id", "industry_name"))
    loc = bounded_broadcast(location.select("location_id", "city", "country", "latitude", "longitude"))
    d = bounded_broadcast(date.select("date_id", "year", "quarter"))
    return (
        fact.select("total_laid_off", "company_id", "industry_id", "location_id", "date_id")
        .join(c, "company_id", "left")
        .join(i, "industry_id", "left")
        .join(loc, "location_id", "left")
        .join(d, "date_id", "left")
        .select(
            *carry,
            "total_laid_off",
            "company_name",
            "stage_group",
            "industry_name",
            "city",
            "country",
            "latitude",
            "longitude",
            "year",
            "quarter",
        )
    )


# Reference SQL (DuckDB dialect) for the dimensions and the map extract.
def _star_sql() -> dict[str, str]:
    from starmart.plans.silver import SILVER_ROWS_SQL

    silver = f"({SILVER_ROWS_SQL})"
    company = f"""
SELECT CAST(row_number() OVER (ORDER BY company_name, stage_group) AS BIGINT) AS company_id, company_name, stage_group
FROM (SELECT DISTINCT company_name, stage_group FROM {silver} s WHERE company_name IS NOT NULL) d"""
    industry = f"""
SELECT CAST(row_number() OVER (ORDER BY industry_name) AS BIGINT) AS industry_id, industry_name
FROM (SELECT DISTINCT industry_clean AS industry_name FROM {silver} s WHERE industry_clean IS NOT NULL) d"""
    location = f"""
SELECT CAST(row_number() OVER (ORDER BY city, country NULLS LAST, continent NULLS LAST,
                                        latitude NULLS LAST, longitude NULLS LAST) AS BIGINT) AS location_id,
       city, country, continent, latitude, longitude
FROM (SELECT DISTINCT location_hq AS city, country, continent,
             CAST(latitude AS DECIMAL(18,7)) AS latitude, CAST(longitude AS DECIMAL(18,7)) AS longitude
      FROM {silver} s WHERE location_hq IS NOT NULL) d"""
    date = f"""
SELECT CAST(row_number() OVER (ORDER BY full_date) AS BIGINT) AS date_id, full_date,
       CAST(day(full_date) AS INTEGER) AS day, CAST(month(full_date) AS INTEGER) AS month,
       CAST(quarter(full_date) AS INTEGER) AS quarter, CAST(year(full_date) AS INTEGER) AS year
FROM (SELECT DISTINCT date_layoffs AS full_date FROM {silver} s WHERE date_layoffs IS NOT NULL) d"""
    fact = f"""
SELECT c.company_id, i.industry_id, l.location_id, d.date_id,
       coalesce(s.laid_off_count, 0) AS total_laid_off,
       s.layoff_percentage AS percentage, s.funds_raised_mil AS funds_raised
FROM {silver} s
LEFT JOIN ({company}) c ON s.company_name = c.company_name AND s.stage_group = c.stage_group
LEFT JOIN ({industry}) i ON s.industry_clean = i.industry_name
LEFT JOIN ({date}) d ON s.date_layoffs = d.full_date
LEFT JOIN ({location}) l ON s.location_hq = l.city AND s.country = l.country
     AND CAST(s.latitude AS DECIMAL(18,7)) = l.latitude AND CAST(s.longitude AS DECIMAL(18,7)) = l.longitude"""
    map_extract = f"""
SELECT f.total_laid_off, c.company_name, c.stage_group, i.industry_name, l.city, l.country,
       l.latitude, l.longitude, d.year, d.quarter
FROM ({fact}) f
LEFT JOIN ({company}) c USING (company_id)
LEFT JOIN ({industry}) i USING (industry_id)
LEFT JOIN ({location}) l USING (location_id)
LEFT JOIN ({date}) d USING (date_id)"""
    return {
        "company": company,
        "industry": industry,
        "location": location,
        "date": date,
        "fact_rows": fact,
        "map_extract": map_extract,
    }


_STAR_SQL = _star_sql()
DIM_COMPANY_SQL = _STAR_SQL["company"]
DIM_INDUSTRY_SQL = _STAR_SQL["industry"]
DIM_LOCATION_SQL = _STAR_SQL["location"]
DIM_DATE_SQL = _STAR_SQL["date"]
# The fact without its row number, whose order is unspecified.
FACT_ROWS_SQL = _STAR_SQL["fact_rows"]
MAP_EXTRACT_SQL = _STAR_SQL["map_extract"]
