"""Bronze: the tracker snapshot, typed and enriched with coordinates.

One lazy plan: a scan of the events, a broadcast of the (size-checked) city
lookup and a left join. The events are never shuffled, so a city holding a
large share of all rows costs nothing extra. Should a lookup ever exceed the
broadcast bound, the join splits hot cities off and shuffles only the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import nan_to_null, parse_event_date, parse_number, strip_unicode
from starmart.operators.joins import skew_aware_left_join
from starmart.schema import MEASURE, MEASURE_COLUMNS

# Sources a filled coordinate can come from.
OWN, LOOKUP, NONE = "own", "lookup", "none"


def parse_lookup(lookup: DataFrame) -> DataFrame:
    """The city lookup with stripped names and typed coordinates.

    ``in_range`` is true when both coordinates are present and inside
    [-90, 90] and [-180, 180].
    """
    lat = parse_number("latitude")
    lon = parse_number("longitude")
    parsed = lookup.select(
        strip_unicode("location_HQ").alias("city"),
        F.col("Region").alias("region"),
        F.col("State").alias("state"),
        F.col("Country").alias("country"),
        F.col("Continent").alias("continent"),
        lat.alias("latitude"),
        lon.alias("longitude"),
    )
    in_range = (
        F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    )
    return parsed.withColumn("in_range", F.coalesce(in_range, F.lit(False)))


def _lookup_side(lookup: DataFrame) -> DataFrame:
    return lookup.select(
        strip_unicode("location_HQ").alias("_lookup_city"),
        parse_number("latitude").alias("_lookup_latitude"),
        parse_number("longitude").alias("_lookup_longitude"),
    )


def _typed(name: str) -> Column:
    if name in MEASURE_COLUMNS:
        return nan_to_null(name).try_cast(MEASURE).alias(name)
    if name == "Date_layoffs":
        return parse_event_date(name).alias(name)
    if name == "Location_HQ":
        return strip_unicode(name).alias(name)
    if name in ("latitude", "longitude"):
        return nan_to_null(name).alias(name)
    return F.col(name)


def ingest_bronze(
    events: DataFrame,
    lookup: DataFrame,
    max_broadcast_rows: int | None = None,
    with_sources: bool = False,
) -> DataFrame:
    """Type the event rows and fill missing coordinates from the lookup.

    Every input row and column is kept, with the input names. The stripped
    city is matched to the stripped lookup name exactly and null-safely; a city
    listed k times in the lookup yields k rows. Latitude and longitude are each
    the event's own value when present, else the lookup's, independently.
    With ``with_sources`` two extra columns tell where each coordinate came from.
    """
    typed = events.select(*[_typed(c) for c in events.columns])
    joined = skew_aware_left_join(
        typed, _lookup_side(lookup), ["Location_HQ"], ["_lookup_city"], max_broadcast_rows, null_safe=True
    )
    fill = {
        c: F.coalesce(F.col(c), F.col(f"_lookup_{c}")).alias(c) for c in ("latitude", "longitude")
    }
    out = [fill.get(c, F.col(c)) for c in events.columns]
    if with_sources:
        for c in ("latitude", "longitude"):
            source = (
                F.when(F.col(c).isNotNull(), F.lit(OWN))
                .when(F.col(f"_lookup_{c}").isNotNull(), F.lit(LOOKUP))
                .otherwise(F.lit(NONE))
            )
            out.append(source.alias(f"{c}_source"))
    return joined.select(*out)


# Reference SQL (DuckDB dialect) computing the bronze rows from the source
# tables registered as views ``layoff_events`` and ``city_coordinates``; tests
# compare ``ingest_bronze`` with it.
_WHITE = r"[\t\n\x{0B}\f\r \x{85}\p{Z}]"


def _strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITE}+|{_WHITE}+$', '', 'g')"


def _nan_sql(expr: str) -> str:
    return f"CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END"


EVENT_DATE_SQL = (
    "CASE WHEN regexp_full_match(Date_layoffs, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(Date_layoffs, '%Y-%m-%d') AS DATE) "
    "WHEN regexp_full_match(Date_layoffs, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN CAST(try_strptime(Date_layoffs, '%Y-%m-%d %H:%M:%S') AS DATE) END"
)

BRONZE_ROWS_SQL = f"""
SELECT e.event_no, e.Company, e.Location_HQ, e.Country, e.Continent,
       CAST({_nan_sql('e.Laid_Off')} AS DECIMAL(18,4)) AS Laid_Off,
       e.Date_layoffs,
       CAST({_nan_sql('e.Percentage')} AS DECIMAL(18,4)) AS Percentage,
       e.Company_Size_before_Layoffs, e.Company_Size_after_layoffs, e.Industry, e.Stage,
       CAST({_nan_sql('e.Money_Raised_in__mil')} AS DECIMAL(18,4)) AS Money_Raised_in__mil,
       e.Year,
       coalesce(e.latitude, l.latitude) AS latitude,
       coalesce(e.longitude, l.longitude) AS longitude,
       e.Source, e.Date_added
FROM (
    SELECT * REPLACE (
        {_strip_sql('Location_HQ')} AS Location_HQ,
        {EVENT_DATE_SQL} AS Date_layoffs,
        {_nan_sql('latitude')} AS latitude,
        {_nan_sql('longitude')} AS longitude)
    FROM layoff_events
) e
LEFT JOIN (
    SELECT {_strip_sql('location_HQ')} AS city,
           {_nan_sql(f"TRY_CAST({_strip_sql('latitude')} AS DOUBLE)")} AS latitude,
           {_nan_sql(f"TRY_CAST({_strip_sql('longitude')} AS DOUBLE)")} AS longitude
    FROM city_coordinates
) l ON e.Location_HQ IS NOT DISTINCT FROM l.city
"""
