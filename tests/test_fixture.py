"""Eight made-up events with exactly known keys, mart rows and failing checks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.plans import audits, bronze, mart, silver, star
from starmart.schema import EVENT_COLUMNS, EVENT_SCHEMA

LOOKUP_SCHEMA = "location_HQ string, Region string, State string, Country string, Continent string, latitude string, longitude string"

# Made-up events: (Company, Location_HQ, Country, Continent, Laid_Off, Date_layoffs, Industry, Stage, latitude, longitude)
EVENTS = [
    ("Alpha", " Portville ", "Indonesia", "Asia", 100.0, "2023-01-15", "Finance", "Seed", None, None),
    ("Alpha", "Portville", "Indonesia", "Asia", 50.0, "2023-03-31", "Fintech", "Series B", -5.5, 105.25),
    ("Beta", "Twinton", "Aland", "Europe", None, "2023-02-01", "consumer FINANCE", "Post-IPO", 10.5, None),
    ("Gamma", "Twinton", "Borland", "Africa", 30.0, "2023-04-01", "Transportion", None, -1.0, 2.0),
    ("Delta", "Nowhere", "Aland", "Europe", 20.0, "2023-04-01", "Transportation", "Series K", None, None),
    ("Echo", "Portville", "Indonesia", "Asia", 70.0, "2023-02-30", "Retail", "Unknown", None, None),
    (None, "Twinton", None, "Europe", 5.0, "2024-02-29", "Financial Services", "Series J", 10.0, 20.0),
    ("Zeta", "Edgeton", "Aland", "Europe", 9.0, "2023-12-31", None, "Acquired", 95.0, 180.0),
]
LOOKUP = [("Portville ", "other", None, "Indonesia", "Asia", "-5.5", "105.25"),
          ("Twinton", "other", None, "Aland", "Europe", "10.0", "20.0")]

# Per event: industry_clean, stage_group, company_id, industry_id, location_id, date_id, total_laid_off.
EXPECTED = [
    ("Fintech", "Early Stage", 1, 2, 3, 1, 100),
    ("Fintech", "Growth Stage", 2, 2, 3, 3, 50),
    ("Fintech", "Mature/Public", 3, 2, 4, 2, 0),
    ("Transportation", "Unknown", 6, 4, 5, 4, 30),
    ("Transportation", "Other", 4, 4, None, 4, 20),
    ("Retail", "Unknown", 5, 3, 3, None, 70),
    ("Financial Services", "Late Stage", None, 1, None, 6, 5),
    (None, "Mature/Public", 7, None, 1, 5, 9),
]
EXPECTED_MART = {
    (2023, 1, "Fintech", "Global", 1, 0),
    (2023, 1, "Fintech", "Indonesia", 1, 150),
    (2023, 2, "Transportation", "Global", 2, 50),
    (2024, 1, "Financial Services", "Global", 0, 5),
}


def _events(spark, rows):
    full = []
    for i, (company, city, country, continent, laid_off, date, industry, stage, lat, lon) in enumerate(rows):
        values = dict.fromkeys(EVENT_COLUMNS)
        values.update(event_no=i + 1, Company=company, Location_HQ=city, Country=country, Continent=continent,
                      Laid_Off=laid_off, Date_layoffs=date, Industry=industry, Stage=stage, latitude=lat,
                      longitude=lon, Date_added=dt.datetime(2024, 6, 1))
        full.append(tuple(values[c] for c in EVENT_COLUMNS))
    return spark.createDataFrame(full, EVENT_SCHEMA)


def _star(spark, events, lookup):
    s = silver.silver(bronze.ingest_bronze(events, spark.createDataFrame(lookup, LOOKUP_SCHEMA)))
    dims = star.dim_company(s), star.dim_industry(s), star.dim_location(s), star.dim_date(s)
    return s, dims, star.fact_layoffs(s, *dims)


def test_fixture_keys_and_mart(spark):
    events = _events(spark, EVENTS)
    s, (company, industry, location, date), fact = _star(spark, events, LOOKUP)
    assert (company.count(), industry.count(), location.count(), date.count()) == (7, 4, 6, 6)
    labels = sorted((r[0] or "", r[1]) for r in s.select("industry_clean", "stage_group").collect())
    assert labels == sorted((e[0] or "", e[1]) for e in EXPECTED)
    keys = sorted(
        (r["company_id"] or 0, r["industry_id"] or 0, r["location_id"] or 0, r["date_id"] or 0, int(r["total_laid_off"]))
        for r in fact.collect()
    )
    assert keys == sorted((c or 0, d or 0, e or 0, f or 0, g) for _, _, c, d, e, f, g in EXPECTED)
    assert sorted(r["fact_id"] for r in fact.collect()) == list(range(1, 9))
    rows = {(r[0], r[1], r[2], r[3], r[4], int(r[5])) for r in mart.comparison_mart(s).collect()}
    assert rows == EXPECTED_MART
    report = audits.quality_suite(fact, company, industry, location, date, mart.comparison_mart(s))
    failing = {r["check_name"]: r["failures"] for r in report.collect() if r["failures"]}
    assert failing == {"not_null_fact_layoffs_company_id": 1, "not_null_fact_layoffs_industry_id": 1,
                       "assert_valid_coordinates": 1}


def test_dates_and_coordinates_of_the_fixture(spark):
    b = bronze.ingest_bronze(_events(spark, EVENTS), spark.createDataFrame(LOOKUP, LOOKUP_SCHEMA))
    by_no = {r["event_no"]: r for r in b.collect()}
    assert by_no[6]["Date_layoffs"] is None
    assert by_no[7]["Date_layoffs"] == dt.date(2024, 2, 29)
    assert (by_no[1]["latitude"], by_no[1]["longitude"]) == (-5.5, 105.25)
    assert (by_no[3]["latitude"], by_no[3]["longitude"]) == (10.5, 20.0)
    assert by_no[1]["Location_HQ"] == "Portville"
    assert by_no[3]["Laid_Off"] is None and by_no[1]["Laid_Off"] == Decimal("100.0000")


@pytest.mark.parametrize(
    "extra_lookup, extra_event, bronze_rows, fact_rows",
    [
        ([("Twinton", "other", None, "Aland", "Europe", "11.0", "21.0")], None, 11, 11),
        ([], ("Gamma", "Twinton", "Borland", "Asia", 30.0, "2023-04-01", "Transportion", None, -1.0, 2.0), 9, 11),
    ],
)
def test_fan_out_variants(spark, extra_lookup, extra_event, bronze_rows, fact_rows):
    rows = EVENTS + ([extra_event] if extra_event else [])
    events = _events(spark, rows)
    s, dims, fact = _star(spark, events, LOOKUP + extra_lookup)
    b = bronze.ingest_bronze(events, spark.createDataFrame(LOOKUP + extra_lookup, LOOKUP_SCHEMA))
    assert (b.count(), fact.count()) == (bronze_rows, fact_rows)
    parity = audits.row_parity(b, fact).first()
    assert parity["parity"] == (bronze_rows == fact_rows)
    dup = audits.duplicate_lookup_cities(spark.createDataFrame(LOOKUP + extra_lookup, LOOKUP_SCHEMA))
    assert dup.count() == (1 if extra_lookup else 0)
    extra = audits.location_fanout_report(s, dims[2]).agg(F.sum("extra_fact_rows")).first()[0] or 0
    assert extra == fact_rows - s.count()


def test_constrained_star_sets_violating_rows_aside(spark, tmp_path):
    from starmart.plans import constrained
    from starmart.sources.catalog import Warehouse

    lookup = spark.createDataFrame(LOOKUP, LOOKUP_SCHEMA)
    wh = Warehouse(spark, str(tmp_path), {"standalone": "constrained_rows"})
    result = constrained.load_constrained_star(bronze.ingest_bronze(_events(spark, EVENTS), lookup), wh)
    assert result.count() == 5 and result.where("rejected_rows > 0").count() == 0
    # Made-up company name longer than the declared 255 characters, once with trailing spaces.
    long_names = [("X" * 300, *EVENTS[0][1:]), ("Y" * 250 + " " * 6, *EVENTS[0][1:])]
    star_rows = {r["table_name"]: r for r in constrained.load_constrained_star(
        bronze.ingest_bronze(_events(spark, EVENTS + long_names), lookup), wh).collect()}
    company, fact = star_rows["dim_company"], star_rows["fact_layoffs"]
    assert (company["loaded_rows"], company["rejected_rows"]) == (7, 2)
    assert (fact["loaded_rows"], fact["rejected_rows"], fact["facts_without_key"]) == (10, 0, None)
    assert company["facts_without_key"] == wh.table("standalone", "fact_layoffs").where("company_id is null").count() >= 2
    keys = [r[0] for r in wh.table("standalone", "dim_company").select("company_id").collect()]
    assert sorted(keys) == list(range(1, 8))
    rejected = wh.table("standalone", "rejected_rows").collect()
    assert {r["rule"] for r in rejected} == {"company_name longer than 255"} and any("X" * 300 in r["row"] for r in rejected)


def test_rows_that_break_keys_stay_out(spark, tmp_path):
    from starmart.plans import constrained
    from starmart.sources.catalog import Warehouse

    wh = Warehouse(spark, str(tmp_path), {"standalone": "constrained_keys"})
    dates = spark.createDataFrame([(1, None, 1, 1, 1, 2020), (1, None, 2, 1, 1, 2020), (2, None, 3, 1, 1, 2020), (None, None, 4, 1, 1, 2020)],
                                  "date_id long, full_date date, day int, month int, quarter int, year int")
    assert sorted(r["rule"] for part in constrained.load({"dim_date": (dates, "date_id")}, wh) for r in part.collect()) == ["date_id is null", "date_id repeats"]
    for name, key in (("dim_company", "company_id"), ("dim_industry", "industry_id"), ("dim_location", "location_id")):
        empty = spark.createDataFrame([], constrained.DDL[name].replace("VARCHAR(255)", "STRING").replace("VARCHAR(100)", "STRING"))
        constrained.load({name: (empty, key)}, wh)
    fact = spark.createDataFrame([(1, None, None, None, 1), (2, None, None, None, 9), (3, 5, None, None, 2)],
                                 "fact_id long, company_id long, industry_id long, location_id long, date_id long").selectExpr(
        "*", *[f"cast(1 as decimal(18,4)) {c}" for c in ("total_laid_off", "percentage", "funds_raised")])
    rules = sorted(r["rule"] for part in constrained.load({"fact_layoffs": (fact, "fact_id")}, wh) for r in part.collect())
    assert rules == ["company_id has no row in dim_company", "date_id has no row in dim_date"]
    assert [r[0] for r in wh.table("standalone", "fact_layoffs").select("fact_id").collect()] == [1]
