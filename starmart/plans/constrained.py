"""Standalone variant of the star with declared constraints.

Silver keeps the raw column names; keys are serial (dense 1..N, assigned in
sorted order so they repeat across runs). Rows that break a declared text length,
primary key or foreign key are set aside in a table of their own with the rule they
broke, and the others load. Tables are created with declared ``VARCHAR(n)``
types, so Spark itself also refuses over-long texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import group_stage, normalize_industry
from starmart.operators.keys import dense_key
from starmart.operators.quality import check_unique
from starmart.plans import silver as silver_plan
from starmart.plans import star
from starmart.plans.star import decimal_coordinate
from starmart.session import materialize
from starmart.sources.catalog import Warehouse

# Declared text lengths per table column.
LENGTHS = {
    "dim_company": {"company_name": 255, "stage_group": 100},
    "dim_industry": {"industry_name": 255},
    "dim_location": {"city": 255, "country": 255, "continent": 255},
}

DDL = {
    "dim_company": "company_id BIGINT NOT NULL, company_name VARCHAR(255), stage_group VARCHAR(100)",
    "dim_industry": "industry_id BIGINT NOT NULL, industry_name VARCHAR(255)",
    "dim_location": "location_id BIGINT NOT NULL, city VARCHAR(255), country VARCHAR(255), continent VARCHAR(255), "
    "latitude DECIMAL(18,7), longitude DECIMAL(18,7)",
    "dim_date": "date_id BIGINT NOT NULL, full_date DATE, day INT, month INT, quarter INT, year INT",
    "fact_layoffs": "fact_id BIGINT NOT NULL, company_id BIGINT, industry_id BIGINT, location_id BIGINT, date_id BIGINT, "
    "total_laid_off DECIMAL(18,4), percentage DECIMAL(18,4), funds_raised DECIMAL(18,4)",
}


#: The fact's foreign keys and the tables they point to.
PARENTS = {"company_id": "dim_company", "industry_id": "dim_industry", "location_id": "dim_location", "date_id": "dim_date"}


def raw_silver(bronze: DataFrame) -> DataFrame:
    """Bronze with its raw column names plus ``industry_clean`` and ``stage_group``."""
    return bronze.select("*", normalize_industry("Industry").alias("industry_clean"), group_stage("Stage").alias("stage_group"))


def _members(silver: DataFrame) -> dict[str, tuple[DataFrame, str, list[str]]]:
    """Rows of each dimension, with the name of its key and the columns that order it."""
    date = F.col("Date_layoffs")
    return {
        "dim_company": (silver.where("Company is not null").select(F.col("Company").alias("company_name"), "stage_group"),
                        "company_id", ["company_name", "stage_group"]),
        "dim_industry": (silver.where("industry_clean is not null").select(F.col("industry_clean").alias("industry_name")), "industry_id", ["industry_name"]),
        "dim_location": (
            silver.where("Location_HQ is not null").select(
                F.col("Location_HQ").alias("city"), F.col("Country").alias("country"), F.col("Continent").alias("continent"),
                decimal_coordinate("latitude").alias("latitude"), decimal_coordinate("longitude").alias("longitude")),
            "location_id", star.LOCATION_COLUMNS),
        "dim_date": (
            silver.where(date.isNotNull()).select(date.alias("full_date"), F.dayofmonth(date).alias("day"), F.month(date).alias("month"),
                                                  F.quarter(date).alias("quarter"), F.year(date).alias("year")),
            "date_id", ["full_date"]),
    }


def _broken_length(table: str) -> Column:
    """The first declared length that a row exceeds, as a rule's name; null when it keeps them all."""
    return F.coalesce(F.lit(None).cast("string"), *[
        F.when(F.length(column) > length, F.lit(f"{column} longer than {length}")) for column, length in LENGTHS.get(table, {}).items()])


def _rejected(table: str, rows: DataFrame, rule: Column) -> DataFrame:
    """Rows set aside, in the common shape of the reject table: where they were meant to go, the broken rule and the values."""
    values = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})
    return rows.select(F.lit(table).alias("table_name"), rule.alias("rule"), values.alias("row"))


def _split_by_key(table: str, rows: DataFrame, key: str) -> tuple[DataFrame, list[DataFrame]]:
    """Rows whose primary key is present and new, and the others as rejects."""
    repeats = check_unique(rows, key).select(F.col("unique_field").alias(key))
    broken = rows.where(F.col(key).isNull()), rows.join(repeats, key, "left_semi")
    if all(part.isEmpty() for part in broken):
        return rows, []
    numbered = rows.withColumn("_copy", F.row_number().over(Window.partitionBy(key).orderBy(*[c for c in rows.columns if c != key])))
    bad = F.when(F.col(key).isNull(), f"{key} is null").when(F.col("_copy") > 1, f"{key} repeats")
    marked = numbered.withColumn("_rule", bad)
    return marked.where("_rule is null").select(*rows.columns), [_rejected(table, marked.where("_rule is not null").drop("_copy"), F.col("_rule"))]


def load(tables: dict[str, tuple[DataFrame, str]], warehouse: Warehouse, layer: str = "standalone") -> list[DataFrame]:
    """Insert keyed rows into the declared tables in order and return what each key constraint rejects.

    A row that repeats a primary key or names a parent that was not loaded stays
    out; all others load. ``tables`` maps each table to its rows and its primary key, dimensions first.
    """
    rejects = []
    for name, (rows, key) in tables.items():
        accepted, broken = _split_by_key(name, rows, key)
        if name == "fact_layoffs":
            for parent_key, parent in PARENTS.items():
                known = warehouse.table(layer, parent).select(parent_key)
                orphans = accepted.where(F.col(parent_key).isNotNull()).join(known, parent_key, "left_anti").select(*accepted.columns)
                if orphans.isEmpty():
                    continue
                broken.append(_rejected(name, orphans, F.lit(f"{parent_key} has no row in {parent}")))
                accepted = accepted.join(orphans.select(key), key, "left_anti").select(*rows.columns)
        warehouse.publish_declared(accepted, layer, name, DDL[name])
        rejects += broken
    return rejects


def load_constrained_star(bronze: DataFrame, warehouse: Warehouse, layer: str = "standalone") -> DataFrame:
    """Build the standalone star with its declared lengths and keys, setting aside rows that break a rule.

    Stores silver, the five tables and the rejected rows in ``layer``. Dimension rows with an
    over-long text are rejected whole, before keys are numbered, so keys stay without gaps; facts find loaded
    rows only. Returns for every table its loaded and rejected rows, and for a
    dimension the facts without a key to it.
    """
    warehouse.publish(raw_silver(bronze), layer, "silver_layoffs", count=False)
    silver = warehouse.table(layer, "silver_layoffs")
    rejects, counts = [], []
    for name, (members, key, order) in _members(silver).items():
        checked = materialize(members.distinct().withColumn("_rule", _broken_length(name)), name)
        rejects.append(_rejected(name, checked.where("_rule is not null"), F.col("_rule")))
        rejects += load({name: (dense_key(checked.where("_rule is null").drop("_rule"), key, order_by=order), key)}, warehouse, layer)
    stored = [warehouse.table(layer, name) for name in ("dim_company", "dim_industry", "dim_location", "dim_date")]
    fact = materialize(star.fact_layoffs(silver_plan.silver(silver), *stored, silver_is_stored=True), "facts")  # every key constraint reads it
    rejects += load({"fact_layoffs": (fact, "fact_id")}, warehouse, layer)
    warehouse.publish(reduce(DataFrame.union, rejects), layer, "rejected_rows", count=False)

    facts = warehouse.table(layer, "fact_layoffs")
    missing = facts.agg(*[F.count_if(F.col(key).isNull()).alias(parent) for key, parent in PARENTS.items()])
    missing = missing.unpivot([], list(PARENTS.values()), "table_name", "facts_without_key")
    for name in DDL:
        counts.append(warehouse.table(layer, name).agg(F.count("*").alias("loaded_rows")).select(F.lit(name).alias("table_name"), "loaded_rows"))
    rejected = warehouse.table(layer, "rejected_rows").groupBy("table_name").agg(F.count("*").alias("rejected_rows"))
    return reduce(DataFrame.union, counts).join(rejected, "table_name", "left").join(missing, "table_name", "left").select(
        "table_name", "loaded_rows", F.coalesce("rejected_rows", F.lit(0).cast("long")).alias("rejected_rows"), "facts_without_key")
