"""Full refresh of the warehouse: ingest, transform, test.

Every table is published through ``Warehouse.publish``: the new rows are
written to a fresh version folder and the table is then pointed at it, so a
stopped run leaves each table either at its previous or at its new state, and
rerunning the refresh converges to the state of one clean run. Downstream
tables read their inputs back from the published tables, so silver is
computed once for its six readers, and every dense key is assigned from
stored, repeatable input.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart.plans import audits, bronze, mart, silver, star
from starmart.schema import BRONZE_SCHEMA
from starmart.sources.catalog import Warehouse
from starmart.sources.tables import spread

BRONZE = ("bronze", "bronze_layoffs")
STAGING = ("staging", "stg_layoffs")
SILVER = ("silver", "layoffs_standardized")
DIM_COMPANY = ("gold", "dim_company")
DIM_INDUSTRY = ("gold", "dim_industry")
DIM_LOCATION = ("gold", "dim_location")
DIM_DATE = ("gold", "dim_date")
FACT = ("gold", "fact_layoffs")
MART = ("gold", "comparison_mart")

TABLES = {
    "dim_company": DIM_COMPANY,
    "dim_industry": DIM_INDUSTRY,
    "dim_location": DIM_LOCATION,
    "dim_date": DIM_DATE,
}

# Steps in run order, with the phase each belongs to.
STEPS = (
    ("ingest", "bronze"),
    ("transform", "staging"),
    ("transform", "silver"),
    ("transform", "dim_company"),
    ("transform", "dim_industry"),
    ("transform", "dim_location"),
    ("transform", "dim_date"),
    ("transform", "fact_layoffs"),
    ("transform", "comparison_mart"),
    ("test", "quality_suite"),
)

REPORT_SCHEMA = T.StructType([T.StructField("phase", T.StringType()), T.StructField("succeeded", T.BooleanType())])


PHASES = ("ingest", "transform", "test")


class RunStopped(RuntimeError):
    """Raised when a refresh is asked to stop after a given step."""


class ChecksFailed(RuntimeError):
    """Raised by the test phase when some quality check has failures."""


@dataclass
class RefreshResult:
    phases: list[tuple[str, bool]] = field(default_factory=list)
    rows_written: dict[str, int] = field(default_factory=dict)
    failed_checks: list[tuple[str, int]] = field(default_factory=list)
    errors: list[str] = field(default_factory=list)
    seconds: dict[str, float] = field(default_factory=dict)

    @property
    def succeeded(self) -> bool:
        return bool(self.phases) and all(ok for _, ok in self.phases)

    def report(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.phases, REPORT_SCHEMA)


def _run_step(wh: Warehouse, step: str, events: DataFrame, lookup: DataFrame, result: RefreshResult) -> None:
    if step == "bronze":
        wh.bootstrap(*BRONZE, BRONZE_SCHEMA)
        result.rows_written["bronze"] = wh.publish(bronze.ingest_bronze(spread(events), lookup), *BRONZE)
    elif step == "staging":
        wh.publish_view(silver.staging_view_sql(wh.qualified(*BRONZE)), *STAGING)
    elif step == "silver":
        wh.publish(silver.silver(wh.table(*BRONZE)), *SILVER, count=False)
    elif step in ("dim_company", "dim_industry", "dim_location", "dim_date"):
        silver_table = wh.table(*SILVER)
        # Members never outnumber silver rows; counting stored silver reads only file footers.
        build = getattr(star, step)
        wh.publish(build(silver_table, silver_rows=silver_table.count()), *TABLES[step], count=False)
    elif step == "fact_layoffs":
        silver_table = wh.table(*SILVER)
        fact = star.fact_layoffs(
            silver_table,
            wh.table(*DIM_COMPANY),
            wh.table(*DIM_INDUSTRY),
            wh.table(*DIM_LOCATION),
            wh.table(*DIM_DATE),
            silver_is_stored=True,
        )
        wh.publish(fact, *FACT, count=False)
    elif step == "comparison_mart":
        wh.publish(mart.comparison_mart(wh.table(*SILVER)), *MART, count=False)
    elif step == "quality_suite":
        # 24 rows, one per check.
        result.failed_checks = [(r["check_name"], r["failures"]) for r in check_tables(wh).collect() if r["failures"]]
        if result.failed_checks:
            raise ChecksFailed(f"{len(result.failed_checks)} checks failed")
    else:
        raise ValueError(f"unknown step {step}")


def check_tables(wh: Warehouse) -> DataFrame:
    """Every quality check over the published tables, with its number of failures."""
    return audits.quality_suite(*[wh.table(*t) for t in (FACT, DIM_COMPANY, DIM_INDUSTRY, DIM_LOCATION, DIM_DATE, MART)])


def refresh_warehouse(
    events: DataFrame,
    lookup: DataFrame,
    warehouse: Warehouse,
    stop_after: str | None = None,
    phases: tuple[str, ...] = PHASES,
) -> RefreshResult:
    """Run the phases in order and stop at the first failed phase.

    Ingest and transform fail on read or write errors (recorded in
    ``errors``); test fails when any check reports failures. Tables are
    published before the checks run, so a failed test leaves them in place.
    ``stop_after`` names a step after which the run stops by raising
    ``RunStopped``, leaving a partial state exactly like an interrupted run.
    """
    result = RefreshResult()
    for phase in phases:
        ok = True
        for step in [s for p, s in STEPS if p == phase]:
            started = time.perf_counter()
            try:
                _run_step(warehouse, step, events, lookup, result)
            except ChecksFailed:
                ok = False
            except Exception as exc:
                result.errors.append(f"{step}: {type(exc).__name__}: {exc}")
                ok = False
            result.seconds[step] = time.perf_counter() - started
            if stop_after == step:
                raise RunStopped(f"stopped after {step}")
            if not ok:
                break
        result.phases.append((phase, ok))
        if not ok:
            break
    return result
