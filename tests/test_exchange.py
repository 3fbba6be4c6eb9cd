"""Refresh from CSV files, hand-over to the dashboard, lagged correlations and weekly totals."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from starmart import cli, jobs
from starmart.plans.lags import SECTOR_LAG_SQL, sector_lag_correlation
from starmart.schema import MART_SCHEMA
from starmart.sources.catalog import TableMissing
from starmart.sources.files import MISSING_TOKENS, export_csv
from tests.conftest import assert_same_rows, rows_of


def test_refresh_from_csv_equals_refresh_from_tables(spark, sf_odd):
    base = tempfile.mkdtemp(prefix="csv-refresh-")
    events, cities = jobs.events(spark, sf_odd), jobs.lookup(spark, sf_odd)
    export_csv(events.select(*reversed(events.columns)).orderBy(F.rand(1)), f"{base}/events")
    export_csv(cities, f"{base}/cities")
    got = jobs.refresh_from_csv(spark, f"{base}/events", f"{base}/cities", f"{base}/warehouse")

    def without_tokens(df):
        return df.select(*[F.when(~F.col(c).isin(*MISSING_TOKENS), F.col(c)).alias(c) if kind == "string" else F.col(c) for c, kind in df.dtypes])

    want = jobs.bronze_plan.ingest_bronze(without_tokens(events), without_tokens(cities))
    assert rows_of(got) == rows_of(want)


def test_dashboard_export_hands_over_stored_tables(spark, sf_small, capsys):
    manifest = {r["export_name"]: r for r in jobs.dashboard_export(spark, sf_small).collect()}
    mart = spark.table("gold.comparison_mart")
    assert manifest["comparison_mart"]["row_count"] == mart.count()
    assert manifest["comparison_mart"]["total_layoffs"] == mart.agg(F.sum("total_layoffs")).first()[0]
    fact = spark.table("gold.fact_layoffs")
    assert manifest["map_extract"]["row_count"] == fact.count()
    assert manifest["map_extract"]["total_layoffs"] == fact.agg(F.sum("total_laid_off")).first()[0]
    target = tempfile.mkdtemp(prefix="dashboard-") + "/out"
    for _ in range(2):  # the second export replaces the first
        assert cli.main(["export", target]) == 0
        assert f"comparison_mart: {mart.count()} rows" in capsys.readouterr().out
    with pytest.raises(TableMissing, match="build the warehouse first"):
        jobs.export_dashboard(spark, target, namespaces=("nowhere",))


@pytest.mark.parametrize("folder_fixture", ["sf_small", "sf_odd"])
def test_lagged_correlations_match_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(jobs.sector_lag_correlation(spark, folder), SECTOR_LAG_SQL, folder)


def test_lagged_correlation_of_shifted_constant_and_short_series(spark):
    rows = [(2022 + q // 4, q % 4 + 1, "shifted", scope, 1, n) for q, a, b in [(0, 5, 1), (1, 9, 5), (2, 2, 9), (3, 7, 2)]
            for scope, n in (("Global", a), ("Indonesia", b))]
    rows += [(2022, q, "constant", scope, 1, 3) for q in (1, 2, 3, 4) for scope in ("Global", "Indonesia")]
    rows += [(2022, 1, "one scope", "Global", 1, 3)]
    mart = spark.createDataFrame(rows, "year int, quarter int, industry string, region_scope string, c long, n int")
    mart = mart.select("year", "quarter", "industry", "region_scope", F.col("n").cast("decimal(28,4)").alias("total_layoffs"))
    got = {(r["industry"], r["lag_quarters"]): (r["quarter_pairs"], r["correlation"]) for r in sector_lag_correlation(mart).collect()}
    assert set(got) == {(i, lag) for i in ("shifted", "constant") for lag in range(5)}
    assert got["shifted", 1] == (3, pytest.approx(1.0)) and got["shifted", 3] == (1, None) and got["shifted", 4] == (0, None)
    assert all(got["constant", lag] == (4 - lag, None) for lag in range(5))
    assert sector_lag_correlation(spark.createDataFrame([], MART_SCHEMA)).count() == 0
