"""Publishing, refresh, restart and export behaviour of the catalog."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import refresh
from starmart.plans.mart import comparison_mart
from starmart.schema import BRONZE_SCHEMA
from starmart.sources.catalog import TableMissing, Warehouse
from tests.conftest import rows_of

TABLES = [refresh.BRONZE, refresh.SILVER, refresh.DIM_COMPANY, refresh.DIM_INDUSTRY, refresh.DIM_LOCATION,
          refresh.DIM_DATE, refresh.FACT, refresh.MART]


def _warehouse(spark, tag):
    root = tempfile.mkdtemp(prefix=f"wh-{tag}-")
    layers = {layer: f"{layer}_{tag}" for layer in ("bronze", "staging", "silver", "gold")}
    return Warehouse(spark, root, layers)


def _snapshot(wh):
    return {name: rows_of(wh.table(*t)) for t in TABLES for name in [t[1]]}


def test_refresh_publishes_every_layer_and_is_idempotent(spark, sf_small):
    wh = _warehouse(spark, "idem")
    ev, lk = jobs.events(spark, sf_small), jobs.lookup(spark, sf_small)
    first = refresh.refresh_warehouse(ev, lk, wh)
    assert [p for p, _ in first.phases] == ["ingest", "transform", "test"]
    assert first.phases[0][1] and first.phases[1][1]
    # Facts with a null company or industry key make the test phase fail.
    assert not first.phases[2][1]
    assert {name for name, _ in first.failed_checks} <= {
        "not_null_fact_layoffs_company_id", "not_null_fact_layoffs_industry_id", "assert_valid_coordinates"}
    view = spark.table(wh.qualified(*refresh.STAGING))
    assert view.count() == first.rows_written["bronze"]
    before = _snapshot(wh)
    refresh.refresh_warehouse(ev, lk, wh)
    assert _snapshot(wh) == before
    assert spark.table(wh.qualified(*refresh.STAGING)).count() == first.rows_written["bronze"]


def test_rerun_after_stop_equals_clean_run(spark, sf_small):
    ev, lk = jobs.events(spark, sf_small), jobs.lookup(spark, sf_small)
    clean = _warehouse(spark, "clean")
    refresh.refresh_warehouse(ev, lk, clean)
    for step in ("bronze", "silver", "dim_location", "fact_layoffs"):
        wh = _warehouse(spark, f"stop_{step}")
        with pytest.raises(refresh.RunStopped):
            refresh.refresh_warehouse(ev, lk, wh, stop_after=step)
        refresh.refresh_warehouse(ev, lk, wh)
        assert _snapshot(wh) == _snapshot(clean), step


def test_failed_publish_leaves_the_table_readable(spark, sf_small):
    wh = _warehouse(spark, "fail")
    ev, lk = jobs.events(spark, sf_small), jobs.lookup(spark, sf_small)
    refresh.refresh_warehouse(ev, lk, wh)
    before = wh.table(*refresh.BRONZE).count()
    bad = jobs.ingest_bronze(spark, sf_small).withColumn("Laid_Off", F.lit("not a number"))
    with pytest.raises(ValueError):
        wh.publish(bad, *refresh.BRONZE)
    assert wh.table(*refresh.BRONZE).count() == before


def test_bootstrap_creates_typed_empty_table_once(spark):
    wh = _warehouse(spark, "boot")
    assert wh.bootstrap("bronze", "t", BRONZE_SCHEMA)
    assert not wh.bootstrap("bronze", "t", BRONZE_SCHEMA)
    t = wh.table("bronze", "t")
    assert t.count() == 0 and [f.dataType for f in t.schema] == [f.dataType for f in BRONZE_SCHEMA]


def test_append_modes(spark, sf_small):
    wh = _warehouse(spark, "append")
    rows = jobs.ingest_bronze(spark, sf_small)
    wh.publish(rows, *refresh.BRONZE)
    wh.append(rows, *refresh.BRONZE)
    assert wh.table(*refresh.BRONZE).count() == 2 * rows.count()
    with pytest.raises(FileExistsError):
        wh.append(rows, *refresh.BRONZE, mode="errorifexists")


def test_mart_export_prefers_gold_and_round_trips(spark, sf_small):
    mart = comparison_mart(jobs.silver_standardized(spark, sf_small))
    spark.sql("CREATE DATABASE IF NOT EXISTS public_gold")
    out = tempfile.mkdtemp(prefix="export-")
    spark.sql("DROP TABLE IF EXISTS gold.comparison_mart")
    spark.sql("DROP TABLE IF EXISTS public_gold.comparison_mart")
    with pytest.raises(TableMissing, match="build the warehouse first"):
        jobs.export_mart(spark, os.path.join(out, "none"))
    assert not os.path.exists(os.path.join(out, "none"))
    Warehouse(spark, tempfile.mkdtemp(), {"gold": "public_gold"}).publish(mart.limit(3), "gold", "comparison_mart")
    assert jobs.export_mart(spark, os.path.join(out, "public")).count() == 3
    Warehouse(spark, tempfile.mkdtemp()).publish(mart, "gold", "comparison_mart")
    back = jobs.export_mart(spark, os.path.join(out, "gold"))
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in mart.schema]
    assert rows_of(back) == rows_of(mart)


def test_csv_keeps_spaces_and_quotes(spark):
    from starmart.sources.files import export_csv, read_csv

    # Made-up rows with surrounding spaces, quotes and commas.
    df = spark.createDataFrame([(" a ", 'say "hi", ok'), ("b", None)], "x string, y string")
    path = os.path.join(tempfile.mkdtemp(), "csv")
    export_csv(df, path)
    assert rows_of(read_csv(spark, path, df.schema)) == rows_of(df)


def test_map_extract_csv_round_trip(spark, sf_odd):
    path = os.path.join(tempfile.mkdtemp(), "map")
    back = jobs.export_map_extract(spark, sf_odd, path)
    assert rows_of(back) == rows_of(jobs.map_extract(spark, sf_odd))


def test_csv_scan_reads_dirty_input_leniently(spark, tmp_path):
    from starmart.schema import EVENT_SCHEMA
    from starmart.sources.files import csv_scan

    # Made-up rows with the kinds of dirt raw event files carry.
    text = (
        "event_no,Company,Laid_Off,Date_layoffs,Year,Notes\n"
        '1,"Acme, Inc",120,2023-01-05,2023,x\n'
        '2,Beta,"\t80",2023-02-31,NA,\n'
        "3,NULL,\"1,200\",2024-01-02 10:00:00,2024,y\n"
    )
    (tmp_path / "events.csv").write_text(text, encoding="utf-8")
    df = csv_scan(spark, str(tmp_path / "events.csv"), EVENT_SCHEMA)
    rows = {r["event_no"]: r for r in df.collect()}
    assert rows[1]["Company"] == "Acme, Inc" and rows[1]["Laid_Off"] == 120.0
    assert rows[2]["Laid_Off"] == 80.0 and rows[2]["Year"] is None
    assert rows[3]["Company"] is None and rows[3]["Laid_Off"] is None
    assert rows[3]["Country"] is None and "Notes" in df.columns
    assert df.schema["Date_layoffs"].dataType.simpleString() == "string"


def test_command_line_refresh_reports_failed_checks(spark, sf_small, capsys):
    from starmart import cli

    root = tempfile.mkdtemp(prefix="wh-cli-")
    assert cli.main(["refresh", sf_small, root]) == 1
    out = capsys.readouterr().out
    assert "ingest: ok" in out and "transform: ok" in out and "test: FAILED" in out
    assert "not_null_fact_layoffs_company_id" in out
    assert cli.main(["nonsense"]) == 2
