"""Physical plans: everything stays JVM-side, nothing fact-sized goes through one partition."""

from __future__ import annotations

import pytest

from starmart import jobs
from starmart.plans import mart, silver, star

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def built(spark, sf_small):
    return jobs.Star(spark, sf_small)


def test_ingest_does_not_shuffle_events(spark, sf_small, capsys):
    plan = _plan(jobs.bronze_rows(spark, sf_small), capsys)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_fact_joins_are_map_side_for_bounded_dimensions(spark, built, capsys):
    plan = _plan(star.fact_rows(built.silver, built.company, built.industry, built.location, built.date), capsys)
    assert plan.count("BroadcastHashJoin") >= 4
    assert "Exchange hashpartitioning" not in plan


def test_mart_pushes_filters_and_prunes_columns(spark, built, capsys):
    plan = _plan(mart.comparison_mart(built.silver), capsys)
    assert "PushedFilters: [IsNotNull(date_layoffs), IsNotNull(industry_clean)]" in plan
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "funding_stage" not in read_schema and "company_name" in read_schema
    assert "partial_count(distinct" in plan or "partial_sum" in plan


def test_spread_leaves_split_inputs_alone(spark, capsys):
    from starmart.sources.tables import spread

    cores = spark.sparkContext.defaultParallelism
    split = spark.range(1000, numPartitions=cores * 2)
    assert spread(split) is split
    single = spread(spark.range(1000, numPartitions=1))
    assert single.rdd.getNumPartitions() == cores
    assert "RoundRobinPartitioning" in _plan(single, capsys)
