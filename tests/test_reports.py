"""Reports and audits against independent SQL statements of the same results."""

from __future__ import annotations

import pytest

from starmart import jobs


def test_approx_companies_within_five_percent(spark, sf_odd):
    from pyspark.sql import functions as F

    from starmart.plans.mart import MART_KEY

    approx = jobs.approx_companies_per_group(spark, sf_odd)
    exact = jobs.comparison_mart(spark, sf_odd)
    joined = approx.join(exact, MART_KEY).collect()
    assert len(joined) == exact.count() == approx.count()
    for r in joined:
        n = r["total_companies_impacted"]
        assert abs(r["approx_companies"] - n) <= 0.05 * n
        assert r["approx_companies"] == 0 or n > 0
    assert approx.agg(F.sum("total_layoffs")).first()[0] == exact.agg(F.sum("total_layoffs")).first()[0]


def test_approx_quantiles_within_rank_tolerance(spark, sf_odd):
    import math
    from collections import defaultdict

    from pyspark.sql import functions as F

    silver = jobs.silver_standardized(spark, sf_odd)
    rows = silver.where(F.col("industry_clean").isNotNull() & F.col("laid_off_count").isNotNull()).select(
        "industry_clean", F.when(F.col("country") == "Indonesia", "Indonesia").otherwise("Global").alias("s"),
        F.col("laid_off_count").cast("double").alias("x")).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r[0], r[1])].append(r[2])
    got = {(r["industry"], r["region_scope"]): r for r in jobs.approx_layoff_quantiles(spark, sf_odd).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key]["events"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[key][col]
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (key, q)
