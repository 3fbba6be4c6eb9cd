"""How layoffs in the focus country follow those elsewhere, some quarters later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import FOCUS_COUNTRY, REST_SCOPE
from starmart.plans.mart import COMPARISON_MART_SQL


def sector_lag_correlation(mart: DataFrame, max_lag: int = 4, focus: str = FOCUS_COUNTRY, rest: str = REST_SCOPE) -> DataFrame:
    """Per industry with rows in both scopes and lag: correlation of the rest's headcount with the focus country's ``lag`` quarters later.

    Both series cover every calendar quarter of the mart, with 0 where it has
    no row. The correlation is null when either side is constant. ``mart`` is
    read several times, so pass a stored table; it holds one row per quarter,
    industry and scope however many events there are.
    """
    quarter = F.col("year") * 4 + F.col("quarter")
    headcount = F.col("total_layoffs").cast("double")
    series = mart.groupBy("industry", quarter.alias("q")).agg(
        F.sum(F.when(F.col("region_scope") == rest, headcount)).alias("rest"),
        F.sum(F.when(F.col("region_scope") == focus, headcount)).alias("focus"),
    )
    first, last = mart.agg(F.min(quarter), F.max(quarter)).first()
    industries = series.groupBy("industry").agg(F.count("rest").alias("a"), F.count("focus").alias("b")).where("a > 0 and b > 0")
    lagged = industries.select("industry", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_quarters"))
    # A lag as long as the calendar leaves no pair, but keeps its row.
    start, end = F.lit(first).cast("int"), F.lit(last).cast("int") - F.col("lag_quarters")
    pairs = lagged.select("industry", "lag_quarters", F.explode_outer(F.when(end >= start, F.sequence(start, end))).alias("q"))
    pairs = pairs.join(series.select("industry", "q", "rest"), ["industry", "q"], "left")
    later = series.select("industry", F.col("q").alias("later"), "focus")
    pairs = pairs.withColumn("later", F.col("q") + F.col("lag_quarters")).join(later, ["industry", "later"], "left")
    x, y = F.coalesce("rest", F.lit(0.0)), F.coalesce("focus", F.lit(0.0))
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    # ``corr`` fails on constant series, even where its result is not used.
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return pairs.groupBy("industry", "lag_quarters").agg(
        F.count("q").cast("int").alias("quarter_pairs"),
        F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation"),
    )


# Reference SQL (DuckDB dialect) for the lagged correlations.
SECTOR_LAG_SQL = f"""
WITH mart AS (SELECT *, year * 4 + quarter AS q FROM ({COMPARISON_MART_SQL}) m),
calendar AS (SELECT unnest(range(min(q), max(q) + 1)) AS q FROM mart),
sectors AS (SELECT industry FROM mart GROUP BY industry HAVING count(DISTINCT region_scope) = 2),
filled AS (
    SELECT s.industry, c.q,
           coalesce(sum(total_layoffs) FILTER (region_scope = '{REST_SCOPE}'), 0)::DOUBLE AS rest,
           coalesce(sum(total_layoffs) FILTER (region_scope = '{FOCUS_COUNTRY}'), 0)::DOUBLE AS focus
    FROM sectors s CROSS JOIN calendar c LEFT JOIN mart m ON m.industry = s.industry AND m.q = c.q
    GROUP BY ALL)
SELECT a.industry, CAST(lag AS INTEGER) AS lag_quarters, CAST(count(b.q) AS INTEGER) AS quarter_pairs,
       CASE WHEN min(a.rest) FILTER (b.q IS NOT NULL) < max(a.rest) FILTER (b.q IS NOT NULL) AND min(b.focus) < max(b.focus)
            THEN corr(a.rest, b.focus) END AS correlation
FROM filled a CROSS JOIN range(0, 5) lags(lag) LEFT JOIN filled b ON b.industry = a.industry AND b.q = a.q + lag
GROUP BY ALL"""
