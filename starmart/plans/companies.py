"""Which spellings mean the same company, and which layoffs were reported twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import parse_event_date
from starmart.operators.versions import latest_versions


def company_key(name: Column) -> Column:
    """Letters and digits of a name in lower case; a name without any is its own key, marked by a space in front."""
    key = F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]", "")
    return F.when(key != "", key).otherwise(F.concat(F.lit(" "), name))


def company_master(events: DataFrame) -> DataFrame:
    """Every company spelling with the spelling that stands for its company: the one with the most events.

    Copies and versions of an event count once; ties go to the first spelling in code-point order.
    """
    named = events.where("Company is not null").select(F.col("Company").alias("company_name"), "event_no").distinct()
    spellings = named.groupBy("company_name").agg(F.count("event_no").alias("events"))
    best = Window.partitionBy(company_key(F.col("company_name"))).orderBy(F.desc("events"), "company_name")
    return spellings.select("company_name", F.first("company_name").over(best).alias("master_name"), "events")


def double_reported_layoffs(events: DataFrame, max_days: int = 7) -> DataFrame:
    """Events that report a layoff which another event number holds too, and the headcount counted more than once.

    Reports match when company and headcount are equal and their dates at most
    ``max_days`` apart; matches chain.
    """
    current = latest_versions(events.select("event_no", "Company", "Laid_Off", "Date_layoffs", "Date_added"), "event_no", [F.col("Date_added")])
    reports = current.select("event_no", company_key(F.col("Company")).alias("company"), parse_event_date("Date_layoffs").alias("event_date"), F.col("Laid_Off").alias("laid_off"))
    reports = reports.where("company is not null and event_date is not null and laid_off > 0 and not isnan(laid_off)")
    layoff = ["company", "laid_off"]
    days = reports.groupBy(*layoff, "event_date").agg(F.min("event_no").alias("first"), F.count("*").alias("n"))
    by_day = Window.partitionBy(*layoff).orderBy("event_date")
    gap = F.date_diff("event_date", F.lag("event_date").over(by_day))
    days = days.withColumn("starts", F.when(gap <= max_days, 0).otherwise(1)).withColumn("chain", F.sum("starts").over(by_day))
    chain = Window.partitionBy(*layoff, "chain")
    days = days.select(*layoff, "event_date", F.min("first").over(chain).alias("layoff_no"), F.sum("n").over(chain).alias("reports")).where("reports > 1")
    return reports.join(days, [*layoff, "event_date"]).select(
        "event_no", "layoff_no", "reports", "event_date", "laid_off",
        F.when(F.col("event_no") == F.col("layoff_no"), 0.0).otherwise(F.col("laid_off")).alias("overcounted"))
