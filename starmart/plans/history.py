"""How events, companies and totals changed over time.

Everything starts from versions of events: rows of one ``event_no`` recorded at
different times. Versions and copies collapse in an aggregation before any
window runs, so a company or event with very many rows leaves one row per day or
quarter for the windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import group_stage, nan_to_null, parse_event_date
from starmart.operators.joins import bounded_broadcast
from starmart.operators.versions import latest_versions
from starmart.schema import EVENT_COLUMNS, EVENT_SCHEMA, MEASURE

INSERTED, UPDATED = "inserted", "updated"


def event_versions(events: DataFrame, parsed: DataFrame) -> DataFrame:
    """Snapshot and delivered rows of numbered events, with ``delivered`` and the ``order`` in which one replaces another."""
    nowhere = [F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("long").alias("line_no")]
    both = events.select(*EVENT_COLUMNS, *nowhere, F.lit(False).alias("delivered")).unionByName(
        parsed.select(*EVENT_COLUMNS, "file_name", "line_no", F.lit(True).alias("delivered")))
    order = F.struct("Date_added", "delivered", "file_name", "line_no")
    return both.where("event_no is not null").select(*EVENT_COLUMNS, "delivered", order.alias("order"))


def _comparable(row: Column, field: T.StructField) -> Column:
    value = row[field.name]
    return F.nanvl(value, F.lit(None)) if isinstance(field.dataType, T.DoubleType) else value


def event_change_log(events: DataFrame, parsed: DataFrame) -> DataFrame:
    """Every event that delivered rows added or changed, with the columns that differ and both headcounts.

    Only events named in the delivered rows can change; their rows before and
    after the merge come from one aggregation.
    """
    keys = bounded_broadcast(parsed.where("event_no is not null").select("event_no").distinct())
    versions = event_versions(events.join(keys, "event_no", "left_semi"), parsed)
    row = F.struct(*EVENT_COLUMNS)
    states = versions.groupBy("event_no").agg(
        F.max_by(row, F.when(~F.col("delivered"), F.col("order"))).alias("before"), F.max_by(row, "order").alias("after"))
    before, after = F.col("before"), F.col("after")
    changed = F.array_compact(F.array(*[
        F.when(~_comparable(before, f).eqNullSafe(_comparable(after, f)), F.lit(f.name)) for f in EVENT_SCHEMA.fields]))
    new = before.isNull()
    log = states.select(
        "event_no",
        F.when(new, INSERTED).otherwise(UPDATED).alias("change"),
        F.when(new, F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
        nan_to_null(before["Laid_Off"]).alias("laid_off_before"),
        nan_to_null(after["Laid_Off"]).alias("laid_off_after"),
    )
    return log.where((F.col("change") == INSERTED) | (F.size("changed_columns") > 0))


def company_days(events: DataFrame) -> DataFrame:
    """One row per company and day with current events: the funding-stage group of the event numbered last."""
    current = latest_versions(events.select("event_no", "Company", "Stage", "Date_layoffs", "Date_added"), "event_no", [F.col("Date_added")])
    dated = current.select("event_no", F.col("Company").alias("company_name"), parse_event_date("Date_layoffs").alias("event_date"),
                           group_stage("Stage").alias("stage_group"))
    dated = dated.where("company_name is not null and event_date is not null")
    return dated.groupBy("company_name", "event_date").agg(F.max_by("stage_group", "event_no").alias("stage_group"))


def company_stage_history(events: DataFrame) -> DataFrame:
    """The period in which each company belonged to each funding-stage group.

    A period starts at the first event of an unbroken run with one group and ends
    the day before the next run; the last one is open.
    """
    by_day = Window.partitionBy("company_name").orderBy("event_date")
    starts = company_days(events).withColumn("previous", F.lag("stage_group").over(by_day))
    starts = starts.where("previous is null or previous <> stage_group")
    following = F.lead("event_date").over(by_day)
    return starts.select("company_name", "stage_group", F.col("event_date").alias("valid_from"),
                         F.date_sub(following, 1).alias("valid_to"), following.isNull().alias("is_current"))


def time_to_next_round(events: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate, per funding-stage group, of how long companies go without another layoff round.

    A company's last round counts as a wait that is still open on the latest date of all.
    """
    rounds = company_days(events)
    latest = rounds.agg(F.max("event_date")).scalar()
    following = F.lead("event_date").over(Window.partitionBy("company_name").orderBy("event_date"))
    waits = rounds.withColumn("following", following).select(
        "stage_group", F.date_diff(F.coalesce("following", latest), "event_date").alias("days"), F.col("following").isNotNull().alias("ended"))
    # At most one row per group and day of history from here on.
    lengths = waits.groupBy("stage_group", "days").agg(F.count("*").alias("waits"), F.count_if("ended").alias("next_rounds"))
    longer = Window.partitionBy("stage_group").orderBy(F.desc("days"))
    steps = lengths.withColumn("at_risk", F.sum("waits").over(longer)).where("next_rounds > 0")
    left = F.collect_list(1 - F.col("next_rounds") / F.col("at_risk")).over(Window.partitionBy("stage_group").orderBy("days"))
    return steps.select("stage_group", "days", "at_risk", "next_rounds", F.aggregate(left, F.lit(1.0), lambda share, x: share * x).alias("share_without"))


def totals_as_known(events: DataFrame, parsed: DataFrame) -> DataFrame:
    """Totals of every event quarter as they were known at the end of every quarter in which something was recorded.

    Each event contributes its differences: a version adds its figure to its event quarter
    from the quarter it was recorded in, and takes back the version before it. Running sums over these few
    differences give all totals, without a pass per quarter.
    """
    def quarter(date: Column) -> Column:
        return F.year(date) * 4 + F.quarter(date) - 1

    versions = event_versions(events, parsed).where("Date_added is not null").select(
        "event_no", quarter(F.col("Date_added")).alias("known"), "order",
        F.struct(quarter(parse_event_date("Date_layoffs")).alias("at"), F.coalesce(nan_to_null("Laid_Off").try_cast(MEASURE), F.lit(0)).alias("laid_off")).alias("figure"))
    kept = versions.groupBy("event_no", "known").agg(F.max_by("figure", "order").alias("figure"))
    kept = kept.withColumn("earlier", F.lag("figure").over(Window.partitionBy("event_no").orderBy("known")))
    steps = kept.select("known", F.explode(F.array(
        F.struct(F.col("figure.at").alias("at"), F.lit(1).alias("events"), F.col("figure.laid_off").alias("laid_off")),
        F.struct(F.col("earlier.at").alias("at"), F.lit(-1).alias("events"), (-F.col("earlier.laid_off")).alias("laid_off")))).alias("step"))
    changes = steps.groupBy("known", F.col("step.at").alias("at")).agg(F.sum("step.events").alias("events"), F.sum("step.laid_off").alias("laid_off"))
    # A small table from here on: a row per two quarters. Number the known quarters, and let each sum hold until the next change.
    numbered = changes.withColumn("number", F.dense_rank().over(Window.orderBy("known")))
    numbered = numbered.withColumn("last", F.max("number").over(Window.partitionBy()))
    quarters = numbered.select("number", "known").distinct()
    by_quarter = Window.partitionBy("at").orderBy("number")
    held = numbered.where("at is not null").select(
        "at", F.sum("events").over(by_quarter).alias("events"), F.sum("laid_off").over(by_quarter).alias("laid_off"),
        "number", F.coalesce(F.lead("number").over(by_quarter) - 1, "last").alias("until"))
    held = held.withColumn("number", F.explode(F.sequence("number", "until")))
    return held.where("events > 0").join(F.broadcast(quarters), "number").select(
        F.floor(F.col("known") / 4).cast("int").alias("known_year"), (F.col("known") % 4 + 1).cast("int").alias("known_quarter"),
        F.floor(F.col("at") / 4).cast("int").alias("event_year"), (F.col("at") % 4 + 1).cast("int").alias("event_quarter"),
        F.col("events").cast("long").alias("events"), F.col("laid_off").cast("decimal(28,4)").alias("total_layoffs"))


def estimated_headcounts(events: DataFrame) -> DataFrame:
    """Headcounts of current events that report none, from staff counts before and after or from the percentage.

    Without its own count an event takes the company's last known one from an earlier
    day; later events never change an estimate.
    """
    current = latest_versions(events, "event_no", [F.col("Date_added")]).select(
        "event_no", "Company", parse_event_date("Date_layoffs").alias("day"), nan_to_null("Laid_Off").alias("laid_off"), nan_to_null("Percentage").alias("share"),
        F.col("Company_Size_before_Layoffs").alias("before"), F.col("Company_Size_after_layoffs").alias("after"))
    usable = F.when(F.col("after") >= 0, F.col("event_no"))
    days = current.where("Company is not null and day is not null").groupBy("Company", "day").agg(F.max_by("after", usable).alias("known"))
    past = Window.partitionBy("Company").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("Company", "day", F.last("known", ignorenulls=True).over(past).alias("earlier")).where("earlier is not null")
    staff = F.coalesce("before", "earlier")
    sizes, percentage = F.col("before") >= F.col("after"), F.col("share").between(0, 100) & staff.isNotNull()
    return current.where("laid_off is null").join(days, ["Company", "day"], "left").select(
        "event_no",
        F.when(sizes, (F.col("before") - F.col("after")).cast("double")).when(percentage, staff * F.col("share") / 100).alias("estimate"),
        F.when(sizes, "sizes").when(percentage, "percentage").alias("method"))
