"""Published queries of the warehouse.

Every function takes a session and the folder holding the source tables
(``layoff_events.parquet``, ``city_coordinates.parquet``,
``event_feed_lines.parquet``) and returns a DataFrame. Most are lazy; those
that publish tables, export files or stage shared intermediates do that work
when called. They compose the plans; none collects table data to the driver.
"""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.versions import latest_versions
from starmart.plans import audits, companies, constrained, history, incremental, lags, regions, reports, star_merge
from starmart.plans import bronze as bronze_plan
from starmart.plans import feed as feed_plan
from starmart.plans import mart as mart_plan
from starmart.plans import refresh as refresh_plan
from starmart.plans import silver as silver_plan
from starmart.plans import star
from starmart.schema import BRONZE_SCHEMA, EVENT_SCHEMA, MART_SCHEMA
from starmart.session import materialize, scratch_path, warehouse_root
from starmart.sources.catalog import Warehouse, find_table
from starmart.sources.files import csv_scan, export_csv, read_csv
from starmart.sources.tables import EVENTS, FEED_LINES, LOOKUP, read_source, spread

log = logging.getLogger(__name__)

# ---------------------------------------------------------------- inputs


def events(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, EVENTS)


def lookup(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, LOOKUP)


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, FEED_LINES)


# ---------------------------------------------------------------- build


def bronze_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, enriched snapshot rows (see ``plans.bronze.ingest_bronze``)."""
    return bronze_plan.ingest_bronze(spread(events(spark, folder)), lookup(spark, folder))


def silver_rows(spark: SparkSession, folder: str) -> DataFrame:
    return silver_plan.silver(bronze_rows(spark, folder))


def mart_rows(spark: SparkSession, folder: str) -> DataFrame:
    return mart_plan.comparison_mart(silver_rows(spark, folder))


def _published(rows: DataFrame, target: tuple[str, str]) -> DataFrame:
    """Replace the rows of a warehouse table and return what is stored."""
    wh = warehouse(rows.sparkSession)
    wh.publish(rows, *target, count=False)
    return wh.table(*target)


def ingest_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Load the snapshot into the bronze table, created empty if absent, and log the rows written."""
    wh = warehouse(spark)
    wh.bootstrap(*refresh_plan.BRONZE, BRONZE_SCHEMA)
    written = wh.publish(bronze_rows(spark, folder), *refresh_plan.BRONZE)
    log.info("%d rows written to %s", written, ".".join(refresh_plan.BRONZE))
    return wh.table(*refresh_plan.BRONZE)


def staging_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the analysis columns of the stored bronze table as a view in the staging layer."""
    ingest_bronze(spark, folder)
    wh = warehouse(spark)
    wh.publish_view(silver_plan.staging_view_sql(wh.qualified(*refresh_plan.BRONZE)), *refresh_plan.STAGING)
    return wh.table(*refresh_plan.STAGING)


def silver_standardized(spark: SparkSession, folder: str) -> DataFrame:
    return _published(silver_rows(spark, folder), refresh_plan.SILVER)


def dim_company(spark: SparkSession, folder: str) -> DataFrame:
    return _published(star.dim_company(silver_rows(spark, folder)), refresh_plan.DIM_COMPANY)


def dim_industry(spark: SparkSession, folder: str) -> DataFrame:
    return _published(star.dim_industry(silver_rows(spark, folder)), refresh_plan.DIM_INDUSTRY)


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    return _published(star.dim_location(silver_rows(spark, folder)), refresh_plan.DIM_LOCATION)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return _published(star.dim_date(silver_rows(spark, folder)), refresh_plan.DIM_DATE)


class Star:
    """The star built from one folder; each part is built on first use.

    Silver feeds four dimensions, the fact and the mart, and each dimension
    is read by the fact's joins and their size checks, so these are written
    once to the shared checkpoint folder and read back. ``fact_rows`` is the fact
    without its row number, enough for every report that does not show
    ``fact_id``; numbering costs one more shuffle and checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @cached_property
    def silver(self) -> DataFrame:
        return materialize(silver_rows(self.spark, self.folder), "silver")

    @cached_property
    def silver_rows(self) -> int:
        return self.silver.count()

    @cached_property
    def company(self) -> DataFrame:
        return materialize(star.dim_company(self.silver, silver_rows=self.silver_rows), "dim-company")

    @cached_property
    def industry(self) -> DataFrame:
        return materialize(star.dim_industry(self.silver, silver_rows=self.silver_rows), "dim-industry")

    @cached_property
    def location(self) -> DataFrame:
        return materialize(star.dim_location(self.silver, silver_rows=self.silver_rows), "dim-location")

    @cached_property
    def date(self) -> DataFrame:
        return materialize(star.dim_date(self.silver, silver_rows=self.silver_rows), "dim-date")

    @cached_property
    def fact_rows(self) -> DataFrame:
        return star.fact_rows(self.silver, self.company, self.industry, self.location, self.date)

    @cached_property
    def fact(self) -> DataFrame:
        return star.fact_layoffs(
            self.silver,
            self.company,
            self.industry,
            self.location,
            self.date,
            silver_is_stored=True,
        )


def fact_layoffs(spark: SparkSession, folder: str) -> DataFrame:
    return _published(Star(spark, folder).fact, refresh_plan.FACT)


def comparison_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: quarterly distinct companies and headcount, focus country versus the rest, stored in the gold layer."""
    return _published(mart_rows(spark, folder), refresh_plan.MART)


def map_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The map extract as a headed CSV folder in the session's scratch space, read back."""
    return export_map_extract(spark, folder, scratch_path(spark, "map-csv"))


def export_map_extract(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Write the map extract as a headed CSV folder at ``path`` and return the rows read back."""
    s = Star(spark, folder)
    rows = star.map_extract(s.fact_rows, s.company, s.industry, s.location, s.date)
    export_csv(rows, path)
    return read_csv(spark, path, rows.schema)


# ---------------------------------------------------------------- mart reports


def mart_slice(spark: SparkSession, folder: str) -> DataFrame:
    return reports.mart_slice(mart_rows(spark, folder))


def sector_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sector_comparison(mart_rows(spark, folder))


def sector_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sector_concentration(mart_rows(spark, folder))


def focus_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return reports.focus_ratio(mart_rows(spark, folder))


def onset_lag(spark: SparkSession, folder: str) -> DataFrame:
    return reports.onset_lag(mart_rows(spark, folder))


def quarter_over_quarter_change(spark: SparkSession, folder: str) -> DataFrame:
    return reports.quarter_over_quarter_change(mart_rows(spark, folder))


def cumulative_layoffs_by_scope(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cumulative_layoffs_by_scope(mart_rows(spark, folder))


def top_industries_per_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_industries_per_quarter(mart_rows(spark, folder))


def sector_lag_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """How closely each sector's layoffs in the focus country follow the rest of the world's, from the stored mart."""
    return lags.sector_lag_correlation(comparison_mart(spark, folder))


def focus_country_mart(spark: SparkSession, folder: str, focus: str = mart_plan.FOCUS_COUNTRY) -> DataFrame:
    return mart_plan.comparison_mart(silver_rows(spark, folder), focus)


def approx_companies_per_group(spark: SparkSession, folder: str) -> DataFrame:
    return mart_plan.approx_comparison_mart(silver_rows(spark, folder))


# ---------------------------------------------------------------- silver reports


def top_events(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_events(silver_rows(spark, folder))


def top_companies_by_total(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_companies_by_total(silver_rows(spark, folder))


def yearly_scope_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.yearly_scope_totals(silver_rows(spark, folder))


def country_quarter_layoffs(spark: SparkSession, folder: str) -> DataFrame:
    return reports.country_quarter_layoffs(silver_rows(spark, folder))


def company_layoff_history(spark: SparkSession, folder: str) -> DataFrame:
    return reports.company_layoff_history(silver_rows(spark, folder))


def repeat_layoff_companies(spark: SparkSession, folder: str) -> DataFrame:
    return reports.repeat_layoff_companies(silver_rows(spark, folder))


def industry_stage_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.industry_stage_matrix(silver_rows(spark, folder))


def city_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    return reports.city_hotspots(silver_rows(spark, folder))


def country_rank_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.country_rank_per_year(silver_rows(spark, folder))


def largest_event_per_company(spark: SparkSession, folder: str) -> DataFrame:
    return reports.largest_event_per_company(silver_rows(spark, folder))


def funding_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.funding_by_stage(silver_rows(spark, folder))


def layoff_size_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return reports.layoff_size_buckets(silver_rows(spark, folder))


def split_company_keys(spark: SparkSession, folder: str) -> DataFrame:
    return reports.split_company_keys(star.dim_company(silver_rows(spark, folder)))


def monthly_layoff_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_layoff_trend(silver_rows(spark, folder))


def approx_layoff_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_layoff_quantiles(silver_rows(spark, folder))


# ---------------------------------------------------------------- checks and audits


def quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the warehouse's tables, then run every check on what is stored."""
    wh = warehouse(spark)
    refresh_plan.refresh_warehouse(events(spark, folder), lookup(spark, folder), wh, phases=("ingest", "transform"))
    return refresh_plan.check_tables(wh)


def row_count_census(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return audits.row_count_census(
        {
            "bronze_layoffs": bronze_rows(spark, folder),
            "dim_company": s.company,
            "dim_industry": s.industry,
            "dim_location": s.location,
            "dim_date": s.date,
            "fact_layoffs": s.fact_rows,
            "comparison_mart": mart_plan.comparison_mart(s.silver),
        }
    )


def row_parity(spark: SparkSession, folder: str) -> DataFrame:
    return audits.row_parity(bronze_rows(spark, folder), Star(spark, folder).fact_rows)


def unresolved_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    return audits.unresolved_fact_keys(Star(spark, folder).fact_rows)


def orphan_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    s = Star(spark, folder)
    return audits.orphan_fact_keys(s.fact_rows, s.company, s.industry, s.location, s.date)


def coordinate_violations(spark: SparkSession, folder: str) -> DataFrame:
    return audits.coordinate_violations(star.dim_location(silver_rows(spark, folder)))


def location_fanout_report(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_rows(spark, folder)
    return audits.location_fanout_report(s, star.dim_location(s))


def duplicate_lookup_cities(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_lookup_cities(lookup(spark, folder))


def unmatched_cities(spark: SparkSession, folder: str) -> DataFrame:
    return audits.unmatched_cities(events(spark, folder), lookup(spark, folder))


def coordinate_fill_sources(spark: SparkSession, folder: str) -> DataFrame:
    return audits.coordinate_fill_sources(events(spark, folder), lookup(spark, folder))


def industry_recode_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.industry_recode_audit(silver_rows(spark, folder))


def stage_recode_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.stage_recode_audit(silver_rows(spark, folder))


def unparseable_dates(spark: SparkSession, folder: str) -> DataFrame:
    return audits.unparseable_dates(events(spark, folder))


def year_column_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return audits.year_column_mismatch(events(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_arrivals(events(spark, folder))


def size_inconsistency(spark: SparkSession, folder: str) -> DataFrame:
    return audits.size_inconsistency(events(spark, folder))


def continent_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.continent_conflicts(events(spark, folder))


def lookup_coordinate_parse(spark: SparkSession, folder: str) -> DataFrame:
    return bronze_plan.parse_lookup(lookup(spark, folder))


# ---------------------------------------------------------------- delivered files


def parsed_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feed_plan.parse_feed(spread(feed_lines(spark, folder)))


def merged_events(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every event over the snapshot and the delivered files."""
    return feed_plan.upsert_events(events(spark, folder), parsed_feed(spark, folder))


def feed_csv_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the well-formed delivered lines; malformed lines go to the quarantine table."""
    feed_quarantine(spark, folder)
    return parsed_feed(spark, folder)


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Store the malformed delivered lines in the quarantine table and return what is stored."""
    return _published(feed_plan.quarantine(feed_lines(spark, folder)), incremental.QUARANTINE_TABLE)


def feed_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    return feed_plan.header_drift(feed_lines(spark, folder))


def feed_batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    return feed_plan.batch_summary(feed_lines(spark, folder), events(spark, folder))


def latest_event_versions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per event number: the version recorded last."""
    return latest_versions(events(spark, folder), "event_no", [F.col("Date_added")])


def deliver(spark: SparkSession, folder: str) -> Warehouse:
    """Bring stored events, company keys and the mart by quarter up to date with all delivered files.

    Everything starts from the snapshot once. Later runs go on from what is
    stored, and skip files that were applied before.
    """
    wh, snapshot, lk = warehouse(spark), events(spark, folder), lookup(spark, folder)
    incremental.load_snapshot(wh, snapshot, lk)
    applied = incremental.apply_feed_files(wh, snapshot, spread(feed_lines(spark, folder)), lk)
    log.info("%d files applied, %d lines quarantined", applied.files_applied, applied.lines_quarantined)
    return wh


def feed_upsert_events(spark: SparkSession, folder: str) -> DataFrame:
    """The stored event table after every delivered file was applied to it."""
    return deliver(spark, folder).table(*incremental.EVENTS_TABLE)


def feed_file_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The log of applied files after all files were delivered twice: what each file did the first time."""
    deliver(spark, folder)
    return deliver(spark, folder).table(*incremental.APPLIED_TABLE)


def incremental_star_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The stored star after the delivered files: facts of changed events written anew, all keys kept."""
    wh, lk = deliver(spark, folder), lookup(spark, folder)
    star_merge.start_star(wh, events(spark, folder), lk)
    changed = star_merge.refresh_star(wh, wh.table(*incremental.EVENTS_TABLE), lk)
    failed = {r["check_name"]: r["failures"] for r in star_merge.check_star(wh).where("failures > 0").collect()}  # 24 rows at most
    log.info("%d events written anew; checks with failures: %s", changed, failed)
    return star_merge.star_rows(wh)


def event_change_log(spark: SparkSession, folder: str) -> DataFrame:
    return history.event_change_log(events(spark, folder), materialize(parsed_feed(spark, folder), "feed-rows"))


def totals_as_known(spark: SparkSession, folder: str) -> DataFrame:
    return history.totals_as_known(events(spark, folder), parsed_feed(spark, folder))


def company_stage_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.company_stage_history(events(spark, folder))


def time_to_next_round(spark: SparkSession, folder: str) -> DataFrame:
    return history.time_to_next_round(events(spark, folder))


def estimated_headcounts(spark: SparkSession, folder: str) -> DataFrame:
    return history.estimated_headcounts(events(spark, folder))


def company_master(spark: SparkSession, folder: str) -> DataFrame:
    return companies.company_master(events(spark, folder))


def double_reported_layoffs(spark: SparkSession, folder: str) -> DataFrame:
    return companies.double_reported_layoffs(events(spark, folder))


def regional_hubs(spark: SparkSession, folder: str) -> DataFrame:
    return regions.regional_hubs(bronze_rows(spark, folder))


def feed_append_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Load the snapshot into bronze, append every parsed feed row enriched the same way, and return the table."""
    ingest_bronze(spark, folder)
    wh = warehouse(spark)
    incremental.append_feed_to_bronze(wh, spread(feed_lines(spark, folder)), lookup(spark, folder), table=refresh_plan.BRONZE)
    return wh.table(*refresh_plan.BRONZE)


def incremental_mart_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The stored mart by quarter, of which the delivered files rewrote only the quarters they touch."""
    return deliver(spark, folder).table(*incremental.PARTITIONED_MART).select(*MART_SCHEMA.names)


def stable_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The stored company keys: old members keep theirs, those that came with delivered files follow the largest."""
    return deliver(spark, folder).table(*incremental.COMPANY_KEYS)


# ---------------------------------------------------------------- published warehouse


def warehouse(spark: SparkSession, root: str | None = None) -> Warehouse:
    """The layered warehouse stored under ``root`` (default: below the session's warehouse folder)."""
    return Warehouse(spark, root or warehouse_root(spark))


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh into the session's warehouse; one row per phase that ran."""
    result = refresh_plan.refresh_warehouse(events(spark, folder), lookup(spark, folder), warehouse(spark))
    return result.report(spark)


def refresh_from_csv(spark: SparkSession, events_csv: str, lookup_csv: str, root: str | None = None) -> DataFrame:
    """Full refresh from two headed CSV files, the event snapshot and the city lookup; returns the stored bronze table.

    Fields that are empty or spell a missing value are null. Columns are found by name.
    """
    wh = warehouse(spark, root)
    result = refresh_plan.refresh_warehouse(csv_scan(spark, events_csv, EVENT_SCHEMA), csv_scan(spark, lookup_csv), wh)
    if result.errors:
        raise RuntimeError(f"refresh failed: {'; '.join(result.errors)}")
    log.info("checks with failures: %s", dict(result.failed_checks))
    return wh.table(*refresh_plan.BRONZE)


def rerun_after_failed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a refresh partway through the gold tables, run it again, and return bronze."""
    wh = warehouse(spark)
    ev, lk = events(spark, folder), lookup(spark, folder)
    try:
        refresh_plan.refresh_warehouse(ev, lk, wh, stop_after="dim_location")
    except refresh_plan.RunStopped:
        pass
    refresh_plan.refresh_warehouse(ev, lk, wh)
    return wh.table(*refresh_plan.BRONZE)


def mart_csv_export(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Publish the mart, export it from the first layer holding it, and read the CSV back."""
    wh = warehouse(spark)
    wh.publish(mart_rows(spark, folder), *refresh_plan.MART)
    return export_mart(spark, path or scratch_path(spark, "mart-csv"))


def export_mart(spark: SparkSession, path: str, namespaces: tuple[str, ...] = ("gold", "public_gold")) -> DataFrame:
    """Export the stored mart as headed CSV at ``path`` and return the rows read back.

    Fails with a build-it-first message, writing nothing, when no namespace holds the mart.
    """
    source = find_table(spark, refresh_plan.MART[1], namespaces)
    export_csv(spark.table(source), path)
    return read_csv(spark, path, MART_SCHEMA)


def dashboard_export(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the warehouse from the folder, then hand it to the dashboard: the manifest of both exports."""
    refresh_warehouse(spark, folder)
    return export_dashboard(spark, scratch_path(spark, "dashboard"))


def export_dashboard(spark: SparkSession, path: str, namespaces: tuple[str, ...] = ("gold", "public_gold")) -> DataFrame:
    """Write the stored mart and the map extract as headed CSV folders below ``path``; returns a manifest of the written files.

    Nothing is built anew. Fails with a build-it-first message, writing nothing, when a table is absent.
    """
    def stored(table: tuple[str, str]) -> DataFrame:
        return spark.table(find_table(spark, table[1], namespaces))

    parts = [stored(t) for t in (refresh_plan.FACT, refresh_plan.DIM_COMPANY, refresh_plan.DIM_INDUSTRY, refresh_plan.DIM_LOCATION, refresh_plan.DIM_DATE)]
    exports = [("comparison_mart", stored(refresh_plan.MART), "total_layoffs"), ("map_extract", star.map_extract(*parts), "total_laid_off")]
    written = []
    for name, rows, headcount in exports:
        export_csv(rows, f"{path}/{name}")
        total = F.coalesce(F.sum(headcount), F.lit(0)).cast("decimal(28,4)").alias("total_layoffs")
        written.append(read_csv(spark, f"{path}/{name}", rows.schema).agg(F.count(F.lit(1)).alias("row_count"), total)
                       .select(F.lit(name).alias("export_name"), "row_count", "total_layoffs"))
    return written[0].union(written[1])


def constrained_star(spark: SparkSession, folder: str) -> DataFrame:
    """Load the standalone star with declared lengths and keys; rows loaded and set aside per table."""
    return constrained.load_constrained_star(bronze_rows(spark, folder), warehouse(spark))
