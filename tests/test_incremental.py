"""Stored-state maintenance: applied-file log, key map, quarter-partitioned mart."""

from __future__ import annotations

import os
import tempfile

from starmart import jobs
from starmart.plans import bronze, mart, silver
from starmart.sources.catalog import Warehouse
from tests.conftest import rows_of


def _warehouse(spark, tag):
    layers = {layer: f"{layer}_{tag}" for layer in ("bronze", "staging", "silver", "gold")}
    return Warehouse(spark, tempfile.mkdtemp(prefix=f"wh-{tag}-"), layers)


def test_loading_events_forgets_applied_files(spark, sf_small):
    first, again = (rows_of(jobs.feed_upsert_events(spark, sf_small)) for _ in range(2))
    assert first == again == rows_of(jobs.merged_events(spark, sf_small))


def test_incremental_star_equals_full_rebuild(spark, sf_small, sf_odd):
    from starmart.plans import star

    for folder in (sf_odd, sf_small):
        got = jobs.incremental_star_refresh(spark, folder)
        rows = silver.silver(bronze.ingest_bronze(jobs.merged_events(spark, folder), jobs.lookup(spark, folder)))
        dims = [build(rows) for build in (star.dim_company, star.dim_industry, star.dim_location, star.dim_date)]
        want = star.map_extract(star.fact_rows(rows, *dims), *dims)
        assert rows_of(got.drop("company_id")) == rows_of(want)
        keys = {(r[1], r[2]): r[0] for r in jobs.stable_surrogate_keys(spark, folder).collect()}
        assert all(r["company_id"] == keys.get((r["company_name"], r["stage_group"])) for r in got.collect())


def test_log_tells_what_each_file_did(spark, sf_small, sf_odd):
    for folder in (sf_odd, sf_small):
        stored = {r["event_no"]: r["Date_added"] for r in jobs.latest_event_versions(spark, folder).collect()}
        names = sorted(r[0] for r in jobs.feed_lines(spark, folder).select("file_name").distinct().collect())
        files = {name: {} for name in names}
        for row in jobs.parsed_feed(spark, folder).where("event_no is not null").collect():
            seen = files[row["file_name"]]
            seen[row["event_no"]] = max(filter(None, (seen.get(row["event_no"]), row["Date_added"])), default=None)
        want = set()
        for name in names:
            new = [e for e in files[name] if e not in stored]
            later = [e for e, added in files[name].items() if e in stored and (stored[e] is None or (added is not None and added >= stored[e]))]
            want.add((name, len(new), len(later), len(files[name]) - len(new) - len(later)))
            stored |= {e: files[name][e] for e in new + later}
        log = jobs.feed_file_replay(spark, folder).collect()
        assert {tuple(r) for r in log} == want and len(log) == len(want)
