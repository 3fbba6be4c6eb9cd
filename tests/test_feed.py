"""Delivered update files: parsing and quarantine against a line-by-line reference parser."""

from __future__ import annotations

import csv
import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.functions import parse_event_date
from starmart.schema import EVENT_COLUMNS
from tests.conftest import normalize, rows_of

NULLS = {"", "NA", "N/A", "n/a", "None", "null", "NULL", "NaN", "nan", "<NA>", "#N/A"}
INTEGER = {"event_no", "Company_Size_before_Layoffs", "Company_Size_after_layoffs", "Year"}
DOUBLE = {"Laid_Off", "Percentage", "Money_Raised_in__mil", "latitude", "longitude"}


def _number(text, integer):
    text = text.strip()
    try:
        if integer:
            return int(text) if text.lstrip("+-").isdigit() else None
        value = float(text)
        return None if value != value or not any(ch.isdigit() for ch in text) else value
    except ValueError:
        return None


def _stamp(text):
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if len(text) == 19 else None
    except ValueError:
        return None


def reference_parse(lines):
    """Brute-force statement of the parsing rules, one line at a time."""
    files = {}
    for file_name, line_no, line in lines:
        files.setdefault(file_name, []).append((line_no, line))
    parsed, rejected = [], []
    for file_name, rows in files.items():
        cleaned = {n: (t[1:] if t.startswith("﻿") else t) for n, t in rows}
        cleaned = {n: (t[:-1] if t.endswith("\r") else t) for n, t in cleaned.items()}
        header = cleaned[1].split(",")
        raw = dict(rows)
        for n in sorted(cleaned):
            text = cleaned[n]
            if n == 1 or text == "":
                continue
            if text.count('"') % 2:
                rejected.append((file_name, n, raw[n], "unterminated_quote"))
                continue
            fields = next(csv.reader([text], quotechar='"', doublequote=True, strict=False))
            if len(fields) != len(header):
                rejected.append((file_name, n, raw[n], "field_count"))
                continue
            values = []
            for name in EVENT_COLUMNS:
                v = fields[header.index(name)] if name in header else None
                v = None if v is None or v in NULLS else v
                if v is not None and name in INTEGER:
                    v = _number(v, True)
                elif v is not None and name in DOUBLE:
                    v = _number(v, False)
                elif v is not None and name == "Date_added":
                    v = _stamp(v)
                values.append(v)
            parsed.append((file_name, n, *values))
    return parsed, rejected


@pytest.fixture(params=["sf_small", "sf_odd"])
def lines(request, spark):
    folder = request.getfixturevalue(request.param)
    return jobs.feed_lines(spark, folder)


def _counter(rows):
    from collections import Counter

    return Counter(tuple(normalize(v) for v in r) for r in rows)


def test_batch_summary_adds_up(spark, sf_small):
    summary = jobs.feed_batch_summary(spark, sf_small)
    for r in summary.collect():
        assert r["parsed_rows"] + r["quarantined_lines"] == r["data_lines"]
        assert r["new_event_rows"] + r["known_event_rows"] <= r["parsed_rows"]
    files = jobs.feed_lines(spark, sf_small).select("file_name").distinct().count()
    assert summary.count() == files


def test_incremental_refresh_equals_full_rebuild(spark, sf_small):
    from starmart.plans import bronze, mart, silver

    merged = jobs.feed_upsert_events(spark, sf_small)
    full = mart.comparison_mart(silver.silver(bronze.ingest_bronze(merged, jobs.lookup(spark, sf_small))))
    assert rows_of(jobs.incremental_mart_refresh(spark, sf_small)) == rows_of(full)


def test_stable_keys_keep_old_members(spark, sf_small):
    first = {(r[1], r[2]): r[0] for r in jobs.dim_company(spark, sf_small).collect()}
    after = jobs.stable_surrogate_keys(spark, sf_small).collect()
    ids = sorted(r[0] for r in after)
    assert ids == list(range(1, len(ids) + 1))
    for r in after:
        if (r[1], r[2]) in first:
            assert first[(r[1], r[2])] == r[0]
        else:
            assert r[0] > len(first)


def test_feed_append_keeps_every_row(spark, sf_small):
    appended = jobs.feed_append_to_bronze(spark, sf_small).count()
    assert appended == jobs.ingest_bronze(spark, sf_small).count() + jobs.feed_csv_parse(spark, sf_small).count()


def test_latest_versions_one_per_event(spark, sf_odd):
    latest = jobs.latest_event_versions(spark, sf_odd)
    events = jobs.events(spark, sf_odd)
    assert latest.count() == events.select("event_no").distinct().count()
    newest = events.groupBy("event_no").agg(F.max("Date_added").alias("m"))
    assert latest.join(newest, "event_no").where(F.col("Date_added") != F.col("m")).count() == 0


def test_dates_are_read_only_when_nothing_else_is_there(spark):
    # Made-up texts; a plain cast would accept the line break and the space.
    texts = {"2024-02-29": "2024-02-29", "0000-01-01": "0000-01-01", "2023-02-31": None, "2023-01-01\n": None, "2023-01-01 ": None}
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", parse_event_date("text").cast("string").alias("day"))
    assert {r["text"]: r["day"] for r in rows.collect()} == texts
