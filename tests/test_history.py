"""Histories, companies and regions against plain Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import defaultdict

import pytest

from starmart import jobs
from starmart.plans import companies, history, regions
from starmart.schema import EVENT_COLUMNS

GROUPS = {"Seed": "Early Stage", "Series A": "Early Stage", "Series B": "Growth Stage", "Series C": "Growth Stage", "Series D": "Growth Stage",
          **{f"Series {x}": "Late Stage" for x in "EFGHIJ"}, "Post-IPO": "Mature/Public", "Acquired": "Mature/Public",
          "Private Equity": "Mature/Public", "Subsidiary": "Mature/Public", "Unknown": "Unknown", None: "Unknown"}


def day(text):
    if text and re.fullmatch(r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", text, re.ASCII):
        try:
            return dt.datetime.fromisoformat(text).date()
        except ValueError:
            return None
    return None


def number(x):
    return None if x is None or math.isnan(x) else x


def order(version):
    return (version["Date_added"] is not None, version["Date_added"] or dt.datetime.min, version.get("file_name") is not None,
            version.get("file_name") or "", version.get("line_no") or 0)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    snapshot = [r.asDict() for r in jobs.events(spark, folder).collect()]
    feed = [r.asDict() for r in jobs.parsed_feed(spark, folder).collect()]
    return folder, [r for r in snapshot if r["event_no"] is not None], [r for r in feed if r["event_no"] is not None]


def kept(versions):
    best = {}
    for v in versions:
        if v["event_no"] not in best or order(v) > order(best[v["event_no"]]):
            best[v["event_no"]] = v
    return best


def collected(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_event_change_log(spark, tables):
    folder, snapshot, feed = tables
    before, after, want = kept(snapshot), kept(snapshot + feed), []
    for event, row in after.items():
        old = before.get(event)
        same = lambda x: None if isinstance(x, float) and math.isnan(x) else x
        names = [] if old is None else [c for c in EVENT_COLUMNS if same(old[c]) != same(row[c])]
        if old is None or names:
            want.append((event, "inserted" if old is None else "updated", names, old and number(old["Laid_Off"]), number(row["Laid_Off"])))
    assert collected(history.event_change_log(jobs.events(spark, folder), jobs.parsed_feed(spark, folder))) == sorted(want, key=repr)


def rounds(snapshot):
    days = defaultdict(dict)
    for event, row in sorted(kept(snapshot).items()):
        if row["Company"] is not None and day(row["Date_layoffs"]):
            days[row["Company"]][day(row["Date_layoffs"])] = GROUPS.get(row["Stage"], "Other")
    return days


def test_company_stage_history(spark, tables):
    folder, snapshot, _ = tables
    want = []
    for company, days in rounds(snapshot).items():
        runs = []
        for date in sorted(days):
            if not runs or runs[-1][1] != days[date]:
                runs.append((company, days[date], date))
        ends = [r[2] - dt.timedelta(1) for r in runs[1:]] + [None]
        want += [(*run, end, end is None) for run, end in zip(runs, ends, strict=True)]
    assert collected(history.company_stage_history(jobs.events(spark, folder))) == sorted(want, key=repr)


def test_time_to_next_round(spark, tables):
    folder, snapshot, _ = tables
    days = rounds(snapshot)
    latest = max(max(d) for d in days.values())
    waits = defaultdict(list)
    for some in days.values():
        dates = sorted(some)
        for a, b in zip(dates, dates[1:] + [None], strict=True):
            waits[some[a]].append((((b or latest) - a).days, b is not None))
    want = {}
    for group, some in waits.items():
        share = 1.0
        for length in sorted({n for n, ended in some if ended}):
            risk, ended = sum(n >= length for n, _ in some), sum(n == length and e for n, e in some)
            share *= 1 - ended / risk
            want[group, length] = (risk, ended, pytest.approx(share, abs=1e-12))
    assert {(r[0], r[1]): tuple(r)[2:] for r in history.time_to_next_round(jobs.events(spark, folder)).collect()} == want


def test_totals_as_known(spark, tables):
    folder, snapshot, feed = tables
    versions = [v for v in snapshot + feed if v["Date_added"] is not None]
    quarter = lambda d: (d.year, (d.month + 2) // 3)
    want = []
    for known in sorted({quarter(v["Date_added"]) for v in versions}):
        totals = defaultdict(lambda: [0, 0])
        for row in kept([v for v in versions if quarter(v["Date_added"]) <= known]).values():
            if day(row["Date_layoffs"]):
                total = totals[quarter(day(row["Date_layoffs"]))]
                total[0], total[1] = total[0] + 1, total[1] + (number(row["Laid_Off"]) or 0)
        want += [(*known, *at, n, laid_off) for at, (n, laid_off) in totals.items()]
    got = history.totals_as_known(jobs.events(spark, folder), jobs.parsed_feed(spark, folder)).collect()
    assert sorted((*tuple(r)[:5], float(r[5])) for r in got) == sorted(want)


def test_estimated_headcounts(spark, tables):
    folder, snapshot, _ = tables
    current, want = kept(snapshot), {}
    for event, row in current.items():
        if number(row["Laid_Off"]) is not None:
            continue
        before, after, share = row["Company_Size_before_Layoffs"], row["Company_Size_after_layoffs"], number(row["Percentage"])
        past = [(day(r["Date_layoffs"]), e, r["Company_Size_after_layoffs"]) for e, r in current.items()
                if row["Company"] is not None and r["Company"] == row["Company"] and day(r["Date_layoffs"]) and day(row["Date_layoffs"])
                and day(r["Date_layoffs"]) < day(row["Date_layoffs"]) and (r["Company_Size_after_layoffs"] or -1) >= 0 or
                (row["Company"] is not None and r["Company"] == row["Company"] and r["Company_Size_after_layoffs"] == 0 and day(r["Date_layoffs"])
                 and day(row["Date_layoffs"]) and day(r["Date_layoffs"]) < day(row["Date_layoffs"]))]
        staff = before if before is not None else max(past)[2] if past else None
        if before is not None and after is not None and before >= after:
            want[event] = (float(before - after), "sizes")
        elif share is not None and 0 <= share <= 100 and staff is not None:
            want[event] = (pytest.approx(staff * share / 100), "percentage")
        else:
            want[event] = (None, None)
    assert {r[0]: tuple(r)[1:] for r in history.estimated_headcounts(jobs.events(spark, folder)).collect()} == want


def plain_key(name):
    key = "".join(c for c in name.lower() if c.isalpha() or c.isdecimal())
    return key or " " + name


def masters(snapshot):
    events, groups = defaultdict(set), defaultdict(list)
    for row in snapshot:
        if row["Company"] is not None:
            events[row["Company"]].add(row["event_no"])
    for name, some in events.items():
        groups[plain_key(name)].append((-len(some), name))
    return {name: (min(groups[plain_key(name)])[1], len(some)) for name, some in events.items()}


def test_company_master(spark, tables):
    folder, snapshot, _ = tables
    got = companies.company_master(jobs.events(spark, folder)).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == masters(snapshot) and len(got) == len(masters(snapshot))


def test_spellings_of_one_company(spark):
    # Made-up spellings: case, spaces and punctuation do not distinguish; accents and words do.
    names = ["Acme", "ACME ", "a.c-m e", "Acmé", "Acme Inc", "?!", "!", None]
    events = spark.createDataFrame([(i % 9, name) for i, name in enumerate(names + ["ACME ", "ACME "])], "event_no long, Company string")
    assert {r["company_name"]: r["master_name"] for r in companies.company_master(events).collect()} == {
        "Acme": "ACME ", "ACME ": "ACME ", "a.c-m e": "ACME ", "Acmé": "Acmé", "Acme Inc": "Acme Inc", "?!": "?!", "!": "!"}


def test_double_reported_layoffs(spark, tables):
    folder, snapshot, _ = tables
    reports = defaultdict(list)
    for event, row in kept(snapshot).items():
        if row["Company"] is not None and day(row["Date_layoffs"]) and (number(row["Laid_Off"]) or 0) > 0:
            reports[plain_key(row["Company"]), row["Laid_Off"]].append((day(row["Date_layoffs"]), event))
    want = []
    for (_, laid_off), some in reports.items():
        chains = []
        for date, event in sorted(some):
            if chains and (date - chains[-1][-1][0]).days <= 7:
                chains[-1].append((date, event))
            else:
                chains.append([(date, event)])
        for chain in chains:
            first = min(e for _, e in chain)
            want += [(e, first, len(chain), d, laid_off, 0.0 if e == first else laid_off) for d, e in chain if len(chain) > 1]
    assert collected(companies.double_reported_layoffs(jobs.events(spark, folder))) == sorted(want, key=repr)


def angle(a, b):
    (x, y), (u, v) = ([math.radians(float(c)) for c in p] for p in (a, b))
    return 2 * math.asin(min(1, math.sqrt(math.sin((u - x) / 2) ** 2 + math.cos(x) * math.cos(u) * math.sin((v - y) / 2) ** 2)))


@pytest.mark.parametrize("radius", [0, 100, 3000, 30_000])
def test_regional_hubs_equal_comparing_all_places(spark, radius):
    # Made-up places around the poles and the 180th meridian, copies, and coordinates that are missing or out of range.
    places = [(89.9, 10), (89.8, -170), (-90, 0), (-89.95, 77), (10, 179.9), (10.2, -179.8), (10, 180), (10, -180), (0, 0), (0.5, 0.5), (0.5, 0.5),
              (0, 0.9), (52.52, 13.4), (52.5200000001, 13.4), (95, 0), (None, 3), (4, 200)]
    rows = [(float(a) if a is not None else None, float(b), i if i % 4 else None) for i, (a, b) in enumerate(places)]
    bronze = spark.createDataFrame(rows, "latitude double, longitude double, Laid_Off int").selectExpr("latitude", "longitude", "cast(Laid_Off as decimal(18,4)) Laid_Off")
    used = [(round(a, 7), round(b, 7), n or 0) for a, b, n in rows if a is not None and abs(a) <= 90 and abs(b) <= 180]
    want = {p: (0, 0) for p in {r[:2] for r in used}}
    for p in want:
        near = [n for a, b, n in used if 6371 * angle(p, (a, b)) <= radius + 1e-6]
        want[p] = (len(near), sum(near))
    got = regions.regional_hubs(bronze, radius)
    assert {(float(r[0]), float(r[1])): (r[2], float(r[3])) for r in got.collect()} == want
    assert "CartesianProduct" not in got._jdf.queryExecution().toString() and "NestedLoop" not in got._jdf.queryExecution().toString()
    assert "Broadcast" not in got._jdf.queryExecution().toString()
