"""Command line of the warehouse.

python -m starmart.cli refresh <tables-folder> <warehouse-root>
python -m starmart.cli refresh-csv <events.csv> <cities.csv> <warehouse-root>
python -m starmart.cli export <output-folder>

The refreshes exit with status 1 when a phase fails. The export writes the
stored comparison mart and map extract as CSV and prints their row counts and
totals. It finds them in the session's catalog, which must outlast the refresh
(``spark.sql.catalogImplementation=hive``).
"""

from __future__ import annotations

import sys

from starmart import jobs
from starmart.plans import refresh
from starmart.schema import EVENT_SCHEMA
from starmart.session import build_session
from starmart.sources.catalog import TableMissing
from starmart.sources.files import csv_scan

ARGUMENTS = {"refresh": 2, "refresh-csv": 3, "export": 1}


def show(result: refresh.RefreshResult) -> int:
    for phase, ok in result.phases:
        print(f"{phase}: {'ok' if ok else 'FAILED'}")
    for step, seconds in result.seconds.items():
        print(f"  step {step}: {seconds:.2f} s")
    for name, failures in result.failed_checks:
        print(f"  check {name}: {failures} failures")
    for error in result.errors:
        print(f"  error {error}")
    return 0 if result.succeeded else 1


def main(argv: list[str]) -> int:
    if not argv or ARGUMENTS.get(argv[0]) != len(argv) - 1:
        print(__doc__.strip(), file=sys.stderr)
        return 2
    command, *paths = argv
    spark = build_session(f"starmart-{command}")
    if command == "export":
        try:
            manifest = jobs.export_dashboard(spark, paths[0]).collect()  # two rows
        except TableMissing as missing:
            print(missing, file=sys.stderr)
            return 1
        for row in manifest:
            print(f"{row['export_name']}: {row['row_count']} rows, {row['total_layoffs']} laid off")
        return 0
    if command == "refresh":
        events, lookup = jobs.events(spark, paths[0]), jobs.lookup(spark, paths[0])
    else:
        events, lookup = csv_scan(spark, paths[0], EVENT_SCHEMA), csv_scan(spark, paths[1])
    return show(refresh.refresh_warehouse(events, lookup, jobs.warehouse(spark, paths[-1])))


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
