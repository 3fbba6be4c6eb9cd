"""starmart: a Spark-native dimensional warehouse for workforce-reduction events.

The package turns a raw tracker snapshot, a city lookup and delivered CSV
update files into a checked star schema and a quarterly comparison mart.

Layout:

* ``functions`` -- ``Column -> Column`` helpers (stripping, lenient parsing,
  category recodes).
* ``operators`` -- reusable ``DataFrame -> DataFrame`` building blocks (dense
  surrogate keys, size-checked joins, data-quality checks, version dedup).
* ``sources`` -- readers and writers: source tables, the delivered feed,
  the layered catalog with atomic table swaps, CSV export, JDBC.
* ``plans`` -- the warehouse itself: bronze, staging, silver, dimensions,
  fact, mart, reports, audits, feed merges and the full refresh.
* ``streaming`` -- Structured Streaming versions of the feed ingest and mart.
* ``jobs`` -- one function per published query, taking ``(spark, folder)``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
