"""odocheck: odometer exception reporting over driver activity logs, on Spark.

The package turns a driver event log and its user and account tables into the
per-driver odometer exception report (counts and shares of zero and negative
physical odometer readings, split by event type), together with the audits,
backfills and streaming variants a data team runs around it.  Every step is a
pure ``DataFrame -> DataFrame`` function built from Spark SQL built-ins, so the
same plan runs on a laptop and on a cluster.

Layout:

- ``sources``   schemas, typed readers (Parquet, JDBC) and CSV writers.
- ``functions`` column expressions: calendar days, exception flags, labels.
- ``operators`` DataFrame operators: windows, flags, dimensions, metrics,
  presentation (ordering, numbering, headers), validation.
- ``plans``     end-to-end jobs: reports, backfills, summaries, nightly bundle.
- ``streaming`` Structured Streaming jobs over the arriving event log.
- ``jobs``      ready-to-run jobs over a folder of the three tables.
- ``python -m odocheck`` the nightly run, backfills and reports from a scheduler.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
