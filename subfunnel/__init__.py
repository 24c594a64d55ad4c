"""Subscription and web-funnel analytics as Spark DataFrame operators.

The package is organised by kind of work:

* ``sources``   -- reading the raw feeds, declared schemas, publishing tables.
* ``functions`` -- column expressions (code lists, dates, labels, keys).
* ``operators`` -- reusable joins, aggregations and data-quality checks.
* ``plans``     -- the analytical jobs: win-back, attribution, renewals, fixed mix.
* ``streaming`` -- Structured Streaming versions of the ingest and attribution jobs.
* ``jobs``      -- each job bound to a folder of input tables with default parameters.

Every operator takes and returns DataFrames and is built from Spark built-in
expressions, so Catalyst can push filters to the scan, prune columns and plan
the joins and shuffles itself.
"""
