"""Neighbourhood-level analytics on Spark.

The library cleans short-term rental listings and police complaint records,
links them by neighbourhood name and by boundary polygon, profiles the tables,
and computes grouped summaries, monthly trends, correlations and linear
regressions.  Every step is a DataFrame operator so Spark's optimizer plans
the whole flow; there are no row-at-a-time Python functions on the hot path.

Layout:

* ``blockwise.sources``    - table readers, CSV scans, schema reports and sinks
* ``blockwise.functions``  - column expressions (parsing, bucketing, flags, rounding)
* ``blockwise.operators``  - reusable DataFrame operators (cleaning,
  aggregation, profiling, statistics, point-in-polygon, nearby events, upserts)
* ``blockwise.plans``      - the study's jobs, each a function of
  ``(spark, data_dir)`` returning a DataFrame
* ``blockwise.streaming``  - Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
