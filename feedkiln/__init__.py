"""feedkiln: a PySpark engine for landing, loading and refining recurring report feeds.

Two feeds are supported out of the box: per-video analytics reports (viewer events,
API payloads, timestamped landing runs, append-only raw tables, staging models) and
affiliate sales reports (CSV files per account folder, append-once raw tables and
replace-by-year snapshot tables). Every job is a DataFrame plan that Spark optimises
and distributes; the modules are:

- ``functions``: column expressions (strict casts, run stamps, file-name parsing, days).
- ``operators``: reusable DataFrame-in, DataFrame-out steps (latest row per key,
  snapshot replacement, file validation, payload decoding, quality checks, rollups).
- ``sources``: readers and writers (landing listings, warehouse tables with a commit
  log, run partitions, JDBC).
- ``plans``: the named jobs, each a function of ``(spark, tables_dir)``.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
