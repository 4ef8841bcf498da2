"""Entry points for running every job and report on a directory of Parquet tables.

A plan takes ``(spark, data_dir)`` and returns a DataFrame. It never modifies the directory: jobs
that write use their own scratch table under ``spark.checkpoint.dir``, kept for the lifetime of
the application. Use plans to generate a report or dry-run a job; call `veilhouse.jobs` and
`veilhouse.streaming` with real paths to persist the output.

The companion ``_sql`` modules define equivalent DuckDB queries for use in tests.
"""
