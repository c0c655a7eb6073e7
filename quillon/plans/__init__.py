"""End-to-end jobs.  Each public job takes ``(spark, tables_dir)`` plus keyword
parameters whose defaults are the project's settings, and returns a DataFrame.

Where a job's result can be stated in plain SQL, the module holds that SQL as a
constant next to the job (over views named like the tables); the test-suite
runs it on DuckDB and compares.
"""
