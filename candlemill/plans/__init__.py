"""Named queries: each takes a SparkSession and a data directory and returns a DataFrame.

Queries run operators and jobs on the directory's tables, using the timestamps in `clocks`. The directory
is never modified; queries that write use a new store in the session's shared directory.

Companion `_sql` modules provide plain SQL reference implementations, written for simplicity rather
than performance. The tests run them in DuckDB and compare the results.
"""
