"""Named queries over a directory of topics: each takes ``(spark, data_dir)`` and returns a DataFrame.

A query backed by a streaming job runs the job until it has caught up and returns its output. The
modules ending in ``_sql`` define equivalent DuckDB queries, which the tests use as a reference.
"""
