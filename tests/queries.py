"""Named queries and their reference SQL, grouped into streaming and batch queries for testing."""

from importlib import import_module

from keytide.plans.catalog import discover_queries

QUERIES = discover_queries()
SQL_BY_QUERY = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}
STREAMING_QUERY_NAMES = [
    name for name in SQL_BY_QUERY if name.startswith("stream_") or name.endswith("_job")
]
BATCH_QUERY_NAMES = [name for name in SQL_BY_QUERY if name not in STREAMING_QUERY_NAMES]
