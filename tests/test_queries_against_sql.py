"""Compare every query that has a SQL equivalent with its DuckDB result."""

import pytest

from tests.compare import assert_matches_sql, collect_rows
from tests.queries import BATCH_QUERY_NAMES, QUERIES, SQL_BY_QUERY


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_matches_sql_on_recorded_topics(spark, small_dir, name):
    assert_matches_sql(QUERIES[name](spark, small_dir), small_dir, SQL_BY_QUERY[name])


@pytest.mark.parametrize("name", BATCH_QUERY_NAMES)
def test_matches_sql_on_edge_cases_with_hot_key_splits(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, SQL_BY_QUERY[name]
    )


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_topics(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if name in SQL_BY_QUERY:
        assert_matches_sql(result_df, empty_dir, SQL_BY_QUERY[name])
    else:
        assert not any(any(row) for row in collect_rows(result_df))
