"""Tests that each query with a SQL equivalent matches DuckDB's result on the same inputs."""

import pytest

from epistats import catalogue, sql_twins
from tests.support import assert_same_rows, collect_tuples

QUERIES = {
    name: query for name, query in catalogue.queries().items() if sql_twins.exists(name)
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, duck, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    expected = duck.sql(sql_twins.statement(name))
    assert result_df.columns == expected.columns
    assert_same_rows(collect_tuples(result_df), expected.fetchall())
