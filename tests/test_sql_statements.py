"""Check that every query with an exact result matches its reference SQL statement."""

import pytest

from roundcast.plans import named_queries, sql
from tests.compare import assert_matches_sql

QUERIES = named_queries()
pytestmark = pytest.mark.parametrize(
    "name", [name for name in QUERIES if sql.has_statement(name)]
)


def test_matches_sql_on_recorded_data(spark, small_folder, name):
    assert_matches_sql(
        QUERIES[name](spark, small_folder), sql.load_statement(name), small_folder
    )


def test_matches_sql_on_messy_tables_without_broadcasts(
    spark, messy_folder, as_if_large, name
):
    result = QUERIES[name](spark, messy_folder)
    assert_matches_sql(result, sql.load_statement(name), messy_folder)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_returns_no_rows_on_empty_tables(spark, empty_folder, name):
    assert QUERIES[name](spark, empty_folder).collect() == []
