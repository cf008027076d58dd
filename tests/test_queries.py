"""Test that each query with a SQL equivalent returns the same rows as its reference SQL."""

import pyarrow as pa
import pytest

from barmart.plans.catalog import all_queries
from barmart.plans.statements import list_sql_queries, get_sql_statement
from tests.compare import assert_same_rows, run_sql


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_same_rows(
        all_queries()[name](spark, data_dir), run_sql(data_dir, get_sql_statement(name))
    )


@pytest.mark.parametrize("name", all_queries())
def test_query_runs_on_empty_tables(spark, empty_dir, name):
    result = all_queries()[name](spark, empty_dir)
    if name in list_sql_queries():
        assert_same_rows(result, run_sql(empty_dir, get_sql_statement(name)))
    else:
        assert result.isEmpty()


@pytest.mark.parametrize("name", list_sql_queries())
def test_reference_sql_returns_rows_on_edge_case_tables(odd_dir, name):
    assert run_sql(odd_dir, get_sql_statement(name)).num_rows > 0


@pytest.mark.parametrize(
    "other",
    [
        {"a": [1.0, 2.0]},
        {"a": [1.0, float("nan")]},
        {"a": [1.0]},
        {"b": [1.0, None]},
        {"a": [1, None]},
    ],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"a": [1.0, None]}), pa.table(other))
