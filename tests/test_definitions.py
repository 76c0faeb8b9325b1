"""Test that every named query with a SQL definition matches that definition on dirty data."""

import pytest

from tests.support import (
    assert_rows_equal,
    run_reference_sql,
    get_selected_params,
    submit_queries,
)
from tillbook.queries.definitions import list_statement_names
from tillbook.queries.index import get_named_queries


@pytest.fixture(scope="module")
def results(spark, roughened, request):
    return submit_queries(spark, roughened, get_selected_params(request, "name"))


@pytest.mark.parametrize(
    "name", [name for name in get_named_queries() if name in list_statement_names()]
)
def test_query_matches_reference_sql(name, results, roughened):
    actual = results[name].result()
    expected = run_reference_sql(name, roughened)
    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, expected)
