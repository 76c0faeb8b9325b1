"""Test that every named query accepts empty input tables."""

import pytest

from tests.support import get_selected_params, submit_queries, write_tables
from tillbook.queries.index import get_named_queries

# These queries return a row per period, feed or check regardless of the input data.
FIXED_ROW_COUNTS = {
    "period_close": 59,
    "close_from_workbooks": 59,
    "period_totals": 59,
    "archive_rerun": 60,
    "total_lines": 59 * 3 + 1,
    "report_workbooks": 59 * 5,
    "shipping_workbooks": 2,
    "close_validation_gate": 8,
    "feed_windows": 6,
    "check_not_null": 25,
    "bill_tie_out": 5,
    "ad_spend": 1,
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, request):
    return submit_queries(
        spark,
        write_tables(tmp_path_factory.mktemp("empty")),
        get_selected_params(request, "name"),
    )


@pytest.mark.parametrize("name", get_named_queries())
def test_query_accepts_empty_tables(name, results):
    assert results[name].result().num_rows == FIXED_ROW_COUNTS.get(name, 0)
