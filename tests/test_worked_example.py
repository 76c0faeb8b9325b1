"""Check the test shop's books against manually calculated values."""

import pytest

from tests import shop
from tests.support import make_decimal_row, assert_rows_equal, write_tables
from tillbook.operators import reports, shipping
from tillbook.plans.books import Books
from tillbook.schemas import DETAIL, LEDGER
from tillbook.workspace import materialize


@pytest.fixture(scope="module")
def books(spark, tmp_path_factory):
    return Books.open(
        spark, write_tables(tmp_path_factory.mktemp("shop"), **shop.build_tables())
    )


@pytest.fixture(scope="module")
def detail(books):
    return materialize(books.detail)


def test_ledger_and_detail_match_declared_schemas(books, detail):
    assert books.ledger.dtypes == list(LEDGER.items())
    assert detail.dtypes == list(DETAIL.items())


def test_ledger_aggregates_bills_to_one_row_per_paid_sub_order(books):
    ledger = {row.sub_trade_id: row for row in books.ledger.collect()}
    assert sorted(ledger) == [f"S{i:02d}" for i in range(1, 13) if i != 9]
    assert ledger["S01"][14:22] == make_decimal_row(
        17.1, "home", 0.3, "A|B", 0.5, "2.2%", 0.4, 0.1
    )
    assert set(ledger["S04"][14:]) == {None}


def test_detail_matches_expected_values(detail):
    actual_df = detail.select(
        "sub_trade_id",
        "commission_fee",
        "commission_rate",
        "real_discount",
        "on_road",
        "real_refund_fee",
        "post_fee",
        "fac_payment",
        "trade_done",
        "profit",
    )
    expected = [
        make_decimal_row("S01", 0.9, "5%", 0.9, False, 0, 0, 8, True, 7.8),
        make_decimal_row("S02", 1.25, "5%", 1, False, 0, 3, 13, True, 10.75),
        make_decimal_row("S03", 0.5, "5%", 1, False, 0, 2, 0, True, -0.8),
        make_decimal_row("S04", None, None, 1, True, 0, 0, 0, False, None),
        make_decimal_row("S05", None, None, 1, False, 0, 2, 0, True, 0),
        make_decimal_row("S06", 0.5, "5%", 1, False, 0, 2, 6, True, 3.5),
        make_decimal_row("S07", None, None, 1, False, 25, 3, 13, True, -13.3),
        make_decimal_row("S08", 0.5, "2%", 1, False, 10, 2, 10, True, -0.5),
        make_decimal_row("S10", None, None, 1, False, 0, 2, 6, False, None),
        make_decimal_row("S11", None, None, 1, False, 0, 2, 6, False, None),
        make_decimal_row("S12", 0.5, "5%", 1, False, 0, 0, 4, True, 5.5),
    ]
    assert_rows_equal(actual_df, expected)


def test_shipped_payables(books, detail):
    manifest_df = books.feeds["shipping_manifest"]
    shipped_df = shipping.filter_shipped_orders(detail, manifest_df)
    assert_rows_equal(shipped_df.select("sub_trade_id"), [("S01",), ("S02",), ("S07",)])
    assert_rows_equal(
        shipping.compute_shipped_payables(shipped_df),
        [("FA", 1, 8, 34), ("FB", 2, 26, 34)],
    )
    assert_rows_equal(
        shipping.missing_shipments(manifest_df, detail, books.feeds["sub_orders"]),
        [("T99", 1, False)],
    )


def test_postage_is_allocated_to_later_order_outside_date_range(spark, tmp_path):
    tables = shop.build_tables()
    tables["sub_orders"][6]["express_no"] = "WB1"
    first_day_range = shop.DATE_RANGE.extended(-2)
    sku_daily_df = reports.aggregate_by_sku_day(
        Books.open(spark, write_tables(tmp_path, **tables)).detail, first_day_range
    )
    assert {
        row.payables
        for row in reports.period_totals(sku_daily_df, first_day_range).collect()
    } == {28}
