"""Invalid rows injected into the test shop are detected, quarantined with reasons, and fail a strict close."""

import pytest

from tests import shop
from tests.support import assert_rows_equal, create_df, write_tables
from tillbook.operators.orders import find_unbalanced_orders
from tillbook.plans import gate, tables
from tillbook.plans.books import UNCOSTED, Books
from tillbook.sinks.store import Store
from tillbook.vocabulary import NOT_SHIPPED, REFUNDED


@pytest.fixture(scope="module")
def faulty_books(spark, tmp_path_factory):
    data = shop.build_tables()
    orders = {row["sub_trade_id"]: row for row in data["sub_orders"]}
    orders["S09"]["total_fee"] = 0.01
    orders["S01"]["order_paid"] = 44
    orders["S06"]["sku_attrs"] = "颜色分类:紫色"
    orders["S11"] |= {
        "created_time": "2024-02-30 09:00:00",
        "sku_attrs": "颜色分类:红色;",
        "quantity": None,
    }
    data["sub_orders"].append(orders["S12"] | {"trade_id": "T12", "payment_id": None})
    data["settlements"] += [("S02", None, None), ("S04", 0, None)]
    data["marketing_bills"].append(("S03", None, "A", 1, None))
    data["fee_bills"] += [
        ("S01", "credit_buy", None),
        ("S03", "site_promotion", 1),
        ("S03", "storage", 1),
    ]
    data["refunds"] += [("S07", NOT_SHIPPED, REFUNDED), ("S08", None, REFUNDED)]
    return Books.open(spark, write_tables(tmp_path_factory.mktemp("faulty"), **data))


@pytest.mark.parametrize(
    ("source", "expected"),
    {
        "sub_orders": [
            ("S01", "order_total"),
            ("S02", "order_total"),
            ("S09", "line_total"),
            ("S11", "bad_sku,bad_time,null_field"),
            ("S12", "repeated_id"),
            ("S12", "repeated_id"),
        ],
        "settlements": [("S02", "null_field")],
        "marketing_bills": [("S03", "null_field")],
        "fee_bills": [
            ("S01", "repeated_id"),
            ("S01", "null_field,repeated_id"),
            ("S03", "null_field"),
            ("S03", "unknown_type"),
        ],
        "refunds": [("S07", "conflicting_status")] * 3,
        UNCOSTED: [("S06", "no_catalog_row")],
    }.items(),
)
def test_quarantines_invalid_rows_with_reasons(faulty_books, source, expected):
    assert_rows_equal(
        faulty_books.quarantined(source).select("sub_trade_id", "reasons"), expected
    )


def test_retains_valid_paid_rows(faulty_books):
    assert (
        sorted(row.sub_trade_id for row in faulty_books.paid.collect())
        == "S03 S04 S05 S06 S07 S08 S10".split()
    )


def test_order_total_check_uses_unrounded_mean(spark):
    reported_totals = {
        "within": [3, 3.0001, 3.0001],
        "at the limit": [3.0001] * 3,
        "a gap": [3, 3, None],
        "none": [None] * 3,
    }
    rows = [
        {"trade_id": trade_id, "order_paid": order_paid, "sub_paid": 1}
        for trade_id, totals in reported_totals.items()
        for order_paid in totals
    ]
    unbalanced_df = find_unbalanced_orders(create_df(spark, "sub_orders", rows))
    assert_rows_equal(
        unbalanced_df, [("at the limit", 3, 3.0001, 3), ("none", 3, None, 3)]
    )


def test_validation_gate_publishes_valid_books_then_rejects_invalid_books(
    spark, tmp_path, faulty_books
):
    validation_store = Store(spark, str(tmp_path / "findings"))
    archive_store = Store(spark, str(tmp_path / "archive"))
    gate.publish_if_valid(
        Books.open(spark, write_tables(tmp_path / "clean", **shop.build_tables())),
        validation_store,
        archive_store,
    )
    assert_rows_equal(
        validation_store.read(gate.VALIDATION_RESULTS),
        [(check, 0, True, True) for check in gate.CHECKS],
    )
    published_paths = sorted((tmp_path / "archive").rglob("*"))

    with pytest.raises(gate.ValidationFailed) as exc_info:
        gate.publish_if_valid(faulty_books, validation_store, archive_store)
    assert exc_info.value.violations == dict.fromkeys(gate.CHECKS, 1) | {
        "not_null": 5,
        "unique_keys": 3,
    }
    assert (
        validation_store.read(gate.violations_table("lifecycle")).first().sub_trade_id
        == "S04"
    )
    assert sorted((tmp_path / "archive").rglob("*")) == published_paths
    assert archive_store.read(tables.DETAIL).count() == 11
