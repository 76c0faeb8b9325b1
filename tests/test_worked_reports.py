"""Check audit and analytics queries on the test shop against manually calculated rows. Some cases inject bad data."""

from datetime import date
from functools import partial

import pytest

from tests import shop
from tests.shop import OPEN, SHIPPED, make_order_line
from tests.support import (
    make_decimal_row,
    assert_rows_equal,
    get_selected_params,
    submit_jobs,
    write_tables,
)
from tillbook.queries.index import get_named_queries
from tillbook.vocabulary import REFUNDED

RED, BLUE = ("L1", "红色"), ("L2", "6mm-蓝色")
EARLIER_MONDAY, SATURDAY, SUNDAY, MONDAY = (
    date(2024, 10, day) for day in (14, 19, 20, 21)
)


def tables_with_rows(**rows_by_table: list) -> dict[str, list]:
    return {
        table: [*shop.build_tables()[table], *extra_rows]
        for table, extra_rows in rows_by_table.items()
    }


ORPHAN_BILL_TABLES = tables_with_rows(
    settlements=[("S09", 3, None), ("SX", 1, None), (None, 2, None)]
)
PARCELS = [
    ("T01", "WB1"),
    ("T05", "WB3"),
    ("T06", "other"),
    ("T07", "WB5"),
    ("T09", "WB6"),
    ("T10", "WB6"),
]
RATES = {
    "S02": "100000000%",
    "S06": "5 %",
    "S08": "0.025%",
    "S12": "1" + "0" * 40 + "%",
}
INVOICES = {
    "sub_orders": [
        order
        for order in shop.build_tables()["sub_orders"]
        if order["express_no"] in ("WB1", "WB5")
    ],
    "factory_invoices": [
        *[(1, 1, "FA", SUNDAY, "WB1", "goods", "红色", 2, 8)] * 2,
        (1, 2, "FA", SUNDAY, "WB5", "postage", None, None, 2.5),
        (1, 3, "FA", SUNDAY, "WB5", "goods", None, 2, 8),
        (2, 1, "FB", SUNDAY, "WB1", "goods", "6mm-蓝色", 1, 10),
        (3, 1, "FB", MONDAY, "WB1", "goods", "6mm-蓝色", 1, 10),
        (0, 1, "FB", None, "WB1", "packing", None, None, -8),
    ],
}

# Maps each query name to (overrides of the test shop's tables, expected rows).
CASES = {
    "orphan_bills": (
        ORPHAN_BILL_TABLES,
        [
            ("settlements", "S09", "unpaid", 1, 3),
            ("settlements", "SX", "unknown", 1, 1),
        ],
    ),
    "bill_tie_out": (
        ORPHAN_BILL_TABLES,
        [
            make_decimal_row("settlements", 84.85, 2, 4, 0, 78.85),
            make_decimal_row("marketing", 0.5, 0, 0, 0, 0.5),
            make_decimal_row("freight_insurance", 0.9, 0, 0, 0, 0.9),
            make_decimal_row("site_promotion", 0.4, 0, 0, 0, 0.4),
            make_decimal_row("credit_buy", 0.1, 0, 0, 0, 0.1),
        ],
    ),
    "unsettled_aging": ({}, [(OPEN, "0-7", 3, 3, 28, SATURDAY)]),
    "promotion_fee_audit": (
        tables_with_rows(
            fee_bills=[
                (sub_trade_id, "site_promotion", 1, None, rate, None)
                for sub_trade_id, rate in RATES.items()
            ]
        ),
        [
            ("S02", RATES["S02"], 1, 25_000_000, -24_999_999, "undercharged"),
            ("S06", RATES["S06"], 1, None, None, "unreadable_rate"),
            ("S08", RATES["S08"], 1, 0, 1, "overcharged"),
            ("S12", RATES["S12"], 1, None, None, "undercharged"),
        ],
    ),
    "commission_outliers": (
        tables_with_rows(settlements=[("S06", -1, None)]),
        [make_decimal_row("S06", "L1", 1.5, 0.15, 0.05)],
    ),
    "refund_mismatches": (
        tables_with_rows(
            refunds=[
                (sub_trade_id, SHIPPED, REFUNDED, None)
                for sub_trade_id in ("S06", "SX")
            ]
        ),
        [("S06", "no_amount", 10, 0, SHIPPED), ("SX", "no_order", None, None, SHIPPED)],
    ),
    "postage_audit": (
        {},
        [("WB2", "unpaid", 2, 1, 0, 0, True), ("WB6", "repeated", 2, 2, 2, 4, False)],
    ),
    "unmanifested_payables": (
        {"shipping_manifest": PARCELS},
        [
            ("T06", "WB4", "FB", "other_waybill", 1, 13),
            ("T11", "WB2", "FA", "order_missing", 1, 4),
        ],
    ),
    "payable_audit_sample": (
        {},
        [
            ("S01", "FA", 8, 8, 10),
            ("S06", "FA", 6, 14, 8),
            ("S08", "FA", 10, 24, 12),
            ("S10", "FA", 6, 30, 8),
            ("S11", "FA", 6, 36, 7),
            ("S12", "FA", 4, 40, 5),
            ("S02", "FB", 13, 13, 25),
            ("S07", "FB", 13, 26, 25),
        ],
    ),
    "check_listing_ranges": (
        tables_with_rows(
            listing_rules=[
                ("L3", '{"sheet": "A", "start_row": 2, "end_row": 4}'),
                ("L4", "{}"),
            ]
        ),
        [("L3", "missing_rows", 2, 1, 1), ("L4", "bad_rule", None, 0, 0)],
    ),
    "id_repair_suggestions": (
        tables_with_rows(
            shipping_manifest=[("3.0E+18", "WB5"), ("4.0E+18", "WB6")],
            fake_orders=[(" T05",)],
        ),
        [
            ("shipping_manifest", "3.0E+18", "WB5", 1, "T07", "waybill"),
            ("fake_orders", " T05", None, 1, "T05", "stripped"),
        ],
    ),
    "sku_ratios": (
        {},
        [
            (*RED, 9, 1 / 9, 5 / 8, 1 / 8, 16.3 / 68),
            (*BLUE, 2, 0.0, 1.0, 0.5, -2.55 / 50),
        ],
    ),
    "break_even_prices": (
        {},
        [
            (*RED, 10, 7, 68 / 7, 44.3 / 68, 68 / 7 * 28 / 44.3),
            (*BLUE, 25, 2, 25.0, 23.45 / 50, 25 * 26 / 23.45),
        ],
    ),
    "profit_bridge": (
        {},
        [
            make_decimal_row(SATURDAY, 73, 10, 3.15, 1.3, 31, -0.8, 26.75, 0, 26.75),
            make_decimal_row(MONDAY, 45, 35, 0.5, 0.3, 23, 0, -13.8, 42.5, -56.3),
        ],
    ),
    "cash_position": (
        ORPHAN_BILL_TABLES
        | {"shipping_manifest": [("T01", "WB1", "2024-10-20 08:00:00")]},
        [
            (SUNDAY, 0, 0, 0, 21, -21, -21),
            make_decimal_row(MONDAY, 78.85, 1.9, 42.5, 0, 34.45, 13.45),
            make_decimal_row(None, 6, 0, 0, 45, -39, -25.55),
        ],
    ),
    "fake_order_cost": (
        {},
        [(*make_decimal_row("L1", 1, 10, 0.5, 0.3, -0.8), 10 / 108)],
    ),
    "marketing_plan_returns": (
        {},
        [
            (*make_decimal_row(plan, plan, fee, 1, 18, 0, 7.8), fee / 18)
            for plan, fee in (("A", 0.2), ("B", 0.3))
        ],
    ),
    "top_loss_skus": (
        {},
        [
            make_decimal_row("FA", 1, *RED, -0.5, 1, 16.3, 5),
            make_decimal_row("FB", 1, *BLUE, -13.3, 1, -2.55, 2),
        ],
    ),
    "sku_abc_classes": ({}, [(*RED, 76, 1, 76 / 101, "A"), (*BLUE, 25, 2, 1.0, "A")]),
    "factory_statement": (
        {},
        [
            ("FA", SATURDAY, 4, 16, 2, 18, 18),
            ("FA", SUNDAY, 0, 0, 0, 0, 18),
            ("FA", MONDAY, 4, 16, 6, 22, 40),
            ("FB", SATURDAY, 1, 10, 3, 13, 13),
            ("FB", SUNDAY, 0, 0, 0, 0, 13),
            ("FB", MONDAY, 1, 10, 3, 13, 26),
        ],
    ),
    "factory_lead_times": (
        {
            "sub_orders": [
                make_order_line(
                    "S1", "T1", "01 09:00", "L1", waybill="WA", order_paid=20
                ),
                make_order_line(
                    "S2", "T1", "01 09:00", "L2", waybill="WB", order_paid=20
                ),
                make_order_line("S3", "T2", "02 09:00", status=OPEN),
                make_order_line("S4", "T3", "11 08:00", status=OPEN),
                make_order_line("S5", "T4", "02 09:00", waybill="unlisted"),
            ],
            "shipping_manifest": [
                ("T1", "WA", "2024-10-01 11:00:00"),
                ("T1", "WB", "2024-10-11 09:00:00"),
            ],
        },
        [("FA", 1, 1, 1, 0.5, 2, 2), ("FB", 1, 0, 0, 1.0, 240, 240)],
    ),
    "fulfilment_backlog": (
        {},
        [
            *(("FA", day, 2, 12, SATURDAY) for day in (SATURDAY, SUNDAY)),
            *(("FB", day, 1, 10, SATURDAY) for day in (SATURDAY, SUNDAY)),
            ("FA", MONDAY, 1, 4, SATURDAY),
            ("FB", MONDAY, 0, 0, None),
        ],
    ),
    "listing_sales_trend": (
        {},
        [
            (listing, day, sales[day_idx], sum(sales[: day_idx + 1]), 0, None)
            for listing, sales in (("L1", [58, 0, 40]), ("L2", [25, 0, 25]))
            for day_idx, day in enumerate([SATURDAY, SUNDAY, MONDAY])
        ],
    ),
    "sales_anomalies": (
        {
            "sub_orders": [
                *(
                    make_order_line(f"a{i}", f"a{i}", "19 09:00", "L1")
                    for i in range(95)
                ),
                *(
                    make_order_line(f"b{i}", f"b{i}", "20 09:00", "L2")
                    for i in range(5)
                ),
            ]
        },
        [("L2", SUNDAY, 5, 0.25, 9.5)],
    ),
    "refund_cohorts": (
        {},
        [
            row
            for week in range(9)
            for row in [
                (EARLIER_MONDAY, week, 7, 1, 10, 1 / 7),
                (MONDAY, week, 4, 3, 37, 0.75),
            ]
        ],
    ),
    "settlement_lag": ({}, [(EARLIER_MONDAY, 7, 5, 2, 2, 2), (MONDAY, 4, 1, 0, 0, 0)]),
    "factory_invoice_match": (
        INVOICES,
        [
            ("FA", "WB1", "goods", "红色", 2, 2, 8, 8, 0, "matched"),
            ("FA", "WB5", "goods", "红色", 2, 0, 8, 0, -8, "not_invoiced"),
            make_decimal_row("FA", "WB5", "postage", "", 0, 0, 2, 2.5, 0.5, "amount"),
            ("FB", "WB1", "goods", "6mm-蓝色", 1, 2, 10, 20, 10, "quantity"),
            ("FB", "WB1", "postage", "", 0, 0, 3, 0, -3, "not_invoiced"),
            ("FB", "WB1", "packing", "", 0, 0, 0, -8, -8, "not_in_books"),
        ],
    ),
    "factory_payment_run": (
        INVOICES,
        [
            make_decimal_row(1, "FA", 2, 10.5, 8, 2.5),
            (2, "FB", 1, 10, 10, 0),
            (3, "FB", 1, 10, 3, 7),
            (0, "FB", 1, -8, -1, -7),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, request):
    def run_query(name: str, folder):
        return get_named_queries()[name](
            spark, write_tables(folder, **shop.build_tables() | CASES[name][0])
        ).toArrow()

    names = get_selected_params(request, "name")
    return submit_jobs(
        spark,
        {
            name: partial(run_query, name, tmp_path_factory.mktemp(name))
            for name in names
        },
    )


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert_rows_equal(results[name].result(), CASES[name][1])
