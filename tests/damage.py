"""Generate a dirty copy of the sample shop dataset. All injected defects and edge-case rows are synthetic."""

import json
import random
from decimal import Decimal
from pathlib import Path

from tests.shop import OPEN, SHIPPED, make_price_cells
from tests.support import read_table, write_tables
from tillbook.schemas import INPUT_TABLES
from tillbook.vocabulary import CLOSED, DEBIT, NOT_SHIPPED, REFUNDED, SUCCEEDED

NON_NULL_COLUMNS = ("exported_at", "bill_type", "invoice_id", "line_no")

# Strings that sort differently as numbers, by UTF-16 code unit or after trimming, or that resemble missing values.
EDGE_CASE_NAMES = [
    "",
    " ",
    "9",
    "10",
    "010",
    "\U0001f381",
    "ｚ",
    "null",
    "a/b=%",
    "A",
    "a",
]
AMOUNTS = [
    Decimal(text)
    for text in "0 0.0001 0.005 0.015 -0.025 1.0025 2 4 -4 8 12.345 99999.9999".split()
]

# Boundaries of the default date ranges and their windows, plus DST gaps and overlaps in the test session's time zone.
DAYS = [
    f"2024-{day}"
    for day in "10-18 10-19 11-03 11-14 11-15 11-18 11-30 12-01 12-15 12-16 12-17 12-18".split()
]
TIMESTAMPS = [
    f"{day} {time}" for day in DAYS for time in ("00:00:00", "01:30:00", "23:59:59")
] + ["2024-03-10 02:30:00"]


def write_dirty_tables(source_dir: str, target_dir: Path) -> str:
    """Copy the input tables, injecting nulls, duplicates, sub-cent amounts and rows from `generate_edge_case_rows`."""
    tables = {name: read_table(source_dir, name) for name in INPUT_TABLES}
    for name in set(tables) - {"listing_rules", "price_rows", "export_files"}:
        nullable_columns = [
            column for column in INPUT_TABLES[name] if column not in NON_NULL_COLUMNS
        ]
        for i, row in enumerate(tables[name][::13]):
            row[nullable_columns[i % len(nullable_columns)]] = None
        tables[name] += tables[name][5::41]
    for bill in tables["fee_bills"][::3]:
        bill["fee"] = bill["fee"] and bill["fee"] + Decimal("0.005")
    for row in tables["price_rows"][::4]:
        if len(row["cells"]) > 3 and "." in (row["cells"][3] or ""):
            row["cells"][3] += "25"
    for name, rows in generate_edge_case_rows(random.Random(5)).items():
        tables[name] += rows
    return write_tables(target_dir, **tables)


def generate_edge_case_rows(rng: random.Random) -> dict[str, list]:
    """Generate rows from low-cardinality values so that ties, rounding midpoints, zeros and shared keys are common."""
    order_ids = [*EDGE_CASE_NAMES, *(f"odd{i}" for i in range(250))]
    order_lines = [
        line
        for order_id in order_ids
        for line in _generate_edge_case_order(rng, order_id)
    ]
    sub_order_ids = [line["sub_trade_id"] for line in order_lines]
    reexports = [
        line | {"exported_at": rng.choice(TIMESTAMPS[:9])}
        for order_id in rng.choices(order_ids, k=150)
        for line in _generate_edge_case_order(rng, order_id)
    ]

    def generate_rows(count: int, *column_values: list) -> list[tuple]:
        return [tuple(map(rng.choice, column_values)) for _ in range(count)]

    bill_types = ["freight_insurance", "site_promotion", "credit_buy", "settlements"]
    rates = ["50%", "0.5%", "012.50%", "0%", "5.%", "-5%", "5%\n", "５%", ""]
    return {
        "sub_orders": order_lines,
        "order_reexports": reexports,
        "settlements": generate_rows(500, sub_order_ids, AMOUNTS, [*DAYS, None]),
        "refunds": generate_rows(
            300,
            sub_order_ids,
            [NOT_SHIPPED, NOT_SHIPPED, SHIPPED, ""],
            [REFUNDED],
            TIMESTAMPS,
        ),
        "marketing_bills": generate_rows(
            300,
            sub_order_ids,
            EDGE_CASE_NAMES,
            EDGE_CASE_NAMES,
            AMOUNTS,
            [*DAYS[-3:], None],
        ),
        "fee_bills": generate_rows(
            600, sub_order_ids, bill_types, AMOUNTS, EDGE_CASE_NAMES, rates, DAYS
        ),
        "ad_charges": generate_rows(
            20, ["2024-03-10", *DAYS], [DEBIT], [-amount for amount in AMOUNTS]
        ),
        "shipping_manifest": generate_rows(250, order_ids, EDGE_CASE_NAMES, TIMESTAMPS),
        "fake_orders": generate_rows(40, order_ids),
        "listing_rules": [
            (
                name,
                json.dumps(
                    {
                        "sheet": name,
                        "start_row": 0,
                        "end_row": 3,
                        "fac_name": name,
                        "use_v2": name < "9",
                    }
                ),
            )
            for name in EDGE_CASE_NAMES
        ],
        "price_rows": [
            (
                sheet,
                row_index,
                make_price_cells(name, *rng.choices(AMOUNTS[:-1], k=3), None),
            )
            for sheet in EDGE_CASE_NAMES
            for row_index, name in enumerate([" ", "x", "1-x"])
        ],
    }


def _generate_edge_case_order(rng: random.Random, order_id: str) -> list[dict]:
    payments = rng.choices(AMOUNTS, k=rng.choice([1, 1, 3]))
    return [
        {
            "sub_trade_id": order_id + "+" * line_index,
            "trade_id": order_id,
            "goods_fee": amount,
            "payment_id": "",
            "buyer_post_fee": 0,
            "total_fee": amount,
            "order_paid": sum(payments),
            "sub_paid": amount,
            "order_status": rng.choice([CLOSED, SUCCEEDED, OPEN, f"{CLOSED} ", ""]),
            "created_time": rng.choice(TIMESTAMPS).replace(" 0", " "),
            "paid_time": rng.choice(TIMESTAMPS),
            "quantity": rng.choice([-1, 0, 1, 1, 2, 3]),
            "refund_fee": rng.choice(
                [None, amount, round(amount / 2, 4), rng.choice(AMOUNTS)]
            ),
            "sku_attrs": rng.choice(["颜色分类:", "颜色分类:x", "颜色分类:x;n:1"]),
            "link_id": rng.choice(EDGE_CASE_NAMES),
            "express_no": rng.choice(
                [None, rng.choice(EDGE_CASE_NAMES), f"parcel{rng.randrange(60)}"]
            ),
        }
        for line_index, amount in enumerate(payments)
    ]
