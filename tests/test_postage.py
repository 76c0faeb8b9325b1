"""Check postage allocation against a pairwise reference implementation."""

import random

import pytest

from tests.support import assert_rows_equal, create_df
from tillbook.operators.ledger import LEDGER_ORDER, allocate_postage
from tillbook.schemas import MONEY
from tillbook.vocabulary import NOT_SHIPPED

COLUMNS = {
    "sub_trade_id": "string",
    "link_id": "string",
    "created_ts": "bigint",
    "express_no": "string",
    "shipping_status": "string",
    "catalog_post_fee": MONEY,
}


def generate_parcels(seed: int) -> list[dict]:
    """Generate rows with many timestamp ties and variable-length IDs. About a third share a placeholder waybill."""
    rng = random.Random(seed)
    return [
        {
            "sub_trade_id": str(i),
            "link_id": rng.choice(["9", "10", "🎁", "ｚ"]),
            "created_ts": rng.randrange(4),
            "express_no": rng.choice(
                ["0000", rng.choice(["", " ", "w1"]), f"W{rng.randrange(60)}"]
            ),
            "shipping_status": rng.choice([None, "已发货", NOT_SHIPPED, NOT_SHIPPED]),
            "catalog_post_fee": i + 1,
        }
        for i in range(500)
    ]


def reference_postage(row: dict, rows: list[dict]) -> int:
    sort_key = [row[column] for column in LEDGER_ORDER]
    waybill_rows = [other for other in rows if other["express_no"] == row["express_no"]]
    newer_rows = [
        other
        for other in waybill_rows
        if [other[column] for column in LEDGER_ORDER] > sort_key
    ]
    is_charged = row["express_no"] and all(
        other["shipping_status"] == NOT_SHIPPED for other in newer_rows
    )
    return row["catalog_post_fee"] if is_charged else 0


@pytest.mark.parametrize(("seed", "partitions"), [(1, 1), (2, 7)])
def test_charges_postage_when_all_newer_waybill_rows_are_unshipped(
    spark, seed, partitions
):
    rows = generate_parcels(seed)
    allocated_df = allocate_postage(
        create_df(spark, COLUMNS, rows).repartition(partitions)
    )
    expected = [(row["sub_trade_id"], reference_postage(row, rows)) for row in rows]
    assert_rows_equal(allocated_df.select("sub_trade_id", "post_fee"), expected)
