"""A small synthetic shop dataset whose expected accounting results were calculated by hand."""

import json

from tillbook.periods import DateRange
from tillbook.vocabulary import CLOSED, DEBIT, NOT_SHIPPED, REFUNDED, SUCCEEDED

OPEN, SHIPPED = "买家已付款", "已发货"
DATE_RANGE = DateRange.of("2024-10-19", "2024-10-21")
_ATTRIBUTES = {"L1": "颜色分类:红色", "L2": "颜色分类:蓝色;厚度:6mm"}
_BILLED = "2024-10-21"
_APPLIED = "2024-10-21 18:00:00"


def make_order_line(
    sub_trade_id,
    trade_id,
    created_time,
    listing_id="L1",
    quantity=1,
    paid=10,
    refund=None,
    status=SUCCEEDED,
    waybill=None,
    **overrides,
):
    """Build a valid order export row, then apply `overrides`. `created_time` is `dd HH:mm` in October 2024."""
    timestamp = f"2024-10-{created_time}:00"
    return {
        "sub_trade_id": sub_trade_id,
        "trade_id": trade_id,
        "goods_fee": paid,
        "payment_id": f"P{trade_id}",
        "buyer_post_fee": 0,
        "total_fee": paid,
        "order_paid": paid,
        "sub_paid": paid,
        "order_status": status,
        "created_time": timestamp,
        "paid_time": timestamp,
        "quantity": quantity,
        "supplier_name": "shop",
        "refund_fee": refund,
        "sku_attrs": _ATTRIBUTES.get(listing_id, _ATTRIBUTES["L1"]),
        "link_id": listing_id,
        "express_no": waybill,
    } | overrides


def make_price_cells(name, cost, postage, price, factory) -> list:
    return [
        name,
        None,
        str(cost),
        str(postage),
        None,
        None,
        str(price),
        None,
        None,
        None,
        factory,
    ]


def build_tables() -> dict[str, list]:
    return {
        "sub_orders": [
            make_order_line(
                "S01", "T01", "19 09:00", "L1", 2, 18, waybill="WB1", order_paid=43
            ),
            make_order_line(
                "S02", "T01", "19 09:00", "L2", 1, 25, waybill="WB1", order_paid=43
            ),
            make_order_line("S03", "T02", "19 10:00", waybill="WB2"),
            make_order_line("S04", "T03", "19 11:00", status=OPEN),
            make_order_line(
                "S05", "T04", "19 13:00", refund=10, status=CLOSED, waybill="WB3"
            ),
            make_order_line("S06", "T05", "19 12:00", waybill="WB3"),
            make_order_line(
                "S07",
                "T06",
                "21 09:00",
                "L2",
                1,
                25,
                refund=25,
                status=CLOSED,
                waybill="WB4",
            ),
            make_order_line(
                "S08", "T07", "21 10:00", "L1", 2, 20, refund=10, waybill="WB5"
            ),
            make_order_line(
                "S09", "T08", "21 11:00", paid=0, status=CLOSED, payment_id=None
            ),
            make_order_line(
                "S10", "T09", "21 13:00", refund=2, status=OPEN, waybill="WB6"
            ),
            make_order_line("S11", "T10", "21 12:00", status=OPEN, waybill="WB6"),
            make_order_line("S12", "T11", "19 08:00", waybill="WB2"),
        ],
        "settlements": [
            ("S01", 18, _BILLED),
            ("S01", -0.9, _BILLED),
            ("S02", 23.75, _BILLED),
            *(
                (sub_trade_id, 9.5, _BILLED)
                for sub_trade_id in ("S03", "S06", "S08", "S12")
            ),
        ],
        "refunds": [
            ("S05", NOT_SHIPPED, REFUNDED, _APPLIED),
            ("S07", SHIPPED, REFUNDED, _APPLIED),
            ("S07", SHIPPED, REFUNDED, _APPLIED),
            ("S08", SHIPPED, REFUNDED, _APPLIED),
            ("S10", NOT_SHIPPED, REFUNDED, _APPLIED),
        ],
        "marketing_bills": [
            ("S01", plan, plan, fee, _BILLED)
            for plan, fee in (("B", 0.2), ("A", 0.2), ("B", 0.1))
        ],
        "fee_bills": [
            *(
                (sub_trade_id, "freight_insurance", 0.3, "home", None, _BILLED)
                for sub_trade_id in ("S01", "S03", "S07")
            ),
            ("S01", "credit_buy", 0.1, None, None, _BILLED),
            ("S01", "site_promotion", 0.4, None, "2.2%", _BILLED),
        ],
        "ad_charges": [
            (_BILLED, DEBIT, 30),
            (_BILLED, DEBIT, 12.5),
            (_BILLED, "充值", 100),
        ],
        "shipping_manifest": [
            (trade_id, None, _APPLIED) for trade_id in ("T01", "T01", "T06", "T99")
        ],
        "fake_orders": [("T02",)],
        "listing_rules": [
            (
                "L1",
                json.dumps(
                    {"sheet": "A", "start_row": 3, "end_row": 4, "fac_name": "unused"}
                ),
            ),
            (
                "L2",
                json.dumps(
                    {
                        "sheet": "B",
                        "start_row": 3,
                        "end_row": 5,
                        "fac_name": "FB",
                        "use_v2": True,
                    }
                ),
            ),
        ],
        "price_rows": [
            ("A", 3, make_price_cells("红色", 4, 2, 10, "FA")),
            ("B", 3, make_price_cells("6mm-蓝色", 10, 3, 25, "X")),
            ("B", 4, make_price_cells("8mm-蓝色", 12, 3, 30, None)),
        ],
    }
