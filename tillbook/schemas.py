"""Schemas for the input tables and the derived ledger and detail tables.

IDs are always strings and are never cast to a numeric type: they have up to 24 digits and leading zeros.
"""

from collections.abc import Mapping

MONEY = "decimal(18,4)"
CENTS = "decimal(18,2)"

SUB_ORDERS = {
    "sub_trade_id": "string",
    "trade_id": "string",
    "goods_fee": MONEY,
    "payment_id": "string",
    "buyer_post_fee": MONEY,
    "total_fee": MONEY,
    "order_paid": MONEY,
    "sub_paid": MONEY,
    "order_status": "string",
    "created_time": "string",
    "paid_time": "string",
    "quantity": "int",
    "supplier_name": "string",
    "refund_fee": MONEY,
    "sku_attrs": "string",
    "link_id": "string",
    "express_no": "string",
}

INPUT_TABLES = {
    "sub_orders": SUB_ORDERS,
    "order_reexports": {**SUB_ORDERS, "exported_at": "timestamp_ntz"},
    "settlements": {
        "sub_trade_id": "string",
        "settle_amount": MONEY,
        "bill_date": "date",
    },
    "refunds": {
        "sub_trade_id": "string",
        "shipping_status": "string",
        "refund_status": "string",
        "apply_time": "timestamp_ntz",
    },
    "marketing_bills": {
        "sub_trade_id": "string",
        "plan_id": "string",
        "plan_name": "string",
        "plan_fee": MONEY,
        "bill_date": "date",
    },
    "fee_bills": {
        "sub_trade_id": "string",
        "bill_type": "string",
        "fee": MONEY,
        "category_name": "string",
        "promotion_rate": "string",
        "bill_date": "date",
    },
    "ad_charges": {"bill_date": "date", "payment_type": "string", "amount": MONEY},
    "shipping_manifest": {
        "trade_id": "string",
        "express_no": "string",
        "shipped_at": "timestamp_ntz",
    },
    "fake_orders": {"trade_id": "string"},
    "listing_rules": {"link_id": "string", "rule_json": "string"},
    "price_rows": {"sheet": "string", "row_idx": "int", "cells": "array<string>"},
    "factory_invoices": {
        "invoice_id": "bigint",
        "line_no": "int",
        "fac_name": "string",
        "invoice_date": "date",
        "express_no": "string",
        "charge_type": "string",
        "sku_name": "string",
        "quantity": "int",
        "amount": MONEY,
    },
    "export_files": {
        "export_id": "bigint",
        "feed": "string",
        "file_name": "string",
        "exported_at": "timestamp_ntz",
        "content": "binary",
    },
}

BILL_TABLES = ("settlements", "marketing_bills", "fee_bills")

CATALOG = {
    "link_id": "string",
    "sku_name": "string",
    "cost": MONEY,
    "post_fee": MONEY,
    "price": MONEY,
    "fac_name": "string",
}

PAID_ORDERS = {
    "sub_trade_id": "string",
    "trade_id": "string",
    "payment_id": "string",
    "sub_paid": MONEY,
    "refund_fee": MONEY,
    "order_status": "string",
    "quantity": "int",
    "sku_name": "string",
    "sku_name_v2": "string",
    "link_id": "string",
    "created_time": "string",
    "created_ts": "bigint",
    "order_date": "date",
    "express_no": "string",
}

LEDGER = {
    **PAID_ORDERS,
    "settle_amount": MONEY,
    "category_name": "string",
    "freight_insurance_fee": MONEY,
    "plan_names": "string",
    "plan_fee": MONEY,
    "promotion_rate": "string",
    "promotion_fee": MONEY,
    "credit_buy_fee": MONEY,
    "shipping_status": "string",
    "refund_status": "string",
}

DETAIL = {
    **LEDGER,
    "cost": MONEY,
    "post_fee": MONEY,
    "price": MONEY,
    "fac_name": "string",
    "commission_fee": MONEY,
    "commission_rate": "string",
    "fake_trade": "boolean",
    "real_discount": CENTS,
    "on_road": "boolean",
    "real_refund_fee": MONEY,
    "fac_payment": MONEY,
    "trade_done": "boolean",
    "profit": CENTS,
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping into a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
