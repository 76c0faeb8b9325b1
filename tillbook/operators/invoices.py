"""Reconcile factory invoices against booked payables. All string comparisons are exact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import (
    all_matching_labels,
    any_null,
    derive_columns,
    first_matching_label,
    named,
)
from tillbook.functions.money import cast_money, total
from tillbook.operators.relational import (
    join_skewed,
    with_running_aggregates,
    union_all,
)

_PARCEL_KEYS = ["fac_name", "express_no"]
_IS_GOODS = "charge_type = 'goods'"
_VALIDATION_CHECKS = {
    "null_field": any_null([*_PARCEL_KEYS, "charge_type", "amount"]),
    "unspecified_goods": f"{_IS_GOODS} AND {any_null(['sku_name', 'quantity'])}",
}


def validate_lines(invoices: DataFrame) -> DataFrame:
    """Deduplicate invoice lines and add their rejection `reasons`, an empty string for valid lines."""
    return derive_columns(
        invoices.distinct(), reasons=all_matching_labels(_VALIDATION_CHECKS)
    )


def match_invoices(invoice_lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare booked and invoiced quantities and amounts per parcel, charge type and SKU, and add a `finding`."""
    booked = (
        payments.filter("fac_payment != 0")
        .selectExpr(
            *_PARCEL_KEYS,
            f"stack(2, 'goods', sku_name, quantity, {cast_money('fac_payment - post_fee')}, 'postage', '', 0, post_fee) "
            "AS (charge_type, sku_name, book_quantity, book_amount)",
        )
        .filter(f"{_IS_GOODS} OR book_amount != 0")
    )
    invoiced = derive_columns(
        invoice_lines,
        sku_name=f"if({_IS_GOODS}, sku_name, '')",
        quantity=f"if({_IS_GOODS}, quantity, 0)",
    )
    agg_exprs = {
        "book_quantity": "nvl(sum(book_quantity), 0)",
        "invoiced_quantity": "nvl(sum(quantity), 0)",
        "book_amount": total("book_amount"),
        "invoiced_amount": total("amount"),
        "difference": cast_money(f"{total('amount')} - {total('book_amount')}"),
    }
    quantities_match = (
        f"{agg_exprs['book_quantity']} = {agg_exprs['invoiced_quantity']}"
    )
    findings = {
        "matched": f"{quantities_match} AND abs({agg_exprs['difference']}) < 0.01",
        "not_invoiced": "count(amount) = 0",
        "not_in_books": "count(book_amount) = 0",
        "amount": quantities_match,
    }
    grouped = union_all([booked, invoiced]).groupBy(
        *_PARCEL_KEYS, "charge_type", "sku_name"
    )
    return grouped.agg(
        *named(**agg_exprs, finding=first_matching_label(findings, "quantity"))
    )


def approve_lines(invoice_lines: DataFrame, shipped_orders: DataFrame) -> DataFrame:
    """Add `approved`: each line's change to its parcel's running total, with that total clamped to [0, amount owed].

    A parcel's lines accumulate in invoice order, so duplicate billing cannot cause overpayment. Running totals are
    computed in slices, so the rows of a placeholder waybill are never shuffled to a single task.
    """
    payables = shipped_orders.groupBy(*_PARCEL_KEYS).agg(
        *named(owed=total("fac_payment"))
    )
    order_by = [F.asc_nulls_last("invoice_date"), "invoice_id", "line_no"]
    running_totals = join_skewed(
        with_running_aggregates(
            invoice_lines, _PARCEL_KEYS, order_by, sums={"billed": "amount"}
        ),
        payables,
        _PARCEL_KEYS,
        "left",
    )

    def clamp_to_owed(amount: str) -> str:
        return cast_money(f"greatest(0, least({amount}, nvl(owed, 0)))")

    return running_totals.select(
        *invoice_lines.columns,
        *named(
            approved=cast_money(
                f"{clamp_to_owed('billed')} - {clamp_to_owed('billed - amount')}"
            )
        ),
    )


def build_payment_advice(approved_lines: DataFrame) -> DataFrame:
    """Sum the `billed`, `approved` and `held` amounts per invoice and factory."""
    agg_exprs = {
        "billed": total("amount"),
        "approved": total("approved"),
        "held": total("amount - approved"),
    }
    return approved_lines.groupBy("invoice_id", "fac_name").agg(
        *named(line_count="count(*)", **agg_exprs)
    )
