"""Validate platform bills and refunds, and aggregate each feed to one row per sub-order."""

from pyspark.sql import DataFrame

from tillbook.functions.columns import (
    all_matching_labels,
    any_null,
    derive_columns,
    named,
)
from tillbook.functions.money import round_to_cents, total
from tillbook.operators.relational import join_skewed, find_duplicate_keys, union_all
from tillbook.vocabulary import DEBIT, REFUNDED

SETTLEMENT_REQUIRED = ("sub_trade_id", "settle_amount")
MARKETING_REQUIRED = ("sub_trade_id", "plan_id", "plan_name", "plan_fee")

# For each fee bill type, a mapping from its required source columns to their ledger columns.
FEE_BILLS = {
    "freight_insurance": {
        "category_name": "category_name",
        "fee": "freight_insurance_fee",
    },
    "site_promotion": {"promotion_rate": "promotion_rate", "fee": "promotion_fee"},
    "credit_buy": {"fee": "credit_buy_fee"},
}
KNOWN_FEE_BILL = f"bill_type IN {tuple(FEE_BILLS)}"


def aggregate_settlements(settlements: DataFrame) -> DataFrame:
    """Sum platform payouts per sub-order, including duplicate and negative lines."""
    return (
        settlements.filter(f"NOT {any_null(SETTLEMENT_REQUIRED)}")
        .groupBy("sub_trade_id")
        .agg(
            *named(
                settle_amount=total("settle_amount"),
                line_count="count(*)",
                first_bill_date="min(bill_date)",
                last_bill_date="max(bill_date)",
            )
        )
    )


def aggregate_settlements_by_day(settlements: DataFrame) -> DataFrame:
    """Compute control totals of raw settlement lines per bill date, to reconcile with the platform's statement."""
    return settlements.groupBy("bill_date").agg(
        *named(
            line_count="count(*)",
            sub_order_count="count(DISTINCT sub_trade_id)",
            settle_amount=total("settle_amount"),
        )
    )


def faulty_settlements(settlements: DataFrame) -> DataFrame:
    """Return settlement lines with a null sub-order ID or amount, with their rejection `reasons`."""
    return derive_columns(
        settlements.filter(any_null(SETTLEMENT_REQUIRED)), reasons="'null_field'"
    )


def filter_complete_marketing_bills(bills: DataFrame) -> DataFrame:
    """Keep marketing bill lines whose sub-order, plan and fee columns are all non-null."""
    return bills.filter(f"NOT {any_null(MARKETING_REQUIRED)}")


def aggregate_marketing_bills(bills: DataFrame) -> DataFrame:
    """Return each sub-order's total plan fee and its distinct plan names, sorted and joined by `|`."""
    plan_names = "array_join(sort_array(collect_set(plan_name)), '|')"
    return (
        filter_complete_marketing_bills(bills)
        .groupBy("sub_trade_id")
        .agg(*named(plan_names=plan_names, plan_fee=total("plan_fee")))
    )


def faulty_marketing_bills(bills: DataFrame) -> DataFrame:
    """Return marketing bill lines with a null in any required column, with their rejection `reasons`."""
    return derive_columns(
        bills.filter(any_null(MARKETING_REQUIRED)), reasons="'null_field'"
    )


def pivot_fee_bills(bills: DataFrame) -> DataFrame:
    """Pivot the three fee bill types into columns, using only complete bills that are unique per sub-order and type."""
    agg_exprs = {}
    for bill_type, column_mapping in FEE_BILLS.items():
        type_filter = f"bill_type = '{bill_type}'"
        for source_column, target_column in column_mapping.items():
            value_expr = f"max({source_column}) FILTER (WHERE {type_filter} AND NOT {any_null(column_mapping)})"
            agg_exprs[target_column] = (
                f"if(count_if({type_filter}) = 1, {value_expr}, NULL)"
            )
    fee_columns = ", ".join(
        column_mapping["fee"] for column_mapping in FEE_BILLS.values()
    )
    return (
        bills.filter(f"sub_trade_id IS NOT NULL AND {KNOWN_FEE_BILL}")
        .groupBy("sub_trade_id")
        .agg(*named(**agg_exprs))
        .filter(f"coalesce({fee_columns}) IS NOT NULL")
    )


def faulty_fee_bills(bills: DataFrame) -> DataFrame:
    """Return the rows excluded by `pivot_fee_bills`, with their rejection `reasons`."""
    duplicates = find_duplicate_keys(
        bills.filter(KNOWN_FEE_BILL), "bill_type", "sub_trade_id"
    )
    is_incomplete = " OR ".join(
        f"(bill_type = '{bill_type}' AND {any_null(['sub_trade_id', *column_mapping])})"
        for bill_type, column_mapping in FEE_BILLS.items()
    )
    reasons = all_matching_labels(
        {
            "unknown_type": f"({KNOWN_FEE_BILL}) IS NOT TRUE",
            "null_field": is_incomplete,
            "repeated_id": "row_count > 1",
        }
    )
    joined = join_skewed(bills, duplicates, ["bill_type", "sub_trade_id"], "left")
    return joined.selectExpr(*bills.columns, f"{reasons} AS reasons").filter(
        "reasons != ''"
    )


def bill_lines(
    settlements: DataFrame, marketing: DataFrame, fees: DataFrame
) -> DataFrame:
    """Union the three raw bill tables, with the table name as `source` and the monetary column as `amount`."""
    sources = {
        "settlements": settlements.withColumnRenamed("settle_amount", "amount"),
        "marketing_bills": marketing.withColumnRenamed("plan_fee", "amount"),
        "fee_bills": fees.withColumnRenamed("fee", "amount"),
    }
    return union_all(
        derive_columns(df, source=f"'{source}'") for source, df in sources.items()
    )


def filter_completed_refunds(refunds: DataFrame) -> DataFrame:
    """Keep successful refund requests with a non-null sub-order ID and shipping status."""
    return refunds.filter(
        f"refund_status = '{REFUNDED}' AND NOT {any_null(['sub_trade_id', 'shipping_status'])}"
    )


def get_successful_refunds(refunds: DataFrame) -> DataFrame:
    """Deduplicate successful refunds by sub-order, excluding sub-orders with conflicting shipping statuses."""
    return (
        _aggregate_shipping_statuses(refunds)
        .filter("agreed")
        .selectExpr("sub_trade_id", "shipping_status", f"'{REFUNDED}' AS refund_status")
    )


def faulty_refunds(refunds: DataFrame) -> DataFrame:
    """Return the successful refunds of sub-orders with conflicting shipping statuses."""
    conflicting_ids = (
        _aggregate_shipping_statuses(refunds)
        .filter("NOT agreed")
        .select("sub_trade_id")
    )
    conflicting_refunds = join_skewed(
        filter_completed_refunds(refunds),
        conflicting_ids,
        ["sub_trade_id"],
        "left_semi",
    )
    return derive_columns(conflicting_refunds, reasons="'conflicting_status'")


def filter_ad_debits(ad_charges: DataFrame) -> DataFrame:
    """What was taken from the advertising account, without top-ups and rebates."""
    return ad_charges.filter(f"payment_type = '{DEBIT}' AND amount IS NOT NULL")


def ad_spend(ad_charges: DataFrame) -> DataFrame:
    """Return a single row with the debit count and the total spend rounded to cents."""
    return filter_ad_debits(ad_charges).agg(
        *named(debit_count="count(*)", ad_charge=round_to_cents(total("amount")))
    )


def _aggregate_shipping_statuses(refunds: DataFrame) -> DataFrame:
    return (
        filter_completed_refunds(refunds)
        .groupBy("sub_trade_id")
        .agg(
            *named(
                agreed="min(shipping_status) = max(shipping_status)",
                shipping_status="min(shipping_status)",
            )
        )
    )
