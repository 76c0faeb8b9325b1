"""Validate the order export and filter it to valid, paid sub-orders."""

from pyspark.sql import DataFrame

from tillbook.functions.columns import (
    all_matching_labels,
    any_null,
    derive_columns,
    named,
)
from tillbook.functions.money import (
    TOLERANCE,
    cast_money,
    safe_divide,
    amounts_match,
    total,
)
from tillbook.functions.skus import (
    extract_colour_name,
    build_full_name,
    has_valid_attributes,
)
from tillbook.functions.times import epoch_seconds, parse_timestamp
from tillbook.operators.relational import join_skewed, find_duplicate_keys, union_all
from tillbook.schemas import PAID_ORDERS, SUB_ORDERS
from tillbook.workspace import materialize_table

IS_PAID = "payment_id IS NOT NULL"
REQUIRED_WHEN_PAID = (
    "sub_trade_id",
    "trade_id",
    "sub_paid",
    "order_status",
    "quantity",
    "link_id",
)

# Failure conditions for `flag_cross_row_errors` output, in the order reasons are reported. None evaluates to null.
_VALIDATION_CHECKS = {
    "bad_sku": f"NOT {has_valid_attributes('sku_attrs')}",
    "bad_time": f"{parse_timestamp('created_time')} IS NULL",
    "repeated_id": "id_is_repeated IS NOT NULL",
    "line_total": f"{amounts_match('goods_fee + buyer_post_fee', 'total_fee')} IS NOT TRUE",
    "order_total": "order_is_unbalanced IS NOT NULL",
    "null_field": f"{IS_PAID} AND {any_null(REQUIRED_WHEN_PAID)}",
}


def with_sku_names(orders: DataFrame) -> DataFrame:
    """Add `sku_name` (the colour) and `sku_name_v2` (all attributes); both are null for malformed attributes."""
    return derive_columns(
        orders,
        sku_name=f"if({_VALIDATION_CHECKS['bad_sku']}, NULL, {extract_colour_name('sku_attrs')})",
        sku_name_v2=f"if({_VALIDATION_CHECKS['bad_sku']}, NULL, {build_full_name('sku_attrs')})",
    )


def with_times(orders: DataFrame, timezone: str | None = None) -> DataFrame:
    """Add `created_at`, `paid_at`, `order_date` and `created_ts`, null where the timestamp cannot be parsed."""
    parsed = derive_columns(
        orders,
        created_at=parse_timestamp("created_time"),
        paid_at=parse_timestamp("paid_time"),
    )
    return derive_columns(
        parsed,
        order_date="date(created_at)",
        created_ts=epoch_seconds("created_at", timezone),
    )


def find_unbalanced_orders(orders: DataFrame) -> DataFrame:
    """Return orders whose mean `order_paid` is null or does not match the sum of their line payments."""
    order_totals = (
        orders.filter("trade_id IS NOT NULL")
        .groupBy("trade_id")
        .agg(
            *named(
                line_count="count(*)",
                stated_count="count(order_paid)",
                stated_sum="sum(order_paid)",
                lines_paid=total("sub_paid"),
            )
        )
    )
    # Cross-multiply to compare the mean, since division would round it.
    is_unbalanced = f"stated_count = 0 OR abs(stated_sum - stated_count * lines_paid) >= stated_count * {TOLERANCE}"
    return order_totals.filter(is_unbalanced).select(
        "trade_id",
        "line_count",
        *named(mean_order_paid=safe_divide("stated_sum", "stated_count")),
        "lines_paid",
    )


def flag_cross_row_errors(orders: DataFrame) -> DataFrame:
    """Flag rows that have a duplicate sub-order id or belong to an unbalanced order.

    Both checks cover all rows, including unpaid ones, and shuffle only pre-aggregated keys. The invalid keys are
    materialized first so Spark knows their size and, when they are few, can avoid shuffling full rows.
    """
    duplicates = find_duplicate_keys(orders, "sub_trade_id").selectExpr(
        "sub_trade_id", "true AS id_is_repeated"
    )
    unbalanced = find_unbalanced_orders(orders).selectExpr(
        "trade_id", "true AS order_is_unbalanced"
    )
    invalid_keys = materialize_table(union_all([duplicates, unbalanced]))
    flagged = join_skewed(
        orders, invalid_keys.select(*duplicates.columns), ["sub_trade_id"], "left"
    )
    return join_skewed(
        flagged, invalid_keys.select(*unbalanced.columns), ["trade_id"], "left"
    )


def get_invalid_orders(flagged_orders: DataFrame) -> DataFrame:
    """Return the full export rows that fail validation, with every failed check listed in `reasons`."""
    return flagged_orders.selectExpr(
        *SUB_ORDERS, f"{all_matching_labels(_VALIDATION_CHECKS)} AS reasons"
    ).filter("reasons != ''")


def paid_orders(flagged_orders: DataFrame) -> DataFrame:
    """Return one row per valid, paid sub-order, with its SKU names and reporting date."""
    valid_orders = flagged_orders.filter(
        " AND ".join(
            [
                IS_PAID,
                *(f"NOT ({condition})" for condition in _VALIDATION_CHECKS.values()),
            ]
        )
    )
    created_at = "try_cast(created_time AS timestamp_ntz)"
    return derive_columns(
        valid_orders,
        refund_fee=cast_money("nvl(refund_fee, 0)"),
        express_no="nvl(express_no, '')",
        sku_name=extract_colour_name("sku_attrs"),
        sku_name_v2=build_full_name("sku_attrs"),
        created_ts=epoch_seconds(created_at),
        order_date=f"date({created_at})",
    ).selectExpr(*PAID_ORDERS)
