"""Suggested corrections for order ids corrupted in spreadsheets."""

from pyspark.sql import DataFrame

from tillbook.functions.columns import (
    derive_columns,
    first_matching_label,
    named,
    strip_whitespace,
)
from tillbook.operators.relational import join_skewed, union_all


def id_repair_suggestions(
    manifest: DataFrame, fake_orders: DataFrame, orders: DataFrame
) -> DataFrame:
    """Suggest an order id for each manually entered manifest or fake-order row whose id is not in the order export.

    The ledger joins on exact ids, so an unmatched entry leaves a factory unpaid or a fake order counted as a sale.
    `evidence` is `stripped` if the id matches an order after stripping whitespace, or `waybill` if its waybill
    belongs to exactly one order. Entries with neither match are omitted.
    """
    known_ids = orders.select("trade_id").distinct()
    entries = (
        union_all(
            [
                derive_columns(manifest, source="'shipping_manifest'"),
                derive_columns(fake_orders, source="'fake_orders'"),
            ]
        )
        .filter("trade_id IS NOT NULL")
        .groupBy("source", "trade_id", "express_no")
        .agg(*named(list_rows="count(*)"))
    )
    unmatched = derive_columns(
        join_skewed(entries, known_ids, ["trade_id"], "left_anti"),
        bare_id=strip_whitespace("trade_id"),
    )
    waybill_lookup = (
        orders.filter("express_no != ''")
        .groupBy("express_no")
        .agg(
            *named(by_waybill="if(min(trade_id) = max(trade_id), min(trade_id), NULL)")
        )
    )
    with_id_matches = join_skewed(
        unmatched,
        known_ids.selectExpr("trade_id AS bare_id", "trade_id AS by_id"),
        ["bare_id"],
        "left",
    )
    evidence = first_matching_label(
        {"stripped": "by_id IS NOT NULL", "waybill": "by_waybill IS NOT NULL"}
    )
    return (
        join_skewed(with_id_matches, waybill_lookup, ["express_no"], "left")
        .select(
            *entries.columns,
            *named(suggested_id="nvl(by_id, by_waybill)", evidence=evidence)
        )
        .filter("evidence IS NOT NULL")
    )
