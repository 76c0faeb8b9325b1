"""Build the detail table by enriching paid sub-orders with bills, catalog costs, postage, payables and profit."""

from pyspark.sql import DataFrame

from tillbook.functions import measures
from tillbook.functions.columns import derive_columns, named
from tillbook.functions.money import cast_money
from tillbook.operators import bills
from tillbook.operators.relational import join_skewed
from tillbook.schemas import DETAIL, PAID_ORDERS

# The ledger is sorted by these columns descending (newest first). Postage allocation uses the same order.
LEDGER_ORDER = ("created_ts", "link_id", "sub_trade_id")
RECENCY_KEY = f"struct({', '.join(LEDGER_ORDER)})"

HAS_COST = "cost IS NOT NULL"


def attach_refunds(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Add the `shipping_status` and `refund_status` of each sub-order's successful refund."""
    return orders.join(bills.get_successful_refunds(refunds), "sub_trade_id", "left")


def attach_settlements(orders: DataFrame, settlements: DataFrame) -> DataFrame:
    """Add `settle_amount`, which is null until the platform settles the sub-order."""
    totals = bills.aggregate_settlements(settlements).select(
        "sub_trade_id", "settle_amount"
    )
    return orders.join(totals, "sub_trade_id", "left")


def attach_bills(
    orders: DataFrame, settlements: DataFrame, marketing: DataFrame, fees: DataFrame
) -> DataFrame:
    """Add the settlement and the four fees. Each feed is aggregated first, so the joins preserve the row count."""
    return (
        attach_settlements(orders, settlements)
        .join(bills.aggregate_marketing_bills(marketing), "sub_trade_id", "left")
        .join(bills.pivot_fee_bills(fees), "sub_trade_id", "left")
    )


def resolve_sku_names(orders: DataFrame, rules: DataFrame) -> DataFrame:
    """Set `sku_name` to the full name (`sku_name_v2`) for listings whose price sheet includes every attribute."""
    v2_listings = rules.filter("use_v2").select("link_id", "use_v2")
    joined = join_skewed(orders, v2_listings, ["link_id"], "left")
    return derive_columns(joined, sku_name="if(use_v2, sku_name_v2, sku_name)").drop(
        "use_v2"
    )


def attach_catalog(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `cost`, `catalog_post_fee`, `price` and `fac_name`, all null for SKUs missing from the catalog."""
    costs = catalog.withColumnRenamed("post_fee", "catalog_post_fee")
    return join_skewed(orders, costs, ["link_id", "sku_name"], "left")


def uncosted_orders(orders_with_catalog: DataFrame) -> DataFrame:
    """Return the sub-orders for which `attach_catalog` found no match."""
    return derive_columns(
        orders_with_catalog.filter(f"NOT {HAS_COST}").selectExpr(*PAID_ORDERS),
        reasons="'no_catalog_row'",
    )


def flag_fake_orders(orders: DataFrame, fake_orders: DataFrame) -> DataFrame:
    """Add `fake_trade`, indicating whether the row's order is on the manually maintained fake order list."""
    fake_flags = (
        fake_orders.select("trade_id")
        .distinct()
        .selectExpr("trade_id", "true AS fake_trade")
    )
    return derive_columns(
        join_skewed(orders, fake_flags, ["trade_id"], "left"),
        fake_trade="fake_trade IS NOT NULL",
    )


def get_fake_sub_order_ids(orders: DataFrame, fake_orders: DataFrame) -> DataFrame:
    """Return the `sub_trade_id` of each row whose order is on the manually maintained fake order list."""
    fake_order_ids = fake_orders.select("trade_id").distinct()
    return join_skewed(
        orders.select("trade_id", "sub_trade_id"),
        fake_order_ids,
        ["trade_id"],
        "left_semi",
    ).drop("trade_id")


def get_postage_sub_order_ids(orders: DataFrame) -> DataFrame:
    """Return the `sub_trade_id` of each row that is charged postage, normally the latest shipped row per waybill.

    Rows refunded before shipping do not count as the waybill's one charge, so they are also included unless a
    newer row shipped. The latest shipped row is found by aggregation to avoid skew: a placeholder waybill
    covering a third of the rows is never shuffled to a single task.
    """
    parcels = orders.filter(measures.HAS_WAYBILL).select(
        "express_no", *named(recency=RECENCY_KEY, unshipped=measures.REFUNDED_UNSHIPPED)
    )
    latest_shipped = (
        parcels.filter("NOT unshipped")
        .groupBy("express_no")
        .agg(*named(holder="max(recency)"))
    )
    partially_shipped = latest_shipped.join(
        parcels.filter("unshipped").select("express_no").distinct(), "express_no"
    )
    unshipped = join_skewed(
        parcels.filter("unshipped"), partially_shipped, ["express_no"], "left"
    )
    chargeable_unshipped = unshipped.filter("holder IS NULL OR recency > holder")
    return latest_shipped.select("holder.sub_trade_id").union(
        chargeable_unshipped.select("recency.sub_trade_id")
    )


def allocate_postage(costed: DataFrame) -> DataFrame:
    """Add `post_fee`: the catalog postage for rows selected by `get_postage_sub_order_ids`, and 0 otherwise."""
    flagged = _flag_sub_orders(
        costed, get_postage_sub_order_ids(costed), "bears_postage"
    )
    return derive_columns(
        flagged, post_fee=cast_money("if(bears_postage, catalog_post_fee, 0)")
    ).drop("bears_postage")


def compute_factory_payments(
    costed: DataFrame, successful_refunds: DataFrame, fake_orders: DataFrame
) -> DataFrame:
    """Add the refund columns, `fake_trade`, `post_fee`, `fac_payment` and `on_road` to costed sub-orders.

    Only key columns are shuffled by waybill and by order. Full rows are shuffled once, by sub-order ID, and later
    bill joins can reuse that partitioning. The trade-off is that `successful_refunds` and the keys of `costed` are
    read several times, so materialize both as tables first.
    """
    # Costed rows always have an ID, but the explicit filter lets all consumers of this join reuse one key shuffle.
    with_postage = allocate_postage(
        costed.filter("sub_trade_id IS NOT NULL").join(
            successful_refunds, "sub_trade_id", "left"
        )
    )
    flagged = _flag_sub_orders(
        with_postage, get_fake_sub_order_ids(costed, fake_orders), "fake_trade"
    )
    return derive_columns(
        flagged, fac_payment=measures.FACTORY_PAYMENT, on_road=measures.ON_ROAD
    )


def profit_detail(payments_with_bills: DataFrame) -> DataFrame:
    """Build the detail table from the output of `compute_factory_payments` joined with its bills."""
    return derive_columns(
        payments_with_bills,
        commission_fee=measures.COMMISSION_FEE,
        commission_rate=measures.COMMISSION_RATE,
        real_discount=measures.REAL_DISCOUNT,
        real_refund_fee=measures.REAL_REFUND_FEE,
        trade_done=measures.TRADE_DONE,
        profit=measures.PROFIT,
    ).selectExpr(*DETAIL)


def _flag_sub_orders(
    df: DataFrame, sub_order_ids: DataFrame, flag_column: str
) -> DataFrame:
    """Add `flag_column`, indicating whether the row's ID is in `sub_order_ids`, which must be distinct."""
    joined = df.join(
        sub_order_ids.selectExpr("sub_trade_id", f"true AS {flag_column}"),
        "sub_trade_id",
        "left",
    )
    return derive_columns(joined, **{flag_column: f"{flag_column} IS NOT NULL"})
