"""Match sub-orders to the warehouse's shipping manifest. Order ids are compared as exact strings."""

from pyspark.sql import DataFrame

from tillbook.functions.columns import derive_columns, named
from tillbook.functions.measures import HAS_WAYBILL
from tillbook.functions.money import amount_text, round_to_cents, total
from tillbook.operators.relational import join_skewed, scalar_aggregate
from tillbook.vocabulary import SHIPPED_TOTAL_LINE, SHIPPING_VIEW_HEADERS
from tillbook.workspace import materialize

_TOTAL_PAYMENT = round_to_cents(total("fac_payment"))


def get_first_shipments(manifest: DataFrame) -> DataFrame:
    """Return the earliest `shipped_at` per order, ignoring manifest rows without a timestamp."""
    shipments = manifest.filter("trade_id IS NOT NULL AND shipped_at IS NOT NULL")
    return shipments.groupBy("trade_id").agg(*named(shipped_at="min(shipped_at)"))


def with_parcel_times(orders: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add the manifest's earliest `shipped_at` for each row's order and waybill, or null if there is no match."""
    parcels = (
        manifest.filter(HAS_WAYBILL)
        .groupBy("trade_id", "express_no")
        .agg(*named(shipped_at="min(shipped_at)"))
    )
    return join_skewed(orders, parcels, ["trade_id", "express_no"], "left")


def filter_shipped_orders(orders: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the sub-orders of orders on the manifest. Duplicate manifest entries do not duplicate rows."""
    return join_skewed(
        orders, manifest.select("trade_id").distinct(), ["trade_id"], "left_semi"
    )


def build_shipping_view(shipped: DataFrame) -> DataFrame:
    """Select the columns used to pay factories and rename them to the bookkeeper's headers."""
    return shipped.select(*SHIPPING_VIEW_HEADERS).toDF(*SHIPPING_VIEW_HEADERS.values())


def missing_shipments(
    manifest: DataFrame, orders: DataFrame, raw_export: DataFrame | None = None
) -> DataFrame:
    """Return the orders on the manifest that have no match in `orders`.

    If `raw_export` is given, `in_export` distinguishes orders that were filtered out from unknown ones.
    """
    manifest_counts = (
        manifest.filter("trade_id IS NOT NULL")
        .groupBy("trade_id")
        .agg(*named(manifest_rows="count(*)"))
    )
    unmatched = manifest_counts.join(
        orders.select("trade_id").distinct(), "trade_id", "left_anti"
    )
    if raw_export is None:
        return derive_columns(unmatched, in_export="boolean(NULL)")
    exported_ids = derive_columns(
        raw_export.select("trade_id").distinct(), in_export="true"
    )
    return derive_columns(
        unmatched.join(exported_ids, "trade_id", "left"),
        in_export="in_export IS NOT NULL",
    )


def compute_shipped_payables(shipped: DataFrame) -> DataFrame:
    """Sum payables for shipped orders by factory, with the rounded grand total on every row."""
    factory_totals = materialize(
        shipped.groupBy("fac_name").agg(
            *named(sub_order_count="count(*)", fac_payment=total("fac_payment"))
        )
    )
    return factory_totals.withColumn(
        "total_payment", scalar_aggregate(factory_totals, _TOTAL_PAYMENT)
    )


def format_shipped_total(payables: DataFrame) -> DataFrame:
    """Return a single formatted `line` with the `fac_payment` total, even when nothing was shipped."""
    return payables.agg(
        *named(
            line=f"format_string('{SHIPPED_TOTAL_LINE}', {amount_text(_TOTAL_PAYMENT)})"
        )
    )
