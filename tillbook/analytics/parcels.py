"""Graph analysis of orders connected by shared waybills.

Orders on a waybill are linked to its minimum order id rather than pairwise, so a placeholder waybill
adds only one edge per order.
"""

from pyspark.sql import DataFrame

from tillbook.functions.columns import derive_columns, named
from tillbook.functions.measures import HAS_WAYBILL
from tillbook.operators.graphs import (
    EDGES_PER_TASK,
    connected_components,
    find_nearest_marked,
)
from tillbook.operators.ledger import flag_fake_orders
from tillbook.operators.relational import join_skewed
from tillbook.workspace import materialize


def shipment_groups(
    paid_orders: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each order's group (keyed by minimum order id), with the group's order count, waybill count and date range."""
    parcels = materialize(
        paid_orders.groupBy("trade_id", "express_no").agg(
            *named(first_date="min(order_date)", last_date="max(order_date)")
        )
    )
    shared_parcels = _find_shared_parcels(parcels)
    date_aggs = {"first_date": "min(first_date)", "last_date": "max(last_date)"}
    # Count a shared waybill only for its minimum order id.
    duplicate_counts = (
        shared_parcels.filter("trade_id != hub")
        .groupBy("trade_id")
        .agg(*named(joined_waybills="count(*)"))
    )
    orders = (
        parcels.groupBy("trade_id")
        .agg(*named(waybills=f"count_if({HAS_WAYBILL})", **date_aggs))
        .join(duplicate_counts, "trade_id", "left")
        .join(
            _find_order_components(shared_parcels, edges_per_task), "trade_id", "left"
        )
    )
    orders = materialize(derive_columns(orders, component="nvl(component, trade_id)"))
    groups = orders.groupBy("component").agg(
        *named(
            group_id="min(trade_id)",
            order_count="count(*)",
            waybill_count="sum(waybills - nvl(joined_waybills, 0))",
            **date_aggs,
        )
    )
    return join_skewed(
        orders.select("component", "trade_id"), groups, ["component"]
    ).drop("component")


def fake_order_proximity(
    paid_orders: DataFrame, fake_orders: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Find unflagged orders connected to a known fake order by shared waybills, with the nearest fake and hop count."""
    shared_parcels = _find_shared_parcels(
        materialize(
            paid_orders.filter(HAS_WAYBILL).select("trade_id", "express_no").distinct()
        )
    )
    with_components = join_skewed(
        flag_fake_orders(shared_parcels, fake_orders),
        _find_order_components(shared_parcels, edges_per_task),
        ["trade_id"],
    )
    memberships = with_components.selectExpr(
        "trade_id AS node", "fake_trade AS marked", "express_no AS circle", "component"
    )
    return find_nearest_marked(memberships, edges_per_task).toDF(
        "trade_id", "hops", "nearest_fake_id"
    )


def _find_shared_parcels(parcels: DataFrame) -> DataFrame:
    """Return the distinct orders on each multi-order waybill, with the minimum order id as `hub`."""
    order_waybills = parcels.filter(HAS_WAYBILL).select("trade_id", "express_no")
    hubs = (
        order_waybills.groupBy("express_no")
        .agg(*named(hub="min(trade_id)", orders="count(*)"))
        .filter("orders > 1")
    )
    return materialize(join_skewed(order_waybills, hubs.drop("orders"), ["express_no"]))


def _find_order_components(shared_parcels: DataFrame, edges_per_task: int) -> DataFrame:
    edges = shared_parcels.filter("trade_id != hub").selectExpr(
        "trade_id AS node", "hub"
    )
    return connected_components(edges, edges_per_task).toDF("trade_id", "component")
