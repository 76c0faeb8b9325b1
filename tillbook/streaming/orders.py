"""Streaming order views: daily sales, milestones and spikes in refund requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.columns import derive_columns, named
from tillbook.functions.measures import FINISHED, HAS_WAYBILL
from tillbook.functions.money import total
from tillbook.functions.times import parse_timestamp
from tillbook.operators.orders import IS_PAID
from tillbook.operators.relational import union_all
from tillbook.schemas import MONEY
from tillbook.sinks.store import Store
from tillbook.streaming.changes import ChangeLog
from tillbook.streaming.hot_keys import deduplicate_within_batches, join_static
from tillbook.vocabulary import NOT_SHIPPED
from tillbook.workspace import materialize_table

_MILESTONE_CONDITIONS = {
    "paid_seen": IS_PAID,
    "shipped_seen": HAS_WAYBILL,
    "refund_seen": "refund_fee > 0",
    "finished_seen": FINISHED,
}

DAILY_GMV = ChangeLog(
    "daily_gmv",
    keys={"order_date": "date", "link_id": "string"},
    values={"sub_order_count": "bigint", "gmv": MONEY},
)
MILESTONES = ChangeLog(
    "order_milestones",
    keys={"sub_trade_id": "string"},
    values={
        "export_count": "bigint",
        **dict.fromkeys(["last_seen", *_MILESTONE_CONDITIONS], "timestamp_ntz"),
    },
)
REFUND_WINDOWS = ChangeLog(
    "refund_windows",
    keys={"link_id": "string", "window_start": "timestamp_ntz"},
    values={"requested": "bigint", "after_shipping": "bigint", "alert": "boolean"},
)


def start_daily_gmv_stream(
    orders: DataFrame,
    fake_orders: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain `DAILY_GMV`: paid sales by creation date and listing, excluding fake orders and duplicate rows."""
    sale_columns = ["sub_trade_id", "link_id", "created_at", "sub_paid"]
    parsed_orders = derive_columns(orders, created_at=parse_timestamp("created_time"))
    valid_sales = deduplicate_within_batches(
        parsed_orders.filter(IS_PAID).select("trade_id", *sale_columns)
    ).dropna()
    totals = (
        join_static(
            valid_sales,
            fake_orders.select("trade_id").distinct(),
            "trade_id",
            sale_columns,
            "left_anti",
        )
        .select(*sale_columns)
        .distinct()
        .groupBy(*named(order_date="date(created_at)"), "link_id")
        .agg(*named(sub_order_count="count(*)", gmv=total("sub_paid")))
    )
    return DAILY_GMV.follow(totals, store, trigger_interval)


def start_milestone_stream(
    reexports: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain `MILESTONES`: when each sub-order was first exported as paid, shipped, refunded and finished."""
    flagged_df = reexports.select(
        "sub_trade_id", "exported_at", *named(**_MILESTONE_CONDITIONS)
    )
    valid_df = flagged_df.filter("sub_trade_id IS NOT NULL")
    export_keys = deduplicate_within_batches(
        valid_df.select("sub_trade_id", "exported_at")
    )
    distinct_exports = derive_columns(export_keys.distinct(), first_sighting="true")
    first_seen_exprs = {
        milestone: f"min(if({milestone}, exported_at, NULL))"
        for milestone in _MILESTONE_CONDITIONS
    }
    milestones = (
        union_all([valid_df, distinct_exports])
        .groupBy("sub_trade_id")
        .agg(
            *named(
                export_count="count(first_sighting)",
                last_seen="max(exported_at)",
                **first_seen_exprs,
            )
        )
    )
    return MILESTONES.follow(milestones, store, trigger_interval)


def start_refund_window_stream(
    refunds: DataFrame,
    paid_orders: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain `REFUND_WINDOWS`: sub-orders with a refund request per listing, in 24-hour windows with a 6-hour slide.

    A window raises an alert when at least three of those sub-orders, and at least 75% of them, had already shipped.
    """
    listings = materialize_table(paid_orders.select("sub_trade_id", "link_id"))
    metrics_sql = f"if(shipping_status != '{NOT_SHIPPED}', array('requested', 'after_shipping'), array('requested'))"
    requests = (
        refunds.filter("apply_time IS NOT NULL")
        .select(
            "sub_trade_id",
            "shipping_status",
            F.window("apply_time", "24 hours", "6 hours"),
        )
        .selectExpr(
            "sub_trade_id",
            "window.start AS window_start",
            f"explode({metrics_sql}) AS tally",
        )
    )
    window_counts = (
        deduplicate_within_batches(requests)
        .distinct()
        .join(listings, "sub_trade_id")
        .groupBy("link_id", "window_start")
        .agg(
            *named(
                requested="count_if(tally = 'requested')",
                after_shipping="count_if(tally = 'after_shipping')",
            )
        )
    )
    flagged_df = derive_columns(
        window_counts,
        alert="after_shipping >= 3 AND 4 * after_shipping >= 3 * requested",
    )
    return REFUND_WINDOWS.follow(flagged_df, store, trigger_interval)
