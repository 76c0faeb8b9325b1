"""Approximate aggregates from compact sketches that can be merged without rereading the source rows."""

from pyspark.sql import DataFrame

from tillbook.functions.columns import derive_columns, first_matching_label, named
from tillbook.functions.measures import IS_COMPLETED_REAL_ORDER
from tillbook.functions.times import parse_timestamp, week_start
from tillbook.operators.orders import IS_PAID

# 2^15 registers give a standard error of about 0.6%; low-cardinality estimates are nearly exact.
_REGISTER_BITS = 15
_QUANTILE_ACCURACY = 1000


def distinct_sketches(orders: DataFrame) -> DataFrame:
    """Return the paid row count and HyperLogLog sketches of orders and waybills per listing and order week."""
    paid_orders = derive_columns(
        orders.filter(f"{IS_PAID} AND link_id IS NOT NULL"),
        day=f"date({parse_timestamp('created_time')})",
    )
    return (
        paid_orders.filter("day IS NOT NULL")
        .groupBy("link_id", *named(order_week=f"string({week_start('day')})"))
        .agg(
            *named(
                row_count="count(*)",
                # Sketches ignore empty strings. That is correct for waybills, but ids need a prefix so empty ones count.
                orders=f"hll_sketch_agg(concat('#', trade_id), {_REGISTER_BITS})",
                waybills=f"hll_sketch_agg(nullif(express_no, ''), {_REGISTER_BITS})",
            )
        )
    )


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and waybills per listing and week, per listing, per week and overall; `*` means all."""
    level_conditions = {
        "listing_week": "link_id IS NOT NULL AND order_week IS NOT NULL",
        "listing": "link_id IS NOT NULL",
        "week": "order_week IS NOT NULL",
    }
    agg_exprs = {
        "row_count": "sum(row_count)",
        "order_count": "hll_sketch_estimate(hll_union_agg(orders))",
        "waybill_count": "hll_sketch_estimate(hll_union_agg(waybills))",
    }
    level = first_matching_label(level_conditions, otherwise="all")
    return (
        sketches.cube("link_id", "order_week")
        .agg(*named(**agg_exprs))
        .select(
            *named(
                level=level,
                link_id="nvl(link_id, '*')",
                order_week="nvl(order_week, '*')",
            ),
            *agg_exprs,
        )
    )


def profit_quantiles(detail: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of profit per completed real sub-order, by factory and month."""
    quantiles = (
        f"percentile_approx(profit, array(0.05, 0.5, 0.95), {_QUANTILE_ACCURACY})"
    )
    monthly_stats = (
        detail.filter(IS_COMPLETED_REAL_ORDER)
        .groupBy("fac_name", *named(order_month="trunc(order_date, 'month')"))
        .agg(*named(done_count="count(*)", quantiles=quantiles))
    )
    return derive_columns(
        monthly_stats, p05="quantiles[0]", p50="quantiles[1]", p95="quantiles[2]"
    ).drop("quantiles")
