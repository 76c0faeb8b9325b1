"""Time series and cohort reports for sales, refunds and settlements."""

from datetime import date

from pyspark.sql import DataFrame

from tillbook.functions.columns import derive_columns, named
from tillbook.functions.measures import PROFIT, IS_REAL_ORDER, TRADE_DONE
from tillbook.functions.money import round_to_cents, cast_money, safe_divide, total
from tillbook.functions.times import week_start
from tillbook.operators.bills import aggregate_settlements
from tillbook.operators.ledger import attach_bills
from tillbook.operators.relational import (
    exact_quantiles,
    fill_missing_days,
    join_skewed,
    scalar_aggregate,
)
from tillbook.vocabulary import REFUNDED
from tillbook.workspace import materialize


def listing_sales_trend(costed: DataFrame) -> DataFrame:
    """Return each listing's gap-filled daily real sales, rolling seven-day total and week-over-week growth."""
    daily_sales = (
        costed.filter(IS_REAL_ORDER)
        .groupBy("link_id", "order_date")
        .agg(*named(gmv=total("sub_paid")))
    )
    window_spec = "PARTITION BY link_id ORDER BY order_date"
    rolling_totals = derive_columns(
        fill_missing_days(daily_sales, "link_id", "order_date"),
        gmv_7d=cast_money(f"sum(gmv) OVER ({window_spec} ROWS 6 PRECEDING)"),
        previous_7d=cast_money(
            f"coalesce(sum(gmv) OVER ({window_spec} ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING), 0)"
        ),
    )
    return derive_columns(
        rolling_totals, growth=safe_divide("gmv_7d - previous_7d", "previous_7d")
    )


def sales_anomalies(
    flagged_orders: DataFrame, min_orders: int = 2, min_score: float = 4
) -> DataFrame:
    """Find days when a listing's real orders far exceed the count expected from its share and the shop's daily volume."""
    counts = materialize(
        flagged_orders.filter(IS_REAL_ORDER)
        .groupBy("link_id", "order_date")
        .agg(*named(order_count="count(DISTINCT trade_id)"))
    )
    daily_totals = counts.groupBy("order_date").agg(
        *named(day_total="sum(order_count)")
    )
    expected_counts = derive_columns(
        join_skewed(counts, daily_totals, ["order_date"]).withColumn(
            "grand_total", scalar_aggregate(counts, "sum(order_count)")
        ),
        expected_count="double(sum(order_count) OVER (PARTITION BY link_id)) * day_total / grand_total",
    )
    return expected_counts.select(
        *counts.columns,
        "expected_count",
        *named(score="(order_count - expected_count) / sqrt(expected_count)"),
    ).filter(f"order_count >= {min_orders} AND score >= {min_score}")


def refund_cohorts(
    paid_orders: DataFrame, refunds: DataFrame, max_week: int = 8
) -> DataFrame:
    """Return each order-week cohort's cumulative refunded sub-orders at the end of each week after ordering."""
    first_refund_dates = (
        refunds.filter(f"refund_status = '{REFUNDED}'")
        .groupBy("sub_trade_id")
        .agg(*named(refund_day="date(min(apply_time))"))
    )
    totals_by_age = (
        paid_orders.join(first_refund_dates, "sub_trade_id", "left")
        .groupBy(
            *named(
                order_week=week_start("order_date"),
                age="floor(datediff(refund_day, order_date) / 7)",
            )
        )
        .agg(*named(lines="count(*)", amount="sum(refund_fee)"))
    )
    refunded_count = "sum(if(age <= week_no, lines, 0))"
    return (
        derive_columns(totals_by_age, week_no=f"explode(sequence(0, {max_week}))")
        .groupBy("order_week", "week_no")
        .agg(
            *named(
                cohort_size="sum(lines)",
                refunded_count=refunded_count,
                refunded_amount=total("amount", "age <= week_no"),
                refunded_share=safe_divide(refunded_count, "sum(lines)"),
            )
        )
    )


def settlement_lag(paid_orders: DataFrame, settlements: DataFrame) -> DataFrame:
    """Return, per order week, the exact median and 95th percentile days to the first bill and maximum days to the last."""
    lag_counts = materialize(
        paid_orders.join(aggregate_settlements(settlements), "sub_trade_id", "left")
        .groupBy(
            *named(
                order_week=week_start("order_date"),
                lag="datediff(first_bill_date, order_date)",
            )
        )
        .agg(
            *named(
                lines="count(*)", longest="max(datediff(last_bill_date, order_date))"
            )
        )
    )
    weekly_stats = lag_counts.groupBy("order_week").agg(
        *named(
            sub_order_count="sum(lines)",
            settled_count="sum(nvl2(lag, lines, 0))",
            last_bill_days="max(longest)",
        )
    )
    quantiles = exact_quantiles(
        lag_counts,
        "order_week",
        "lag",
        {"median_days": 50, "p95_days": 95},
        weight="lines",
    )
    return weekly_stats.join(quantiles, "order_week", "left").select(
        "order_week",
        "sub_order_count",
        "settled_count",
        "median_days",
        "p95_days",
        "last_bill_days",
    )


def late_bill_restatement(
    payments: DataFrame,
    settlements: DataFrame,
    marketing: DataFrame,
    fees: DataFrame,
    cutoff_date: date,
) -> DataFrame:
    """Compare profit from bills as of `cutoff_date` with profit from all bills, for each order date up to the cutoff.

    Payables do not depend on bills, so both versions are computed on the same rows.
    """
    all_bills = (settlements, marketing, fees)
    bills_at_cutoff = (
        df.filter(f"bill_date <= DATE'{cutoff_date}'") for df in all_bills
    )
    snapshot = attach_bills(
        payments.filter(f"order_date <= DATE'{cutoff_date}'"), *bills_at_cutoff
    )
    comparison = derive_columns(
        attach_bills(
            snapshot.select(
                *payments.columns, *named(was_done=TRADE_DONE, was_profit=PROFIT)
            ),
            *all_bills,
        ),
        trade_done=TRADE_DONE,
        profit=PROFIT,
    )
    return comparison.groupBy("order_date").agg(
        *named(
            early_done="count_if(was_done)",
            final_done="count_if(trade_done)",
            early_profit=round_to_cents(total("was_profit")),
            final_profit=round_to_cents(total("profit")),
            restated=round_to_cents(f"{total('profit')} - {total('was_profit')}"),
            changed_count="count_if(NOT profit <=> was_profit)",
        )
    )
