"""Test approximate aggregations and ad spend allocation against exact values."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction

from tests.support import get_reference_rows, group_rows
from tillbook.queries import insights


def test_approx_distinct_counts_are_within_tolerance_at_every_grouping_level(
    spark, roughened
):
    groups = defaultdict(list)
    for row in get_reference_rows("timed_rows", roughened):
        if None not in (row.payment_id, row.link_id, row.order_date):
            week = str(row.order_date - timedelta(row.order_date.weekday()))
            levels = ("listing_week", "listing", "week", "all")
            for key in zip(
                levels, (row.link_id, row.link_id, "*", "*"), (week, "*", week, "*")
            ):
                groups[key].append(row)
    estimates = insights.approx_distinct_orders(spark, roughened).collect()
    assert sorted(row[:4] for row in estimates) == sorted(
        (*key, len(rows)) for key, rows in groups.items()
    )
    for estimate in estimates:
        exact_orders = len({row.trade_id for row in groups[estimate[:3]]} - {None})
        exact_waybills = len(
            {row.express_no for row in groups[estimate[:3]]} - {None, ""}
        )
        assert abs(estimate.order_count - exact_orders) <= max(2, 0.05 * exact_orders)
        assert abs(estimate.waybill_count - exact_waybills) <= max(
            2, 0.05 * exact_waybills
        )


def test_approx_profit_quantiles_are_observed_values_within_rank_tolerance(
    spark, roughened
):
    profits = defaultdict(list)
    for row in get_reference_rows("profit_detail", roughened):
        if row.trade_done and not row.fake_trade:
            profits[row.fac_name, row.order_date.replace(day=1)].append(row.profit)
    estimates = insights.approx_profit_quantiles(spark, roughened).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, len(values)) for key, values in profits.items()
    )
    for estimate in estimates:
        sorted_profits = sorted(profits[estimate[:2]])
        tolerance = 0.01 * estimate.done_count + 1
        for quantile, value in zip((0.05, 0.5, 0.95), estimate[3:]):
            assert value in sorted_profits
            min_rank = bisect_left(sorted_profits, value) + 1
            max_rank = bisect_right(sorted_profits, value)
            assert (
                min_rank - tolerance
                <= quantile * len(sorted_profits)
                <= max_rank + tolerance
            )


def test_ad_spend_is_allocated_pro_rata_to_the_cent(spark, roughened):
    detail = group_rows(
        get_reference_rows("profit_detail", roughened), "order_date", "link_id"
    )
    daily_spend = {
        row.bill_date: round(row.debited, 2)
        for row in get_reference_rows("daily_debits", roughened)
    }
    allocations = insights.listing_profit_after_ads(spark, roughened).collect()
    assert sorted(row[:4] for row in allocations) == sorted(
        (
            *key,
            sum(row.sub_paid for row in rows if not row.fake_trade),
            sum(row.profit or 0 for row in rows),
        )
        for key, rows in detail.items()
    )
    for day, listings in group_rows(allocations, "order_date").items():
        total_gmv = sum(max(row.gmv, 0) for row in listings)
        assert sum(row.ad_share for row in listings) == (
            daily_spend.get(day, 0) if total_gmv else 0
        )
        for row in listings:
            exact_share = Fraction(
                daily_spend.get(day, 0) * max(row.gmv, 0)
            ) / Fraction(total_gmv or 1)
            assert abs(Fraction(row.ad_share) - exact_share) < Fraction(1, 100)
            assert row.net_profit == row.profit - row.ad_share
