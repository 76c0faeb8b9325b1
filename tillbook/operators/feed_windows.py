"""Filter each feed to its date window for a close period."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillbook.functions.columns import derive_columns, named
from tillbook.functions.money import cast_money, total
from tillbook.functions.times import month_pushdown_filter, parse_timestamp
from tillbook.operators.orders import IS_PAID
from tillbook.operators.relational import union_all
from tillbook.periods import DateRange


class FeedWindow(NamedTuple):
    """A feed's `day` expression, grace period, amount column and optional string column that `day` is parsed from."""

    day: str
    days_after_end: int
    amount: str | None
    time_text: str | None = None


# Bills and refunds arrive after the payment, so their windows extend past the end of the close period.
WINDOWS = {
    "sub_orders": FeedWindow(
        f"date({parse_timestamp('paid_time')})", 0, "sub_paid", time_text="paid_time"
    ),
    "refunds": FeedWindow("date(apply_time)", 2, None),
    "settlements": FeedWindow("bill_date", 1, "settle_amount"),
    "marketing_bills": FeedWindow("bill_date", 1, "plan_fee"),
    "fee_bills": FeedWindow("bill_date", 1, "fee"),
    "ad_charges": FeedWindow("bill_date", 0, "amount"),
}

# For longer windows, the pushdown filter would list too many months and prune little data.
_MAX_PRUNING_DAYS = 731


def filter_to_window(feed: str, df: DataFrame, period: DateRange) -> DataFrame:
    """Keep the rows within the date window of `feed` for `period`. Undated rows are excluded."""
    window = WINDOWS[feed]
    date_range = period.extended(window.days_after_end)
    if window.time_text and len(date_range.days) <= _MAX_PRUNING_DAYS:
        df = df.filter(month_pushdown_filter(window.time_text, date_range.days))
    return df.filter(date_range.holds(window.day))


def find_undated_rows(feed: str, df: DataFrame) -> DataFrame:
    """Return undated rows, which no close includes, with `reasons`. Unpaid orders need no date and are ignored."""
    undated = df.filter(f"{WINDOWS[feed].day} IS NULL")
    return derive_columns(
        undated.filter(IS_PAID) if feed == "sub_orders" else undated,
        reasons="'undated'",
    )


def count_rows_by_window(
    feeds: Mapping[str, DataFrame], period: DateRange
) -> DataFrame:
    """Count each feed's in-window, early, late and undated rows, and sum its in-window amount."""
    return union_all(_count_feed_rows(feed, df, period) for feed, df in feeds.items())


def _count_feed_rows(feed: str, df: DataFrame, period: DateRange) -> DataFrame:
    window = WINDOWS[feed]
    date_range = period.extended(window.days_after_end)
    in_window = date_range.holds("window_day")
    return derive_columns(df, window_day=window.day).agg(
        *named(
            feed=f"'{feed}'",
            kept_rows=f"count_if({in_window})",
            early_rows=f"count_if(window_day < DATE'{date_range.start}')",
            late_rows=f"count_if(window_day > DATE'{date_range.end}')",
            undated_rows="count_if(window_day IS NULL)",
            kept_amount=(
                total(window.amount, in_window) if window.amount else cast_money("NULL")
            ),
        )
    )
