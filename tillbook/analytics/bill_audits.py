"""Reconcile the platform's bills and refunds against orders."""

from pyspark.sql import DataFrame

from tillbook.functions.columns import derive_columns, first_matching_label, named
from tillbook.functions.measures import COMMISSION_FEE
from tillbook.functions.money import cast_money, total
from tillbook.operators import bills
from tillbook.operators.ledger import HAS_COST
from tillbook.operators.relational import (
    exact_quantiles,
    join_skewed,
    scalar_aggregate,
    union_all,
)
from tillbook.schemas import CENTS, MONEY
from tillbook.workspace import materialize

# Maps each bill feed to the ledger column that holds its accepted amounts.
_LEDGER_AMOUNTS = {
    "settlements": "settle_amount",
    "marketing": "plan_fee",
    **{
        bill_type: column_map["fee"]
        for bill_type, column_map in bills.FEE_BILLS.items()
    },
}
_IS_VALID_RATE = r"promotion_rate RLIKE r'^\d+(\.\d+)?%\z'"
_AGING_BUCKETS = {"0-7": "age <= 7", "8-15": "age <= 15", "16-30": "age <= 30"}


def orphan_bills(
    bill_lines_df: DataFrame, orders_df: DataFrame, paid_df: DataFrame
) -> DataFrame:
    """Aggregate `bill_lines` rows with no matching paid sub-order by source and sub-order, with the reason."""
    bill_totals_df = (
        bill_lines_df.filter("sub_trade_id IS NOT NULL")
        .groupBy("source", "sub_trade_id")
        .agg(*named(bill_rows="count(*)", amount=total("amount")))
    )
    payment_counts_df = orders_df.groupBy("sub_trade_id").agg(
        *named(paid_rows="count(payment_id)")
    )
    reason = first_matching_label(
        {"unknown": "paid_rows IS NULL", "unpaid": "paid_rows = 0"},
        otherwise="quarantined",
    )
    return (
        bill_totals_df.join(paid_df, "sub_trade_id", "left_anti")
        .join(payment_counts_df, "sub_trade_id", "left")
        .select("source", "sub_trade_id", *named(reason=reason), "bill_rows", "amount")
    )


def bill_tie_out(
    settlements_df: DataFrame,
    marketing_df: DataFrame,
    fees_df: DataFrame,
    priced_df: DataFrame,
) -> DataFrame:
    """Break down each feed's billed total into amounts that are quarantined, unmatched, uncosted or in the detail table."""
    stack_args = ", ".join(
        f"'{feed}', {column}" for feed, column in _LEDGER_AMOUNTS.items()
    )
    accepted_df = (
        union_all(
            [
                bills.aggregate_settlements(settlements_df),
                bills.aggregate_marketing_bills(marketing_df),
                bills.pivot_fee_bills(fees_df),
            ]
        )
        .join(
            priced_df.select("sub_trade_id", *named(costed=HAS_COST)),
            "sub_trade_id",
            "left",
        )
        .selectExpr(
            "costed", f"stack({len(_LEDGER_AMOUNTS)}, {stack_args}) AS (feed, accepted)"
        )
    )
    all_feeds_df = fees_df.sparkSession.sql(
        f"SELECT explode(array{tuple(_LEDGER_AMOUNTS)}) AS feed"
    )
    raw_dfs = [
        settlements_df.selectExpr("'settlements' AS feed", "settle_amount AS raw"),
        marketing_df.selectExpr("'marketing' AS feed", "plan_fee AS raw"),
        fees_df.filter(bills.KNOWN_FEE_BILL).selectExpr(
            "bill_type AS feed", "fee AS raw"
        ),
    ]
    return (
        union_all([accepted_df, all_feeds_df, *raw_dfs])
        .groupBy("feed")
        .agg(
            *named(
                billed=total("raw"),
                quarantined=cast_money(f"{total('raw')} - {total('accepted')}"),
                no_order=total("accepted", "costed IS NULL"),
                no_cost=total("accepted", "NOT costed"),
                in_detail=total("accepted", "costed"),
            )
        )
    )


def unsettled_aging(settled_df: DataFrame) -> DataFrame:
    """Aggregate paid but unsettled amounts by order status and aging bucket, as of the latest order date."""
    is_unsettled = "settle_amount IS NULL AND sub_paid > refund_fee"
    # Settled rows collapse to one row per day and status; they are kept only to compute the latest order date.
    orders_df = materialize(
        settled_df.groupBy(
            "order_date",
            "order_status",
            *named(open_order=f"if({is_unsettled}, trade_id, NULL)"),
        ).agg(*named(lines="count(*)", amount="sum(sub_paid - refund_fee)"))
    )
    unsettled_df = orders_df.withColumn(
        "latest", scalar_aggregate(orders_df, "max(order_date)")
    ).filter("open_order IS NOT NULL")
    return (
        derive_columns(unsettled_df, age="datediff(latest, order_date)")
        .groupBy(
            "order_status",
            *named(age_band=first_matching_label(_AGING_BUCKETS, otherwise="31+")),
        )
        .agg(
            *named(
                sub_order_count="sum(lines)",
                order_count="count(DISTINCT open_order)",
                open_amount=total("amount"),
                oldest_date="min(order_date)",
            )
        )
    )


def promotion_fee_audit(
    paid_df: DataFrame, fees_df: DataFrame, tolerance: str = "0.01"
) -> DataFrame:
    """Return promotion fees that differ from the expected fee by more than `tolerance` or have an unparseable rate.

    If a valid rate produces a fee that overflows the decimal type, the row is still reported with a null expected fee.
    """
    percent = "replace(promotion_rate, '%')"
    integer_part = f"try_cast(substring_index({percent}, '.', 1) AS decimal(19,0))"
    fractional_part = (
        f"try_cast('0.' || split_part({percent}, '.', 2) AS decimal(18,17))"
    )
    # Split off multiples of two cents so the remainder keeps enough decimal precision for half-even rounding.
    remainder = f"(sub_paid * {integer_part}) % 2"
    fee_cents = f"(sub_paid * {integer_part} - {remainder}) + bround({remainder} + sub_paid * {fractional_part}, 0)"
    expected_fee = (
        f"if({_IS_VALID_RATE}, try_cast(({fee_cents}) * 0.01 AS {CENTS}), NULL)"
    )
    promoted_df = paid_df.join(
        bills.pivot_fee_bills(fees_df.filter("bill_type = 'site_promotion'")),
        "sub_trade_id",
    )
    comparison_df = derive_columns(
        promoted_df,
        expected_fee=expected_fee,
        difference=f"try_cast(promotion_fee - {expected_fee} AS {MONEY})",
    )
    finding = first_matching_label(
        {
            "unreadable_rate": f"NOT {_IS_VALID_RATE}",
            "overcharged": f"nvl(difference > {tolerance}, sub_paid < 0)",
            "undercharged": f"nvl(difference < -{tolerance}, sub_paid > 0)",
        }
    )
    columns = [
        "sub_trade_id",
        "promotion_rate",
        "promotion_fee",
        "expected_fee",
        "difference",
    ]
    return comparison_df.select(*columns, *named(finding=finding)).filter(
        "finding IS NOT NULL"
    )


def commission_outliers(settled_df: DataFrame, tolerance: str = "0.02") -> DataFrame:
    """Return sub-orders whose commission share of net payment differs from the listing median by more than `tolerance`."""
    commission_share = cast_money(
        f"bround(try_divide({COMMISSION_FEE}, sub_paid - refund_fee), 4)"
    )
    shares_df = materialize(
        settled_df.filter("settle_amount IS NOT NULL AND sub_paid > refund_fee").select(
            "sub_trade_id",
            "link_id",
            *named(commission_fee=COMMISSION_FEE, share=commission_share),
        )
    )
    with_median_df = join_skewed(
        shares_df,
        exact_quantiles(shares_df, "link_id", "share", {"usual_share": 50}),
        ["link_id"],
    )
    return with_median_df.filter(f"abs(share - usual_share) > {tolerance}").select(
        *shares_df.columns, "usual_share"
    )


def refund_mismatches(paid_df: DataFrame, refunds_df: DataFrame) -> DataFrame:
    """Return sub-orders with discrepancies between the order export and the refund export."""
    finding = first_matching_label(
        {
            "no_order": "sub_paid IS NULL",
            "over_refund": "refund_fee > sub_paid",
            "no_record": "refund_fee > 0 AND shipping_status IS NULL",
            "no_amount": "refund_fee = 0 AND shipping_status IS NOT NULL",
        }
    )
    return (
        paid_df.join(bills.get_successful_refunds(refunds_df), "sub_trade_id", "full")
        .select(
            "sub_trade_id",
            *named(finding=finding),
            "sub_paid",
            "refund_fee",
            "shipping_status",
        )
        .filter("finding IS NOT NULL")
    )
