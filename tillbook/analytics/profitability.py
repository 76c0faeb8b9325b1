"""Profitability reports by SKU, listing, day and marketing plan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import derive_columns, first_matching_label, named
from tillbook.functions.measures import (
    FEES,
    HIGH_REFUND,
    IS_REAL_ORDER,
    IS_COMPLETED_REAL_ORDER,
)
from tillbook.functions.money import round_to_cents, cast_money, safe_divide, total
from tillbook.operators import bills
from tillbook.operators.relational import (
    join_skewed,
    with_running_aggregates,
    union_all,
)
from tillbook.workspace import materialize

# A SKU gets the first class whose threshold exceeds the cumulative sales percentage of all higher-ranked SKUs.
_ABC_THRESHOLDS = {"A": 80, "B": 95}


def sku_ratios(detail: DataFrame) -> DataFrame:
    """Return each SKU's fake-order rate, plus the completion rate, high-refund rate and margin of its real sub-orders."""
    real_count = f"count_if({IS_REAL_ORDER})"
    return detail.groupBy("link_id", "sku_name").agg(
        *named(
            total_cnt="count(*)",
            fake_share=safe_divide("count_if(fake_trade)", "count(*)"),
            done_share=safe_divide(f"count_if({IS_COMPLETED_REAL_ORDER})", real_count),
            high_refund_share=safe_divide(
                f"count_if({IS_REAL_ORDER} AND {HIGH_REFUND})", real_count
            ),
            margin=safe_divide(
                total("profit", IS_COMPLETED_REAL_ORDER),
                total("sub_paid", IS_COMPLETED_REAL_ORDER),
            ),
        )
    )


def break_even_prices(detail: DataFrame) -> DataFrame:
    """Return each SKU's average unit price paid and break-even price, based on completed real sales.

    Assumes that refunds, commission and fees remain a constant share of the payment and that payables are
    fixed. `break_even_price` is null if net proceeds after those deductions are not positive.
    """
    net_proceeds = f"sum(nvl(settle_amount, 0) - {FEES})"
    unit_paid = safe_divide("sum(sub_paid)", "sum(quantity)")
    net_share = safe_divide(net_proceeds, "sum(sub_paid)")
    return (
        detail.filter(IS_COMPLETED_REAL_ORDER)
        .groupBy("link_id", "sku_name", "price")
        .agg(
            *named(
                units="sum(quantity)",
                unit_paid=unit_paid,
                kept_share=net_share,
                break_even_price=f"if({net_proceeds} > 0, {unit_paid} * {safe_divide('sum(fac_payment)', net_proceeds)}, NULL)",
            )
        )
    )


def profit_bridge(detail: DataFrame, ad_charges: DataFrame) -> DataFrame:
    """Reconcile daily completed sales to profit after ads, itemising refunds, commission, fees and payables."""
    debits = bills.filter_ad_debits(ad_charges).filter("bill_date IS NOT NULL")
    completed_orders = detail.filter("trade_done").withColumnRenamed(
        "order_date", "report_date"
    )
    daily_totals = (
        union_all(
            [
                completed_orders,
                debits.selectExpr("bill_date AS report_date", "amount AS debit"),
            ]
        )
        .groupBy("report_date")
        .agg(
            *named(
                gmv=total("sub_paid", IS_REAL_ORDER),
                refunds=total("refund_fee", IS_REAL_ORDER),
                commission=total("commission_fee", IS_REAL_ORDER),
                fees=total(FEES, IS_REAL_ORDER),
                payables=total("fac_payment", IS_REAL_ORDER),
                fake_profit=round_to_cents(total("profit", "fake_trade")),
                profit=round_to_cents(total("profit")),
                ad_charge=total("debit"),
            )
        )
    )
    return derive_columns(daily_totals, net_profit=cast_money("profit - ad_charge"))


def fake_order_cost(detail: DataFrame) -> DataFrame:
    """Return the cost of fake orders and how much they inflate sales, for each listing that has any."""
    return (
        detail.groupBy("link_id")
        .agg(
            *named(
                order_count="count(DISTINCT if(fake_trade, trade_id, NULL))",
                fake_paid=total("sub_paid", "fake_trade"),
                commission=total("commission_fee", "fake_trade"),
                fees=total(FEES, "fake_trade"),
                profit=round_to_cents(total("profit", "fake_trade")),
                fake_share=safe_divide(
                    total("sub_paid", "fake_trade"), "sum(sub_paid)"
                ),
            )
        )
        .filter("order_count > 0")
    )


def listing_profit_after_ads(detail: DataFrame, ad_charges: DataFrame) -> DataFrame:
    """Allocate daily ad spend to listings in proportion to sales and compute profit after ads.

    Each allocation is the difference between consecutive cumulative shares truncated to whole cents, so it is
    within a cent of the exact share and the allocations sum to the day's spend.
    """
    daily_spend = (
        bills.filter_ad_debits(ad_charges)
        .groupBy(*named(order_date="bill_date"))
        .agg(
            *named(
                spent_cents=f"CAST(100 * {round_to_cents('sum(amount)')} AS decimal(18,0))"
            )
        )
    )
    listing_totals = detail.groupBy("order_date", "link_id").agg(
        *named(
            gmv=total("sub_paid", IS_REAL_ORDER), profit=round_to_cents(total("profit"))
        )
    )
    weighted = materialize(
        derive_columns(
            join_skewed(listing_totals, daily_spend, ["order_date"], "left"),
            weight="greatest(gmv, 0)",
        )
    )
    weighted = with_running_aggregates(
        weighted, ["order_date"], ["link_id"], sums={"reached": "weight"}
    )
    allocated_cents = "(spent_cents * reached) div reached_end - (spent_cents * (reached - weight)) div reached_end"
    ad_share = round_to_cents(f"nvl(if(weight > 0, {allocated_cents}, 0), 0) * 0.01")
    return weighted.select(
        *listing_totals.columns,
        *named(ad_share=ad_share, net_profit=round_to_cents(f"profit - {ad_share}")),
    )


def marketing_plan_returns(detail: DataFrame, marketing: DataFrame) -> DataFrame:
    """Return each plan's latest name and cost, with the sales and profit of the real sub-orders billed under it."""
    latest_name_first = (
        "struct(bill_date IS NULL AS undated, -unix_date(bill_date) AS age, plan_name)"
    )
    plan_fees = (
        bills.filter_complete_marketing_bills(marketing)
        .groupBy("plan_id", "sub_trade_id")
        .agg(*named(fee="sum(plan_fee)", naming=f"min({latest_name_first})"))
    )
    sales = detail.filter(IS_REAL_ORDER).select(
        "sub_trade_id", "sub_paid", "refund_fee", "profit"
    )
    return (
        plan_fees.join(sales, "sub_trade_id")
        .groupBy("plan_id")
        .agg(
            *named(
                plan_name="min(naming).plan_name",
                plan_fee=total("fee"),
                sub_order_count="count(*)",
                gmv=total("sub_paid"),
                refunds=total("refund_fee"),
                profit=round_to_cents(total("profit")),
                fee_share=safe_divide("sum(fee)", "sum(sub_paid)"),
            )
        )
    )


def top_loss_skus(detail: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each factory's `top_n` SKUs by total loss on unprofitable sub-orders, ranked largest loss first."""
    agg_exprs = {
        "loss": round_to_cents(total("profit", "profit < 0")),
        "loss_count": "count_if(profit < 0)",
        "net_profit": round_to_cents(total("profit")),
        "done_count": "count(*)",
    }
    rank = "row_number() OVER (PARTITION BY fac_name ORDER BY loss, link_id, sku_name)"
    return (
        detail.filter(IS_COMPLETED_REAL_ORDER)
        .groupBy("fac_name", "link_id", "sku_name")
        .agg(*named(**agg_exprs))
        .filter("loss_count > 0")
        .select("fac_name", *named(loss_rank=rank), "link_id", "sku_name", *agg_exprs)
        .filter(f"loss_rank <= {top_n}")
    )


def sku_abc_classes(costed: DataFrame) -> DataFrame:
    """Rank SKUs by real sales net of refunds and assign ABC classes by cumulative share of those sales."""
    sku_sales = (
        costed.filter(IS_REAL_ORDER)
        .groupBy("link_id", "sku_name")
        .agg(*named(net_sales=total("sub_paid - refund_fee")))
    )
    rank_order = [F.desc("net_sales"), "link_id", "sku_name"]
    ranked = with_running_aggregates(
        sku_sales.filter("net_sales > 0"),
        [],
        rank_order,
        sums={"sales_rank": "1", "reached": "net_sales"},
    )
    class_conditions = {
        label: f"100 * (reached - net_sales) < {threshold} * reached_end"
        for label, threshold in _ABC_THRESHOLDS.items()
    }
    return ranked.select(
        *sku_sales.columns,
        "sales_rank",
        *named(
            cumulative_share=safe_divide("reached", "reached_end"),
            abc_class=first_matching_label(class_conditions, otherwise="C"),
        ),
    )
