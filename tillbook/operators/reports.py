"""The summaries of the detail, for each day of a range and for the range as a whole."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.columns import derive_columns, named
from tillbook.functions.measures import HIGH_REFUND, IS_REAL_ORDER
from tillbook.functions.money import amount_text, round_to_cents, cast_money, total
from tillbook.operators.bills import ad_spend
from tillbook.operators.relational import scalar_aggregate, union_all
from tillbook.periods import DateRange
from tillbook.vocabulary import TOTAL_LINES

# What a starter catalog shows until the seller fills it in.
PLACEHOLDER_PRICES = {"cost": 4, "post_fee": 2, "price": 7}

_DAY_KEYS = ("order_date", "link_id", "sku_name", "fac_name", "fake_trade", "on_road")

# Each figure of `sku_days`: the column that it needs, and its aggregate.
_DAY_SUMS = {
    "lines": ("sub_trade_id", "count(*)"),
    "done_lines": ("trade_done", "count_if(trade_done)"),
    "high_refund_lines": ("shipping_status", f"count_if({HIGH_REFUND})"),
    **{
        amount: (amount, total(amount))
        for amount in ("sub_paid", "refund_fee", "fac_payment", "profit")
    },
}

_LINE_COUNT = "sum(lines)"
_SALES_AGGREGATES = {"sub_paid": total("sub_paid"), "refund_fee": total("refund_fee")}


def exclude_fake_orders(rows: DataFrame) -> DataFrame:
    """Without fake orders, which are neither sales nor owed to a factory."""
    return rows.filter(IS_REAL_ORDER)


def filter_to_period(detail: DataFrame, span: DateRange) -> DataFrame:
    """The rows created within `span`. Postage is allocated beforehand, so a later order may hold it."""
    return detail.filter(span.holds("order_date"))


def explode_by_period(detail: DataFrame, span: DateRange) -> DataFrame:
    """Each row of `span` twice: with its day as `period`, and with the range."""
    return derive_columns(
        filter_to_period(detail, span),
        period=f"explode(array(string(order_date), '{span.label}'))",
    )


def build_calendar(spark: SparkSession, span: DateRange) -> DataFrame:
    """One row per `period` of `span`."""
    days = len(span.days)
    label = f"if(id = {days}, '{span.label}', string(DATE'{span.start}' + int(id)))"
    return spark.range(days + 1, numPartitions=1).select(*named(period=label))


def aggregate_by_sku_day(rows: DataFrame, span: DateRange) -> DataFrame:
    """The sub-orders of `span` added up per day and SKU: the one pass over them that all summaries share.

    `rows` may be costed sub-orders, payments or the detail; the result has whichever figures they carry.
    """
    keys = [column for column in _DAY_KEYS if column in rows.columns]
    sums = {
        name: aggregate
        for name, (needs, aggregate) in _DAY_SUMS.items()
        if needs in rows.columns
    }
    return filter_to_period(rows, span).groupBy(*keys).agg(*named(**sums))


def payables_by_sku(days: DataFrame, span: DateRange) -> DataFrame:
    """What real orders owe the factories per listing and SKU, in cents, apart for goods awaiting shipment."""
    figures = {
        "count": _LINE_COUNT,
        "fac_payment": round_to_cents(total("fac_payment")),
        **_SALES_AGGREGATES,
    }
    return _aggregate_by_period(
        exclude_fake_orders(days), span, ["link_id", "sku_name", "on_road"], **figures
    )


def payables_by_factory(days: DataFrame, span: DateRange) -> DataFrame:
    """What real orders owe each factory, unrounded, apart for goods awaiting shipment."""
    figures = {
        "count": _LINE_COUNT,
        "fac_payment": total("fac_payment"),
        **_SALES_AGGREGATES,
    }
    return _aggregate_by_period(
        exclude_fake_orders(days), span, ["fac_name", "on_road"], **figures
    )


def profit_by_sku(days: DataFrame, span: DateRange) -> DataFrame:
    """Profit, completed sub-orders and heavy refunds per listing and SKU, for all orders and for real ones."""
    return _aggregate_by_period(
        days,
        span,
        ["link_id", "sku_name"],
        total_cnt=_LINE_COUNT,
        real_cnt=f"sum(if({IS_REAL_ORDER}, lines, 0))",
        done_cnt="sum(done_lines)",
        profit=round_to_cents(total("profit")),
        high_refund_cnt="sum(high_refund_lines)",
        real_done_cnt=f"sum(if({IS_REAL_ORDER}, done_lines, 0))",
        real_profit=round_to_cents(total("profit", IS_REAL_ORDER)),
        real_high_refund_cnt=f"sum(if({IS_REAL_ORDER}, high_refund_lines, 0))",
    )


def gmv_refunds_by_sku(days: DataFrame, span: DateRange) -> DataFrame:
    """Payments and refunds of real orders per listing and SKU."""
    return _aggregate_by_period(
        exclude_fake_orders(days),
        span,
        ["link_id", "sku_name"],
        count=_LINE_COUNT,
        **_SALES_AGGREGATES,
    )


def period_totals(days: DataFrame, span: DateRange) -> DataFrame:
    """Sub-orders, payables, profit, sales and refunds of every period, zeros for a day without orders.

    Payables add up the rounded lines of `payables_by_sku`, so the total matches that report to the cent.
    Profit alone includes fake orders, whose fees are a real cost.
    """
    lines = _aggregate_by_period(
        days,
        span,
        ["link_id", "sku_name", "on_road"],
        detail_rows=_LINE_COUNT,
        payables=round_to_cents(total("fac_payment", IS_REAL_ORDER)),
        profit=total("profit"),
        gmv=total("sub_paid", IS_REAL_ORDER),
        refunds=total("refund_fee", IS_REAL_ORDER),
    )
    sums = {
        amount: round_to_cents(total(amount))
        for amount in ("payables", "profit", "gmv", "refunds")
    }
    periods = union_all([lines, build_calendar(days.sparkSession, span)]).groupBy(
        "period"
    )
    return periods.agg(*named(detail_rows="nvl(sum(detail_rows), 0)", **sums))


def with_ad_charge(
    totals: DataFrame, ad_charges: DataFrame, span: DateRange
) -> DataFrame:
    """Add the advertising debits of `span` to its range row. They stand beside profit and never reduce it."""
    spend = scalar_aggregate(
        ad_spend(ad_charges.filter(span.holds("bill_date"))), "ad_charge"
    )
    return derive_columns(
        totals.withColumn("ad_charge", spend),
        ad_charge=f"if(period = '{span.label}', ad_charge, NULL)",
    )


def total_lines(totals: DataFrame) -> DataFrame:
    """The labelled `line` of each `period` and `total`; a total without an amount has none."""
    lines = []
    for name, (_, wording, amounts) in TOTAL_LINES.items():
        text = f"format_string('{wording}', {', '.join(map(amount_text, amounts))})"
        lines.append(f"'{name}', if({amounts[0]} IS NOT NULL, {text}, NULL)")
    stacked = totals.selectExpr(
        "period", f"stack({len(lines)}, {', '.join(lines)}) AS (total, line)"
    )
    return stacked.filter("line IS NOT NULL")


def build_catalog_template(named_orders: DataFrame) -> DataFrame:
    """Every listing and SKU that was sold, with placeholder prices."""
    placeholders = {
        name: cast_money(str(amount)) for name, amount in PLACEHOLDER_PRICES.items()
    }
    return derive_columns(
        named_orders.select("link_id", "sku_name").distinct(), **placeholders
    )


def _aggregate_by_period(
    days: DataFrame, span: DateRange, keys: list[str], **aggregates: str
) -> DataFrame:
    """Aggregate `sku_days` by `keys` for each day and for the whole range, in one shuffle."""
    by_day = ["order_date", *keys]
    grouped = days.groupingSets([by_day, keys], *by_day).agg(*named(**aggregates))
    return grouped.select(
        *named(period=f"nvl(string(order_date), '{span.label}')"), *keys, *aggregates
    )
