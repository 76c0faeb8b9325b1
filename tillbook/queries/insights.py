"""Analytics queries for profitability, trends and factory statements."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import cash, factories, profitability, sketches, trends
from tillbook.operators.bills import bill_lines
from tillbook.plans import stages
from tillbook.plans.books import Books
from tillbook.queries.defaults import get_output_store
from tillbook.sinks.store import Table
from tillbook.sources.feeds import Feeds


def sku_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each SKU's margin and its share of fake, completed and high-refund sub-orders."""
    return profitability.sku_ratios(Books.open(spark, folder).detail)


def break_even_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each SKU's break-even unit price after refunds, commission, fees and factory payables."""
    return profitability.break_even_prices(Books.open(spark, folder).detail)


def cash_position(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily payouts, fees, ad spend and factory payables due, with a running cash balance."""
    books = Books.open(spark, folder)
    feeds = books.feeds
    return cash.cash_position(
        bill_lines(*books.bills),
        feeds["ad_charges"],
        books.payments,
        feeds["shipping_manifest"],
    )


def profit_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Build a daily profit bridge from completed sales to profit after ad spend."""
    books = Books.open(spark, folder)
    return profitability.profit_bridge(books.detail, books.feeds["ad_charges"])


def fake_order_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how much fake orders inflate each listing's sales, and their cost to the seller."""
    return profitability.fake_order_cost(Books.open(spark, folder).detail)


def listing_profit_after_ads(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate daily ad spend across listings with sales, exact to the cent, and compute their profit after ads."""
    books = Books.open(spark, folder)
    return profitability.listing_profit_after_ads(
        books.detail, books.feeds["ad_charges"]
    )


def marketing_plan_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each marketing plan's cost with the sales and profit of the sub-orders billed under it."""
    books = Books.open(spark, folder)
    return profitability.marketing_plan_returns(
        books.detail, books.feeds["marketing_bills"]
    )


def top_loss_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Return each factory's top ten SKUs by losses on unprofitable sub-orders."""
    return profitability.top_loss_skus(Books.open(spark, folder).detail)


def sku_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify SKUs as A, B or C by cumulative share of sales net of refunds."""
    return profitability.sku_abc_classes(Books.open(spark, folder).costed)


def factory_statement(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish each factory's daily statement of goods and postage payables, with a running balance."""
    statements = factories.factory_statement(Books.open(spark, folder).payments)
    return stages.publish_factory_statements(
        get_output_store(spark, output), statements
    )


def factory_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each factory's order-to-shipment lead time in hours, and how often it exceeds 48 hours."""
    books = Books.open(spark, folder)
    return factories.factory_lead_times(books.costed, books.feeds["shipping_manifest"])


def fulfilment_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the historical backlog of unshipped sub-orders per factory and day."""
    books = Books.open(spark, folder)
    return factories.fulfilment_backlog(books.costed, books.feeds["shipping_manifest"])


def listing_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each listing's daily sales, rolling seven-day total and week-over-week change."""
    return trends.listing_sales_trend(Books.open(spark, folder).costed)


def sales_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect spikes in a listing's daily order volume relative to the shop-wide trend."""
    return trends.sales_anomalies(Books.open(spark, folder).flagged)


def refund_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cumulative refunds by weeks since order, so that recent profit is not mistaken for final."""
    books = Books.open(spark, folder)
    return trends.refund_cohorts(books.paid, books.feeds["refunds"])


def settlement_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute settlement lag per order week, to estimate when a closed period stops changing."""
    books = Books.open(spark, folder)
    return trends.settlement_lag(books.paid, books.feeds["settlements"])


def approx_distinct_orders(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct order and parcel counts per listing and week, with totals, from persisted sketches."""
    weekly_sketches = sketches.distinct_sketches(Feeds(spark, folder)["sub_orders"])
    return sketches.distinct_estimates(
        stages.publish(
            get_output_store(spark, output), Table("order_sketches"), weekly_sketches
        )
    )


def approx_profit_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of sub-order profit per factory and month."""
    return sketches.profit_quantiles(Books.open(spark, folder).detail)
