"""Standalone queries for each data quality check."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import checks, orders
from tillbook.operators.feed_windows import WINDOWS, find_undated_rows
from tillbook.periods import DateRange
from tillbook.plans import stages, tables
from tillbook.plans.books import LEDGER_SOURCES, UNCOSTED, Books
from tillbook.plans.close import filter_feeds_to_windows
from tillbook.queries.defaults import SEASON, get_output_store
from tillbook.sources.feeds import Feeds


def order_quarantine(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid order export rows in full, and return their IDs with all failure reasons."""
    invalid_df = Books.open(spark, folder).quarantined("sub_orders")
    quarantine_df = stages.publish(
        get_output_store(spark, output),
        tables.get_quarantine_table("sub_orders"),
        invalid_df,
    )
    return quarantine_df.select("sub_trade_id", "trade_id", "reasons")


def quarantine_summary(
    spark: SparkSession, folder: str, span: DateRange = SEASON
) -> DataFrame:
    """Return counts and amounts of the orders, bills and refunds that are quarantined or undated in a lenient close."""
    feeds = Feeds(spark, folder)
    books = Books(filter_feeds_to_windows(feeds, span))
    quarantined = [
        (source, books.quarantined(source)) for source in (UNCOSTED, *LEDGER_SOURCES)
    ]
    return checks.summarize_quarantine(
        [
            *quarantined,
            *((feed, find_undated_rows(feed, feeds[feed])) for feed in WINDOWS),
        ]
    )


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values in each required column of the orders, bills and catalog."""
    return Books.open(spark, folder).missing_values()


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in inputs that require unique keys."""
    return Books.open(spark, folder).duplicate_keys()


def check_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose payment total differs from the sum of their line item payments."""
    return orders.find_unbalanced_orders(Feeds(spark, folder)["sub_orders"])


def check_catalog_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Find sold SKUs that have no valid cost, along with the affected sales."""
    books = Books.open(spark, folder)
    return checks.find_uncatalogued_skus(books.catalogued, books.catalog)


def check_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Find sub-orders that the platform has settled but that are still awaiting shipment."""
    books = Books.open(spark, folder)
    return checks.find_unshipped_completed_orders(books.with_settlements(books.costed))


def check_listing_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Find listing rules with an incorrect sheet or row range, the usual cause of catalog errors."""
    books = Books.open(spark, folder)
    feeds = books.feeds
    return checks.listing_range_findings(
        feeds["listing_rules"], books.rules, feeds["price_rows"], books.cleaned_prices
    )
