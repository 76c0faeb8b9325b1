"""Queries for each stage of the bookkeeping pipeline, from the raw order export to the detail table."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions import measures
from tillbook.functions.columns import named
from tillbook.operators import bills, catalog, ledger, orders, reports
from tillbook.plans import stages, tables
from tillbook.plans.books import CATALOG_SOURCES, LEDGER_SOURCES, Books
from tillbook.queries.defaults import get_output_store
from tillbook.sinks.store import Table
from tillbook.sources.feeds import Feeds


def sku_names(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the SKU colour name and full name for each exported sub-order."""
    sub_orders = orders.with_sku_names(Feeds(spark, folder)["sub_orders"])
    return sub_orders.select("sub_trade_id", "sku_attrs", "sku_name", "sku_name_v2")


def order_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return creation and payment timestamps, reporting date and epoch seconds for each exported sub-order."""
    sub_orders = orders.with_times(Feeds(spark, folder)["sub_orders"])
    return sub_orders.select(
        "sub_trade_id", "created_at", "paid_at", "order_date", "created_ts"
    )


def paid_orders(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish valid, paid sub-orders with their SKU names and reporting date."""
    books = Books.open(spark, folder)
    return _publish(books, output, Table("paid_orders"), books.paid, "sub_orders")


def settlement_totals(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the total settled amount and settlement time per sub-order."""
    books = Books.open(spark, folder)
    totals = bills.aggregate_settlements(books.feeds["settlements"])
    return _publish(books, output, Table("settlement_totals"), totals, "settlements")


def marketing_rollup(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the marketing plans and total marketing fee per sub-order."""
    books = Books.open(spark, folder)
    rollup = bills.aggregate_marketing_bills(books.feeds["marketing_bills"])
    return _publish(books, output, Table("marketing_rollup"), rollup, "marketing_bills")


def sub_order_fees(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the insurance, promotion and pay-later fees per sub-order, pivoted into columns."""
    books = Books.open(spark, folder)
    return _publish(
        books,
        output,
        Table("sub_order_fees"),
        bills.pivot_fee_bills(books.feeds["fee_bills"]),
        "fee_bills",
    )


def successful_refunds(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish one successful refund per refunded sub-order, indicating whether the goods had shipped."""
    books = Books.open(spark, folder)
    refunds = bills.get_successful_refunds(books.feeds["refunds"])
    return _publish(books, output, Table("successful_refunds"), refunds, "refunds")


def ad_spend(spark: SparkSession, folder: str) -> DataFrame:
    """What the advertising account was debited in all."""
    return bills.ad_spend(Feeds(spark, folder)["ad_charges"])


def order_ledger(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish each paid sub-order with its settlement, four fees and successful refund, sorted newest first."""
    books = Books.open(spark, folder)
    return _publish(books, output, tables.LEDGER, books.ledger, *LEDGER_SOURCES)


def parsed_listing_rules(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the manually maintained JSON config as a typed table of rules per listing."""
    books = Books.open(spark, folder)
    return _publish(books, output, Table("listing_rules"), books.rules, "listing_rules")


def listing_price_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price rows in each listing's sheet and row range, as entered in the sheet."""
    books = Books.open(spark, folder)
    listing_prices = catalog.join_prices_to_listings(
        books.rules, catalog.parse_prices(books.feeds["price_rows"])
    )
    return listing_prices.select(
        "link_id", "row_idx", "sheet", *catalog.PRICE_POSITIONS
    )


def cost_catalog(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the cost, postage, list price and factory per listing and SKU."""
    books = Books.open(spark, folder)
    return _publish(books, output, Table("catalog"), books.catalog, *CATALOG_SOURCES)


def catalog_template(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish a CSV catalog template of all sold SKUs, with placeholder prices for the seller to fill in."""
    template = reports.build_catalog_template(Books.open(spark, folder).named)
    return stages.publish_catalog_template(get_output_store(spark, output), template)


def costed_orders(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish paid sub-orders enriched with catalog cost, factory and a fake order flag."""
    return stages.publish_costed_orders(
        get_output_store(spark, output), Books.open(spark, folder)
    )


def commission_and_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the platform commission and the ratio of paid price to list price for each sub-order."""
    books = Books.open(spark, folder)
    costed = books.with_settlements(books.catalogued.filter(ledger.HAS_COST))
    return costed.select(
        "sub_trade_id",
        *named(
            commission_fee=measures.COMMISSION_FEE,
            commission_rate=measures.COMMISSION_RATE,
            real_discount=measures.REAL_DISCOUNT,
        ),
    )


def lifecycle_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sub-order's awaiting-shipment and completion flags and its post-shipment refund amount."""
    books = Books.open(spark, folder)
    return books.with_settlements(books.with_refunds(books.costed)).select(
        "sub_trade_id",
        *named(
            on_road=measures.ON_ROAD,
            trade_done=measures.TRADE_DONE,
            real_refund_fee=measures.REAL_REFUND_FEE,
            high_refund=measures.HIGH_REFUND,
        ),
    )


def factory_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the factory payable for each sub-order, charging postage once per waybill."""
    payments = Books.open(spark, folder).payments
    return payments.select(
        "sub_trade_id", "express_no", "fac_name", "post_fee", "fac_payment"
    )


def profit_detail(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish cost, commission, factory payable, status and profit per paid sub-order, partitioned by order date."""
    return stages.publish_detail(
        get_output_store(spark, output), Books.open(spark, folder)
    )


def _publish(
    books: Books, output: str | None, table: Table, rows: DataFrame, *sources: str
) -> DataFrame:
    return stages.publish_validated(
        get_output_store(books.spark, output), table, rows, books, sources
    )
