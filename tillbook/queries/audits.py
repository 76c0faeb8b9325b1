"""Audit queries for bills, refunds, postage and payables, and suggested catalog fixes."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import (
    bill_audits,
    catalog_repair,
    factories,
    id_repair,
    parcels,
)
from tillbook.operators import bills, checks
from tillbook.plans.books import Books
from tillbook.sources.feeds import Feeds
from tillbook.workspace import materialize


def orphan_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Find bills excluded from the ledger because they match no paid sub-order, with the reason for each."""
    books = Books.open(spark, folder)
    return bill_audits.orphan_bills(
        bills.bill_lines(*books.bills), books.feeds["sub_orders"], books.paid
    )


def bill_tie_out(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile billed amounts across the detail table, quarantined rows and missing sub-orders."""
    books = Books.open(spark, folder)
    return bill_audits.bill_tie_out(*books.bills, books.catalogued)


def unsettled_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Build an aging report of buyer payments that the platform has not yet settled."""
    books = Books.open(spark, folder)
    return bill_audits.unsettled_aging(books.with_settlements(books.paid))


def promotion_fee_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find promotion fees that do not match the rate stated on the bill."""
    books = Books.open(spark, folder)
    return bill_audits.promotion_fee_audit(books.paid, books.feeds["fee_bills"])


def commission_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find sub-orders whose platform commission is unusually high or low for the listing."""
    books = Books.open(spark, folder)
    return bill_audits.commission_outliers(books.with_settlements(books.paid))


def refund_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find sub-orders with discrepancies between the order export and the refund export."""
    books = Books.open(spark, folder)
    return bill_audits.refund_mismatches(books.paid, books.feeds["refunds"])


def postage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find parcels with duplicate or missing postage payments to factories."""
    return factories.postage_audit(Books.open(spark, folder).payments)


def unmanifested_payables(spark: SparkSession, folder: str) -> DataFrame:
    """Return factory payables for parcels that are missing from the shipping manifest."""
    books = Books.open(spark, folder)
    return factories.unmanifested_payables(
        books.payments, books.feeds["shipping_manifest"]
    )


def payable_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a deterministic, amount-weighted sample of each factory's payables to check against its invoices."""
    return factories.payable_audit_sample(Books.open(spark, folder).payments)


def shipment_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group orders connected by shared waybills, since their postage and payables must be reconciled together."""
    return parcels.shipment_groups(Books.open(spark, folder).paid)


def fake_order_proximity(spark: SparkSession, folder: str) -> DataFrame:
    """Find unflagged orders linked to known fake orders by shared parcels, directly or transitively."""
    books = Books.open(spark, folder)
    return parcels.fake_order_proximity(books.paid, books.feeds["fake_orders"])


def id_repair_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest matching orders for padded or malformed order IDs in the manifest and the fake order list."""
    feeds = Feeds(spark, folder)
    return id_repair.id_repair_suggestions(
        feeds["shipping_manifest"], feeds["fake_orders"], feeds["sub_orders"]
    )


def sku_alias_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the closest catalog name for each sold SKU with no cost, so that an alias can be added."""
    books = Books.open(spark, folder)
    unmatched_skus = materialize(
        checks.find_uncatalogued_skus(books.catalogued, books.catalog)
    )
    return catalog_repair.alias_suggestions(unmatched_skus, books.catalog)


def listing_rule_proposals(
    spark: SparkSession, folder: str, goods_markup: float = catalog_repair.GOODS_MARKUP
) -> DataFrame:
    """Propose a sheet, row range, naming scheme and replacements for listings with a missing or incorrect rule."""
    feeds = Feeds(spark, folder)
    return catalog_repair.rule_proposals(
        feeds["sub_orders"], feeds["listing_rules"], feeds["price_rows"], goods_markup
    )
