"""Queries that reconcile the books against the warehouse shipping manifest."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import ledger, shipping
from tillbook.periods import DateRange
from tillbook.plans import close, delivery, tables
from tillbook.plans.books import Books
from tillbook.plans.reconciliation import reconcile_shipping
from tillbook.queries import ingest
from tillbook.queries.defaults import SEASON, SHOP_ZONE
from tillbook.sinks.store import Store
from tillbook.sources.feeds import Feeds
from tillbook.workspace import new_temp_path


def shipping_reconciliation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Archive the detail table, reconcile it against the manifest, and return the view used to pay factories."""
    books = Books.open(spark, folder)
    output = output or new_temp_path(spark, "reconciliation")
    archive_store = Store(spark, f"{output}/archive")
    shipping_store = Store(spark, f"{output}/shipping")
    with archive_store.release() as release:
        release.replace(tables.DETAIL, books.detail)
    return reconcile_shipping(
        archive_store,
        books.feeds["shipping_manifest"],
        shipping_store,
        export=books.feeds["sub_orders"],
    )


def shipping_workbooks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the shipping view and per-factory payables as workbooks, then read back their row counts and totals."""
    output = output or new_temp_path(spark, "reconciliation")
    shipping_reconciliation(spark, folder, output)
    files_df = delivery.deliver_reconciliation(
        Store(spark, f"{output}/shipping"), f"{output}/workbooks", "all"
    )
    return delivery.verify_delivery(files_df, f"{output}/workbooks").drop("period")


def reconcile_delivered_detail(
    spark: SparkSession,
    folder: str,
    span: DateRange = SEASON,
    zone: str = SHOP_ZONE,
    output: str | None = None,
) -> DataFrame:
    """Run a close from the downloads, then reconcile only its exported detail workbook against the manifest workbooks."""
    feeds = Feeds(spark, folder)
    output = output or new_temp_path(spark, "reconciliation")
    close.close_downloads(
        feeds["export_files"],
        feeds,
        span.start,
        span.end,
        f"{output}/archive",
        zone=zone,
    )
    workbook = delivery.deliver_range_detail(
        Store(spark, f"{output}/archive"), span, f"{output}/reports"
    )
    manifest_df = ingest.scan_manifest_workbooks(spark, folder, f"{output}/manifest")
    return delivery.reconcile_delivered(workbook, manifest_df, f"{output}/shipping")


def missing_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders that the warehouse shipped but that are missing from the books."""
    books = Books.open(spark, folder)
    costed_df = books.catalogued.filter(ledger.HAS_COST)
    return shipping.missing_shipments(
        books.feeds["shipping_manifest"], costed_df, books.feeds["sub_orders"]
    )


def shipped_payables(spark: SparkSession, folder: str) -> DataFrame:
    """Compute payables for the orders on the manifest, per factory and in total."""
    books = Books.open(spark, folder)
    return shipping.compute_shipped_payables(
        shipping.filter_shipped_orders(books.payments, books.feeds["shipping_manifest"])
    )
