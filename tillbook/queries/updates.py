"""Queries for updates from order re-exports, late-arriving bills and price revisions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import trends
from tillbook.operators import catalog, ledger, revisions
from tillbook.plans import refresh, tables
from tillbook.plans.books import Books
from tillbook.queries.defaults import INTERIM_CLOSE, get_output_store
from tillbook.sources import exports
from tillbook.sources.feeds import Feeds
from tillbook.workspace import materialize


def merge_order_reexports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store the baseline order export and upsert the re-exports, keeping the latest record for each sub-order."""
    feeds = Feeds(spark, folder)
    store = get_output_store(spark, output)
    refresh.merge_order_exports(
        store, revisions.as_baseline_export(feeds["sub_orders"])
    )
    return refresh.merge_order_exports(store, feeds["order_reexports"])


def order_state_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Record and return the history of each sub-order's status, refund and waybill across all exports."""
    feeds = Feeds(spark, folder)
    all_exports_df = revisions.as_baseline_export(feeds["sub_orders"]).unionByName(
        feeds["order_reexports"]
    )
    return refresh.record_order_history(get_output_store(spark, output), all_exports_df)


def incremental_detail_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored detail table from the order re-exports, and return the sub-orders whose figures changed.

    If `output` has no detail table yet, it is first initialized from the baseline export.
    """
    books = Books.open(spark, folder)
    store = get_output_store(spark, output)
    if not store.has(tables.DETAIL):
        with store.release() as release:
            release.replace(tables.DETAIL, books.detail)
    return refresh.refresh_detail(store, books.feeds)


def late_bill_restatement(
    spark: SparkSession, folder: str, cut_off: date = INTERIM_CLOSE.end
) -> DataFrame:
    """Restate the daily profit reported as of `cut_off` to include bills that arrived later."""
    books = Books.open(spark, folder)
    return trends.late_bill_restatement(books.payments, *books.bills, cut_off)


def merge_price_revisions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store the catalog, merge in the revised price sheets, and return both the updated and original costs."""
    books = Books.open(spark, folder)
    store = get_output_store(spark, output)
    refresh.initialize_catalog(store, books)
    return refresh.revise_catalog(
        store, books.rules, materialize(_read_price_revisions(books.feeds))
    )


def cost_as_of_order(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each sub-order's unit cost as of its order time with the catalog cost."""
    books = Books.open(spark, folder)
    price_versions_df = catalog.clean_price_rows(
        books.rules, _read_price_revisions(books.feeds), per=["export_id"]
    )
    valid_prices_df = catalog.get_valid_price_rows(
        price_versions_df, "export_id", "exported_at"
    )
    return revisions.join_cost_as_of_order(
        books.catalogued.filter(ledger.HAS_COST), valid_prices_df
    )


def _read_price_revisions(feeds: Feeds) -> DataFrame:
    unpacked_df = exports.unpack_price_workbooks(feeds["export_files"])
    return catalog.parse_prices(
        exports.price_rows(unpacked_df, "export_id", "exported_at")
    )
