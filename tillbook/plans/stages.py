"""Publish individual pipeline stages together with their quarantined rows."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tillbook.functions.columns import derive_columns
from tillbook.operators import checks, feed_windows, ledger
from tillbook.periods import DateRange
from tillbook.plans import tables
from tillbook.plans.books import UNCOSTED, Books
from tillbook.sinks.store import Store, Table
from tillbook.sources.feeds import Feeds

COSTED_ORDERS = Table("costed_orders")
_COSTED_COLUMNS = (
    "sub_trade_id",
    "trade_id",
    "link_id",
    "sku_name",
    "order_date",
    "created_ts",
    "order_status",
    "quantity",
    "sub_paid",
    "refund_fee",
    "express_no",
    "cost",
    "catalog_post_fee",
    "price",
    "fac_name",
    "fake_trade",
)

# Factory names are free text, so partition by a hash of the name and keep the name as a data column.
FACTORY_STATEMENTS = Table(
    "factory_statements", partition_by=("factory",), order_by=("order_date",)
)


def publish(
    store: Store, table: Table, df: DataFrame, partitions: list[str] | None = None
) -> DataFrame:
    """Overwrite `table`, or only the given `partitions`, and return the stored rows."""
    with store.release() as release:
        release.replace(table, df, partitions)
    return store.read(table, partitions)


def publish_validated(
    store: Store, table: Table, df: DataFrame, books: Books, sources: Iterable[str]
) -> DataFrame:
    """Overwrite `table` and the quarantine tables of its `sources`, and return the stored table."""
    with store.release() as release:
        release.replace(table, df)
        for source in sources:
            release.replace(
                tables.get_quarantine_table(source), books.quarantined(source)
            )
    return store.read(table)


def publish_costed_orders(store: Store, books: Books) -> DataFrame:
    """Overwrite the costed sub-orders and the quarantine of uncosted ones, and return the stored costed rows."""
    costed = books.with_fake_flag(books.priced.filter(ledger.HAS_COST)).selectExpr(
        *_COSTED_COLUMNS
    )
    return publish_validated(store, COSTED_ORDERS, costed, books, [UNCOSTED])


def publish_detail(store: Store, books: Books) -> DataFrame:
    """Overwrite the detail for all dates, along with the uncosted and the completed but unshipped sub-orders."""
    with store.release() as release:
        release.replace(tables.DETAIL, books.detail)
        release.replace(
            tables.get_quarantine_table(UNCOSTED), books.quarantined(UNCOSTED)
        )
        detail = release.read(tables.DETAIL)
        release.replace(
            tables.COMPLETED_UNSHIPPED, checks.find_unshipped_completed_orders(detail)
        )
    return detail


def publish_windows(store: Store, feeds: Feeds, span: DateRange) -> DataFrame:
    """Write each feed filtered to its date window for `span`, and return row counts showing what was excluded."""
    unfiltered_feeds = {name: feeds[name] for name in feed_windows.WINDOWS}
    counts_table = Table("window_counts")
    with store.release() as release:
        release.replace(
            counts_table, feed_windows.count_rows_by_window(unfiltered_feeds, span)
        )
        for name, df in unfiltered_feeds.items():
            release.replace(Table(name), feed_windows.filter_to_window(name, df, span))
    return store.read(counts_table)


def publish_catalog_template(store: Store, template: DataFrame) -> DataFrame:
    """Write the catalog template as CSV and read it back, restoring valid empty names that CSV reads as null."""
    return publish(store, tables.CATALOG_TEMPLATE, template).fillna("")


def publish_factory_statements(store: Store, statements: DataFrame) -> DataFrame:
    """Write one statement per factory, sorted by date, and return the stored rows."""
    return publish(
        store, FACTORY_STATEMENTS, derive_columns(statements, factory="md5(fac_name)")
    ).drop("factory")
