"""Streaming queries. Each processes all available input and stops; rerunning with the same `output` resumes it."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.bills import bill_lines, get_successful_refunds
from tillbook.plans.books import Books
from tillbook.queries.defaults import get_output_store
from tillbook.schemas import BILL_TABLES
from tillbook.sources.feeds import FILES_PER_BATCH, Feeds
from tillbook.streaming import bills, exports, orders, shipping


def stream_export_landing(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest incoming export files exactly once, and return the file count, row count and amount per feed."""
    store = get_output_store(spark, output)
    export_stream = Feeds(spark, folder).stream("export_files", files_per_batch)
    exports.start_export_stream(export_stream, store).awaitTermination()
    return exports.read_landing_summary(store)


def stream_daily_gmv(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Aggregate daily GMV per listing from the order stream, excluding fake orders and duplicates."""
    feeds = Feeds(spark, folder)
    store = get_output_store(spark, output)
    order_stream = feeds.stream("sub_orders", files_per_batch)
    orders.start_daily_gmv_stream(
        order_stream, feeds["fake_orders"], store
    ).awaitTermination()
    return orders.DAILY_GMV.read(store)


def stream_order_milestones(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track when each sub-order first appears as paid, shipped, refunded and finished in successive exports."""
    store = get_output_store(spark, output)
    reexport_stream = Feeds(spark, folder).stream("order_reexports", files_per_batch)
    orders.start_milestone_stream(reexport_stream, store).awaitTermination()
    return orders.MILESTONES.read(store)


def stream_refund_windows(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Aggregate refund requests per listing over sliding windows, and flag spikes in returns."""
    books = Books.open(spark, folder)
    store = get_output_store(spark, output)
    refund_stream = books.feeds.stream("refunds", files_per_batch)
    orders.start_refund_window_stream(
        refund_stream, books.paid, store
    ).awaitTermination()
    return orders.REFUND_WINDOWS.read(store)


def stream_sub_order_balance(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each sub-order's payout, fees and net proceeds from the bill streams."""
    feeds = Feeds(spark, folder)
    store = get_output_store(spark, output)
    bill_streams = (feeds.stream(table, files_per_batch) for table in BILL_TABLES)
    for query in bills.start_balance_streams(bill_lines(*bill_streams), store):
        query.awaitTermination()
    return bills.BALANCES.read(store)


def stream_settlement_match(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Match payments to their settlement lines, and flag payments still unsettled after 15 days."""
    feeds = Feeds(spark, folder)
    store = get_output_store(spark, output)
    input_streams = (
        feeds.stream(table, files_per_batch) for table in ("sub_orders", "settlements")
    )
    bills.start_settlement_stream(*input_streams, store).awaitTermination()
    return bills.read_settlement_matches(store)


def stream_waybill_postage(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track each waybill's postage and the sub-order charged. Each costed sub-order is stored and streamed once."""
    books = Books.open(spark, folder)
    store = get_output_store(spark, output)
    order_stream = shipping.stream_costed_orders(books.costed, store, files_per_batch)
    shipping.start_waybill_postage_stream(
        order_stream, get_successful_refunds(books.feeds["refunds"]), store
    ).awaitTermination()
    return shipping.read_waybill_postage(store)


def stream_shipped_payables(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Accrue payables per factory and shipping date from the manifest stream, counting each order only once."""
    books = Books.open(spark, folder)
    store = get_output_store(spark, output)
    manifest_stream = books.feeds.stream("shipping_manifest", files_per_batch)
    shipping.start_shipped_payables_stream(
        manifest_stream, books.payments, store
    ).awaitTermination()
    return store.read(shipping.ACCRUALS)
