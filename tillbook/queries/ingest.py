"""Ingestion queries for portal downloads. Invalid files are logged in the `rejected_files` output table."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.columns import derive_columns, named
from tillbook.operators.catalog import parse_prices
from tillbook.plans import landing, sync
from tillbook.queries.defaults import get_output_store
from tillbook.sources import exports
from tillbook.sources.feeds import Feeds
from tillbook.workspace import materialize_table


def land_exports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest each download into its feed's typed table and return the status of each file."""
    return landing.land_exports(
        Feeds(spark, folder)["export_files"], get_output_store(spark, output)
    ).drop("problem")


def sync_downloads(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Sync the earliest file per day and feed, overwrite with later files, and report which days can be closed."""
    files = derive_columns(
        Feeds(spark, folder)["export_files"],
        download_date="date(exported_at)",
        path="string(export_id)",
    )
    earliest_id_expr = "min(struct(exported_at, export_id)).export_id"
    earliest_exports = files.groupBy("download_date", "feed").agg(
        *named(export_id=earliest_id_expr)
    )
    store = get_output_store(spark, output)
    sync.sync_files(
        files.join(materialize_table(earliest_exports), "export_id", "left_semi"), store
    )
    sync.sync_files(files, store)
    return sync.read_sync_status(store)


def scan_order_workbooks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse all order workbooks into typed rows."""
    return exports.parse_feed_rows(
        _read_valid_exports(spark, folder, output, "orders"), "orders"
    )


def scan_zipped_bills(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Read settlement, fee and advertising bills directly from their ZIP files into one DataFrame."""
    return exports.parse_bill_rows(
        _read_valid_exports(spark, folder, output, *exports.BILL_AMOUNTS)
    )


def scan_manifest_workbooks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the distinct shipped order IDs across all manifest workbooks."""
    return exports.aggregate_manifest_orders(
        _read_valid_exports(spark, folder, output, "manifest")
    )


def scan_price_workbooks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse the SKU text, amounts and factory from each row in all price workbook sheets."""
    files = Feeds(spark, folder)["export_files"]
    unpacked = landing.skip_rejected(
        exports.unpack_price_workbooks(files), files, get_output_store(spark, output)
    )
    return parse_prices(exports.price_rows(unpacked, "export_id"))


def _read_valid_exports(
    spark: SparkSession, folder: str, output: str | None, *feeds: str
) -> DataFrame:
    files = Feeds(spark, folder)["export_files"]
    return landing.skip_rejected(
        exports.unpack_exports(files, feeds), files, get_output_store(spark, output)
    )
