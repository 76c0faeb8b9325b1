"""Feed definitions for seller portal exports, and parsers that convert them into typed DataFrames."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import derive_columns, first_matching_label, named
from tillbook.operators.catalog import PRICE_WIDTH
from tillbook.schemas import INPUT_TABLES, MONEY
from tillbook.sources import workbooks
from tillbook.tasks import spread
from tillbook.vocabulary import EXPORT_HEADERS

# Maps each feed to the input table it populates.
FEED_TABLES = {
    "orders": "sub_orders",
    "refunds": "refunds",
    "manifest": "shipping_manifest",
    "settlements": "settlements",
    "marketing": "marketing_bills",
    "freight_insurance": "fee_bills",
    "site_promotion": "fee_bills",
    "credit_buy": "fee_bills",
    "ad_charges": "ad_charges",
}

# Maps each bill feed to its amount column. The portal exports these feeds as zip archives.
BILL_AMOUNTS = {
    "settlements": "settle_amount",
    "marketing": "plan_fee",
    "freight_insurance": "fee",
    "site_promotion": "fee",
    "credit_buy": "fee",
    "ad_charges": "amount",
}
PRICE_FEED = "price"
IS_KNOWN_FEED = f"feed IN {(*FEED_TABLES, PRICE_FEED)}"

# The column summed for each feed's control total.
CONTROL_AMOUNTS = {"orders": "sub_paid", **BILL_AMOUNTS}

# Common file name prefixes accepted in addition to the feed name.
_FILE_NAME_ALIASES = {
    "refunds": "refund_orders",
    "settlements": "settle_bill",
    "marketing": "supplier_marketing",
    "site_promotion": "all_site_channel_promotion",
    "ad_charges": "advertising_charge",
}

_BILL_COLUMNS = {
    "sub_trade_id": "string",
    "amount": MONEY,
    "bill_date": "date",
    "plan_id": "string",
    "plan_name": "string",
    "category_name": "string",
    "promotion_rate": "string",
    "payment_type": "string",
}


def get_feed_columns(feed: str) -> dict[str, str]:
    """Return the names and types of the columns that `feed` exports."""
    return {
        column: INPUT_TABLES[FEED_TABLES[feed]][column]
        for column in EXPORT_HEADERS[feed]
    }


def conform_to_schema(raw_df: DataFrame, feed: str) -> DataFrame:
    """Rename and cast string columns that use the portal's headers, such as those of a CSV, to the schema of `feed`."""
    source_exprs = {
        column: f"nullif(`{header}`, '')"
        for column, header in EXPORT_HEADERS[feed].items()
    }
    cast_exprs = {
        column: workbooks.cast_text_sql(source_exprs[column], dtype)
        for column, dtype in get_feed_columns(feed).items()
    }
    return raw_df.select(*named(**cast_exprs))


def read_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the xlsx and zip files in `folder` into the `export_files` schema, plus `zipped` and `path`.

    The feed is inferred from the file name prefix, as in `orders-2024-11.xlsx`; unmatched files get the feed `unknown`.
    `export_id` is a hash of the file's path and content. Bills may be zipped or already extracted.
    """
    files_df = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.{xlsx,zip}"
    )
    file_name_expr = "substring_index(path, '/', -1)"
    feed_conditions = {
        feed: f"lower({file_name_expr}) RLIKE '^({feed}|{_FILE_NAME_ALIASES.get(feed, feed)})'"
        for feed in (*FEED_TABLES, PRICE_FEED)
    }
    return files_df.select(
        *named(
            export_id="xxhash64(path, sha2(content, 256))",
            feed=first_matching_label(feed_conditions, otherwise="unknown"),
            file_name=file_name_expr,
            exported_at="CAST(modificationTime AS timestamp_ntz)",
            content="content",
            zipped="endswith(path, '.zip')",
            path="path",
        )
    )


def read_manifest_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Read `trade_id` from every row of the warehouse workbooks at `path`, ignoring other columns.

    Factory payments are based on this list, so an unreadable workbook raises an error.
    """
    files_df = spark.read.load(path, "binaryFile").selectExpr(
        "path", "'manifest' AS feed", "content"
    )
    unpacked_df = workbooks.unpack_by_header(
        files_df, "feed", {"manifest": [EXPORT_HEADERS["manifest"]["trade_id"]]}
    )
    return workbooks.cast_rows(
        workbooks.fail_on_rejected(unpacked_df, "path"), {"trade_id": "string"}
    )


def unpack_exports(
    files_df: DataFrame, feeds: Collection[str] = tuple(FEED_TABLES)
) -> DataFrame:
    """Unpack each file of `feeds` into raw rows and one log row, tagged with `export_id` and `feed`."""
    zipped_expr = (
        "zipped" if "zipped" in files_df.columns else f"feed IN {tuple(BILL_AMOUNTS)}"
    )
    feed_files_df = files_df.filter(F.col("feed").isin(*feeds)).select(
        "export_id", "feed", "content", *named(zipped=zipped_expr)
    )
    headers = {feed: list(EXPORT_HEADERS[feed].values()) for feed in feeds}
    return workbooks.unpack_by_header(
        spread(feed_files_df, "export_id"), "feed", headers
    )


def parse_feed_rows(unpacked_df: DataFrame, feed: str) -> DataFrame:
    """Cast one feed's rows to its schema, keeping `export_id` and `row_no` for lineage."""
    return workbooks.cast_rows(
        unpacked_df.filter(f"feed = '{feed}'"),
        get_feed_columns(feed),
        "export_id",
        "row_no",
    )


def parse_bill_rows(unpacked_df: DataFrame) -> DataFrame:
    """Parse all six bill feeds into a common schema, renaming each feed's amount column to `amount`."""
    position_cases = {column: [] for column in _BILL_COLUMNS}
    for feed, amount_col in BILL_AMOUNTS.items():
        for position, column in enumerate(EXPORT_HEADERS[feed]):
            position_cases["amount" if column == amount_col else column].append(
                f"WHEN '{feed}' THEN {position}"
            )
    cast_exprs = {
        column: workbooks.cast_cell_sql(
            f"CASE feed {' '.join(position_cases[column])} END", dtype
        )
        for column, dtype in _BILL_COLUMNS.items()
    }
    bills_df = unpacked_df.filter(
        f"{workbooks.IS_DATA_ROW} AND feed IN {tuple(BILL_AMOUNTS)}"
    )
    return bills_df.select("export_id", "row_no", "feed", *named(**cast_exprs))


def aggregate_manifest_orders(unpacked_df: DataFrame) -> DataFrame:
    """Return the distinct shipped order IDs, with the row count and file count for each."""
    manifest_df = parse_feed_rows(unpacked_df, "manifest").filter(
        "trade_id IS NOT NULL"
    )
    return manifest_df.groupBy("trade_id").agg(
        *named(row_count="count(*)", file_count="count(DISTINCT export_id)")
    )


def unpack_price_workbooks(files_df: DataFrame) -> DataFrame:
    """Unpack each price workbook into raw rows and one log row, tagged with `export_id` and `exported_at`."""
    price_files_df = files_df.filter(f"feed = '{PRICE_FEED}'").select(
        "export_id", "exported_at", "content"
    )
    return workbooks.unpack_by_position(
        spread(price_files_df, "export_id"), PRICE_WIDTH
    )


def price_rows(unpacked_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert unpacked price workbooks to the `price_rows` schema, preceded by any `passthrough_cols`."""
    prices_df = derive_columns(
        unpacked_df.filter(workbooks.IS_DATA_ROW), row_idx="row_no - 1"
    )
    return prices_df.select(*passthrough_cols, *INPUT_TABLES["price_rows"])
