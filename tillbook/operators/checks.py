"""Data quality checks. Each returns its findings as a DataFrame, so a single run reports every issue."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from tillbook.functions.columns import derive_columns, first_matching_label, named
from tillbook.functions.measures import ON_ROAD, TRADE_DONE
from tillbook.functions.money import cast_money, total
from tillbook.operators import bills
from tillbook.operators.catalog import CATALOG_REQUIRED
from tillbook.operators.ledger import HAS_COST
from tillbook.operators.orders import IS_PAID, REQUIRED_WHEN_PAID
from tillbook.operators.relational import join_skewed, find_duplicate_keys, union_all

_SOURCE_AMOUNTS = {
    "sub_orders": "sub_paid",
    "uncosted_orders": "sub_paid",
    "settlements": "settle_amount",
    "marketing_bills": "plan_fee",
    "fee_bills": "fee",
    "ad_charges": "amount",
}


def count_nulls(source: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the null values in each of `columns`."""
    count_exprs = ", ".join(
        f"'{column}', count_if({column} IS NULL)" for column in columns
    )
    return (
        df.agg(*named(row_count="count(*)", nulls=f"map({count_exprs})"))
        .selectExpr("row_count", "explode(nulls) AS (column_name, null_count)")
        .selectExpr(f"'{source}' AS source", "column_name", "row_count", "null_count")
    )


def missing_values(
    orders: DataFrame,
    settlements: DataFrame,
    marketing: DataFrame,
    fees: DataFrame,
    cleaned_prices: DataFrame,
) -> DataFrame:
    """Run `count_nulls` on the required columns of the paid orders, bills and catalog."""
    sources = {
        "orders": (orders.filter(IS_PAID), REQUIRED_WHEN_PAID),
        "settlements": (settlements, bills.SETTLEMENT_REQUIRED),
        "marketing": (marketing, bills.MARKETING_REQUIRED),
        "catalog": (cleaned_prices, CATALOG_REQUIRED),
    }
    for bill_type, column_mapping in bills.FEE_BILLS.items():
        sources[bill_type] = (
            fees.filter(f"bill_type = '{bill_type}'"),
            ("sub_trade_id", *column_mapping),
        )
    return union_all(
        count_nulls(source, df, columns) for source, (df, columns) in sources.items()
    )


def duplicate_keys(
    orders: DataFrame, fees: DataFrame, refunds: DataFrame, cleaned_prices: DataFrame
) -> DataFrame:
    """Find duplicate keys in the sources that require unique keys."""
    shipping_statuses = (
        bills.filter_completed_refunds(refunds)
        .select("sub_trade_id", "shipping_status")
        .distinct()
    )
    sub_order_key = ("sub_trade_id AS key_id", "'' AS sku_name")
    keys = union_all(
        [
            orders.selectExpr("'orders' AS source", *sub_order_key),
            fees.filter(bills.KNOWN_FEE_BILL).selectExpr(
                "bill_type AS source", *sub_order_key
            ),
            shipping_statuses.selectExpr("'refunds' AS source", *sub_order_key),
            cleaned_prices.selectExpr(
                "'catalog' AS source", "link_id AS key_id", "sku_name"
            ),
        ]
    )
    return find_duplicate_keys(keys, "source", "key_id", "sku_name")


def find_uncatalogued_skus(
    orders_with_catalog: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Find sold SKUs missing from the catalog, with their sales totals and whether their listing is in the catalog."""
    missing_skus = (
        orders_with_catalog.filter(f"NOT {HAS_COST}")
        .groupBy("link_id", "sku_name")
        .agg(*named(sub_order_count="count(*)", sub_paid=total("sub_paid")))
    )
    listings = derive_columns(
        catalog.select("link_id").distinct(), listing_known="true"
    )
    return derive_columns(
        join_skewed(missing_skus, listings, ["link_id"], "left"),
        listing_known="listing_known IS NOT NULL",
    )


def summarize_quarantine(quarantined: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Count quarantined rows by source and `reasons`, and sum their amounts if the source has an amount column."""
    combined = union_all(
        df.select(
            "reasons",
            *named(
                source=f"'{source}'",
                amount=cast_money(_SOURCE_AMOUNTS.get(source, "NULL")),
            ),
        )
        for source, df in quarantined
    )
    return combined.groupBy("source", "reasons").agg(
        *named(row_count="count(*)", amount=cast_money("sum(amount)"))
    )


def find_unshipped_completed_orders(orders_with_settlements: DataFrame) -> DataFrame:
    """Find costed sub-orders that count as completed but are still awaiting shipment."""
    return orders_with_settlements.filter(f"{TRADE_DONE} AND {ON_ROAD}").select(
        "sub_trade_id",
        "trade_id",
        "order_date",
        "order_status",
        "sub_paid",
        "settle_amount",
    )


def listing_range_findings(
    listing_rules: DataFrame,
    parsed_rules: DataFrame,
    price_rows: DataFrame,
    cleaned_prices: DataFrame,
) -> DataFrame:
    """Find listings with an invalid rule, a missing sheet, an empty row range, or missing or invalid price rows."""
    ranges = parsed_rules.select(
        "link_id", "sheet", *named(expected_rows="bigint(end_row) - start_row")
    )
    sheets = derive_columns(price_rows.select("sheet").distinct(), sheet_exists="true")
    row_counts = cleaned_prices.groupBy("link_id").agg(
        *named(found_rows="count(*)", usable_rows="count_if(reasons = '')")
    )
    finding = first_matching_label(
        {
            "bad_rule": "expected_rows IS NULL",
            "no_sheet": "sheet_exists IS NULL",
            "empty_range": "expected_rows <= 0",
            "missing_rows": "found_rows < expected_rows",
            "faulty_rows": "usable_rows < found_rows",
        }
    )
    return (
        listing_rules.join(
            join_skewed(ranges, sheets, ["sheet"], "left"), "link_id", "left"
        )
        .join(row_counts, "link_id", "left")
        .fillna(0, ["found_rows", "usable_rows"])
        .select(
            "link_id",
            *named(finding=finding),
            "expected_rows",
            "found_rows",
            "usable_rows",
        )
        .filter("finding IS NOT NULL")
    )
