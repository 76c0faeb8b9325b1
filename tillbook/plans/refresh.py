"""Incrementally update stored tables as new exports arrive. Every job is idempotent and can run out of order."""

from pyspark.sql import DataFrame

from tillbook.functions.columns import derive_columns
from tillbook.functions.measures import HAS_WAYBILL
from tillbook.functions.times import parse_timestamp
from tillbook.operators import catalog, revisions
from tillbook.operators.ledger import LEDGER_ORDER, get_postage_sub_order_ids
from tillbook.operators.orders import paid_orders, flag_cross_row_errors
from tillbook.operators.relational import join_skewed, union_all
from tillbook.operators.sieve import BloomFilter, split_duplicate_candidates
from tillbook.plans import tables
from tillbook.plans.archive import read_detail
from tillbook.plans.books import Books
from tillbook.schemas import (
    BILL_TABLES,
    CATALOG,
    INPUT_TABLES,
    MONEY,
    PAID_ORDERS,
    to_ddl,
)
from tillbook.sinks.store import Release, Store, Table
from tillbook.sources.feeds import Feeds
from tillbook.tasks import run_concurrently
from tillbook.workspace import materialize, materialize_table

_EXPORT_SCHEMA = INPUT_TABLES["order_reexports"]
_STATE_SCHEMA = {"order_status": "string", "refund_fee": MONEY, "express_no": "string"}

ORDERS = Table(
    "orders",
    to_ddl({**_EXPORT_SCHEMA, "order_day": "string"}),
    partition_by=("order_day",),
    options={"compression": "zstd"},
)
INVALID_EXPORT_ROWS = Table(
    "quarantine/order_exports", to_ddl({**_EXPORT_SCHEMA, "reasons": "string"})
)
ORDER_STATES = Table(
    "order_states",
    to_ddl({"sub_trade_id": "string", "exported_at": "timestamp_ntz", **_STATE_SCHEMA}),
)
_VALIDITY_SCHEMA = {
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "is_current": "boolean",
}
ORDER_HISTORY = Table(
    "order_history",
    to_ddl(
        {
            "sub_trade_id": "string",
            "version_no": "int",
            **_STATE_SCHEMA,
            **_VALIDITY_SCHEMA,
        }
    ),
)
DETAIL_CHANGES = Table("detail_changes")
APPLIED_EXPORTS = Table("applied_exports")
ORIGINAL_CATALOG = Table("original_catalog")
REVISED_CATALOG = Table("catalog")
SHEET_VERSIONS = Table(
    "sheet_editions", "sheet string, exported_at timestamp_ntz, export_id bigint"
)
SETTLEMENT_HISTORY = Table(
    "settlement_history",
    to_ddl(INPUT_TABLES["settlements"]),
    partition_by=("bill_date",),
)

_LAST_REFRESH = "last_refresh"
_ORDER_DAY = f"nvl(string(date({parse_timestamp('created_time')})), 'undated')"


def merge_order_exports(store: Store, exports: DataFrame) -> DataFrame:
    """Upsert complete `exports` into the stored orders, and return the latest record for each sub-order.

    Orders are partitioned by creation day, and only affected partitions are rewritten. Only sub-orders with
    multiple candidate rows are shuffled by id; stored rows absent from the exports are copied without a shuffle.
    """
    deduplicated = revisions.deduplicate_export_rows(exports)
    incoming = deduplicated.filter("agreed").drop("agreed")
    with store.release() as release:
        _append_new_rows(
            release,
            INVALID_EXPORT_ROWS,
            revisions.get_invalid_export_rows(exports, deduplicated),
        )
        affected_days = unchanged = None
        if release.parts(ORDERS):
            id_filter = BloomFilter(
                materialize_table(incoming.select("sub_trade_id").distinct())
            )
            matched = id_filter.matching(release.read(ORDERS))
            affected_days = _collect_distinct_days(
                matched.select("order_day").union(incoming.selectExpr(_ORDER_DAY))
            )
            stored = release.read(ORDERS, affected_days)
            incoming, unchanged = id_filter.candidates(stored).drop(
                "order_day"
            ).unionByName(incoming), id_filter.strangers(stored)
        duplicate_candidates, unique_rows = split_duplicate_candidates(
            incoming, "sub_trade_id"
        )
        latest = revisions.get_latest_records(duplicate_candidates).unionByName(
            unique_rows
        )
        release.replace(
            ORDERS,
            derive_columns(latest, order_day=_ORDER_DAY),
            affected_days,
            carried=unchanged,
        )
    return store.read(ORDERS).drop("order_day")


def record_order_history(store: Store, exports: DataFrame) -> DataFrame:
    """Merge complete `exports` into the sub-order state history (SCD Type 2), and return that history.

    The states from every export are retained, because a late-arriving export can split an existing version in two.
    """
    states = revisions.select_order_states(
        revisions.deduplicate_export_rows(exports).filter("agreed")
    )
    with store.release() as release:
        _append_new_rows(release, ORDER_STATES, states)
        changed_ids = release.written(ORDER_STATES).select("sub_trade_id")
        versions = revisions.build_state_history(
            release.read(ORDER_STATES).join(changed_ids, "sub_trade_id", "left_semi")
        )
        unchanged = release.read(ORDER_HISTORY).join(
            changed_ids, "sub_trade_id", "left_anti"
        )
        release.replace(ORDER_HISTORY, unchanged.unionByName(versions))
    return store.read(ORDER_HISTORY)


def refresh_detail(store: Store, feeds: Feeds) -> DataFrame:
    """Apply all order re-exports received so far to the stored detail, and return the amount changes.

    Previously applied exports are skipped, unless they have gained rows or another job has since replaced
    the detail. Only rows of affected orders, and rows that could be allocated the postage of the same waybills,
    are recomputed. Day partitions without changes are not rewritten; in the others, unchanged rows are copied
    without a shuffle.
    """
    orders = feeds["sub_orders"]
    reexports = feeds["order_reexports"]
    stored = read_detail(store)
    checksums = materialize_table(revisions.compute_export_checksums(reexports))
    last_refresh = store.tagged(_LAST_REFRESH)
    if last_refresh and store.parts(tables.DETAIL, last_refresh) == store.parts(
        tables.DETAIL
    ):
        unapplied = reexports.join(
            checksums.subtract(store.read(APPLIED_EXPORTS)), "exported_at", "left_semi"
        )
    else:
        unapplied = union_all([reexports, revisions.find_ids_requiring_merge(orders)])
    affected_filter = BloomFilter(
        materialize_table(
            revisions.find_affected_orders(unapplied, union_all([orders, reexports]))
        )
    )
    (stale, unaffected), updated = run_concurrently(
        store.spark,
        lambda: affected_filter.split(stored),
        lambda: materialize_table(
            _get_merged_paid_orders(orders, reexports, affected_filter)
        ),
    )
    postage_candidates = materialize_table(
        _find_postage_candidates(stored, unaffected, union_all([stale, updated]))
    )
    recomputed = _compute_detail(
        updated.unionByName(postage_candidates.selectExpr(*PAID_ORDERS)), feeds
    )

    differences = materialize_table(
        revisions.diff_detail(stale.unionByName(postage_candidates), recomputed)
    )
    affected_days = _collect_distinct_days(
        differences.selectExpr(
            "explode(array_compact(array(old.order_date, new.order_date)))"
        )
    )
    with store.release(_LAST_REFRESH) as release:
        release.replace(APPLIED_EXPORTS, checksums)
        _, unchanged = BloomFilter(differences.select("sub_trade_id")).split(
            release.read(tables.DETAIL, affected_days)
        )
        upserts = differences.filter("new IS NOT NULL").select("new.*")
        release.replace(tables.DETAIL, upserts, affected_days, carried=unchanged)
        release.replace(DETAIL_CHANGES, revisions.get_amount_changes(differences))
    return store.read(DETAIL_CHANGES)


def initialize_catalog(store: Store, books: Books) -> None:
    """Write the baseline catalog that `revise_catalog` updates."""
    original = materialize(
        derive_columns(
            catalog.get_valid_price_rows(books.cleaned_prices, "sheet"),
            export_id="bigint(NULL)",
        )
    )
    with store.release() as release:
        release.replace(ORIGINAL_CATALOG, original)
        release.replace(REVISED_CATALOG, original)
        if release.parts(SHEET_VERSIONS):
            release.replace(SHEET_VERSIONS, release.read(SHEET_VERSIONS).limit(0))


def revise_catalog(
    store: Store, rules: DataFrame, price_exports: DataFrame
) -> DataFrame:
    """Replace the catalog rows of every sheet that has a newer version in `price_exports` than in the store.

    Return the catalog with each row's source file id and its cost in the original catalog.
    """
    stored_versions = store.read(SHEET_VERSIONS)
    latest_versions = materialize(
        revisions.get_latest_sheet_versions(
            price_exports.select(*stored_versions.columns).union(stored_versions)
        )
    )
    new_versions = latest_versions.join(
        stored_versions, stored_versions.columns, "left_anti"
    )
    cleaned = catalog.clean_price_rows(
        rules, price_exports.join(new_versions, stored_versions.columns, "left_semi")
    )
    unchanged = store.read(REVISED_CATALOG).join(new_versions, "sheet", "left_anti")
    with store.release() as release:
        release.replace(
            REVISED_CATALOG,
            unchanged.unionByName(
                catalog.get_valid_price_rows(cleaned, "sheet", "export_id")
            ),
        )
        release.replace(SHEET_VERSIONS, latest_versions)
    previous_costs = store.read(ORIGINAL_CATALOG).selectExpr(
        "link_id", "sku_name", "cost AS previous_cost"
    )
    return (
        store.read(REVISED_CATALOG)
        .select(*CATALOG, "export_id")
        .join(previous_costs, ["link_id", "sku_name"], "left")
    )


def merge_settlement_exports(
    store: Store, exports: DataFrame, export_column: str = "export_id"
) -> DataFrame:
    """Merge the dated lines of complete, overlapping `exports` into the stored history, and return that history.

    Only the bill date partitions covered by the exports are read, and only new lines are appended.
    """
    dated = exports.filter("bill_date IS NOT NULL")
    with store.release() as release:
        affected_days = (
            _collect_distinct_days(dated.select("bill_date"))
            if release.parts(SETTLEMENT_HISTORY)
            else []
        )
        new_lines = revisions.find_new_lines(
            dated, export_column, release.read(SETTLEMENT_HISTORY, affected_days)
        )
        release.append(SETTLEMENT_HISTORY, new_lines)
    return store.read(SETTLEMENT_HISTORY)


def _get_merged_paid_orders(
    orders: DataFrame, reexports: DataFrame, affected_filter: DataFrame
) -> DataFrame:
    """Merge the re-exports and return the valid, paid sub-orders of the orders in `affected_filter`."""
    exports = revisions.as_baseline_export(orders).unionByName(reexports)
    id_filter = BloomFilter(affected_filter.candidates(exports).select("sub_trade_id"))
    deduplicated = revisions.deduplicate_export_rows(id_filter.candidates(exports))
    merged, _ = affected_filter.split(
        materialize_table(revisions.get_latest_records(deduplicated.filter("agreed")))
    )
    return paid_orders(flag_cross_row_errors(merged))


def _find_postage_candidates(
    stored: DataFrame, unaffected: DataFrame, affected: DataFrame
) -> DataFrame:
    """For each waybill in `affected`, return the `unaffected` stored row that ranks first for postage allocation.

    Lower-ranked rows get no postage before or after the merge, regardless of how many share the waybill.
    """
    waybill_filter = BloomFilter(
        materialize_table(affected.filter(HAS_WAYBILL).select("express_no").distinct())
    )
    same_waybill_rows = waybill_filter.matching(
        unaffected.select("express_no", "shipping_status", *LEDGER_ORDER)
    )
    return BloomFilter(
        materialize_table(
            get_postage_sub_order_ids(materialize_table(same_waybill_rows))
        )
    ).matching(stored)


def _compute_detail(paid_orders: DataFrame, feeds: Feeds) -> DataFrame:
    """Compute the detail for `paid_orders`, pre-filtering bills and refunds to avoid aggregating unrelated rows."""
    id_filter = BloomFilter(paid_orders.select("sub_trade_id"))
    filtered_feeds = {
        name: id_filter.candidates(feeds[name]) for name in (*BILL_TABLES, "refunds")
    }
    return Books(feeds.replacing(**filtered_feeds), paid=paid_orders).detail


def _append_new_rows(release: Release, table: Table, df: DataFrame) -> None:
    """Append the rows of `df` that are not yet in `table`. `df` must already be deduplicated."""
    release.append(
        table, df.subtract(release.read(table)) if release.parts(table) else df
    )


def _collect_distinct_days(df: DataFrame) -> set[str]:
    """Collect the distinct days of a single-column `df` as partition values. The date range bounds the result size."""
    return {
        day for (day,) in df.distinct().toDF("day").selectExpr("string(day)").collect()
    }
