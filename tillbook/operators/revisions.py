"""Deduplication and change tracking across successive exports of orders, price sheets and bills."""

from pyspark.sql import DataFrame

from tillbook.functions.columns import derive_columns, first_matching_label, named
from tillbook.functions.money import cast_money
from tillbook.operators.relational import (
    find_duplicate_keys,
    with_running_aggregates,
    union_all,
)
from tillbook.operators.sieve import BloomFilter, split_duplicate_candidates
from tillbook.schemas import DETAIL, SUB_ORDERS
from tillbook.tasks import get_fixed_partition_count
from tillbook.workspace import materialize_table

_ORDER_VALUES = (
    f"struct({', '.join(column for column in SUB_ORDERS if column != 'sub_trade_id')})"
)
_STATE = "struct(order_status, refund_fee, express_no)"
_TRACKED_AMOUNTS = ("post_fee", "fac_payment", "profit")
_COPIES_PER_TASK = 10_000


def as_baseline_export(orders: DataFrame) -> DataFrame:
    """Align the initial order export with the schema of later ones, adding a null `exported_at` that sorts first."""
    return derive_columns(orders, exported_at="CAST(NULL AS timestamp_ntz)")


def deduplicate_export_rows(exports: DataFrame) -> DataFrame:
    """Return one row per sub-order and export, with `agreed` false if the export has conflicting rows for it.

    Only duplicate candidates are shuffled and compared.
    """
    candidates, unique_rows = split_duplicate_candidates(
        exports.filter("sub_trade_id IS NOT NULL"), "sub_trade_id", "exported_at"
    )
    deduplicated = materialize_table(
        candidates.selectExpr(
            "sub_trade_id", "exported_at", f"{_ORDER_VALUES} AS row_values"
        )
        .groupBy("sub_trade_id", "exported_at")
        .agg(
            *named(shown="min(row_values)", agreed="min(row_values) = max(row_values)")
        )
        .select("sub_trade_id", "shown.*", "exported_at", "agreed")
    )
    return deduplicated.union(
        derive_columns(unique_rows, agreed="true").select(deduplicated.columns)
    )


def get_invalid_export_rows(exports: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return distinct rows with a null id or a conflict flagged by `deduplicate_export_rows`, with `reasons`."""
    key_expr = "struct(sub_trade_id, exported_at) AS _sighting"
    conflict_filter = BloomFilter(
        deduplicated.filter("NOT agreed").selectExpr(key_expr)
    )
    conflicting = conflict_filter.matching(exports.selectExpr("*", key_expr)).drop(
        "_sighting"
    )
    invalid_rows = (
        exports.filter("sub_trade_id IS NULL").unionByName(conflicting).distinct()
    )
    return derive_columns(
        invalid_rows, reasons="if(sub_trade_id IS NULL, 'null_id', 'conflicting_rows')"
    )


def get_latest_records(df: DataFrame) -> DataFrame:
    """Return the latest exported record for each sub-order. A null `exported_at` counts as the oldest."""
    latest = df.groupBy("sub_trade_id").agg(
        *named(newest=f"max(struct(exported_at, {_ORDER_VALUES} AS shown))")
    )
    return latest.select("sub_trade_id", "newest.shown.*", "newest.exported_at")


def select_order_states(df: DataFrame) -> DataFrame:
    """Select each sub-order's status, refund and waybill per export."""
    coalesced_cols = named(
        refund_fee=cast_money("nvl(refund_fee, 0)"), express_no="nvl(express_no, '')"
    )
    return df.select("sub_trade_id", "exported_at", "order_status", *coalesced_cols)


def build_state_history(states: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with one row per run of consecutive exports with the same sub-order state.

    Each window partition holds at most one row per export.
    """
    window_clause = "OVER (PARTITION BY sub_trade_id ORDER BY exported_at NULLS FIRST)"
    state_changes = derive_columns(
        states, starts=f"NOT {_STATE} <=> lag({_STATE}) {window_clause}"
    ).filter("starts")
    return state_changes.select(
        "sub_trade_id",
        *named(version_no=f"row_number() {window_clause}"),
        "order_status",
        "refund_fee",
        "express_no",
        *named(
            valid_from="exported_at",
            valid_to=f"lead(exported_at) {window_clause}",
            is_current=f"lead(exported_at) {window_clause} IS NULL",
        ),
    )


def compute_export_checksums(exports: DataFrame) -> DataFrame:
    """Compute the row count and an order-independent checksum for each export."""
    checksum = f"sum(CAST(xxhash64(sub_trade_id, {_ORDER_VALUES}) AS decimal(28,0)))"
    return exports.groupBy("exported_at").agg(
        *named(row_count="count(*)", checksum=checksum)
    )


def find_ids_requiring_merge(orders: DataFrame) -> DataFrame:
    """Return ids of baseline rows with a null or duplicate key, which even an empty merge drops or deduplicates."""
    without_id = orders.filter("sub_trade_id IS NULL").select("trade_id")
    return union_all(
        [without_id, find_duplicate_keys(orders, "sub_trade_id").select("sub_trade_id")]
    )


def find_affected_orders(changes: DataFrame, exports: DataFrame) -> DataFrame:
    """Return each `trade_id` that appears in `changes` or has a changed sub-order in any export."""
    changed_id_filter = BloomFilter(
        materialize_table(changes.select("sub_trade_id").distinct())
    )
    parent_orders = changed_id_filter.matching(
        exports.select("trade_id", "sub_trade_id")
    )
    return (
        parent_orders.select("trade_id")
        .union(changes.select("trade_id"))
        .filter("trade_id IS NOT NULL")
        .distinct()
    )


def diff_detail(old_detail: DataFrame, new_detail: DataFrame) -> DataFrame:
    """Return the sub-orders whose `old` and `new` detail rows differ in any column; a missing side is null."""
    row_struct = f"struct({', '.join(DETAIL)})"
    before = old_detail.selectExpr("sub_trade_id", f"{row_struct} AS old")
    after = new_detail.selectExpr("sub_trade_id", f"{row_struct} AS new")
    return before.join(after, "sub_trade_id", "full").filter("NOT old <=> new")


def get_amount_changes(detail_diff: DataFrame) -> DataFrame:
    """Filter `diff_detail` output to inserts, deletes, and updates that change postage, payable or profit."""
    amount_changed = " OR ".join(
        f"NOT old.{column} <=> new.{column}" for column in _TRACKED_AMOUNTS
    )
    change_type = first_matching_label(
        {"insert": "old IS NULL", "delete": "new IS NULL", "update": amount_changed}
    )
    amount_exprs = {
        f"{side}_{column}": f"{side}.{column}"
        for column in _TRACKED_AMOUNTS
        for side in ("old", "new")
    }
    change_cols = named(
        change_type=change_type,
        order_date="nvl(new.order_date, old.order_date)",
        **amount_exprs,
    )
    return detail_diff.select("sub_trade_id", *change_cols).filter(
        "change_type IS NOT NULL"
    )


def get_latest_sheet_versions(sheets: DataFrame) -> DataFrame:
    """Return the `exported_at` and `export_id` of each `sheet`'s latest export, breaking ties by the greatest id."""
    latest_versions = sheets.groupBy("sheet").agg(
        *named(edition="max(struct(exported_at, export_id))")
    )
    return latest_versions.select("sheet", "edition.*")


def join_cost_as_of_order(costed: DataFrame, quotes: DataFrame) -> DataFrame:
    """As-of join each sub-order to the latest cost quoted at or before its creation, alongside the catalog cost.

    Quotes and sub-orders are unioned into one timeline per SKU and the latest quote is forward-filled. Each
    sub-order therefore matches at most one quote, and a skewed SKU's timeline is split across tasks.
    """
    sku_keys = ["link_id", "sku_name"]
    quote_events = quotes.select(
        *sku_keys,
        *named(moment="exported_at", quote="struct(exported_at, export_id, cost)"),
    )
    created_at = "try_cast(created_time AS timestamp_ntz)"
    order_events = costed.select(
        *sku_keys, *named(moment=created_at), "sub_trade_id", "quantity", "cost"
    )
    # Quotes have a null sub-order id, so they sort before sub-orders with the same timestamp.
    timeline = with_running_aggregates(
        union_all([order_events, quote_events]),
        sku_keys,
        ["moment", "sub_trade_id"],
        maxima={"latest": "quote"},
    )
    return timeline.filter("sub_trade_id IS NOT NULL").select(
        "sub_trade_id",
        "latest.export_id",
        *named(
            cost_then="nvl(latest.cost, cost)",
            catalog_cost="cost",
            goods_difference=cast_money("(nvl(latest.cost, cost) - cost) * quantity"),
        ),
    )


def find_new_lines(
    exports: DataFrame, export_col: str, history: DataFrame
) -> DataFrame:
    """Return the lines of overlapping `exports` that are missing from `history`. Lines have no unique key.

    Identical lines are separate payments within one export, but duplicates across exports. The expected count
    of a line in the history is therefore its maximum count in any single export.
    """
    line_cols = history.columns
    line_counts = union_all(
        [
            exports.groupBy(export_col, *line_cols).agg(*named(offered="count(*)")),
            history.groupBy(*line_cols).agg(*named(stored="count(*)")),
        ]
    )
    missing = (
        line_counts.groupBy(*line_cols)
        .agg(*named(copies="max(offered) - nvl(max(stored), 0)"))
        .filter("copies > 0")
    )
    batches = derive_columns(
        missing, done=f"explode(sequence(0L, copies - 1, {_COPIES_PER_TASK}))"
    )
    repartitioned = batches.repartition(
        get_fixed_partition_count(exports.sparkSession), *line_cols, "done"
    )
    return derive_columns(
        repartitioned,
        copy=f"explode(sequence(1L, least(copies - done, {_COPIES_PER_TASK})))",
    ).select(*line_cols)
