"""Check incremental refreshes of stored tables against full rebuilds."""

import random
from datetime import date, datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq

from tests import shop, spreadsheets
from tests.support import (
    make_decimal_row,
    create_arrow_table,
    assert_rows_equal,
    run_reference_sql,
    get_reference_rows,
    create_df,
    group_rows,
    read_table,
    measure_shuffle_bytes,
    write_tables,
)
from tillbook.operators.catalog import parse_prices
from tillbook.operators.revisions import as_baseline_export, join_cost_as_of_order
from tillbook.plans import refresh, tables
from tillbook.plans.books import Books
from tillbook.queries import updates
from tillbook.schemas import BILL_TABLES, INPUT_TABLES, MONEY
from tillbook.sources.feeds import Feeds

SAVED_PRICE_COLUMNS = {
    "export_id": "bigint",
    "exported_at": "timestamp_ntz",
    **INPUT_TABLES["price_rows"],
}


def make_oversized_order(num_bytes: int) -> dict:
    """Build an order with a synthetic payment ID large enough to detect in shuffle metrics."""
    return shop.make_order_line("S90", "T90", "21 09:00", waybill="WB90") | {
        "payment_id": random.Random(1).randbytes(num_bytes).hex()
    }


def test_order_export_merge_is_commutative_and_idempotent(spark, roughened, store):
    feeds = Feeds(spark, roughened)
    reexports_df = feeds["order_reexports"]
    odd_days_df = reexports_df.filter("day(exported_at) % 2 = 1")
    even_days_df = reexports_df.filter("day(exported_at) % 2 = 0")
    for batch_df in (
        even_days_df,
        as_baseline_export(feeds["sub_orders"]).union(odd_days_df),
    ):
        refresh.merge_order_exports(store, batch_df)
        refresh.record_order_history(store, batch_df)
    quarantined_df = store.read(refresh.INVALID_EXPORT_ROWS)
    assert {row.reasons for row in quarantined_df.collect()} == {
        "null_id",
        "conflicting_rows",
    }

    assert_rows_equal(
        refresh.merge_order_exports(store, even_days_df),
        run_reference_sql("merge_order_reexports", roughened),
    )
    assert_rows_equal(
        refresh.record_order_history(store, even_days_df),
        run_reference_sql("order_state_history", roughened),
    )
    assert_rows_equal(store.read(refresh.INVALID_EXPORT_ROWS), quarantined_df)


def test_order_is_shuffled_once_on_insert_and_not_by_unrelated_merges(
    spark, tmp_path, store
):
    oversized_order = make_oversized_order(1_000_000)
    order = shop.make_order_line("S01", "T01", "21 10:00", waybill="WB1")
    updated_order = order | {"express_no": "WB2", "exported_at": "2024-10-24"}
    feeds = Feeds(
        spark,
        write_tables(
            tmp_path / "shop",
            sub_orders=[oversized_order, order, order],
            order_reexports=[updated_order],
        ),
    )
    baseline_df = as_baseline_export(feeds["sub_orders"])
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: refresh.merge_order_exports(store, baseline_df)
        )
        < 3_000_000
    )
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: refresh.merge_order_exports(store, feeds["order_reexports"])
        )
        < 1_000_000
    )
    assert_rows_equal(
        store.read(refresh.ORDERS).drop("order_day"),
        create_arrow_table("order_reexports", [oversized_order, updated_order]),
    )


def test_incremental_detail_refresh_matches_full_rebuild(spark, roughened, store):
    changes_df = updates.incremental_detail_refresh(
        spark, roughened, store.folder.location
    )
    merged_orders = run_reference_sql("merge_order_reexports", roughened).drop_columns(
        "exported_at"
    )
    assert_rows_equal(
        store.read(tables.DETAIL),
        run_reference_sql("profit_detail", roughened, sub_orders=merged_orders),
    )

    old_by_id = {
        row.sub_trade_id: row for row in get_reference_rows("profit_detail", roughened)
    }
    new_by_id = {
        row.sub_trade_id: row
        for row in get_reference_rows(
            "profit_detail", roughened, sub_orders=merged_orders
        )
    }
    expected = []
    for sub_trade_id, row in (old_by_id | new_by_id).items():
        versions = (old_by_id.get(sub_trade_id), new_by_id.get(sub_trade_id))
        amounts = [
            getattr(version, column, None)
            for column in ("post_fee", "fac_payment", "profit")
            for version in versions
        ]
        if amounts[0::2] != amounts[1::2]:
            change_type = (
                "insert"
                if sub_trade_id not in old_by_id
                else "delete" if sub_trade_id not in new_by_id else "update"
            )
            expected.append((sub_trade_id, change_type, row.order_date, *amounts))
    assert_rows_equal(changes_df, expected)


def test_refresh_reallocates_postage_and_preserves_unaffected_partitions(
    spark, tmp_path, store
):
    new_order = shop.make_order_line(
        "S13",
        "T13",
        "23 09:00",
        status=shop.OPEN,
        waybill="WB5",
        exported_at="2024-10-24",
    )
    input_dir = write_tables(
        tmp_path / "shop", **shop.build_tables(), order_reexports=[new_order]
    )
    expected = [
        make_decimal_row("S08", "update", date(2024, 10, 21), 2, 0, 10, 8, -0.5, 1.5),
        make_decimal_row(
            "S13", "insert", date(2024, 10, 23), None, 2, None, 6, None, None
        ),
    ]
    assert_rows_equal(
        updates.incremental_detail_refresh(spark, input_dir, store.folder.location),
        expected,
    )
    partition_paths = store.parts(tables.DETAIL)
    assert [
        path[-10:] for path in partition_paths if path.startswith("release=r000001")
    ] == ["2024-10-19"]

    assert refresh.refresh_detail(store, Feeds(spark, input_dir)).count() == 0
    assert store.parts(tables.DETAIL) == partition_paths


def test_refresh_does_not_shuffle_unaffected_rows(spark, tmp_path, store):
    input_tables = shop.build_tables()
    oversized_order = make_oversized_order(1_000_000)
    input_tables["sub_orders"].append(oversized_order)
    new_order = shop.make_order_line(
        "S13", "T13", "21 10:00", waybill="WB13", exported_at="2024-10-24"
    )
    feeds = Feeds(
        spark,
        write_tables(tmp_path / "shop", **input_tables, order_reexports=[new_order]),
    )
    with store.release() as release:
        release.replace(tables.DETAIL, Books(feeds).detail)
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: refresh.refresh_detail(store, feeds))
        < 1_000_000
    )
    payment_ids = {
        row.sub_trade_id: row.payment_id
        for row in store.read(tables.DETAIL, ["2024-10-21"]).collect()
    }
    assert "S13" in payment_ids and payment_ids["S90"] == oversized_order["payment_id"]


def test_successive_refreshes_match_full_rebuild(spark, roughened, store):
    feeds = Feeds(spark, roughened)
    with store.release() as release:
        release.replace(tables.DETAIL, Books(feeds).detail)
    for batch_filter in ("day(exported_at) >= 24 OR quantity = 1", "true"):
        refresh.refresh_detail(
            store,
            feeds.replacing(
                order_reexports=feeds["order_reexports"].filter(batch_filter)
            ),
        )
    merged_orders = run_reference_sql("merge_order_reexports", roughened).drop_columns(
        "exported_at"
    )
    assert_rows_equal(
        store.read(tables.DETAIL),
        run_reference_sql("profit_detail", roughened, sub_orders=merged_orders),
    )


def test_late_bill_restatement_matches_diff_of_cutoff_and_final_detail(
    spark, roughened
):
    cutoff = date(2024, 11, 30)
    cutoff_filter = pc.field("bill_date") <= cutoff
    bills_at_cutoff = {
        name: pq.read_table(f"{roughened}/{name}.parquet").filter(cutoff_filter)
        for name in BILL_TABLES
    }
    detail_at_cutoff = {
        row.sub_trade_id: row
        for row in get_reference_rows("profit_detail", roughened, **bills_at_cutoff)
    }
    expected = []
    for day, final_rows in group_rows(
        get_reference_rows("profit_detail", roughened), "order_date"
    ).items():
        cutoff_rows = [detail_at_cutoff[row.sub_trade_id] for row in final_rows]
        completed_counts = [
            sum(row.trade_done for row in rows) for rows in (cutoff_rows, final_rows)
        ]
        profits = [
            sum(row.profit or 0 for row in rows) for rows in (cutoff_rows, final_rows)
        ]
        changed_count = sum(
            old.profit != new.profit for old, new in zip(cutoff_rows, final_rows)
        )
        expected.append(
            (day, *completed_counts, *profits, profits[1] - profits[0], changed_count)
        )
    assert_rows_equal(
        updates.late_bill_restatement(spark, roughened),
        [row for row in expected if row[0] <= cutoff],
    )


def test_price_revision_merge_is_idempotent_and_ignores_stale_exports(
    spark, sample, store
):
    revision_rows = sorted(
        spreadsheets.read_saved_price_rows(sample),
        key=lambda row: (row["exported_at"], row["export_id"]),
    )
    latest_export_ids = {row["sheet"]: row["export_id"] for row in revision_rows}
    all_price_rows = [*read_table(sample, "price_rows"), *revision_rows]
    latest_rows = [
        row
        for row in all_price_rows
        if latest_export_ids.get(row["sheet"]) == row.get("export_id")
    ]
    sheet_by_listing = {
        rule.link_id: rule.sheet
        for rule in get_reference_rows("parsed_listing_rules", sample)
    }
    original_costs = {
        (row.link_id, row.sku_name): row.cost
        for row in get_reference_rows("cost_catalog", sample)
    }
    expected = [
        (
            *vars(row).values(),
            latest_export_ids.get(sheet_by_listing[row.link_id]),
            original_costs.get((row.link_id, row.sku_name)),
        )
        for row in get_reference_rows(
            "cost_catalog",
            sample,
            price_rows=create_arrow_table("price_rows", latest_rows),
        )
    ]
    assert_rows_equal(
        updates.merge_price_revisions(spark, sample, store.folder.location), expected
    )

    stale_rows = [
        row | {"export_id": 10**6, "exported_at": "2020-01-01", "cells": ["gone"]}
        for row in revision_rows
    ]
    late_prices_df = parse_prices(
        create_df(spark, SAVED_PRICE_COLUMNS, revision_rows + stale_rows)
    )
    assert_rows_equal(
        refresh.revise_catalog(store, Books.open(spark, sample).rules, late_prices_df),
        expected,
    )


def test_as_of_join_uses_latest_quote_at_order_time(spark, sample):
    revision_rows = spreadsheets.read_saved_price_rows(sample)
    quotes_by_sku = {}
    for export_key in {(row["exported_at"], row["export_id"]) for row in revision_rows}:
        price_snapshot = create_arrow_table(
            "price_rows",
            [row for row in revision_rows if row["export_id"] == export_key[1]],
        )
        for row in get_reference_rows(
            "cost_catalog", sample, price_rows=price_snapshot
        ):
            quotes_by_sku.setdefault((row.link_id, row.sku_name), []).append(
                (*export_key, row.cost)
            )
    expected = []
    for row in get_reference_rows("profit_detail", sample):
        created_at = datetime.strptime(row.created_time, "%Y-%m-%d %H:%M:%S")
        prior_quotes = [
            quote
            for quote in quotes_by_sku.get((row.link_id, row.sku_name), [])
            if quote[0] <= created_at
        ]
        _, export_id, cost = max(prior_quotes, default=(None, None, row.cost))
        expected.append(
            (
                row.sub_trade_id,
                export_id,
                cost,
                row.cost,
                (cost - row.cost) * row.quantity,
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows_equal(updates.cost_as_of_order(spark, sample), expected)


def test_as_of_join_includes_equal_timestamps_and_breaks_ties_by_highest_export_id(
    spark,
):
    sku_schema = {"link_id": "string", "sku_name": "string", "cost": MONEY}
    export_times = {6: "2024-11-03 01:30", 5: "2024-11-03 01:30", 7: "2024-11-04"}
    quotes = [
        ("L", "a", export_id, exported_at, export_id)
        for export_id, exported_at in export_times.items()
    ]
    orders = [
        ("L", "a", 4, sub_trade_id, 2, time)
        for sub_trade_id, time in [
            ("before", "2024-11-3 1:29:59"),
            ("", "2024-11-3 1:30:0"),
        ]
    ]
    costs_df = join_cost_as_of_order(
        create_df(
            spark,
            {
                **sku_schema,
                "sub_trade_id": "string",
                "quantity": "int",
                "created_time": "string",
            },
            orders,
        ),
        create_df(
            spark,
            {**sku_schema, "exported_at": "timestamp_ntz", "export_id": "bigint"},
            quotes,
        ),
    )
    assert_rows_equal(costs_df, [("before", None, 4, 4, 0), ("", 6, 6, 4, 4)])


def test_overlapping_settlement_exports_do_not_duplicate_or_drop_rows(spark, store):
    schema = {**INPUT_TABLES["settlements"], "export_id": "int"}
    first_week = [("1", 5, "2024-10-21")] * 25_001 + [(None, None, "2024-10-21")] * 2
    second_week = [("1", 5, "2024-10-28"), ("2", None, "2024-10-29")]
    exports = {
        1: first_week[3:],
        2: first_week + second_week,
        3: [*second_week, ("3", 1, None)],
    }
    for export_ids in ([1, 3], [2], [2, 1]):
        rows = [
            (*row, export_id) for export_id in export_ids for row in exports[export_id]
        ]
        history_df = refresh.merge_settlement_exports(
            store, create_df(spark, schema, rows)
        )
    assert_rows_equal(
        history_df, create_arrow_table("settlements", first_week + second_week)
    )
