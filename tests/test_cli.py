"""End-to-end CLI tests, from the seller's source files to the delivered bookkeeping reports."""

import io
import json
import os
import shutil
import zipfile

import pytest

from tests import shop
from tests.spreadsheets import export, build_text_rows, build_workbook
from tests.support import create_arrow_table, assert_rows_equal, write_tables
from tillbook.cli import main
from tillbook.plans import landing, sync
from tillbook.plans.archive import read_detail
from tillbook.plans.reconciliation import MISSING_SHIPMENTS
from tillbook.sinks.store import Store
from tillbook.sources.exports import FEED_TABLES

DATE_ARGS = ["--start", "2024-10-19", "--end", "2024-10-21"]
EXPORT_FILENAMES = {
    "orders": "orders.xlsx",
    "refunds": "refund_orders.xlsx",
    "settlements": "settle_bill.zip",
    "marketing": "SUPPLIER_MARKETING.zip",
    "freight_insurance": "freight_insurance-10.zip",
    "site_promotion": "ALL_SITE_CHANNEL_PROMOTION.zip",
    "credit_buy": "CREDIT_BUY.xlsx",
    "ad_charges": "ADVERTISING_CHARGE.zip",
}


def write_seller_files(folder, **filename_overrides) -> None:
    data = shop.build_tables()
    (folder / "downloads").mkdir()
    for feed, filename in (EXPORT_FILENAMES | filename_overrides).items():
        rows = create_arrow_table(
            FEED_TABLES[feed], data[FEED_TABLES[feed]]
        ).to_pylist()
        content = export(
            feed, [row for row in rows if row.get("bill_type", feed) == feed]
        )
        file_bytes = (
            zipfile.ZipFile(io.BytesIO(content)).read("bill.xlsx")
            if feed == "credit_buy"
            else content
        )
        (folder / "downloads" / filename).write_bytes(file_bytes)
    sheets = {
        sheet: build_text_rows(
            [row[2] for row in data["price_rows"] if row[0] == sheet], first=4
        )
        for sheet in "AB"
    }
    (folder / "prices").write_bytes(build_workbook(sheets))
    rules = {listing: json.loads(rule) for listing, rule in data["listing_rules"]}
    (folder / "rules").write_text(json.dumps(rules, indent=2))
    (folder / "fake-orders").write_text('["T02"]')
    (folder / "manifest.xlsx").write_bytes(
        build_workbook(
            {
                "list": build_text_rows(
                    [["备注", "订单编号"], ["x", "T01"], ["y", "T06"]]
                )
            }
        )
    )


def paths(folder, *options) -> list[str]:
    return [f"--{option}={folder / option}" for option in options]


def test_close_deliver_and_reconcile_end_to_end(spark, tmp_path):
    write_seller_files(tmp_path)
    source_args = paths(tmp_path, "downloads", "rules", "prices", "fake-orders")
    close_args = [
        *DATE_ARGS,
        "--zone=+08:00",
        *paths(tmp_path, "archive", "deliver-to"),
    ]
    assert main(["close-downloads", *source_args, *close_args], spark) == 0
    detail_row = (
        read_detail(Store(spark, f"{tmp_path}/archive"))
        .filter("sub_trade_id = 'S12'")
        .first()
    )
    assert (detail_row.created_time, detail_row.created_ts % 86_400) == (
        "2024-10-19 08:00:00",
        0,
    )

    manifest_arg = f"--manifest={tmp_path}/manifest.xlsx"
    assert (
        main(
            [
                "reconcile",
                *DATE_ARGS,
                manifest_arg,
                *paths(tmp_path, "archive", "output", "deliver-to"),
            ],
            spark,
        )
        == 0
    )
    lines = {
        file.read_text("utf-8")
        for file in (tmp_path / "deliver-to" / shop.DATE_RANGE.label).glob("*.txt")
    }
    assert lines == {
        "总货款: 66.0",
        "总利润: 12.95",
        "总GMV: 148.0, 总退款: 47.0",
        "广告充值，利润计算未包含这部分支出：42.5",
        "发货总货款: 34.0",
    }

    detail_arg = f"--detail={tmp_path}/deliver-to/{shop.DATE_RANGE.label}/详情.xlsx"
    assert (
        main(
            [
                "reconcile-detail",
                detail_arg,
                manifest_arg,
                f"--output={tmp_path}/again",
            ],
            spark,
        )
        == 0
    )
    assert (tmp_path / "again" / "all" / "详情-发货视角-汇总.txt").read_text(
        "utf-8"
    ) == "发货总货款: 34.0"

    raw_dir = write_tables(
        tmp_path / "raw",
        **shop.build_tables() | {"shipping_manifest": [("T08",), ("T99",)]},
    )
    table_args = [
        f"--manifest={raw_dir}/shipping_manifest.parquet",
        f"--export={raw_dir}/sub_orders.parquet",
    ]
    assert (
        main(["reconcile", *table_args, *paths(tmp_path, "archive", "output")], spark)
        == 0
    )
    assert_rows_equal(
        Store(spark, f"{tmp_path}/output").read(MISSING_SHIPMENTS),
        [("T08", 1, True), ("T99", 1, False)],
    )


def test_land_ignores_mtime_changes_and_replaces_rows_when_content_changes(
    spark, tmp_path, store
):
    write_seller_files(tmp_path)
    orders_path = tmp_path / "downloads" / "orders.xlsx"
    orders_table = landing.feed_table("orders")

    def land_and_count() -> tuple[int, int]:
        assert (
            main(
                [
                    "land",
                    *paths(tmp_path, "downloads"),
                    f"--output={store.folder.location}",
                ],
                spark,
            )
            == 0
        )
        return store.read(orders_table).count(), store.read(landing.LOAD_LOG).count()

    assert land_and_count() == (12, 8)
    parts = store.parts(orders_table)
    os.utime(orders_path, (1, 1))
    assert land_and_count() == (12, 8) and store.parts(orders_table) == parts
    orders_path.write_bytes(
        export(
            "orders",
            create_arrow_table(
                "sub_orders", shop.build_tables()["sub_orders"][:5]
            ).to_pylist(),
        )
    )
    assert land_and_count() == (5, 8)


def test_strict_close_fails_until_misnamed_file_is_excluded_and_feed_declared_empty(
    spark, tmp_path, capsys
):
    write_seller_files(tmp_path, settlements="2024-10-settle_bill.zip")
    options = paths(tmp_path, "rules", "prices", "fake-orders", "archive", "findings")
    assert (
        main(
            ["close-downloads", *DATE_ARGS, *options, *paths(tmp_path, "downloads")],
            spark,
        )
        == 1
    )
    assert "rejected_files (1), absent_feeds (1)" in capsys.readouterr().err
    assert not (tmp_path / "archive").exists()

    valid_downloads_arg = f"--downloads={tmp_path}/downloads/[^2]*"
    assert (
        main(
            [
                "close-downloads",
                *DATE_ARGS,
                *options,
                valid_downloads_arg,
                "--empty",
                "settlements",
            ],
            spark,
        )
        == 0
    )


def test_sync_mirrors_folder_and_close_requires_complete_downloads(
    spark, tmp_path, store, capsys
):
    write_seller_files(tmp_path)
    folder = shutil.copytree(tmp_path / "downloads", tmp_path / "2024-10-22")
    valid_content = (folder / "orders.xlsx").read_bytes()
    orders_table = sync.feed_table("orders")
    synced_args = [f"--synced={store.folder.location}", "--download-date=2024-10-22"]
    close_args = [
        "close-synced",
        *DATE_ARGS,
        *synced_args,
        *paths(tmp_path, "rules", "prices", "fake-orders", "archive"),
    ]

    def sync_orders(content: bytes) -> int:
        (folder / "orders.xlsx").write_bytes(content)
        sync.sync_folders([str(folder)], store)
        return store.read(orders_table).count()

    assert main(["sync", str(folder), f"--output={store.folder.location}"], spark) == 0
    parts = store.parts(orders_table)
    assert sync_orders(valid_content) == 12 and store.parts(orders_table) == parts
    assert sync_orders(b"an error page, made up for the test") == 0
    assert_rows_equal(
        store.read(sync.PROBLEMS).select("file_name", "status"),
        [("orders.xlsx", "unreadable")],
    )
    assert main(close_args, spark) == 1 and not (tmp_path / "archive").exists()
    assert sync_orders(valid_content) == 12 and main(close_args, spark) == 0
    assert "12.95" in capsys.readouterr().out


def test_strict_close_accepts_landed_feeds_and_rejects_corrupt_download(
    spark, tmp_path, capsys
):
    write_seller_files(tmp_path)
    strict_args = [
        *DATE_ARGS,
        *paths(tmp_path, "rules", "prices", "fake-orders", "archive", "findings"),
    ]
    assert (
        main(
            ["land", *paths(tmp_path, "downloads"), f"--output={tmp_path}/landed"],
            spark,
        )
        == 0
    )
    assert main(["close", *strict_args, *paths(tmp_path, "landed")], spark) == 0
    assert "12.95" in capsys.readouterr().out

    (tmp_path / "downloads" / "orders-2.xlsx").write_text(
        "an error page, made up for the test"
    )
    assert (
        main(["close-downloads", *strict_args, *paths(tmp_path, "downloads")], spark)
        == 1
    )
    assert "rejected_files (1)" in capsys.readouterr().err


def test_failed_strict_close_does_not_write_archive(spark, tmp_path, capsys):
    write_tables(tmp_path / "input", **shop.build_tables() | {"price_rows": []})
    assert (
        main(
            [
                "close",
                *DATE_ARGS,
                *paths(tmp_path, "input", "archive", "findings"),
                "--empty",
                "refunds",
            ],
            spark,
        )
        == 1
    )
    assert "catalog_coverage (2)" in capsys.readouterr().err
    assert not (tmp_path / "archive").exists()


def test_lists_and_runs_named_queries(spark, tmp_path, capsys):
    folder = write_tables(tmp_path / "input", **shop.build_tables())
    assert main(["queries"]) == 0
    assert "ad_spend: What the advertising account" in capsys.readouterr().out
    assert (
        main(
            ["query", "ad_spend", "--input", folder, f"--save-as={tmp_path}/result"],
            spark,
        )
        == 0
    )
    assert "42.50" in capsys.readouterr().out


def test_start_after_end_is_usage_error():
    with pytest.raises(SystemExit) as exc_info:
        main(
            [
                "close",
                "--input=in",
                "--archive=out",
                "--start=2024-10-21",
                "--end=2024-10-19",
            ]
        )
    assert exc_info.value.code == 2
