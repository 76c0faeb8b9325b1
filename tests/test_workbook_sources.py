"""Tests for reading downloaded exports and manually maintained files. The malformed files are synthetic."""

import json
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from tests import spreadsheets
from tests.spreadsheets import export, build_text_rows, build_workbook, build_zip
from tests.support import make_decimal_row, assert_rows_equal, create_df, submit_queries
from tillbook.plans import landing
from tillbook.schemas import MONEY
from tillbook.sources import exports, hand_kept
from tillbook.vocabulary import EXPORT_HEADERS

MANIFEST_HEADER = build_text_rows([EXPORT_HEADERS["manifest"].values()])
STYLES = (
    '<numFmts><numFmt numFmtId="170" formatCode="yyyy&quot;年&quot;m"/>'
    '<numFmt numFmtId="171" formatCode="[Red]0 &quot;days&quot;"/></numFmts>'
    '<cellXfs><xf/><xf numFmtId="22"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs>'
)


def downloads(spark, *files, first_id=0):
    rows = [
        (export_id, feed, "download", "2024-10-20", content)
        for export_id, (feed, content) in enumerate(files, first_id)
    ]
    return create_df(spark, "export_files", rows)


def test_sample_exports_match_reference_reader(spark, sample):
    scan_queries = [
        "scan_order_workbooks",
        "scan_zipped_bills",
        "scan_manifest_workbooks",
        "scan_price_workbooks",
    ]
    query_names = ["land_exports", "stream_export_landing", *scan_queries]
    results = {
        name: future.result()
        for name, future in submit_queries(spark, sample, query_names).items()
    }
    expected_log, rows_by_feed = spreadsheets.reference_ingest(sample)
    assert_rows_equal(results["land_exports"], expected_log)
    assert_rows_equal(results["scan_order_workbooks"], rows_by_feed["orders"])

    expected_bills = [
        row | {"feed": feed, "amount": row[amount_column]}
        for feed, amount_column in exports.BILL_AMOUNTS.items()
        for row in rows_by_feed[feed]
    ]
    actual_bills = results["scan_zipped_bills"]
    assert_rows_equal(
        actual_bills,
        [map(row.get, actual_bills.column_names) for row in expected_bills],
    )

    manifest_keys = [
        (row["trade_id"], row["export_id"])
        for row in rows_by_feed["manifest"]
        if row["trade_id"]
    ]
    row_counts = Counter(trade_id for trade_id, _ in manifest_keys)
    file_counts = Counter(trade_id for trade_id, _ in set(manifest_keys))
    assert_rows_equal(
        results["scan_manifest_workbooks"],
        [
            (trade_id, row_counts[trade_id], file_counts[trade_id])
            for trade_id in row_counts
        ],
    )

    expected_prices = [
        (
            row["export_id"],
            row["sheet"],
            row["row_idx"],
            row["cells"][0],
            *(
                spreadsheets.cast_value(row["cells"][col_idx], MONEY)
                for col_idx in (2, 3, 6)
            ),
            row["cells"][10],
        )
        for row in spreadsheets.read_saved_price_rows(sample)
    ]
    assert_rows_equal(results["scan_price_workbooks"], expected_prices)

    status_counts = Counter((feed, status) for _, feed, status, _ in expected_log)
    amount_columns = {"orders": "sub_paid", **exports.BILL_AMOUNTS}
    expected_summary = [
        (
            feed,
            status_counts[feed, "landed"],
            status_counts[feed, "empty"],
            status_counts[feed, "unreadable"] + status_counts[feed, "missing_header"],
            len(rows),
            (
                sum(row[amount_columns[feed]] or 0 for row in rows)
                if feed in amount_columns
                else None
            ),
        )
        for feed, rows in rows_by_feed.items()
    ]
    assert_rows_equal(results["stream_export_landing"], expected_summary)


def test_parses_all_cell_encodings(spark):
    shared_strings = (
        '<si><r><t>00</t></r><r><rPr><b/></rPr><t xml:space="preserve">7 </t></r><rPh><t>hint</t></rPh></si>'
        "<si><t/></si>"
    )
    rows_xml = (
        '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="C2" s="1"><v>45599.0624999999</v></c></row>'
        '<row r="4"><c r="A4" t="s"><v>1</v></c><c r="B4" s="1"/></row>'
        '<row><c><v>300000000015898718099999</v></c><c t="str"><f>A1</f><v>stored</v></c>'
        '<c s="3"><v>45599</v></c></row>'
        '<row r="9"><c r="A9" t="inlineStr"><is><t>a_x000D_&amp;</t></is></c><c s="2"><v>45599</v></c>'
        '<c t="d"><v>2024-11-03T01:02:03</v></c></row>'
        '<row r="10"><c r="AB10"><v>1</v></c></row>'
    )
    sheets = {
        "first": MANIFEST_HEADER + rows_xml,
        "second": MANIFEST_HEADER + build_text_rows([["no"]], 2),
    }
    workbook_1900 = build_workbook(sheets, shared_strings, STYLES)
    date_rows_xml = MANIFEST_HEADER + '<row r="2"><c r="C2" s="1"><v>1.5</v></c></row>'
    workbook_1904 = build_workbook(
        {"only": date_rows_xml}, styles=STYLES, settings='<workbookPr date1904="1"/>'
    )
    expected = [
        (0, 2, "007 ", None, datetime(2024, 11, 3, 1, 30)),
        (0, 5, "300000000015898718099999", "stored", None),
        (0, 9, "a\r&", "2024-11-03 00:00:00", datetime(2024, 11, 3, 1, 2, 3)),
        (0, 10, None, None, None),
        (1, 2, None, None, datetime(1904, 1, 2, 12)),
    ]
    unpacked_df = exports.unpack_exports(
        downloads(spark, ("manifest", workbook_1900), ("manifest", workbook_1904))
    )
    assert_rows_equal(exports.parse_feed_rows(unpacked_df, "manifest"), expected)


def test_logs_invalid_files_and_ingests_valid_files_once(spark, store):
    lines = [
        {"amount": "1.00005", "bill_date": "2024-11-03"},
        {"amount": "--", "bill_date": "2024-11-03 00:00:00"},
    ]
    bill = export("ad_charges", lines)
    manifest = export("manifest", [{"trade_id": "1"}])
    files = [
        ("ad_charges", bill, "landed", 2),
        ("ad_charges", None, "empty", 0),
        ("ad_charges", export("ad_charges", []), "empty", 0),
        ("ad_charges", bill[:-30], "unreadable", 0),
        ("ad_charges", b"", "unreadable", 0),
        ("ad_charges", manifest, "unreadable", 0),
        (
            "ad_charges",
            build_zip({"a.xlsx": manifest, "b.xlsx": manifest}),
            "unreadable",
            0,
        ),
        ("ad_charges", build_zip({"any name": manifest}), "missing_header", 0),
        ("manifest", b"<html>please sign in</html>", "unreadable", 0),
        ("manifest", build_zip({"a.xlsx": manifest}), "unreadable", 0),
        (
            "manifest",
            build_workbook(
                {"t": MANIFEST_HEADER + build_text_rows([["1"]], 2) + "<row>"}
            ),
            "unreadable",
            0,
        ),
        (
            "manifest",
            build_workbook({"t": build_text_rows([["x"]] * 2000) + "<row>"}),
            "unreadable",
            0,
        ),
        (
            "manifest",
            build_workbook(
                {"t": build_text_rows([EXPORT_HEADERS["manifest"].values()], 2)}
            ),
            "missing_header",
            0,
        ),
        (
            "manifest",
            build_workbook({"t": MANIFEST_HEADER.replace("订单编号", "订单编号 ")}),
            "missing_header",
            0,
        ),
        ("manifest", build_workbook({"t": ""}), "missing_header", 0),
    ]
    first_batch_df = downloads(
        spark, *(file[:2] for file in files), ("price", manifest), ("unknown", manifest)
    )
    expected_log = [
        (export_id, feed, status, row_count)
        for export_id, (feed, _, status, row_count) in enumerate(files)
    ]
    assert_rows_equal(
        landing.land_exports(first_batch_df, store).drop("problem"), expected_log
    )

    rerun_log_df = landing.land_exports(
        first_batch_df.union(downloads(spark, ("manifest", manifest), first_id=99)),
        store,
    )
    assert_rows_equal(
        rerun_log_df.drop("problem"), [*expected_log, (99, "manifest", "landed", 1)]
    )
    landed_tables = landing.read_landed_tables(store)
    assert_rows_equal(
        landed_tables["ad_charges"],
        [make_decimal_row(date(2024, 11, 3), None, 1.0001), (None, None, None)],
    )
    assert (
        landed_tables["shipping_manifest"].count(),
        landed_tables["fee_bills"].count(),
    ) == (1, 0)
    rejected_df = (
        store.read(landing.REJECTED_FILES)
        .filter("problem IS NOT NULL")
        .select("export_id")
    )
    assert_rows_equal(rejected_df, [(export_id,) for export_id in range(3, len(files))])


def test_conforms_csv_export_to_schema(spark, tmp_path):
    (tmp_path / "bill.csv").write_text(
        "备注,结算金额(元),账单日期,子订单号\nx,1.5,2024-11-03,007\ny,--,,\n", "utf-8"
    )
    result_df = exports.conform_to_schema(
        spark.read.csv(f"{tmp_path}/bill.csv", header=True), "credit_buy"
    )
    assert_rows_equal(
        result_df, [make_decimal_row("007", 1.5, date(2024, 11, 3)), (None, None, None)]
    )


def test_reads_manually_maintained_json_and_rejects_malformed_files(spark, tmp_path):
    (tmp_path / "fake-1.json").write_text(
        '\ufeff[\n"007", null,\n" 007", "007", 300000000015898718099999\n]', "utf-8"
    )
    (tmp_path / "fake-2.json").write_text("[]")
    (tmp_path / "rules.json").write_text(
        '{"01": {"sheet": "甲", "replace_char": {"b": "", "a": ""}}}', "utf-8"
    )
    (tmp_path / "broken.json").write_text('["007",')
    fake_orders_df = hand_kept.read_fake_orders(spark, f"{tmp_path}/fake-*.json")
    assert_rows_equal(
        fake_orders_df, [("007", 2), (" 007", 1), ("300000000015898718099999", 1)]
    )
    ((listing, rule),) = hand_kept.read_listing_rules(
        spark, f"{tmp_path}/rules.json"
    ).collect()
    assert (
        listing,
        json.loads(rule)["sheet"],
        list(json.loads(rule)["replace_char"]),
    ) == ("01", "甲", ["b", "a"])
    for reader in (
        hand_kept.read_fake_orders,
        hand_kept.read_price_workbook,
        exports.read_manifest_workbooks,
    ):
        with pytest.raises(PySparkException, match="broken.json"):
            reader(spark, f"{tmp_path}/broken.json").collect()
