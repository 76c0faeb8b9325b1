"""Round-trip tests for the workbook and CSV sinks. The edge-case names are synthetic."""

import zipfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_df
from tillbook import xlsx
from tillbook.operators.reports import build_catalog_template
from tillbook.plans.delivery import verify_delivery
from tillbook.plans.stages import publish_catalog_template
from tillbook.schemas import MONEY
from tillbook.sinks.files import TaskFolder
from tillbook.sinks.workbooks import read_report_files, write_workbooks
from tillbook.tasks import register_pickle_by_value
from tillbook.vocabulary import REPORT_TITLES

register_pickle_by_value(__name__)

EDGE_CASE_STRINGS = [
    "007700000000000000015882",
    " 黑&白<新> ",
    '"a",\\"b"\\',
    "🎁\t❤️\u3000",
    "a\nb",
    "a\rb",
    "a\r\nb",
    "#]]>",
    "_x0041_\x01",
]


def read_cells(path) -> list[dict]:
    return [row for _, row, _ in xlsx.Workbook(path.read_bytes()).rows("Sheet1")]


def test_large_reports_are_split_in_order_and_rerun_clears_stale_rows(spark, tmp_path):
    columns = {
        "folder": "string",
        "place": "int",
        "name": "string",
        "amount": MONEY,
        "flag": "boolean",
    }
    rows = [
        ("full", -i, name, i or None, i > 1) for i, name in enumerate(EDGE_CASE_STRINGS)
    ]
    df = create_df(spark, columns, rows)
    folders_df = create_df(spark, {"folder": "string"}, [("full",), ("blank",)])
    written_df = write_workbooks(
        df, folders_df, str(tmp_path), "报表", [F.desc("place")], rows_per_workbook=4
    )
    parts = ["full/报表.xlsx", "full/报表-2.xlsx", "full/报表-3.xlsx"]
    assert {row.file for row in written_df.collect()} == {"blank/报表.xlsx", *parts}

    header = dict(enumerate(["place", "name", "amount", "flag"]))
    assert read_cells(tmp_path / "blank/报表.xlsx") == [header]
    assert [
        row[1] for part in parts for row in read_cells(tmp_path / part)[1:]
    ] == EDGE_CASE_STRINGS
    assert read_cells(tmp_path / parts[0])[:2] == [
        header,
        {0: "0", 1: EDGE_CASE_STRINGS[0], 3: "FALSE"},
    ]
    sheet_xml = (
        zipfile.ZipFile(tmp_path / parts[0]).read("xl/worksheets/sheet1.xml").decode()
    )
    assert (
        "<c><v>1.0000</v></c>" in sheet_xml
        and f">{EDGE_CASE_STRINGS[0]}</t>" in sheet_xml
    )

    assert {
        f"full/{row.file}"
        for row in read_report_files(spark, str(tmp_path / parts[0])).collect()
    } == set(parts)

    write_workbooks(
        df.filter("place = 0"),
        folders_df,
        str(tmp_path),
        "报表",
        ["place"],
        rows_per_workbook=4,
    )
    assert [len(read_cells(tmp_path / part)) for part in parts] == [2, 1, 1]
    with pytest.raises(ValueError, match="at most"):
        write_workbooks(
            df,
            folders_df,
            str(tmp_path),
            "报表",
            ["place"],
            rows_per_workbook=xlsx.SHEET_ROW_LIMIT,
        )


def test_each_workbook_part_has_its_own_partition_and_row_range(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(1600).selectExpr("string(id % 2) AS folder", "id")
    written_df = write_workbooks(
        df, df.select("folder").distinct(), str(tmp_path), "report", ["id"], 100
    )
    assert (
        written_df.select(F.spark_partition_id()).distinct().count()
        == written_df.count()
        == 16
    )
    for folder, part, file in written_df.collect():
        expected = range(200 * (part - 1) + int(folder), 200 * part, 2)
        assert [row[0] for row in read_cells(tmp_path / file)] == [
            "id",
            *map(str, expected),
        ]


def test_report_within_sheet_row_limit_is_not_split(spark, tmp_path):
    df = spark.range(60_000).selectExpr("'range' AS folder", "id")
    written_df = write_workbooks(
        df, df.select("folder").distinct(), str(tmp_path), "report", ["id"]
    )
    assert [row.file for row in written_df.collect()] == ["range/report.xlsx"]
    assert [row[0] for row in read_cells(tmp_path / "range/report.xlsx")] == [
        "id",
        *map(str, range(60_000)),
    ]


def test_workbook_write_and_verification_use_streaming_io(spark, tmp_path, monkeypatch):
    class StreamOnlyTaskFolder(TaskFolder):
        read = write = None

    for module in ("sinks", "sources"):
        monkeypatch.setattr(
            f"tillbook.{module}.workbooks.TaskFolder", StreamOnlyTaskFolder
        )
    df = spark.range(25_000).selectExpr("'range' AS folder", "id AS profit")
    title = REPORT_TITLES["detail"]
    written_df = write_workbooks(
        df, df.select("folder").distinct(), str(tmp_path), title, ["profit"]
    )
    files_df = written_df.selectExpr("folder AS period", f"'{title}' AS report", "file")
    assert_rows_equal(
        verify_delivery(files_df, str(tmp_path)),
        [("range", title, 25_000, sum(range(25_000)))],
    )

    # Simulate file corruption by zeroing 100 bytes.
    workbook_path = tmp_path / f"range/{title}.xlsx"
    content = workbook_path.read_bytes()
    workbook_path.write_bytes(content[:-2000] + bytes(100) + content[-1900:])
    with pytest.raises(PySparkException, match=r"\.xlsx: "):
        verify_delivery(files_df, str(tmp_path)).collect()


def test_catalog_template_preserves_edge_case_names(spark, store):
    names = ["", " ", "null", *EDGE_CASE_STRINGS]
    orders_df = create_df(
        spark,
        {"link_id": "string", "sku_name": "string"},
        [(name, name) for name in names * 2],
    )
    assert_rows_equal(
        publish_catalog_template(store, build_catalog_template(orders_df)),
        [(name, name, 4, 2, 7) for name in names],
    )
