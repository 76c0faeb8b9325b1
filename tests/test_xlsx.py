"""Test the executor-side XLSX reader and writer with corrupted files and generated text."""

import io
import zipfile
from contextlib import suppress
from xml.etree import ElementTree

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.spreadsheets import build_text_rows, build_workbook, build_zip
from tillbook import xlsx

ROWS = (
    build_text_rows([["id", "day"]])
    + '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2" s="0"><v>45599.5</v></c></row>'
)
STYLES = '<numFmts><numFmt numFmtId="170" formatCode="d"/></numFmts><cellXfs><xf numFmtId="170"/></cellXfs>'
VALID_WORKBOOK = build_workbook({"tab": ROWS}, "<si><t>007</t></si>", STYLES)
deterministic_settings = settings(
    max_examples=300, derandomize=True, database=None, deadline=None
)


def read_or_reject(content: bytes) -> None:
    """Read all sheets, ignoring `READ_ERRORS`. Other errors or out-of-range row numbers would fail a whole ingestion job."""
    with suppress(*xlsx.READ_ERRORS):
        workbook = xlsx.Workbook(content)
        for sheet in workbook.tabs:
            assert all(
                0 < row_number <= xlsx.SHEET_ROW_LIMIT
                for row_number, _, _ in workbook.rows(sheet)
            )


def test_corrupt_bytes_are_tolerated_or_rejected():
    content = xlsx.serialize_workbook([xlsx.header_row(["id"])])
    for offset in range(len(content)):
        for byte in (0, 1, 12, 14, 255):
            read_or_reject(content[:offset] + bytes([byte]) + content[offset + 1 :])


def test_corrupt_xml_values_are_tolerated_or_rejected():
    archive = zipfile.ZipFile(io.BytesIO(VALID_WORKBOOK))
    xml_parts = {name: archive.read(name).decode() for name in archive.namelist()}
    for name, text in xml_parts.items():
        for offset in (offset for offset, char in enumerate(text, 1) if char in '">'):
            for insertion in ("-", "9" * 12, "x", "<t/>", "<c/>"):
                read_or_reject(
                    build_zip(
                        xml_parts | {name: text[:offset] + insertion + text[offset:]}
                    )
                )


@deterministic_settings
@given(
    st.lists(st.text(min_size=1) | st.text("_x0Dd5F8\r\x01", min_size=1), min_size=1)
)
def test_arbitrary_text_round_trips(texts):
    ((_, cells, _),) = xlsx.Workbook(
        xlsx.serialize_workbook([xlsx.header_row(texts)])
    ).rows("Sheet1")
    assert list(cells.values()) == texts


def test_reads_rows_spanning_chunk_boundaries():
    text_rows = [[str(i), "长" * (i % 7 * 999 + 1)] for i in range(300)]
    rows = xlsx.Workbook(build_workbook({"tab": build_text_rows(text_rows)})).rows(
        "tab"
    )
    assert [list(cells.values()) for _, cells, _ in rows] == text_rows


def test_prunes_columns_of_plain_rows_before_parsing(monkeypatch):
    parsed_chunks = []

    class RecordingParser(ElementTree.XMLParser):
        def feed(self, chunk):
            parsed_chunks.append(chunk)
            super().feed(chunk)

    text_rows = [[f"{row}&{column}" for column in range(40)] for row in range(500)]
    workbook = xlsx.Workbook(xlsx.serialize_workbook(map(xlsx.header_row, text_rows)))
    monkeypatch.setattr(ElementTree, "XMLParser", RecordingParser)
    assert [cells for _, cells, _ in workbook.rows("Sheet1", {3, 26})] == [
        {3: row[3], 26: row[26]} for row in text_rows
    ]
    assert b"".join(parsed_chunks).count(b"<c") < 5 * len(text_rows)


CELLS = [
    "<c/>",
    "<c><v>-1.50</v></c>",
    "<c><v></v></c>",
    '<c t="b"><v>0</v></c>',
    '<c t="inlineStr"><is><t></t></is></c>',
    '<c t="inlineStr"><is><t xml:space="preserve"> 黑&amp;白&lt;\n</t></is></c>',
    '<c t="inlineStr"><is><t>_x0001_&#65;</t></is></c>',
    '<c t="inlineStr"><is><t><![CDATA[<row><c><v>1</v></c><c/><c/><c/></row>]]></t></is></c>',
]


@deterministic_settings
@given(
    st.lists(st.lists(st.sampled_from(CELLS), max_size=5)), st.sets(st.integers(0, 3))
)
def test_column_projection_matches_full_read(rows, columns):
    workbook = xlsx.Workbook(
        xlsx.serialize_workbook(f"<row>{''.join(row)}</row>".encode() for row in rows)
    )
    expected = [
        (row_number, {col_idx: cells[col_idx] for col_idx in columns & set(cells)})
        for row_number, cells, _ in workbook.rows("Sheet1")
    ]
    assert [row[:2] for row in workbook.rows("Sheet1", columns)] == expected


@pytest.mark.parametrize("damage", [b"&", b"\x01", b"\xff", b"]]>", "￿".encode()])
def test_rejects_corruption_in_pruned_column(damage):
    valid_archive = zipfile.ZipFile(
        io.BytesIO(
            xlsx.serialize_workbook([b"<row><c><v>1</v></c><c><v>2222</v></c></row>"])
        )
    )
    corrupt_parts = {
        name: valid_archive.read(name).replace(b"2222", damage)
        for name in valid_archive.namelist()
    }
    with pytest.raises(xlsx.READ_ERRORS):
        list(xlsx.Workbook(build_zip(corrupt_parts)).rows("Sheet1", {0}))
