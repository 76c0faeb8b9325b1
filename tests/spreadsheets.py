"""Raw XML workbook builders and a naive reference reader, both independent of the package's implementation."""

import io
import re
import zipfile
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from xml.etree.ElementTree import fromstring
from xml.sax.saxutils import escape

from tests.support import read_table
from tillbook.sources.exports import BILL_AMOUNTS, get_feed_columns
from tillbook.vocabulary import EXPORT_HEADERS

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_SHEET_TEMPLATE = f"<worksheet {MAIN_XMLNS}><sheetData>{{}}</sheetData></worksheet>"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_zip(members: dict[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, member in members.items():
            archive.writestr(name, member)
    return buffer.getvalue()


def build_workbook(
    sheets: dict[str, str],
    shared_strings: str = "",
    styles: str = "",
    settings: str = "",
) -> bytes:
    """Build an XLSX workbook from each sheet's row XML. Worksheet parts are numbered in reverse sheet order."""
    part_numbers = dict(zip(sheets, range(len(sheets), 0, -1)))
    relationships = [
        (f"t{number}", "worksheet", f"/xl/worksheets/sheet{number}.xml")
        for number in part_numbers.values()
    ]
    relationships += [
        ("s", "sharedStrings", "texts.xml"),
        ("y", "styles", "styles.xml"),
    ]
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="t{number}"/>'
        for name, number in part_numbers.items()
    )
    return build_zip(
        {
            "_rels/.rels": _build_relationships_xml(
                [("w", "officeDocument", "xl/workbook.xml")]
            ),
            "xl/_rels/workbook.xml.rels": _build_relationships_xml(relationships),
            "xl/workbook.xml": f'<workbook {MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}">{settings}<sheets>{sheets_xml}</sheets></workbook>',
            "xl/texts.xml": f"<sst {MAIN_XMLNS}>{shared_strings}</sst>",
            "xl/styles.xml": f"<styleSheet {MAIN_XMLNS}>{styles}</styleSheet>",
            **{
                f"xl/worksheets/sheet{part_numbers[name]}.xml": _SHEET_TEMPLATE.format(
                    rows
                )
                for name, rows in sheets.items()
            },
        }
    )


def build_text_rows(rows: list, first: int = 1) -> str:
    """Build row XML with every value stored as an inline string."""
    return "".join(
        f'<row r="{row_number}">{"".join(map(_build_text_cell, row))}</row>'
        for row_number, row in enumerate(rows, start=first)
    )


def export(feed: str, rows: list[dict]) -> bytes:
    """Build an export workbook for `feed`, wrapped in a ZIP archive for bill feeds."""
    headers = EXPORT_HEADERS[feed]
    values = ([row.get(column) for column in headers] for row in rows)
    content = build_workbook({"data": build_text_rows([headers.values(), *values])})
    return build_zip({"bill.xlsx": content}) if feed in BILL_AMOUNTS else content


def read_tabs(content: bytes) -> dict[str, dict[int, dict[str, str | datetime]]]:
    """Return a sample workbook's non-empty cells by sheet, row number and column letter. Assumes styled cells are dates."""
    workbook = zipfile.ZipFile(io.BytesIO(content))
    shared_strings = (
        fromstring(workbook.read("xl/sharedStrings.xml"))
        if "xl/sharedStrings.xml" in workbook.namelist()
        else []
    )
    part_paths = {
        rel.get("Id"): rel.get("Target")
        for rel in fromstring(workbook.read("xl/_rels/workbook.xml.rels"))
    }
    sheets = {}
    for sheet in fromstring(workbook.read("xl/workbook.xml")).iterfind(".//{*}sheet"):
        rows = sheets[sheet.get("name")] = {}
        for cell in fromstring(
            workbook.read(
                "xl/" + part_paths[sheet.get(f"{{{_RELATIONSHIPS_NAMESPACE}}}id")]
            )
        ).iterfind(".//{*}c"):
            value_element = (
                shared_strings[int(cell.findtext("{*}v"))]
                if cell.get("t") == "s"
                else cell[-1]
            )
            if value := "".join(value_element.itertext()):
                column_letter, row_number = re.fullmatch(
                    r"(\D+)(\d+)", cell.get("r")
                ).groups()
                if cell.get("s"):
                    value = datetime(1899, 12, 30) + timedelta(
                        seconds=round(float(value) * 86400)
                    )
                rows.setdefault(int(row_number), {})[column_letter] = value
    return sheets


def reference_ingest(folder: str) -> tuple[list[tuple], dict[str, list[dict]]]:
    """Return the expected load log and typed rows per feed for the `export_files` table in `folder`."""
    load_log = []
    rows_by_feed = {feed: [] for feed in EXPORT_HEADERS}
    for file in read_table(folder, "export_files"):
        if file["feed"] in rows_by_feed:
            status, rows = _ingest_file(file["feed"], file["content"])
            load_log.append((file["export_id"], file["feed"], status, len(rows)))
            rows_by_feed[file["feed"]] += [
                {"export_id": file["export_id"], **row} for row in rows
            ]
    return load_log, rows_by_feed


def read_saved_price_rows(folder: str) -> list[dict]:
    """Return rows from the readable price workbooks in `folder`, with the `price_rows` table's columns plus source file fields."""
    rows = []
    for file in read_table(folder, "export_files"):
        if (
            file["feed"] == "price"
            and file["content"]
            and zipfile.is_zipfile(io.BytesIO(file["content"]))
        ):
            for sheet, cells_by_row in read_tabs(file["content"]).items():
                for row_number, cells in cells_by_row.items():
                    ordered_cells = [cells.get(letter) for letter in "ABCDEFGHIJK"]
                    rows.append(
                        file
                        | {
                            "sheet": sheet,
                            "row_idx": row_number - 1,
                            "cells": ordered_cells,
                        }
                    )
    return rows


def cast_value(value: str | datetime | None, data_type: str):
    try:
        if value is None or data_type == "string":
            return value and str(value)
        if data_type in ("date", "timestamp_ntz"):
            date_format = "%Y-%m-%d" if data_type == "date" else "%Y-%m-%d %H:%M:%S"
            timestamp = (
                value
                if isinstance(value, datetime)
                else datetime.strptime(value, date_format)
            )
            return timestamp.date() if data_type == "date" else timestamp
        return (
            int(Decimal(value))
            if data_type == "int"
            else Decimal(value).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        )
    except (ValueError, InvalidOperation):
        return None


def _ingest_file(feed: str, content: bytes | None) -> tuple[str, list[dict]]:
    if content is None:
        return "empty", []
    try:
        if feed in BILL_AMOUNTS:
            archive = zipfile.ZipFile(io.BytesIO(content))
            content = archive.read(archive.namelist()[0])
        sheet = next(iter(read_tabs(content).values()))
    except zipfile.BadZipFile:
        return "unreadable", []
    letters_by_header = {header: letter for letter, header in sheet.pop(1, {}).items()}
    if not set(EXPORT_HEADERS[feed].values()) <= set(letters_by_header):
        return "missing_header", []
    columns = [
        (name, letters_by_header[EXPORT_HEADERS[feed][name]], data_type)
        for name, data_type in get_feed_columns(feed).items()
    ]
    rows = [
        {
            "row_no": row_number,
            **{
                name: cast_value(cells.get(letter), data_type)
                for name, letter, data_type in columns
            },
        }
        for row_number, cells in sheet.items()
    ]
    return "landed" if rows else "empty", rows


def _build_relationships_xml(relationships: list[tuple[str, str, str]]) -> str:
    elements = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{elements}</Relationships>'


def _build_text_cell(value) -> str:
    return (
        "<c/>"
        if value is None
        else f'<c t="inlineStr"><is><t>{escape(str(value))}</t></is></c>'
    )
