"""Low-level xlsx reading and writing: the zip and XML handling that must run within a single task.

Spark handles casting cells, rendering rows and distributing files across the cluster, in
`sources.workbooks` and `sinks.workbooks`. This module is shipped to the executors with the tasks that use it,
so it imports nothing from the package.
"""

import codecs
import io
import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Collection, Iterable, Iterator
from datetime import datetime, timedelta
from functools import cache, partial
from typing import BinaryIO
from xml.etree import ElementTree
from xml.sax.saxutils import escape

SHEET_ROW_LIMIT = 1_048_576

# Errors raised by truncated, corrupt, encrypted or non-xlsx files. Files are read from memory, so none is transient.
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    OSError,
    EOFError,
    OverflowError,
    RuntimeError,
)
READ_ERRORS = (*_ZIP_ERRORS, ElementTree.ParseError, LookupError, ValueError)

# IDs of the built-in date and time number formats, including the East Asian ones.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPE_PATTERN = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
_LITERAL_ESCAPE_PATTERN = re.compile(rb"_(x[0-9A-Fa-f]{4})")
_ILLEGAL_XML_CHARS = [
    chr(code).encode() for code in (*range(0x09), *range(0x0B, 0x20), 0xFFFE, 0xFFFF)
]
_XML_SAFE_BYTES = bytes(set(range(256)) - set(b"".join(_ILLEGAL_XML_CHARS)))

_CHUNK_BYTES = 16_384
_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN_NS = f"{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats"
_SHEET_START_TAGS = f'<worksheet xmlns="{_MAIN_NS}"><sheetData>'.encode()

# Matches what follows `<c` in a cell written by this package. Every match is well-formed XML.
_PLAIN_CHARACTER = r"[\t\n -%'-;=?-\xff]"
_PLAIN_CELL = (
    f'/>|><v>{_PLAIN_CHARACTER}*</v></c>| t="inlineStr"><is><t>{_PLAIN_CHARACTER}*</t></is></c>| t="b"><v>[01]</v></c>'
    f'| t="inlineStr"><is><t(?: xml:space="preserve">|>(?={_PLAIN_CHARACTER}*&))'
    f"(?:{_PLAIN_CHARACTER}|&(?:amp|lt|gt);)*</t></is></c>"
)
_NON_EMPTY_LOOKAHEAD = "(?=[^/]*>[^<])"

# (1-based row number, raw cell values, timestamps of date-formatted cells). Both dicts are keyed by 0-based column.
SheetRow = tuple[int, dict[int, str], dict[int, str]]


class Workbook:
    """Reader for an xlsx file. `tabs` maps each sheet name to its zip entry, in display order."""

    def __init__(self, content: bytes | BinaryIO):
        self._zip = zipfile.ZipFile(
            io.BytesIO(content) if isinstance(content, (bytes, bytearray)) else content
        )
        workbook_path = {rel_type: path for _, rel_type, path in self._relations("")}[
            "officeDocument"
        ]
        relationships = self._relations(workbook_path)
        paths_by_id = {rel_id: path for rel_id, _, path in relationships}
        paths_by_type = {rel_type: path for _, rel_type, path in relationships}
        root = self._xml(workbook_path)
        self.tabs = {
            sheet.get("name"): self._zip.getinfo(
                paths_by_id[_strip_namespaces(sheet.attrib)["id"]]
            )
            for sheet in root.iterfind("{*}sheets/{*}sheet")
        }
        if not self.tabs:
            raise ValueError("the workbook has no tabs")
        uses_1904_epoch = any(
            props.get("date1904") in ("1", "true")
            for props in root.iterfind("{*}workbookPr")
        )
        self._epoch = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )
        self._strings = [
            _extract_text(element)
            for element in self._xml(paths_by_type.get("sharedStrings"))
        ]
        self._date_styles = _date_styles(self._xml(paths_by_type.get("styles")))
        self._position = cache(_position)

    @classmethod
    def from_zip(cls, content: bytes) -> "Workbook":
        """Open the single workbook in a zip archive, regardless of its file name."""
        archive = zipfile.ZipFile(io.BytesIO(content))
        workbooks = [
            member
            for member in archive.infolist()
            if archive.open(member).read(4) == b"PK\x03\x04"
        ]
        if len(workbooks) != 1:
            raise ValueError(f"the zip holds {len(workbooks)} workbooks")
        return cls(archive.read(workbooks[0]))

    def rows(
        self, sheet_name: str, columns: Collection[int] | None = None
    ) -> Iterator[SheetRow]:
        """Yield each row that has any non-empty cell, populating only the requested `columns`."""
        row_number = 0
        for row in self._row_elements(sheet_name, columns):
            row_number = int(row.get("r", row_number + 1))
            if not 0 < row_number <= SHEET_ROW_LIMIT:
                raise ValueError(f"no sheet has a row {row_number}")
            cells, timestamps, column = {}, {}, -1
            for cell in row:
                address = cell.get("r")
                column = (
                    self._position(address.rstrip("0123456789"))
                    if address
                    else column + 1
                )
                if (columns is None or column in columns) and (
                    text := self._stored(cell)
                ):
                    cells[column], cell_type = text, cell.get("t", "n")
                    if cell_type == "d" or (
                        cell_type == "n" and cell.get("s", "0") in self._date_styles
                    ):
                        timestamps[column] = self._moment(text, cell_type)
            if cells or any(map(self._stored, row)):
                yield row_number, cells, timestamps

    def _row_elements(
        self, sheet_name: str, columns: Collection[int] | None
    ) -> Iterator[ElementTree.Element]:
        """Parse a sheet incrementally, yielding completed row elements and releasing them to limit memory use."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self._zip.open(self.tabs[sheet_name]) as sheet:
            can_prune = columns is not None and sheet.peek(
                len(_SHEET_START_TAGS)
            ).startswith(_SHEET_START_TAGS)
            for chunk in (
                _prune_columns(sheet, columns)
                if can_prune
                else iter(partial(sheet.read, _CHUNK_BYTES), b"")
            ):
                parser.feed(chunk)
                for sheet_data in document.iterfind("*/{*}sheetData"):
                    yield from sheet_data[:-1]
                    del sheet_data[:-1]
        parser.close()
        yield from document.iterfind("*/{*}sheetData/*")

    def _stored(self, cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t")
        namespace = cell.tag[:-1]
        if cell_type == "inlineStr":
            return _extract_text(cell.find(namespace + "is"))
        value = cell.findtext(namespace + "v")
        if value and cell_type == "s":
            return self._strings[int(value)]
        if value and cell_type == "b":
            return "TRUE" if value in ("1", "true") else "FALSE"
        return value

    def _moment(self, text: str, cell_type: str) -> str | None:
        """Return a date cell as a timestamp string rounded to the second, or None if invalid or out of range."""
        try:
            timestamp = (
                datetime.fromisoformat(text)
                if cell_type == "d"
                else self._epoch + timedelta(float(text))
            )
            return (timestamp.replace(tzinfo=None) + timedelta(seconds=0.5)).isoformat(
                " ", "seconds"
            )
        except (ValueError, OverflowError):
            return None

    def _xml(self, part_path: str | None) -> ElementTree.Element:
        return ElementTree.fromstring(
            self._zip.read(part_path) if part_path else b"<absent/>"
        )

    def _relations(self, part_path: str) -> list[tuple[str, str, str]]:
        """Return the ID, type and target path of each relationship of the part at `part_path`."""
        folder, name = posixpath.split(part_path)
        relationships = []
        for rel in self._xml(posixpath.join(folder, "_rels", f"{name}.rels")):
            target = posixpath.normpath(
                posixpath.join("/", folder, rel.attrib["Target"])
            )
            relationships.append(
                (
                    rel.attrib["Id"],
                    posixpath.basename(rel.attrib["Type"]),
                    target.lstrip("/"),
                )
            )
        return relationships


def header_row(texts: Iterable[str]) -> bytes:
    """Render `texts` as a `<row>` of inline string cells."""
    cells = "".join(
        f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>' for text in texts
    )
    return f"<row>{cells}</row>".encode()


def serialize_workbook(row_xml: Iterable[bytes], force_zip64: bool = False) -> bytes:
    """Serialize rendered `<row>` elements as a single-sheet workbook. The output bytes are deterministic."""
    buffer = io.BytesIO()
    write_workbook(buffer, row_xml, force_zip64)
    return buffer.getvalue()


def write_workbook(
    content: BinaryIO, row_xml: Iterable[bytes], force_zip64: bool = False
) -> None:
    """Stream rendered `<row>` elements to a seekable file as a single-sheet workbook.

    Set `force_zip64` to store the sheet in ZIP64 format, which allows it to exceed 2 GB.
    """
    parts = {
        "[Content_Types].xml": (
            f'<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">'
            f'<Default Extension="rels" ContentType="{_CONTENT_TYPE_PREFIX}-package.relationships+xml"/>'
            '<Override PartName="/xl/workbook.xml"'
            f' ContentType="{_CONTENT_TYPE_PREFIX}-officedocument.spreadsheetml.sheet.main+xml"/>'
            '<Override PartName="/xl/worksheets/sheet1.xml"'
            f' ContentType="{_CONTENT_TYPE_PREFIX}-officedocument.spreadsheetml.worksheet+xml"/></Types>'
        ),
        "_rels/.rels": _build_relationships_xml("officeDocument", "xl/workbook.xml"),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            "worksheet", "worksheets/sheet1.xml"
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
            '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
        ),
    }
    with zipfile.ZipFile(
        content, "w", zipfile.ZIP_DEFLATED, compresslevel=1
    ) as workbook:
        for name, xml in parts.items():
            with workbook.open(name, "w") as part:
                part.write(xml.encode())
        entry = workbook.open("xl/worksheets/sheet1.xml", "w", force_zip64=force_zip64)
        with io.BufferedWriter(entry, _CHUNK_BYTES) as sheet:
            sheet.write(_SHEET_START_TAGS)
            sheet.writelines(map(_escape_illegal_chars, row_xml))
            sheet.write(b"</sheetData></worksheet>")


def _escape_illegal_chars(xml: bytes) -> bytes:
    """Encode illegal XML characters as `_xHHHH_`, and escape any literal text that resembles such a sequence."""
    xml, unsafe_bytes = _LITERAL_ESCAPE_PATTERN.sub(rb"_x005F_\1", xml), xml.translate(
        None, _XML_SAFE_BYTES
    )
    for character in _ILLEGAL_XML_CHARS:
        if character in unsafe_bytes:
            xml = xml.replace(character, b"_x%04X_" % ord(character.decode()))
    return xml


def _prune_columns(sheet: BinaryIO, columns: Collection[int]) -> Iterator[bytes]:
    """Yield chunks of sheet XML, pruning rows of `_PLAIN_CELL` cells to the requested `columns` to reduce parsing.

    The first cell is always kept so the row is still detected as non-empty. Other rows pass through unchanged, as does
    everything after a comment, a CDATA section or an illegal XML character.
    """
    row_regex = f"<row><c{_NON_EMPTY_LOOKAHEAD}({_PLAIN_CELL})"
    pruned_row = "<row><c%b"
    prev_column = 0
    cell_regex = f"(?:<c(?:{_PLAIN_CELL}))"
    for column in sorted(set(columns) - {0}):
        row_regex += f"{cell_regex}{{{column - prev_column - 1}}}<c({_PLAIN_CELL})"
        pruned_row = f'{pruned_row}<c r="{_get_column_letters(column)}"%b'
        prev_column = column
    pattern = re.compile(f"{row_regex}{cell_regex}*</row>".encode())
    template = f"{pruned_row}</row>".encode()
    decoder, text, can_prune = codecs.getincrementaldecoder("utf-8")(), "", True
    while chunk := sheet.read(8 * _CHUNK_BYTES):
        text = text[-1:] + decoder.decode(chunk)
        can_prune = can_prune and not any(marker in text for marker in ("<!", "￾", "￿"))
        yield (
            pattern.sub(lambda match: template % match.groups(), chunk)
            if can_prune
            else chunk
        )


def _build_relationships_xml(rel_type: str, target: str) -> str:
    rel_xml = f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
    return f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">{rel_xml}</Relationships>'


def _strip_namespaces(attributes: dict[str, str]) -> dict[str, str]:
    return {name.rpartition("}")[2]: value for name, value in attributes.items()}


def _position(letters: str) -> int:
    return (
        sum(
            (ord(letter) - 64) * 26**exponent
            for exponent, letter in enumerate(reversed(letters))
        )
        - 1
    )


def _get_column_letters(index: int) -> str:
    return (_get_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        65 + index % 26
    )


def _extract_text(element: ElementTree.Element | None) -> str:
    """Return the text of a string cell, concatenating rich text runs and skipping phonetic hints."""
    if element is None:
        return ""
    namespace = element.tag[:-2]
    text = "".join(
        [
            run.findtext(namespace + "t", "")
            for run in (element, *element.findall(namespace + "r"))
        ]
    )
    return (
        _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _date_styles(styles: ElementTree.Element) -> set[str]:
    """Return the indices of the cell styles that use a date or time format."""
    is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_code = _FORMAT_LITERAL_PATTERN.sub(
            "", custom_format.get("formatCode", "")
        )
        is_date[int(custom_format.attrib["numFmtId"])] = bool(
            re.search("[ymdhs]", format_code, re.IGNORECASE)
        )
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(style_index)
        for style_index, format_id in enumerate(format_ids)
        if is_date.get(format_id)
    }
