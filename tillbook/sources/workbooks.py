"""Read xlsx workbooks in parallel. Tasks parse the files, and Spark expressions cast the cells.

An invalid file produces a log row describing the error instead of failing the job. A file passed as `content` is
fully parsed before any rows are emitted, so a truncated file adds no data. A file passed by `location` is streamed
without buffering, so it may be rejected after some rows were emitted: use `fail_on_rejected` for those files.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing
from functools import partial
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from tillbook import xlsx
from tillbook.functions.columns import named
from tillbook.functions.money import parse_amount, parse_count
from tillbook.functions.times import parse_date, parse_timestamp
from tillbook.sinks.files import TaskFolder
from tillbook.tasks import register_pickle_by_value

register_pickle_by_value(__name__, xlsx.__name__)

LANDED = "landed"
EMPTY = "empty"
UNREADABLE = "unreadable"
MISSING_HEADER = "missing_header"
IS_REJECTED = f"status IN ('{UNREADABLE}', '{MISSING_HEADER}')"
IS_LOG_ROW = "status IS NOT NULL"
IS_DATA_ROW = "status IS NULL"

_BATCH_ROWS = 10_000
_LOG_FIELDS = [
    ("status", pa.string()),
    ("problem", pa.string()),
    ("row_count", pa.int64()),
]
_DATA_FIELDS = [
    ("sheet", pa.string()),
    ("row_no", pa.int32()),
    ("cells", pa.list_(pa.string())),
    ("moments", pa.list_(pa.string())),
]

# Yields a tuple of `_DATA_FIELDS` for each row of an open workbook.
_Extractor = Callable[[xlsx.Workbook, dict], Iterator[tuple]]


class _MissingHeaders(Exception):
    pass


def unpack_by_header(
    files_df: DataFrame, layout: str, headers: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the data rows of each file's first sheet, plus one log row per file.

    `files_df` has either `content` and optionally `zipped`, or a `location` and `file` name. File metadata columns
    are preserved. The `layout` column selects the file's entry in `headers`, which determines the order of `cells`.
    """
    return _unpack(files_df, partial(_rows_by_header, layout, headers))


def unpack_by_position(files_df: DataFrame, width: int) -> DataFrame:
    """Return the first `width` cells of each non-empty row in every sheet, plus one log row per file."""
    return _unpack(files_df, partial(_rows_by_position, width))


def get_load_log(unpacked_df: DataFrame) -> DataFrame:
    """Return one row per file with its `status`, `problem` (if rejected) and `row_count`."""
    return unpacked_df.where(IS_LOG_ROW).drop(*dict(_DATA_FIELDS))


def fail_on_rejected(unpacked_df: DataFrame, file_column: str) -> DataFrame:
    """Pass rows through unchanged, but fail the job with the file name and error if a file was rejected."""
    return unpacked_df.where(
        f"if({IS_REJECTED}, raise_error(concat({file_column}, ': ', problem)), true)"
    )


def cast_rows(
    unpacked_df: DataFrame, columns: Mapping[str, str], *passthrough_columns: str
) -> DataFrame:
    """Cast the cells of each data row to `columns`, a mapping of name to type. Invalid values become null."""
    cell_exprs = {
        name: cast_cell_sql(position, dtype)
        for position, (name, dtype) in enumerate(columns.items())
    }
    return unpacked_df.where(IS_DATA_ROW).select(
        *passthrough_columns, *named(**cell_exprs)
    )


def cast_cell_sql(position: int | str, dtype: str) -> str:
    """Return SQL that casts the cell at `position` of an unpacked row to `dtype`."""
    datetime_sql = f"get(moments, {position})"
    if dtype == "date":
        datetime_sql = f"left({datetime_sql}, 10)"
    return cast_text_sql(f"coalesce({datetime_sql}, get(cells, {position}))", dtype)


def cast_text_sql(text: str, dtype: str) -> str:
    """Return SQL that casts the exported `text` to `dtype`. Invalid values become null."""
    if dtype.startswith("decimal"):
        return parse_amount(text, dtype)
    if dtype in ("boolean", "bigint"):
        return f"try_cast({text} AS {dtype})"
    return {
        "string": text,
        "int": parse_count(text),
        "timestamp_ntz": parse_timestamp(text),
        "date": parse_date(text),
    }[dtype]


def _unpack(files_df: DataFrame, extractor: _Extractor) -> DataFrame:
    metadata_schema = to_arrow_schema(
        files_df.drop("content", "zipped", "location").schema
    )
    schema = pa.schema([*metadata_schema, *_LOG_FIELDS, *_DATA_FIELDS])

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (
            batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)
        ):
            for rows in _unpack_file(file.to_pylist()[0], extractor):
                metadata_arrays = [
                    pa.repeat(file[name][0], len(rows))
                    for name in metadata_schema.names
                ]
                parsed_arrays = [
                    (
                        rows[name]
                        if name in rows.schema.names
                        else pa.nulls(len(rows), dtype)
                    )
                    for name, dtype in (*_LOG_FIELDS, *_DATA_FIELDS)
                ]
                yield pa.record_batch([*metadata_arrays, *parsed_arrays], schema=schema)

    return files_df.mapInArrow(
        unpack_batches, from_arrow_schema(schema, prefer_timestamp_ntz=True)
    )


def _unpack_file(file: dict, extractor: _Extractor) -> Iterator[pa.RecordBatch]:
    """Yield the file's data rows, then its log row. Rows from `content` are buffered until parsing succeeds."""
    if "content" not in file:
        with TaskFolder(file["location"]).open_seekable(file["file"]) as content:
            yield from _parse_workbook(content, file, extractor)
    elif file["content"] is None:
        yield _build_log_row(EMPTY)
    else:
        *batches, log_row = _parse_workbook(file["content"], file, extractor)
        if log_row["status"][0].as_py() == LANDED:
            yield from batches
        yield log_row


def _parse_workbook(
    content: bytes | BinaryIO, file: dict, extractor: _Extractor
) -> Iterator[pa.RecordBatch]:
    row_count = 0
    try:
        rows = extractor(
            (xlsx.Workbook.from_zip if file.get("zipped") else xlsx.Workbook)(content),
            file,
        )
        while chunk := list(islice(rows, _BATCH_ROWS)):
            row_count += len(chunk)
            yield pa.record_batch(list(zip(*chunk)), schema=pa.schema(_DATA_FIELDS))
    except _MissingHeaders as header_error:
        yield _build_log_row(MISSING_HEADER, str(header_error))
    except xlsx.READ_ERRORS as error:
        yield _build_log_row(UNREADABLE, f"{type(error).__name__}: {error}")
    else:
        yield _build_log_row(LANDED if row_count else EMPTY, row_count=row_count)


def _build_log_row(
    status: str, error_message: str | None = None, row_count: int = 0
) -> pa.RecordBatch:
    return pa.record_batch(
        [[status], [error_message], [row_count]], schema=pa.schema(_LOG_FIELDS)
    )


def _rows_by_header(
    layout: str, headers: Mapping[str, Sequence[str]], book: xlsx.Workbook, file: dict
) -> Iterator[tuple]:
    sheet = next(iter(book.tabs))
    required_headers = headers[file[layout]]
    with closing(book.rows(sheet)) as rows:
        row_no, first_row, _ = next(rows, (1, {}, {}))
        positions = (
            {name: column for column, name in sorted(first_row.items(), reverse=True)}
            if row_no == 1
            else {}
        )
        if missing := [
            header for header in required_headers if header not in positions
        ]:
            raise _MissingHeaders(
                f"row 1 lacks {', '.join(missing)}; {sum(1 for _ in rows)} further rows left out"
            )
    columns = [positions[header] for header in required_headers]
    for row_no, cells, datetimes in book.rows(sheet, set(columns)):
        if row_no > 1:
            yield None, row_no, list(map(cells.get, columns)), (
                list(map(datetimes.get, columns)) if datetimes else None
            )


def _rows_by_position(width: int, book: xlsx.Workbook, file: dict) -> Iterator[tuple]:
    for sheet in book.tabs:
        for row_no, cells, _ in book.rows(sheet, range(width)):
            yield sheet, row_no, list(map(cells.get, range(width))), None
