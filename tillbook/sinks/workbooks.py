"""Parallel writers for xlsx workbooks and small text files with human-readable file names.

Spark sorts the rows and casts values to strings; each task renders them as XML and streams one workbook at a time.
"""

import posixpath
import shutil
import tempfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain, count, groupby, takewhile
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import xlsx
from tillbook.functions.columns import derive_columns, named
from tillbook.operators.relational import with_row_number, union_all
from tillbook.sinks.files import TaskFolder
from tillbook.sinks.folders import Folder
from tillbook.tasks import get_fixed_partition_count, register_pickle_by_value
from tillbook.workspace import materialize, materialize_table

register_pickle_by_value(__name__, xlsx.__name__)

# Maximum data rows per sheet, excluding the header.
ROWS_PER_WORKBOOK = xlsx.SHEET_ROW_LIMIT - 1

# Above this row count, a sheet's XML may exceed the 2 GB limit for a non-ZIP64 entry.
_ZIP64_ROW_THRESHOLD = 250_000

_ROWS_PER_CHUNK = 200

_WRITTEN_FILES_SCHEMA = pa.schema(
    [("folder", pa.string()), ("part", pa.int64()), ("file", pa.string())]
)


def write_workbooks(
    df: DataFrame,
    folders_df: DataFrame,
    root: str,
    title: str,
    order_by: Sequence[str | Column],
    rows_per_workbook: int = ROWS_PER_WORKBOOK,
) -> DataFrame:
    """Write `<root>/<folder>/<title>.xlsx` for each `folder` in `folders_df`, with the matching rows of `df`.

    Every workbook has a header row, even without data. A report that is too long for one sheet is split into
    `<title>-2.xlsx` and so on. Files from a previous run are overwritten, and leftover parts are truncated to the
    header. Returns the `folder`, `part` and relative `file` name of each workbook.

    Only multi-part reports need row numbers; all other rows are shuffled once. Workbooks are assigned to tasks
    round-robin, largest first, to avoid skew.
    """
    if not 0 < rows_per_workbook <= ROWS_PER_WORKBOOK:
        raise ValueError(f"a sheet holds a header and at most {ROWS_PER_WORKBOOK} rows")
    columns = [(name, dtype) for name, dtype in df.dtypes if name != "folder"]
    with_placeholders_df = union_all(
        [derive_columns(df, _is_data="true"), folders_df.select("folder")]
    )
    counts_df = materialize_table(
        with_placeholders_df.groupBy("folder").agg(*named(_rows="count(_is_data)"))
    )
    assigned_df = derive_columns(
        with_placeholders_df.join(
            counts_df.filter(f"_rows <= {rows_per_workbook}"), "folder"
        ),
        _part="1L",
        _line="0L",
    )
    oversized_df = counts_df.filter(f"_rows > {rows_per_workbook}")
    if not oversized_df.isEmpty():
        numbered_df = with_row_number(
            df.join(oversized_df, "folder"), "folder", order_by, "_line"
        )
        multipart_df = derive_columns(
            numbered_df,
            _part=f"(_line - 1) div {rows_per_workbook} + 1",
            _is_data="true",
        )
        assigned_df = union_all([assigned_df, multipart_df])
    parts_df = derive_columns(
        counts_df,
        _part=f"explode(sequence(1L, greatest(_rows - 1, 0) div {rows_per_workbook} + 1))",
    )
    rank_expr = (
        f"row_number() OVER (ORDER BY _part * {rows_per_workbook} - _rows, folder) - 1"
    )
    ranked_parts_df = materialize_table(
        parts_df.select("folder", "_part", *named(_turn=rank_expr))
    )
    num_partitions = max(
        1, min(ranked_parts_df.count(), 2 * get_fixed_partition_count(df.sparkSession))
    )
    cell_types = {f"_cell{i}": dtype for i, (_, dtype) in enumerate(columns)}
    cast_exprs = {
        cell: f"string(int(`{name}`))" if dtype == "boolean" else f"string(`{name}`)"
        for cell, (name, dtype) in zip(cell_types, columns)
    }
    # Pack the workbook rank and row number into a single sort key, which is enough to order the numbered rows.
    formatted_df = (
        assigned_df.join(ranked_parts_df, ["folder", "_part"])
        .repartitionById(num_partitions, "_turn")
        .sortWithinPartitions(F.expr("shiftleft(bigint(_turn), 40) + _line"), *order_by)
        .select("folder", "_part", "_rows", "_turn", "_is_data", *named(**cast_exprs))
    )
    header = xlsx.header_row(name for name, _ in columns)
    uri = Folder(df.sparkSession, root).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = TaskFolder(uri)
        written_files = []
        for (folder, part, row_count), chunks in groupby(
            _render_row_chunks(batches, cell_types), itemgetter(0, 1, 2)
        ):
            written_files.append(
                {
                    "folder": folder,
                    "part": part,
                    "file": _get_part_file_name(f"{folder}/{title}", part),
                }
            )
            row_xml = chain([header], map(itemgetter(3), chunks))
            _write_workbook(
                target,
                written_files[-1]["file"],
                row_xml,
                large=row_count > _ZIP64_ROW_THRESHOLD,
            )
            if part * rows_per_workbook >= row_count:
                for stale_file in _iter_existing_parts(
                    target, f"{folder}/{title}", part + 1
                ):
                    target.write(stale_file, xlsx.serialize_workbook([header]))
        yield pa.RecordBatch.from_pylist(written_files, _WRITTEN_FILES_SCHEMA)

    return materialize(
        formatted_df.mapInArrow(
            write_partition, "folder string, part bigint, file string"
        )
    )


def read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `file` name and `location` of the workbook at `path` and of any subsequent parts."""
    root, name = posixpath.split(path)
    names = list(
        _iter_existing_parts(
            TaskFolder(Folder(spark, root or ".").uri), name.removesuffix(".xlsx"), 1
        )
    )
    if not names:
        raise FileNotFoundError(f"there is no workbook {path}")
    return with_location(
        spark.createDataFrame(pa.table({"file": names})).repartition(len(names)),
        root or ".",
    )


def write_texts(df: DataFrame, root: str) -> DataFrame:
    """Write each row's `text` as UTF-8 to its `file` under `root`, overwriting existing files. Returns the file names."""
    uri = Folder(df.sparkSession, root).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = TaskFolder(uri)
        for batch in batches:
            for row in batch.to_pylist():
                target.write(row["file"], row["text"].encode())
            yield batch.select(["file"])

    return materialize(
        df.select("file", "text").mapInArrow(write_partition, "file string")
    )


def with_location(files_df: DataFrame, root: str) -> DataFrame:
    """Add a `location` column with the URI of `root`, which tasks use to resolve each row's `file`."""
    return files_df.withColumn(
        "location", F.lit(Folder(files_df.sparkSession, root).uri)
    )


def _render_row_chunks(
    batches: Iterator[pa.RecordBatch], cell_types: Mapping[str, str]
) -> Iterator[tuple[str, int, int, bytes]]:
    """Yield `(folder, part, report row count, XML)` tuples, each with a chunk of rows from a single workbook."""
    for batch in batches:
        cells = (
            _render_cells(batch[cell], dtype) for cell, dtype in cell_types.items()
        )
        rows = _concat(pc.if_else(batch["_is_data"], "<row>", None), *cells, "</row>")
        row_xml = rows.cast(pa.binary()).to_numpy(zero_copy_only=False)
        run_ends = pc.run_end_encode(batch["_turn"]).run_ends.to_pylist()
        for start, end in zip([0, *run_ends], run_ends):
            workbook_key = [
                batch[name][start].as_py() for name in ("folder", "_part", "_rows")
            ]
            for offset in range(start, end, _ROWS_PER_CHUNK):
                yield *workbook_key, b"".join(
                    filter(None, row_xml[offset : min(offset + _ROWS_PER_CHUNK, end)])
                )


def _write_workbook(
    target: TaskFolder, name: str, row_xml: Iterable[bytes], large: bool
) -> None:
    """Write a workbook via a local temp file, since updating zip entry sizes needs seeks that shared storage may lack."""
    with tempfile.TemporaryFile() as temp_file:
        xlsx.write_workbook(temp_file, row_xml, large)
        temp_file.seek(0)
        with target.creating(name) as stream:
            shutil.copyfileobj(temp_file, stream)


def _iter_existing_parts(
    target: TaskFolder, stem: str, first_part: int
) -> Iterator[str]:
    """Iterate over a report's workbook file names, from `first_part` until one is missing."""
    return takewhile(
        target.exists, (_get_part_file_name(stem, part) for part in count(first_part))
    )


def _get_part_file_name(stem: str, part: int) -> str:
    return f"{stem}.xlsx" if part == 1 else f"{stem}-{part}.xlsx"


def _render_cells(values: pa.Array, dtype: str) -> pa.Array:
    """Render a column as cell XML: amounts and counts as numbers, flags as booleans, and the rest (including IDs) as text."""
    values = values.cast(pa.string())
    if dtype == "boolean":
        cells = _concat('<c t="b"><v>', values, "</v></c>")
    elif dtype.startswith(("decimal", "int", "bigint", "double")):
        cells = _concat("<c><v>", values, "</v></c>")
    else:
        is_trimmed = pc.equal(pc.ascii_trim(values, " \t\n"), values)
        for char, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
            values = pc.replace_substring(values, char, entity)
        opening_tags = pc.if_else(
            is_trimmed,
            '<c t="inlineStr"><is><t>',
            '<c t="inlineStr"><is><t xml:space="preserve">',
        )
        cells = _concat(opening_tags, values, "</t></is></c>")
    return cells.fill_null("<c/>")


def _concat(*values: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(*values, "")
