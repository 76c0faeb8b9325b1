"""DataFrame helpers for adding result columns to documents while preserving their other columns."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillbook.llm.arrays import chunk_by_size
from tillbook.workspace import materialize_table

# Identifies a document even if its ID is null or duplicated. Keys sort by ID, with nulls last.
DOCUMENT_KEY = "named_struct('anonymous', doc_id IS NULL, 'doc_id', doc_id, 'text_hash', xxhash64(text))"

# Bytes of text a task processes at a time, small enough for its arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 20

# Maximum size of a broadcast hash table, and the estimated size of a row with a few numeric columns in it.
BROADCAST_BYTES = 100_000_000
_ESTIMATED_ROW_BYTES = 100


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with any column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def quote_columns(names: Iterable[str]) -> list[str]:
    """Backtick-quote column names so that `select` accepts dots and other special characters."""
    return ["`" + name.replace("`", "``") + "`" for name in names]


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add or replace one column per field of `struct_col`, evaluating it once even if a later filter reads it."""
    temp_col = unique_column_name(rows, "record")
    struct_df = rows.withColumn(temp_col, F.explode(F.array(struct_col)))
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {name: F.col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def with_arrow_columns(
    rows: DataFrame,
    compute: Callable[..., Mapping[str, Sequence]],
    input_cols: Sequence[str | Column],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by running `compute` in an Arrow UDF.

    `compute` takes one Arrow array per input column and returns the output columns by name. The first input must be
    text. Each call receives about `slice_bytes` of text, or a single longer text.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    @F.arrow_udf(output_schema)
    def compute_slices(*columns: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in slice_texts(columns[0], slice_bytes):
            values = compute(*(column[row_slice] for column in columns))
            arrays = [pa.array(values[field.name], field.type) for field in fields]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(chunks)

    return with_struct_fields(rows, compute_slices(*input_cols))


def slice_texts(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), slice_bytes)


def map_rows(
    rows: DataFrame, transform: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through `transform` in order, emitting the output in batches."""
    output_schema = StructType.fromDDL(schema)
    arrow_schema = pa.schema(to_arrow_type(output_schema))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches_read = batches_flushed = 0

        def iter_input_rows() -> Iterator[dict]:
            nonlocal batches_read
            for batch in batches:
                yield from batch.to_pylist()
                batches_read += 1

        buffer = []
        for row in transform(iter_input_rows()):
            buffer.append(row)
            if batches_read > batches_flushed:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, batches_flushed = [], batches_read
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return rows.mapInArrow(transform_batches, output_schema)


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a `transform` that filters rows or rewrites `text`, and return exactly the columns of `docs`."""
    passthrough_cols = [name for name in docs.columns if name.lower() != "text"]
    transformed_df = transform(
        docs.select(
            "doc_id",
            "text",
            F.struct(*quote_columns(passthrough_cols)).alias("original"),
        )
    )
    return transformed_df.select("original.*", "text").select(
        *quote_columns(docs.columns)
    )


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join `docs` with `findings`, which must have at most one row per `document`.

    Small findings are broadcast to avoid shuffling the text. Twice their JSON length is an upper bound on their size.
    """
    join_key = unique_column_name(docs, "document")
    size_expr = f"2 * octet_length(to_json(struct({', '.join(findings.drop('document').columns)})))"
    findings = materialize_lookup(findings, extra_bytes=size_expr).withColumnRenamed(
        "document", join_key
    )
    return (
        docs.drop(*findings.columns)
        .withColumn(join_key, F.expr(DOCUMENT_KEY))
        .join(findings, join_key, "left")
        .drop(join_key)
    )


def broadcast_if_small(stored: DataFrame, extra_bytes: int | str = 0) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its estimated size is within `BROADCAST_BYTES`.

    Assumes each row holds a few numbers plus at most `extra_bytes`, given as a constant or a per-row SQL expression.
    """
    (estimated_bytes,) = stored.selectExpr(
        f"nvl(sum({_ESTIMATED_ROW_BYTES} + {extra_bytes}), 0)"
    ).first()
    return F.broadcast(stored) if estimated_bytes <= BROADCAST_BYTES else stored


def materialize_lookup(rows: DataFrame, extra_bytes: int | str = 0) -> DataFrame:
    """Materialize `rows` for a join, with a broadcast hint if the result is small enough."""
    return broadcast_if_small(materialize_table(rows), extra_bytes)


def sql_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
