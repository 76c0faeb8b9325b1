"""Test helpers for building small tables, running reference SQL and comparing results."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from operator import attrgetter
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillbook.queries.definitions import build_statement
from tillbook.queries.index import get_named_queries
from tillbook.schemas import CENTS, INPUT_TABLES, MONEY, to_ddl
from tillbook.tasks import inherit_job_context

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
    MONEY: pa.decimal128(18, 4),
    CENTS: pa.decimal128(18, 2),
}
_STRING_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    MONEY: Decimal,
    CENTS: Decimal,
}


def create_arrow_table(
    schema: Mapping[str, str] | str, rows: Iterable[tuple | dict]
) -> pa.Table:
    """Build an Arrow table from tuples or dicts.

    `schema` is a column-to-type mapping or an input table name. Decimals may be given as numbers
    or strings, and dates and timestamps as ISO strings.
    """
    schema = INPUT_TABLES[schema] if isinstance(schema, str) else schema
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]

    def parse_column(name: str, data_type: str) -> list:
        raw_values = [record.get(name) for record in records]
        return [
            (
                value
                if value is None or data_type not in _STRING_PARSERS
                else _STRING_PARSERS[data_type](str(value))
            )
            for value in raw_values
        ]

    return pa.table(
        {
            name: pa.array(parse_column(name, data_type), _ARROW_TYPES[data_type])
            for name, data_type in schema.items()
        }
    )


def create_df(
    spark: SparkSession, schema: Mapping[str, str] | str, rows: Iterable[tuple | dict]
) -> DataFrame:
    schema_ddl = to_ddl(INPUT_TABLES[schema] if isinstance(schema, str) else schema)
    return spark.createDataFrame(create_arrow_table(schema, rows), schema_ddl)


def write_tables(folder: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write all input tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def list_data_files(folders: Iterable[str]) -> list[Path]:
    """List the data files in a stored table's directories, in write order."""
    return [
        file
        for folder in folders
        for file in sorted(Path(folder.removeprefix("file:")).glob("part-*"))
    ]


def create_duckdb_connection(
    folder: str, **overrides: pa.Table
) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.register(
            name,
            (
                overrides[name]
                if name in overrides
                else pq.read_table(f"{folder}/{name}.parquet")
            ),
        )
    return connection


def run_reference_sql(name: str, folder: str, **overrides: pa.Table) -> pa.Table:
    """Run a SQL definition in DuckDB against the tables in `folder`, substituting any given in `overrides`."""
    return (
        create_duckdb_connection(folder, **overrides)
        .sql(build_statement(name))
        .to_arrow_table()
    )


def get_reference_rows(
    name: str, folder: str, **overrides: pa.Table
) -> list[SimpleNamespace]:
    return to_records(run_reference_sql(name, folder, **overrides))


def to_records(table: pa.Table) -> list[SimpleNamespace]:
    return [SimpleNamespace(**row) for row in table.to_pylist()]


def group_rows(rows: Iterable[SimpleNamespace], *keys: str) -> dict:
    """Group rows by `keys`. Looking up a missing group returns an empty list."""
    groups = defaultdict(list)
    for row in rows:
        groups[attrgetter(*keys)(row)].append(row)
    return groups


def to_sorted_tuples(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Convert a result to a sorted list of tuples. Floating-point values are ignored when sorting."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = result.to_pylist()
    rows = (tuple(row.values() if isinstance(row, dict) else row) for row in result)
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_rows_equal(actual, expected) -> None:
    """Assert that the rows are equal, ignoring order. Floats are compared approximately, other values exactly."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row))
    assert len(actual) == len(expected)


def make_decimal_row(*values) -> tuple:
    """Build an expected row, converting floats to exact decimals."""
    return tuple(
        Decimal(str(value)) if isinstance(value, float) else value for value in values
    )


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run `job` and return the number of shuffle bytes it writes."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - bytes_before


def submit_queries(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, Future]:
    """Run named queries concurrently. Each future resolves to an Arrow table."""

    def run_query(name: str) -> pa.Table:
        return get_named_queries()[name](spark, folder).toArrow()

    return submit_jobs(spark, {name: partial(run_query, name) for name in names})


def submit_jobs(
    spark: SparkSession, jobs: Mapping[Hashable, Callable]
) -> dict[Hashable, Future]:
    """Run jobs concurrently in a small thread pool, since no single job saturates the cores."""
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(inherit_job_context(spark, job))
            for name, job in jobs.items()
        }


def get_selected_params(request: pytest.FixtureRequest, parameter: str) -> list[str]:
    """Return the distinct values of `parameter` across the selected tests in the requesting module."""
    items = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    return list(
        dict.fromkeys(
            item.callspec.params[parameter]
            for item in items
            if parameter in item.callspec.params
        )
    )


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def _sort_key(value):
    if value is None or isinstance(value, float):
        return (0, 0)
    return (1, repr(value) if isinstance(value, list) else value)
