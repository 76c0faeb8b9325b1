"""Helpers for building small synthetic test corpora."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "one",
    "Two words",
    "\x00 \x01\n\n",
    "😀 É é\u00a0x\u2028y \ufeffz İ K",
]


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential `doc_id` values starting at 0."""
    return table(spark, "doc_id bigint, text string", enumerate(texts))


def collect_sorted(df: DataFrame, sort_key: str = "doc_id") -> list[dict]:
    return sorted(
        df.toArrow().to_pylist(),
        key=lambda row: (row[sort_key] is None, row[sort_key] or 0),
    )


def generate_words(n_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: int) -> str:
    return " ".join(generate_words(n_words, seed))


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER_ASCII)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")
