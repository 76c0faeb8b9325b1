"""Readers for the seller's manually maintained files: listing rules and fake orders (JSON), and the price workbook.

Unlike portal exports, these files must not be skipped when malformed, so the read fails instead.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.columns import named
from tillbook.operators.catalog import PRICE_WIDTH
from tillbook.schemas import INPUT_TABLES
from tillbook.sources import exports, workbooks


def read_listing_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read files that each contain one JSON object keyed by listing id into the `listing_rules` schema."""
    return _read_json_array(spark, path, "map<string,string>").toDF(
        *INPUT_TABLES["listing_rules"]
    )


def read_fake_orders(spark: SparkSession, path: str) -> DataFrame:
    """Read files that each contain one JSON array of order ids, and count the occurrences of each id."""
    order_ids = (
        _read_json_array(spark, path, "array<string>")
        .toDF("trade_id")
        .filter("trade_id IS NOT NULL")
    )
    return order_ids.groupBy("trade_id").agg(*named(times_listed="count(*)"))


def read_price_workbook(spark: SparkSession, path: str) -> DataFrame:
    """Read every sheet of one price workbook into the `price_rows` schema."""
    file_df = spark.read.load(path, "binaryFile").select("path", "content")
    return exports.price_rows(
        workbooks.fail_on_rejected(
            workbooks.unpack_by_position(file_df, PRICE_WIDTH), "path"
        )
    )


def _read_json_array(spark: SparkSession, path: str, schema: str) -> DataFrame:
    strip_bom_sql = r"trim(LEADING '\uFEFF' FROM value)"
    error_sql = f"raise_error(concat(_metadata.file_path, ': not a JSON {schema}'))"
    parse_sql = f"coalesce(from_json({strip_bom_sql}, '{schema}'), {error_sql})"
    return spark.read.text(path, wholetext=True).selectExpr(f"explode({parse_sql})")
