"""Read the Parquet tables in a corpus folder. Each table may have columns beyond those listed.

- `documents`: `doc_id`, `text`, `source`, and optionally `n_chars` (the text length)
- `benchmark`: `item_id`, `text`
- `labels` (optional): `doc_id` and `toxic` (0 or 1) for a subset of the documents
- `pages`: `page_id`, `url`, `html`
- `conversations`: `conv_id`, `turn`, `role`, `text`
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.sinks.folders import Folder


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    return Folder(spark, folder).exists(f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
