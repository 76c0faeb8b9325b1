"""Readers for the ingested input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.schemas import INPUT_TABLES, to_ddl

# Maximum files per micro-batch, so that little work is lost if a query stops while processing a backlog.
FILES_PER_BATCH = 200


class Feeds:
    """Look up input tables by name, using the supplied DataFrames or falling back to `<folder>/<name>.parquet`.

    Tables are loaded lazily. An empty table is valid, but a missing one is an error unless it is
    declared with `without`, so that a mistyped path is not mistaken for a month with no activity.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame
    ):
        self.spark = spark
        self.folder = folder
        self._tables = tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.folder is None:
                raise KeyError(
                    f"no table {name} was given, and there is no folder to read it from"
                )
            reader = self.spark.read.schema(to_ddl(INPUT_TABLES[name]))
            self._tables[name] = reader.parquet(f"{self.folder}/{name}.parquet")
        return self._tables[name]

    def replacing(self, **tables: DataFrame) -> Feeds:
        """Return a copy with the given tables overridden."""
        return Feeds(self.spark, self.folder, **(self._tables | tables))

    def without(self, *names: str) -> Feeds:
        """Return a copy with the named tables replaced by empty DataFrames."""
        return self.replacing(
            **{
                name: create_empty_df(self.spark, to_ddl(INPUT_TABLES[name]))
                for name in names
            }
        )

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read the named table from the folder as a streaming file source."""
        reader = self.spark.readStream.schema(to_ddl(INPUT_TABLES[name])).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # A glob pattern lets the path be either a single file or a directory.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)
