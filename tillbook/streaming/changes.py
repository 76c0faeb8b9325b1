"""Store a keyed streaming table as an append-only Parquet change log."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.columns import named
from tillbook.schemas import to_ddl
from tillbook.sinks.store import Store
from tillbook.sources.feeds import create_empty_df
from tillbook.streaming.runner import CHECKPOINT_FOLDER, start


@dataclass(frozen=True)
class ChangeLog:
    """A merge-on-read table: changed rows are appended with their batch id, and reads return the latest row per key.

    Writes never read the log, so their cost depends only on the changed rows. They are also idempotent: a batch
    replayed after a restart appends the same rows with the same id, so reads are unaffected.
    """

    name: str
    keys: Mapping[str, str]
    values: Mapping[str, str]

    def follow(
        self, stream: DataFrame, store: Store, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start appending the updates of `stream` to a folder named after this log, alongside the tables of `store`."""
        if store.folder.exists(self.name) and not store.folder.exists(
            f"{CHECKPOINT_FOLDER}/{self.name}"
        ):
            raise RuntimeError(
                f"{self.name} in {store.folder.location} has lost its checkpoint; use a new folder"
            )
        writer = stream.writeStream.outputMode("update").foreachBatch(
            partial(self.append, store)
        )
        return start(writer, store, self.name, trigger_interval)

    def append(self, store: Store, batch_df: DataFrame, batch_id: int) -> None:
        versioned_df = batch_df.selectExpr(
            *self.keys, *self.values, f"{batch_id}L AS batch"
        )
        versioned_df.write.parquet(
            f"{store.folder.location}/{self.name}", mode="append"
        )

    def read(self, store: Store) -> DataFrame:
        """Return the latest row for each key."""
        columns = {**self.keys, **self.values}
        if not store.folder.exists(self.name):
            return create_empty_df(store.spark, to_ddl(columns))
        reader = store.spark.read.schema(to_ddl(columns | {"batch": "bigint"}))
        log_df = reader.parquet(f"{store.folder.location}/{self.name}")
        latest_df = log_df.groupBy(*self.keys).agg(
            *named(latest=f"max_by(struct({', '.join(self.values)}), batch)")
        )
        return latest_df.select(*self.keys, "latest.*")
