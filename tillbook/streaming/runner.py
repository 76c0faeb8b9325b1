"""Publish streaming micro-batches to a store with exactly-once semantics."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillbook.session import STATE_SETTINGS
from tillbook.sinks.store import Release, Store
from tillbook.tasks import SHUFFLE_PARTITIONS, get_fixed_partition_count

CHECKPOINT_FOLDER = "checkpoints"

# A query copies the session config at startup, so two queries must not modify it concurrently.
_START_LOCK = Lock()

Publisher = Callable[[Release, DataFrame], object]


def follow(
    stream: DataFrame,
    store: Store,
    name: str,
    publish: Publisher,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes the new and updated rows of `stream` to `publish`, with one release per micro-batch.

    The batch id is committed together with the tables, so replaying a batch after a restart is idempotent.
    With a `trigger_interval` such as `1 minute`, the query keeps running; otherwise it stops once it has caught up.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.release() as release:
            last_published_id = release.progress.get(name, -1)
            if batch_id < last_published_id:
                raise RuntimeError(
                    f"the checkpoint of {name} is older than its tables in {store.folder.location}"
                )
            if batch_id == last_published_id:
                # A replayed batch must still be evaluated so that Spark commits its state.
                batch_df.write.format("noop").mode("append").save()
            else:
                publish(release, batch_df)
                release.progress[name] = batch_id

    return start(
        stream.writeStream.outputMode("update").foreachBatch(publish_batch),
        store,
        name,
        trigger_interval,
    )


def start(
    writer: DataStreamWriter, store: Store, name: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start `writer` with its checkpoint stored alongside its output tables.

    The state store provider and state partition count are fixed on a query's first run, so both are set explicitly.
    Spark's default provider holds all state on the executor heap. Values already set in the session take precedence.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    conf = store.spark.conf
    with _START_LOCK:
        defaults = STATE_SETTINGS | {
            SHUFFLE_PARTITIONS: get_fixed_partition_count(store.spark)
        }
        unset_keys = [key for key in defaults if conf.get(key, None) is None]
        try:
            for key in unset_keys:
                conf.set(key, defaults[key])
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{store.folder.location}/{CHECKPOINT_FOLDER}/{name}"
            )
        finally:
            for key in unset_keys:
                conf.unset(key)
