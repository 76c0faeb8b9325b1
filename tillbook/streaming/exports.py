"""Streaming ingestion of portal export files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.columns import named
from tillbook.functions.money import cast_money, total
from tillbook.operators.relational import union_all
from tillbook.plans import landing
from tillbook.sinks.store import Store
from tillbook.sources import exports, workbooks
from tillbook.streaming.runner import follow


def start_export_stream(
    files_df: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Ingest each new file exactly once into the same tables as the batch job. Invalid files are logged and skipped."""
    return follow(
        files_df,
        store,
        "export_landing",
        partial(landing.stage_exports, transient=True),
        trigger_interval,
    )


def read_landing_summary(store: Store) -> DataFrame:
    """Return each feed's file counts by load status, and the row count and total amount of its landing table."""
    load_log = store.read(landing.LOAD_LOG).select("feed", "status")
    return (
        union_all(
            [
                load_log,
                *(_read_landed_amounts(store, feed) for feed in landing.ALL_FEEDS),
            ]
        )
        .groupBy("feed")
        .agg(
            *named(
                landed_files=f"count_if(status = '{workbooks.LANDED}')",
                empty_files=f"count_if(status = '{workbooks.EMPTY}')",
                rejected_files=f"count_if({workbooks.IS_REJECTED})",
                row_count="count_if(status IS NULL)",
                amount=f"if(feed IN {tuple(exports.CONTROL_AMOUNTS)}, {total('amount')}, NULL)",
            )
        )
    )


def _read_landed_amounts(store: Store, feed: str) -> DataFrame:
    amount = cast_money(exports.CONTROL_AMOUNTS.get(feed, "NULL"))
    return store.read(landing.feed_table(feed)).select(
        *named(feed=f"'{feed}'", amount=amount)
    )
