"""Incremental sync of feed tables from daily download folders.

Within a daily folder, a feed's latest file fully supersedes its other files, even if it is empty or unreadable.
The result depends only on the set of files, not on their arrival order or how they are split across runs.
"""

import posixpath
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import derive_columns, named
from tillbook.functions.money import cast_money, total
from tillbook.operators.relational import union_all
from tillbook.plans import landing
from tillbook.plans.gate import ValidationFailed
from tillbook.plans.landing import CLOSE_FEEDS
from tillbook.sinks.store import Store, Table
from tillbook.sources import exports, workbooks
from tillbook.workspace import materialize_table

DOWNLOADS = Table(
    "downloads",
    "export_id bigint, download_date date, feed string, path string, file_name string, exported_at timestamp_ntz, "
    "status string, problem string, row_count bigint, overwritten boolean",
)
PROBLEMS = Table(
    "problems",
    "download_date date, feed string, file_name string, status string, problem string",
)

_IS_USABLE = f"status IN ('{workbooks.LANDED}', '{workbooks.EMPTY}')"


def feed_table(feed: str) -> Table:
    """Return the table definition for `feed`, where each date partition holds that day's latest file."""
    return Table(
        feed,
        f"{landing.feed_table(feed).schema}, download_date date",
        partition_by=("download_date",),
    )


def sync_folders(folders: Sequence[str], store: Store) -> None:
    """Sync the files in the download `folders`. Each folder name must be an ISO date."""

    def read_folder(folder: str) -> DataFrame:
        download_date = date.fromisoformat(posixpath.basename(folder.rstrip("/")))
        return exports.read_downloads(store.spark, folder).withColumn(
            "download_date", F.lit(download_date)
        )

    sync_files(union_all(map(read_folder, folders)), store)


def sync_files(files: DataFrame, store: Store) -> None:
    """Sync export `files`, which must have `download_date` and `path` columns, in a single release.

    Only new files are parsed, and a date partition is overwritten only if its latest file is new.
    """
    with store.release() as release:
        existing_files = release.read(DOWNLOADS)
        file_metadata = files.select(
            "export_id", "download_date", "feed", "path", "file_name", "exported_at"
        )
        new_files = materialize_table(
            file_metadata.join(
                existing_files.filter("NOT overwritten"), "export_id", "left_anti"
            )
        )
        parse_log, rows_by_feed = landing.parse_files(
            files.join(new_files, "export_id", "left_semi"), CLOSE_FEEDS
        )
        statuses = union_all([parse_log, landing.find_unknown_files(new_files)]).select(
            "export_id", "status", "problem", "row_count"
        )
        changed_paths = new_files.selectExpr("path", "true AS rewritten")
        previous_files = existing_files.join(new_files, "export_id", "left_anti").join(
            changed_paths, "path", "left"
        )
        merged_files = union_all(
            [previous_files, new_files.join(statuses, "export_id", "left")]
        )
        merged_files = derive_columns(
            merged_files, overwritten="coalesce(rewritten, overwritten, false)"
        )
        release.replace(DOWNLOADS, merged_files.drop("rewritten"))

        downloads = release.read(DOWNLOADS)
        latest_files = materialize_table(_get_latest_files(downloads))
        files_to_load = materialize_table(
            latest_files.join(new_files, "export_id", "left_semi")
        )
        for feed, partitions in (
            files_to_load.groupBy("feed")
            .agg(F.expr("collect_set(string(download_date))"))
            .collect()
        ):
            partition_rows = rows_by_feed[feed].join(
                files_to_load.select("export_id", "download_date"), "export_id"
            )
            release.replace(feed_table(feed), partition_rows, partitions)
        missing_feeds = derive_columns(
            latest_files.filter("export_id IS NULL"),
            problem="'the folder has no file of this feed'",
        )
        problems = union_all([downloads.filter(f"NOT {_IS_USABLE}"), missing_feeds])
        release.replace(
            PROBLEMS,
            problems.select("download_date", "feed", "file_name", "status", "problem"),
        )


def read_sync_status(store: Store) -> DataFrame:
    """Return the latest file, superseded counts, stored totals and `may_close` flag per day and required feed."""
    stored_rows = union_all(
        store.read(feed_table(feed)).select(
            "download_date",
            *named(
                feed=f"'{feed}'",
                amount=cast_money(exports.CONTROL_AMOUNTS.get(feed, "NULL")),
            ),
        )
        for feed in CLOSE_FEEDS
    )
    control_totals = stored_rows.groupBy("download_date", "feed").agg(
        *named(row_count="count(*)", amount=total("amount"))
    )
    return derive_columns(
        _get_latest_files(store.read(DOWNLOADS)).join(
            control_totals, ["download_date", "feed"], "left"
        ),
        row_count="nvl(row_count, 0)",
        amount=cast_money(
            f"if(feed IN {tuple(exports.CONTROL_AMOUNTS)}, nvl(amount, 0), NULL)"
        ),
        may_close=f"every({_IS_USABLE}) OVER (PARTITION BY download_date)",
    )


def read_complete_tables(
    store: Store, download_date: date | str
) -> dict[str, DataFrame]:
    """Read one day's feeds as input tables for a close. Raise `ValidationFailed` if any is missing or rejected."""
    daily_downloads = store.read(DOWNLOADS).filter(
        F.col("download_date") == str(download_date)
    )
    usable_feeds = {
        row.feed
        for row in _get_latest_files(daily_downloads).filter(_IS_USABLE).collect()
    }
    if missing_feeds := [feed for feed in CLOSE_FEEDS if feed not in usable_feeds]:
        raise ValidationFailed(
            {f"no usable file of {feed}": 1 for feed in missing_feeds}
        )
    return landing.as_input_tables(
        {
            feed: store.read(feed_table(feed), [str(download_date)])
            for feed in CLOSE_FEEDS
        }
    )


def _get_latest_files(downloads: DataFrame) -> DataFrame:
    """Return the latest file per day and required feed. Files that were overwritten on disk rank last."""
    feed_stats = downloads.groupBy("download_date", "feed").agg(
        *named(
            latest="max(struct(NOT overwritten, exported_at, export_id, status, row_count))",
            all_files="count(*)",
            all_rows="sum(row_count)",
        )
    )
    required_feeds = derive_columns(
        downloads.select("download_date").distinct(),
        feed=f"explode(array{CLOSE_FEEDS})",
    )
    return required_feeds.join(feed_stats, ["download_date", "feed"], "left").select(
        "download_date",
        "feed",
        "latest.export_id",
        *named(
            status="nvl(latest.status, 'absent')",
            replaced_files="nvl(all_files - 1, 0)",
            replaced_rows="nvl(all_rows - latest.row_count, 0)",
        ),
    )
