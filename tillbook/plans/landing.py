"""Ingest downloaded workbooks and zip files into typed landing tables, loading each file only once."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import derive_columns
from tillbook.operators.relational import union_all
from tillbook.schemas import INPUT_TABLES, to_ddl
from tillbook.sinks.store import Release, Store, Table
from tillbook.sources import exports, workbooks
from tillbook.workspace import materialize, materialize_table

ALL_FEEDS = tuple(exports.FEED_TABLES)
CLOSE_FEEDS = tuple(feed for feed in ALL_FEEDS if feed != "manifest")

LOAD_LOG = Table(
    "load_log",
    "export_id bigint, feed string, status string, problem string, row_count bigint",
)
REJECTED_FILES = Table(
    "rejected_files",
    "export_id bigint, feed string, status string, problem string, file_name string, exported_at timestamp_ntz",
)
UNKNOWN_FILES = Table("unknown_files", REJECTED_FILES.schema)
FILE_PATHS = Table("file_paths", "path string, export_id bigint, feed string")


def feed_table(feed: str) -> Table:
    """Return the landing table for `feed`, with lineage columns for the source file and row number."""
    return Table(
        feed,
        to_ddl(
            {"export_id": "bigint", "row_no": "int", **exports.get_feed_columns(feed)}
        ),
    )


def land_exports(
    files: DataFrame, store: Store, feeds: Collection[str] = ALL_FEEDS
) -> DataFrame:
    """Ingest the files of `feeds` not yet loaded into `store`, and return the full load log.

    If `files` has a `path` column, new content at a known path replaces everything loaded from the old content.
    Files that match no known feed are recorded in `UNKNOWN_FILES`.
    """
    with store.release() as release:
        if "path" in files.columns:
            _delete_superseded_exports(release, files)
        release.replace(UNKNOWN_FILES, find_unknown_files(files))
        stage_exports(release, files, feeds)
    return store.read(LOAD_LOG)


def stage_exports(
    release: Release,
    files: DataFrame,
    feeds: Collection[str] = ALL_FEEDS,
    transient: bool = False,
) -> None:
    """Stage the rows, log entries and rejections of new files in `release`, which commits them atomically.

    A table with no new rows is written only if it does not exist yet. With `transient` (e.g. for streaming
    micro-batches), intermediate results are checkpoints that Spark cleans up, rather than tables.
    """
    is_initial_load = not release.has(LOAD_LOG)
    if not is_initial_load:
        # Anti-join on the ids alone first, so file contents are not shuffled as long as few ids are new.
        new_ids = files.select("export_id").join(
            release.read(LOAD_LOG), "export_id", "left_anti"
        )
        files = files.join(
            materialize(new_ids) if transient else materialize_table(new_ids),
            "export_id",
            "left_semi",
        )
    load_log, rows_by_feed = parse_files(files, feeds, transient)
    non_empty_feeds, has_files, has_rejections = load_log.selectExpr(
        "collect_set(feed) FILTER (WHERE row_count > 0)",
        "count(*) > 0",
        f"some({workbooks.IS_REJECTED})",
    ).first()
    for feed in feeds if is_initial_load else non_empty_feeds:
        release.append(feed_table(feed), rows_by_feed[feed])
    if is_initial_load or has_files:
        release.append(LOAD_LOG, load_log)
    if is_initial_load or has_rejections:
        release.append(REJECTED_FILES, _get_rejected_files(load_log, files))


def parse_files(
    files: DataFrame, feeds: Collection[str], transient: bool = False
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Parse each file of `feeds` once. Return the load log and the typed rows of each feed."""
    unpacked = derive_columns(
        exports.unpack_exports(files, feeds),
        shelf=f"if({workbooks.IS_LOG_ROW}, 'log', feed)",
    )
    unpacked = (
        materialize(unpacked) if transient else materialize_table(unpacked, "shelf")
    )
    rows_by_feed = {
        feed: exports.parse_feed_rows(unpacked.filter(f"shelf = '{feed}'"), feed)
        for feed in feeds
    }
    return (
        workbooks.get_load_log(unpacked.filter("shelf = 'log'")).drop("shelf"),
        rows_by_feed,
    )


def find_unknown_files(files: DataFrame) -> DataFrame:
    """Return the files that match no known feed, using the `REJECTED_FILES` schema."""
    unknown = files.filter(f"NOT {exports.IS_KNOWN_FEED}")
    with_status = derive_columns(
        unknown, status="'unknown'", problem="'the file is of no known feed'"
    )
    return with_status.select(
        "export_id", "feed", "status", "problem", "file_name", "exported_at"
    )


def read_unusable_files(store: Store) -> DataFrame:
    """Return the rejected and unrecognised files, with the reason in `problem`."""
    return store.read(REJECTED_FILES).unionByName(store.read(UNKNOWN_FILES))


def find_missing_feeds(store: Store, feeds: Collection[str]) -> DataFrame:
    """Return the `feeds` for which no file has been received. An empty file counts as received."""
    required = store.spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(feeds))).alias("feed")
    )
    return required.selectExpr("string(feed) AS feed").subtract(
        store.read(LOAD_LOG).select("feed")
    )


def read_landed_tables(
    store: Store, feeds: Collection[str] = ALL_FEEDS
) -> dict[str, DataFrame]:
    """Read the landed feeds, mapped to the input table names and schemas."""
    if not store.has(LOAD_LOG):
        raise FileNotFoundError(f"nothing has been landed in {store.folder.location}")
    return as_input_tables({feed: store.read(feed_table(feed)) for feed in feeds})


def as_input_tables(rows_by_feed: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    dfs_by_table: dict[str, list[DataFrame]] = {}
    for feed, df in rows_by_feed.items():
        dfs_by_table.setdefault(exports.FEED_TABLES[feed], []).append(
            derive_columns(df, bill_type=f"'{feed}'")
        )
    return {
        name: union_all(dfs).selectExpr(*INPUT_TABLES[name])
        for name, dfs in dfs_by_table.items()
    }


def skip_rejected(unpacked: DataFrame, files: DataFrame, store: Store) -> DataFrame:
    """Materialize and return `unpacked`, recording rejected files in `store`. For scans that land no data."""
    unpacked = materialize(unpacked)
    with store.release() as release:
        release.replace(
            REJECTED_FILES, _get_rejected_files(workbooks.get_load_log(unpacked), files)
        )
    return unpacked


def _delete_superseded_exports(release: Release, files: DataFrame) -> None:
    """Delete the rows and log entries loaded from any known path whose content has changed."""
    existing = release.read(FILE_PATHS)
    incoming = materialize_table(
        files.filter(F.col("feed").isin(*ALL_FEEDS)).select(existing.columns)
    )
    stale = materialize_table(
        existing.join(incoming, "path", "left_semi").join(
            incoming, "export_id", "left_anti"
        )
    )
    feeds = stale.selectExpr("collect_set(feed)").first()[0]
    for table in [*map(feed_table, feeds), LOAD_LOG, REJECTED_FILES] if feeds else []:
        release.replace(
            table, release.read(table).join(stale, "export_id", "left_anti")
        )
    release.replace(
        FILE_PATHS, existing.join(incoming, "path", "left_anti").unionByName(incoming)
    )


def _get_rejected_files(load_log: DataFrame, files: DataFrame) -> DataFrame:
    rejected = load_log.filter(workbooks.IS_REJECTED).select(
        "export_id", "status", "problem"
    )
    return rejected.join(
        files.select("export_id", "feed", "file_name", "exported_at"), "export_id"
    )
