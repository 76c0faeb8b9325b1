"""Period close: build and archive the detail, summaries and totals from the feeds of a date range."""

from collections.abc import Collection, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import derive_columns
from tillbook.functions.times import epoch_seconds
from tillbook.operators import checks, reports
from tillbook.operators.feed_windows import WINDOWS, filter_to_window
from tillbook.periods import DateRange
from tillbook.plans import gate, landing, tables
from tillbook.plans.archive import SUMMARIES, read_overview
from tillbook.plans.books import CATALOG_SOURCES, LEDGER_SOURCES, UNCOSTED, Books
from tillbook.sinks.store import Release, Store
from tillbook.sources.feeds import Feeds
from tillbook.tasks import run_concurrently
from tillbook.workspace import materialize, new_temp_path


def close_period(
    spark: SparkSession,
    input_folder: str,
    start: date | str,
    end: date | str,
    archive_folder: str,
    zone: str = "UTC",
) -> DataFrame:
    """Close the days from `start` to `end` using landed tables, and return the archive overview."""
    span = DateRange.of(start, end)
    archive = Store(spark, archive_folder)
    close_feeds(Feeds(spark, input_folder), span, archive, zone=zone)
    return read_overview(archive)


def close_downloads(
    downloads: DataFrame,
    manual_feeds: Feeds,
    start: date | str,
    end: date | str,
    archive_folder: str,
    validation_store: Store | None = None,
    optional_feeds: Collection[str] = (),
    zone: str = "UTC",
) -> DataFrame:
    """Close the days from `start` to `end` directly from downloaded files, and return the archive overview.

    `manual_feeds` supplies the listing rules, price rows and fake orders. Unreadable or unrecognised files are
    skipped and recorded in the archive's quarantine, along with feeds that have no file. Passing `validation_store`
    enables strict mode: an unusable file fails the close, as does a missing feed not listed in `optional_feeds`.
    """
    spark = downloads.sparkSession
    span = DateRange.of(start, end)
    landing_store = Store(spark, new_temp_path(spark, "landed"))
    archive = Store(spark, archive_folder)
    landing.land_exports(downloads, landing_store, landing.CLOSE_FEEDS)
    if validation_store:
        gate.require_complete(landing_store, validation_store, optional_feeds)
    missing = landing.find_missing_feeds(landing_store, landing.CLOSE_FEEDS)
    feeds = manual_feeds.replacing(
        **landing.read_landed_tables(landing_store, landing.CLOSE_FEEDS)
    )
    close_feeds(
        feeds,
        span,
        archive,
        validation_store,
        {"export_files": landing.read_unusable_files(landing_store), "feeds": missing},
        zone,
    )
    return read_overview(archive)


def close_feeds(
    feeds: Feeds,
    span: DateRange,
    archive: Store,
    validation_store: Store | None = None,
    extra_quarantine: Mapping[str, DataFrame] | None = None,
    zone: str = "UTC",
) -> None:
    """Close each day of `span` and the range as a whole, writing the results to `archive`.

    Invalid rows are quarantined with their reasons, along with any tables in `extra_quarantine`. The periods
    of `span` are replaced atomically, including those that are now empty; other periods are unchanged.
    Passing `validation_store` enables strict mode: violations are written there and raise `gate.ValidationFailed`.
    `zone` is the shop's time zone and only affects `created_ts` in the detail.
    """
    books = Books(filter_feeds_to_windows(feeds, span))
    if validation_store:
        gate.require_valid(books, validation_store)
    with archive.release(tag=span.label) as release:
        for source, df in (extra_quarantine or {}).items():
            _archive_findings(release, source, df, span)
        run_concurrently(
            books.spark,
            partial(_archive_books, release, books, span, zone),
            partial(_archive_quarantine, release, books, span),
        )


def filter_feeds_to_windows(feeds: Feeds, span: DateRange) -> Feeds:
    """Filter each feed to its date window for `span`. Manually maintained feeds are not filtered."""
    return feeds.replacing(
        **{name: filter_to_window(name, feeds[name], span) for name in WINDOWS}
    )


def _archive_books(release: Release, books: Books, span: DateRange, zone: str) -> None:
    """Write the detail first, then read it back to derive the remaining tables."""
    detail_with_ts = derive_columns(
        books.detail,
        created_ts=epoch_seconds("CAST(created_time AS timestamp_ntz)", zone),
    )
    release.replace(
        tables.DETAIL, reports.filter_to_period(detail_with_ts, span), span.days
    )
    detail = release.read(tables.DETAIL, span.days)
    _archive_findings(
        release,
        "done_but_unshipped",
        checks.find_unshipped_completed_orders(detail),
        span,
    )
    daily_sku_totals = materialize(reports.aggregate_by_sku_day(detail, span))

    in_span = F.col("period").isin(span.periods)
    totals = reports.with_ad_charge(
        reports.period_totals(daily_sku_totals, span), books.feeds["ad_charges"], span
    )
    release.replace(
        tables.TOTALS, release.read(tables.TOTALS).filter(~in_span).unionByName(totals)
    )
    for table, summarise in SUMMARIES:
        release.replace(table, summarise(daily_sku_totals, span), span.periods)
    lines = reports.total_lines(release.read(tables.TOTALS).filter(in_span))
    release.replace(tables.TOTAL_LINES, lines, span.periods)


def _archive_quarantine(release: Release, books: Books, span: DateRange) -> None:
    for source in (*LEDGER_SOURCES, *CATALOG_SOURCES, UNCOSTED):
        _archive_findings(release, source, books.quarantined(source), span)


def _archive_findings(
    release: Release, source: str, df: DataFrame, span: DateRange
) -> None:
    release.replace(
        tables.get_quarantine_table(source, by_period=True),
        derive_columns(df, period=f"'{span.label}'"),
        [span.label],
    )
