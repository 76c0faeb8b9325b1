"""Queries for the period close, its archive and its reports."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import reports
from tillbook.periods import DateRange
from tillbook.plans import archive, close, delivery, gate, stages, tables
from tillbook.plans.books import Books
from tillbook.queries.defaults import (
    FOLLOW_UP_CLOSE,
    INTERIM_CLOSE,
    SEASON,
    get_output_store,
)
from tillbook.sinks.store import Store
from tillbook.sources.feeds import Feeds
from tillbook.workspace import materialize_table, new_temp_path


def period_close(
    spark: SparkSession,
    folder: str,
    span: DateRange = SEASON,
    output: str | None = None,
) -> DataFrame:
    """Close a date range from ingested feeds and return sub-order counts and totals per day and for the range."""
    return close.close_period(
        spark, folder, span.start, span.end, output or new_temp_path(spark, "archive")
    )


def close_from_workbooks(
    spark: SparkSession,
    folder: str,
    span: DateRange = SEASON,
    output: str | None = None,
) -> DataFrame:
    """Close a date range directly from downloaded workbooks and ZIP files, and return the archive overview."""
    feeds = Feeds(spark, folder)
    archive_path = output or new_temp_path(spark, "archive")
    return close.close_downloads(
        feeds["export_files"], feeds, span.start, span.end, archive_path
    )


def archive_rerun(
    spark: SparkSession,
    folder: str,
    first: DateRange = INTERIM_CLOSE,
    second: DateRange = FOLLOW_UP_CLOSE,
    output: str | None = None,
) -> DataFrame:
    """Close two ranges into one archive and return its overview. The second close overwrites any overlap."""
    feeds = Feeds(spark, folder)
    store = get_output_store(spark, output)
    for span in (first, second):
        close.close_feeds(feeds, span, store)
    return archive.read_overview(store)


def close_restatement(
    spark: SparkSession,
    folder: str,
    first: DateRange = INTERIM_CLOSE,
    second: DateRange = FOLLOW_UP_CLOSE,
    output: str | None = None,
) -> DataFrame:
    """Close two overlapping ranges and return the totals restated by the second close, with their deltas."""
    store = get_output_store(spark, output)
    archive_rerun(spark, folder, first, second, store.folder.location)
    return archive.read_restatements(store, since=store.latest_release - 1)


def close_validation_gate(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run all validation checks and return their results. Publish the detail table only if every check passes."""
    output = output or new_temp_path(spark, "gate")
    findings_store = Store(spark, f"{output}/findings")
    with suppress(gate.ValidationFailed):
        gate.publish_if_valid(
            Books.open(spark, folder), findings_store, Store(spark, f"{output}/archive")
        )
    return findings_store.read(gate.VALIDATION_RESULTS)


def feed_windows(
    spark: SparkSession,
    folder: str,
    span: DateRange = SEASON,
    output: str | None = None,
) -> DataFrame:
    """Filter each feed to its date window for the close, and summarize the excluded rows."""
    return stages.publish_windows(
        get_output_store(spark, output), Feeds(spark, folder), span
    )


def archived_detail_range(
    spark: SparkSession,
    folder: str,
    span: DateRange = SEASON,
    output: str | None = None,
) -> DataFrame:
    """Archive the full detail table and read back its main columns for one date range."""
    store = get_output_store(spark, output)
    with store.release() as release:
        release.replace(tables.DETAIL, Books.open(spark, folder).detail)
    return archive.read_detail(store, span).select(
        "sub_trade_id",
        "trade_id",
        "order_date",
        "link_id",
        "sku_name",
        "express_no",
        "fac_name",
        "fake_trade",
        "sub_paid",
        "post_fee",
        "fac_payment",
        "profit",
    )


def payables_by_sku(
    spark: SparkSession,
    folder: str,
    span: DateRange = SEASON,
    output: str | None = None,
) -> DataFrame:
    """Publish factory payables by listing and SKU, per day and for the full range."""
    report = reports.payables_by_sku(
        reports.aggregate_by_sku_day(Books.open(spark, folder).payments, span), span
    )
    return stages.publish(
        get_output_store(spark, output), tables.PAYABLES_BY_SKU, report, span.periods
    )


def payables_by_factory(
    spark: SparkSession,
    folder: str,
    span: DateRange = SEASON,
    output: str | None = None,
) -> DataFrame:
    """Publish payables by factory, per day and for the full range."""
    report = reports.payables_by_factory(
        reports.aggregate_by_sku_day(Books.open(spark, folder).payments, span), span
    )
    return stages.publish(
        get_output_store(spark, output),
        tables.PAYABLES_BY_FACTORY,
        report,
        span.periods,
    )


def profit_by_sku(
    spark: SparkSession,
    folder: str,
    span: DateRange = SEASON,
    output: str | None = None,
) -> DataFrame:
    """Publish profit, completion and high-refund metrics by listing and SKU, with and without fake orders."""
    report = reports.profit_by_sku(
        reports.aggregate_by_sku_day(Books.open(spark, folder).detail, span), span
    )
    return stages.publish(
        get_output_store(spark, output), tables.PROFIT_BY_SKU, report, span.periods
    )


def gmv_refunds_by_sku(
    spark: SparkSession,
    folder: str,
    span: DateRange = SEASON,
    output: str | None = None,
) -> DataFrame:
    """Publish GMV and refunds by listing and SKU, per day and for the full range, excluding fake orders."""
    report = reports.gmv_refunds_by_sku(
        reports.aggregate_by_sku_day(Books.open(spark, folder).costed, span), span
    )
    return stages.publish(
        get_output_store(spark, output), tables.GMV_REFUNDS_BY_SKU, report, span.periods
    )


def period_totals(
    spark: SparkSession, folder: str, span: DateRange = SEASON
) -> DataFrame:
    """Compute payables, profit, GMV and refunds per day and for the full range, including bills of any date."""
    return reports.period_totals(
        reports.aggregate_by_sku_day(Books.open(spark, folder).detail, span), span
    ).drop("detail_rows")


def total_lines(
    spark: SparkSession,
    folder: str,
    span: DateRange = SEASON,
    output: str | None = None,
) -> DataFrame:
    """Write each period's totals as labelled text lines and read them back."""
    books = Books.open(spark, folder)
    store = get_output_store(spark, output)
    totals = reports.period_totals(
        reports.aggregate_by_sku_day(books.detail, span), span
    )
    lines = reports.total_lines(
        reports.with_ad_charge(totals, books.feeds["ad_charges"], span)
    )
    with store.release() as release:
        release.replace(tables.TOTAL_LINES, lines, span.periods)
    return archive.read_total_lines(store, span)


def report_workbooks(
    spark: SparkSession,
    folder: str,
    span: DateRange = SEASON,
    output: str | None = None,
) -> DataFrame:
    """Write the five report workbooks for each period, then read them back and return row counts and totals."""
    output = output or new_temp_path(spark, "workbooks")
    detail = materialize_table(
        reports.filter_to_period(Books.open(spark, folder).detail, span)
    )
    files = delivery.deliver_reports(
        delivery.build_period_reports(detail, span), span, output
    )
    return delivery.verify_delivery(files, output)
