"""Deliver reports for the bookkeeper: one folder per period with workbooks and single-line totals."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import vocabulary
from tillbook.functions.columns import derive_columns, named
from tillbook.functions.money import total
from tillbook.functions.times import parse_timestamp
from tillbook.operators import reports
from tillbook.operators.relational import union_all
from tillbook.operators.shipping import filter_shipped_orders
from tillbook.periods import DateRange
from tillbook.plans import reconciliation, tables
from tillbook.plans.archive import SUMMARIES, read_detail_by_period, read_total_lines
from tillbook.schemas import DETAIL, MONEY
from tillbook.sinks.store import Store
from tillbook.sinks.workbooks import (
    ROWS_PER_WORKBOOK,
    read_report_files,
    with_location,
    write_texts,
    write_workbooks,
)
from tillbook.sources import workbooks
from tillbook.tasks import run_concurrently
from tillbook.workspace import materialize, materialize_table

_TITLES = vocabulary.REPORT_TITLES
_SORT_ORDER_TABLES = {
    "detail": tables.LEDGER,
    **{table.name: table for table, _ in SUMMARIES},
}

# The column summed as each report's control total when verifying a delivery.
_CONTROL_COLUMNS = {
    _TITLES["detail"]: "profit",
    _TITLES["payables_by_sku"]: "fac_payment",
    _TITLES["payables_by_factory"]: "fac_payment",
    _TITLES["profit_by_sku"]: "profit",
    _TITLES["gmv_refunds_by_sku"]: "sub_paid",
    vocabulary.SHIPPING_VIEW_TITLE: vocabulary.SHIPPING_VIEW_HEADERS["fac_payment"],
    vocabulary.SHIPPED_PAYABLES_TITLE: vocabulary.SHIPPING_VIEW_HEADERS["fac_payment"],
}


def build_period_reports(detail: DataFrame, span: DateRange) -> dict[str, DataFrame]:
    """Build the five reports for `span` from a stored or materialized detail."""
    daily_sku_totals = materialize(reports.aggregate_by_sku_day(detail, span))
    summaries = {
        table.name: summarise(daily_sku_totals, span) for table, summarise in SUMMARIES
    }
    return {"detail": reports.explode_by_period(detail, span), **summaries}


def deliver_reports(
    reports_by_name: Mapping[str, DataFrame],
    span: DateRange,
    folder: str,
    rows_per_workbook: int = ROWS_PER_WORKBOOK,
) -> DataFrame:
    """Write the five reports to `<folder>/<period>/<title>.xlsx`. Return each one's `period`, `report` and `file`."""
    reports_by_title = {
        _TITLES[name]: (df, _SORT_ORDER_TABLES[name].ordering())
        for name, df in reports_by_name.items()
    }
    return _write_reports(
        reports_by_title,
        reports.build_calendar(reports_by_name["detail"].sparkSession, span),
        folder,
        rows_per_workbook,
    )


def verify_delivery(files: DataFrame, folder: str) -> DataFrame:
    """Read back the delivered `files` and return the row count and control total per period and report.

    Fails if a workbook cannot be read.
    """
    headers = {title: [column] for title, column in _CONTROL_COLUMNS.items()}
    # Multi-part reports have the largest workbooks, so assign those first, round-robin, to balance the tasks.
    with_part_counts = derive_columns(
        files, parts="count(*) OVER (PARTITION BY period, report)"
    )
    ranked = derive_columns(
        with_part_counts,
        turn="row_number() OVER (ORDER BY parts DESC, report, file) - 1",
    )
    num_partitions = 4 * files.sparkSession.sparkContext.defaultParallelism
    repartitioned = ranked.repartitionById(num_partitions, "turn").select(files.columns)
    unpacked = workbooks.unpack_by_header(
        with_location(repartitioned, folder), "report", headers
    )
    aggregations = named(
        row_count="sum(row_count)", amount=total(workbooks.cast_cell_sql(0, MONEY))
    )
    return (
        workbooks.fail_on_rejected(unpacked, "file")
        .groupBy("period", "report")
        .agg(*aggregations)
    )


def deliver_archive(
    archive: Store,
    span: DateRange,
    folder: str,
    rows_per_workbook: int = ROWS_PER_WORKBOOK,
) -> DataFrame:
    """Deliver the five reports and total lines for each period of a closed range. Return the workbooks written."""
    reports_by_name = {"detail": read_detail_by_period(archive, span)}
    reports_by_name |= {
        table.name: archive.read(table, span.periods) for table, _ in SUMMARIES
    }
    lines = derive_columns(
        read_total_lines(archive, span),
        file="concat(period, '/', report, '.txt')",
        text="line",
    )
    write_texts(lines, folder)
    return deliver_reports(reports_by_name, span, folder, rows_per_workbook)


def deliver_range_detail(archive: Store, span: DateRange, folder: str) -> str:
    """Deliver only the detail report for a closed range as a whole, and return the path of its first workbook."""
    detail = read_detail_by_period(archive, span).filter(F.col("period") == span.label)
    range_period = archive.spark.range(1, numPartitions=1).select(F.lit(span.label))
    _write_reports(
        {_TITLES["detail"]: (detail, tables.LEDGER.ordering())},
        range_period,
        folder,
        ROWS_PER_WORKBOOK,
    )
    return f"{folder}/{span.label}/{_TITLES['detail']}.xlsx"


def deliver_reconciliation(store: Store, folder: str, period: str) -> DataFrame:
    """Write a reconciliation's shipping view, payables per factory and total to `<folder>/<period>/`.

    Return the `period`, `report` and `file` of each workbook.
    """
    spark = store.spark
    headers = vocabulary.SHIPPING_VIEW_HEADERS
    period_col = F.lit(period).alias("period")
    created_at = F.expr(parse_timestamp(f"`{headers['created_time']}`"))
    newest_first = [
        created_at.desc(),
        F.desc(headers["link_id"]),
        F.desc(headers["sub_trade_id"]),
    ]
    view = store.read(reconciliation.SHIPPING_VIEW).select("*", period_col)
    payables = store.read(reconciliation.SHIPPED_PAYABLES).select(
        "fac_name", "fac_payment", period_col
    )

    file_col = F.lit(f"{period}/{vocabulary.SHIPPED_TOTAL_TITLE}.txt").alias("file")
    write_texts(
        store.read(reconciliation.SHIPPED_TOTAL).select(file_col, *named(text="line")),
        folder,
    )
    reports_by_title = {
        vocabulary.SHIPPING_VIEW_TITLE: (view, newest_first),
        vocabulary.SHIPPED_PAYABLES_TITLE: (
            payables.withColumnsRenamed(headers),
            [headers["fac_name"]],
        ),
    }
    return _write_reports(
        reports_by_title,
        spark.range(1, numPartitions=1).select(period_col),
        folder,
        ROWS_PER_WORKBOOK,
    )


def read_delivered_detail(spark: SparkSession, path: str) -> DataFrame:
    """Read the shipping view columns and `created_ts` from the detail workbook at `path` and any further parts.

    Empty strings are read as null. Fails if a workbook cannot be read or is missing one of those headers.
    """
    columns = {
        name: DETAIL[name] for name in (*vocabulary.SHIPPING_VIEW_HEADERS, "created_ts")
    }
    files = derive_columns(read_report_files(spark, path), report="'detail'")
    unpacked = workbooks.unpack_by_header(files, "report", {"detail": list(columns)})
    return materialize_table(
        workbooks.cast_rows(workbooks.fail_on_rejected(unpacked, "file"), columns)
    )


def reconcile_delivered(
    detail_workbook: str, manifest: DataFrame, output_folder: str
) -> DataFrame:
    """Reconcile a delivered detail with `manifest`, without an archive, and write the result to `<output_folder>/all/`.

    Return the matching detail rows flagged as `found`, plus a row with an empty sub-order id for each unmatched id.
    """
    spark = manifest.sparkSession
    detail = read_delivered_detail(spark, detail_workbook)
    store = Store(spark, output_folder)
    manifest = materialize_table(manifest.select("trade_id"))
    reconciliation.reconcile_detail(detail, manifest, store)
    deliver_reconciliation(store, output_folder, "all")
    unmatched = store.read(reconciliation.MISSING_SHIPMENTS).select("trade_id")
    matched = derive_columns(
        filter_shipped_orders(detail, manifest).select(detail.columns), found="true"
    )
    return union_all(
        [matched, derive_columns(unmatched, sub_trade_id="''", found="false")]
    )


def _write_reports(
    reports_by_title: Mapping[str, tuple[DataFrame, list]],
    periods: DataFrame,
    folder: str,
    rows_per_workbook: int,
) -> DataFrame:
    """Write the reports concurrently to every period's folder. Each report is a (DataFrame, sort order) pair."""

    def write_report(title: str) -> DataFrame:
        df, sort_order = reports_by_title[title]
        with_folder = df.withColumnRenamed("period", "folder")
        written = write_workbooks(
            with_folder,
            periods.toDF("folder"),
            folder,
            title,
            sort_order,
            rows_per_workbook,
        )
        return written.select(*named(period="folder", report=f"'{title}'"), "file")

    return union_all(
        run_concurrently(
            periods.sparkSession,
            *(partial(write_report, title) for title in reports_by_title),
        )
    )
