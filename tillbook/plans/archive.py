"""Read the tables archived by previous period closes."""

from pyspark.sql import DataFrame

from tillbook.functions.columns import derive_columns, first_matching_label, named
from tillbook.functions.money import round_to_cents
from tillbook.operators import reports
from tillbook.periods import DateRange
from tillbook.plans import tables
from tillbook.sinks.store import Store
from tillbook.vocabulary import TOTAL_LINES

# The four summary tables of a period close, each paired with the operator that builds it.
SUMMARIES = (
    (tables.PAYABLES_BY_SKU, reports.payables_by_sku),
    (tables.PAYABLES_BY_FACTORY, reports.payables_by_factory),
    (tables.PROFIT_BY_SKU, reports.profit_by_sku),
    (tables.GMV_REFUNDS_BY_SKU, reports.gmv_refunds_by_sku),
)


def read_detail(archive: Store, span: DateRange | None = None) -> DataFrame:
    """Read the archived sub-orders. If `span` is given, only the partitions for those order dates are read."""
    if not archive.has(tables.DETAIL):
        raise FileNotFoundError(
            f"no detail has been archived in {archive.folder.location}"
        )
    return archive.read(tables.DETAIL, span.days if span else None)


def read_detail_by_period(archive: Store, span: DateRange) -> DataFrame:
    """Read a closed range's detail by `period`: current rows for each day, and the snapshot at close for the range.

    A later close may have overwritten some days, but the range's reports are still based on its original rows.
    """
    close_release = archive.tagged(span.label)
    if close_release is None:
        raise ValueError(
            f"{span.label} has not been closed in {archive.folder.location}"
        )
    daily_detail = derive_columns(
        read_detail(archive, span), period="string(order_date)"
    )
    return daily_detail.unionByName(
        derive_columns(
            archive.read(tables.DETAIL, span.days, close_release),
            period=f"'{span.label}'",
        )
    )


def read_total_lines(archive: Store, span: DateRange | None = None) -> DataFrame:
    """Read the archived `line` for each `period` and `report` title."""
    title_expr = first_matching_label(
        {title: f"total = '{name}'" for name, (title, _, _) in TOTAL_LINES.items()}
    )
    lines = archive.read(tables.TOTAL_LINES, span.periods if span else None)
    return lines.select("period", *named(report=title_expr), "line")


def read_overview(archive: Store) -> DataFrame:
    """Read one row per archived period (day or range), with its sub-order count and totals at close."""
    return archive.read(tables.TOTALS)


def read_restatements(archive: Store, since: int) -> DataFrame:
    """Return the totals in release `since` that a later close restated, with old (`was`) and new (`now`) values."""
    map_entries = ", ".join(f"'{column}', {column}" for column in tables.TOTAL_AMOUNTS)
    previous = archive.read(tables.TOTALS, release=since).selectExpr(
        "period", f"explode(map({map_entries})) AS (figure, was)"
    )
    current = archive.read(tables.TOTALS).selectExpr(
        "period", f"explode(map({map_entries})) AS (figure, now)"
    )
    return derive_columns(
        previous.join(current, ["period", "figure"]).filter("was != now"),
        change=round_to_cents("now - was"),
    )
