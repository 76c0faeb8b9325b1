"""Reconcile the archived detail with the warehouse manifest to determine factory payables."""

from pyspark.sql import DataFrame

from tillbook.operators import shipping
from tillbook.periods import DateRange
from tillbook.plans.archive import read_detail
from tillbook.sinks.store import Store, Table
from tillbook.vocabulary import SHIPPING_VIEW_HEADERS

SHIPPING_VIEW = Table("shipping_view")
MISSING_SHIPMENTS = Table("missing_shipments")
SHIPPED_PAYABLES = Table("shipped_payables", order_by=("fac_name",))
SHIPPED_TOTAL = Table("shipped_total", "line string", format="text")


def reconcile_shipping(
    archive: Store,
    manifest: DataFrame,
    output: Store,
    span: DateRange | None = None,
    export: DataFrame | None = None,
) -> DataFrame:
    """Publish the shipping view, the shipped payables with their total line, and the unmatched orders.

    Reads all days of `archive`, or only those in `span`, without modifying it. Given the raw order `export`, each
    unmatched order is flagged with whether it appears there. Return the stored view with the detail's column names.
    """
    return reconcile_detail(read_detail(archive, span), manifest, output, export)


def reconcile_detail(
    detail: DataFrame,
    manifest: DataFrame,
    output: Store,
    export: DataFrame | None = None,
) -> DataFrame:
    """Reconcile any stored `detail` that has the shipping view columns. See `reconcile_shipping`."""
    with output.release() as release:
        release.replace(
            SHIPPING_VIEW,
            shipping.build_shipping_view(
                shipping.filter_shipped_orders(detail, manifest)
            ),
        )
        release.replace(
            MISSING_SHIPMENTS, shipping.missing_shipments(manifest, detail, export)
        )
        view = release.read(SHIPPING_VIEW).toDF(*SHIPPING_VIEW_HEADERS)
        release.replace(SHIPPED_TOTAL, shipping.format_shipped_total(view))
        release.replace(SHIPPED_PAYABLES, shipping.compute_shipped_payables(view))
    return view
