"""Queries that reconcile factory invoices against booked payables."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans import invoicing
from tillbook.plans.books import Books
from tillbook.queries.defaults import get_output_store


def factory_invoice_match(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compare invoiced and booked goods and postage amounts per parcel, and list discrepancies per factory."""
    return invoicing.match_invoices(
        Books.open(spark, folder), get_output_store(spark, output)
    )


def factory_payment_run(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute the amounts to pay and hold per invoice. Only payables for shipped orders are paid, at most once."""
    return invoicing.run_payments(
        Books.open(spark, folder), get_output_store(spark, output)
    )
