"""Factory invoice matching and payment jobs. Rerunning a job overwrites all of its output."""

from pyspark.sql import DataFrame

from tillbook.functions.columns import derive_columns
from tillbook.operators import invoices
from tillbook.operators.shipping import filter_shipped_orders
from tillbook.plans import tables
from tillbook.plans.books import Books
from tillbook.sinks.store import Store, Table
from tillbook.tasks import run_concurrently
from tillbook.workspace import materialize_table

MATCHES = Table("invoice_matches")
HELD_LINES = Table("held_invoice_lines")
INVALID_LINES = tables.get_quarantine_table("factory_invoices")

# Factory names are free text, so partition by a hash of the name and keep the name as a data column.
DIFFERENCES = Table("invoice_differences", partition_by=("factory",))
PAYMENT_ADVICE = Table("payment_advice", partition_by=("factory",))


def match_invoices(books: Books, store: Store) -> DataFrame:
    """Publish invoice match results, differences per factory and invalid lines. Return the match results."""
    validated_lines, payments = _materialize_inputs(books)
    with store.release() as release:
        release.replace(INVALID_LINES, validated_lines.filter("reasons != ''"))
        release.replace(
            MATCHES,
            invoices.match_invoices(validated_lines.filter("reasons = ''"), payments),
        )
        release.replace(
            DIFFERENCES,
            _with_factory_partition(
                release.read(MATCHES).filter("finding != 'matched'")
            ),
        )
    return store.read(MATCHES)


def run_payments(books: Books, store: Store) -> DataFrame:
    """Publish each factory's payment advice and the lines that are not paid as billed. Return the advice."""
    validated_lines, payments = _materialize_inputs(books)
    shipped = filter_shipped_orders(payments, books.feeds["shipping_manifest"])
    approved = materialize_table(
        invoices.approve_lines(
            validated_lines.filter("reasons = ''").drop("reasons"), shipped
        )
    )
    with store.release() as release:
        release.replace(INVALID_LINES, validated_lines.filter("reasons != ''"))
        release.replace(HELD_LINES, approved.filter("approved != amount"))
        release.replace(
            PAYMENT_ADVICE,
            _with_factory_partition(invoices.build_payment_advice(approved)),
        )
    return store.read(PAYMENT_ADVICE).drop("factory")


def _materialize_inputs(books: Books) -> list[DataFrame]:
    validated_lines = invoices.validate_lines(books.feeds["factory_invoices"])
    return run_concurrently(
        books.spark, lambda: materialize_table(validated_lines), lambda: books.payments
    )


def _with_factory_partition(df: DataFrame) -> DataFrame:
    return derive_columns(df, factory="md5(fac_name)")
