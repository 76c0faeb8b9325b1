"""The chain from raw feeds to the detail, in one place for every job to draw on."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import bills, catalog, checks, ledger, orders
from tillbook.schemas import BILL_TABLES, LEDGER
from tillbook.sources.feeds import Feeds
from tillbook.tasks import run_concurrently, spread
from tillbook.workspace import materialize_table

# The sources from which each stage sets rows aside.
UNCOSTED = "uncosted_orders"
LEDGER_SOURCES = ("sub_orders", *BILL_TABLES, "refunds")
CATALOG_SOURCES = ("listing_rules", "price_rows")

_INVALID_ROW_FINDERS = {
    "settlements": bills.faulty_settlements,
    "marketing_bills": bills.faulty_marketing_bills,
    "fee_bills": bills.faulty_fee_bills,
    "refunds": bills.faulty_refunds,
    "listing_rules": catalog.faulty_listing_rules,
}


def _stage(build: Callable) -> property:
    """A property that is built once, even when jobs that run side by side ask for it at the same time."""

    @wraps(build)
    def built(books: Books):
        with books._locks.setdefault(build.__name__, Lock()):
            if build.__name__ not in books._stages:
                books._stages[build.__name__] = build(books)
        return books._stages[build.__name__]

    return property(built)


class Books:
    """Each stage is built when it is first used, and reads only the feeds that it needs.

    Most stages are lazy. Those that are read several times are written as Parquet at once, so that each reader
    takes only the columns that it needs, and joins know their size.
    """

    def __init__(self, feeds: Feeds, paid: DataFrame | None = None):
        """With `paid`, the books cover only those already validated sub-orders."""
        self.feeds = feeds
        self.spark = feeds.spark
        self._stages = {} if paid is None else {"paid": paid}
        self._locks: dict[str, Lock] = {}

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Books:
        """The books of the input tables in `folder`."""
        return cls(Feeds(spark, folder))

    @_stage
    def bills(self) -> list[DataFrame]:
        """The settlement, marketing and fee bills, raw."""
        return [self.feeds[name] for name in BILL_TABLES]

    @_stage
    def rules(self) -> DataFrame:
        """The usable listing rules."""
        return materialize_table(
            catalog.parse_listing_rules(self.feeds["listing_rules"])
        )

    @_stage
    def cleaned_prices(self) -> DataFrame:
        """Every listing's price rows, faulty ones included."""
        return materialize_table(
            catalog.clean_price_rows(
                self.rules, catalog.parse_prices(self.feeds["price_rows"])
            )
        )

    @_stage
    def catalog(self) -> DataFrame:
        """Cost, postage, list price and factory per listing and SKU."""
        return catalog.get_valid_price_rows(self.cleaned_prices)

    @_stage
    def screened(self) -> DataFrame:
        """The whole order export, with repeated ids and unbalanced orders marked."""
        return orders.flag_cross_row_errors(self.feeds["sub_orders"])

    @_stage
    def paid(self) -> DataFrame:
        """The valid, paid sub-orders, one row each."""
        return orders.paid_orders(
            spread(self.screened, "sub_trade_id", scan=self.feeds["sub_orders"])
        )

    @_stage
    def flagged(self) -> DataFrame:
        """Paid sub-orders with `fake_trade`."""
        return self.with_fake_flag(self.paid)

    @_stage
    def named(self) -> DataFrame:
        """Paid sub-orders under the SKU name that their listing's price sheet uses."""
        return ledger.resolve_sku_names(self.paid, self.rules)

    @_stage
    def ledger(self) -> DataFrame:
        """Paid sub-orders with their settlement, fees and refund."""
        return self.with_bills(self.with_refunds(self.paid)).selectExpr(*LEDGER)

    @_stage
    def catalogued(self) -> DataFrame:
        """All paid sub-orders with the catalog's amounts and factory, which are null for a SKU that it lacks."""
        return ledger.attach_catalog(
            *run_concurrently(self.spark, lambda: self.named, lambda: self.catalog)
        )

    @_stage
    def costed(self) -> DataFrame:
        """The paid sub-orders that the catalog knows, with `fake_trade`."""
        return self.with_fake_flag(self.catalogued.filter(ledger.HAS_COST))

    @_stage
    def priced(self) -> DataFrame:
        """`catalogued`, computed once."""
        return materialize_table(self.catalogued)

    @_stage
    def refunded(self) -> DataFrame:
        """The one successful refund of each sub-order that has one, computed once."""
        return materialize_table(bills.get_successful_refunds(self.feeds["refunds"]))

    @_stage
    def payments(self) -> DataFrame:
        """Costed sub-orders with their postage and what the factory is owed."""
        priced, refunded = run_concurrently(
            self.spark, lambda: self.priced, lambda: self.refunded
        )
        return ledger.compute_factory_payments(
            priced.filter(ledger.HAS_COST), refunded, self.feeds["fake_orders"]
        )

    @_stage
    def detail(self) -> DataFrame:
        """Every figure of every costed sub-order, down to its profit."""
        return ledger.profit_detail(self.with_bills(self.payments))

    def with_refunds(self, rows: DataFrame) -> DataFrame:
        return ledger.attach_refunds(rows, self.feeds["refunds"])

    def with_settlements(self, rows: DataFrame) -> DataFrame:
        return ledger.attach_settlements(rows, self.feeds["settlements"])

    def with_bills(self, rows: DataFrame) -> DataFrame:
        return ledger.attach_bills(rows, *self.bills)

    def with_fake_flag(self, rows: DataFrame) -> DataFrame:
        return ledger.flag_fake_orders(rows, self.feeds["fake_orders"])

    def missing_values(self) -> DataFrame:
        """How many values each required column lacks."""
        return checks.missing_values(
            self.feeds["sub_orders"], *self.bills, self.cleaned_prices
        )

    def duplicate_keys(self) -> DataFrame:
        """The keys that a feed or the catalog repeats."""
        feeds = (self.feeds[name] for name in ("sub_orders", "fee_bills", "refunds"))
        return checks.duplicate_keys(*feeds, self.cleaned_prices)

    def quarantined(self, source: str) -> DataFrame:
        """The rows of `source` that the books set aside, whole and with their `reasons`."""
        if source == UNCOSTED:
            return ledger.uncosted_orders(self.priced)
        if source == "sub_orders":
            return orders.get_invalid_orders(self.screened)
        if source == "price_rows":
            return catalog.get_invalid_price_rows(self.cleaned_prices)
        return _INVALID_ROW_FINDERS[source](self.feeds[source])
