"""Data quality gate for a strict close: publish only if every check passes."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from tillbook.functions.columns import named
from tillbook.operators import checks, ledger, orders
from tillbook.operators.relational import scalar_aggregate, union_all
from tillbook.plans import landing, tables
from tillbook.plans.books import Books
from tillbook.plans.stages import publish_detail
from tillbook.sinks.store import Store, Table
from tillbook.sources.exports import FEED_TABLES
from tillbook.workspace import materialize

ROW_CHECKS = ("bad_sku", "bad_time", "line_total")
CHECKS = (
    "not_null",
    "unique_keys",
    "order_totals",
    "catalog_coverage",
    "lifecycle",
    *ROW_CHECKS,
)
VALIDATION_RESULTS = Table("verdict")


class ValidationFailed(Exception):
    """Raised when inputs fail strict validation. `violations` maps each failed check to its violation count."""

    def __init__(self, violations: dict[str, int]):
        super().__init__(
            "failed checks: "
            + ", ".join(f"{name} ({count})" for name, count in violations.items())
        )
        self.violations = violations


def violations_table(check: str) -> Table:
    """Return the table that stores the violations of `check`."""
    return Table(f"violations/{check}")


def run_checks(books: Books, validation_store: Store) -> DataFrame:
    """Run all checks, write their violations to `validation_store`, and return one result row per check."""
    quarantine_table = tables.get_quarantine_table("sub_orders")
    with validation_store.release() as release:
        release.replace(quarantine_table, books.quarantined("sub_orders"))
        release.replace(
            violations_table("order_totals"),
            orders.find_unbalanced_orders(books.feeds["sub_orders"]),
        )
        release.replace(violations_table("unique_keys"), books.duplicate_keys())
        release.replace(
            violations_table("not_null"),
            books.missing_values().filter("null_count > 0"),
        )
        settled = books.with_settlements(
            books.with_fake_flag(books.priced.filter(ledger.HAS_COST))
        )
        release.replace(
            violations_table("lifecycle"),
            checks.find_unshipped_completed_orders(settled),
        )
        release.replace(
            violations_table("catalog_coverage"),
            checks.find_uncatalogued_skus(books.priced, books.catalog),
        )
        invalid_orders = release.read(quarantine_table)
        for check in ROW_CHECKS:
            release.replace(
                violations_table(check),
                invalid_orders.filter(f"find_in_set('{check}', reasons) > 0"),
            )
        counts = materialize(
            union_all(
                _count_violations(check, release.read(violations_table(check)))
                for check in CHECKS
            )
        )
        release.replace(
            VALIDATION_RESULTS,
            counts.withColumn("may_publish", scalar_aggregate(counts, "every(passed)")),
        )
    return validation_store.read(VALIDATION_RESULTS)


def require_valid(books: Books, validation_store: Store) -> None:
    """Run all checks, and raise `ValidationFailed` if any of them fails."""
    failed = run_checks(books, validation_store).filter("NOT passed").collect()
    if failed:
        raise ValidationFailed(
            {check.check_name: check.violations for check in sorted(failed)}
        )


def require_no_violations(
    violations: Mapping[str, DataFrame], validation_store: Store
) -> None:
    """Write the `violations` of additional checks, and raise `ValidationFailed` if there are any."""
    with validation_store.release() as release:
        for check, df in violations.items():
            release.replace(violations_table(check), df)
    counts = {
        check: validation_store.read(violations_table(check)).count()
        for check in violations
    }
    if any(counts.values()):
        raise ValidationFailed(
            {check: count for check, count in counts.items() if count}
        )


def require_complete(
    landing_store: Store, validation_store: Store, optional_feeds: Collection[str] = ()
) -> None:
    """Raise `ValidationFailed` if a download was unusable, or a feed not in `optional_feeds` has no file.

    `optional_feeds` accepts feed names or their input table names.
    """
    required = [
        feed
        for feed in landing.CLOSE_FEEDS
        if feed not in optional_feeds and FEED_TABLES[feed] not in optional_feeds
    ]
    missing = landing.find_missing_feeds(landing_store, required)
    require_no_violations(
        {
            "rejected_files": landing.read_unusable_files(landing_store),
            "absent_feeds": missing,
        },
        validation_store,
    )


def publish_if_valid(
    books: Books, validation_store: Store, archive: Store
) -> DataFrame:
    """Publish and return the detail, or raise `ValidationFailed` and leave the archive unchanged."""
    require_valid(books, validation_store)
    return publish_detail(archive, books)


def _count_violations(check: str, violations: DataFrame) -> DataFrame:
    count_expr = "nvl(sum(null_count), 0)" if check == "not_null" else "count(*)"
    return violations.agg(
        *named(
            check_name=f"'{check}'", violations=count_expr, passed=f"{count_expr} = 0"
        )
    )
