"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook.queries import (
    audits,
    bookkeeping,
    closing,
    ingest,
    insights,
    invoices,
    live,
    predictions,
    quality,
    shipping,
    updates,
)

QUERY_MODULES = (
    closing,
    ingest,
    bookkeeping,
    quality,
    shipping,
    invoices,
    audits,
    insights,
    updates,
    live,
    predictions,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
