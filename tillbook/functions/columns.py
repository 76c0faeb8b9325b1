"""Helpers for building aliased columns from SQL, plus general-purpose SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(**expressions: str) -> list[Column]:
    """Return each SQL expression as a column aliased to its keyword, for use in `select` and `agg`."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def derive_columns(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword argument."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; `trim` only removes ASCII spaces."""
    return (
        rf"regexp_replace({text}, r'^\p{{IsWhite_Space}}+|\p{{IsWhite_Space}}+\z', '')"
    )


def any_null(columns: Iterable[str]) -> str:
    return "(" + " OR ".join(f"{column} IS NULL" for column in columns) + ")"


def all_matching_labels(conditions: Mapping[str, str]) -> str:
    """Return the comma-separated labels of all true conditions, or an empty string if none match."""
    label_exprs = ", ".join(
        f"if({condition}, '{label}', NULL)" for label, condition in conditions.items()
    )
    return f"concat_ws(',', {label_exprs})"


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Return the label of the first true condition, falling back to `otherwise` (null by default)."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in conditions.items()
    )
    return (
        f"CASE {when_clauses} END"
        if otherwise is None
        else f"CASE {when_clauses} ELSE '{otherwise}' END"
    )
