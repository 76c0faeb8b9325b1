"""SQL expressions for parsing, summing, rounding and formatting exact decimal amounts."""

from tillbook.schemas import CENTS, MONEY

# Amounts that differ by less than this are treated as equal.
TOLERANCE = "0.0001"

# A spreadsheet number: ASCII digits with an optional sign, decimal point, exponent and surrounding spaces.
_NUMBER_PATTERN = r"^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"


def cast_money(amount: str) -> str:
    """Cast to the money type, which has four decimal places."""
    return f"CAST({amount} AS {MONEY})"


def round_to_cents(amount: str) -> str:
    """Round to two decimal places using half-even rounding."""
    return f"CAST(bround({amount}, 2) AS {CENTS})"


def total(amount: str, where: str | None = None) -> str:
    """Build an exact sum aggregate that returns 0 when there are no values."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return cast_money(f"coalesce(sum({amount}){filter_clause}, 0)")


def safe_divide(dividend: str, divisor: str) -> str:
    """Divide without rounding, returning null if the divisor is 0."""
    return f"try_divide(double({dividend}), double({divisor}))"


def amounts_match(left: str, right: str) -> str:
    """Check whether two amounts differ by less than `TOLERANCE`, returning null if either is null."""
    return f"(abs(({left}) - ({right})) < {TOLERANCE})"


def parse_amount(text: str, data_type: str = MONEY) -> str:
    """Parse `text` as `data_type`, rounding half up. Return null on overflow or non-numeric input.

    The magnitude is checked as a double first to avoid expanding an extreme exponent into digits.
    """
    magnitude = f"abs(try_cast({text} AS double))"
    parsed = f"CASE WHEN {magnitude} < 1e-40 THEN CAST(0 AS {data_type}) WHEN {magnitude} < 1e40 THEN try_cast({text} AS {data_type}) END"
    return f"if({text} RLIKE r'{_NUMBER_PATTERN}', {parsed}, NULL)"


def parse_count(text: str) -> str:
    """Parse an integer in any numeric notation (`2`, `2.0`, `2e0`), returning null for other input."""
    parsed = parse_amount(text, "decimal(38,27)")
    return f"if({parsed} % 1 = 0, try_cast({parsed} AS int), NULL)"


def amount_text(amount: str) -> str:
    """Format with two decimal places, dropping the second if it is zero: `66.0`, `-13.8`, `12.95`."""
    return f"regexp_replace(string(CAST({amount} AS {CENTS})), '0$', '')"
