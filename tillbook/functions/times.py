"""Date and timestamp SQL expressions. Exports are timezone-naive, and nothing here uses the session time zone."""

from collections.abc import Iterable

_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?\z"
_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"


def parse_timestamp(text: str) -> str:
    """Parse a timestamp like `2024-11-03 09:05:00` (zero-padding optional), returning null for other input."""
    return f"if({text} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({text} AS timestamp_ntz), NULL)"


def parse_date(text: str) -> str:
    """Parse a date like `2024-11-03`, returning null for other input."""
    return f"if({text} RLIKE r'{_DATE_PATTERN}', try_cast({text} AS date), NULL)"


def month_pushdown_filter(text: str, dates: Iterable[str]) -> str:
    """Build a coarse month-prefix predicate for Parquet pushdown. Every valid timestamp on one of `dates` passes."""
    months = {date[:8] for date in dates}
    prefixes = sorted(months | {month.replace("-0", "-") for month in months})
    return (
        "(" + " OR ".join(f"startswith({text}, '{month}')" for month in prefixes) + ")"
    )


def epoch_seconds(timestamp: str, zone: str | None = None) -> str:
    """Convert a timezone-naive timestamp to Unix epoch seconds, interpreting it in `zone` (UTC by default)."""
    utc_timestamp = (
        f"convert_timezone('{zone}', 'UTC', {timestamp})" if zone else timestamp
    )
    return f"bigint({utc_timestamp} - TIMESTAMP_NTZ'1970-01-01 00:00:00')"


def week_start(date: str) -> str:
    """Return the Monday on or before `date`."""
    return f"date_sub({date}, weekday({date}))"
