"""Date ranges and their reporting periods."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `start` to `end`, reported per day and as a whole."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(f"the start {self.start} is after the end {self.end}")

    @classmethod
    def of(cls, start: date | str, end: date | str) -> DateRange:
        """Create a range from two dates or `yyyy-MM-dd` strings."""
        return cls(date.fromisoformat(str(start)), date.fromisoformat(str(end)))

    @property
    def label(self) -> str:
        """The period label for the whole range, e.g. `2024-10-19To2024-12-15`."""
        return f"{self.start}To{self.end}"

    @property
    def days(self) -> list[str]:
        """Every day of the range, as `yyyy-MM-dd`."""
        return [
            str(self.start + timedelta(offset))
            for offset in range((self.end - self.start).days + 1)
        ]

    @property
    def periods(self) -> list[str]:
        """The daily period labels, followed by the label for the whole range."""
        return [*self.days, self.label]

    def extended(self, days: int) -> DateRange:
        """Return a copy of the range with its end date shifted by `days`."""
        return DateRange(self.start, self.end + timedelta(days))

    def holds(self, date_expr: str) -> str:
        """Return a SQL predicate that is true when `date_expr` falls within the range."""
        return f"({date_expr} BETWEEN DATE'{self.start}' AND DATE'{self.end}')"
