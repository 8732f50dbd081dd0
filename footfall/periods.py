"""Reporting periods: half-open date ranges in wall-clock time."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta

_DATE_PATTERNS = (
    re.compile(r"([0-9]{4})[-/.]([0-9]{1,2})[-/.]([0-9]{1,2})"),
    re.compile(r"([0-9]{4})([0-9]{2})([0-9]{2})"),
)


def parse_date(value: date | str) -> date:
    """Parse a date or a year-first string such as ``2016-2-13``, ``2016/02/13`` or ``20160213``."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    for pattern in _DATE_PATTERNS:
        if isinstance(value, str) and (match := pattern.fullmatch(value.strip())):
            try:
                return date(*map(int, match.groups()))
            except ValueError as error:
                raise ValueError(f"unreadable date {value!r}: {error}") from error
    raise ValueError(
        f"unreadable date {value!r}: expected year, month and day, such as 2016-02-13"
    )


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive); empty if the two are equal."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(f"a period cannot end before it starts, got {self}")

    def __str__(self) -> str:
        return f"[{self.start}, {self.end})"

    @classmethod
    def parse(cls, text: str) -> Period:
        """Read a period back from its own text, such as ``[2016-02-06, 2016-02-13)``."""
        return cls.between(*text.strip("[)").split(","))

    @classmethod
    def between(cls, start: date | str, end: date | str) -> Period:
        """Create a period from ``start`` to ``end``, each a date or a date string."""
        return cls(parse_date(start), parse_date(end))

    @classmethod
    def ending(cls, end: date | str, days: int = 7) -> Period:
        """Create a period of ``days`` days ending at ``end`` (exclusive)."""
        if isinstance(days, bool) or not isinstance(days, int) or days < 1:
            raise ValueError(
                f"the length of a period must be a positive whole number of days, got {days!r}"
            )
        end = parse_date(end)
        return cls(end - timedelta(days), end)

    @property
    def days(self) -> int:
        return (self.end - self.start).days

    @property
    def last_day(self) -> date:
        return self.end - timedelta(1)

    @property
    def previous(self) -> Period:
        """The immediately preceding period of the same length."""
        return self.shifted(-self.days)

    @property
    def last_month(self) -> Period:
        """The period that the tenant report labels as last month.

        If ``start`` and ``end`` fall in different months, this is the part of the starting month before
        ``start``; otherwise it is the full previous month. Only month numbers are compared, not years.
        """
        previous_month = Month.before(self.start)
        if self.start.month == self.end.month:
            return Period(previous_month.start, previous_month.end)
        return Period(previous_month.end, self.start)

    @property
    def current_month(self) -> Period:
        """The period that the tenant report labels as the current month: from ``last_month.end`` to ``end``."""
        return Period(self.last_month.end, self.end)

    def shifted(self, days: int) -> Period:
        """Return this period shifted forward by ``days`` days."""
        return Period(self.start + timedelta(days), self.end + timedelta(days))

    def week_ends(self) -> list[date]:
        """Return the exclusive end dates of the consecutive weeks that make up this period."""
        if self.days == 0 or self.days % 7:
            raise ValueError(f"{self} is not a whole number of weeks")
        return [self.start + timedelta(offset) for offset in range(7, self.days + 1, 7)]


class Month(Period):
    """A calendar month. Its comparison period is the full previous month, even if their lengths differ."""

    @classmethod
    def before(cls, day: date | str) -> Month:
        """Return the month before the one containing ``day``."""
        end = parse_date(day).replace(day=1)
        return cls((end - timedelta(1)).replace(day=1), end)

    @property
    def previous(self) -> Period:
        return Month.before(self.start)

    last_month = previous
