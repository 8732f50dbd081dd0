"""Calendar arithmetic on wall-clock times (``timestamp_ntz``) and dates."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    col,
    date_add,
    date_sub,
    datediff,
    expr,
    lit,
    month,
    next_day,
    to_date,
    trunc,
    when,
    year,
)

from footfall.periods import Period


def midnight(day: date) -> Column:
    """Return the start of ``day`` as a literal, enabling predicate pushdown to the file or database scan."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def before(time_col: str, day: date) -> Column:
    """Check whether ``time_col`` is before the start of ``day``."""
    return col(time_col) < midnight(day)


def in_period(time_col: str, period: Period) -> Column:
    """Check whether ``time_col`` is within the period (start inclusive, end exclusive)."""
    return (col(time_col) >= midnight(period.start)) & before(time_col, period.end)


def month_overlaps(month_col: str, period: Period) -> Column:
    """Check whether the month starting on the date in ``month_col`` overlaps the period."""
    lower_bound, upper_bound = (
        lit(day.isoformat()).cast("date")
        for day in (period.start.replace(day=1), period.end)
    )
    return (col(month_col) >= lower_bound) & (col(month_col) < upper_bound)


def to_local_date(time_col: Column | str) -> Column:
    """Return the local date of ``time_col``."""
    return to_date(time_col)


def week_start(time_col: Column | str) -> Column:
    """Return the Saturday on or before ``time_col``. Report weeks run from Saturday to Friday."""
    return next_day(date_sub(to_local_date(time_col), 7), "Sat")


def month_start(time_col: Column | str) -> Column:
    """Truncate ``time_col`` to the first day of its month."""
    return trunc(to_local_date(time_col), "month")


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def week_end_date(time_col: str, weeks: Period) -> Column:
    """Return the end date of the week in ``weeks`` containing ``time_col``. Earlier times map to ``weeks.start``."""
    start = lit(weeks.start)
    elapsed_days = datediff(to_local_date(time_col), start)
    return when(elapsed_days < 0, start).otherwise(
        date_add(start, elapsed_days - elapsed_days % 7 + 7)
    )


def last_month_bounds(start: Column, end: Column) -> dict[str, Column]:
    """Compute the bounds of ``Period.last_month`` from start and end date columns."""
    same_month = month(start) == month(end)
    first_of_month = month_start(start)
    return {
        "last_month_start": when(same_month, add_months(first_of_month, -1)).otherwise(
            first_of_month
        ),
        "last_month_end": when(same_month, first_of_month).otherwise(start),
    }


def wall_clock_micros(time_col: Column | str) -> Column:
    """Return wall-clock microseconds since year 1. Unlike ``timestampdiff``, this ignores daylight saving time."""
    return (_interval_since_year_one(time_col).cast("decimal(18,6)") * 1_000_000).cast(
        "long"
    )


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to integer microseconds."""
    return duration // timedelta(microseconds=1)


def interval_literal(duration: timedelta) -> Column:
    """Convert ``duration`` to an interval literal for timestamp arithmetic and interval comparisons."""
    return expr(f"INTERVAL {to_micros(duration)} MICROSECONDS")


def time_bucket(time_col: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing ``time_col``. ``width`` is truncated to whole seconds."""
    width_seconds = width // timedelta(seconds=1)
    return call_function(
        "div", _interval_since_year_one(time_col).cast("long"), lit(width_seconds)
    )


def _interval_since_year_one(time_col: Column | str) -> Column:
    return (col(time_col) if isinstance(time_col, str) else time_col) - midnight(
        date.min
    )
