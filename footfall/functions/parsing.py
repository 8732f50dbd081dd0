"""Parse timestamps and numbers from strings. Malformed or out-of-range values return null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    get,
    lit,
    regexp_replace,
    split,
    to_date,
    trim,
    try_make_timestamp_ntz,
    when,
)

from footfall.sources.schemas import AMOUNT_TYPE

# Patterns end in \z because $ would also match before a trailing newline.
_SEPARATED_TIME_PATTERN = (
    r"^[0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}([ T][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?\z"
)
_COMPACT_DATE_PATTERN = r"^([0-9]{4})([0-9]{2})([0-9]{2})\z"
_COMPACT_TIME_PATTERN = (
    r"^([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})\z"
)
_STRICT_TIME_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-5][0-9]:[0-5][0-9]\z"
)
_ID_PATTERN = r"^[0-9]{1,18}\z"
_AMOUNT_PATTERN = r"^-?[0-9]{1,14}(\.[0-9]{1,4})?\z"


def parse_datetime_parts(text: Column | str) -> Column:
    """Split a year-first date or timestamp string into an array of three or six integers.

    Accepts ``2016-2-13``, ``2016/02/13 9:05:00``, ``2016.02.13T09:05:00``, ``20160213``,
    ``20160213090500`` and mixed separators, ignoring leading and trailing spaces. Pass the result to
    ``date_from_parts`` or ``timestamp_from_parts``.
    """
    text = trim(text)
    normalized = (
        when(text.rlike(_SEPARATED_TIME_PATTERN), text)
        .when(
            text.rlike(_COMPACT_DATE_PATTERN),
            regexp_replace(text, _COMPACT_DATE_PATTERN, "$1-$2-$3"),
        )
        .when(
            text.rlike(_COMPACT_TIME_PATTERN),
            regexp_replace(text, _COMPACT_TIME_PATTERN, "$1-$2-$3 $4:$5:$6"),
        )
    )
    return split(normalized, "[^0-9]").cast("array<int>")


def date_from_parts(parts: Column) -> Column:
    """Build a date from ``parts``, returning null if the date or the optional time of day is invalid."""
    return to_date(_try_make_timestamp(parts))


def timestamp_from_parts(parts: Column) -> Column:
    """Build a ``timestamp_ntz`` from ``parts``, returning null for date-only input."""
    return when(array_size(parts) == 6, _try_make_timestamp(parts))


def _try_make_timestamp(parts: Column) -> Column:
    year, month, day, hour, minute, second = (
        coalesce(get(parts, i), lit(0)) for i in range(6)
    )
    # Spark would accept year 0 and roll second 60 over into the next minute.
    return when(
        (year >= 1) & (second < 60),
        try_make_timestamp_ntz(year, month, day, hour, minute, second),
    )


def parse_exact_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format."""
    return when(text.rlike(_STRICT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_id(text: Column) -> Column:
    """Parse an id of 1 to 18 digits as a long."""
    return when(text.rlike(_ID_PATTERN), text.try_cast("long"))


def parse_amount(text: Column) -> Column:
    """Parse an amount with an optional minus sign, 1 to 14 integer digits and up to 4 decimal places."""
    return when(text.rlike(_AMOUNT_PATTERN), text.try_cast(AMOUNT_TYPE))
