"""Sums, ratios and null defaults with the data types required by the report schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, try_divide, when
from pyspark.sql.types import DecimalType

TOTAL_AMOUNT = DecimalType(28, 4)

# Placeholder for null strings in reports.
MISSING_TEXT = "0"


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if there are no non-null values."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(
        F.sum(value if condition is None else when(condition, value)), lit(0)
    )


def total_amount(value: Column | str, condition: Column | None = None) -> Column:
    """Compute an exact monetary ``total``, cast to a fixed decimal type that is stable under re-aggregation."""
    return total(value, condition).cast(TOTAL_AMOUNT)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Perform floating-point division, returning null instead of raising when the denominator is 0."""
    numerator = col(numerator) if isinstance(numerator, str) else numerator
    return try_divide(numerator.cast("double"), denominator)


def floor_div(numerator: Column, denominator: Column | int) -> Column:
    """Divide non-negative integers using exact arithmetic, rounding down."""
    return call_function("div", numerator, lit(denominator))


def ceil_div(numerator: Column, denominator: int) -> Column:
    """Divide non-negative integers using exact arithmetic, rounding up."""
    return floor_div(numerator + (denominator - 1), denominator)


def decode(code_col: str, labels: Mapping[int, str]) -> Column:
    """Map numeric codes to labels. Unmapped codes are cast to string, and nulls are preserved."""
    cases = [when(col(code_col) == code, label) for code, label in labels.items()]
    return coalesce(*cases, col(code_col).cast("string"))


def fill_nulls_with_zero(df: DataFrame) -> DataFrame:
    """Fill null numbers with 0 and null strings with ``'0'``, as report consumers expect."""
    return df.fillna(0).fillna(MISSING_TEXT)
