"""Time series operators: gap filling, running totals and pivoting.

Inputs have one row per series and date, so every window is bounded by the number of dates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

DAILY = "INTERVAL 1 DAY"
WEEKLY = "INTERVAL 7 DAY"
MONTHLY = "INTERVAL 1 MONTH"


def explode_date_range(
    first: Column | date, last: Column | date, step: str = DAILY
) -> Column:
    """Explode a row into one row per date from ``first`` to ``last`` inclusive. An empty range drops the row."""
    first, last = lit(first), lit(last)
    return explode(when(first <= last, sequence(first, last, expr(step))))


def fill_gaps(
    series: DataFrame,
    keys: Sequence[str],
    date_col: str,
    step: str = DAILY,
    first: Column | date | None = None,
    last: Column | date | None = None,
) -> DataFrame:
    """Add a zero-filled row for every date missing from ``date_col`` in each series.

    Each series covers its own date range, extended to ``first`` and ``last`` if provided. Every row is exploded over
    the dates up to the next row, so the input is read once and no join is needed.
    """
    date_window = Window.partitionBy(*keys).orderBy(date_col)
    row_date = col(date_col)
    start = (
        row_date
        if first is None
        else when(lag(date_col).over(date_window).isNull(), least(row_date, lit(first)))
    )
    stop = row_date if last is None else greatest(row_date, lit(last))
    date_ranges = series.withColumns(
        {
            "_from": coalesce(start, row_date),
            "_to": coalesce(lead(date_col).over(date_window) - expr(step), stop),
        }
    )
    measures = [
        when(col("_date") == row_date, col(name))
        .otherwise(lit(0).cast(data_type))
        .alias(name)
        for name, data_type in series.dtypes
        if name not in (*keys, date_col)
    ]
    return date_ranges.withColumn(
        "_date", explode_date_range(col("_from"), col("_to"), step)
    ).select(*keys, col("_date").alias(date_col), *measures)


def running_total(value: Column | str, keys: Sequence[str], date_col: str) -> Column:
    """Return the cumulative sum of ``value`` per series, up to and including the row's date."""
    return F.sum(value).over(
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def pivot_to_wide(
    series: DataFrame,
    key: str,
    date_col: str,
    labels: Mapping[str, str],
    measures: Mapping[str, str],
) -> DataFrame:
    """Pivot to one row per date, with a ``<label>_<suffix>`` column for each labelled series and measure.

    ``labels`` maps values of ``key`` to labels, and ``measures`` maps columns to suffixes. Dates missing from a
    series are filled with 0.
    """
    return series.groupBy(date_col).agg(
        *[
            F.sum(when(col(key) == value, col(measure)).otherwise(0)).alias(
                f"{label}_{suffix}"
            )
            for value, label in labels.items()
            for measure, suffix in measures.items()
        ]
    )
