"""Validation of candidate sales sources before the reports depend on them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct

from footfall.functions.measures import TOTAL_AMOUNT, total_amount
from footfall.operators.frames import union_by_name
from footfall.sources.schemas import (
    AMOUNT_TYPE,
    SCHEMAS,
    AmountPrecisionError,
    enforce_schema,
)


def validate_sales_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Validate each named source against the ``shop_sales`` schema and profile its amount columns.

    ``n_values`` counts a column's non-null values and ``n_unfit`` those that cannot be cast losslessly. A source with
    any such value is not ``accepted``; for accepted sources, ``total`` is the exact sum of the loaded values.
    """
    return union_by_name(
        _validate_source(name, sales_df) for name, sales_df in sources.items()
    )


def _validate_source(name: str, sales_df: DataFrame) -> DataFrame:
    try:
        sales_df, lossy_counts = enforce_schema(sales_df, "shop_sales"), {}
    except AmountPrecisionError as error:
        lossy_counts = error.counts
    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            count(field.name).alias("n_values"),
            lit(lossy_counts.get(field.name, 0)).cast("long").alias("n_unfit"),
            lit(not lossy_counts).alias("accepted"),
            (
                lit(None).cast(TOTAL_AMOUNT)
                if lossy_counts
                else total_amount(field.name)
            ).alias("total"),
        )
        for field in SCHEMAS["shop_sales"]
        if field.dataType == AMOUNT_TYPE
    ]
    return sales_df.agg(array(*column_stats).alias("columns")).select(
        lit(name).alias("source"), inline("columns")
    )
