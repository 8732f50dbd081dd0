"""Drill-down queries for invoiced sales by calendar date, report period and period label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, date_add, date_sub, month

from footfall.functions.dates import (
    to_local_date,
    last_month_bounds,
    month_start,
    week_start,
)
from footfall.operators.sales import SOLD_AT, filter_purchases
from footfall.sources.tables import Tables


def sales_by_month_query(spark: SparkSession, folder: str) -> DataFrame:
    """Count transactions per calendar month."""
    return _transactions(spark, folder, month_start(SOLD_AT).alias("month_start"))


def sales_by_month_number_query(spark: SparkSession, folder: str) -> DataFrame:
    """Count transactions per month number across all years, matching how the report labels compare months."""
    return _transactions(
        spark, folder, month(to_local_date(SOLD_AT)).alias("month_number")
    )


def sales_by_date_label_query(spark: SparkSession, folder: str) -> DataFrame:
    """Count transactions per day, with the date as a string in the report's label format."""
    return _transactions(spark, folder, to_local_date(SOLD_AT).alias("day")).withColumn(
        "day", col("day").cast("string")
    )


def sales_on_week_before_query(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each trading day's transaction count with the same weekday of the previous week."""
    daily_counts = _transactions(spark, folder, to_local_date(SOLD_AT).alias("day"))
    prior_week_counts = daily_counts.select(
        date_add("day", 7).alias("day"), col("n_transaction").alias("n_week_before")
    )
    return daily_counts.join(prior_week_counts, "day", "left").fillna(0)


def sales_by_report_period_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bounds and transaction count of each report week with sales."""
    weekly_counts = _transactions(
        spark, folder, week_start(SOLD_AT).alias("period_start")
    )
    return weekly_counts.select(
        "period_start", date_add("period_start", 7).alias("period_end"), "n_transaction"
    )


def labels_by_run_date_query(
    spark: SparkSession, folder: str, days: int = 7
) -> DataFrame:
    """Return the tenant report's month labels for a run on the day after each trading day."""
    period_ends = _transactions(
        spark, folder, date_add(to_local_date(SOLD_AT), 1).alias("period_end")
    ).drop("n_transaction")
    labelled = period_ends.withColumns(
        last_month_bounds(date_sub("period_end", days), col("period_end"))
    )
    current_month_cols = {
        "current_month_start": col("last_month_end"),
        "current_month_end": col("period_end"),
    }
    return labelled.withColumns(current_month_cols)


def _transactions(spark: SparkSession, folder: str, group_key: Column) -> DataFrame:
    sales = filter_purchases(Tables.from_folder(spark, folder)["shop_sales"])
    return sales.groupBy(group_key).agg(count("*").alias("n_transaction"))
