"""Drill-down queries for the sales that pass each report filter. Duplicates are preserved unless noted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from footfall.functions.dates import week_start
from footfall.functions.predicates import is_corrected, is_invoiced, is_non_shop
from footfall.operators.members import get_frozen_member_ids
from footfall.operators.sales import (
    INVOICED_AMOUNT,
    PAID_AMOUNT,
    SALE_COLUMNS,
    SOLD_AT,
    find_duplicate_keys,
)
from footfall.operators.shops import join_reported_malls
from footfall.periods import Period
from footfall.plans.freezes import unfrozen_sales
from footfall.plans.mall_report import get_eligible_grants, grants_with_sales
from footfall.plans.tenant_report import corrected_history
from footfall.presets import REPORT_WEEK
from footfall.rules import DEFAULT_RULES
from footfall.sources.tables import Tables


def all_sales_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return the schema-validated sales table used by the reports."""
    return Tables.from_folder(spark, folder)["shop_sales"]


def sales_without_notes_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return all sales without the cashier remark and posting time columns, which no report uses."""
    return all_sales_query(spark, folder).drop("remark", "posted_datetime")


def sales_with_discounts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Add each sale's report week and discount: the invoiced amount (used to filter) minus the paid amount (summed)."""
    derived_cols = {
        "week_start": week_start(SOLD_AT),
        "discount": col(INVOICED_AMOUNT) - col(PAID_AMOUNT),
    }
    return _read_sales(spark, folder).withColumns(derived_cols)


def sales_with_presumed_payment_query(spark: SparkSession, folder: str) -> DataFrame:
    """Add a payment column that falls back to the invoiced amount for null payments, which the reports sum as 0."""
    return _read_sales(spark, folder).withColumn(
        "presumed_payment", coalesce(PAID_AMOUNT, INVOICED_AMOUNT)
    )


def period_sales_query(
    spark: SparkSession, folder: str, period: Period = REPORT_WEEK
) -> DataFrame:
    """Return the sales in the period (start inclusive, end exclusive)."""
    return (
        Tables.from_folder(spark, folder)
        .during("shop_sales", period)
        .select(*SALE_COLUMNS)
    )


def earlier_sales_query(
    spark: SparkSession, folder: str, period: Period = REPORT_WEEK
) -> DataFrame:
    """Return all sales before the period."""
    return (
        Tables.from_folder(spark, folder)
        .before("shop_sales", period.start)
        .select(*SALE_COLUMNS)
    )


def invoiced_sales_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return all sales except refunds and those with a zero or null invoiced amount."""
    return _read_sales(spark, folder).filter(is_invoiced())


def real_shop_sales_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales with a non-null shop id, excluding service desks and test tills."""
    return _read_sales(spark, folder).filter(~is_non_shop(DEFAULT_RULES))


def block_list_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ids of frozen members, whose sales and points are excluded from the reports."""
    return get_frozen_member_ids(Tables.from_folder(spark, folder)["members"])


def unfrozen_sales_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return invoiced sales, excluding those of frozen members."""
    return unfrozen_sales(Tables.from_folder(spark, folder))


def corrected_sales_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return invoiced sales that match a correction rule, regardless of member."""
    return invoiced_sales_query(spark, folder).filter(is_corrected(DEFAULT_RULES))


def corrected_history_query(
    spark: SparkSession, folder: str, period: Period = REPORT_WEEK
) -> DataFrame:
    """Return the deduplicated unfrozen and corrected frozen sales used for the tenant report's to-date metrics."""
    return corrected_history(Tables.from_folder(spark, folder), period)


def sales_with_malls_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales with their mall id and name, excluding non-shops and unknown malls."""
    tables = Tables.from_folder(spark, folder)
    return join_reported_malls(tables["shop_sales"], tables, DEFAULT_RULES).select(
        *SALE_COLUMNS, "mall_id", "mall_name"
    )


def repeated_sales_query(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate sale ids. Period metrics count every row, while lifetime metrics count each id once."""
    return find_duplicate_keys(all_sales_query(spark, folder), "sales_id")


def period_grants_query(
    spark: SparkSession, folder: str, period: Period = REPORT_WEEK
) -> DataFrame:
    """Return the sale id and points of each grant eligible for the mall report."""
    grants = get_eligible_grants(Tables.from_folder(spark, folder), period)
    return grants.select("sales_id", col("point").alias("point_issue"))


def grants_with_sales_query(
    spark: SparkSession, folder: str, period: Period = REPORT_WEEK
) -> DataFrame:
    """Return each grant counted in the mall report, with its mall and the number of matching sale rows."""
    return grants_with_sales(Tables.from_folder(spark, folder), period)


def _read_sales(spark: SparkSession, folder: str) -> DataFrame:
    return all_sales_query(spark, folder).select(*SALE_COLUMNS)
