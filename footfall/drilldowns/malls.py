"""Drill-down queries for each mall report measure, keyed by mall id to distinguish malls with the same name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from footfall.functions.measures import safe_divide, total, total_amount
from footfall.operators.frames import union_by_name
from footfall.operators.members import exclude_frozen
from footfall.operators.sales import (
    PAID_AMOUNT,
    counted_sales,
    get_invoiced_sales,
    aggregate_by_member,
    roll_up_member_totals,
    deduplicate_with_count,
)
from footfall.operators.shops import join_reported_malls
from footfall.periods import Period
from footfall.plans.buyers import lifetime_buyers, shop_buyers
from footfall.plans.mall_report import get_eligible_grants, dated_sales_report
from footfall.presets import IDLE_WEEK, REPORT_WEEK
from footfall.rules import DEFAULT_RULES
from footfall.sources.tables import Tables


def mall_buyers_query(
    spark: SparkSession, folder: str, period: Period = REPORT_WEEK
) -> DataFrame:
    """Count distinct buyers per mall in the period."""
    tables = Tables.from_folder(spark, folder)
    sales = join_reported_malls(
        get_invoiced_sales(tables, period), tables, DEFAULT_RULES
    )
    mall_totals = roll_up_member_totals(
        exclude_frozen(aggregate_by_member(sales, "mall_id"), tables["members"]),
        "mall_id",
    )
    return mall_totals.select("mall_id", col("unique_purchaser").alias("n_uniq_member"))


def mall_lifetime_buyers_query(
    spark: SparkSession, folder: str, period: Period = REPORT_WEEK
) -> DataFrame:
    """Count lifetime distinct buyers per mall as of the period end."""
    tables = Tables.from_folder(spark, folder)
    return lifetime_buyers(shop_buyers(tables.before("shop_sales", period.end)), tables)


def mall_spend_query(
    spark: SparkSession, folder: str, period: Period = REPORT_WEEK
) -> DataFrame:
    """Return the total paid amount and transaction count per mall in the period."""
    sales = counted_sales(Tables.from_folder(spark, folder), period, DEFAULT_RULES)
    return sales.groupBy("mall_id").agg(
        total_amount(PAID_AMOUNT).alias("total_purchase"),
        count("*").alias("n_transaction"),
    )


def mall_average_ticket_query(
    spark: SparkSession, folder: str, period: Period = REPORT_WEEK
) -> DataFrame:
    """Return the average transaction amount per mall. Unlike ``avg``, the denominator includes null payments."""
    average = safe_divide("total_purchase", "n_transaction").alias(
        "avg_transaction_amount"
    )
    return mall_spend_query(spark, folder, period).select("mall_id", average)


def mall_points_query(
    spark: SparkSession, folder: str, period: Period = REPORT_WEEK
) -> DataFrame:
    """Sum points per mall where both the grant and its sale are in the period. Malls with no such grant are omitted."""
    tables = Tables.from_folder(spark, folder)
    points_by_sale = (
        get_eligible_grants(tables, period)
        .groupBy("sales_id")
        .agg(F.sum("point").alias("points"))
    )
    sales = deduplicate_with_count(
        counted_sales(tables, period, DEFAULT_RULES), "mall_id"
    ).join(points_by_sale, "sales_id")
    return sales.groupBy("mall_id").agg(
        total(col("points") * col("n_copies")).alias("total_point_issue")
    )


def chosen_mall_reports_query(
    spark: SparkSession,
    folder: str,
    periods: Sequence[Period] = (REPORT_WEEK, IDLE_WEEK),
) -> DataFrame:
    """Union the mall reports for ``periods``. A period with no sales adds no rows, regardless of earlier periods."""
    tables = Tables.from_folder(spark, folder)
    return union_by_name(dated_sales_report(tables, period) for period in periods)
