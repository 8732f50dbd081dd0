"""Loyalty points: issuance, coupon redemption and reconciliation with the mall report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, lit, when

from footfall.functions.dates import to_local_date, month_start, week_start
from footfall.functions.measures import total
from footfall.functions.predicates import holds, is_invoiced, is_non_shop
from footfall.operators.members import with_frozen_flag, exclude_frozen
from footfall.operators.sales import SOLD_AT, deduplicate_sales
from footfall.operators.series import WEEKLY, fill_gaps, running_total
from footfall.operators.shops import with_mall_flag
from footfall.presets import REPORT_WEEK
from footfall.rules import DEFAULT_RULES, Rules
from footfall.sources.tables import Tables


def get_point_movements(tables: Tables) -> DataFrame:
    """Union grants (``earned``) and coupons (``spent``) with their member and date, dropping null timestamps."""
    earned = tables["point_issues"].select(
        "member_id", col("created_datetime").alias("time"), col("point").alias("earned")
    )
    spent = tables["coupons"].select(
        "member_id",
        col("issue_datetime").alias("time"),
        col("point_cost").alias("spent"),
    )
    return (
        earned.unionByName(spent, allowMissingColumns=True)
        .filter(col("time").isNotNull())
        .select("member_id", to_local_date("time").alias("mydate"), "earned", "spent")
    )


def points_issued_and_redeemed(tables: Tables) -> DataFrame:
    """Return a gap-filled weekly series of points issued, redeemed and outstanding, excluding frozen members."""
    weekly_totals = (
        exclude_frozen(get_point_movements(tables), tables["members"])
        .groupBy(week_start("mydate").alias("week_start"))
        .agg(
            total("earned").alias("points_issued"),
            total("spent").alias("points_redeemed"),
        )
    )
    outstanding = running_total(
        col("points_issued") - col("points_redeemed"), [], "week_start"
    )
    return fill_gaps(weekly_totals, [], "week_start", WEEKLY).withColumn(
        "points_outstanding", outstanding
    )


def member_points_ledger(tables: Tables) -> DataFrame:
    """Return one row per member and day with points activity, including the running balance and its minimum to date."""
    daily_totals = (
        get_point_movements(tables)
        .filter(col("member_id").isNotNull())
        .groupBy("member_id", "mydate")
        .agg(total("earned").alias("earned"), total("spent").alias("spent"))
    )
    running_window = (
        Window.partitionBy("member_id")
        .orderBy("mydate")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    balances = daily_totals.withColumn(
        "balance", F.sum(col("earned") - col("spent")).over(running_window)
    )
    return balances.withColumn("lowest_balance", F.min("balance").over(running_window))


def points_ageing(tables: Tables, as_of: date) -> DataFrame:
    """Return outstanding points by month earned, excluding frozen members, to show what an expiry would cancel.

    Points are consumed oldest first (FIFO). A month with negative net grants due to refunds consumes points like a
    coupon redemption. A member who has used more than they earned has a balance of zero.
    """
    movements = get_point_movements(tables).filter(
        col("member_id").isNotNull() & (col("mydate") < as_of)
    )
    monthly_totals = movements.groupBy(
        "member_id", month_start("mydate").alias("month_start")
    ).agg(
        greatest(total("earned"), lit(0)).alias("earned"),
        (total("spent") - least(total("earned"), lit(0))).alias("used"),
    )
    member_window = Window.partitionBy("member_id")
    cumulative_remaining = F.sum("earned").over(
        member_window.orderBy("month_start")
    ) - F.sum("used").over(member_window)
    return (
        exclude_frozen(monthly_totals, tables["members"])
        .withColumn("held", greatest(least("earned", cumulative_remaining), lit(0)))
        .filter(col("earned") > 0)
        .groupBy("month_start")
        .agg(
            total("earned").alias("points_earned"),
            total("held").alias("points_held"),
            count_if(col("held") > 0).alias("n_holders"),
        )
    )


def points_reconciliation(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Reconcile grants with each week's mall report, grouped as ``reported`` or by their first exclusion reason."""
    members = tables["members"]
    grants = (
        with_frozen_flag(tables["point_issues"], members, "to_frozen")
        .groupBy(
            "sales_id", week_start("created_datetime").alias("week_start"), "to_frozen"
        )
        .agg(count("*").alias("n_grants"), total("point").alias("points"))
    )
    sales = deduplicate_sales(
        with_mall_flag(tables["shop_sales"], tables),
        "member_id",
        holds(is_invoiced() & col("has_mall") & ~is_non_shop(rules)).alias("eligible"),
        week_start(SOLD_AT).alias("sale_week"),
    )
    outcome = (
        when(col("week_start").isNull(), "no_time")
        .when(col("eligible").isNull(), "no_sale")
        .when(~col("eligible"), "sale_excluded")
        .when(col("by_frozen") | col("to_frozen"), "frozen")
        .when(col("sale_week") == col("week_start"), "reported")
        .otherwise("other_week")
    )
    return (
        with_frozen_flag(grants.join(sales, "sales_id", "left"), members, "by_frozen")
        .groupBy("week_start", outcome.alias("outcome"))
        .agg(total("n_grants").alias("n_grants"), total("points").alias("points"))
    )


def points_issued_and_redeemed_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly points issued, redeemed and outstanding over the full history."""
    return points_issued_and_redeemed(Tables.from_folder(spark, folder))


def member_points_ledger_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return each member's points ledger over the full history."""
    return member_points_ledger(Tables.from_folder(spark, folder))


def points_ageing_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ageing report for points outstanding at the end of the report week."""
    return points_ageing(Tables.from_folder(spark, folder), REPORT_WEEK.end)


def points_reconciliation_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reconciliation of all grants with the weekly mall reports, including exclusion reasons."""
    return points_reconciliation(Tables.from_folder(spark, folder))
