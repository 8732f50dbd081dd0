"""Coupon redemptions and their associated sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    median,
)

from footfall.functions.dates import to_local_date, month_start, week_start
from footfall.functions.measures import safe_divide, total_amount
from footfall.functions.predicates import holds
from footfall.operators.frames import skew_aware_join
from footfall.operators.members import exclude_frozen
from footfall.operators.sales import (
    INVOICED_AMOUNT,
    PAID_AMOUNT,
    SOLD_AT,
    counted_sales,
    deduplicate_sales,
    filter_purchases,
)
from footfall.operators.shops import join_malls
from footfall.periods import Period
from footfall.presets import REPORT_WEEK
from footfall.rules import DEFAULT_RULES, Rules
from footfall.sources.tables import Tables

_OUTPUT_COLUMNS = (
    "sales_id",
    "shop_id",
    "member_id",
    "mall_name",
    SOLD_AT,
    INVOICED_AMOUNT,
    PAID_AMOUNT,
)


def coupon_redemptions(tables: Tables, period: Period) -> DataFrame:
    """Return the coupons redeemed in the period, each with its associated sale id, if any."""
    return tables.during("coupons", period).select(
        "coupon_id", "redeem_sales_id", "coupon_redeem_datetime"
    )


def non_coupon_sales(
    tables: Tables, period: Period, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the period's counted sales with no coupon redeemed in that period. Duplicate rows are preserved."""
    sales = counted_sales(tables, period, rules)
    return skew_aware_join(
        sales, _couponed_sale_ids(tables, period), "sales_id", "left_anti"
    ).select(*_OUTPUT_COLUMNS)


def fully_couponed_sales(
    tables: Tables, period: Period, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the period's counted sales with a zero paid amount and a coupon redeemed in that period."""
    zero_paid_sales = counted_sales(tables, period, rules).filter(col(PAID_AMOUNT) == 0)
    return skew_aware_join(
        zero_paid_sales, _couponed_sale_ids(tables, period), "sales_id", "left_semi"
    ).select(*_OUTPUT_COLUMNS)


def coupon_share_by_mall(tables: Tables) -> DataFrame:
    """Aggregate weekly purchases and spend per mall, split by whether a coupon was redeemed on the sale that week."""
    # The collected set stays small: even a sale with many coupons has few distinct redemption weeks.
    redemptions = (
        tables["coupons"]
        .filter(
            col("redeem_sales_id").isNotNull()
            & col("coupon_redeem_datetime").isNotNull()
        )
        .groupBy(col("redeem_sales_id").alias("sales_id"))
        .agg(collect_set(week_start("coupon_redeem_datetime")).alias("redeemed_in"))
    )
    purchase_rows = join_malls(filter_purchases(tables["shop_sales"]), tables)
    purchases = deduplicate_sales(
        purchase_rows,
        week_start(SOLD_AT).alias("week_start"),
        "mall_id",
        "member_id",
        PAID_AMOUNT,
    )
    has_coupon = holds(array_contains("redeemed_in", col("week_start")))
    return (
        exclude_frozen(
            purchases.join(redemptions, "sales_id", "left"), tables["members"]
        )
        .groupBy("week_start", "mall_id")
        .agg(
            count("*").alias("n_purchases"),
            count_if(has_coupon).alias("n_couponed"),
            count_if(has_coupon & (col(PAID_AMOUNT) == 0)).alias("n_fully_couponed"),
            total_amount(PAID_AMOUNT, has_coupon).alias("couponed_amount"),
            total_amount(PAID_AMOUNT, ~has_coupon).alias("other_amount"),
        )
    )


def coupon_uptake(tables: Tables) -> DataFrame:
    """Compute coupon redemption rates and time to redemption by issue month and point cost."""
    days_to_redeem = datediff(
        to_local_date("coupon_redeem_datetime"), to_local_date("issue_datetime")
    )
    return (
        tables["coupons"]
        .filter(col("issue_datetime").isNotNull())
        .groupBy(month_start("issue_datetime").alias("issue_month"), "point_cost")
        .agg(
            count("*").alias("n_issued"),
            count(days_to_redeem).alias("n_redeemed"),
            count_if(days_to_redeem <= 7).alias("n_within_7_days"),
            safe_divide(count(days_to_redeem), count("*")).alias("redemption_rate"),
            median(days_to_redeem).alias("median_wait_days"),
        )
    )


def _couponed_sale_ids(tables: Tables, period: Period) -> DataFrame:
    return (
        coupon_redemptions(tables, period)
        .select(col("redeem_sales_id").alias("sales_id"))
        .distinct()
    )


def coupon_redemptions_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return the coupons redeemed in the report week."""
    return coupon_redemptions(Tables.from_folder(spark, folder), REPORT_WEEK)


def non_coupon_sales_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report week's sales without a coupon."""
    return non_coupon_sales(Tables.from_folder(spark, folder), REPORT_WEEK)


def fully_couponed_sales_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report week's sales paid in full by coupons."""
    return fully_couponed_sales(Tables.from_folder(spark, folder), REPORT_WEEK)


def coupon_share_by_mall_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return each mall's weekly purchase totals with and without a coupon."""
    return coupon_share_by_mall(Tables.from_folder(spark, folder))


def coupon_uptake_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return redemption rates and time to redemption for all coupons."""
    return coupon_uptake(Tables.from_folder(spark, folder))
