"""Weekly reports for multiple historical weeks, computed in a single scan of the sales table.

Lifetime metrics are running totals of weekly increments, with each buyer counted in the week of their first purchase.
All data before the first week is aggregated into one opening row, dated at the start of that week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, row_number, struct, when

from footfall.functions.dates import before, week_end_date
from footfall.functions.measures import TOTAL_AMOUNT, total, total_amount
from footfall.functions.predicates import is_corrected, is_invoiced
from footfall.operators.frames import union_and_sum
from footfall.operators.members import with_frozen_flag
from footfall.operators.sales import (
    PAID_AMOUNT,
    SOLD_AT,
    repartition_sales,
    filter_purchases,
    deduplicate_with_count,
)
from footfall.operators.series import WEEKLY, fill_gaps, running_total
from footfall.periods import Period
from footfall.plans.mall_report import (
    get_eligible_grants,
    format_report,
    aggregate_member_activity,
    period_measures,
)
from footfall.rules import DEFAULT_RULES, Rules
from footfall.sources.tables import Tables


def weekly_sales_reports(
    tables: Tables, weeks: Period, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``sales_report`` for each consecutive week in ``weeks``, keyed by ``period_end``."""
    sale_week_keys = ["sales_id", "period_end"]
    points = (
        get_eligible_grants(tables, weeks)
        .withColumn("period_end", week_end_date("created_datetime", weeks))
        .groupBy(*sale_week_keys)
        .agg(F.sum("point").alias("points"))
    )
    invoiced_sales = tables.before("shop_sales", weeks.end).filter(is_invoiced())
    invoiced_sales = invoiced_sales.withColumn(
        "period_end", week_end_date(SOLD_AT, weeks)
    )
    sales = deduplicate_with_count(
        invoiced_sales, "shop_id", "member_id", PAID_AMOUNT, by=sale_week_keys
    ).join(points, sale_week_keys, "left")
    # Grouping sets compute the weekly measures and each buyer's first week in one pass,
    # and both are partially aggregated before the shuffle.
    activity = aggregate_member_activity(sales, tables, rules, "period_end")
    aggregated = (
        activity.withColumns({"week": col("period_end"), "buyer": col("member_id")})
        .groupingSets(
            [["mall_name", "week"], ["mall_name", "buyer"]],
            "mall_name",
            "week",
            "buyer",
        )
        .agg(
            F.min("period_end").alias("period_end"),
            struct(*period_measures()).alias("measures"),
        )
    )
    increments = aggregated.withColumn(
        "measures", when(col("week").isNotNull(), col("measures"))
    ).select(
        "mall_name",
        "period_end",
        "measures.*",
        col("buyer").isNotNull().cast("int").alias("new_buyers"),
    )
    by_week = union_and_sum([increments], ["mall_name", "period_end"])
    by_week = by_week.withColumn(
        "total_purchase", col("total_purchase").cast(TOTAL_AMOUNT)
    )
    series = fill_gaps(
        by_week, ["mall_name"], "period_end", WEEKLY, last=weeks.end
    ).withColumn(
        "cum_unique_purchaser", running_total("new_buyers", ["mall_name"], "period_end")
    )
    return format_report(series.filter(col("period_end") > weeks.start), "period_end")


def weekly_shop_metrics(
    tables: Tables, weeks: Period, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``shop_period_metrics`` for each week in ``weeks``, for shops with a sale by the end of that week."""
    corrected = is_corrected(rules)
    n_copies = col("n_copies")
    purchases = filter_purchases(tables["shop_sales"], having=["shop_id"]).filter(
        before(SOLD_AT, weeks.end) | corrected
    )
    member_weeks = (
        repartition_sales(
            deduplicate_with_count(
                purchases, "shop_id", "member_id", SOLD_AT, PAID_AMOUNT
            ),
            tables,
        )
        .groupBy(
            "shop_id", "member_id", week_end_date(SOLD_AT, weeks).alias("period_end")
        )
        .agg(
            total_amount(PAID_AMOUNT).alias("amount"),
            count("*").alias("transactions"),
            total_amount(col(PAID_AMOUNT) * n_copies).alias("current_amount"),
            total(n_copies).alias("current_transactions"),
            total_amount(PAID_AMOUNT, corrected).alias("corrected_amount"),
            count_if(corrected).alias("corrected_transactions"),
        )
    )
    # For frozen members, keep only corrected sales. These count in every week, so assign them to the opening row.
    frozen = col("frozen")
    frozen_overrides = {
        "period_end": lit(weeks.start),
        "amount": col("corrected_amount"),
        "transactions": col("corrected_transactions"),
    }
    by_week = (
        with_frozen_flag(member_weeks, tables["members"])
        .withColumns(
            {
                name: when(frozen, value).otherwise(col(name))
                for name, value in frozen_overrides.items()
            }
        )
        .filter((col("transactions") > 0) & (col("period_end") <= weeks.end))
        .withColumn("new_buyer", _new_buyer_id())
        .groupBy("shop_id", "period_end")
        .agg(
            count("new_buyer").alias("unique_purchaser"),
            count("member_id").alias("current_unique_purchaser"),
            *[total_amount(name).alias(name) for name in ("amount", "current_amount")],
            *[
                total(name).alias(name)
                for name in ("transactions", "current_transactions")
            ],
        )
    )
    measures = []
    for name, data_type in (
        ("unique_purchaser", "long"),
        ("amount", TOTAL_AMOUNT),
        ("transactions", "long"),
    ):
        cumulative = running_total(name, ["shop_id"], "period_end")
        measures.append((cumulative - col(name)).cast(data_type).alias(f"last_{name}"))
        measures.append(col(f"current_{name}"))
        measures.append(cumulative.cast(data_type).alias(f"cum_{name}"))
    series = fill_gaps(by_week, ["shop_id"], "period_end", WEEKLY, last=weeks.end)
    return series.select("period_end", "shop_id", *measures).filter(
        col("period_end") > weeks.start
    )


def _new_buyer_id() -> Column:
    """Return the member ID on a member's first row per shop, else null. Each window has about one row per week."""
    is_first_row = (
        row_number().over(
            Window.partitionBy("member_id", "shop_id").orderBy("period_end")
        )
        == 1
    )
    return when(is_first_row, col("member_id"))
