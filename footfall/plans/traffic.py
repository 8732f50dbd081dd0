"""Mall traffic metrics: active buyers, retention and visits.

Distinct buyer counts over overlapping ranges rely on one property: a purchase date is a member's first in a range
if and only if their previous one is before the range. Members can therefore be pre-aggregated by date and previous
date, and the ranges applied to that small table rather than to the purchases.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    least,
    lit,
    sequence,
)

from footfall.functions.dates import (
    to_local_date,
    last_month_bounds,
    month_start,
    time_bucket,
    week_start,
)
from footfall.functions.measures import total, total_amount, fill_nulls_with_zero
from footfall.operators.frames import single_row_df
from footfall.operators.members import exclude_frozen
from footfall.operators.sales import (
    PAID_AMOUNT,
    SOLD_AT,
    deduplicate_sales,
    aggregate_by_member,
    filter_purchases,
)
from footfall.operators.sequences import sessionize
from footfall.operators.series import MONTHLY, WEEKLY, explode_date_range, fill_gaps
from footfall.operators.shops import join_malls
from footfall.periods import Month, Period
from footfall.presets import ALL_WEEKS
from footfall.sources.tables import Tables

# Session timeout: a gap this long between two purchases at a mall ends a visit.
VISIT_GAP = timedelta(minutes=120)

# Exceeds any week's last-month or current-month range, so longer gaps can be treated like first purchases.
_LONG_ABSENCE_DAYS = 40


def rolling_active_buyers(
    tables: Tables, spans: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute exact distinct buyer counts per mall and day over trailing windows of ``spans`` days.

    A mall's days run from its first purchase to its last.
    """
    max_span = max(spans)
    # Gaps of the longest span or more are equivalent, so cap them. ``least`` skips nulls, so first purchases get the cap.
    days_since_previous = least(
        datediff("mydate", _previous_purchase_date("mydate")), lit(max_span)
    )
    daily_counts = (
        _get_buyer_dates(tables, to_local_date(SOLD_AT).alias("mydate"))
        .withColumn("days_away", days_since_previous)
        .groupBy("mall_id", "mydate", "days_away")
        .agg(count("*").alias("n_members"))
        .withColumn("last_day", F.max("mydate").over(Window.partitionBy("mall_id")))
    )
    # A purchase ``age`` days ago is the member's first in any window that contains it but not their previous one.
    age = col("age")
    rolling_counts = (
        daily_counts.withColumn("age", explode(sequence(lit(0), lit(max_span - 1))))
        .withColumn("mydate", date_add("mydate", age))
        .filter(col("mydate") <= col("last_day"))
        .groupBy("mall_id", "mydate")
        .agg(
            *[
                total(
                    "n_members", (age < span) & (age + col("days_away") >= span)
                ).alias(f"buyers_{span}d")
                for span in spans
            ]
        )
    )
    return fill_gaps(rolling_counts, ["mall_id"], "mydate")


def buyer_flows(tables: Tables) -> DataFrame:
    """Count each mall's new, retained and returned buyers by month, and those lost since the previous month.

    A mall's months run from its first purchase to the last month with a purchase at any mall.
    """
    last_active_month = col("previous")
    prior_month = add_months("month_start", -1)
    monthly_counts = (
        _get_buyer_dates(tables, month_start(SOLD_AT).alias("month_start"))
        .withColumn("previous", _previous_purchase_date("month_start"))
        .groupBy("mall_id", "month_start")
        .agg(
            count("*").alias("n_buyers"),
            count_if(last_active_month.isNull()).alias("n_new"),
            count_if(last_active_month == prior_month).alias("n_retained"),
            count_if(last_active_month < prior_month).alias("n_returned"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per mall and month.
    latest_month = F.max("month_start").over(Window.partitionBy())
    prior_month_buyers = lag("n_buyers", default=0).over(
        Window.partitionBy("mall_id").orderBy("month_start")
    )
    filled = fill_gaps(
        monthly_counts, ["mall_id"], "month_start", MONTHLY, last=latest_month
    )
    return filled.withColumn("n_lost", prior_month_buyers - col("n_retained"))


def month_to_date_backfill(tables: Tables, weeks: Period) -> DataFrame:
    """Compute each mall's last-month and current-month buyers and spend as of the end of each given week.

    The two ranges match the tenant report's period labels; see ``Period.last_month``.
    """
    week_ends = weeks.week_ends()
    period_ends = explode_date_range(week_ends[0], weeks.end, WEEKLY).alias(
        "period_end"
    )
    bounds = last_month_bounds(date_sub("period_end", 7), col("period_end"))
    date_spine = (
        single_row_df(tables.spark)
        .select(period_ends)
        .withColumns(bounds)
        .withColumn(
            "day",
            explode_date_range(col("last_month_start"), date_sub("period_end", 1)),
        )
    )

    scan_period = Period(Month.before(weeks.start).start, weeks.end)
    raw_purchases = join_malls(
        filter_purchases(tables.during("shop_sales", scan_period)), tables
    )
    purchases = deduplicate_sales(
        raw_purchases,
        "mall_id",
        "member_id",
        to_local_date(SOLD_AT).alias("day"),
        PAID_AMOUNT,
    )
    daily_totals = (
        exclude_frozen(
            aggregate_by_member(purchases, "mall_id", "day"), tables["members"]
        )
        .withColumn("previous", _previous_purchase_date("day"))
        .groupBy(
            "mall_id",
            "day",
            greatest("previous", date_sub("day", _LONG_ABSENCE_DAYS)).alias("previous"),
        )
        .agg(
            count("member_id").alias("n_members"),
            total_amount("amount").alias("amount"),
        )
    )

    in_last_month = col("day") < col("last_month_end")
    measures = []
    for name, in_range, start_column in (
        ("last", in_last_month, "last_month_start"),
        ("current", ~in_last_month, "last_month_end"),
    ):
        measures.append(
            total("n_members", in_range & (col("previous") < col(start_column))).alias(
                f"{name}_buyers"
            )
        )
        measures.append(total_amount("amount", in_range).alias(f"{name}_amount"))
    totals = (
        daily_totals.join(date_spine, "day")
        .groupBy("period_end", "mall_id")
        .agg(*measures)
    )
    mall_weeks = tables["malls"].select(period_ends, "mall_id").withColumns(bounds)
    return fill_nulls_with_zero(
        mall_weeks.join(totals, ["period_end", "mall_id"], "left")
    )


def mall_visit_stats(tables: Tables, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Compute each mall's weekly visits, visitors, shops per visit and average minutes from first to last purchase."""
    shop_intervals = (
        join_malls(filter_purchases(tables["shop_sales"], having=["member_id"]), tables)
        .groupBy("member_id", "mall_id", "shop_id", time_bucket(SOLD_AT, gap))
        .agg(F.min(SOLD_AT).alias("start"), F.max(SOLD_AT).alias("end"))
    )
    visits = (
        sessionize(shop_intervals, ["member_id", "mall_id"], "start", "end", gap)
        .groupBy("member_id", "mall_id", "session")
        .agg(
            week_start(F.min("start")).alias("week_start"),
            count_distinct("shop_id").alias("n_shops"),
            (F.max("end") - F.min("start")).cast("decimal(18,6)").alias("seconds"),
        )
    )
    return visits.groupBy("week_start", "mall_id").agg(
        count("*").alias("n_visits"),
        count_distinct("member_id").alias("n_visitors"),
        count_if(col("n_shops") > 1).alias("n_multi_shop"),
        (F.sum("n_shops") / count("*")).alias("avg_shops"),
        (F.sum("seconds").cast("double") / 60 / count("*")).alias("avg_minutes"),
    )


def _get_buyer_dates(tables: Tables, purchase_date: Column) -> DataFrame:
    """Return one row per mall, member and purchase date, excluding frozen members."""
    purchases = join_malls(
        filter_purchases(tables["shop_sales"], having=["member_id"]), tables
    )
    return exclude_frozen(
        purchases.select("mall_id", "member_id", purchase_date).distinct(),
        tables["members"],
    )


def _previous_purchase_date(date_column: str) -> Column:
    """Return the member's previous purchase date at the mall. One row per date keeps window partitions small."""
    return lag(date_column).over(
        Window.partitionBy("member_id", "mall_id").orderBy(date_column)
    )


def rolling_active_buyers_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return each mall's daily active buyers over trailing 1-, 7- and 28-day windows."""
    return rolling_active_buyers(Tables.from_folder(spark, folder))


def buyer_flows_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return each mall's new, retained, returned and lost buyers by month."""
    return buyer_flows(Tables.from_folder(spark, folder))


def month_to_date_backfill_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return last-month and current-month metrics for every report date since sales began."""
    return month_to_date_backfill(Tables.from_folder(spark, folder), ALL_WEEKS)


def mall_visit_stats_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly visit statistics per mall, using a two-hour session timeout."""
    return mall_visit_stats(Tables.from_folder(spark, folder))
