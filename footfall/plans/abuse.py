"""Detect card abuse and booking errors that may warrant freezing a member or adding a correction rule."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    sqrt,
    struct,
    unix_date,
)

from footfall.functions.dates import to_local_date, interval_literal
from footfall.operators.frames import skew_aware_join
from footfall.operators.graphs import connected_components
from footfall.operators.members import with_frozen_flag
from footfall.operators.sales import (
    INVOICED_AMOUNT,
    SOLD_AT,
    deduplicate_sales,
    filter_purchases,
)
from footfall.operators.sequences import (
    assign_time_slots,
    trailing_counts,
    with_previous_event,
)
from footfall.sources.tables import Tables

_MEMBER_SHOP_KEYS = ("member_id", "shop_id")


def double_booked_sales(
    tables: Tables, span: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find receipts that were likely entered twice under different ids and are double-counted in the reports.

    A purchase is flagged if it has the same member, shop and invoiced amount as another at most ``span`` earlier.
    Exact duplicate rows count as one purchase and do not trigger a match.
    """
    purchase_rows = filter_purchases(tables["shop_sales"], having=_MEMBER_SHOP_KEYS)
    purchases = assign_time_slots(
        deduplicate_sales(purchase_rows, *_MEMBER_SHOP_KEYS, SOLD_AT, INVOICED_AMOUNT),
        SOLD_AT,
        span,
    )
    partition_keys = [*_MEMBER_SHOP_KEYS, INVOICED_AMOUNT, "slot"]
    return (
        with_previous_event(
            purchases,
            partition_keys,
            SOLD_AT,
            "sales_id",
            struct("sales_id", SOLD_AT),
            "previous",
        )
        .filter(
            ~col("lent")
            & (col(SOLD_AT) - col("previous")[SOLD_AT] <= interval_literal(span))
        )
        .select(
            "sales_id",
            col("previous.sales_id").alias("previous_sales_id"),
            *_MEMBER_SHOP_KEYS,
            SOLD_AT,
            INVOICED_AMOUNT,
        )
    )


def card_burst_alerts(
    tables: Tables, span: timedelta = timedelta(hours=1), min_run: int = 4
) -> DataFrame:
    """Flag cards with bursts of purchases at one shop as candidates for freezing.

    Returns one row per card, shop and day on which the card reached at least ``min_run`` purchases within ``span``.
    """
    purchases = deduplicate_sales(
        filter_purchases(tables["shop_sales"], having=_MEMBER_SHOP_KEYS),
        *_MEMBER_SHOP_KEYS,
        SOLD_AT,
    )
    alerts = (
        trailing_counts(purchases, _MEMBER_SHOP_KEYS, SOLD_AT, span, "run")
        .filter(col("run") >= min_run)
        .groupBy(*_MEMBER_SHOP_KEYS, to_local_date(SOLD_AT).alias("alert_date"))
        .agg(F.min(SOLD_AT).alias("first_alert_time"), F.max("run").alias("peak_run"))
    )
    return with_frozen_flag(alerts, tables["members"], "already_frozen")


def shop_day_anomalies(
    tables: Tables, baseline_days: int = 28, deviations: int = 4, min_purchases: int = 5
) -> DataFrame:
    """Detect spikes in a shop's daily purchase count that may need a correction rule.

    A spike is more than ``deviations`` standard deviations above the mean of the preceding ``baseline_days`` days,
    including days with no purchases. A shop is evaluated only once it has that many days of history.
    """
    purchase_rows = filter_purchases(tables["shop_sales"], having=["shop_id"])
    daily_counts = (
        deduplicate_sales(
            purchase_rows, "shop_id", to_local_date(SOLD_AT).alias("sale_date")
        )
        .groupBy("shop_id", "sale_date")
        .agg(count("*").alias("n_purchases"))
    )
    shop_window = Window.partitionBy("shop_id").orderBy("day_number")
    baseline_window = shop_window.rangeBetween(-baseline_days, -1)
    purchase_count = col("n_purchases").cast("decimal(14,0)")
    daily_counts = daily_counts.withColumn(
        "day_number", unix_date("sale_date")
    ).withColumns(
        {
            "age": col("day_number") - F.min("day_number").over(shop_window),
            "sum": coalesce(F.sum(purchase_count).over(baseline_window), lit(0)),
            "squares": coalesce(
                F.sum(purchase_count * purchase_count).over(baseline_window), lit(0)
            ),
        }
    )
    # Scale both sides by the number of days and square them, so the comparison uses exact integer arithmetic.
    scaled_deviation = baseline_days * purchase_count - col("sum")
    scaled_variance = baseline_days * col("squares") - col("sum") * col("sum")
    is_anomaly = (scaled_deviation > 0) & (
        scaled_deviation * scaled_deviation > deviations**2 * scaled_variance
    )
    return daily_counts.filter(
        (col("age") >= baseline_days) & (purchase_count >= min_purchases) & is_anomaly
    ).select(
        "shop_id",
        "sale_date",
        "n_purchases",
        (col("sum").cast("double") / baseline_days).alias("baseline_mean"),
        (sqrt(scaled_variance) / baseline_days).alias("baseline_sd"),
    )


def point_sharing_rings(tables: Tables) -> DataFrame:
    """Find connected components (rings) of members linked by points granted on each other's sales.

    Returns each member with the ring's id (its smallest member id), size and number of already frozen members.
    """
    # Unlike deduplicate_sales, distinct() gives the join its own shuffle, so Spark can split partitions skewed by
    # a sale with many grants.
    buyers = (
        tables["shop_sales"]
        .select("sales_id", col("member_id").alias("buyer"))
        .distinct()
    )
    recipients = tables["point_issues"].select(
        "sales_id", col("member_id").alias("recipient")
    )
    edges = recipients.join(buyers, "sales_id").filter(col("buyer") != col("recipient"))
    member_components = connected_components(
        edges.select("buyer", "recipient")
    ).withColumnRenamed("node", "member_id")
    ring_stats = (
        with_frozen_flag(member_components, tables["members"])
        .groupBy("component")
        .agg(
            F.min("member_id").alias("ring_id"),
            count("*").alias("ring_size"),
            count_if("frozen").alias("ring_frozen"),
        )
    )
    return skew_aware_join(member_components, ring_stats, "component").drop("component")


def double_booked_sales_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return receipts that were re-entered within ten minutes."""
    return double_booked_sales(Tables.from_folder(spark, folder))


def card_burst_alerts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return cards with four or more purchases at one shop within an hour."""
    return card_burst_alerts(Tables.from_folder(spark, folder))


def shop_day_anomalies_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return days when a shop's purchase count was over four standard deviations above its prior four-week mean."""
    return shop_day_anomalies(Tables.from_folder(spark, folder))


def point_sharing_rings_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return every member who shares points, with their ring."""
    return point_sharing_rings(Tables.from_folder(spark, folder))
