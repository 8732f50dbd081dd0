"""Member lifecycle analytics: sign-up conversion, cohort retention and RFM scoring."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, median, when

from footfall.functions.dates import to_local_date, month_start, calendar_months_between
from footfall.functions.measures import TOTAL_AMOUNT, safe_divide, total_amount
from footfall.operators.members import keep_in_good_standing
from footfall.operators.ranking import exact_quantiles
from footfall.operators.sales import (
    INVOICED_AMOUNT,
    PAID_AMOUNT,
    SOLD_AT,
    deduplicate_sales,
    aggregate_by_member,
    filter_purchases,
)
from footfall.presets import REPORT_WEEK
from footfall.sinks.scratch import materialize
from footfall.sources.tables import Tables

_QUINTILES = {f"cut{k}": Fraction(k, 5) for k in range(1, 5)}


def signup_cohort_retention(tables: Tables) -> DataFrame:
    """Compute buyers, retention and spend for each monthly sign-up cohort, by months since sign-up."""
    cohorts = (
        tables["members"]
        .filter(col("created_datetime").isNotNull())
        .select("member_id", month_start("created_datetime").alias("cohort_month"))
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    purchases = filter_purchases(tables["shop_sales"], having=["member_id"])
    member_months = aggregate_by_member(
        deduplicate_sales(
            purchases, "member_id", month_start(SOLD_AT).alias("month"), PAID_AMOUNT
        ),
        "month",
    )
    return (
        member_months.join(cohorts, "member_id")
        .filter(col("month") >= col("cohort_month"))
        .groupBy(
            "cohort_month",
            calendar_months_between("month", "cohort_month").alias("months_since"),
        )
        .agg(count("*").alias("n_buyers"), total_amount("amount").alias("amount"))
        .join(cohort_sizes, "cohort_month")
        .withColumn("retention", safe_divide("n_buyers", "cohort_size"))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "n_buyers",
            "retention",
            "amount",
        )
    )


def signup_conversion(tables: Tables) -> DataFrame:
    """Compute conversion counts, days to first purchase and repeat buyers for each sign-up source.

    A repeat buyer is a member with purchases on more than one day.
    """
    # A day qualifies if its last purchase is at or after sign-up, so the join only needs one row per member and day.
    purchase_days = (
        filter_purchases(tables["shop_sales"], having=["member_id"])
        .groupBy("member_id", to_local_date(SOLD_AT).alias("day"))
        .agg(F.max(SOLD_AT).alias("last_time"))
    )
    post_signup_day = when(col("last_time") >= col("created_datetime"), col("day"))
    member_stats = (
        tables["members"]
        .filter(col("created_datetime").isNotNull())
        .select("member_id", "member_source", "created_datetime")
        .join(purchase_days, "member_id", "left")
        .groupBy("member_id", "member_source")
        .agg(
            F.min(datediff(post_signup_day, to_local_date("created_datetime"))).alias(
                "wait"
            ),
            count(post_signup_day).alias("n_days"),
        )
    )
    return member_stats.groupBy("member_source").agg(
        count("*").alias("n_members"),
        count("wait").alias("n_buyers"),
        count_if(col("wait") == 0).alias("n_same_day"),
        count_if(col("wait") <= 30).alias("n_within_30_days"),
        count_if(col("n_days") > 1).alias("n_repeat_buyers"),
        # The exact median stores one counter per distinct value. Waits are whole days, so cardinality stays low.
        median("wait").alias("median_wait_days"),
    )


def build_buyer_profiles(tables: Tables, as_of: date) -> DataFrame:
    """Compute ``recency_days``, ``frequency``, paid ``amount`` and ``invoiced`` for each buyer in good standing."""
    purchases = filter_purchases(
        tables.before("shop_sales", as_of), having=["member_id"]
    )
    profiles = (
        deduplicate_sales(purchases, "member_id", SOLD_AT, INVOICED_AMOUNT, PAID_AMOUNT)
        .groupBy("member_id")
        .agg(
            datediff(lit(as_of), to_local_date(F.max(SOLD_AT))).alias("recency_days"),
            count("*").alias("frequency"),
            total_amount(PAID_AMOUNT).alias("amount"),
            total_amount(INVOICED_AMOUNT).alias("invoiced"),
        )
    )
    return keep_in_good_standing(profiles, tables["members"])


def member_rfm(tables: Tables, as_of: date) -> DataFrame:
    """Assign each buyer quintile scores from 1 to 5 for recency, frequency and monetary value (RFM).

    A score exceeds k when at least k/5 of buyers rank strictly lower, which holds if and only if the value exceeds
    the k-th quintile. Buyers are therefore compared with twelve exact cut points instead of being ranked globally.
    """
    profiles = materialize(build_buyer_profiles(tables, as_of).drop("invoiced"))
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("amount"),
    }
    metric_values = profiles.select(
        *[metric.cast(TOTAL_AMOUNT).alias(score) for score, metric in metrics.items()]
    )
    quintiles = exact_quantiles(
        metric_values.unpivot([], list(metrics), "score", "merit"),
        ["score"],
        "merit",
        _QUINTILES,
    )
    cut_points = {
        row["score"]: [row[name] for name in _QUINTILES] for row in quintiles.collect()
    }
    return profiles.withColumns(
        {
            score: sum(
                (
                    (metric > cut_point).cast("int")
                    for cut_point in cut_points.get(score, [])
                ),
                lit(1),
            )
            for score, metric in metrics.items()
        }
    )


def signup_cohort_retention_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly buyers and spend for each sign-up cohort."""
    return signup_cohort_retention(Tables.from_folder(spark, folder))


def signup_conversion_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return member-to-buyer conversion metrics for each sign-up source."""
    return signup_conversion(Tables.from_folder(spark, folder))


def member_rfm_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return buyer RFM scores for campaigns as of the end of the report week."""
    return member_rfm(Tables.from_folder(spark, folder), REPORT_WEEK.end)
