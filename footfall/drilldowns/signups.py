"""Drill-down queries for each step from member records to the member report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, least, lit, when

from footfall.functions.dates import before, to_local_date
from footfall.operators.series import explode_date_range, fill_gaps, pivot_to_wide
from footfall.periods import Period
from footfall.plans.signups import (
    REPORT_MEASURES,
    count_daily_signups,
    is_counted_signup,
    parse_signup_times,
    source_growth,
    with_lifetime_total,
)
from footfall.presets import REPORT_WEEK
from footfall.rules import SOURCE_LABELS
from footfall.sources.tables import Tables


def signup_text_times_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return change records whose sign-up string includes a time of day, with the parsed timestamp."""
    parsed = parse_signup_times(Tables.from_folder(spark, folder))
    return parsed.filter(col("created_datetime").isNotNull()).drop("created_date")


def signup_text_dates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return change records whose sign-up string contains only a date, with the parsed date."""
    parsed = parse_signup_times(Tables.from_folder(spark, folder))
    return parsed.filter(
        col("created_date").isNotNull() & col("created_datetime").isNull()
    ).drop("created_datetime")


def source_members_query(
    spark: SparkSession, folder: str, source: str = "08"
) -> DataFrame:
    """Return members whose sign-up source exactly matches ``source``."""
    return _read_members(spark, folder).filter(col("member_source") == source)


def signup_days_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return each member's sign-up date as used by ``count_daily_signups``, or null if the member is excluded."""
    signup_date = when(is_counted_signup(), to_local_date("created_datetime"))
    return _read_members(spark, folder).select(
        "member_id", "member_source", signup_date.alias("mydate")
    )


def membership_lengths_query(
    spark: SparkSession, folder: str, period: Period = REPORT_WEEK
) -> DataFrame:
    """Return tenure in days at the period end for members in the final lifetime totals of ``source_growth``."""
    eligible_members = _read_members(spark, folder).filter(
        is_counted_signup() & before("created_datetime", period.end)
    )
    return eligible_members.select(
        "member_id",
        datediff(lit(period.end), to_local_date("created_datetime")).alias(
            "member_days"
        ),
    )


def daily_signups_query(spark: SparkSession, folder: str) -> DataFrame:
    """Count sign-ups per source and day, omitting days with none."""
    return count_daily_signups(_read_members(spark, folder))


def signups_by_day_query(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily sign-ups across all sources, ordered by date."""
    daily_totals = (
        daily_signups_query(spark, folder)
        .groupBy("mydate")
        .agg(F.sum("member_count").alias("member_count"))
    )
    return daily_totals.orderBy("mydate")


def signup_date_bounds_query(
    spark: SparkSession, folder: str, period: Period = REPORT_WEEK
) -> DataFrame:
    """Return each source's date range, extended to include the period's start and end dates."""
    first_day = least(F.min("mydate"), lit(period.start))
    last_day = greatest(F.max("mydate"), lit(period.end))
    by_source = daily_signups_query(spark, folder).groupBy("member_source")
    return by_source.agg(first_day.alias("first_day"), last_day.alias("last_day"))


def signup_calendar_query(
    spark: SparkSession, folder: str, period: Period = REPORT_WEEK
) -> DataFrame:
    """Build a date spine covering each source's date range."""
    bounds = signup_date_bounds_query(spark, folder, period)
    return bounds.select(
        "member_source",
        explode_date_range(col("first_day"), col("last_day")).alias("mydate"),
    )


def gap_free_signups_query(
    spark: SparkSession, folder: str, period: Period = REPORT_WEEK
) -> DataFrame:
    """Return daily sign-ups over each source's date range, filling missing days with 0."""
    counts = daily_signups_query(spark, folder)
    return fill_gaps(
        counts, ["member_source"], "mydate", first=period.start, last=period.end
    )


def accumulated_signups_query(
    spark: SparkSession, folder: str, period: Period = REPORT_WEEK
) -> DataFrame:
    """Return gap-filled sign-ups with their lifetime running total, before filtering to the period."""
    return with_lifetime_total(gap_free_signups_query(spark, folder, period))


def one_source_report_query(
    spark: SparkSession, folder: str, period: Period = REPORT_WEEK, source: str = "08"
) -> DataFrame:
    """Return one source's time series for the period, using the member report's column names."""
    series = source_growth(Tables.from_folder(spark, folder), period).filter(
        col("member_source") == source
    )
    rename_map = {
        measure: f"{SOURCE_LABELS[source]}_{suffix}"
        for measure, suffix in REPORT_MEASURES.items()
    }
    return series.select("mydate", *rename_map).withColumnsRenamed(rename_map)


def wide_signup_history_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return the member report's columns for every day from the first to the last sign-up across labelled sources."""
    counts = daily_signups_query(spark, folder).filter(
        col("member_source").isin(*SOURCE_LABELS)
    )
    # The unpartitioned window holds only one row per labelled source and day.
    series = fill_gaps(
        counts,
        ["member_source"],
        "mydate",
        last=F.max("mydate").over(Window.partitionBy()),
    )
    return pivot_to_wide(
        with_lifetime_total(series),
        "member_source",
        "mydate",
        SOURCE_LABELS,
        REPORT_MEASURES,
    )


def _read_members(spark: SparkSession, folder: str) -> DataFrame:
    return Tables.from_folder(spark, folder)["members"]
