"""Membership growth: daily sign-ups and lifetime totals by source.

Members are counted regardless of status. Those with a null sign-up time cannot be assigned a date and are excluded.
"""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, explode, lit, when

from footfall.functions.dates import before, to_local_date, in_period
from footfall.functions.parsing import (
    date_from_parts,
    parse_datetime_parts,
    timestamp_from_parts,
)
from footfall.operators.frames import single_row_df
from footfall.operators.series import fill_gaps, running_total, pivot_to_wide
from footfall.periods import Period
from footfall.presets import REPORT_WEEK
from footfall.rules import DEFAULT_RULES, Rules
from footfall.sources.tables import Tables

log = logging.getLogger(__name__)

# Maps each sign-up measure to its column suffix in the member report.
REPORT_MEASURES = {"member_count": "member", "cum_sum": "cum"}


def is_counted_signup() -> Column:
    """Return whether a member has the non-null source and sign-up time required for the sign-up series."""
    return col("member_source").isNotNull() & col("created_datetime").isNotNull()


def count_daily_signups(members: DataFrame) -> DataFrame:
    """Count sign-ups as ``member_count`` per ``member_source`` and ``mydate``. Also supports streaming DataFrames."""
    return (
        members.filter(is_counted_signup())
        .groupBy("member_source", to_local_date("created_datetime").alias("mydate"))
        .agg(count("*").alias("member_count"))
    )


def with_lifetime_total(daily_counts: DataFrame) -> DataFrame:
    """Add ``cum_sum``, the running total of sign-ups per source up to and including each day."""
    return daily_counts.withColumn(
        "cum_sum", running_total("member_count", ["member_source"], "mydate")
    )


def signup_full_history(tables: Tables) -> DataFrame:
    """Return gap-filled daily sign-ups and lifetime totals for each source, from its first sign-up to its last."""
    return with_lifetime_total(
        fill_gaps(count_daily_signups(tables["members"]), ["member_source"], "mydate")
    )


def source_growth(tables: Tables, period: Period) -> DataFrame:
    """Return sign-ups and lifetime totals for each day of the period and each source in the members table."""
    return _compute_signup_growth(
        tables["members"].filter(col("member_source").isNotNull()), period
    )


def member_report(
    tables: Tables, period: Period, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the period's daily sign-ups and lifetime totals, pivoted by labelled source and sorted by date."""
    source_codes = list(rules.source_labels)
    members = tables["members"].filter(
        col("member_source").isin(source_codes) & before("created_datetime", period.end)
    )
    # Placeholder rows have no sign-up time and are not counted, but ensure every day appears even with no sign-ups.
    placeholders = single_row_df(tables.spark).select(
        explode(lit(source_codes)).alias("member_source")
    )
    growth = _compute_signup_growth(
        members.unionByName(placeholders, allowMissingColumns=True), period
    )
    return pivot_to_wide(
        growth, "member_source", "mydate", rules.source_labels, REPORT_MEASURES
    ).orderBy("mydate")


def period_signups(tables: Tables, period: Period) -> DataFrame:
    """Return the members who signed up during the period."""
    new_members = tables["members"].filter(in_period("created_datetime", period))
    return new_members.select(
        "member_id", "member_source", "status", "created_datetime"
    )


def parse_signup_times(tables: Tables) -> DataFrame:
    """Parse each change record's sign-up time string, in any format supported by ``parse_datetime_parts``.

    Date-only values populate only ``created_date``. Unparseable values yield null in both columns.
    """
    raw_times = tables["member_changes"].select("change_id", "created_text").distinct()
    return raw_times.withColumn("parts", parse_datetime_parts("created_text")).select(
        *raw_times.columns,
        timestamp_from_parts(col("parts")).alias("created_datetime"),
        date_from_parts(col("parts")).alias("created_date"),
    )


def report_parse_failures(tables: Tables) -> int:
    """Log and return the number of non-null sign-up time strings that ``parse_signup_times`` failed to parse."""
    n_total, n_parsed = (
        parse_signup_times(tables)
        .agg(count("created_text"), count("created_date"))
        .first()
    )
    n_failed = n_total - n_parsed
    log.log(
        logging.WARNING if n_failed else logging.INFO,
        "%d of %d sign-up times failed to parse",
        n_failed,
        n_total,
    )
    return n_failed


def _compute_signup_growth(members: DataFrame, period: Period) -> DataFrame:
    """Compute daily sign-ups and lifetime totals per source for the period.

    Earlier sign-ups are aggregated into one opening row per source, which only seeds the lifetime total.
    """
    opening_date = period.start - timedelta(1)
    series_date = when(
        in_period("created_datetime", period), to_local_date("created_datetime")
    ).otherwise(opening_date)
    daily_counts = members.groupBy("member_source", series_date.alias("mydate")).agg(
        count_if(before("created_datetime", period.end)).alias("member_count")
    )
    series = fill_gaps(
        daily_counts,
        ["member_source"],
        "mydate",
        first=period.start,
        last=period.last_day,
    )
    return with_lifetime_total(series).filter(col("mydate") > opening_date)


def member_report_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sign-ups and lifetime totals for the six labelled sources in the report week."""
    return member_report(Tables.from_folder(spark, folder), REPORT_WEEK)


def source_growth_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sign-ups and lifetime totals for every source in the report week."""
    return source_growth(Tables.from_folder(spark, folder), REPORT_WEEK)


def signup_full_history_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full daily sign-up history for every source."""
    return signup_full_history(Tables.from_folder(spark, folder))


def period_signups_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return the members who signed up during the report week."""
    return period_signups(Tables.from_folder(spark, folder), REPORT_WEEK)


def parse_signup_times_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sign-up timestamps and dates parsed from the change log, logging the number of parse failures."""
    tables = Tables.from_folder(spark, folder)
    report_parse_failures(tables)
    return parse_signup_times(tables)
