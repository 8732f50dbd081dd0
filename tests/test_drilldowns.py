"""Tests that drill-downs reconcile with their aggregate reports."""

import pytest

from footfall.drilldowns.signups import (
    daily_signups_query,
    membership_lengths_query,
    signup_days_query,
    signups_by_day_query,
)
from footfall.drilldowns.tenants import ordered_tenant_totals_query
from footfall.plans.signups import source_growth
from footfall.presets import REPORT_WEEK
from tests.support.compare import assert_same_rows


def test_signup_days_reconcile_with_daily_signup_counts(spark, sample_folder):
    signups_df = signup_days_query(spark, sample_folder).filter("mydate IS NOT NULL")
    assert_same_rows(
        signups_df.groupBy("member_source", "mydate").count(),
        daily_signups_query(spark, sample_folder),
    )


def test_membership_lengths_row_count_matches_final_cumulative_signups(
    spark, sample, sample_folder
):
    assert (
        not sample["members"]
        .filter("member_source IS NULL AND created_datetime < '2016-02-13'")
        .isEmpty()
    )
    totals = [
        row.cum_sum
        for row in source_growth(sample, REPORT_WEEK).collect()
        if row.mydate == REPORT_WEEK.last_day
    ]
    assert membership_lengths_query(spark, sample_folder).count() == sum(totals)
