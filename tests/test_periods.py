"""Tests for report periods and their labels."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, date_sub

from footfall import Period, Rules
from footfall.functions.dates import last_month_bounds, week_end_date, week_start
from footfall.operators.series import explode_date_range
from footfall.periods import Month, parse_date


@pytest.mark.parametrize(
    "value",
    ["2016-2-13", "2016/02/13", "2016.2.13", " 20160213 ", datetime(2016, 2, 13, 9)],
)
def test_parse_date_accepts_year_first_formats(value):
    assert parse_date(value) == date(2016, 2, 13)


@pytest.mark.parametrize(
    "value", ["", "13-02-2016", "2016-02-30", "2016213", "２０16-02-13", None, 20160213]
)
def test_parse_date_rejects_invalid_dates(value):
    with pytest.raises(ValueError, match="unreadable date"):
        parse_date(value)


@pytest.mark.parametrize("days", [0, -7, 1.5, "7", True, None])
def test_period_length_must_be_positive_integer(days):
    with pytest.raises(ValueError, match="positive whole number"):
        Period.ending("2016-02-13", days)


def test_rules_reject_null_non_shop_id():
    with pytest.raises(ValueError, match="non-shop ids"):
        Rules(non_shops=[49, None])


@pytest.mark.parametrize(
    ("start", "end", "last_month_start", "last_month_end"),
    [
        ("2016-02-06", "2016-02-13", "2016-01-01", "2016-02-01"),
        ("2016-02-25", "2016-03-03", "2016-02-01", "2016-02-25"),
        ("2016-02-23", "2016-03-01", "2016-02-01", "2016-02-23"),
        ("2016-03-01", "2016-03-08", "2016-02-01", "2016-03-01"),
        ("2015-12-28", "2016-01-04", "2015-12-01", "2015-12-28"),
        ("2016-01-04", "2016-01-11", "2015-12-01", "2016-01-01"),
        ("2015-02-13", "2016-02-13", "2015-01-01", "2015-02-01"),
        ("2016-02-01", "2016-03-02", "2016-02-01", "2016-02-01"),
    ],
)
def test_month_labels(start, end, last_month_start, last_month_end):
    period = Period.between(start, end)
    assert period.last_month == Period.between(last_month_start, last_month_end)
    assert period.current_month == Period.between(last_month_end, end)


def test_last_month_of_calendar_month_is_full_previous_month():
    march = Month.before("2016-04-01")
    assert [
        str(period) for period in (march, march.current_month, march.last_month)
    ] == [
        "[2016-03-01, 2016-04-01)",
        "[2016-03-01, 2016-04-01)",
        "[2016-02-01, 2016-03-01)",
    ]


def test_week_ends_requires_whole_weeks():
    assert Period.ending("2016-02-13", 14).week_ends() == [
        date(2016, 2, 6),
        date(2016, 2, 13),
    ]
    with pytest.raises(ValueError, match="whole number of weeks"):
        Period.ending("2016-02-13", 10).week_ends()


def test_date_expressions_match_python_date_arithmetic(spark):
    weeks = Period.between("1970-01-05", "1972-04-03")
    days = spark.range(1).select(
        explode_date_range(date(1969, 12, 1), weeks.last_day).alias("day")
    )
    columns = last_month_bounds(date_sub("day", 7), col("day"))
    for row in days.withColumns(
        columns | {"saturday": week_start("day"), "end": week_end_date("day", weeks)}
    ).collect():
        expected = Period.ending(row.day).last_month
        assert (row.last_month_start, row.last_month_end) == (
            expected.start,
            expected.end,
        )
        assert row.saturday == row.day - timedelta((row.day.weekday() - 5) % 7)
        assert row.end == min(
            end for end in [weeks.start, *weeks.week_ends()] if end > row.day
        )
