"""Tests for restating published reports."""

from datetime import date

import pytest

from footfall.jobs.publishing import (
    REPORTS,
    RESTATED_FIGURES,
    publish_monthly_reports,
    publish_weekly_reports,
)
from footfall.jobs.restatement import restate_after_feeds, restate_reports
from footfall.sinks.formats import CSV
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.example import example_tables
from tests.support.failures import stopped_at_commit
from tests.support.reading import read_published_rows

RUN_DATE = date(2016, 3, 2)


@pytest.fixture
def with_a_late_sale(make_tables):
    """Return the example tables plus a late-arriving anonymous sale, the first at mall Gamma's only shop."""
    return make_tables(
        shop_sales=[
            *example_tables()["shop_sales"],
            (15, 13, None, "2016-02-07 10:00:00", 8, 5),
        ]
    )


def test_restatement_commits_reports_and_changes_atomically_and_is_idempotent(
    example, with_a_late_sale, tmp_path
):
    def read_reports():
        names = [*REPORTS, RESTATED_FIGURES]
        return {
            name: read_published_rows(
                tmp_path / f"run_date={RUN_DATE}" / f"{name}.current.txt"
            )
            for name in names
        }

    output_dir = str(tmp_path)
    publish_weekly_reports(example, output_dir, "2016-02-13", run_date=RUN_DATE)
    original_reports = read_reports()
    with stopped_at_commit():
        restate_reports(with_a_late_sale, output_dir, RUN_DATE)
    assert read_reports() == original_reports
    with stopped_at_commit(just_after=True):
        restate_reports(with_a_late_sale, output_dir, RUN_DATE)

    mall_metrics = dict(
        n_uniq_member=0,
        total_purchase=5,
        n_transaction=1,
        total_point_issue=0,
        cum_unique_purchaser=0,
    )
    shop_metrics = dict(
        current_amount=5, cum_amount=5, current_transactions=1, cum_transactions=1
    )
    expected = [
        ("sales_report", "Gamma", column, None, value, value)
        for column, value in mall_metrics.items()
    ]
    expected += [
        ("tenant_report", "13", column, 0, value, value)
        for column, value in shop_metrics.items()
    ]
    assert read_reports()[RESTATED_FIGURES] == sorted(expected)
    assert [row[0] for row in read_reports()["sales_report"]] == [
        "Alpha",
        "Beta",
        "Gamma",
        "Online",
    ]
    assert_same_rows(restate_reports(with_a_late_sale, output_dir, RUN_DATE), expected)

    publish_weekly_reports(example, output_dir, "2016-02-13", run_date=RUN_DATE)
    assert read_reports() == original_reports


def test_monthly_restatement_preserves_period_and_format_and_reports_removed_rows(
    example, with_a_late_sale, tmp_path
):
    publish_monthly_reports(
        with_a_late_sale, str(tmp_path), run_date=RUN_DATE, file_format=CSV
    )
    changes = restate_reports(example, str(tmp_path), RUN_DATE, monthly=True)
    assert all(path.endswith(".csv") for path in changes.inputFiles())
    assert (
        "monthly_sales_report",
        "Gamma",
        "total_purchase",
        5,
        None,
        -5,
    ) in collect_rows(changes)
    assert changes.count() == 9


def test_restatement_requires_published_reports(example, tmp_path):
    with pytest.raises(FileNotFoundError, match="no published reports"):
        restate_after_feeds(example, str(tmp_path), RUN_DATE)
    assert list(tmp_path.iterdir()) == []
