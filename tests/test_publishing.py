"""Tests for publishing reports partitioned by run date."""

import csv
import logging
from contextlib import suppress
from datetime import date
from itertools import count

import pytest

from footfall import Period
from footfall.jobs.publishing import (
    ARCHIVED_MALL_REPORT,
    REPORTS,
    control_totals,
    file_mall_report,
    publish_monthly_reports,
    publish_weekly_reports,
    report_catalog,
)
from footfall.plans.mall_report import warn_of_duplicate_grants
from footfall.plans.tenant_report import tenant_report
from footfall.sinks.archive import Archive
from footfall.sinks.formats import CSV
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.failures import failing_file_change, stopped_at_commit
from tests.support.reading import resolve_published_folders, read_published_rows

RUN_DATE = date(2016, 3, 2)


def read_published_csv(output_dir, name):
    """Locate and read a published CSV report without the library, as a spreadsheet user would."""
    [folder] = resolve_published_folders(
        output_dir / f"run_date={RUN_DATE}" / f"{name}.current.txt"
    )
    [csv_path] = folder.glob("*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        return list(csv.reader(csv_file))


def test_interrupted_run_publishes_nothing_and_can_be_retried(
    spark, example, tmp_path, caplog
):
    output_dir = str(tmp_path / "not" / "there" / "yet")
    with stopped_at_commit():
        publish_weekly_reports(example, output_dir, "2016-2-13", run_date=RUN_DATE)
    assert Archive(spark, output_dir).dates() == []
    assert list(tmp_path.rglob("_SUCCESS")) == []

    with caplog.at_level(logging.INFO, "footfall"):
        reports = publish_weekly_reports(
            example, output_dir, "2016-2-13", run_date=RUN_DATE
        )
    assert {name: report.count() for name, report in reports.items()} == {
        "member_report": 7,
        "sales_report": 3,
        "tenant_report": 5,
    }
    assert Archive(spark, output_dir)[RUN_DATE].notes == {
        "period": "[2016-02-06, 2016-02-13)"
    }
    assert "finished at" in caplog.messages[-1]


@pytest.mark.parametrize(
    "arguments",
    [{"end": "soon"}, {"end": ""}, {"days": 0}, {"days": 2.5}, {"run_date": "x"}],
)
def test_invalid_dates_are_rejected_before_writing(example, tmp_path, arguments):
    with pytest.raises(ValueError):
        publish_weekly_reports(example, str(tmp_path), **arguments)
    assert list(tmp_path.iterdir()) == []


def test_monthly_reports_cover_last_full_month(example, tmp_path):
    reports = publish_monthly_reports(example, str(tmp_path), run_date=RUN_DATE)
    days = [row.mydate for row in reports["monthly_member_report"].collect()]
    assert days == [date(2016, 2, day) for day in range(1, 30)]
    assert_same_rows(
        reports["monthly_sales_report"],
        [
            ("Alpha", 3, 190, 6, 190 / 6, 11, 3),
            ("Beta", 0, 0, 0, 0.0, 0, 1),
            ("Online", 1, 25, 1, 25.0, 0, 1),
        ],
    )
    cafe = reports["monthly_tenant_report"].filter("shop_id = 10").first()
    assert (cafe.last_amount, cafe.current_amount, cafe.cum_amount) == (90, 130, 220)
    assert (cafe.last_month_start, cafe.last_month_end) == ("2016-01-01", "2016-02-01")
    assert (cafe.current_month_start, cafe.current_month_end) == (
        "2016-02-01",
        "2016-03-01",
    )
    totals = collect_rows(control_totals(reports, RUN_DATE))
    assert len(totals) == 26
    assert (RUN_DATE, "monthly_sales_report", "total_purchase", 3, 215) in totals


def test_csv_preserves_order_and_text_and_is_overwritten_by_empty_rerun(
    awkward, tmp_path
):
    publish_weekly_reports(
        awkward, str(tmp_path), "2016-02-13", run_date=RUN_DATE, file_format=CSV
    )
    expected = tenant_report(awkward, Period.ending("2016-02-13"))
    header, *lines = read_published_csv(tmp_path, "tenant_report")
    assert header == expected.columns
    assert [line[:18] for line in lines] == [
        list(map(str, row[:18])) for row in collect_rows(expected)
    ]

    with stopped_at_commit():
        publish_weekly_reports(
            awkward, str(tmp_path), run_date=RUN_DATE, file_format=CSV
        )
    assert read_published_csv(tmp_path, "tenant_report") == [header, *lines]

    reports = publish_weekly_reports(
        awkward, str(tmp_path), run_date=RUN_DATE, file_format=CSV
    )
    assert read_published_csv(tmp_path, "sales_report") == [
        reports["sales_report"].columns
    ]
    assert reports["sales_report"].count() == 0


def test_rerun_overwrites_only_its_run_date_partition(spark, example, tmp_path):
    archive = Archive(spark, str(tmp_path))
    earlier_date = date(2016, 1, 17)
    file_mall_report(example, archive, earlier_date, Period.ending("2016-01-16"))
    file_mall_report(example, archive, RUN_DATE, Period.ending("2016-02-13"))
    assert archive[RUN_DATE].read(ARCHIVED_MALL_REPORT).count() == 3
    file_mall_report(example, archive, RUN_DATE, Period.ending("2016-03-01"))

    assert archive.dates() == [earlier_date, RUN_DATE]
    assert len(archive[RUN_DATE].read(ARCHIVED_MALL_REPORT).columns) == 8
    archived_df = archive.read(ARCHIVED_MALL_REPORT).select(
        "run_date", "period_end", "mall_name"
    )
    assert_same_rows(
        archived_df,
        [
            (earlier_date, date(2016, 1, 16), "Alpha"),
            (earlier_date, date(2016, 1, 16), "Beta"),
        ],
    )
    assert (
        archived_df._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1
    )

    raw_df = (
        spark.read.schema(archived_df.schema)
        .option("recursiveFileLookup", True)
        .parquet(str(tmp_path))
    )
    assert {path.rpartition("/")[2] for path in raw_df.inputFiles()} == {
        "current.txt",
        "mall_report.current.txt",
    }


def test_rerun_is_atomic_when_any_file_operation_fails(spark, make_tables, tmp_path):
    def read_reports():
        return [
            read_published_rows(
                tmp_path / f"run_date={RUN_DATE}" / f"{name}.current.txt"
            )
            for name in REPORTS
        ]

    old_end = date(2016, 2, 13)
    new_end = date(2016, 1, 16)
    publish_weekly_reports(make_tables(), str(tmp_path), old_end, run_date=RUN_DATE)
    old_reports = read_reports()
    tables = make_tables(contract_shops=[(100, 10)])
    for fail_at in count(1):
        with failing_file_change(fail_at, just_after=True), suppress(OSError):
            publish_weekly_reports(
                tables, str(tmp_path), new_end, days=5, run_date=RUN_DATE
            )
            pytest.fail("the last file operation must be the one that publishes")
        catalog = report_catalog(Archive(spark, str(tmp_path))).collect()
        assert [
            len(read_published_rows(tmp_path / row.location)) - row.n_rows
            for row in catalog
        ] == [0, 0, 0]
        assert {row.period_end for row in catalog} == {
            old_end if read_reports() == old_reports else new_end
        }
        if read_reports() != old_reports:
            break
    assert fail_at > len(REPORTS)
    assert (list(map(len, old_reports)), list(map(len, read_reports()))) == (
        [7, 3, 5],
        [5, 2, 1],
    )


def test_publishing_scans_grants_once_and_warns_of_duplicates(
    spark, awkward, tmp_path, caplog
):
    rows_read = spark.sparkContext.accumulator(0)
    grants = awkward["point_issues"]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    instrumented_tables = awkward.replacing(
        point_issues=grants.mapInArrow(count_rows, grants.schema)
    )
    publish_weekly_reports(instrumented_tables, str(tmp_path), "2016-02-13")
    assert rows_read.value == grants.count()
    assert warn_of_duplicate_grants(awkward, Period.ending("2016-02-13")) > 0
    publish_warning, scan_warning = [
        record.message for record in caplog.records if record.levelname == "WARNING"
    ]
    assert publish_warning == scan_warning


def test_warns_of_duplicate_grants_in_week_without_sales(make_tables, tmp_path, caplog):
    publish_weekly_reports(make_tables(shop_sales=[]), str(tmp_path), "2016-02-13")
    assert (
        "1 sales have more than one grant of points in [2016-02-06, 2016-02-13)"
        in caplog.messages
    )
