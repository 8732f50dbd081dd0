"""Publish the weekly and monthly report bundles under their run date."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import DecimalType, LongType

from footfall.functions.measures import TOTAL_AMOUNT, total_amount
from footfall.jobs.buyer_register import update_register
from footfall.jobs.spend_ledger import update_ledger
from footfall.operators.frames import union_by_name
from footfall.periods import Month, Period, parse_date
from footfall.plans.mall_report import dated_sales_report, sales_report, watching_grants
from footfall.plans.settled import SettledSpend
from footfall.plans.signups import member_report
from footfall.plans.tenant_report import tenant_report
from footfall.presets import ALL_WEEKS, REPORT_WEEK
from footfall.rules import DEFAULT_RULES, Rules
from footfall.session import run_concurrently
from footfall.sinks.archive import Archive
from footfall.sinks.formats import CSV, PARQUET, FileFormat
from footfall.sinks.scratch import create_scratch_folder
from footfall.sinks.store import Dataset, Revision, Store
from footfall.sources.schemas import REPORT_TABLES
from footfall.sources.tables import Tables

log = logging.getLogger(__name__)

REPORTS = ("member_report", "sales_report", "tenant_report")
MONTHLY = "monthly_"

# Name of the diff dataset published alongside a restated report bundle.
RESTATED_FIGURES = "restated_figures"

ARCHIVED_MALL_REPORT = Dataset("mall_report")


def publish_weekly_reports(
    tables: Tables,
    output: str,
    end: date | str | None = None,
    days: int = 7,
    rules: Rules = DEFAULT_RULES,
    run_date: date | str | None = None,
    file_format: FileFormat = PARQUET,
    register: Store | None = None,
    ledger: Store | None = None,
) -> dict[str, DataFrame]:
    """Atomically publish the last week's member, mall and tenant reports under the run date.

    The period spans ``days`` days up to ``end`` (exclusive). Both dates default to today, from a single clock read.
    If a buyer ``register`` is given, this run updates it and the mall report skips the sales of earlier weeks.
    A spend ``ledger`` does the same for the tenant report, so with both, no report needs historical sales.
    """
    today = date.today()
    period = Period.ending(today if end is None else end, days)
    run_date = today if run_date is None else parse_date(run_date)
    tables.check(REPORT_TABLES)
    buyers = None if register is None else update_register(tables, register, period.end)
    settled = None if ledger is None else update_ledger(tables, ledger, period, rules)
    return publish_reports(
        tables,
        output,
        period,
        run_date,
        rules,
        file_format,
        buyers=buyers,
        settled=settled,
    )


def publish_monthly_reports(
    tables: Tables,
    output: str,
    rules: Rules = DEFAULT_RULES,
    run_date: date | str | None = None,
    file_format: FileFormat = PARQUET,
) -> dict[str, DataFrame]:
    """Publish the three reports for the last full calendar month before the run date, which defaults to today."""
    run_date = date.today() if run_date is None else parse_date(run_date)
    return publish_reports(
        tables,
        output,
        Month.before(run_date),
        run_date,
        rules,
        file_format,
        prefix=MONTHLY,
    )


def publish_reports(
    tables: Tables,
    output: str,
    period: Period,
    run_date: date,
    rules: Rules = DEFAULT_RULES,
    file_format: FileFormat = PARQUET,
    prefix: str = "",
    buyers: DataFrame | None = None,
    settled: SettledSpend | None = None,
) -> dict[str, DataFrame]:
    """Write the member, mall and tenant reports under ``<output>/run_date=<run_date>`` and read them back.

    The three reports atomically replace those of any earlier run on that date. ``current.txt`` in that folder points
    to their files. ``prefix`` is prepended to the report names so that several bundles can share a run date.
    Optionally, ``buyers`` supplies a buyer register's bitmaps as of the period end, and ``settled`` a ledger's spend.
    """
    tables.check(REPORT_TABLES)
    run_store = Archive(tables.spark, output)[run_date]
    with run_store.revise(**{f"{prefix}period": str(period)}) as revision:
        write_reports(
            revision, tables, period, rules, file_format, prefix, buyers, settled
        )
        revision.withdraw(Dataset(prefix + RESTATED_FIGURES))
    finished_at = f"{datetime.now():%F %T}"
    log.info(
        "Published the reports for %s in %s; finished at %s",
        period,
        run_store.folder.path,
        finished_at,
    )
    return {prefix + name: run_store.read(Dataset(prefix + name)) for name in REPORTS}


def write_reports(
    revision: Revision,
    tables: Tables,
    period: Period,
    rules: Rules,
    file_format: FileFormat,
    prefix: str = "",
    buyers: DataFrame | None = None,
    settled: SettledSpend | None = None,
) -> None:
    """Write the three reports concurrently to an open revision, and warn about sales with multiple grants."""
    with watching_grants(tables, period) as grant_watch:
        report_builders = {
            "member_report": lambda: member_report(tables, period, rules),
            "sales_report": lambda: sales_report(
                tables, period, rules, buyers=buyers, grant_watch=grant_watch
            ),
            "tenant_report": lambda: tenant_report(
                tables, period, rules, settled=settled
            ),
        }

        def write_report(name: str) -> None:
            revision.replace(
                Dataset(prefix + name, file_format=file_format), report_builders[name]()
            )

        run_concurrently(tables.spark, write_report, REPORTS)


def report_catalog(archive: Archive, prefix: str = "") -> DataFrame:
    """List the output of ``publish_reports``, reading only ``archive``: one row per run date and report.

    ``location`` is the report's pointer file, relative to the archive. ``n_rows`` is the row count of its target.
    """
    entries = [
        (
            day,
            name,
            Period.parse(period).end,
            store.pointer(name).path.removeprefix(archive.root.path).lstrip("/"),
        )
        for day, store in archive.shelves().items()
        if (period := store.notes.get(f"{prefix}period"))
        for name in (prefix + report for report in REPORTS)
    ]
    catalog = archive.spark.createDataFrame(
        entries, "run_date date, report string, period_end date, location string"
    )
    if not entries:
        return catalog.withColumn("n_rows", lit(0).cast("long"))
    names = [prefix + report for report in REPORTS]
    rows = union_by_name(
        archive.read(Dataset(name)).select("run_date", lit(name).alias("report"))
        for name in names
    )
    row_counts = rows.groupBy("run_date", "report").agg(count("*").alias("n_rows"))
    return catalog.join(row_counts, ["run_date", "report"], "left").fillna(
        {"n_rows": 0}
    )


def get_metric_columns(report: DataFrame) -> list[str]:
    """Return the names of a report's count and amount columns."""
    numeric_columns = [
        field.name
        for field in report.schema
        if isinstance(field.dataType, (LongType, DecimalType))
    ]
    return [name for name in numeric_columns if name != "shop_id"]


def control_totals(reports: Mapping[str, DataFrame], run_date: date) -> DataFrame:
    """Compute each report's row count and the sum of each metric column, for reconciling a delivery."""

    def compute_totals(name: str, report: DataFrame) -> DataFrame:
        metrics = get_metric_columns(report)
        sums = [
            total_amount(col(metric).cast(TOTAL_AMOUNT)).alias(metric)
            for metric in metrics
        ]
        return (
            report.agg(count("*").alias("n_rows"), *sums)
            .unpivot("n_rows", metrics, "column_name", "total")
            .select(
                lit(run_date).alias("run_date"),
                lit(name).alias("report"),
                "column_name",
                "n_rows",
                "total",
            )
        )

    return union_by_name(
        compute_totals(name, report) for name, report in reports.items()
    )


def file_mall_report(
    tables: Tables,
    archive: Archive,
    run_date: date,
    period: Period,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Archive the period's mall report, overwriting the run date's existing report even if the new one is empty."""
    with watching_grants(tables, period) as grant_watch:
        report = dated_sales_report(tables, period, rules, grant_watch)
        with archive[run_date].revise() as revision:
            revision.replace(ARCHIVED_MALL_REPORT, report)


def weekly_report_bundle_query(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the report week with its end date as the run date, and return the control totals."""
    tables = Tables.from_folder(spark, folder)
    output = create_scratch_folder(spark, "weekly-reports")
    reports = publish_weekly_reports(
        tables, output, end="2016-2-13", run_date=REPORT_WEEK.end
    )
    return control_totals(reports, REPORT_WEEK.end)


def monthly_report_bundle_query(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the reports for the last full month of sales, and return the control totals."""
    tables = Tables.from_folder(spark, folder)
    output = create_scratch_folder(spark, "monthly-reports")
    return control_totals(
        publish_monthly_reports(tables, output, run_date=ALL_WEEKS.end), ALL_WEEKS.end
    )


def report_csv_export_query(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the report week as CSV files, and return the tenant report as read back from them."""
    tables = Tables.from_folder(spark, folder)
    output = create_scratch_folder(spark, "csv-reports")
    return publish_reports(
        tables, output, REPORT_WEEK, REPORT_WEEK.end, file_format=CSV
    )["tenant_report"]


def dated_snapshot_rerun_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write five mall reports under three run dates, the last for a week without sales, and return the archive."""
    tables = Tables.from_folder(spark, folder)
    archive = Archive(spark, create_scratch_folder(spark, "mall-reports"))
    runs = [
        ("2016-02-14", "2016-02-06"),
        ("2016-02-14", "2016-02-13"),
        ("2016-02-21", "2016-02-20"),
        ("2016-04-10", "2016-02-27"),
        ("2016-04-10", "2016-04-09"),
    ]
    for run_date, end in runs:
        file_mall_report(tables, archive, parse_date(run_date), Period.ending(end))
    return archive.read(ARCHIVED_MALL_REPORT)


def current_report_catalog_query(spark: SparkSession, folder: str) -> DataFrame:
    """Publish twice under each of two run dates, abort a fifth run after one report, and return the catalog."""
    tables = Tables.from_folder(spark, folder)
    archive = Archive(spark, create_scratch_folder(spark, "reports"))
    runs = [
        ("2016-02-13", "2016-02-06"),
        ("2016-02-13", "2016-02-13"),
        ("2016-04-09", "2016-02-27"),
        ("2016-04-09", "2016-04-09"),
    ]
    for run_date, end in runs:
        publish_weekly_reports(tables, archive.root.path, end, run_date=run_date)
    period = Period.ending("2016-01-30")
    with suppress(InterruptedError), archive[REPORT_WEEK.end].revise(
        period=str(period)
    ) as revision:
        revision.replace(Dataset("member_report"), member_report(tables, period))
        raise InterruptedError
    return report_catalog(archive)
