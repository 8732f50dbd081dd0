"""Restate a published report bundle after late-arriving sales and member changes, and record the diff."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from footfall.functions.measures import TOTAL_AMOUNT
from footfall.jobs.closing import merge_feeds
from footfall.jobs.publishing import (
    MONTHLY,
    RESTATED_FIGURES,
    get_metric_columns,
    publish_reports,
    write_reports,
)
from footfall.operators.frames import union_by_name
from footfall.periods import Period
from footfall.presets import ALL_WEEKS
from footfall.rules import DEFAULT_RULES, Rules
from footfall.sinks.archive import Archive, Shelf
from footfall.sinks.scratch import create_scratch_folder, staged
from footfall.sinks.store import Dataset, DatasetReader
from footfall.sources.schemas import REPORT_TABLES
from footfall.sources.tables import Tables

# Row key column of each report. A shop can have several tenant report rows, but their metrics are identical.
ROW_KEYS = {
    "member_report": "mydate",
    "sales_report": "mall_name",
    "tenant_report": "shop_id",
}

_METRIC_KEY = ["report", "row_key", "column_name"]


def restate_reports(
    tables: Tables,
    output: str,
    run_date: date,
    rules: Rules = DEFAULT_RULES,
    monthly: bool = False,
) -> DataFrame:
    """Recompute and overwrite the reports published under the run date, and return a diff of their metrics.

    The period, file format and old values come from the published bundle. The diff is stored as
    ``restated_figures`` and committed atomically with the new reports.

    If no metric changes, the diff from an earlier restatement is preserved. This makes a retry safe whether the run
    failed before or just after its commit.
    """
    prefix = MONTHLY if monthly else ""
    store = _open_published_reports(tables.spark, output, run_date, prefix)
    tables.check(REPORT_TABLES)
    diff_dataset = Dataset(
        prefix + RESTATED_FIGURES,
        file_format=store.format_of(Dataset(f"{prefix}sales_report")),
    )
    with store.revise() as revision:
        write_reports(
            revision,
            tables,
            Period.parse(store.notes[f"{prefix}period"]),
            rules,
            diff_dataset.file_format,
            prefix,
        )
        with staged(
            diff_metrics(
                _unpivot_metrics(store, prefix), _unpivot_metrics(revision, prefix)
            )
        ) as changes:
            if diff_dataset not in store or not changes.isEmpty():
                revision.replace(diff_dataset, changes.orderBy(*_METRIC_KEY))
    return store.read(diff_dataset)


def restate_after_feeds(
    tables: Tables,
    output: str,
    run_date: date,
    rules: Rules = DEFAULT_RULES,
    monthly: bool = False,
) -> DataFrame:
    """Merge all till lines and member changes into copies of the sales and members, then restate from those copies.

    The copies are persisted in ``<output>/_merged`` so that the next restatement can resume from them.
    """
    _open_published_reports(tables.spark, output, run_date, MONTHLY if monthly else "")
    return restate_reports(
        merge_feeds(tables, f"{output}/_merged"), output, run_date, rules, monthly
    )


def diff_metrics(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return metrics whose ``value`` differs or exists on one side only. ``difference`` treats missing values as 0."""
    joined = old.toDF(*_METRIC_KEY, "old_value").join(
        new.toDF(*_METRIC_KEY, "new_value"), _METRIC_KEY, "full"
    )
    difference = (coalesce("new_value", lit(0)) - coalesce("old_value", lit(0))).cast(
        TOTAL_AMOUNT
    )
    return joined.filter(~col("old_value").eqNullSafe(col("new_value"))).withColumn(
        "difference", difference
    )


def _unpivot_metrics(reader: DatasetReader, prefix: str) -> DataFrame:
    """Unpivot a stored report bundle to one row per report, row key and metric column."""

    def unpivot_report(name: str, row_key: str) -> DataFrame:
        report = reader.read(Dataset(prefix + name))
        values = [
            col(column).cast(TOTAL_AMOUNT).alias(column)
            for column in get_metric_columns(report)
        ]
        keys = [
            lit(prefix + name).alias("report"),
            col(row_key).cast("string").alias("row_key"),
        ]
        return report.unpivot(keys, values, "column_name", "value")

    return (
        union_by_name(unpivot_report(*item) for item in ROW_KEYS.items())
        .groupBy(*_METRIC_KEY)
        .agg(F.max("value"))
    )


def _open_published_reports(
    spark: SparkSession, output: str, run_date: date, prefix: str
) -> Shelf:
    store = Archive(spark, output)[run_date]
    if f"{prefix}period" not in store.notes:
        raise FileNotFoundError(
            f"{store.folder.path} holds no published reports to restate"
        )
    return store


def report_restatement_query(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the last week of the stored sales, restate it after two weeks of feeds, and return the diff."""
    tables = Tables.from_folder(spark, folder)
    output = create_scratch_folder(spark, "restated-reports")
    run_date = ALL_WEEKS.end + timedelta(14)
    publish_reports(tables, output, Period.ending(ALL_WEEKS.end), run_date)
    return restate_after_feeds(tables, output, run_date)
