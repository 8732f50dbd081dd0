"""Weekly backfills, partitioned by date. Each run overwrites only the partitions for the weeks it recomputes."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from footfall.periods import Period
from footfall.plans.estimates import (
    estimate_buyers_from_sketches,
    weekly_buyer_sketches,
)
from footfall.plans.history import weekly_sales_reports, weekly_shop_metrics
from footfall.presets import ALL_WEEKS
from footfall.rules import DEFAULT_RULES, Rules
from footfall.sinks.store import Dataset, Store
from footfall.sources.tables import Tables

WEEKLY_SALES_REPORTS = Dataset("weekly_sales_reports", partition_by="period_end")
WEEKLY_SHOP_METRICS = Dataset("weekly_shop_metrics", partition_by="period_end")
BUYER_SKETCHES = Dataset("buyer_sketches", partition_by="week_start")

_SATURDAY = 6


def backfill_sales_reports(
    tables: Tables, store: Store, weeks: Period, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Recompute and store the mall report for each of the given weeks, and return all stored weeks."""
    period_ends = weeks.week_ends()
    with store.revise() as revision:
        revision.replace(
            WEEKLY_SALES_REPORTS,
            weekly_sales_reports(tables, weeks, rules),
            period_ends,
        )
    return store.read(WEEKLY_SALES_REPORTS)


def backfill_shop_metrics(
    tables: Tables, store: Store, weeks: Period, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Store each shop's prior, weekly and cumulative metrics for the given weeks, and return all stored weeks."""
    period_ends = weeks.week_ends()
    with store.revise() as revision:
        revision.replace(
            WEEKLY_SHOP_METRICS, weekly_shop_metrics(tables, weeks, rules), period_ends
        )
    return store.read(WEEKLY_SHOP_METRICS)


def update_buyer_estimates(
    tables: Tables, store: Store, weeks: Period | None = None
) -> DataFrame:
    """Store a buyer sketch per mall and week, and estimate weekly and lifetime buyers from all stored sketches.

    If ``weeks`` is omitted, all sketches are rebuilt. Otherwise, sales are read only for those weeks and any earlier
    weeks missing from the store, so lifetime estimates have no gaps. Sketches do not support removal, so freezing
    a member affects a past week only when that week's sketch is rebuilt.
    """
    sales = tables["shop_sales"]
    week_starts = None
    watermark = _get_sketch_watermark(store)
    if weeks is not None:
        if weeks.start.isoweekday() != _SATURDAY or weeks.end.isoweekday() != _SATURDAY:
            raise ValueError(f"report weeks start on a Saturday, but {weeks} does not")
        if watermark is None:
            sales = tables.before("shop_sales", weeks.end)
        else:
            weeks = Period(min(weeks.start, watermark), weeks.end)
            sales = tables.during("shop_sales", weeks)
            week_starts = [end - timedelta(7) for end in weeks.week_ends()]
    new_watermark = weeks and max(weeks.end, watermark or date.min).isoformat()
    with store.revise(sketched_until=new_watermark) as revision:
        revision.replace(
            BUYER_SKETCHES,
            weekly_buyer_sketches(tables.replacing(shop_sales=sales)),
            week_starts,
        )
    return estimate_buyers_from_sketches(store.read(BUYER_SKETCHES))


def _get_sketch_watermark(store: Store) -> date | None:
    """Return the date before which all weeks have sketches. The last week of a full refresh may be incomplete."""
    watermark = store.notes.get("sketched_until") or max(
        store.partitions(BUYER_SKETCHES), default=None
    )
    return watermark and date.fromisoformat(watermark)


def sales_report_backfill_query(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill and return the mall report for every week of sales history."""
    return backfill_sales_reports(
        Tables.from_folder(spark, folder),
        Store.scratch(spark, "sales-reports"),
        ALL_WEEKS,
    )


def tenant_metrics_backfill_query(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill and return each shop's metrics for every week of sales history."""
    return backfill_shop_metrics(
        Tables.from_folder(spark, folder),
        Store.scratch(spark, "shop-metrics"),
        ALL_WEEKS,
    )


def approx_lifetime_buyers_query(spark: SparkSession, folder: str) -> DataFrame:
    """Store a buyer sketch for every mall and week, and return the estimated buyer counts."""
    return update_buyer_estimates(
        Tables.from_folder(spark, folder), Store.scratch(spark, "buyer-sketches")
    )
