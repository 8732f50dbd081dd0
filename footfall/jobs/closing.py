"""Weekly close: merge the sales and member feeds into the stored tables, then publish the reports."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from footfall.jobs.buyer_register import follow_sales
from footfall.jobs.member_changes import merge_member_changes, preload_members
from footfall.jobs.publishing import REPORTS, control_totals, publish_reports
from footfall.jobs.tills import merge_till_lines, preload_sales
from footfall.operators.frames import union_by_name
from footfall.periods import Period
from footfall.plans.buyers import lifetime_buyers
from footfall.presets import ALL_WEEKS
from footfall.rules import DEFAULT_RULES, Rules
from footfall.sinks.archive import Archive
from footfall.sinks.scratch import create_scratch_folder
from footfall.sinks.store import Dataset, Store
from footfall.sources.progress import FeedProgress
from footfall.sources.schemas import REPORT_TABLES
from footfall.sources.tables import Tables

# SQL equivalent of ``amended_lifetime_buyers_query`` for one ``$end``. Assumes the feeds are merged up to that date.
SHOP_LIFETIME_BUYERS_SQL = """
SELECT CAST($end AS DATE) AS period_end, shop_id, count(DISTINCT member_id) AS cum_unique_purchaser
FROM shop_sales
JOIN shops USING (shop_id)
JOIN malls USING (mall_id)
ANTI JOIN (SELECT member_id FROM members WHERE status <> 0) USING (member_id)
WHERE invoice_original_amount > 0 AND transaction_datetime < $end AND shop_id NOT IN (49, 58, 160, 161)
GROUP BY shop_id
"""


def close_week(
    tables: Tables,
    output: str,
    run_date: date,
    rules: Rules = DEFAULT_RULES,
    register: Store | None = None,
) -> dict[str, DataFrame]:
    """Merge both feeds into the stored tables up to ``run_date``, and publish reports for the last seven days.

    ``output`` contains the ``sales`` store (including quarantined lines), the ``members`` store and the ``reports``
    archive. The first close initialises both stores from the source tables. Each of the three steps is idempotent and
    commits independently, so rerunning an interrupted close resumes it. Reports are published last. If a buyer
    ``register`` is given, a separate step syncs it with the merged sales, and the mall report uses it to count
    lifetime buyers.

    Once a later close has started, the tables no longer reflect this week's state. In that case, the published
    reports are returned unchanged, or ``ValueError`` is raised if there are none.
    """
    tables.check(REPORT_TABLES)
    if (
        watermark := Store(tables.spark, f"{output}/sales").notes.get(
            "merged_until", ""
        )
    ) > run_date.isoformat():
        report_store = Archive(tables.spark, f"{output}/reports")[run_date]
        if not report_store.revision:
            raise ValueError(
                f"cannot close {run_date}: the stored tables have moved on to {watermark}"
            )
        return {name: report_store.read(Dataset(name)) for name in REPORTS}
    merged = merge_feeds(tables, output, run_date)
    buyers = (
        None
        if register is None
        else follow_sales(Store(tables.spark, f"{output}/sales"), register, run_date)
    )
    return publish_reports(
        merged,
        f"{output}/reports",
        Period.ending(run_date),
        run_date,
        rules,
        buyers=buyers,
    )


def merge_feeds(tables: Tables, folder: str, until: date | None = None) -> Tables:
    """Merge till lines and member changes before ``until`` (all by default), and return the updated tables.

    Results are written to the ``sales`` and ``members`` stores in ``folder``. Each store tracks the feed files it has
    ingested, so later calls read only the remaining files and still pick up rows that arrive weeks late.
    """
    tables.check(["shop_sales", "members", "till_lines", "member_changes"])
    sales_store, member_store = (
        Store(tables.spark, f"{folder}/{name}") for name in ("sales", "members")
    )
    preload_sales(tables["shop_sales"], sales_store)
    preload_members(tables["members"], member_store)

    def merge_feed(
        feed: str, store: Store, merge_fn: Callable[..., DataFrame]
    ) -> DataFrame:
        batch_df, progress = FeedProgress(**store.notes.get("feed", {})).next_rows(
            tables, feed, until
        )
        return merge_fn(
            batch_df,
            store,
            feed=vars(progress),
            merged_until=(until or date.max).isoformat(),
        )

    return tables.replacing(
        shop_sales=merge_feed("till_lines", sales_store, merge_till_lines),
        members=merge_feed("member_changes", member_store, merge_member_changes),
    )


def weekly_close_query(spark: SparkSession, folder: str) -> DataFrame:
    """Close the two weeks covered by the feeds in order, and return the control totals for both."""
    tables = Tables.from_folder(spark, folder)
    output = create_scratch_folder(spark, "closes")
    run_dates = [ALL_WEEKS.end + timedelta(days) for days in (7, 14)]
    return union_by_name(
        control_totals(close_week(tables, output, run_date), run_date)
        for run_date in run_dates
    )


def amended_lifetime_buyers_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return lifetime buyers per shop after each of the two feed weeks, using a register that tracks amendments."""
    tables = Tables.from_folder(spark, folder)
    output = create_scratch_folder(spark, "merged")
    register = Store(spark, f"{output}/buyers")
    counts = []
    for end in (ALL_WEEKS.end + timedelta(days) for days in (7, 14)):
        merged = merge_feeds(tables, output, end)
        buyers = follow_sales(Store(spark, f"{output}/sales"), register, end)
        counts.append(
            lifetime_buyers(buyers, merged, by="shop_id").select(
                lit(end).alias("period_end"), "*"
            )
        )
    return union_by_name(counts)
