"""The buyer register: bitmaps of each shop's lifetime buyers, updated incrementally to avoid rescanning old sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from footfall.functions.dates import before, to_local_date
from footfall.functions.predicates import is_deletion
from footfall.jobs.tills import SALES, sale_changes_since
from footfall.operators.bitmaps import build_bitmaps, union_bitmaps, subtract_bitmaps
from footfall.operators.frames import (
    union_and_sum,
    null_safe_semi_join,
    null_safe_anti_join,
    union_by_name,
)
from footfall.operators.members import get_latest_changes
from footfall.operators.sales import SOLD_AT, filter_purchases
from footfall.periods import Period, parse_date
from footfall.plans.buyers import lifetime_buyers, shop_buyers
from footfall.plans.mall_report import sales_report
from footfall.presets import REPORT_WEEK
from footfall.rules import DEFAULT_RULES, Rules
from footfall.sinks.scratch import staged
from footfall.sinks.store import Dataset, Store
from footfall.sources.tables import Tables

SHOP_BUYER_BITMAPS = Dataset(
    "shop_buyer_bitmaps", "shop_id long, id_block long, bits binary"
)

_POSTED_AT = "posted_datetime"


def update_register(tables: Tables, store: Store, end: date) -> DataFrame:
    """Update the register with sales made before ``end``, and return its bitmaps.

    The first run reads the full history. Later runs read only sales made or posted since the previous run, so they
    pick up late-arriving sales and do not need the source to retain old ones. A sale with a null posting time is
    assumed to have arrived immediately. Without that column, late sales cannot be detected, so the source is read
    in full.

    Adding a sale is idempotent, so a run is safe to interrupt or repeat. Bits are never cleared: the register cannot
    roll back to an earlier ``end`` and does not track amendments. Use ``follow_sales`` if sales can be amended.
    """
    sales = tables.before("shop_sales", end)
    sold_before = _get_register_watermark(store, end)
    posted_before = store.notes.get("posted_before")
    if _POSTED_AT in sales.columns:
        if posted_before:
            sales = sales.filter(
                ~before(SOLD_AT, sold_before)
                | ~before(_POSTED_AT, parse_date(posted_before))
            )
        # The source may lag behind ``end``, so only the days before its latest posting are known to be complete.
        max_posted_date = (
            sales.filter(before(_POSTED_AT, end))
            .agg(F.max(to_local_date(_POSTED_AT)).cast("string"))
            .first()[0]
        )
        posted_before = max(
            filter(None, [max_posted_date, posted_before]), default=None
        )
    with store.revise(
        sold_before=end.isoformat(), posted_before=posted_before, followed={}
    ) as revision:
        bitmaps = union_by_name([store.read(SHOP_BUYER_BITMAPS), shop_buyers(sales)])
        revision.replace(SHOP_BUYER_BITMAPS, union_bitmaps(bitmaps, ["shop_id"]))
    return store.read(SHOP_BUYER_BITMAPS)


def follow_sales(sales_store: Store, store: Store, end: date) -> DataFrame:
    """Sync the register with the stored sales made before ``end``, including amendments, and return its bitmaps.

    The first run against ``sales_store`` rebuilds the register. Later runs add new sales and replay all unprocessed
    merges. An amendment can remove a member's only purchase at a shop by changing its shop, member, time or invoice.
    Only then are historical sales scanned, to check which affected members have another purchase at that shop. When
    few members are affected, the scan shuffles only their rows. Bits are cleared for those with no purchase left.

    The bitmaps and the change log checkpoint are committed atomically, so a run is safe to interrupt or repeat.
    """
    sold_before = _get_register_watermark(store, end)
    last_revision = store.notes.get("followed", {}).get(sales_store.root.address)
    current_sales = sales_store.read(SALES).filter(before(SOLD_AT, end))
    checkpoint = {sales_store.root.address: sales_store.revision}
    with store.revise(
        sold_before=end.isoformat(), posted_before=None, followed=checkpoint
    ) as revision:
        if last_revision and last_revision <= sales_store.revision:
            changes = sale_changes_since(sales_store, last_revision)
            postimages = changes.select("after.*").filter(before(SOLD_AT, end))
            preimages = changes.select("before.*").filter(before(SOLD_AT, sold_before))
            new_bitmaps = shop_buyers(
                union_by_name(
                    [current_sales.filter(~before(SOLD_AT, sold_before)), postimages]
                )
            )
            bitmaps = union_bitmaps(
                union_by_name([store.read(SHOP_BUYER_BITMAPS), new_bitmaps]),
                ["shop_id"],
            )
            with staged(
                null_safe_anti_join(
                    _distinct_shop_buyers(preimages), _distinct_shop_buyers(postimages)
                )
            ) as candidates:
                revision.replace(
                    SHOP_BUYER_BITMAPS,
                    _remove_stale_buyers(bitmaps, candidates, current_sales),
                )
        else:
            revision.replace(SHOP_BUYER_BITMAPS, shop_buyers(current_sales))
    return store.read(SHOP_BUYER_BITMAPS)


def update_buyer_register(
    tables: Tables, store: Store, end: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add new sales to the buyer register, and return each mall's exact lifetime buyer count before ``end``."""
    tables.check(["shop_sales", "members", "shops", "malls"])
    return lifetime_buyers(update_register(tables, store, end), tables, rules)


def _get_register_watermark(store: Store, end: date) -> date | None:
    """Return the previous run's end date, if any. Raise ``ValueError`` if it is later than ``end``."""
    sold_before = store.notes.get("sold_before")
    if sold_before and parse_date(sold_before) > end:
        raise ValueError(
            f"cannot count the buyers before {end}: the register has moved on to {sold_before}"
        )
    return sold_before and parse_date(sold_before)


def _distinct_shop_buyers(sales: DataFrame) -> DataFrame:
    return (
        filter_purchases(sales, having=["shop_id"])
        .select("shop_id", "member_id")
        .distinct()
    )


def _remove_stale_buyers(
    bitmaps: DataFrame, candidates: DataFrame, sales: DataFrame
) -> DataFrame:
    """Clear the bits of the (shop, member) pairs in ``candidates`` that have no purchase in ``sales``."""
    if candidates.isEmpty():
        return bitmaps
    stale_buyers = null_safe_anti_join(
        candidates, null_safe_semi_join(_distinct_shop_buyers(sales), candidates)
    )
    return subtract_bitmaps(
        bitmaps, ["shop_id"], build_bitmaps(stale_buyers, ["shop_id"], "member_id")
    )


def _apply_status_changes(tables: Tables) -> Tables:
    """Return the tables with the change log applied to each member's status."""
    changed = get_latest_changes(tables["member_changes"])
    unchanged = null_safe_anti_join(tables["members"], changed.select("member_id"))
    return tables.replacing(
        members=union_by_name(
            [unchanged, changed.filter(~is_deletion()).select("member_id", "status")]
        )
    )


def lifetime_buyer_register_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return lifetime buyers per mall after each of two weekly runs, with and without the logged status changes."""
    tables = Tables.from_folder(spark, folder)
    store = Store.scratch(spark, "buyers")
    counts = []
    for end in Period.ending(REPORT_WEEK.end, 14).week_ends():
        buyers = update_register(tables, store, end)
        for metric, metric_tables in {
            "cum_unique_purchaser": tables,
            "after_changes": _apply_status_changes(tables),
        }.items():
            counts.append(
                lifetime_buyers(buyers, metric_tables)
                .toDF("mall_id", metric)
                .withColumn("period_end", lit(end))
            )
    return union_and_sum(counts, ["period_end", "mall_id"])


def sales_report_from_register_query(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mall report from the report week's sales and the previous week's buyer register."""
    tables = Tables.from_folder(spark, folder)
    store = Store.scratch(spark, "buyers")
    update_register(tables, store, REPORT_WEEK.start)
    return sales_report(
        tables, REPORT_WEEK, buyers=update_register(tables, store, REPORT_WEEK.end)
    )
