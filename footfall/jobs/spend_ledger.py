"""The spend ledger: incremental totals per shop and member, so the tenant report can skip historical sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import before, to_local_date
from footfall.operators.frames import union_and_sum
from footfall.periods import Period
from footfall.plans.settled import (
    POSTED_AT,
    SettledSpend,
    is_unsettled,
    aggregate_settled_spend,
)
from footfall.plans.tenant_report import tenant_report
from footfall.presets import REPORT_WEEK
from footfall.rules import DEFAULT_RULES, Correction, Rules
from footfall.sinks.store import Dataset, Store
from footfall.sources.tables import Tables

SETTLED_SPEND = Dataset(
    "settled_spend",
    "shop_id long, member_id long, amount decimal(28,4), transactions long, "
    "corrected_amount decimal(28,4), corrected_transactions long",
)


def update_ledger(
    tables: Tables,
    store: Store,
    period: Period,
    rules: Rules = DEFAULT_RULES,
    max_parts: int = 8,
) -> SettledSpend:
    """Add sales settled before the start of ``period`` to the ledger, and return it for that period's report.

    The first run reads the full history. Later runs append totals only for sales made or posted since the watermark,
    including late arrivals. Once there are ``max_parts`` parts, they are compacted into one. Old sales can then be
    purged from the source. Until they are, they are still scanned for late postings, but never shuffled again.

    The totals and their watermark are committed atomically, so an interrupted or repeated run never double-counts.
    Settled sales are never reprocessed: amending one, changing the correction rules or reporting an earlier period
    requires a new ledger. The last two raise an error.
    """
    tables.require("shop_sales", POSTED_AT)
    settled = open_ledger(store, rules)
    settled.check(period, rules)
    watermark = _get_source_watermark(tables, settled.until, period.start)
    if watermark > settled.until:
        increment = aggregate_settled_spend(tables, settled.until, watermark, rules)
        corrections = [[rule.shop_id, str(rule.period)] for rule in rules.corrections]
        with store.revise(
            settled_until=watermark.isoformat(), corrections=corrections
        ) as revision:
            if len(store.paths(SETTLED_SPEND)) < max_parts:
                revision.append(SETTLED_SPEND, increment)
            else:
                revision.replace(
                    SETTLED_SPEND,
                    union_and_sum(
                        [settled.totals, increment], ["shop_id", "member_id"]
                    ),
                )
    return open_ledger(store, rules)


def open_ledger(store: Store, rules: Rules = DEFAULT_RULES) -> SettledSpend:
    """Load the ledger's last committed state. A new ledger is empty and takes its corrections from ``rules``."""
    if "settled_until" not in store.notes:
        return SettledSpend(store.read(SETTLED_SPEND), date.min, rules.corrections)
    corrections = [
        Correction(shop_id, Period.parse(period))
        for shop_id, period in store.notes["corrections"]
    ]
    return SettledSpend(
        store.read(SETTLED_SPEND),
        date.fromisoformat(store.notes["settled_until"]),
        corrections,
    )


def _get_source_watermark(tables: Tables, since: date, cutoff: date) -> date:
    """Return the latest posting date of unsettled sales before ``cutoff``, or ``since`` if there are none.

    The source may lag behind ``cutoff``, so only the days before its latest posting are known to be complete.
    """
    postings = tables["shop_sales"].filter(
        is_unsettled(since) & before(POSTED_AT, cutoff)
    )
    latest_date = postings.agg(F.max(to_local_date(POSTED_AT)).cast("string")).first()[
        0
    ]
    return date.fromisoformat(latest_date) if latest_date else since


def tenant_report_from_ledger_query(spark: SparkSession, folder: str) -> DataFrame:
    """Build the report week's tenant report from recent sales and a ledger initialised the previous week."""
    tables = Tables.from_folder(spark, folder)
    store = Store.scratch(spark, "spend")
    update_ledger(tables, store, Period.ending(REPORT_WEEK.start))
    return tenant_report(
        tables, REPORT_WEEK, settled=update_ledger(tables, store, REPORT_WEEK)
    )
