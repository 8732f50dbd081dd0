"""Streaming running totals with exact distinct buyer counts: weekly per mall and lifetime per shop."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.dates import month_start, week_start
from footfall.functions.predicates import is_deletion
from footfall.operators.frames import union_and_sum, union_by_name
from footfall.operators.members import exclude_frozen
from footfall.operators.sales import (
    PAID_AMOUNT,
    SOLD_AT,
    aggregate_by_member,
    filter_purchases,
    roll_up_member_totals,
)
from footfall.operators.shops import join_reported_malls, apply_report_mall_names
from footfall.rules import DEFAULT_RULES, Rules
from footfall.sinks.ranges import ID_RANGE_COLUMN, IdRanges
from footfall.sinks.scratch import staged
from footfall.sinks.store import Dataset, Revision, Store
from footfall.sources.feeds import Feeds
from footfall.sources.tables import Tables
from footfall.streaming.landing import first_deliveries
from footfall.streaming.members import initial_frozen_changes
from footfall.streaming.runner import follow

MALL_WEEKS = Dataset(
    "mall_weeks",
    "week_start date, mall_name string, n_uniq_member long, total_purchase decimal(28,4), n_transaction long",
    key=("week_start", "mall_name"),
)
MALL_WEEK_BUYERS = Dataset(
    "mall_week_buyers",
    "week_start date, mall_name string, member_id long, month date",
    partition_by="month",
)

SHOP_TOTALS = Dataset(
    "shop_totals",
    "shop_id long, cum_unique_purchaser long, cum_amount decimal(28,4), cum_transactions long",
)
# Purchase totals per shop and member, including frozen members, so contributions can be retracted and restored.
MEMBER_LEDGER = Dataset(
    "member_ledger",
    "shop_id long, member_id long, amount decimal(28,4), transactions long, id_range int",
    key=("shop_id", "member_id"),
    partition_by=ID_RANGE_COLUMN,
)
MEMBER_STATUS = Dataset(
    "member_status",
    "member_id long, changed_datetime timestamp_ntz, change_id long, status int, id_range int",
    key=("member_id",),
    partition_by=ID_RANGE_COLUMN,
)


def follow_mall_weeks(
    feeds: Feeds, tables: Tables, store: Store, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Maintain ``MALL_WEEKS``: the mall report's buyers, spend and transactions, aggregated by event-time week."""
    group_keys = MALL_WEEKS.key
    members = tables["members"]

    def process_batch(batch: DataFrame, revision: Revision) -> None:
        sales = apply_report_mall_names(join_reported_malls(batch, tables, rules))
        with staged(
            exclude_frozen(aggregate_by_member(sales, *group_keys), members)
        ) as member_totals:
            buyers = member_totals.dropna(subset="member_id").withColumn(
                "month", month_start("week_start")
            )
            new_buyers = revision.unseen(
                MALL_WEEK_BUYERS, buyers, by=[*group_keys, "member_id"]
            )
            metrics = {
                "total_purchase": col("amount"),
                "n_transaction": col("transactions"),
                "n_arrived": lit(1),
            }
            partial_totals = [
                store.read(MALL_WEEKS),
                revision.append(MALL_WEEK_BUYERS, new_buyers).select(
                    *group_keys, lit(1).alias("n_uniq_member")
                ),
                member_totals.withColumns(metrics).select(*group_keys, *metrics),
            ]
            revision.upsert(
                MALL_WEEKS,
                union_and_sum(partial_totals, group_keys).filter(col("n_arrived") > 0),
            )

    purchases = filter_purchases(feeds["shop_sales"]).withColumn(
        "week_start", week_start(SOLD_AT)
    )
    return follow(
        feeds,
        purchases.select("week_start", "shop_id", "member_id", PAID_AMOUNT),
        store,
        process_batch,
    )


def follow_shop_totals(
    feeds: Feeds, tables: Tables, store: Store, members_per_range: int = 250_000
) -> StreamingQuery:
    """Maintain ``SHOP_TOTALS``: each shop's lifetime totals, computed from the sales and member change streams.

    Freezing a member retracts their entire history, and unfreezing restores it. Each batch therefore subtracts its
    members' previous contributions and adds their updated ones. State is range-partitioned by member ID, so a batch
    reads only the partitions that contain its members.
    """
    if MEMBER_STATUS not in store:
        initial_ranges = IdRanges.fitted(
            tables["members"], "member_id", members_per_range
        )
        with store.revise(**initial_ranges.notes) as initial_revision:
            initial_revision.replace(
                MEMBER_STATUS,
                initial_ranges.placed(initial_frozen_changes(tables["members"])),
            )
    ranges = IdRanges.of(store)
    purchases = filter_purchases(feeds["shop_sales"], having=["shop_id"])
    sales = purchases.select("sales_id", "shop_id", "member_id", SOLD_AT, PAID_AMOUNT)
    status = when(~is_deletion(), col("status")).alias("status")
    changes = feeds["member_changes"].select(
        "member_id", "changed_datetime", "change_id", status
    )

    def process_batch(raw_batch: DataFrame, revision: Revision) -> None:
        with staged(raw_batch) as batch:
            is_sale = col("sales_id").isNotNull()
            member_ids = batch.select("member_id").distinct()
            read_state = partial(
                store.read, partitions=ranges.touched_by(batch), matching=member_ids
            )
            with (
                first_deliveries(
                    batch.filter(is_sale).select(*sales.columns), revision
                ) as new_sales,
                staged(
                    _add_purchases_to_ledger(
                        read_state(MEMBER_LEDGER).drop(ID_RANGE_COLUMN), new_sales
                    )
                ) as ledger,
                staged(
                    _apply_status_changes(
                        read_state(MEMBER_STATUS), batch.filter(~is_sale)
                    )
                ) as statuses,
            ):
                revision.upsert(
                    MEMBER_LEDGER,
                    ranges.placed(ledger.filter("transactions > transactions_before")),
                )
                revision.upsert(
                    MEMBER_STATUS,
                    ranges.placed(
                        statuses.filter("NOT change_id <=> change_id_before")
                    ),
                )
                revision.replace(
                    SHOP_TOTALS,
                    _restate_totals(store.read(SHOP_TOTALS), ledger, statuses),
                )

    return follow(feeds, union_by_name([sales, changes]), store, process_batch)


def _restate_totals(
    totals: DataFrame, ledger: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Update shop ``totals`` by retracting the ledger members' previous contributions and adding their current ones."""
    old_ledger = ledger.withColumns(
        {name: col(f"{name}_before") for name in ("amount", "transactions")}
    )
    old_totals = _aggregate_shop_contributions(
        old_ledger.filter("transactions > 0"),
        statuses.withColumn("status", col("status_before")),
    )
    retractions = old_totals.withColumns(
        {name: -col(name) for name in old_totals.columns if name != "shop_id"}
    )
    return union_and_sum(
        [totals, retractions, _aggregate_shop_contributions(ledger, statuses)],
        ["shop_id"],
    ).filter("cum_transactions > 0")


def _apply_status_changes(statuses: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each member's latest status after ``changes``, with the previous values in ``*_before`` columns."""
    old_cols = {f"{name}_before": col(name) for name in ("change_id", "status")}
    latest = F.max(struct("changed_datetime", "change_id", "status")).alias("latest")
    grouped = union_by_name([statuses.withColumns(old_cols), changes]).groupBy(
        "member_id"
    )
    return grouped.agg(latest, *[F.max(name).alias(name) for name in old_cols]).select(
        "member_id", "latest.*", *old_cols
    )


def _add_purchases_to_ledger(ledger: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add ``purchases`` to the ledger totals, with the previous values in ``*_before`` columns."""
    old_ledger = ledger.withColumns(
        {f"{name}_before": col(name) for name in ("amount", "transactions")}
    )
    deltas = purchases.select(
        *MEMBER_LEDGER.key,
        col(PAID_AMOUNT).alias("amount"),
        lit(1).alias("transactions"),
    )
    return union_and_sum([old_ledger, deltas], MEMBER_LEDGER.key)


def _aggregate_shop_contributions(ledger: DataFrame, statuses: DataFrame) -> DataFrame:
    return roll_up_member_totals(
        exclude_frozen(ledger, statuses), "shop_id", prefix="cum_"
    )


def stream_mall_weekly_sales_query(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all sales and return the resulting weekly totals per mall."""
    store = Store.scratch(spark, "mall-weeks")
    follow_mall_weeks(
        Feeds(spark, folder), Tables.from_folder(spark, folder), store
    ).awaitTermination()
    return store.read(MALL_WEEKS)


def stream_shop_totals_with_freezes_query(
    spark: SparkSession, folder: str
) -> DataFrame:
    """Stream all sales and member changes, and return the resulting shop totals."""
    store = Store.scratch(spark, "live-shop-totals")
    follow_shop_totals(
        Feeds(spark, folder), Tables.from_folder(spark, folder), store
    ).awaitTermination()
    return store.read(SHOP_TOTALS)
