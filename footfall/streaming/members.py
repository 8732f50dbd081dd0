"""Streaming member queries: sign-up totals, the frozen member list, and each mall's buyer register.

All three are streaming aggregations. Partial aggregation runs before the shuffle, so a hot key costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.predicates import is_frozen, is_frozen_after_change
from footfall.operators.members import get_latest_changes
from footfall.operators.sales import SOLD_AT, filter_purchases
from footfall.operators.shops import join_malls
from footfall.plans.signups import count_daily_signups, with_lifetime_total
from footfall.rules import DEFAULT_RULES, Rules
from footfall.sinks.store import Dataset, Revision, Store
from footfall.sources.feeds import Feeds
from footfall.sources.tables import Tables
from footfall.streaming.runner import follow

SIGNUP_TOTALS = Dataset(
    "signup_totals",
    "member_source string, mydate date, member_count long, cum_sum long",
)

FROZEN_LIST = Dataset(
    "frozen_list",
    "member_id long, status int, change_id long, changed_datetime timestamp_ntz",
    key=("member_id",),
)

BUYER_REGISTER = Dataset(
    "buyer_register",
    """mall_id long, member_id long, first_sales_id long, first_shop_id long,
    first_time timestamp_ntz, last_time timestamp_ntz""",
    key=("mall_id", "member_id"),
)


def follow_signups(
    feeds: Feeds, store: Store, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Maintain ``SIGNUP_TOTALS``: daily and cumulative sign-up counts for each labelled source.

    A late-arriving sign-up raises every later day's total, so the table (one row per source and day) is overwritten.
    """
    daily_counts = count_daily_signups(
        feeds["members"].filter(col("member_source").isin(*rules.source_labels))
    )

    def process_batch(all_counts: DataFrame, revision: Revision) -> None:
        revision.replace(SIGNUP_TOTALS, with_lifetime_total(all_counts))

    return follow(feeds, daily_counts, store, process_batch, "complete")


def follow_frozen_list(feeds: Feeds, tables: Tables, store: Store) -> StreamingQuery:
    """Maintain ``FROZEN_LIST``: members frozen as of their latest change, falling back to the members table."""
    if FROZEN_LIST not in store:
        with store.revise() as initial_revision:
            initial_revision.replace(
                FROZEN_LIST, initial_frozen_changes(tables["members"])
            )

    def process_batch(latest_changes: DataFrame, revision: Revision) -> None:
        revision.upsert(
            FROZEN_LIST, latest_changes, remove_if=~is_frozen_after_change()
        )

    return follow(
        feeds,
        get_latest_changes(feeds["member_changes"]),
        store,
        process_batch,
        "update",
    )


def initial_frozen_changes(members: DataFrame) -> DataFrame:
    """Return frozen members as synthetic change records that sort before all real changes."""
    return members.filter(is_frozen()).withColumns(
        {"change_id": lit(None), "changed_datetime": lit(None)}
    )


def follow_first_purchases(
    feeds: Feeds, tables: Tables, store: Store
) -> StreamingQuery:
    """Maintain ``BUYER_REGISTER``: each mall's lifetime buyers with their first and latest purchase.

    Duplicate sales do not affect min or max, so there is no need to track sale IDs for deduplication.
    """
    purchase = struct(
        col(SOLD_AT).alias("first_time"),
        col("sales_id").alias("first_sales_id"),
        col("shop_id").alias("first_shop_id"),
    )
    buyers = (
        join_malls(filter_purchases(feeds["shop_sales"], having=["member_id"]), tables)
        .groupBy("mall_id", "member_id")
        .agg(F.min(purchase).alias("first"), F.max(SOLD_AT).alias("last_time"))
        .select("mall_id", "member_id", "first.*", "last_time")
    )
    return follow(
        feeds,
        buyers,
        store,
        lambda updates, revision: revision.upsert(BUYER_REGISTER, updates),
        "update",
    )


def stream_signup_totals_query(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all members and return the resulting daily sign-up totals."""
    store = Store.scratch(spark, "signup-totals")
    follow_signups(Feeds(spark, folder), store).awaitTermination()
    return store.read(SIGNUP_TOTALS)


def stream_frozen_list_query(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all member changes and return the resulting frozen member list."""
    store = Store.scratch(spark, "frozen-list")
    follow_frozen_list(
        Feeds(spark, folder), Tables.from_folder(spark, folder), store
    ).awaitTermination()
    return store.read(FROZEN_LIST)


def stream_first_purchases_query(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all sales and return the resulting buyer register."""
    store = Store.scratch(spark, "buyer-register")
    follow_first_purchases(
        Feeds(spark, folder), Tables.from_folder(spark, folder), store
    ).awaitTermination()
    return store.read(BUYER_REGISTER)
