"""Join the purchase and point grant streams to identify purchases that received no points within 24 hours."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
)
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.dates import to_local_date, interval_literal, month_start
from footfall.functions.measures import total
from footfall.operators.frames import collect_distinct_values, union_by_name
from footfall.operators.sales import SOLD_AT, deduplicate_sales, filter_purchases
from footfall.sinks.scratch import staged
from footfall.sinks.store import Dataset, Revision, Store
from footfall.sources.feeds import Feeds
from footfall.streaming.runner import follow

MATCHED_PURCHASES = Dataset(
    "matched_purchases",
    """sales_id long, member_id long, transaction_datetime timestamp_ntz,
    n_grants long, points long, first_grant_time timestamp_ntz, month date""",
    key=("sales_id",),
    partition_by="month",
)

# Grants are stored because they can arrive before the corresponding sale.
GRANTS = Dataset(
    "grants",
    "sales_id long, created_datetime timestamp_ntz, n_grants long, points long, month date",
    partition_by="month",
)

_PURCHASE_COLUMNS = ("sales_id", "member_id", SOLD_AT)


def follow_points(feeds: Feeds, store: Store) -> StreamingQuery:
    """Maintain ``MATCHED_PURCHASES``: each member purchase with the points granted for it within 24 hours.

    A purchase is written immediately, even without points, and upserted whenever a matching grant arrives. A
    stream-stream outer join could only emit an unmatched purchase after the watermark had passed its grant window.
    """
    purchases = filter_purchases(feeds["shop_sales"], having=["member_id"]).select(
        *_PURCHASE_COLUMNS
    )
    grants = (
        feeds["point_issues"]
        .dropna(subset=["sales_id", "created_datetime"])
        .drop("member_id")
    )

    def process_batch(raw_batch: DataFrame, revision: Revision) -> None:
        with staged(raw_batch) as batch:
            upsert_matches(batch, revision)

    def upsert_matches(batch: DataFrame, revision: Revision) -> None:
        batch_grants = (
            batch.filter(col("created_datetime").isNotNull())
            .groupBy("sales_id", "created_datetime")
            .agg(count("*").alias("n_grants"), total("point").alias("points"))
        )
        new_grants = revision.append(
            GRANTS, batch_grants.withColumn("month", month_start("created_datetime"))
        )
        new_purchases = batch.filter(col(SOLD_AT).isNotNull())
        stored_purchases, stored_grants = _read_stored_for_batch(batch, store)
        affected_purchases = deduplicate_sales(
            union_by_name([stored_purchases, new_purchases]), "member_id", SOLD_AT
        )
        matched_purchases = add_grant_totals(
            affected_purchases, union_by_name([stored_grants, new_grants])
        )
        revision.upsert(
            MATCHED_PURCHASES,
            matched_purchases.withColumn("month", month_start(SOLD_AT)),
        )

    return follow(feeds, union_by_name([purchases, grants]), store, process_batch)


def add_grant_totals(purchases: DataFrame, grants: DataFrame) -> DataFrame:
    """Add totals of the ``GRANTS`` rows created for each purchase 0 to 24 hours (inclusive) after it.

    Matching grants fall on the purchase date or the next day. Adding the day to the join key reduces skew from
    sale IDs with many grants.
    """
    purchase_date = to_local_date(SOLD_AT)
    candidates = purchases.withColumn(
        "day", explode(array(purchase_date, date_add(purchase_date, 1)))
    )
    join_condition = (
        (col("granted_on_sale") == col("sales_id"))
        & (to_local_date("created_datetime") == col("day"))
        & col("created_datetime").between(
            col(SOLD_AT), col(SOLD_AT) + interval_literal(timedelta(hours=24))
        )
    )
    return (
        candidates.join(
            grants.withColumnRenamed("sales_id", "granted_on_sale"),
            join_condition,
            "left",
        )
        .groupBy(*_PURCHASE_COLUMNS)
        .agg(
            total("n_grants").alias("n_grants"),
            total("points").alias("points"),
            F.min("created_datetime").alias("first_grant_time"),
        )
    )


def _read_stored_for_batch(
    batch: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Read the stored purchases and grants for the sale IDs in ``batch``, pruned to the relevant month partitions.

    A grant can belong to a purchase from the previous day, and a purchase can have grants in the following month.
    """
    event_date = to_local_date(coalesce(SOLD_AT, "created_datetime"))
    candidate_month = explode(
        array(month_start(event_date), month_start(date_sub(event_date, 1)))
    )
    sale_months = (
        set(collect_distinct_values(batch, candidate_month))
        if GRANTS in store
        else set()
    )
    grant_months = sale_months | {_next_month_start(month) for month in sale_months}
    sale_ids = batch.select("sales_id").distinct()
    return store.read(MATCHED_PURCHASES, sale_months, sale_ids), store.read(
        GRANTS, grant_months, sale_ids
    )


def _next_month_start(first_day: str) -> str:
    year, month, _ = map(int, first_day.split("-"))
    return f"{year + month // 12:04}-{month % 12 + 1:02}-01"


def stream_sales_points_match_query(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all sales and grants, and return every member purchase with its points."""
    store = Store.scratch(spark, "matched-purchases")
    follow_points(Feeds(spark, folder), store).awaitTermination()
    return store.read(MATCHED_PURCHASES).drop("month")
