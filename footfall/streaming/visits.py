"""Sessionize the sales stream into members' mall visits.

Spark's session windows require a watermark and never reopen a closed session. Here an arbitrarily late sale can
extend a visit or merge two, so the stored visits serve as the state.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, collect_list, count, explode
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.dates import (
    wall_clock_micros,
    to_micros,
    month_start,
    time_bucket,
)
from footfall.functions.measures import total, total_amount
from footfall.operators.frames import union_by_name
from footfall.operators.sales import PAID_AMOUNT, SOLD_AT, filter_purchases
from footfall.operators.sequences import sessionize
from footfall.operators.shops import join_malls
from footfall.plans.traffic import VISIT_GAP
from footfall.sinks.scratch import staged
from footfall.sinks.store import Dataset, Revision, Store
from footfall.sources.feeds import Feeds
from footfall.sources.tables import Tables
from footfall.streaming.landing import first_deliveries
from footfall.streaming.runner import follow

VISITS = Dataset(
    "visits",
    """member_id long, mall_id long, visit_start timestamp_ntz, visit_end timestamp_ntz,
    n_purchases long, amount decimal(28,4), end_month date""",
    key=("member_id", "mall_id", "visit_end"),
    partition_by="end_month",
)

# Time bounds of each VISITS partition in wall-clock microseconds, used for partition pruning.
VISIT_SPANS = Dataset("visit_spans", "month date, earliest long, latest long")

_VISITOR_KEY = ("member_id", "mall_id")


def follow_visits(
    feeds: Feeds, tables: Tables, store: Store, gap: timedelta = VISIT_GAP
) -> StreamingQuery:
    """Maintain ``VISITS``: sessions of a member's consecutive purchases at one mall, less than ``gap`` apart.

    Each batch reads only the month partitions that may contain a visit near its sales, and writes only changed visits.
    """

    def process_batch(batch: DataFrame, revision: Revision) -> None:
        with first_deliveries(batch, revision) as new_sales:
            candidate_months = _find_months_within_gap(new_sales, store, gap)
            stored_visits = store.read(
                VISITS,
                candidate_months,
                matching=new_sales.select(*_VISITOR_KEY).distinct(),
            )
            with staged(
                _with_end_month(compute_changed_visits(stored_visits, new_sales, gap))
            ) as changed_visits:
                superseded_keys = changed_visits.select(
                    *_VISITOR_KEY, explode("absorbed_ends").alias("visit_end")
                )
                revision.upsert(
                    VISITS, changed_visits, replacing=_with_end_month(superseded_keys)
                )
                spans = _select_spans(
                    changed_visits, "end_month", "visit_start", "visit_end"
                )
                revision.replace(
                    VISIT_SPANS,
                    _merge_spans_by_month(store.read(VISIT_SPANS).unionByName(spans)),
                )

    purchases = join_malls(
        filter_purchases(feeds["shop_sales"], having=["member_id"]), tables
    )
    return follow(
        feeds,
        purchases.select("sales_id", *_VISITOR_KEY, SOLD_AT, PAID_AMOUNT),
        store,
        process_batch,
    )


def compute_changed_visits(
    visits: DataFrame, purchases: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the visits created or updated by ``purchases``, which must not already be counted in ``visits``.

    ``absorbed_ends`` lists the end times of the existing visits merged into each result, excluding its own end time.
    """
    partial_visits = purchases.groupBy(
        *_VISITOR_KEY, time_bucket(SOLD_AT, gap).alias("slot")
    ).agg(
        F.min(SOLD_AT).alias("visit_start"),
        F.max(SOLD_AT).alias("visit_end"),
        count("*").alias("n_purchases"),
        total_amount(PAID_AMOUNT).alias("amount"),
    )
    intervals = union_by_name(
        [visits.withColumn("stored_end", col("visit_end")), partial_visits]
    )
    return (
        sessionize(intervals, _VISITOR_KEY, "visit_start", "visit_end", gap)
        .groupBy(*_VISITOR_KEY, "session")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            total("n_purchases").alias("n_purchases"),
            total_amount("amount").alias("amount"),
            array_remove(collect_list("stored_end"), F.max("visit_end")).alias(
                "absorbed_ends"
            ),
            count("slot").alias("n_fragments"),
        )
        .filter(col("n_fragments") > 0)
        .drop("session", "n_fragments")
    )


def _find_months_within_gap(
    purchases: DataFrame, store: Store, gap: timedelta
) -> list[date]:
    """Return the partitions whose time span is within ``gap`` of any month's span of new purchases."""
    if VISIT_SPANS not in store:
        return []
    new_spans = _merge_spans_by_month(
        _select_spans(purchases, "sale_month", SOLD_AT, SOLD_AT)
    ).collect()
    return [
        stored.month
        for stored in store.read(VISIT_SPANS).collect()
        if any(
            max(stored.earliest - new.latest, new.earliest - stored.latest)
            < to_micros(gap)
            for new in new_spans
        )
    ]


def _select_spans(df: DataFrame, month: str, start: str, end: str) -> DataFrame:
    return df.select(month, wall_clock_micros(start), wall_clock_micros(end)).toDF(
        "month", "earliest", "latest"
    )


def _merge_spans_by_month(spans: DataFrame) -> DataFrame:
    return spans.groupBy("month").agg(
        F.min("earliest").alias("earliest"), F.max("latest").alias("latest")
    )


def _with_end_month(visits: DataFrame) -> DataFrame:
    return visits.withColumn("end_month", month_start("visit_end"))


def stream_member_visits_query(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all sales and return the sessionized visits."""
    store = Store.scratch(spark, "visits")
    follow_visits(
        Feeds(spark, folder), Tables.from_folder(spark, folder), store
    ).awaitTermination()
    return store.read(VISITS).drop("end_month")
