"""Deduplicate streaming sales across micro-batches."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.dates import month_start
from footfall.operators.sales import SOLD_AT
from footfall.sinks.scratch import staged
from footfall.sinks.store import Dataset, Revision, Store
from footfall.sources.feeds import Feeds
from footfall.streaming.runner import follow

LANDED_SALES = Dataset(
    "landed_sales",
    """sales_id long, shop_id long, member_id long, transaction_datetime timestamp_ntz,
    invoice_original_amount decimal(18,4), sales_settlement_amount decimal(18,4),
    posted_datetime timestamp_ntz, remark string, sale_month date""",
    partition_by="sale_month",
)

SEEN_SALES = Dataset(
    "seen_sales", "sales_id long, sale_month date", partition_by="sale_month"
)


def follow_sales(feeds: Feeds, store: Store) -> StreamingQuery:
    """Stream each sale into ``LANDED_SALES`` exactly once, regardless of duplicate or late delivery."""

    def process_batch(batch: DataFrame, revision: Revision) -> None:
        revision.append_new(
            LANDED_SALES, _with_sale_month(batch.distinct()), by=["sales_id"]
        )

    return follow(feeds, feeds["shop_sales"], store, process_batch)


@contextmanager
def first_deliveries(batch: DataFrame, revision: Revision) -> Iterator[DataFrame]:
    """Yield the deduplicated sales in ``batch`` not seen in earlier batches, recording their IDs in the revision."""
    with ExitStack() as stack:
        new_sales = stack.enter_context(
            staged(_with_sale_month(batch.dropDuplicates(["sales_id"])))
        )
        if SEEN_SALES in revision:
            new_sales = stack.enter_context(
                staged(revision.unseen(SEEN_SALES, new_sales, ["sales_id"]))
            )
        revision.append(SEEN_SALES, new_sales)
        yield new_sales


def _with_sale_month(sales: DataFrame) -> DataFrame:
    """Add the ``sale_month`` partition column. Duplicates are identical, so they always share a partition."""
    return sales.withColumn("sale_month", month_start(SOLD_AT))


def stream_sales_dedup_query(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all sales and return the deduplicated table."""
    store = Store.scratch(spark, "landed-sales")
    follow_sales(Feeds(spark, folder), store).awaitTermination()
    return store.read(LANDED_SALES).drop("sale_month")
