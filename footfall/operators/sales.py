"""Filtering, deduplication and aggregation of sales.

The sales table may contain exact duplicates. Reports count every row, while analyses count each *purchase*
(an invoiced sale with a timestamp) once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, first, xxhash64

from footfall.functions.measures import total, total_amount
from footfall.functions.predicates import is_invoiced, is_purchase
from footfall.operators.frames import estimate_size_bytes
from footfall.operators.members import exclude_frozen
from footfall.operators.shops import join_reported_malls
from footfall.periods import Period
from footfall.rules import Rules
from footfall.sources.tables import Tables

SOLD_AT = "transaction_datetime"
INVOICED_AMOUNT = "invoice_original_amount"
PAID_AMOUNT = "sales_settlement_amount"

# Columns of a point-of-sale record, in source file order.
SALE_COLUMNS = (
    "sales_id",
    "shop_id",
    "member_id",
    SOLD_AT,
    INVOICED_AMOUNT,
    PAID_AMOUNT,
)

# A buyer's aggregation state is about 10x the Parquet size of a sale, so a partition needs a few hundred MB of memory.
_STORED_BYTES_PER_PART = 16 * 2**20
_MAX_PARTITIONS = 8192


def filter_purchases(sales: DataFrame, having: Sequence[str] = ()) -> DataFrame:
    """Return the purchases that are non-null in all ``having`` columns, including duplicates.

    This is sufficient for distinct counts, minima and maxima, and avoids the shuffle in ``deduplicate_sales``.
    """
    purchases = sales.filter(is_purchase())
    for name in having:
        purchases = purchases.filter(col(name).isNotNull())
    return purchases


def deduplicate_sales(sales: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per sale, with its id and ``columns``. Duplicates are combined map-side, before the shuffle.

    The result is partitioned by the id alone, so a subsequent join on ``sales_id`` needs no extra shuffle.
    """
    return sales.select("sales_id", *columns).dropDuplicates(["sales_id"])


def deduplicate_with_count(
    sales: DataFrame, *columns: str, by: Sequence[str] = ("sales_id",)
) -> DataFrame:
    """Deduplicate like ``deduplicate_sales`` and add ``n_copies``. ``by`` may include extra keys for a later join."""
    return sales.groupBy(*by).agg(
        *[first(name).alias(name) for name in columns], count("*").alias("n_copies")
    )


def repartition_sales(sales: DataFrame, tables: Tables) -> DataFrame:
    """Repartition deduplicated ``sales`` to limit task memory before a wide aggregation by shop and member.

    Such an aggregation has nearly one group per sale, and would otherwise share memory with the task's hash table of
    sale ids. Partitioning by id avoids skew from hot members or shops. The partition count scales with the size of the
    sales files in ``tables``, capped at the larger of 8,192 and the session's shuffle partitions. ``sales`` is returned
    unchanged if the table is small, bucketed or not file-backed.
    """
    spark = tables.spark
    source_df = tables["shop_sales"]
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    shuffle_partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    n_partitions = min(
        estimate_size_bytes(source_df) // _STORED_BYTES_PER_PART + 1,
        max(_MAX_PARTITIONS, shuffle_partitions),
    )
    if (
        n_partitions <= min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        or tables.bucketed
        or not source_df.inputFiles()
    ):
        return sales
    # Hash the id: the rows are already partitioned by the raw id, so Spark could optimize that shuffle away.
    return sales.repartition(n_partitions, xxhash64("sales_id"))


def get_invoiced_sales(tables: Tables, period: Period) -> DataFrame:
    """Return the period's invoiced sales, including duplicates."""
    return tables.during("shop_sales", period).filter(is_invoiced())


def counted_sales(tables: Tables, period: Period, rules: Rules) -> DataFrame:
    """Return the period's mall report input: invoiced sales at real shops of known sites, excluding frozen members."""
    sales = join_reported_malls(
        get_invoiced_sales(tables, period).select(*SALE_COLUMNS), tables, rules
    )
    return exclude_frozen(sales, tables["members"])


def aggregate_by_member(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate the paid ``amount`` and ``transactions`` count by ``keys`` and member, including the null member.

    The blocklist is applied and buyers are counted at this grain because it avoids skew: a hot member has only one
    row per key, and a hot key is distributed across its members.
    """
    return sales.groupBy(*keys, "member_id").agg(
        total_amount(PAID_AMOUNT).alias("amount"), count("*").alias("transactions")
    )


def roll_up_member_totals(
    member_totals: DataFrame, *keys: Column | str, prefix: str = ""
) -> DataFrame:
    """Roll up ``aggregate_by_member`` output into exact ``unique_purchaser``, ``amount`` and ``transactions``.

    ``keys`` must match the keys that ``member_totals`` was aggregated by.
    """
    return member_totals.groupBy(*keys).agg(
        count("member_id").alias(f"{prefix}unique_purchaser"),
        total_amount("amount").alias(f"{prefix}amount"),
        total("transactions").alias(f"{prefix}transactions"),
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicated non-null values of ``key``, with their counts in ``n_rows``."""
    counts = (
        df.filter(col(key).isNotNull()).groupBy(key).agg(count("*").alias("n_rows"))
    )
    return counts.filter(col("n_rows") > 1)
