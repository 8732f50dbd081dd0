"""FIFO allocation of an account's credits to its debits, for accounts with any number of transactions.

Running totals turn both sides into intervals on a shared axis, aligning the nth unit debited with the nth unit
credited. Allocations are the interval overlaps, so no step cross joins transactions or needs a whole account at once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)

from footfall.operators.frames import union_by_name
from footfall.sinks.scratch import materialize

_UNBOUNDED = 2**63 - 1


def allocate_fifo(
    credits_df: DataFrame,
    debits_df: DataFrame,
    account_col: str,
    order_cols: Sequence[str],
    amount_col: str,
) -> DataFrame:
    """Allocate credits to debits within each account, consuming the oldest units first.

    Both inputs have ``account_col``, a positive integer ``amount_col``, and ``order_cols`` that uniquely order an
    account's rows, nulls first. Credits are described by a ``source`` column and debits by a ``use`` column. The
    result has the account, ``source``, ``use``, the allocated amount and ``covered``. For amounts debited in excess
    of the account's total credits, ``covered`` is false and ``source`` is null.
    """
    # A final, unbounded sentinel lot absorbs each account's shortfall.
    shortfalls = (
        debits_df.select(account_col)
        .distinct()
        .withColumns({amount_col: lit(0), "beyond": lit(True)})
    )
    ledger = union_by_name(
        [credits_df, shortfalls, debits_df.withColumn("taking", lit(True))]
    ).fillna(False, ["taking", "beyond"])
    cumulative = with_running_aggregates(
        ledger.withColumn("end", col(amount_col)),
        [account_col, "taking"],
        ["beyond", *order_cols],
        F.sum,
        "end",
    )

    start = (col("end") - col(amount_col)).alias("start")
    end = when(col("beyond"), _UNBOUNDED).otherwise(col("end")).alias("end")
    credit_interval = when(
        ~col("taking"), struct(start, end, "beyond", "source")
    ).alias("lot")
    debit_interval = when(col("taking"), struct(start, end, "use")).alias("need")
    intervals = cumulative.select(
        account_col, start, "taking", credit_interval, debit_interval
    )
    # Forward-fill both sides: where an overlap starts, each of its two intervals is the latest on its side.
    filled = with_running_aggregates(
        intervals, [account_col], ["start", "taking"], F.max, "lot", "need"
    )
    overlap = (least("lot.end", "need.end") - col("start")).alias(amount_col)
    allocations = filled.filter(col("need").isNotNull())
    allocations = allocations.select(
        account_col,
        "lot.source",
        "need.use",
        overlap,
        (~col("lot.beyond")).alias("covered"),
    )
    return allocations.filter(col(amount_col) > 0)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[[str], Column],
    *value_cols: str,
) -> DataFrame:
    """Replace ``value_cols`` with their running ``agg_func`` (e.g. sum or max) per key, ordered by ``order_cols``.

    Range partitioning spreads the rows evenly despite skew, so no task processes an entire hot key. Each partition
    is then seeded with one row per key holding the aggregate of that key's preceding partitions.
    """
    # Range boundaries come from sampling, so materialize the partition ids before relying on them.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_cols).withColumn(
            "_range", spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partial_aggs = partitioned.groupBy(*keys, "_range").agg(
        *[agg_func(name).alias(name) for name in value_cols]
    )
    seed_exprs = {
        name: agg_func(name).over(preceding_window) for name in value_cols
    } | {"_opens": count("*").over(preceding_window) > 0}
    seed_rows = partial_aggs.withColumns(seed_exprs).filter(col("_opens"))

    partition_window = Window.partitionBy(*keys, "_range").orderBy(
        desc_nulls_last("_opens"), *order_cols
    )
    running_aggs = {
        name: agg_func(name).over(
            partition_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        for name in value_cols
    }
    return (
        union_by_name([partitioned, seed_rows])
        .withColumns(running_aggs)
        .filter(col("_opens").isNull())
        .select(*df.columns)
    )
