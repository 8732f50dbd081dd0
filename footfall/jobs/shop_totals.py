"""Maintain lifetime totals per shop incrementally, without reprocessing historical sales."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from footfall.functions.dates import before
from footfall.operators.frames import union_and_sum
from footfall.operators.members import exclude_frozen
from footfall.operators.sales import PAID_AMOUNT, deduplicate_sales, filter_purchases
from footfall.presets import REPORT_WEEK
from footfall.sinks.ranges import ID_RANGE_COLUMN, IdRanges
from footfall.sinks.store import Dataset, Store
from footfall.sources.tables import Tables

# Distinct (shop, member) pairs: the minimum state needed to maintain an exact distinct buyer count.
SHOP_BUYERS = Dataset(
    "shop_buyers",
    "shop_id long, member_id long, id_range int",
    partition_by=ID_RANGE_COLUMN,
)
_MEMBERS_PER_RANGE = 250_000

TOTALS_BY_LOAD = Dataset(
    "totals_by_load",
    "load_no int, shop_id long, cum_unique_purchaser long, cum_amount decimal(28,4), cum_transactions long",
    partition_by="load_no",
)


def filter_counted_purchases(sales: DataFrame, members: DataFrame) -> DataFrame:
    """Return the deduplicated purchases that count toward shop totals, excluding those of frozen members."""
    return exclude_frozen(
        deduplicate_sales(
            filter_purchases(sales, having=["shop_id"]),
            "shop_id",
            "member_id",
            PAID_AMOUNT,
        ),
        members,
    )


def apply_load(
    sales: DataFrame, members: DataFrame, store: Store, load_no: int, **notes: object
) -> None:
    """Write the cumulative totals as of load ``load_no``, using only the stored state and that load's ``sales``.

    Loads are numbered from 1, and already applied loads are skipped. All duplicates of a sale must be in one load,
    which holds when loads are split by posting time. Freezing a member later does not remove them from the totals.
    """
    loads_done = store.notes.get("loads_done", 0)
    if load_no <= loads_done:
        return
    if load_no > loads_done + 1:
        raise ValueError(
            f"load {load_no} cannot be applied before load {loads_done + 1}"
        )
    buyers = exclude_frozen(
        filter_purchases(sales).select("shop_id", "member_id").dropna().distinct(),
        members,
    )
    purchases = filter_counted_purchases(sales, members)
    ranges = IdRanges.of_or_fitted(store, members, "member_id", _MEMBERS_PER_RANGE)
    with store.revise(loads_done=load_no, **ranges.notes, **notes) as revision:
        new_buyers = revision.append_new(
            SHOP_BUYERS, ranges.placed(buyers), by=buyers.columns
        )
        partial_totals = [
            store.read(TOTALS_BY_LOAD, [loads_done]).drop("load_no"),
            new_buyers.select("shop_id", lit(1).alias("cum_unique_purchaser")),
            purchases.select(
                "shop_id",
                col(PAID_AMOUNT).alias("cum_amount"),
                lit(1).alias("cum_transactions"),
            ),
        ]
        revision.append(
            TOTALS_BY_LOAD,
            union_and_sum(partial_totals, ["shop_id"]).withColumn(
                "load_no", lit(load_no)
            ),
        )


def update_shop_totals(
    tables: Tables, store: Store, cutoffs: Sequence[date]
) -> DataFrame:
    """Apply one incremental load per cutoff, resuming at the first pending one; return the totals after each load.

    A load covers sales posted from the previous cutoff up to its own (exclusive). Null posting times go in the first
    load, and ``date.max`` covers all remaining sales. Later runs may append cutoffs but not change applied ones.
    """
    tables.require("shop_sales", "posted_datetime")
    bounds = [cutoff.isoformat() for cutoff in cutoffs]
    applied_bounds = store.notes.get("cutoffs", [])
    if (
        bounds != sorted(set(bounds))
        or bounds[: len(applied_bounds)] != applied_bounds[: len(bounds)]
    ):
        raise ValueError(
            f"cutoffs must ascend and begin with those already applied, {applied_bounds}; got {bounds}"
        )
    for load_no, (since, until) in enumerate(pairwise([None, *cutoffs]), start=1):
        if load_no > len(applied_bounds):
            new_sales = tables["shop_sales"].filter(_posted_between(since, until))
            apply_load(
                new_sales, tables["members"], store, load_no, cutoffs=bounds[:load_no]
            )
    return store.read(TOTALS_BY_LOAD)


def _posted_between(since: date | None, until: date) -> Column:
    is_before_cutoff = (
        lit(True) if until == date.max else before("posted_datetime", until)
    )
    if since is None:
        return col("posted_datetime").isNull() | is_before_cutoff
    return ~before("posted_datetime", since) & is_before_cutoff


def incremental_shop_totals_query(spark: SparkSession, folder: str) -> DataFrame:
    """Apply four loads: sales posted before the report week, during it, in the following week, and after that."""
    cutoffs = [
        REPORT_WEEK.start,
        REPORT_WEEK.end,
        REPORT_WEEK.end + timedelta(7),
        date.max,
    ]
    return update_shop_totals(
        Tables.from_folder(spark, folder), Store.scratch(spark, "shop-totals"), cutoffs
    )
