"""Approximate metrics from mergeable sketches. Sales are scanned once and only bounded-size sketches are shuffled."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
)

from footfall.functions.dates import week_start
from footfall.functions.predicates import is_invoiced
from footfall.operators.members import exclude_frozen
from footfall.operators.pairs import build_pairwise_comparison
from footfall.operators.sales import PAID_AMOUNT, SOLD_AT, filter_purchases
from footfall.operators.shops import join_malls
from footfall.plans.spending import TICKET_QUANTILES
from footfall.sources.schemas import AMOUNT_TYPE
from footfall.sources.tables import Tables

# A theta sketch retains the 2^14 smallest hashes of its input. It is exact up to that cardinality and has a standard
# error of 0.8% above it. The result is independent of input order and duplicates.
SKETCH_LG_NOM_ENTRIES = 14


def weekly_buyer_sketches(tables: Tables) -> DataFrame:
    """Build a theta ``sketch`` of unfrozen buyers per mall and week, at most 128 KiB each."""
    purchase_rows = join_malls(
        filter_purchases(tables["shop_sales"], having=["member_id"]), tables
    )
    weekly_buyers = purchase_rows.select(
        "mall_id", week_start(SOLD_AT).alias("week_start"), "member_id"
    )
    return (
        exclude_frozen(weekly_buyers, tables["members"])
        .groupBy("mall_id", "week_start")
        .agg(_buyer_sketch())
    )


def estimate_buyers_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate each mall's weekly and lifetime buyers from ``weekly_buyer_sketches`` alone."""
    cumulative_window = (
        Window.partitionBy("mall_id")
        .orderBy("week_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sketches.select(
        "mall_id",
        "week_start",
        theta_sketch_estimate("sketch").alias("week_buyers"),
        theta_sketch_estimate(
            theta_union_agg("sketch", SKETCH_LG_NOM_ENTRIES).over(cumulative_window)
        ).alias("lifetime_buyers"),
    )


def approx_category_reach(tables: Tables) -> DataFrame:
    """For each pair of shop categories, estimate the distinct buyers in either (``reach``) and both (``overlap``)."""
    sketches = (
        filter_purchases(tables["shop_sales"], having=["member_id"])
        .join(tables["shops"].select("shop_id", "category_id"), "shop_id")
        .join(tables["shop_categories"], "category_id", "left_semi")
        .groupBy(col("category_id").alias("category"))
        .agg(_buyer_sketch())
    )
    reach = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", SKETCH_LG_NOM_ENTRIES)
    )
    overlap = theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b"))
    return build_pairwise_comparison(sketches, "category").select(
        "category_a",
        "category_b",
        reach.alias("reach"),
        least(overlap, reach).alias("overlap"),
    )


def approx_ticket_quantiles(tables: Tables, rank_error: float = 0.001) -> DataFrame:
    """Estimate the median and upper quantiles of the paid amount over each shop's invoiced rows.

    Each estimate is an amount observed at the shop, since the KLL sketch stores amounts as exact scaled integers.
    The sketch is nondeterministic, with a normalized rank error of at most ``rank_error`` at 99% confidence.
    """
    scale_factor = 10**AMOUNT_TYPE.scale
    sketch = kll_sketch_agg_bigint(
        (col(PAID_AMOUNT) * scale_factor).cast("long"), ceil(3 / rank_error)
    )

    def estimate_quantile(share: Fraction) -> Column:
        estimate = kll_sketch_get_quantile_bigint("sketch", lit(float(share)))
        return (
            estimate.cast(f"decimal({AMOUNT_TYPE.precision},0)") / scale_factor
        ).cast(AMOUNT_TYPE)

    return (
        tables["shop_sales"]
        .filter(
            is_invoiced() & col("shop_id").isNotNull() & col(PAID_AMOUNT).isNotNull()
        )
        .groupBy("shop_id")
        .agg(count("*").alias("n_rows"), sketch.alias("sketch"))
        .select(
            "shop_id",
            "n_rows",
            *[
                estimate_quantile(share).alias(name)
                for name, share in TICKET_QUANTILES.items()
            ],
        )
    )


def approx_heavy_cards(
    tables: Tables, share: float = 0.05, slack: float = 0.01, min_rows: int = 50
) -> DataFrame:
    """Find heavy hitters, such as house or staff cards, with at least ``share`` of a shop's invoiced member rows.

    There are no false negatives, and no card below ``share - slack`` is returned. A frequent-items sketch with m
    counters has a count error below 3.5/m of the rows, so it is sized to keep the error within ``slack / 2``.
    """
    threshold = share - slack / 2
    n_counters = ceil(3.5 / (slack / 2))
    # At most 1/(share - slack) cards can pass the threshold, so using that as k drops no qualifying card.
    top_cards = call_function(
        "approx_top_k",
        col("member_id"),
        lit(ceil(1 / (share - slack))),
        lit(n_counters),
    )
    return (
        tables["shop_sales"]
        .filter(
            is_invoiced() & col("shop_id").isNotNull() & col("member_id").isNotNull()
        )
        .groupBy("shop_id")
        .agg(top_cards.alias("leaders"), count("*").alias("shop_rows"))
        .filter(col("shop_rows") >= min_rows)
        .select(
            "shop_id", inline("leaders").alias("member_id", "card_rows"), "shop_rows"
        )
        .filter(col("card_rows") >= threshold * col("shop_rows"))
    )


def _buyer_sketch() -> Column:
    return theta_sketch_agg("member_id", SKETCH_LG_NOM_ENTRIES).alias("sketch")


def approx_category_reach_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return the estimated reach and overlap of each category pair over all history."""
    return approx_category_reach(Tables.from_folder(spark, folder))


def approx_ticket_quantiles_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return each shop's estimated ticket quantiles over all history."""
    return approx_ticket_quantiles(Tables.from_folder(spark, folder))


def approx_heavy_cards_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return cards that account for about 5% or more of a shop's member sales."""
    return approx_heavy_cards(Tables.from_folder(spark, folder))
