"""Buyer overlap and affinity between shops and between malls, used to plan joint promotions and the tenant mix."""

from __future__ import annotations

from datetime import date
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    sort_array,
)

from footfall.functions.dates import to_local_date
from footfall.functions.measures import safe_divide, total, fill_nulls_with_zero
from footfall.operators.frames import union_by_name
from footfall.operators.graphs import page_rank
from footfall.operators.itemsets import find_frequent_itemsets
from footfall.operators.members import exclude_frozen
from footfall.operators.pairs import build_pairwise_comparison, count_common_owners
from footfall.operators.sales import SOLD_AT, deduplicate_sales, filter_purchases
from footfall.operators.sequences import with_previous_event
from footfall.operators.shops import join_malls
from footfall.presets import REPORT_WEEK
from footfall.sinks.scratch import materialize
from footfall.sources.tables import Tables

_MEMBER_SHOP_KEYS = ("member_id", "shop_id")


def shop_pair_affinity(tables: Tables, min_common: int = 3) -> DataFrame:
    """Return shop pairs that share unfrozen buyers, with their ``lift`` (ratio of observed to expected overlap)."""
    purchase_rows = filter_purchases(tables["shop_sales"], having=_MEMBER_SHOP_KEYS)
    buyers = materialize(
        exclude_frozen(
            purchase_rows.select(*_MEMBER_SHOP_KEYS).distinct(), tables["members"]
        )
    )
    buyer_counts = buyers.groupBy("shop_id").count()
    n_members = buyers.agg(count_distinct("member_id")).scalar()
    expected_overlap = col("buyers_a").cast("double") * col("buyers_b") / n_members
    return (
        count_common_owners(buyers, "member_id", "shop_id", at_least=min_common)
        .toDF("shop_a", "shop_b", "n_common")
        .join(buyer_counts.toDF("shop_a", "buyers_a"), "shop_a")
        .join(buyer_counts.toDF("shop_b", "buyers_b"), "shop_b")
        .select(
            "shop_a",
            "shop_b",
            "n_common",
            "buyers_a",
            "buyers_b",
            safe_divide("n_common", expected_overlap).alias("lift"),
        )
    )


def mall_buyer_overlap(tables: Tables, as_of: date) -> DataFrame:
    """For each pair of malls with buyers, count shared unfrozen buyers and those who bought at ``mall_a`` first.

    This overlap explains why per-mall lifetime buyer counts sum to more than the programme total.
    """
    purchase_rows = filter_purchases(
        tables.before("shop_sales", as_of), having=["member_id"]
    )
    first_visits = (
        join_malls(purchase_rows, tables)
        .groupBy("member_id", "mall_id")
        .agg(F.min(SOLD_AT).alias("since"))
    )
    buyers = materialize(exclude_frozen(first_visits, tables["members"]))
    buyer_counts = buyers.groupBy(col("mall_id").alias("mall")).agg(
        count("*").alias("buyers")
    )
    overlap_counts = count_common_owners(buyers, "member_id", "mall_id", "since").toDF(
        "mall_a", "mall_b", "n_common", "n_first_at_a"
    )
    pairs = fill_nulls_with_zero(
        build_pairwise_comparison(buyer_counts, "mall").join(
            overlap_counts, ["mall_a", "mall_b"], "left"
        )
    )
    jaccard = safe_divide(
        "n_common", col("buyers_a") + col("buyers_b") - col("n_common")
    ).alias("jaccard")
    return pairs.select(
        "mall_a", "mall_b", "buyers_a", "buyers_b", "n_common", jaccard, "n_first_at_a"
    )


def shop_moves(tables: Tables) -> DataFrame:
    """Count transitions between different shops in each member's consecutive same-day purchases.

    Returns an edge list with ``source``, ``target`` and ``weight`` columns.
    """
    purchase_rows = filter_purchases(tables["shop_sales"], having=["member_id"]).join(
        tables["shops"], "shop_id", "left_semi"
    )
    purchases = deduplicate_sales(
        purchase_rows, *_MEMBER_SHOP_KEYS, SOLD_AT
    ).withColumn("day", to_local_date(SOLD_AT))
    return (
        with_previous_event(
            purchases,
            ["member_id", "day"],
            SOLD_AT,
            "sales_id",
            col("shop_id"),
            "source",
        )
        .filter(col("source") != col("shop_id"))
        .groupBy("source", col("shop_id").alias("target"))
        .agg(count("*").alias("weight"))
    )


def shop_flow_rank(tables: Tables, damping: float = 0.85) -> DataFrame:
    """Score every shop by PageRank over buyer transitions between shops. Anchor tenants score highest."""
    edges = materialize(shop_moves(tables))
    measure_dfs = [
        edges.select(col("target").alias("shop_id"), col("weight").alias("moves_in")),
        edges.select(col("source").alias("shop_id"), col("weight").alias("moves_out")),
        page_rank(tables["shops"].select("shop_id"), edges, damping).toDF(
            "shop_id", "score"
        ),
    ]
    measures = [total(name).alias(name) for name in ("moves_in", "moves_out", "score")]
    return union_by_name(measure_dfs).groupBy("shop_id").agg(*measures)


def frequent_shop_sets(
    tables: Tables, min_baskets: int = 3, one_in: int = 5000
) -> DataFrame:
    """Find frequent itemsets of two or more shops visited on the same day, with no limit on itemset size.

    A basket is the set of shops one member bought from on one day. An itemset is frequent if it appears in at least
    ``min_baskets`` baskets and has a support of at least ``1 / one_in``.
    """
    # Shops are distinct within a basket, so its size is bounded by the number of shops, even for a house card.
    baskets = materialize(
        filter_purchases(tables["shop_sales"], having=_MEMBER_SHOP_KEYS)
        .groupBy("member_id", to_local_date(SOLD_AT))
        .agg(sort_array(collect_set("shop_id")).alias("items"))
        .select(monotonically_increasing_id().alias("basket"), "items")
    )
    n_baskets = baskets.count()
    return find_frequent_itemsets(
        baskets, needed=max(min_baskets, ceil(Fraction(n_baskets, one_in)))
    ).select(
        array_join(col("items").cast("array<string>"), ",").alias("shop_ids"),
        array_size("items").alias("n_shops"),
        "n_baskets",
        safe_divide("n_baskets", lit(n_baskets)).alias("support"),
    )


def shop_pair_affinity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return shop pairs with three or more buyers in common."""
    return shop_pair_affinity(Tables.from_folder(spark, folder))


def mall_buyer_overlap_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return the buyer overlap for each pair of malls as of the end of the report week."""
    return mall_buyer_overlap(Tables.from_folder(spark, folder), REPORT_WEEK.end)


def shop_flow_rank_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return each shop's transition counts and PageRank score over all history."""
    return shop_flow_rank(Tables.from_folder(spark, folder))


def frequent_shop_sets_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return shop itemsets that appear in at least three baskets and have a support of at least 1/5,000."""
    return frequent_shop_sets(Tables.from_folder(spark, folder))
