"""Exact lifetime buyer counts from per-shop buyer bitmaps.

The bitmaps store only immutable facts. Mutable attributes, such as frozen status, shop-to-mall mapping and non-shop
till exclusions, are applied at query time, so changes take effect retroactively without a backfill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from footfall.operators.bitmaps import BLOCK, build_bitmaps, count_ids_excluding
from footfall.operators.members import get_frozen_member_ids
from footfall.operators.sales import filter_purchases
from footfall.operators.shops import join_reported_malls, apply_report_mall_names
from footfall.rules import DEFAULT_RULES, Rules
from footfall.sources.tables import Tables


def shop_buyers(sales: DataFrame) -> DataFrame:
    """Build bitmaps by ``shop_id`` of the members with a purchase in ``sales``, including frozen members."""
    return build_bitmaps(
        filter_purchases(sales, having=["shop_id"]), ["shop_id"], "member_id"
    )


def lifetime_buyers(
    buyer_bitmaps: DataFrame,
    tables: Tables,
    rules: Rules = DEFAULT_RULES,
    by: str = "mall_id",
) -> DataFrame:
    """Count the distinct unfrozen members in ``shop_buyers`` bitmaps by mall id, mall name, category or shop.

    The count is returned as ``cum_unique_purchaser``. As in the reports, a mall with only anonymous sales has a count
    of 0, and one with only frozen buyers is omitted.
    """
    bitmaps_with_malls = apply_report_mall_names(
        join_reported_malls(buyer_bitmaps, tables, rules)
    )
    block_counts = count_ids_excluding(
        bitmaps_with_malls,
        [by],
        build_bitmaps(get_frozen_member_ids(tables["members"]), [], "member_id"),
    )
    reportable_blocks = block_counts.filter((col("n_ids") > 0) | col(BLOCK).isNull())
    return reportable_blocks.groupBy(by).agg(
        F.sum("n_ids").alias("cum_unique_purchaser")
    )
