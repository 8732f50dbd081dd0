"""Joins to the shop, mall and contract tables.

Facts are joined to one dimension table at a time. Spark knows each table's size from its files, so it broadcasts
those below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from footfall.functions.measures import MISSING_TEXT
from footfall.functions.predicates import is_non_shop
from footfall.rules import Rules
from footfall.sources.tables import Tables


def join_malls(df: DataFrame, tables: Tables) -> DataFrame:
    """Add ``mall_id``, ``mall_name``, ``is_mall`` and ``category_id``; drop rows with no matching shop or mall."""
    malls = tables["malls"].select(
        "mall_id", col("name_sc").alias("mall_name"), "is_mall"
    )
    return df.join(
        tables["shops"].select("shop_id", "mall_id", "category_id"), "shop_id"
    ).join(malls, "mall_id")


def join_reported_malls(df: DataFrame, tables: Tables, rules: Rules) -> DataFrame:
    """Apply ``join_malls``, excluding service desks and test point-of-sale terminals."""
    return join_malls(df.filter(~is_non_shop(rules)), tables)


def apply_report_mall_names(df: DataFrame) -> DataFrame:
    """Fill null mall names with the mall report's placeholder. The report groups by name, so same-named malls merge."""
    return df.withColumn("mall_name", coalesce("mall_name", lit(MISSING_TEXT)))


def with_mall_flag(df: DataFrame, tables: Tables) -> DataFrame:
    """Left join the shop's ``mall_id`` and ``category_id``, and flag in ``has_mall`` whether the mall exists."""
    shops = tables["shops"].select("shop_id", "mall_id", "category_id")
    malls = tables["malls"].select("mall_id", lit(True).alias("has_mall"))
    return (
        df.join(shops, "shop_id", "left")
        .join(malls, "mall_id", "left")
        .fillna({"has_mall": False})
    )


def get_active_contract_links(tables: Tables) -> DataFrame:
    """Return ``contract_id``, ``shop_id`` and ``contract_type`` for links to active contracts, including duplicates."""
    active_contracts = (
        tables["contracts"]
        .filter(col("status") == 0)
        .select("contract_id", "contract_type")
    )
    links = (
        tables["contract_shops"]
        .filter(col("shop_id").isNotNull())
        .select("contract_id", "shop_id")
    )
    return links.join(active_contracts, "contract_id")
