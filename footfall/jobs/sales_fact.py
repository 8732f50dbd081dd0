"""Build the sales fact table: deduplicated sales enriched with mall, category, points and coupons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from footfall.functions.dates import to_local_date, month_start
from footfall.functions.predicates import holds, is_invoiced, is_non_shop
from footfall.operators.members import with_frozen_flag
from footfall.operators.sales import PAID_AMOUNT, SOLD_AT, deduplicate_with_count
from footfall.operators.shops import with_mall_flag
from footfall.rules import DEFAULT_RULES, Rules
from footfall.sinks.store import Dataset, Store
from footfall.sources.tables import Tables

COUNTED_SALES = Dataset("counted_sales", partition_by="sale_month")
QUARANTINED_SALES = Dataset("quarantined_sales", partition_by="sale_month")


def sales_facts(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per sale. ``outcome`` is ``counted`` or the first reason the reports exclude the sale."""
    tables.check(["shop_sales", "point_issues", "coupons", "members", "shops", "malls"])
    raw_sales = tables["shop_sales"].withColumns(
        {"sale_date": to_local_date(SOLD_AT), "invoiced": holds(is_invoiced())}
    )
    sales = deduplicate_with_count(
        raw_sales, "sale_date", "shop_id", "member_id", PAID_AMOUNT, "invoiced"
    )
    points = (
        tables["point_issues"].groupBy("sales_id").agg(F.sum("point").alias("points"))
    )
    coupons = (
        tables["coupons"]
        .groupBy(col("redeem_sales_id").alias("sales_id"))
        .agg(count("*").alias("n_coupons"))
    )
    outcome = (
        when(col("sale_date").isNull(), "no_time")
        .when(~col("invoiced"), "not_positive")
        .when(is_non_shop(rules), "non_shop")
        .when(~col("has_mall"), "no_mall")
        .when(col("frozen"), "frozen")
        .otherwise("counted")
    )
    base_columns = (
        "sales_id",
        "sale_date",
        "shop_id",
        "mall_id",
        "category_id",
        "member_id",
        PAID_AMOUNT,
    )
    sales = sales.join(points, "sales_id", "left").join(coupons, "sales_id", "left")
    return (
        with_mall_flag(with_frozen_flag(sales, tables["members"]), tables)
        .fillna(0, ["points", "n_coupons"])
        .select(
            *base_columns, "points", "n_coupons", "n_copies", outcome.alias("outcome")
        )
    )


def load_sales_facts(
    tables: Tables, store: Store, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Overwrite the counted and quarantined sales tables, partitioned by month, and read back their union."""
    facts = sales_facts(tables, rules).withColumn(
        "sale_month", month_start("sale_date")
    )
    with store.revise() as revision:
        revision.replace_split(
            facts, col("outcome") == "counted", COUNTED_SALES, QUARANTINED_SALES
        )
    return (
        store.read(COUNTED_SALES)
        .unionByName(store.read(QUARANTINED_SALES))
        .drop("sale_month")
    )


def sales_fact_load_query(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sales fact table and its quarantine table, and return their union."""
    return load_sales_facts(
        Tables.from_folder(spark, folder), Store.scratch(spark, "sales-facts")
    )
