"""Points clearing between the malls where points were earned and the malls where coupons were redeemed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, struct, when

from footfall.functions.dates import month_start
from footfall.functions.measures import total
from footfall.operators.frames import skew_aware_join, union_by_name
from footfall.operators.queues import allocate_fifo
from footfall.operators.sales import deduplicate_sales
from footfall.sinks.scratch import staged
from footfall.sources.tables import Tables

_ORDER_COLUMNS = ["time", "is_coupon", "number"]


def points_clearing(tables: Tables) -> DataFrame:
    """Sum the points spent on coupons by issue month, earning mall and redemption mall.

    Each member's points are allocated FIFO, including points earned after the coupon was issued. A negative grant is
    also a debit and precedes a coupon with the same timestamp. Points exceeding the member's lifetime earnings are not
    ``funded``. The mall is null if there is no matching sale or shop. Rows with a null member or timestamp are
    excluded; frozen members are included.
    """
    tables.check(["point_issues", "coupons", "shop_sales", "shops"])
    with staged(_get_point_movements(tables)) as movements:
        amounts = movements.withColumn("points", F.abs("change"))
        point_credits = amounts.filter(col("change") > 0).withColumn(
            "source", col("mall_id")
        )
        coupon_struct = struct(
            month_start("time").alias("issue_month"), col("mall_id").alias("to_mall_id")
        )
        point_debits = amounts.filter(col("change") < 0).withColumn(
            "use", when(col("is_coupon"), coupon_struct)
        )
        fifo_inputs = (
            df.drop("change", "mall_id") for df in (point_credits, point_debits)
        )
        allocations = allocate_fifo(
            *fifo_inputs, "member_id", _ORDER_COLUMNS, "points"
        ).filter(col("use").isNotNull())
    renamed_allocations = allocations.withColumnsRenamed(
        {"source": "from_mall_id", "covered": "funded"}
    )
    flows = renamed_allocations.groupBy(
        "use.issue_month", "from_mall_id", "use.to_mall_id", "funded"
    )
    return flows.agg(total("points").alias("points"))


def mall_settlement(tables: Tables) -> DataFrame:
    """Compute each mall's monthly payables and receivables for points earned at one mall and spent at another.

    ``points_net`` is receivables minus payables, so each month sums to 0. Points with an unknown earning or
    redemption mall cannot be settled and are excluded.
    """
    cross_mall_flows = points_clearing(tables).filter(
        col("from_mall_id") != col("to_mall_id")
    )
    counterparties = posexplode(array("from_mall_id", "to_mall_id")).alias(
        "side", "mall_id"
    )
    owed = total("points", col("side") == 0)
    claimed = total("points", col("side") == 1)
    grouped_flows = cross_mall_flows.select(
        "issue_month", "points", counterparties
    ).groupBy("issue_month", "mall_id")
    return grouped_flows.agg(
        owed.alias("points_owed"),
        claimed.alias("points_claimed"),
        (claimed - owed).alias("points_net"),
    )


def _get_point_movements(tables: Tables) -> DataFrame:
    """Return each ``change`` to a member's point balance, with its sort keys and the mall of the related sale."""
    grants = (
        tables["point_issues"]
        .filter(col("point") != 0)
        .groupBy(
            "member_id",
            col("created_datetime").alias("time"),
            "sales_id",
            col("point") > 0,
        )
        .agg(F.sum("point").alias("change"))
        .withColumns({"is_coupon": lit(False), "number": col("sales_id")})
    )
    coupons = (
        tables["coupons"]
        .filter(col("point_cost") > 0)
        .select(
            "member_id",
            "issue_datetime",
            "redeem_sales_id",
            -col("point_cost"),
            lit(True),
            "coupon_id",
        )
        .toDF("member_id", "time", "sales_id", "change", "is_coupon", "number")
    )
    movements = union_by_name([grants.select(*coupons.columns), coupons])
    valid_movements = movements.filter(
        col("member_id").isNotNull() & col("time").isNotNull()
    )
    sales_with_shops = (
        tables["shop_sales"]
        .select("sales_id", "shop_id")
        .join(tables["shops"], "shop_id")
    )
    return skew_aware_join(
        valid_movements, deduplicate_sales(sales_with_shops, "mall_id"), "sales_id"
    ).drop("sales_id")


def points_clearing_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return point flows between malls over all history."""
    return points_clearing(Tables.from_folder(spark, folder))


def mall_settlement_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return each mall's monthly settlement balance."""
    return mall_settlement(Tables.from_folder(spark, folder))
