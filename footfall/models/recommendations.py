"""Recommend shops that a member has not bought from yet, for targeted coupons."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from footfall.functions.predicates import is_non_shop
from footfall.operators.members import keep_in_good_standing
from footfall.operators.sales import filter_purchases
from footfall.presets import HOLDOUT
from footfall.rules import DEFAULT_RULES, Rules
from footfall.sinks.scratch import materialize
from footfall.sources.tables import Tables


def shop_recommendations(
    tables: Tables, as_of: date, rules: Rules = DEFAULT_RULES, places: int = 5
) -> DataFrame:
    """Return the top ``places`` new shops for each buyer in good standing, based on purchases before ``as_of``.

    Members choose a mall and then a shop in it. A shop's ``score`` is therefore its share of its mall's buyers times
    the number of shops the member has bought from there, plus its share of all buyers, which ranks unvisited malls.

    Within a mall, and across a member's unvisited malls, the ranking is the same for everyone. If a member has bought
    from k shops in a ranking, their best new shops are within its top ``k + places``. Limiting candidates to those
    gives the exact result, at a cost proportional to the purchase history rather than to members times shops.
    """
    shops = tables["shops"].filter(~is_non_shop(rules)).select("shop_id", "mall_id")
    purchases = filter_purchases(
        tables.before("shop_sales", as_of), having=["member_id"]
    )
    visits = (
        purchases.join(shops, "shop_id")
        .select("member_id", "shop_id", "mall_id")
        .distinct()
    )
    eligible_visits = materialize(keep_in_good_standing(visits, tables["members"]))

    # From here on, each ranking ("chart") or member has at most two rows per shop, which bounds group sizes.
    scope_window = Window.partitionBy("chart")
    overall_share = when(col("chart.overall"), col("share"))
    rankings = materialize(
        eligible_visits.groupBy("shop_id", "mall_id")
        .agg(count("*").alias("buyers"))
        .withColumn("chart", _explode_ranking_scopes())
        .withColumn("share", col("buyers") / F.sum("buyers").over(scope_window))
        .withColumn(
            "position",
            row_number().over(scope_window.orderBy(desc("buyers"), "shop_id")),
        )
        .withColumn(
            "overall_share", F.max(overall_share).over(Window.partitionBy("shop_id"))
        )
    )
    n_visited = array_size("known_shops")
    mall_score = when(col("chart.overall"), 0).otherwise(n_visited * col("share"))
    candidates = (
        eligible_visits.repartition("member_id")
        .withColumn("chart", _explode_ranking_scopes())
        .groupBy("member_id", "chart")
        .agg(collect_list("shop_id").alias("known_shops"))
        .withColumn("position", explode(sequence(lit(1), n_visited + places)))
        .join(rankings, ["chart", "position"])
        .filter(~array_contains("known_shops", col("shop_id")))
        .groupBy("member_id", "shop_id")
        .agg(F.max(mall_score + col("overall_share")).alias("score"))
    )
    rank = row_number().over(
        Window.partitionBy("member_id").orderBy(desc("score"), "shop_id")
    )
    return candidates.select(
        "member_id", rank.alias("place"), "shop_id", "score"
    ).filter(col("place") <= places)


def _explode_ranking_scopes() -> Column:
    """Explode each shop row into two: one for its mall's ranking and one for the overall ranking."""
    mall_scope = struct(lit(False).alias("overall"), "mall_id")
    overall_scope = struct(
        lit(True).alias("overall"), lit(None).cast("long").alias("mall_id")
    )
    return explode(array(mall_scope, overall_scope))


def shop_recommendations_query(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five new shops per buyer, holding out the last eight weeks of sales."""
    return shop_recommendations(Tables.from_folder(spark, folder), HOLDOUT.start)
