"""Tenant performance: rankings, year-on-year growth, inactivity and contract breakdowns."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc_nulls_last,
    lag,
    lit,
    row_number,
    when,
)

from footfall.functions.dates import to_local_date, in_period
from footfall.functions.measures import safe_divide, total_amount, fill_nulls_with_zero
from footfall.functions.predicates import is_non_shop
from footfall.operators.graphs import connected_components
from footfall.operators.members import exclude_frozen
from footfall.operators.sales import (
    PAID_AMOUNT,
    SOLD_AT,
    counted_sales,
    get_invoiced_sales,
    deduplicate_sales,
    aggregate_by_member,
    filter_purchases,
)
from footfall.operators.shops import get_active_contract_links, join_malls
from footfall.periods import Period
from footfall.presets import ALL_WEEKS, REPORT_WEEK
from footfall.rules import DEFAULT_RULES, Rules
from footfall.sources.tables import Tables

# Fifty-two weeks, so that a year-on-year comparison covers the same weekdays.
_TRADING_YEAR_DAYS = 364


def top_tenants(
    tables: Tables, period: Period, rules: Rules = DEFAULT_RULES, places: int = 10
) -> DataFrame:
    """Return each mall's best-selling shops, with their share of mall spend and their rank in the previous period."""
    in_current = in_period(SOLD_AT, period)
    shop_totals = (
        counted_sales(tables, Period(period.previous.start, period.end), rules)
        .groupBy("mall_id", "shop_id")
        .agg(
            _amount_if_traded(in_current).alias("amount"),
            _amount_if_traded(~in_current).alias("previous_amount"),
        )
    )
    mall_window = Window.partitionBy("mall_id")

    def rank_by(amount_column: str) -> Column:
        rank = row_number().over(
            mall_window.orderBy(desc_nulls_last(amount_column), "shop_id")
        )
        return when(col(amount_column).isNotNull(), rank)

    return shop_totals.select(
        "mall_id",
        rank_by("amount").alias("place"),
        "shop_id",
        "amount",
        safe_divide("amount", F.sum("amount").over(mall_window)).alias("mall_share"),
        rank_by("previous_amount").alias("previous_place"),
    ).filter(col("place") <= places)


def same_shop_growth(tables: Tables, period: Period) -> DataFrame:
    """Compute each mall's year-on-year growth across shops with sales in both periods.

    Spend at shops that opened or closed in between is reported separately so that it does not distort growth.
    """
    prior_period = period.shifted(-_TRADING_YEAR_DAYS)
    in_current = in_period(SOLD_AT, period)
    in_prior = in_period(SOLD_AT, prior_period)
    raw_purchases = filter_purchases(
        tables.around("shop_sales", period, prior_period)
    ).filter(in_current | in_prior)
    purchases = deduplicate_sales(
        raw_purchases, "shop_id", "member_id", SOLD_AT, PAID_AMOUNT
    )
    shop_totals = (
        exclude_frozen(purchases, tables["members"])
        .groupBy("shop_id")
        .agg(
            _amount_if_traded(in_current).alias("amount"),
            _amount_if_traded(in_prior).alias("amount_before"),
        )
    )
    is_comparable = col("amount").isNotNull() & col("amount_before").isNotNull()
    current_amount = total_amount("amount", is_comparable)
    prior_amount = total_amount("amount_before", is_comparable)
    return (
        join_malls(shop_totals, tables)
        .groupBy("mall_id")
        .agg(
            count_if(is_comparable).alias("n_same_shops"),
            current_amount.alias("same_amount"),
            prior_amount.alias("same_amount_before"),
            safe_divide(current_amount - prior_amount, prior_amount).alias("growth"),
            total_amount("amount", ~is_comparable).alias("opened_amount"),
            total_amount("amount_before", ~is_comparable).alias("closed_amount"),
        )
    )


def idle_tenant_spells(
    tables: Tables, period: Period, rules: Rules = DEFAULT_RULES, min_days: int = 14
) -> DataFrame:
    """Find gaps of at least ``min_days`` in the period when a shop with an active contract recorded no purchases."""
    if period.days < min_days:
        raise ValueError(
            f"no spell of {min_days} days fits in a period of {period.days}"
        )
    tenants = (
        tables["shops"]
        .filter(~is_non_shop(rules))
        .join(get_active_contract_links(tables), "shop_id", "left_semi")
    )
    trading_days = (
        get_invoiced_sales(tables, period)
        .select("shop_id", to_local_date(SOLD_AT).alias("day"))
        .distinct()
    )
    # The days just before and after the period act as sentinels, so leading and ongoing gaps are detected.
    boundaries = trading_days.join(tenants.select("shop_id"), "shop_id").unionByName(
        tenants.select("shop_id", lit(period.end).alias("day"))
    )
    previous_day = lag("day").over(Window.partitionBy("shop_id").orderBy("day"))
    gaps = boundaries.select(
        "shop_id",
        date_add(coalesce(previous_day, lit(period.start - timedelta(1))), 1).alias(
            "first_day"
        ),
        date_sub("day", 1).alias("last_day"),
    )
    return gaps.withColumns(
        {
            "n_days": datediff("last_day", "first_day") + 1,
            "ongoing": col("last_day") == period.last_day,
        }
    ).filter(col("n_days") >= max(min_days, 1))


def contract_type_performance(tables: Tables, as_of: date) -> DataFrame:
    """Compute lifetime buyers and spend by active contract type, counting each shop once per type.

    ``shared_amount`` splits a shop's spend evenly among its contract types, so it is additive across types.
    """
    shop_contract_types = (
        get_active_contract_links(tables)
        .filter(col("contract_type").isNotNull())
        .select("shop_id", "contract_type")
        .distinct()
        .withColumn(
            "n_types", count("*").over(Window.partitionBy("shop_id")).cast("int")
        )
    )
    buyers = _aggregate_shop_buyers(
        tables.before("shop_sales", as_of), tables["members"]
    )
    performance = (
        buyers.join(shop_contract_types, "shop_id")
        .groupBy("contract_type")
        .agg(
            count_distinct("member_id").alias("n_buyers"),
            total_amount("amount").alias("amount"),
            F.sum(col("amount") / col("n_types")).cast("double").alias("shared_amount"),
        )
    )
    shop_counts = shop_contract_types.groupBy("contract_type").agg(
        count("*").alias("n_shops")
    )
    return fill_nulls_with_zero(shop_counts.join(performance, "contract_type", "left"))


def contract_groups(tables: Tables) -> DataFrame:
    """Group shops connected by shared active contracts, and compute each group's lifetime buyers and spend."""
    shops = tables["shops"].select("shop_id")
    links = get_active_contract_links(tables).join(shops, "shop_id", "left_semi")
    # An edge from each shop to its contract's lowest shop id gives the same components as all pairwise edges.
    anchors = links.groupBy("contract_id").agg(F.min("shop_id").alias("anchor"))
    components = connected_components(
        links.join(anchors, "contract_id").select("shop_id", "anchor")
    )
    shop_components = shops.join(
        components.withColumnRenamed("node", "shop_id"), "shop_id", "left"
    ).select("shop_id", coalesce("component", "shop_id").alias("component"))
    groups = shop_components.groupBy("component").agg(
        F.min("shop_id").alias("group_id"), count("*").alias("group_shops")
    )
    group_totals = (
        _aggregate_shop_buyers(tables["shop_sales"], tables["members"])
        .join(shop_components, "shop_id")
        .groupBy("component")
        .agg(
            count_distinct("member_id").alias("group_buyers"),
            total_amount("amount").alias("group_amount"),
        )
    )
    return fill_nulls_with_zero(
        shop_components.join(groups, "component")
        .join(group_totals, "component", "left")
        .drop("component")
    )


def _amount_if_traded(condition: Column) -> Column:
    """Sum the paid amount of rows matching ``condition``, returning null rather than 0 if none match."""
    return when(bool_or(condition), total_amount(PAID_AMOUNT, condition))


def _aggregate_shop_buyers(sales: DataFrame, members: DataFrame) -> DataFrame:
    purchases = deduplicate_sales(
        filter_purchases(sales, having=["shop_id"]), "shop_id", "member_id", PAID_AMOUNT
    )
    return exclude_frozen(aggregate_by_member(purchases, "shop_id"), members)


def top_tenants_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return each mall's ten best-selling shops in the report week."""
    return top_tenants(Tables.from_folder(spark, folder), REPORT_WEEK)


def same_shop_growth_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return same-shop growth for the six weeks ending with the report week."""
    return same_shop_growth(
        Tables.from_folder(spark, folder), Period.ending(REPORT_WEEK.end, 42)
    )


def idle_tenant_spells_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return tenants' sales gaps of two weeks or more, from the first sales to the end of the report week."""
    return idle_tenant_spells(
        Tables.from_folder(spark, folder), Period(ALL_WEEKS.start, REPORT_WEEK.end)
    )


def contract_type_performance_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return performance by contract type as of the end of the report week."""
    return contract_type_performance(Tables.from_folder(spark, folder), REPORT_WEEK.end)


def contract_groups_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return each shop's contract group with the group's lifetime buyers and spend."""
    return contract_groups(Tables.from_folder(spark, folder))
