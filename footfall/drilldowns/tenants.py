"""Drill-down queries for each step from shop totals to the tenant report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from footfall.functions.measures import decode, total_amount, fill_nulls_with_zero
from footfall.operators.members import exclude_frozen
from footfall.operators.sales import (
    get_invoiced_sales,
    aggregate_by_member,
    roll_up_member_totals,
)
from footfall.operators.shops import get_active_contract_links, join_malls
from footfall.periods import Period
from footfall.plans.tenant_report import (
    DIRECTORY_COLUMNS,
    sort_tenants,
    period_labels,
    shop_period_metrics,
    measures_with_spacers,
    tenant_directory,
)
from footfall.presets import IDLE_WEEK, REPORT_WEEK
from footfall.rules import CONTRACT_LABELS
from footfall.sources.tables import Tables

_TOTAL_COLUMNS = ("unique_purchaser", "amount", "transactions")


def shop_period_metrics_query(
    spark: SparkSession, folder: str, period: Period = REPORT_WEEK
) -> DataFrame:
    """Return the report's nine measures for every shop id with an eligible sale, including non-tenants."""
    return shop_period_metrics(Tables.from_folder(spark, folder), period).filter(
        col("cum_transactions") > 0
    )


def idle_week_metrics_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nine measures for a week with no sales. That week's columns are 0 and keep their types."""
    return shop_period_metrics_query(spark, folder, IDLE_WEEK)


def labelled_shop_metrics_query(
    spark: SparkSession, folder: str, period: Period = REPORT_WEEK
) -> DataFrame:
    """Return the nine measures with the report's spacer columns and period labels."""
    metrics = shop_period_metrics_query(spark, folder, period)
    return metrics.select("shop_id", *measures_with_spacers(), *period_labels(period))


def shop_totals_on_previous_query(
    spark: SparkSession, folder: str, period: Period = REPORT_WEEK
) -> DataFrame:
    """Compare each shop's totals with the previous period. Totals are null for a period with no sales."""
    tables = Tables.from_folder(spark, folder)
    return _aggregate_shop_totals(tables, period).join(
        _aggregate_shop_totals(tables, period.previous, "previous_"), "shop_id", "full"
    )


def shop_totals_with_parents_query(
    spark: SparkSession, folder: str, period: Period = REPORT_WEEK
) -> DataFrame:
    """Join each shop's period totals to its mall and category names, dropping shops that lack either match."""
    tables = Tables.from_folder(spark, folder)
    categories = tables["shop_categories"].select(
        "category_id", col("name_sc").alias("category_sc")
    )
    shops = join_malls(_aggregate_shop_totals(tables, period), tables).join(
        categories, "category_id"
    )
    return shops.select("shop_id", "mall_name", "category_sc", *_TOTAL_COLUMNS)


def shop_totals_per_contract_query(
    spark: SparkSession, folder: str, period: Period = REPORT_WEEK
) -> DataFrame:
    """Return shop totals per active contract link, showing the join fan-out that duplicates them in the report."""
    tables = Tables.from_folder(spark, folder)
    return get_active_contract_links(tables).join(
        _aggregate_shop_totals(tables, period), "shop_id"
    )


def amount_by_contract_label_query(
    spark: SparkSession, folder: str, period: Period = REPORT_WEEK
) -> DataFrame:
    """Return the label, row count and total amount per contract type, including duplicates from the join fan-out."""
    contract_totals = shop_totals_per_contract_query(spark, folder, period)
    by_type = contract_totals.groupBy(
        "contract_type", decode("contract_type", CONTRACT_LABELS).alias("label")
    )
    return by_type.agg(
        count("*").alias("n_rows"), total_amount("amount").alias("amount")
    )


def tenant_totals_query(
    spark: SparkSession, folder: str, period: Period = REPORT_WEEK
) -> DataFrame:
    """Return every tenant with its period totals, or nulls if it had no sales. Non-tenant shops are excluded."""
    tables = Tables.from_folder(spark, folder)
    tenants = tenant_directory(tables).join(
        _aggregate_shop_totals(tables, period), "shop_id", "left"
    )
    return tenants.select(*DIRECTORY_COLUMNS, *_TOTAL_COLUMNS)


def ordered_tenant_totals_query(
    spark: SparkSession, folder: str, period: Period = REPORT_WEEK
) -> DataFrame:
    """Return tenant totals in report order."""
    return sort_tenants(tenant_totals_query(spark, folder, period))


def filled_tenant_totals_query(
    spark: SparkSession, folder: str, period: Period = REPORT_WEEK
) -> DataFrame:
    """Return tenant totals with null numbers and names filled with 0."""
    return fill_nulls_with_zero(tenant_totals_query(spark, folder, period))


def _aggregate_shop_totals(
    tables: Tables, period: Period, prefix: str = ""
) -> DataFrame:
    sales = get_invoiced_sales(tables, period).filter(col("shop_id").isNotNull())
    return roll_up_member_totals(
        exclude_frozen(aggregate_by_member(sales, "shop_id"), tables["members"]),
        "shop_id",
        prefix=prefix,
    )
