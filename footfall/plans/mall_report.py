"""Mall report: buyers, spend, transactions, points and lifetime buyers per mall name."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from footfall.functions.measures import (
    safe_divide,
    total,
    total_amount,
    fill_nulls_with_zero,
)
from footfall.functions.predicates import is_invoiced, is_real_mall
from footfall.operators.frames import skew_aware_join, union_by_name
from footfall.operators.members import with_frozen_flag, exclude_frozen
from footfall.operators.names import sort_by_name
from footfall.operators.sales import (
    PAID_AMOUNT,
    get_invoiced_sales,
    find_duplicate_keys,
    deduplicate_with_count,
)
from footfall.operators.shops import join_reported_malls, apply_report_mall_names
from footfall.periods import Period
from footfall.plans.buyers import lifetime_buyers
from footfall.presets import REPORT_WEEK
from footfall.rules import DEFAULT_RULES, Rules
from footfall.sources.tables import Tables

log = logging.getLogger(__name__)


def sales_report(
    tables: Tables,
    period: Period,
    rules: Rules = DEFAULT_RULES,
    malls_only: bool = False,
    buyers: DataFrame | None = None,
    grant_watch: Observation | None = None,
) -> DataFrame:
    """Return one row per mall name with a sale before the end of the period, sorted by name.

    The result is empty if the period has no sales. Sales are filtered on their invoice but summed by paid amount,
    and duplicate rows are counted. Points are included when both the sale and the grant fall in the period and
    neither belongs to a frozen member. Set ``malls_only`` to exclude online and other non-mall sites.

    Prior sales only affect the lifetime buyer count, so they are read without amounts and skip the points join.
    If ``buyers`` (the buyer register as of the end of the period) is provided, they are not read at all.
    """
    tables.check(["shop_sales", "point_issues", "members", "shops", "malls"])
    if malls_only:
        tables = tables.replacing(malls=tables["malls"].filter(is_real_mall()))
    sales = tables.per_sale(partial(_join_sales_and_grants, period=period))
    if grant_watch is not None:
        sales = sales.observe(
            grant_watch, count_if(col("n_grants") > 1).alias("n_sales")
        )
    sales = sales.filter(col("n_copies").isNotNull())
    if buyers is None:
        prior_sales = (
            tables.before("shop_sales", period.start)
            .filter(is_invoiced())
            .select("shop_id", "member_id")
        )
        grouped_activity = aggregate_member_activity(
            union_by_name([sales, prior_sales]), tables, rules
        ).groupBy("mall_name")
        by_mall = grouped_activity.agg(
            *period_measures(), count("member_id").alias("cum_unique_purchaser")
        )
    else:
        period_totals = (
            aggregate_member_activity(sales, tables, rules)
            .groupBy("mall_name")
            .agg(*period_measures())
        )
        by_mall = lifetime_buyers(buyers, tables, rules, by="mall_name").join(
            period_totals, "mall_name", "full"
        )
    return sort_by_name(format_report(by_mall), "mall_name", rules.locale)


def _join_sales_and_grants(tables: Tables, period: Period) -> DataFrame:
    """Full outer join the period's invoiced sales and eligible grant totals, returning one row per ``sales_id``."""
    grant_aggs = [F.sum("point").alias("points"), count("*").alias("n_grants")]
    sales = deduplicate_with_count(
        get_invoiced_sales(tables, period), "shop_id", "member_id", PAID_AMOUNT
    )
    return sales.join(
        get_eligible_grants(tables, period).groupBy("sales_id").agg(*grant_aggs),
        "sales_id",
        "full",
    )


def dated_sales_report(
    tables: Tables,
    period: Period,
    rules: Rules = DEFAULT_RULES,
    grant_watch: Observation | None = None,
) -> DataFrame:
    """Return ``sales_report`` with a leading ``period_end`` column, so multiple periods can be stored together."""
    report = sales_report(tables, period, rules, grant_watch=grant_watch)
    return report.select(lit(period.end).alias("period_end"), "*")


def grants_with_sales(
    tables: Tables, period: Period, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each grant included in the mall report, with its mall name and its sale's row count (``n_copies``).

    Grants are joined to sales before the frozen member lookup, whose shuffle would discard any existing bucketing.
    """

    def join_grants_to_sales(subset: Tables) -> DataFrame:
        grants = _get_sale_grants(subset, period)
        sales = deduplicate_with_count(
            get_invoiced_sales(subset, period).withColumnRenamed("member_id", "buyer"),
            "shop_id",
            "buyer",
        )
        return (
            grants.join(sales, "sales_id")
            if subset.bucketed
            else skew_aware_join(grants, sales, "sales_id", "inner")
        )

    # Flag frozen members instead of using anti joins, which the optimizer would push below the sales join.
    with_recipient_flag = with_frozen_flag(
        tables.per_sale(join_grants_to_sales), tables["members"], "to_frozen"
    )
    with_buyer_flag = with_frozen_flag(
        with_recipient_flag.withColumn("member_id", col("buyer")),
        tables["members"],
        "by_frozen",
    )
    reported_grants = join_reported_malls(
        with_buyer_flag.filter(~col("to_frozen") & ~col("by_frozen")), tables, rules
    )
    return reported_grants.select(
        "sales_id", col("point").alias("point_issue"), "mall_name", "n_copies"
    )


def get_eligible_grants(tables: Tables, period: Period) -> DataFrame:
    """Return the period's point grants that reference a sale, excluding grants to frozen members."""
    return exclude_frozen(_get_sale_grants(tables, period), tables["members"])


def _get_sale_grants(tables: Tables, period: Period) -> DataFrame:
    grants = tables.during("point_issues", period).filter(col("sales_id").isNotNull())
    return grants.select("sales_id", "member_id", "point", "created_datetime")


def aggregate_member_activity(
    sales: DataFrame, tables: Tables, rules: Rules, *group_keys: str
) -> DataFrame:
    """Aggregate sales by ``group_keys``, mall name and member, excluding frozen members.

    ``sales`` must include the ``n_copies`` and ``points`` columns.
    """
    n_copies = col("n_copies")
    totals = (
        apply_report_mall_names(join_reported_malls(sales, tables, rules))
        .groupBy(*group_keys, "mall_name", "member_id")
        .agg(
            total_amount(col(PAID_AMOUNT) * n_copies).alias("amount"),
            total(n_copies).alias("transactions"),
            total(col("points") * n_copies).alias("points"),
        )
    )
    return exclude_frozen(totals, tables["members"])


def period_measures() -> list[Column]:
    """Return the report's per-period aggregate expressions for the output of ``aggregate_member_activity``."""
    return [
        count(when(col("transactions") > 0, col("member_id"))).alias("n_uniq_member"),
        total_amount("amount").alias("total_purchase"),
        total("transactions").alias("n_transaction"),
        total("points").alias("total_point_issue"),
    ]


def format_report(by_mall: DataFrame, *period_keys: str) -> DataFrame:
    """Select the measures in report order and drop periods with no transactions at any mall."""
    # Each window partition has only one row per mall name.
    period_transactions = F.sum("n_transaction").over(Window.partitionBy(*period_keys))
    active_periods = by_mall.withColumn(
        "period_transactions", period_transactions
    ).filter("period_transactions > 0")
    return fill_nulls_with_zero(
        active_periods.select(
            *period_keys,
            "mall_name",
            "n_uniq_member",
            "total_purchase",
            "n_transaction",
            safe_divide("total_purchase", "n_transaction").alias(
                "avg_transaction_amount"
            ),
            "total_point_issue",
            "cum_unique_purchaser",
        )
    )


def duplicate_grant_audit(tables: Tables, period: Period) -> DataFrame:
    """Return sales with multiple eligible grants in the period. The mall report sums all of these grants."""
    grants = _get_sale_grants(tables, period)
    distinct_grants = grants.groupBy(*grants.columns).agg(count("*").alias("n_copies"))
    return (
        exclude_frozen(distinct_grants, tables["members"])
        .groupBy("sales_id")
        .agg(
            total("n_copies").alias("n_grants"),
            count("*").alias("n_distinct_grants"),
            total(col("point") * col("n_copies")).alias("total_points"),
        )
        .filter(col("n_grants") > 1)
    )


def warn_of_duplicate_grants(tables: Tables, period: Period) -> int:
    """Return the number of sales with multiple eligible grants in the period, and log a warning if there are any."""
    return _warn_duplicate_grants(
        find_duplicate_keys(get_eligible_grants(tables, period), "sales_id").count(),
        period,
    )


@contextmanager
def watching_grants(tables: Tables, period: Period) -> Iterator[Observation]:
    """Yield an observation that performs the ``warn_of_duplicate_grants`` check without an extra scan.

    The ``with`` block must pass the observation to the period's mall report and write that report. Tasks rerun after
    executor loss may be double-counted, which can inflate the count but never trigger or suppress a warning.
    """
    observation = Observation()
    yield observation
    try:
        _warn_duplicate_grants(observation.get["n_sales"], period)
    except (Py4JJavaError, KeyError):
        # Spark prunes the plan of an empty result along with its observed metrics, so fall back to a separate scan.
        warn_of_duplicate_grants(tables, period)


def _warn_duplicate_grants(n_sales: int, period: Period) -> int:
    if n_sales:
        log.warning(
            "%d sales have more than one grant of points in %s", n_sales, period
        )
    return n_sales


def sales_report_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mall report for the report week, logging a warning if any sale has multiple grants."""
    tables = Tables.from_folder(spark, folder)
    report = sales_report(tables, REPORT_WEEK)
    warn_of_duplicate_grants(tables, REPORT_WEEK)
    return report


def sales_report_malls_only_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mall report for the report week, excluding online and other non-mall sites."""
    return sales_report(Tables.from_folder(spark, folder), REPORT_WEEK, malls_only=True)


def duplicate_grant_audit_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales with multiple grants in the report week, logging a warning if there are any."""
    tables = Tables.from_folder(spark, folder)
    warn_of_duplicate_grants(tables, REPORT_WEEK)
    return duplicate_grant_audit(tables, REPORT_WEEK)
