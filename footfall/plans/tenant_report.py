"""The tenant report: prior, current-period and cumulative sales metrics for each shop under contract."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, dense_rank, lit, row_number, when

from footfall.functions.dates import before, in_period
from footfall.functions.measures import (
    decode,
    safe_divide,
    total,
    total_amount,
    fill_nulls_with_zero,
)
from footfall.functions.predicates import is_corrected, is_real_mall
from footfall.operators.frames import union_and_sum
from footfall.operators.members import with_frozen_flag
from footfall.operators.names import sort_by_name, name_sort_keys
from footfall.operators.sales import (
    PAID_AMOUNT,
    SALE_COLUMNS,
    SOLD_AT,
    repartition_sales,
    deduplicate_sales,
    filter_purchases,
    deduplicate_with_count,
)
from footfall.operators.shops import get_active_contract_links, join_reported_malls
from footfall.periods import Period
from footfall.plans.settled import SettledSpend, is_unsettled
from footfall.presets import REPORT_WEEK
from footfall.rules import DEFAULT_RULES, Rules
from footfall.sources.tables import Tables

RANGES = ("last", "current", "cum")
DIRECTORY_TABLES = ("shops", "malls", "shop_categories", "contracts", "contract_shops")
DIRECTORY_COLUMNS = (
    "mall_name",
    "shop_code",
    "shop_id",
    "shop_name",
    "contract_type",
    "category_sc",
)


def tenant_directory(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per active contract-shop link, for shops that have a category and belong to a real mall."""
    tables.check(DIRECTORY_TABLES)
    shops = tables["shops"].select(
        "shop_id", "shop_code", col("name_sc").alias("shop_name")
    )
    categories = tables["shop_categories"].select(
        "category_id", col("name_sc").alias("category_sc")
    )
    return (
        join_reported_malls(get_active_contract_links(tables), tables, rules)
        .filter(is_real_mall())
        .join(shops, "shop_id")
        .join(categories, "category_id")
        .withColumn("contract_type", decode("contract_type", rules.contract_labels))
        .select(*DIRECTORY_COLUMNS)
    )


def tenant_locale_order(
    tables: Tables, locale: str = "zh", rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return distinct tenants, numbered and sorted by mall name in the collation of ``locale``, then by shop id.

    ``mall_rank`` is the dense rank of the mall name (nulls last) and ``line_no`` is the row number. With ``zh``,
    Chinese names sort by pinyin and precede Latin ones. The result does not depend on the system locale.
    """
    tenants = tenant_directory(tables, rules).select("shop_id", "mall_name").distinct()
    sort_keys = name_sort_keys(tables.spark, "mall_name", locale)
    # Unpartitioned windows are safe here: there is one row per tenant, regardless of sales volume.
    mall_window = Window.orderBy(*sort_keys)
    line_window = Window.orderBy("mall_rank", "shop_id")
    ranked = tenants.withColumn("mall_rank", dense_rank().over(mall_window))
    return ranked.withColumn("line_no", row_number().over(line_window)).orderBy(
        "line_no"
    )


def corrected_history(
    tables: Tables, period: Period, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the deduplicated sales behind the tenant report's cumulative metrics.

    Unfrozen members' sales and frozen members' corrected sales come from a single scan. Deduplication runs before
    the blocklist join so that it can use any existing bucketing.
    """
    before_period_end = before(SOLD_AT, period.end)
    corrected = is_corrected(rules)

    def get_candidate_sales(subset: Tables) -> DataFrame:
        purchases = _get_purchases_with_corrections(
            subset, Period(date.min, period.end), rules
        )
        return deduplicate_sales(
            purchases.filter(before_period_end | corrected), *SALE_COLUMNS[1:]
        )

    sales = with_frozen_flag(tables.per_sale(get_candidate_sales), tables["members"])
    return sales.filter(
        when(col("frozen"), corrected).otherwise(before_period_end)
    ).select(*SALE_COLUMNS)


def _get_purchases_with_corrections(
    tables: Tables, period: Period, rules: Rules
) -> DataFrame:
    """Return purchases covering the period and every correction period. Rows outside them may also be included."""
    return filter_purchases(
        tables.around(
            "shop_sales", period, *[rule.period for rule in rules.corrections]
        )
    )


def shop_period_metrics(
    tables: Tables,
    period: Period,
    rules: Rules = DEFAULT_RULES,
    monthly: bool = False,
    settled: SettledSpend | None = None,
) -> DataFrame:
    """Compute buyers, amount and transactions per shop for three overlapping ranges in a single sales scan.

    ``current_*`` covers the period and includes duplicate rows. ``last_*`` covers everything before its start and
    ``cum_*`` everything before its end. Both are deduplicated and include frozen members' sales that match a
    correction rule, even those after the period.

    With ``monthly``, ``last_*`` and ``cum_*`` cover only last month and the current month, and a corrected sale
    counts only in the range it falls in. Otherwise, pre-aggregated ``settled`` spend can replace the sales it covers.
    """
    if settled:
        if monthly:
            raise ValueError(
                "settled spend is not divided by month, so it cannot serve the monthly ranges"
            )
        settled.check(period, rules)
    range_filters = {
        "last": (
            in_period(SOLD_AT, period.last_month)
            if monthly
            else before(SOLD_AT, period.start)
        ),
        "current": in_period(SOLD_AT, period),
        "cum": (
            in_period(SOLD_AT, period.current_month)
            if monthly
            else before(SOLD_AT, period.end)
        ),
    }
    corrected = is_corrected(rules)
    frozen_filters = {
        f"frozen_{name}": corrected & range_filters[name] if monthly else corrected
        for name in ("last", "cum")
    }
    scan_period = Period(period.last_month.start if monthly else date.min, period.end)

    def get_deduplicated_purchases(subset: Tables) -> DataFrame:
        purchases = _get_purchases_with_corrections(subset, scan_period, rules)
        if settled:
            purchases = purchases.filter(is_unsettled(settled.until))
        purchases = purchases.filter(
            col("shop_id").isNotNull()
            & (range_filters["last"] | range_filters["cum"] | corrected)
        )
        return repartition_sales(
            deduplicate_with_count(
                purchases, "shop_id", "member_id", SOLD_AT, PAID_AMOUNT
            ),
            subset,
        )

    # Aggregate both the frozen and unfrozen totals first, so the blocklist join sees one row per shop and buyer.
    buyer_totals = _aggregate_by_buyer(
        tables.per_sale(get_deduplicated_purchases), range_filters | frozen_filters
    )
    if settled:
        buyer_totals = union_and_sum(
            [buyer_totals, _settled_to_buyer_totals(settled)], ["shop_id", "member_id"]
        )
    buyers = with_frozen_flag(buyer_totals, tables["members"])
    return buyers.groupBy("shop_id").agg(
        *[
            F.count(
                when(_effective_measure(name, "transactions") > 0, col("member_id"))
            ).alias(f"{name}_unique_purchaser")
            for name in RANGES
        ],
        *[
            total_amount(_effective_measure(name, "amount")).alias(f"{name}_amount")
            for name in RANGES
        ],
        *[
            total(_effective_measure(name, "transactions")).alias(
                f"{name}_transactions"
            )
            for name in RANGES
        ],
    )


def _aggregate_by_buyer(
    sales: DataFrame, range_filters: Mapping[str, Column]
) -> DataFrame:
    """Sum amount and transactions per shop and member for each named range. Only ``current`` includes duplicates."""
    agg_exprs = []
    for name, in_range in range_filters.items():
        amount, count = (
            (col(PAID_AMOUNT) * col("n_copies"), "n_copies")
            if name == "current"
            else (col(PAID_AMOUNT), lit(1))
        )
        agg_exprs.append(F.sum(when(in_range, amount)).alias(f"{name}_amount"))
        agg_exprs.append(total(count, in_range).alias(f"{name}_transactions"))
    return sales.groupBy("shop_id", "member_id").agg(*agg_exprs)


def _settled_to_buyer_totals(settled: SettledSpend) -> DataFrame:
    """Map settled spend to the column names of ``_aggregate_by_buyer``.

    Settled spend predates the period, so it counts towards both ``last`` and ``cum``.
    """
    measure_columns = [
        col(f"{source_prefix}{measure}").alias(f"{target_prefix}{name}_{measure}")
        for target_prefix, source_prefix in (("", ""), ("frozen_", "corrected_"))
        for name in ("last", "cum")
        for measure in ("amount", "transactions")
    ]
    return settled.totals.select("shop_id", "member_id", *measure_columns)


def _effective_measure(range_name: str, measure: str) -> Column:
    """Return a buyer's measure for a range, counting only corrected sales if the buyer is frozen."""
    frozen_value = (
        lit(0) if range_name == "current" else col(f"frozen_{range_name}_{measure}")
    )
    return when(col("frozen"), frozen_value).otherwise(col(f"{range_name}_{measure}"))


def tenant_report(
    tables: Tables,
    period: Period,
    rules: Rules = DEFAULT_RULES,
    monthly: bool = False,
    trading_only: bool = False,
    settled: SettledSpend | None = None,
) -> DataFrame:
    """Report each tenant's buyers, spend and transactions before the period, during it and to date.

    Joins ``tenant_directory`` to ``shop_period_metrics`` and sorts by mall name (nulls last) and shop id. A shop with
    several active contracts repeats its full metrics on each row, so column totals count it more than once. Idle
    tenants show zeros, or are excluded with ``trading_only``. Names sort by code point unless the rules specify a
    locale. Given a ledger's ``settled`` spend, only sales made or posted since its cutoff are needed.
    """
    tables.check(["shop_sales", "members", *DIRECTORY_TABLES])
    metrics = shop_period_metrics(tables, period, rules, monthly, settled)
    report = tenant_directory(tables, rules).join(metrics, "shop_id", "left")
    if trading_only:
        report = report.filter(
            (col("last_transactions") > 0) | (col("cum_transactions") > 0)
        )
    averages = [
        safe_divide(f"{name}_amount", f"{name}_transactions").alias(
            f"{name}_avg_amount"
        )
        for name in ("last", "cum")
    ]
    sorted_report = sort_tenants(report, rules.locale)
    return fill_nulls_with_zero(
        sorted_report.select(
            *DIRECTORY_COLUMNS,
            *measures_with_spacers(),
            *averages,
            *period_labels(period),
        )
    )


def sort_tenants(df: DataFrame, locale: str | None = None) -> DataFrame:
    """Sort by mall name (nulls last) and shop id, with contract type as the tiebreaker."""
    return sort_by_name(
        df, "mall_name", locale, "shop_id", asc_nulls_last("contract_type")
    )


def measures_with_spacers() -> list[Column]:
    """Return the nine measure columns in three groups, each followed by a blank spacer column for spreadsheets."""
    columns = []
    for group_number, measure in enumerate(
        ("unique_purchaser", "amount", "transactions"), start=1
    ):
        columns += [col(f"{name}_{measure}") for name in RANGES]
        columns.append(lit("").alias(f"filler{group_number}"))
    return columns


def period_labels(period: Period) -> list[Column]:
    """Return the start and end dates of the current month, the period and last month as six string literals."""
    ranges = {
        "current_month": period.current_month,
        "current_week": period,
        "last_month": period.last_month,
    }
    return [
        lit(day.isoformat()).alias(f"{name}_{bound}")
        for name, date_range in ranges.items()
        for bound, day in (("start", date_range.start), ("end", date_range.end))
    ]


def tenant_directory_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reportable shops with their mall, category and contract labels."""
    return tenant_directory(Tables.from_folder(spark, folder))


def tenant_locale_order_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tenants sorted by mall name using Chinese collation."""
    return tenant_locale_order(Tables.from_folder(spark, folder), "zh")


def tenant_report_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tenant's metrics before the report week, during it and to date."""
    return tenant_report(Tables.from_folder(spark, folder), REPORT_WEEK)


def tenant_report_monthly_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly report for a week whose last month contains the default correction."""
    return tenant_report(
        Tables.from_folder(spark, folder), Period.ending("2016-01-16"), monthly=True
    )


def tenant_report_trading_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trading-only report for a week in October 2015, when some shops had not yet opened."""
    return tenant_report(
        Tables.from_folder(spark, folder),
        Period.ending("2015-10-26"),
        trading_only=True,
    )
