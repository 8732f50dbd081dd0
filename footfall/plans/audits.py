"""Data quality checks for the source tables and the reports derived from them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    greatest,
    inline,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StructField

from footfall.functions.dates import to_local_date, week_start
from footfall.functions.measures import (
    TOTAL_AMOUNT,
    safe_divide,
    total,
    total_amount,
    fill_nulls_with_zero,
)
from footfall.functions.predicates import holds, is_invoiced, is_real_mall
from footfall.operators.frames import column_named, single_row_df, union_by_name
from footfall.operators.members import exclude_frozen
from footfall.operators.ranking import stratified_sample
from footfall.operators.sales import (
    INVOICED_AMOUNT,
    PAID_AMOUNT,
    SOLD_AT,
    counted_sales,
    deduplicate_sales,
    filter_purchases,
)
from footfall.operators.shops import get_active_contract_links, join_reported_malls
from footfall.periods import Period
from footfall.presets import ALL_WEEKS, REPORT_WEEK
from footfall.rules import DEFAULT_RULES, Rules
from footfall.sources.schemas import SCHEMAS
from footfall.sources.tables import Tables

# Each entry is (table, column, referenced table). The referenced key is that table's first column.
FOREIGN_KEYS = (
    ("shop_sales", "shop_id", "shops"),
    ("shop_sales", "member_id", "members"),
    ("point_issues", "sales_id", "shop_sales"),
    ("point_issues", "member_id", "members"),
    ("coupons", "member_id", "members"),
    ("coupons", "redeem_sales_id", "shop_sales"),
    ("shops", "mall_id", "malls"),
    ("shops", "category_id", "shop_categories"),
    ("contract_shops", "contract_id", "contracts"),
    ("contract_shops", "shop_id", "shops"),
)

LARGE_TABLES = ("members", "shop_sales", "point_issues")


def report_reconciliation(
    tables: Tables, period: Period, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile each shop's mall report spend with the sum of its tenant report rows, explaining any mismatch."""
    shop_totals = (
        counted_sales(tables, period, rules)
        .groupBy("shop_id", "is_mall", "category_id")
        .agg(total_amount(PAID_AMOUNT).alias("mall_report_amount"))
    )
    categories = tables["shop_categories"].select(
        "category_id", lit(True).alias("has_category")
    )
    link_counts = (
        get_active_contract_links(tables)
        .groupBy("shop_id")
        .agg(count("*").alias("n_links"))
    )
    exclusion_reason = (
        when(~holds(is_real_mall()), "not_a_mall")
        .when(col("has_category").isNull(), "no_category")
        .when(col("n_links").isNull(), "no_contract")
    )
    tenant_rows = when(exclusion_reason.isNull(), col("n_links")).otherwise(0)
    return (
        shop_totals.join(categories, "category_id", "left")
        .join(link_counts, "shop_id", "left")
        .select(
            "shop_id",
            "mall_report_amount",
            tenant_rows.alias("tenant_rows"),
            (col("mall_report_amount") * tenant_rows)
            .cast(TOTAL_AMOUNT)
            .alias("tenant_report_amount"),
            exclusion_reason.when(col("n_links") > 1, "several_contracts")
            .otherwise("agrees")
            .alias("reason"),
        )
    )


def refund_audit(
    tables: Tables, period: Period, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For each shop with refunds, measure how much the reports overstate spend by not netting them.

    A refund is a row with a negative invoiced amount. All other filters match the mall report.
    """
    sales = tables.during("shop_sales", period).filter(col(INVOICED_AMOUNT) != 0)
    reported_amount = total_amount(PAID_AMOUNT, is_invoiced())
    net_amount = total_amount(PAID_AMOUNT)
    return (
        exclude_frozen(join_reported_malls(sales, tables, rules), tables["members"])
        .groupBy("mall_id", "shop_id")
        .agg(
            count_if(~is_invoiced()).alias("n_refunds"),
            reported_amount.alias("reported_amount"),
            net_amount.alias("net_amount"),
            safe_divide(reported_amount - net_amount, reported_amount).alias(
                "overstated_share"
            ),
        )
        .filter(col("n_refunds") > 0)
    )


def late_sales_audit(tables: Tables) -> DataFrame:
    """Aggregate late-arriving purchases, posted after their week's report was run, by shop and week."""
    tables.require("shop_sales", "posted_datetime")
    purchase_rows = filter_purchases(tables["shop_sales"], having=["shop_id"])
    purchases = deduplicate_sales(
        purchase_rows,
        "shop_id",
        PAID_AMOUNT,
        to_local_date(SOLD_AT).alias("sold_on"),
        to_local_date("posted_datetime").alias("posted_on"),
    )
    is_late = datediff("posted_on", "week_start") >= 7
    return (
        purchases.withColumn("week_start", week_start("sold_on"))
        .groupBy("week_start", "shop_id")
        .agg(
            count("*").alias("n_purchases"),
            count_if(is_late).alias("n_late"),
            total_amount(PAID_AMOUNT, is_late).alias("late_amount"),
            F.max(when(is_late, datediff("posted_on", "sold_on"))).alias(
                "max_delay_days"
            ),
        )
        .filter(col("n_late") > 0)
    )


def orphan_key_audit(tables: Tables) -> DataFrame:
    """Check referential integrity by counting the null and orphaned values of each foreign key.

    Foreign keys are unioned with the primary keys they reference and counted per id. This scans each table once and
    avoids joins between them, and partial aggregation reduces a hot key to one row per task.
    """
    targets = list(dict.fromkeys(target for _, _, target in FOREIGN_KEYS))
    # Side 0 is the target's primary key; the other sides are the foreign keys that reference it.
    key_columns = {target: [(target, SCHEMAS[target][0].name)] for target in targets}
    for table, column, target in FOREIGN_KEYS:
        key_columns[target].append((table, column))
    keys_by_table = defaultdict(list)
    reference_labels = []
    for target_index, target in enumerate(targets):
        for side, (table, column) in enumerate(key_columns[target]):
            index_columns = (lit(target_index).alias("target"), lit(side).alias("side"))
            keys_by_table[table].append(struct(*index_columns, col(column).alias("id")))
            reference_labels.append(
                struct(*index_columns, lit(f"{table}.{column}").alias("reference"))
            )

    tables.check(keys_by_table)
    rows_by_side = array(
        *[
            count_if(col("side") == side)
            for side in range(max(map(len, key_columns.values())))
        ]
    )
    is_orphan = col("id").isNotNull() & (col("rows_by_side")[0] == 0)
    key_stats = (
        union_by_name(
            tables[table].select(inline(array(*keys)))
            for table, keys in keys_by_table.items()
        )
        .groupBy("target", "id")
        .agg(rows_by_side.alias("rows_by_side"))
        .select("*", posexplode("rows_by_side").alias("side", "n_rows"))
        .filter(col("n_rows") > 0)
        .groupBy("target", "side")
        .agg(
            total("n_rows").alias("n_rows"),
            total("n_rows", col("id").isNull()).alias("n_null"),
            total("n_rows", is_orphan).alias("n_orphan_rows"),
            count_if(is_orphan).alias("n_orphan_keys"),
        )
    )
    foreign_keys = (
        single_row_df(tables.spark)
        .select(inline(array(*reference_labels)))
        .filter(col("side") > 0)
    )
    return fill_nulls_with_zero(
        foreign_keys.join(key_stats, ["target", "side"], "left").drop("target", "side")
    )


def source_column_profile(
    tables: Tables, names: Sequence[str] = LARGE_TABLES
) -> DataFrame:
    """Profile each column of the named tables: null count, exact distinct count and top value frequency."""
    tables.check(names)
    return union_by_name(
        _profile_columns(tables[name]).select(lit(name).alias("table_name"), "*")
        for name in names
    )


def _profile_columns(df: DataFrame) -> DataFrame:
    """Profile all columns in one scan by unpivoting, with one value field per data type to avoid casting to string."""
    data_types = list(dict.fromkeys(field.dataType for field in df.schema))
    value_fields = [f"value{index}" for index in range(len(data_types))]

    def build_unpivot_struct(position: int, field: StructField) -> Column:
        values = [
            (
                column_named(field.name)
                if dtype == field.dataType
                else lit(None).cast(dtype)
            )
            for dtype in data_types
        ]
        return struct(
            lit(position).alias("position"),
            *[value.alias(name) for value, name in zip(values, value_fields)],
        )

    is_not_null = greatest(
        lit(False), *[col(name).isNotNull() for name in value_fields]
    )
    profile = (
        df.select(
            inline(
                array(
                    *[
                        build_unpivot_struct(*indexed_field)
                        for indexed_field in enumerate(df.schema)
                    ]
                )
            )
        )
        .groupBy("position", *value_fields)
        .agg(count("*").alias("n_rows"))
        .groupBy("position")
        .agg(
            total("n_rows").alias("n_rows"),
            total("n_rows", ~is_not_null).alias("n_null"),
            count_if(is_not_null).alias("n_distinct"),
            F.max(when(is_not_null, col("n_rows"))).alias("top_count"),
        )
    )
    all_columns = single_row_df(df.sparkSession).select(
        posexplode(lit(df.columns)).alias("position", "column_name")
    )
    return fill_nulls_with_zero(
        all_columns.join(profile, "position", "left").drop("position")
    )


def receipt_audit_sample(tables: Tables, one_in: int = 50, seed: int = 0) -> DataFrame:
    """Draw a reproducible random sample of purchases, stratified by shop, to check against paper receipts."""
    purchase_rows = filter_purchases(tables["shop_sales"], having=["shop_id"]).select(
        "sales_id", "shop_id", PAID_AMOUNT
    )
    return stratified_sample(purchase_rows, ["shop_id"], "sales_id", one_in, seed)


def report_reconciliation_query(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the report week's mall and tenant reports by shop."""
    return report_reconciliation(Tables.from_folder(spark, folder), REPORT_WEEK)


def refund_audit_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return reported and net spend for each shop with refunds over all report weeks."""
    return refund_audit(Tables.from_folder(spark, folder), ALL_WEEKS)


def late_sales_audit_query(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate purchases that arrived too late for their week's report, over all history."""
    return late_sales_audit(Tables.from_folder(spark, folder))


def orphan_key_audit_query(spark: SparkSession, folder: str) -> DataFrame:
    """Count null and orphaned ids for all ten foreign keys."""
    return orphan_key_audit(Tables.from_folder(spark, folder))


def source_column_profile_query(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of the member, sales and point grant tables."""
    return source_column_profile(Tables.from_folder(spark, folder))


def receipt_audit_sample_query(spark: SparkSession, folder: str) -> DataFrame:
    """Sample one in fifty purchases from each shop."""
    return receipt_audit_sample(Tables.from_folder(spark, folder))
