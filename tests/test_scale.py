"""Tests for the physical plan properties that determine whether jobs scale to large data."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, make_dt_interval, spark_partition_id, when

from footfall import Tables
from footfall.drilldowns.sales import corrected_history_query, grants_with_sales_query
from footfall.drilldowns.tenants import (
    labelled_shop_metrics_query,
    shop_period_metrics_query,
)
from footfall.jobs.sales_fact import sales_facts
from footfall.jobs.shop_totals import filter_counted_purchases
from footfall.operators.frames import union_by_name
from footfall.operators.members import exclude_frozen
from footfall.operators.sales import repartition_sales, deduplicate_with_count
from footfall.plain_sql import build_sql
from footfall.plans.audits import refund_audit
from footfall.plans.coupons import coupon_share_by_mall, non_coupon_sales
from footfall.plans.estimates import approx_category_reach, weekly_buyer_sketches
from footfall.plans.freezes import frozen_purchases, unfrozen_sales
from footfall.plans.history import weekly_sales_reports, weekly_shop_metrics
from footfall.plans.mall_report import get_eligible_grants, sales_report
from footfall.plans.points import points_issued_and_redeemed, points_reconciliation
from footfall.plans.signups import member_report
from footfall.plans.tenant_report import tenant_report
from footfall.plans.tenants import same_shop_growth, top_tenants
from footfall.presets import ALL_WEEKS, REPORT_WEEK
from footfall.session import run_concurrently, tune_shuffle_partitions
from footfall.sources.schemas import SCHEMAS
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.plans import NO_BROADCASTS, get_final_plan, collect_plan_metric

SKEW_JOIN = "SortMergeJoin(skew=true)"
PART_BYTES_PATCH_TARGET = "footfall.operators.sales._STORED_BYTES_PER_PART"

# Thresholds scaled to the test data: shops and malls can be broadcast, but the blocklist cannot.
SCALED_DOWN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "9k",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.files.maxPartitionBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture(autouse=True)
def whole_plan_lines(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


def find_file_scans(plan: str, table_name: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table_name}.parquet" in line
    ]


@pytest.mark.parametrize(
    "build",
    [
        lambda tables: tenant_report(tables, REPORT_WEEK),
        lambda tables: weekly_sales_reports(tables, ALL_WEEKS),
        lambda tables: weekly_shop_metrics(tables, ALL_WEEKS),
        approx_category_reach,
    ],
)
def test_sales_are_scanned_once_with_pushdown_and_no_python_udfs(sample, build):
    plan = get_final_plan(build(sample))
    [scan] = find_file_scans(plan, "shop_sales")
    assert "GreaterThan(invoice_original_amount" in scan and "remark" not in scan
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", plan)


def test_mall_report_prunes_id_and_payment_columns_from_history_scan(sample):
    period_scan, history_scan = find_file_scans(
        get_final_plan(sales_report(sample, REPORT_WEEK)), "shop_sales"
    )
    assert "GreaterThanOrEqual(transaction_datetime,2016-02-06" in period_scan
    assert "LessThan(transaction_datetime,2016-02-06" in history_scan
    assert (
        "sales_id" not in history_scan and "sales_settlement_amount" not in history_scan
    )


def test_member_report_uses_single_scan_and_no_join(sample):
    plan = get_final_plan(member_report(sample, REPORT_WEEK))
    assert len(find_file_scans(plan, "members")) == 1 and "Join" not in plan


@pytest.fixture(scope="module")
def busy_folder(spark, sample, tmp_path_factory):
    """Write a sample with a large blocklist and half of all sales, grants and coupons on one member in the report week."""

    def add_member_skew(name, id_col, time_col):
        is_hot = F.col(id_col) % 2 == 0
        report_week_ts = lit("2016-02-06").cast("timestamp_ntz") + make_dt_interval(
            secs=F.col(id_col) % 600_000
        )
        overrides = {"member_id": lit(1), time_col: report_week_ts}
        df = sample[name].withColumns(
            {
                col: when(is_hot, value).otherwise(F.col(col))
                for col, value in overrides.items()
            }
        )
        return df.repartition(8)

    extra_frozen_members = spark.range(100, 5000).select(
        F.col("id").alias("member_id"), lit(1).alias("status")
    )
    tables = sample.replacing(
        shop_sales=add_member_skew("shop_sales", "sales_id", "transaction_datetime"),
        point_issues=add_member_skew("point_issues", "sales_id", "created_datetime"),
        coupons=add_member_skew("coupons", "coupon_id", "issue_datetime"),
        members=union_by_name([sample["members"], extra_frozen_members]),
    )
    folder = tmp_path_factory.mktemp("busy")
    run_concurrently(
        spark,
        lambda name: tables[name].write.parquet(f"{folder}/{name}.parquet"),
        SCHEMAS,
    )
    return str(folder)


def find_member_joins(df) -> list[str]:
    return re.findall(r"(\w+Join\S*) \[member_id#\w+\]", get_final_plan(df))


@pytest.mark.parametrize(
    "build",
    [
        lambda tables: non_coupon_sales(tables, REPORT_WEEK),
        lambda tables: top_tenants(tables, REPORT_WEEK),
        lambda tables: same_shop_growth(tables, REPORT_WEEK),
        lambda tables: refund_audit(tables, REPORT_WEEK),
        lambda tables: get_eligible_grants(tables, REPORT_WEEK)
        .groupBy("sales_id")
        .count(),
        lambda tables: filter_counted_purchases(tables["shop_sales"], tables["members"])
        .groupBy("shop_id")
        .count(),
        points_issued_and_redeemed,
        points_reconciliation,
        coupon_share_by_mall,
        weekly_buyer_sketches,
        sales_facts,
    ],
)
def test_hot_key_triggers_skew_join_against_large_blocklist(
    spark, busy_folder, configure, build
):
    configure(SCALED_DOWN_CONF)
    assert set(find_member_joins(build(Tables.from_folder(spark, busy_folder)))) == {
        SKEW_JOIN
    }


@pytest.mark.parametrize("query", [grants_with_sales_query, corrected_history_query])
def test_hot_key_triggers_skew_join_in_drilldowns(spark, busy_folder, configure, query):
    configure(SCALED_DOWN_CONF)
    assert set(find_member_joins(query(spark, busy_folder))) == {SKEW_JOIN}


@pytest.mark.parametrize("build", [unfrozen_sales, frozen_purchases])
def test_hot_key_passing_bloom_filter_triggers_skew_join(
    spark, busy_folder, configure, build
):
    configure(SCALED_DOWN_CONF)
    tables = Tables.from_folder(spark, busy_folder)
    hot_member = spark.range(1, 2).select(
        F.col("id").alias("member_id"), lit(1).alias("status")
    )
    assert find_member_joins(
        build(tables.replacing(members=union_by_name([tables["members"], hot_member])))
    ) == [SKEW_JOIN]


def test_blocklist_join_shuffles_only_possibly_frozen_sales(sample, configure):
    configure(NO_BROADCASTS)
    prefiltered = unfrozen_sales(sample)
    invoiced = sample["shop_sales"].filter("invoice_original_amount > 0")
    baseline = exclude_frozen(invoiced, sample["members"]).select(*prefiltered.columns)
    n_shuffled = [
        max(collect_plan_metric(df, "partitioning(member_id", "shuffleRecordsWritten"))
        for df in (baseline, prefiltered)
    ]
    n_frozen = invoiced.count() - baseline.count()
    assert n_shuffled[0] == invoiced.count()
    assert 0 < n_frozen <= n_shuffled[1] < n_frozen + 0.03 * n_shuffled[0]
    assert_same_rows(prefiltered, baseline)


def test_shuffle_partitions_scale_with_input_unless_set_explicitly(spark):
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    session = spark.newSession()
    tune_shuffle_partitions(session, 100 * 2**40)
    assert session.conf.get(initial_partitions_key, None) is None
    session.conf.unset("spark.sql.shuffle.partitions")
    tune_shuffle_partitions(session, 100 * 2**40)
    assert session.conf.get(initial_partitions_key) == "204800"


@pytest.fixture
def twenty_parts(awkward_folder, monkeypatch):
    """Set the target partition size to one twentieth of the edge-case sales' size on disk."""
    total_bytes = sum(
        file.stat().st_size
        for file in Path(awkward_folder, "shop_sales.parquet").glob("*.parquet")
    )
    monkeypatch.setattr(PART_BYTES_PATCH_TARGET, total_bytes // 20 + 1)


def assert_summed_in_twenty_parts(result, folder: str, sql_name: str) -> None:
    assert collect_plan_metric(result, "REPARTITION_BY_NUM", "numPartitions") == [20]
    assert assert_matches_sql(result, folder, build_sql(sql_name)) > 0


@pytest.mark.parametrize("n_sales", [5_000, 20_000])
def test_partition_size_stays_bounded_with_hot_key_and_duplicates(
    make_tables, monkeypatch, n_sales
):
    monkeypatch.setattr(PART_BYTES_PATCH_TARGET, 2048)
    tables = make_tables(
        shop_sales=[
            (max(i, 0), 10, 1, "2016-01-05", 5, 5) for i in range(-n_sales, n_sales)
        ]
    )
    sales = repartition_sales(
        deduplicate_with_count(tables["shop_sales"], "shop_id", "member_id"), tables
    )
    sizes = [size for _, size in sales.groupBy(spark_partition_id()).count().collect()]
    assert sum(sizes) == n_sales and max(sizes) < 600


def test_weekly_shop_metrics_are_aggregated_in_small_partitions(
    awkward, awkward_folder, twenty_parts
):
    assert_summed_in_twenty_parts(
        weekly_shop_metrics(awkward, ALL_WEEKS),
        awkward_folder,
        "tenant_metrics_backfill",
    )


def test_tenant_report_is_aggregated_in_small_partitions(
    awkward, awkward_folder, twenty_parts
):
    assert_summed_in_twenty_parts(
        tenant_report(awkward, REPORT_WEEK), awkward_folder, "tenant_report"
    )


def test_bucketed_sales_are_not_repartitioned(spark, awkward, twenty_parts):
    sales = awkward["shop_sales"]
    assert (
        repartition_sales(sales, Tables(spark, awkward.__getitem__, bucketed=True))
        is sales
    )
