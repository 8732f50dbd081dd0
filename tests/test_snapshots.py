"""Tests that snapshot layouts reduce report scans and shuffles without changing any rows."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, trunc

from footfall import Period, Tables
from footfall.jobs.extract import extract_snapshot, open_snapshot
from footfall.plans.mall_report import grants_with_sales, sales_report
from footfall.plans.tenant_report import corrected_history, tenant_report
from footfall.presets import REPORT_WEEK
from tests.support.compare import assert_same_rows
from tests.support.plans import NO_BROADCASTS, get_final_plan, collect_plan_metric

DAY = date(2016, 3, 5)
SHUFFLE_BY_SALE = "Exchange hashpartitioning(sales_id"


@pytest.fixture(scope="module")
def source(awkward):
    """Add extra sales columns, two of which share a name with the snapshot's partition directories."""
    extra_columns = {"revision": lit("b"), "dataset": lit(7), "floor.no": lit(2)}
    return awkward.replacing(
        shop_sales=awkward["shop_sales"].withColumns(extra_columns)
    )


@pytest.fixture(scope="module")
def folders(source, tmp_path_factory):
    layouts = {
        "plain": {},
        "bucketed": {"buckets": 3},
        "crowded": {"buckets": 3, "crowded_rows": 15},
    }
    folders = {
        layout: str(tmp_path_factory.mktemp(layout) / "it's here") for layout in layouts
    }
    for layout, options in layouts.items():
        extract_snapshot(source, folders[layout], DAY, **options)
    return folders


@pytest.fixture(scope="module")
def snapshots(spark, folders):
    """Open each snapshot after dropping its catalog tables, to simulate a new Spark application."""
    for table in spark.sql("SHOW TABLES LIKE 'footfall_*'").collect():
        spark.sql(f"DROP TABLE {table.tableName}")
    return {
        layout: open_snapshot(spark, folder, DAY) for layout, folder in folders.items()
    }


@pytest.mark.parametrize("layout", ["plain", "bucketed", "crowded"])
def test_layout_preserves_source_rows_including_null_timestamps(
    source, snapshots, layout
):
    assert not source["shop_sales"].filter("transaction_datetime IS NULL").isEmpty()
    for name in ("shop_sales", "point_issues"):
        assert snapshots[layout][name].dtypes == source[name].dtypes
        assert_same_rows(snapshots[layout][name], source[name])


@pytest.mark.parametrize("layout", ["plain", "bucketed"])
@pytest.mark.parametrize(
    ("select", "n_months"),
    [
        (lambda tables: tables.during("shop_sales", REPORT_WEEK), 1),
        (lambda tables: tables.during("point_issues", Period.ending("2016-02-02")), 2),
        (
            lambda tables: tables.during(
                "shop_sales", Period.between("2016-01-01", "2016-02-01")
            ),
            1,
        ),
        (lambda tables: tables.before("shop_sales", date(2015, 2, 1)), 2),
    ],
)
def test_period_filter_prunes_month_partitions(
    source, snapshots, layout, select, n_months
):
    assert collect_plan_metric(
        select(snapshots[layout]), "FileScan", "numPartitions"
    ) == [n_months]
    assert_same_rows(select(snapshots[layout]), select(source))


def test_month_partitioned_source_folder_is_pruned(spark, example, tmp_path):
    sales = example["shop_sales"].withColumn(
        "transaction_datetime_month", trunc("transaction_datetime", "month")
    )
    sales.write.partitionBy("transaction_datetime_month").parquet(
        str(tmp_path / "shop_sales.parquet")
    )
    week_sales = (
        Tables.from_folder(spark, str(tmp_path))
        .replacing(malls=example["malls"])
        .during("shop_sales", REPORT_WEEK)
    )
    assert collect_plan_metric(week_sales, "FileScan", "numPartitions") == [1]
    assert_same_rows(week_sales, example.during("shop_sales", REPORT_WEEK))


@pytest.mark.parametrize("monthly", [False, True])
def test_correction_after_period_is_not_pruned(source, snapshots, monthly):
    period = Period.ending("2015-10-26")
    assert_same_rows(
        *(
            tenant_report(tables, period, monthly=monthly)
            for tables in (snapshots["plain"], source)
        )
    )


@pytest.mark.parametrize(
    "plan", [grants_with_sales, corrected_history, tenant_report, sales_report]
)
def test_bucketing_avoids_sales_id_shuffle_and_preserves_results(
    source, snapshots, configure, plan
):
    if plan is not sales_report:
        configure(NO_BROADCASTS)
    expected = plan(source, REPORT_WEEK)
    assert SHUFFLE_BY_SALE in get_final_plan(expected)
    assert SHUFFLE_BY_SALE not in get_final_plan(
        actual := plan(snapshots["bucketed"], REPORT_WEEK)
    )
    assert_same_rows(actual, expected)
    assert_same_rows(plan(snapshots["crowded"], REPORT_WEEK), expected)


def test_buckets_are_sorted_and_exclude_hot_keys(folders):
    files = list(
        Path(folders["crowded"]).glob("*/_files/*/dataset=shop_sales/*/*.parquet")
    )
    buckets = [
        pq.ParquetFile(file).read(["sales_id"])["sales_id"].to_pylist()
        for file in files
    ]
    assert buckets and all(ids == sorted(ids) and 0 not in ids for ids in buckets)


def test_rerunning_extract_fully_replaces_previous_layout(source, tmp_path):
    extract_snapshot(
        source, str(tmp_path), DAY, ["point_issues"], buckets=2, crowded_rows=15
    )
    snapshot = extract_snapshot(source, str(tmp_path), DAY, ["point_issues"])
    assert_same_rows(snapshot["point_issues"], source["point_issues"])
