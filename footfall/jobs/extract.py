"""Dated snapshots of the source tables, so that all reports in a run read the same data.

The snapshot layout is optimised for reporting. Event tables are partitioned by month, so a weekly report scans one or
two partitions; rows with a null timestamp have their own partition. Sales, point issues and coupons can also be
bucketed and sorted by sale id, which shuffles once at write time instead of in every report.

Each bucket is read by a single task, so a skewed sale id would cause a straggler in each of those reports. For all three
tables, rows with skewed ids are stored unbucketed in ``NAME_crowded``, where normal partial aggregation handles them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from footfall.functions.dates import month_start
from footfall.functions.measures import total
from footfall.jobs.publishing import control_totals, publish_reports
from footfall.operators.frames import (
    column_named,
    null_safe_semi_join,
    null_safe_anti_join,
    union_by_name,
)
from footfall.presets import ALL_WEEKS, REPORT_WEEK
from footfall.session import run_concurrently
from footfall.sinks.archive import Archive
from footfall.sinks.buckets import BucketSpec
from footfall.sinks.files import Location
from footfall.sinks.scratch import materialize, create_scratch_folder
from footfall.sinks.store import Dataset, Store
from footfall.sources.schemas import REPORT_TABLES, SALE_KEYS, TIME_COLUMNS
from footfall.sources.tables import MONTH_COLUMNS, Tables

_SALES_BYTES_PER_BUCKET = 2**30
_MAX_BUCKETS = 100_000


def extract_snapshot(
    tables: Tables,
    output: str,
    snapshot_date: date,
    names: Sequence[str] = REPORT_TABLES,
    buckets: int = 0,
    crowded_rows: int = 1_000_000,
) -> Tables:
    """Take a full snapshot of the named tables, from files or a database, and return the copies.

    All schemas are validated before anything is written. The snapshot is committed only once every table is written,
    and replaces any existing snapshot for that date. Set ``buckets`` (about one per gigabyte of sales) so that reports
    avoid shuffling by sale id. Any id with more than ``crowded_rows`` rows, including null, is stored unbucketed.
    """
    if buckets < 0:
        raise ValueError(f"the number of buckets cannot be negative, got {buckets}")
    tables.check(names)
    writes = {
        _snapshot_dataset(name, buckets): _with_month_column(tables, name)
        for name in names
    }
    bucketed_names = [name for name in names if buckets and name in SALE_KEYS]
    if (
        bucketed_names
        and not (
            skewed_ids := _find_skewed_ids(tables, bucketed_names, crowded_rows)
        ).isEmpty()
    ):
        for name in bucketed_names:
            df = writes[_snapshot_dataset(name, buckets)]
            ids = skewed_ids.toDF(SALE_KEYS[name])
            writes |= {
                _snapshot_dataset(name, buckets): null_safe_anti_join(df, ids),
                _crowded(name): null_safe_semi_join(df, ids),
            }
    with _get_snapshot_store(tables.spark, output, snapshot_date).revise(
        buckets=buckets
    ) as revision:
        for name in list(revision.datasets):
            revision.withdraw(Dataset(name))
        run_concurrently(
            tables.spark, lambda item: revision.replace(*item), writes.items()
        )
    return open_snapshot(tables.spark, output, snapshot_date)


def open_snapshot(spark: SparkSession, output: str, snapshot_date: date) -> Tables:
    """Return the snapshot tables for ``snapshot_date``. An incomplete snapshot is treated as missing."""
    store = _require_completed_snapshot(spark, output, snapshot_date)

    def read_unskewed(name: str) -> DataFrame:
        dataset = _snapshot_dataset(name, store.notes["buckets"])
        df = store.read(dataset)
        if not dataset.buckets or not store.paths(dataset):
            return df
        folder = Location(spark, store.path) / f"dataset={name}"
        return dataset.buckets.open(
            spark, folder.address, df.schema, dataset.partition_by
        )

    def read_skewed(name: str) -> DataFrame:
        return store.read(_crowded(name)) if name in SALE_KEYS else read_unskewed(name)

    tables = Tables(spark, read_unskewed, bucketed=store.notes["buckets"] > 0)
    has_skew = any(_crowded(name) in store for name in SALE_KEYS)
    return Tables.from_parts(tables, Tables(spark, read_skewed)) if has_skew else tables


def snapshot_months(spark: SparkSession, output: str, snapshot_date: date) -> DataFrame:
    """Return row counts and min/max timestamps per table and month partition. Null timestamps have a null month.

    Reports prune partitions by month alone, so use the timestamps to verify that no row is in the wrong partition.
    """
    store = _require_completed_snapshot(spark, output, snapshot_date)
    partitioned_dfs = [
        store.read(dataset)
        .select(lit(name), month_col, TIME_COLUMNS[name])
        .toDF("table_name", "month_start", "time")
        for name, month_col in MONTH_COLUMNS.items()
        for dataset in (_snapshot_dataset(name), _crowded(name))
        if dataset in store
    ]
    if not partitioned_dfs:
        raise FileNotFoundError(
            f"the snapshot of {snapshot_date} holds no table that is divided by month"
        )
    months = union_by_name(partitioned_dfs).groupBy("table_name", "month_start")
    return months.agg(
        count("*").alias("n_rows"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def describe_tables(tables: Tables, names: Sequence[str] = REPORT_TABLES) -> DataFrame:
    """Count rows, distinct rows and null values in each table, to reconcile a copy with its source."""

    def describe(name: str) -> DataFrame:
        columns = [column_named(column) for column in tables[name].columns]
        n_nulls = sum(column.isNull().cast("int") for column in columns)
        distinct_rows = tables[name].groupBy(*columns).agg(count("*").alias("_copies"))
        return distinct_rows.agg(
            lit(name).alias("table_name"),
            total("_copies").alias("n_rows"),
            count("*").alias("n_distinct_rows"),
            total(col("_copies") * n_nulls).alias("n_null_values"),
        )

    return union_by_name(map(describe, names))


def _snapshot_dataset(name: str, buckets: int = 0) -> Dataset:
    bucket_spec = (
        BucketSpec(SALE_KEYS[name], buckets) if buckets and name in SALE_KEYS else None
    )
    return Dataset(name, partition_by=MONTH_COLUMNS.get(name), buckets=bucket_spec)


def _crowded(name: str) -> Dataset:
    return Dataset(f"{name}_crowded", partition_by=MONTH_COLUMNS[name])


def _with_month_column(tables: Tables, name: str) -> DataFrame:
    df = tables[name]
    return (
        df.withColumn(MONTH_COLUMNS[name], month_start(TIME_COLUMNS[name]))
        if name in MONTH_COLUMNS
        else df
    )


def _find_skewed_ids(
    tables: Tables, names: Sequence[str], crowded_rows: int
) -> DataFrame:
    ids = union_by_name(
        tables[name].select(col(SALE_KEYS[name]).alias("sales_id")) for name in names
    )
    return materialize(
        ids.groupBy("sales_id")
        .count()
        .filter(col("count") > crowded_rows)
        .drop("count")
    )


def _get_snapshot_store(spark: SparkSession, output: str, snapshot_date: date) -> Store:
    return Archive(spark, output, "snapshot_date")[snapshot_date]


def _require_completed_snapshot(
    spark: SparkSession, output: str, snapshot_date: date
) -> Store:
    store = _get_snapshot_store(spark, output, snapshot_date)
    if not store.revision:
        raise FileNotFoundError(
            f"{output} holds no complete snapshot of {snapshot_date}"
        )
    return store


def source_table_extract_query(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the eight report tables, and return summary counts for the copies."""
    source = Tables.from_folder(spark, folder)
    return describe_tables(
        extract_snapshot(
            source, create_scratch_folder(spark, "snapshots"), ALL_WEEKS.end
        )
    )


def snapshot_months_query(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the five event tables, and return statistics for each month partition."""
    output = create_scratch_folder(spark, "snapshots")
    extract_snapshot(
        Tables.from_folder(spark, folder), output, ALL_WEEKS.end, list(MONTH_COLUMNS)
    )
    return snapshot_months(spark, output, ALL_WEEKS.end)


def snapshot_report_bundle_query(spark: SparkSession, folder: str) -> DataFrame:
    """Take a bucketed snapshot, publish the report week from it, and return the control totals."""
    estimated_buckets = (
        Location(spark, f"{folder}/shop_sales.parquet").size()
        // _SALES_BYTES_PER_BUCKET
    )
    buckets = min(
        max(estimated_buckets, spark.sparkContext.defaultParallelism), _MAX_BUCKETS
    )
    source = Tables.from_folder(spark, folder)
    output = create_scratch_folder(spark, "snapshot-reports")
    snapshot = extract_snapshot(
        source, f"{output}/snapshots", ALL_WEEKS.end, buckets=buckets
    )
    return control_totals(
        publish_reports(snapshot, f"{output}/reports", REPORT_WEEK, REPORT_WEEK.end),
        REPORT_WEEK.end,
    )
