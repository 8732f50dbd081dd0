"""Tests for reading tables from file and JDBC sources."""

from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from footfall import Period, SchemaError, Tables
from footfall.jobs.extract import extract_snapshot, open_snapshot
from footfall.operators.sales import PAID_AMOUNT
from footfall.plans.audits import late_sales_audit
from footfall.plans.rollforward import lifetime_rollforward
from footfall.plans.signups import member_report
from footfall.plans.tenant_report import tenant_report
from footfall.sources.database import SOURCE_TABLE_NAMES, Database
from footfall.sources.feeds import Feeds
from footfall.sources.schemas import REPORT_TABLES, SCHEMAS, enforce_schema
from footfall.sources.splitting import build_partition_predicates
from footfall.streaming.landing import LANDED_SALES, follow_sales
from tests.support.compare import assert_same_rows
from tests.support.failures import stopped_at_commit

DAY = date(2016, 3, 5)

# Dummy credentials; the embedded database accepts any login.
LOGIN = {"user": "analyst", "password": "not-a-real-secret"}


@pytest.fixture(scope="module")
def database(example):
    """Load the example tables into Spark's bundled in-memory Derby, which runs inside the JVM and opens no port."""
    url = "jdbc:derby:memory:programme"
    for name in REPORT_TABLES:
        df = example[name].toDF(*[column.upper() for column in example[name].columns])
        df.write.jdbc(f"{url};create=true", SOURCE_TABLE_NAMES[name], properties=LOGIN)
    return Database(url, LOGIN, connections=3)


def test_missing_column_error_names_table_and_column(example):
    with pytest.raises(SchemaError, match="table shops: column mall_id is missing"):
        enforce_schema(example["shops"].drop("mall_id"), "shops")


@pytest.mark.parametrize(
    "plan",
    [late_sales_audit, lambda tables: lifetime_rollforward(tables, Period.ending(DAY))],
)
def test_plan_requiring_optional_column_raises_when_missing(example, plan):
    with pytest.raises(
        SchemaError, match="table shop_sales: column posted_datetime is missing"
    ):
        plan(
            example.replacing(shop_sales=example["shop_sales"].drop("posted_datetime"))
        )


@pytest.mark.parametrize(
    ("table", "column", "wrong_type"),
    [
        ("members", "member_source", "int"),
        ("members", "status", "bigint"),
        ("members", "created_datetime", "timestamp"),
        ("shop_sales", "sales_settlement_amount", "double"),
        ("shop_sales", "remark", "int"),
    ],
)
def test_incompatible_types_are_rejected(example, table, column, wrong_type):
    with pytest.raises(SchemaError, match=f"table {table}: column {column} is"):
        enforce_schema(
            example[table].withColumn(column, col(column).cast(wrong_type)), table
        )


def test_narrower_types_are_widened_and_extra_columns_kept(example):
    narrow_columns = {
        "shop_id": col("shop_id").cast("smallint"),
        "invoice_original_amount": lit(1).cast("decimal(9,2)"),
    }
    sales = enforce_schema(
        example["shop_sales"]
        .withColumns(narrow_columns)
        .drop("remark")
        .withColumn("till", lit(3)),
        "shop_sales",
    )
    declared_dtypes = [
        (column.name, column.dataType.simpleString())
        for column in SCHEMAS["shop_sales"]
    ]
    assert sales.dtypes == [*declared_dtypes[:-1], ("till", "int")]


@pytest.mark.parametrize(
    "wide_type",
    ["bigint", "decimal(18,2)", "decimal(18,6)", "decimal(38,18)", "decimal(38,0)"],
)
def test_wider_amount_types_are_accepted_when_cast_is_lossless(example, wide_type):
    widened_sales = example["shop_sales"].withColumn(
        PAID_AMOUNT, col(PAID_AMOUNT).cast(wide_type)
    )
    assert (
        enforce_schema(widened_sales, "shop_sales").dtypes
        == example["shop_sales"].dtypes
    )
    assert_same_rows(enforce_schema(widened_sales, "shop_sales"), example["shop_sales"])


@pytest.mark.parametrize(
    "amount",
    ["0.00005BD", "99999999999999.99995BD", "100000000000000.0BD", "-100000000000000L"],
)
def test_table_is_rejected_when_any_amount_cast_is_lossy(example, amount):
    widened_sales = example["shop_sales"].withColumn(
        PAID_AMOUNT, expr(f"CASE sales_id WHEN 7 THEN {amount} END")
    )
    with pytest.raises(
        SchemaError, match=f"table shop_sales: column {PAID_AMOUNT} has 1 values"
    ):
        enforce_schema(widened_sales, "shop_sales")


def test_feed_casts_wider_amounts_and_fails_on_lossy_cast(
    spark, example, tmp_path, store
):
    def append_and_run(sales, amount):
        sales.withColumn(PAID_AMOUNT, amount.cast("decimal(38,18)")).write.parquet(
            f"{tmp_path}/shop_sales.parquet", "append"
        )
        follow_sales(Feeds(spark, str(tmp_path)), store).awaitTermination()

    append_and_run(example["shop_sales"], col(PAID_AMOUNT))
    with pytest.raises(
        Exception, match=f"table shop_sales: column {PAID_AMOUNT} has some values"
    ):
        append_and_run(example["shop_sales"], lit("0.00001"))
    assert_same_rows(store.read(LANDED_SALES).drop("sale_month"), example["shop_sales"])


def test_missing_feed_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="members.parquet"):
        Feeds(spark, str(tmp_path))["members"]


def test_feed_accepts_empty_directory(spark, tmp_path):
    (tmp_path / "members.parquet").mkdir()
    assert Feeds(spark, str(tmp_path))["members"].schema == SCHEMAS["members"]


def test_feed_with_missing_column_is_rejected(spark, example, tmp_path):
    example["members"].drop("status").write.parquet(str(tmp_path / "members.parquet"))
    with pytest.raises(SchemaError, match="table members: column status is missing"):
        Feeds(spark, str(tmp_path))["members"]


def test_plan_requires_only_the_tables_it_reads(spark, example):
    tables = Tables.from_frames(spark, {"members": example["members"]})
    assert member_report(tables, Period.ending("2016-02-13")).count() == 7


def test_large_tables_use_parallel_jdbc_reads(spark, database, example):
    tables = database.tables(spark)
    assert tables["shop_sales"].rdd.getNumPartitions() == 3
    assert_same_rows(tables["shop_sales"], example["shop_sales"])


def test_jdbc_partitions_stay_balanced_with_outlier_ids(spark, database):
    ids_with_outliers = expr(
        f"CASE id WHEN 0 THEN {2**63 - 1} WHEN 1 THEN -{2**62} WHEN 2 THEN NULL ELSE id * id END"
    )
    columns = {"SALES_ID": ids_with_outliers, "MEMBER_ID": col("id"), "POINT": lit(1)}
    grants = spark.range(1200).withColumns(
        columns | {"CREATED_DATETIME": lit("2016-02-06").cast("timestamp_ntz")}
    )
    grants.drop("id").write.jdbc(database.url, "stray_grants", properties=LOGIN)
    actual = Database(
        database.url, LOGIN, {"point_issues": "stray_grants"}, connections=4
    ).tables(spark)["point_issues"]
    assert_same_rows(actual, grants.drop("id"))
    sizes = [size for _, size in actual.groupBy(spark_partition_id()).count().collect()]
    assert sizes == pytest.approx([300] * 4, abs=20)


@pytest.mark.parametrize(
    ("ids", "sizes"),
    [
        ([*range(-400, 400), -(2**63), 2**63 - 1], [200] * 4),
        (
            [10**power + offset for power in range(3, 19) for offset in range(50)],
            [200] * 4,
        ),
        ([*range(200), *[500] * 400, *range(1000, 1200)], [200, 400, 200]),
        ([*[None] * 400, *range(400)], [400, 200, 200]),
        ([7] * 10, []),
        ([None], []),
        ([], []),
    ],
)
def test_partition_predicates_follow_key_distribution_and_match_each_row_once(
    ids, sizes
):
    conn = duckdb.connect().register(
        "grants", pa.table({"id": pa.array(ids, pa.int64())})
    )
    predicates = build_partition_predicates(
        lambda sql: conn.execute(sql).fetchall(), "grants", "id", 4
    )
    actual_sizes = [
        conn.execute(f"SELECT count(*) FROM grants WHERE {predicate}").fetchone()[0]
        for predicate in predicates
    ]
    assert actual_sizes == pytest.approx(sizes, abs=13)
    assert sum(actual_sizes) == (len(ids) if predicates else 0)


def test_database_snapshot_gives_same_report_without_leaking_credentials(
    spark, database, example, tmp_path
):
    snapshot = extract_snapshot(database.tables(spark), str(tmp_path), DAY)
    week = Period.ending("2016-02-13")
    assert_same_rows(tenant_report(snapshot, week), tenant_report(example, week))
    snapshot_bytes = b"".join(
        path.read_bytes() for path in Path(tmp_path).rglob("*") if path.is_file()
    )
    assert LOGIN["password"].encode() not in snapshot_bytes + repr(database).encode()


def test_interrupted_extract_is_incomplete_and_reruns_are_idempotent(
    spark, awkward, tmp_path
):
    output_dir = str(tmp_path)
    table_names = ["shop_sales", "shops"]
    tables = awkward.replacing(
        shops=awkward["shops"].withColumns({"floor.no": lit(2), "revision": lit("b")})
    )
    with stopped_at_commit():
        extract_snapshot(tables, output_dir, DAY, table_names)
    with pytest.raises(FileNotFoundError, match="no complete snapshot"):
        open_snapshot(spark, output_dir, DAY)
    extract_snapshot(tables, output_dir, DAY, table_names)
    snapshot = extract_snapshot(tables, output_dir, DAY, table_names)
    for name in table_names:
        assert snapshot[name].dtypes == tables[name].dtypes
        assert_same_rows(snapshot[name], tables[name])


def test_schema_error_fails_extract_before_any_write(example, tmp_path):
    with pytest.raises(SchemaError, match="table contracts: column status"):
        extract_snapshot(
            example.replacing(contracts=example["contracts"].drop("status")),
            str(tmp_path),
            DAY,
        )
    assert list(tmp_path.iterdir()) == []
