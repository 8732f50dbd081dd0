"""Tests for weekly close and member erasure, multi-table jobs that must recover from interruption."""

from datetime import date, timedelta

import pytest

from footfall import Tables
from footfall.jobs import erasure
from footfall.jobs.buyer_register import follow_sales
from footfall.jobs.closing import (
    SHOP_LIFETIME_BUYERS_SQL,
    amended_lifetime_buyers_query,
    close_week,
    merge_feeds,
    weekly_close_query,
)
from footfall.jobs.publishing import control_totals
from footfall.plain_sql import build_sql
from footfall.sinks.archive import Archive, Shelf
from footfall.sinks.store import Dataset, Store
from footfall.sources.progress import FeedProgress
from tests.support.compare import assert_same_rows, connect_duckdb, collect_rows
from tests.support.failures import stopped_at_commit
from tests.support.plans import collect_plan_metric
from tests.support.tables import append_table_file, write_tables

FIRST = date(2016, 3, 12)
SECOND = date(2016, 3, 19)


def run_merge_sql(source_dir, run_date):
    """Return a DuckDB connection with the sales and member upserts applied as of the run date."""
    conn = connect_duckdb(source_dir)
    for table, query in [
        (
            "till_lines",
            f"SELECT * FROM till_lines WHERE received_datetime < '{run_date}'",
        ),
        (
            "member_changes",
            f"SELECT * FROM member_changes WHERE changed_datetime < '{run_date}'",
        ),
        ("shop_sales", build_sql("till_sales_upsert")),
        ("members", build_sql("member_upsert")),
    ]:
        conn.execute(
            f"CREATE TABLE next AS {query}; DROP VIEW {table}; ALTER TABLE next RENAME TO {table}"
        )
    return conn


def run_totals_sql(source_dir, run_date):
    """Run the weekly report bundle SQL on the merged tables for the week ending at the run date."""
    conn = run_merge_sql(source_dir, run_date)
    bundle_sql = build_sql("weekly_report_bundle").replace("2016-02-13", str(run_date))
    return conn.execute(
        bundle_sql.replace("2016-02-06", str(run_date - timedelta(7)))
    ).fetchall()


def test_consecutive_closes_report_data_as_of_each_run_date(spark, sample_folder):
    expected = run_totals_sql(sample_folder, FIRST) + run_totals_sql(
        sample_folder, SECOND
    )
    assert len(expected) == 52
    assert_same_rows(weekly_close_query(spark, sample_folder), expected)


def test_incremental_lifetime_buyers_match_count_over_merged_sales(
    spark, sample_folder
):
    expected = [
        row
        for end in (FIRST, SECOND)
        for row in run_merge_sql(sample_folder, end)
        .execute(SHOP_LIFETIME_BUYERS_SQL, {"end": end})
        .fetchall()
    ]
    assert expected
    assert_same_rows(amended_lifetime_buyers_query(spark, sample_folder), expected)


def test_close_with_register_matches_reference_totals(
    spark, awkward, awkward_folder, store, tmp_path
):
    output_dir = str(tmp_path / "closes")
    merge_feeds(awkward, output_dir, FIRST)
    follow_sales(Store(spark, f"{output_dir}/sales"), store, FIRST)
    reports = close_week(awkward, output_dir, SECOND, register=store)
    assert store.notes["sold_before"] == str(SECOND)
    assert_same_rows(
        control_totals(reports, SECOND), run_totals_sql(awkward_folder, SECOND)
    )


def test_interrupted_close_publishes_nothing_and_resumes(
    spark, awkward, awkward_folder, tmp_path
):
    output_dir = str(tmp_path)
    with stopped_at_commit(4):
        close_week(awkward, output_dir, SECOND)
    assert Archive(spark, f"{output_dir}/reports").dates() == []
    with pytest.raises(ValueError, match="moved on"):
        close_week(awkward, output_dir, FIRST)
    assert_same_rows(
        control_totals(close_week(awkward, output_dir, SECOND), SECOND),
        run_totals_sql(awkward_folder, SECOND),
    )


def test_close_skips_processed_data_but_reads_late_rows_in_new_files(spark, tmp_path):
    def make_line(line_id, received_at):
        return line_id, received_at, f"{line_id},10,1,2016-03-06 10:00:00,5,5"

    source_dir = write_tables(tmp_path, {"till_lines": [make_line(1, "2016-03-06")]})
    output_dir = str(tmp_path / "closes")
    append_table_file(
        source_dir,
        "till_lines",
        [
            make_line(2, "2016-03-11"),
            make_line(3, "2016-03-12"),
            make_line(4, "2016-03-19"),
        ],
    )
    append_table_file(
        source_dir, "member_changes", [(1, 8, "I", "08", 0, None, "2016-03-07")]
    )
    merge_feeds(Tables.from_folder(spark, source_dir), output_dir, FIRST)

    append_table_file(source_dir, "till_lines", [make_line(5, "2016-03-05")])
    tables = Tables.from_folder(spark, source_dir)
    for feed, store_name, n_scanned, expected_ids in [
        ("till_lines", "sales", 4, [3, 5]),
        ("member_changes", "members", 0, []),
    ]:
        batch_df, _ = FeedProgress(
            **Store(spark, f"{output_dir}/{store_name}").notes["feed"]
        ).next_rows(tables, feed, SECOND)
        assert collect_plan_metric(batch_df, "FileScan", "numOutputRows") == [n_scanned]
        assert sorted(row[0] for row in collect_rows(batch_df)) == expected_ids
    merged_tables = merge_feeds(tables, output_dir, SECOND)
    assert sorted(row[0] for row in collect_rows(merged_tables["shop_sales"])) == [
        1,
        2,
        3,
        5,
    ]
    assert merged_tables["members"].count() == 1


@pytest.fixture
def with_deletions(make_tables):
    """Return tables where member 1 is deleted and member 2 is deleted and then reinserted."""
    changes = [
        (*change, None, None, None, "2016-03-06")
        for change in [(1, 1, "D"), (2, 2, "D"), (3, 2, "I")]
    ]
    sales = [
        (n, 10, member, "2016-01-05", 5, 5, None, "a note")
        for n, member in [(1, 1), (1, 1), (2, 2), (3, None)]
    ]
    return make_tables(member_changes=changes, shop_sales=sales)


def test_erasure_retains_sales_and_nullifies_member_id_and_remark(
    spark, with_deletions, tmp_path
):
    output_store = Shelf(spark, str(tmp_path))
    assert ("shop_sales", 4, 1, 3, 0, 2) in collect_rows(
        erasure.erase_members(with_deletions, output_store)
    )
    sales_df = output_store.read(Dataset("shop_sales"))
    source_df = with_deletions["shop_sales"]
    assert sales_df.dtypes == source_df.dtypes
    assert_same_rows(
        sales_df.drop("member_id", "remark"), source_df.drop("member_id", "remark")
    )
    expected = [(1, None, None), (1, None, None), (2, 2, "a note"), (3, None, "a note")]
    assert_same_rows(sales_df.select("sales_id", "member_id", "remark"), expected)


def test_output_referencing_erased_member_is_not_published(
    spark, with_deletions, tmp_path, monkeypatch
):
    monkeypatch.setitem(erasure.COLUMNS_TO_NULLIFY, "coupons", ())
    with pytest.raises(RuntimeError, match="still in the copies"):
        erasure.erase_members(with_deletions, Shelf(spark, str(tmp_path)))
    assert [path.name for path in tmp_path.iterdir()] == ["_files"] and not Shelf(
        spark, str(tmp_path)
    ).revision


def test_reports_old_revisions_referencing_erased_member(
    spark, example, with_deletions, tmp_path, caplog
):
    output_store = Shelf(spark, str(tmp_path))
    erasure.erase_members(example, output_store)
    assert erasure.find_copies_to_expire(output_store) == []
    with stopped_at_commit():
        erasure.erase_members(example, output_store)
    for _ in range(2):
        erasure.erase_members(with_deletions, output_store)
    stale_paths = [f"{tmp_path}/_files/revision={revision}" for revision in (1, 2)]
    assert erasure.find_copies_to_expire(Shelf(spark, str(tmp_path))) == stale_paths
    assert caplog.messages[-1].endswith(", ".join(stale_paths))
