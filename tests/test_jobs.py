"""Tests that loads, merges and backfills are idempotent, resumable and independent of input batching."""

from datetime import date

import pytest

from footfall import Period
from footfall.jobs.backfills import (
    WEEKLY_SALES_REPORTS,
    backfill_sales_reports,
    backfill_shop_metrics,
)
from footfall.jobs.member_changes import (
    MEMBERS,
    merge_member_changes,
    preload_members,
    update_status_history,
)
from footfall.jobs.sales_fact import COUNTED_SALES, QUARANTINED_SALES, load_sales_facts
from footfall.jobs.shop_totals import apply_load, update_shop_totals
from footfall.jobs.tills import (
    REJECTED_LINES,
    SALES,
    ingest_till_lines,
    merge_till_lines,
    preload_sales,
)
from footfall.plain_sql import build_sql
from footfall.sinks.store import Store
from tests.support.awkward import MALFORMED_LINES, generate_edge_case_tables
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.failures import stopped_at_commit
from tests.support.tables import at, create_df
from tests.support.watching import partitions_looked_up, count_rows_last_written

CUTOFFS = [date(2016, 2, 6), date(2016, 2, 13), date(2016, 2, 20), date.max]


def make_overlapping_batches(spark, table_name):
    """Split a table into three out-of-order batches, where the last duplicates some rows from the first two."""
    rows = generate_edge_case_tables()[table_name]
    return [
        create_df(spark, table_name, batch)
        for batch in (rows[2::3], rows[::3], rows[1::3] + rows[::6] + rows[2::6])
    ]


def test_till_ingest_deduplicates_and_preserves_raw_rejected_lines(
    spark, awkward_folder, store
):
    for batch_df in make_overlapping_batches(spark, "till_lines"):
        ingested_df = ingest_till_lines(batch_df, store)
    assert_matches_sql(ingested_df, awkward_folder, build_sql("till_file_ingest"))
    reasons = (
        ["fields"] * 2
        + ["id"]
        + ["fields"] * 2
        + ["id"] * 4
        + ["time"] * 5
        + ["amount"] * 5
        + ["id"]
    )
    assert_same_rows(
        store.read(REJECTED_LINES).select("raw_line", "reject_reason"),
        zip(MALFORMED_LINES, reasons),
    )


def test_till_merge_is_atomic_and_independent_of_batching(
    spark, awkward, awkward_folder, store
):
    preload_sales(awkward["shop_sales"], store)
    initial_rows = collect_rows(store.read(SALES))
    with stopped_at_commit():
        merge_till_lines(awkward["till_lines"], store)
    store = Store(spark, store.root.path)
    assert_same_rows(store.read(SALES), initial_rows)

    for batch_df in make_overlapping_batches(spark, "till_lines"):
        preload_sales(awkward["shop_sales"], store)
        merged_df = merge_till_lines(batch_df, store)
    assert_matches_sql(merged_df, awkward_folder, build_sql("till_sales_upsert"))
    assert store.read(REJECTED_LINES).count() == len(MALFORMED_LINES)


def test_small_upsert_prunes_partitions_and_writes_only_changed_rows(spark, store):
    sales_df = create_df(
        spark, "shop_sales", [(1024 * n, 10, 1, "2016-01-05", 5, 5) for n in range(64)]
    )
    preload_sales(sales_df, store, ids_per_range=8)
    assert len(store.partitions(SALES)) == 8
    lines_df = create_df(
        spark,
        "till_lines",
        [(1, "2016-03-06", f"{1024 * 20},10,1,2016-01-05 10:00:00,7,7")],
    )
    for n_written in (1, 0):
        with partitions_looked_up() as accessed_partitions:
            merged_df = merge_till_lines(lines_df, store)
        assert (
            accessed_partitions["sales"],
            count_rows_last_written(store, SALES),
        ) == ({"2"}, n_written)
    assert_same_rows(
        merged_df.groupBy("origin").count(), [("kept", 63), ("updated", 1)]
    )


def test_member_merge_is_atomic_and_independent_of_batching(
    spark, awkward, awkward_folder, store
):
    preload_members(awkward["members"], store)
    with stopped_at_commit():
        merge_member_changes(awkward["member_changes"], store)
    store = Store(spark, store.root.path)
    assert_same_rows(
        store.read(MEMBERS).select(*awkward["members"].columns), awkward["members"]
    )

    for batch_df in make_overlapping_batches(spark, "member_changes"):
        merged_df = merge_member_changes(batch_df, store)
    assert_matches_sql(merged_df, awkward_folder, build_sql("member_upsert"))


def test_deleted_member_is_restored_by_newer_insert_but_not_by_stale_update(
    spark, example, store
):
    def apply_change(change_id, change_type, changed_at):
        change_df = create_df(
            spark,
            "member_changes",
            [(change_id, 1, change_type, "05", 0, None, changed_at)],
        )
        return collect_rows(
            merge_member_changes(change_df, store).filter("member_id = 1")
        )

    preload_members(example["members"], store)
    assert apply_change(2, "D", "2016-03-02") == []
    assert apply_change(3, "U", "2016-03-01") == []
    assert apply_change(1, "I", "2016-03-03") == [
        (1, "05", 0, at("2016-01-10 09:00:00"), 1)
    ]


def test_status_history_is_independent_of_batching(spark, awkward_folder, store):
    for batch_df in make_overlapping_batches(spark, "member_changes"):
        history_df = update_status_history(batch_df, store)
    assert_matches_sql(history_df, awkward_folder, build_sql("member_status_history"))


def test_late_changes_split_and_merge_validity_intervals(spark, store):
    def apply_changes(*changes):
        rows = [
            (change_id, 1, "U", "08", status, None, f"2016-01-0{day}")
            for change_id, status, day in changes
        ]
        history_df = update_status_history(
            create_df(spark, "member_changes", rows), store
        ).orderBy("valid_from")
        return [
            (state, start.day, end and end.day)
            for _, state, start, end, _ in collect_rows(history_df)
        ]

    assert apply_changes((1, 0, 1), (2, 0, 5)) == [("active", 1, None)]
    assert apply_changes((3, 2, 3)) == [
        ("active", 1, 3),
        ("frozen", 3, 5),
        ("active", 5, None),
    ]
    assert apply_changes((4, None, 3)) == [("active", 1, None)]


def test_shop_totals_resume_after_failure_without_rereading_old_sales(
    spark, awkward, awkward_folder, store
):
    with stopped_at_commit(3):
        update_shop_totals(awkward, store, CUTOFFS)
    store = Store(spark, store.root.path)
    assert store.notes["loads_done"] == 2

    incremental_tables = awkward.replacing(
        shop_sales=awkward["shop_sales"].filter("posted_datetime >= '2016-02-13'")
    )
    update_shop_totals(incremental_tables, store, CUTOFFS)
    rerun_df = update_shop_totals(awkward, store, CUTOFFS)
    assert_matches_sql(rerun_df, awkward_folder, build_sql("incremental_shop_totals"))
    with pytest.raises(ValueError, match="already applied"):
        update_shop_totals(awkward, store, CUTOFFS[1:])


def test_rejects_out_of_order_load(example, store):
    with pytest.raises(ValueError, match="before load 1"):
        apply_load(example["shop_sales"], example["members"], store, load_no=2)


def test_sales_facts_are_partitioned_by_month_and_overwritten_on_rerun(example, store):
    load_sales_facts(example, store)
    assert store.partitions(COUNTED_SALES) == ["2015-11-01", "2016-01-01", "2016-02-01"]
    assert_same_rows(
        store.read(QUARANTINED_SALES).select("sales_id", "outcome"),
        [
            (5, "frozen"),
            (6, "not_positive"),
            (11, "non_shop"),
            (12, "frozen"),
            (13, "frozen"),
        ],
    )
    facts_df = load_sales_facts(
        example.replacing(shop_sales=example["shop_sales"].filter("sales_id = 2")),
        store,
    )
    assert collect_rows(facts_df) == [
        (2, date(2016, 2, 6), 10, 1, 1, 1, 40, 5, 1, 1, "counted")
    ]


def test_backfill_overwrites_only_requested_weeks_even_when_empty(example, store):
    backfill_sales_reports(example, store, Period.between("2016-01-09", "2016-02-20"))
    assert store.partitions(WEEKLY_SALES_REPORTS) == [
        "2016-01-16",
        "2016-02-13",
        "2016-02-20",
    ]
    updated_tables = example.replacing(
        shop_sales=example["shop_sales"].filter("sales_id <> 7")
    )
    reports_df = backfill_sales_reports(
        updated_tables, store, Period.ending("2016-02-20", 14)
    )
    assert_same_rows(
        reports_df.groupBy("period_end").count(),
        [(date(2016, 1, 16), 2), (date(2016, 2, 13), 3)],
    )


def test_shop_metrics_backfill_is_idempotent(example, store):
    initial_rows = collect_rows(
        backfill_shop_metrics(example, store, Period.ending("2016-02-20", 21))
    )
    assert_same_rows(
        backfill_shop_metrics(example, store, Period.ending("2016-02-13")), initial_rows
    )
