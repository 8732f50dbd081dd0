"""Tests that streaming results are independent of arrival order, batch sizes and restarts."""

import random
from datetime import timedelta
from functools import partial

import pytest

from footfall import Tables
from footfall.plain_sql import build_sql
from footfall.sinks.store import Store
from footfall.sources.feeds import Feeds
from footfall.streaming import landing, members, points, totals, visits
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.example import example_tables
from tests.support.failures import stopped_at_commit
from tests.support.tables import at, append_table_file, write_tables
from tests.support.watching import partitions_looked_up, count_rows_last_written


def ignore_tables_arg(start_stream):
    return lambda feeds, tables, store: start_stream(feeds, store)


# Job name -> (start function, output dataset, streaming source tables).
STREAMS = {
    "stream_signup_totals": (
        ignore_tables_arg(members.follow_signups),
        members.SIGNUP_TOTALS,
        ["members"],
    ),
    "stream_frozen_list": (
        members.follow_frozen_list,
        members.FROZEN_LIST,
        ["member_changes"],
    ),
    "stream_first_purchases": (
        members.follow_first_purchases,
        members.BUYER_REGISTER,
        ["shop_sales"],
    ),
    "stream_sales_dedup": (
        ignore_tables_arg(landing.follow_sales),
        landing.LANDED_SALES,
        ["shop_sales"],
    ),
    "stream_mall_weekly_sales": (
        totals.follow_mall_weeks,
        totals.MALL_WEEKS,
        ["shop_sales"],
    ),
    "stream_member_visits": (visits.follow_visits, visits.VISITS, ["shop_sales"]),
    "stream_shop_totals_with_freezes": (
        totals.follow_shop_totals,
        totals.SHOP_TOTALS,
        ["shop_sales", "member_changes"],
    ),
    "stream_sales_points_match": (
        ignore_tables_arg(points.follow_points),
        points.MATCHED_PURCHASES,
        ["shop_sales", "point_issues"],
    ),
}


class StreamHarness:
    """Run a streaming job against initially empty feeds, restarting the query on every run."""

    def __init__(self, spark, base_dir, name, rows):
        self.follow, self.dataset, self.streamed = STREAMS[name]
        self.spark = spark
        self.output = str(base_dir / "store")
        self.folder = write_tables(
            base_dir / "tables", rows | dict.fromkeys(self.streamed, [])
        )

    def run(self, **new_rows_by_table):
        for name, rows in new_rows_by_table.items():
            append_table_file(self.folder, name, rows)
        self.store = Store(self.spark, self.output, max_fragments=3)
        query = self.follow(
            Feeds(self.spark, self.folder),
            Tables.from_folder(self.spark, self.folder),
            self.store,
        )
        query.awaitTermination()
        self.rows_read = sum(progress.numInputRows for progress in query.recentProgress)
        return self.store.read(self.dataset).drop(self.dataset.partition_by or "")


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_sql_despite_out_of_order_data_and_commit_failures(
    spark, tmp_path, awkward_folder, name
):
    rows = generate_edge_case_tables()
    job = StreamHarness(spark, tmp_path, name, rows)
    for table in job.streamed:
        random.Random(table).shuffle(rows[table])
    first_batch, second_batch, third_batch = (
        {table: rows[table][i::3] for table in job.streamed} for i in range(3)
    )

    job.run(**first_batch)
    with stopped_at_commit():
        job.run(**second_batch)
    with stopped_at_commit(just_after=True):
        job.run()
    assert_matches_sql(job.run(**third_batch), awkward_folder, build_sql(name))


def test_late_sale_merges_two_visits_across_month_boundary(spark, tmp_path):
    job = StreamHarness(spark, tmp_path, "stream_member_visits", example_tables())
    jan_sale = (1, 10, 1, "2016-01-31 22:30:00", 5, 5)
    feb_sale = (2, 14, 1, "2016-02-01 01:30:00", 7, 7)
    assert job.run(shop_sales=[jan_sale, feb_sale]).count() == 2
    merged = job.run(shop_sales=[(3, 10, 1, "2016-02-01 00:10:00", 1, None), feb_sale])
    assert collect_rows(merged) == [(1, 1, at(jan_sale[3]), at(feb_sale[3]), 3, 12)]


def test_isolated_late_sale_reads_one_partition_and_writes_one_visit(spark, tmp_path):
    job = StreamHarness(spark, tmp_path, "stream_member_visits", example_tables())
    job.run(
        shop_sales=[
            (n, 10, 1, at("2015-01-01 12:00:00") + timedelta(3 * n), 5, 5)
            for n in range(100)
        ]
    )
    with partitions_looked_up() as partitions_read:
        assert (
            job.run(shop_sales=[(100, 10, 1, "2015-02-10 20:00:00", 5, 5)]).count()
            == 101
        )
    assert partitions_read["visits"] == {"2015-02-01"}
    assert count_rows_last_written(job.store, visits.VISITS) == job.rows_read == 1


def test_late_sale_extends_visit_ending_months_later(spark, tmp_path):
    job = StreamHarness(spark, tmp_path, "stream_member_visits", example_tables())
    timestamps = [at("2015-01-20 12:00:00") + timedelta(hours=n) for n in range(1500)]
    job.run(shop_sales=[(n, 10, 1, ts, 1, 1) for n, ts in enumerate(timestamps)])
    earlier_ts = "2015-01-20 11:30:00"
    assert collect_rows(job.run(shop_sales=[(-1, 10, 1, earlier_ts, 1, 1)])) == [
        (1, 1, at(earlier_ts), timestamps[-1], 1501, 1501)
    ]


def test_shop_totals_read_each_batch_once_and_only_affected_member_partitions(
    spark, tmp_path
):
    rows = example_tables() | {
        "members": [(member_id, "08", member_id % 2) for member_id in range(64)]
    }
    job = StreamHarness(spark, tmp_path, "stream_shop_totals_with_freezes", rows)
    job.follow = partial(job.follow, members_per_range=8)
    job.run(
        shop_sales=[
            (member_id, 10, member_id, "2015-01-05", 5, 5) for member_id in range(64)
        ]
    )
    assert len(job.store.partitions(totals.MEMBER_LEDGER)) == 8 and job.rows_read == 64

    unfreeze_event = (1, 17, "U", "08", 0, None, "2016-03-06")
    with partitions_looked_up() as partitions_read:
        result = job.run(
            shop_sales=[(99, 10, 40, "2015-06-01", 7, 7)],
            member_changes=[unfreeze_event],
        )
    assert collect_rows(result) == [(10, 33, 172, 34)]
    assert (
        partitions_read["member_ledger"]
        == partitions_read["member_status"]
        == {"2", "5"}
    )
    assert (
        job.rows_read,
        count_rows_last_written(job.store, totals.MEMBER_LEDGER),
    ) == (2, 1)


def test_grants_match_sale_in_either_arrival_order_across_month_boundary(
    spark, tmp_path
):
    job = StreamHarness(spark, tmp_path, "stream_sales_points_match", example_tables())
    sold_at = "2016-01-31 20:00:00"
    assert (
        job.run(
            point_issues=[
                (1, 2, 10, "2016-02-01 20:00:00"),
                (1, 2, 99, "2016-02-01 20:00:01"),
            ]
        ).count()
        == 0
    )
    assert collect_rows(job.run(shop_sales=[(1, 10, 1, sold_at, 5, 5)])) == [
        (1, 1, at(sold_at), 1, 10, at("2016-02-01 20:00:00"))
    ]
    matched = job.run(point_issues=[(1, 1, 3, "2016-02-01 08:00:00")])
    assert collect_rows(matched) == [
        (1, 1, at(sold_at), 2, 13, at("2016-02-01 08:00:00"))
    ]


@pytest.mark.parametrize(
    "name", ["stream_sales_dedup", "stream_member_visits", "stream_sales_points_match"]
)
def test_stream_handles_min_and_max_sentinel_timestamps(spark, tmp_path, name):
    job = StreamHarness(spark, tmp_path, name, example_tables())
    sales = [
        (1, 10, 1, "0001-01-01 00:00:00", 5, 5),
        (2, 10, 1, "9999-12-31 23:59:59", 5, 5),
    ]
    job.run(shop_sales=sales)
    assert job.run(shop_sales=sales).count() == 2


def test_freeze_retracts_member_sales_and_unfreeze_restores_them(spark, tmp_path):
    job = StreamHarness(
        spark, tmp_path, "stream_shop_totals_with_freezes", example_tables()
    )
    sales = [
        (1, 10, 1, "2015-01-05", 5, 5),
        (2, 11, 1, "2015-06-01", 7, 7),
        (3, 10, None, "2015-06-01", 1, 1),
    ]
    unfrozen_totals = [(10, 1, 6, 2), (11, 1, 7, 1)]
    assert_same_rows(job.run(shop_sales=sales), unfrozen_totals)
    assert_same_rows(
        job.run(member_changes=[(1, 1, "U", "08", 2, None, "2016-03-06")]),
        [(10, 0, 1, 1)],
    )
    assert_same_rows(
        job.run(member_changes=[(2, 1, "U", "08", 0, None, "2016-03-07")]),
        unfrozen_totals,
    )


def test_polling_job_processes_one_new_file_per_batch(spark, tmp_path, store):
    sales = example_tables()["shop_sales"]
    append_table_file(tmp_path, "shop_sales", sales[:4])
    query = landing.follow_sales(
        Feeds(spark, str(tmp_path), files_per_batch=1, poll_every="100 milliseconds"),
        store,
    )
    try:
        query.processAllAvailable()
        assert store.read(landing.LANDED_SALES).count() == 4
        append_table_file(tmp_path, "shop_sales", sales[2:9])
        append_table_file(tmp_path, "shop_sales", sales)
        query.processAllAvailable()
    finally:
        query.stop()
    assert store.notes["batch_id"] == 2
    assert store.read(landing.LANDED_SALES).count() == len(sales)


def test_resuming_stream_with_missing_checkpoint_raises(spark, example_folder, store):
    with store.revise(batch_id=5):
        pass
    with pytest.raises(RuntimeError, match="_progress is missing"):
        landing.follow_sales(Feeds(spark, example_folder), store)
