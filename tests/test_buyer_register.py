"""Tests that lifetime buyer counts from stored bitmaps match a distinct count over all sales."""

import random
from datetime import date
from itertools import count

import pytest

from footfall import Period
from footfall.jobs.buyer_register import (
    update_register,
    follow_sales,
    update_buyer_register,
)
from footfall.jobs.publishing import publish_weekly_reports
from footfall.jobs.tills import (
    SALES,
    merge_till_lines,
    preload_sales,
    sale_changes_since,
)
from footfall.operators.bitmaps import (
    build_bitmaps,
    count_ids_excluding,
    subtract_bitmaps,
)
from footfall.plain_sql import build_sql
from footfall.plans.buyers import shop_buyers
from footfall.plans.mall_report import sales_report
from footfall.presets import REPORT_WEEK
from footfall.sinks.store import Store
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_same_rows, collect_rows, fetch_sql_rows
from tests.support.failures import stopped_at_commit
from tests.support.tables import at, create_df, write_tables


def test_bitmap_union_and_exclusion_match_set_semantics(spark):
    rng = random.Random(0)
    ids = [
        *range(-3, 4),
        *(sign * (32768 + offset) for sign in (-1, 1) for offset in (-1, 0, 1)),
        -(2**63),
        2**63 - 1,
    ]
    ids += [rng.randrange(-(2**62), 2**62) for _ in range(30)] + [
        *range(6 * 10**12, 6 * 10**12 + 100_000, 97)
    ]
    rows = [(rng.randrange(3), rng.randrange(4), value) for value in ids * 3] + [
        (0, 0, None),
        (9, 0, None),
    ]
    excluded_ids = rng.sample(ids, 400)
    bitmaps_df = build_bitmaps(
        create_df(spark, "mall int, shop int, id long", rows), ["mall", "shop"], "id"
    )
    mask_df = build_bitmaps(
        create_df(
            spark, "id long", [(value,) for value in [*excluded_ids, None, 12345]]
        ),
        [],
        "id",
    )
    expected = [
        (mall, len({row[2] for row in rows if row[0] == mall} - {None, *excluded_ids}))
        for mall in (0, 1, 2, 9)
    ]
    assert_same_rows(
        count_ids_excluding(bitmaps_df, ["mall"], mask_df).groupBy("mall").sum("n_ids"),
        expected,
    )


def test_incremental_update_handles_late_sales_and_status_changes_without_old_sales(
    make_tables, store, tmp_path
):
    rows = generate_edge_case_tables()
    start = at(str(REPORT_WEEK.start))
    old_sales = [
        sale
        for sale in rows["shop_sales"]
        if sale[3] and max(sale[3], sale[6] or sale[3]) < start
    ]
    new_sales = [sale for sale in rows["shop_sales"] if sale not in old_sales]
    assert any(sale[3] and sale[3] < start for sale in new_sales)
    update_register(
        make_tables(**rows | {"shop_sales": old_sales}), store, REPORT_WEEK.start
    )

    rows["members"] = [
        (member, source, member % 3, created_at)
        for member, source, _, created_at in rows["members"]
    ]
    rows["shops"] = [
        (*shop[:3], 2, shop[4]) if shop[0] == 7 else shop for shop in rows["shops"]
    ]
    incremental_tables = make_tables(**rows | {"shop_sales": new_sales})
    with stopped_at_commit(just_after=True):
        update_register(incremental_tables, store, REPORT_WEEK.end)
    store = type(store)(store.spark, store.root.path)
    expected = fetch_sql_rows(
        write_tables(tmp_path, rows), build_sql("mall_lifetime_buyers")
    )
    assert_same_rows(
        update_buyer_register(incremental_tables, store, REPORT_WEEK.end), expected
    )
    with pytest.raises(ValueError, match="moved on to 2016-02-13"):
        update_register(incremental_tables, store, REPORT_WEEK.start)


def test_skips_old_postings_but_includes_late_arrivals_from_lagging_source(
    make_tables, store
):
    def make_sale(member, day):
        return member, 10, member, day, 5, 5, day

    update_register(
        make_tables(shop_sales=[make_sale(1, "2016-02-03")]), store, date(2016, 2, 6)
    )
    # Member 4's sale has a posting timestamp long before the first run, so the incremental read skips it.
    late_tables = make_tables(
        shop_sales=[make_sale(2, "2016-02-04"), make_sale(4, "2016-01-01")]
    )
    assert collect_rows(
        update_buyer_register(late_tables, store, date(2016, 2, 13))
    ) == [(1, 2)]


def test_falls_back_to_full_scan_without_posting_timestamps(example, store):
    sales_df = example["shop_sales"].drop("posted_datetime")
    update_register(
        example.replacing(shop_sales=sales_df.filter("shop_id != 144")),
        store,
        REPORT_WEEK.start,
    )
    assert (2, 1) in collect_rows(
        update_buyer_register(
            example.replacing(shop_sales=sales_df), store, REPORT_WEEK.end
        )
    )


def test_mall_report_with_register_requires_only_current_week_sales(
    example, store, tmp_path
):
    week = Period.ending("2016-02-13")
    update_register(example, store, week.start)
    recent_tables = example.replacing(shop_sales=example.during("shop_sales", week))
    reports = publish_weekly_reports(
        recent_tables, str(tmp_path / "reports"), week.end, register=store
    )
    assert collect_rows(reports["sales_report"]) == collect_rows(
        sales_report(example, week)
    )


def collect_bitmap_blocks(bitmaps_df):
    return {(key, block): bytes(bits) for key, block, bits in bitmaps_df.collect()}


def build_bitmap_blocks(spark, rows):
    return collect_bitmap_blocks(
        build_bitmaps(
            create_df(spark, "shop long, id long", list(rows)), ["shop"], "id"
        )
    )


def test_subtract_bitmaps_matches_set_difference(spark):
    rng = random.Random(1)
    ids = [None, -(2**63), 2**63 - 1, *range(-40, 100), *range(32700, 32800)]
    original = [(shop, value) for shop in (1, 2, None) for value in ids] + [
        (3, 5),
        (4, None),
    ]
    removed = [
        *rng.sample(original[:-2], 300),
        (1, None),
        (2, 2**63 - 1),
        (3, 5),
        (1, 500),
        (9, 1),
    ]
    original_df, removed_df = (
        build_bitmaps(create_df(spark, "shop long, id long", rows), ["shop"], "id")
        for rows in (original, removed)
    )
    assert collect_bitmap_blocks(
        subtract_bitmaps(original_df, ["shop"], removed_df)
    ) == build_bitmap_blocks(spark, set(original) - set(removed))


@pytest.fixture
def stored_sales(spark, tmp_path):
    """Return a store preloaded with sales.

    Sales 1 to 6 belong to members 1 to 6 at shop 10. Member 6 also has sale 7 there, and sale 8 has a null member ID.
    """
    purchases = [
        *((sale_id, 10, sale_id) for sale_id in range(1, 7)),
        (7, 10, 6),
        (8, 11, None),
    ]
    rows = [(*sale, "2016-01-01", 5, 5) for sale in purchases] + [
        (9, 12, 9, "2016-03-08", 5, 5)
    ]
    sales_store = Store(spark, str(tmp_path / "stored-sales"))
    preload_sales(create_df(spark, "shop_sales", rows), sales_store)
    return sales_store


@pytest.fixture
def upload(spark, stored_sales):
    """Return a function that upserts (sale, shop, member, day, invoice) tuples as till lines with increasing IDs."""
    line_ids = count(1)

    def upsert_sales(*sales):
        lines = [
            (next(line_ids), "2016-03-06", "{},{},{},{} 10:00:00,{},5".format(*sale))
            for sale in sales
        ]
        merge_till_lines(create_df(spark, "till_lines", lines), stored_sales)

    return upsert_sales


def test_register_applies_all_change_types_across_multiple_merges(
    spark, stored_sales, upload, store
):
    initial_revision = stored_sales.revision
    old_date = "2016-01-01"
    for _ in range(2):
        follow_sales(stored_sales, store, date(2016, 3, 5))
    shop_change = (1, 20, 1, old_date, 5)
    member_change = (2, 10, 22, old_date, 5)
    refund = (3, 10, 3, old_date, -5)
    date_change = (4, 10, 4, "2016-03-15", 5)
    repeat_buyer_change = (6, 20, 6, old_date, 5)
    member_added = (8, 11, 8, old_date, 5)
    upload(
        shop_change,
        member_change,
        refund,
        date_change,
        repeat_buyer_change,
        member_added,
        (5, 30, 5, old_date, 5),
        (50, 30, 50, old_date, 5),
    )
    upload((5, 10, 5, old_date, 7), (50, 31, 50, old_date, 5))
    changes_df = sale_changes_since(stored_sales, initial_revision).select(
        "sales_id", "before.shop_id", "after.shop_id"
    )
    assert {(1, 10, 20), (5, 10, 10), (50, None, 31)} <= set(
        map(tuple, changes_df.collect())
    )

    with stopped_at_commit():
        follow_sales(stored_sales, store, date(2016, 3, 12))
    store = Store(spark, store.root.path)
    buyers = [(20, 1), (10, 22), (10, 5), (10, 6), (20, 6), (11, 8), (12, 9), (31, 50)]
    assert collect_bitmap_blocks(
        follow_sales(stored_sales, store, date(2016, 3, 12))
    ) == build_bitmap_blocks(spark, buyers)
    assert collect_bitmap_blocks(
        follow_sales(stored_sales, store, date(2016, 3, 19))
    ) == build_bitmap_blocks(spark, [*buyers, (10, 4)])
    with pytest.raises(ValueError, match="moved on to 2016-03-19"):
        follow_sales(stored_sales, store, date(2016, 3, 12))


def test_register_is_rebuilt_when_sales_source_changes(example, stored_sales, store):
    update_register(example, store, REPORT_WEEK.end)
    rebuilt_df = follow_sales(stored_sales, store, date(2016, 3, 12))
    assert collect_bitmap_blocks(rebuilt_df) == collect_bitmap_blocks(
        shop_buyers(stored_sales.read(SALES))
    )
