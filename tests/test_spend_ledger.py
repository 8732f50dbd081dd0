"""Tests that the incremental tenant report (ledger plus recent sales) matches a full recompute."""

from datetime import date

import pytest

from footfall import Correction, Period, Rules, Tables
from footfall.jobs.publishing import REPORTS, publish_weekly_reports
from footfall.jobs.spend_ledger import SETTLED_SPEND, update_ledger, open_ledger
from footfall.plain_sql import build_sql
from footfall.plans.tenant_report import shop_period_metrics, tenant_report
from footfall.presets import REPORT_WEEK
from footfall.sinks.store import Store
from footfall.sources.schemas import SchemaError
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_same_rows, collect_rows, fetch_sql_rows
from tests.support.failures import stopped_at_commit
from tests.support.plans import collect_plan_metric
from tests.support.tables import at, append_table_file, write_tables

PREVIOUS_WEEK = Period.ending(REPORT_WEEK.start)


def make_sale(sales_id, sold_at, posted_at, shop=10, member_id=1):
    return sales_id, shop, member_id, sold_at, 5, 5, posted_at


def test_incremental_reports_match_full_recompute_after_freezes(
    spark, make_tables, tmp_path
):
    rows = generate_edge_case_tables()
    output_dir = str(tmp_path / "reports")
    stores = {
        name: Store(spark, str(tmp_path / name)) for name in ("register", "ledger")
    }
    initial_sales = [
        row
        for row in rows["shop_sales"]
        if not row[6] or row[6] < at(str(PREVIOUS_WEEK.end))
    ]
    publish_weekly_reports(
        make_tables(**rows | {"shop_sales": initial_sales}),
        output_dir,
        PREVIOUS_WEEK.end,
        **stores
    )

    watermark = at(str(open_ledger(stores["ledger"]).until))
    recent_sales = [
        row
        for row in rows["shop_sales"]
        if not row[3] or max(row[3], row[6] or row[3]) >= watermark
    ]
    assert len(recent_sales) < len(rows["shop_sales"]) and any(
        row[3] and row[3] < watermark for row in recent_sales
    )
    rows["members"] = [
        (member_id, source, member_id % 3, created_at)
        for member_id, source, _, created_at in rows["members"]
    ]
    reports = publish_weekly_reports(
        make_tables(**rows | {"shop_sales": recent_sales}),
        output_dir,
        REPORT_WEEK.end,
        **stores
    )
    full_history_dir = write_tables(tmp_path / "whole", rows)
    for name in REPORTS:
        assert_same_rows(
            reports[name], fetch_sql_rows(full_history_dir, build_sql(name))
        )


@pytest.mark.parametrize(("just_after", "max_parts"), [(False, 1), (True, 8)])
def test_sales_count_once_despite_retries_duplicates_late_data_and_source_lag(
    make_tables, store, just_after, max_parts
):
    initial_sales = [
        make_sale(1, "2016-01-01", "2016-01-01"),
        make_sale(2, "2016-01-02", None),
        make_sale(3, "2016-01-20", "2016-01-20"),
    ]
    assert update_ledger(
        make_tables(shop_sales=initial_sales * 2), store, PREVIOUS_WEEK
    ).until == date(2016, 1, 20)
    lagging_sales = [
        make_sale(4, "2016-01-20", "2016-01-20 09:00"),
        make_sale(5, "2016-01-25", None),
    ]
    posted_late = make_sale(6, "2015-06-01", "2016-02-01")
    posted_early = make_sale(7, "2016-02-08", "2016-01-21")
    tables = make_tables(
        shop_sales=[
            *initial_sales,
            *lagging_sales,
            posted_late,
            posted_early,
            make_sale(8, "2016-02-05", "2016-02-05"),
        ]
        * 2
    )
    with stopped_at_commit(just_after=just_after):
        update_ledger(tables, store, REPORT_WEEK, max_parts=max_parts)

    store = Store(store.spark, store.root.path)
    settled = update_ledger(tables, store, REPORT_WEEK, max_parts=max_parts)
    assert (
        len(store.paths(SETTLED_SPEND)) == settled.totals.count() == min(max_parts, 2)
    )
    assert collect_rows(shop_period_metrics(tables, REPORT_WEEK, settled=settled)) == [
        (10, 1, 1, 1, 35, 10, 40, 7, 2, 8)
    ]


def test_later_freeze_keeps_only_settled_spend_in_correction_period(make_tables, store):
    days = ["2015-12-06", "2015-12-07", "2015-12-11", "2015-12-12", "2016-01-01"]
    sales = [
        make_sale(sales_id, day, day, shop=144) for sales_id, day in enumerate(days)
    ]
    settled = update_ledger(
        make_tables(shop_sales=sales, members=[(1, "08", 0)]), store, REPORT_WEEK
    )
    tables_after_freeze = make_tables(shop_sales=[], members=[(1, "08", 1)])
    assert collect_rows(
        shop_period_metrics(tables_after_freeze, REPORT_WEEK, settled=settled)
    ) == [(144, 1, 0, 1, 10, 0, 10, 2, 0, 2)]


def test_settled_sales_are_not_shuffled_again(spark, store, tmp_path):
    folder = write_tables(
        tmp_path,
        {
            "shop_sales": [
                make_sale(sales_id, "2015-05-01", "2015-05-02")
                for sales_id in range(500)
            ]
        },
    )
    append_table_file(
        folder,
        "shop_sales",
        [
            make_sale(500, "2016-02-04", "2016-02-04"),
            make_sale(501, "2015-05-01", "2016-02-08"),
        ],
    )
    tables = Tables.from_folder(spark, folder)
    metrics = shop_period_metrics(
        tables, REPORT_WEEK, settled=update_ledger(tables, store, REPORT_WEEK)
    )
    shuffle_metric = "Exchange hashpartitioning(sales_id", "shuffleRecordsWritten"
    assert collect_plan_metric(
        shop_period_metrics(tables, REPORT_WEEK), *shuffle_metric
    ) == [502]
    assert collect_plan_metric(metrics, *shuffle_metric) == [2]
    assert metrics.first().cum_transactions == 502


def test_ledger_rejects_unsupported_requests(make_tables, store):
    tables = make_tables(
        shop_sales=[
            make_sale(1, "2016-02-01", "2016-02-01"),
            make_sale(2, "2016-02-04", "2016-02-04"),
        ]
    )
    settled = update_ledger(tables, store, REPORT_WEEK)
    with pytest.raises(ValueError, match="settled up to 2016-02-04"):
        update_ledger(tables, store, PREVIOUS_WEEK)
    with pytest.raises(ValueError, match="other correction rules"):
        update_ledger(
            tables,
            store,
            REPORT_WEEK,
            Rules(corrections=[Correction(10, PREVIOUS_WEEK)]),
        )
    with pytest.raises(ValueError, match="not divided by month"):
        tenant_report(tables, REPORT_WEEK, monthly=True, settled=settled)
    with pytest.raises(SchemaError, match="posted_datetime"):
        update_ledger(
            tables.replacing(shop_sales=tables["shop_sales"].drop("posted_datetime")),
            store,
            REPORT_WEEK,
        )
