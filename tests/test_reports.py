"""Check the three reports against hand-calculated values and invariants that hold for any input."""

import logging
from datetime import date, timedelta

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from footfall import Correction, Period, Rules
from footfall.plans.coupons import fully_couponed_sales, non_coupon_sales
from footfall.plans.history import weekly_sales_reports, weekly_shop_metrics
from footfall.plans.mall_report import (
    duplicate_grant_audit,
    sales_report,
    warn_of_duplicate_grants,
)
from footfall.plans.signups import (
    member_report,
    parse_signup_times,
    report_parse_failures,
    source_growth,
)
from footfall.plans.tenant_report import (
    shop_period_metrics,
    tenant_locale_order,
    tenant_report,
)
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.example import example_tables
from tests.support.tables import at

WEEK = Period.ending("2016-02-13")


def collect_by_shop(report):
    return {row.shop_id: row for row in report.collect()}


def test_member_report(example):
    hq = [(1, 2), (0, 2), (1, 3), (0, 3), (0, 3), (0, 3), (0, 3)]
    rh = [(0, 0)] * 6 + [(1, 1)]
    assert collect_rows(member_report(example, WEEK)) == [
        (date(2016, 2, 6 + day), *hq[day], *rh[day], 0, 1, 0, 0, 0, 0, 0, 0)
        for day in range(7)
    ]


def test_member_report_supports_custom_period_and_sources(example):
    report = member_report(
        example, Period.ending("2016-02-08", 2), Rules(source_labels={"01": "web"})
    )
    assert report.columns == ["mydate", "web_member", "web_cum"]
    assert collect_rows(report) == [(date(2016, 2, 6), 0, 0), (date(2016, 2, 7), 1, 1)]


def test_sources_with_only_undated_or_future_signups_have_zero_counts(make_tables):
    tables = make_tables(
        members=[(1, "undated", 0, None), (2, "future", 0, "2017-01-01")]
    )
    day = date(2016, 2, 12)
    assert_same_rows(
        source_growth(tables, Period.ending(WEEK.end, 1)),
        [("undated", day, 0, 0), ("future", day, 0, 0)],
    )


def test_mall_report(example):
    assert collect_rows(sales_report(example, WEEK)) == [
        ("Alpha", 3, 120, 5, 24, 5, 3),
        ("Beta", 0, 0, 0, 0, 0, 1),
        ("Online", 1, 25, 1, 25, 0, 1),
    ]


def test_mall_report_is_empty_with_same_schema_for_week_without_sales(example):
    report = sales_report(example, Period.ending("2016-01-10"))
    assert collect_rows(report) == []
    assert report.dtypes == sales_report(example, WEEK).dtypes


def test_mall_report_shows_zero_for_week_without_points(example):
    report = sales_report(example, Period.ending("2016-01-16"))
    assert collect_rows(report) == [
        ("Alpha", 0, 0, 0, 0, 0, 1),
        ("Beta", 1, 80, 1, 80, 0, 1),
    ]


def test_mall_report_includes_all_shop_ids_when_non_shops_is_empty(example):
    assert (
        sales_report(example, WEEK, Rules(non_shops=[])).first().total_purchase
        == 120 + 999
    )


def test_duplicate_grants_are_audited_and_logged(example, caplog):
    assert collect_rows(duplicate_grant_audit(example, WEEK)) == [(2, 2, 2, 5)]
    with caplog.at_level(logging.WARNING):
        assert warn_of_duplicate_grants(example, WEEK.previous) == 0
        assert warn_of_duplicate_grants(example, WEEK) == 1
    assert caplog.messages == [
        "1 sales have more than one grant of points in [2016-02-06, 2016-02-13)"
    ]


def test_coupon_sales(example):
    assert sorted(
        row.sales_id for row in non_coupon_sales(example, WEEK).collect()
    ) == [2, 3, 4, 8, 9]
    assert [row.sales_id for row in fully_couponed_sales(example, WEEK).collect()] == [
        10
    ]


def test_tenant_report(example):
    labels = (
        "2016-02-01",
        "2016-02-13",
        "2016-02-06",
        "2016-02-13",
        "2016-01-01",
        "2016-02-01",
    )
    assert collect_rows(tenant_report(example, WEEK)) == [
        (
            "Alpha",
            "S10",
            10,
            "Cafe",
            "积分",
            "Food",
            1,
            2,
            2,
            "",
            90,
            60,
            150,
            "",
            1,
            3,
            4,
            "",
            90,
            37.5,
            *labels,
        ),
        (
            "Alpha",
            "S11",
            11,
            "Books",
            "优惠券",
            "0",
            0,
            1,
            1,
            "",
            0,
            60,
            60,
            "",
            0,
            1,
            1,
            "",
            0,
            60,
            *labels,
        ),
        (
            "Alpha",
            "S11",
            11,
            "Books",
            "折扣",
            "0",
            0,
            1,
            1,
            "",
            0,
            60,
            60,
            "",
            0,
            1,
            1,
            "",
            0,
            60,
            *labels,
        ),
        (
            "Beta",
            "S144",
            144,
            "Deli",
            "非合作",
            "Food",
            2,
            0,
            2,
            "",
            280,
            0,
            280,
            "",
            2,
            0,
            2,
            "",
            140,
            140,
            *labels,
        ),
        (
            "Gamma",
            "S13",
            13,
            "Idle",
            "9",
            "Food",
            0,
            0,
            0,
            "",
            0,
            0,
            0,
            "",
            0,
            0,
            0,
            "",
            0,
            0,
            *labels,
        ),
    ]


def test_null_mall_name_sorts_last_and_displays_as_zero(make_tables):
    tables = make_tables(malls=[(1, None, 1), (2, "Beta", 1), (5, "0", 1)])
    report = tenant_report(tables, WEEK)
    assert [(row.mall_name, row.shop_id) for row in report.collect()] == [
        ("0", 13),
        ("Beta", 144),
        ("0", 10),
    ]


def test_corrected_sales_are_counted_even_when_dated_after_period(example):
    deli = collect_by_shop(shop_period_metrics(example, Period.ending("2015-12-01")))[
        144
    ]
    assert (deli.last_amount, deli.current_amount, deli.cum_amount) == (200, 0, 200)


def test_corrections_can_be_overridden_or_disabled(example):
    shops = collect_by_shop(
        shop_period_metrics(
            example,
            WEEK,
            Rules(corrections=[Correction(10, WEEK), Correction(10, WEEK)]),
        )
    )
    assert (shops[10].last_amount, shops[10].current_amount, shops[10].cum_amount) == (
        590,
        60,
        650,
    )
    assert (
        collect_by_shop(shop_period_metrics(example, WEEK, Rules(corrections=[])))[
            144
        ].cum_amount
        == 80
    )


def test_duplicate_row_counts_twice_in_period_but_once_in_cumulative_total(make_tables):
    sales = example_tables()["shop_sales"]
    cafe = collect_by_shop(
        shop_period_metrics(make_tables(shop_sales=[*sales, sales[1]]), WEEK)
    )[10]
    assert (cafe.current_transactions, cafe.cum_transactions) == (4, 4)


def test_parses_signup_times_and_counts_failures(make_tables):
    raw_times = [
        " 2016/2/29T9:5:7 ",
        "20160213",
        "2015-02-29",
        "2016-02-13 10:00:60",
        None,
    ]
    changes = [
        (change_id, 1, "U", "08", 0, raw_time, "2016-03-01")
        for change_id, raw_time in enumerate(raw_times)
    ]
    tables = make_tables(member_changes=changes * 2)
    assert collect_rows(
        parse_signup_times(tables)
        .orderBy("change_id")
        .select("created_datetime", "created_date")
    ) == [
        (at("2016-02-29 09:05:07"), date(2016, 2, 29)),
        (None, date(2016, 2, 13)),
        *[(None, None)] * 3,
    ]
    assert report_parse_failures(tables) == 2


@settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(seed=st.integers(1, 1000), end=st.dates(date(2015, 10, 20), date(2016, 3, 1)))
def test_backfill_matches_single_week_report_and_totals_reconcile(
    make_tables, seed, end
):
    rows = generate_edge_case_tables(seed)
    tables = make_tables(
        **rows | {"shop_sales": list(dict.fromkeys(rows["shop_sales"]))}
    )
    week = Period.ending(end)
    backfill_period = Period.ending(end + timedelta(7), 21)

    def filter_to_week(history_df):
        return history_df.filter(history_df.period_end == end).drop("period_end")

    metrics = shop_period_metrics(tables, week).filter("cum_transactions > 0").collect()
    assert_same_rows(
        filter_to_week(weekly_shop_metrics(tables, backfill_period)), metrics
    )
    assert_same_rows(
        filter_to_week(weekly_sales_reports(tables, backfill_period)),
        sales_report(tables, week),
    )
    for shop in metrics:
        assert shop.cum_amount == shop.last_amount + shop.current_amount
        assert (
            shop.cum_transactions == shop.last_transactions + shop.current_transactions
        )
        purchaser_counts = (shop.last_unique_purchaser, shop.current_unique_purchaser)
        assert (
            max(purchaser_counts) <= shop.cum_unique_purchaser <= sum(purchaser_counts)
        )


def test_malls_sort_by_code_point_unless_locale_is_set(make_tables):
    pinyin_order = [
        " x",
        "9",
        "柏屿",
        "柏屿荻",
        "荻笙",
        "旧檐",
        "芷峤",
        "Quill",
        "Quill\x00",
        "velm",
        "Velm",
        None,
    ]
    tables = make_tables(
        malls=[(mall, name, 1) for mall, name in enumerate([*pinyin_order, "velm"])],
        shops=[(40 - mall, "S", "Shop", mall, 1) for mall in range(13)],
        contract_shops=[(100, 40 - mall) for mall in range(13)],
    )
    shops = [40, 39, 38, 37, 36, 35, 34, 33, 32, 28, 31, 30, 29]
    ranks = [*range(1, 11), 10, 11, 12]
    expected = [
        (shop, pinyin_order[rank - 1], rank, i + 1)
        for i, (shop, rank) in enumerate(zip(shops, ranks))
    ]
    assert collect_rows(tenant_locale_order(tables, "zh")) == expected
    assert [
        row.shop_id for row in tenant_report(tables, WEEK, Rules(locale="zh")).collect()
    ] == shops
    default_order = [row.mall_name for row in tenant_report(tables, WEEK).collect()]
    assert default_order == [*sorted([*pinyin_order[:-1], "velm"]), "0"]
    assert tenant_locale_order(tables, "en").collect()[2].mall_name == "Quill"
    with pytest.raises(ValueError, match="unknown locale 'pinyin'"):
        tenant_locale_order(tables, "pinyin")
