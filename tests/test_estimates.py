"""Tests that estimates and samples stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, when

from footfall import Period, Tables
from footfall.jobs.backfills import BUYER_SKETCHES, update_buyer_estimates
from footfall.plain_sql import build_sql
from footfall.plans.audits import receipt_audit_sample
from footfall.plans.estimates import (
    approx_category_reach,
    approx_heavy_cards,
    approx_ticket_quantiles,
)
from tests.support.compare import assert_same_rows, collect_rows, fetch_sql_rows


@pytest.fixture(params=["awkward_folder", "large_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def tables(spark, folder):
    return Tables.from_folder(spark, folder)


def approx_estimate(exact, scale=None):
    return pytest.approx(exact, abs=max(2, 0.05 * (scale or exact)))


def test_weekly_and_lifetime_buyer_estimates_are_within_tolerance(
    tables, folder, store
):
    weekly_buyers_sql = f"""
        SELECT mall_id, CAST(date_trunc('week', transaction_datetime + INTERVAL 2 DAY) AS DATE) - 2, list(member_id)
        FROM ({build_sql("unfrozen_mall_purchases")}) WHERE member_id IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""
    expected, lifetime_buyers = [], defaultdict(set)
    for mall, week, buyers in fetch_sql_rows(folder, weekly_buyers_sql):
        lifetime_buyers[mall].update(buyers)
        expected.append(
            (
                mall,
                week,
                approx_estimate(len(set(buyers))),
                approx_estimate(len(lifetime_buyers[mall])),
            )
        )
    assert sorted(collect_rows(update_buyer_estimates(tables, store))) == expected


def test_lifetime_buyers_are_estimated_from_stored_sketches(awkward, store):
    expected = collect_rows(update_buyer_estimates(awkward, store))
    recent_tables = awkward.replacing(
        shop_sales=awkward["shop_sales"].filter("transaction_datetime >= '2016-02-06'")
    )
    assert_same_rows(
        update_buyer_estimates(recent_tables, store, Period.ending("2016-02-13")),
        expected,
    )
    with pytest.raises(ValueError, match="Saturday"):
        update_buyer_estimates(recent_tables, store, Period.ending("2016-02-14"))


def test_category_reach_is_within_tolerance(tables, folder):
    category_buyers_sql = f"""
        SELECT category_id, list(member_id)
        FROM ({build_sql("purchases")}) JOIN shops USING (shop_id) JOIN shop_categories USING (category_id)
        WHERE member_id IS NOT NULL GROUP BY 1"""
    buyers = {
        category: set(members)
        for category, members in fetch_sql_rows(folder, category_buyers_sql)
    }
    actual = sorted(collect_rows(approx_category_reach(tables)))
    assert [row[:2] for row in actual] == list(combinations(sorted(buyers), 2))
    for a, b, reach, overlap in actual:
        exact_reach = len(buyers[a] | buyers[b])
        assert reach == approx_estimate(exact_reach)
        assert overlap == approx_estimate(len(buyers[a] & buyers[b]), exact_reach)
        assert 0 <= overlap <= reach


def test_sketch_size_and_error_are_bounded_at_high_cardinality(spark, example, store):
    def make_sales(start_id, end_id, shop, day):
        return spark.range(start_id, end_id).selectExpr(
            f"100 * id + {shop} AS sales_id",
            f"{shop} AS shop_id",
            "id AS member_id",
            f"TIMESTAMP_NTZ '{day}' AS transaction_datetime",
            "5 AS invoice_original_amount",
            "5 AS sales_settlement_amount",
        )

    sales_df = make_sales(1000, 201_000, 10, "2016-02-01").union(
        make_sales(151_000, 301_000, 14, "2016-02-08")
    )
    shops_df = example["shops"].withColumn(
        "category_id", when(col("shop_id") == 10, 1).otherwise(2)
    )
    tables = example.replacing(shop_sales=sales_df, shops=shops_df)
    estimates = sorted(collect_rows(update_buyer_estimates(tables, store)))
    assert [row[2:] for row in estimates] == [
        (approx_estimate(200_000),) * 2,
        (approx_estimate(150_000), approx_estimate(300_000)),
    ]
    assert (
        store.read(BUYER_SKETCHES).agg(F.max(length("sketch"))).first()[0] < 129 * 1024
    )
    assert collect_rows(approx_category_reach(tables)) == [
        (1, 2, approx_estimate(300_000), approx_estimate(50_000, 300_000))
    ]
    tables_with_duplicates = tables.replacing(
        shop_sales=sales_df.union(sales_df).repartition(3)
    )
    assert_same_rows(update_buyer_estimates(tables_with_duplicates, store), estimates)


def test_ticket_quantiles_are_within_rank_error_bound(tables, folder):
    shop_amounts_sql = """
        SELECT shop_id, list(sales_settlement_amount ORDER BY sales_settlement_amount) FROM shop_sales
        WHERE invoice_original_amount > 0 AND shop_id IS NOT NULL AND sales_settlement_amount IS NOT NULL GROUP BY 1"""
    amounts = dict(fetch_sql_rows(folder, shop_amounts_sql))
    actual = collect_rows(approx_ticket_quantiles(tables))
    assert_same_rows(
        [row[:2] for row in actual],
        [(shop, len(values)) for shop, values in amounts.items()],
    )
    for shop, n_rows, *quantiles in actual:
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip([0.5, 0.9, 0.99], quantiles):
            min_rank = bisect_left(amounts[shop], estimate) + 1
            max_rank = bisect_right(amounts[shop], estimate)
            tolerance = 0.005 * n_rows + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * n_rows <= max_rank + tolerance
            )


def test_ticket_quantiles_handle_extreme_amounts(make_tables):
    max_amount = Decimal("99999999999999.9999")
    sales = [
        (n, 10, 1, None, 1, amount)
        for n, amount in enumerate([-max_amount] * 6 + [7] * 3 + [max_amount])
    ]
    assert collect_rows(approx_ticket_quantiles(make_tables(shop_sales=sales))) == [
        (10, 10, -max_amount, 7, max_amount)
    ]


def test_ticket_quantiles_preserve_decimal_precision_between_min_and_max(make_tables):
    median = Decimal("12345678901234.5678")
    maximum = Decimal("22345678901234.5678")
    sales = [
        (n, 10, 1, None, 1, amount)
        for n, amount in enumerate([1, *[median] * 8, maximum])
    ]
    assert collect_rows(approx_ticket_quantiles(make_tables(shop_sales=sales))) == [
        (10, 10, median, median, maximum)
    ]


def test_heavy_hitter_cards_are_detected_within_error_bounds(tables, folder):
    card_counts_sql = """
        SELECT shop_id, member_id, count(*), sum(count(*)) OVER (PARTITION BY shop_id) AS shop_rows FROM shop_sales
        WHERE invoice_original_amount > 0 AND shop_id IS NOT NULL AND member_id IS NOT NULL
        GROUP BY 1, 2 QUALIFY shop_rows >= 50"""
    exact = {
        (shop, member): (card_rows, shop_rows)
        for shop, member, card_rows, shop_rows in fetch_sql_rows(
            folder, card_counts_sql
        )
    }
    actual = {
        (shop, member): counts
        for shop, member, *counts in collect_rows(approx_heavy_cards(tables))
    }
    heavy_hitters = {
        card
        for card, (card_rows, shop_rows) in exact.items()
        if 20 * card_rows >= shop_rows
    }
    assert heavy_hitters and heavy_hitters <= actual.keys()
    for card, (estimate, shop_rows) in actual.items():
        assert shop_rows == exact[card][1] <= 25 * exact[card][0]
        assert abs(estimate - exact[card][0]) <= 0.01 * shop_rows


def test_receipt_sample_is_exactly_sized_deterministic_and_spread_over_time(
    tables, folder
):
    purchases_sql = f"""
        SELECT sales_id, shop_id, sales_settlement_amount FROM ({build_sql("purchases")})
        WHERE shop_id IS NOT NULL ORDER BY transaction_datetime"""
    purchases = fetch_sql_rows(folder, purchases_sql)
    stratum_sizes = Counter(shop for _, shop, _ in purchases)
    sample = collect_rows(receipt_audit_sample(tables))
    weights = {row[:3]: row[3] for row in sample}
    assert weights.keys() <= set(purchases) and len(weights) == len(sample)
    assert Counter(shop for _, shop, _ in weights) == {
        shop: math.ceil(size / 50) for shop, size in stratum_sizes.items()
    }
    assert all(
        weight == stratum_sizes[shop] / math.ceil(stratum_sizes[shop] / 50)
        for (_, shop, _), weight in weights.items()
    )

    cumulative_errors = accumulate(
        weights.get(purchase, 0) - 1 for purchase in purchases
    )
    assert max(map(abs, cumulative_errors)) / len(purchases) <= 3 / math.sqrt(
        len(sample)
    )
    repartitioned_tables = tables.replacing(
        shop_sales=tables["shop_sales"].repartition(5)
    )
    assert_same_rows(receipt_audit_sample(repartitioned_tables), sample)
