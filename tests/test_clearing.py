"""Tests for FIFO allocation of issued points to redemptions."""

import random
from collections import Counter
from itertools import chain, repeat

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from footfall.operators.queues import with_running_aggregates, allocate_fifo
from footfall.plans.clearing import mall_settlement, points_clearing
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import at, create_df

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_fifo_allocation_matches_unit_by_unit_reference(spark, configure):
    configure(MANY_PARTITIONS_CONF)
    rng = random.Random(0)
    choice = rng.choice

    def generate_transactions(accounts):
        rows = [
            (choice(accounts), time, rng.randint(1, 4), choice([1, 2, None]))
            for time in range(300)
        ]
        return [(accounts[0], None, 3, 1), *rows]

    def expand_to_units(rows, account):
        return chain.from_iterable(
            repeat(label, amount) for key, _, amount, label in rows if key == account
        )

    supply = generate_transactions([0] * 9 + [1, 1, 2, 3])
    demand = generate_transactions([0] * 9 + [1, 2, 2, 4])
    expected = Counter(
        (account, source, use, covered)
        for account in range(5)
        for use, (source, covered) in zip(
            expand_to_units(demand, account),
            chain(
                zip(expand_to_units(supply, account), repeat(True)),
                repeat((None, False)),
            ),
        )
    )
    input_dfs = [
        create_df(
            spark,
            f"account int, time int, amount long, {label} int",
            rng.sample(rows, len(rows)),
        )
        for label, rows in (("source", supply), ("use", demand))
    ]
    allocations = allocate_fifo(*input_dfs, "account", ["time"], "amount").groupBy(
        "account", "source", "use", "covered"
    )
    assert_same_rows(
        allocations.sum("amount"), [(*key, amount) for key, amount in expected.items()]
    )


def test_running_aggregate_distributes_skewed_key_across_partitions(spark, configure):
    configure(MANY_PARTITIONS_CONF)
    totals_df = with_running_aggregates(
        spark.range(8000).selectExpr("0 AS key", "id", "1L AS n"),
        ["key"],
        ["id"],
        F.sum,
        "n",
    )
    rows = collect_rows(totals_df.select("id", "n", spark_partition_id()))
    assert sorted(row[:2] for row in rows) == [(i, i + 1) for i in range(8000)]
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 8000 / 3


def test_points_clearing_and_mall_settlement_match_worked_example(make_tables):
    """Sale 1 is at mall 1, sale 14 at mall 2 and sale 8 at mall 4."""
    point_issues = [
        *[(1, 5, 5, "2016-01-01")] * 2,
        (14, 5, 10, "2016-03-01"),  # Issued after the redemptions it covers
        (
            None,
            5,
            1,
            "2016-03-01",
        ),  # Null sale ID, so it sorts before the other issue with the same timestamp
        (1, 5, -4, "2016-01-10"),  # Sorts before the coupon with the same timestamp
        (1, 5, 99, None),
        (1, None, 99, "2016-01-01"),
    ]
    coupons = [
        (1, 5, 8, "2016-01-10", 8),
        (2, 5, 12, "2016-02-10", None),
        (3, 5, 0, "2016-02-10", 8),
    ]
    tables = make_tables(
        point_issues=point_issues, coupons=[*coupons, (4, 6, 2, "2016-02-10", 1)]
    )
    january = at("2016-01-01").date()
    february = at("2016-02-01").date()
    expected = [
        (january, 1, 4, True, 6),
        (january, None, 4, True, 1),
        (january, 2, 4, True, 1),
    ]
    expected += [
        (february, 2, None, True, 9),
        (february, None, None, False, 3),
        (february, None, 1, False, 2),
    ]
    assert_same_rows(points_clearing(tables), expected)
    assert_same_rows(
        mall_settlement(tables),
        [(january, 1, 6, 0, -6), (january, 2, 1, 0, -1), (january, 4, 0, 7, 7)],
    )
