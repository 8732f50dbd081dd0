"""Compare the block-wise operators with brute-force results on data that spans many blocks."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import col, month, struct

from footfall.operators import graphs
from footfall.operators.itemsets import find_frequent_itemsets
from footfall.operators.pairs import count_common_owners
from footfall.operators.sequences import as_of, trailing_counts, with_previous_event
from footfall.operators.series import MONTHLY, explode_date_range, fill_gaps
from footfall.plain_sql import build_sql
from footfall.plans.affinity import shop_flow_rank_query
from tests.support.compare import assert_same_rows, collect_rows, fetch_sql_rows
from tests.support.tables import create_df


@pytest.fixture
def chance():
    return random.Random(3)


def random_timestamp(rng):
    """Return a timestamp in the three days around a DST transition, on a quarter hour or a microsecond before it."""
    offset = timedelta(
        minutes=15 * rng.randrange(288), microseconds=rng.choice([0, 0, -1])
    )
    return datetime(2015, 10, 17) + offset


def test_fill_gaps_extends_to_given_bounds(spark):
    rows = [(None, date(2016, 1, 1), 4), (None, date(2016, 3, 1), 6)]
    series_df = create_df(spark, "key string, month date, n long", rows)
    filled_df = fill_gaps(
        series_df,
        ["key"],
        "month",
        MONTHLY,
        first=date(2015, 12, 1),
        last=date(2016, 4, 1),
    )
    assert_same_rows(
        filled_df.select(month("month"), "n"), [(12, 0), (1, 4), (2, 0), (3, 6), (4, 0)]
    )


def test_date_range_is_empty_for_reversed_bounds(spark):
    assert (
        spark.range(1)
        .select(explode_date_range(date(2016, 2, 2), date(2016, 2, 1)))
        .count()
        == 0
    )


def test_previous_event_is_found_across_timestamps_and_id_blocks(spark, chance):
    timestamps = [random_timestamp(chance) for _ in range(6)]
    ids = chance.sample(range(-300_000, 300_000), 800)
    events = [
        (chance.choice([1, 1, 2]), chance.choice(timestamps), event_id)
        for event_id in ids
    ]
    sorted_events = sorted(events)
    expected = [
        (*event, previous[2] if previous and previous[0] == event[0] else None)
        for previous, event in zip([None, *sorted_events], sorted_events)
    ]
    df = create_df(spark, "key long, time timestamp_ntz, id long", events)
    assert_same_rows(
        with_previous_event(df, ["key"], "time", "id", col("id"), "previous"), expected
    )


@pytest.mark.parametrize("span", [timedelta(hours=1), timedelta(hours=9)])
def test_trailing_counts_include_events_from_previous_time_bucket(spark, chance, span):
    events = [(chance.choice([1, 1, 2]), random_timestamp(chance)) for _ in range(600)]
    expected = [
        (key, end, sum(k == key and end - span < t <= end for k, t in events))
        for key, end in set(events)
    ]
    df = create_df(spark, "key long, time timestamp_ntz", events)
    assert_same_rows(trailing_counts(df, ["key"], "time", span, "n"), expected)


def test_as_of_join_finds_latest_version_with_unbounded_lookback(spark, chance):
    events = [
        (chance.choice([1, 1, 2, 3, None]), random_timestamp(chance))
        for _ in range(400)
    ] + [(1, None)]
    versions = [
        (chance.choice([1] * 30 + [2]), random_timestamp(chance), number)
        for number in range(100)
    ]

    def get_latest_version(key, time):
        candidates = [
            (ts, number)
            for k, ts, number in versions
            if k == key and time and ts <= time
        ]
        return max(candidates, default=(None, None))[1]

    versions_df = create_df(
        spark, "key long, time timestamp_ntz, number long", versions
    )
    joined_df = as_of(
        create_df(spark, "key long, time timestamp_ntz", events),
        versions_df.withColumn("version", struct("time", "number")),
        "key",
        "time",
        "version",
    )
    assert_same_rows(
        joined_df.select("key", "time", "version.number"),
        [(*event, get_latest_version(*event)) for event in events],
    )


def test_common_owners_are_counted_once_across_row_and_item_blocks(spark, chance):
    items_by_owner = {
        owner: {
            item: datetime(2016, 1, chance.randrange(1, 4))
            for item in chance.sample(range(-5, 25), size)
        }
        for owner, size in enumerate([30, *chance.choices([1, 1, 2, 3], k=50_000)])
    }
    pair_counts, a_first_counts = Counter(), Counter()
    for items in items_by_owner.values():
        for a, b in combinations(sorted(items), 2):
            pair_counts[a, b] += 1
            a_first_counts[a, b] += items[a] < items[b]
    rows = [
        (owner, item, ts)
        for owner, items in items_by_owner.items()
        for item, ts in items.items()
    ]
    df = create_df(spark, "who long, what long, since timestamp_ntz", rows)
    for block_sizes in ({}, {"rows_per_slab": 8000, "items_per_tile": 8}):
        counts_df = count_common_owners(df, "who", "what", "since", **block_sizes)
        assert_same_rows(
            counts_df,
            [(*pair, pair_counts[pair], a_first_counts[pair]) for pair in pair_counts],
        )


def test_pairs_exclude_items_below_min_owner_count(spark):
    rows = [(owner, item) for owner in (1, 2, 3) for item in (10, 11)] + [
        (1, rare_item) for rare_item in range(100, 5000)
    ]
    df = create_df(
        spark, "who long, what long", [*rows, (2, 100), (3, 12), (4, 12), (5, 12)]
    )
    assert collect_rows(count_common_owners(df, "who", "what", at_least=3)) == [
        (10, 11, 3)
    ]


def test_finds_frequent_itemsets_of_every_size(spark, chance):
    baskets = [
        sorted({*chance.sample(range(-2, 12), chance.randrange(1, 5)), 10})
        for _ in range(200)
    ]
    baskets += [list(range(3, 9))] * 4 + [list(range(-2, 12))]
    counts = Counter(
        subset
        for items in baskets
        for size in range(2, 15)
        for subset in combinations(items, size)
    )
    itemsets_df = find_frequent_itemsets(
        create_df(spark, "basket long, items array<long>", list(enumerate(baskets))),
        needed=5,
    )
    assert_same_rows(
        itemsets_df,
        [(list(subset), count) for subset, count in counts.items() if count >= 5],
    )


def test_connected_components_spanning_partitions_converge_in_few_iterations(
    spark, configure, chance, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    chain = list(range(3000))
    star = list(range(-500, 0))
    tree = chance.sample(range(2**62, 2**62 + 10**6), 300)
    components = [chain, star, tree, [10**6], [10**6 + 1, 10**6 + 2]]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[250]) for leaf in star),
        *((node, chance.choice(tree[:i])) for i, node in enumerate(tree) if i),
        (10**6, 10**6),
        *[(10**6 + 2, 10**6 + 1)] * 3,
    ]
    passes_spy = Mock(wraps=graphs.Passes())
    monkeypatch.setattr(graphs, "Passes", lambda: passes_spy)

    nodes_by_component = defaultdict(list)
    labels = graphs.connected_components(
        create_df(spark, "a long, b long", edges), edges_per_task=50
    )
    for node, component in collect_rows(labels):
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, components)
    )
    assert all(label in nodes for label, nodes in nodes_by_component.items())
    assert 2 < passes_spy.store.call_count < 20


def solve_page_rank(nodes, edges, damping=0.85):
    node_index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[node_index[target], node_index[source]] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
            ),
        )
    )


def test_page_rank_converges_across_partitions(spark, chance, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    nodes = list(range(-10, 30))
    edges = [
        (a, b, chance.randrange(1, 9))
        for a in nodes[:30]
        for b in chance.sample(nodes[:35], 3)
        if a != b
    ]
    scores = graphs.page_rank(
        create_df(spark, "id long", [(node,) for node in nodes]),
        create_df(spark, "source long, target long, weight long", edges),
    )
    assert dict(collect_rows(scores)) == pytest.approx(
        solve_page_rank(nodes, edges), abs=1e-11
    )


@pytest.mark.parametrize("tables", ["awkward_folder", "sample_folder"])
def test_shop_flow_rank_matches_exact_page_rank(spark, request, tables):
    folder = request.getfixturevalue(tables)
    shops = [shop for (shop,) in fetch_sql_rows(folder, "SELECT shop_id FROM shops")]
    moves = fetch_sql_rows(folder, build_sql("shop_moves"))
    moves_in, moves_out = Counter(), Counter()
    for source, target, weight in moves:
        moves_out[source] += weight
        moves_in[target] += weight
    scores = solve_page_rank(shops, moves)
    expected = [(shop, moves_in[shop], moves_out[shop], scores[shop]) for shop in shops]
    assert_same_rows(shop_flow_rank_query(spark, folder), expected)
