"""Test conversation repair against a reference search. All chat turns are synthetic."""

import random
from itertools import product

import pytest
from pyspark.sql.functions import spark_partition_id

from footfall.llm.conversation_repair import (
    EditCosts,
    compute_repair_edits,
    build_repair_report,
    apply_repair_edits,
)
from footfall.llm.survivors import Transition, SurvivorPaths
from tests.llm.corpora import EDGE_CASE_TEXTS, create_df, with_clashing_columns
from tests.llm.repairs import (
    find_min_cost_repair,
    get_sorted_turns,
    build_expected_report,
)
from tests.support.compare import assert_same_rows, collect_rows

COLUMNS = "conv_id long, turn long, role string, text string"
ROLES = ["system", "user", "assistant", "tool"]


@pytest.mark.parametrize("seed", range(20))
def test_decoder_finds_lexicographically_first_min_cost_path(seed):
    rng = random.Random(seed)
    steps = [
        {
            state: [
                Transition(rng.choice(targets), rng.randrange(2), label)
                for label in range(3)
            ]
            for state in "xyz"
        }
        for targets in ["xyz"] * 6 + ["$"]
    ]

    def compute_path_cost(labels):
        state, total = "x", 0
        for step, label in zip(steps, labels):
            state, total = step[state][label].target, total + step[state][label].cost
        return total

    decoder = SurvivorPaths("x")
    actual = tuple(
        transition.label for step in steps for transition in decoder.advance(step)
    )
    assert actual == min(product(range(3), repeat=len(steps)), key=compute_path_cost)


def test_decoder_emits_transitions_once_survivor_paths_converge():
    decoder = SurvivorPaths("x")
    diverging = {
        "x": [Transition("x", 0, "stay"), Transition("y", 0, "cross")],
        "y": [Transition("y", -1, "stay")],
    }
    converging = {
        state: [Transition("x", 0, "to x"), Transition("y", 1, "to y")]
        for state in "xy"
    }
    assert [len(decoder.advance(diverging)) for _ in range(50)] == [0] * 50
    assert [len(decoder.advance(converging)) for _ in range(50)] == [50] + [1] * 49
    assert [len(transitions) for *_, transitions in decoder.unresolved()] == [1, 1]


@pytest.mark.parametrize("block_rows", [10_000, 3])
def test_repair_matches_reference_for_short_patterns_and_edge_cases(
    spark, configure, block_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    turn_templates = [*product(ROLES, ("{}.", "{}")), ("user", " ")]
    patterns = [
        pattern
        for length in (1, 2, 3)
        for pattern in product(turn_templates, repeat=length)
    ]
    rows = [
        (n, i, role, text.format(i))
        for n, turns in enumerate(patterns)
        for i, (role, text) in enumerate(turns)
    ]
    pick = random.Random(0).choice
    texts = [
        *EDGE_CASE_TEXTS,
        "Yes.",
        "Why? \n",
        "no.\x85",
        "long " * 50_000 + "!",
        *(f"Line {n}." for n in range(60)),
    ]
    roles = [*ROLES, *ROLES[1:3] * 3, None, "", "User", "usr"]
    rows += [
        (
            pick([None, *range(-25, 0)]),
            pick([None, *range(-2, 40)]),
            pick(roles),
            pick(texts),
        )
        for _ in range(500)
    ]
    rows += [*rows[-40:], *((-99, i, "user", f"{i}.") for i in range(201))]

    conversations = with_clashing_columns(
        create_df(spark, rows, COLUMNS), "place", "fault", "edit", "count"
    )
    edits = compute_repair_edits(conversations, block_rows=block_rows)
    turns_by_id = {
        conv_id: get_sorted_turns(rows, conv_id) for conv_id in {row[0] for row in rows}
    }
    assert_same_rows(
        build_repair_report(edits),
        [
            (conv_id, *build_expected_report(turns))
            for conv_id, turns in turns_by_id.items()
        ],
    )
    expected = [
        (key, i, *turn)
        for key, turns in turns_by_id.items()
        for i, turn in enumerate(find_min_cost_repair(turns)[2])
    ]
    assert_same_rows(apply_repair_edits(edits), expected)


def test_large_conversation_is_partitioned_even_when_last_row_determines_second_edit(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(40_001).selectExpr(
        "7 AS conv_id", "null::long AS turn", "'user' AS role", "id || '.' AS text"
    )
    edits = compute_repair_edits(df, block_rows=500)
    assert (
        max(count for _, count in edits.groupBy(spark_partition_id()).count().collect())
        < 40_000 / 3
    )
    assert collect_rows(build_repair_report(edits).select("cost", "audit")) == [
        (60_003, "KI" + "KR" * 20_000)
    ]


def test_custom_edit_costs_change_repair(spark):
    df = create_df(spark, [(1, 0, "user", "One."), (1, 1, "user", "Two.")], COLUMNS)
    assert (
        build_repair_report(compute_repair_edits(df, EditCosts(insert=1))).first().audit
        == "KIKI"
    )
    with pytest.raises(ValueError):
        EditCosts(insert=0)


def test_empty_input_returns_empty_report(spark):
    assert (
        build_repair_report(compute_repair_edits(create_df(spark, [], COLUMNS))).count()
        == 0
    )
