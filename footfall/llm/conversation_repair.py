"""Minimum-cost repair of conversations into an optional system turn followed by alternating user and assistant turns.

The repair state is the initial of the last role emitted. Each row is one step of an online Viterbi decoder,
which emits rows as soon as their edits are final.

A conversation too long for one task is split into blocks. Every block is first decoded from every start state. The
same decoder then runs over those summaries, one step per block, to resolve the state at each block boundary. Finally,
each block is decoded between its two boundary states, which gives the same result as decoding without splitting.
"""

from __future__ import annotations

import hashlib
import io
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import groupby, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lead,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    replace,
    right,
    row_number,
    rtrim,
    sha2,
    spark_partition_id,
    split,
    struct,
    substr,
    when,
)

from footfall.llm.batches import map_partition_rows, iter_rows
from footfall.llm.survivors import Transition, SurvivorPaths
from footfall.operators.frames import (
    null_safe_semi_join,
    null_safe_anti_join,
    skew_aware_join,
)
from footfall.sinks.scratch import materialize

KEEP, REROLE, DELETE, INSERT = "KRDI"
BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")

_START, _END = "^", "$"
# For each state, the role initials that may follow. Insertions and role changes use the first one.
_ALLOWED_TRANSITIONS = {_START: "us", "s": "u", "u": "a", "a": "u"}
_ACCEPTING_STATES = (_START, "a")
_ROLES = {"u": "user", "a": "assistant"}

_SORT_COLUMNS = ("turn", "role", "text")
_DECODED_COLUMNS = ("conv_id", "place", *_SORT_COLUMNS, "fault")


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit; keeping a row is free. ``truncated`` is added for a truncated row that is not deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "an insertion must cost something, and no edit less than nothing"
            )

    @property
    def by_edit(self) -> dict[str, int]:
        return {KEEP: 0, REROLE: self.rerole, DELETE: self.delete, INSERT: self.insert}


def compute_repair_edits(
    conversations: DataFrame, costs: EditCosts = EditCosts(), block_rows: int = 10_000
) -> DataFrame:
    """Compute the minimum-cost repair of each conversation (``conv_id``, ``turn``, ``role``, ``text``), one row per edit.

    ``edit`` is K (keep), R (change role), D (delete) or I (insert an empty turn), and ``step`` orders the edits.
    Ties go to the lexicographically smallest edit sequence. Each row also has its ``cost``, the input's ``turn``,
    ``old_role`` and ``fault``, and the new ``position``, ``role`` and ``text`` (null if deleted).

    A row's fault is the first that applies: ``blank`` (null, empty or whitespace), ``duplicate`` (role and text seen
    earlier in the conversation), or ``truncated`` (not ending in . ! or ?). Blanks and duplicates, including exact
    duplicate rows, are always deleted. Roles are matched by initial; unknown or missing roles are changed or deleted.

    Rows are ordered by turn, role and text, nulls first. Rows with a null ``conv_id`` form one conversation.
    Texts may be of any length, other columns are ignored, and empty input produces no edits. ``block_rows`` is the
    maximum number of rows decoded per block and does not affect the result.
    """
    if block_rows < 1:
        raise ValueError(f"block_rows must be positive, got {block_rows}")
    rows = conversations.select(
        col("conv_id").cast("long"), col("turn").cast("long"), "role", "text"
    )
    oversized_ids = materialize(
        rows.groupBy("conv_id").count().filter(col("count") > block_rows).drop("count")
    )
    blocks = [_as_single_block(rows)]
    if not oversized_ids.isEmpty():
        split_blocks = _split_into_blocks(
            null_safe_semi_join(rows, oversized_ids), costs, block_rows
        )
        blocks = [
            _as_single_block(null_safe_anti_join(rows, oversized_ids)),
            split_blocks,
        ]
    schema = (
        blocks[0]
        .select(*_DECODED_COLUMNS)
        .schema.add("edits", "string")
        .add("initials", "string")
        .add("position", "long")
    )
    decoded, *rest = (
        block.mapInArrow(partial(_decode, costs=costs), schema) for block in blocks
    )
    return _explode_edits(decoded.union(*rest) if rest else decoded, costs)


def apply_repair_edits(edits: DataFrame) -> DataFrame:
    """Apply the output of ``compute_repair_edits``, renumbering turns from 0. A conversation may lose all its rows."""
    return edits.filter(col("edit") != DELETE).select(
        "conv_id", col("position").alias("turn"), "role", "text"
    )


def build_repair_report(edits: DataFrame) -> DataFrame:
    """Summarize the faults and edits of each conversation in the output of ``compute_repair_edits``.

    ``gaps`` counts the turn numbers missing between the first and last turn, and ``illegal`` counts invalid role
    transitions between adjacent rows. ``audit`` is the edit sequence, and ``repaired_sha256`` is the digest of the
    repaired ``role:text`` lines. Partial digests cannot be merged, so each conversation streams through one task.
    """
    sorted_edits = (
        edits.repartition("conv_id")
        .sortWithinPartitions("conv_id", "step")
        .drop("step", "position")
    )
    count_fields = ", ".join(
        f"{name} long" for name in ("gaps", *FAULTS, "illegal", "cost")
    )
    return map_partition_rows(
        sorted_edits,
        _iter_report_rows,
        f"conv_id long, {count_fields}, audit string, repaired_sha256 string",
    )


def _as_single_block(rows: DataFrame) -> DataFrame:
    """Sort each conversation as one block, with the entry state on its first row and the exit state on its last."""
    is_duplicate = (
        row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
        > 1
    )
    turn_window = Window.partitionBy("conv_id").orderBy(*_SORT_COLUMNS, "seen")
    indexed = (
        rows.repartition("conv_id")
        .withColumn("seen", is_duplicate)
        .withColumn("place", row_number().over(turn_window))
    )
    entry_state = when(col("place") == 1, _START)
    exit_state = when(lead("seen").over(turn_window).isNull(), _END)
    annotated = indexed.withColumns(
        {
            "entry": entry_state,
            "exit": exit_state,
            "position": lit(0),
            "fault": _detect_fault(col("seen")),
        }
    )
    return annotated.sortWithinPartitions("conv_id", *_SORT_COLUMNS, "seen").withColumn(
        "place", col("place").cast("long")
    )


def _split_into_blocks(rows: DataFrame, costs: EditCosts, block_rows: int) -> DataFrame:
    """Like ``_as_single_block``, but split each conversation into blocks of at most ``block_rows`` rows."""
    # The source partition id breaks ties between identical rows. Range partitioning samples, so materialize the row ids.
    keys = ["conv_id", *_SORT_COLUMNS, "origin"]
    sorted_rows = (
        rows.withColumn("origin", spark_partition_id())
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
    )
    dedup_key = struct("conv_id", "role", sha2("text", 256).alias("digest"))
    indexed = materialize(
        sorted_rows.withColumns(
            {"place": monotonically_increasing_id(), "content": dedup_key}
        )
    )
    first_seen = indexed.groupBy("content").agg(F.min("place").alias("first"))
    block_key = struct("conv_id", expr(f"place div {block_rows}").alias("number"))
    flagged = skew_aware_join(indexed, first_seen, "content").withColumn(
        "fault", _detect_fault(col("place") > col("first"))
    )
    flagged = materialize(flagged.select(*_DECODED_COLUMNS, block_key.alias("block")))

    steps = (
        flagged.repartition("block")
        .sortWithinPartitions("block", "place")
        .select("block.*", "role", "fault")
    )
    paths_type = (
        "array<struct<source: string, target: string, cost: long, n_turns: long>>"
    )
    summaries = map_partition_rows(
        steps,
        partial(_summarize_blocks, costs=costs),
        f"conv_id long, number long, crossings {paths_type}",
    )
    summaries = summaries.repartition("conv_id").sortWithinPartitions(
        "conv_id", "number"
    )
    boundary_schema = "block struct<conv_id: long, number: long>, entry string, exit string, position long"
    annotated = flagged.join(
        map_partition_rows(
            summaries, partial(_resolve_block_boundaries, costs=costs), boundary_schema
        ),
        "block",
    )

    block_window = Window.partitionBy("block").orderBy("place")
    neighbours = {
        "entry": lag("place").over(block_window),
        "exit": lead("place").over(block_window),
    }
    annotated = annotated.withColumns(
        {
            name: when(neighbour.isNull(), col(name))
            for name, neighbour in neighbours.items()
        }
    )
    return annotated.sortWithinPartitions("block", "place")


def _detect_fault(is_duplicate: Column) -> Column:
    """Return a row's fault, or null. Trimming makes several copies, so skip it for the many texts ending in . ! or ?."""
    is_terminated = (
        col("text").endswith(".")
        | col("text").endswith("!")
        | col("text").endswith("?")
    )
    trimmed = rtrim(coalesce("text", lit("")), lit(" \t\n\v\f\r"))
    last_char = when(is_terminated, ".").otherwise(right(trimmed, lit(1)))
    return (
        when(last_char == "", BLANK)
        .when(is_duplicate, DUPLICATE)
        .when(~last_char.isin(*".!?"), TRUNCATED)
    )


def _explode_edits(decoded: DataFrame, costs: EditCosts) -> DataFrame:
    """Explode to one row per edit. An input row has up to four: its own, one insertion before it and two after it."""
    edits = decoded.select("*", posexplode(split("edits", "")).alias("at", "edit"))
    edit_idx, edit = col("at"), col("edit")
    is_original = edit != INSERT
    is_retained = edit != DELETE
    initial = substr("initials", edit_idx + 1, lit(1))
    new_role = coalesce(
        *[when(initial == letter, role) for letter, role in _ROLES.items()]
    )
    base_cost = coalesce(
        *[when(edit == letter, cost) for letter, cost in costs.by_edit.items()]
    )
    truncation_penalty = when(
        is_original & is_retained & (col("fault") == TRUNCATED), costs.truncated
    ).otherwise(0)
    return edits.select(
        "conv_id",
        (4 * col("place") + edit_idx).alias("step"),
        "edit",
        (base_cost + truncation_penalty).cast("long").alias("cost"),
        when(is_original, col("turn")).alias("turn"),
        when(is_original, col("role")).alias("old_role"),
        when(is_original, col("fault")).alias("fault"),
        when(
            is_retained,
            col("position") + length(replace(left("edits", edit_idx), lit(DELETE))),
        ).alias("position"),
        when(edit == KEEP, col("role")).when(is_retained, new_role).alias("role"),
        when(~is_original, "").when(is_retained, col("text")).alias("text"),
    )


def _build_transitions(
    initial: str, fault: str | None, leaving: str | None, costs: EditCosts
) -> dict[str, list[Transition]]:
    """Build one row's transitions from each state, restricted to the exit state ``leaving`` if given.

    A transition's label holds its edits and the state after each. Two insertions before a row are never optimal.
    """
    transitions = {state: [] for state in _ALLOWED_TRANSITIONS}
    for source, prefix, row_edit in product(
        transitions, ("", INSERT), DELETE if fault in (BLANK, DUPLICATE) else "DKR"
    ):
        edits = prefix + row_edit
        states = source + _ALLOWED_TRANSITIONS[source][: len(prefix)]
        if row_edit == KEEP and initial not in tuple(_ALLOWED_TRANSITIONS[states[-1]]):
            continue
        states += {
            DELETE: states[-1],
            KEEP: initial,
            REROLE: _ALLOWED_TRANSITIONS[states[-1]][0],
        }[row_edit]
        if leaving == _END:
            edits = edits + INSERT * len(_closing(states[-1]))
            states = states + _closing(states[-1])
        if leaving in (None, _END, states[-1]):
            cost = sum(map(costs.by_edit.get, edits)) + costs.truncated * (
                fault == TRUNCATED and row_edit != DELETE
            )
            transitions[source].append(
                Transition(leaving or states[-1], cost, (edits, states[1:]))
            )
    return {
        state: sorted(outgoing, key=lambda transition: transition.label)
        for state, outgoing in transitions.items()
    }


def _closing(state: str) -> str:
    """Return the role initials of the turns needed to reach an accepting state from ``state``."""
    return (
        ""
        if state in _ACCEPTING_STATES
        else _ALLOWED_TRANSITIONS[state][0] + _closing(_ALLOWED_TRANSITIONS[state][0])
    )


def _count_turns(transitions: Iterable[Transition]) -> int:
    return sum(len(edits) - edits.count(DELETE) for _, _, (edits, _) in transitions)


def _decode(
    batches: Iterator[pa.RecordBatch], costs: EditCosts
) -> Iterator[pa.RecordBatch]:
    """Yield each batch with its edits, buffering it until the edits of all its rows are final."""
    get_transitions = cache(partial(_build_transitions, costs=costs))
    pending = deque()
    resolved = deque()
    position = 0
    for batch in batches:
        pending.append(batch)
        for entry_state, role, fault, exit_state in iter_rows(
            [batch.select(["entry", "role", "fault", "exit"])]
        ):
            if entry_state:
                survivors = SurvivorPaths(entry_state)
            resolved += survivors.advance(
                get_transitions((role or "")[:1], fault, exit_state)
            )
        while pending and len(resolved) >= pending[0].num_rows:
            ready_batch, decoded_rows = pending.popleft(), []
            for entry_state, start_position in iter_rows(
                [ready_batch.select(["entry", "position"])]
            ):
                transition = resolved.popleft()
                position = start_position if entry_state else position
                decoded_rows.append((*transition.label, position))
                position += _count_turns([transition])
            columns = [
                *ready_batch.select(_DECODED_COLUMNS).columns,
                *map(pa.array, zip(*decoded_rows)),
            ]
            yield pa.record_batch(
                columns, [*_DECODED_COLUMNS, "edits", "initials", "position"]
            )


def _summarize_blocks(rows: Iterator[tuple], costs: EditCosts) -> Iterator[tuple]:
    """Yield each block's minimum-cost path between each pair of states, ordered by edit sequence."""
    get_transitions = cache(partial(_build_transitions, costs=costs))
    for block_key, group in groupby(rows, itemgetter(0, 1)):
        steps, block_paths = [
            get_transitions((role or "")[:1], fault, None) for *_, role, fault in group
        ], []
        for source in _ALLOWED_TRANSITIONS:
            survivors = SurvivorPaths(source)
            n_prefix_turns = sum(
                _count_turns(survivors.advance(step)) for step in steps
            )
            block_paths += [
                (source, state, cost, n_prefix_turns + _count_turns(suffix))
                for state, cost, suffix in survivors.unresolved()
            ]
        yield *block_key, block_paths


def _resolve_block_boundaries(
    summaries: Iterator[tuple], costs: EditCosts
) -> Iterator[tuple]:
    """Yield each block's entry and exit states on the optimal path, and the number of turns before the block."""
    end_transitions = {
        state: [Transition(_END, costs.insert * len(_closing(state)), None)]
        for state in _ALLOWED_TRANSITIONS
    }
    for conv_id, blocks in groupby(summaries, itemgetter(0)):
        survivors, path = SurvivorPaths(_START), []
        for _, block_number, block_paths in blocks:
            transitions = {state: [] for state in _ALLOWED_TRANSITIONS}
            for source, target, cost, n_turns in map(dict.values, block_paths):
                transitions[source].append(
                    Transition(target, cost, (block_number, source, n_turns))
                )
            path += survivors.advance(transitions)
        *path, _ = path + survivors.advance(end_transitions)
        position = 0
        for transition in path:
            block_number, entry_state, n_turns = transition.label
            yield (conv_id, block_number), entry_state, (
                _END if transition is path[-1] else transition.target
            ), position
            position += n_turns


def _iter_report_rows(edits: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, conv_edits in groupby(edits, itemgetter(0)):
        counts, audit, digest = Counter(), io.StringIO(), hashlib.sha256()
        separator = ""
        prev_turn = None
        prev_initial = None
        for _, edit, cost, turn, old_role, fault, role, text in conv_edits:
            audit.write(edit)
            counts["cost"] += cost
            if edit != INSERT:
                initial = (old_role or " ")[0]
                counts[fault] += 1
                counts[
                    "illegal"
                ] += prev_initial is not None and prev_initial + initial not in (
                    "su",
                    "ua",
                    "au",
                )
                counts["gaps"] += (
                    0 if prev_turn is None else max(turn - prev_turn - 1, 0)
                )
                prev_turn, prev_initial = turn, initial
            if edit != DELETE:
                digest.update(f"{separator}{role}:{text}".encode())
                separator = "\n"
        metrics = [
            min(counts[name], 2**63 - 1)
            for name in ("gaps", *FAULTS, "illegal", "cost")
        ]
        yield conv_id, *metrics, audit.getvalue(), digest.hexdigest()
