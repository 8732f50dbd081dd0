"""Looking back and ahead in a sequence of events that may be too long for one task.

A plain window per member would send all of a house card's purchases to one task. These operators cut each
sequence into blocks, work on the blocks in parallel, and carry only a summary from one block to the next.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    last,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from footfall.functions.dates import (
    wall_clock_micros,
    interval_literal,
    to_micros,
    time_bucket,
)

SLOT_DURATION = timedelta(hours=6)


def with_adjacent_value(
    rows: DataFrame,
    keys: Sequence[str],
    blocks: Sequence[Column],
    order: str,
    value: Column,
    name: str,
    following: bool = False,
) -> DataFrame:
    """Add ``name``: the ``value`` of the previous row with the same ``keys``, or of the following one.

    Rows are ordered by ``blocks`` and then ``order``. Inside a block this is an ordinary ``lag``. Only the row
    that opens each block then meets the other blocks, and takes the value with which the one before closed.
    """
    direction = desc if following else asc
    block_names = [f"_block{number}" for number in range(len(blocks))]
    inside = Window.partitionBy(*keys, *block_names).orderBy(direction(order))
    whole_block = inside.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    marked = rows.withColumns(dict(zip(block_names, blocks))).withColumns(
        {
            "_opens": row_number().over(inside) == 1,
            "_inside": lag(value).over(inside),
            "_closing": last(value).over(whole_block),
        }
    )
    # The rows that are already settled pass through this window too, but stay spread out by their block.
    settled_in = when(~col("_opens"), xxhash64(*block_names))
    across = Window.partitionBy(*keys, settled_in).orderBy(*map(direction, block_names))
    neighbour = when(col("_opens"), lag("_closing").over(across)).otherwise(
        col("_inside")
    )
    return marked.select(*rows.columns, neighbour.alias(name))


def with_previous_event(
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    event_id: str,
    value: Column,
    name: str,
) -> DataFrame:
    """``with_neighbour`` in the order of time and then id. No block exceeds 65,536 events, even at one instant."""
    return with_adjacent_value(
        events, keys, [col(time), shiftright(event_id, 16)], event_id, value, name
    )


def assign_time_slots(rows: DataFrame, time: str, lookback: timedelta) -> DataFrame:
    """Give each row its time ``slot``, and lend a copy to the next slot if it lies within ``lookback`` of it.

    Every slot then holds all that its own rows can look back on. The copies are marked as ``lent``.
    """
    width = max(SLOT_DURATION, 4 * lookback)
    own = time_bucket(time, width)
    reach = time_bucket(col(time) + interval_literal(lookback), width)
    slotted = rows.select("*", posexplode(sequence(own, reach)).alias("lent", "slot"))
    return slotted.withColumn("lent", col("lent") > 0)


def trailing_counts(
    events: DataFrame, keys: Sequence[str], time: str, span: timedelta, name: str
) -> DataFrame:
    """For each instant with an event, the number of events with the same keys in the ``span`` that ends on it."""
    instants = events.groupBy(*keys, time).agg(count("*").alias("_events"))
    slot = Window.partitionBy(*keys, "slot").orderBy("_micros")

    # A sliding frame would be added up anew for every row; the difference of two running sums is linear.
    def events_until(offset: int) -> Column:
        return coalesce(
            F.sum("_events").over(slot.rangeBetween(Window.unboundedPreceding, offset)),
            lit(0),
        )

    return (
        assign_time_slots(
            instants.withColumn("_micros", wall_clock_micros(time)), time, span
        )
        .withColumn(name, events_until(0) - events_until(-to_micros(span)))
        .filter(~col("lent"))
        .select(*keys, time, name)
    )


def sessionize(
    spans: DataFrame, keys: Sequence[str], start: str, end: str, gap: timedelta
) -> DataFrame:
    """Number the runs of spans that overlap or lie less than ``gap`` apart, in a column ``session``.

    Callers first merge their events per ``time_slot`` of width ``gap``, inside which no session can end. That
    leaves a key a few spans per day, however many events it has.
    """
    by_start = Window.partitionBy(*keys).orderBy(start)
    reached = F.max(end).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    pause = col(start) - reached >= interval_literal(gap)
    return (
        spans.withColumn("_pause", pause)
        .withColumn("session", count_if("_pause").over(by_start))
        .drop("_pause")
    )


def as_of(
    events: DataFrame, versions: DataFrame, key: str, time: str, version: str
) -> DataFrame:
    """Add to each event the greatest ``version`` of its key at or before its ``time``; null if there is none.

    ``versions`` has the three named columns, and ``version`` is a struct that starts with the time. Events and
    versions meet on one timeline instead of being paired, so the work is linear even if a key has many of both.
    """
    timeline = (
        versions.select(key, time, version)
        .unionByName(events.select(key, time), allowMissingColumns=True)
        .dropna(subset=[key, time])
        .groupBy(key, time)
        .agg(F.max(version).alias(version))
        .withColumn("_slot", time_bucket(time, SLOT_DURATION))
    )
    earlier_slots = (
        Window.partitionBy(key)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = (
        timeline.groupBy(key, "_slot")
        .agg(F.max(version).alias(version))
        .select(key, "_slot", F.max(version).over(earlier_slots).alias("_carried"))
    )
    in_slot = F.max(version).over(Window.partitionBy(key, "_slot").orderBy(time))
    resolved = timeline.join(carried, [key, "_slot"]).select(
        key, time, coalesce(in_slot, "_carried").alias(version)
    )
    return events.join(resolved, [key, time], "left")
