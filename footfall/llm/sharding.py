"""Size-balanced sharding using fixed virtual slots and a versioned slot-to-shard map.

A record's slot never changes. Only the small map is updated when shards become skewed or the shard count changes,
so a rebalance moves a small number of whole slots. All per-record work is done by Spark SQL expressions.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from footfall.llm.corpus import read_table
from footfall.llm.expressions import constant_array
from footfall.sinks.store import Store

N_SLOTS = 4096


@dataclass(frozen=True)
class SlotMap:
    """One version of the mapping from virtual slots to shards."""

    version: int
    n_shards: int
    shards: tuple[int, ...]

    @classmethod
    def current(cls, store: Store) -> SlotMap | None:
        """Return the latest version in ``store``, or None. Older versions remain in the store's earlier revisions."""
        stored = store.notes.get("slot_map")
        return stored and cls(
            stored["version"], stored["n_shards"], tuple(stored["shards"])
        )

    def shard_of(self, virtual_slot: Column) -> Column:
        return constant_array(self.shards)[virtual_slot].cast("int")

    def moved_since(self, previous: SlotMap) -> list[int]:
        """Return the virtual slots whose shard changed between ``previous`` and this version."""
        return [
            slot
            for slot, (old, new) in enumerate(
                zip(previous.shards, self.shards, strict=True)
            )
            if old != new
        ]


def record_size() -> Column:
    """Return the text's size in UTF-8 bytes (0 if null), plus one byte for the record terminator."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def virtual_slot(n_slots: int) -> Column:
    """Hash a record to a slot by id, so that duplicate texts do not cause skew. Use the text if the id is null."""
    hashed = when(col("doc_id").isNull(), xxhash64("text")).otherwise(
        xxhash64("doc_id")
    )
    return pmod(hashed, lit(n_slots)).cast("int")


def shard_documents(
    docs: DataFrame,
    store: Store,
    n_shards: int,
    n_slots: int = N_SLOTS,
    tolerance: float = 0.02,
) -> DataFrame:
    """Add ``size``, ``virtual_slot``, ``shard`` and ``position``, a contiguous zero-based row index within the shard.

    Bytes are summed per slot, and the map in ``store`` is rebalanced until shard sizes differ by at most ``tolerance``
    times their mean, or no move improves the balance. A changed map is stored as a new version. ``n_slots`` cannot
    change later, so set it to roughly 100 times the maximum shard count. Only per-slot totals reach the driver.

    Null text has size 1. Duplicate rows are preserved at adjacent positions, and ties are broken by text hash. Empty
    input still produces a map. Other columns pass through, but existing columns with the same names are replaced.
    """
    if not 0 < n_shards <= n_slots:
        raise ValueError(f"n_shards must be between 1 and {n_slots}, got {n_shards}")
    previous = SlotMap.current(store)
    if previous and len(previous.shards) != n_slots:
        raise ValueError(
            f"the stored map has {len(previous.shards)} slots, and that number cannot change"
        )

    with_slots = docs.withColumns(
        {"size": record_size(), "virtual_slot": virtual_slot(n_slots)}
    )
    slot_bytes = [0] * n_slots
    slot_counts = [0] * n_slots
    for slot, size, count in (
        with_slots.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect()
    ):
        slot_bytes[slot], slot_counts[slot] = size, count

    shards = balance_shards(
        slot_bytes, n_shards, previous and previous.shards, tolerance
    )
    if not previous or (previous.n_shards, previous.shards) != (n_shards, shards):
        version = previous.version + 1 if previous else 1
        with store.revise(
            slot_map={"version": version, "n_shards": n_shards, "shards": shards}
        ):
            pass

    shard_counts, slot_offsets = [0] * n_shards, []
    for shard, count in zip(shards, slot_counts):
        slot_offsets.append(shard_counts[shard])
        shard_counts[shard] += count
    index_in_slot = (
        row_number().over(
            Window.partitionBy("virtual_slot").orderBy("doc_id", xxhash64("text"))
        )
        - 1
    )
    slot = col("virtual_slot")
    position = constant_array(slot_offsets)[slot] + index_in_slot
    return with_slots.withColumns(
        {"shard": SlotMap.current(store).shard_of(slot), "position": position}
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write the output of ``shard_documents`` to a new ``folder`` as Parquet, partitioned by ``shard``."""
    sharded.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(folder)


def balance_shards(
    slot_bytes: Sequence[int],
    n_shards: int,
    previous: Sequence[int] | None = None,
    tolerance: float = 0.0,
) -> tuple[int, ...]:
    """Assign each slot to a shard, preserving the ``previous`` assignment where the balance allows.

    Unassigned slots go to the least loaded shard, largest first. Slots are then moved repeatedly from the most loaded
    shard to the least loaded, preferring the largest slot that takes neither shard past the mean.
    """
    shard_slots: list[list[tuple[int, int]]] = [[] for _ in range(n_shards)]
    loads = [0] * n_shards

    def assign(size: int, slot: int, shard: int) -> None:
        insort(shard_slots[shard], (size, slot))
        loads[shard] += size

    unassigned = []
    for slot, size in enumerate(slot_bytes):
        if previous and previous[slot] < n_shards:
            assign(size, slot, previous[slot])
        else:
            unassigned.append((size, slot))
    for size, slot in sorted(unassigned, reverse=True):
        assign(size, slot, loads.index(min(loads)) if size else slot % n_shards)

    mean = sum(loads) / n_shards
    while (imbalance := max(loads) - min(loads)) > tolerance * mean:
        source, target = loads.index(max(loads)), loads.index(min(loads))
        sizes = [size for size, _ in shard_slots[source]]
        max_move_bytes = min(loads[source] - mean, mean - loads[target])
        move_idx = max(bisect_right(sizes, max_move_bytes) - 1, bisect_left(sizes, 1))
        if sizes[move_idx] >= imbalance:
            break
        loads[source] -= sizes[move_idx]
        assign(*shard_slots[source].pop(move_idx), target)
    return tuple(
        shard
        for _, shard in sorted(
            (slot, shard) for shard in range(n_shards) for _, slot in shard_slots[shard]
        )
    )


def document_shards_query(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of eight size-balanced shards; ``slot`` is its position within the shard."""
    # Compute the checksum first to avoid shuffling the full text.
    docs = read_table(spark, folder, "documents").withColumn(
        "text_crc32", crc32(coalesce("text", lit("")))
    )
    return shard_documents(docs, Store.scratch(spark, "slot-map"), n_shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
