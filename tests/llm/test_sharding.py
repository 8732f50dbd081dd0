"""Tests that shards are balanced and contiguously numbered, and that rebalancing moves as few slots as possible."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from xxhash import xxh64_intdigest

from footfall.llm.corpus import read_table
from footfall.llm.sharding import (
    SlotMap,
    balance_shards,
    document_shards_query,
    shard_documents,
    write_shards,
)
from footfall.sinks.store import Store
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    create_documents_df,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, collect_rows


def assert_balanced(rows, n_shards, tolerance):
    loads, positions = Counter(), defaultdict(list)
    for shard, position, size in rows:
        loads[shard] += size
        positions[shard].append(position)
    assert sorted(loads) == list(range(n_shards))
    assert all(
        sorted(shard_positions) == list(range(len(shard_positions)))
        for shard_positions in positions.values()
    )
    assert (
        max(loads.values()) - min(loads.values())
        <= tolerance * loads.total() / n_shards
    )


def test_writes_balanced_shards_with_edge_cases_and_duplicates(spark, store, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *["copy " * 40] * 500,
        *("y" * (i % 400) for i in range(1000)),
    ]
    rows = [
        *enumerate(texts),
        (3, "one"),
        (3, "other"),
        (None, "nameless"),
        (None, None),
    ]
    sharded_df = shard_documents(
        with_clashing_columns(create_df(spark, rows), "shard", "size"), store, 4
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    expected = [(doc_id, text, len((text or "").encode()) + 1) for doc_id, text in rows]
    assert_same_rows(written_df.select("doc_id", "text", "size"), expected)
    assert_balanced(
        collect_rows(written_df.select("shard", "position", "size")), 4, 0.02
    )


def test_slot_map_version_increments_only_on_rebalance(spark, store):
    docs_df = create_documents_df(spark, ["z" * (i % 97) for i in range(5000)])
    shard_documents(docs_df, store, 4)
    old_map = SlotMap.current(store)
    shard_documents(docs_df.filter("doc_id > 3"), store, 4)
    assert SlotMap.current(store) == old_map

    resharded_df = shard_documents(docs_df, Store(spark, store.root.path), 5)
    new_map = SlotMap.current(Store(spark, store.root.path))
    assert (old_map.version, new_map.version) == (1, 2)
    assert {new_map.shards[slot] for slot in new_map.moved_since(old_map)} == {4}
    assert_balanced(
        collect_rows(resharded_df.select("shard", "position", "size")), 5, 0.02
    )
    with pytest.raises(ValueError, match="cannot change"):
        shard_documents(docs_df, store, 4, n_slots=512)


def test_scale_down_moves_only_slots_of_removed_shard():
    sizes = random.Random(0).choices(range(1000), k=4096)
    before = balance_shards(sizes, 8)
    assert {
        old
        for old, new in zip(before, balance_shards(sizes, 7, before, 0.02))
        if old != new
    } == {7}


def test_oversized_slot_gets_dedicated_shard():
    assert Counter(balance_shards([1000, *[1] * 30], 4, [0] * 31)) == {
        0: 1,
        1: 10,
        2: 10,
        3: 10,
    }


def test_empty_input(spark, store):
    assert shard_documents(create_documents_df(spark, []), store, 8).collect() == []
    assert set(Counter(SlotMap.current(store).shards).values()) == {512}


def test_query_on_sample_data(spark, sample_folder):
    result_df = document_shards_query(spark, sample_folder)
    texts = collect_rows(
        read_table(spark, sample_folder, "documents").selectExpr(
            "doc_id", "binary(nvl(text, ''))"
        )
    )
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    ]
    assert_same_rows(
        result_df.select("doc_id", "size", "text_crc32", "law", "grown_shard"), expected
    )
    assert_balanced(collect_rows(result_df.select("shard", "slot", "size")), 8, 0.01)


def test_assignment_is_determined_by_id_hash_and_slot_map(spark, store):
    sharded_df = shard_documents(
        create_documents_df(spark, ["z" * (i % 97) for i in range(900)]),
        store,
        3,
        n_slots=64,
    )
    slots = {i: xxh64_intdigest(i.to_bytes(8, "little"), 42) % 64 for i in range(900)}
    shards = SlotMap.current(store).shards
    row_counts = Counter()
    expected = []
    for doc_id in sorted(slots, key=slots.get):
        expected.append(
            (doc_id, slots[doc_id], shard := shards[slots[doc_id]], row_counts[shard])
        )
        row_counts[shard] += 1
    assert_same_rows(
        sharded_df.select("doc_id", "virtual_slot", "shard", "position"), expected
    )
