"""Tests for stores, file formats and scratch space."""

import random
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from itertools import count
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from footfall.sinks.archive import Shelf
from footfall.sinks.files import Location
from footfall.sinks.formats import CSV
from footfall.sinks.scratch import Passes, materialize, get_shared_folder, staged
from footfall.sinks.store import Dataset, Store
from tests.support.compare import assert_same_rows
from tests.support.failures import failing_file_change, stopped_at_commit
from tests.support.reading import read_published_rows
from tests.support.tables import create_df

COLUMNS = "id long, part int, value string"
UNPARTITIONED = Dataset("plain", COLUMNS)
PARTITIONED = Dataset("divided", COLUMNS, partition_by="part")
KEYED = Dataset("keyed", COLUMNS, key=("id",), partition_by="part")


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, COLUMNS, values)


def reopen_store(store):
    return Store(store.spark, store.root.path)


def test_unwritten_dataset_is_empty_with_schema_and_raises_without(store):
    assert store.read(KEYED).dtypes == [
        ("id", "bigint"),
        ("part", "int"),
        ("value", "string"),
    ]
    assert store.read(KEYED).count() == 0
    with pytest.raises(FileNotFoundError):
        store.read(Dataset("undeclared"))


def test_datasets_and_metadata_commit_atomically(store, rows):
    with store.revise(step=1) as revision:
        revision.replace(UNPARTITIONED, rows((1, 1, "old")))
    with stopped_at_commit(), store.revise(step=2) as revision:
        revision.replace(UNPARTITIONED, rows((1, 1, "new")))
        revision.append(PARTITIONED, rows((2, 2, "new")))
        assert_same_rows(revision.read(UNPARTITIONED), [(1, 1, "new")])
    store = reopen_store(store)
    assert store.notes == {"step": 1}
    assert_same_rows(store.read(UNPARTITIONED), [(1, 1, "old")])
    assert store.read(PARTITIONED).count() == 0
    assert [path.parent.name for path in Path(store.root.path).rglob("_SUCCESS")] == [
        "revision=1"
    ]


@pytest.mark.parametrize("just_after", [False, True])
def test_first_publish_is_atomic_at_every_failure_point(
    spark, tmp_path, rows, just_after
):
    for failure_point in count(1):
        folder = tmp_path / str(failure_point)
        with failing_file_change(failure_point, just_after), suppress(OSError), Shelf(
            spark, str(folder)
        ).revise() as revision:
            for name in "ab":
                revision.replace(Dataset(name), rows((1, 1, name)))
        published_rows = [
            read_published_rows(folder / f"{name}.current.txt") for name in "ab"
        ]
        if Shelf(spark, str(folder)).revision:
            break
        assert published_rows == [None, None]
    assert published_rows == [[(1, 1, "a")], [(1, 1, "b")]]


def test_file_replace_is_atomic_for_concurrent_readers(spark, tmp_path):
    file = Location(spark, str(tmp_path / "index"))
    texts = ["a" * 50_000, "b" * 90_000]
    seen = set()
    file.replace_at_once(texts[0])
    with ThreadPoolExecutor(1) as pool:
        write_future = pool.submit(
            lambda: [file.replace_at_once(text) for text in texts * 30]
        )
        while not write_future.done():
            seen.add((tmp_path / "index").read_text())
        write_future.result()
    assert seen == set(texts)
    assert [path.name for path in tmp_path.iterdir()] == ["index"]


def test_file_replace_works_on_viewfs(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.shelves.link./reports", tmp_path.as_uri()
    )
    file = Location(spark, "viewfs://shelves/reports/index")
    for text in ("old", "new"):
        file.replace_at_once(text)
        assert file.read_text() == (tmp_path / "index").read_text() == text


def test_stale_publisher_is_rejected(spark, tmp_path):
    stale_store = Shelf(spark, str(tmp_path))
    with Shelf(spark, str(tmp_path)).revise(by="another"):
        pass
    with pytest.raises(RuntimeError, match="another run"), stale_store.revise(
        by="this"
    ):
        pass
    assert Shelf(spark, str(tmp_path)).notes == {"by": "another"}


def test_stale_writer_is_rejected(store):
    with reopen_store(store).revise(by="another"):
        pass
    with pytest.raises(RuntimeError, match="another run"), store.revise(by="this"):
        pass
    assert reopen_store(store).notes == {"by": "another"}


def test_partition_overwrite_clears_targets_without_new_rows_and_keeps_others(
    store, rows
):
    with store.revise() as revision:
        revision.append(
            PARTITIONED, rows((1, 1, "a"), (2, 2, "b"), (3, 3, "c"), (4, None, "d"))
        )
    with store.revise() as revision:
        revision.replace(PARTITIONED, rows((5, 1, "e")), partitions=[1, 2])
    assert_same_rows(
        reopen_store(store).read(PARTITIONED),
        [(5, 1, "e"), (3, 3, "c"), (4, None, "d")],
    )
    assert_same_rows(store.read(PARTITIONED, [None, 2]), [(4, None, "d")])
    assert len(store.read(PARTITIONED, [3]).inputFiles()) == 1


def test_upserts_keep_latest_row_per_key_across_compactions(spark, tmp_path, rows):
    store, expected, rng = (
        Store(spark, str(tmp_path), max_fragments=3),
        {},
        random.Random(1),
    )
    for step in range(7):
        keys = rng.sample([None, *range(9)], 5)
        changes = [
            (key, (key or 0) % 2, rng.choice([f"step {step}", f"step {step}", "gone"]))
            for key in keys
        ]
        with store.revise() as revision:
            revision.upsert(KEYED, rows(*changes), remove_if=col("value") == "gone")
        expected |= {row[0]: row for row in changes}
        assert_same_rows(
            store.read(KEYED), [row for row in expected.values() if row[2] != "gone"]
        )
        assert len(store.paths(KEYED)) <= 2 * 3
    assert store.superseded()
    assert not any(
        path.startswith(f"{old_dir}/")
        for old_dir in store.superseded()
        for path in store.paths(KEYED)
    )


def test_small_changes_are_compacted_without_rewriting_large_table(
    spark, tmp_path, rows
):
    store = Store(spark, str(tmp_path), max_fragments=2)
    with store.revise() as revision:
        revision.upsert(
            KEYED,
            spark.range(20_000).select(
                "id", lit(0).alias("part"), F.hash("id").alias("value")
            ),
        )
    for key in range(3):
        with store.revise() as revision:
            revision.upsert(KEYED, rows((key, 0, "gone")), remove_if=lit(True))
    assert len(store.paths(KEYED)) == 2 and "/revision=1/" in store.paths(KEYED)[0]
    assert tuple(store.read(KEYED).agg(F.count("*"), F.min("id")).first()) == (
        19_997,
        3,
    )


def test_upsert_deletes_only_replaced_keys_missing_from_updates(store, rows):
    with store.revise() as revision:
        revision.upsert(KEYED, rows((1, 0, "a"), (2, 0, "b"), (3, 0, "c")))
    for value in ("x", "y"):
        with store.revise() as revision:
            revision.upsert(
                KEYED, rows((1, 0, value)), replacing=store.read(KEYED).filter("id < 3")
            )
        assert_same_rows(store.read(KEYED), [(1, 0, value), (3, 0, "c")])


def test_csv_round_trip_preserves_arbitrary_strings(spark, store):
    rng = random.Random(2)
    tokens = [*" ,\"\\\t\r\n#'", "\r\n", '""', "NULL", "007", "东", "🙂", "﻿", " "]
    texts = [
        None,
        "",
        *tokens,
        *("".join(rng.choices(tokens, k=rng.randrange(2, 7))) for _ in range(3000)),
    ]
    expected = [
        (text, i, rng.choice(texts))
        for i, text in enumerate([*texts, "long " * 50_000])
    ]
    dataset = Dataset("texts", file_format=CSV)
    with store.revise() as revision:
        revision.replace(
            dataset,
            create_df(spark, "first string, number long, last string", expected),
        )
    assert_same_rows(store.read(dataset), expected)


def test_csv_round_trip_preserves_decimals_and_timestamps(awkward, store):
    dataset = Dataset("sales", file_format=CSV)
    with store.revise() as revision:
        revision.replace(dataset, awkward["shop_sales"])
    assert_same_rows(store.read(dataset), awkward["shop_sales"])


def test_materialize_writes_to_shared_folder(spark):
    folder = get_shared_folder(spark).removeprefix("file:")
    assert all(folder in path for path in materialize(spark.range(3)).inputFiles())


def test_staged_deletes_only_its_own_files_on_exit(spark):
    materialized_df = materialize(spark.range(3))
    with staged(spark.range(5)) as staged_df:
        files = [Path(path.removeprefix("file://")) for path in staged_df.inputFiles()]
        assert staged_df.count() == 5 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert materialized_df.count() == 3


def test_iteration_keeps_only_latest_checkpoint(spark):
    checkpoints = Passes()
    first_df = checkpoints.store(spark.range(5))
    files = [Path(path.removeprefix("file://")) for path in first_df.inputFiles()]
    assert checkpoints.store(first_df.filter("id > 1")).count() == 3
    assert files and not any(file.exists() for file in files)


def test_shared_folder_must_be_configured_on_cluster():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
