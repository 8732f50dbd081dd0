"""Spark session setup, using the settings that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings never affect results; values passed to spark-submit take precedence.
RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Per-member streaming state outgrows the heap, so keep it in RocksDB and checkpoint only the changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Scheduled jobs need neither the Spark UI nor per-column Python call sites, which are slow to capture.
_HEADLESS_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Only a few columns of one table are shuffled, so this much input yields a partition of a few hundred megabytes.
_INPUT_BYTES_PER_PARTITION = 512 * 2**20


def get_or_create_session(
    app_name: str = "footfall", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``settings``, then apply any recommended settings that are still unset."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_HEADLESS_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the initial shuffle partition count from the Parquet input size, unless a count is already configured.

    Adaptive query execution coalesces small partitions but never adds any, so this errs on the high side.
    """
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if all(
        spark.conf.get(key, None) is None
        for key in (initial_partitions_key, "spark.sql.shuffle.partitions")
    ):
        spark.conf.set(
            initial_partitions_key,
            max(
                spark.sparkContext.defaultParallelism,
                input_bytes // _INPUT_BYTES_PER_PARTITION,
            ),
        )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
