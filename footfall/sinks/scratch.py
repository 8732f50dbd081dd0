"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from footfall.sinks.files import TemporaryFolder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without, and uses its warehouse."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None and not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return folder or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/scratch"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty subfolder of the shared folder that exists for the lifetime of the application."""
    return TemporaryFolder(spark, get_shared_folder(spark), label).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so that it is computed only once.

    Downstream steps benefit from column pruning, and Spark gets accurate size statistics, so it broadcasts the
    result only when it is small.
    """
    return _round_trip_parquet(rows, create_scratch_folder(rows.sparkSession, "step"))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on exit so that they do not accumulate in a long-running job."""
    folder = TemporaryFolder(
        rows.sparkSession, get_shared_folder(rows.sparkSession), "step"
    )
    try:
        yield _round_trip_parquet(rows, folder.path)
    finally:
        folder.remove()


class Passes:
    """Checkpoints the state of an iterative algorithm to truncate its lineage, retaining only the latest iteration."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, then delete the previous checkpoint, whose DataFrame can no longer be read."""
        spark = rows.sparkSession
        previous_folder = self._folder
        self._folder = TemporaryFolder(spark, get_shared_folder(spark), "pass")
        materialized_df = _round_trip_parquet(rows, self._folder.path)
        if previous_folder:
            previous_folder.remove()
        return materialized_df


def _round_trip_parquet(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
