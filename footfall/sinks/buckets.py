"""Parquet storage bucketed by an id column, so that joins and aggregations on that column avoid a shuffle."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` bucket files per partition, each sorted by ``column``.

    Tables with equal bucket counts join bucket by bucket. Each task reads one bucket, so set ``count`` to the number
    of partitions that a shuffle of the whole table would use.
    """

    column: str
    count: int

    def save(
        self, df: DataFrame, folder: str, partition_by: Sequence[str], **options: str
    ) -> None:
        """Write ``df`` to a new folder through a temporary table, because Spark supports bucketing only for tables."""
        writer = df.repartition(self.count, self.column).write.partitionBy(
            list(partition_by)
        )
        with _temporary_table(df.sparkSession) as table:
            writer = writer.bucketBy(self.count, self.column).sortBy(self.column)
            writer.options(path=folder, **options).saveAsTable(table, "parquet")

    def open(
        self, spark: SparkSession, folder: str, schema: StructType, partition_by: str
    ) -> DataFrame:
        """Read bucketed data written by ``save``, from any session.

        Spark reads bucketing metadata only from its catalog, so the folder is registered as an external table. The
        table name is derived from the path, and dropping the table leaves the files intact.
        """
        table = f"footfall_{uuid.uuid5(uuid.NAMESPACE_URL, f'{folder} {self} {schema.json()}').hex}"
        location = folder.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({schema.toDDL()}) USING parquet PARTITIONED BY ({partition_by}) "
            f"CLUSTERED BY ({self.column}) SORTED BY ({self.column}) INTO {self.count} BUCKETS LOCATION '{location}'"
        )
        spark.catalog.recoverPartitions(table)
        return spark.table(table)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table = f"footfall_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
